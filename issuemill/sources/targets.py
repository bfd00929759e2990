"""Resolve the target store for jobs that replace tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from issuemill.sources.catalog import CatalogStore
from issuemill.sources.files import CATALOG_PREFIX
from issuemill.sources.store import TableStore

Target = TableStore | CatalogStore


def open_target(spark: SparkSession, target: str | None) -> Target:
    """Open a store for ``catalog:<database>``, a folder, or by default a new scratch subfolder."""
    if isinstance(target, str) and target.startswith(CATALOG_PREFIX):
        return CatalogStore(spark, target.removeprefix(CATALOG_PREFIX))
    return TableStore(spark, target)
