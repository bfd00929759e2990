"""Column expressions shared by the corpus operators. None of them uses a Python UDF."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_hash() -> Column:
    """Hash the text to distinguish documents that share an id."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def document_join_condition(docs_df: DataFrame, results_df: DataFrame) -> Column:
    """Build a null-safe join condition to stored results on ``doc_id`` and :func:`text_hash`."""
    doc_hash = F.xxhash64(F.coalesce(docs_df["text"], F.lit("")))
    return docs_df["doc_id"].eqNullSafe(results_df["doc_id"]) & (
        doc_hash == results_df["text_hash"]
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often it is used."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def array_sum(numbers: Column, result_type: str = "bigint") -> Column:
    """Sum the elements of an array, returning zero if it is empty."""
    return F.aggregate(numbers, F.lit(0).cast(result_type), lambda acc, x: acc + x)


def running_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an integer array.

    Uses a stride-doubling scan, because appending to an array would copy it once per element.
    """

    def add_shifted(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            sums, lambda x, i: F.coalesce(x + F.get(sums, i - stride), x)
        )

    def scan(values: Column) -> Column:
        max_exponent = F.ceil(F.log2(F.size(values) + 1)).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_exponent), values, add_shifted)

    return let(numbers.cast("array<int>"), scan)
