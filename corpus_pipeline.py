"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py SOURCE TARGET

The source directory contains the ``documents``, ``labels`` and ``benchmark`` tables. Each stage is
materialized to shared storage before the next one runs, to limit recomputation after executor loss.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemill.llm.decontamination import drop_contaminated
from issuemill.llm.jobs import read_table, trusted_documents
from issuemill.llm.near_duplicates import drop_near_duplicates
from issuemill.llm.pii import redact_personal_data
from issuemill.llm.quality import drop_low_quality
from issuemill.llm.secret_scan import redact_secrets
from issuemill.llm.sentence_pieces import ChunkTable
from issuemill.session import build_session
from issuemill.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    scratch_scope,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier.

    Null text is scored as empty and long text is not truncated. Identical texts and duplicate rows
    get the same result, and the threshold is inclusive. All columns are preserved, regardless of
    name or nulls. Nothing is dropped if there are no trusted documents. Empty input returns an
    empty DataFrame.
    """
    return drop_low_quality(docs, trusted_documents(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates.

    The lowest id is kept (nulls last), and duplicate rows collapse to one. Null and blank texts
    never match other documents, and long text is not truncated. All columns are preserved,
    regardless of name or nulls. Empty input returns an empty DataFrame.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Null and empty texts are kept, long text is not truncated, and duplicate rows get the same
    result. All columns are preserved, regardless of name or nulls. Empty input returns an empty
    DataFrame.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII, then credentials, with placeholder tags and recompute ``n_chars``.

    Null, empty and clean texts are unchanged, long text is not truncated, and duplicate rows get
    the same result. Other columns are preserved, regardless of name or nulls. Empty input returns
    an empty DataFrame.
    """
    redacted = redact_secrets(materialize(redact_personal_data(docs)))
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's SentencePiece token ``ids`` and token count, ``n_tokens``.

    Null and empty texts produce no tokens, long text is not truncated, and duplicate rows are kept.
    Existing ``ids`` and ``n_tokens`` columns are overwritten; all others are preserved. Empty input
    returns an empty DataFrame.
    """
    encoded = ChunkTable.of(docs).encode(docs)
    return encoded.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the result to a new Parquet directory."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source")
    parser.add_argument("target")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    with scratch_scope(spark):
        run(spark, args.source).write.parquet(args.target)


if __name__ == "__main__":
    main()
