"""Jobs that run each corpus operator on a directory of tables and return compact audit reports.

Large outputs, such as ids and spans, are reported as SHA-256 digests so that runs are easy to
compare. Call the operators directly to get the full texts, ids and spans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemill.llm import (
    chats,
    decontamination,
    near_duplicates,
    neighbours,
    pii,
    quality,
    secret_scan,
    sentence_pieces,
    token_counts,
    url_filter,
)
from issuemill.llm.url_filter import ALLOW, BLOCK, UrlRule

FOLDS, HELD_OUT_FOLD = 4, 2
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` under ``source``."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def trusted_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return the ids labelled high quality, excluding the fold held out for evaluation."""
    labels_df = read_table(spark, source, "labels")
    return labels_df.where((F.col("quality") == 1) & ~_is_held_out()).select("doc_id")


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document and flag those whose labels were held out of training."""
    docs_df = read_table(spark, source, "documents")
    return quality.score_quality(docs_df, trusted_documents(spark, source)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
        "class_prior",
    )


def unigram_token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count tokens per document using unigram tokenization over the default model's vocabulary."""
    docs_df = read_table(spark, source, "documents")
    return token_counts.count_tokens(docs_df).select("doc_id", "n_tokens")


def embedding_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Search all embeddings for the nearest neighbours of each id divisible by ``QUERY_STRIDE``."""
    vectors_df = read_table(spark, source, "embeddings")
    queries_df = vectors_df.where(F.col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.nearest_neighbours(vectors_df, queries_df, NUM_NEIGHBOURS)


def personal_data_report(spark: SparkSession, source: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest of the rule-based matches."""
    matches_df = pii.find_personal_data(read_table(spark, source, "documents"))
    return _span_report(matches_df, "personal_data", ("email", "ip", "card", "phone"))


def formatted_chats(spark: SparkSession, source: str) -> DataFrame:
    """Render conversation turns, dropping duplicate conversations and prefixes of longer ones."""
    return chats.format_chats(read_table(spark, source, "conversations"))


def contamination_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's contaminated word count and the benchmark items it matches."""
    contamination_df = decontamination.find_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(item_ids).alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Classify each page's URL by rule, falling back to its path template's junk page rate."""
    pages_df = read_table(spark, source, "pages")
    classified_df = url_filter.classify_urls(
        pages_df, URL_RULES, url_filter.is_junk_page(F.col("html"))
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "template", "bad_share"
    )


def near_duplicate_report(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the representative to keep."""
    return near_duplicates.cluster_near_duplicates(
        read_table(spark, source, "documents")
    )


def sentence_piece_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Encode and decode every document, and report the token count and digests of both results."""
    docs_df = read_table(spark, source, "documents").select("doc_id", "text")
    round_trip_df = sentence_pieces.ChunkTable.of(docs_df).round_trip(docs_df)
    return round_trip_df.select(
        "doc_id",
        _array_size(F.col("ids")).alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_report(spark: SparkSession, source: str) -> DataFrame:
    """Report all secret spans per document, with counts and a digest of the rule-based matches."""
    matches_df = secret_scan.find_secrets(read_table(spark, source, "documents"))
    return _span_report(matches_df, "secrets", ("assign", "access", "hex"))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)


def _array_size(items: Column) -> Column:
    return F.size(items).cast("bigint")


def _span_report(
    matches_df: DataFrame, spans_col: str, rule_kinds: Sequence[str]
) -> DataFrame:
    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        return _array_size(
            F.filter(rule_spans, lambda span: span["kind"] == kind)
        ).alias(f"n_{kind}")

    rule_spans = F.filter(spans_col, lambda span: span["by_rule"])
    return matches_df.select(
        "doc_id",
        *map(count_matches, rule_kinds),
        F.sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans(F.col(spans_col)).alias("spans"),
    )
