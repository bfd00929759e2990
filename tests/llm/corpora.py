"""Synthetic test corpora and helpers for building them."""

import random
import string

from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Covers null and duplicate ids; null, empty and blank texts; and a duplicate row.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n "),
    (None, "a text without an id"),
    (9004, "the same row twice"),
    (9004, "the same row twice"),
    (9004, "one id but another text"),
    (9005, "ÉCOLE İstanbul ΟΔΟΣ 😀 x\x00y \u00a0 a\u2028b\r\n"),
]


def generate_text(seed, n_words):
    """Generate random lowercase words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


def documents(spark, rows):
    """Create a multi-partition DataFrame from (doc_id, text) pairs."""
    return create_df(spark, DOCUMENT_SCHEMA, list(rows)).repartition(3)


def with_conflicting_columns(df, column_names):
    """Add a string column for each space-separated name, with that name as its value."""
    return df.withColumns({name: F.lit(name) for name in column_names.split()})


def sort_rows(rows):
    """Return the rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
