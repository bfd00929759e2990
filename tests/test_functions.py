"""Tests for column expressions: identifiers, labels, strict parsers and exact decimal sums."""

import re
from datetime import date
from decimal import Decimal, localcontext

import pytest
from hypothesis import HealthCheck, example, given
from hypothesis import settings as search
from hypothesis import strategies as st
from pyspark.sql import functions as F

from issuemill.functions import parsing
from issuemill.functions.decimals import (
    AMOUNT_TYPE,
    fractional_part,
    combine_parts,
    integer_part,
)
from issuemill.functions.identifiers import safe_identifier
from issuemill.functions.literals import is_in
from issuemill.functions.text import (
    display_name,
    normalize_text,
    is_not_blank,
    sort_label,
)
from tests.support import create_df, settings, collect_sorted_tuples

DETERMINISTIC_SETTINGS = {
    "derandomize": True,
    "deadline": None,
    "suppress_health_check": [HealthCheck.too_slow],
}
LARGEST_AMOUNT = "9" * 28 + "." + "9" * 10


def evaluate(spark, schema, rows, expression):
    return [
        row[0] for row in create_df(spark, schema, rows).select(expression).collect()
    ]


def evaluate_safe_identifiers(spark, pairs):
    return evaluate(
        spark, "name string, suffix string", pairs, safe_identifier("name", "suffix")
    )


def test_safe_identifier_appends_suffix_only_when_sanitizing_is_lossy(spark):
    expected = {
        ("total", "9"): "total",
        ("net total", "!"): "net_total",
        ("  ", "9"): "__",
        ("net-total", "9"): "net_total9",
        ("net-total", "n 9"): "net_totaln_9",
        ("?!", "+"): "___",
        ("?!", ""): "__0",
        ("", "tail"): "tail",
        ("", "9"): "_9",
        ("", ""): "_0",
        ("1st", "9"): "_1st",
        ("é🙂\n", "9"): "___9",
        (None, "9"): None,
    }
    actual = evaluate_safe_identifiers(spark, expected)
    assert actual == list(expected.values())


@search(max_examples=10, **DETERMINISTIC_SETTINGS)
@given(st.lists(st.tuples(st.text(), st.text()), min_size=20, max_size=40))
def test_safe_identifier_is_valid_for_arbitrary_text(spark, pairs):
    identifiers = evaluate_safe_identifiers(spark, pairs)
    assert all(
        re.fullmatch("[A-Za-z_][A-Za-z0-9_]*", identifier) for identifier in identifiers
    )


def test_sort_label_pads_truncates_and_skips_nulls(spark):
    schema = "position int, id bigint, name string"
    rows = [(3, 7, "Dev"), (3, 123, "Dev"), (None, 7, "Dev"), (3, 7, None)]
    default_labels = evaluate(spark, schema, rows, sort_label("position", "id", "name"))
    assert default_labels == ["03:07:Dev", "03:12:Dev", "07:Dev", "03:07"]
    three_digit_labels = evaluate(
        spark, schema, rows, sort_label("position", "id", "name", 3)
    )
    assert three_digit_labels[1] == "003:123:Dev"


def test_text_normalization_ignores_only_trailing_spaces_and_case(spark):
    rows = [("Ab  ",), (" Ab",), ("\t",), ("  ",), (None,)]
    assert evaluate(spark, "text string", rows, normalize_text("text")) == [
        "ab",
        " ab",
        "\t",
        "",
        None,
    ]
    assert (
        evaluate(spark, "text string", rows, is_not_blank("text"))
        == [True] * 3 + [False] * 2
    )


def test_display_name_uses_last_name_for_groups(spark):
    rows = [("ann", "Lee"), ("", "Testers"), ("  ", "Testers"), (None, "Lee")]
    actual = evaluate(spark, "login string, lastname string", rows, display_name())
    assert actual == ["ann", "Testers", "Testers", None]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("parse", "accepted", "rejected"),
    [
        (parsing.parse_flag, {"0": 0, "1": 1}, ["2", "01", "true"]),
        (parsing.parse_int, {"-2147483648": -(2**31), "+7": 7}, ["2147483648"]),
        (
            parsing.parse_long,
            {"0" * 300 + "5": 5, str(-(2**63)): -(2**63)},
            [str(2**63), "1.0", "1e3", "١٢", "1,2", "+"],
        ),
        (
            parsing.parse_date,
            {"2024-02-29": date(2024, 2, 29), "0001-01-01": date.min},
            ["2023-02-29", "2024", "2024-3-5", "2024-03-05 10:00", "0000-01-01"],
        ),
        (
            parsing.parse_hours,
            {"2": 2.0, "0.25": 0.25},
            ["-1", ".5", "2.", "1e3", "NaN"],
        ),
        (
            parsing.parse_amount,
            {
                ".5": Decimal("0.5"),
                "-1.5E3": Decimal(-1500),
                "0.00000000005": Decimal("1e-10"),
                "0.00000000004": Decimal(0),
                "1e-999999999": Decimal(0),
                "0e99": Decimal(0),
                LARGEST_AMOUNT: Decimal(LARGEST_AMOUNT),
            },
            [
                LARGEST_AMOUNT + "5",
                "1e28",
                "1e999999999",
                "NaN",
                "Infinity",
                "1d",
                ".",
                "1,5",
            ],
        ),
    ],
)
def test_parsers_are_strict(spark, ansi, parse, accepted, rejected):
    padded = [f"{whitespace}{text}" for text in accepted for whitespace in " \n"]
    padded += [f"{text}{whitespace}" for text in accepted for whitespace in " \n"]
    expected = accepted | dict.fromkeys([*rejected, *padded, "", None])
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = evaluate(
            spark, "text string", [(text,) for text in expected], parse("text")
        )
    assert dict(zip(expected, actual, strict=True)) == expected


UNSCALED_DECIMALS = st.integers(-(10**38) + 1, 10**38 - 1) | st.integers(
    -(10**11), 10**11
)
MAX_UNSCALED_DECIMAL = 10**38 - 1


@search(max_examples=5, **DETERMINISTIC_SETTINGS)
@given(
    st.lists(
        st.lists(UNSCALED_DECIMALS, min_size=1, max_size=6), min_size=20, max_size=30
    )
)
@example(
    [
        [MAX_UNSCALED_DECIMAL],
        [-MAX_UNSCALED_DECIMAL],
        [MAX_UNSCALED_DECIMAL, 1],
        [-MAX_UNSCALED_DECIMAL, -1],
        [MAX_UNSCALED_DECIMAL, MAX_UNSCALED_DECIMAL, -MAX_UNSCALED_DECIMAL],
        [MAX_UNSCALED_DECIMAL - 10**10 + 1, 10**10, -1],
    ]
)
def test_decimal_sums_are_exact_and_null_only_if_total_overflows(spark, groups):
    rows = [
        (key, f"{unscaled}E-10")
        for key, group in enumerate(groups)
        for unscaled in group
    ]
    totals_df = (
        create_df(spark, "key int, text string", rows)
        .withColumn("amount", F.col("text").cast(AMOUNT_TYPE))
        .groupBy("key")
        .agg(
            F.sum(integer_part("amount")).alias("w"),
            F.sum(fractional_part("amount")).alias("f"),
        )
        .select("key", combine_parts("w", "f"))
    )
    with localcontext() as context:
        context.prec = 50
        expected = [
            (
                key,
                (
                    Decimal(sum(group)).scaleb(-10)
                    if abs(sum(group)) <= MAX_UNSCALED_DECIMAL
                    else None
                ),
            )
            for key, group in enumerate(groups)
        ]
    assert collect_sorted_tuples(totals_df) == expected


@pytest.mark.parametrize(
    "numbers", [[], [7], [*range(-3, 9), 12, 14, 15], list(range(0, 40, 2))], ids=len
)
def test_is_in_matches_sparse_values_and_contiguous_ranges(spark, numbers):
    filtered_df = spark.range(-9, 50).where(is_in("id", numbers))
    assert sorted(row.id for row in filtered_df.collect()) == numbers
