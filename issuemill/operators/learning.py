"""Predict field values and durations from the features available when an issue is created.

Field values use a naive Bayes model stored as count tables, so it supports any number of classes
and any vocabulary size. Durations use a regression on hashed features, fitted in one pass.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuemill.session import task_count
from issuemill.sources.scratch import (
    materialize,
    materialize_all,
    materialize_and_measure,
)

FEATURE_COLUMNS = (
    "tracker_id",
    "priority_id",
    "project_id",
    "estimated_hours",
    "subject",
)

_TOKENS = r"""concat(
    array(concat_ws('=', 'tracker', tracker_id),
          concat_ws('=', 'priority', priority_id),
          concat_ws('=', 'project', project_id),
          concat_ws('=', 'effort', rint(2 * log2(estimated_hours)))),
    regexp_extract_all(lower(subject), r'[\p{L}\p{N}]+', 0))"""
_OWN_TOKENS = "array_union(coalesce(tokens, array()), array(''))"
# Matches the empty token and low-cardinality tokens, which co-occur with nearly every value.
_CODE_TOKEN = "^($|tracker=|priority=|effort=)"
_CELL = ["issue_id", "field_id"]
_TOKEN = ["field_id", "token"]

# Broadcast at most this many weights, for the most frequent words. The rest use a shuffle join.
BROADCAST_WEIGHTS = 100_000
WORDS_PER_TASK = 500_000

# The regression needs only one pass, but solver time is cubic in the number of hash buckets.
DURATION_BUCKETS = 512

TEST_SHARE = 5
RIDGE_PENALTY = 0.01
# Predicted durations are clamped between one second and 100 years.
SHORTEST_DAYS, LONGEST_DAYS = 1 / 86_400, 36_525


def with_train_test_split(
    rows: DataFrame, label: str, unlabelled_split: str
) -> DataFrame:
    """Add ``split``: labelled ids divisible by five are ``test``, other labelled ids ``train``."""
    split_sql = f"IF(id % {TEST_SHARE} = 0, 'test', 'train')"
    return rows.withColumn(
        "split", F.expr(f"IF({label} IS NULL, '{unlabelled_split}', {split_sql})")
    )


def with_tokens(issues: DataFrame) -> DataFrame:
    """Tokenize :data:`FEATURE_COLUMNS` into the ``tokens`` column used by the models."""
    return issues.withColumn("tokens", F.expr(_TOKENS))


def count_token_frequencies(examples: DataFrame) -> DataFrame:
    """Count training examples per ``field_id``, ``token`` and ``value`` (the ``actual`` label).

    An empty token is added to every example, so its count gives the class frequency.
    """
    return (
        examples.selectExpr(
            "field_id", f"explode({_OWN_TOKENS}) AS token", "actual AS value"
        )
        .groupBy("field_id", "token", "value")
        .count()
    )


def get_most_frequent_values(token_counts: DataFrame) -> DataFrame:
    """Return ``field_id, commonest``: the majority-class baseline for each field."""
    return (
        token_counts.where("token = ''")
        .groupBy("field_id")
        .agg(F.expr("min((-count, value)).value AS commonest"))
    )


def predict_values(token_counts: DataFrame, cells: DataFrame) -> DataFrame:
    """Predict the most likely value, ``suggested``, for each ``issue_id, field_id, tokens`` row.

    A token that never co-occurred with a value adds nothing to its score, and no token weight is
    negative. The prior and low-cardinality features affect nearly all values, so they are scored
    once per distinct combination. Each row then compares only that combination's top value with
    the values that co-occurred with its project and words. Scores are summed as decimals to be
    independent of summation order. Rows reference their combination by its 64-bit hash.
    """
    vocab_sizes = token_counts.groupBy("field_id").agg(
        F.expr("count(DISTINCT token) AS vocabulary")
    )
    class_totals = token_counts.groupBy("field_id", "value").agg(
        F.expr("sum(count) AS total")
    )
    log_normalizers = class_totals.join(vocab_sizes, "field_id").selectExpr(
        "field_id", "'' AS token", "value", "ln(total + vocabulary) AS cost"
    )
    weights, features = materialize_all(
        token_counts.join(log_normalizers, ["field_id", "token", "value"], "left"),
        cells.withColumn("tokens", F.expr(_OWN_TOKENS))
        .withColumn("codes", F.filter("tokens", lambda token: token.rlike(_CODE_TOKEN)))
        .withColumn("size", F.size("tokens") - 1)
        .withColumn("combination", F.xxhash64("field_id", "size", "codes"))
        .selectExpr(
            *_CELL,
            "combination",
            "codes",
            "size",
            "array_except(tokens, codes) AS words",
        ),
    )
    base_scores = materialize(
        features.select("combination", "field_id", "codes", "size")
        .distinct()
        .repartition(task_count(cells.sparkSession), "combination")
        .withColumn("token", F.explode("codes"))
        .join(weights.where(F.col("token").rlike(_CODE_TOKEN)), _TOKEN)
        .groupBy("combination", "value")
        .agg(
            F.expr(
                "sum(CAST(ln(count) - size * coalesce(cost, 0) AS decimal(18,8))) AS shared"
            )
        )
        .hint("rebalance", "combination")
    )
    top_base_values = base_scores.groupBy("combination").agg(
        F.expr("min((-shared, value)) AS rank")
    )
    candidates = (
        _compute_word_scores(features, weights)
        .join(base_scores, ["combination", "value"])
        .selectExpr(*_CELL, "(-score - shared, value) AS rank")
    )
    return (
        candidates.union(
            features.join(materialize(top_base_values), "combination").select(
                candidates.columns
            )
        )
        .groupBy(_CELL)
        .agg(F.expr("min(rank).value AS suggested"))
    )


def _compute_word_scores(cells: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Sum the weights of co-occurring ``words`` into a ``score`` per issue, field and value.

    Frequent words make up most of the text and co-occur with most values, so their weights are
    broadcast and summed locally. Only rare words use a shuffle join, which returns all the weights
    for a word in a single row.
    """
    weight_sql = "struct(value, CAST(ln(count) AS decimal(18,8)) AS weight)"
    word_weights, metrics = materialize_and_measure(
        token_counts.where(~F.col("token").rlike(_CODE_TOKEN))
        .groupBy(_TOKEN)
        .agg(
            F.expr(f"collect_list({weight_sql}) AS terms"), F.expr("sum(count) AS uses")
        ),
        uses="coalesce(sum(uses), 0)",
    )
    is_common = F.col("uses") / F.size("terms") > metrics["uses"] / BROADCAST_WEIGHTS
    common_weights = F.broadcast(
        word_weights.where(is_common).selectExpr(*_TOKEN, "terms AS common_terms")
    )
    keys = [*_CELL, "combination"]
    rare_matches = (
        cells.selectExpr(*keys, "explode(words) AS token")
        .join(common_weights, _TOKEN, "left_anti")
        .join(word_weights.where(~is_common).hint("merge"), _TOKEN)
        .select(*keys, "terms")
    )
    word_count = cells.selectExpr("coalesce(sum(size(words)), 0)").first()[0]
    return (
        cells.select(*keys, "words")
        .unionByName(rare_matches, allowMissingColumns=True)
        .repartition(
            max(task_count(cells.sparkSession), word_count // WORDS_PER_TASK), *_CELL
        )
        .withColumn("token", F.explode_outer("words"))
        .join(common_weights, _TOKEN, "left")
        .selectExpr(*keys, "inline(coalesce(terms, common_terms))")
        .groupBy(*keys, "value")
        .agg(F.expr("sum(weight) AS score"))
    )


def fit_duration_model(examples: DataFrame) -> PipelineModel:
    """Fit a ridge regression to predict the logarithm of ``actual_days``."""
    regression = LinearRegression(
        solver="normal", regParam=RIDGE_PENALTY, standardization=False
    )
    hashing_tf = HashingTF(inputCol="tokens", outputCol="features", binary=True)
    stages = [hashing_tf.setNumFeatures(DURATION_BUCKETS), regression]
    return Pipeline(stages=stages).fit(
        examples.withColumn("label", F.log("actual_days"))
    )


def predict_days(model: Transformer, issues: DataFrame) -> DataFrame:
    """Add ``predicted_days`` to the issues, which must have a ``tokens`` column."""
    days = F.expr(
        f"least(greatest(exp(prediction), {SHORTEST_DAYS}D), {LONGEST_DAYS}D)"
    )
    # Round off floating-point noise that depends on the order in which training tasks finish.
    return (
        model.transform(issues)
        .withColumn("predicted_days", F.round(days, 6))
        .drop("prediction")
    )
