"""Jobs that train on labeled issues to predict missing field values and days to close.

Each job writes its test-set metrics to a ``*_models`` table. The value models are stored in the
``value_evidence`` table, for use with ``predict_values``. The duration model can be loaded from
its ``path`` with ``PipelineModel.load``. Both can score any issues prepared with ``with_tokens``.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemill.operators.attributes import filter_field_values, first_non_blank_values
from issuemill.operators.fields import load_fields, with_tracker_fields
from issuemill.operators.learning import (
    FEATURE_COLUMNS,
    get_most_frequent_values,
    count_token_frequencies,
    fit_duration_model,
    predict_days,
    predict_values,
    with_train_test_split,
    with_tokens,
)
from issuemill.sources.scratch import materialize
from issuemill.sources.store import TableStore
from issuemill.sources.tables import Source, open_tables

_SUGGESTION = ("issue_id", "field_id", "split", "actual", "suggested")


def suggest_required_values(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Predict each issue's required single-choice field values, with one model per field."""
    tables = open_tables(spark, source)
    store = TableStore(spark, target)
    fields = load_fields(tables["custom_fields"], "issue")
    fields = [field for field in fields if field.is_single_choice and field.is_required]
    labels_df = first_non_blank_values(
        filter_field_values(tables["custom_values"], fields)
    )
    examples_df = with_tracker_fields(
        tables["issues"].select("id", *FEATURE_COLUMNS), fields
    ).join(labels_df.toDF("field_id", "id", "actual"), ["id", "field_id"], "left")
    examples_df = materialize(
        with_train_test_split(examples_df, "actual", "missing").withColumnRenamed(
            "id", "issue_id"
        )
    )
    examples_df = with_tokens(examples_df)

    token_counts_df = store.replace_table(
        "value_evidence", count_token_frequencies(examples_df.where("split = 'train'"))
    )
    predictions_df = examples_df.join(
        predict_values(token_counts_df, examples_df), ["issue_id", "field_id"], "left"
    )
    stored_df = store.replace_table(
        "suggested_values", predictions_df.select(*_SUGGESTION)
    )
    evaluation_df = stored_df.join(
        materialize(get_most_frequent_values(token_counts_df)), "field_id", "left"
    )
    metrics_df = evaluation_df.groupBy("field_id").agg(
        F.expr("count_if(split = 'train') AS train_rows"),
        F.expr("count_if(split = 'test') AS test_rows"),
        F.expr(
            "avg(int(actual = suggested)) FILTER (WHERE split = 'test') AS accuracy"
        ),
        F.expr(
            "avg(int(actual = commonest)) FILTER (WHERE split = 'test') AS baseline_accuracy"
        ),
    )
    store.replace_table("value_models", metrics_df)
    return stored_df


def predict_days_to_close(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Predict the number of days from creation to closure for each issue."""
    store = TableStore(spark, target)
    days_expr = "CAST(closed_on - created_on AS decimal(20,6)) / 86400D"
    issues_df = open_tables(spark, source)["issues"].selectExpr(
        "id",
        *FEATURE_COLUMNS,
        f"IF(closed_on > created_on, {days_expr}, NULL) AS actual_days",
    )
    issues_df = with_tokens(
        with_train_test_split(issues_df, "actual_days", "unlabelled")
    )
    train_df = issues_df.where("split = 'train'")
    median_days = train_df.selectExpr("percentile_approx(actual_days, 0.5)").first()[0]
    if median_days is None:
        predictions_df = issues_df.withColumn(
            "predicted_days", F.lit(None).cast("double")
        )
        model_path = None
    else:
        model = fit_duration_model(train_df)
        predictions_df = predict_days(model, issues_df)
        model_path = _save_model(model, store, "duration")

    stored_df = store.replace_table(
        "days_to_close",
        predictions_df.select("id", "split", "actual_days", "predicted_days"),
    )
    metrics_df = (
        stored_df.where("split = 'test'")
        .withColumn("median", F.lit(median_days).cast("double"))
        .selectExpr(
            "count(*) AS test_rows",
            "avg(abs(ln(predicted_days / actual_days))) AS log_error",
            "avg(abs(ln(median / actual_days))) AS baseline_log_error",
        )
    )
    store.replace_table(
        "duration_models",
        metrics_df.withColumn("path", F.lit(model_path).cast("string")),
    )
    return stored_df


def _save_model(model: PipelineModel, store: TableStore, name: str) -> str:
    with (store.root / "models").new_folder(name) as folder:
        path = (folder / "model").path
        model.save(path)
    return path
