"""Tests for approximate and ML jobs, validated against exact results and held-out data."""

import itertools
import math
import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from issuemill.operators import clustering, learning, similarity
from issuemill.operators.learning import predict_days, predict_values, with_tokens
from issuemill.plans import analytics, attributes, predictions, roles
from issuemill.plans.attributes_sql import ISSUE_NUMBERS
from issuemill.plans.permissions_sql import PERMISSION_MATRIX
from issuemill.plans.roles_sql import ALL_SIMILAR_ROLES
from issuemill.sources.scratch import materialize
from issuemill.sources.store import TableStore
from issuemill.sources.tables import DataFrameTables, open_tables
from tests.support import (
    create_df,
    run_sql,
    settings,
    collect_sorted_tuples,
    write_tables,
)
from tests.test_layout import collect_plan_metrics


@pytest.fixture(params=["generated", "odd"])
def source(request, data_dir, odd_dir):
    return str(data_dir / "sf0.01") if request.param == "generated" else odd_dir


def test_approx_distinct_counts_are_within_five_percent(spark, source):
    values_pdf = run_sql(source, "FROM custom_values").to_pandas()
    values_pdf["owner_type"] = values_pdf.customized_type.str.rstrip(" ").str.lower()
    actual = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(
            attributes.approx_distinct_values(spark, source)
        )
    }
    assert set(actual) == set(values_pdf.custom_field_id)
    for field_id, field_pdf in values_pdf.groupby("custom_field_id"):
        exact_counts = (
            field_pdf.value.nunique(),
            len(field_pdf.drop_duplicates(["owner_type", "customized_id"])),
        )
        assert actual[field_id][0] == len(field_pdf)
        assert actual[field_id][1:] == pytest.approx(exact_counts, rel=0.05, abs=2)
        assert (actual[field_id][1] == 0) == (exact_counts[0] == 0)


def test_approx_quantiles_are_within_rank_tolerance(spark, source):
    numbers_pdf = run_sql(
        source, f"FROM ({ISSUE_NUMBERS}) JOIN issues ON id = owner_id ORDER BY number"
    ).to_pandas()
    groups = numbers_pdf.groupby(["field_id", "tracker_id"]).number
    actual = collect_sorted_tuples(analytics.approx_attribute_quantiles(spark, source))
    assert [row[:2] for row in actual] == sorted(groups.groups)
    for field_id, tracker_id, count, *estimates in actual:
        sorted_values = [
            float(value) for value in groups.get_group((field_id, tracker_id))
        ]
        assert count == len(sorted_values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = [
                rank for rank, value in enumerate(sorted_values, 1) if value == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def test_similar_roles_have_exact_scores_and_high_recall(spark, source):
    expected = {
        tuple(row.values()) for row in run_sql(source, ALL_SIMILAR_ROLES).to_pylist()
    }
    actual = collect_sorted_tuples(roles.similar_roles(spark, source))
    assert {pair for pair in expected if pair[-1] == 1} <= set(actual) <= expected
    assert len(set(actual)) == len(actual) >= max(1, math.floor(0.95 * len(expected)))


def test_similar_role_groups_deduplicate_identical_roles(spark, source, tmp_path):
    pairs = [
        tuple(row.values()) for row in run_sql(source, ALL_SIMILAR_ROLES).to_pylist()
    ]
    canonical_ids = {
        right_id: left_id
        for left_id, right_id, _, jaccard in sorted(pairs)[::-1]
        if jaccard == 1
    }
    expected = {
        (*sorted(canonical_ids.get(role, role) for role in pair[:2]), *pair[2:])
        for pair in pairs
    }
    actual = collect_sorted_tuples(
        roles.similar_role_groups(spark, source, str(tmp_path))
    )
    assert [row[:4] for row in actual] == sorted(expected)
    group_by_role = dict(TableStore(spark, str(tmp_path)).read("role_groups").collect())
    assert {
        role: group for role, group in group_by_role.items() if role != group
    } == canonical_ids
    assert all(
        row[4:] == tuple(map(list(group_by_role.values()).count, row[:2]))
        for row in actual
    )


def test_shared_template_alone_does_not_produce_candidate_pairs(spark):
    sets = [[*range(82), *range(1000 + 18 * n, 1018 + 18 * n)] for n in range(1000)]
    sets.append(sets[0][:-1])
    sets_df = create_df(spark, "id bigint, elements array<bigint>", enumerate(sets))
    assert collect_sorted_tuples(similarity.generate_candidate_pairs(sets_df, 0.8)) == [
        (0, 1000)
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.9])
def test_tiled_similarity_join_handles_large_buckets_and_duplicates(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(similarity, "TILE_SIZE", 4)
    rng = random.Random(4)
    sets = [set(range(40))] * 20 + [{-1}]
    sets += [set(rng.sample(range(42), rng.randrange(15, 42))) for _ in range(40)]
    sets_df = create_df(
        spark, "id bigint, elements array<bigint>", enumerate(map(sorted, sets))
    )
    expected = {
        (a, b, len(left & right), len(left & right) / len(left | right))
        for (a, left), (b, right) in itertools.combinations(enumerate(sets), 2)
        if len(left & right) / len(left | right) >= threshold
    }
    actual = collect_sorted_tuples(similarity.find_similar_sets(sets_df, threshold))
    assert actual == sorted(expected)


def test_roles_are_assigned_to_nearest_centroid(spark, source, tmp_path):
    cell_key_cols = ["t_id", "s_id", "f_type", "f_id"]
    matrix_pdf = run_sql(source, PERMISSION_MATRIX).to_pandas()
    vectors = matrix_pdf.pivot_table("rule_precedence", "r_id", cell_key_cols)
    result_df = roles.cluster_roles(spark, source, str(tmp_path))
    result_pdf = result_df.toPandas().set_index("role_id").sort_index()
    assert list(result_pdf.index) == list(vectors.index)

    centroids = vectors.groupby(result_pdf.cluster_id).mean()
    squared_distances = ((vectors.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == list(range(min(8, len(vectors.drop_duplicates()))))
    assert np.allclose(
        result_pdf.distance,
        squared_distances[range(len(result_pdf)), result_pdf.cluster_id],
    )
    assert np.allclose(result_pdf.distance, squared_distances.min(axis=1))
    assert (
        result_pdf.distance.sum()
        <= 0.8 * ((vectors - vectors.mean()) ** 2).to_numpy().sum()
    )
    templates_pdf = TableStore(spark, str(tmp_path)).read("role_templates").toPandas()
    assert np.allclose(
        templates_pdf.pivot_table("mean_precedence", "cluster_id", cell_key_cols),
        centroids,
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        rerun_df = roles.cluster_roles(spark, source)
    assert collect_sorted_tuples(rerun_df) == collect_sorted_tuples(result_df)


def test_empty_clusters_are_reseeded_from_farthest_points(spark):
    rows = [
        (point_id, [value], 1, 0) for point_id, value in enumerate([0, 1, 2, 50, 200])
    ]
    points_df = create_df(
        spark, "id bigint, vector array<bigint>, weight bigint, cluster_id int", rows
    )
    single_cluster = clustering.compute_cluster_metrics(
        points_df.withColumn("features", array_to_vector("vector"))
    )
    assert clustering.fill_empty_clusters(single_cluster, 3).means == [
        [1.0],
        [50.0],
        [200.0],
    ]


def test_suggestions_beat_majority_baseline_without_label_leakage(
    spark, data_dir, tmp_path
):
    tables = open_tables(spark, str(data_dir / "sf0.01"))
    result_df = predictions.suggest_required_values(spark, tables, str(tmp_path))
    models = TableStore(spark, str(tmp_path)).read("value_models").collect()
    assert len(models) == result_df.select("field_id").distinct().count() > 0
    for model in models:
        field_pdf = (
            result_df.where(F.col("field_id") == model.field_id)
            .toPandas()
            .set_index("issue_id")
        )
        train = field_pdf[field_pdf.split == "train"]
        test = field_pdf[field_pdf.split == "test"]
        assert set(field_pdf.suggested) <= set(train.actual)
        assert model.accuracy == pytest.approx((test.actual == test.suggested).mean())
        majority_class = train.actual.mode()[0]
        assert model.baseline_accuracy == pytest.approx(
            (test.actual == majority_class).mean()
        )
        assert model.accuracy >= model.baseline_accuracy + 0.1
        cells_df = with_tokens(tables["issues"]).selectExpr(
            "id AS issue_id", f"{model.field_id} AS field_id", "tokens"
        )
        rescored_df = predict_values(
            TableStore(spark, str(tmp_path)).read("value_evidence"), cells_df
        )
        assert set(field_pdf.suggested.items()) <= set(
            collect_sorted_tuples(rescored_df.drop("field_id"))
        )

    masked_value = F.expr("IF(customized_id % 5 = 0, '?', value)")
    overrides = {
        "custom_values": tables["custom_values"].withColumn("value", masked_value)
    }
    rerun_df = predictions.suggest_required_values(
        spark, DataFrameTables(spark, overrides, tables)
    )
    assert collect_sorted_tuples(
        rerun_df.drop("split", "actual")
    ) == collect_sorted_tuples(result_df.drop("split", "actual"))


def test_suggestions_cover_all_values_of_high_cardinality_field(spark, tmp_path):
    issue_ids = range(1200 * 5)
    source = write_tables(
        tmp_path,
        issues=[
            {"id": issue_id, "tracker_id": 1, "subject": f"part{issue_id // 5} broke"}
            for issue_id in issue_ids
        ],
        custom_fields=[(1, "IssueCustomField", "Part", "list", 0, 1, 1, 1, [1])],
        custom_values=[
            ("Issue", issue_id, 1, f"value {issue_id // 5}") for issue_id in issue_ids
        ],
    )
    test_df = predictions.suggest_required_values(spark, source).where("split = 'test'")
    assert test_df.where("suggested = actual").count() == 1200


def test_suggestions_match_brute_force_scoring(spark):
    rng = random.Random(0)
    values = [f"v{n}" for n in range(30)]
    vocabularies = [
        [f"tracker={n}" for n in range(3)],
        *[[f"word{n}" for n in range(60)]] * 2,
    ]
    counts = {("", value): rng.randint(1, 40) for value in values}
    counts |= {
        (rng.choice(rng.choice(vocabularies)), rng.choice(values)): n % 5 + 1
        for n in range(150)
    }
    cell_tokens = [
        list({rng.choice(vocab) for vocab in vocabularies[: n % 4]}) for n in range(200)
    ]

    def compute_loss(tokens, value):
        total = sum(count for (_, label), count in counts.items() if label == value)
        log_normalizer = len(tokens) * math.log(
            total + len({token for token, _ in counts})
        )
        return round(
            log_normalizer
            - sum(math.log(counts.get((t, value), 1)) for t in ["", *tokens]),
            6,
        )

    result_df = predict_values(
        spark.createDataFrame(
            [(1, *key, count) for key, count in counts.items()],
            ["field_id", "token", "value", "count"],
        ),
        spark.createDataFrame(
            [(n, 1, tokens) for n, tokens in enumerate(cell_tokens)],
            "issue_id bigint, field_id bigint, tokens array<string>",
        ),
    )
    expected = [
        min(sorted(values), key=lambda value: compute_loss(tokens, value))
        for tokens in cell_tokens
    ]
    assert [suggested for *_, suggested in collect_sorted_tuples(result_df)] == expected


def test_scoring_frequent_tokens_avoids_shuffling_every_token_value_pair(spark):
    tokens = [f"word{n}" for n in range(20)]
    values = range(20)
    cell_count = 500
    counts = [(1, token, f"v{n:02d}", n + 1) for token in ["", *tokens] for n in values]
    token_counts_df = create_df(
        spark, "field_id bigint, token string, value string, count bigint", counts
    )
    cells_df = spark.range(cell_count).selectExpr("id AS issue_id", "1L AS field_id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = predict_values(
            token_counts_df, cells_df.withColumn("tokens", F.lit(tokens))
        )
        shuffle_records = sum(
            collect_plan_metrics(result_df, "Exchange", "shuffleRecordsWritten")
        )
    assert shuffle_records < 2 * cell_count * len(values)
    assert collect_sorted_tuples(result_df) == [
        (issue_id, 1, "v19") for issue_id in range(cell_count)
    ]


def test_suggestions_are_independent_of_broadcast_limit(spark, monkeypatch):
    rng = random.Random(0)
    rows = [
        (
            issue_id,
            1,
            f"v{rng.randrange(5)}",
            [f"w{int(rng.paretovariate(0.5))}" for _ in range(4)],
        )
        for issue_id in range(300)
    ]
    cells_df = spark.createDataFrame(
        rows, ["issue_id", "field_id", "actual", "tokens"]
    ).coalesce(1)
    token_counts_df = materialize(learning.count_token_frequencies(cells_df))
    full_broadcast_result = collect_sorted_tuples(
        predict_values(token_counts_df, cells_df)
    )
    assert len(full_broadcast_result) == len(rows)
    for broadcast_limit in (1, 50):
        monkeypatch.setattr(learning, "BROADCAST_WEIGHTS", broadcast_limit)
        assert (
            collect_sorted_tuples(predict_values(token_counts_df, cells_df))
            == full_broadcast_result
        )


def test_duration_model_beats_median_baseline_without_label_leakage(
    spark, data_dir, tmp_path
):
    tables = open_tables(spark, str(data_dir / "sf0.01"))
    result_df = predictions.predict_days_to_close(spark, tables, str(tmp_path))
    result_pdf = result_df.toPandas().sort_values("id")
    train = result_pdf[result_pdf.split == "train"]
    test = result_pdf[result_pdf.split == "test"]
    log_error = np.log(test.predicted_days / test.actual_days).abs().mean()
    baseline_log_error = (
        np.log(train.actual_days.median() / test.actual_days).abs().mean()
    )
    model = TableStore(spark, str(tmp_path)).read("duration_models").first()
    assert log_error <= 0.8 * baseline_log_error
    assert (model.log_error, model.baseline_log_error) == pytest.approx(
        (log_error, baseline_log_error), rel=1e-3
    )

    rescored_df = predict_days(
        PipelineModel.load(model.path), with_tokens(tables["issues"])
    )
    shifted_closed_on = F.expr(
        "IF(id % 5 = 0, closed_on + INTERVAL 99 DAYS, closed_on)"
    )
    modified_tables = DataFrameTables(
        spark, {"issues": tables["issues"].withColumn("closed_on", shifted_closed_on)}
    )
    for predictions_df in (
        rescored_df,
        predictions.predict_days_to_close(spark, modified_tables),
    ):
        predicted_days = [
            days
            for _, days in collect_sorted_tuples(
                predictions_df.select("id", "predicted_days")
            )
        ]
        assert np.allclose(predicted_days, result_pdf.predicted_days, rtol=1e-9)


def test_models_handle_edge_case_rows(spark, odd_dir):
    issues = {row["id"]: row for row in run_sql(odd_dir, "FROM issues").to_pylist()}
    durations = predictions.predict_days_to_close(spark, odd_dir).collect()
    assert len(durations) == len(issues)
    for issue_id, split, actual, predicted in durations:
        created = issues[issue_id]["created_on"]
        closed = issues[issue_id]["closed_on"]
        if created and closed and closed > created:
            assert actual == pytest.approx(
                (closed - created).total_seconds() / 86_400, rel=1e-12
            )
            assert split == ("train" if issue_id % 5 else "test")
        else:
            assert (split, actual) == ("unlabelled", None)
        assert 0 < predicted < math.inf

    suggestions_pdf = predictions.suggest_required_values(spark, odd_dir).toPandas()
    issue_ids_with_field = [
        issue_id
        for issue_id, issue in issues.items()
        if issue["tracker_id"] in (1, 2, 9)
    ]
    assert sorted(suggestions_pdf.issue_id) == sorted(issue_ids_with_field)
    assert set(suggestions_pdf.suggested) <= set(
        suggestions_pdf.actual[suggestions_pdf.split == "train"]
    )


def test_predictions_are_null_without_training_data(spark, tmp_path):
    source = write_tables(
        tmp_path,
        issues=[
            {"id": 5, "tracker_id": 1, "priority_id": 1, "project_id": 1, "subject": ""}
        ],
        custom_fields=[(1, "IssueCustomField", "Impact", "list", 0, 1, 1, 1, [1])],
        custom_values=[("Issue", 5, 1, "high")],
    )
    suggestions_df = predictions.suggest_required_values(spark, source)
    durations_df = predictions.predict_days_to_close(spark, source)
    assert collect_sorted_tuples(suggestions_df) == [(5, 1, "test", "high", None)]
    assert collect_sorted_tuples(durations_df) == [(5, "unlabelled", None, None)]


def test_models_train_on_single_example(spark, tmp_path):
    features = {"tracker_id": 1, "priority_id": 1, "subject": "", "estimated_hours": -1}
    dates = {"created_on": datetime(2024, 1, 1), "closed_on": datetime(2024, 1, 3, 12)}
    source = write_tables(
        tmp_path,
        issues=[
            {"id": 1, **features, **dates},
            {"id": 2, **features, "estimated_hours": math.nan},
        ],
        custom_fields=[(1, "IssueCustomField", "Impact", "list", 0, 1, 1, 1, [1])],
        custom_values=[("Issue", 1, 1, "high")],
    )
    suggestions_df = predictions.suggest_required_values(spark, source)
    durations_df = predictions.predict_days_to_close(spark, source)
    assert collect_sorted_tuples(suggestions_df) == [
        (1, 1, "train", "high", "high"),
        (2, 1, "missing", None, "high"),
    ]
    assert collect_sorted_tuples(durations_df) == [
        (1, "train", 2.5, 2.5),
        (2, "unlabelled", None, 2.5),
    ]


@pytest.mark.parametrize(
    "job",
    [
        attributes.approx_distinct_values,
        analytics.approx_attribute_quantiles,
        roles.similar_roles,
        roles.cluster_roles,
        predictions.suggest_required_values,
        predictions.predict_days_to_close,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).isEmpty()
