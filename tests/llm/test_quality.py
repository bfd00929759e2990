"""Tests for the positive-unlabelled quality classifier, including held-out accuracy."""

import math
import random
import re
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from issuemill.llm import jobs, positive_unlabelled, quality
from issuemill.llm.quality import THRESHOLD, drop_low_quality, score_quality
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan, collect_sorted_tuples


def junk(seed):
    # Synthetic text, deliberately corrupted.
    words = generate_text(seed, 40 + seed % 60).split()
    corrupted_variants = (
        [word.upper() + "!!" for word in words],
        [f"{word} |" for word in words],
        words[:2] * 30,
    )
    return " ".join(corrupted_variants[seed % 3])


def make_corpus(n_good, n_junk):
    good_rows = [(i, generate_text(i, 30 + i % 90)) for i in range(n_good)]
    return good_rows + [(1000 + i, junk(i)) for i in range(n_junk)]


def trusted(spark, ids):
    return create_df(spark, "doc_id bigint", [(doc_id,) for doc_id in ids])


@pytest.mark.parametrize("n_junk", [0, 400])
def test_estimates_prior_and_classifies_without_negative_labels(spark, n_junk):
    docs = documents(spark, make_corpus(400, n_junk))
    scores = score_quality(docs, trusted(spark, range(150))).collect()
    assert scores[0].class_prior == pytest.approx(400 / (400 + n_junk), abs=0.03)
    unlabelled = [row for row in scores if row.doc_id >= 150]
    n_correct = sum(
        (row.score >= THRESHOLD) == (row.doc_id < 1000) for row in unlabelled
    )
    assert n_correct >= 0.98 * len(unlabelled)


@pytest.mark.parametrize(("prior", "is_clamped"), [(0.2, False), (1.0, True)])
def test_risk_gradient_and_clamping_match_reference(spark, prior, is_clamped):
    rng = random.Random(0)
    rows = [(rng.randrange(200, 256), True) for _ in range(20)]
    rows += [(rng.randrange(256), False) for _ in range(80)]

    def mean_score(weights, only_trusted):
        levels = (
            2 * level / 255
            for level, is_trusted in rows
            if is_trusted or not only_trusted
        )
        margins = (
            weights[0] + weights[1] * min(x, 1) + weights[2] * max(x - 1, 0)
            for x in levels
        )
        return fmean(1 / (1 + math.exp(-margin)) for margin in margins)

    def compute_reference_risk(weights):
        negative_risk = mean_score(weights, False) - prior * mean_score(weights, True)
        assert (negative_risk < 0) == is_clamped
        penalty = (2e-5 + 0.1 / 20) * sum(weights**2) / 2
        return prior * (1 - mean_score(weights, True)) + max(negative_risk, 0) + penalty

    profiles = [(bytes([level]), is_trusted) for level, is_trusted in rows]
    profiles_df = spark.createDataFrame(profiles, "profile binary, trusted boolean")
    training_set = positive_unlabelled._TrainingSet(profiles_df, 20, 100)
    weights = np.array([-1.0, 0.5, 2.0])
    risk, step = training_set.risk_step(weights, prior)
    assert risk == pytest.approx(compute_reference_risk(weights))
    assert compute_reference_risk(weights + step / 1000) < risk

    positive_loss, unlabelled_loss = training_set._moments(
        weights, positive_unlabelled._sigmoid_loss
    )
    for gradient, only_trusted in (
        (-positive_loss.gradient, True),
        (unlabelled_loss.gradient, False),
    ):
        perturbed = [
            mean_score(weights + delta, only_trusted) for delta in 1e-7 * np.eye(3)
        ]
        numerical_gradient = (
            np.array(perturbed) - mean_score(weights, only_trusted)
        ) / 1e-7
        assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_edge_case_rows_are_scored_on_text_only(spark):
    rows = (
        make_corpus(100, 30)
        + EDGE_CASE_ROWS
        + [(7000, generate_text(0, 200_000)), (7001, generate_text(0, 30))]
    )
    docs = with_conflicting_columns(documents(spark, rows), "score profile trusted")
    scores = score_quality(docs, trusted(spark, [*range(50), 1, None, 555])).collect()
    assert len(scores) == len(rows)
    assert all(0 <= row.score <= 1 for row in scores)
    scores_by_id = {row.doc_id: row.score for row in scores}
    assert scores_by_id[9001] == pytest.approx(scores_by_id[9002])
    assert scores_by_id[7001] == pytest.approx(scores_by_id[0])


def test_scores_match_design_matrix_predictions(spark):
    rng = np.random.default_rng(0)
    profiles = pa.array(
        [bytes([level, 255 - level, 0]) + rng.bytes(2) for level in range(256)]
    )
    model = positive_unlabelled.AdditiveModel(rng.normal(size=11), prior=0.5)
    profiles_df = spark.createDataFrame(pa.table({"profile": profiles}))
    scores = collect_sorted_tuples(
        profiles_df.select("profile", model.probability(F.col("profile")))
    )
    margins = positive_unlabelled.design_matrix(profiles) @ model.weights
    assert [score for _, score in scores] == pytest.approx(
        1 / (1 + np.exp(-margins)), abs=1e-12
    )


def test_filter_preserves_good_rows_and_profiles_each_text_once(spark, monkeypatch):
    profile_calls = spark.sparkContext.accumulator(0)
    text_profile = quality.text_profile

    def counting_text_profile(text):
        profile_calls.add(int(text != b""))
        return text_profile(text)

    monkeypatch.setattr(quality, "text_profile", counting_text_profile)
    conflicting_columns = "score profile trusted document"
    docs = with_conflicting_columns(
        documents(spark, make_corpus(200, 60)), conflicting_columns
    )
    filtered_df = drop_low_quality(docs, trusted(spark, range(100)))
    assert filtered_df.columns == docs.columns
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(
        docs.where("doc_id < 1000")
    )
    assert profile_calls.value == 260
    assert not re.search("Python|Exchange", get_physical_plan(filtered_df))


def test_rejects_nothing_without_trusted_documents(spark):
    scores_df = score_quality(documents(spark, EDGE_CASE_ROWS), trusted(spark, []))
    assert [row.score for row in scores_df.collect()] == [1.0] * len(EDGE_CASE_ROWS)
    assert score_quality(documents(spark, []), trusted(spark, [1])).count() == 0


def test_job_has_high_recall_on_held_out_fold(spark, data_dir):
    source = str(data_dir / "sf0.01")
    held_out_df = jobs.quality_scores(spark, source).where("held_out")
    assert held_out_df.join(jobs.trusted_documents(spark, source), "doc_id").isEmpty()
    by_label = held_out_df.join(
        jobs.read_table(spark, source, "labels"), "doc_id"
    ).groupBy("quality")
    recalls = by_label.agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    ).collect()
    assert len(recalls) == 2
    assert all(recall >= 0.94 for _, recall in recalls)
