"""Tests for the corpus jobs and pipeline, run on directories of Parquet tables."""

import hashlib

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from issuemill.llm import jobs, jobs_sql
from tests.llm import test_pii, test_secret_scan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_quality import make_corpus
from tests.llm.test_tokens import TOKENIZER
from tests.support import create_arrow_table, assert_matches_sql

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "n_chars": "bigint",
        "score": "string",
    },
    "labels": {"doc_id": "bigint", "quality": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def read_texts_by_id(spark, source):
    return dict(
        jobs.read_table(spark, source, "documents").select("doc_id", "text").collect()
    )


def write_corpus(output_dir, documents=(), **tables):
    tables["documents"] = [(doc_id, text, None, "own") for doc_id, text in documents]
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture
def source(data_dir):
    return str(data_dir / "sf0.01")


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.contamination_report, jobs_sql.CONTAMINATION_REPORT),
        (jobs.near_duplicate_report, jobs_sql.NEAR_DUPLICATE_REPORT),
        (jobs.formatted_chats, jobs_sql.FORMATTED_CHATS),
    ],
    ids=["contamination", "near_duplicates", "chats"],
)
def test_job_matches_reference_sql(spark, source, job, sql):
    assert_matches_sql(job(spark, source), source, sql)


@pytest.mark.parametrize(
    ("job", "plain"),
    [(jobs.personal_data_report, test_pii), (jobs.secret_report, test_secret_scan)],
)
def test_span_report_counts_and_digests_match_reference_rules(
    spark, source, job, plain
):
    texts_by_id = read_texts_by_id(spark, source)
    rows = job(spark, source).collect()
    assert len(rows) == len(texts_by_id)
    for row in rows:
        spans = sorted(
            plain.ruled_spans(texts_by_id[row.doc_id]), key=lambda span: span[1]
        )
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row.base_sha256 == sha256(",".join(formatted_spans))
        assert set(formatted_spans) <= set(row.spans.split(","))
        for kind in plain.RULES:
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)


def test_round_trip_digests_match_tokenizer(spark, source):
    texts_by_id = read_texts_by_id(spark, source)
    for doc_id, *actual in jobs.sentence_piece_round_trip(spark, source).collect():
        token_ids = TOKENIZER.encode(texts_by_id.pop(doc_id))
        assert actual == [
            len(token_ids),
            sha256(",".join(map(str, token_ids))),
            sha256(TOKENIZER.decode(token_ids)),
        ]
    assert not texts_by_id


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The email address, password and benchmark item are synthetic.
    sensitive_text = f"{generate_text(500, 80)} ann@example.org secret: opensesame"
    benchmark_text = generate_text(501, 15)
    injected_rows = [
        (2000, generate_text(80, 111)),
        (2001, f"{generate_text(502, 70)} {benchmark_text}"),
        (2002, sensitive_text),
    ]
    corpus_dir = write_corpus(
        tmp_path,
        make_corpus(300, 60) + injected_rows + [(2002, sensitive_text)],
        labels=[(doc_id, 1) for doc_id in range(200)] + [(1000, 0), (None, None)],
        benchmark=[(1, benchmark_text)],
    )
    rows = sorted(corpus_pipeline.run(spark, corpus_dir).collect())
    assert [row.doc_id for row in rows] == [*range(300), 2002]
    assert rows[-1].text == f"{generate_text(500, 80)} [EMAIL] [ASSIGN]"
    for row in rows:
        assert row.ids == TOKENIZER.encode(row.text)
        assert (row.n_chars, row.score) == (len(row.text), "own")


@pytest.mark.parametrize(
    "rows",
    [[], [*EDGE_CASE_ROWS, (1, generate_text(0, 100_000))]],
    ids=["empty", "odd"],
)
def test_pipeline_keeps_one_copy_of_each_edge_case_row(spark, tmp_path, rows):
    actual = corpus_pipeline.run(spark, write_corpus(tmp_path, rows)).collect()
    assert len(actual) == len(set(rows))
    assert {(row.doc_id, row.text) for row in actual} == set(rows)
    assert all(row.n_tokens == len(TOKENIZER.encode(row.text or "")) for row in actual)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_conflicting_column_names(spark, tmp_path, name, stage):
    column_names = "ids n_tokens score profile node text_hash hits secrets personal_data slice rows bucket"
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), column_names)
    actual = stage(spark, docs_df, write_corpus(tmp_path)).collect()
    assert {(row.doc_id, row.text) for row in actual} == set(EDGE_CASE_ROWS)
    preserved_columns = (
        column_names.split()[2:] if name == "sentence_pieces" else column_names.split()
    )
    assert all(row[column] == column for row in actual for column in preserved_columns)
