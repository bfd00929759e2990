"""Tests for token counts and SentencePiece encoding against the tokenizer libraries."""

import dataclasses
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from issuemill.llm import sentence_pieces
from issuemill.llm.chunks import read_model
from issuemill.llm.sentence_pieces import ChunkTable, decode
from issuemill.llm.token_counts import PieceCounter, count_tokens
from issuemill.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, workers_without_the_package

MODEL = read_model()
TOKENIZER = SentencePieceProcessor(model_proto=MODEL)
# Serialized protobuf fields that set the model type to unigram and add the piece "a▁b".
UNIGRAM_MODEL_OVERRIDE = b"\x12\x02\x18\x01"
CROSS_WORD_PIECE = b"\x0a\x07\x0a\x05" + "a▁b".encode()


def make_edge_case_rows():
    rng = random.Random(0)
    parts = [
        " ",
        " ",
        "   ",
        "▁",
        "\n",
        "\r",
        "\t",
        "the",
        "ing",
        "é",
        "😀",
        "ꙮ",
        "12",
        "–",
        "\ufffd",
    ]
    mixed_texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(300)]
    long_texts = [generate_text(1, 100_000), "ab" * 20_000, " " * 5000]
    return [*enumerate(mixed_texts + long_texts), *EDGE_CASE_ROWS]


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(
        st.text("abc", min_size=1, max_size=4), st.integers(-3, -1), min_size=1
    ),
    st.text("abcé", max_size=25),
)
def test_counts_match_unigram_tokenizer_for_ties_and_unknown_characters(scores, text):
    vocabulary = [
        ("<unk>", 0.0),
        *((piece, float(score)) for piece, score in scores.items()),
    ]
    expected = len(Unigram(vocabulary, 0, False).tokenize(text))
    assert PieceCounter(scores, byte_fallback=False).count(text) == expected


def test_tie_break_prefers_longest_last_piece_over_fewer_pieces():
    scores = {"a": -1, "b": -1, "c": -9, "d": -1, "abc": -2, "cd": -1}
    assert PieceCounter(scores, byte_fallback=False).count("abcd") == 3


def test_word_token_counts_match_sentencepiece_in_unigram_mode():
    unigram = SentencePieceProcessor(model_proto=MODEL + UNIGRAM_MODEL_OVERRIDE)
    counter = PieceCounter.of(TOKENIZER)
    for word in generate_text(2, 3000).split():
        assert counter.count(f"▁{word}") == len(unigram.encode(word))


def test_document_token_counts_match_unigram_tokenizer(spark):
    pieces = [
        (TOKENIZER.id_to_piece(n), TOKENIZER.get_score(n))
        for n in range(len(TOKENIZER))
    ]
    unigram = Unigram(pieces, 0, True)
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(documents(spark, rows), "n_tokens chunk")
    results = count_tokens(docs).collect()
    assert len(results) == len(rows)
    for row in results:
        assert row.n_tokens == len(
            unigram.tokenize(TOKENIZER.normalize(row.text or ""))
        )
        assert row.chunk == "chunk"


@pytest.mark.parametrize("max_bytes", [0, 2000, 1 << 20])
def test_round_trip_matches_sentencepiece_for_any_chunk_table_size(spark, max_bytes):
    rows = [*make_edge_case_rows(), (8000, "<s> </s> <unk> <0x41>")]
    docs = with_conflicting_columns(documents(spark, rows), "ids decoded chunk uses")
    table = ChunkTable.of(docs, max_bytes=max_bytes)
    assert (len(table.entries.value) > 0) == (max_bytes > 0)
    assert table.entries.value.nbytes <= max_bytes
    results = table.round_trip(docs).collect()
    assert len(results) == len(rows)
    for row in results:
        assert row.ids == TOKENIZER.encode(row.text or "")
        assert row.decoded == TOKENIZER.decode(row.ids)
        assert row.uses == "uses"


def test_each_distinct_chunk_is_segmented_once_when_broadcast_limit_is_exceeded(
    spark, monkeypatch
):
    n_segmented = spark.sparkContext.accumulator(0)

    class CountingTokenizer(sentence_pieces._LazyTokenizer):
        def segment(self, chunks):
            n_segmented.add(len(chunks))
            return super().segment(chunks)

    monkeypatch.setattr(sentence_pieces, "SLICE_BYTES", 5000)
    monkeypatch.setattr(sentence_pieces, "BUCKET_BYTES", 20_000)
    words = generate_text(0, 20_000).split()
    rows = [
        (n, " ".join(random.Random(n % 70).choices(words, k=500))) for n in range(100)
    ]
    docs = materialize(documents(spark, rows))
    table = ChunkTable.of(docs, max_bytes=2000)
    counting_table = dataclasses.replace(
        table, codec=CountingTokenizer(table.codec.model)
    )
    assert all(
        row.ids == TOKENIZER.encode(row.text)
        for row in counting_table.encode(docs).collect()
    )
    distinct_words = {word for _, text in rows for word in text.split()}
    assert 0 < len(table.entries.value) < len(distinct_words) / 100
    assert len(table.entries.value) + n_segmented.value == len(distinct_words)


def test_encoding_handles_nondeterministic_row_order(spark):
    random_sort_key = F.udf(
        lambda: random.SystemRandom().random(), "double"
    ).asNondeterministic()
    docs = documents(
        spark, ((n, generate_text(n, 9)) for n in range(60))
    ).sortWithinPartitions(random_sort_key())
    results = ChunkTable.of(docs).encode(docs).collect()
    assert sorted(row.doc_id for row in results) == list(range(60))
    assert all(row.ids == TOKENIZER.encode(row.text) for row in results)


def test_encode_then_decode_restores_text_without_extra_shuffles(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet"))
    decoded_df = decode(ChunkTable.of(docs).encode(docs))
    assert all(row.decoded == row.text for row in decoded_df.collect())
    # One exchange each for the packed texts, the chunk lookup requests and their responses.
    assert get_physical_plan(decoded_df).count("Exchange") == 3


def test_missing_ids_decode_to_empty_string(spark):
    token_id = TOKENIZER.piece_to_id("▁the")
    df = spark.createDataFrame(
        [(None,), ([],), ([None, token_id],)], "ids array<bigint>"
    )
    assert [row.decoded for row in decode(df).collect()] == ["", "", "the"]


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert count_tokens(docs).collect() == []
    with workers_without_the_package():
        assert ChunkTable.of(docs).round_trip(docs).collect() == []


def test_rejects_model_with_cross_word_pieces(tmp_path):
    (tmp_path / "crossing.model").write_bytes(MODEL + CROSS_WORD_PIECE)
    with pytest.raises(ValueError, match="cross whitespace"):
        read_model(str(tmp_path / "crossing.model"))
