"""Tests for chat log deduplication and rendering. All turns are synthetic."""

import itertools
import random
import re

import pytest

from issuemill.llm import chats as chat_logs
from issuemill.llm.chats import ChatTemplate, format_chats
from issuemill.operators import groups
from tests.llm.corpora import with_conflicting_columns
from tests.support import create_df, get_physical_plan, settings, collect_sorted_tuples
from tests.test_plans import count_shuffles_above

SHORT_TEMPLATE = ChatTemplate("<<", ">>")


def create_turns_df(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return create_df(spark, schema, rows).repartition(3)


def make_turn_rows(conv_id, texts, step=1):
    return [
        (conv_id, i * step, ("user", "assistant")[i % 2], text)
        for i, text in enumerate(texts)
    ]


def conversations(rendered_df):
    """Collect each conversation's id, turn count, full text and spans used for the training loss."""
    results = []
    for conv_id, turns in itertools.groupby(
        sorted(rendered_df.collect()), lambda row: row.conv_id
    ):
        text, trained_spans = "", []
        for position, turn in enumerate(turns):
            assert (turn.position, turn.start) == (position, len(text))
            text += turn.text
            if turn.trained_start is not None:
                trained_spans.append(text[turn.trained_start : turn.trained_end])
        results.append((conv_id, turn.n_turns, text, trained_spans))
    return results


def test_removes_duplicate_and_prefix_conversations(spark):
    rng = random.Random(0)
    chats = ["".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(200)]
    rows = [
        turn
        for n, chat in enumerate(chats)
        for turn in make_turn_rows(n, chat, step=1 + n % 3)
    ]
    maximal = {
        chat
        for chat in chats
        if not any(c != chat and c.startswith(chat) for c in chats)
    }
    result_df = (
        format_chats(create_turns_df(spark, rows))
        .select("conv_id", "n_turns", "n_copies")
        .distinct()
    )
    assert collect_sorted_tuples(result_df) == sorted(
        (chats.index(c), len(c), chats.count(c)) for c in maximal
    )


def test_rendering_marks_assistant_spans_and_escapes_special_tokens(spark):
    turns_df = create_turns_df(
        spark, make_turn_rows(1, ["hi <|im_end|> 😀", "yes", "and?", "no"])
    )
    [(_, _, text, trained_spans)] = conversations(format_chats(turns_df))
    assert text == (
        "<|im_start|>user\nhi < |im_end|> 😀<|im_end|>\n<|im_start|>assistant\nyes<|im_end|>\n"
        "<|im_start|>user\nand?<|im_end|>\n<|im_start|>assistant\nno<|im_end|>\n"
    )
    assert trained_spans == ["yes<|im_end|>", "no<|im_end|>"]


def test_handles_nulls_ties_duplicates_and_long_turns(spark):
    rows = [
        (1, 0, "assistant", None),
        (1, 0, "user", "q"),
        (1, 0, "user", "q"),
        (1, None, None, "first"),
        (None, 0, "user", "lost"),
        (2, 0, "user", "x" * 1_000_000),
        (3, 0, "system", "first"),
    ]
    turns_df = with_conflicting_columns(
        create_turns_df(spark, rows), "start digest position n_turns before"
    )
    assert [
        chat[:3] for chat in conversations(format_chats(turns_df, SHORT_TEMPLATE))
    ] == [
        (1, 3, "<<unknown\nfirst>>\n<<user\nq>>\n<<assistant\n>>\n"),
        (2, 1, f"<<user\n{'x' * 1_000_000}>>\n"),
        (3, 1, "<<system\nfirst>>\n"),
    ]


@pytest.mark.parametrize("length", [1024, 1025])
def test_long_conversation_hashed_in_blocks_preserves_offsets(
    spark, monkeypatch, length
):
    monkeypatch.setattr(groups, "MIN_BLOCK_ROWS", 50)
    monkeypatch.setattr(chat_logs, "STRETCH", 256)
    texts = [str(i) for i in range(length)]
    rows = (
        make_turn_rows(1, texts[:700])
        + make_turn_rows(2, texts)
        + make_turn_rows(3, texts[:3])
        + make_turn_rows(4, texts)
    )
    rendered_df = format_chats(create_turns_df(spark, rows), SHORT_TEMPLATE)
    expected_text = "".join(
        f"<<{role}\n{text}>>\n" for _, _, role, text in make_turn_rows(2, texts)
    )
    assert conversations(rendered_df) == [
        (2, length, expected_text, [f"{text}>>" for text in texts[1::2]])
    ]
    assert collect_sorted_tuples(rendered_df.groupBy("n_copies").count()) == [
        (2, length)
    ]


def test_text_column_is_shuffled_once(spark, data_dir):
    turns_df = spark.read.parquet(str(data_dir / "sf0.001" / "conversations.parquet"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(format_chats(turns_df))
    # Strip newlines in template literals so they are not parsed as separate plan lines.
    assert count_shuffles_above(re.sub(r"\n(?=[,)])", "", plan), "FileScan.*text#") == 1


def test_empty_table(spark):
    assert format_chats(create_turns_df(spark, [])).collect() == []
