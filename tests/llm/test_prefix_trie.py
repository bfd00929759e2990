"""Tests for the conversation trie against a pure-Python reference. All turns are synthetic."""

import math
import random
import re
from collections import defaultdict
from unittest import mock

import pytest

from issuemill.llm import centroids
from issuemill.llm.prefix_trie import PrefixTrie, number_turns, build_prefix_trie
from issuemill.operators import groups
from tests.llm.corpora import sort_rows, with_conflicting_columns
from tests.llm.test_chats import make_turn_rows, create_turns_df
from tests.support import create_df, settings, collect_sorted_tuples

METRIC_COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens".split()
)


def build_reference_trie(chats):
    """Compute the metrics for each prefix of conversations given as (role, text) tuples."""
    conv_ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, chat in chats.items():
        for depth in range(len(chat) + 1):
            conv_ids_by_prefix[chat[:depth]].append(conv_id)
            if depth:
                children[chat[: depth - 1]].add(chat[:depth])
    metrics = {}
    for prefix in sorted(conv_ids_by_prefix, key=len, reverse=True):
        child_metrics = [metrics[child] for child in children[prefix]]
        n_words = len(re.findall("[^ \t-\r]+", prefix[-1][1])) if prefix else 0
        metrics[prefix] = (
            min(conv_ids_by_prefix[prefix]),
            len(prefix),
            min(conv_ids_by_prefix[prefix[:-1]]) if prefix else None,
            len(conv_ids_by_prefix[prefix]),
            len(child_metrics),
            sum(child[5] for child in child_metrics) or 1,
            sum(child[6] for child in child_metrics)
            + (len(conv_ids_by_prefix[prefix]) - 1) * n_words,
        )
    return metrics


def check(spark, texts_by_id, max_task_nodes):
    rows = [
        turn
        for conv_id, texts in texts_by_id.items()
        for turn in make_turn_rows(conv_id, texts)
    ]
    chats = {
        conv_id: tuple(turn[2:] for turn in make_turn_rows(conv_id, texts))
        for conv_id, texts in texts_by_id.items()
    }
    with mock.patch.object(centroids, "_split", wraps=centroids._split) as split_spy:
        trie = PrefixTrie.of(
            number_turns(create_turns_df(spark, rows)), max_task_nodes=max_task_nodes
        )
    assert collect_sorted_tuples(trie.nodes.select(METRIC_COLUMNS)) == sort_rows(
        build_reference_trie(chats).values()
    )
    return split_spy.call_count


@pytest.mark.parametrize("max_task_nodes", [12, 10_000])
def test_highly_branched_trie_matches_reference_with_and_without_splitting(
    spark, max_task_nodes
):
    rng = random.Random(0)
    texts = ["a", "b b", "c\tc c"]
    chats = {
        n * 7 - 50: rng.choices(texts, [6, 2, 1], k=rng.randint(1, 9))
        for n in range(300)
    }
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        n_passes = check(spark, chats, max_task_nodes)
    assert (n_passes > 0) == (max_task_nodes == 12)


def test_deep_unbalanced_trie_splits_in_logarithmic_passes(spark, monkeypatch):
    monkeypatch.setattr(groups, "MIN_BLOCK_ROWS", 50)
    monkeypatch.setattr(centroids, "STRETCH", 64)
    shared_turns = [f"step {i}" for i in range(1000)]
    chats = {n: [*shared_turns[: 1000 - 170 * n], "aside"] for n in range(6)}
    assert (
        check(spark, chats, 200) <= math.log2(sum(map(len, chats.values())) / 200) + 1
    )


def test_trie_with_shared_first_turn_splits_in_one_pass(spark):
    assert (
        check(spark, {n: ["be kind", f"question {n}", "yes"] for n in range(2000)}, 50)
        == 1
    )


def test_handles_nulls_ties_duplicates_and_long_turns(spark):
    long_text = "word " * 200_000
    rows = [
        (1, 0, "user", f"{long_text}b"),
        (1, 0, "user", f"{long_text}a"),
        (1, None, None, None),
        (2, 5, "", ""),
        (2, 6, "user", f"{long_text}a"),
        (2, 6, "user", f"{long_text}a"),
        (3, 0, "", "user"),
        (3, 0, "user", ""),
        (None, 0, "user", "lost"),
    ]
    turns_df = with_conflicting_columns(
        create_turns_df(spark, rows), "node depth digest count slot tie path"
    )
    trie = build_prefix_trie(turns_df)
    assert collect_sorted_tuples(
        trie.with_texts(turns_df).select(*METRIC_COLUMNS, "role", "text")
    ) == [
        (1, 0, None, 3, 2, 3, 200_001, None, None),
        (1, 1, 1, 2, 1, 2, 200_001, "", ""),
        (1, 2, 1, 2, 2, 2, 200_001, "user", f"{long_text}a"),
        (1, 3, 1, 1, 0, 1, 0, "user", f"{long_text}b"),
        (2, 3, 1, 1, 0, 1, 0, "user", f"{long_text}a"),
        (3, 1, 1, 1, 1, 1, 0, "", "user"),
        (3, 2, 3, 1, 0, 1, 0, "user", ""),
    ]
    end_depths_df = trie.ends.join(trie.nodes.select("node", "depth"), "node").drop(
        "node"
    )
    assert collect_sorted_tuples(end_depths_df) == [(1, 3), (2, 3), (3, 2)]


def test_empty_tables_and_conversations_without_turns(spark):
    empty_df = number_turns(create_turns_df(spark, []))
    assert PrefixTrie.of(empty_df).nodes.collect() == []
    root_only_trie = PrefixTrie.of(
        empty_df, create_df(spark, "conv_id bigint", [(4,), (4,), (9,), (None,)])
    )
    assert collect_sorted_tuples(root_only_trie.nodes.select(METRIC_COLUMNS)) == [
        (4, 0, None, 2, 0, 1, 0)
    ]
    assert collect_sorted_tuples(root_only_trie.ends.select("conv_id")) == [(4,), (9,)]
