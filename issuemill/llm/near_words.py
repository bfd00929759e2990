"""Find words at edit distance one, using Gram matrices of their letter counts.

An insertion changes one letter's count by one and a substitution changes two, so the count vectors
of such words have a squared distance of at most two. One matrix product computes these distances
for a block of words, and only pairs that pass this filter are compared letter by letter.

Each initial block holds the words of one length and those one letter longer. If a block is too
large, the *window* that may contain the edit is halved: the edit is in one half, so the words must
match in the other, whose letters extend the blocking key. This loses no pairs and keeps the cost of
the products linear in the vocabulary size. A pair is counted only in the window that contains its
first mismatch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemill.llm.selection import materialize_and_count_keys
from issuemill.llm.tasks import map_whole_groups
from issuemill.sources.scratch import materialize

MAX_BLOCK_WORDS = 1024
TILE_WORDS = 128
MAX_SQUARED_DISTANCE = 2
# Sharing columns and clipping counts causes no false negatives and keeps float32 products exact.
LETTER_COLUMNS = 64
MAX_LETTER_COUNT = 255


def find_similar_words(
    vocabulary: DataFrame, max_block_words: int = MAX_BLOCK_WORDS
) -> DataFrame:
    """Return each ``word`` that has neighbours at edit distance one, with their number ``n_near``.

    ``rival`` is the most frequent neighbour and ``rival_n`` its count. Ties are broken by code
    point order. ``vocabulary`` is a materialized table of distinct, non-empty words with their
    counts ``n``. ``max_block_words`` affects only how the work is split, not the result.
    """
    block_matches = map_whole_groups(
        _blocks(vocabulary, max_block_words),
        "block",
        _compare_in_blocks,
        "word string, n_near bigint, rival string, rival_n bigint",
        order=[F.desc("n"), "word"],
    )
    return block_matches.groupBy("word").agg(
        F.sum("n_near").alias("n_near"),
        F.min_by("rival", F.struct(-F.col("rival_n"), "rival")).alias("rival"),
        F.max("rival_n").alias("rival_n"),
    )


def _block() -> Column:
    """Build the blocking key from the shorter word length and all letters outside the window."""
    suffix = F.right("word", F.col("length") - F.col("end"))
    return F.concat_ws(":", "length", "start", F.left("word", "start"), suffix)


def _blocks(vocabulary: DataFrame, max_block_words: int) -> DataFrame:
    """Return one row per word and block, splitting oversized blocks.

    A block with a one-letter window is not split further, since the alphabet bounds its size.
    """
    start = F.col("start")
    end = F.col("end")
    length = F.length("word")
    members = (
        vocabulary.select(
            "word", "n", F.explode(F.array(length, length - 1)).alias("length")
        )
        .where("length > 0")
        .withColumns({"start": F.lit(0), "end": F.col("length")})
    )
    midpoint = F.shiftright(start + end, 1)
    half_windows = F.stack(F.lit(2), start, midpoint, midpoint, end).alias(
        "start", "end"
    )
    small_blocks = []
    while True:
        keyed = members.withColumn("key", F.xxhash64(_block()))
        sizes = keyed.where(end - start > 1).groupBy("key").count()
        oversized_keys, n_oversized = materialize_and_count_keys(
            sizes.where(F.col("count") > max_block_words).select("key")
        )
        if not n_oversized:
            break
        small_blocks.append(keyed.join(oversized_keys, "key", "left_anti").drop("key"))
        members = materialize(
            keyed.join(oversized_keys, "key").select(
                "word", "n", "length", half_windows
            )
        )
    extra_length = length - F.col("length")
    return reduce(DataFrame.unionByName, small_blocks, members).select(
        _block().alias("block"),
        "word",
        "n",
        F.substring("word", start + 1, end - start + extra_length).alias("window"),
        extra_length.alias("extra"),
        (end == F.col("length")).alias("ends_word"),
    )


def _compare_in_blocks(members: pa.RecordBatch) -> pa.RecordBatch:
    """Count each word's neighbours within its block and select the most frequent one.

    Blocks are sorted by descending frequency, so the first match is the most frequent.
    """
    windows = _WordWindows(members)
    n_near = np.zeros(len(members), np.int64)
    first_match = np.full(len(members), len(members))
    for shorter, other in windows.close_pairs():
        is_match = windows.differ_by_one_edit(shorter, other)
        for words, neighbours in ((shorter, other), (other, shorter)):
            np.add.at(n_near, words[is_match], 1)
            np.minimum.at(first_match, words[is_match], neighbours[is_match])
    matched = np.flatnonzero(n_near)
    top_neighbours = members.select(["word", "n"]).take(first_match[matched])
    columns = [members["word"].take(matched), n_near[matched], *top_neighbours.columns]
    return pa.record_batch(columns, ["word", "n_near", "rival", "rival_n"])


class _WordWindows:
    """Edit windows of the words in a batch of contiguous blocks.

    Letters outside the window are identical within a block, so they can be ignored.
    """

    def __init__(self, members: pa.RecordBatch) -> None:
        concatenated = "".join(members["window"].to_pylist())
        self._codes = np.frombuffer(concatenated.encode("utf-32-le"), np.uint32)
        self._widths = pc.utf8_length(members["window"]).to_numpy().astype(np.int64)
        self._offsets = np.cumsum(self._widths) - self._widths
        self._blocks = members["block"].dictionary_encode().indices.to_numpy()
        self._extra = members["extra"].to_numpy()
        self._ends_word = members["ends_word"].to_numpy(zero_copy_only=False)

    def close_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield same-block index pairs with similar letter counts, per tile, shorter word first."""
        counts = self._letter_counts()
        blocks = self._blocks
        squared_norms = np.einsum("ij,ij->i", counts, counts)
        all_shorter = np.flatnonzero(self._extra == 0)
        for offset in range(0, len(all_shorter), TILE_WORDS):
            tile = all_shorter[offset : offset + TILE_WORDS]
            low, high = np.searchsorted(blocks, [blocks[tile[0]], blocks[tile[-1]] + 1])
            distances = (
                squared_norms[tile, None]
                + squared_norms[low:high]
                - 2 * counts[tile] @ counts[low:high].T
            )
            rows, columns = np.nonzero(
                (distances <= MAX_SQUARED_DISTANCE)
                & (blocks[tile, None] == blocks[low:high])
            )
            shorter, other = tile[rows], low + columns
            is_canonical = (shorter < other) | (self._extra[other] == 1)
            yield shorter[is_canonical], other[is_canonical]

    def differ_by_one_edit(self, shorter: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs one edit apart whose first mismatch is in the window."""
        left = self._offsets[shorter]
        right = self._offsets[other]
        width = self._widths[shorter]
        prefix_len = self._equal_run(left, right, width)
        suffix_start = prefix_len + 1 - self._extra[other]
        suffix_len = width - suffix_start
        in_window = (prefix_len < width) | self._ends_word[shorter]
        return in_window & (
            self._equal_run(left + suffix_start, right + prefix_len + 1, suffix_len)
            == suffix_len
        )

    def _letter_counts(self) -> np.ndarray:
        alphabet, letter_ids = np.unique(self._codes, return_inverse=True)
        n_rows = len(self._widths)
        n_cols = min(len(alphabet), LETTER_COLUMNS)
        flat_indices = (
            np.repeat(np.arange(n_rows), self._widths) * n_cols + letter_ids % n_cols
        )
        counts = np.bincount(flat_indices, minlength=n_rows * n_cols).reshape(
            n_rows, n_cols
        )
        return np.minimum(counts, MAX_LETTER_COUNT).astype(np.float32)

    def _equal_run(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        run_lengths = np.zeros_like(limit)
        active = np.flatnonzero(limit > 0)
        while len(active):
            pos = run_lengths[active]
            active = active[
                self._codes[left[active] + pos] == self._codes[right[active] + pos]
            ]
            run_lengths[active] += 1
            active = active[run_lengths[active] < limit[active]]
        return run_lengths
