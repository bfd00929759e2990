"""Count tokens under a unigram vocabulary without materializing token sequences."""

from __future__ import annotations

import functools
import heapq
import math
from collections.abc import Iterator, Mapping
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from issuemill.llm.chunks import read_model, split_into_chunks
from issuemill.llm.columns import text_or_empty
from issuemill.llm.tasks import map_text_slices

# Unigram tokenizers score an unknown character as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10.0
CHUNK_CACHE_SIZE = 1 << 19
MAX_CACHED_CHUNK_LENGTH = 64


class PieceCounter:
    """Viterbi token counter that tracks the best score and its piece count, without backpointers.

    An Aho-Corasick automaton yields matching pieces by end position, longest first. A path is only
    replaced by a strictly better one, so ties go to the longest final piece. Counts match the
    ``tokenizers`` library's Unigram model; sentencepiece's own unigram mode can differ slightly.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool) -> None:
        self._byte_fallback = byte_fallback
        self._alphabet = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown = (1, min(scores.values()) - UNKNOWN_PENALTY)
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()

    @classmethod
    def of(cls, tokenizer: SentencePieceProcessor) -> PieceCounter:
        """Build a counter from the tokenizer's vocabulary, excluding special pieces."""
        piece_ids = range(tokenizer.vocab_size())
        special_checks = (
            tokenizer.is_control,
            tokenizer.is_unknown,
            tokenizer.is_unused,
            tokenizer.is_byte,
        )
        scores = {
            tokenizer.id_to_piece(piece_id): tokenizer.get_score(piece_id)
            for piece_id in piece_ids
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        return cls(scores, byte_fallback=any(map(tokenizer.is_byte, piece_ids)))

    def count(self, text: str) -> int:
        """Return the number of pieces in the best segmentation of a normalized text.

        With byte fallback, an unknown character counts as one token per UTF-8 byte. Without it,
        consecutive unknown characters count as a single token.
        """
        unknown = self._unknown
        matches = self._automaton.iter(text)
        if not self._alphabet.issuperset(text):
            oov_matches = [
                (i, unknown)
                for i, char in enumerate(text)
                if char not in self._alphabet
            ]
            matches = heapq.merge(matches, oov_matches, key=itemgetter(0))
        # Both lists are indexed by a path's end position; index -1 holds the empty path.
        best_scores = [-math.inf] * len(text) + [0.0]
        counts = [0] * (len(text) + 1)
        last_unknown_pos = None
        for end, match in matches:
            length, score = match
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end] = score
                if match is not unknown:
                    counts[end] = counts[end - length] + 1
                elif self._byte_fallback:
                    counts[end] = counts[end - 1] + len(text[end].encode())
                else:
                    counts[end] = counts[end - 1] + (last_unknown_pos != end - 1)
                    last_unknown_pos = end
        return counts[len(text) - 1]


def count_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the length of each text's best unigram segmentation, without a shuffle.

    The pieces, scores and normalization come from a SentencePiece model. A BPE model's pieces are
    also treated as a unigram vocabulary, so the counts differ from those of BPE merging. Null and
    empty texts have zero tokens, and a text without whitespace is processed as a single chunk.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = SentencePieceProcessor(model_proto=broadcast_model.value)
        count = PieceCounter.of(tokenizer).count
        cached_count = functools.lru_cache(CHUNK_CACHE_SIZE)(count)
        for texts in batches:
            chunks, offsets = split_into_chunks(tokenizer, texts)
            encoded = chunks.dictionary_encode()
            counts = [
                (
                    cached_count(chunk)
                    if len(chunk) <= MAX_CACHED_CHUNK_LENGTH
                    else count(chunk)
                )
                for chunk in encoded.dictionary.to_numpy(zero_copy_only=False)
            ]
            cumulative_counts = np.cumsum(
                np.array(counts, np.int64)[encoded.indices.to_numpy()]
            )
            yield pa.array(np.diff(np.r_[0, cumulative_counts][offsets]))

    return docs.withColumn(
        "n_tokens", map_text_slices(text_or_empty(), count_batch_tokens, "bigint")
    )
