"""HyperMinHash sketches of word shingles (Yu and Weber, 2017).

Each shingle is hashed once into one of ``BUCKETS`` buckets. A bucket's register encodes its minimum
hash like a floating-point number: a leading-zero count plus mantissa bits. Empty buckets are
densified with a flagged copy of another bucket's register, so LSH banding works on short texts.
"""

from __future__ import annotations

from typing import Any

import numpy as np
import xxhash

SHINGLE_WORDS = 5
BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
REGISTER = np.dtype("<u2")
MANTISSA_BITS = 10
MAX_LEADING_ZEROS = 31
DENSIFIED_FLAG = 1 << 15
# Constant from the paper's approximation of the expected number of register collisions.
COLLISION_CONSTANT = 0.169919487159739
ODD_MULTIPLIER = 0x9E3779B97F4A7C15

# Column b holds an independent ranking of the source buckets for densifying bucket b.
_DENSIFICATION_RANKS = (
    np.array(
        [xxhash.xxh3_64_intdigest(b"", seed) for seed in range(BUCKETS**2)], np.uint64
    )
    .reshape(BUCKETS, BUCKETS)
    .argsort(axis=0)
    .astype(np.uint8)
)


def split_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text on ASCII whitespace, lowercasing ASCII letters."""
    return text.lower().split()


def extract_shingles(text: bytes) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of ``SHINGLE_WORDS`` words. A shorter text is one shingle."""
    words = split_words(text)
    shifted = (words[offset:] for offset in range(min(SHINGLE_WORDS, len(words))))
    return set(zip(*shifted, strict=False))


def sketch(text: bytes) -> dict[str, Any]:
    """Return ``n_shingles``, a 128-bit ``digest`` of the shingle set and the sketch ``registers``.

    ``digest`` and ``registers`` are omitted (read as null) if the text has no shingles.
    """
    hashes = shingle_hashes(split_words(text))
    if not len(hashes):
        return {"n_shingles": 0}
    buckets = hashes >> (64 - BUCKET_BITS)
    is_bucket_min = _run_start_mask(buckets)
    nonempty_buckets = buckets[is_bucket_min]
    fractions, exponents = np.frexp(
        (hashes[is_bucket_min] << BUCKET_BITS >> 11 | 1) * 2.0**-53
    )
    leading_zeros = np.minimum(-exponents, MAX_LEADING_ZEROS)
    mantissas = ((2 * fractions - 1) * 2**MANTISSA_BITS).astype(np.int32)
    sparse_registers = (leading_zeros << MANTISSA_BITS | mantissas).astype(REGISTER)
    registers = (
        sparse_registers[_DENSIFICATION_RANKS[nonempty_buckets].argmin(axis=0)]
        | DENSIFIED_FLAG
    )
    registers[nonempty_buckets] = sparse_registers
    return {
        "n_shingles": len(hashes),
        "digest": xxhash.xxh3_128_digest(hashes.tobytes()),
        "registers": registers.tobytes(),
    }


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the collision-corrected Jaccard similarity of one sketch to each of several others.

    Returns the estimates and the number of buckets used for each.
    """
    n_used = BUCKETS - np.count_nonzero(
        other_registers & registers >= DENSIFIED_FLAG, axis=1
    )
    n_matches = np.count_nonzero(
        (other_registers == registers) & (registers < DENSIFIED_FLAG), axis=1
    )
    ratio = other_sizes / size
    collision_rate = (
        COLLISION_CONSTANT * 4 * ratio / (1 + ratio) ** 2 / 2**MANTISSA_BITS
    )
    return n_matches / n_used - collision_rate, n_used


def shingle_hashes(words: list[bytes]) -> np.ndarray:
    """Return the sorted, distinct 64-bit shingle hashes."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    width = min(SHINGLE_WORDS, len(words))
    hashes = word_hashes[: len(words) - width + 1].copy()
    for offset in range(1, width):
        hashes *= ODD_MULTIPLIER
        hashes ^= hashes >> 32
        hashes += word_hashes[offset : offset + len(hashes)]
    hashes.sort()
    return hashes[_run_start_mask(hashes)]


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return is_first
