"""Document fingerprints that keep a fixed fraction of all shingle hashes, with built-in functions.

Whether a hash is kept depends on the hash alone (FracMinHash; Irber and others, 2022). So a
fingerprint grows with its text, a quotation keeps the same hashes as the book it comes from, and
the union of two fingerprints is the fingerprint of both texts. A sketch of fixed size would hold
next to nothing of the quotation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemill.llm.columns import ascii_lower, let, text_hash
from issuemill.sources.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
HASH_BITS = 63
HEX_DIGITS = 16
# The documents that share a hash, as boilerplate makes them, ask for it in this many parts.
SALTS = 1024


@dataclass(frozen=True)
class Sketcher:
    """Makes and combines fingerprints: sorted arrays of the lowest ``1 / scale`` of all hashes.

    Shingles are runs of ``shingle_words`` words with A to Z lower-cased; a shorter text is one
    shingle. A text with no hash below the threshold keeps its smallest one, so that short texts
    still differ. Fingerprints can be compared only if they come from equal sketchers.
    """

    scale: int = 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.scale < 1 or self.shingle_words < 1:
            raise ValueError("the scale and the words of a shingle must be at least 1")

    @property
    def max_hash(self) -> int:
        """The largest hash below the threshold."""
        return 2**HASH_BITS // self.scale - 1

    def fingerprint(self, text: Column) -> Column:
        """The fingerprint of a whole text; empty if the text is null or has no words."""
        words = F.regexp_extract_all(
            ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD), 0
        )

        def shingle_hashes(by_word: Column) -> Column:
            count = F.greatest(F.size(by_word) - self.shingle_words + 1, F.lit(1))

            def starting_at(first: Column, at: Column) -> Column:
                rest = (
                    F.get(by_word, at + step) for step in range(1, self.shingle_words)
                )
                return F.shiftrightunsigned(F.xxhash64(first, *rest), 64 - HASH_BITS)

            return F.transform(F.slice(by_word, 1, count), starting_at)

        return self.thinned(
            let(F.transform(words, lambda word: F.xxhash64(word)), shingle_hashes)
        )

    def thinned(self, hashes: Column) -> Column:
        """The fingerprint of some hashes, such as those that a smaller ``scale`` has kept."""

        def keep(known: Column) -> Column:
            smallest = F.array_compact(F.array(F.array_min(known)))
            return F.sort_array(F.array_union(self.sample(known), smallest))

        return let(hashes, keep)

    def merged(self, one: Column, other: Column) -> Column:
        """The fingerprint of the shingles of both texts."""
        return self.thinned(F.concat(one, other))

    def sample(self, fingerprint: Column) -> Column:
        """The hashes below the threshold. There is about one per ``scale`` distinct shingles."""
        return F.filter(fingerprint, lambda value: value <= self.max_hash)

    def containment(self, part: Column, whole: Column) -> Column:
        """An unbiased estimate of the share of one text's shingles that another has too.

        It is null if ``part`` has no hash below the threshold.
        """

        def share(sampled: Column) -> Column:
            return F.try_divide(
                F.size(F.array_intersect(sampled, whole)), F.size(sampled)
            )

        return let(self.sample(part), share)


DEFAULT_SKETCHER = Sketcher()


def estimate_similarity(one: Column, other: Column) -> Column:
    """An estimate of two texts' Jaccard similarity; 1 for equal fingerprints, even empty ones."""

    def share(shared: Column) -> Column:
        return F.coalesce(
            F.try_divide(shared, F.size(one) + F.size(other) - shared), F.lit(1.0)
        )

    return let(F.size(F.array_intersect(one, other)), share)


def to_hex(fingerprint: Column) -> Column:
    """A fingerprint as text, with ``HEX_DIGITS`` digits per hash."""
    digits = F.transform(
        fingerprint, lambda value: F.lpad(F.hex(value), HEX_DIGITS, "0")
    )
    return F.array_join(digits, "")


def from_hex(text: Column) -> Column:
    """The fingerprint that :func:`to_hex` has written."""
    digits = F.regexp_extract_all(text, F.lit(f".{{{HEX_DIGITS}}}"), 0)
    return F.transform(digits, lambda value: F.conv(value, 16, 10).cast("bigint"))


def add_fingerprints(
    docs: DataFrame, sketcher: Sketcher = DEFAULT_SKETCHER
) -> DataFrame:
    """Add each text's ``fingerprint``, without a shuffle.

    Null, empty and blank texts get an empty one, and long texts are read whole. Equal texts and
    repeated rows get equal ones. Ids are not read, and other columns pass through, except that one
    named ``fingerprint`` is replaced. An empty table stays empty.
    """
    return docs.withColumn("fingerprint", sketcher.fingerprint(F.col("text")))


def containment_in_corpus(
    docs: DataFrame, corpus: DataFrame, sketcher: Sketcher = DEFAULT_SKETCHER
) -> DataFrame:
    """Per distinct id and text: ``doc_id``, ``n_sampled`` and its ``containment`` in a corpus.

    The corpus's fingerprints are merged into a table of distinct hashes, which may have any size.
    The containment is null where no hash was sampled, as for a null or empty text.
    """
    sample = sketcher.sample(sketcher.fingerprint(F.col("text")))
    asked = materialize(
        docs.select("doc_id", text_hash(), F.explode_outer(sample).alias("hash"))
        .distinct()
        .withColumn("salt", F.pmod(F.xxhash64("doc_id", "text_hash"), SALTS))
    )
    merged = corpus.select(F.explode(sample).alias("hash")).distinct()
    found = asked.select("hash", "salt").distinct().join(merged, "hash", "left_semi")
    return (
        asked.join(found.withColumn("found", F.lit(True)), ["hash", "salt"], "left")
        .groupBy("doc_id", "text_hash")
        .agg(F.count("hash").alias("n_sampled"), F.count("found").alias("n_found"))
        .select(
            "doc_id",
            "n_sampled",
            F.try_divide("n_found", "n_sampled").alias("containment"),
        )
    )
