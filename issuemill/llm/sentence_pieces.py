"""SentencePiece encoding and decoding. Encoding uses a lookup table of distinct chunks.

Pieces never cross chunk boundaries, so a text's ids are the concatenation of its chunks' ids. Each
distinct chunk in the corpus is segmented once, and its ids are joined back by position:

1. The most frequent chunks, up to a size limit, are segmented first and broadcast.
2. Each slice of texts hash-partitions its remaining distinct chunks into buckets. A bucket receives
   all requests for its chunks, segments each chunk once, and returns the ids.
3. Responses are cogrouped with their slice. The texts are shuffled only once, as compressed blocks.

Slices with identical texts get different keys and request each chunk only once, avoiding hot keys.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from issuemill.llm.chunks import read_model, split_into_chunks
from issuemill.llm.tasks import ROWS_PER_BATCH, map_text_slices, text_slices
from issuemill.session import task_count
from issuemill.sources.scratch import materialize_and_measure

MAX_BROADCAST_BYTES = 16 << 20
# Chunks, their positions and their ids use many times more memory than the source texts.
SLICE_BYTES = 2 << 20
BUCKET_BYTES, BUCKETS_PER_TASK = 2 << 20, 16
ZSTD_LEVEL = 3
IDS = pa.list_(pa.int32())
ENTRY = pa.schema({"chunk": pa.string(), "ids": IDS})
# Appending this to a serialized model disables its character map, dummy prefix and whitespace
# trimming. All three were already applied to the text that the chunks came from.
NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

# Each message between a slice and a bucket holds many concatenated chunks or their ids.
_REQUEST = "slice binary, bucket bigint, chunks string, lengths array<int>"
_ANSWER = "slice binary, bucket bigint, ids binary, lengths array<int>"
_BYTE_HASHES = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)


@dataclass(frozen=True)
class ChunkTable:
    """Broadcast ``entries`` and bucket count for a corpus. Encoding matches the model exactly.

    Null and empty texts have no ids. No BOS or EOS ids are added, and sampling is disabled. Long
    texts and duplicate rows are encoded normally, and other columns pass through.
    """

    codec: _LazyTokenizer
    entries: Broadcast
    buckets: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        model_path: str | None = None,
        max_bytes: int = MAX_BROADCAST_BYTES,
    ) -> ChunkTable:
        """Build the table for a corpus. ``max_bytes`` only affects which chunks are broadcast."""
        sc = docs.sparkSession.sparkContext
        codec = _LazyTokenizer(sc.broadcast(read_model(model_path)))

        def segment(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(codec.segment, slices)

        counts, metrics = materialize_and_measure(
            _count_chunks(docs, codec), bytes="sum(bytes)"
        )
        ids = map_text_slices(F.col("chunk"), segment, "array<int>", SLICE_BYTES)
        entries = (
            _select_frequent_chunks(counts, max_bytes).withColumn("ids", ids).toArrow()
        )
        n_buckets = math.ceil((metrics["bytes"] or 1) / BUCKET_BYTES)
        return cls(codec, sc.broadcast(entries.cast(ENTRY).combine_chunks()), n_buckets)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add an ``ids`` column with each text's token ids."""
        return self._join(docs, "ids array<int>")

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Add ``ids`` and their ``decoded`` text in one step, to check for lossy encoding."""
        return self._join(docs, "ids array<int>, decoded string")

    def _join(self, docs: DataFrame, added_ddl: str) -> DataFrame:
        """Join token ids to ``docs``, which is read twice: for requests and for serialization.

        If the row order differs on the second read, as it may after a shuffle, a slice receives no
        responses and falls back to segmenting its chunks locally. The ids are the same.
        """
        added = StructType.fromDDL(added_ddl)
        docs = docs.drop(*added.names)
        lookup = _ChunkLookup(self.codec, self.entries, self.buckets)

        def encode_slice(serialized: pa.Table, responses: pa.Table) -> pa.Table:
            if not len(serialized):
                return pa.table({})
            rows = pa.ipc.open_stream(
                serialized["rows"][0].as_buffer()
            ).read_next_batch()
            ids = _ChunkedSlice(lookup, rows).ids(responses.sort_by("bucket"))
            decoded = [lookup.codec.decode(ids)] if "decoded" in added.names else []
            return pa.table(
                [*rows.columns, ids, *decoded], [*rows.column_names, *added.names]
            )

        def handle_requests(requests: pa.Table) -> pa.Table:
            return lookup.answer(requests)

        def group_by_key(rows: DataFrame, key: str) -> GroupedData:
            n_partitions = max(
                task_count(rows.sparkSession), self.buckets // BUCKETS_PER_TASK
            )
            return rows.repartition(n_partitions, key).groupBy(key)

        requests = group_by_key(docs.mapInArrow(lookup.requests, _REQUEST), "bucket")
        responses = group_by_key(
            requests.applyInArrow(handle_requests, _ANSWER), "slice"
        )
        slices = group_by_key(
            docs.mapInArrow(_serialize_slices, "slice binary, rows binary"), "slice"
        )
        return slices.cogroup(responses).applyInArrow(
            encode_slice, StructType([*docs.schema, *added])
        )


def decode(rows: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``ids`` into ``decoded``. Null ids are skipped; no ids yield an empty string."""
    codec = _LazyTokenizer(
        rows.sparkSession.sparkContext.broadcast(read_model(model_path))
    )

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(codec.decode, batches)

    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>")
    return rows.withColumn("decoded", F.arrow_udf(decode_batches, "string")(ids))


@dataclass
class _LazyTokenizer:
    """A serialized model that each task loads on first use."""

    model: Broadcast

    @cached_property
    def tokenizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model.value)

    @property
    def id_type(self) -> np.dtype:
        """The smallest dtype that can hold every token id."""
        return np.min_scalar_type(self.tokenizer.vocab_size())

    @cached_property
    def _segmenter(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model.value + NO_NORMALIZATION)

    def segment(self, chunks: pa.Array) -> pa.ListArray:
        id_batches = [pa.array([], IDS)]
        for start in range(0, len(chunks), ROWS_PER_BATCH):
            batch = (
                chunks[start : start + ROWS_PER_BATCH]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            id_batches.append(
                pa.array(self._segmenter.encode(batch, num_threads=1), IDS)
            )
        return pa.concat_arrays(id_batches)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        sequences = np.split(ids.values.to_numpy(), ids.offsets.to_numpy())[1:-1]
        decoded = [self.tokenizer.decode(seq) if len(seq) else "" for seq in sequences]
        return pa.array(decoded, pa.string())


@dataclass(frozen=True)
class _ChunkLookup:
    """The part of a :class:`ChunkTable` that is serialized and sent to executors."""

    codec: _LazyTokenizer
    entries: Broadcast
    buckets: int

    def requests(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slice_key, rows in _iter_keyed_slices(batches):
            chunked = _ChunkedSlice(self, rows)
            buckets, starts = np.unique(chunked.wanted_buckets, return_index=True)
            bounds = np.append(starts, len(chunked.wanted))
            yield pa.record_batch(
                {
                    "slice": pa.repeat(slice_key, len(buckets)),
                    "bucket": buckets,
                    "chunks": pc.binary_join(
                        pa.ListArray.from_arrays(bounds, chunked.wanted), ""
                    ),
                    "lengths": pa.ListArray.from_arrays(
                        bounds, pc.binary_length(chunked.wanted)
                    ),
                }
            )

    def answer(self, requests: pa.Table) -> pa.Table:
        lengths = requests["lengths"].combine_chunks()
        offsets = _offsets(lengths.flatten())
        content = pa.py_buffer("".join(requests["chunks"].to_pylist()).encode())
        chunks = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), content
        )
        encoded = chunks.dictionary_encode()
        ids = self.codec.segment(encoded.dictionary).take(encoded.indices)
        bounds = _offsets(lengths.value_lengths())
        downcast_ids = ids.values.to_numpy().astype(self.codec.id_type)
        split_points = ids.offsets.to_numpy()[bounds[1:-1]]
        return pa.table(
            {
                "slice": requests["slice"],
                "bucket": requests["bucket"],
                "ids": [
                    part.tobytes() for part in np.split(downcast_ids, split_points)
                ],
                "lengths": pa.ListArray.from_arrays(bounds, ids.value_lengths()),
            }
        )


class _ChunkedSlice:
    """Texts as dictionary-encoded chunks. ``wanted`` holds non-broadcast chunks in bucket order."""

    def __init__(self, table: _ChunkLookup, rows: pa.RecordBatch) -> None:
        self._codec = table.codec
        entries = table.entries.value
        chunks, self._bounds = split_into_chunks(
            self._codec.tokenizer, _get_texts(rows)
        )
        encoded = chunks.dictionary_encode()
        # Use the entries as the probe side, so the broadcast table needs no index.
        indices = pc.index_in(entries["chunk"], value_set=encoded.dictionary)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(encoded.dictionary)), hits)
        buckets = _hashes(encoded.dictionary.take(misses)) % table.buckets
        bucket_order = np.argsort(buckets, kind="stable")

        self.wanted = encoded.dictionary.take(misses[bucket_order])
        self.wanted_buckets = buckets[bucket_order]
        self._known_ids = entries["ids"].filter(indices.is_valid()).chunks
        self._positions = np.argsort(np.concatenate([hits, misses[bucket_order]]))[
            encoded.indices
        ]

    def ids(self, responses: pa.Table) -> pa.ListArray:
        if len(responses):
            ids = np.frombuffer(
                b"".join(responses["ids"].to_pylist()), self._codec.id_type
            )
            offsets = _offsets(responses["lengths"].combine_chunks().flatten())
            resolved_ids = pa.ListArray.from_arrays(offsets, ids.astype(np.int32))
        else:
            resolved_ids = self._codec.segment(self.wanted)
        ordered_ids = pa.concat_arrays([*self._known_ids, resolved_ids]).take(
            self._positions
        )
        return pa.ListArray.from_arrays(
            ordered_ids.offsets.take(self._bounds), ordered_ids.values
        )


def _get_texts(rows: pa.RecordBatch) -> pa.Array:
    return rows["text"].fill_null("")


def _offsets(lengths: pa.Array) -> np.ndarray:
    return np.append(0, np.cumsum(lengths.to_numpy())).astype(np.int32)


def _hashes(chunks: pa.StringArray) -> np.ndarray:
    offsets = _offsets(pc.binary_length(chunks))
    content = np.frombuffer(chunks.buffers()[2], np.uint8, offsets[-1])
    return np.add.reduceat(_BYTE_HASHES[content], offsets[:-1], dtype=np.uint32).astype(
        np.int64
    )


def _iter_keyed_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[bytes, pa.RecordBatch]]:
    """Yield slices of consecutive rows, each keyed by a hash of its position and its texts."""
    seeds = itertools.count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        start = 0
        for texts in text_slices([_get_texts(batch)], SLICE_BYTES):
            digests = b"".join(
                map(xxhash.xxh3_128_digest, texts.cast(pa.binary()).to_pylist())
            )
            yield xxhash.xxh3_128_digest(digests, next(seeds)), batch[
                start : start + len(texts)
            ]
            start += len(texts)


def _serialize_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(
        compression=pa.Codec("zstd", ZSTD_LEVEL), use_threads=False
    )
    for slice_key, rows in _iter_keyed_slices(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
            writer.write_batch(rows)
        yield pa.record_batch(
            {"slice": [slice_key], "rows": [sink.getvalue().to_pybytes()]}
        )


def _count_chunks(docs: DataFrame, codec: _LazyTokenizer) -> DataFrame:
    """Count the ``uses`` of chunks that repeat within a slice, as all frequent chunks do.

    The null-chunk row holds the ``bytes`` that slices would request if nothing were broadcast.
    """

    def count_in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(map(_get_texts, batches), SLICE_BYTES):
            all_chunks, _ = split_into_chunks(codec.tokenizer, texts)
            chunks, freqs = all_chunks.value_counts().flatten()
            counts = pa.record_batch(
                {
                    "chunk": chunks,
                    "uses": freqs,
                    "bytes": pa.nulls(len(freqs), pa.int64()),
                }
            )
            yield counts.filter(pc.greater(freqs, 1))
            yield pa.RecordBatch.from_pylist([{"bytes": chunks.nbytes}], counts.schema)

    return (
        docs.select("text")
        .mapInArrow(count_in_slices, "chunk string, uses bigint, bytes bigint")
        .groupBy("chunk")
        .agg(F.sum("uses").alias("uses"), F.sum("bytes").alias("bytes"))
    )


def _select_frequent_chunks(counts: DataFrame, max_bytes: int) -> DataFrame:
    """Greedily fill ``max_bytes`` with chunks by descending frequency level (256 levels max)."""
    counts = counts.where("chunk IS NOT NULL")
    level_col = F.floor(4 * F.log2("uses"))
    # Each chunk needs at most one 4-byte id per byte of text, plus two offsets.
    size = 5 * F.octet_length("chunk").cast("bigint") + 8
    selected_levels, total_bytes = [], 0
    for level, nbytes in sorted(
        counts.groupBy(level_col).agg(F.sum(size)).collect(), reverse=True
    ):
        if total_bytes + nbytes <= max_bytes:
            selected_levels.append(level)
            total_bytes += nbytes
    return counts.where(level_col.isin(selected_levels)).select("chunk")
