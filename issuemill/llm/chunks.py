"""Load SentencePiece models and pre-tokenize text into chunks that no piece can cross.

A chunk is a run of whitespace markers followed by a word.
"""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

WORD_BOUNDARY_MARKER = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"


def read_model(path: str | None = None) -> bytes:
    """Read a serialized model, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    Only the driver needs the file. Raises ``ValueError`` if pieces can cross word boundaries.
    """
    model = Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL).read_bytes()
    tokenizer = SentencePieceProcessor(model_proto=model)
    pieces = tokenizer.id_to_piece(list(range(tokenizer.vocab_size())))
    if WORD_BOUNDARY_MARKER not in pieces or any(
        WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER) for piece in pieces
    ):
        raise ValueError(
            "the model has pieces that cross whitespace, so words cannot be cut apart"
        )
    return model


def split_into_chunks(
    tokenizer: SentencePieceProcessor, texts: pa.Array
) -> tuple[pa.StringArray, np.ndarray]:
    """Normalize and split texts, returning a flat chunk array and per-text offsets into it."""
    normalized = [
        tokenizer.normalize(text) or b"" for text in texts.cast(pa.binary()).to_pylist()
    ]
    text_offsets = np.cumsum([0, *map(len, normalized)])
    concatenated = b"".join(normalized)
    data = np.frombuffer(concatenated, np.uint8)
    marker = WORD_BOUNDARY_MARKER.encode()
    marker_offsets = np.flatnonzero(data == marker[0])
    marker_offsets = marker_offsets[
        (data[marker_offsets + 1] == marker[1])
        & (data[marker_offsets + 2] == marker[2])
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        marker_offsets[np.diff(marker_offsets, prepend=-1 - len(marker)) > len(marker)]
    ] = True
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(concatenated)
    )
    return chunks, np.searchsorted(chunk_offsets, text_offsets)
