"""Vectorized word tokenization and hashing over UTF-8 bytes."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from delaylake.llm.arrays import (
    GOLDEN_GAMMA,
    is_run_start,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_PREFIX_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def byte_classes(*patterns: bytes) -> bytes:
    """Build a lookup table from each byte to the 1-based index of its first matching pattern, or 0 if none match."""

    def classify_byte(byte: bytes) -> int:
        return next(
            (
                class_id
                for class_id, pattern in enumerate(patterns, 1)
                if re.match(pattern, byte)
            ),
            0,
        )

    return bytes(classify_byte(bytes([value])) for value in range(256))


NON_SPACE = byte_classes(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_classes(rb"[0-9A-Za-z\x80-\xFF]")


def classify_bytes(data: bytes, class_table: bytes) -> np.ndarray:
    """Map each byte to its class using a 256-byte lookup table."""
    return np.frombuffer(data.translate(class_table), np.uint8)


def concat_utf8(texts: pa.Array, ending: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts, each followed by ``ending``, and their offsets. Nulls are treated as empty."""
    binary = pa.large_binary()
    texts = texts.cast(binary).fill_null(b"")
    if ending:
        texts = pc.binary_join_element_wise(
            texts, pa.scalar(b"", binary), pa.scalar(ending, binary)
        )
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the character count of each text."""
    characters = np.frombuffer(
        concat_utf8(texts)[0].decode().encode("utf-32-le"), np.uint32
    )
    return characters, pc.utf8_length(texts).fill_null(0).to_numpy().astype(np.int64)


def strings_from_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from a byte buffer and 64-bit offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]``, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))

    def read_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return uint64_view[positions] & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]

    lengths = ends - starts
    hashes = read_blocks(starts, lengths) + lengths.view(np.uint64) * GOLDEN_GAMMA
    long_spans = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, extra_block_counts)
    offsets = concat_ranges(1, extra_block_counts) << 3
    np.add.at(
        hashes,
        span_ids,
        mix64(
            read_blocks(starts[span_ids] + offsets, lengths[span_ids] - offsets)
            + mix64(offsets)
        ),
    )
    return mix64(hashes)


def window_hashes(
    word_hashes: np.ndarray,
    word_counts: np.ndarray,
    width: int,
    short_as_one: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every n-gram of ``width`` words and the n-gram count of each text.

    With ``short_as_one``, a text with at least one word but fewer than ``width`` yields a single n-gram.
    """
    padded_offsets = lengths_to_offsets(word_counts + width - 1)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = word_hashes
    combined = padded[:-width].copy()
    for shift in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += padded[shift : shift - width]
    ngram_counts = np.maximum(
        word_counts - width + 1, np.minimum(word_counts, int(short_as_one))
    )
    return (
        mix64(combined[concat_ranges(padded_offsets[:-1], ngram_counts)]),
        ngram_counts,
    )


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as spans of ``data``, a buffer of newline-terminated texts."""

    data: bytes
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def find(cls, texts: pa.Array, class_table: bytes, lower: bool = False) -> Words:
        """Split texts into words: maximal runs of bytes of the same nonzero class. ``lower`` affects only ASCII."""
        data, text_offsets = concat_utf8(texts, ending=b"\n")
        class_ids = classify_bytes(data, class_table)
        run_starts = np.flatnonzero(is_run_start(class_ids))
        word_runs = np.flatnonzero(class_ids[run_starts])
        starts = run_starts[word_runs]
        ends = run_starts[word_runs + 1]
        return cls(
            data.lower() if lower else data,
            text_offsets,
            starts,
            ends,
            starts.searchsorted(text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)
