"""Text tokenization, sentence splitting, chunking and feature hashing."""

from __future__ import annotations

from hashlib import md5

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from delaylake.functions.vectors import (
    DIMENSIONS,
    sliced_udf,
    to_arrays,
    normalize_rows,
)

WORD_PATTERN = r"[\p{L}\p{N}]+"
_SENTENCE_BREAK = r"(?<=[.!?])\s+"
_ASCII_WHITE_SPACE = " \t\n\x0b\f\r"

# Hashing this many words takes under 10 MB; a slice of long texts can contain millions of words.
_SLICE_WORDS = 2**15


def tokenize_words(text: Column) -> Column:
    """Lowercase the text and extract its alphanumeric tokens."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def sentences(text: Column) -> Column:
    """Split the text into non-empty sentences on whitespace that follows '.', '!' or '?'."""
    trimmed = F.btrim(text, F.lit(_ASCII_WHITE_SPACE))
    return F.array_remove(F.split(trimmed, _SENTENCE_BREAK), "")


def chunk_text(text: Column, max_chars: int) -> Column:
    """Split the text into non-blank chunks of at most ``max_chars``, on whitespace where possible."""
    chunk_pattern = rf"(?s).{{1,{max_chars}}}(?:(?<=\s)|\z)|.{{{max_chars}}}"
    return F.filter(
        F.regexp_extract_all(text, F.lit(chunk_pattern), 0),
        lambda chunk: chunk.rlike(r"\S"),
    )


def equals_phrase(text: Column, phrase: str) -> Column:
    """Check whether the trimmed, lowercased text equals ``phrase``, which must be lowercase."""
    return F.lower(F.trim(text)) == phrase


def hashed_word_vector(text: Column) -> Column:
    """Embed the text as a unit vector of signed word counts (feature hashing).

    The first 32 bits of a word's MD5 determine its index and the next bit its sign, so a vector depends
    only on its own text and is identical in batch and streaming jobs. Text without words returns a
    zero vector, and null returns null.
    """
    return sliced_udf(_hashed_vectors, "array<float>")(tokenize_words(text))


def _hashed_vectors(texts: pa.Array) -> pa.Array:
    """Vectorize a slice of token lists, hashing ``_SLICE_WORDS`` tokens at a time to bound memory use."""
    tokens = pc.list_flatten(texts)
    end_offsets = np.cumsum(pc.list_value_length(texts).fill_null(0).to_numpy())
    counts = np.zeros((len(texts), DIMENSIONS))
    for start in range(0, len(tokens), _SLICE_WORDS):
        feature_indices, signs = _hash_indices_and_signs(
            tokens.slice(start, _SLICE_WORDS)
        )
        row_indices = np.searchsorted(
            end_offsets, np.arange(start, start + len(feature_indices)), side="right"
        )
        np.add.at(counts, (row_indices, feature_indices), signs)
    return to_arrays(normalize_rows(counts).astype(np.float32), nulls=texts.is_null())


def _hash_indices_and_signs(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature index and sign of each token. Each distinct token is hashed once."""
    encoded = tokens.dictionary_encode()
    digests = (
        md5(token.encode(), usedforsecurity=False)
        for token in encoded.dictionary.to_pylist()
    )
    digest_parts = np.frombuffer(
        b"".join(digest.digest() for digest in digests), ">u4"
    ).reshape(-1, 4)
    feature_indices = digest_parts[:, 0] % DIMENSIONS
    signs = np.where(digest_parts[:, 1] < 2**31, 1.0, -1.0)
    token_ids = encoded.indices.to_numpy()
    return feature_indices[token_ids], signs[token_ids]
