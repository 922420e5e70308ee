"""SentencePiece BPE encoding and decoding, with merge rounds vectorized over all words in a batch.

The sentencepiece library is used only to load the model. Its token IDs are reproduced exactly: within each
word, the lowest-ranked pair is merged (leftmost on ties) until no pair forms a vocabulary piece.
"""

from __future__ import annotations

import heapq
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from delaylake.llm.arrays import (
    to_list_array,
    is_run_start,
    lengths_to_offsets,
    index_in_run,
    concat_ranges,
)
from delaylake.llm.batches import Columns, with_arrow_columns
from delaylake.llm.words import code_points, strings_from_offsets, concat_utf8

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Each distinct word is encoded once per slice, so slices are larger than for other operators.
_SLICE_BYTES = 2**21
_SLICE_TOKENS = 2**20

# A word may need one merge round per symbol. Longer words use an equivalent O(n log n) heap-based merge.
_MAX_VECTORIZED_WORD_SYMBOLS = 512

_NO_RANK = np.iinfo(np.int32).max


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``token_ids`` for each full ``text``, without BOS or EOS tokens.

    Null or empty texts produce no tokens. Rows are encoded independently, so duplicate rows and empty
    tables need no special handling.
    """
    output_schema = {"token_ids": "array<int>"}
    return with_arrow_columns(
        docs,
        lambda texts: {"token_ids": model.encode(texts)},
        ["text"],
        output_schema,
        _SLICE_BYTES,
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``decoded_text`` for each list of ``token_ids``.

    Null lists, null IDs and control IDs produce no text, and invalid UTF-8 bytes decode to U+FFFD.
    Out-of-vocabulary IDs are treated as the unknown piece.
    """
    output_schema = {"decoded_text": "string"}
    return with_arrow_columns(
        df,
        lambda ids: {"decoded_text": model.decode(ids)},
        ["token_ids"],
        output_schema,
        _SLICE_TOKENS,
    )


def round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single pass through the Python worker."""

    def encode_and_decode(texts: pa.Array) -> Columns:
        ids = model.encode(texts)
        return {"token_ids": ids, "decoded_text": model.decode(ids)}

    return with_arrow_columns(
        docs,
        encode_and_decode,
        ["text"],
        {"token_ids": "array<int>", "decoded_text": "string"},
        _SLICE_BYTES,
    )


class PieceModel:
    """A BPE model with byte fallback and no text normalisation, as used by most language models.

    A *symbol* is a piece ID or, for an out-of-vocabulary character, its code point plus the vocabulary size.
    """

    def __init__(self, model_file: str) -> None:
        processor = SentencePieceProcessor(model_file=model_file)
        self._size = processor.get_piece_size()
        self._unknown = processor.unk_id()
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self._prefix = " " if processor.normalize("x").startswith(SPACE_MARK) else ""
        special_token_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in range(self._size)
            if not any(is_special(piece_id) for is_special in special_token_checks)
        }
        self._learn_merges(
            vocab,
            np.array([processor.get_score(piece_id) for piece_id in range(self._size)]),
        )
        self._learn_surfaces(vocab, processor.decode([self._unknown]))

        test_texts = [*vocab, "  Two  blanks,\ta tab\r\nﬁ ① \U0010fffd "]
        spans_words = any(" " in piece.lstrip(" ") for piece in vocab)
        if spans_words or self.encode(
            pa.array(test_texts)
        ).to_pylist() != processor.encode(test_texts, num_threads=1):
            raise ValueError(
                f"{model_file} is not a BPE model with byte fallback and no normalisation"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token IDs. Each distinct word, including its leading spaces, is encoded once."""
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        texts = pc.if_else(
            pc.equal(texts, ""),
            "",
            pc.binary_join_element_wise(self._prefix, texts, ""),
        )
        data, text_offsets = concat_utf8(texts)
        is_space = np.frombuffer(data, np.uint8) == ord(" ")
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)

        words = strings_from_offsets(data, word_offsets).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[word_offsets.searchsorted(text_offsets)]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text."""
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        flat_ids = id_lists.flatten()
        ids = flat_ids.fill_null(0).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown)
        empty_id = self._size
        replacement_id = self._size + 1
        ids[flat_ids.is_null().to_numpy(zero_copy_only=False)] = empty_id

        # Find invalid UTF-8 by decoding only the byte tokens, with a space for other pieces and between texts.
        byte_values = np.insert(self._byte_values[ids], offsets[1:], ord(" "))
        valid_utf8 = (
            byte_values.tobytes()
            .decode(errors="surrogateescape")
            .encode(errors="replace")
        )
        is_invalid = np.frombuffer(valid_utf8, np.uint8) != byte_values
        ids[np.delete(is_invalid, offsets[1:] + np.arange(len(id_lists)))] = (
            replacement_id
        )

        visible_indices = np.flatnonzero(self._is_visible[ids])
        first_visible = visible_indices.searchsorted(offsets)
        ids[visible_indices[first_visible[:-1][np.diff(first_visible) > 0]]] += len(
            self._is_visible
        )
        data, piece_offsets = concat_utf8(self._surfaces.take(ids))
        return strings_from_offsets(data, piece_offsets[offsets])

    def _learn_merges(self, vocab: dict[str, int], scores: np.ndarray) -> None:
        characters = {
            character: self._size + ord(character)
            for piece in vocab
            for character in piece
        }
        symbols = characters | vocab
        self._characters = pd.Index(
            [ord(character) for character in characters], np.uint32
        )
        self._character_symbols = np.array(
            [symbols[character] for character in characters]
        )
        bigrams = {
            symbols[left] << 32 | symbols[right]
            for piece in vocab
            for left, right in pairwise(piece)
        }
        self._neighbours = pd.Index(sorted(bigrams))

        merges = {
            symbols[piece[:split]] << 32 | symbols[piece[split:]]: piece_id
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        self._pairs = pd.Index(merges.keys())
        self._merged = np.array(list(merges.values()))
        piece_ranks = np.unique(-scores, return_inverse=True)[1]
        # The last entry is a sentinel for pairs with no merge, whose lookup returns index -1.
        self._ranks = np.append(piece_ranks[self._merged], _NO_RANK).astype(np.int32)

        # Pairs of equal rank can merge in one round, unless a merged piece could merge again before the rest.
        self._merges_at_once = np.ones(self._size, bool)
        for operands in np.divmod(self._pairs.to_numpy(), 2**32):
            operands, ranks = (
                operands[is_merged := np.isin(operands, self._merged)],
                self._ranks[:-1][is_merged],
            )
            self._merges_at_once[
                piece_ranks[operands[ranks <= piece_ranks[operands]]]
            ] = False

    def _learn_surfaces(self, vocab: dict[str, int], unknown_text: str) -> None:
        """Build the decode table: bytes for each ID, the empty string and U+FFFD, then their start-of-text forms."""
        surfaces = [b""] * self._size + [b"", "\N{REPLACEMENT CHARACTER}".encode()]
        for byte, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([byte])
        surfaces[self._unknown] = unknown_text.encode()
        leading_surfaces = list(surfaces)
        for piece, piece_id in vocab.items():
            surfaces[piece_id], leading_surfaces[piece_id] = (
                piece.encode(),
                piece.removeprefix(self._prefix).encode(),
            )
        self._surfaces = pa.array(surfaces + leading_surfaces, pa.large_binary())
        self._is_visible = np.array([len(surface) > 0 for surface in surfaces])
        self._byte_values = np.full(len(surfaces), ord(" "), np.uint8)
        self._byte_values[self._byte_ids] = np.arange(256)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        characters, lengths = code_points(words)
        char_indices = self._characters.get_indexer(characters)
        symbols = np.where(
            char_indices >= 0,
            self._character_symbols[char_indices],
            characters + self._size,
        )

        # Merges cannot span a character bigram that appears in no piece, so words are also split there.
        word_offsets = lengths_to_offsets(lengths)
        is_segment_start = np.ones(len(symbols) + 1, bool)
        is_segment_start[1:-1] = (
            self._neighbours.get_indexer(symbols[:-1] << 32 | symbols[1:]) < 0
        )
        is_segment_start[word_offsets] = True
        segment_offsets = np.flatnonzero(is_segment_start)
        segment_lengths = np.diff(segment_offsets)
        is_long = segment_lengths > _MAX_VECTORIZED_WORD_SYMBOLS

        merged = np.full(len(symbols), -1)
        short_positions = np.flatnonzero(~np.repeat(is_long, segment_lengths))
        self._merge_in_rounds(
            symbols[short_positions],
            is_segment_start[short_positions],
            short_positions,
            merged,
        )
        for start, end in zip(
            segment_offsets[:-1][is_long], segment_offsets[1:][is_long], strict=True
        ):
            merged[start:end] = self._merge_by_heap(symbols[start:end].tolist())

        positions = np.flatnonzero(merged >= 0)
        ids, id_offsets = self._with_byte_fallback(merged[positions])
        return to_list_array(ids, id_offsets[positions.searchsorted(word_offsets)])

    def _merge_in_rounds(
        self,
        symbols: np.ndarray,
        is_start: np.ndarray,
        positions: np.ndarray,
        out: np.ndarray,
    ) -> None:
        """Merge within the words delimited by ``is_start``, writing each result to ``out`` at its start position."""
        pairs = np.full(len(symbols), -1)
        stale = np.flatnonzero(~is_start) - 1
        while len(symbols):
            pairs[stale] = self._pairs.get_indexer(
                symbols[stale] << 32 | symbols[stale + 1]
            )
            ranks = self._ranks[pairs]
            word_ids = np.cumsum(is_start, dtype=np.int32) - 1
            min_ranks = np.minimum.reduceat(ranks, np.flatnonzero(is_start))[word_ids]
            is_active = min_ranks != _NO_RANK
            done = np.flatnonzero(~is_active)
            out[positions[done]] = symbols[done]

            to_merge = np.flatnonzero((ranks == min_ranks) & is_active)
            to_merge = to_merge[
                is_run_start(word_ids[to_merge]) | self._merges_at_once[ranks[to_merge]]
            ]
            to_merge = to_merge[
                index_in_run(to_merge - np.arange(len(to_merge))) % 2 == 0
            ]
            symbols[to_merge] = self._merged[pairs[to_merge]]
            pairs[to_merge] = -1
            is_active[to_merge + 1] = False
            is_new = np.zeros(len(symbols), bool)
            is_new[to_merge] = True

            active = np.flatnonzero(is_active)
            symbols, is_start, positions, pairs, is_new = (
                array[active] for array in (symbols, is_start, positions, pairs, is_new)
            )
            stale = np.flatnonzero((is_new[:-1] | is_new[1:]) & ~is_start[1:])

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Return one word's symbols after all merges, with -1 at positions merged into an earlier symbol."""
        next_index = list(range(1, len(symbols) + 1))
        prev_index = list(range(-1, len(symbols)))
        heap: list[tuple[int, int, int, int, int]] = []

        def push_candidate(left: int) -> None:
            if left >= 0 and next_index[left] < len(symbols):
                first = symbols[left]
                second = symbols[next_index[left]]
                if (pair := first << 32 | second) in self._pairs:
                    merge_index = self._pairs.get_loc(pair)
                    heapq.heappush(
                        heap,
                        (
                            int(self._ranks[merge_index]),
                            left,
                            first,
                            second,
                            int(self._merged[merge_index]),
                        ),
                    )

        for position in range(len(symbols)):
            push_candidate(position)
        while heap:
            _, left, first, second, piece_id = heapq.heappop(heap)
            if symbols[left] == first and symbols[right := next_index[left]] == second:
                symbols[left], symbols[right] = piece_id, -1
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_candidate(prev_index[left])
                push_candidate(left)
        return symbols

    def _with_byte_fallback(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return token IDs and per-symbol offsets, expanding out-of-vocabulary characters into UTF-8 byte tokens."""
        oov_indices = np.flatnonzero(symbols >= self._size)
        characters = (symbols[oov_indices] - self._size).astype(np.uint32)
        token_counts = np.ones(len(symbols), np.int64)
        token_counts[oov_indices] = (
            np.searchsorted([0x80, 0x800, 0x10000], characters, "right") + 1
        )
        ids = np.repeat(symbols, token_counts).astype(np.int32)
        offsets = lengths_to_offsets(token_counts)
        utf8_bytes = np.frombuffer(
            characters.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[concat_ranges(offsets[oov_indices], token_counts[oov_indices])] = (
            self._byte_ids[utf8_bytes]
        )
        return ids, offsets
