"""Detect benchmark contamination: corpus passages that match benchmark questions and answers."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.llm.arrays import (
    to_list_array,
    distinct,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from delaylake.llm.automaton import WordAutomaton
from delaylake.llm.batches import Columns, with_arrow_columns
from delaylake.llm.words import ALPHANUMERIC, Words
from delaylake.operators.frames import union_all
from delaylake.operators.joins import lookup_join
from delaylake.storage.scratch import ScratchSpace, materialize

# In each Python worker, an automaton uses about 50 times as much memory as its benchmark text.
AUTOMATON_TEXT_BYTES = 4 * 2**20

_SCAN_BYTES = 2**21
_SPAN_FIELDS = ("start", "end", "first_word", "n_words")
_OUTPUT_TYPES = {
    "n_words": "bigint",
    "n_hit": "bigint",
    "item_ids": "array<string>",
    "spans": f"array<struct<{', '.join(f'{name}: int' for name in _SPAN_FIELDS)}>>",
}


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window_words: int = 10,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` columns describing benchmark matches in ``text``.

    ``benchmark`` must have an ``item_id`` and the ``text_columns``, such as a question and its answer.
    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased, so
    matching ignores spacing and punctuation. A match is any ``window_words`` consecutive words of an
    item, or the whole item if it is shorter. ``item_ids`` lists the matched items, sorted as strings.
    ``spans`` lists the runs of matched words, with ``start`` and ``end`` as character offsets into the
    original text.

    All windows are compiled into one automaton, and the corpus is scanned once without a shuffle. A
    benchmark larger than ``automaton_text_bytes`` is sharded across several automata, with the same result.

    In both inputs, null and empty texts have no words and long texts are not truncated. An item with a
    null id still matches but is omitted from ``item_ids``; duplicate items count once. Duplicate
    documents are preserved, an empty benchmark matches nothing, and empty ``docs`` returns no rows.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), F.explode(F.array(*text_columns)).alias("text")
    )
    benchmark_bytes = items.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    num_shards = max(1, math.ceil(benchmark_bytes / automaton_text_bytes))

    def scan_shard(df: DataFrame, shard: int, prior_spans) -> DataFrame:
        shard_items = items.filter(
            (F.col("text") != "")
            & (F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard)
        )
        scanner = _BenchmarkScanner(shard_items.distinct().toArrow(), window_words)
        return with_arrow_columns(
            df, scanner.scan, ["text", prior_spans], _OUTPUT_TYPES, _SCAN_BYTES
        )

    null_spans = F.lit(None).cast(_OUTPUT_TYPES["spans"])
    if num_shards == 1:
        return scan_shard(docs, 0, null_spans)

    digest = F.sha2("text", 256).alias("digest")
    with ScratchSpace() as scratch:
        shard_matches = [
            scratch.store(
                scan_shard(docs, shard, null_spans)
                .filter("n_hit > 0")
                .select(digest, "item_ids", "spans")
                .distinct()
            )
            for shard in range(1, num_shards)
        ]
        agg_exprs = (
            F.flatten(F.collect_list(name)).alias(f"earlier_{name}")
            for name in ("item_ids", "spans")
        )
        prior_matches = materialize(
            union_all(shard_matches).groupBy("digest").agg(*agg_exprs)
        )
    joined = lookup_join(
        docs.select(digest, F.struct("*").alias("row")), prior_matches, "digest"
    )
    scanned = scan_shard(
        joined.withColumn("text", F.col("row.text")), 0, "earlier_spans"
    ).withColumn(
        "item_ids",
        F.sort_array(
            F.array_union("item_ids", F.coalesce("earlier_item_ids", "item_ids"))
        ),
    )
    return scanned.select(
        F.col("row").dropFields(*_OUTPUT_TYPES).alias("row"), *_OUTPUT_TYPES
    ).select("row.*", *_OUTPUT_TYPES)


class _BenchmarkScanner:
    """Matches texts against an automaton of benchmark word windows and maps matches back to their items."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        words = Words.find(items["text"].combine_chunks(), ALPHANUMERIC, lower=True)
        word_counts = words.counts
        window_counts = np.maximum(
            word_counts - window_words + 1, np.minimum(word_counts, 1)
        )
        lengths = np.repeat(np.minimum(word_counts, window_words), window_counts)
        self._automaton = WordAutomaton(
            words.hashes(), concat_ranges(words.offsets[:-1], window_counts), lengths
        )

        self._item_ids = items["item_id"].unique().drop_null().sort()
        item_indices = np.repeat(
            pc.index_in(items["item_id"], self._item_ids).fill_null(-1).to_numpy(),
            window_counts,
        )
        self._state_items = distinct(
            (self._automaton.pattern_states << 32 | item_indices)[item_indices >= 0]
        )

    def scan(self, texts: pa.Array, prior_spans: pa.Array) -> Columns:
        words = Words.find(texts, ALPHANUMERIC, lower=True)
        last_word_indices, states = self._automaton.find(words.hashes(), words.offsets)
        row_indices = words.offsets.searchsorted(last_word_indices, "right") - 1

        flat_spans = prior_spans.flatten()
        prior_row_indices = parent_indices(
            pc.list_value_length(prior_spans).fill_null(0).to_numpy()
        )
        prior_starts = (
            words.offsets[prior_row_indices] + flat_spans.field("first_word").to_numpy()
        )
        starts = np.concatenate(
            [
                last_word_indices + 1 - self._automaton.match_lengths[states],
                prior_starts,
            ]
        )
        ends = np.concatenate(
            [
                last_word_indices + 1,
                prior_starts + flat_spans.field("n_words").to_numpy(),
            ]
        )
        num_boundaries = len(words.starts) + 1
        is_matched = (
            np.cumsum(
                np.bincount(starts, minlength=num_boundaries)
                - np.bincount(ends, minlength=num_boundaries)
            )[:-1]
            > 0
        )
        return {
            "n_words": words.counts,
            "n_hit": segment_sums(is_matched, words.offsets),
            "item_ids": self._items(row_indices, states, len(texts)),
            "spans": _matched_spans(words, is_matched),
        }

    def _items(
        self, row_indices: np.ndarray, states: np.ndarray, num_rows: int
    ) -> pa.Array:
        row_indices, states = np.divmod(distinct(row_indices << 32 | states), 2**32)
        starts, ends = self._state_items.searchsorted(
            [states << 32, (states + 1) << 32]
        )
        item_indices = self._state_items[concat_ranges(starts, ends - starts)] % 2**32
        row_indices, item_indices = np.divmod(
            distinct(np.repeat(row_indices, ends - starts) << 32 | item_indices), 2**32
        )
        return to_list_array(
            self._item_ids.take(item_indices),
            lengths_to_offsets(np.bincount(row_indices, minlength=num_rows)),
        )


def _matched_spans(words: Words, is_matched: np.ndarray) -> pa.Array:
    """Return the runs of matched words in each text, with character offsets into the original text."""
    matched_indices = np.flatnonzero(is_matched)
    row_indices = words.offsets.searchsorted(matched_indices, "right") - 1
    # Adding the row index creates a gap at each text boundary, so a run never spans two texts.
    run_starts = np.flatnonzero(np.diff(matched_indices + row_indices, prepend=-2) > 1)
    row_indices = row_indices[run_starts]
    first_word_indices = matched_indices[run_starts]
    lengths = np.diff(run_starts, append=len(matched_indices))
    continuation_bytes = np.flatnonzero(
        np.frombuffer(words.data, np.uint8) >> 6 == 0b10
    )

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - continuation_bytes.searchsorted(byte_offsets)

    text_starts = to_char_offsets(words.text_offsets[row_indices])
    fields = (
        to_char_offsets(words.starts[first_word_indices]) - text_starts,
        to_char_offsets(words.ends[first_word_indices + lengths - 1]) - text_starts,
        first_word_indices - words.offsets[row_indices],
        lengths,
    )
    spans = pa.StructArray.from_arrays(fields, _SPAN_FIELDS)
    return to_list_array(
        spans, lengths_to_offsets(np.bincount(row_indices, minlength=len(words.counts)))
    )
