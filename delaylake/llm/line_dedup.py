"""Removing lines that repeat, exactly or nearly, anywhere in a corpus.

Candidates come from banded MinHash signatures of character shingles. The signatures use one
permutation with the densification of Shrivastava, "Optimal Densification for Fast and Accurate
Minwise Hashing" (2017), so a line costs one hash per character however long the signature is.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.functions.columns import let, optimization_barrier
from delaylake.llm.arrays import (
    to_list_array,
    segment_unique,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from delaylake.llm.batches import Columns, with_arrow_columns
from delaylake.llm.buckets import BlockingKeys
from delaylake.llm.linking import Candidates, TaskLimits, fingerprint
from delaylake.llm.words import code_points, window_hashes
from delaylake.operators.joins import broadcast_if_small
from delaylake.storage.scratch import ScratchSpace, materialize

_BLANKS = " \t\r"
_EMPTY = np.iinfo(np.uint32).max

# The golden ratio in 32 bits, and the multipliers of the MurmurHash3 finaliser.
_STEP, *_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)


@dataclass(frozen=True)
class MinHash:
    """Lines are similar if the Jaccard similarity of their character shingles reaches ``threshold``.

    With the default bands, a pair at the threshold is compared with a probability of 99.8%, and one
    at 0.9 is missed once in eight million times. Chance meetings of unrelated lines grow with the
    square of the corpus and cost time only. Beyond some tens of millions of lines, keep them rare
    with :meth:`with_longer_bands`: one more row for each fivefold growth.
    """

    threshold: float = 0.8
    shingle_chars: int = 5
    bands: int = 21
    band_rows: int = 6

    def recall(self, similarity: float) -> float:
        """The probability that two lines of this similarity agree in some band."""
        return 1 - (1 - similarity**self.band_rows) ** self.bands

    def with_longer_bands(self, band_rows: int) -> MinHash:
        """More selective bands, and as many of them as it takes to keep the recall at the threshold."""
        longer = replace(self, band_rows=band_rows)
        while longer.recall(self.threshold) < self.recall(self.threshold):
            longer = replace(longer, bands=longer.bands + 1)
        return longer

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        characters, lengths = code_points(texts)
        return segment_unique(
            *window_hashes(
                mix64(characters), lengths, self.shingle_chars, short_as_one=True
            )
        )

    def keys(self, texts: pa.Array) -> BlockingKeys:
        """One key per band. A line shorter than a shingle is similar only to its copies and needs none."""
        rows, signatures = self.signatures(texts)
        weights = mix64(np.arange(self._bins)) | 1
        keys = mix64(
            (signatures * weights)
            .reshape(-1, self.band_rows, self.bands)
            .sum(axis=1)
            .ravel()
        )
        return BlockingKeys(np.repeat(rows, self.bands), keys, np.ones(len(keys), bool))

    def sketches(self, texts: pa.Array) -> Columns:
        """One bit of each signature value, as in Li and König, "b-Bit Minwise Hashing" (2010)."""
        rows, signatures = self.signatures(texts)
        longs = math.ceil(self._bins / 64)
        bits = np.zeros((len(texts), 64 * longs), bool)
        bits[rows, : self._bins] = (
            signatures * (mix64(np.arange(self._bins)) | 1).astype(np.uint32) >> 31
        )
        return {
            "sketch": to_list_array(
                np.packbits(bits).view(np.int64), longs * np.arange(len(texts) + 1)
            )
        }

    @property
    def sketch_tolerance(self) -> int:
        """Seven standard deviations more bits than sketches differ in at the threshold."""
        chance = (1 - self.threshold) / 2
        return math.ceil(
            self._bins * chance + 7 * math.sqrt(self._bins * chance * (1 - chance))
        )

    def signatures(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The rows that have a whole shingle, and for each the least hash in every bin."""
        characters, lengths = code_points(texts)
        hashes = self._shingle_hashes(characters)
        slots = np.repeat(np.arange(len(lengths)) * self._bins, lengths)
        slots += (hashes >> 16) * np.uint32(self._bins) >> 16
        unfinished = np.minimum(lengths, self.shingle_chars - 1)
        hashes[
            concat_ranges(lengths_to_offsets(lengths)[1:] - unfinished, unfinished)
        ] = _EMPTY

        least = np.full(len(lengths) * self._bins, _EMPTY, np.uint32)
        np.minimum.at(least, slots, hashes)
        rows = np.flatnonzero(lengths >= self.shingle_chars)
        return rows, self._densified(least.reshape(-1, self._bins)[rows])

    @property
    def _bins(self) -> int:
        return self.bands * self.band_rows

    @cached_property
    def _donors(self) -> np.ndarray:
        """For each attempt and bin, the bin to borrow from: a fixed random order of all bins."""
        return np.argsort(
            mix64(np.arange(self._bins**2)).reshape(self._bins, self._bins), axis=0
        )

    def _shingle_hashes(self, characters: np.ndarray) -> np.ndarray:
        hashes = characters.copy()
        for step in range(1, self.shingle_chars):
            hashes *= _STEP
            hashes[:-step] += characters[step:]
        for multiplier in _MULTIPLIERS:
            hashes ^= hashes >> 15
            hashes *= multiplier
        return hashes

    def _densified(self, sparse: np.ndarray) -> np.ndarray:
        values, dense = sparse.ravel(), sparse.flatten()
        empty = np.flatnonzero(values == _EMPTY)
        bins = empty % self._bins
        for donors in self._donors:
            if not len(empty):
                break
            dense[empty] = borrowed = values[empty - bins + donors[bins]]
            left = np.flatnonzero(borrowed == _EMPTY)
            empty, bins = empty[left], bins[left]
        return dense.reshape(sparse.shape)


def dedup_lines(
    docs: DataFrame, method: MinHash = MinHash(), limits: TaskLimits = TaskLimits()
) -> DataFrame:
    """Keep one line of each class of similar lines: the first, by ``doc_id`` and then line number.

    Rewrites ``text`` and adds ``n_lines``, its non-blank lines before, and ``removed_lines``, the line
    numbers from 0. Lines end at a line feed and are compared whole, without surrounding blanks. Every
    link is verified exactly, so a line goes only if a chain of similar lines leads to one that stays.

    Blank lines always stay. A null text stays null and has no lines; a text that loses all lines
    becomes empty. Rows that repeat both ``doc_id`` and text are one document and get the same result.
    A null ``doc_id`` comes first, texts that share one are ordered by hash, and no rows give no rows.
    """
    document = F.struct("doc_id", F.xxhash64("text").alias("text"))
    lines = (
        # Pinned, or the whole text would be hashed again for each of its lines.
        docs.select(optimization_barrier(document).alias("document"), "text")
        .select("document", F.posexplode(F.split("text", "\n")).alias("number", "text"))
        .withColumn("text", _trim_line(F.col("text")))
        .filter(F.col("text") != "")
    )
    with ScratchSpace() as scratch:
        place = F.struct("document.*", "number").alias("place")
        sketched = with_arrow_columns(
            lines, method.sketches, ["text"], {"sketch": "array<bigint>"}
        )
        occurrences = scratch.store(
            sketched.select(place, *fingerprint("text"), "sketch")
        )
        key_count = occurrences.count() * method.bands
        removals = materialize(
            Candidates(
                occurrences,
                lines,
                method,
                key_count,
                scratch,
                limits,
                method.sketch_tolerance,
            )
            .firsts()
            .filter(F.col("place") != F.col("first"))
            .groupBy(F.struct("place.doc_id", "place.text").alias("document"))
            .agg(F.sort_array(F.collect_set("place.number")).alias("numbers"))
        )
    removed_count = removals.agg(F.zeroifnull(F.sum(F.size("numbers")))).first()[0]
    rows = docs.select(document.alias("document"), F.struct("*").alias("row"))
    removed = F.coalesce("numbers", F.array().cast("array<int>"))
    return (
        rows.join(broadcast_if_small(removals, removed_count), "document", "left")
        .select(F.col("row").withField("removed_lines", removed).alias("row"))
        .select("row.*")
        .withColumn("n_lines", _line_count(F.col("text")))
        .withColumn("text", _remove_lines(F.col("text"), F.col("removed_lines")))
    )


def _trim_line(line: Column) -> Column:
    """Trimming by a set of characters decodes the whole line, so it is left to the lines that need it."""
    is_padded = reduce(
        or_,
        (test(blank) for blank in _BLANKS for test in (line.startswith, line.endswith)),
    )
    return F.when(is_padded, F.btrim(line, F.lit(_BLANKS))).otherwise(line)


def _line_count(text: Column) -> Column:
    filled = F.filter(F.split(text, "\n"), lambda line: _trim_line(line) != "")
    return F.zeroifnull(F.array_size(filled)).cast("long")


def _remove_lines(text: Column, numbers: Column) -> Column:
    def remaining(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers)
        return F.array_join(F.transform(kept, lambda number: lines[number]), "\n")

    return F.when(F.size(numbers) == 0, text).otherwise(
        let(F.split(text, "\n"), remaining)
    )
