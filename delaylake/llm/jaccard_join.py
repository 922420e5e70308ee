"""Exact Jaccard similarity self-join on word shingles, using partition-based filtering.

Follows Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins"
(2015). Similar sets differ in at most d shingles, where d depends on their sizes. Each set is
hash-partitioned into segments, and each segment gets an allowance of 0, 1 or 2, summing to d + 1.
By the pigeonhole principle, two similar sets differ by less than the allowance in some segment, so
their subsets in that segment are either equal or one deletion apart. Every allocation finds all
similar pairs; the lowest-cost allocation also produces few false positives.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.llm.arrays import (
    hash_to_bucket,
    segment_unique,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from delaylake.llm.batches import with_arrow_columns, compute_histogram
from delaylake.llm.buckets import BlockingKeys
from delaylake.llm.linking import Candidates, TaskLimits, as_fraction, fingerprint
from delaylake.llm.words import NON_SPACE, Words, window_hashes
from delaylake.operators.joins import broadcast_if_small, lookup_join
from delaylake.storage.scratch import ScratchSpace, materialize

# Maximum set size of each size band. All sets in a band use the same segment partitioning.
_BAND_UPPER_BOUNDS = np.array(sorted({math.ceil(1.5**step) for step in range(56)}))

# Assumed selectivity of each shingle in a subset, for counts below the sketch's noise floor.
_RARITY_PER_SHINGLE = 0.25


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the similarity join.

    Documents match if the Jaccard similarity of their shingles (``shingle_words`` words each) is at
    least ``threshold``. Text is split on ASCII whitespace, and only A-Z are lowercased.
    ``sketch_cells`` and ``limits`` affect performance only.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_cells: int = 2**21
    limits: TaskLimits = TaskLimits()


class SimilarDocuments(NamedTuple):
    """All similar pairs of distinct texts, and the mapping from documents to their representatives."""

    pairs: DataFrame
    members: DataFrame


def find_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component.

    A text shorter than one shingle counts as a single shingle. Null or blank texts have no shingles
    and never match. Long texts are not truncated. Duplicate rows produce duplicate results, a null
    ``doc_id`` matches normally but sorts last, and empty input produces empty output.
    """
    with ScratchSpace() as scratch:
        component_id = F.col("first.doc_id").alias("component_id")
        return materialize(
            _assign_components(docs, settings, scratch).select(
                "place.doc_id", "n_shingles", component_id
            )
        )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component from :func:`find_near_duplicates`.

    All columns are preserved. If several rows share that ``doc_id`` and text, only one is kept. Rows
    with null or blank text never match, so all of them are kept.
    """
    with ScratchSpace() as scratch:
        key_counts = (
            _assign_components(docs, settings, scratch)
            .filter(_has_words())
            .groupBy("place", "first")
            .count()
        )
        is_representative = (F.col("place") == F.col("first")).alias("stays")
        duplicate_keys = materialize(
            key_counts.filter(~is_representative | (F.col("count") > 1)).select(
                "place", is_representative
            )
        )
    keyed_docs = docs.select(_doc_sort_key(), F.struct("*").alias("row"))
    unique_docs = keyed_docs.join(
        broadcast_if_small(duplicate_keys), "place", "left_anti"
    )
    representative_keys = duplicate_keys.filter("stays")
    if count := representative_keys.count():
        representatives = keyed_docs.join(
            broadcast_if_small(representative_keys, count), "place", "left_semi"
        ).dropDuplicates(["place"])
        unique_docs = unique_docs.union(representatives)
    return unique_docs.select("row.*")


def find_similar_documents(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> SimilarDocuments:
    """Run the full similarity join without expanding exact duplicates.

    Each distinct text is represented by its smallest ``doc_id``. ``pairs`` contains ``left_id``,
    ``right_id`` and ``jaccard`` for representatives. ``members`` contains each row's ``doc_id``,
    ``representative_id`` and ``n_links``, the number of other rows it matches. Edge cases are handled
    as in :func:`find_near_duplicates`.

    A cluster of n distinct near-duplicates yields about n * n / 2 pairs; computing only the connected
    components avoids that cost.
    """
    with ScratchSpace() as scratch:
        occurrences, candidates = _generate_candidates(docs, settings, scratch)
        occurrences = occurrences.withColumn("text", F.struct("item", "check"))
        distinct_texts = scratch.store(
            occurrences.groupBy("text").agg(F.min("place.doc_id"), F.count("*"))
        )
        pairs = scratch.store(
            candidates.similar_pairs()
            .join(distinct_texts.toDF("one", "one_id", "one_copies"), "one")
            .join(distinct_texts.toDF("other", "other_id", "other_copies"), "other")
        )
        id_columns = F.least("one_id", "other_id").alias("left_id"), F.greatest(
            "one_id", "other_id"
        ).alias("right_id")
        match_counts = (
            pairs.select(F.col("one").alias("text"), "other_copies")
            .union(pairs.select("other", "one_copies"))
            .groupBy("text")
            .agg(F.sum("other_copies").alias("partners"))
        )
        n_links = F.when(
            _has_words(), F.col("copies") - 1 + F.zeroifnull("partners")
        ).otherwise(0)
        text_stats = distinct_texts.toDF("text", "representative_id", "copies").join(
            match_counts, "text", "left"
        )
        members = lookup_join(occurrences, text_stats, "text").withColumn(
            "n_links", n_links
        )
        return SimilarDocuments(
            materialize(pairs.select(*id_columns, "jaccard")),
            materialize(members.select("place.doc_id", "representative_id", "n_links")),
        )


def _doc_sort_key() -> Column:
    """Build a sort key that orders by ``doc_id``, nulls last, and breaks ties by text hash."""
    return F.struct(
        F.isnull("doc_id").alias("is_null"), "doc_id", F.xxhash64("text").alias("text")
    ).alias("place")


def _has_words() -> Column:
    return F.col("n_shingles") > 0


def _assign_components(
    docs: DataFrame, settings: JoinSettings, scratch: ScratchSpace
) -> DataFrame:
    """Return each row's sort key (``place``), ``n_shingles`` and its component's minimum sort key (``first``)."""
    occurrences, candidates = _generate_candidates(docs, settings, scratch)
    joined = lookup_join(occurrences, candidates.firsts().distinct(), "place")
    return joined.select(
        "place", "n_shingles", F.coalesce("first", "place").alias("first")
    )


def _generate_candidates(
    docs: DataFrame, settings: JoinSettings, scratch: ScratchSpace
) -> tuple[DataFrame, Candidates]:
    """Return each row's sort key, set size and fingerprint, and the candidates from the lowest-cost allocation."""
    docs = docs.select("doc_id", "text")
    similarity = _PigeonholeSimilarity(settings.threshold, settings.shingle_words)
    docs_with_sizes = with_arrow_columns(
        docs,
        lambda texts: {"n_shingles": similarity.sets(texts)[1]},
        ["text"],
        {"n_shingles": "bigint"},
    )
    occurrences = scratch.store(
        docs_with_sizes.select(_doc_sort_key(), "n_shingles", *fingerprint("text"))
    )

    num_buckets = settings.sketch_cells
    counts = compute_histogram(
        docs,
        lambda texts: hash_to_bucket(similarity.segments(texts).listed(), num_buckets),
        num_buckets,
    )
    noise_floor = counts.mean() + 4 * math.sqrt(counts.mean())
    similarity_with_stats = replace(
        similarity, list_lengths=np.maximum(counts - noise_floor, 0).astype(np.float32)
    )
    non_blank = occurrences.filter(_has_words())
    return occurrences, Candidates(
        non_blank,
        docs,
        similarity_with_stats,
        int(counts.sum()),
        scratch,
        settings.limits,
    )


@dataclass(frozen=True)
class _Segments:
    """Shingle sets partitioned into segments.

    A *visit* is a (set, size band) pair, for the set's own band or a lower one that may contain matches.
    A subset's key is the sum of its shingle hashes plus a salt, so deleting a shingle subtracts its hash.
    """

    visit_rows: np.ndarray
    visit_is_own: np.ndarray
    visit_allowances: np.ndarray
    visits: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray
    deletion_segments: np.ndarray
    deletion_keys: np.ndarray

    def listed(self) -> np.ndarray:
        """Return the inverted index keys: all subset and deletion keys of each set in its own band."""
        is_own_band = self.visit_is_own[self.visits]
        return np.concatenate(
            [
                self.keys[is_own_band],
                self.deletion_keys[is_own_band[self.deletion_segments]],
            ]
        )

    def allocate(self, list_lengths: np.ndarray) -> np.ndarray:
        """Greedily assign each segment's allowance to minimise the estimated number of candidates."""

        def estimate_cost(keys: np.ndarray) -> np.ndarray:
            return list_lengths[hash_to_bucket(keys, len(list_lengths))]

        num_segments = len(self.keys)
        selectivity = _RARITY_PER_SHINGLE**self.sizes
        first_unit_costs = estimate_cost(self.keys) + selectivity
        deletion_costs = np.bincount(
            self.deletion_segments, estimate_cost(self.deletion_keys), num_segments
        )
        second_unit_costs = np.maximum(
            first_unit_costs,
            deletion_costs + self.sizes * selectivity / _RARITY_PER_SHINGLE,
        )
        # Unrelated sets share the empty subset, so probe it only as a last resort. One unit per segment
        # always covers the allowance and first units win ties, so a deletion never has to empty a subset.
        first_unit_costs[self.sizes < 1] = second_unit_costs[self.sizes < 2] = np.inf

        unit_costs = (
            np.concatenate([first_unit_costs, second_unit_costs])
            .astype(np.float32)
            .view(np.int32)
        )
        order = np.argsort(np.tile(self.visits, 2) << 32 | unit_costs, kind="stable")
        visit_offsets = 2 * self.visits.searchsorted(np.arange(len(self.visit_rows)))
        return np.bincount(
            order[concat_ranges(visit_offsets, self.visit_allowances)]
            % max(num_segments, 1),
            minlength=num_segments,
        )


@dataclass(frozen=True)
class _PigeonholeSimilarity:
    """Builds word shingle sets and their blocking keys.

    ``list_lengths`` holds estimated posting list lengths, indexed by each key's hash bucket.
    """

    threshold: float
    width: int
    list_lengths: np.ndarray = field(default_factory=lambda: np.zeros(1, np.float32))

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.find(texts, NON_SPACE, lower=True)
        return segment_unique(
            *window_hashes(words.hashes(), words.counts, self.width, short_as_one=True)
        )

    def segments(self, texts: pa.Array) -> _Segments:
        numerator, denominator = as_fraction(self.threshold).as_integer_ratio()
        shingles, sizes = self.sets(texts)

        # The larger set of a pair probes for the smaller one, so bands above a set's own are skipped.
        own_bands, lowest_bands = _BAND_UPPER_BOUNDS.searchsorted(
            [sizes, -(-sizes * numerator // denominator)]
        )
        visit_counts = np.where(sizes > 0, own_bands - lowest_bands + 1, 0)
        rows = parent_indices(visit_counts)
        bands = concat_ranges(lowest_bands, visit_counts)
        max_match_sizes = np.minimum(sizes[rows], _BAND_UPPER_BOUNDS[bands])
        allowances = (sizes[rows] + max_match_sizes) * (denominator - numerator) // (
            denominator + numerator
        ) + 1
        segment_counts = (
            _BAND_UPPER_BOUNDS[bands] * (denominator - numerator) // numerator + 1
        )

        visits = parent_indices(segment_counts)
        keys = mix64(bands[visits] << 40 | concat_ranges(0, segment_counts))
        shingles = shingles[concat_ranges(lengths_to_offsets(sizes)[rows], sizes[rows])]
        segment_ids = np.repeat(lengths_to_offsets(segment_counts)[:-1], sizes[rows])
        segment_ids += hash_to_bucket(shingles, np.repeat(segment_counts, sizes[rows]))
        np.add.at(keys, segment_ids, shingles)
        subset_sizes = np.bincount(segment_ids, minlength=len(keys))

        is_deletable = subset_sizes[segment_ids] > 1
        segment_ids = segment_ids[is_deletable]
        shingles = shingles[is_deletable]
        is_own_band = bands == own_bands[rows]
        return _Segments(
            rows,
            is_own_band,
            allowances,
            visits,
            subset_sizes,
            keys,
            segment_ids,
            keys[segment_ids] - shingles,
        )

    def keys(self, texts: pa.Array) -> BlockingKeys:
        segments = self.segments(texts)
        allowances = segments.allocate(self.list_lengths)
        visits = np.concatenate(
            [segments.visits, segments.visits[segments.deletion_segments]]
        )
        keys = np.concatenate([segments.keys, segments.deletion_keys])
        is_probe = np.concatenate(
            [allowances > 0, allowances[segments.deletion_segments] > 1]
        )
        should_emit = is_probe | segments.visit_is_own[visits]
        return BlockingKeys(
            segments.visit_rows[visits[should_emit]],
            keys[should_emit],
            is_probe[should_emit],
        )
