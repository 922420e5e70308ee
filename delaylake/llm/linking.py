"""From candidates to classes of near copies: exact Jaccard verification, then union-find.

A group of candidates is verified inside a task, which emits only the links that join two classes.
So n near copies give n - 1 links, and pairs are listed only for a caller who asks for them.

A group too large for a task takes two passes. The first verifies overlapping blocks of it, which
connects a mass of near copies in linear time. The second pairs up just those blocks that may still
hold a link between two classes, so that no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate, batched, groupby, pairwise
from operator import attrgetter
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.llm.arrays import is_run_start, lengths_to_offsets
from delaylake.llm.batches import iter_slices
from delaylake.llm.buckets import KeyExchange, BlockingKeys
from delaylake.llm.union_find import LINK_SCHEMA, LINKS_PER_TASK, union_find
from delaylake.operators.frames import compute_task_count, union_all
from delaylake.operators.joins import broadcast_if_small, lookup_join
from delaylake.storage.scratch import ScratchSpace

# Each text counts this many bytes more than it has, which bounds the number of texts in a block.
_BYTES_PER_MEMBER = 256

# In the first pass, one member in so many also visits a second block, and so many visit all.
_VISITOR_SPACING = 16
_CENTRES = 3

_SKETCHES_PER_ROW = 2_048
_TILE_KEYS = ("hub", "first_block", "second_block")


class SetSimilarity(Protocol):
    """How texts become sets, and how texts whose sets may be similar get a key in common."""

    threshold: float

    def keys(self, texts: pa.Array) -> BlockingKeys: ...

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The 64-bit hashes of each text's distinct shingles, end to end, and their number per text."""


@dataclass(frozen=True)
class TaskLimits:
    """What one task takes on: keys to match, cells to send to, two blocks to verify, or links to unite."""

    keys: int = 2**21
    fan_out: int = 2**11
    block_bytes: int = 2**19
    links: int = LINKS_PER_TASK


def as_fraction(threshold: float) -> Fraction:
    """A threshold as it was written, so that a similarity of exactly 4/5 reaches 0.8."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a similarity threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(10_000)


def fingerprint(text: str) -> list[Column]:
    """The columns ``item`` and ``check``: 128 bits that stand for the column ``text``."""
    return [
        F.xxhash64(text).alias("item"),
        F.xxhash64(F.lit("check"), text).alias("check"),
    ]


class Candidates:
    """The groups of texts that may be similar, stored in ``scratch`` and ready to be verified.

    ``occurrences`` is a stored table that says by :func:`fingerprint` at which ``place`` each ``text`` of
    ``texts`` stands. ``key_count`` is about how many keys the texts have in all.

    If there is a ``sketch_tolerance``, the occurrences have a ``sketch``, an array of longs in which similar
    texts differ by at most that many bits. Candidates that differ by more never have their text fetched.
    """

    def __init__(
        self,
        occurrences: DataFrame,
        texts: DataFrame,
        similarity: SetSimilarity,
        key_count: int,
        scratch: ScratchSpace,
        limits: TaskLimits,
        sketch_tolerance: int | None = None,
    ) -> None:
        self._occurrences = occurrences
        self._similarity = similarity
        self._scratch = scratch
        self._limits = limits
        cells = compute_task_count(
            texts.sparkSession, key_count, limits.keys // 16, limits.keys
        )
        exchange = KeyExchange(
            similarity.keys, occurrences.count(), cells, limits.fan_out
        )
        texts = texts.select(*fingerprint("text"), "text")
        groups = exchange.candidate_groups(texts, scratch)
        if sketch_tolerance is not None:
            sketches = occurrences.select(exchange.handle.alias("handle"), "sketch")
            groups = scratch.store(
                _filter_by_sketch(groups, sketches, sketch_tolerance), replacing=groups
            )
        self._member_count = groups.count()
        self._nodes = scratch.store(
            texts.withColumn("handle", exchange.handle)
            .join(
                broadcast_if_small(groups.select("handle"), self._member_count),
                "handle",
                "left_semi",
            )
            # With the join's key among its own, the next step would keep a hot text from being split.
            .drop("handle")
            .distinct()
            .withColumn("handle", exchange.handle)
            .withColumn("node", F.monotonically_increasing_id())
            .withColumn(
                "bytes", F.octet_length("text").cast("long") + _BYTES_PER_MEMBER
            )
        )
        sized = groups.join(
            self._nodes.select("handle", "node", "bytes"), "handle"
        ).drop("handle")
        self._members = scratch.store(
            _with_block_count(sized, ["hub"], limits), replacing=groups
        )

    def firsts(self) -> DataFrame:
        """Each ``place`` with the ``first`` of its class. A place that is alone in its class may be missing.

        A class holds equal texts and all that are connected by a chain of similar ones.
        """
        copied = self._occurrences.groupBy("item").count().filter(F.col("count") > 1)
        accompanied = self._scratch.store(
            copied.select("item").union(self._nodes.select("item"))
        )
        components = _with_component(self._nodes, self._forest()).select(
            "item", "check", "component"
        )
        linked = F.struct(
            F.col("component").alias("item"), F.lit(None).cast("long").alias("check")
        )
        its_class = F.when(
            F.col("component").isNull(), F.struct("item", "check")
        ).otherwise(linked)
        classified = self._scratch.store(
            self._occurrences.join(broadcast_if_small(accompanied), "item", "left_semi")
            .join(
                broadcast_if_small(components, self._member_count),
                ["item", "check"],
                "left",
            )
            .select("place", its_class.alias("class"))
        )
        firsts = classified.groupBy("class").agg(F.min("place").alias("first"))
        return lookup_join(classified, firsts, "class").drop("class")

    def similar_pairs(self) -> DataFrame:
        """The fingerprints ``one`` and ``other`` of every two different similar texts, and their ``jaccard``."""
        tiles = _unresolved_block_pairs(
            self._members.drop("blocks").withColumn("component", F.col("node")),
            self._limits,
        )
        found = self._verified(
            broadcast_if_small(self._scratch.store(tiles)), _all_links
        ).distinct()
        for end, name in (("node", "one"), ("parent", "other")):
            found = found.join(
                self._nodes.select(
                    F.col("node").alias(end), F.struct("item", "check").alias(name)
                ),
                end,
            )
        return found.select("one", "other", "jaccard")

    def _forest(self) -> DataFrame:
        def united(tiles: DataFrame, *earlier: DataFrame) -> DataFrame:
            links = union_all(
                [self._verified(tiles, _spanning_links).drop("jaccard"), *earlier]
            )
            return union_find(
                self._scratch.store(links), self._scratch, self._limits.links
            )

        forest = united(
            broadcast_if_small(
                _build_overlapping_tiles(self._members), self._member_count
            )
        )
        split = self._members.filter(F.col("blocks") > 1).drop("blocks")
        if split.isEmpty():
            return forest
        tiles = _unresolved_block_pairs(
            self._scratch.store(_with_component(split, forest)), self._limits
        )
        return united(broadcast_if_small(self._scratch.store(tiles)), forest)

    def _verified(self, tiles: DataFrame, links_of: _Linker) -> DataFrame:
        filled = (
            self._nodes.select("node", "text")
            .join(tiles, "node")
            .repartition(*_TILE_KEYS)
        )
        verify = partial(
            _verify_candidates, similarity=self._similarity, links_of=links_of
        )
        return filled.sortWithinPartitions(*_TILE_KEYS).mapInArrow(
            verify, f"{LINK_SCHEMA}, jaccard double"
        )


def _filter_by_sketch(
    groups: DataFrame, sketches: DataFrame, tolerance: int
) -> DataFrame:
    """The members whose sketch is near another in their group. Groups too large for a row stay whole."""

    def is_near(one: Column, other: Column) -> Column:
        differing = F.zip_with(
            one["sketch"],
            other["sketch"],
            lambda left, right: F.bit_count(left.bitwiseXOR(right)),
        )
        distance = F.aggregate(differing, F.lit(0), lambda total, bits: total + bits)
        return (one["handle"] != other["handle"]) & (distance <= tolerance)

    sized = lookup_join(
        groups,
        groups.groupBy("hub").count().filter(F.col("count") > _SKETCHES_PER_ROW),
        "hub",
    )
    needed = sketches.distinct().join(
        broadcast_if_small(groups.select("handle")), "handle", "left_semi"
    )
    near = F.filter(
        "members", lambda one: F.exists("members", lambda other: is_near(one, other))
    )
    return (
        sized.filter(F.col("count").isNull())
        .join(needed, "handle")
        .groupBy("hub")
        .agg(
            F.collect_list(F.struct("handle", "seeks", "shared", "sketch")).alias(
                "members"
            )
        )
        .select("hub", F.inline(near))
        .drop("sketch")
        .unionByName(sized.filter(F.col("count").isNotNull()).drop("count"))
    )


def _with_component(nodes: DataFrame, forest: DataFrame) -> DataFrame:
    return (
        nodes.join(forest, "node", "left")
        .withColumn("component", F.coalesce("parent", "node"))
        .drop("parent")
    )


def _with_block_count(
    members: DataFrame, keys: list[str], limits: TaskLimits
) -> DataFrame:
    needed = members.groupBy(*keys).agg(
        F.ceil(F.sum("bytes") / limits.block_bytes).alias("blocks")
    )
    return lookup_join(members, needed, keys, "inner")


def _build_overlapping_tiles(members: DataFrame) -> DataFrame:
    """One tile per block. The blocks of a group form a tree, in which visitors go one step up.

    The few members that share the most keys visit every block. So copies that resemble their
    original, but not each other, are connected as well.
    """
    home = F.pmod(F.xxhash64("node"), F.col("blocks"))
    visits = (home > 0) & (F.xxhash64("node", "hub") % _VISITOR_SPACING == 0)
    blocks = F.when(visits, F.array(home, F.shiftright(home, 1))).otherwise(
        F.array(home)
    )
    centres = (
        members.filter(F.col("blocks") > 1)
        .groupBy("hub", "blocks", F.pmod(F.xxhash64("hub", "node"), F.lit(_CENTRES)))
        .agg(F.max(F.struct("shared", "node"))["node"].alias("node"))
        .select("hub", "node", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    placed = members.select(
        "hub", "node", F.explode(blocks).alias("first_block")
    ).union(centres)
    return placed.withColumns(
        {"second_block": F.col("first_block"), "component": F.col("node")}
    )


def _unresolved_block_pairs(members: DataFrame, limits: TaskLimits) -> DataFrame:
    """One tile per two blocks of a group, unless they are of one component or neither seeks.

    The seekers and the others of a large component get blocks of their own; the rest are mixed.
    """
    mixed = -1
    parts = (
        _with_block_count(members, ["hub", "component"], limits)
        .withColumn(
            "part", F.when(F.col("blocks") > 1, F.col("component")).otherwise(mixed)
        )
        .drop("blocks")
    )
    block = F.xxhash64("part", "seeks", F.pmod(F.xxhash64("node"), F.col("blocks")))
    placed = _with_block_count(parts, ["hub", "part", "seeks"], limits).withColumn(
        "block", block
    )
    others = placed.select(
        "hub", F.struct("block", "part", "seeks").alias("other")
    ).distinct()
    differ = (F.col("part") == mixed) | (F.col("part") != F.col("other.part"))
    return (
        lookup_join(placed, others, "hub", "inner")
        .filter(differ & (F.col("seeks") | F.col("other.seeks")))
        .withColumn("first_block", F.least("block", "other.block"))
        .withColumn("second_block", F.greatest("block", "other.block"))
        .select(*_TILE_KEYS, "node", "component")
    )


class _Member(NamedTuple):
    """A text in a tile, as its set."""

    tile: tuple[int, int, int]
    node: int
    component: int
    size: int
    elements: np.ndarray


_Link = tuple[int, int, float]
_Linker = Callable[[list[_Member], Fraction], Iterator[_Link]]


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], similarity: SetSimilarity, links_of: _Linker
) -> Iterator[pa.RecordBatch]:
    threshold = as_fraction(similarity.threshold)
    tiles = groupby(_members(batches, similarity), attrgetter("tile"))
    links = (
        link
        for _, members in tiles
        for link in links_of(_prune_by_overlap(list(members), threshold), threshold)
    )
    for some in batched(links, 2**16):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*some, strict=True)],
            ["node", "parent", "jaccard"],
        )


def _members(
    batches: Iterator[pa.RecordBatch], similarity: SetSimilarity
) -> Iterator[_Member]:
    for rows in (
        batch[part] for batch in batches for part in iter_slices(batch["text"])
    ):
        elements, sizes = similarity.sets(rows["text"])
        sets = (
            elements[start:end]
            for start, end in pairwise(lengths_to_offsets(sizes).tolist())
        )
        tiles = zip(
            *(rows[name].to_numpy().tolist() for name in _TILE_KEYS), strict=True
        )
        nodes, components = (
            rows[name].to_numpy().tolist() for name in ("node", "component")
        )
        yield from map(_Member, tiles, nodes, components, sizes.tolist(), sets)


def _prune_by_overlap(members: list[_Member], threshold: Fraction) -> list[_Member]:
    """The members that share enough with the rest to be similar to any, in order of size.

    Each keeps only the elements that it shares, renumbered as small integers.
    """
    if len(members) < 2:
        return []
    elements = np.concatenate([member.elements for member in members])
    order = elements.argsort(kind="stable")
    is_alone = is_run_start(elements[order])
    in_order = is_alone.cumsum()
    is_alone[:-1] &= is_alone[1:]
    in_order[is_alone] = 0
    numbers = np.empty_like(in_order)
    numbers[order] = in_order

    hopeful, (least, whole) = [], threshold.as_integer_ratio()
    for member, end in zip(
        members, accumulate(member.size for member in members), strict=True
    ):
        own = numbers[end - member.size : end]
        if np.count_nonzero(own) * whole >= member.size * least:
            hopeful.append(member._replace(elements=own[own > 0]))
    return sorted(hopeful, key=attrgetter("size"))


def _find_matches(
    members: list[_Member], threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each member, those before it that are similar, and how similar. It meets them all in one step."""
    if len(members) < 2:
        return
    least, whole = threshold.as_integer_ratio()
    sets = [member.elements for member in members]
    sizes = np.array([member.size for member in members])
    flat = np.concatenate(sets)
    offsets = lengths_to_offsets([len(each) for each in sets])
    is_own = np.zeros(flat.max() + 1, bool)
    for number, first in enumerate(
        (sizes * whole).searchsorted(sizes * least).tolist()
    ):
        if first < number:
            is_own[sets[number]] = True
            is_shared = is_own[flat[offsets[first] : offsets[number]]]
            is_own[sets[number]] = False
            shared = np.add.reduceat(is_shared, offsets[first:number] - offsets[first])
            union = sizes[first:number] + sizes[number] - shared
            similar = np.flatnonzero(shared * whole >= union * least)
            yield number, first + similar, shared[similar] / union[similar]


def _all_links(members: list[_Member], threshold: Fraction) -> Iterator[_Link]:
    for number, partners, similarities in _find_matches(members, threshold):
        for partner, jaccard in zip(
            partners.tolist(), similarities.tolist(), strict=True
        ):
            yield *sorted((members[number].node, members[partner].node)), jaccard


def _spanning_links(members: list[_Member], threshold: Fraction) -> Iterator[_Link]:
    """Only the links that join two components, which are enough to connect all similar pairs."""
    components = np.array([member.component for member in members])
    for number, partners, similarities in _find_matches(members, threshold):
        while len(apart := np.flatnonzero(components[partners] != components[number])):
            partner = partners[apart[0]]
            yield members[number].node, members[partner].node, float(
                similarities[apart[0]]
            )
            components[components == components[partner]] = components[number]
