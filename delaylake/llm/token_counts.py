"""Incremental token counting that avoids re-encoding whole documents after edits.

A text is split into segments at pre-token boundaries, so the segment token counts sum to the text's count.
A segment tree stores the character and token totals of each subtree. An edit locates the affected
segments by character offset, re-encodes only those, and updates their ancestors' sums.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Sequence
from functools import cached_property
from itertools import accumulate, pairwise, zip_longest
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.llm.batches import Columns, with_arrow_columns
from delaylake.llm.ranking import with_group_position
from delaylake.operators.joins import lookup_join
from delaylake.storage.scratch import ScratchSpace, materialize

# Pre-token pattern of GPT-2's byte-level BPE. No pre-token has whitespace after non-whitespace or depends
# on the preceding text, so splitting wherever whitespace follows non-whitespace preserves the tokens.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SAFE_SPLIT_PATTERN = re.compile(r"(?<=\S)[ \t\r\n]")

SEGMENT_CHARS = 256

# tiktoken's regex engine overflows its stack on a run of a million spaces.
_MATCHER_CHARS = 100_000

_TREE_COLUMN_TYPES = {
    "n_tokens": "bigint",
    "tree": "struct<chars: array<int>, tokens: array<int>>",
}


class TokenCounter:
    """Counts tokens using a byte-level BPE vocabulary loaded from a ``.tiktoken`` rank file."""

    def __init__(self, rank_file: str) -> None:
        entries = map(bytes.split, Path(rank_file).read_bytes().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}

    def count(self, text: str) -> int:
        if len(text) <= _MATCHER_CHARS:
            return len(self._by_pre_token.encode_ordinary(text))
        return sum(
            len(self._in_one_piece.encode_ordinary(part))
            for part in regex.findall(PRE_TOKEN_PATTERN, text)
        )

    @cached_property
    def _by_pre_token(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "pre-tokens",
            pat_str=PRE_TOKEN_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _in_one_piece(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "one-piece",
            pat_str="(?s).+",
            mergeable_ranks=self._ranks,
            special_tokens={},
        )


def count_tokens(
    docs: DataFrame, counter: TokenCounter, segment_chars: int = SEGMENT_CHARS
) -> DataFrame:
    """Add ``n_tokens`` for each full ``text``, and the segment ``tree`` used by :func:`apply_edits`.

    Store the tree alongside the text. Null or empty texts have zero tokens. Rows are processed
    independently, so duplicate rows and empty tables need no special handling.
    """

    def count_batch(texts: pa.Array) -> Columns:
        return _tree_columns(
            [
                _Document.of(text or "", counter, segment_chars)
                for text in texts.to_pylist()
            ]
        )

    return with_arrow_columns(docs, count_batch, ["text"], _TREE_COLUMN_TYPES)


def apply_edits(
    counted_docs: DataFrame,
    edits: Column | str,
    counter: TokenCounter,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Apply each row's ``edits`` to its ``text``, and update ``n_tokens`` and ``tree``.

    ``edits`` is an array of structs with ``start``, ``end`` and ``replacement``. Edits apply in order,
    using zero-based character offsets into the result of the previous edit. Adds ``n_reencoded``, the
    number of characters that were re-encoded.

    Out-of-range offsets are clamped. An ``end`` that is null or before ``start`` is an insertion, and a
    null replacement is a deletion. A null array, edit or ``start`` is a no-op. A null text is treated
    as empty and stays null unless something is inserted. A missing tree is rebuilt.
    """

    def edit_batch(texts: pa.Array, trees: pa.Array, edit_lists: pa.Array) -> Columns:
        documents, new_texts = [], []
        for text, tree, row_edits in zip(
            texts.to_pylist(), trees.to_pylist(), edit_lists.to_pylist(), strict=True
        ):
            document = _Document.restored(text or "", tree, counter, segment_chars)
            for edit in row_edits or ():
                if edit and edit["start"] is not None:
                    document.replace(
                        edit["start"], edit["end"] or 0, edit["replacement"] or ""
                    )
            documents.append(document)
            new_texts.append(
                "".join(document.segments) or (None if text is None else "")
            )
        reencoded_counts = [document.encoded_chars for document in documents]
        return {
            "text": new_texts,
            "n_reencoded": reencoded_counts,
            **_tree_columns(documents),
        }

    return with_arrow_columns(
        counted_docs,
        edit_batch,
        ["text", "tree", edits],
        {"text": "string", **_TREE_COLUMN_TYPES, "n_reencoded": "bigint"},
    )


def apply_edit_log(
    counted_docs: DataFrame,
    edit_log: DataFrame,
    counter: TokenCounter,
    segment_chars: int = SEGMENT_CHARS,
    edits_per_pass: int = 100_000,
) -> DataFrame:
    """Run :func:`apply_edits` from a table of ``doc_id``, ``edit_no``, ``start``, ``end`` and ``replacement``.

    Each document's edits are sorted by these columns and applied in batches of ``edits_per_pass`` to
    bound the row size. Edits are not deduplicated. Edits with a null or unknown ``doc_id`` are
    ignored, and documents without edits are never sent to Python workers.
    """
    edit_cols = ["start", "end", "replacement"]
    packed_docs = counted_docs.select(
        "doc_id",
        F.struct("*").withField("n_reencoded", F.lit(0).cast("long")).alias("row"),
    )
    edited_ids = edit_log.select("doc_id").distinct()
    with ScratchSpace() as scratch:
        ordered_edits = with_group_position(
            edit_log.select("doc_id", "edit_no", *edit_cols),
            "doc_id",
            ["edit_no", *edit_cols],
            scratch,
        )
        edit_batches = scratch.store(
            ordered_edits.groupBy(
                "doc_id", F.floor(F.col("position") / edits_per_pass).alias("pass")
            ).agg(
                F.sort_array(F.collect_list(F.struct("position", *edit_cols))).alias(
                    "edits"
                )
            )
        )
        edited_docs = scratch.store(
            lookup_join(packed_docs, edited_ids, "doc_id", "left_semi")
        )
        for pass_index in range(
            edit_batches.agg(F.zeroifnull(F.max("pass") + 1)).first()[0]
        ):
            docs_with_edits = edited_docs.join(
                edit_batches.filter(F.col("pass") == pass_index), "doc_id", "left"
            )
            updated_docs = apply_edits(
                docs_with_edits.select("*", "row.text", "row.tree"),
                "edits",
                counter,
                segment_chars,
            )
            row = F.col("row").withField(
                "n_reencoded", F.col("row.n_reencoded") + F.col("n_reencoded")
            )
            for name in ("text", *_TREE_COLUMN_TYPES):
                row = row.withField(name, F.col(name))
            edited_docs = scratch.store(
                updated_docs.select("doc_id", row.alias("row")), replacing=edited_docs
            )
        edited_docs = materialize(edited_docs)
    return (
        lookup_join(packed_docs, edited_ids, "doc_id", "left_anti")
        .union(edited_docs)
        .select("row.*")
    )


def _tree_columns(documents: Sequence[_Document]) -> Columns:
    return {
        "n_tokens": [document.tokens.total for document in documents],
        "tree": [
            {"chars": document.chars.nodes, "tokens": document.tokens.nodes}
            for document in documents
        ],
    }


class _SumTree:
    """A list-backed segment tree: node i is the sum of nodes 2i and 2i + 1, and node 1 is the root."""

    def __init__(self, nodes: list[int]) -> None:
        self.nodes = nodes
        self.capacity = len(nodes) // 2

    @classmethod
    def over(cls, leaves: Iterable[int]) -> _SumTree:
        leaves = list(leaves)
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = [0] * capacity + leaves + [0] * (capacity - len(leaves))
        for node in range(capacity - 1, 0, -1):
            nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
        return cls(nodes)

    @property
    def total(self) -> int:
        return self.nodes[1]

    @property
    def leaves(self) -> list[int]:
        return self.nodes[self.capacity :]

    def set(self, leaf: int, value: int) -> None:
        node = self.capacity + leaf
        delta = value - self.nodes[node]
        while node:
            self.nodes[node] += delta
            node //= 2

    def locate(self, position: int) -> tuple[int, int]:
        """Return the leaf covering ``position`` (or the nearest non-empty leaf) and its exclusive prefix sum."""
        position = max(0, min(position, self.total - 1))
        node, prefix_sum = 1, 0
        while node < self.capacity:
            node *= 2
            if position >= prefix_sum + self.nodes[node]:
                prefix_sum += self.nodes[node]
                node += 1
        return node - self.capacity, prefix_sum


class _Document:
    """A text stored as one possibly empty segment per leaf, with trees of character and token counts."""

    def __init__(
        self,
        text: str,
        chars: _SumTree,
        tokens: _SumTree,
        counter: TokenCounter,
        size: int,
    ) -> None:
        self.segments = [
            text[start:end]
            for start, end in pairwise(accumulate(chars.leaves, initial=0))
        ]
        self.chars, self.tokens = chars, tokens
        self.encoded_chars = 0
        self._counter, self._segment_chars = counter, size

    @classmethod
    def of(cls, text: str, counter: TokenCounter, size: int) -> _Document:
        segments = _split_segments(text, size)
        chars = _SumTree.over(map(len, segments))
        tokens = _SumTree.over(map(counter.count, segments))
        document = cls(text, chars, tokens, counter, size)
        document.encoded_chars = len(text)
        return document

    @classmethod
    def restored(
        cls, text: str, tree: dict | None, counter: TokenCounter, size: int
    ) -> _Document:
        if not (tree and tree["chars"] and tree["tokens"]) or tree["chars"][1] != len(
            text
        ):
            return cls.of(text, counter, size)
        return cls(
            text, _SumTree(tree["chars"]), _SumTree(tree["tokens"]), counter, size
        )

    def replace(self, start: int, end: int, replacement: str) -> None:
        start = max(0, min(start, self.chars.total))
        end = max(start, min(end, self.chars.total))
        # Include one unchanged character on each side so the region's boundaries remain safe split points.
        first_leaf, offset = self.chars.locate(start - 1)
        last_leaf, _ = self.chars.locate(end)
        old_region = "".join(self.segments[first_leaf : last_leaf + 1])
        new_region = (
            old_region[: start - offset] + replacement + old_region[end - offset :]
        )
        self.encoded_chars += len(new_region)

        # Segments may grow to twice the target size before leaves are added to the tree.
        leaves = range(first_leaf, last_leaf + 1)
        chars_per_leaf = -(-len(new_region) // len(leaves))
        segments = _split_segments(
            new_region,
            (
                chars_per_leaf
                if chars_per_leaf <= 2 * self._segment_chars
                else self._segment_chars
            ),
        )
        token_counts = [self._counter.count(segment) for segment in segments]
        if len(segments) > len(leaves):
            self._regrow(slice(first_leaf, last_leaf + 1), segments, token_counts)
            return
        for leaf, segment, count in zip_longest(leaves, segments, token_counts):
            self.segments[leaf] = segment or ""
            self.chars.set(leaf, len(self.segments[leaf]))
            self.tokens.set(leaf, count or 0)

    def _regrow(
        self, replaced_leaves: slice, segments: list[str], token_counts: list[int]
    ) -> None:
        """Rebuild both trees from the known counts, dropping empty leaves."""
        leaves = list(zip(self.segments, self.tokens.leaves, strict=True))
        leaves[replaced_leaves] = zip(segments, token_counts, strict=True)
        self.segments = [segment for segment, _ in leaves if segment]
        self.chars = _SumTree.over(map(len, self.segments))
        self.tokens = _SumTree.over(count for segment, count in leaves if segment)
        self.segments += [""] * (self.chars.capacity - len(self.segments))


def _split_segments(text: str, size: int) -> list[str]:
    """Split ``text`` at the first safe boundary after every ``size`` characters."""
    boundaries = [0]
    while match := _SAFE_SPLIT_PATTERN.search(text, boundaries[-1] + max(size, 1)):
        boundaries.append(match.start())
    return [text[start:end] for start, end in pairwise([*boundaries, len(text)])]
