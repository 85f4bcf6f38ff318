"""Incrementally maintain exact token counts under edits, without re-encoding whole documents.

Each text is split at pre-token boundaries into leaves of a few hundred bytes. A segment tree over the leaves is stored
alongside it in the arrays ``tree_chars`` and ``tree_tokens``: node 1 is the root, node ``i`` has children ``2i`` and
``2i + 1``, and the second half holds the leaves, padded with empty leaves to a power of two.
An edit locates its leaves by descending the character sums. Only those leaves are re-encoded, and only their ancestors
are updated. The trees are ordinary columns, so they can be persisted with the corpus and edited repeatedly.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright.llm.arrays import string_array_to_buffers, string_array_from_buffers
from tilewright.llm.byte_bpe import BatchEncoder, chunk_offsets, load_tokenizer
from tilewright.llm.columns import text_or_empty, with_batch_columns
from tilewright.llm.lookups import lookup_join
from tilewright.plans.joins import SizedFrame

LEAF_BYTES = 256
EDITS_TYPE = "array<struct<start: bigint, n_deleted: bigint, inserted: string>>"
_TOKEN_COUNT_SCHEMA = "n_tokens bigint, tree_chars array<int>, tree_tokens array<int>"


class LeafCounts(NamedTuple):
    """Character and token counts for consecutive leaves."""

    chars: list[int]
    tokens: list[int]


class DirtyRegion(NamedTuple):
    """Leaves to re-encode: ``first`` through ``last``, covering characters ``[start, stop)`` of the edited text."""

    first: int
    last: int
    start: int
    stop: int


class SegmentTree:
    """Segment tree that sums character and token counts over the leaves of one text."""

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, leaves: LeafCounts) -> SegmentTree:
        capacity = 1 << max(len(leaves.chars) - 1, 0).bit_length()
        tree = cls(
            *(
                [0] * capacity + counts + [0] * (capacity - len(counts))
                for counts in leaves
            )
        )
        tree._sum_above(capacity, 2 * capacity - 1)
        return tree

    def locate(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf at ``position``, clamped to the first or last leaf."""
        node, start, chars = 1, 0, self.chars
        while 2 * node < len(chars):
            node *= 2
            if position >= start + chars[node] and chars[node + 1]:
                start += chars[node]
                node += 1
        return node, start

    def replace(self, updates: Sequence[tuple[DirtyRegion, LeafCounts]]) -> SegmentTree:
        """Replace each region's leaves in place, or return a rebuilt tree if the new leaves do not fit."""
        if any(
            len(leaves.chars) > region.last - region.first + 1
            for region, leaves in updates
        ):
            return self._widened(updates)
        for region, leaves in updates:
            for sums, counts in zip((self.chars, self.tokens), leaves):
                sums[region.first : region.last + 1] = counts + [0] * (
                    region.last + 1 - region.first - len(counts)
                )
            self._sum_above(region.first, region.last)
        return self

    def _widened(
        self, updates: Sequence[tuple[DirtyRegion, LeafCounts]]
    ) -> SegmentTree:
        pairs, node = [], len(self.chars) // 2
        for region, leaves in updates:
            pairs += [
                *zip(self.chars[node : region.first], self.tokens[node : region.first]),
                *zip(*leaves),
            ]
            node = region.last + 1
        non_empty = [
            pair
            for pair in [*pairs, *zip(self.chars[node:], self.tokens[node:])]
            if pair[0]
        ]
        return SegmentTree.over(LeafCounts(*map(list, zip(*non_empty))))

    def _sum_above(self, first: int, last: int) -> None:
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


def count_tokens(
    documents: DataFrame, rank_file: str, leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Add each text's token count as ``n_tokens``, plus the segment tree columns required by ``apply_edits``.

    Null and empty texts have zero tokens. Rows are counted independently, so duplicates get the same count and empty
    input gives empty output. Other columns are preserved unless their names collide with an output column.
    """
    encoder = BatchEncoder(documents.sparkSession, load_tokenizer(rank_file))

    def count_batch(texts: pa.Array) -> dict[str, list]:
        return _tree_columns(
            [
                SegmentTree.over(leaves)
                for leaves in _split_and_count_leaves(texts, encoder, leaf_bytes)
            ]
        )

    return with_batch_columns(
        documents, count_batch, [text_or_empty()], _TOKEN_COUNT_SCHEMA
    )


def attach_edits(documents: DataFrame, edits: DataFrame) -> DataFrame:
    """Add an ``edits`` array column from a table of ``doc_id``, ``start``, ``n_deleted`` and ``inserted``.

    Edits are deduplicated, and those with no matching document are ignored. Documents without edits get null.
    """
    edit_struct = F.struct("start", "n_deleted", "inserted")
    matched_edits = edits.join(documents.select("doc_id"), "doc_id", "left_semi")
    edits_by_doc = matched_edits.groupBy(F.col("doc_id").alias("key")).agg(
        F.collect_set(edit_struct).alias("edits")
    )
    return lookup_join(documents, F.col("doc_id"), SizedFrame.store(edits_by_doc))


def apply_edits(
    documents: DataFrame, rank_file: str, leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Apply and drop each row's ``edits``, update ``text``, ``n_tokens`` and the tree, and add ``reencoded_chars``.

    An edit replaces ``n_deleted`` code points at ``start``, a zero-based offset into the original text, with
    ``inserted``. Null means no deletion or no insertion; edits with a null start are ignored. Ranges are clamped to
    the text. Edits are applied in ``(start, n_deleted, inserted)`` order, and overlapping deletions are merged.
    """
    encoder = BatchEncoder(documents.sparkSession, load_tokenizer(rank_file))

    def edit_batch(
        texts: pa.Array, edits: pa.Array, chars: pa.Array, tokens: pa.Array
    ) -> dict[str, list]:
        trees = list(map(SegmentTree, _as_lists(chars), _as_lists(tokens)))
        edited = list(map(_edit_text, texts.to_pylist(), edits.to_pylist(), trees))
        dirty_texts = [
            text[region.start : region.stop]
            for text, regions in edited
            for region in regions
        ]
        # Let a region grow to twice the leaf size before splitting it, so small edits do not force a tree rebuild.
        leaves = _split_and_count_leaves(
            pa.array(dirty_texts, pa.large_string()), encoder, 2 * leaf_bytes
        )
        trees = [
            tree.replace(list(zip(regions, leaves)))
            for tree, (_, regions) in zip(trees, edited)
        ]
        reencoded_chars = [
            sum(region.stop - region.start for region in regions)
            for _, regions in edited
        ]
        return {
            "text": [text for text, _ in edited],
            "reencoded_chars": reencoded_chars,
            **_tree_columns(trees),
        }

    typed_edits = F.expr(
        "transform(edits, edit -> struct(edit.start, edit.n_deleted, edit.inserted))"
    ).cast(EDITS_TYPE)
    inputs = [text_or_empty(), typed_edits, F.col("tree_chars"), F.col("tree_tokens")]
    return with_batch_columns(
        documents,
        edit_batch,
        inputs,
        f"text string, {_TOKEN_COUNT_SCHEMA}, reencoded_chars bigint",
    ).drop("edits")


def _edit_text(
    text: str, edits: list[dict | None] | None, tree: SegmentTree
) -> tuple[str, list[DirtyRegion]]:
    """Return the edited text and the regions that need re-encoding.

    A region includes the leaves of the characters on both sides of an edit. Each of its boundaries therefore still
    falls between the same two characters and remains a pre-token boundary.
    """
    valid_edits = (edit for edit in edits or () if edit and edit["start"] is not None)
    sorted_edits = sorted(
        (edit["start"], max(edit["n_deleted"] or 0, 0), edit["inserted"] or "")
        for edit in valid_edits
    )
    parts, regions, cursor, length_delta = [], [], 0, 0
    for start, n_deleted, inserted in sorted_edits:
        start, stop = (
            min(max(position, cursor), len(text))
            for position in (start, start + n_deleted)
        )
        (first, first_start), (last, last_start) = tree.locate(
            max(start - 1, 0)
        ), tree.locate(stop)
        region = (
            regions.pop()
            if regions and regions[-1].last >= first
            else DirtyRegion(first, 0, first_start + length_delta, 0)
        )
        length_delta += len(inserted) - (stop - start)
        regions.append(
            DirtyRegion(
                region.first,
                last,
                region.start,
                last_start + tree.chars[last] + length_delta,
            )
        )
        parts += [text[cursor:start], inserted]
        cursor = stop
    return "".join([*parts, text[cursor:]]), regions


def _split_and_count_leaves(
    texts: pa.Array, encoder: BatchEncoder, leaf_bytes: int
) -> Iterator[LeafCounts]:
    """Split each text at the first safe boundary in every ``leaf_bytes`` bytes, and count all leaves in one batch."""
    data, text_offsets = string_array_to_buffers(texts)
    boundaries = chunk_offsets(data, text_offsets)
    text_indices = np.searchsorted(text_offsets, boundaries, side="right") - 1
    buckets = (boundaries - text_offsets[text_indices]) // leaf_bytes
    leaf_offsets = boundaries[
        (np.diff(text_indices, prepend=-1) != 0) | (np.diff(buckets, prepend=-1) != 0)
    ]
    leaves = string_array_from_buffers(data, leaf_offsets)
    char_counts = pc.utf8_length(leaves).to_numpy().tolist()
    token_counts = encoder.encode(leaves).value_lengths().to_numpy().tolist()
    for start, stop in itertools.pairwise(
        np.searchsorted(leaf_offsets, text_offsets).tolist()
    ):
        yield LeafCounts(char_counts[start:stop], token_counts[start:stop])


def _as_lists(list_array: pa.Array) -> Iterator[list[int]]:
    return (values.tolist() for values in list_array.to_numpy(zero_copy_only=False))


def _tree_columns(trees: Sequence[SegmentTree]) -> dict[str, list]:
    return {
        "n_tokens": [tree.tokens[1] for tree in trees],
        "tree_chars": [tree.chars for tree in trees],
        "tree_tokens": [tree.tokens for tree in trees],
    }
