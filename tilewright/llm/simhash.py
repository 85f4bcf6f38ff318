"""Near-duplicate detection with SimHash (Charikar, 2002), matching texts by Hamming distance between fingerprints."""

from __future__ import annotations

import itertools
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright.llm.arrays import (
    list_array_from_buffers,
    lengths_to_offsets,
    concat_ranges,
)
from tilewright.llm.columns import text_or_empty, with_batch_columns
from tilewright.llm.hamming_join import N_BITS, HammingConfig, find_hamming_pairs
from tilewright.llm.lookups import RowKeys, lookup_join
from tilewright.llm.words import TokenizedTexts
from tilewright.operators.components import connected_components
from tilewright.plans.joins import SizedFrame, skew_safe_join
from tilewright.plans.scratch import materialize

_SHINGLE_BATCH_SIZE = 1 << 15
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def with_fingerprints(
    documents: DataFrame, shingle_words: int = 5, seed: int = 42
) -> DataFrame:
    """Add ``fingerprint``, a bigint holding the bitwise majority vote of the XXH64 hashes of the text's shingles.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. Every shingle in the full
    text is counted, including duplicates, and ties resolve to 0. A shorter text forms a single shingle. Null, empty and
    blank texts have fingerprint 0. Other columns are preserved, but an existing ``fingerprint`` column is replaced.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be positive, but is {shingle_words}")

    def fingerprint_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        return {
            "fingerprint": _compute_fingerprints(
                TokenizedTexts.of(pc.ascii_lower(texts)), shingle_words, seed
            )
        }

    return with_batch_columns(
        documents, fingerprint_batch, [text_or_empty()], "fingerprint bigint"
    )


class SimHashJoin:
    """Similarity self-join of documents whose SimHash fingerprints differ in at most ``hamming.max_distance`` bits.

    The join finds every matching pair. Texts are read once and never shuffled, and fingerprints are deduplicated before
    the search. Texts without words are matched like any other. Each row is treated as a separate document, including
    duplicate rows and rows with a duplicate or null ``doc_id``. Other columns are ignored, and empty input gives empty
    output. See ``with_fingerprints`` for how fingerprints are computed.
    """

    def __init__(
        self,
        documents: DataFrame,
        shingle_words: int = 5,
        hamming: HammingConfig = HammingConfig(),
        seed: int = 42,
    ) -> None:
        fingerprinted = with_fingerprints(
            documents.select("doc_id", "text"), shingle_words, seed
        )
        self._hamming = hamming
        self._members = materialize(fingerprinted.drop("text"))
        aggregations = [
            F.min("doc_id").alias("lowest_id"),
            F.count("*").alias("n_rows"),
        ]
        self._distinct = materialize(
            self._members.groupBy("fingerprint").agg(*aggregations)
        )

    def members(self) -> DataFrame:
        """Return the ``doc_id`` and ``fingerprint`` of each input row."""
        return self._members

    def pairs(self) -> DataFrame:
        """Return each matching pair of distinct fingerprints once, as ``fingerprint`` < ``other`` with ``distance``."""
        return self._pairs

    def components(self) -> DataFrame:
        """Return ``members`` with ``component_id``: the connected component's minimum id, or null if all are null."""
        node_components = connected_components(
            self._pairs.select("fingerprint", "other")
        )
        nodes = self._distinct.withColumnRenamed("fingerprint", "node")
        clustered = SizedFrame.store(
            skew_safe_join(nodes, node_components, ["node"], "left")
            .filter("n_rows > 1 OR component IS NOT NULL")
            .selectExpr(
                "node AS fingerprint",
                "coalesce(component, node) AS component",
                "lowest_id",
            )
        )
        component_ids = clustered.narrowed(
            clustered.rows.groupBy("component").agg(
                F.min("lowest_id").alias("component_id")
            )
        )
        component_lookup = clustered.narrowed(
            skew_safe_join(clustered.rows, component_ids, ["component"]).select(
                "fingerprint", "component_id"
            )
        )
        joined = skew_safe_join(
            self._members, component_lookup, ["fingerprint"], "left"
        )
        return joined.select(
            "doc_id",
            "fingerprint",
            F.coalesce("component_id", "doc_id").alias("component_id"),
        )

    @cached_property
    def _pairs(self) -> DataFrame:
        return find_hamming_pairs(self._distinct.select("fingerprint"), self._hamming)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    hamming: HammingConfig = HammingConfig(),
    seed: int = 42,
) -> DataFrame:
    """Deduplicate by keeping the row with the lowest ``doc_id`` (nulls last) in each ``SimHashJoin`` component.

    Rows are matched on text only, so dissimilar texts with the same id are both kept, while duplicate rows collapse to
    one. Null, empty and blank texts share a fingerprint, so only one of them is kept. All columns are unchanged, and
    empty input gives empty output.
    """
    keys = RowKeys(documents, "doc_id")
    join = SimHashJoin(
        keys.rows.select(keys.key.alias("doc_id"), "text"), shingle_words, hamming, seed
    )
    members = keys.as_ids(
        join.components().withColumn("key", F.col("doc_id")), "doc_id"
    )
    canonical_key = F.min_by(
        "key", F.struct(F.isnull("doc_id"), "doc_id", "key")
    ).alias("key")
    keys_to_keep = SizedFrame.store(
        members.groupBy("component_id").agg(canonical_key).select("key")
    )
    return keys.without_keys(
        lookup_join(keys.rows, keys.key, keys_to_keep, "left_semi")
    )


def _compute_fingerprints(
    words: TokenizedTexts, shingle_words: int, seed: int
) -> np.ndarray:
    n_shingles = np.maximum(
        words.counts - shingle_words + 1, np.minimum(words.counts, 1)
    )
    starts = concat_ranges(words.offsets[:-1], n_shingles)
    widths = np.minimum(words.counts, shingle_words)
    vocabulary = words.vocabulary.cast(pa.binary())
    bit_counts = np.zeros((len(n_shingles), N_BITS // 8, 8))
    for batch_offset in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch_starts = starts[batch_offset : batch_offset + _SHINGLE_BATCH_SIZE]
        text_ids = words.owners[batch_starts]
        shingles = list_array_from_buffers(
            vocabulary.take(words.codes[concat_ranges(batch_starts, widths[text_ids])]),
            lengths_to_offsets(widths[text_ids]),
        )
        shingle_bytes = pc.binary_join(shingles, b" ").to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingle_bytes, itertools.repeat(seed)),
            "<u8",
            len(shingle_bytes),
        )
        # Building a histogram of byte values per text first is much cheaper than summing individual bits.
        batch_bit_counts = bit_counts[text_ids[0] : text_ids[-1] + 1]
        bin_offsets = (text_ids - text_ids[0]) * 256
        for byte_index, byte_values in enumerate(
            hashes.view(np.uint8).reshape(-1, 8).T
        ):
            histogram = np.bincount(
                bin_offsets + byte_values, minlength=len(batch_bit_counts) * 256
            ).reshape(-1, 256)
            batch_bit_counts[:, byte_index] += histogram.astype(float) @ _BYTE_TO_BITS
    is_set = 2 * bit_counts.reshape(-1, N_BITS) > n_shingles[:, None]
    return np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()
