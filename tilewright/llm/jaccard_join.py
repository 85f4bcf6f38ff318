"""Similarity self-join that matches documents whose word n-gram sets reach a Jaccard similarity threshold.

1. Deduplicate identical texts and keep one representative of each, with its MinHash signature.
2. Bucket representatives by LSH band. Those that share a bucket are candidate pairs.
3. Compare each candidate pair's MinHash values incrementally. Prune the pair as soon as the posterior probability
   that it reaches the threshold falls below a tolerance (Satuluri and Parthasarathy, BayesLSH, 2012).
4. Fetch the texts of the remaining pairs and compute their exact similarity.

Candidate pairs are never materialized as rows. Both comparisons run in *tiles*: a large bucket or near-duplicate
cluster (``family``) is split into blocks of bounded size, and a tile compares one block with itself or with one other.
A tile emits one row per document, so a cluster of n near-duplicates shuffles n * n / block size rows and is spread
across as many tasks as needed.

Many thousands of near-duplicates would form a *hot bucket* in every band and be compared repeatedly. To avoid this,
each of their blocks is first compared with the next block only. That connects most of them into one component, the
*core*, and the bucket comparison skips pairs within a core. Those pairs are compared once when matches are counted or
listed, and not at all when only the groups are needed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilewright.kernels.leaders import propose_leaders
from tilewright.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    concat_ranges,
    batch_slices_by_size,
    string_array_to_buffers,
    string_array_from_buffers,
)
from tilewright.llm.columns import SLICE_BYTES, text_or_empty, with_batch_columns
from tilewright.llm.lookups import RowKeys, lookup_join
from tilewright.llm.shingles import exact_jaccard, minhash_signatures
from tilewright.llm.words import TokenizedTexts
from tilewright.operators.components import connected_components
from tilewright.plans.joins import SizedFrame, shuffle_partition_count, skew_safe_join
from tilewright.plans.scratch import materialize

_VALUE_BYTES = 2
_PAIRS_AT_ONCE = 1 << 16
# For buckets with up to this many blocks, comparing all block pairs is cheaper than an extra pass over the texts.
_CROWD_BLOCKS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and recall settings for the similarity join.

    There are no false positives. A pair at the threshold shares no band with probability
    ``(1 - threshold ** band_size) ** n_bands``, and is pruned with probability of about ``tolerance`` in each round of
    ``look_size`` values. The ``n_values`` of a signature are split into the longest bands that keep the band miss
    probability within ``max_band_miss``, falling back to single-value bands. With the defaults, the false negative rate
    is about 1 in 100,000 at the threshold and far lower above it. Blocks are limited to roughly ``block_rows``
    documents or ``block_bytes`` of text.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_values: int = 160
    max_band_miss: float = 1e-5
    look_size: int = 32
    tolerance: float = 1e-6
    block_rows: int = 1024
    block_bytes: int = 1 << 20
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = (
            self.shingle_words,
            self.n_values,
            self.look_size,
            self.block_rows,
            self.block_bytes,
        )
        if not (0 < self.threshold < 1 and 0 < self.tolerance < 1 and min(sizes) > 0):
            raise ValueError(f"invalid similarity: {self}")

    @cached_property
    def band_size(self) -> int:
        miss_rates = {
            size: (1 - self.threshold**size) ** (self.n_values // size)
            for size in range(1, self.n_values + 1)
        }
        return max(
            (
                size
                for size, miss_rate in miss_rates.items()
                if miss_rate <= self.max_band_miss
            ),
            default=1,
        )

    @property
    def n_bands(self) -> int:
        return self.n_values // self.band_size

    def signatures(self, words: TokenizedTexts) -> np.ndarray:
        return minhash_signatures(words, self.shingle_words, self.n_values, self.seed)

    def posterior(self, n_matches: int, n_compared: int) -> float:
        """Return P(similarity >= threshold) under a uniform prior, computing the beta tail as a binomial sum."""
        t, n = self.threshold, n_compared + 1
        return math.fsum(
            math.comb(n, m) * t**m * (1 - t) ** (n - m) for m in range(n_matches + 1)
        )

    def least_matches(self) -> list[int]:
        """Return the minimum number of matching MinHash values a pair needs to pass each pruning round."""
        sample_sizes = [
            min(start + self.look_size, self.n_values)
            for start in range(0, self.n_values, self.look_size)
        ]
        return [
            next((m for m in range(n) if self.posterior(m, n) >= self.tolerance), n)
            for n in sample_sizes
        ]


class TileBatch(NamedTuple):
    """A batch of tiles. Member ``i`` is paired with the ``n_partners[i]`` members starting at ``first_partner[i]``."""

    members: pa.StructArray
    first_partner: np.ndarray
    n_partners: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> TileBatch:
        """Build from one row per tile. The lower block's ``n_lower`` members come first; a self-paired block has no others."""
        sizes = batch["members"].value_lengths().to_numpy()
        offsets = lengths_to_offsets(sizes)
        indices = np.arange(offsets[-1])
        upper_start = np.repeat(offsets[:-1] + batch["n_lower"].to_numpy(), sizes)
        end = np.repeat(offsets[1:], sizes)
        first_partner = np.where(
            upper_start == end,
            indices + 1,
            np.where(indices < upper_start, upper_start, end),
        )
        return cls(batch["members"].flatten(), first_partner, end - first_partner)

    def column(self, name: str) -> np.ndarray:
        return self.members.field(name).to_numpy()

    def survivors(
        self, signatures: np.ndarray, round_size: int, min_matches: list[int]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the member index pairs that pass Bayesian pruning, in batches of bounded size."""
        rounds = [
            signatures[:, start : start + round_size].copy()
            for start in range(0, signatures.shape[1], round_size)
        ]
        for batch_slice in batch_slices_by_size(self.n_partners, _PAIRS_AT_ONCE):
            left = np.repeat(
                np.arange(batch_slice.start, batch_slice.stop),
                self.n_partners[batch_slice],
            )
            right = concat_ranges(
                self.first_partner[batch_slice], self.n_partners[batch_slice]
            )
            n_matches = np.zeros(len(left), np.int32)
            for values, n_required in zip(rounds, min_matches):
                n_matches += (
                    values.take(left, axis=0) == values.take(right, axis=0)
                ).sum(axis=1, dtype=np.int32)
                keep_mask = n_matches >= n_required
                left = left[keep_mask]
                right = right[keep_mask]
                n_matches = n_matches[keep_mask]
            yield left, right


class JaccardJoin:
    """Jaccard similarity self-join on documents. Full texts are compared, without normalizing words.

    A text with fewer words than a shingle is treated as a single shingle. Null, empty and blank texts have no shingles
    and never match. The threshold is inclusive. Every row counts as a document. Rows with a null or duplicate
    ``doc_id`` sort after all ids, so a group made up only of such rows gets a ``class_id`` above every existing id.
    Other columns are ignored, and empty input gives empty output.
    """

    def __init__(
        self, documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
    ) -> None:
        self._similarity = config
        self._keys = keys = RowKeys(documents, "doc_id")
        self._texts = keys.rows.select(
            keys.key.alias("doc_id"), text_or_empty().alias("text")
        )
        self._sketches = materialize(_compute_signatures(self._texts, config))
        self._distinct = materialize(
            self._sketches.filter("has_words")
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("n_copies"),
                F.first("n_bytes").alias("n_bytes"),
                F.first("signature").alias("signature"),
            )
        )
        candidates = _with_cluster_blocks(
            self._with_cores(_find_candidates(self._distinct, config)), config
        )
        self._in_cores = candidates.filter("core IS NOT NULL")
        self._outer_visits = _prune_candidates(candidates, config)

    def members(self) -> DataFrame:
        """Return each ``doc_id`` with its ``representative``, the lowest id with identical text."""
        duplicated = self._distinct.filter("n_copies > 1").select(
            "digest", F.col("doc_id").alias("representative")
        )
        representative = F.coalesce("representative", "doc_id").alias("representative")
        return self._keys.as_ids(
            self._for_all_documents(duplicated).select("doc_id", representative),
            "doc_id",
        )

    def pairs(self) -> DataFrame:
        """Return each matching pair of representatives once, as ``doc_id``, ``other_id`` (the larger) and ``jaccard``."""

        def build_output(
            tiles: TileBatch, left: np.ndarray, right: np.ndarray, jaccard: np.ndarray
        ) -> dict[str, np.ndarray]:
            pair_ids = np.sort(tiles.column("doc_id")[np.stack([left, right])], axis=0)
            return {"doc_id": pair_ids[0], "other_id": pair_ids[1], "jaccard": jaccard}

        return self._verify(
            self._all_visits,
            build_output,
            "doc_id bigint, other_id bigint, jaccard double",
        )

    def classes(self) -> DataFrame:
        """Return each ``doc_id`` with ``class_id``, the lowest id in its connected component, and ``n_links``.

        ``n_links`` is the number of other documents that match this one, including exact duplicates.
        """
        return self._keys.as_ids(
            self._classes_from(self._leaders(self._all_visits)), "doc_id"
        )

    def groups(self) -> DataFrame:
        """Return each ``doc_id`` with the same ``class_id`` as ``classes``, at a cost linear in the size of a core.

        No connectivity is lost: a text outside a core is still compared with every text that shares a bucket with it.
        """
        return self._keys.as_ids(self._groups(), "doc_id")

    def first_of_each_group(self) -> DataFrame:
        """Return the row with the lowest id in each of the ``groups``, with all its columns."""
        duplicate_keys = SizedFrame.store(
            self._groups().filter("doc_id != class_id").selectExpr("doc_id AS key")
        )
        return self._keys.without_keys(
            lookup_join(self._keys.rows, self._keys.key, duplicate_keys, "left_anti")
        )

    def _groups(self) -> DataFrame:
        core_edges = self._in_cores.selectExpr(
            "doc_id", "core AS leader", "1L AS n_links"
        )
        return self._classes_from(
            self._leaders(SizedFrame.store(self._outer_visits)).unionByName(core_edges)
        ).drop("n_links")

    @cached_property
    def _all_visits(self) -> SizedFrame:
        return SizedFrame.store(
            self._outer_visits.unionByName(
                _cluster_block_pairs(self._in_cores, reach=F.col("n_blocks"))
            )
        )

    def _with_cores(self, candidates: DataFrame) -> DataFrame:
        """Add ``core``, the lowest id of a known connected component with over ``block_rows`` texts, or null.

        Each core becomes its own ``family``.
        """
        config = self._similarity
        hot_members = _find_hot_bucket_members(candidates, config)
        if hot_members.isEmpty():
            return candidates.withColumn("core", F.lit(None).cast("bigint"))
        tile_assignments = _cluster_block_pairs(
            _with_cluster_blocks(_cluster_hot_buckets(hot_members), config),
            reach=F.lit(1),
        )
        components = connected_components(
            self._leaders(SizedFrame.store(tile_assignments)).select("doc_id", "leader")
        ).rows
        large_components = (
            components.groupBy("component")
            .count()
            .filter(F.col("count") > config.block_rows)
        )
        core_members = skew_safe_join(
            components, SizedFrame.store(large_components), ["component"], "left_semi"
        )
        cores = SizedFrame.store(
            core_members.selectExpr("node AS doc_id", "component AS core")
        )
        cluster_id = F.expr("IF(core IS NULL, family, xxhash64(core))")
        return materialize(
            skew_safe_join(candidates, cores, ["doc_id"], "left").withColumn(
                "family", cluster_id
            )
        )

    def _leaders(self, tile_assignments: SizedFrame) -> DataFrame:
        """Return each matched ``doc_id`` per tile, with its ``leader`` (lowest connected id) and ``n_links`` in that tile."""

        def build_output(
            tiles: TileBatch, left: np.ndarray, right: np.ndarray, _: np.ndarray
        ) -> dict[str, np.ndarray]:
            ids = tiles.column("doc_id")
            n_copies = tiles.column("n_copies")
            n_links = np.bincount(left, n_copies[right], len(ids)) + np.bincount(
                right, n_copies[left], len(ids)
            )
            edges = pa.record_batch(
                {"a": left, "b": right, "id_a": ids[left], "id_b": ids[right]}
            )
            nodes, leaders = (
                column.to_numpy() for column in next(propose_leaders([edges])).columns
            )
            return {
                "doc_id": ids[nodes],
                "leader": ids[leaders],
                "n_links": n_links[nodes].astype(np.int64),
            }

        return self._verify(
            tile_assignments,
            build_output,
            "doc_id bigint, leader bigint, n_links bigint",
        )

    def _classes_from(self, leaders: DataFrame) -> DataFrame:
        edges = materialize(leaders)
        components = connected_components(edges.select("doc_id", "leader")).rows
        counts_and_components = edges.drop("leader").unionByName(
            components.selectExpr("node AS doc_id", "component"),
            allowMissingColumns=True,
        )
        matched = counts_and_components.groupBy("doc_id").agg(
            F.min("component").alias("component"), F.sum("n_links").alias("n_links")
        )
        by_digest = (
            self._distinct.join(matched, "doc_id", "left")
            .selectExpr(
                "digest",
                "coalesce(component, doc_id) AS class_id",
                "coalesce(n_links, 0) + n_copies - 1 AS n_links",
            )
            .filter("n_links > 0")
        )
        return self._for_all_documents(by_digest).selectExpr(
            "doc_id",
            "coalesce(class_id, doc_id) AS class_id",
            "coalesce(n_links, 0) AS n_links",
        )

    def _for_all_documents(self, by_digest: DataFrame) -> DataFrame:
        return skew_safe_join(
            self._sketches.select("doc_id", "digest"),
            SizedFrame.store(by_digest),
            ["digest"],
            "left",
        )

    def _verify(
        self,
        tile_assignments: SizedFrame,
        output_fn: Callable[..., dict[str, np.ndarray]],
        schema: str,
    ) -> DataFrame:
        """Shuffle texts to their assigned tiles, verify candidates exactly, and build rows from matches with ``output_fn``."""
        config = self._similarity
        min_matches = self._similarity.least_matches()

        def compare_texts(tiles: TileBatch) -> Iterator[pa.RecordBatch]:
            words = TokenizedTexts.of(tiles.members.field("text"))
            candidate_pairs = tiles.survivors(
                config.signatures(words), config.look_size, min_matches
            )
            left, right = np.hstack(
                [np.stack(pairs).astype(np.int32) for pairs in candidate_pairs]
            )
            jaccard = exact_jaccard(words, config.shingle_words, left, right)
            is_match = jaccard >= config.threshold
            if is_match.any():
                yield pa.record_batch(
                    output_fn(tiles, left[is_match], right[is_match], jaccard[is_match])
                )

        assigned_texts = skew_safe_join(self._texts, tile_assignments, ["doc_id"])
        return _in_tiles(
            assigned_texts, [], ["doc_id", "n_copies", "text"], compare_texts, schema
        )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Remove exact and near-duplicates by text, keeping the full row with the lowest id in each group."""
    return JaccardJoin(documents, config).first_of_each_group()


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def minhash_batch(batch: pa.Array) -> dict[str, object]:
        words = TokenizedTexts.of(batch)
        signatures = config.signatures(words)
        offsets = np.arange(len(batch) + 1) * signatures.shape[1] * _VALUE_BYTES
        return {
            "signature": string_array_from_buffers(
                signatures.ravel().view(np.uint8), offsets, True
            ),
            "has_words": words.counts > 0,
        }

    hashed = texts.selectExpr(
        "*", "unhex(sha2(text, 256)) AS digest", "octet_length(text) AS n_bytes"
    )
    return with_batch_columns(
        hashed, minhash_batch, [F.col("text")], "signature binary, has_words boolean"
    ).drop("text")


def _find_candidates(distinct_texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the texts that share an LSH bucket with another text, along with those ``buckets``.

    Each text's cluster (``family``) is the lowest id in any of its buckets, so most near-duplicates land in one block.
    """
    band_bytes = config.band_size * _VALUE_BYTES
    bucket_exprs = (
        f"xxhash64({i}, substring(signature, {i * band_bytes + 1}, {band_bytes}))"
        for i in range(config.n_bands)
    )
    banded = distinct_texts.selectExpr(
        "doc_id", f"explode(array({', '.join(bucket_exprs)})) AS bucket"
    )
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.min("doc_id").alias("lowest"))
        .filter("size > 1")
    )
    # Each text has one bucket per band, which bounds the size of the collected list.
    buckets_by_doc = (
        skew_safe_join(banded, SizedFrame.store(shared_buckets), ["bucket"])
        .groupBy("doc_id")
        .agg(
            F.min("lowest").alias("family"),
            F.collect_list(F.struct("bucket", "size")).alias("buckets"),
        )
    )
    return materialize(distinct_texts.drop("digest").join(buckets_by_doc, "doc_id"))


def _with_cluster_blocks(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Split each cluster (``family``) into blocks, adding its ``n_blocks`` and each text's ``block_number``."""
    block_fraction = F.greatest(
        F.col("n_bytes") / config.block_bytes, F.lit(1 / config.block_rows)
    )
    large_clusters = (
        candidates.groupBy("family")
        .agg(F.ceil(F.sum(block_fraction)).alias("n_blocks"))
        .filter("n_blocks > 1")
    )
    n_blocks = F.coalesce("n_blocks", F.lit(1))
    with_block_counts = skew_safe_join(
        candidates, SizedFrame.store(large_clusters), ["family"], "left"
    )
    return with_block_counts.withColumns(
        {"n_blocks": n_blocks, "block_number": _block_number(n_blocks)}
    )


def _cluster_block_pairs(blocked_texts: DataFrame, reach: Column) -> DataFrame:
    """Pair each text's ``block`` with every ``other_block`` in its cluster whose number differs by at most ``reach``."""
    block_number = F.col("block_number")
    nearby_blocks = F.sequence(
        F.greatest(block_number - reach, F.lit(0)),
        F.least(block_number + reach, F.col("n_blocks") - 1),
    )
    return blocked_texts.withColumn("visited", F.explode(nearby_blocks)).selectExpr(
        "doc_id",
        "n_copies",
        "xxhash64(family, block_number) AS block",
        "xxhash64(family, visited) AS other_block",
    )


def _find_hot_bucket_members(
    candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the texts that belong to hot buckets, with the keys of those buckets in ``buckets``."""
    hot_buckets = F.filter(
        "buckets", lambda bucket: bucket["size"] > _CROWD_BLOCKS * config.block_rows
    )["bucket"]
    return candidates.select(
        "doc_id", "n_copies", "n_bytes", hot_buckets.alias("buckets")
    ).filter("size(buckets) > 0")


def _cluster_hot_buckets(hot_members: DataFrame) -> DataFrame:
    """Assign the texts of overlapping hot buckets to the same cluster (``family``)."""
    with_min_bucket = hot_members.withColumn("node", F.array_min("buckets"))
    components = connected_components(
        with_min_bucket.select("node", F.explode("buckets"))
    )
    return skew_safe_join(with_min_bucket, components, ["node"], "left").withColumn(
        "family", F.coalesce("component", "node")
    )


def _bucket_block_pairs(candidates: DataFrame, block_rows: int) -> DataFrame:
    """For each ``bucket`` of a text, pair its ``block`` with every ``other_block`` it must be compared against.

    In a multi-block bucket, members of the largest core get separate blocks that are never compared with each other.
    """
    members = candidates.select("*", F.inline("buckets")).drop("buckets")
    core_sizes = (
        members.filter(F.isnotnull("core") & (F.col("size") > block_rows))
        .groupBy("bucket", "core")
        .count()
    )
    largest_cores = SizedFrame.store(
        core_sizes.groupBy("bucket").agg(
            F.max(F.struct("count", "core")).alias("largest")
        )
    )
    in_largest_core = F.col("core") == F.col("largest.core")
    n_core_members = F.coalesce("largest.count", F.lit(0))
    n_non_core_blocks, n_core_blocks = (
        F.ceil(n / block_rows) for n in (F.col("size") - n_core_members, n_core_members)
    )
    block = F.when(
        in_largest_core, n_non_core_blocks + _block_number(n_core_blocks)
    ).otherwise(_block_number(n_non_core_blocks))
    n_paired_blocks = n_non_core_blocks + F.when(in_largest_core, 0).otherwise(
        n_core_blocks
    )
    return (
        skew_safe_join(members, largest_cores, ["bucket"], "left")
        .filter(n_non_core_blocks > 0)
        .withColumns(
            {
                "block": block,
                "other_block": F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)),
            }
        )
    )


def _prune_candidates(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compare signatures within buckets and pair each text's ``block`` with every ``other_block`` holding a likely match.

    Pairs within the same core are skipped.
    """
    min_matches = config.least_matches()

    def compare_signatures(tiles: TileBatch) -> Iterator[pa.RecordBatch]:
        signatures = (
            string_array_to_buffers(tiles.members.field("signature"))[0]
            .view(np.uint16)
            .reshape(len(tiles.members), -1)
        )
        ids, first_indices, doc_indices = np.unique(
            tiles.column("doc_id"), return_index=True, return_inverse=True
        )
        block_ids, block_indices = np.unique(
            tiles.column("text_block"), return_inverse=True
        )
        group_ids = tiles.column("party")
        doc_block_keys = []
        for left, right in tiles.survivors(signatures, config.look_size, min_matches):
            pairs = np.stack([left, right])[:, group_ids[left] != group_ids[right]]
            doc_block_keys.append(
                np.unique(
                    doc_indices[pairs] * len(block_ids) + block_indices[pairs[::-1]]
                )
            )
        docs, other_blocks = np.divmod(
            np.unique(np.concatenate(doc_block_keys)), len(block_ids)
        )
        member_indices = first_indices[docs]
        columns = [
            ids[docs],
            tiles.column("n_copies")[member_indices],
            block_ids[block_indices[member_indices]],
            block_ids[other_blocks],
        ]
        yield pa.record_batch(
            columns, names=["doc_id", "n_copies", "block", "other_block"]
        )

    keyed = candidates.withColumns(
        {
            "text_block": F.xxhash64("family", "block_number"),
            "party": F.coalesce("core", "doc_id"),
        }
    )
    schema = "doc_id bigint, n_copies bigint, block bigint, other_block bigint"
    fields = ["doc_id", "n_copies", "party", "text_block", "signature"]
    return _in_tiles(
        _bucket_block_pairs(keyed, config.block_rows),
        ["bucket"],
        fields,
        compare_signatures,
        schema,
    ).distinct()


def _block_number(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_blocks)


def _in_tiles(
    visitors: DataFrame,
    keys: list[str],
    fields: list[str],
    compare: Callable[[TileBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Group rows into tiles by ``keys`` and the unordered (``block``, ``other_block``) pair, then apply ``compare``.

    The last of ``fields`` must be the large payload column. Its byte size and the pair count determine how many tiles
    are processed at once.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = TileBatch.of(batch)
            costs = (
                pc.binary_length(tiles.members.field(fields[-1])).to_numpy()
                + tiles.n_partners
            )
            offsets = lengths_to_offsets(batch["members"].value_lengths().to_numpy())
            for batch_slice in batch_slices_by_size(
                list_sums(costs, offsets), SLICE_BYTES
            ):
                yield from compare(TileBatch.of(batch[batch_slice]))

    tile_keys = [*keys, "lower", "upper"]
    tile_members = visitors.select(
        *keys,
        F.least("block", "other_block").alias("lower"),
        F.greatest("block", "other_block").alias("upper"),
        (F.col("block") <= F.col("other_block")).alias("is_lower"),
        F.struct(*fields).alias("member"),
    )
    # Tiles are compute-heavy for their size, so repartition explicitly to stop AQE from coalescing their partitions.
    grouped = (
        tile_members.repartition(
            shuffle_partition_count(visitors.sparkSession), *tile_keys
        )
        .groupBy(*tile_keys)
        .agg(
            F.concat(
                F.collect_list(F.when(F.col("is_lower"), F.col("member"))),
                F.collect_list(F.when(~F.col("is_lower"), F.col("member"))),
            ).alias("members"),
            F.count_if("is_lower").alias("n_lower"),
        )
        .filter("lower = upper OR n_lower BETWEEN 1 AND size(members) - 1")
    )
    return grouped.select("members", "n_lower").mapInArrow(process_batches, schema)
