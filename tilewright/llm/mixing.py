"""Mix sources according to target weights, in fixed-size token blocks.

1. Each source's documents are concatenated in a seeded random order and split into blocks.
2. Each output shard samples its number of slots per source from a multinomial distribution.
3. A source's draws are numbered across shards. A pseudorandom permutation, different for every epoch (pass over the
   source), maps that number to a block index. No block repeats until all others have been used.
4. Slots are joined to the packed blocks on source and block index.

These steps shuffle only ids and sizes. ``DataMixture.blocks`` and ``DataMixture.mixed_documents`` join the content
back afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilewright.llm.arrays import concat_ranges, batch_slices_by_size, splitmix64
from tilewright.llm.columns import group_key, unused_column_name, with_struct_fields
from tilewright.llm.lookups import RowKeys, lookup_join
from tilewright.llm.ranking import hash_fraction, with_exclusive_running_total
from tilewright.llm.words import WHITE_SPACE, word_array, word_count
from tilewright.plans.joins import SizedFrame, shuffle_partition_count, skew_safe_join
from tilewright.plans.scratch import materialize

SourceWeights = Mapping[str | None, float]

_SLOTS_PER_RUN = 1 << 14
_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class MixConfig:
    """Size and layout settings for a data mixture.

    The mixture holds ``volume`` times the corpus token count and uses each source at most ``max_epochs`` times. The
    plan stores one count per source and shard; plans with more than ``max_plan_cells`` counts are rejected.
    """

    volume: float = 1.0
    max_epochs: int = 2
    block_tokens: int = 1024
    n_shards: int = 32
    seed: int = 0
    max_plan_cells: int = 1 << 22

    def __post_init__(self) -> None:
        counts = (self.max_epochs, self.block_tokens, self.n_shards)
        if not (0 <= self.volume < math.inf and self.seed >= 0 and min(counts) > 0):
            raise ValueError(f"invalid recipe: {self}")

    def blocks_for(self, n_tokens: np.ndarray) -> np.ndarray:
        return -(-n_tokens // self.block_tokens)


class DataMixture:
    """A seeded mixture of documents. Tokens are words unless an array column is passed as ``tokens``.

    ``weights`` maps each source to its weight, or is a function that builds this mapping from the list of sources.
    Sources without a weight are excluded; null is a valid source. Each source contributes its target token count,
    rounded to an integer. Null and empty texts have size 0 and contribute nothing, and long texts span multiple blocks.
    Every row is a separate document, even if it is a duplicate or its ``doc_id`` is duplicated or null. Empty input
    produces empty output.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: SourceWeights | Callable[[list[str | None]], SourceWeights],
        config: MixConfig = MixConfig(),
        tokens: Column | None = None,
    ) -> None:
        spark = documents.sparkSession
        self._recipe, self._tokens = config, tokens
        self._keys = keys = RowKeys(documents, "doc_id")
        size = (
            word_count(F.col("text"))
            if tokens is None
            else F.greatest(F.size(tokens), F.lit(0)).cast("bigint")
        )
        self._sizes = materialize(
            keys.rows.select(
                keys.key.alias("key"),
                F.col("source").cast("string").alias("source"),
                size.alias("size"),
            )
        ).withColumn("stratum", group_key("source"))

        max_sources = config.max_plan_cells // config.n_shards
        totals = self._sizes.groupBy("stratum", "source").agg(
            F.sum("size").alias("source_size")
        )
        sources = totals.orderBy("stratum").limit(max_sources + 1).toArrow()
        if len(sources) > max_sources:
            raise ValueError(
                f"a plan for {config.n_shards} shards has room for {max_sources} sources at most"
            )
        names = sources["source"].to_pylist()
        self._source_sizes = sources["source_size"].to_numpy()
        weights = weights(names) if callable(weights) else weights
        self._targets = compute_capped_targets(
            self._source_sizes,
            np.array([weights.get(name, 0) for name in names]),
            config,
        )
        source_columns = {
            "stratum": sources["stratum"],
            "source_size": self._source_sizes,
            "target": self._targets,
        }
        source_lookup = pa.table(
            {**source_columns, "source_number": np.arange(len(names))}
        )
        self._sources = SizedFrame.measure(spark.createDataFrame(source_lookup))

    def spans(self) -> DataFrame:
        """Return the layout of the mixture, with one row per document span in a slot.

        Tokens ``start`` up to ``start + length`` of ``doc_id`` are placed at ``offset`` in the block assigned to ``slot``
        of ``shard``, in the given ``epoch`` of its ``source``. Slots are numbered consecutively from 0. Only the last
        block of an epoch may be partial.
        """
        return self._keys.as_ids(
            self._spans().withColumnRenamed("key", "doc_id"), "doc_id"
        )

    def usage(self) -> DataFrame:
        """Return each ``doc_id`` with its ``size``, its source's ``source_size`` and ``target``, and tokens ``taken``."""
        tokens_taken = self._spans().groupBy("key").agg(F.sum("length").alias("taken"))
        joined = skew_safe_join(self._sizes, self._sources, ["stratum"]).join(
            tokens_taken, "key", "left"
        )
        columns = [
            "key AS doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        ]
        return self._keys.as_ids(joined.selectExpr(*columns), "doc_id")

    def blocks(self) -> DataFrame:
        """Return the ``source`` and ``tokens`` of the block in each ``shard`` and ``slot``."""
        tokens = word_array(F.col("text")) if self._tokens is None else self._tokens
        span_struct = F.struct("shard", "slot", "source", "offset", "start", "length")
        spans_by_key = SizedFrame.store(
            self._spans().groupBy("key").agg(F.collect_list(span_struct).alias("spans"))
        )
        content = self._keys.rows.select(
            self._keys.key.alias("key"), F.explode(F.array(tokens)).alias("tokens")
        )
        spans_with_tokens = F.transform(
            "spans",
            lambda span: span.withField("tokens", _slice_tokens(span, F.col("tokens"))),
        )
        span_rows = skew_safe_join(content, spans_by_key, ["key"]).select(
            F.inline(spans_with_tokens)
        )
        sorted_spans = F.sort_array(F.collect_list(F.struct("offset", "tokens")))
        return span_rows.groupBy("shard", "slot", "source").agg(
            F.flatten(sorted_spans["tokens"]).alias("tokens")
        )

    def mixed_documents(self) -> DataFrame:
        """Return one row per document, with all its columns, for each ``epoch`` that samples from it.

        ``text`` is reduced to the sampled words, preserving their order and trailing whitespace. ``shard``, ``slot``
        and ``offset`` give the position of the row's first word in the mixture.
        """
        if self._tokens is not None:
            raise ValueError("texts can be cut only if the tokens are words")
        # A document has one span per block, so the collected list is much smaller than the document itself.
        spans = F.sort_array(F.collect_list(F.struct("start", "length"))).alias(
            "pieces"
        )
        position = F.min_by(F.struct("shard", "slot", "offset"), "start").alias("place")
        selections = (
            self._spans()
            .groupBy("key", "epoch")
            .agg(spans, position, F.sum("length").alias("taken"))
        )
        struct_column = unused_column_name(self._keys.rows)
        lookup = selections.join(self._sizes, "key").selectExpr(
            "key",
            f"struct(epoch, place.*, IF(taken = size, NULL, pieces) AS pieces) AS {struct_column}",
        )
        joined = self._keys.without_keys(
            lookup_join(
                self._keys.rows, self._keys.key, SizedFrame.store(lookup), "inner"
            )
        )
        text = F.when(F.isnull(f"{struct_column}.pieces"), F.col("text")).otherwise(
            _slice_words(F.col("text"), F.col(f"{struct_column}.pieces"))
        )
        added_columns = (
            f"{struct_column}.{name}" for name in ("epoch", "shard", "slot", "offset")
        )
        return with_struct_fields(
            joined, F.struct(text.alias("text"), *added_columns)
        ).drop(struct_column)

    def _spans(self) -> DataFrame:
        # Force a sort-merge join: slots are expanded from a tiny table, so Spark would underestimate and broadcast them.
        slots = self._slots().hint("merge")
        joined = (
            self._packed_blocks()
            .join(slots, ["source_number", "block"])
            .filter("offset < room")
        )
        return joined.selectExpr(
            "shard",
            "slot",
            "offset",
            "source",
            "epoch",
            "key",
            "start",
            "least(length, room - offset) AS length",
        )

    def _packed_blocks(self) -> DataFrame:
        non_empty = self._sizes.filter("size > 0").withColumn(
            "lot", hash_fraction(self._recipe.seed, "key")
        )
        with_offsets = with_exclusive_running_total(
            non_empty, "first", F.col("size"), ["lot", "key"], by=["stratum"]
        )
        block_size = self._recipe.block_tokens
        return (
            skew_safe_join(with_offsets, self._sources, ["stratum"])
            .withColumn(
                "block",
                F.expr(
                    f"explode(sequence(first DIV {block_size}, (first + size - 1) DIV {block_size}))"
                ),
            )
            .selectExpr("*", f"greatest(block * {block_size} - first, 0) AS start")
            .selectExpr("*", f"greatest(first - block * {block_size}, 0) AS offset")
            .selectExpr("*", f"least(size - start, {block_size} - offset) AS length")
            .select(
                "source_number", "block", "source", "key", "start", "offset", "length"
            )
        )

    def _slots(self) -> DataFrame:
        """Assign a source ``block`` and a token limit (``room``) to each ``slot`` of each ``shard``."""
        config = self._recipe
        spark = self._sizes.sparkSession
        target_tokens = np.rint(self._targets).astype(np.int64)
        full_epochs, remainder = np.divmod(
            target_tokens, np.maximum(self._source_sizes, 1)
        )
        quotas = full_epochs * config.blocks_for(
            self._source_sizes
        ) + config.blocks_for(remainder)
        counts = draw_block_counts(quotas, config.n_shards, config.seed)
        shard, source = np.nonzero(counts)
        plan = {
            "shard": shard,
            "source_number": source,
            "source_size": self._source_sizes[source],
            "wanted": target_tokens[source],
            "n_slots": counts.sum(axis=1)[shard],
            "first_place": (counts.cumsum(axis=1) - counts)[shard, source],
            "first_draw": (counts.cumsum(axis=0) - counts)[shard, source],
            "count": counts[shard, source],
        }

        def expand_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for batch_slice in batch_slices_by_size(
                    batch["count"].to_numpy(), 16 * _SLOTS_PER_RUN
                ):
                    yield _fill_slots(batch[batch_slice], config)

        runs = (
            spark.createDataFrame(
                pa.table(
                    {
                        name: np.ascontiguousarray(values)
                        for name, values in plan.items()
                    }
                )
            )
            .withColumn(
                "skipped",
                F.expr(f"explode(sequence(0L, count - 1, {_SLOTS_PER_RUN}L))"),
            )
            .withColumn("count", F.expr(f"least(count - skipped, {_SLOTS_PER_RUN})"))
            .repartition(
                shuffle_partition_count(spark), "shard", "source_number", "skipped"
            )
        )
        schema = "shard int, slot bigint, source_number bigint, epoch int, block bigint, room bigint"
        return runs.mapInArrow(expand_runs, schema)


def compute_capped_targets(
    sizes: np.ndarray, weights: np.ndarray, config: MixConfig
) -> np.ndarray:
    """Allocate the token budget by weight, capping each source at ``max_epochs`` and redistributing any excess by weight."""
    if not np.all(np.isfinite(weights) & (weights >= 0)):
        raise ValueError("weights must be finite and not negative")
    caps = np.where(weights > 0, config.max_epochs * sizes.astype(float), 0)
    targets, is_uncapped = caps.copy(), weights > 0
    while is_uncapped.any():
        remaining_budget = config.volume * sizes.sum() - caps[~is_uncapped].sum()
        targets = np.where(
            is_uncapped, remaining_budget * weights / weights[is_uncapped].sum(), caps
        )
        if not (targets > caps).any():
            break
        is_uncapped &= targets <= caps
    return np.minimum(targets, caps)


def draw_block_counts(quotas: np.ndarray, n_shards: int, seed: int) -> np.ndarray:
    """Sample a block count per shard and source. Shard sizes differ by at most one, and every source meets its quota.

    Each shard draws from a multinomial weighted by the remaining quotas. Draws that exceed a quota are resampled.
    """
    rng = np.random.default_rng(seed)
    remaining_quotas = quotas.copy()
    counts = np.zeros((n_shards, len(quotas)), np.int64)
    for shard, n_slots in enumerate(
        np.diff(np.arange(n_shards + 1) * quotas.sum() // n_shards)
    ):
        while n_unfilled := n_slots - counts[shard].sum():
            drawn = np.minimum(
                rng.multinomial(n_unfilled, remaining_quotas / remaining_quotas.sum()),
                remaining_quotas,
            )
            counts[shard] += drawn
            remaining_quotas -= drawn
    return counts


def permute_indexes(
    indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``range(size)``, without a lookup table.

    A Feistel network permutes the range up to the next power of four and is reapplied to out-of-range results (cycle
    walking).
    """
    half_bits = ((np.frexp(sizes - 1)[1] + 1) // 2).astype(np.uint64)
    values = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            key = splitmix64(key + np.uint64(1))
            left, right = right, left ^ (splitmix64(right ^ key) & mask)
        values[pending] = (left << bits) | right
        pending = pending[values[pending].astype(np.int64) >= sizes[pending]]
    return values.astype(np.int64)


def _fill_slots(runs: pa.RecordBatch, config: MixConfig) -> pa.RecordBatch:
    """Expand each run of draws for a source and shard into slots. A source's partial block stays last in each epoch."""
    counts = runs["count"].to_numpy()
    expanded = {
        name: np.repeat(runs[name].to_numpy(), counts) for name in runs.schema.names
    }
    draw_offsets = concat_ranges(runs["skipped"].to_numpy(), counts)
    block_size = config.block_tokens

    def derive_keys(*parts: np.ndarray) -> np.ndarray:
        keys = np.full(len(draw_offsets), config.seed, np.uint64)
        for part in parts:
            keys = splitmix64(splitmix64(keys + np.uint64(1)) + part.astype(np.uint64))
        return keys

    epoch, index_in_epoch = np.divmod(
        expanded["first_draw"] + draw_offsets,
        config.blocks_for(expanded["source_size"]),
    )
    block = index_in_epoch.copy()
    n_full_blocks = expanded["source_size"] // block_size
    is_full = index_in_epoch < n_full_blocks
    block[is_full] = permute_indexes(
        index_in_epoch[is_full],
        n_full_blocks[is_full],
        derive_keys(expanded["source_number"], epoch)[is_full],
    )
    return pa.record_batch(
        {
            "shard": expanded["shard"].astype(np.int32),
            "slot": permute_indexes(
                expanded["first_place"] + draw_offsets,
                expanded["n_slots"],
                derive_keys(expanded["shard"]),
            ),
            "source_number": expanded["source_number"],
            "epoch": epoch.astype(np.int32),
            "block": block,
            "room": np.minimum(
                expanded["wanted"]
                - epoch * expanded["source_size"]
                - index_in_epoch * block_size,
                block_size,
            ),
        }
    )


def _slice_tokens(span: Column, tokens: Column) -> Column:
    return F.slice(tokens, (span.start + 1).cast("int"), span.length.cast("int"))


def _slice_words(text: Column, spans: Column) -> Column:
    """Extract the words covered by ``spans``. The outer ``transform`` ensures that the text is split only once."""
    words_with_whitespace = F.regexp_extract_all(
        text, F.lit(f"[^{WHITE_SPACE}]+[{WHITE_SPACE}]*"), 0
    )

    def concat_spans(words: Column) -> Column:
        slices = F.transform(spans, lambda span: _slice_tokens(span, words))
        return F.array_join(F.flatten(slices), "")

    return F.transform(F.array(words_with_whitespace), concat_spans)[0]
