"""Split a corpus into shards with equal document counts, stratified by source.

The documents of each source are shuffled and ranked. Rank r of n maps to the fraction (r + phase) / n, so every source
is evenly spaced over [0, 1) and sorting by that fraction interleaves the sources proportionally. Any contiguous range
of that order, such as a shard or a training batch, then has the same source distribution as the corpus. Each source
has its own random phase, which prevents the documents of many tiny sources from clustering at the midpoint.

Only ids are ranked globally. Each partition of a shard (``piece``) covers one contiguous range of each source's
shuffled order. The range boundaries, whose count does not grow with the corpus, are therefore enough to route every
text directly to its partition.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilewright.llm.columns import group_key, flatten_struct, unused_column_name
from tilewright.llm.lookups import RowKeys
from tilewright.llm.ranking import hash_fraction, with_exclusive_running_total
from tilewright.plans.joins import SizedFrame, shuffle_partition_count, skew_safe_join
from tilewright.plans.scratch import materialize
from tilewright.sources.filesystem import escape_glob


def assign_shards(
    documents: DataFrame, n_shards: int, seed: int = 0, by: str = "source"
) -> DataFrame:
    """Add ``shard`` and ``slot`` (the consecutive position within the shard), both zero-based, and order rows by them.

    Shard sizes differ by at most one. The order is determined by ``doc_id`` and ``by``, so texts may be null or of any
    length. Null is treated as a regular source. Every row gets a unique slot, including duplicate rows and rows with
    duplicate or null ids. If there are fewer documents than shards, some shards are empty.
    Other columns are preserved unless their names collide with an output column.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be positive, but is {n_shards}")
    n_partitions = n_shards * math.ceil(
        shuffle_partition_count(documents.sparkSession) / n_shards
    )
    keys = RowKeys(documents, "doc_id")
    packed = keys.rows.select(
        F.struct("*").alias("row"), F.col(by).alias("source"), keys.key.alias("id")
    )
    keyed = packed.select(
        "row",
        group_key("source").alias("stratum"),
        group_key("source", "id").alias("key"),
    )
    shuffled = keyed.withColumn("lot", hash_fraction(seed, "key"))

    ranges = _stratum_ranges(shuffled.drop("row"), n_shards, n_partitions, seed)
    in_range = F.struct("lot", "key").between(F.col("first"), F.col("last"))
    routed = skew_safe_join(
        shuffled.withColumn("zone", F.floor(F.col("lot") * n_partitions)),
        ranges,
        ["stratum", "zone"],
        condition=in_range,
    )
    stratum_window = Window.partitionBy("piece", "stratum").orderBy("lot", "key")
    interleave_window = Window.partitionBy("piece").orderBy("fraction", "key")
    assignment = F.struct(
        "shard",
        (F.col("first_slot") + F.dense_rank().over(interleave_window) - 1).alias(
            "slot"
        ),
    )
    ranked = routed.repartitionById(n_partitions, "piece").withColumn(
        "rank", F.col("first_rank") + F.dense_rank().over(stratum_window) - 1
    )
    temp_col = unused_column_name(keys.rows)
    assigned = (
        _with_stratum_fraction(ranked, seed)
        .select("row", assignment.alias(temp_col))
        .select("row.*", temp_col)
    )
    return flatten_struct(keys.without_keys(assigned), temp_col).sortWithinPartitions(
        "shard", "slot"
    )


def write_shards(
    documents: DataFrame, path: str, n_shards: int, seed: int = 0, by: str = "source"
) -> DataFrame:
    """Write the result of ``assign_shards`` as Parquet to a new directory and read it back.

    Each shard is a ``shard=<n>`` partition directory whose files, read in part-number order, are sorted by slot. The
    write uses all tasks regardless of the number of shards. Empty shards have no directory.
    """
    assigned = assign_shards(documents, n_shards, seed, by)
    assigned.write.partitionBy("shard").parquet(path, compression="zstd")
    return documents.sparkSession.read.schema(assigned.schema).parquet(
        escape_glob(path)
    )


def _stratum_ranges(
    shuffled: DataFrame, n_shards: int, n_partitions: int, seed: int
) -> SizedFrame:
    """Compute the ``first`` and ``last`` sort key for each partition (``piece``) and ``stratum``.

    Each range is exploded to one row per overlapping bucket (``zone``) of the random sort value ``lot``.
    """
    ranked = with_exclusive_running_total(
        materialize(shuffled), "rank", F.lit(1), ["lot", "key"], by=["stratum"]
    )
    fractions = materialize(
        _with_stratum_fraction(
            ranked.withColumnRenamed("group_total", "stratum_size"), seed
        )
    )
    positions = with_exclusive_running_total(
        fractions, "position", F.lit(1), ["fraction", "key"]
    )

    def start_position_sql(part_col: str, n_parts: int) -> str:
        return f"({part_col} * group_total + {n_parts - 1}) DIV {n_parts}"

    ranges = positions.groupBy(
        F.expr(f"CAST(position * {n_shards} DIV group_total AS int) AS shard"),
        F.expr(f"CAST(position * {n_partitions} DIV group_total AS int) AS piece"),
        "stratum",
        "stratum_size",
        "group_total",
    ).agg(
        F.min(F.struct("lot", "key")).alias("first"),
        F.max(F.struct("lot", "key")).alias("last"),
        F.min("rank").alias("first_rank"),
    )
    first_slot = F.expr(
        f"{start_position_sql('piece', n_partitions)} - {start_position_sql('shard', n_shards)}"
    )
    buckets = F.expr(
        f"explode(sequence(floor(first.lot * {n_partitions}), floor(last.lot * {n_partitions})))"
    )
    return SizedFrame.store(
        ranges.withColumns({"first_slot": first_slot, "zone": buckets}).drop(
            "group_total"
        )
    )


def _with_stratum_fraction(ranked: DataFrame, seed: int) -> DataFrame:
    return ranked.withColumn(
        "fraction",
        (F.col("rank") + hash_fraction(seed, "stratum")) / F.col("stratum_size"),
    )
