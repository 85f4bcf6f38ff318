"""Equi-joins that broadcast a side based on its measured size, and otherwise salt the hot keys.

Spark's own size estimates ignore ``explode``, which produces most of the join inputs in this library.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    MapType,
    StringType,
    StructType,
)

from tilewright.plans.scratch import materialize_with_metrics

BROADCAST_BYTES_SETTING = "spark.tilewright.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
SORT_BYTES_SETTING = "spark.tilewright.sortBytes"
DEFAULT_SORT_BYTES = 32 << 20
FIELD_BYTES = 8

_ONE_TASK_BYTES = 1 << 20
# Salt buckets are hash-partitioned, so several small buckets per task balance the load better than one large bucket.
_SLICES_PER_TASK = 4


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame with its row count and estimated size in bytes."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def measure(cls, df: DataFrame) -> SizedFrame:
        """Measure a DataFrame without checkpointing it. Use this when it is cheap to recompute."""
        return cls(
            df,
            **df.agg(*(metric.alias(name) for name, metric in _size(df).items()))
            .first()
            .asDict(),
        )

    @classmethod
    def store(cls, df: DataFrame) -> SizedFrame:
        """Checkpoint a DataFrame and measure it in the same pass."""
        checkpointed, size = materialize_with_metrics(df, **_size(df))
        # With an explicit single partition, Spark aggregates and sorts without a shuffle, saving a job each time.
        return cls(
            (
                checkpointed.coalesce(1)
                if size["n_bytes"] <= _ONE_TASK_BYTES
                else checkpointed
            ),
            **size,
        )

    @classmethod
    def at_most(
        cls, df: DataFrame, n_rows: int, n_values: int | None = None
    ) -> SizedFrame:
        """Estimate the size from a known row limit and ``n_values`` numbers per row (one per column by default)."""
        return cls(
            df, n_rows, n_rows * FIELD_BYTES * (1 + (n_values or len(df.columns)))
        )

    @property
    def broadcastable(self) -> bool:
        threshold = self.rows.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        return self.n_bytes <= int(threshold)

    def narrowed(self, df: DataFrame) -> SizedFrame:
        """Reuse this size as the upper bound for a derived DataFrame that cannot be larger."""
        return SizedFrame(df, self.n_rows, self.n_bytes)

    def hinted(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it is small enough, or a sort-merge join hint otherwise."""
        return self.rows.hint("broadcast" if self.broadcastable else "merge")


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row in a broadcast."""
    return _estimate_struct_bytes(df.schema, F.col)


def _estimate_struct_bytes(
    schema: StructType, get_field: Callable[[str], Column]
) -> Column:
    size = F.lit(FIELD_BYTES * (1 + len(schema))).cast("bigint")
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += F.coalesce(F.octet_length(get_field(field.name)), F.lit(0))
        elif isinstance(field.dataType, StructType):
            size += _estimate_struct_bytes(
                field.dataType, get_field(field.name).getField
            )
        elif isinstance(field.dataType, (ArrayType, MapType)):
            # A nested number takes at least two characters as JSON, and eight bytes in memory.
            size += (
                F.coalesce(
                    F.octet_length(F.to_json(get_field(field.name))), F.lit(0)
                ).cast("bigint")
                * 4
            )
    return size


def _size(df: DataFrame) -> dict[str, Column]:
    return {
        "n_rows": F.count("*"),
        "n_bytes": F.coalesce(F.sum(estimate_row_bytes(df)), F.lit(0)),
    }


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sort_partition_count(*frames: SizedFrame) -> int:
    """Return the partition count needed to sort the frames together without spilling, at least the session default."""
    spark = frames[0].rows.sparkSession
    bytes_per_task = int(spark.conf.get(SORT_BYTES_SETTING, str(DEFAULT_SORT_BYTES)))
    if bytes_per_task < 1:
        raise ValueError(
            f"{SORT_BYTES_SETTING} must be positive, but is {bytes_per_task}"
        )
    return max(
        shuffle_partition_count(spark),
        math.ceil(sum(frame.n_bytes for frame in frames) / bytes_per_task),
    )


def shuffled_by(df: DataFrame, keys: Sequence[str], width: int) -> DataFrame:
    """Repartition by ``keys`` into ``width`` partitions. At the session default, AQE may coalesce small partitions."""
    return (
        df.repartition(*keys)
        if width == shuffle_partition_count(df.sparkSession)
        else df.repartition(width, *keys)
    )


def skew_safe_join(
    left: DataFrame,
    right: SizedFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Equi-join on ``keys`` and an optional ``condition``, as an inner, left, left semi or left anti join.

    A small ``right`` is broadcast to avoid shuffling ``left``. Otherwise both are shuffled, with hot keys salted.
    """
    if right.broadcastable:
        return _join(left, right.hinted(), keys, how, condition)
    return salted_join(left, right.rows, keys, how, condition)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    sample_fraction: float = 0.01,
    width: int | None = None,
) -> DataFrame:
    """Run a shuffle join with hot keys salted, using ``width`` partitions or the session default.

    Each side is sampled to find keys with more than one partition's share of its rows. Rows with a hot key are
    split into salt buckets, and the other side's matching rows are replicated to each bucket. Sampling only affects
    load balancing, never the result. Hot keys on the right side are split only for inner joins.
    """
    width = width or shuffle_partition_count(left.sparkSession)
    left_buckets = _salt_buckets_per_hot_key(left, keys, sample_fraction, width)
    right_buckets = (
        _salt_buckets_per_hot_key(right, keys, sample_fraction, width)
        if how == "inner"
        else {}
    )
    hot_keys = sorted(left_buckets.keys() | right_buckets.keys())
    if not hot_keys:
        if width != shuffle_partition_count(left.sparkSession):
            left = left.repartition(width, *keys)
            right = right.repartition(width, *keys)
        return _join(left, right.hint("merge"), keys, how, condition)

    bucket_counts = {
        "_key": hot_keys,
        "_left_slices": [left_buckets.get(key, 1) for key in hot_keys],
        "_right_slices": [right_buckets.get(key, 1) for key in hot_keys],
    }
    # Safe to broadcast: each side has fewer hot keys than there are shuffle partitions.
    bucket_lookup = F.broadcast(
        left.sparkSession.createDataFrame(pa.table(bucket_counts))
    )
    salt_keys = ["_left_salt", "_right_salt"]

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salts = {
            f"_{side}_salt": F.pmod(
                row_salt(df), F.expr(f"coalesce(_{side}_slices, 1)")
            ),
            f"_{other_side}_salt": F.expr(
                f"explode(sequence(0, coalesce(_{other_side}_slices, 1) - 1))"
            ),
        }
        salted = (
            df.withColumn("_key", F.xxhash64(*keys))
            .join(bucket_lookup, "_key", "left")
            .withColumns(salts)
        )
        # Set the partition count explicitly: identical rows compress so well that AQE would coalesce the buckets.
        return salted.drop(*bucket_counts).repartition(width, *keys, *salt_keys)

    salted_right = add_salt(right, "right", "left").hint("merge")
    return _join(
        add_salt(left, "left", "right"),
        salted_right,
        [*keys, *salt_keys],
        how,
        condition,
    ).drop(*salt_keys)


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    right_aliases = {key: f"_partner_{key}" for key in keys}
    keys_match = F.expr(
        " AND ".join(f"`{key}` = `{alias}`" for key, alias in right_aliases.items())
    )
    join_condition = keys_match if condition is None else keys_match & condition
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def row_salt(df: DataFrame) -> Column:
    """Hash each row with its partition ID to spread duplicates. Unlike ``rand``, this is stable across task retries."""
    atomic_cols = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    return F.xxhash64(F.spark_partition_id(), *atomic_cols)


def _salt_buckets_per_hot_key(
    df: DataFrame, keys: Sequence[str], sample_fraction: float, width: int
) -> dict[int, int]:
    sample = df.select(F.xxhash64(*keys).alias("key")).sample(sample_fraction, seed=0)
    # The rollup adds the total sample count under the key None.
    counts = dict(
        sample.rollup("key").count().orderBy(F.desc("count")).limit(width + 1).collect()
    )
    total = counts.pop(None, 0)
    load_factors = {key: count * width / total for key, count in counts.items()}
    return {
        key: math.ceil(factor * _SLICES_PER_TASK)
        for key, factor in load_factors.items()
        if factor > 1
    }
