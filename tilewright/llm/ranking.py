"""Running totals in a seeded random order, distributed across all tasks regardless of group size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilewright.plans.joins import shuffle_partition_count

# Buckets are hash partitioned, so several small buckets per task balance the load better than one large bucket.
_BUCKETS_PER_TASK = 8


def hash_fraction(seed: int, *key_cols: Column | str) -> Column:
    """Hash the seed and key columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 11) / float(1 << 53)


def with_exclusive_running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over the group's preceding rows, and ``group_total``, its full sum.

    The first ``order_by`` column must be uniformly distributed over [0, 1), and the ``by`` keys must not be null. That
    range is split into buckets. Rows are sorted within each bucket, and the group-level window only processes one
    subtotal per bucket.
    """
    n_buckets = _BUCKETS_PER_TASK * shuffle_partition_count(df.sparkSession)
    df = df.withColumns(
        {"_stretch": F.floor(F.col(order_by[0]) * n_buckets), "_value": value}
    )
    group_window = Window.partitionBy(*by)
    bucket_offsets = (
        df.groupBy(*by, "_stretch")
        .agg(F.sum("_value").alias("_value"))
        .select(
            *by,
            "_stretch",
            (
                F.sum("_value").over(group_window.orderBy("_stretch")) - F.col("_value")
            ).alias("_start"),
            F.sum("_value").over(group_window).alias("group_total"),
        )
    )
    bucket_window = (
        Window.partitionBy(*by, "_stretch")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    exclusive_total = (
        F.col("_start") + F.sum("_value").over(bucket_window) - F.col("_value")
    )
    joined = df.join(bucket_offsets.hint("merge"), [*by, "_stretch"])
    return joined.withColumn(output_col, exclusive_total).drop(
        "_stretch", "_value", "_start"
    )
