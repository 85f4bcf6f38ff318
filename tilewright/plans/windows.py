"""Skew-safe ranking, running totals, medians and lags that never shuffle a large group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilewright.plans.joins import (
    SizedFrame,
    row_salt,
    shuffle_partition_count,
    skew_safe_join,
)
from tilewright.plans.scratch import materialize

_ROWS_PER_TASK = 1 << 16


def top_rows(
    df: DataFrame, order_by: Sequence[Column | str], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows, overall or per group, with a 1-based ``rank``.

    Each task keeps at most ``k`` rows per group before the shuffle, so large groups do not cause skew.
    """
    if k < 0:
        raise ValueError(f"k must not be negative, but is {k}")
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    if not by:
        return df.orderBy(*order_by).limit(k).withColumn("rank", rank)
    spark = df.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        # Above this threshold Spark does not push down the group limit, so apply it per salt bucket first.
        salted = df.withColumn(
            "_slice", F.pmod(row_salt(df), shuffle_partition_count(spark))
        )
        bucket_rank = F.row_number().over(
            Window.partitionBy(*by, "_slice").orderBy(*order_by)
        )
        df = (
            salted.withColumn("rank", bucket_rank)
            .filter(F.col("rank") <= k)
            .drop("_slice", "rank")
        )
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def first_rows(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_rows(df, order_by, 1, by).drop("rank")


def with_running_total(
    df: DataFrame, position_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the running total of ``value_col``. ``position_col`` must hold distinct, non-negative integers."""
    df = df.withColumn("_stretch", F.expr(f"{position_col} DIV {_ROWS_PER_TASK}"))
    totals = df.groupBy("_stretch").agg(F.sum(value_col).alias("_total"))
    offset = F.sum("_total").over(Window.orderBy("_stretch")) - F.col("_total")
    offsets = totals.select("_stretch", offset.alias("_offset"))
    local_sum = F.sum(value_col).over(
        Window.partitionBy("_stretch").orderBy(position_col)
    )
    return (
        df.join(offsets, "_stretch")
        .withColumn(output_col, F.col("_offset") + local_sum)
        .drop("_stretch", "_offset")
    )


def with_ordered_running_totals(
    df: DataFrame, order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add the named global running totals, including the current row. Ties in ``order_by`` are ordered arbitrarily.

    Rows are range-partitioned evenly, splitting ties if needed, and only per-partition totals go to a single task.
    """
    salted = df.withColumns({**values, "_tie": row_salt(df)})
    partitioned = materialize(
        salted.repartitionByRange(*order_by, "_tie").withColumn(
            "_range", F.spark_partition_id()
        )
    )
    offset_exprs = [
        F.sum(F.sum(name)).over(Window.orderBy("_range")) - F.sum(name)
        for name in values
    ]
    offsets = partitioned.groupBy("_range").agg(F.array(*offset_exprs).alias("_before"))
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.withColumns(
            {name: F.sum(name).over(running_window) for name in values}
        )
        .join(
            SizedFrame.at_most(
                offsets, shuffle_partition_count(df.sparkSession), 2 + len(values)
            ).hinted(),
            "_range",
        )
        .withColumns(
            {name: F.col(name) + F.col("_before")[i] for i, name in enumerate(values)}
        )
        .drop("_range", "_tie", "_before")
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> SizedFrame:
    """Add 0-based global row numbers. ``order_by`` must have no ties. Only per-partition counts go to a single task."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_exprs = {
        "_range": F.spark_partition_id(),
        output_col: F.monotonically_increasing_id(),
    }
    checkpointed = SizedFrame.store(sorted_df.withColumns(id_exprs))
    offset = F.sum(F.count("*")).over(Window.orderBy("_range")) - 1 - F.max(output_col)
    offsets = SizedFrame.at_most(
        checkpointed.rows.groupBy("_range").agg(offset.alias("_shift")),
        shuffle_partition_count(df.sparkSession),
    )
    numbered = checkpointed.rows.join(offsets.hinted(), "_range").withColumn(
        output_col, F.col(output_col) + F.col("_shift")
    )
    return checkpointed.narrowed(numbered.drop("_range", "_shift"))


def exact_medians(df: DataFrame, by: str, value_col: str, step: int) -> DataFrame:
    """Compute the exact ``median`` of an integer column per group, averaging the two middle values for even counts.

    A histogram with bin width ``step`` locates the median bins, and only their values are counted individually.
    """

    def filter_to_median(
        counts: DataFrame, order_col: str, *partition_cols: str
    ) -> DataFrame:
        running_count = F.col("_before") + F.sum("count").over(
            Window.partitionBy(by, *partition_cols).orderBy(order_col)
        )
        with_offsets = counts.withColumn("_before", running_count - F.col("count"))
        return with_offsets.filter(
            "_before <= _total DIV 2 AND _before + count > (_total - 1) DIV 2"
        ).drop("count")

    binned = df.withColumn("_bin", F.expr(f"{value_col} DIV {step}"))
    initial_cols = {
        "_before": F.lit(0),
        "_total": F.sum("count").over(Window.partitionBy(by)),
    }
    median_bins = SizedFrame.store(
        filter_to_median(
            binned.groupBy(by, "_bin").count().withColumns(initial_cols), "_bin"
        )
    )
    value_counts = (
        skew_safe_join(binned, median_bins, [by, "_bin"])
        .groupBy(by, "_bin", *initial_cols, value_col)
        .count()
    )
    return (
        filter_to_median(value_counts, value_col, "_bin")
        .groupBy(by)
        .agg(F.avg(value_col).alias("median"))
    )


def with_previous_row(
    frame: SizedFrame,
    key: str,
    order_by: Sequence[str],
    columns: Sequence[str],
    rows_per_task: int = _ROWS_PER_TASK,
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's preceding row, or null for its first row.

    Inputs larger than ``rows_per_task`` are range-partitioned evenly, so one key may span many partitions. The last row
    of each partition is copied into the next one, where it sorts first and supplies the lag across the boundary.
    """
    previous = F.lag(F.struct(*columns))
    if frame.n_rows <= rows_per_task:
        return frame.rows.withColumn(
            "previous", previous.over(Window.partitionBy(key).orderBy(*order_by))
        )
    sort_cols = [key, *order_by]
    partitioned = materialize(
        frame.rows.repartitionByRange(*sort_cols).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    last_rows = first_rows(
        partitioned, [F.desc(name) for name in sort_cols], by=["_range"]
    )
    boundary_rows = last_rows.withColumns(
        {
            "_range": F.lead("_range").over(Window.orderBy("_range")),
            "_lent": F.lit(True),
        }
    )
    return (
        partitioned.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumn(
            "previous",
            previous.over(Window.partitionBy("_range", key).orderBy(*order_by)),
        )
        .filter("_lent IS NULL")
        .drop("_range", "_lent")
    )
