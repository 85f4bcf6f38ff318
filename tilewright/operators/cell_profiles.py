"""Per-cell summaries using mergeable sketches, so even a hot cell shuffles at most one sketch per task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright.functions.clock import month_start
from tilewright.functions.geometry import is_finite
from tilewright.operators.grid import Grid


def distinct_per_cell(
    events: DataFrame, grid: Grid, value_col: str, precision_bits: int = 14
) -> DataFrame:
    """Return the approximate distinct count (``estimate``) per cell and ``period``, a month (``yyyy-MM``) or ``all``.

    The standard error is about ``2 ** (-precision_bits / 2)``. The overall counts are computed by merging the monthly
    HyperLogLog sketches, which avoids a second pass.
    """
    monthly_sketches = (
        grid.bin_events(events.filter(F.col(value_col).isNotNull()))
        .groupBy(*grid.names, month_start("ts").alias("month"))
        .agg(F.hll_sketch_agg(value_col, precision_bits).alias("sketch"))
    )
    periods = F.array(
        F.format_string("%04d-%02d", F.year("month"), F.month("month")), F.lit("all")
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy(*grid.names, "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate"))
    )


def quantiles_per_cell(
    points: DataFrame,
    grid: Grid,
    value_col: str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return the count ``n`` of finite values per cell and their named approximate quantiles, without interpolation."""
    percentiles = F.percentile_approx(
        value_col, list(quantiles.values()), int(1 / rank_error)
    )
    binned = grid.bin(points.filter(is_finite(value_col)))
    cells = binned.groupBy(*grid.names).agg(
        F.count("*").alias("n"), percentiles.alias("at")
    )
    return cells.select(
        *grid.names,
        "n",
        *(F.col("at")[i].alias(name) for i, name in enumerate(quantiles)),
    )
