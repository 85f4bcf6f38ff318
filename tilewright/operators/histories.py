"""Per-location time series analysis along a cube's last axis, which is time.

These operators use cell counts, so a location never has more rows than there are time steps, whatever its event volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilewright.functions.statistics import (
    Z_95,
    exact_product,
    mann_kendall_s,
    mann_kendall_z,
    scaled_variance,
)
from tilewright.operators.cube import Axis, Cube
from tilewright.operators.hotspots import hot_cells, score_all_cells
from tilewright.plans.expressions import with_columns_once
from tilewright.plans.joins import shuffle_partition_count


def hot_episodes(cube: Cube, min_z: float = Z_95) -> DataFrame:
    """Find runs of consecutive hot steps per location: ``first_step``, ``last_step``, ``n_steps`` and ``peak_z``."""
    *location_cols, time_col = cube.index
    # Gaps and islands: the time step minus the row number is constant within a run.
    run_id = F.col(time_col) - F.row_number().over(
        Window.partitionBy(*location_cols).orderBy(time_col)
    )
    return (
        hot_cells(cube, min_z)
        .withColumn("run", run_id)
        .groupBy(*location_cols, "run")
        .agg(
            F.min(time_col).alias("first_step"),
            F.max(time_col).alias("last_step"),
            F.count("*").cast("int").alias("n_steps"),
            F.max("z").alias("peak_z"),
        )
        .drop("run")
    )


def count_trends(cube: Cube, min_z: float = Z_95) -> DataFrame:
    """Run the Mann-Kendall test on each non-empty location's counts, returning ``s``, ``z`` and ``trend``."""
    *location_cols, _ = cube.index
    return _with_trend(
        _collect_series(cube.counts, location_cols, cube.axes[-1], "n"), min_z
    ).select(*location_cols, "s", "z", "trend")


def detect_surges(
    cube: Cube, history: int, deviations: int, min_count: int
) -> DataFrame:
    """Return cells whose ``n`` is more than ``deviations`` standard deviations above the location's rolling mean.

    The baseline covers the preceding ``history`` steps and is reported as ``base_mean`` and ``base_sd``. The test uses
    integer arithmetic, so a count exactly on the threshold is never flagged because of floating-point error.
    """
    *location_cols, time_col = cube.index
    trailing_window = (
        Window.partitionBy(*location_cols).orderBy(time_col).rangeBetween(-history, -1)
    )
    total = F.coalesce(F.sum("n").over(trailing_window), F.lit(0))
    sum_squares = F.coalesce(F.sum("square").over(trailing_window), F.lit(0))
    cells = cube.counts.withColumn("square", exact_product("n", "n")).withColumns(
        {"total": total, "squares": sum_squares}
    )
    variance = scaled_variance(F.lit(history), F.col("total"), F.col("squares"))
    excess = F.col("n") * history - F.col("total")
    return (
        cells.filter((F.col(time_col) >= history) & (F.col("n") >= min_count))
        .filter(
            (excess > 0) & (exact_product(excess, excess) > variance * deviations**2)
        )
        .withColumns(
            {
                "base_mean": F.col("total") / history,
                "base_sd": F.sqrt(variance) / history,
            }
        )
        .select(*cube.index, "n", "base_mean", "base_sd")
    )


def emerging_patterns(cube: Cube, min_z: float = Z_95) -> DataFrame:
    """Apply ``classify_histories`` to the Gi* scores of every location in a cube."""
    return classify_histories(
        score_all_cells(cube), cube.index[:-1], cube.axes[-1], min_z
    )


def classify_histories(
    scores: DataFrame,
    location_cols: Sequence[str],
    time_axis: Axis,
    min_z: float = Z_95,
    sustained_share: float = 0.9,
) -> DataFrame:
    """Classify each location's time series of ``z`` scores into a ``kind`` (hot or cold) and a ``pattern``.

    For hot spots, where *sustained* means hot in at least ``sustained_share`` of the time steps:

    ============ ===================================================================
    historical   sustained, but not hot in the last step
    intensifying sustained and currently hot, with a significant upward trend
    diminishing  sustained and currently hot, with a significant downward trend
    persistent   sustained and currently hot, with no significant trend
    oscillating  currently hot, and cold at some earlier step
    new          currently hot for the first time
    consecutive  hot in one continuous run through the last step, and never before
    sporadic     currently hot, and intermittently hot before
    ============ ===================================================================

    The first matching rule applies. Cold spots mirror hot spots, and other locations have ``none`` in both columns.
    """
    locations = _with_trend(
        _collect_series(scores, location_cols, time_axis, "z"), min_z
    )
    states = f"transform(series, z -> CASE WHEN z > {min_z}D THEN 'H' WHEN z < -{min_z}D THEN 'C' ELSE '.' END)"
    locations = with_columns_once(
        locations, history=F.expr(f"array_join({states}, '')")
    )
    history = F.col("history")

    def classify_pattern(
        state: str, opposite_state: str, intensifying_trend: str
    ) -> Column:
        is_sustained = (
            F.regexp_count(history, F.lit(state)) / time_axis.size >= sustained_share
        )
        return (
            F.when(~history.endswith(state), F.when(is_sustained, "historical"))
            .when(is_sustained & (F.col("trend") == intensifying_trend), "intensifying")
            .when(is_sustained & (F.col("trend") != "none"), "diminishing")
            .when(is_sustained, "persistent")
            .when(history.contains(opposite_state), "oscillating")
            .when(history.rlike(f"^[.]*+{state}$"), "new")
            .when(history.rlike(f"^[.]*+{state}++$"), "consecutive")
            .otherwise("sporadic")
        )

    locations = with_columns_once(
        locations,
        hot=classify_pattern("H", "C", "rising"),
        cold=classify_pattern("C", "H", "falling"),
    )
    # The current state takes precedence: a historical hot spot that is now cold is reported as cold.
    is_hot = F.col("hot").isNotNull() & ~history.endswith("C")
    return locations.select(
        *location_cols,
        F.when(is_hot, "hot")
        .when(F.col("cold").isNotNull(), "cold")
        .otherwise("none")
        .alias("kind"),
        F.when(is_hot, F.col("hot"))
        .otherwise(F.coalesce("cold", F.lit("none")))
        .alias("pattern"),
        F.regexp_count(history, F.lit("H")).alias("n_hot"),
        F.regexp_count(history, F.lit("C")).alias("n_cold"),
        F.element_at("series", -1).alias("last_z"),
        F.col("z").alias("trend_z"),
    )


def _collect_series(
    cells: DataFrame, location_cols: Sequence[str], time_axis: Axis, value_col: str
) -> DataFrame:
    """Collect each location's values into the time-ordered array ``series``. Missing and null values become 0."""
    # Repartition explicitly: there are few rows, but the trend test on each is expensive.
    grouped = cells.repartition(
        shuffle_partition_count(cells.sparkSession), *location_cols
    ).groupBy(*location_cols)
    by_step = grouped.agg(
        F.map_from_entries(F.collect_list(F.struct(time_axis.name, value_col))).alias(
            "by_step"
        )
    )
    series = F.expr(
        f"transform(sequence(0, {time_axis.size - 1}), step -> coalesce(by_step[step], 0))"
    )
    return with_columns_once(by_step, series=series).drop("by_step")


def _with_trend(locations: DataFrame, min_z: float) -> DataFrame:
    scored = with_columns_once(
        with_columns_once(locations, s=mann_kendall_s("series")),
        z=mann_kendall_z("series", "s"),
    )
    trend = (
        F.when(F.col("z") > min_z, "rising")
        .when(F.col("z") < -min_z, "falling")
        .otherwise("none")
    )
    return scored.withColumn("trend", trend)
