"""Forecast daily demand per location as its recent level times a weekly seasonality shared by all locations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilewright.operators.cube import Axis, Cube, all_cells
from tilewright.plans.joins import SizedFrame

DAYS_PER_WEEK = 7
HALF_LIVES = (7.0, 14.0, 28.0, 56.0)
# Pseudocounts that shrink each weekday factor towards 1, and each location's recent level towards its long-run mean.
_WEEKDAY_PRIOR = 100
_LEVEL_PRIOR = 50


def choose_half_life(
    cube: Cube, n_training_days: int, n_validation_days: int = 2 * DAYS_PER_WEEK
) -> float:
    """Select the best of ``HALF_LIVES`` by backtesting on the last training days. No later data is used."""
    *spatial_axes, day_axis = cube.axes
    training = Cube(
        cube.counts.filter(F.col(day_axis.name) < n_training_days),
        (*spatial_axes, Axis(day_axis.name, n_training_days)),
    )
    backtests = (
        forecast_counts(
            training, n_training_days - n_validation_days, half_life
        ).withColumn("half_life", F.lit(half_life))
        for half_life in HALF_LIVES
    )
    errors = (
        reduce(DataFrame.union, backtests)
        .groupBy("half_life")
        .agg(F.expr("avg(abs(predicted - actual)) AS error"))
    )
    best = errors.orderBy("error", "half_life").first()
    return best.half_life if best else HALF_LIVES[-1]


def forecast_counts(
    cube: Cube, n_training_days: int, half_life_days: float
) -> DataFrame:
    """Train on the first days of a daily cube and forecast the rest, for every location seen in training.

    Each cell has its ``actual`` count, its ``predicted`` count, and the location's training mean as a ``baseline``.
    """
    *location_cols, day_col = cube.index
    n_days = cube.axes[-1].size
    if not DAYS_PER_WEEK <= n_training_days < n_days:
        raise ValueError(
            f"training needs a week and must leave a day to forecast, so not {n_training_days} days"
        )
    weekday = F.col(day_col) % DAYS_PER_WEEK
    recency = F.pow(F.lit(0.5), (n_training_days - F.col(day_col)) / half_life_days)
    training = cube.counts.filter(F.col(day_col) < n_training_days).withColumn(
        "weekday", weekday
    )
    calendar = all_cells(cube.counts.sparkSession, [Axis(day_col, n_training_days)])
    seasonality = _weekday_factors(
        training, calendar.withColumns({"weekday": weekday, "recency": recency})
    )
    seasonality = SizedFrame.at_most(seasonality, DAYS_PER_WEEK).hinted()

    mean, total = F.col("baseline"), F.sum("n")
    # Cap outliers so that a one-off event does not inflate the level for weeks.
    expected = mean * F.col("factor")
    capped_count = F.least("n", 2 * expected + 4 * F.sqrt(expected) + 1)
    recent_level = F.sum(capped_count * recency / F.col("exposure"))
    levels = (
        training.join(seasonality, "weekday")
        .withColumn(
            "baseline", total.over(Window.partitionBy(*location_cols)) / n_training_days
        )
        .groupBy(*location_cols, "baseline")
        .agg(
            (mean + (recent_level - mean) * total / (total + _LEVEL_PRIOR)).alias(
                "level"
            )
        )
    )

    # The Poisson median is about 1/6 below the rate, and near 0 where events are rare.
    rate = F.col("level") * F.col("factor")
    approx_median = rate * rate / (rate + 1 / 6)
    return (
        levels.withColumn(
            day_col, F.explode(F.sequence(F.lit(n_training_days), F.lit(n_days - 1)))
        )
        .withColumn("weekday", weekday)
        .join(seasonality, "weekday")
        .join(cube.counts, cube.index, "left")
        .select(
            *cube.index,
            F.coalesce("n", F.lit(0)).alias("actual"),
            approx_median.alias("predicted"),
            "baseline",
        )
    )


def _weekday_factors(training: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute the seasonal ``factor`` of each ``weekday``: its demand relative to an average day.

    ``exposure`` is the recency-weighted total that a location with level 1 would have over the training days.
    """
    per_weekday = (
        training.unionByName(
            calendar.withColumn("n", F.lit(0)), allowMissingColumns=True
        )
        .groupBy("weekday")
        .agg(
            F.sum("n").alias("n"),
            F.count("recency").alias("days"),
            F.sum("recency").alias("recency"),
        )
    )
    global_window = Window.partitionBy()
    expected = (
        F.sum("n").over(global_window)
        * F.col("days")
        / F.sum("days").over(global_window)
    )
    factors = per_weekday.withColumn(
        "factor", (F.col("n") + _WEEKDAY_PRIOR) / (expected + _WEEKDAY_PRIOR)
    )
    exposure = F.sum(F.col("factor") * F.col("recency")).over(global_window)
    return factors.select("weekday", "factor", exposure.alias("exposure"))
