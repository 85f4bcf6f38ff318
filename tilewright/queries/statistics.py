"""Hotspot statistics: significance, spatial extent and trends over time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewright.functions.clock import DateRange
from tilewright.operators import autocorrelation, histories, significance
from tilewright.operators.grid import (
    CITY_AREA,
    CITY_GRID,
    covered_dates_cube,
    daily_cube,
)
from tilewright.operators.regions import summarize_hot_regions
from tilewright.operators.scan import scan_for_clusters
from tilewright.queries import inputs, sql

RESET_CLOCK_DATES = (date(2010, 1, 1),)
"""Default dates that a taxi meter reports after a clock reset."""

_NEIGHBOR_PAIRS = """pairs AS (
    SELECT a, b FROM (
        SELECT a, i + di AS i, j + dj AS j, t + dt AS t
        FROM {0} a, range(-1, 2) r1(di), range(-1, 2) r2(dj), range(-1, 2) r3(dt) WHERE di <> 0 OR dj <> 0 OR dt <> 0)
    JOIN {0} b USING (i, j, t))"""


def hotspot_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hot and cold cells that are significant at a 5% false discovery rate (FDR)."""
    return significance.significant_cells(
        inputs.build_pickup_cube(spark, data_dir)
    ).drop("p")


def hotspot_permutation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's hotspot p-value by permutation test, without assuming normally distributed counts."""
    return significance.permutation_p_values(inputs.build_pickup_cube(spark, data_dir))


def space_time_scan(
    spark: SparkSession,
    data_dir: str,
    n_boxes: int = 5,
    n_shuffles: int = 19,
    seed: int = 0,
) -> DataFrame:
    """Return the space-time boxes of any size with the most significant excess of pickups, and their p-values."""
    return scan_for_clusters(
        inputs.build_pickup_cube(spark, data_dir), n_boxes, n_shuffles, seed
    )


def global_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure global space-time autocorrelation of pickups with Moran's I and Geary's C."""
    return autocorrelation.global_statistics(inputs.build_pickup_cube(spark, data_dir))


GLOBAL_AUTOCORRELATION_SQL = f"""
WITH {sql.PICKUP_SCORES},
deviations AS (SELECT i, j, t, n - mean AS d FROM cells, moments),
{_NEIGHBOR_PAIRS.format('deviations')},
spread AS (SELECT nullif(sum(d * d), 0) AS q FROM deviations)
SELECT count(*) AS n_links, 68200 * sum(a.d * b.d) / (count(*) * any_value(q)) AS moran_i,
       68199 * sum((a.d - b.d) ** 2) / (2 * count(*) * any_value(q)) AS geary_c
FROM pairs, spread
"""


def local_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use local Moran's I to distinguish clusters from outliers, such as a high-count cell with low-count neighbors."""
    return autocorrelation.local_moran(inputs.build_pickup_cube(spark, data_dir))


LOCAL_AUTOCORRELATION_SQL = f"""
WITH {sql.PICKUP_SCORES}
SELECT {sql.DAY_CELL}, n, (s - n) / (w - 1) AS neighbor_mean,
       (n - mean) * (neighbor_mean - mean) / nullif(sd * sd, 0) AS local_i,
       if(n > mean, 'H', 'L') || if(neighbor_mean > mean, 'H', 'L') AS quadrant
FROM scores
"""


def hot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent hot cells into space-time regions so that each hotspot is reported once."""
    regions = summarize_hot_regions(inputs.build_pickup_cube(spark, data_dir))
    return regions.withColumnsRenamed(
        {"total": "n_trips", "first_step": "first_day", "last_step": "last_day"}
    )


HOT_REGIONS_SQL = f"""
WITH RECURSIVE {sql.PICKUP_SCORES},
hot AS (SELECT ((i * 55 + j) * 31 + t)::BIGINT AS node, i, j, t, n, z FROM scores WHERE z > 1.96e0),
{_NEIGHBOR_PAIRS.format('hot')},
links AS (SELECT a.node AS a, b.node AS b FROM pairs),
{sql.connected_components_cte('SELECT node FROM hot', 'links')}
SELECT label AS region_id, count(*) AS n_cells, sum(n)::BIGINT AS n_trips,
       min(t) AS first_day, max(t) AS last_day, max(z) AS peak_z
FROM hot JOIN labels USING (node) GROUP BY label
"""


def hotspot_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's runs of consecutive hot days in Q1, to distinguish persistent from transient hotspots."""
    return histories.hot_episodes(
        inputs.build_daily_pickup_cube(spark, data_dir)
    ).select(
        "lat_idx",
        "lon_idx",
        inputs.FIRST_QUARTER.date_at("first_step").alias("first_date"),
        inputs.FIRST_QUARTER.date_at("last_step").alias("last_date"),
        F.col("n_steps").alias("n_days"),
        "peak_z",
    )


_QUARTER_SCORES = sql.scores(
    "SELECT 0, lat_idx, lon_idx, quarter_day, count(*) FROM pickups GROUP BY ALL",
    "SELECT 0, 40, 55, 90",
)
HOTSPOT_EPISODES_SQL = f"""
WITH {sql.PICKUPS}, {_QUARTER_SCORES},
runs AS (SELECT *, count(*) FILTER (z <= 1.96e0) OVER (PARTITION BY i, j ORDER BY t) AS breaks FROM scores)
SELECT i AS lat_idx, j AS lon_idx, DATE '2015-01-01' + min(t) AS first_date, DATE '2015-01-01' + max(t) AS last_date,
       count(*)::INT AS n_days, max(z) AS peak_z
FROM runs WHERE z > 1.96e0 GROUP BY i, j, breaks
"""


def emerging_hotspot_patterns(
    spark: SparkSession,
    data_dir: str,
    period: DateRange | None = None,
    reset_dates: Sequence[date] = RESET_CLOCK_DATES,
) -> DataFrame:
    """Classify each location's time series of daily Gi* scores as a pattern such as new or persistent.

    If ``period`` is omitted, the series covers every date with a pickup except ``reset_dates``. Each row includes the
    series' first and last date, and ``n_left_out``: the number of city pickups whose date is null or not in the series.
    """
    pickups = inputs.load_pickups(spark, data_dir).filter(CITY_AREA.holds_point())
    if period:
        cube = daily_cube(pickups, CITY_GRID, period).stored()
        dates = period.dates()
    else:
        cube, dates = covered_dates_cube(
            pickups.filter(~F.col("ts").cast("date").isin(list(reset_dates))), CITY_GRID
        )
    n_excluded = pickups.count() - cube.summary().first()["total"]
    date_bounds = {
        "first_date": min(dates, default=None),
        "last_date": max(dates, default=None),
    }
    date_columns = {name: F.lit(day).cast("date") for name, day in date_bounds.items()}
    return histories.emerging_patterns(cube).withColumns(
        {**date_columns, "n_left_out": F.lit(n_excluded).cast("bigint")}
    )


def cell_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Mann-Kendall trend test on each location's daily pickup counts for the first quarter."""
    return histories.count_trends(inputs.build_daily_pickup_cube(spark, data_dir))


CELL_TRENDS_SQL = f"""
WITH {sql.DAILY_COUNTS},
signs AS (
    SELECT lat_idx, lon_idx, sum(sign(later.n - earlier.n))::BIGINT AS s
    FROM daily earlier JOIN daily later USING (lat_idx, lon_idx)
    WHERE earlier.quarter_day < later.quarter_day GROUP BY ALL),
variances AS (
    SELECT lat_idx, lon_idx, (90 * 89 * 185 - sum(t * (t - 1) * (2 * t + 5))) / 18 AS v
    FROM (SELECT lat_idx, lon_idx, n, count(*) AS t FROM daily GROUP BY ALL) GROUP BY ALL)
SELECT lat_idx, lon_idx, s, if(s = 0, 0, (s - sign(s)) / sqrt(v)) AS z,
       CASE WHEN z > 1.96e0 THEN 'rising' WHEN z < -1.96e0 THEN 'falling' ELSE 'none' END AS trend
FROM signs JOIN variances USING (lat_idx, lon_idx)
"""


def cell_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily pickup surges against each location's trailing 28-day baseline. City-wide scores mask these."""
    surges = histories.detect_surges(
        inputs.build_daily_pickup_cube(spark, data_dir),
        history=28,
        deviations=4,
        min_count=3,
    )
    pickup_date = inputs.FIRST_QUARTER.date_at("day_idx").alias("pickup_date")
    return surges.select("lat_idx", "lon_idx", pickup_date, "n", "base_mean", "base_sd")


CELL_SURGES_SQL = f"""
WITH {sql.DAILY_COUNTS},
bases AS (
    SELECT *, sum(n) OVER past AS total, 28 * sum(n * n) OVER past - sum(n) OVER past * sum(n) OVER past AS spread
    FROM daily
    WINDOW past AS (PARTITION BY lat_idx, lon_idx ORDER BY quarter_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT lat_idx, lon_idx, DATE '2015-01-01' + quarter_day AS pickup_date, n,
       total / 28 AS base_mean, sqrt(spread) / 28 AS base_sd
FROM bases WHERE quarter_day >= 28 AND n >= 3 AND 28 * n > total AND (28 * n - total) * (28 * n - total) > 16 * spread
"""
