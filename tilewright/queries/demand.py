"""Taxi demand queries: spatial distribution, fares, cab supply and forecasts."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewright.jobs import duration_model
from tilewright.jobs.evaluation import evaluate
from tilewright.operators.catchments import catchments
from tilewright.operators.cell_profiles import distinct_per_cell, quantiles_per_cell
from tilewright.operators.centers import find_centers
from tilewright.operators.density import kernel_density
from tilewright.operators.forecast import choose_half_life, forecast_counts
from tilewright.operators.grid import CITY_AREA, CITY_GRID
from tilewright.operators.versions import current_trips
from tilewright.operators.waits import waits_by_zone
from tilewright.plans.scratch import materialize, create_scratch_folder
from tilewright.queries import inputs, sql
from tilewright.sources.tables import read_table

FIRST_FORECAST_DATE = date(2015, 3, 18)
FIRST_PREDICTED_TRIP_DATE = date(2015, 3, 1)


def pickup_kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate from exact pickup coordinates on a 0.002-degree grid."""
    return kernel_density(
        inputs.load_pickups(spark, data_dir),
        replace(CITY_GRID, step=0.002),
        bandwidth=0.005,
    )


PICKUP_KERNEL_DENSITY_SQL = f"""
WITH pickups AS (SELECT pickup_lat, pickup_lon, {sql.place(step='0.002e0')} FROM taxi_trips WHERE {sql.in_city_bounds()}),
reach AS (
    SELECT lat_idx + di AS i, lon_idx + dj AS j,
           ((40.501e0 + 0.002e0 * i - pickup_lat) ** 2 + (-74.249e0 + 0.002e0 * j - pickup_lon) ** 2) / 25e-6 AS u
    FROM pickups, range(-4, 5) r1(di), range(-4, 5) r2(dj)),
sums AS (SELECT i, j, sum(3 / (pi() * 25e-6) * (1 - u) ** 2) AS density FROM reach WHERE u < 1 GROUP BY i, j)
SELECT i::INT AS lat_idx, j::INT AS lon_idx, coalesce(density, 0) AS density
FROM (FROM range(200) a(i), range(275) b(j)) LEFT JOIN sums USING (i, j)
"""


def nearest_stand_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each city pickup to its nearest taxi stand, and aggregate pickup counts and distances per stand."""
    stands = read_table(spark, data_dir, "taxi_stands").selectExpr(
        "stand_id", "lat AS x", "lon AS y"
    )
    demand = catchments(
        inputs.load_pickups(spark, data_dir), stands, "stand_id", CITY_AREA
    )
    return demand.withColumnRenamed("n_points", "n_pickups")


NEAREST_STAND_DEMAND_SQL = f"""
WITH pickups AS (
    SELECT row_number() OVER () AS pickup, pickup_lat AS x, pickup_lon AS y FROM taxi_trips WHERE {sql.in_city_bounds()}),
stands AS (SELECT stand_id, lat AS x, lon AS y FROM taxi_stands WHERE {sql.all_finite('lat', 'lon')}),
best AS (
    SELECT min({{'d2': {sql.squared_distance('p', 's')}, 'id': stand_id}}) AS stand FROM pickups p, stands s GROUP BY pickup)
SELECT stand_id, count(stand.id) AS n_pickups, avg(sqrt(stand.d2)) AS mean_dist, max(sqrt(stand.d2)) AS max_dist
FROM taxi_stands LEFT JOIN best ON stand_id = stand.id GROUP BY stand_id
"""


def cab_waits_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how long cabs wait for their next fare, per drop-off zone."""
    return waits_by_zone(
        current_trips(read_table(spark, data_dir, "taxi_trips")),
        inputs.city_zones(spark, data_dir),
    )


CAB_WAITS_BY_ZONE_SQL = f"""
WITH {sql.ZONES},
gaps AS (
    SELECT dropoff_lat AS x, dropoff_lon AS y,
           (epoch_us(lead(pickup_ts) OVER cab) - epoch_us(dropoff_ts)) / 1e6 AS gap
    FROM (SELECT DISTINCT ON (trip_id) * FROM taxi_trips ORDER BY trip_id, revision DESC)
    WHERE cab_id IS NOT NULL AND dropoff_ts >= pickup_ts
    WINDOW cab AS (PARTITION BY cab_id ORDER BY pickup_ts, trip_id)),
zoned AS (
    SELECT gap, if(gap BETWEEN 0 AND 14400, gap, NULL) AS wait,
           (SELECT zone_id FROM rects WHERE {sql.IN_RECT}
            ORDER BY (xmax - xmin) * (ymax - ymin), zone_id LIMIT 1) AS zone_id
    FROM gaps WHERE gap IS NOT NULL)
SELECT zone_id, count(*) FILTER (gap < 0) AS n_overlaps, count(*) FILTER (gap > 14400) AS n_breaks,
       count(wait) AS n_waits, avg(wait) AS mean_wait, median(wait) AS median_wait
FROM zoned GROUP BY zone_id
"""


def pickup_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 pickup cluster centres, independent of any grid, as candidate sites for taxi stands."""
    centers = find_centers(
        inputs.load_pickups(spark, data_dir), CITY_AREA, bands=(4, 5), tolerance=0.0005
    )
    return centers.withColumnsRenamed({"x": "lat", "y": "lon", "n_points": "n_trips"})


def cell_distinct_cabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cabs per cell, monthly and overall, to distinguish broad demand from a few busy cabs."""
    cab_counts = distinct_per_cell(
        inputs.load_pickups(spark, data_dir), CITY_GRID, "cab_id"
    )
    return cab_counts.withColumnRenamed("estimate", "est_cabs")


def cell_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the p50, p90 and p99 fares per pickup cell, to show the fare value of each hotspot."""
    return quantiles_per_cell(
        inputs.load_pickups(spark, data_dir),
        CITY_GRID,
        "fare",
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
    )


def cell_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily pickups per cell for the last two weeks of March from earlier days, alongside the actuals."""
    cube = inputs.build_daily_pickup_cube(spark, data_dir).stored()
    n_training_days = (FIRST_FORECAST_DATE - inputs.FIRST_QUARTER.first).days
    forecast = forecast_counts(
        cube, n_training_days, choose_half_life(cube, n_training_days)
    )
    pickup_date = inputs.FIRST_QUARTER.date_at("day_idx").alias("pickup_date")
    evaluation = evaluate(forecast, "actual", "predicted", "baseline")
    return evaluation.rows.select(
        "lat_idx", "lon_idx", pickup_date, "actual", "predicted"
    )


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each trip from March onwards, using a model trained on earlier trips."""
    trips = materialize(
        duration_model.prepare_trip_durations(
            read_table(spark, data_dir, "taxi_trips"), CITY_AREA
        )
    )
    is_training = F.col("pickup_ts").cast("date") < FIRST_PREDICTED_TRIP_DATE
    model_path = create_scratch_folder(spark, "model")
    duration_model.train_duration_model(trips.filter(is_training), model_path)
    predictions = duration_model.predict_durations(
        trips.filter(~is_training), model_path
    )
    evaluation = evaluate(
        predictions, "actual_seconds", "predicted_seconds", "baseline_seconds"
    )
    return evaluation.rows.select("trip_id", "actual_seconds", "predicted_seconds")
