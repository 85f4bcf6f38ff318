"""Top 50 hotspot cells by Getis-Ord Gi* score, for various grids, time axes and inputs."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tilewright.functions.clock import DateRange
from tilewright.functions.sampling import sample_level
from tilewright.jobs.backfill import REPORTS_TABLE, backfill_reports
from tilewright.jobs.hotspot_report import write_hotspot_report
from tilewright.operators import grid
from tilewright.operators.cube import Cube
from tilewright.operators.grid import CITY_AREA, CITY_GRID, Grid
from tilewright.operators.hotspots import (
    TOP_CELLS,
    hottest_cells,
    hottest_cells_from_samples,
    hottest_cells_of_sparse_cube,
)
from tilewright.plans.joins import SizedFrame
from tilewright.plans.scratch import create_scratch_folder
from tilewright.queries import inputs, sql
from tilewright.sources.store import TableStore
from tilewright.sources.tables import read_table

STEPS_IN_MILLIDEGREES = (2, 5, 10, 20)
REPORT_DATES = DateRange(date(2015, 1, 31), date(2015, 3, 31))


def hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top (latitude, longitude, day) cells by Gi* score for pickups in the trip table."""
    cube = inputs.build_pickup_cube(spark, data_dir)
    return hottest_cells(cube).select("rank", *cube.index, "z")


HOTSPOTS_SQL = f"WITH {sql.PICKUP_SCORES} SELECT rank, {sql.DAY_CELL}, z FROM scores WHERE {sql.TOP_50}"


def hotspot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end job from trip files to a report file. Cells are identified by their south-west corner."""
    input_dir = inputs.restore_archived_files(spark, data_dir, "trip_lines")
    return write_hotspot_report(
        spark, input_dir, f"{create_scratch_folder(spark, 'hotspots')}/hotspots.csv"
    ).hotspots


HOTSPOT_REPORT_SQL = f"""
WITH {sql.FILE_PICKUPS}, {sql.scores(sql.DAY_COUNTS)}
SELECT rank, (4050 + i) / 100 AS lat, (j - 7425) / 100 AS lon, t AS day_idx, z FROM scores WHERE {sql.TOP_50}
"""


def hotspot_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip records in the top hotspot cells, each with its cell's rank."""
    top_cells = SizedFrame.at_most(hotspots(spark, data_dir), TOP_CELLS)
    trips = CITY_GRID.bin_events(inputs.load_pickups(spark, data_dir)).join(
        top_cells.hinted(), ["lat_idx", "lon_idx", "day_idx"]
    )
    return trips.select("rank", "trip_id", "revision", "pickup_ts", "fare")


HOTSPOT_TRIPS_SQL = f"""
WITH {sql.PICKUP_SCORES}
SELECT rank, trip_id, revision, pickup_ts, fare
FROM pickups JOIN scores ON lat_idx = i AND lon_idx = j AND day_idx = t WHERE {sql.TOP_50}
"""


def hotspots_fine_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly street-level hotspots for the first quarter on a 0.001-degree grid (475 million cells)."""
    cube = grid.hourly_cube(
        inputs.load_pickups(spark, data_dir),
        replace(CITY_GRID, step=0.001),
        inputs.FIRST_QUARTER,
    )
    return hottest_cells_of_sparse_cube(cube).select("rank", *cube.index, "z")


# The grid is too large to enumerate. Among cells with an empty neighborhood, corners score highest, then edges.
HOTSPOTS_FINE_GRID_SQL = f"""
WITH counts AS (
    SELECT {sql.place(step='0.001e0')}, datediff('hour', TIMESTAMP '2015-01-01', pickup_ts) AS hour_idx, count(*) AS n
    FROM taxi_trips WHERE {sql.in_city_bounds()} AND pickup_ts >= '2015-01-01' AND pickup_ts < '2015-04-01' GROUP BY ALL),
moments AS (
    SELECT 400 * 550 * 2160 AS size, sum(n) / size AS mean, sqrt(sum(n * n) / size - mean * mean) AS sd FROM counts),
shares(i, j, t, n) AS (
    SELECT lat_idx + di, lon_idx + dj, hour_idx + dt, n
    FROM counts, range(-1, 2) r1(di), range(-1, 2) r2(dj), range(-1, 2) r3(dt)
    UNION ALL SELECT i, j, t, 0 FROM (VALUES (0), (399)) a(i), (VALUES (0), (549)) b(j), range(2160) c(t)),
sums AS (
    SELECT i, j, t, sum(n) AS s, if(i IN (0, 399), 2, 3) * if(j IN (0, 549), 2, 3) * if(t IN (0, 2159), 2, 3) AS w
    FROM shares WHERE i BETWEEN 0 AND 399 AND j BETWEEN 0 AND 549 AND t BETWEEN 0 AND 2159 GROUP BY i, j, t)
SELECT row_number() OVER (ORDER BY z DESC, i, j, t)::INT AS rank,
       i::INT AS lat_idx, j::INT AS lon_idx, t::INT AS hour_idx, z
FROM (SELECT *, {sql.GI_STAR} AS z FROM sums, moments) QUALIFY {sql.TOP_50}
"""


def hotspots_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hotspots for each calendar month in the data, scoring each month independently."""
    cubes = grid.monthly_cubes(inputs.load_pickups(spark, data_dir), CITY_GRID)
    return hottest_cells(cubes).select("month_start", "rank", *cubes.index, "z")


_MONTH_SCORES = sql.scores(
    "SELECT date_trunc('month', pickup_ts)::DATE, lat_idx, lon_idx, day_idx, count(*) FROM pickups GROUP BY ALL",
    "SELECT DISTINCT cube_id, 40, 55, day(last_day(cube_id)) FROM counts",
)
HOTSPOTS_BY_MONTH_SQL = f"""
WITH {sql.PICKUPS}, {_MONTH_SCORES}
SELECT cube_id AS month_start, rank, {sql.DAY_CELL}, z FROM scores WHERE {sql.TOP_50}
"""


def hotspots_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly recurring hotspots, using a cyclic 168-hour time axis."""
    cube = grid.hour_of_week_cube(inputs.load_pickups(spark, data_dir), CITY_GRID)
    return hottest_cells(cube).select("rank", *cube.index, "z")


_WEEK_SCORES = sql.scores(
    "SELECT 0, lat_idx, lon_idx, (isodow(pickup_ts) - 1) * 24 + hour(pickup_ts), count(*) FROM pickups GROUP BY ALL",
    "SELECT 0, 40, 55, 168",
    wraps=True,
)
HOTSPOTS_HOUR_OF_WEEK_SQL = f"""
WITH {sql.PICKUPS}, {_WEEK_SCORES}
SELECT rank, i AS lat_idx, j AS lon_idx, t AS hour_idx, z FROM scores WHERE {sql.TOP_50}
"""


def hotspots_weighted_dropoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drop-off hotspots weighted by passenger count."""
    dropoffs = grid.trip_events(read_table(spark, data_dir, "taxi_trips"), "dropoff")
    cube = grid.day_of_month_cube(dropoffs, CITY_GRID, weight="passengers")
    return hottest_cells(cube).selectExpr("rank", *cube.index, "n AS passengers", "z")


_ARRIVAL_SCORES = sql.scores(
    f"""SELECT 0, {sql.place('dropoff')}, day(dropoff_ts) - 1, sum(passengers) FROM taxi_trips
    WHERE passengers > 0 AND dropoff_ts IS NOT NULL AND {sql.in_city_bounds('dropoff')} GROUP BY ALL"""
)
HOTSPOTS_WEIGHTED_DROPOFFS_SQL = f"""
WITH {_ARRIVAL_SCORES} SELECT rank, {sql.DAY_CELL}, n AS passengers, z FROM scores WHERE {sql.TOP_50}
"""


def hotspots_by_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hotspots at four cell sizes to show their sensitivity to grid resolution."""
    steps = {step_milli: step_milli / 1000 for step_milli in STEPS_IN_MILLIDEGREES}
    cubes = grid.cubes_by_step(
        inputs.load_pickups(spark, data_dir), CITY_AREA, steps, label="step_milli"
    )
    return hottest_cells(cubes).select("step_milli", "rank", *cubes.index, "z")


_STEP_SCORES = sql.scores(
    f"""SELECT milli, {sql.place(step='(milli / 1000)')}, day(pickup_ts) - 1, count(*)
    FROM taxi_trips, (VALUES (2), (5), (10), (20)) steps(milli)
    WHERE pickup_ts IS NOT NULL AND {sql.in_city_bounds()} GROUP BY ALL""",
    "VALUES (2, 200, 275, 31), (5, 80, 110, 31), (10, 40, 55, 31), (20, 20, 28, 31)",
)
HOTSPOTS_BY_RESOLUTION_SQL = f"""
WITH {_STEP_SCORES} SELECT cube_id AS step_milli, rank, {sql.DAY_CELL}, z FROM scores WHERE {sql.TOP_50}
"""


def hotspots_rolling_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a trailing 31-day hotspot report for each date from 31 January to 31 March 2015."""
    path = create_scratch_folder(spark, "reports")
    backfill_reports(inputs.load_pickups(spark, data_dir), REPORT_DATES, path)
    return TableStore(spark, path).read(REPORTS_TABLE)


_TRAILING_SCORES = sql.scores(
    """SELECT first_day, lat_idx, lon_idx, quarter_day - first_day, count(*)
    FROM pickups JOIN range(60) reports(first_day) ON quarter_day - first_day BETWEEN 0 AND 30 GROUP BY ALL""",
    "SELECT first_day, 40, 55, 31 FROM range(60) reports(first_day)",
)
HOTSPOTS_ROLLING_BACKFILL_SQL = f"""
WITH {sql.PICKUPS}, {_TRAILING_SCORES}
SELECT DATE '2015-01-31' + cube_id::INT AS report_date, rank, {sql.DAY_CELL}, z FROM scores WHERE {sql.TOP_50}
"""


def hotspots_sampled(
    spark: SparkSession, data_dir: str, min_events: int = 20_000
) -> DataFrame:
    """Approximate ``hotspots`` from the smallest sample that gives scores within 10% of the exact values.

    Samples with fewer than ``min_events`` events are skipped, so a small table is used in full.
    """
    # The file row index distinguishes exact duplicates, so they are sampled independently.
    level = sample_level("trip_id", "_metadata.row_index")
    trips = read_table(spark, data_dir, "taxi_trips").withColumn("level", level)
    cubes_by_level = Cube.of(
        CITY_GRID.bin_events(grid.trip_events(trips)),
        (*CITY_GRID.axes, grid.DAY_OF_MONTH),
        by=["level"],
    )
    top_cells = hottest_cells_from_samples(cubes_by_level.stored(), min_events)
    return top_cells.selectExpr("rank", "lat_idx", "lon_idx", "day_idx", "z AS est_z")


def point_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landmark hotspots in the search window, using a grid with no time axis."""
    window_grid = Grid(inputs.SEARCH_WINDOW, step=0.01, names=("x_idx", "y_idx"))
    cube = Cube.of(
        window_grid.bin(inputs.load_landmarks(spark, data_dir)), window_grid.axes
    )
    return hottest_cells(cube).select("rank", *cube.index, "n", "z")


_LANDMARK_SCORES = sql.scores(
    f"""SELECT 0, floor((x - 32.99e0) / 0.01e0)::INT, floor((y + 113.79e0) / 0.01e0)::INT, 0, count(*)
    FROM landmarks WHERE {sql.IN_WINDOW} GROUP BY ALL""",
    "SELECT 0, 209, 407, 1",
)
POINT_HOTSPOTS_SQL = f"""
WITH {_LANDMARK_SCORES} SELECT rank, i AS x_idx, j AS y_idx, n, z FROM scores WHERE {sql.TOP_50}
"""
