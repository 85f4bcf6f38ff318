"""Queries for each stage of the pipeline from trip records to a scored latitude-longitude-day cube."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilewright.operators.grid import CITY_AREA, CITY_GRID
from tilewright.operators.hotspots import score_all_cells
from tilewright.operators.search import points_in_window
from tilewright.queries import inputs, sql


def study_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip records whose pickup is within the city bounds (inclusive)."""
    city_pickups = points_in_window(inputs.load_pickups(spark, data_dir), CITY_AREA)
    return city_pickups.select(
        "trip_id", "revision", "pickup_ts", "pickup_lat", "pickup_lon"
    )


STUDY_AREA_SQL = f"SELECT trip_id, revision, pickup_ts, pickup_lat, pickup_lon FROM taxi_trips WHERE {sql.in_city_bounds()}"


def bin_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a space-time cell to each trip record in the city that has a pickup time."""
    binned = CITY_GRID.bin_events(inputs.load_pickups(spark, data_dir))
    return binned.select("trip_id", "revision", "lat_idx", "lon_idx", "day_idx")


BIN_TRIPS_SQL = f"WITH {sql.PICKUPS} SELECT trip_id, revision, lat_idx, lon_idx, day_idx FROM pickups"


def cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pickups in each non-empty cell."""
    return inputs.build_pickup_cube(spark, data_dir).counts


CELL_COUNTS_SQL = f"WITH {sql.PICKUPS} SELECT lat_idx, lon_idx, day_idx, count(*) AS n FROM pickups GROUP BY ALL"


def dense_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pickups in every cell of the 40 x 55 x 31 cube, including empty cells."""
    return inputs.build_pickup_cube(spark, data_dir).dense()


DENSE_CUBE_SQL = f"WITH {sql.PICKUP_SCORES} SELECT {sql.DAY_CELL}, n FROM cells"


def cube_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cube's trip total, non-empty cell count, and mean and standard deviation over all cells."""
    summary = inputs.build_pickup_cube(spark, data_dir).summary()
    return summary.selectExpr(
        "total AS n_trips", "n_occupied", "moments.mean", "moments.stddev"
    )


CUBE_MOMENTS_SQL = f"""
WITH {sql.PICKUP_SCORES}
SELECT sum(n)::BIGINT AS n_trips, count(*) FILTER (n > 0) AS n_occupied, avg(n) AS mean, stddev_pop(n) AS stddev
FROM cells
"""


def gi_star_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's Gi* score, along with its neighbourhood sum and size."""
    return score_all_cells(inputs.build_pickup_cube(spark, data_dir))


GI_STAR_SCORES_SQL = f"""
WITH {sql.PICKUP_SCORES} SELECT {sql.DAY_CELL}, n, s AS neighbor_sum, w AS neighbor_count, z FROM scores
"""
