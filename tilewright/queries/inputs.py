"""Shared query parameters and loaders that map input tables to the library's column conventions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tilewright.functions.clock import DateRange
from tilewright.functions.geometry import BOUNDS_COLUMNS, Box, rects_from_corners
from tilewright.operators.cube import Cube
from tilewright.operators.grid import (
    CITY_GRID,
    daily_cube,
    day_of_month_cube,
    trip_events,
)
from tilewright.plans.scratch import materialize, create_scratch_folder
from tilewright.sources.csv_files import read_points, restore_files
from tilewright.sources.tables import read_table

SEARCH_WINDOW = Box.between(x1=35.08, x2=32.99, y1=-113.79, y2=-109.73)
SEARCH_POINT = (35.08, -113.79)
N_NEIGHBORS = 5
FIRST_QUARTER = DateRange(date(2015, 1, 1), date(2015, 3, 31))
REPLAY_BATCHES = 3


def load_landmarks(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_table(spark, data_dir, "landmarks").select(
        "point_id", "x", "y", *extra_columns
    )


def postal_areas(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    return rects_from_corners(read_table(spark, data_dir, "postal_areas")).select(
        "rect_id", *BOUNDS_COLUMNS, *extra_columns
    )


def query_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return rects_from_corners(read_table(spark, data_dir, "query_windows"))


def city_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    zones = read_table(spark, data_dir, "city_zones")
    return rects_from_corners(zones, "lat1", "lon1", "lat2", "lon2").select(
        "zone_id", *BOUNDS_COLUMNS
    )


def load_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all trip records as pickup events, including duplicates and revisions."""
    return trip_events(read_table(spark, data_dir, "taxi_trips"))


def build_pickup_cube(spark: SparkSession, data_dir: str) -> Cube:
    """Count pickups by city grid cell and day of month."""
    return day_of_month_cube(load_pickups(spark, data_dir), CITY_GRID)


def build_daily_pickup_cube(spark: SparkSession, data_dir: str) -> Cube:
    """Count first-quarter pickups by city grid cell and date."""
    return daily_cube(load_pickups(spark, data_dir), CITY_GRID, FIRST_QUARTER)


def restore_archived_files(
    spark: SparkSession, data_dir: str, archive_table: str
) -> str:
    """Restore the CSV files stored in an archive table to a scratch directory and return its path."""
    output_dir = f"{create_scratch_folder(spark, archive_table)}/files"
    restore_files(read_table(spark, data_dir, archive_table), output_dir)
    return output_dir


def load_csv_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_points(
        spark.read, restore_archived_files(spark, data_dir, "point_lines")
    ).rows


def load_materialized_csv_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize ``load_csv_points`` to avoid expensive reparsing in queries that read the points more than once."""
    return materialize(load_csv_points(spark, data_dir))
