"""Input tables and their schemas. Each table is a Parquet file or folder at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string"

SCHEMAS = {
    "trip_lines": _LINES_SCHEMA,
    "point_lines": _LINES_SCHEMA,
    "rect_lines": _LINES_SCHEMA,
    "taxi_trips": (
        "trip_id bigint, revision int, vendor string, cab_id bigint, pickup_ts timestamp_ntz, "
        "dropoff_ts timestamp_ntz, passengers int, miles double, pickup_lon double, pickup_lat double, "
        "dropoff_lon double, dropoff_lat double, fare double, received_ts timestamp_ntz"
    ),
    "landmarks": "point_id bigint, x double, y double, category string, title string",
    "landmark_changes": (
        "change_id bigint, point_id bigint, changed_ts timestamp_ntz, is_delete boolean, "
        "x double, y double, category string, title string"
    ),
    "postal_areas": "rect_id bigint, x1 double, y1 double, x2 double, y2 double, postal_code string",
    "query_windows": "window_id bigint, x1 double, x2 double, y1 double, y2 double",
    "query_points": "probe_id bigint, x double, y double, k int, radius double",
    "city_zones": "zone_id bigint, zone_name string, lat1 double, lon1 double, lat2 double, lon2 double",
    "taxi_stands": "stand_id bigint, stand_name string, lat double, lon double",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
