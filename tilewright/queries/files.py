"""Queries that load and validate the raw CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilewright.jobs import loading
from tilewright.operators.grid import CITY_AREA
from tilewright.plans.scratch import create_scratch_folder
from tilewright.queries import inputs, sql
from tilewright.sources.tables import read_table


def load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``x`` and ``y`` from each valid line of the point files. Invalid lines are quarantined."""
    files = inputs.restore_archived_files(spark, data_dir, "point_lines")
    return loading.load_point_files(
        spark, files, create_scratch_folder(spark, "points")
    )


LOAD_POINTS_SQL = f"WITH {sql.FILE_POINTS} SELECT x, y FROM points"


def load_rects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load normalized bounds from each valid line of the rectangle files. Invalid lines are quarantined."""
    files = inputs.restore_archived_files(spark, data_dir, "rect_lines")
    return loading.load_rect_files(spark, files, create_scratch_folder(spark, "rects"))


LOAD_RECTS_SQL = f"WITH {sql.FILE_RECTS} SELECT xmin, ymin, xmax, ymax FROM rects"


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the pickups in the trip files once and store them as a typed table for repeated analysis."""
    files = inputs.restore_archived_files(spark, data_dir, "trip_lines")
    return loading.load_trip_files(
        spark, files, create_scratch_folder(spark, "pickups")
    )


LOAD_TRIPS_SQL = f"""
WITH {sql.FILE_TRIPS}
SELECT nullif(f[1], '') AS vendor, try_strptime(f[2], ['%Y-%m-%d %H:%M:%S', '%Y/%m/%d %H:%M:%S']) AS pickup_ts,
       pickup_lon AS lon, pickup_lat AS lat
FROM trips
WHERE f[1] <> 'VendorID' AND {sql.all_finite('pickup_lon', 'pickup_lat')} AND year(pickup_ts) > 0
  AND f[2] IN (strftime(pickup_ts, '%Y-%m-%d %H:%M:%S'), strftime(pickup_ts, '%Y/%m/%d %H:%M:%S'))
"""


def trip_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each trip file that the hotspot job would accept or reject, by rejection reason."""
    return loading.audit_trip_lines(
        read_table(spark, data_dir, "trip_lines"), CITY_AREA
    )


TRIP_FILE_AUDIT_SQL = rf"""
WITH {sql.FILE_TRIPS}
SELECT file_name,
       CASE WHEN regexp_full_match(line, '\s*') THEN 'blank'
            WHEN f[1] = 'VendorID' THEN 'header'
            WHEN len(f) < 7 THEN 'short'
            WHEN ({sql.all_finite('pickup_lon', 'pickup_lat')}) IS NOT TRUE THEN 'bad_coordinate'
            WHEN (day_number BETWEEN 1 AND 31) IS NOT TRUE THEN 'bad_day'
            WHEN {sql.in_city_bounds()} THEN 'kept'
            ELSE 'outside' END AS status,
       count(*) AS n_lines
FROM trips GROUP BY ALL
"""
