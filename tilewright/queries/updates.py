"""Incremental batch updates to stored tables. Each query replays its entire input and reads back the result."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from tilewright.jobs import trip_tables
from tilewright.jobs.area_counts import AreaCounts
from tilewright.jobs.point_index import PointIndex
from tilewright.operators.tiling import TILE_COLUMNS, UniformTiling
from tilewright.plans.scratch import create_scratch_folder
from tilewright.queries import inputs, sql
from tilewright.sources.filesystem import FileSystem
from tilewright.sources.replay import split_by_time
from tilewright.sources.store import TableStore
from tilewright.sources.tables import read_table


def point_index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed of inserts, moves and deletes into the landmark index, and return its points."""
    points = inputs.load_landmarks(spark, data_dir, "category", "title")
    index = PointIndex.build(
        points, create_scratch_folder(spark, "index"), UniformTiling.of_side(1.0)
    )
    for batch in split_by_time(
        read_table(spark, data_dir, "landmark_changes"),
        "changed_ts",
        inputs.REPLAY_BATCHES,
    ):
        index.merge(batch)
    return index.points().select(*points.columns, *TILE_COLUMNS)


POINT_INDEX_UPSERT_SQL = f"""
WITH {sql.UPDATED_POINTS} SELECT *, floor(x)::BIGINT AS tile_x, floor(y)::BIGINT AS tile_y FROM changed_points
"""


def area_counts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed and return the postal areas whose stored landmark count changed."""
    points = inputs.load_landmarks(spark, data_dir)
    rects = inputs.postal_areas(spark, data_dir)
    counts = AreaCounts(points, rects, create_scratch_folder(spark, "area-counts"))
    counts.refresh(read_table(spark, data_dir, "landmark_changes"))
    changed_areas = counts.read().filter("n_points != n_initial")
    return changed_areas.selectExpr(
        "rect_id", "n_initial AS n_before", "n_points AS n_after"
    )


AREA_COUNTS_REFRESH_SQL = f"""
WITH {sql.POINTS}, {sql.AREAS}, {sql.UPDATED_POINTS}
SELECT rect_id, count(*) FILTER (is_before) AS n_before, count(*) FILTER (NOT is_before) AS n_after
FROM rects JOIN (SELECT x, y, true AS is_before FROM points UNION ALL SELECT x, y, false FROM changed_points)
  ON {sql.IN_RECT}
GROUP BY rect_id HAVING n_before <> n_after
"""


def trip_revision_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate, corrected and late records into the trips table, and return each trip's latest revision."""
    path = create_scratch_folder(spark, "trips")
    for batch in split_by_time(
        read_table(spark, data_dir, "taxi_trips"), "received_ts", inputs.REPLAY_BATCHES
    ):
        trip_tables.merge_trip_records(batch, path)
    trips = TableStore(spark, path).read(trip_tables.TRIPS_TABLE)
    return trips.select(
        "trip_id", "revision", "cab_id", "pickup_ts", "pickup_lon", "pickup_lat", "fare"
    )


TRIP_REVISION_MERGE_SQL = """
SELECT DISTINCT trip_id, revision, cab_id, pickup_ts, pickup_lon, pickup_lat, fare
FROM taxi_trips QUALIFY revision = max(revision) OVER (PARTITION BY trip_id)
"""


def cube_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the count cube incrementally over several runs, passing each run all trip files received so far."""
    folder = inputs.restore_archived_files(spark, data_dir, "trip_lines")
    path = create_scratch_folder(spark, "cube")
    files = [
        f"{folder}/{name}" for name in FileSystem(spark, folder).list_names(folder)
    ]
    for run in range(1, inputs.REPLAY_BATCHES + 1):
        trip_tables.load_new_trip_files(
            spark, files[: math.ceil(len(files) * run / inputs.REPLAY_BATCHES)], path
        )
    return TableStore(spark, path).read(trip_tables.CUBE_TABLE)


CUBE_INCREMENTAL_LOAD_SQL = (
    f"WITH {sql.FILE_PICKUPS} SELECT *, count(*) AS n FROM pickups GROUP BY ALL"
)
