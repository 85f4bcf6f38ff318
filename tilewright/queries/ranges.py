"""Spatial range queries over points and rectangles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilewright.jobs.point_index import PointIndex
from tilewright.operators import search
from tilewright.operators.containment import count_in_rects
from tilewright.operators.estimates import point_histogram
from tilewright.plans.scratch import create_scratch_folder
from tilewright.queries import inputs, sql
from tilewright.sources.store import TableStore

ESTIMATE_MARGIN_DEGREES = 0.02


def range_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landmarks in the search window, with their attributes."""
    return search.points_in_window(
        inputs.load_landmarks(spark, data_dir, "category", "title"),
        inputs.SEARCH_WINDOW,
    )


def range_query_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``range_query`` against a point index, reading only the tiles that intersect the window."""
    points = inputs.load_landmarks(spark, data_dir, "category", "title")
    index = PointIndex.build(points, create_scratch_folder(spark, "index"))
    return index.points_in_window(inputs.SEARCH_WINDOW).select(*points.columns)


RANGE_QUERY_SQL = (
    f"SELECT point_id, x, y, category, title FROM landmarks WHERE {sql.IN_WINDOW}"
)
RANGE_QUERY_INDEXED_SQL = RANGE_QUERY_SQL


def range_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points from the CSV files that lie in the search window."""
    return search.count_in_window(
        inputs.load_csv_points(spark, data_dir), inputs.SEARCH_WINDOW
    )


def range_count_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``range_count`` against a point index, reading points only along the window boundary."""
    index = PointIndex.build(
        inputs.load_materialized_csv_points(spark, data_dir),
        create_scratch_folder(spark, "index"),
    )
    return index.count_in_window(inputs.SEARCH_WINDOW)


RANGE_COUNT_SQL = f"WITH {sql.FILE_POINTS} SELECT count(*) AS n_points FROM points WHERE {sql.IN_WINDOW}"
RANGE_COUNT_INDEXED_SQL = RANGE_COUNT_SQL


def range_count_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landmarks in each query window. Window sizes range from a single point to the whole world."""
    counts = count_in_rects(
        inputs.load_landmarks(spark, data_dir), inputs.query_windows(spark, data_dir)
    )
    return counts.select("window_id", "n_points")


RANGE_COUNT_BATCH_SQL = f"""
WITH {sql.POINTS}, {sql.WINDOWS}
SELECT window_id, count(point_id) AS n_points FROM rects LEFT JOIN points ON {sql.IN_RECT} GROUP BY window_id
"""


def range_count_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ``range_count_batch`` using only a stored histogram.

    Only points within 0.02 degrees of a window edge can be miscounted.
    """
    store = TableStore(spark, create_scratch_folder(spark, "histogram"))
    with store.commit() as txn:
        txn.replace(
            "histogram",
            point_histogram(
                inputs.load_landmarks(spark, data_dir), ESTIMATE_MARGIN_DEGREES
            ),
        )
    counts = count_in_rects(
        store.read("histogram"), inputs.query_windows(spark, data_dir), weight="n"
    )
    return counts.selectExpr("window_id", "n_points AS est_points")


def rect_range_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postal areas that intersect the search window, flagging those fully contained in it."""
    return search.rects_intersecting_window(
        inputs.postal_areas(spark, data_dir), inputs.SEARCH_WINDOW
    )


RECT_RANGE_QUERY_SQL = f"""
WITH {sql.AREAS}
SELECT rect_id, xmin, ymin, xmax, ymax,
       xmin >= 32.99e0 AND xmax <= 35.08e0 AND ymin >= -113.79e0 AND ymax <= -109.73e0 AS contained
FROM rects WHERE xmax >= 32.99e0 AND xmin <= 35.08e0 AND ymax >= -113.79e0 AND ymin <= -109.73e0
"""
