"""Single range and nearest-neighbour queries. Each runs in one scan without shuffling the points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright.functions.geometry import Box, filter_valid_points, squared_distance
from tilewright.plans.windows import top_rows


def points_in_window(points: DataFrame, window: Box) -> DataFrame:
    """Return the points inside the query window, including its boundary."""
    return filter_valid_points(points).filter(window.holds_point())


def count_in_window(points: DataFrame, window: Box) -> DataFrame:
    """Count the points inside the query window, returning a single row with ``n_points``."""
    return points_in_window(points, window).agg(F.count("*").alias("n_points"))


def rects_intersecting_window(rects: DataFrame, window: Box) -> DataFrame:
    """Return the rectangles that intersect the query window, flagging those fully ``contained`` in it."""
    return rects.filter(window.meets_rect()).withColumn(
        "contained", window.holds_rect()
    )


def nearest_points(
    points: DataFrame, x: float, y: float, k: int, ties: Sequence[str] = ("x", "y")
) -> DataFrame:
    """Return the ``k`` points nearest to ``(x, y)`` with ``rank`` and ``dist``, using ``ties`` as tie-breakers."""
    with_distance = filter_valid_points(points).withColumn(
        "dist", squared_distance(x, y)
    )
    return top_rows(with_distance, ["dist", *ties], k).withColumn(
        "dist", F.sqrt("dist")
    )
