"""Export the rows matched by a range query or spatial join, including any extra fields from the input lines."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewright.functions.geometry import BOUNDS_COLUMNS, Box
from tilewright.jobs.join_strategies import join_with_strategy
from tilewright.jobs.point_index import PointIndex
from tilewright.operators.search import points_in_window
from tilewright.plans.scratch import materialize
from tilewright.sources.csv_files import Paths, read_points
from tilewright.sources.filesystem import escape_glob

MATCH_COLUMNS = (*BOUNDS_COLUMNS, "rect_extra", "x", "y", "point_extra")


def index_point_files(
    spark: SparkSession,
    paths: Paths,
    index_path: str,
    offset: int = 0,
    keep_extra: bool = False,
) -> None:
    """Build an index from point files so that later queries do not need the source files."""
    PointIndex.build(
        materialize(read_points(spark.read, paths, offset, keep_extra).rows), index_path
    )


def export_window(
    points: DataFrame | PointIndex, window: Box, output_path: str
) -> DataFrame:
    """Write ``MATCH_COLUMNS`` for each point in ``window`` to a new Parquet directory and read the result back."""
    matches = (
        points.points_in_window(window)
        if isinstance(points, PointIndex)
        else points_in_window(points, window)
    )
    bounds = {name: F.lit(float(value)) for name, value in asdict(window).items()}
    return _export_matches(
        _with_extra_text(
            _with_extra_text(matches, "point_extra").withColumns(bounds), "rect_extra"
        ),
        output_path,
    )


def export_join(
    points: DataFrame | PointIndex, rects: DataFrame, strategy: str, output_path: str
) -> DataFrame:
    """Write ``MATCH_COLUMNS`` for each point-in-rectangle match to a new Parquet directory and read the result back."""
    return _export_matches(
        _with_extra_text(
            join_with_strategy(points, _with_extra_text(rects, "rect_extra"), strategy),
            "point_extra",
        ),
        output_path,
    )


def _with_extra_text(df: DataFrame, output_col: str) -> DataFrame:
    """Replace the ``extra`` array with its original comma-separated text, or null if it is missing or empty."""
    text = F.array_join("extra", ",") if "extra" in df.columns else F.lit("")
    return df.withColumn(output_col, F.nullif(text, F.lit(""))).drop("extra")


def _export_matches(matches: DataFrame, output_path: str) -> DataFrame:
    df = matches.select(*MATCH_COLUMNS)
    df.write.parquet(output_path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(output_path))
