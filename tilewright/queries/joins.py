"""Point-in-rectangle join queries: join strategies, output formats and cardinality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewright.jobs import exports
from tilewright.jobs.join_strategies import compare_strategies, count_with_strategy
from tilewright.jobs.point_index import PointIndex
from tilewright.operators.areas import collect_points_in_rects
from tilewright.operators.containment import RectCounter, join_points_to_rects
from tilewright.operators.estimates import estimate_join_size
from tilewright.plans.joins import SizedFrame
from tilewright.plans.scratch import create_scratch_folder
from tilewright.queries import inputs, sql
from tilewright.sources.csv_files import read_rects


def _join_files(spark: SparkSession, data_dir: str, strategy: str) -> DataFrame:
    points = SizedFrame.store(inputs.load_csv_points(spark, data_dir))
    rects = read_rects(
        spark.read, inputs.restore_archived_files(spark, data_dir, "rect_lines")
    ).rows
    return count_with_strategy(points, rects, strategy).rows


def join_equal_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points per distinct rectangle in the CSV files using a uniform grid, omitting unmatched rectangles."""
    return _join_files(spark, data_dir, "equal_grid")


def join_equal_grid_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``join_equal_grid`` against a point index, pruning tiles that intersect no rectangle."""
    return _join_files(spark, data_dir, "equal_grid_indexed")


def join_balanced_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``join_equal_grid`` with tiles sized by point density to handle data skew."""
    return _join_files(spark, data_dir, "balanced_grid")


JOIN_EQUAL_GRID_SQL = f"""
WITH {sql.FILE_POINTS}, {sql.FILE_RECTS}
SELECT xmin, ymin, xmax, ymax, count(*) AS n_points
FROM (SELECT DISTINCT xmin, ymin, xmax, ymax FROM rects) JOIN points ON {sql.IN_RECT} GROUP BY ALL
"""
JOIN_EQUAL_GRID_INDEXED_SQL = JOIN_EQUAL_GRID_SQL
JOIN_BALANCED_GRID_SQL = JOIN_EQUAL_GRID_SQL


def indexed_match_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the point index rows matching the search window or the rectangle files, including extra fields."""
    export_dir = create_scratch_folder(spark, "export")
    point_files, rect_files = (
        inputs.restore_archived_files(spark, data_dir, name)
        for name in ("point_lines", "rect_lines")
    )
    exports.index_point_files(
        spark, point_files, f"{export_dir}/index", keep_extra=True
    )

    index = PointIndex(spark, f"{export_dir}/index")
    rects = read_rects(spark.read, rect_files, keep_extra=True).rows
    window_matches = exports.export_window(
        index, inputs.SEARCH_WINDOW, f"{export_dir}/range"
    )
    rect_matches = exports.export_join(
        index, rects, "equal_grid_indexed", f"{export_dir}/join"
    )
    return window_matches.selectExpr("'range' AS request", "*").union(
        rect_matches.selectExpr("'join'", "*")
    )


INDEXED_MATCH_EXPORT_SQL = f"""
WITH {sql.FILE_POINTS}, {sql.FILE_RECTS},
requests AS (
    SELECT 'join' AS request, xmin, ymin, xmax, ymax, rect_extra FROM rects
    UNION ALL SELECT 'range', 32.99e0, -113.79e0, 35.08e0, -109.73e0, NULL)
SELECT requests.*, x, y, point_extra FROM requests JOIN points ON {sql.IN_RECT}
"""


def join_cartesian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per city zone with a Cartesian join, the baseline for few rectangles and many points."""
    result = count_with_strategy(
        inputs.load_pickups(spark, data_dir),
        inputs.city_zones(spark, data_dir),
        "cartesian",
    )
    return result.rows.select("zone_id", "n_points")


JOIN_CARTESIAN_SQL = f"""
WITH {sql.PICKUP_POINTS}, {sql.ZONES}
SELECT zone_id, count(*) AS n_points FROM rects JOIN points ON {sql.IN_RECT} GROUP BY zone_id
"""


def join_strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join pickups to city zones with all four strategies, check that the results match, and store the timings."""
    points = inputs.load_pickups(spark, data_dir)
    zones = inputs.city_zones(spark, data_dir)
    return compare_strategies(
        points, zones, create_scratch_folder(spark, "timings")
    ).drop("seconds")


JOIN_STRATEGY_COMPARISON_SQL = f"""
WITH {sql.PICKUP_POINTS}, {sql.ZONES}
SELECT unnest(['cartesian', 'equal_grid', 'equal_grid_indexed', 'balanced_grid']) AS strategy, *
FROM (SELECT count(DISTINCT zone_id) AS n_rects, count(*) AS n_pairs FROM rects JOIN points ON {sql.IN_RECT})
"""


def join_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join postal areas to the landmarks they contain, returning one row per pair with attributes of both."""
    points = inputs.load_landmarks(spark, data_dir, "category")
    pairs = join_points_to_rects(
        points, inputs.postal_areas(spark, data_dir, "postal_code")
    )
    return pairs.select("rect_id", "point_id", "postal_code", "category")


JOIN_PAIRS_SQL = f"""
WITH {sql.POINTS}, {sql.AREAS}
SELECT rect_id, point_id, postal_code, category FROM rects JOIN points ON {sql.IN_RECT}
"""


def join_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each postal area that contains landmarks, with the full sorted list of their IDs."""
    return collect_points_in_rects(
        inputs.load_landmarks(spark, data_dir), inputs.postal_areas(spark, data_dir)
    )


JOIN_GROUPED_SQL = f"""
WITH {sql.POINTS}, {sql.AREAS}
SELECT rect_id, count(*) AS n_points, list(point_id ORDER BY point_id) AS point_ids
FROM rects JOIN points ON {sql.IN_RECT} GROUP BY rect_id
"""


def join_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of matched areas and pairs in the join of postal areas and landmarks."""
    counts = RectCounter(inputs.postal_areas(spark, data_dir)).count_matched(
        inputs.load_landmarks(spark, data_dir)
    )
    return counts.agg(
        F.count("*").alias("n_rects"),
        F.coalesce(F.sum("n_points"), F.lit(0)).alias("n_pairs"),
    )


JOIN_COUNT_SQL = f"""
WITH {sql.POINTS}, {sql.AREAS}
SELECT count(DISTINCT rect_id) AS n_rects, count(*) AS n_pairs FROM rects JOIN points ON {sql.IN_RECT}
"""


def join_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the row count of ``join_pairs`` to within 10% from a sample of the pairs."""
    estimate = estimate_join_size(
        inputs.load_landmarks(spark, data_dir), inputs.postal_areas(spark, data_dir)
    )
    metrics = {
        "n_points": estimate.n_points,
        "n_rects": estimate.n_rects,
        "est_pairs": estimate.est_pairs,
    }
    return spark.range(0, 1, 1, 1).select(
        *(F.lit(value).cast("bigint").alias(name) for name, value in metrics.items())
    )
