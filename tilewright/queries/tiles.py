"""Queries that partition landmarks into spatial tiles for joins, storage and maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewright.functions.geometry import Box, filter_valid_points
from tilewright.jobs.point_index import PointIndex
from tilewright.operators import density
from tilewright.operators.tiling import (
    TILE_COLUMNS,
    BalancedTiling,
    UniformTiling,
    compute_extent,
)
from tilewright.plans.scratch import create_scratch_folder
from tilewright.queries import inputs, sql

UNIFORM_TILES_PER_AXIS = 256
BALANCED_TILES_PER_AXIS = 8
_NO_EXTENT = Box(0.0, 0.0, 0.0, 0.0)

_EXTENT = "extent AS (SELECT min(x) AS x_low, max(x) AS x_high, min(y) AS y_low, max(y) AS y_high FROM points)"


def _cast_tiles_to_bigint(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.col(name).cast("bigint") for name in TILE_COLUMNS})


def _tile_sql(value: str, axis: str) -> str:
    normalized = f"({value} - {axis}_low) / ({axis}_high - {axis}_low)"
    return f"CASE WHEN {axis}_high = {axis}_low THEN 0 ELSE least(255, floor({normalized} * 256))::BIGINT END"


def tile_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each landmark to a tile in a uniform 256 by 256 grid over the landmarks' extent."""
    points = filter_valid_points(inputs.load_landmarks(spark, data_dir))
    tiling = UniformTiling.over(
        compute_extent(points) or _NO_EXTENT, UNIFORM_TILES_PER_AXIS
    )
    return _cast_tiles_to_bigint(tiling.label(points).select("point_id", *TILE_COLUMNS))


TILE_UNIFORM_SQL = f"""
WITH {sql.POINTS}, {_EXTENT}
SELECT point_id, {_tile_sql('x', 'x')} AS tile_x, {_tile_sql('y', 'y')} AS tile_y FROM points, extent
"""


def tile_rects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tiles of the uniform landmark grid that each postal area overlaps."""
    extent = compute_extent(filter_valid_points(inputs.load_landmarks(spark, data_dir)))
    rects = inputs.postal_areas(spark, data_dir).filter(
        extent.meets_rect() if extent else F.lit(False)
    )
    tiling = UniformTiling.over(extent or _NO_EXTENT, UNIFORM_TILES_PER_AXIS)
    return _cast_tiles_to_bigint(tiling.cover(rects).select("rect_id", *TILE_COLUMNS))


TILE_RECTS_SQL = f"""
WITH {sql.POINTS}, {sql.AREAS}, {_EXTENT},
spans AS (
    SELECT rect_id,
           {_tile_sql('greatest(xmin, x_low)', 'x')} AS first_x, {_tile_sql('least(xmax, x_high)', 'x')} AS last_x,
           {_tile_sql('greatest(ymin, y_low)', 'y')} AS first_y, {_tile_sql('least(ymax, y_high)', 'y')} AS last_y
    FROM rects, extent WHERE xmax >= x_low AND xmin <= x_high AND ymax >= y_low AND ymin <= y_high)
SELECT rect_id, tile_x, unnest(generate_series(first_y, last_y)) AS tile_y
FROM (SELECT *, unnest(generate_series(first_x, last_x)) AS tile_x FROM spans)
"""


def tile_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the plane into 64 tiles with roughly equal numbers of landmarks, and return their exact counts."""
    points = filter_valid_points(inputs.load_landmarks(spark, data_dir))
    tiling = BalancedTiling.with_strips(points, BALANCED_TILES_PER_AXIS)
    counts = (
        tiling.label(points).groupBy(*TILE_COLUMNS).agg(F.count("*").alias("n_points"))
    )
    return _cast_tiles_to_bigint(
        tiling.tiles().join(counts, list(TILE_COLUMNS), "left").fillna(0, "n_points")
    )


def quadtree_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a quadtree from one-degree tiles, splitting any with over 100 landmarks to a maximum depth of 16."""
    return density.build_quadtree(
        inputs.load_landmarks(spark, data_dir), capacity=100, max_depth=16
    )


def _pyramid_sql(max_depth: int) -> str:
    return f"""pyramid AS (
    SELECT depth::INT AS depth, floor(x * 2 ** depth)::BIGINT AS tile_x, floor(y * 2 ** depth)::BIGINT AS tile_y,
           count(*) AS n_points
    FROM points, range({max_depth + 1}) depths(depth) GROUP BY ALL)"""


QUADTREE_TILES_SQL = f"""
WITH {sql.POINTS}, {_pyramid_sql(16)}
SELECT tile.* FROM pyramid tile LEFT JOIN pyramid parent
  ON (parent.depth, parent.tile_x, parent.tile_y) = (tile.depth - 1, tile.tile_x >> 1, tile.tile_y >> 1)
WHERE (tile.depth = 0 OR parent.n_points > 100) AND (tile.n_points <= 100 OR tile.depth = 16)
"""


def density_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landmarks per tile at nine zoom levels, for heat maps and for choosing a tile size."""
    return density.zoom_pyramid(inputs.load_landmarks(spark, data_dir), max_zoom=8)


DENSITY_PYRAMID_SQL = f"WITH {sql.POINTS}, {_pyramid_sql(8)} SELECT depth AS zoom, * EXCLUDE (depth) FROM pyramid"


def spatial_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to ten landmarks per 1/8-degree tile, with sampling weights, preserving sparse areas on a map."""
    sample = density.sample_points_per_tile(
        inputs.load_landmarks(spark, data_dir), tile_side=1 / 8, per_tile=10
    )
    return sample.select(*TILE_COLUMNS, "slot", "point_id", "weight")


def point_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a spatial index of the landmarks over one-degree tiles, and return its catalogue."""
    points = inputs.load_landmarks(spark, data_dir, "category", "title")
    return PointIndex.build(
        points, create_scratch_folder(spark, "index"), UniformTiling.of_side(1.0)
    ).catalogue()


POINT_INDEX_BUILD_SQL = f"""
WITH {sql.POINTS}
SELECT floor(x)::BIGINT AS tile_x, floor(y)::BIGINT AS tile_y, count(*) AS n_points,
       min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax
FROM points GROUP BY ALL
"""
