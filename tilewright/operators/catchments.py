"""Catchment analysis: assign each point to its nearest site and aggregate demand per site."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright.functions.geometry import Box, filter_valid_points
from tilewright.operators.nearest import nearest_join
from tilewright.operators.tiling import TILE_COLUMNS, UniformTiling
from tilewright.plans.expressions import with_columns_once
from tilewright.plans.joins import SizedFrame, shuffle_partition_count, skew_safe_join
from tilewright.plans.scratch import materialize

MAX_GRIDDED_SITES = 10_000
_CELLS_PER_AXIS = (4, 16, 64, 256)


def catchments(
    points: DataFrame,
    sites: DataFrame,
    key: str,
    area: Box,
    max_gridded_sites: int = MAX_GRIDDED_SITES,
) -> DataFrame:
    """Assign each point in ``area`` to its nearest site, even one outside ``area``. Ties go to the lowest ``key``.

    Returns each site's key, ``n_points``, ``mean_dist`` and ``max_dist``. With up to ``max_gridded_sites`` sites,
    points look up the candidate sites for their grid cell and are never shuffled. With more sites, this falls back to
    ``nearest_join``, which gives the same result.
    """
    points = points.filter(area.holds_point()).select("x", "y")
    valid_sites = filter_valid_points(sites).select(key, "x", "y")
    if (
        math.isfinite(area.xmax - area.xmin + area.ymax - area.ymin)
        and valid_sites.count() <= max_gridded_sites
    ):
        tiled_points = UniformTiling.over(area, _CELLS_PER_AXIS[-1]).label(points)
        sq_dist_sql = "(x - site.x) * (x - site.x) + (y - site.y) * (y - site.y)"
        nearest_site_sql = f"array_min(transform(sites, site -> struct({sq_dist_sql} AS squared, site.`{key}`)))"
        nearest_sites = skew_safe_join(
            tiled_points, _candidate_sites_per_cell(valid_sites, area), TILE_COLUMNS
        ).selectExpr(f"inline(array({nearest_site_sql}))")
        assigned = nearest_sites.selectExpr(
            f"`{key}`", "sqrt(squared) AS dist", "1 AS n"
        )
    else:
        positions = points.groupBy("x", "y").agg(F.count("*").alias("n"))
        positions_with_id = materialize(
            positions.withColumn("position", F.monotonically_increasing_id())
        )
        assigned = nearest_join(
            positions_with_id, valid_sites, 1, "position", key
        ).select(key, "dist", "n")
    return (
        assigned.unionByName(
            sites.select(key, F.lit(0).alias("n")), allowMissingColumns=True
        )
        .groupBy(key)
        .agg(
            F.sum("n").alias("n_points"),
            F.try_divide(F.sum(F.col("n") * F.col("dist")), F.sum("n")).alias(
                "mean_dist"
            ),
            F.max("dist").alias("max_dist"),
        )
    )


def _candidate_sites_per_cell(sites: DataFrame, area: Box) -> SizedFrame:
    """Return the candidate nearest ``sites`` for each cell of the finest grid.

    A site is pruned if its minimum distance to the cell exceeds another site's maximum distance. Each grid level
    refines the candidates of the coarser one before it. Cell bounds are padded slightly so that rounding error
    cannot put a point outside its cell.
    """
    cells = sites.agg(F.collect_list(F.struct("*")).alias("sites")).filter(
        "size(sites) > 0"
    )
    cells = cells.withColumns(dict.fromkeys(TILE_COLUMNS, F.lit(0)))
    prev_resolution = 1
    min_sq_dist_sql = " + ".join(
        f"pow(greatest({dim}min - site.{dim}, 0, site.{dim} - {dim}max), 2)"
        for dim in "xy"
    )
    max_sq_dist_sql = " + ".join(
        f"pow(greatest(site.{dim} - {dim}min, {dim}max - site.{dim}), 2)"
        for dim in "xy"
    )
    for resolution in _CELLS_PER_AXIS:
        grid = UniformTiling.over(area, resolution)
        factor = resolution // prev_resolution
        for dim, axis in (("x", grid.x_axis), ("y", grid.y_axis)):
            tile = F.col(f"tile_{dim}")
            margin = 1e-12 * max(abs(axis.low), abs(axis.high))
            cells = cells.withColumn(
                f"tile_{dim}",
                F.explode(F.sequence(tile * factor, (tile + 1) * factor - 1)),
            )
            low = axis.start_of(tile) - margin
            high = axis.start_of(tile + 1) + margin
            cells = cells.withColumns({f"{dim}min": low, f"{dim}max": high})
        if prev_resolution == 1:
            cells = cells.repartition(
                shuffle_partition_count(sites.sparkSession), *TILE_COLUMNS
            )
        cells = with_columns_once(
            cells,
            reach=F.expr(
                f"array_min(transform(sites, site -> {max_sq_dist_sql})) * (1 + 1e-12)"
            ),
        )
        cells = cells.selectExpr(
            *TILE_COLUMNS, f"filter(sites, site -> {min_sq_dist_sql} <= reach) AS sites"
        )
        prev_resolution = resolution
    return SizedFrame.store(cells)
