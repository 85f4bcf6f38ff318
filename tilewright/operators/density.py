"""Point density operators: zoom pyramids, quadtrees, stratified sampling and kernel density estimation."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilewright.functions.geometry import filter_valid_points
from tilewright.operators.cube import all_cells
from tilewright.operators.grid import Grid
from tilewright.operators.tiling import TILE_COLUMNS, UniformTiling
from tilewright.plans.joins import SizedFrame, skew_safe_join
from tilewright.plans.scratch import materialize_with_metrics
from tilewright.plans.windows import top_rows

_LEVELS_PER_PASS = 9


def zoom_pyramid(points: DataFrame, max_zoom: int) -> DataFrame:
    """Compute ``n_points`` per non-empty tile of side ``2 ** -zoom``, for each ``zoom`` from 0, in a single scan."""
    return _roll_up_counts(
        _tile_counts(points, max_zoom), max_zoom, 0
    ).withColumnRenamed("depth", "zoom")


def build_quadtree(points: DataFrame, capacity: int, max_depth: int) -> DataFrame:
    """Return the leaves of a quadtree over unit squares: ``depth``, ``tile_x``, ``tile_y`` and ``n_points``.

    A tile is split into quadrants while it has more than ``capacity`` points, down to ``max_depth``. Counts never
    increase with depth, so the leaves are the tiles within capacity whose parents exceed it. This resolves several
    levels per pass, and only points in tiles that are still over capacity are processed in the next pass.
    """
    remaining = filter_valid_points(points).select("x", "y")
    leaves = []
    start_depth = 0
    while True:
        end_depth = min(start_depth + _LEVELS_PER_PASS - 1, max_depth)
        tiles = _roll_up_counts(
            _tile_counts(remaining, end_depth), end_depth, start_depth
        )
        sibling_window = Window.partitionBy(
            "depth", *(F.shiftright(name, 1) for name in TILE_COLUMNS)
        )
        is_tree_node = (F.col("depth") == 0) | (
            F.sum("n_points").over(sibling_window) > capacity
        )
        is_leaf = (F.col("n_points") <= capacity) | (F.col("depth") == max_depth)
        needs_split = ~is_leaf & (F.col("depth") == end_depth)
        nodes = (
            tiles.withColumn("reached", is_tree_node).filter("reached").drop("reached")
        )
        nodes, metrics = materialize_with_metrics(
            nodes, n_unsettled=F.count_if(needs_split)
        )
        leaves.append(nodes.filter(is_leaf))
        if not metrics["n_unsettled"]:
            return reduce(lambda a, b: a.unionByName(b), leaves)
        tiles_to_split = SizedFrame.at_most(
            nodes.filter(needs_split).select(*TILE_COLUMNS), metrics["n_unsettled"]
        )
        tiled = UniformTiling.of_side(2.0**-end_depth).label(
            filter_valid_points(points).select("x", "y")
        )
        remaining = skew_safe_join(tiled, tiles_to_split, TILE_COLUMNS, "left_semi")
        start_depth = end_depth + 1


def sample_points_per_tile(
    points: DataFrame,
    tile_side: float,
    per_tile: int,
    key: str = "point_id",
    seed: int = 0,
) -> DataFrame:
    """Return a reproducible random sample of at most ``per_tile`` points from each tile.

    Adds the tile columns, a 1-based ``slot`` within the tile, and ``weight``, the number of points each row represents.
    """
    tiled = UniformTiling.of_side(tile_side).label(filter_valid_points(points))
    sampled = top_rows(
        tiled, [F.xxhash64(F.lit(seed), key), key], per_tile, by=TILE_COLUMNS
    ).withColumnRenamed("rank", "slot")
    weights = tiled.groupBy(*TILE_COLUMNS).agg(
        (F.count("*") / F.least(F.count("*"), F.lit(per_tile))).alias("weight")
    )
    return sampled.join(weights.hint("merge"), list(TILE_COLUMNS))


def kernel_density(points: DataFrame, grid: Grid, bandwidth: float) -> DataFrame:
    """Compute the quartic-kernel ``density`` of the points in the grid's area at the centre of every cell.

    Each point is replicated once per grid row within the bandwidth. The cells of that row are aggregated as separate
    columns and exploded only afterwards, so each task shuffles at most one record per cell.
    """
    row, column = grid.axes
    max_offset = math.ceil(bandwidth / grid.step - 0.5)
    offsets = range(-max_offset, max_offset + 1)

    def kernel(offset: int) -> Column:
        dx = (
            f"(x - ({grid.area.xmin + grid.step / 2!r}D + {grid.step!r}D * {row.name}))"
        )
        dy = f"(y - ({grid.area.ymin + grid.step / 2!r}D + {grid.step!r}D * ({column.name} + {offset})))"
        kernel_base = f"greatest(1 - ({dx} * {dx} + {dy} * {dy}) / {bandwidth * bandwidth!r}D, 0D)"
        return F.expr(f"{kernel_base} * {kernel_base}")

    sums = (
        grid.bin(points)
        .withColumn(
            row.name,
            F.explode(F.array(*(F.col(row.name) + offset for offset in offsets))),
        )
        .groupBy(row.name, column.name)
        .agg(F.array(*(F.sum(kernel(offset)) for offset in offsets)).alias("sums"))
        .select(row.name, column.name, F.posexplode("sums").alias("position", "weight"))
        .select(
            row.name,
            (F.col(column.name) + F.col("position") - max_offset).alias(column.name),
            "weight",
        )
        .filter(
            F.col(row.name).between(0, row.size - 1)
            & F.col(column.name).between(0, column.size - 1)
        )
    )
    zero_weights = all_cells(points.sparkSession, grid.axes).withColumn(
        "weight", F.lit(0.0)
    )
    normalization = 3 / (math.pi * bandwidth * bandwidth)
    return (
        sums.unionByName(zero_weights)
        .groupBy(row.name, column.name)
        .agg((F.sum("weight") * normalization).alias("density"))
    )


def _tile_counts(points: DataFrame, depth: int) -> DataFrame:
    tiled = UniformTiling.of_side(2.0**-depth).label(filter_valid_points(points))
    return tiled.groupBy(*TILE_COLUMNS).agg(F.count("*").alias("n_points"))


def _roll_up_counts(counts: DataFrame, depth: int, min_depth: int) -> DataFrame:
    """Roll up tile counts at ``depth`` to every level from ``min_depth`` to ``depth``, inclusive."""
    ancestors = [
        F.expr(f"shiftright({name}, {depth} - depth)").alias(name)
        for name in TILE_COLUMNS
    ]
    by_depth = counts.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(depth)))
    )
    return by_depth.groupBy("depth", *ancestors).agg(
        F.sum("n_points").alias("n_points")
    )
