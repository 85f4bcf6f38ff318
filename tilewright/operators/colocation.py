"""Spatial co-location mining using the participation index (Huang, Shekhar and Xiong, 2004).

Neighboring point pairs are never enumerated. The plane is divided into grid cells small enough that all points in a
cell are within the radius of each other, and points are grouped by cell and label. Each point is joined to the bounding
boxes of nearby groups, whose number does not grow with point density. The boxes almost always determine whether a label
is within the radius. Only ambiguous cases are checked against the group's points, stopping at the first match.

Points and groups are joined on tiles of many cells, so only the groups near a tile boundary are replicated.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright.functions.geometry import (
    BOUNDS_COLUMNS,
    filter_valid_points,
    point_bounds,
    power_of_two_below,
    padded_radius,
    snap_to_grid,
    squared_distance,
    squared_distance_to_far_corner,
    squared_distance_to_rect,
)
from tilewright.plans.joins import salted_join
from tilewright.plans.scratch import materialize

_CELL_COLUMNS = ["square_x", "square_y"]
# The radius spans fewer than three cells, so a point's neighboring cells fit in a single integer bitmask.
_MAX_CELL_OFFSET = 3
_NEIGHBORHOOD_WIDTH = 2 * _MAX_CELL_OFFSET + 1
_CELLS_PER_TILE = 8


def colocation_participation(points: DataFrame, radius: float) -> DataFrame:
    """Return one row per label pair (``label_a`` < ``label_b``) that has points within ``radius`` of each other.

    Of the ``n_a`` points with the first ``label``, ``near_a`` have a neighbor with the second; likewise ``n_b`` and
    ``near_b``. ``participation`` is the smaller of the two ratios. Points without a label or coordinates are excluded.
    """
    cell_size = power_of_two_below(radius / math.sqrt(2))
    site_counts = (
        filter_valid_points(points)
        .filter("label IS NOT NULL")
        .groupBy("x", "y", "label")
        .agg(F.count("*").alias("n"))
    )
    sites = materialize(site_counts)
    classified = materialize(_classify_by_bounds(sites, radius, cell_size))
    confirmed = classified.filter("doubt IS NULL").select("label", "other", "n")
    candidates = classified.filter("doubt IS NOT NULL").select(
        "label", "other", "n", "doubt.*"
    )
    matches = confirmed.union(_verify_candidates(candidates, sites, radius, cell_size))
    counts = materialize(
        matches.groupBy("label", "other").agg(F.sum("n").alias("near"))
    )

    # Every point matches its own label, so the self-match count is the label's total.
    totals = counts.filter("label = other").selectExpr("label", "near AS n")
    directed_counts = counts.filter("label != other").join(totals, "label")
    agg_exprs = (
        F.expr(f"max(IF(label {op} other, {name}, NULL)) AS {name}_{suffix}")
        for suffix, op in (("a", "<"), ("b", ">"))
        for name in ("n", "near")
    )
    pairs = directed_counts.groupBy(
        F.least("label", "other").alias("label_a"),
        F.greatest("label", "other").alias("label_b"),
    )
    return pairs.agg(*agg_exprs).withColumn(
        "participation", F.expr("least(near_a / n_a, near_b / n_b)")
    )


def _classify_by_bounds(sites: DataFrame, radius: float, cell_size: float) -> DataFrame:
    """Count the points (``n``) of each ``label`` that are definitely or possibly near an ``other`` label.

    Possible matches get one row per site, with a ``doubt`` struct: ``x``, ``y`` and ``squares``, a bitmask of the cells
    to check.
    """
    radius_sq = radius * radius
    x = F.col("x")
    y = F.col("y")
    search_radius = padded_radius(F.lit(radius_sq))
    tile_size = cell_size * _CELLS_PER_TILE
    groups = (
        _with_grid_cells(sites, cell_size)
        .groupBy(*_CELL_COLUMNS, F.col("label").alias("other"))
        .agg(*point_bounds())
    )
    boxes = materialize(groups.drop(*_CELL_COLUMNS))
    for axis in "xy":
        boxes = boxes.withColumns(
            {
                "start": F.col(f"{axis}min") - search_radius,
                "end": F.col(f"{axis}max") + search_radius,
            }
        )
        tiles = F.array(
            *(snap_to_grid(name, tile_size) for name in ("start", f"{axis}min", "end"))
        )
        boxes = boxes.withColumn(f"tile_{axis}", F.explode(F.array_distinct(tiles)))
    # A double-typed join key would cause another shuffle after the join. Hash collisions only add comparisons.
    boxes = boxes.select(
        F.xxhash64("tile_x", "tile_y").alias("tile"), "other", *BOUNDS_COLUMNS
    )
    tiled_sites = sites.withColumn(
        "tile", F.xxhash64(*(snap_to_grid(axis, tile_size) for axis in "xy"))
    )
    joined = salted_join(
        tiled_sites,
        boxes,
        ["tile"],
        condition=squared_distance_to_rect(x, y) <= radius_sq,
    )

    column, row = (
        (snap_to_grid(f"{axis}min", cell_size) - snap_to_grid(axis, cell_size))
        / cell_size
        + _MAX_CELL_OFFSET
        for axis in "xy"
    )
    cell_bit = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        (column * _NEIGHBORHOOD_WIDTH + row).cast("int"),
    )
    per_label = joined.groupBy("tile", "x", "y", "label", "n", "other").agg(
        F.bool_or(squared_distance_to_far_corner(x, y) <= radius_sq).alias("is_close"),
        F.bit_or(cell_bit).alias("squares"),
    )
    candidate = F.when(~F.col("is_close"), F.struct("x", "y", "squares"))
    return per_label.groupBy("label", "other", candidate.alias("doubt")).agg(
        F.sum("n").alias("n")
    )


def _verify_candidates(
    candidates: DataFrame, sites: DataFrame, radius: float, cell_size: float
) -> DataFrame:
    """Return ``label``, ``other`` and ``n`` once per candidate whose cells contain an ``other`` point in range."""
    set_bits = F.expr(
        f"explode(filter(sequence(0, {_NEIGHBORHOOD_WIDTH**2 - 1}), bit -> getbit(squares, bit) = 1))"
    )
    offsets = {
        "x": F.expr(f"bit DIV {_NEIGHBORHOOD_WIDTH}"),
        "y": F.col("bit") % _NEIGHBORHOOD_WIDTH,
    }
    cell_exprs = {
        f"square_{axis}": snap_to_grid(axis, cell_size)
        + (offset - _MAX_CELL_OFFSET) * cell_size
        for axis, offset in offsets.items()
    }
    probes = (
        candidates.withColumn("bit", set_bits)
        .withColumns(cell_exprs)
        .drop("squares", "bit")
    )
    targets = _with_grid_cells(sites, cell_size).selectExpr(
        *_CELL_COLUMNS, "label AS other", "x AS to_x", "y AS to_y"
    )
    within_radius = squared_distance(F.col("to_x"), F.col("to_y")) <= radius * radius
    matches = salted_join(
        probes, targets, [*_CELL_COLUMNS, "other"], "left_semi", within_radius
    )
    return matches.select("x", "y", "label", "other", "n").distinct().drop("x", "y")


def _with_grid_cells(sites: DataFrame, cell_size: float) -> DataFrame:
    return sites.withColumns(
        {name: snap_to_grid(axis, cell_size) for name, axis in zip(_CELL_COLUMNS, "xy")}
    )
