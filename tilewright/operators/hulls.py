"""Exact convex hulls of grouped points with integer coordinates.

The hull of a union equals the hull of its subsets' hull vertices. Each partition is therefore reduced to its hull
vertices first, and only those are shuffled. The partial hulls are merged in two stages, the first of which spreads a
large group across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilewright.kernels.hull_corners import keep_corners
from tilewright.plans.scratch import materialize

# Below this magnitude, every cross product and area fits in 64 bits.
MAX_COORDINATE = 1 << 30


def convex_hulls(points: DataFrame, by: str, right: str, up: str) -> DataFrame:
    """Return one row per hull vertex of each group: ``by``, ``corner_no``, the integer coordinates and ``twice_area``.

    Vertices are numbered counter-clockwise from 1, starting at the leftmost (the lowest, if tied). Collinear points
    along an edge are excluded. A single distinct point yields one vertex, and a collinear group yields its two
    endpoints. Rows with a null coordinate are dropped, and a null ``by`` forms its own group. To update the hulls
    incrementally, call this again on the result combined with the new points.
    """

    def validate_coordinate(name: str) -> Column:
        range_error = F.raise_error(
            f"{name} must stay below {MAX_COORDINATE} in magnitude"
        )
        return F.when(
            F.abs(name) < MAX_COORDINATE, F.col(name).cast("bigint")
        ).otherwise(range_error)

    non_null = points.filter(F.isnotnull(right) & F.isnotnull(up))
    local_hulls = materialize(
        partial_hulls(
            non_null.select(
                by, validate_coordinate(right), validate_coordinate(up)
            ).toDF("group", "u", "v")
        )
    )
    # Split groups by hash: a random subset has few hull vertices, whereas a range of u would keep its own outline.
    merged_hulls = partial_hulls(
        local_hulls.repartitionByRange("group", F.xxhash64("u", "v"))
    )
    vertices = partial_hulls(merged_hulls.repartition("group"))

    group_window = Window.partitionBy("group")
    direction = F.expr("IF(on_lower, 1, -1)")
    ccw_window = group_window.orderBy(
        F.desc("on_lower"), direction * F.col("u"), direction * F.col("v")
    )
    curr_u, curr_v = (F.col(name) - F.first(name).over(ccw_window) for name in "uv")
    next_u, next_v = (
        F.lead(name).over(ccw_window) - F.first(name).over(ccw_window) for name in "uv"
    )
    triangles = vertices.withColumns(
        {
            "corner_no": F.row_number().over(ccw_window),
            "fan": F.coalesce(curr_u * next_v - curr_v * next_u, F.lit(0)),
        }
    )
    hulls = triangles.select(
        "group", "corner_no", "u", "v", F.sum("fan").over(group_window)
    )
    return hulls.toDF(by, "corner_no", right, up, "twice_area")


def partial_hulls(points: DataFrame) -> DataFrame:
    """Reduce each partition's ``group``, ``u`` and ``v`` rows to the hull vertices per group, without a shuffle."""
    ordered = points.select("group", "u", "v").sortWithinPartitions("group", "u", "v")
    return ordered.mapInArrow(
        keep_corners, ordered.withColumn("on_lower", F.lit(None).cast("boolean")).schema
    )
