"""Dissolve labelled rectangles into polygons: their unions, differences and intersections, as ordered rings.

The covered area is first split into disjoint rectangles. Each contributes a weight of +1 at its lower-left and
upper-right corners and -1 at the other two. Summed by position, the weights cancel everywhere except at the boundary
vertices, regardless of how the area was split. Weights can also be subtracted, so the shared area is computed as
covered minus exclusive, without a separate sweep.

Along any axis-parallel line, the first and second vertices form an edge, then the third and fourth, and so on. Row
numbers in two sort orders therefore link the vertices into rings, without collecting any label, line or ring into a
single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright.operators.coverage import PIECES_PER_TILE, disjoint_coverage
from tilewright.operators.cycles import with_cycle_positions
from tilewright.plans.scratch import materialize
from tilewright.plans.windows import with_row_numbers

PARTS = ("covered", "exclusive", "shared")


def dissolve(
    rects: DataFrame,
    label: str,
    parts: Sequence[str] = PARTS,
    pieces_per_tile: int = PIECES_PER_TILE,
) -> DataFrame:
    """Return the boundary ring vertices ``x`` and ``y`` for each label and ``part``. Null is treated as a label.

    The ``covered`` part is the union of a label's rectangles, ``exclusive`` is the portion that no other label covers,
    and ``shared`` is the remainder. A ring is identified by its minimum vertex, ``ring_x`` and ``ring_y``, where
    ``corner_no`` starts at 1. With x pointing right and y up, rings are oriented with the interior on the left, so
    holes (``is_hole``) run clockwise. Where two areas touch only at a vertex, the ring turns left instead of crossing.

    Input coordinates are preserved without rounding. Rectangles with no area or without four finite bounds are
    ignored, and an empty part produces no rows.
    """
    if not set(parts) <= set(PARTS):
        raise ValueError(f"the parts must be among {PARTS}, but are {parts}")
    coverage = disjoint_coverage(rects, label, pieces_per_tile).withColumnRenamed(
        label, "label"
    )
    rings = with_cycle_positions(
        _link_corners(materialize(_extract_corners(coverage, parts))),
        "node",
        "previous",
        "x",
        "y",
        "sign",
    )
    return rings.select(
        F.col("label").alias(label),
        "part",
        F.col("first.x").alias("ring_x"),
        F.col("first.y").alias("ring_y"),
        (F.col("first.sign") < 0).alias("is_hole"),
        (F.col("position") + 1).alias("corner_no"),
        "x",
        "y",
    )


def _extract_corners(coverage: DataFrame, parts: Sequence[str]) -> DataFrame:
    """Return the boundary vertices with their ``sign``. A self-touching vertex gets two rows, numbered by ``twin``."""
    parts_expr = """stack(2, IF(is_exclusive, 'exclusive', 'covered'), 1, 'shared', IF(is_exclusive, -1, 1))
                  AS (part, factor)"""
    corners_expr = "stack(4, xmin, ymin, 1, xmax, ymax, 1, xmin, ymax, -1, xmax, ymin, -1) AS (x, y, weight)"
    terms = (
        coverage.selectExpr("*", parts_expr)
        .filter(F.col("part").isin(*parts))
        .selectExpr("*", corners_expr)
    )
    weights = terms.groupBy("label", "part", "x", "y").agg(
        F.sum(F.expr("factor * weight")).alias("weight")
    )
    vertex_cols = {
        "sign": F.sign("weight").cast("int"),
        "twin": F.explode(F.sequence(F.lit(1), F.abs("weight"))),
    }
    return weights.filter("weight != 0").withColumns(vertex_cols).drop("weight")


def _link_corners(vertices: DataFrame) -> DataFrame:
    """Assign each vertex a ``node`` ID and its ``previous`` node. Vertical edges end at vertices with sign +1."""
    along_y = with_row_numbers(
        vertices, ["label", "part", "x", "y", "twin"], "node"
    ).rows
    signed = along_y.withColumn("twin", F.col("twin") * F.col("sign"))
    along_x = with_row_numbers(
        signed, ["label", "part", "y", "x", "twin"], "place"
    ).rows
    x_neighbors = along_x.selectExpr("place ^ 1 AS place", "node AS partner").hint(
        "merge"
    )
    previous_expr = "IF(sign > 0, node ^ 1, partner) AS previous"
    return along_x.join(x_neighbors, "place").selectExpr(
        "label", "part", "x", "y", "sign", "node", previous_expr
    )
