"""Union and difference areas of rectangles, computed without a pairwise join.

Both reduce to finding the region covered by exactly one *label*. Over all rectangles, this is each label's exclusive
region. Over the rectangles of a single label, it is their union.

Rectangles are clipped to *tiles*, and a tile with too many of these *pieces* is subdivided at their edges. A piece that
fills its tile makes others with the same label redundant, and a tile filled by two labels is pruned. Heavily overlapping
or very large rectangles therefore incur work only along their edges. Each remaining tile is processed by a sweep line
implemented with window functions.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilewright.functions.geometry import BOUNDS_COLUMNS, is_finite
from tilewright.operators.tiling import EdgeTiling
from tilewright.plans.joins import SizedFrame, shuffle_partition_count, skew_safe_join
from tilewright.plans.scratch import materialize_as_parquet, materialize_with_metrics

PIECES_PER_TILE = 64

# A tile is keyed by its bounds and by the label it is restricted to, if any.
_FRAME = ("x_from", "y_from", "x_to", "y_to")
_TILE = ("scope", *_FRAME)
_ALL_LABELS = ""
_CUT_SHARES = (0.25, 0.5, 0.75)
_HAS_AREA = "xmin < xmax AND ymin < ymax"


def covered_areas(
    rects: DataFrame, label: str, pieces_per_tile: int = PIECES_PER_TILE
) -> DataFrame:
    """Return ``n_rects``, ``covered_area`` and ``exclusive_area`` for each value of ``label``, including null.

    ``covered_area`` is the area of the label's union, and ``exclusive_area`` is the part that no other label covers.
    Areas are sums of positive terms, so they are exactly 0 for empty regions. Rectangles without four finite bounds
    are excluded. For long, thin rectangles that cross, the cost is proportional to the number of intersections.
    """
    labelled = _normalize_labelled_rects(rects, label)
    region_areas = _sweep_coverage(labelled, pieces_per_tile).selectExpr(
        "scope", "label", "(xmax - xmin) * (ymax - ymin) AS area"
    )

    def sum_area(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("area"))), F.lit(0.0))

    agg_exprs = [
        F.any_value("value", True).alias(label),
        F.count_if(F.isnull("scope")).alias("n_rects"),
        sum_area(F.col("scope") != _ALL_LABELS).alias("covered_area"),
        sum_area(F.col("scope") == _ALL_LABELS).alias("exclusive_area"),
    ]
    combined = labelled.select("value", "label").unionByName(
        region_areas, allowMissingColumns=True
    )
    return (
        combined.groupBy(F.col("label").alias("_label")).agg(*agg_exprs).drop("_label")
    )


def disjoint_coverage(
    rects: DataFrame, label: str, pieces_per_tile: int = PIECES_PER_TILE
) -> DataFrame:
    """Return the regions measured by ``covered_areas`` as rectangles with ``label`` and ``is_exclusive``.

    Unflagged rectangles form the label's union, and flagged ones form the part that no other label covers. Rectangles
    within each set are disjoint. How the regions are split depends on the tiling.
    """
    label_value = F.from_json("label", "array<string>")[0].cast(
        rects.schema[label].dataType
    )
    regions = _sweep_coverage(_normalize_labelled_rects(rects, label), pieces_per_tile)
    return regions.select(
        label_value.alias(label),
        (F.col("scope") == _ALL_LABELS).alias("is_exclusive"),
        *BOUNDS_COLUMNS,
    )


def split_large_tiles(pieces: DataFrame, pieces_per_tile: int) -> DataFrame:
    """Split and prune tiles until each has at most ``pieces_per_tile`` pieces, preserving all exclusive regions."""
    fills_tile = F.expr(
        " AND ".join(f"{bound} = {edge}" for bound, edge in zip(BOUNDS_COLUMNS, _FRAME))
    )
    covering_label = F.when(fills_tile, F.col("label"))
    completed = []
    while True:
        tile_stats = pieces.groupBy(*_TILE).agg(
            F.count("*").alias("n_pieces"),
            F.min(covering_label).alias("filler"),
            F.coalesce(
                F.min(covering_label) != F.max(covering_label), F.lit(False)
            ).alias("is_shared"),
            *(
                F.percentile_approx(_inner_edge(axis), _CUT_SHARES, 100).alias(
                    f"{axis}_cuts"
                )
                for axis in "xy"
            ),
        )
        flagged_tiles = SizedFrame.store(
            tile_stats.filter(
                F.col("is_shared") | (F.col("n_pieces") > pieces_per_tile)
            )
        )
        should_keep = F.expr(
            "n_pieces IS NULL OR NOT is_shared AND NOT label <=> filler"
        )
        covering_pieces = flagged_tiles.rows.filter(
            "filler IS NOT NULL AND NOT is_shared"
        ).withColumns(
            {
                "label": F.col("filler"),
                **{bound: F.col(edge) for bound, edge in zip(BOUNDS_COLUMNS, _FRAME)},
            }
        )
        pruned = (
            skew_safe_join(pieces, flagged_tiles, _TILE, "left")
            .filter(should_keep)
            .unionByName(covering_pieces)
        )
        pruned, metrics = materialize_with_metrics(
            pruned, n_crowded=F.count("n_pieces")
        )
        completed.append(pruned.filter("n_pieces IS NULL").select(*pieces.columns))
        if not metrics["n_crowded"]:
            return functools.reduce(DataFrame.unionByName, completed)
        pieces = materialize_as_parquet(
            _split_pieces(pruned.filter("n_pieces IS NOT NULL"))
        )


def sole_ground(pieces: DataFrame) -> DataFrame:
    """Return the regions covered by exactly one ``label`` in each ``scope``, as disjoint rectangles.

    Expects few pieces per tile. Their x edges divide each tile into *slabs*. Sweeping a slab along y, each piece is
    trimmed to the range its label has not yet covered. Wherever exactly one piece is then active, it is the one with
    the largest ``ymax`` seen so far.
    """
    tile_window = Window.partitionBy(*_TILE)
    slab_window = Window.partitionBy(*_TILE, "slab")
    edges = F.sort_array(
        F.array_union(
            F.collect_set("xmin").over(tile_window),
            F.collect_set("xmax").over(tile_window),
        )
    )
    slab_expr = "explode(sequence(int(array_position(edges, xmin)), int(array_position(edges, xmax)) - 1)) AS slab"
    slab_pieces = (
        pieces.repartition(shuffle_partition_count(pieces.sparkSession), *_TILE)
        .withColumn("edges", edges)
        .selectExpr("*", slab_expr)
        .selectExpr(
            *_TILE,
            "slab",
            "edges[slab - 1] AS xmin",
            "edges[slab] AS xmax",
            "label",
            "ymin",
            "ymax",
        )
    )
    preceding_window = (
        slab_window.partitionBy(*_TILE, "slab", "label")
        .orderBy("ymin")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    trimmed = slab_pieces.withColumn(
        "ymin", F.greatest("ymin", F.max("ymax").over(preceding_window))
    ).filter("ymin < ymax")

    sweep_window = slab_window.orderBy("y")
    running_window = sweep_window.rowsBetween(Window.unboundedPreceding, 0)
    events = trimmed.selectExpr(
        "*", "stack(2, ymin, 1, ymax, -1) AS (y, opens)"
    ).select(
        "scope",
        "xmin",
        "xmax",
        "y",
        F.sum("opens").over(running_window).alias("n_open"),
        F.max_by("label", "ymax").over(running_window).alias("label"),
        F.lead("y").over(sweep_window).alias("next_y"),
    )
    exclusive = events.filter("n_open = 1 AND y < next_y")
    return exclusive.selectExpr(
        "scope", "label", "xmin", "y AS ymin", "xmax", "next_y AS ymax"
    )


def _normalize_labelled_rects(rects: DataFrame, label: str) -> DataFrame:
    # JSON-encode labels so that null is treated as a regular value. Adding 0 normalizes -0.0 to 0.0.
    return rects.filter(is_finite(*BOUNDS_COLUMNS)).select(
        F.col(label).alias("value"),
        F.to_json(F.array(F.col(label).cast("string"))).alias("label"),
        *((F.col(name) + 0.0).alias(name) for name in BOUNDS_COLUMNS),
    )


def _sweep_coverage(labelled: DataFrame, pieces_per_tile: int) -> DataFrame:
    if pieces_per_tile < 1:
        raise ValueError(f"pieces_per_tile must be positive, but is {pieces_per_tile}")
    nonempty_rects = SizedFrame.store(
        labelled.filter(_HAS_AREA).drop("value").distinct()
    )
    return sole_ground(
        split_large_tiles(
            _assign_initial_tiles(nonempty_rects, pieces_per_tile), pieces_per_tile
        )
    )


def _assign_initial_tiles(rects: SizedFrame, pieces_per_tile: int) -> DataFrame:
    """Assign each rectangle to its label's single unbounded tile and to the tiles of a grid shared by all labels."""
    infinite_bounds = dict(
        zip(_FRAME, map(F.lit, (-math.inf, -math.inf, math.inf, math.inf)))
    )
    per_label = rects.rows.withColumns({"scope": F.col("label"), **infinite_bounds})
    grid = EdgeTiling.fit(rects, n_classes=pieces_per_tile)
    all_labels = grid.cover(rects.rows).withColumns(
        {"scope": F.lit(_ALL_LABELS), **grid.tile_bounds()}
    )
    return _clip_to_tile(per_label).unionByName(_clip_to_tile(all_labels))


def _inner_edge(axis: str) -> Column:
    """Return an edge of the piece that is not on the tile boundary, if any. Splitting there guarantees progress."""
    low = F.expr(f"nullif({axis}min, {axis}_from)")
    high = F.expr(f"nullif({axis}max, {axis}_to)")
    return F.when(
        F.xxhash64("label", *BOUNDS_COLUMNS) > 0, F.coalesce(low, high)
    ).otherwise(F.coalesce(high, low))


def _split_pieces(pieces: DataFrame) -> DataFrame:
    """Split each tile at its ``x_cuts`` and ``y_cuts``, and clip its pieces to the resulting subtiles."""
    for axis in "xy":
        boundaries = f"array_distinct(concat(array({axis}_from), coalesce({axis}_cuts, array()), array({axis}_to)))"
        pieces = (
            pieces.withColumn("lines", F.expr(boundaries))
            .withColumn("step", F.expr("explode(sequence(1, size(lines) - 1))"))
            .withColumns(
                {
                    f"{axis}_from": F.expr("lines[step - 1]"),
                    f"{axis}_to": F.expr("lines[step]"),
                }
            )
        )
    return _clip_to_tile(pieces)


def _clip_to_tile(pieces: DataFrame) -> DataFrame:
    clip_specs = zip((F.greatest, F.greatest, F.least, F.least), BOUNDS_COLUMNS, _FRAME)
    return pieces.select(
        *_TILE,
        "label",
        *(clamp(bound, edge).alias(bound) for clamp, bound, edge in clip_specs),
    ).filter(_HAS_AREA)
