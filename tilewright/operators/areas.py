"""Operators built on the point-in-rectangle join: member lists, area profiles, point tagging and flow counts.

All of these deduplicate bounds before joining, so duplicate rectangles add no join cost.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright.functions.geometry import (
    BOUNDS_COLUMNS,
    Box,
    is_finite,
    filter_valid_points,
    rect_area,
)
from tilewright.functions.sampling import in_sample
from tilewright.operators.containment import RectLookup, join_points_to_rects
from tilewright.operators.tiling import TILE_COLUMNS, EdgeTiling, with_buckets
from tilewright.plans.joins import SizedFrame, shuffle_partition_count, skew_safe_join
from tilewright.plans.scratch import materialize

# Splitting along the edges of this many zones produces at most a million tiles.
_MAX_INLINE_ZONES = 500
_IDS_PER_PIECE, _SAMPLED_PER_PIECE = 1024, 16


def collect_points_in_rects(
    points: DataFrame,
    rects: DataFrame,
    point_key: str = "point_id",
    rect_key: str = "rect_id",
    pages: int = 1,
) -> DataFrame:
    """Return ``n_points`` and ``point_ids``, the point keys in ascending order, for each rectangle containing points.

    ``point_key`` must be an integer column. Long lists are sorted in parallel chunks, which are then concatenated.
    A whole list has to fit in one row. If it might not, set ``pages`` to hash-partition each list into up to that many
    rows, identified by ``page``.
    """
    rects = SizedFrame.store(rects.select(rect_key, *BOUNDS_COLUMNS))
    page_cols = ["page"] if pages > 1 else []
    chunks = collect_point_id_chunks(points, rects.rows, point_key, pages)
    merged_ids = F.flatten(
        F.sort_array(F.collect_list(F.struct("piece", "ids")))["ids"]
    )
    id_lists = chunks.groupBy(*BOUNDS_COLUMNS, *page_cols).agg(
        F.sum(F.size("ids")).alias("n_points"), merged_ids.alias("point_ids")
    )
    return skew_safe_join(id_lists, rects, BOUNDS_COLUMNS).select(
        rect_key, *page_cols, "n_points", "point_ids"
    )


def collect_point_id_chunks(
    points: DataFrame, rects: DataFrame, point_key: str = "point_id", pages: int = 1
) -> DataFrame:
    """Return the sorted ``ids`` of the contained points per distinct bounds and ``page``, in chunks ordered by ``piece``.

    Sampling identifies the long lists and the key ranges that split them evenly. It only affects load balancing.
    """
    points, n_ranges = points.select(
        F.col(point_key).alias("id"), "x", "y"
    ), 4 * shuffle_partition_count(points.sparkSession)
    lookup = RectLookup(SizedFrame.store(rects.select(*BOUNDS_COLUMNS).distinct()))
    sample = materialize(
        points.filter(in_sample(_SAMPLED_PER_PIECE / _IDS_PER_PIECE, "id"))
    )
    range_boundaries = sample.approxQuantile(
        "id", [i / n_ranges for i in range(1, n_ranges)], 0.1 / n_ranges
    )
    n_chunks = F.expr(f"count(*) DIV {_SAMPLED_PER_PIECE} AS n_pieces")
    chunk_counts = SizedFrame.store(
        lookup.match(sample)
        .groupBy(*BOUNDS_COLUMNS)
        .agg(n_chunks)
        .filter("n_pieces > 1")
    )
    pairs = skew_safe_join(
        lookup.match(with_buckets(points, range_boundaries, id_range="id")),
        chunk_counts,
        BOUNDS_COLUMNS,
        "left",
    )
    chunk_index = F.expr(f"id_range * coalesce(n_pieces, 1) DIV {n_ranges} AS piece")
    page = F.pmod(F.xxhash64("id"), pages).alias("page")
    return pairs.groupBy(*BOUNDS_COLUMNS, page, chunk_index).agg(
        F.sort_array(F.collect_list("id")).alias("ids")
    )


def profile_rects(
    points: DataFrame, rects: DataFrame, category_col: str = "category"
) -> DataFrame:
    """Add ``n_points``, ``density``, ``mean_x``, ``mean_y`` and ``top_category`` for the points in each rectangle.

    Ties for the most frequent category go to the first in code point order.
    """
    pairs = join_points_to_rects(
        points.select("x", "y", category_col), rects.select(*BOUNDS_COLUMNS).distinct()
    )
    per_category = pairs.groupBy(*BOUNDS_COLUMNS, category_col).agg(
        F.count("*").alias("n"), F.sum("x").alias("sum_x"), F.sum("y").alias("sum_y")
    )
    most_frequent = F.min(
        F.when(F.col(category_col).isNotNull(), F.struct(-F.col("n"), category_col))
    )
    profiles = per_category.groupBy(*BOUNDS_COLUMNS).agg(
        F.sum("n").alias("n_points"),
        (F.sum("sum_x") / F.sum("n")).alias("mean_x"),
        (F.sum("sum_y") / F.sum("n")).alias("mean_y"),
        most_frequent[category_col].alias("top_category"),
    )
    profiled = skew_safe_join(
        rects, SizedFrame.store(profiles), BOUNDS_COLUMNS, "left"
    ).fillna(0, "n_points")
    return profiled.withColumn("density", F.try_divide("n_points", rect_area()))


def smallest_containing_rects(
    points: DataFrame,
    rects: DataFrame,
    point_key: str = "point_id",
    rect_key: str = "rect_id",
) -> DataFrame:
    """Return each point's key, the number of rectangles containing it (``n_areas``), and the smallest one's payload.

    Ties on area go to the lowest ``rect_key``. Unmatched points, and those without valid coordinates, get 0 and nulls.
    """
    payload_cols = [
        rect_key,
        *(name for name in rects.columns if name not in (rect_key, *BOUNDS_COLUMNS)),
    ]
    unique_rects = rects.groupBy(*BOUNDS_COLUMNS).agg(
        F.count("*").alias("copies"),
        F.min(F.struct(rect_area().alias("_area"), *payload_cols)).alias("best"),
    )
    pairs = join_points_to_rects(
        points.select(point_key, "x", "y"), unique_rects
    ).select(point_key, "copies", "best")
    return (
        pairs.unionByName(
            points.select(point_key, F.lit(0).alias("copies")), allowMissingColumns=True
        )
        .groupBy(point_key)
        .agg(F.sum("copies").alias("n_areas"), F.min("best").alias("best"))
        .select(
            point_key,
            "n_areas",
            *(F.col("best")[name].alias(name) for name in payload_cols),
        )
    )


def with_zones(
    df: DataFrame,
    zones: DataFrame,
    key: str,
    position_cols: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """For each ``output_col: (x_col, y_col)`` in ``position_cols``, add the integer key of the smallest containing zone.

    A small set of zones is split along every edge, so that each tile maps to one zone. That lookup table is broadcast
    to label the rows without a shuffle. With more zones, the distinct positions are labelled and joined back.
    """
    stored_zones = SizedFrame.store(zones.select(key, *BOUNDS_COLUMNS))
    lookup = None
    if stored_zones.n_rows <= _MAX_INLINE_ZONES:
        tiling = EdgeTiling.at_every_edge(
            [Box(*zone) for zone in stored_zones.rows.select(*BOUNDS_COLUMNS).collect()]
        )
        smallest_zones = (
            tiling.cover(stored_zones.rows)
            .groupBy(*TILE_COLUMNS)
            .agg(F.min(F.struct(rect_area(), key))[key].alias(key))
        )
        lookup = SizedFrame.store(smallest_zones)

    for output_col, (x_col, y_col) in position_cols.items():
        points = df.select(
            F.struct("*").alias("_row"),
            F.col(x_col).alias("x"),
            F.col(y_col).alias("y"),
        )
        if lookup and lookup.broadcastable:
            labelled = skew_safe_join(
                tiling.label(points), lookup, TILE_COLUMNS, "left", is_finite("x", "y")
            )
        else:
            positions = (
                filter_valid_points(points)
                .select("x", "y")
                .distinct()
                .withColumn("place", F.struct("x", "y"))
            )
            smallest_zones = (
                smallest_containing_rects(positions, stored_zones.rows, "place", key)
                .filter("n_areas > 0")
                .select("place.*", key)
            )
            labelled = skew_safe_join(
                points, SizedFrame.store(smallest_zones), ["x", "y"], "left"
            )
        df = labelled.select("_row.*", F.col(key).alias(output_col))
    return df
