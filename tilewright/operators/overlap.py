"""Pairs, connected components and neighbourhood scores of rectangles that overlap or touch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilewright.functions.geometry import BOUNDS_COLUMNS, rect_area, rect_bounds
from tilewright.functions.statistics import exact_product, gi_star, population_moments
from tilewright.operators.components import connected_components
from tilewright.operators.containment import expand_spans_with_size
from tilewright.operators.tiling import TILE_COLUMNS, EdgeTiling, expand_spans
from tilewright.plans.joins import SizedFrame, shuffle_partition_count, skew_safe_join
from tilewright.plans.scratch import materialize


def overlapping_pairs(rects: DataFrame, key: str) -> DataFrame:
    """Return each pair of overlapping or touching rectangles once, with their columns suffixed ``_a`` and ``_b``.

    ``key`` must be unique. To avoid duplicates, a pair is emitted only in the tile containing the lower-left corner of
    its intersection. Since ``a`` is the rectangle that starts later in x, that tile is in the first strip of ``a``, so
    only ``b`` is replicated to all its tiles.
    """
    stored = SizedFrame.store(rects)
    spans = (
        EdgeTiling.fit(stored)
        .spans(stored.rows)
        .withColumn("corner_y", F.col("first_y"))
    )
    # Even a few rectangles can produce many pairs, so repartition for full parallelism.
    repartitioned = spans.filter("tile_x = first_x").repartition(
        shuffle_partition_count(rects.sparkSession), key
    )
    first_strips = expand_spans(repartitioned)
    all_tiles = expand_spans_with_size(spans)

    def add_suffix(tiles: DataFrame, suffix: str) -> DataFrame:
        return tiles.withColumnsRenamed(
            {name: name + suffix for name in [*rects.columns, "corner_y"]}
        )

    return (
        skew_safe_join(
            add_suffix(first_strips, "_a"),
            all_tiles.narrowed(add_suffix(all_tiles.rows, "_b")),
            TILE_COLUMNS,
        )
        .filter("xmin_a <= xmax_b AND ymin_a <= ymax_b AND ymin_b <= ymax_a")
        .filter(f"xmin_b < xmin_a OR (xmin_b = xmin_a AND `{key}_b` < `{key}_a`)")
        .filter("tile_y = greatest(corner_y_a, corner_y_b)")
        .drop(*TILE_COLUMNS, "corner_y_a", "corner_y_b")
    )


def overlap_areas(rects: DataFrame, key: str = "rect_id") -> DataFrame:
    """Return ``rect_a`` (the lower key), ``rect_b`` and ``overlap_area`` for each overlapping or touching pair."""
    pairs = overlapping_pairs(rects.select(key, *BOUNDS_COLUMNS), key)
    width, height = (
        F.expr(f"least({v}max_a, {v}max_b) - greatest({v}min_a, {v}min_b)")
        for v in "xy"
    )
    keys = (f"{key}_a", f"{key}_b")
    return pairs.select(
        F.least(*keys).alias("rect_a"),
        F.greatest(*keys).alias("rect_b"),
        (width * height).alias("overlap_area"),
    )


class Cliques:
    """Rectangles with a unique ``node``, grouped into cliques to avoid enumerating all pairs in dense areas.

    Each rectangle has an *anchor*, a point within it snapped to the coarsest power-of-two grid that its size allows.
    Rectangles with the same anchor all overlap and form a clique. Even heavily overlapping rectangles have few distinct
    anchors. Two cliques whose bounding boxes overlap are compared member by member only if their summaries are
    inconclusive.
    """

    def __init__(self, rects: DataFrame, values: Sequence[str] = ()) -> None:
        anchor_cols = ["anchor_x", "anchor_y"]
        self._values = list(values)
        anchored = rects.select(
            "node",
            *BOUNDS_COLUMNS,
            *values,
            *(_anchor_coordinate(v).alias(f"anchor_{v}") for v in "xy"),
        )
        intersection = (
            agg_fn(name).alias(name)
            for agg_fn, name in zip((F.max, F.max, F.min, F.min), BOUNDS_COLUMNS)
        )
        self._summaries = SizedFrame.store(
            anchored.groupBy(*anchor_cols).agg(
                F.min("node").alias("clique"),
                F.count("*").alias("size"),
                F.max_by(F.struct(*BOUNDS_COLUMNS), rect_area()).alias("largest"),
                F.struct(*intersection).alias("core"),
                *rect_bounds(),
                *self._sums(),
            )
        )
        clique_ids = self._summaries.narrowed(
            self._summaries.rows.select(*anchor_cols, "clique")
        )
        self._members = SizedFrame.store(
            skew_safe_join(anchored, clique_ids, anchor_cols).drop(*anchor_cols)
        )
        self._pairs = materialize(
            overlapping_pairs(self._summaries.rows.drop(*anchor_cols), "clique")
        )

    def spanning_links(self) -> DataFrame:
        """Return a reduced edge list with the same connected components as the full overlap graph."""
        largest_intersect = _rects_overlap("largest_a.", "largest_b.")
        verified_pairs = self._member_pairs(
            self._pairs.filter(~largest_intersect), "left_semi"
        )
        star_edges = self._members.rows.filter("node != clique").select(
            "node", "clique"
        )
        known_edges = self._pairs.filter(largest_intersect).select(
            "clique_a", "clique_b"
        )
        return star_edges.union(known_edges).union(
            verified_pairs.select("own.clique", "clique")
        )

    def neighborhood_sums(self) -> DataFrame:
        """Return each rectangle's bounds and the sums of ``values`` over itself and all rectangles it overlaps."""
        values = self._values
        all_overlap = _rects_overlap("core_a.", "core_b.")
        clique_pairs = self._pairs.filter(all_overlap)
        member_pairs = self._member_pairs(self._pairs.filter(~all_overlap), "inner")
        projections = [
            ["clique" + dst, *(name + src for name in values)]
            for dst, src in (("_a", "_b"), ("_b", "_a"))
        ]
        per_clique = self._summaries.rows.select("clique", *values).union(
            _stack_rows(clique_pairs, *projections)
        )
        totals = self._summaries.narrowed(
            per_clique.groupBy("clique").agg(*self._sums())
        )
        clique_terms = skew_safe_join(
            self._members.rows.drop(*values), totals, ["clique"]
        ).select(*BOUNDS_COLUMNS, *values)
        own_bounds, own_values = (
            [f"own.{name}" for name in names] for names in (BOUNDS_COLUMNS, values)
        )
        pairwise_terms = _stack_rows(
            member_pairs, [*own_bounds, *values], [*BOUNDS_COLUMNS, *own_values]
        )
        return (
            clique_terms.union(pairwise_terms)
            .groupBy(*BOUNDS_COLUMNS)
            .agg(*self._sums())
        )

    def _sums(self) -> list[Column]:
        return [F.sum(name).alias(name) for name in self._values]

    def _member_pairs(self, pairs: DataFrame, how: str) -> DataFrame:
        """Join each member of a pair's smaller clique, as struct ``own``, to overlapping members of the larger one."""
        by_size = pairs.selectExpr(
            "IF(size_a <= size_b, clique_a, clique_b) AS clique",
            "IF(size_a <= size_b, clique_b, clique_a) AS larger",
        )
        probes = skew_safe_join(by_size, self._members, ["clique"]).select(
            F.struct(*self._members.rows.columns).alias("own"),
            F.col("larger").alias("clique"),
        )
        repartitioned = probes.repartition(
            shuffle_partition_count(pairs.sparkSession), "own.node"
        )
        return skew_safe_join(
            repartitioned, self._members, ["clique"], how, _rects_overlap("own.", "")
        )


def overlap_components(rects: DataFrame, key: str = "rect_id") -> DataFrame:
    """Add each rectangle's connected component in the overlap graph: ``component_id`` (lowest key) and ``n_rects``."""
    unique_rects = materialize(_deduplicate_rects(rects, key))
    edges = Cliques(unique_rects).spanning_links()
    labelled = materialize(
        skew_safe_join(
            unique_rects, connected_components(edges), ["node"], "left"
        ).select(
            *BOUNDS_COLUMNS,
            "copies",
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    sizes = SizedFrame.measure(
        labelled.groupBy("component_id").agg(F.sum("copies").alias("n_rects"))
    )
    component_lookup = skew_safe_join(labelled.drop("copies"), sizes, ["component_id"])
    return skew_safe_join(rects, SizedFrame.measure(component_lookup), BOUNDS_COLUMNS)


def overlap_gi_star(rects: DataFrame, value: str, key: str = "rect_id") -> DataFrame:
    """Add ``neighbor_count``, ``neighbor_sum`` and the Getis-Ord Gi* score ``z`` of an integer column.

    A rectangle's neighbourhood consists of itself and every rectangle that it overlaps or touches.
    """
    rects = materialize(rects)
    unique_rects = SizedFrame.store(
        _deduplicate_rects(rects, key, F.sum(value).alias("total"))
    )
    renames = {"copies": "neighbor_count", "total": "neighbor_sum"}
    sums = (
        Cliques(unique_rects.rows, list(renames))
        .neighborhood_sums()
        .withColumnsRenamed(renames)
    )
    moments = rects.agg(
        population_moments(
            F.count("*"), F.sum(value), F.sum(exact_product(value, value))
        )
    )
    scores = (
        sums.withColumn("moments", moments.scalar())
        .withColumn("z", gi_star())
        .drop("moments")
    )
    return skew_safe_join(
        rects, SizedFrame.at_most(scores, unique_rects.n_rows), BOUNDS_COLUMNS
    )


def _anchor_coordinate(axis: str) -> Column:
    """Return a coordinate within the bounds, snapped to the largest power-of-two step not exceeding the side length."""
    low = F.col(f"{axis}min")
    high = F.col(f"{axis}max")
    step = F.pow(F.lit(2.0), F.floor(F.log2(high - low)))
    return F.greatest(F.least(F.floor(F.try_divide(high, step)) * step, high), low)


def _rects_overlap(a: str, b: str) -> Column:
    """Check whether two rectangles overlap or touch, given the prefixes ``a`` and ``b`` of their bounds columns."""
    return F.expr(
        " AND ".join(f"{a}{v}min <= {b}{v}max AND {b}{v}min <= {a}{v}max" for v in "xy")
    )


def _stack_rows(
    df: DataFrame, first_cols: Sequence[str], second_cols: Sequence[str]
) -> DataFrame:
    """Unpivot each row into two rows, one for each list of columns."""
    return df.selectExpr(f"stack(2, {', '.join([*first_cols, *second_cols])})")


def _deduplicate_rects(rects: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Deduplicate rectangles by bounds, keeping the lowest key as ``node``, so that duplicates are never paired."""
    return rects.groupBy(*BOUNDS_COLUMNS).agg(
        F.min(key).alias("node"), F.count("*").alias("copies"), *aggregates
    )
