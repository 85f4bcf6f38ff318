import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    POINTS_SCHEMA,
    RECTS_SCHEMA,
    assert_same_rows,
    get_final_plan,
    make_df,
    collect_sorted,
    settings,
)
from tilewright.functions.geometry import Box, rects_from_corners
from tilewright.jobs.join_strategies import STRATEGIES, join_with_strategy
from tilewright.operators import areas, density, nearest, overlap, proximity, search
from tilewright.operators.catchments import catchments
from tilewright.operators.centers import find_centers
from tilewright.operators.components import connected_components
from tilewright.operators.containment import (
    RectCounter,
    join_points_to_rects,
    join_within_radius,
)
from tilewright.operators.estimates import estimate_join_size
from tilewright.operators.patches import PATCH_ROWS_SETTING, PatchIndex
from tilewright.operators.tiling import (
    MAX_COPIES_PER_RECT,
    TILE_COLUMNS,
    BalancedTiling,
    EdgeTiling,
    UniformTiling,
)
from tilewright.plans.joins import SizedFrame

SITES_SCHEMA = "site bigint, x double, y double"
EXAMPLE_POINTS = [
    (1, 0, 0),
    (2, 1, 1),
    (3, 1, 1),
    (4, 2, 1),
    (5, 2, 2),
    (6, -1, -1),
    (7, 5, 5),
    (8, None, 1),
]
EXAMPLE_CORNERS = [
    (10, 0, 0, 2, 2),
    (11, 3, 3, 2, 1),
    (12, 1, 1, 1, 1),
    (13, 8, 8, 9, 9),
    (14, -2, -2, 0, 0),
]
EXPECTED_POINTS_BY_RECT = {10: [1, 2, 3, 4, 5], 11: [4, 5], 12: [2, 3], 14: [1, 6]}


@pytest.fixture
def points(spark):
    return make_df(spark, POINTS_SCHEMA, EXAMPLE_POINTS)


@pytest.fixture
def rects(spark):
    return rects_from_corners(
        make_df(
            spark,
            "rect_id bigint, x1 double, y1 double, x2 double, y2 double",
            EXAMPLE_CORNERS,
        )
    )


def make_random_points(spark, count, seed=0):
    positions = np.random.default_rng(seed).random((count, 2))
    return (
        make_df(
            spark,
            POINTS_SCHEMA,
            [(i, *position) for i, position in enumerate(positions.tolist())],
        ),
        positions,
    )


def make_overlapping_squares(spark, count):
    """Return slightly offset unit squares that all overlap one another."""
    offset_exprs = [f"id / {count} AS xmin", f"id * 7919 % {count} / {count} AS ymin"]
    corners = spark.range(count).selectExpr("id AS rect_id", *offset_exprs)
    return corners.selectExpr("*", "xmin + 1 AS xmax", "ymin + 1 AS ymax")


def test_window_includes_boundary_points(points):
    assert collect_sorted(
        search.points_in_window(points, Box.between(2, 0, 1, 0)), "point_id"
    ) == [(1,), (2,), (3,), (4,)]


@pytest.mark.parametrize(
    ("k", "expected"), [(3, [1, 2, 3]), (20, [1, 2, 3, 6, 4, 5, 7])]
)
def test_nearest_points_breaks_ties_by_given_columns(points, k, expected):
    result_df = search.nearest_points(points, 0.0, 0.0, k, ties=["point_id"])
    assert collect_sorted(result_df, "rank", "point_id") == list(enumerate(expected, 1))


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_all_join_strategies_return_same_pairs(points, rects, strategy):
    expected = [
        (rect_id, point_id)
        for rect_id, point_ids in EXPECTED_POINTS_BY_RECT.items()
        for point_id in point_ids
    ]
    assert (
        collect_sorted(
            join_with_strategy(points, rects, strategy), "rect_id", "point_id"
        )
        == expected
    )


def test_cartesian_strategy_uses_nested_loop_join_with_many_rects(spark, points):
    many_rects = make_df(spark, RECTS_SCHEMA, [(i, i, i, i, i) for i in range(10_001)])
    assert "BroadcastNestedLoopJoin" in get_final_plan(
        join_with_strategy(points, many_rects, "cartesian")
    )


@pytest.mark.usefixtures("as_if_huge")
def test_cartesian_strategy_rejects_rects_too_large_to_broadcast(points, rects):
    with pytest.raises(ValueError, match="use a tiled join"):
        join_with_strategy(points, rects, "cartesian")


def test_unknown_strategy_is_rejected(points, rects):
    with pytest.raises(ValueError, match="unknown strategy"):
        join_with_strategy(points, rects, "guess")


@pytest.mark.parametrize(
    "make_tiling",
    [
        lambda points: UniformTiling.over(Box(0, 0, 0, 0), 4),
        lambda points: UniformTiling.over(Box(-3, -3, 3, 3), 24),
        lambda points: UniformTiling.over(Box(-1e308, 0, 1e308, 1), 8),
        lambda points: BalancedTiling.with_strips(points, 13),
        lambda points: BalancedTiling.with_strips(points, 13, n_steps=3),
        lambda points: EdgeTiling([-2.0, 0.0, 0.0, 1.0, 2.0], [-1.0, -0.0, 0.5, 3.0]),
        lambda points: None,
    ],
)
def test_pairs_and_counts_are_independent_of_tiling(spark, make_tiling):
    rng = random.Random(3)

    def random_coord():
        return rng.choice(
            [
                0.0,
                -0.0,
                1.0,
                rng.randint(-4, 4),
                rng.uniform(-5, 5),
                rng.choice([-1, 1]) * 1.7e308,
            ]
        )

    positions = [(i, random_coord(), random_coord()) for i in range(300)]
    boxes = [
        (
            i,
            *vars(
                Box.between(
                    random_coord(), random_coord(), random_coord(), random_coord()
                )
            ).values(),
        )
        for i in range(60)
    ]
    points = make_df(spark, POINTS_SCHEMA, positions)
    rects = make_df(spark, RECTS_SCHEMA, boxes)
    expected_pairs = [
        (r, p)
        for r, xmin, ymin, xmax, ymax in boxes
        for p, x, y in positions
        if xmin <= x <= xmax and ymin <= y <= ymax
    ]
    tiling = make_tiling(points)
    assert (
        collect_sorted(
            join_points_to_rects(points, rects, tiling), "rect_id", "point_id"
        )
        == expected_pairs
    )
    expected_totals = [
        (box[0], sum(p for r, p in expected_pairs if r == box[0])) for box in boxes
    ]
    for rect_threshold in (0, len(boxes)):
        counts = RectCounter(rects, tiling, rect_threshold).count(
            points, weight="point_id"
        )
        assert collect_sorted(counts, "rect_id", "n_points") == expected_totals


def test_balanced_tiling_has_less_skew_than_uniform_tiling(spark):
    points = make_random_points(spark, 6400)[0].withColumns(
        {"x": F.pow("x", 8), "y": F.pow("y", 8)}
    )

    def max_points_per_tile(tiling):
        return (
            tiling.label(points)
            .groupBy(*TILE_COLUMNS)
            .count()
            .agg(F.max("count"))
            .first()[0]
        )

    assert (
        max_points_per_tile(BalancedTiling.with_strips(points, 8))
        <= 105
        < 3000
        < max_points_per_tile(UniformTiling.over(Box(0, 0, 1, 1), 8))
    )


def test_heavily_duplicated_rect_shares_no_tile_with_outside_points(spark):
    boxes = [
        (i, 40.25, 40.25, 40.5, 40.5) if i % 3 == 0 else (i, i, i, i + 1, i + 1)
        for i in range(90)
    ]
    rects = make_df(spark, RECTS_SCHEMA, boxes)
    tiling = EdgeTiling.fit(SizedFrame.store(rects))
    points = tiling.label(
        make_df(
            spark,
            POINTS_SCHEMA,
            [(1, 40.5, 40.5), (2, 40.500001, 40.5), (3, 40.25, 40.249999)],
        )
    )
    assert collect_sorted(
        tiling.cover(rects.filter("rect_id = 0")).join(points, list(TILE_COLUMNS)),
        "point_id",
    ) == [(1,)]


@pytest.mark.usefixtures("as_if_huge")
def test_balanced_tiling_with_a_billion_tiles_labels_points_without_shuffle(spark):
    points = make_random_points(spark, 6400)[0]
    tiling = BalancedTiling.fit(points, 6400, n_tiles=1e9)
    assert tiling.per_axis**2 >= 1e9 and "partitioning" not in get_final_plan(
        tiling.label(points)
    )


def test_edge_tiling_bounds_replication_of_overlapping_rects(spark):
    rects = SizedFrame.store(make_overlapping_squares(spark, 20_000))
    assert (
        EdgeTiling.fit(rects).cover(rects.rows).count() <= MAX_COPIES_PER_RECT * 20_000
    )


def test_overlap_pairs_of_small_input_span_multiple_partitions(spark):
    partition_counts = (
        overlap.overlap_areas(make_overlapping_squares(spark, 300))
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        len(partition_counts) > 4
        and sum(n_pairs for _, n_pairs in partition_counts) == 300 * 299 // 2
    )


def test_clique_is_connected_by_about_one_edge_per_rect(spark):
    assert (
        overlap.Cliques(
            make_overlapping_squares(spark, 20_000).withColumnRenamed("rect_id", "node")
        )
        .spanning_links()
        .count()
        < 21_000
    )
    assert set(
        collect_sorted(
            overlap.overlap_components(make_overlapping_squares(spark, 20_000)),
            "component_id",
            "n_rects",
        )
    ) == {(0, 20_000)}


def test_gi_star_sums_large_clique_without_enumerating_pairs(spark):
    scores = overlap.overlap_gi_star(
        make_overlapping_squares(spark, 100_000).withColumn("n", F.lit(2)), "n"
    )
    assert collect_sorted(scores.groupBy("neighbor_count", "neighbor_sum").count()) == [
        (100_000, 200_000, 100_000)
    ]


def test_overlap_uses_individual_rects_not_component_bounding_box(spark):
    cross = [(1, -3, -0.25, 3, 0.25), (2, -0.125, -3, 0.125, 3)]
    others = [(3, 1, 1, 2, 2), (4, 0.125, 2.5, 0.5, 2.75)]
    actual = collect_sorted(
        overlap.overlap_components(make_df(spark, RECTS_SCHEMA, cross + others)),
        "rect_id",
        "component_id",
    )
    assert actual == [(1, 1), (2, 1), (3, 3), (4, 1)]
    sums = overlap.overlap_gi_star(
        make_df(spark, RECTS_SCHEMA, cross + others), "rect_id"
    )
    assert collect_sorted(sums, "rect_id", "neighbor_sum") == [
        (1, 3),
        (2, 7),
        (3, 3),
        (4, 6),
    ]


def test_long_point_id_list_is_sorted_across_partitions_and_merged(spark):
    points = make_random_points(spark, 20_000)[0].withColumn(
        "point_id", F.xxhash64("point_id")
    )
    rects = make_df(spark, RECTS_SCHEMA, [(1, 0, 0, 1, 1), (2, 0, 0, 1, 1)])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        chunks = (
            areas.collect_point_id_chunks(points, rects)
            .select(F.spark_partition_id(), F.size("ids"))
            .collect()
        )
    assert len(dict(chunks)) > 4 and sum(
        size for _, size in chunks
    ) == 20_000 > 8 * max(size for _, size in chunks)
    ids = [point_id for (point_id,) in collect_sorted(points, "point_id")]
    assert collect_sorted(areas.collect_points_in_rects(points, rects)) == [
        (1, 20_000, ids),
        (2, 20_000, ids),
    ]


def test_point_id_lists_can_be_paginated(points, rects):
    pages = areas.collect_points_in_rects(points, rects, pages=3).collect()
    assert len(pages) > len(EXPECTED_POINTS_BY_RECT)
    assert {
        r: sorted(i for p in pages if p.rect_id == r for i in p.point_ids)
        for r in EXPECTED_POINTS_BY_RECT
    } == EXPECTED_POINTS_BY_RECT


def test_radius_join_matches_squared_distance_on_underflow_and_overflow(spark):
    points = make_df(
        spark, POINTS_SCHEMA, [(1, 1e-170, 0.0), (2, 0.3, 0.4), (3, 1e300, 0.0)]
    )
    probe_rows = [(0, 0, 0, 0), (1, 0, 0, 0.5), (2, 0, 0, 1e200)]
    probes = make_df(
        spark, "probe_id bigint, x double, y double, radius double", probe_rows
    )
    actual = collect_sorted(join_within_radius(probes, points), "probe_id", "point_id")
    assert actual == [(0, 1), (1, 1), (1, 2), (2, 1), (2, 2), (2, 3)]


def test_great_circle_join_wraps_across_antimeridian_and_poles(spark):
    points = make_df(
        spark,
        POINTS_SCHEMA,
        [
            (1, 0.0, -179.5),
            (2, 0.0, 175.0),
            (3, 89.5, 180.0),
            (4, 85.0, 0.0),
            (5, 91.0, 0.0),
        ],
    )
    probes = make_df(
        spark, "probe_id bigint, x double, y double", [(1, 0.0, 179.5), (2, 89.5, 0.0)]
    )
    km_per_degree = math.radians(nearest.EARTH_RADIUS_KM)
    actual = collect_sorted(
        nearest.nearest_join_on_globe(probes, points, 1),
        "probe_id",
        "point_id",
        "dist_km",
    )
    assert_same_rows(actual, [(1, 1, km_per_degree), (2, 3, km_per_degree)])


@pytest.mark.parametrize(
    "crowd", [{"x": 0.5}, {"y": 0.5}, {"x": 0.5, "y": 0.5}, {"x": 1e300}]
)
def test_patch_sizes_stay_bounded_with_skewed_coordinates(spark, crowd):
    is_skewed = F.col("point_id") < 1000
    skewed_columns = {
        axis: F.when(is_skewed, value).otherwise(F.col(axis))
        for axis, value in crowd.items()
    }
    points = make_random_points(spark, 3000)[0].withColumns(skewed_columns)
    with settings(spark, {PATCH_ROWS_SETTING: "10"}):
        index = PatchIndex(points.select("x", "y"), lowest={})
    assert [set(collect_sorted(level.rows, "n_sites")) for level in index.levels] == [
        {(1000,)},
        {(100,)},
        {(10,)},
        {(1,)},
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_neighbor_search_is_exact_for_unsplittable_sites(spark):
    points = make_df(spark, POINTS_SCHEMA, [(i, 1e300, float(i)) for i in range(200)])
    assert collect_sorted(proximity.neighbor_counts(points, 1.0)) == [
        (i, 2 if 0 < i < 199 else 1) for i in range(200)
    ]
    actual = collect_sorted(
        nearest.nearest_other_points(points, 1), "point_id", "neighbor_id"
    )
    assert actual == [(i, abs(i - 1)) for i in range(200)]


@pytest.mark.usefixtures("as_if_huge")
def test_nearest_other_points_avoids_join_fan_out_per_patch_site(spark, join_sizes):
    points, positions = make_random_points(spark, 3000)
    squared_distances = ((positions[:, None] - positions) ** 2).sum(axis=2)
    np.fill_diagonal(squared_distances, np.inf)
    actual = collect_sorted(
        nearest.nearest_other_points(points, 1, keep_unmatched=True),
        "point_id",
        "neighbor_id",
    )
    assert actual == list(enumerate(squared_distances.argmin(axis=1)))
    assert max(join_sizes) < 3 * 3000


@pytest.mark.parametrize("position", [(0.5, 0.5), (-40.0, 0.3)])
def test_single_probe_finds_neighbors_across_many_patches(spark, position):
    points, positions = make_random_points(spark, 3000)
    probe = make_df(spark, "probe_id bigint, x double, y double", [(0, *position)])
    with settings(spark, {PATCH_ROWS_SETTING: "20"}):
        actual = collect_sorted(
            nearest.nearest_join(probe, points, 50), "rank", "point_id"
        )
    assert actual == list(
        enumerate(((positions - position) ** 2).sum(axis=1).argsort()[:50], 1)
    )


def test_border_point_gets_lowest_cluster_id_without_merging_clusters(spark):
    x_by_id = {
        9: -1.0,
        8: -1.5,
        7: -1.5,
        6: -2.0,
        0: 0.0,
        5: 1.0,
        4: 1.5,
        3: 1.5,
        2: 2.0,
        1: 9.0,
    }
    clusters = proximity.density_clusters(
        make_df(spark, POINTS_SCHEMA, [(i, x, 0.0) for i, x in x_by_id.items()]), 1.0, 4
    )
    core_rows = [(i, "core", 2 if i < 6 else 6) for i in range(2, 10)]
    assert collect_sorted(clusters) == [
        (0, "border", 2),
        (1, "noise", None),
        *core_rows,
    ]


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    shuffled_nodes = random.Random(0).sample(range(2000, 3000), 1000)
    edges = [(i, i + 1) for i in range(999)] + [(1999, i) for i in range(1000, 2000)]
    edges += zip(shuffled_nodes, shuffled_nodes[1:])
    components = connected_components(
        make_df(spark, "a bigint, b bigint", [*edges, (-5, -5)]), links_per_task=150
    )
    assert collect_sorted(components.rows) == [
        (node, node // 1000 * 1000) for node in range(3000)
    ]


def test_catchments_are_unchanged_when_sites_exceed_grid_limit(spark, points):
    sites = make_df(
        spark, SITES_SCHEMA, [(3, 0, 0), (2, 2, 2), (1, 2, 2), (0, None, 0)]
    )
    sqrt2 = math.sqrt(2)
    expected = [(0, 0, None, None), (2, 0, None, None)]
    expected += [(1, 5, (5 * sqrt2 + 1) / 5, 3 * sqrt2), (3, 2, sqrt2 / 2, sqrt2)]
    for max_grid_sites in (100, 1):
        assert_same_rows(
            catchments(
                points, sites, "site", Box(-1, -1, 5, 5), max_grid_sites
            ).collect(),
            expected,
        )


def test_catchments_on_cell_borders_with_tied_coincident_and_outside_sites(spark):
    positions = np.indices((33, 33)).reshape(2, -1).T / 32
    sites = np.array(
        [(0.75, 0.5), (0.25, 0.5), (0.25, 0.5), (0.5, 0.25), (-0.125, 1.125), (1e6, 0)]
    )
    point_rows, site_rows = (
        [(i, *xy) for i, xy in enumerate(coords.tolist())]
        for coords in (positions, sites)
    )
    points_with_outlier = make_df(spark, POINTS_SCHEMA, [*point_rows, (-1, 2, 2)])
    result_df = catchments(
        points_with_outlier,
        make_df(spark, SITES_SCHEMA, site_rows),
        "site",
        Box(0, 0, 1, 1),
    )
    expected = np.bincount(
        ((positions[:, None] - sites) ** 2).sum(axis=2).argmin(axis=1),
        minlength=len(sites),
    )
    assert (
        collect_sorted(result_df, "site", "n_points") == list(enumerate(expected))
        and expected[4] > 0
    )


@pytest.mark.parametrize(
    ("n_positions", "spacing"), [(1, 0.1), (4, 0.2), (4, 1e-9), (30, 1e-9)]
)
def test_center_count_is_capped_by_distinct_positions(spark, n_positions, spacing):
    points = make_df(
        spark,
        POINTS_SCHEMA,
        [(i, 0.1 + i % n_positions * spacing, 0.3) for i in range(60)],
    )
    centers = find_centers(points, Box(0, 0, 1, 1), (2, 3), tolerance=0.001).collect()
    assert len(centers) == min(n_positions, 6) and all(
        center.n_points for center in centers
    )
    assert sum(center.n_points for center in centers) == 60


@pytest.mark.parametrize(("max_depth", "deepest"), [(0, 0), (3, 3), (11, 11), (20, 12)])
def test_quadtree_splits_until_within_capacity_or_at_max_depth(
    spark, max_depth, deepest
):
    points = make_df(
        spark,
        POINTS_SCHEMA,
        [(0, 0.0, 0.0), (1, 2.0**-12, 0.0), (2, 0.75, 0.0), (3, -0.5, -0.5)],
    )
    leaves = density.build_quadtree(points, capacity=1, max_depth=max_depth).collect()
    assert (
        sum(leaf.n_points for leaf in leaves) == 4
        and max(leaf.depth for leaf in leaves) == deepest
    )
    assert (
        all(leaf.n_points == 1 or leaf.depth == max_depth for leaf in leaves)
        and (0, -1, -1, 1) in leaves
    )


def test_per_tile_sampling_is_not_biased_toward_low_ids(spark):
    points = spark.range(20_000).selectExpr(
        "id AS point_id", "CAST(id DIV 40 AS DOUBLE) AS x", "0D AS y"
    )
    mean_index_in_tile = (
        density.sample_points_per_tile(points, 1.0, 10)
        .agg(F.avg(F.col("point_id") % 40))
        .first()[0]
    )
    assert mean_index_in_tile == pytest.approx(19.5, abs=0.6)


def test_join_size_estimate_uses_sampling_for_uniform_data(spark):
    points, positions = make_random_points(spark, 40_000)
    estimate = estimate_join_size(
        points, make_df(spark, RECTS_SCHEMA, [(0, 0, 0, 0.5, 1), (1, 0, 0, 1, 0.5)])
    )
    assert estimate.fraction < 0.5 and estimate.est_pairs == pytest.approx(
        (positions <= 0.5).sum(), rel=0.1
    )


@pytest.mark.parametrize(("n_rects", "error"), [(900, 0), (30_000, 0.1)])
def test_join_size_estimate_accounts_for_single_point_matching_all_rects(
    spark, n_rects, error
):
    points, [(x, y), *_] = make_random_points(spark, 40_000)
    rects = make_df(spark, RECTS_SCHEMA, [(i, x, y, x, y) for i in range(n_rects)])
    assert estimate_join_size(points, rects).est_pairs == pytest.approx(
        n_rects, rel=error
    )
