"""Test kNN, radius search, connected components and skyline queries against brute force on edge-case points."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import (
    squared_euclidean,
    edge_case_points,
    connected_component_labels,
)
from tests.support import (
    POINTS_SCHEMA,
    RECTS_SCHEMA,
    get_final_plan,
    make_df,
    collect_sorted,
    settings,
    make_uniform_points,
)
from tilewright.functions.geometry import Box, hilbert_index, squared_distance
from tilewright.operators import nearest, proximity
from tilewright.operators.encounters import (
    DENSE_COMPARISONS_SETTING,
    find_radius_matches,
)
from tilewright.operators.patches import PATCH_ROWS_SETTING, PatchIndex
from tilewright.operators.skyline import skyline, prune_by_pivots
from tilewright.plans.joins import SORT_BYTES_SETTING, shuffled_by

PROBES_SCHEMA = "probe_id bigint, x double, y double"


def rank_candidates(probe_id, candidates, k):
    return [
        (probe_id, rank, candidate_id, dist_sq**0.5)
        for rank, (dist_sq, candidate_id) in enumerate(sorted(candidates)[:k], 1)
    ]


def brute_force_pairs(points, radius):
    return [
        (p[0], q[0])
        for p in points
        for q in points
        if squared_euclidean(p[1:], q[1:]) <= radius * radius
    ]


def test_nearest_join_supports_per_probe_k(spark):
    probes = edge_case_points(150, seed=1)
    points = edge_case_points(600)
    result_df = nearest.nearest_join(
        make_df(spark, PROBES_SCHEMA, probes),
        make_df(spark, POINTS_SCHEMA, points),
        F.expr("probe_id % 40"),
    )
    expected = [
        rank_candidates(i, [(squared_euclidean(p, s), j) for j, *s in points], i % 40)
        for i, *p in probes
    ]
    assert collect_sorted(result_df, "probe_id", "rank", "point_id", "dist") == list(
        map(pytest.approx, sum(expected, []))
    )


def test_knn_self_join_matches_brute_force(spark):
    points = edge_case_points(400)
    result_df = nearest.nearest_other_points(make_df(spark, POINTS_SCHEMA, points), 3)
    expected = [
        rank_candidates(
            i, [(squared_euclidean(p, s), j) for j, *s in points if j != i], 3
        )
        for i, *p in points
    ]
    assert collect_sorted(result_df, "point_id", "rank", "neighbor_id") == [
        row[:3] for row in sum(expected, [])
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_knn_self_join_bounds_join_size_and_applies_top_k_before_shuffle(
    spark, join_sizes
):
    plan = get_final_plan(
        nearest.nearest_other_points(make_uniform_points(spark, 3000), 5)
    )
    assert max(join_sizes) < 3 * 3000
    assert re.search(r"WindowGroupLimit \[point_id.*, 5, Partial", plan)


@pytest.mark.parametrize("k", [1, 8])
def test_knn_sorts_only_probes_and_candidates_regardless_of_index_depth(spark, k):
    points = edge_case_points(400)
    with settings(spark, {PATCH_ROWS_SETTING: "3"}):
        result_df = nearest.nearest_other_points(
            make_df(spark, POINTS_SCHEMA, points), k
        )
    assert get_final_plan(result_df).count("Sort [point_id") == 2
    expected = [
        rank_candidates(
            i, [(squared_euclidean(p, s), j) for j, *s in points if j != i], k
        )
        for i, *p in points
    ]
    assert collect_sorted(result_df, "point_id", "rank", "neighbor_id") == [
        row[:3] for row in sum(expected, [])
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_patch_lookup_keeps_partition_size_bounded_for_many_probes(spark):
    points_df = make_uniform_points(spark, 40_000)
    with settings(spark, {PATCH_ROWS_SETTING: "8", SORT_BYTES_SETTING: str(256 << 10)}):
        assigned_df = PatchIndex(points_df, lowest={}).at_home(points_df, F.lit(2))
    partition_sizes = [
        count
        for _, count in collect_sorted(
            assigned_df.filter("size(_home) = 8")
            .groupBy(F.spark_partition_id())
            .count()
        )
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 2500


def test_patch_index_shuffles_each_point_once_and_one_summary_per_patch(
    spark, monkeypatch
):
    shuffled_counts = []

    def count_and_shuffle(df, *args):
        shuffled_counts.extend(df.agg(F.count("site"), F.count("_index")).first())
        return shuffled_by(df, *args)

    monkeypatch.setattr("tilewright.operators.patches.shuffled_by", count_and_shuffle)
    points_df = make_uniform_points(spark, 1600)
    assigned_df = PatchIndex(points_df, lowest={}).at_home(points_df, F.lit(2))
    assert shuffled_counts == [1600, 100]
    assert (
        assigned_df.filter(
            "size(_home) = 16 AND array_contains(_home.point_id, point_id)"
        ).count()
        == 1600
    )


@pytest.mark.parametrize("count", [3, 40], ids=["one patch", "several patches"])
def test_duplicates_and_invalid_coordinates_do_not_affect_other_points(spark, count):
    points = [(i, float(i), 0.0) for i in range(count)]
    bad_points = [points[1], (-1, None, 0.0), (-2, float("nan"), 0.0)]
    result_df = nearest.nearest_other_points(
        make_df(spark, POINTS_SCHEMA, points + bad_points), 1
    ).filter("point_id != 1")
    assert collect_sorted(result_df, "point_id", "neighbor_id") == [
        (i, abs(i - 1)) for i in range(count) if i != 1
    ]


def test_knn_with_k_larger_than_bundle_size(spark):
    points = edge_case_points(150)
    with settings(spark, {PATCH_ROWS_SETTING: "3"}):
        result_df = nearest.nearest_other_points(
            make_df(spark, POINTS_SCHEMA, points), 12
        )
    expected = [
        rank_candidates(
            i, [(squared_euclidean(p, s), j) for j, *s in points if j != i], 12
        )
        for i, *p in points
    ]
    assert collect_sorted(result_df, "point_id", "rank", "neighbor_id") == [
        row[:3] for row in sum(expected, [])
    ]


def test_nearest_rectangles(spark):
    points = edge_case_points(200)
    corners = zip(edge_case_points(300, seed=1), edge_case_points(300, seed=2))
    rects = [
        (a[0], *np.minimum(a[1:], b[1:]).tolist(), *np.maximum(a[1:], b[1:]).tolist())
        for a, b in corners
    ]
    expected = []
    for i, x, y in points:
        candidates = [
            (squared_euclidean((x, y), (min(max(x, a), c), min(max(y, b), d))), j)
            for j, a, b, c, d in rects
        ]
        expected += [row[:3] for row in rank_candidates(i, candidates, 2)]
    result_df = nearest.nearest_rects(
        make_df(spark, POINTS_SCHEMA, points), make_df(spark, RECTS_SCHEMA, rects), 2
    )
    assert collect_sorted(result_df, "point_id", "rank", "rect_id") == expected


def test_consecutive_hilbert_indices_are_adjacent_cells(spark):
    cells_df = spark.range(256).selectExpr("id DIV 16 AS i", "id % 16 AS j")
    points_df = cells_df.selectExpr(
        "*", "tan((i + 0.5) / 16) AS x", "tan((j + 0.5) / 16) AS y"
    )
    path = np.array(
        points_df.orderBy(hilbert_index(Box(-1, -1, 1, 1))).select("i", "j").collect()
    )
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize(("radius", "crowd"), [(0.0, "512"), (1.0, "512"), (5.0, "12")])
def test_neighbor_counts(spark, radius, crowd):
    points = edge_case_points(400)
    with settings(spark, {DENSE_COMPARISONS_SETTING: crowd}):
        actual = collect_sorted(
            proximity.neighbor_counts(make_df(spark, POINTS_SCHEMA, points), radius)
        )
    assert actual == list(
        enumerate(np.bincount([i for i, _ in brute_force_pairs(points, radius)]) - 1)
    )


def test_radius_components_match_brute_force_within_each_group(spark):
    points = edge_case_points(500)
    with settings(spark, {DENSE_COMPARISONS_SETTING: "5"}):
        points_df = make_df(spark, POINTS_SCHEMA, points).withColumn(
            "kind", F.col("point_id") % 2
        )
        actual = collect_sorted(
            proximity.radius_components(points_df, 1.0, by=["kind"])
        )
    assert actual == connected_component_labels(
        [(i, j) for i, j in brute_force_pairs(points, 1.0) if i % 2 == j % 2]
    )


def test_dense_cluster_is_counted_without_materializing_pairs(spark):
    cluster_df = spark.range(100_000).selectExpr(
        "0.5 + id % 300 * 1e-7 AS x", "0.5 + id % 7 * 1e-7 AS y", "1L AS n"
    )
    matches = find_radius_matches(cluster_df, cluster_df, 1.0)
    assert matches.pairs.isEmpty() and collect_sorted(
        matches.findings("n", F.sum).groupBy("found").count()
    ) == [(100_000, 100_000)]


@pytest.mark.parametrize(
    "positions",
    [[(0, 0)], [(-2, 1), (3, 1)], [(-3, -3), (4, -2), (0.5, 4), (0.5, 4)]],
    ids=str,
)
def test_skyline_keeps_ties_and_drops_dominated_points(spark, positions):
    points = edge_case_points(1500)
    costs = np.array(
        [
            [squared_euclidean(point[1:], position) for position in positions]
            for point in points
        ]
    )
    is_dominated = (
        (costs[:, None] >= costs).all(axis=2) & (costs[:, None] > costs).any(axis=2)
    ).any(axis=1)
    result_df = skyline(
        make_df(spark, POINTS_SCHEMA, [*points, (-1, None, 0.0)]),
        dict(zip("abcd", positions)),
    )
    assert collect_sorted(result_df, "point_id", "dist_a") == [
        (i, np.sqrt(costs[i, 0])) for i in np.flatnonzero(~is_dominated)
    ]


def test_pivots_prune_most_points_outside_query_bounds_before_shuffle(spark):
    points_df = spark.range(40_000).selectExpr(
        "id DIV 200 / 10 - 10 AS x", "id % 200 / 10 - 10 AS y"
    )
    costs = [squared_distance(x, y) for x in (-1.0, 1.0) for y in (-1.0, 1.0)]
    assert 21 * 21 <= prune_by_pivots(points_df, costs, Box(-1, -1, 1, 1)).count() < 600
