"""Tests for the colocation participation index: correctness against brute force, and join input sizes."""

import itertools
import random

import pytest

from tests.brute_force import squared_euclidean, edge_case_points
from tests.support import make_df, collect_sorted, make_uniform_points
from tilewright.operators.colocation import colocation_participation

LABELLED_POINTS_SCHEMA = "x double, y double, label string"


def brute_force_participation(points, radius):
    def count_participation(label, other_label):
        label_points, other_points = (
            [point for point in points if point[2] == name]
            for name in (label, other_label)
        )
        return len(label_points), sum(
            any(squared_euclidean(p, q) <= radius * radius for q in other_points)
            for p in label_points
        )

    labels = sorted({point[2] for point in points} - {None})
    pairs = [
        (a, b, *count_participation(a, b), *count_participation(b, a))
        for a, b in itertools.combinations(labels, 2)
    ]
    return [
        (*pair, min(pair[3] / pair[2], pair[5] / pair[4])) for pair in pairs if pair[3]
    ]


@pytest.mark.parametrize("radius", [0.36, 1.0, 1.41])
def test_participation_matches_brute_force_on_edge_cases(spark, radius):
    rng = random.Random(0)
    positions = [point[1:] for point in edge_case_points(700)]
    positions += [(rng.uniform(20, 29), rng.uniform(20, 29)) for _ in range(700)]
    points = [
        (*position, rng.choices([*"abcde", None], [16, 8, 4, 2, 1, 1])[0])
        for position in positions
    ]
    assert collect_sorted(
        colocation_participation(make_df(spark, LABELLED_POINTS_SCHEMA, points), radius)
    ) == brute_force_participation(points, radius)


def test_bounding_box_match_counts_only_if_a_point_is_within_radius(spark):
    points = [(0.2, -0.2, "a"), (-0.2, 0.2, "a"), (0.8, 0.8, "b"), (1.1, -0.2, "b")]
    assert collect_sorted(
        colocation_participation(make_df(spark, LABELLED_POINTS_SCHEMA, points), 1.0)
    ) == [("a", "b", 2, 1, 2, 1, 0.5)]


@pytest.mark.usefixtures("as_if_huge")
def test_sparse_points_are_not_replicated_to_all_neighboring_cells(spark, join_sizes):
    points_df = make_uniform_points(spark, 3000).selectExpr(
        "x", "y", "string(point_id % 5) AS label"
    )
    assert colocation_participation(points_df, 0.003).count() == 10
    assert max(join_sizes) < 3 * 3000
