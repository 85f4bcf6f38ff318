"""Test that convex hulls and heavy hitters are exact and shuffle little data regardless of group size."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.brute_force import gift_wrap_hull
from tests.support import make_df, collect_sorted
from tilewright.operators.heavy_hitters import CountMinSketch, heavy_hitters
from tilewright.operators.hulls import MAX_COORDINATE, convex_hulls, partial_hulls

LATTICE_SCHEMA = "owner string, east bigint, north bigint"


def test_hulls_match_gift_wrapping_and_merge_incrementally(spark):
    rng, limit = random.Random(0), MAX_COORDINATE - 1
    groups = {
        None: [(rng.randint(-40, 40), rng.randint(-40, 40)) for _ in range(3000)],
        "dot": [(1, 2)] * 3,
        "huge": [
            (-limit, -limit),
            (limit, -limit),
            (limit, limit),
            (-limit, limit),
            (0, limit),
            (limit - 1, limit - 1),
        ],
        "parabola": [(i, i * i) for i in range(-200, 200)],
        "slope": [(i, -3 * i) for i in range(9)],
        "upright": [(5, i) for i in range(9)],
    }
    expected = []
    for owner, points in groups.items():
        vertices = gift_wrap_hull(points)
        twice_area = sum(
            a[0] * b[1] - a[1] * b[0]
            for a, b in zip(vertices, vertices[1:] + vertices[:1])
        )
        expected += [
            (owner, position, *vertex, twice_area)
            for position, vertex in enumerate(vertices, 1)
        ]

    rows = [(owner, *point) for owner, points in groups.items() for point in points] + [
        ("nowhere", None, 1)
    ]
    first_df, second_df = (
        make_df(spark, LATTICE_SCHEMA, rows[offset::2]).repartition(3)
        for offset in (0, 1)
    )
    first_hulls_df = convex_hulls(first_df, "owner", "east", "north").select(
        *second_df.columns
    )
    assert (
        collect_sorted(
            convex_hulls(first_hulls_df.union(second_df), "owner", "east", "north")
        )
        == expected
    )


def test_partial_hulls_reduce_large_group_to_few_vertices_per_partition(spark):
    points_df = spark.range(0, 300_000, 1, 4).selectExpr(
        "0 AS group", "xxhash64(id) % 999983 AS u", "id % 7919 AS v"
    )
    assert partial_hulls(points_df).count() < 4 * 60


def test_rejects_coordinates_that_could_overflow(spark):
    with pytest.raises(PySparkException, match="east must stay below"):
        convex_hulls(
            make_df(spark, LATTICE_SCHEMA, [("a", -MAX_COORDINATE, 0)]),
            "owner",
            "east",
            "north",
        )


@pytest.mark.parametrize("depth", [1, 4])
def test_heavy_hitters_are_exact_around_threshold(spark, depth):
    keys = (
        [(0, 0)] * 340
        + [(None, 1)] * 10
        + [(1, None)] * 9
        + [(2, 2)] * 11
        + [(i, 3) for i in range(630)]
    )
    df = make_df(spark, "a bigint, b bigint", keys)
    actual = collect_sorted(
        heavy_hitters(df, ["a", "b"], Fraction(1, 100), F.sum("b"), depth=depth)
    )
    assert set(actual) == {
        (*key, n, n / 1000, n * key[1]) for key, n in Counter(keys).items() if n >= 10
    }


def test_infrequent_keys_are_filtered_before_shuffle(spark):
    df = spark.range(300_000).selectExpr("IF(id % 3 = 0, id % 30, id) AS key")
    candidates_df = CountMinSketch.of(df, ["key"], depth=4, width=1600).may_reach(
        df, 3000
    )
    assert collect_sorted(candidates_df.distinct()) == [
        (key,) for key in range(0, 30, 3)
    ]
