"""Tests for union and difference areas, checked against brute-force rasterization on a coordinate-compressed grid."""

import math
import random

import numpy as np
import pytest

from tests.support import assert_same_rows, make_df, collect_sorted
from tilewright.operators import coverage
from tilewright.operators.coverage import covered_areas

LABELLED_RECTS_SCHEMA = (
    "code string, xmin double, ymin double, xmax double, ymax double"
)


def brute_force_coverage(rects):
    xs, ys = (np.unique([rect[axis::2] for rect in rects]) for axis in (1, 2))
    masks = {code: np.zeros((len(xs) - 1, len(ys) - 1), bool) for code, *_ in rects}
    for code, *bounds in rects:
        masks[code][
            slice(*np.searchsorted(xs, bounds[::2])),
            slice(*np.searchsorted(ys, bounds[1::2])),
        ] = True
    cell_areas = np.outer(np.diff(xs), np.diff(ys))
    n_codes = sum(masks.values())
    for code, mask in masks.items():
        yield code, sum(rect[0] == code for rect in rects), cell_areas[
            mask
        ].sum(), cell_areas[mask & (n_codes == 1)].sum()


def test_areas_match_hand_computed_values(spark):
    rects = [
        ("a", 0, 0, 4, 4),
        ("a", 0, 0, 4, 4),
        ("a", 2, 2, 6, 6),
        ("A", 1, 1, 2, 2),
        (None, 5, -0.0, 7, 3),
    ]
    rects += [
        ("a ", -3, 0, 0, 4),
        ("line", 0, 0, 9, 0),
        ("line", 1, 1, 1, 1),
        ("lost", 0, 0, math.inf, 1),
    ]
    expected = [
        (None, 1, 6, 5),
        ("A", 1, 1, 0),
        ("a", 3, 28, 26),
        ("a ", 1, 12, 12),
        ("line", 2, 0, 0),
    ]
    assert (
        collect_sorted(
            covered_areas(make_df(spark, LABELLED_RECTS_SCHEMA, rects), "code")
        )
        == expected
    )


@pytest.mark.parametrize("pieces_per_tile", [64, 8])
def test_areas_match_brute_force_including_exact_zeros(spark, pieces_per_tile):
    rng = random.Random(0)
    rects = [("huge", -50.0, -50.0, 3.3, 50.0), ("thin", -180.0, 5.1, 180.0, 5.11)]
    for i in range(400):
        x, y, width, height = (
            round(rng.uniform(0, high), rng.choice([0, 1, 9]))
            for high in (10, 10, 2, 2)
        )
        rects.append(
            (rng.choice(["hot", None, str(i % 60)]), x, y, x + width, y + height)
        )
    actual = collect_sorted(
        covered_areas(
            make_df(spark, LABELLED_RECTS_SCHEMA, rects), "code", pieces_per_tile
        )
    )
    expected = list(brute_force_coverage(rects))
    assert_same_rows(actual, expected)
    assert (
        {row[0] for row in actual if row[3] == 0}
        == {row[0] for row in expected if row[3] == 0}
        != set()
    )


def test_deeply_nested_rects_are_swept_only_in_small_boundary_tiles(spark, monkeypatch):
    original_sweep = coverage.sole_ground
    tile_sizes = []

    def sweep_spy(pieces_df):
        tile_sizes.extend(
            n
            for *_, n in pieces_df.groupBy("scope", "x_from", "y_from")
            .count()
            .filter("scope = ''")
            .collect()
        )
        return original_sweep(pieces_df)

    monkeypatch.setattr(coverage, "sole_ground", sweep_spy)
    nested_rects_df = spark.range(1, 5001).selectExpr(
        "id AS code", "-id AS xmin", "-id AS ymin", "id AS xmax", "id AS ymax"
    )
    actual = collect_sorted(covered_areas(nested_rects_df, "code"))
    assert actual == [
        (code, 1, 4 * code**2, 4 * (5000**2 - 4999**2) * (code == 5000))
        for code in range(1, 5001)
    ]
    assert max(tile_sizes) <= coverage.PIECES_PER_TILE and sum(tile_sizes) < 4 * 5000
