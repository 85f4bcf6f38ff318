"""Tests for the space-time scan against brute-force scoring of every box in a small cube."""

import itertools
import math

import numpy as np
import pytest

from tests.support import assert_same_rows, database, make_df, collect_sorted
from tilewright.operators.cube import Axis, Cube
from tilewright.operators.scan import scan_for_clusters
from tilewright.queries import sql
from tilewright.queries.statistics import space_time_scan


def make_cube(spark, counts):
    rows = [(*cell, n) for cell, n in np.ndenumerate(counts) if n]
    axes = tuple(
        Axis(name, size)
        for name, size in zip(("lat_idx", "lon_idx", "day_idx"), counts.shape)
    )
    return Cube(
        make_df(spark, "lat_idx int, lon_idx int, day_idx int, n bigint", rows), axes
    )


def bounds_to_slices(bounds):
    return tuple(slice(low, high + 1) for low, high in zip(bounds[::2], bounds[1::2]))


def measure(counts, bounds):
    """Return a box's observed count, expected count and log-likelihood ratio (None unless observed > expected)."""
    box = bounds_to_slices(bounds)
    total = int(counts.sum())
    n = int(counts[box].sum())
    e = int(counts[box[:2]].sum()) * int(counts[:, :, box[2]].sum()) / total
    return (
        n,
        e,
        (
            n * math.log(n / e) + (total - n) * math.log((total - n) / (total - e))
            if n > e
            else None
        ),
    )


def brute_force_ranked_boxes(counts):
    ranges = (
        itertools.combinations_with_replacement(range(size), 2) for size in counts.shape
    )
    boxes = [
        (*bounds, *measure(counts, bounds))
        for intervals in itertools.product(*ranges)
        if (bounds := sum(intervals, ()))
    ]
    return sorted(
        (box for box in boxes if box[-1]),
        key=lambda box: (-box[-1], counts[bounds_to_slices(box[:6])].size, box),
    )


def greedy_select_boxes(counts, n_boxes):
    is_covered = np.zeros(counts.shape, bool)
    selected = []
    for box in brute_force_ranked_boxes(counts):
        if len(selected) < n_boxes and not is_covered[bounds_to_slices(box[:6])].any():
            is_covered[bounds_to_slices(box[:6])] = True
            selected.append((len(selected) + 1, *box))
    return selected


def make_counts_with_clusters():
    rates = (
        np.outer(np.arange(1, 31), [1, 1, 3, 1, 0, 1, 2]).reshape(5, 6, 7).astype(float)
    )
    rates[1:3, 2:5, 0:2] *= 2
    return np.random.default_rng(0).poisson(rates)


@pytest.mark.parametrize(
    "counts",
    [
        make_counts_with_clusters(),
        np.random.default_rng(1).poisson(0.08, (5, 6, 7)),
        np.eye(3, dtype=int)[None],
        np.ones((2, 2, 2), int),
    ],
    ids=["planted", "sparse", "tied", "even"],
)
def test_boxes_match_brute_force(spark, counts):
    actual = collect_sorted(
        scan_for_clusters(make_cube(spark, counts), n_boxes=4, n_shuffles=0)
    )
    assert_same_rows([row[:-2] for row in actual], greedy_select_boxes(counts, 4))


def test_p_values_match_permutation_test_and_are_reproducible(spark):
    rng = np.random.default_rng(2)
    counts = rng.poisson(3, (2, 2, 3)) + 12 * (np.arange(12) == 0).reshape(2, 2, 3)
    *locations, days = np.repeat(
        np.indices(counts.shape).reshape(3, -1), counts.ravel(), axis=1
    )
    permutations = (
        np.ravel_multi_index((*locations, rng.permutation(days)), counts.shape)
        for _ in range(500)
    )
    null_scores = np.array(
        [
            brute_force_ranked_boxes(np.bincount(cells, minlength=12).reshape(2, 2, 3))[
                0
            ][-1]
            for cells in permutations
        ]
    )

    actual = scan_for_clusters(
        make_cube(spark, counts), 3, n_shuffles=499, seed=7
    ).collect()
    assert [row.p_value for row in actual] == pytest.approx(
        [(null_scores >= row.score).mean() for row in actual], abs=0.09
    )
    assert actual[0].p_value < 0.5 < actual[-1].p_value
    assert (
        actual
        == scan_for_clusters(
            make_cube(spark, counts), 3, n_shuffles=499, seed=7
        ).collect()
    )


def test_query_scores_are_correct_and_top_box_is_local_optimum(spark, sample_tables):
    counts = np.zeros((40, 55, 31), int)
    for _, *cell, n in (
        database(sample_tables).sql(f"WITH {sql.PICKUPS} {sql.DAY_COUNTS}").fetchall()
    ):
        counts[tuple(cell)] = n
    boxes = collect_sorted(space_time_scan(spark, sample_tables))
    boxes_per_cell = np.zeros(counts.shape, int)
    for box in boxes:
        assert box[7:10] == pytest.approx(measure(counts, box[1:7]))
        boxes_per_cell[bounds_to_slices(box[1:7])] += 1
    assert (
        len(boxes) == 5
        and boxes_per_cell.max() == 1
        and sorted(boxes, key=lambda box: -box[9]) == boxes
    )
    perturbed_bounds = np.maximum(
        np.array(boxes[0][1:7]) + list(itertools.product((-1, 0, 1), repeat=6)), 0
    )
    assert max(
        measure(counts, bounds)[2] or 0 for bounds in perturbed_bounds
    ) == pytest.approx(boxes[0][9])
