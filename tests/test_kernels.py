"""Tests for the per-partition kernels, including Hypothesis property tests against brute-force references."""

import itertools
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import gift_wrap_hull, connected_component_labels
from tilewright.kernels.box_scores import (
    find_best_boxes_in_band,
    sample_permuted_counts,
)
from tilewright.kernels.hull_corners import keep_corners
from tilewright.kernels.leaders import propose_leaders

thorough_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


def to_sorted_rows(table):
    return sorted(zip(*table.to_pydict().values()))


@thorough_settings
@given(st.lists(st.tuples(st.integers(-30, 30), st.integers(-30, 30)), min_size=1))
def test_propose_leaders_returns_min_node_per_component(edges):
    src, dst = map(list, zip(*edges))
    [leaders] = propose_leaders(
        iter([pa.record_batch([src, dst, src, dst], names=list("abcd"))])
    )
    assert to_sorted_rows(leaders) == connected_component_labels(edges)


lattice_coordinates = st.integers(-3, 3) | st.integers(1 - 2**30, 2**30 - 1)


@thorough_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 2), lattice_coordinates, lattice_coordinates),
        min_size=1,
    ).map(sorted),
    st.integers(1, 30),
)
def test_hull_vertices_are_independent_of_batch_size(points, batch_size):
    batches = pa.table(
        list(map(list, zip(*points))), names=["group", "u", "v"]
    ).to_batches(batch_size)
    actual = to_sorted_rows(
        pa.Table.from_batches(keep_corners(iter(batches))).drop_columns("on_lower")
    )
    groups = itertools.groupby(points, lambda point: point[0])
    assert actual == sorted(
        (group, *vertex)
        for group, members in groups
        for vertex in gift_wrap_hull(point[1:] for point in members)
    )


@thorough_settings
@given(
    st.integers(0, 2**32),
    st.sampled_from([0.3, 3, 1e6]),
    st.sampled_from([0, 0.5, 0.999, 1.001]),
)
def test_pruning_preserves_best_box_in_band(seed, mean, threshold_ratio):
    rng = np.random.default_rng(seed)
    band = rng.poisson(mean, (5, 7))
    step_totals = band.sum(axis=0) + rng.poisson(mean, 7) + (np.arange(7) == 0)
    total, scores = int(step_totals.sum()), [0.0]
    for (b, c), (s, t) in itertools.product(
        itertools.combinations(range(6), 2), itertools.combinations(range(8), 2)
    ):
        observed = int(band[b:c, s:t].sum())
        expected = int(band[b:c].sum()) * int(step_totals[s:t].sum()) / total
        if observed > expected:
            scores.append(
                observed * math.log(observed / expected)
                + (total - observed)
                * math.log1p((expected - observed) / (total - expected))
            )
    prefix_sums = np.pad(band.cumsum(axis=0).cumsum(axis=1), (1, 0)).astype(float)
    spans = np.array(np.triu_indices(5))
    min_score = threshold_ratio * max(scores)
    actual = [
        box[0]
        for box in find_best_boxes_in_band(
            prefix_sums, np.append(0.0, step_totals.cumsum()), spans, [], min_score
        )
    ]
    assert max(actual, default=0) == pytest.approx(
        max(scores) if threshold_ratio < 1 else 0
    )


def test_sampled_counts_match_exact_permutation_distribution():
    locations = [0, 0, 0, 1, 1, 2]
    steps = [0, 0, 0, 1, 1, 2]
    rng = np.random.default_rng(0)
    tables = (
        np.bincount(3 * np.array(locations) + permutation, minlength=9)
        for permutation in itertools.permutations(steps)
    )
    exact = Counter(map(tuple, tables))
    marginals = np.bincount(locations), np.bincount(steps)
    sampled = Counter(
        tuple(sample_permuted_counts(*marginals, rng).ravel()) for _ in range(5000)
    )
    assert sampled.keys() == exact.keys()
    assert all(
        sampled[table] / 5000 == pytest.approx(n / 720, abs=0.02)
        for table, n in exact.items()
    )


def test_sampled_counts_preserve_marginals_for_a_trillion_events():
    location_totals = np.array([7, 0, 10**12 - 7])
    step_totals = np.array([4 * 10**11, 0, 6 * 10**11])
    counts = sample_permuted_counts(
        location_totals, step_totals, np.random.default_rng(0)
    )
    assert (
        counts.min() == 0
        and (counts.sum(axis=1) == location_totals).all()
        and (counts.sum(axis=0) == step_totals).all()
    )
