import itertools
import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df, collect_sorted
from tilewright.functions.sampling import sample_level
from tilewright.operators import autocorrelation, histories, hotspots, significance
from tilewright.operators.cube import Axis, Cube
from tilewright.operators.forecast import HALF_LIVES, choose_half_life, forecast_counts
from tilewright.operators.grid import CITY_GRID, DAY_OF_MONTH


def make_cube(spark, counts, wraps=False):
    """Build a Cube from a dense 3D array of counts."""
    rows = [(*map(int, cell), int(counts[tuple(cell)])) for cell in np.argwhere(counts)]
    axes = tuple(
        Axis(name, size, wraps and name == "t")
        for name, size in zip("ijt", counts.shape)
    )
    return Cube(make_df(spark, "i int, j int, t int, n bigint", rows), axes)


def get_neighbourhood(cell, shape, wraps=False):
    candidates = itertools.product(*(range(index - 1, index + 2) for index in cell))
    candidates = {(i, j, t % shape[2] if wraps else t) for i, j, t in candidates}
    return [
        neighbor
        for neighbor in candidates
        if all(0 <= index < size for index, size in zip(neighbor, shape))
    ]


def brute_force_top_k(counts, k, wraps=False):
    scored = []
    mean = counts.mean()
    stddev = counts.std()
    for cell in np.ndindex(counts.shape):
        neighbors = get_neighbourhood(cell, counts.shape, wraps)
        w = len(neighbors)
        total = sum(counts[neighbor] for neighbor in neighbors)
        if stddev and w < counts.size:
            z = (total - mean * w) / (
                stddev * math.sqrt((counts.size * w - w * w) / (counts.size - 1))
            )
            scored.append((-z, cell))
    return [
        (rank, *cell, float(-z)) for rank, (z, cell) in enumerate(sorted(scored)[:k], 1)
    ]


def random_counts(shape, share_occupied, seed=0):
    rng = np.random.default_rng(seed)
    return rng.geometric(0.3, shape) ** 3 * (rng.random(shape) < share_occupied)


def test_city_grid_binning_handles_boundaries(spark):
    assert [axis.size for axis in CITY_GRID.axes] == [40, 55]
    cases = {
        (40.755, -73.985, datetime(2015, 1, 15)): [(25, 26, 14)],
        (40.50, -74.25, datetime(2015, 1, 1)): [(0, 0, 0)],
        (40.90, -73.70, datetime(2015, 1, 31, 23, 59)): [(39, 54, 30)],
        (40.76, -73.98, datetime(2010, 2, 16)): [(25, 26, 15)],
        (0.0, 0.0, datetime(2015, 1, 15)): [],
        (40.7, -74.0, None): [],
    }
    binned_df = CITY_GRID.bin_events(
        make_df(spark, "x double, y double, ts timestamp_ntz", cases)
    )
    assert collect_sorted(binned_df, "lat_idx", "lon_idx", "day_idx") == sorted(
        sum(cases.values(), [])
    )


def test_cell_corners_are_rounded_to_two_decimals(spark):
    cells_df = spark.range(55).selectExpr("least(id, 39) AS lat_idx", "id AS lon_idx")
    expected = [((4050 + min(i, 39)) / 100, (i - 7425) / 100) for i in range(55)]
    assert collect_sorted(cells_df.select(*CITY_GRID.corner())) == expected


@pytest.mark.parametrize("n", [1, 50_000, 10**13])
def test_single_occupied_cell_z_score_is_independent_of_count(spark, n):
    counts_df = make_df(
        spark, "lat_idx int, lon_idx int, day_idx int, n bigint", [(25, 26, 14, n)]
    )
    top_rows = (
        hotspots.hottest_cells(Cube(counts_df, (*CITY_GRID.axes, DAY_OF_MONTH)))
        .orderBy("rank")
        .collect()
    )
    background_scores = [-math.sqrt(w / (68200 - w)) for w in [8] * 8 + [12] * 15]
    assert [row.z for row in top_rows] == pytest.approx(
        [50.248641] * 27 + background_scores
    )
    assert (top_rows[0][:3], top_rows[27][:3], top_rows[35][:3]) == (
        (24, 25, 13),
        (0, 0, 0),
        (0, 0, 1),
    )


def test_large_constant_counts_have_null_z_scores(spark):
    cube = make_cube(spark, np.full((4, 4, 3), 10**9 + 7))
    assert hotspots.hottest_cells(cube).isEmpty()
    assert {row.z for row in hotspots.score_all_cells(cube).collect()} == {None}


@pytest.mark.parametrize(
    ("shape", "share_occupied", "wraps"),
    [
        ((9, 8, 7), 0.005, False),
        ((9, 8, 7), 0.9, True),
        ((1, 2, 30), 0.1, False),
        ((7, 7, 2), 0.03, True),
    ],
)
def test_hottest_cells_match_brute_force(spark, shape, share_occupied, wraps):
    counts = random_counts(shape, share_occupied)
    top_df = hotspots.hottest_cells(make_cube(spark, counts, wraps), k=150)
    assert_same_rows(
        collect_sorted(top_df, "rank", "i", "j", "t", "z"),
        brute_force_top_k(counts, 150, wraps),
    )


@pytest.mark.parametrize(("share_occupied", "k"), [(0.0003, 90), (0.02, 5), (0.5, 3)])
def test_sparse_cube_block_pruning_matches_brute_force(spark, share_occupied, k):
    counts = random_counts((21, 18, 16), share_occupied, seed=k)
    top_df = hotspots.hottest_cells_of_sparse_cube(make_cube(spark, counts), k)
    assert_same_rows(
        collect_sorted(top_df, "rank", "i", "j", "t", "z"), brute_force_top_k(counts, k)
    )


@pytest.mark.parametrize(("length", "share_occupied"), [(2, 0.2), (5, 0.01)])
def test_each_window_is_scored_independently(spark, length, share_occupied):
    counts = random_counts((7, 6, 12), share_occupied)
    last_steps = [4, 5, 8, 11]
    top_df = hotspots.hottest_cells_by_window(
        make_cube(spark, counts), length, last_steps, k=60
    )
    windows = {end: counts[..., end - length + 1 : end + 1] for end in last_steps}
    expected = [
        (end, *row)
        for end, window in windows.items()
        for row in brute_force_top_k(window, 60)
    ]
    assert_same_rows(
        collect_sorted(top_df, "last_step", "rank", "i", "j", "t", "z"), expected
    )


@pytest.mark.parametrize(("power", "uses_sample"), [(3, True), (1, False)])
def test_sampling_is_used_only_for_pronounced_hotspots(spark, power, uses_sample):
    events_df = spark.range(400_000).selectExpr(
        "id",
        *(
            f"CAST(pow(pmod(xxhash64('{name}', id), 1000) / 1000, {power}) * 8 AS INT) AS {name}"
            for name in "ijt"
        ),
    )
    axes = [Axis(name, 8) for name in "ijt"]
    exact = {
        row[:3]: row
        for row in hotspots.score_all_cells(Cube.of(events_df, axes)).collect()
    }
    cube_by_level = Cube.of(
        events_df.withColumn("level", sample_level("id")), axes, by=["level"]
    ).stored()
    estimates = hotspots.hottest_cells_from_samples(
        cube_by_level, min_events=400, k=5
    ).collect()
    assert len(estimates) == 5 and all(
        row.z == pytest.approx(exact[row[:3]].z, rel=0.1) for row in estimates
    )
    assert all(
        (row.neighbor_sum < exact[row[:3]].neighbor_sum) == uses_sample
        for row in estimates
    )


def test_cold_cells_can_be_significant(spark):
    counts = np.full((12, 12, 6), 100)
    counts[:4, :4] = 0
    assert {
        row.kind
        for row in significance.significant_cells(make_cube(spark, counts)).collect()
    } == {"cold"}


def test_permutations_never_sample_a_cell_as_its_own_neighbor(spark):
    cube = make_cube(spark, np.array([[[9, 1, 0, 0, 0]]]))
    p_values = [
        p
        for _, p in collect_sorted(
            significance.permutation_p_values(cube), "t", "p_value"
        )
    ]
    assert p_values == pytest.approx([1 / 4, 1 / 2, 5 / 6, 1, 1], abs=0.02)


@pytest.mark.parametrize("wraps", [False, True])
def test_global_autocorrelation_matches_pairwise_sums(spark, wraps):
    counts = random_counts((5, 4, 6), 0.4)
    d = counts - counts.mean()
    a, b = np.array(
        [
            (d[c], d[o])
            for c in np.ndindex(d.shape)
            for o in get_neighbourhood(c, d.shape, wraps)
            if o != c
        ]
    ).T
    scale = len(a) * (d * d).sum()
    expected = (
        len(a),
        d.size * (a * b).sum() / scale,
        (d.size - 1) * ((a - b) ** 2).sum() / (2 * scale),
    )
    assert autocorrelation.global_statistics(
        make_cube(spark, counts, wraps)
    ).first() == pytest.approx(expected)


def test_surge_threshold_is_exclusive(spark):
    cube = make_cube(
        spark,
        np.array(
            [[[0, 2, 0, 2, 5], [0, 2, 0, 2, 6], [0, 0, 0, 0, 3], [0, 0, 0, 9, 2]]]
        ),
    )
    assert collect_sorted(
        histories.detect_surges(cube, 4, 4, 3), "j", "base_mean", "base_sd"
    ) == [(1, 1.0, 1.0), (2, 0.0, 0.0)]


@pytest.mark.parametrize(("sign", "kind"), [(1, "hot"), (-1, "cold")])
def test_classifies_all_emerging_hotspot_patterns(spark, sign, kind):
    examples = {
        "new": [0] * 19 + [3],
        "consecutive": [0] * 17 + [3] * 3,
        "intensifying": [0, *range(2, 21)],
        "persistent": [3, 4] * 9 + [0, 3],
        "diminishing": list(range(22, 2, -1)),
        "sporadic": [0, 3] * 10,
        "oscillating": [-3] + [0] * 18 + [3],
        "historical": [3] * 19 + [0],
        "none": [3] * 17 + [0] * 3,
    }
    rows = [
        (name, step, float(sign * z))
        for name, series in examples.items()
        for step, z in enumerate(series)
    ]
    patterns_df = histories.classify_histories(
        make_df(spark, "place string, t int, z double", rows), ["place"], Axis("t", 20)
    )
    assert collect_sorted(patterns_df, "place", "pattern", "kind") == sorted(
        (n, n, n if n == "none" else kind) for n in examples
    )


def test_forecast_learns_weekly_seasonality_without_data_leakage(spark):
    counts = np.tile([400, 100, 100, 100, 100, 100, 0], 10).reshape(
        1, 1, -1
    ) * np.array([1, 3]).reshape(1, -1, 1)
    forecast_df = forecast_counts(make_cube(spark, counts), 60, 14.0)
    assert (
        forecast_df.agg(F.max(F.abs(F.col("predicted") - F.col("actual")))).first()[0]
        < 0.05 * counts.max()
    )
    counts[..., 60:] = 7
    altered_holdout_df = forecast_counts(make_cube(spark, counts), 60, 14.0)
    assert_same_rows(
        altered_holdout_df.drop("actual").collect(),
        forecast_df.drop("actual").collect(),
    )


@pytest.mark.parametrize("future", [100, 900])
@pytest.mark.parametrize(
    ("last_weeks", "expected"), [(180, min(HALF_LIVES)), (100, max(HALF_LIVES))]
)
def test_half_life_is_validated_only_on_last_training_days(
    spark, last_weeks, expected, future
):
    counts = np.repeat([100, 180, last_weeks, future], [35, 14, 14, 14]).reshape(
        1, 1, -1
    )
    assert choose_half_life(make_cube(spark, counts), 63) == expected
