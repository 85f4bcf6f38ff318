"""Tests for queries with no SQL equivalent, checked against brute force within each query's error tolerance."""

import math
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from tests import made_up_tables
from tests.support import assert_same_rows, database, settings
from tilewright.operators.hotspots import hottest_cells_from_samples
from tilewright.queries import (
    cubes,
    demand,
    hotspots,
    inputs,
    joins,
    neighbors,
    ranges,
    sql,
    statistics,
    tiles,
)
from tilewright.queries.catalog import all_queries
from tilewright.sources.tables import table_path


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fetch_sql_rows(data_dir, query):
    return database(data_dir).sql(query).fetchall()


def load_landmark_arrays(data_dir):
    return map(
        np.array,
        zip(
            *fetch_sql_rows(
                data_dir, f"WITH {sql.POINTS} SELECT point_id, x, y FROM points"
            )
        ),
    )


def assert_is_quantile(value, values, quantile, tolerance):
    assert (
        np.mean(values < value) <= quantile + tolerance
        and np.mean(values <= value) >= quantile - tolerance
    )


@pytest.mark.parametrize(
    "name", [name for name, query in all_queries().items() if not query.sql]
)
def test_empty_input_returns_no_rows_except_for_fixed_size_outputs(
    spark, empty_tables, name
):
    fixed_row_counts = {
        "tile_balanced": 64,
        "join_size_estimate": 1,
        "hotspot_permutation_test": 40 * 55 * 31,
        "emerging_hotspot_patterns": 40 * 55,
    }
    assert len(
        all_queries()[name].run(spark, empty_tables).collect()
    ) == fixed_row_counts.get(name, 0)


def test_range_estimates_are_bounded_by_shrunk_and_expanded_window_counts(
    spark, data_dir
):
    _, x, y = load_landmark_arrays(data_dir)
    windows = fetch_sql_rows(
        data_dir,
        f"WITH {sql.WINDOWS} SELECT window_id, xmin, ymin, xmax, ymax FROM rects",
    )
    estimates = dict(ranges.range_count_estimate(spark, data_dir).collect())
    assert len(estimates) == len(windows)
    for window_id, xmin, ymin, xmax, ymax in windows:
        masks = (
            (x >= xmin - m) & (x <= xmax + m) & (y >= ymin - m) & (y <= ymax + m)
            for m in (-0.02, 0.02)
        )
        low, high = map(np.sum, masks)
        assert low <= estimates[window_id] <= high


def test_join_size_estimate_is_within_ten_percent(spark, data_dir):
    [(_, n_pairs)] = fetch_sql_rows(data_dir, joins.JOIN_COUNT_SQL)
    row_counts_sql = f"WITH {sql.POINTS}, {sql.AREAS} SELECT (SELECT count(*) FROM points), (SELECT count(*) FROM rects)"
    [estimate] = joins.join_size_estimate(spark, data_dir).collect()
    assert [estimate[:2]] == fetch_sql_rows(data_dir, row_counts_sql)
    assert estimate.est_pairs == pytest.approx(n_pairs, rel=0.1)


def test_knn_graph_is_exact(spark, data_dir):
    ids, x, y = load_landmark_arrays(data_dir)
    edges_by_point = defaultdict(list)
    index_by_id = {point_id: i for i, point_id in enumerate(ids)}
    for edge in sorted(neighbors.knn_graph_approx(spark, data_dir).collect()):
        edges_by_point[edge.point_id].append(edge)
    n_correct = 0
    for i, point_id in enumerate(ids):
        distances, edges = (
            np.sqrt((x - x[i]) ** 2 + (y - y[i]) ** 2),
            edges_by_point[point_id],
        )
        assert [
            edge.rank
            for edge in sorted(edges, key=lambda edge: (edge.dist, edge.neighbor_id))
        ] == [1, 2, 3, 4, 5]
        assert len({edge.neighbor_id for edge in edges} - {point_id}) == 5
        assert all(
            edge.dist == distances[index_by_id[edge.neighbor_id]] for edge in edges
        )
        n_correct += sum(edge.dist <= np.partition(distances, 5)[5] for edge in edges)
    assert n_correct == 5 * len(ids)


def test_knn_graph_is_independent_of_shuffle_partition_count(spark, data_root):
    def build_graph(n_partitions):
        with settings(spark, {"spark.sql.shuffle.partitions": n_partitions}):
            edges = neighbors.knn_graph_approx(
                spark, str(data_root / "sf0.1")
            ).toArrow()
        return edges.sort_by([("point_id", "ascending"), ("rank", "ascending")])

    assert build_graph("4").equals(build_graph("200"))


def test_balanced_tiles_cover_all_points_and_split_at_quantiles(spark, data_dir):
    _, x, y = load_landmark_arrays(data_dir)
    result = tiles.tile_balanced(spark, data_dir).collect()

    def in_range(values, start, end):
        return (values >= (-math.inf if start is None else start)) & (
            values < (math.inf if end is None else end)
        )

    assert len({tile[:2] for tile in result}) == 64 and sum(
        tile.n_points for tile in result
    ) == len(x)
    for tile in result:
        strip_y = y[in_range(x, tile.x_from, tile.x_to)]
        assert tile.n_points == in_range(strip_y, tile.y_from, tile.y_to).sum()
        if tile.tile_x:
            assert_is_quantile(tile.x_from, x, tile.tile_x / 8, 0.01)
        if tile.tile_y and len(strip_y):
            assert_is_quantile(tile.y_from, strip_y, tile.tile_y / 8, 0.01)


def test_spatial_sample_keeps_all_points_of_sparse_tiles_and_weights_dense_tiles(
    spark, data_dir
):
    tile_by_point = {
        i: (math.floor(x * 8), math.floor(y * 8))
        for i, x, y in zip(*load_landmark_arrays(data_dir))
    }
    tile_counts = Counter(tile_by_point.values())
    sample = tiles.spatial_sample(spark, data_dir).collect()
    expected = [
        (*tile, slot + 1, n / min(n, 10))
        for tile, n in tile_counts.items()
        for slot in range(min(n, 10))
    ]
    assert_same_rows([(*row[:3], row.weight) for row in sample], expected)
    assert len({row.point_id for row in sample}) == len(sample)
    assert all(tile_by_point[row.point_id] == row[:2] for row in sample)
    assert_same_rows(tiles.spatial_sample(spark, data_dir).collect(), sample)


def test_sampled_hotspots_are_exact_for_small_input(spark, data_dir):
    assert_same_rows(
        hotspots.hotspots_sampled(spark, data_dir).collect(),
        fetch_sql_rows(data_dir, hotspots.HOTSPOTS_SQL),
    )


def test_sampled_hotspots_approximate_large_input_with_single_scan(
    spark, tmp_path, monkeypatch
):
    """The synthetic trips are skewed: most fall in two cells and the rest are spread across the grid."""
    trips_df = spark.range(800_000).selectExpr(
        "id AS trip_id",
        "TIMESTAMP_NTZ '2015-01-10 12:00:00' AS pickup_ts",
        "IF(id % 9 = 0, 40.5 + id % 397 / 1000, 40.605D + id % 2 / 10) AS pickup_lat",
        "IF(id % 9 = 0, -74.25 + id % 541 / 1000, -73.905D) AS pickup_lon",
    )
    trips_df.write.parquet(table_path(str(tmp_path), "taxi_trips"))
    exact_scores = {
        row[:3]: row.z for row in cubes.gi_star_scores(spark, str(tmp_path)).collect()
    }

    def move_input_then_rank(*args):
        (tmp_path / "taxi_trips.parquet").rename(tmp_path / "out_of_reach")
        return hottest_cells_from_samples(*args)

    monkeypatch.setattr(hotspots, "hottest_cells_from_samples", move_input_then_rank)
    estimates = hotspots.hotspots_sampled(spark, str(tmp_path)).collect()
    assert len(estimates) == 50
    assert all(
        row.est_z != exact_scores[row[1:4]] == pytest.approx(row.est_z, rel=0.1)
        for row in estimates
    )
    assert (
        min(exact_scores[row[1:4]] for row in estimates)
        >= 0.9 * sorted(exact_scores.values())[-50]
    )


def test_significant_cells_match_benjamini_hochberg(spark, data_dir):
    scores = fetch_sql_rows(data_dir, cubes.GI_STAR_SCORES_SQL)
    cells = [
        (math.erfc(abs(row[-1]) / math.sqrt(2)), *row[:3], row[-1]) for row in scores
    ]
    p_threshold = max(
        p for i, (p, *_) in enumerate(sorted(cells), 1) if p <= 0.05 * i / len(cells)
    )
    expected = [
        (*cell, "hot" if cell[-1] > 0 else "cold")
        for p, *cell in cells
        if p <= p_threshold
    ]
    assert_same_rows(
        statistics.hotspot_significance(spark, data_dir).collect(), expected
    )


def test_permutation_p_values_match_per_cell_simulation(spark, data_dir):
    scores = sorted(fetch_sql_rows(data_dir, cubes.GI_STAR_SCORES_SQL))
    result = sorted(statistics.hotspot_permutation_test(spark, data_dir).collect())
    assert [row[:4] for row in result] == [
        (*cell, total - n) for *cell, n, total, _, _ in scores
    ]
    assert all(
        0 < row.p_value <= 1 and (row.others_sum > 0 or row.p_value == 1)
        for row in result
    )

    counts = np.array([row[3] for row in scores])
    rng = np.random.default_rng(0)
    index_by_stratum = {
        (row[5], int(result_row.p_value * 5)): i
        for i, (row, result_row) in enumerate(zip(scores, result))
    }
    for (neighborhood_size, _), i in index_by_stratum.items():
        other_counts = np.delete(counts, i)
        simulated_sums = np.array(
            [
                rng.choice(other_counts, neighborhood_size - 1, replace=False).sum()
                for _ in range(8000)
            ]
        )
        assert result[i].p_value == pytest.approx(
            np.mean(simulated_sums >= result[i].others_sum), abs=0.03
        )


def test_emerging_patterns_are_consistent_with_hotspot_episodes(spark, data_dir):
    hot_days, hot_on_last_day = Counter(), set()
    for *location, _, last_date, n_days, _ in fetch_sql_rows(
        data_dir, statistics.HOTSPOT_EPISODES_SQL
    ):
        hot_days[tuple(location)] += n_days
        hot_on_last_day |= (
            {tuple(location)} if str(last_date) == "2015-03-31" else set()
        )
    result = statistics.emerging_hotspot_patterns(
        spark, data_dir, inputs.FIRST_QUARTER
    ).collect()
    assert len(result) == 40 * 55 and all(
        row.n_hot == hot_days[row[:2]] for row in result
    )
    assert {
        row[:2] for row in result if row.kind == "hot" and row.pattern != "historical"
    } == hot_on_last_day


def test_emerging_patterns_span_long_gap_and_count_excluded_trips(spark, tmp_path):
    pickup_times = [
        None,
        datetime(2010, 1, 1),
        *(datetime(2020, 6, day) for day in (1, 2, 9, 12)),
    ]
    trips = [
        {"pickup_ts": pickup_ts, "pickup_lat": 40.705, "pickup_lon": -73.995}
        for pickup_ts in pickup_times
    ]
    trips.append(
        {"pickup_ts": datetime(2020, 8, 1), "pickup_lat": 40.805, "pickup_lon": -73.995}
    )
    data_dir = made_up_tables.write(tmp_path, {"taxi_trips": trips})
    result = statistics.emerging_hotspot_patterns(spark, data_dir).collect()
    june_cell, august_cell = (
        next(row for row in result if row[:2] == (lat_idx, 25)) for lat_idx in (20, 30)
    )
    assert (
        str(june_cell.first_date),
        str(june_cell.last_date),
        june_cell.n_left_out,
    ) == ("2020-06-01", "2020-08-01", 2)
    assert (
        june_cell.n_hot,
        june_cell.pattern,
        august_cell.n_hot,
        august_cell.pattern,
    ) == (9, "sporadic", 2, "consecutive")


def test_pickup_centers_converge_and_outperform_uniform_grid(spark, data_dir):
    pickups = np.array(
        fetch_sql_rows(
            data_dir,
            f"SELECT pickup_lat, pickup_lon FROM taxi_trips WHERE {sql.in_city_bounds()}",
        )
    )
    result = sorted(demand.pickup_centers(spark, data_dir).collect())
    centers = [(row.lat, row.lon) for row in result]
    assert [row.center_id for row in result] == list(range(20)) and centers == sorted(
        centers
    )

    squared_distances = ((pickups[:, None] - centers) ** 2).sum(axis=2)
    for row in result:
        in_cluster = squared_distances.argmin(axis=1) == row.center_id
        assert row.n_trips == in_cluster.sum() > 0 and row.sse == pytest.approx(
            squared_distances[in_cluster, row.center_id].sum()
        )
        assert math.dist(pickups[in_cluster].mean(axis=0), (row.lat, row.lon)) <= 0.001
    grid_centers = [
        (40.55 + 0.1 * i, -74.195 + 0.11 * j) for i in range(4) for j in range(5)
    ]
    assert (
        sum(row.sse for row in result)
        <= ((pickups[:, None] - grid_centers) ** 2).sum(axis=2).min(axis=1).sum()
    )


def test_approximate_distinct_cab_counts_are_within_tolerance(spark, data_dir):
    query = f"""WITH {sql.PICKUPS}
        SELECT lat_idx, lon_idx, period, count(DISTINCT cab_id)
        FROM (SELECT *, unnest([strftime(pickup_ts, '%Y-%m'), 'all']) AS period FROM pickups)
        WHERE cab_id IS NOT NULL GROUP BY ALL"""
    exact = sorted(fetch_sql_rows(data_dir, query))
    estimated = sorted(demand.cell_distinct_cabs(spark, data_dir).collect())
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert all(
        actual[3] >= 1 and actual[3] == pytest.approx(expected[3], rel=0.05, abs=2)
        for actual, expected in zip(estimated, exact)
    )


def test_fare_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    query = f"SELECT {sql.place()}, list(fare) FROM taxi_trips WHERE isfinite(fare) AND {sql.in_city_bounds()} GROUP BY ALL"
    fares_by_cell = {
        row[:2]: np.array(row[2]) for row in fetch_sql_rows(data_dir, query)
    }
    result = demand.cell_fare_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in result) == sorted(
        (*cell, len(fares)) for cell, fares in fares_by_cell.items()
    )
    for row in result:
        for value, quantile in zip(row[3:], (0.5, 0.9, 0.99)):
            assert value in fares_by_cell[row[:2]]
            assert_is_quantile(value, fares_by_cell[row[:2]], quantile, 0.005)


def test_forecast_reports_actuals_and_is_competitive_with_mean_baseline(
    spark, data_dir
):
    query = f"""WITH {sql.DAILY_COUNTS}
        SELECT lat_idx, lon_idx, DATE '2015-01-01' + quarter_day, n,
               avg(n) FILTER (quarter_day < 76) OVER (PARTITION BY lat_idx, lon_idx) AS baseline
        FROM daily QUALIFY quarter_day >= 76 AND baseline > 0"""
    expected = sorted(fetch_sql_rows(data_dir, query))
    result = sorted(demand.cell_demand_forecast(spark, data_dir).collect())
    assert [row[:4] for row in result] == [row[:4] for row in expected]
    assert all(0 <= row.predicted < math.inf for row in result)
    model_errors, baseline_errors = (
        np.array([row[4] - row[3] for row in rows]) for rows in (result, expected)
    )
    assert np.linalg.norm(model_errors) <= 1.1 * np.linalg.norm(baseline_errors)
    assert np.abs(model_errors).mean() <= 0.95 * np.abs(baseline_errors).mean()


def test_duration_model_halves_mae_of_median_baseline(spark, data_dir):
    durations_sql = f"""
        SELECT trip_id, (epoch_us(dropoff_ts) - epoch_us(pickup_ts)) // 1000000 AS seconds, pickup_ts < '2015-03-01'
        FROM (SELECT DISTINCT ON (trip_id) * FROM taxi_trips ORDER BY trip_id, revision DESC)
        WHERE {sql.in_city_bounds()} AND {sql.in_city_bounds('dropoff')} AND seconds BETWEEN 60 AND 10800"""
    trips = fetch_sql_rows(data_dir, durations_sql)
    result = demand.trip_duration_model(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in result], [trip[:2] for trip in trips if not trip[2]]
    )
    actual, predicted = np.array([row[1:] for row in result]).T
    assert np.all((predicted > 0) & np.isfinite(predicted))
    training_durations = [seconds for _, seconds, is_training in trips if is_training]
    if len(training_durations) >= 1000:
        assert (
            np.abs(predicted - actual).mean()
            <= 0.5 * np.abs(np.median(training_durations) - actual).mean()
        )
