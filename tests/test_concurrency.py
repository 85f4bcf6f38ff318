"""Tests for the spatiotemporal interval join, checked against brute-force pairwise comparison."""

import itertools
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.brute_force import squared_euclidean
from tests.support import assert_same_rows, make_df, collect_sorted, settings
from tilewright.operators.concurrency import (
    MAX_SLOTS_PER_INTERVAL,
    concurrent_pairs,
    count_concurrent,
    count_overlapping,
    count_active_intervals,
    assign_time_slots,
)
from tilewright.operators.encounters import DENSE_COMPARISONS_SETTING
from tilewright.operators.loads import load_steps, peak_loads

INTERVALS_SCHEMA = (
    "ride bigint, x double, y double, began timestamp_ntz, ended timestamp_ntz"
)
INTERVAL_COLUMNS = ("ride", "began", "ended")
# DST starts on this day in the session time zone, so 02:00-03:00 is skipped.
MIDNIGHT = datetime(2015, 3, 8)
ONE_MICROSECOND = timedelta(microseconds=1)


def at(minutes):
    return MIDNIGHT + timedelta(minutes=minutes)


@pytest.fixture(scope="module")
def rides():
    """Rides with a third starting at one location. Positions and times are discretized so distances and endpoints tie."""
    rng, rows = random.Random(0), []
    for ride_id in range(1200):
        x, y = (
            (0.25, 0.25)
            if ride_id % 3 == 0
            else (rng.randint(-12, 12) / 8, rng.randint(-12, 12) / 8)
        )
        start_minute = rng.choice([100, *rng.sample(range(600), 5)])
        rows.append(
            (
                ride_id,
                x,
                y,
                at(start_minute),
                at(start_minute + rng.choice([1, 5, 5, 10, 30])),
            )
        )
    return [
        *rows,
        (-1, 0.0, 0.0, datetime(1, 1, 1), at(300)),
        (-2, 0.5, 0.5, at(200), datetime(9999, 12, 31)),
    ]


def brute_force_pairs(rows, radius):
    for a, b in itertools.combinations(sorted(rows), 2):
        if (
            a[3] < b[4]
            and b[3] < a[4]
            and (squared_distance := squared_euclidean(a[1:3], b[1:3]))
            <= radius * radius
        ):
            yield a[0], b[0], squared_distance**0.5, (
                min(a[4], b[4]) - max(a[3], b[3])
            ).total_seconds()


def test_interval_end_is_exclusive_and_radius_is_inclusive(spark):
    rows = [
        (1, 0, 0, at(0), at(130)),
        (2, 3, 4, at(130) - ONE_MICROSECOND, at(140)),
        (3, 0, 0, at(130), at(190)),
    ]
    rows += [(4, 3, 4.000001, at(0), at(100))]
    invalid_rows = [
        (5, 0, 0, at(5), at(5)),
        (6, 0, 0, at(9), at(5)),
        (7, 0, 0, at(5), None),
        (8, None, 0, at(0), at(9)),
    ]
    result_df = count_concurrent(
        make_df(spark, INTERVALS_SCHEMA, rows + invalid_rows), 5.0, *INTERVAL_COLUMNS
    )
    assert collect_sorted(result_df) == [(1, 1), (2, 2), (3, 1), (4, 0)]


@pytest.mark.parametrize("crowd", ["1e9", "30"], ids=["by pairs", "by running totals"])
def test_counts_match_brute_force(spark, rides, crowd):
    expected_counts = Counter(
        ride_id for pair in brute_force_pairs(rides, 0.625) for ride_id in pair[:2]
    )
    with settings(spark, {DENSE_COMPARISONS_SETTING: crowd}):
        actual = collect_sorted(
            count_concurrent(
                make_df(spark, INTERVALS_SCHEMA, rides), 0.625, *INTERVAL_COLUMNS
            )
        )
    assert actual == sorted(
        (ride_id, expected_counts[ride_id]) for ride_id, *_ in rides
    )


@pytest.mark.parametrize("crowd", ["1e9", "30"], ids=["by pairs", "by running totals"])
def test_duplicate_and_null_keys_are_aggregated_per_key(spark, rides, crowd):
    rows = [
        *rides[:400],
        *rides[:30],
        *((None, *ride[1:]) for ride in rides[20:40]),
        (7, *rides[0][1:]),
    ]
    match_counts = Counter()
    for a, b in itertools.product(rows, rows):
        match_counts[a[0]] += (
            a[3] < b[4]
            and b[3] < a[4]
            and squared_euclidean(a[1:3], b[1:3]) <= 0.625**2
        )
    with settings(spark, {DENSE_COMPARISONS_SETTING: crowd}):
        actual = count_concurrent(
            make_df(spark, INTERVALS_SCHEMA, [*rows, (None,) * 5]),
            0.625,
            *INTERVAL_COLUMNS,
        ).collect()
    assert_same_rows(actual, [(ride_id, n - 1) for ride_id, n in match_counts.items()])


@pytest.mark.usefixtures("as_if_huge")
def test_each_pair_is_returned_once(spark, rides):
    result_df = concurrent_pairs(
        make_df(spark, INTERVALS_SCHEMA, rides), 0.625, *INTERVAL_COLUMNS
    )
    assert_same_rows(result_df.collect(), brute_force_pairs(rides, 0.625))


def make_intervals(spark, count, duration_minutes):
    """Return intervals at one position, starting a minute apart. ``duration_minutes`` may be a SQL expression."""
    start_expr = "TIMESTAMP_NTZ '2015-01-01' + id * INTERVAL 1 MINUTE"
    end_expr = f"{start_expr} + {duration_minutes} * INTERVAL 1 MINUTE"
    time_exprs = [f"{start_expr} AS began", f"{end_expr} AS ended"]
    return spark.range(count).selectExpr(
        "id AS ride", "0.5D AS x", "0.5D AS y", *time_exprs
    )


@pytest.mark.parametrize("minutes", ["10", "3000", "IF(id % 50 = 0, 5000000, 10)"])
def test_average_slots_per_interval_is_bounded_for_any_duration(spark, minutes):
    slots_df = assign_time_slots(
        make_intervals(spark, 20_000, minutes), *INTERVAL_COLUMNS
    )
    avg_slots, max_slot = slots_df.agg(
        F.avg(F.expr("last_slot - first_slot + 1")), F.max("last_slot")
    ).first()
    assert avg_slots <= MAX_SLOTS_PER_INTERVAL + 0.5 and max_slot >= 3


def test_interval_probes_neighboring_cells_in_only_one_slot(spark, join_sizes):
    count_concurrent(make_intervals(spark, 3000, 100), 1.0, *INTERVAL_COLUMNS)
    n_probes, n_members, _ = join_sizes
    assert n_probes == 4 * 3000 and n_members > 1.4 * 3000


def test_only_cells_with_a_dense_slot_are_searched_for_dense_groups(spark, join_sizes):
    sparse_rows = [
        (ride_id, 10.0 * ride_id, 0.5, at(0), at(5)) for ride_id in range(1, 101)
    ]
    dense_rows = [(-ride_id, 0.5, 0.5, at(0), at(5)) for ride_id in range(80)]
    with settings(spark, {DENSE_COMPARISONS_SETTING: "30"}):
        result_df = count_concurrent(
            make_df(spark, INTERVALS_SCHEMA, sparse_rows + dense_rows),
            1.0,
            *INTERVAL_COLUMNS,
        )
    assert join_sizes[:6] == [4 * 180, 1, 80, 180, 1, 80]
    assert collect_sorted(result_df.groupBy("n_concurrent").count()) == [
        (0, 100),
        (79, 80),
    ]


def test_dense_location_is_counted_without_materializing_pairs(spark):
    result_df = count_concurrent(
        make_intervals(spark, 100_000, 30_000), 1.0, *INTERVAL_COLUMNS
    )
    is_correct = F.expr(
        "n_concurrent = least(ride, 29999) + least(99999 - ride, 29999)"
    )
    assert collect_sorted(result_df.groupBy(is_correct).count()) == [(True, 100_000)]


@pytest.mark.parametrize("crowd", ["1e9", "15"], ids=["by pairs", "by running totals"])
def test_counts_between_two_tables_match_brute_force(spark, rides, crowd):
    left_rows = [*rides[::2], (None, *rides[0][1:]), (5000, 9.0, 9.0, at(0), at(600))]
    right_rows = rides[1::2] + rides[:50]
    with settings(spark, {DENSE_COMPARISONS_SETTING: crowd}):
        dfs = (
            make_df(spark, INTERVALS_SCHEMA, rows) for rows in (left_rows, right_rows)
        )
        actual = count_overlapping(*dfs, 0.625, *INTERVAL_COLUMNS).collect()

    def is_concurrent(a, b):
        return (
            a[3] < b[4]
            and b[3] < a[4]
            and squared_euclidean(a[1:3], b[1:3]) <= 0.625**2
        )

    assert_same_rows(
        actual,
        [(a[0], sum(is_concurrent(a, b) for b in right_rows)) for a in left_rows],
    )


def test_active_intervals_include_start_and_exclude_end(spark):
    calls = [
        (call_id, 3, 4, ts)
        for call_id, ts in enumerate(
            [
                at(130) - ONE_MICROSECOND,
                at(130),
                at(140) - ONE_MICROSECOND,
                at(140),
                None,
            ]
        )
    ]
    events_df = make_df(
        spark, "call bigint, x double, y double, ts timestamp_ntz", calls
    )
    intervals_df = make_df(
        spark,
        INTERVALS_SCHEMA,
        [(1, 0, 0, at(130), at(140))] * 2 + [(2, 0, -1, at(0), at(200))],
    )
    result_df = count_active_intervals(
        events_df, intervals_df, 5.0, "call", "began", "ended"
    )
    assert collect_sorted(result_df) == [(0, 0), (1, 2), (2, 2), (3, 0)]


def test_adjacent_intervals_form_one_busy_period_without_raising_peak_load(spark):
    rows = [
        (1, 0, 0, at(100), at(130)),
        (1, 0, 0, at(130), at(190)),
        (1, 0, 0, at(190) + ONE_MICROSECOND, at(200) + ONE_MICROSECOND),
    ]
    rows += [(None, 0, 0, at(0), at(1))] * 2 + [
        (2, 0, 0, at(5), at(5)),
        (2, 0, 0, at(5), None),
    ]
    result_df = peak_loads(
        make_df(spark, INTERVALS_SCHEMA, rows), ["ride"], "began", "ended"
    )
    assert collect_sorted(result_df) == [
        (None, 2, 2, at(0), 1, 60.0),
        (1, 3, 1, at(100), 2, 6000.0),
    ]


def test_loads_match_brute_force_when_group_spans_multiple_partitions(spark, rides):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rides_df = make_df(spark, INTERVALS_SCHEMA, rides)
        steps, peaks = (
            operator(rides_df, ["x"], "began", "ended").collect()
            for operator in (load_steps, peak_loads)
        )
    expected_steps, expected_peaks = [], []
    for x in {ride[1] for ride in rides}:
        intervals = [ride[3:] for ride in rides if ride[1] == x]
        loads = {
            ts: sum(start <= ts < end for start, end in intervals)
            for ts in sorted(set(sum(intervals, ())))
        }
        start_counts, end_counts = map(Counter, zip(*intervals))
        expected_steps += [
            (x, ts, start_counts[ts], end_counts[ts], load)
            for ts, load in loads.items()
        ]
        busy_seconds = sum(
            (next_ts - ts).total_seconds()
            for ts, next_ts in itertools.pairwise(loads)
            if loads[ts]
        )
        peak_ts = max(loads, key=loads.get)
        expected_peaks.append(
            (
                x,
                len(intervals),
                loads[peak_ts],
                peak_ts,
                list(loads.values()).count(0),
                busy_seconds,
            )
        )
    assert_same_rows(steps, expected_steps)
    assert_same_rows(peaks, expected_peaks)
