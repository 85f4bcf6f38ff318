"""Tests for the streaming jobs under restarts, failures and late data. All records are synthetic."""

import itertools
from collections import defaultdict
from datetime import datetime, timedelta
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    POINTS_SCHEMA,
    RECTS_SCHEMA,
    make_arrow_table,
    make_df,
    collect_sorted,
    settings,
    stopped_at_commit,
    write_lines,
)
from tilewright.jobs.point_history import HISTORY_TABLE
from tilewright.sources.csv_files import read_points
from tilewright.sources.replay import replay_in_order, replay_parquet
from tilewright.sources.store import TableLayout, Snapshot, TableStore
from tilewright.sources.tables import SCHEMAS, table_path
from tilewright.streaming import corrections, points, shifts, trips

NOON = datetime(2015, 1, 15, 12, 5)


class StreamFixture:
    """A Parquet file stream for one table, plus the output store of the job under test."""

    def __init__(self, spark, tmp_path, table):
        self._spark = spark
        self._folder = tmp_path / "feed"
        self._schema = SCHEMAS[table]
        self._folder.mkdir()
        self._numbers = itertools.count()
        self.stream = (
            spark.readStream.option("maxFilesPerTrigger", 1)
            .schema(self._schema)
            .parquet(str(self._folder))
        )
        self.store = str(tmp_path / "store")

    def deliver(self, *rows):
        pq.write_table(
            make_arrow_table(self._schema, rows),
            self._folder / f"{next(self._numbers)}.parquet",
        )

    def stored(self, table, *columns):
        return collect_sorted(TableStore(self._spark, self.store).read(table), *columns)


@pytest.fixture
def trip_feed(spark, tmp_path):
    return StreamFixture(spark, tmp_path, "taxi_trips")


@pytest.fixture
def change_feed(spark, tmp_path):
    return StreamFixture(spark, tmp_path, "landmark_changes")


def make_trip(trip_id, delay_hours=0.0, **overrides):
    received_ts = NOON + timedelta(hours=delay_hours)
    defaults = {
        "revision": 1,
        "pickup_ts": NOON,
        "pickup_lat": 40.755,
        "pickup_lon": -73.985,
    }
    return {"trip_id": trip_id, "received_ts": received_ts, **defaults, **overrides}


def make_change(change_id, point_id, x=None):
    return (change_id, point_id, datetime(2015, change_id, 1), x is None, x, 0.0)


def run_with_injected_failures(start_query):
    """Fail a batch just before its commit, fail the retry just after its commit, then run the query to completion."""
    for after_publishing in (False, True):
        with stopped_at_commit(after_publishing=after_publishing):
            start_query().awaitTermination()
    start_query().awaitTermination()


def test_replay_produces_multiple_micro_batches(spark, awkward_tables, tmp_path):
    stream_df = replay_parquet(
        spark, table_path(awkward_tables, "taxi_trips"), SCHEMAS["taxi_trips"], 3
    )
    trips.count_cells_by_hour(stream_df, str(tmp_path)).awaitTermination()
    assert TableStore(spark, str(tmp_path)).version == 3


def test_hotspots_update_across_restarts(trip_feed):
    def start_query():
        return trips.publish_hotspots(trip_feed.stream, trip_feed.store, k=1)

    trip_feed.deliver(make_trip(1), make_trip(2), make_trip(3))
    start_query().awaitTermination()
    trip_feed.deliver(make_trip(4, pickup_lat=40.605), make_trip(5, pickup_lat=40.605))
    run_with_injected_failures(start_query)
    assert trip_feed.stored(trips.HOTSPOTS, "lat_idx") == [(24,)]
    trip_feed.deliver(make_trip(6, pickup_lat=40.605), make_trip(7, pickup_lat=40.605))
    start_query().awaitTermination()
    assert trip_feed.stored(trips.HOTSPOTS, "lat_idx") == [(9,)]


def test_cell_counts_survive_restarts_and_quarantine_late_records(trip_feed):
    def start_query():
        return trips.count_cells_by_hour(trip_feed.stream, trip_feed.store)

    trip_feed.deliver(make_trip(1), make_trip(2, delay_hours=24))
    start_query().awaitTermination()
    trip_feed.deliver(make_trip(1), make_trip(3, delay_hours=24.01))
    run_with_injected_failures(start_query)
    assert trip_feed.stored(trips.CELL_COUNTS) == [(NOON.replace(minute=0), 25, 26, 3)]
    assert trip_feed.stored(trips.LATE_TRIPS, "trip_id") == [(3,)]


def test_zone_counts_survive_restarts(spark, trip_feed):
    zones_df = make_df(spark, RECTS_SCHEMA, [(7, 40, -75, 41, -73)]).withColumnRenamed(
        "rect_id", "zone_id"
    )
    trip_feed.deliver(make_trip(1), make_trip(2, pickup_ts=NOON.replace(minute=30)))
    run_with_injected_failures(
        lambda: trips.count_zones_by_window(
            trip_feed.stream, zones_df, trip_feed.store, 60, 30
        )
    )
    window_starts = [NOON + timedelta(minutes=minutes) for minutes in (-35, -5, 25)]
    assert trip_feed.stored(trips.ZONE_COUNTS, "window_start", "n_pickups") == list(
        zip(window_starts, [1, 2, 1])
    )


def test_ingest_deduplicates_regardless_of_arrival_delay(trip_feed):
    def start_query():
        return trips.ingest_trips(trip_feed.stream, trip_feed.store)

    trip_feed.deliver(
        make_trip(1),
        make_trip(1),
        make_trip(2, pickup_ts=None),
        make_trip(9, pickup_ts=datetime(2030, 1, 1)),
    )
    start_query().awaitTermination()
    trip_feed.deliver(
        make_trip(1),
        make_trip(1, revision=2),
        make_trip(3, pickup_lat=None),
        make_trip(4, pickup_lat=0.0),
    )
    run_with_injected_failures(start_query)
    assert trip_feed.stored(trips.ACCEPTED_TRIPS, "trip_id", "revision") == [
        (1, 1),
        (1, 2),
        (9, 1),
    ]
    expected_reasons = [(2, "no_time"), (3, "no_position"), (4, "outside")]
    assert (
        trip_feed.stored(trips.QUARANTINED_TRIPS, "trip_id", "reason")
        == expected_reasons
    )


@pytest.fixture
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def hours_after_noon(hours):
    return NOON + timedelta(hours=hours)


def make_cab_trip(trip_id, cab_id, pickup_hour, dropoff_hour, received):
    return make_trip(
        trip_id,
        received,
        cab_id=cab_id,
        pickup_ts=hours_after_noon(pickup_hour),
        dropoff_ts=hours_after_noon(dropoff_hour),
    )


@pytest.mark.usefixtures("few_state_partitions")
def test_trip_arriving_after_restart_merges_two_shifts(spark, trip_feed):
    def start_query():
        return shifts.track_shifts(trip_feed.stream, trip_feed.store)

    future_trip = make_cab_trip(4, 2, 9000, 9001, received=10)
    trip_after_gap = make_cab_trip(6, 3, 5.000001, 6, received=10)
    trip_feed.deliver(
        make_cab_trip(1, 1, 0, 1, 1),
        make_cab_trip(2, 1, 10, 11, 11),
        future_trip,
        make_cab_trip(5, 3, 0, 1, 1),
        trip_after_gap,
    )
    start_query().awaitTermination()
    assert trip_feed.stored(shifts.SHIFTS) == []

    connecting_trip = make_cab_trip(3, 1, 5, 6, received=29)
    late_trip = make_cab_trip(7, 3, 3, 4, received=27.001)
    next_shift_trip = make_cab_trip(8, 1, 99, 100, received=100)
    negative_duration_trip = make_cab_trip(9, 1, 99, 98, received=100)
    trip_feed.deliver(
        connecting_trip,
        connecting_trip,
        {**connecting_trip, "revision": 2},
        late_trip,
        next_shift_trip,
        negative_duration_trip,
    )
    run_with_injected_failures(start_query)
    closed_shifts = [
        (1, hours_after_noon(0), hours_after_noon(11), 3),
        (3, hours_after_noon(0), hours_after_noon(1), 1),
        (3, hours_after_noon(5.000001), hours_after_noon(6), 1),
    ]
    open_shifts = [
        (1, hours_after_noon(99), hours_after_noon(100), 1),
        (2, hours_after_noon(9000), hours_after_noon(9001), 1),
    ]
    assert trip_feed.stored(shifts.SHIFTS) == closed_shifts and trip_feed.stored(
        trips.LATE_TRIPS, "trip_id"
    ) == [(7,)]
    assert collect_sorted(shifts.read_all_shifts(spark, trip_feed.store)) == sorted(
        closed_shifts + open_shifts
    )

    trip_feed.deliver(make_cab_trip(10, 1, 50, 51, received=52))
    with pytest.raises(StreamingQueryException, match="behind the feed"):
        start_query().awaitTermination()
    assert trip_feed.stored(shifts.SHIFTS) == closed_shifts


def count_scanned_rows(df):
    """Execute the query and return the total number of rows output by its Parquet scans."""

    def sum_scan_rows(node):
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan().executedPlan())


@pytest.mark.usefixtures("few_state_partitions")
def test_multi_week_shift_is_counted_without_full_scan_of_other_cabs(spark, trip_feed):
    long_shift_trips = [
        make_cab_trip(-hour, 5000, hour, hour + 1, hour + 1)
        for hour in range(0, 500, 4)
    ]
    other_trips = [
        make_cab_trip(
            i, i % 4000, i // 20_000 * 100, i // 20_000 * 100 + 1, i // 20_000 * 100
        )
        for i in range(1, 80_000)
    ]
    trip_feed.deliver(
        *long_shift_trips, *other_trips, make_cab_trip(0, 7, 496, 497, 497)
    )
    shifts.track_shifts(trip_feed.stream, trip_feed.store).awaitTermination()
    all_shifts_df = shifts.read_all_shifts(spark, trip_feed.store)
    closed_shifts = trip_feed.stored(shifts.SHIFTS)
    assert (
        count_scanned_rows(all_shifts_df) - len(closed_shifts) < len(other_trips) / 10
    )
    assert collect_sorted(all_shifts_df) == sorted(
        [
            *closed_shifts,
            (7, hours_after_noon(496), hours_after_noon(497), 1),
            (5000, hours_after_noon(0), hours_after_noon(497), 125),
        ]
    )
    assert len(closed_shifts) == 16_000 and sum(
        n_trips for *_, n_trips in closed_shifts
    ) == len(other_trips)


@pytest.mark.usefixtures("few_state_partitions")
def test_shift_counts_handle_edge_case_records_and_missing_day_column(spark, trip_feed):
    far_future_dropoff_trip = {
        **make_cab_trip(3, 2, 0, 1, 1),
        "dropoff_ts": datetime(2100, 1, 1),
    }
    trip_feed.deliver(
        *[make_cab_trip(1, 1, 0, 1, 1)] * 2,
        make_cab_trip(2, None, 0, 1, 1),
        make_cab_trip(None, -1, 0, 1, 1),
        far_future_dropoff_trip,
    )
    shifts.track_shifts(trip_feed.stream, trip_feed.store).awaitTermination()
    with TableStore(spark, trip_feed.store).commit() as txn:
        weekly_layout = TableLayout(shifts._epoch_week("pickup_ts"))
        txn.replace(
            shifts.SHIFT_TRIPS, txn.read(shifts.SHIFT_TRIPS).drop("day"), weekly_layout
        )
    assert collect_sorted(
        shifts.read_all_shifts(spark, trip_feed.store), "cab_id", "n_trips"
    ) == [(-1, 0), (1, 1), (2, 1)]

    trip_feed.deliver(
        make_cab_trip(1, 1, 2, 3, 3),
        make_cab_trip(4, 1, 3, 4, 4),
        make_cab_trip(5, 2, 400, 401, 401),
    )
    shifts.track_shifts(trip_feed.stream, trip_feed.store).awaitTermination()
    assert collect_sorted(
        shifts.read_all_shifts(spark, trip_feed.store), "cab_id", "n_trips"
    ) == [(-1, 0), (1, 2), (2, 2)]


@pytest.mark.usefixtures("few_state_partitions")
def test_corrections_are_audited_exactly_once_and_expired_state_is_evicted(
    spark, trip_feed
):
    def start_query():
        return corrections.audit_corrections(trip_feed.stream, trip_feed.store)

    early_correction = make_trip(2, revision=2, fare=float("nan"))
    duplicate_correction = make_trip(5, 1, revision=2)
    trip_feed.deliver(
        make_trip(1, fare=5.0),
        early_correction,
        make_trip(3),
        make_trip(4, revision=3),
        make_trip(5),
        duplicate_correction,
    )
    start_query().awaitTermination()
    pickup_correction = make_trip(
        1, 24, revision=2, fare=4.5, pickup_ts=hours_after_noon(-1), pickup_lat=41.755
    )
    other_trips = [
        make_trip(2, 24, fare=1.0),
        make_trip(3, 24.001, revision=2),
        make_trip(6, 99, revision=2),
    ]
    trip_feed.deliver(
        duplicate_correction, pickup_correction, pickup_correction, *other_trips
    )
    run_with_injected_failures(start_query)

    matched = [
        (1, 2, True, 86400, -3600, -0.5, 1),
        (2, 2, True, -86400, 0, None, 0),
        (5, 2, True, 3600, 0, None, 0),
    ]
    too_late, orphan, pending = (
        (*key, False, None, None, None, None) for key in [(3, 2), (4, 3), (6, 2)]
    )
    assert trip_feed.stored(corrections.CORRECTION_AUDIT) == sorted(
        [*matched, too_late, orphan]
    )
    assert collect_sorted(
        corrections.read_all_corrections(spark, trip_feed.store)
    ) == sorted([*matched, too_late, orphan, pending])
    join_state = [
        collect_sorted(
            corrections.read_join_state(spark, trip_feed.store, side), "matched"
        )
        for side in ("left", "right")
    ]
    assert join_state == [[(False,)], []]


def test_replay_state_metrics_grow_at_most_linearly_with_input_size(spark):
    def get_state_partition_count(n_rows):
        start_query = mock.Mock()
        with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
            replay_in_order(spark.range(n_rows), "id", 1, start_query)
        [stream_df] = start_query.call_args.args
        return int(stream_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    # Each task reports a metric for every partition, so the metric count is quadratic in the partition count.
    n_metrics_small, n_metrics_large = (
        get_state_partition_count(n_rows) ** 2 for n_rows in (100_000, 1_000_000)
    )
    assert n_metrics_small < n_metrics_large <= 10 * n_metrics_small


def test_window_counts_process_each_file_exactly_once(spark, tmp_path):
    windows_df = make_df(
        spark, RECTS_SCHEMA, [(1, 0, 0, 1, 1), (2, 5, 5, 6, 6)]
    ).withColumnRenamed("rect_id", "window_id")

    def start_query():
        stream_df = read_points(spark.readStream, str(tmp_path / "in")).rows
        return points.count_in_windows(stream_df, windows_df, str(tmp_path / "store"))

    write_lines(tmp_path / "in" / "a.csv", ["0,0", "x,y"])
    start_query().awaitTermination()
    write_lines(tmp_path / "in" / "b.csv", ["1,1", "9,9"])
    run_with_injected_failures(start_query)
    assert collect_sorted(
        TableStore(spark, str(tmp_path / "store")).read(points.WINDOW_COUNTS)
    ) == [(1, 2)]


def test_knn_candidates_are_refilled_when_neighbors_are_deleted_or_moved(
    spark, change_feed
):
    initial_points_df = make_df(
        spark, POINTS_SCHEMA, [(i, float(i), 0.0) for i in range(1, 9)]
    )

    def start_query():
        return points.track_nearest_points(
            change_feed.stream,
            initial_points_df,
            0.0,
            0.0,
            2,
            change_feed.store,
            reserve_size=3,
        )

    change_feed.deliver(make_change(5, 8, x=0.5))
    start_query().awaitTermination()
    assert change_feed.stored(points.NEIGHBORS, "rank", "point_id") == [(1, 8), (2, 1)]
    change_feed.deliver(
        make_change(6, 8),
        make_change(7, 1),
        make_change(8, 2, x=99.0),
        make_change(1, 8, x=0.0),
    )
    run_with_injected_failures(start_query)
    assert change_feed.stored(points.NEIGHBORS, "rank", "point_id") == [(1, 3), (2, 4)]


def test_late_change_corrects_stored_geofence_events(spark, change_feed):
    initial_points_df = make_df(spark, POINTS_SCHEMA, [(1, 0, 0)])
    geofences_df = make_df(spark, RECTS_SCHEMA, [(10, 0, 0, 1, 1), (20, 5, 0, 6, 1)])

    def start_query():
        return points.publish_geofence_events(
            change_feed.stream, initial_points_df, geofences_df, change_feed.store
        )

    def read_events():
        return change_feed.stored(
            points.GEOFENCE_EVENTS, "change_id", "rect_id", "event"
        )

    change_feed.deliver(make_change(3, 1, x=5.0), make_change(4, 1))
    start_query().awaitTermination()
    assert read_events() == [(3, 10, "exit"), (3, 20, "enter"), (4, 20, "exit")]
    change_feed.deliver(make_change(2, 1, x=6.0), make_change(4, 1))
    run_with_injected_failures(start_query)
    assert read_events() == [(2, 10, "exit"), (2, 20, "enter"), (4, 20, "exit")]


@pytest.fixture
def parts_read(monkeypatch):
    """Record the names of the partition directories read from each table."""
    original_read_paths = Snapshot.read_paths
    partitions_by_table = defaultdict(set)

    def spy_read_paths(snapshot, table, paths):
        partitions_by_table[table].update(path.rpartition("/")[2] for path in paths)
        return original_read_paths(snapshot, table, paths)

    monkeypatch.setattr(Snapshot, "read_paths", spy_read_paths)
    return partitions_by_table


@pytest.mark.parametrize("job", ["fences", "neighbors"])
def test_small_late_batch_reads_only_affected_history_partitions(
    spark, change_feed, tmp_path, parts_read, job
):
    point_ids = [partition << 17 for partition in range(4)]
    path = tmp_path / "origins.parquet"
    pq.write_table(
        make_arrow_table(
            POINTS_SCHEMA, [(point_id, 1.0 + point_id, 0.0) for point_id in point_ids]
        ),
        path,
    )
    initial_points_df = spark.read.parquet(str(path))
    geofences_df = make_df(spark, RECTS_SCHEMA, [(10, 0, 0, 0.5, 1)])

    def start_query():
        if job == "fences":
            return points.publish_geofence_events(
                change_feed.stream, initial_points_df, geofences_df, change_feed.store
            )
        return points.track_nearest_points(
            change_feed.stream,
            initial_points_df,
            0.0,
            0.0,
            1,
            change_feed.store,
            reserve_size=2,
        )

    change_feed.deliver(
        make_change(5, point_ids[1], x=7.0), make_change(6, point_ids[3], x=8.0)
    )
    start_query().awaitTermination()
    path.rename(tmp_path / "out_of_reach")
    parts_read.clear()
    change_feed.deliver(make_change(1, point_ids[2], x=0.25))
    start_query().awaitTermination()
    assert parts_read[HISTORY_TABLE] <= {"part=2"}
    assert change_feed.stored(
        points.GEOFENCE_EVENTS if job == "fences" else points.NEIGHBORS, "point_id"
    ) == [(point_ids[2],)]


def test_ingest_reads_only_affected_week_partition(spark, trip_feed, parts_read):
    trip_feed.deliver(make_trip(0, pickup_ts=NOON - timedelta(weeks=1)))
    trips.ingest_trips(trip_feed.stream, trip_feed.store).awaitTermination()
    for trip_id in range(1, 4):
        trip_feed.deliver(make_trip(trip_id), make_trip(1))
    trips.ingest_trips(trip_feed.stream, trip_feed.store).awaitTermination()
    assert (
        parts_read[trips.ACCEPTED_TRIPS] == {"part=2015-01-12"}
        and TableStore(spark, trip_feed.store).version == 4
    )
    assert trip_feed.stored(trips.ACCEPTED_TRIPS, "trip_id") == [
        (trip_id,) for trip_id in range(4)
    ]
