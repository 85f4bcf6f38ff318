"""Test batch job output, recovery from interruption and idempotency. Trip lines are synthetic."""

import re
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.made_up_tables import generate_edge_case_rows
from tests.support import (
    POINTS_SCHEMA,
    RECTS_SCHEMA,
    get_final_plan,
    make_df,
    collect_sorted,
    settings,
    stopped_at_commit,
    make_trip_line,
    write_lines,
)
from tilewright.functions.clock import DateRange
from tilewright.functions.geometry import Box
from tilewright.jobs import (
    conflation,
    duration_model,
    join_strategies,
    loading,
    point_index,
    trip_tables,
)
from tilewright.jobs.area_counts import AreaCounts
from tilewright.jobs.backfill import REPORTS_TABLE, backfill_reports
from tilewright.jobs.evaluation import evaluate
from tilewright.jobs.hotspot_report import MalformedInputError, write_hotspot_report
from tilewright.jobs.point_index import PointIndex
from tilewright.operators import search
from tilewright.operators.tiling import UniformTiling
from tilewright.plans.joins import SizedFrame
from tilewright.sources.filesystem import FileSystem
from tilewright.sources.store import TableStore

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
CHANGES_SCHEMA = "change_id bigint, point_id bigint, changed_ts timestamp_ntz, is_delete boolean, x double, y double"


def make_changes(spark, *rows):
    """Build a DataFrame of changes from (day, point_id, position) tuples. A position of None marks a delete."""
    records = [
        (
            day,
            point_id,
            datetime(2015, 1, day),
            not position,
            *(position or (None, None)),
        )
        for day, point_id, position in rows
    ]
    return make_df(spark, CHANGES_SCHEMA, records)


@pytest.fixture(scope="module")
def lattice(spark):
    return spark.range(900).selectExpr(
        "id AS point_id", "id DIV 30 / 3 AS x", "id % 30 / 3 AS y"
    )


@pytest.fixture(scope="module")
def index(lattice, tmp_path_factory):
    return PointIndex.build(
        lattice, str(tmp_path_factory.mktemp("index")), UniformTiling.of_side(1.0)
    )


def test_report_overwrites_output_with_single_csv_file(spark, tmp_path):
    input_lines = [
        "VendorID,x",
        make_trip_line(),
        "VendorID,x",
        make_trip_line(lat=0),
        "bad",
        "bad",
    ]
    trips_path = write_lines(tmp_path / "trips.csv", input_lines)
    output_path = Path(write_lines(tmp_path / "top.csv", ["earlier"] * 60))
    report = write_hotspot_report(spark, trips_path, str(output_path))
    lines = output_path.read_text().splitlines()
    assert len(lines) == 50 and lines[0].startswith("40.74,-74.0,13,50.24864")
    scores = [float(line.split(",")[3]) for line in lines]
    assert scores == sorted(scores, reverse=True)
    assert (report.n_trips, report.n_malformed, report.mean) == (1, 2, 1 / 68200)
    assert report.stddev == pytest.approx(68199**0.5 / 68200)
    rejected_df = TableStore(spark, f"{output_path}.rejected").read(
        loading.REJECTED_LINES_TABLE
    )
    assert collect_sorted(rejected_df) == [("trips.csv", "bad", "short", 2)]


def test_failed_report_writes_no_output(spark, tmp_path):
    trips_path = write_lines(
        tmp_path / "trips.csv", [make_trip_line(), make_trip_line("1/15/2015 19:05")]
    )
    with pytest.raises(MalformedInputError, match="trips.csv: bad_day"):
        write_hotspot_report(spark, trips_path, str(tmp_path / "top.csv"), strict=True)
    with pytest.raises(AnalysisException):
        write_hotspot_report(
            spark, str(tmp_path / "missing"), str(tmp_path / "top.csv")
        )
    assert [path.name for path in tmp_path.iterdir()] == ["trips.csv"]


def test_strict_report_fails_on_blank_line(spark, tmp_path):
    trips_path = write_lines(
        tmp_path / "trips.csv", [make_trip_line(), "", make_trip_line()]
    )
    with pytest.raises(MalformedInputError, match="trips.csv: blank"):
        write_hotspot_report(spark, trips_path, str(tmp_path / "top.csv"), strict=True)


def test_interrupted_write_preserves_previous_report(spark, tmp_path):
    trips_path = write_lines(tmp_path / "trips.csv", [make_trip_line()])
    output_path = write_lines(tmp_path / "top.csv", ["earlier"])
    with mock.patch.object(
        FileSystem, "_rename_over", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        write_hotspot_report(spark, trips_path, output_path)
    assert Path(output_path).read_text() == "earlier\n"


@pytest.mark.parametrize(
    ("load", "archive"),
    [
        (loading.load_point_files, "point_lines"),
        (loading.load_rect_files, "rect_lines"),
        (loading.load_trip_files, "trip_lines"),
    ],
)
def test_valid_header_and_rejected_counts_reconcile_with_input(
    spark, tmp_path, load, archive
):
    lines = [line for *_, line in generate_edge_case_rows()[archive]]
    n_valid = load(
        spark, write_lines(tmp_path / "in.csv", lines), str(tmp_path / "store")
    ).count()
    rejected = collect_sorted(
        TableStore(spark, str(tmp_path / "store")).read(loading.REJECTED_LINES_TABLE),
        "line",
        "reason",
    )
    assert n_valid + sum(line.split(",")[0] == "VendorID" for line in lines) + len(
        rejected
    ) == len(lines)
    blank_lines = sorted(line for line in lines if not line.strip())
    assert (
        blank_lines
        and [line for line, reason in rejected if reason == "blank"] == blank_lines
    )


def test_report_does_not_overwrite_directory(spark, tmp_path):
    trips_path = write_lines(tmp_path / "in" / "trips.csv", [make_trip_line()])
    with pytest.raises(IsADirectoryError):
        write_hotspot_report(spark, trips_path, str(tmp_path / "in"))
    assert Path(trips_path).exists()


def test_load_trip_files_is_idempotent(spark, tmp_path):
    trips_path = write_lines(
        tmp_path / "trips.csv", [make_trip_line(), make_trip_line(), "bad"]
    )
    store_path = str(tmp_path / "store")
    assert [
        loading.load_trip_files(spark, trips_path, store_path).count() for _ in range(2)
    ] == [2, 2]
    assert collect_sorted(
        TableStore(spark, store_path).read(loading.REJECTED_LINES_TABLE)
    ) == [("trips.csv", "bad", "short")]


def test_files_are_loaded_exactly_once_despite_interruption_and_redelivery(
    spark, tmp_path
):
    store_path = str(tmp_path / "cube")
    file_a, file_b, redelivered_a = (
        write_lines(tmp_path / name, [make_trip_line()] * 2)
        for name in ("a.csv", "b[1].csv", "again/a.csv")
    )
    assert trip_tables.load_new_trip_files(spark, [file_a], store_path) == ["a.csv"]
    with stopped_at_commit():
        trip_tables.load_new_trip_files(spark, [file_a, file_b], store_path)
    assert trip_tables.load_new_trip_files(
        spark, [redelivered_a, file_b], store_path
    ) == ["b[1].csv"]
    assert trip_tables.load_new_trip_files(spark, [file_a, file_b], store_path) == []
    assert collect_sorted(
        TableStore(spark, store_path).read(trip_tables.CUBE_TABLE)
    ) == [(25, 26, 14, 4)]


def test_upsert_ignores_late_arriving_lower_revision(spark, tmp_path):
    first_batch = [(1, 2, None), (2, 1, 5.0)]
    second_batch = [(1, 1, 9.0), (2, 3, 6.0), (2, 3, 6.0)]
    for batch in (first_batch, second_batch, first_batch):
        trip_tables.merge_trip_records(
            make_df(spark, "trip_id bigint, revision int, fare double", batch),
            str(tmp_path),
        )
    assert collect_sorted(
        TableStore(spark, str(tmp_path)).read(trip_tables.TRIPS_TABLE)
    ) == [(1, 2, None), (2, 3, 6.0)]


@pytest.mark.parametrize(
    "window",
    [
        Box(0.5, 1, 6, 7.5),
        Box(3, 3, 3, 3),
        Box(-1e300, -9, 1e300, 99),
        Box(50, 0, 60, 1),
    ],
)
def test_index_window_query_matches_full_scan(index, lattice, window):
    expected = collect_sorted(search.points_in_window(lattice, window))
    assert collect_sorted(index.points_in_window(window), *lattice.columns) == expected
    assert collect_sorted(index.count_in_window(window)) == [(len(expected),)]


@pytest.mark.parametrize(
    ("x", "y", "k"),
    [(3.0, 3.0, 6), (4.9, -1000.0, 40), (0.0, 0.0, 2000), (0.0, 0.0, 0)],
)
def test_index_knn_query_matches_full_scan(index, lattice, x, y, k):
    expected_df = search.nearest_points(lattice, x, y, k)
    assert collect_sorted(
        index.nearest_points(x, y, k), *expected_df.columns
    ) == collect_sorted(expected_df)


def test_index_prunes_files_far_from_query(spark, index):
    n_files = len(index.points().inputFiles())
    near_corner_df = index.points_near(
        SizedFrame.measure(make_df(spark, RECTS_SCHEMA, [(1, 0, 0, 1, 1)]))
    )
    tile_df = index.points_in_tile(4, 7)
    assert tile_df.count() == 9
    for result_df in (
        index.points_in_window(Box(0, 0, 1, 1)),
        index.nearest_points(0.0, 0.0, 3),
        near_corner_df,
        tile_df,
    ):
        assert 0 < len(result_df.inputFiles()) <= n_files / 4


def test_join_reuses_index_and_reads_only_intersecting_tiles(spark, index):
    far_rects_df = make_df(
        spark, RECTS_SCHEMA, [(1, 500, 500, 501, 501), (2, 0.7, 0, 0.9, 9)]
    )
    assert index.points_near(SizedFrame.measure(far_rects_df)).inputFiles() == []
    small_rects_df = make_df(
        spark, RECTS_SCHEMA, [(1, 0, 0, 0.1, 0.1), (2, 8.5, 8.5, 8.7, 9)]
    )
    candidates_df = index.points_near(SizedFrame.measure(small_rects_df))
    assert candidates_df.count() == 3 * 9 and re.search(
        r"PushedFilters: \[Or\(And\(EqualTo\(tile_x", get_final_plan(candidates_df)
    )
    files = index.points().inputFiles()
    counts = join_strategies.count_with_strategy(
        index, small_rects_df.union(far_rects_df), "equal_grid_indexed"
    )
    assert (
        collect_sorted(counts.rows, "rect_id", "n_points") == [(1, 1), (2, 2)]
        and index.points().inputFiles() == files
    )


def test_window_query_with_too_many_tiles_to_enumerate(lattice, tmp_path):
    index = PointIndex.build(lattice, str(tmp_path), UniformTiling.of_side(0.25))
    window = Box(0.5, 0.5, 9, 9)
    expected = collect_sorted(search.points_in_window(lattice, window))
    assert collect_sorted(index.points_in_window(window), *lattice.columns) == expected


def test_many_scattered_rectangles_join_on_stored_tiles_with_file_pruning(
    spark, lattice, tmp_path
):
    with mock.patch.object(point_index, "_LEAST_POINTS_PER_TASK", 1), settings(
        spark, {SHUFFLE_PARTITIONS_KEY: "20"}
    ):
        index = PointIndex.build(
            lattice, str(tmp_path), UniformTiling.over(Box(0, 0, 10, 10), 40)
        )
    border_points_df = lattice.filter("x < 1.5 OR x > 8")
    rects_df = border_points_df.selectExpr(
        "point_id AS rect_id", "x AS xmin", "y AS ymin", "x AS xmax", "y AS ymax"
    )
    candidates_df = index.points_near(SizedFrame.measure(rects_df))
    region_dirs = {Path(file).parent for file in candidates_df.inputFiles()}
    region_files = [
        file for file in index.points().inputFiles() if Path(file).parent in region_dirs
    ]
    assert candidates_df.count() == 300 and len(candidates_df.inputFiles()) < len(
        region_files
    )

    fine_grid_df = index.shape.grid(160**2).label(
        index.points().selectExpr("x", "y", "tile_x AS own_x", "tile_y AS own_y")
    )
    assert (
        fine_grid_df.filter("tile_x DIV 4 = own_x AND tile_y DIV 4 = own_y").count()
        == 900
    )
    pairs_df = join_strategies.join_with_strategy(index, rects_df, "equal_grid_indexed")
    assert collect_sorted(pairs_df, "rect_id", "point_id") == collect_sorted(
        border_points_df, "point_id", "point_id"
    )


def test_merge_rewrites_only_affected_partitions_and_replay_is_noop(
    spark, lattice, tmp_path
):
    index = PointIndex.build(lattice, str(tmp_path), UniformTiling.of_side(1.0))

    def get_partition_dirs():
        return {
            Path(file).parent
            for file in TableStore(spark, str(tmp_path))
            .read(point_index.POINTS)
            .inputFiles()
        }

    dirs_before = get_partition_dirs()
    changes_df = make_changes(
        spark, (1, 0, (9.5, 9.5)), (2, 1, None), (3, 9999, (0.25, 0.5))
    )
    index.merge(changes_df)
    dirs_after = get_partition_dirs()
    assert (len(dirs_before), len(dirs_after), len(dirs_before & dirs_after)) == (
        9,
        9,
        7,
    )
    index.merge(changes_df)
    assert (
        get_partition_dirs() == dirs_after
        and index.count_in_window(Box(-9, -9, 99, 99)).first()[0]
        == index.points().count()
        == 900
    )


def test_interrupted_build_preserves_previous_index(spark, tmp_path):
    points_df = make_df(spark, POINTS_SCHEMA, [(1, 0.5, 0.5), (2, None, 0.0)])
    with stopped_at_commit():
        PointIndex.build(points_df, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        PointIndex(spark, str(tmp_path))
    PointIndex.build(points_df, str(tmp_path))
    with stopped_at_commit():
        PointIndex.build(points_df.union(points_df), str(tmp_path))
    index = PointIndex(spark, str(tmp_path))
    assert (
        collect_sorted(index.points(), "point_id"),
        collect_sorted(index.unplaced()),
    ) == ([(1,)], [(2, None, 0.0)])


def test_merge_ignores_stale_changes_and_rebuild_resets_index(spark, tmp_path):
    points_df = make_df(
        spark, POINTS_SCHEMA, [(1, 0.5, 0.5), (2, 9.5, 9.5), (3, 9.25, 9.75)]
    )
    index = PointIndex.build(points_df, str(tmp_path), UniformTiling.of_side(1.0))
    newer_df = make_changes(spark, (5, 1, (-3.5, 9.0)), (6, 2, None), (7, 4, None))
    older_df = make_changes(spark, (1, 1, None), (2, 2, (1.0, 1.0)), (3, 4, (2.0, 2.0)))
    for batch_df in (newer_df, older_df, newer_df):
        index.merge(batch_df)
        assert collect_sorted(index.points(), "point_id", "x", "y") == [
            (1, -3.5, 9.0),
            (3, 9.25, 9.75),
        ]
        assert collect_sorted(index.catalogue()) == [
            (-4, 9, 1, -3.5, 9.0, -3.5, 9.0),
            (9, 9, 1, 9.25, 9.75, 9.25, 9.75),
        ]
    assert collect_sorted(
        PointIndex.build(points_df, str(tmp_path)).points(), *points_df.columns
    ) == collect_sorted(points_df)


def test_area_counts_refresh_is_idempotent_and_recovers_from_interruption(
    spark, tmp_path
):
    points_df = make_df(spark, POINTS_SCHEMA, [(1, 0, 0), (2, 0, 0)])
    rects_df = make_df(spark, RECTS_SCHEMA, [(1, 0, 0, 1, 1), (2, 5, 5, 6, 6)])
    area_counts = AreaCounts(points_df, rects_df, str(tmp_path))
    changes_df = make_changes(spark, (5, 1, (5.0, 5.0)), (6, 3, (6.0, 6.0)))
    area_counts.initialize()
    with stopped_at_commit():
        area_counts.refresh(changes_df)
    for batch_df in (changes_df, changes_df.union(make_changes(spark, (1, 1, None)))):
        area_counts.refresh(batch_df)
        assert collect_sorted(area_counts.read()) == [(1, 2, 1), (2, 0, 2)]


def test_conflation_merges_transitive_matches_and_commits_atomically(spark, tmp_path):
    chain_rows = [
        (5, 0, 0, "Park", "Mill"),
        (3, 1, 0, "lake ", " MILL"),
        (4, 2, 0, "", "mill"),
        (9, 3.5, 0, None, "mill"),
    ]
    unmatched_rows = [
        (1, 0, 0, None, "École"),
        (2, 0, 0, "x", "école"),
        (6, 0, 0, None, " "),
        (7, 0, 0, None, " "),
    ]
    register_df = make_df(
        spark,
        f"{POINTS_SCHEMA}, category string, title string",
        [*chain_rows, *unmatched_rows, (8, None, 0, "x", "mill")],
    )
    conflation.conflate_register(register_df, str(tmp_path), radius=1.0)
    store = TableStore(spark, str(tmp_path))
    places = collect_sorted(
        store.read(conflation.PLACES_TABLE), "place_id", "n_entries", "category"
    )
    assert places == [
        (1, 1, None),
        (2, 1, "x"),
        (3, 3, "lake"),
        (6, 1, None),
        (7, 1, None),
        (9, 1, None),
    ]
    assert collect_sorted(
        store.read(conflation.PLACE_OF_POINT_TABLE).filter("point_id != place_id")
    ) == [(4, 3), (5, 3)]
    assert (
        collect_sorted(store.read(conflation.QUARANTINED_POINTS_TABLE), "point_id")
        == [(8,)]
        and store.version == 1
    )


def test_backfill_resumes_and_reprocesses_single_dates(spark, tmp_path):
    def run_backfill(start_day, end_day, lat, **options):
        events_df = make_df(
            spark,
            "x double, y double, ts timestamp_ntz",
            [(lat, -74.0, datetime(2015, 2, 2))],
        )
        date_range = DateRange(date(2015, 2, start_day), date(2015, 2, end_day))
        return [
            report_date.day
            for report_date in backfill_reports(
                events_df, date_range, str(tmp_path), k=1, **options
            )
        ]

    with stopped_at_commit(2):
        run_backfill(1, 4, 40.605, dates_per_commit=2)
    assert (
        run_backfill(1, 4, 40.605),
        run_backfill(1, 4, 40.605),
        run_backfill(3, 3, 40.705, redo=True),
    ) == ([3, 4], [], [3])
    reports_df = TableStore(spark, str(tmp_path)).read(REPORTS_TABLE)
    assert collect_sorted(reports_df.select(F.day("report_date"), "lat_idx")) == [
        (2, 9),
        (3, 19),
        (4, 9),
    ]
    assert len({Path(file).parent for file in reports_df.inputFiles()}) == 3


def test_compare_strategies_raises_on_result_mismatch(
    spark, tmp_path, lattice, monkeypatch
):
    original_join = join_strategies.join_without_tiles
    monkeypatch.setattr(
        join_strategies,
        "join_without_tiles",
        lambda *args: original_join(*args).filter("x > 0"),
    )
    with pytest.raises(RuntimeError, match="disagree"):
        join_strategies.compare_strategies(
            lattice, make_df(spark, RECTS_SCHEMA, [(1, 0, 0, 1, 1)]), str(tmp_path)
        )


def test_duration_model_predicts_with_empty_training_set(spark, tmp_path):
    schema = "pickup_ts timestamp_ntz, pickup_lat double, pickup_lon double, dropoff_lat double, dropoff_lon double"
    trips_df = make_df(
        spark, schema, [(datetime(2015, 3, 1), 40.7, -74.0, 40.7, -74.0)]
    )
    with pytest.raises(FileNotFoundError):
        duration_model.predict_durations(trips_df, str(tmp_path))
    duration_model.train_duration_model(
        trips_df.withColumn("actual_seconds", F.lit(60)).limit(0), str(tmp_path)
    )
    assert (
        60
        < duration_model.predict_durations(trips_df, str(tmp_path))
        .first()
        .predicted_seconds
        < 10_800
    )


def test_duration_model_fits_low_variance_features(spark, tmp_path):
    trips_df = spark.range(200).selectExpr(
        "TIMESTAMP_NTZ '2015-01-05 08:00:00' AS pickup_ts",
        *(
            "40.7D AS pickup_lat",
            "-74D AS pickup_lon",
            "40.738D + id / 50000 AS dropoff_lat",
            "-74D AS dropoff_lon",
        ),
        "600 + id AS actual_seconds",
    )
    duration_model.train_duration_model(trips_df, str(tmp_path))
    predictions = duration_model.predict_durations(trips_df, str(tmp_path)).collect()
    assert all(
        row.predicted_seconds == pytest.approx(row.actual_seconds, rel=0.02)
        for row in predictions
    )


def test_evaluate_reports_mae_and_rmse_for_model_and_baseline(spark):
    metrics = evaluate(
        make_df(spark, "a int, p double, b double", [(0, 1, 3), (0, -7, 3)]),
        "a",
        "p",
        "b",
    )
    assert (
        metrics.model_mae,
        metrics.model_rmse,
        metrics.baseline_mae,
        metrics.baseline_rmse,
    ) == (4, 5, 3, 3)
