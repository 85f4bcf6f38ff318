"""Tests for the CSV readers, the table store and replay batching. All file contents are synthetic."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import make_df, collect_sorted, make_trip_line, write_lines
from tilewright.sources import csv_files
from tilewright.sources.replay import split_by_time
from tilewright.sources.store import TableLayout, TableStore


def make_layout_by_tens():
    return TableLayout(F.expr("value DIV 10"))


def pairs(spark, *rows):
    return make_df(spark, "key bigint, value bigint", rows)


def test_read_points_with_offset_and_extra_fields(spark, tmp_path):
    path = write_lines(
        tmp_path / "my points+1.csv",
        ["a,1,2", 'b,3,4,"c,d",', "c,5", "d,x,6,more", ",,"],
    )
    parsed = csv_files.read_points(spark.read, path, offset=1, keep_extra=True)
    assert collect_sorted(parsed.rows) == [(1.0, 2.0, []), (3.0, 4.0, ['"c', 'd"', ""])]
    expected_rejects = [
        (",,", "bad_coordinate"),
        ("c,5", "short"),
        ("d,x,6,more", "bad_coordinate"),
    ]
    assert collect_sorted(parsed.rejected) == [
        ("my points+1.csv", *reject) for reject in expected_rejects
    ]


def test_read_rects_normalizes_corner_order(spark, tmp_path):
    path = write_lines(
        tmp_path / "r.csv", ["0,1,2,3", "2,1,0,3,name", "2,3,0,1", "2,3,0,"]
    )
    assert (
        collect_sorted(csv_files.read_rects(spark.read, path).rows)
        == [(0.0, 1.0, 2.0, 3.0)] * 3
    )


def test_read_trips_skips_headers_anywhere_in_file(spark, tmp_path):
    lines = [
        "VendorID,a",
        make_trip_line(vendor=""),
        "VendorID",
        "",
        make_trip_line("1/15/2015"),
        make_trip_line(lat="no fix"),
        "1,2",
    ]
    parsed = csv_files.read_trips(spark.read, write_lines(tmp_path / "t.csv", lines))
    assert collect_sorted(parsed.rows) == [
        (None, datetime(2015, 1, 15, 19, 5, 39), -73.985, 40.755)
    ]
    reasons = ["blank", "bad_time", "bad_coordinate", "short"]
    assert collect_sorted(parsed.rejected, "line", "reason") == sorted(
        zip(lines[3:], reasons)
    )


def test_read_points_handles_crlf_line_endings(spark, tmp_path):
    path = write_lines(tmp_path / "p.csv", ["1,2\r", "3,4\r"])
    assert collect_sorted(csv_files.read_points(spark.read, path).rows) == [
        (1.0, 2.0),
        (3.0, 4.0),
    ]


def test_missing_path_fails_fast(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        csv_files.read_points(spark.read, str(tmp_path / "missing.csv"))


def test_restore_files_preserves_names_and_lines(spark, tmp_path):
    lines = [
        (name, line)
        for name in ["a.csv", "b c+d%20.csv", "../e=[1]*", "_é"]
        for line in ["", ' "1", 2 ']
    ]
    csv_files.restore_files(
        make_df(spark, "file_name string, line string", lines), str(tmp_path / "files")
    )
    assert collect_sorted(
        csv_files.read_lines(spark.read, str(tmp_path / "files"))
    ) == sorted(lines)


def test_failed_commit_leaves_store_unchanged(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with store.commit() as txn:
        txn.replace("a", pairs(spark, (1, 1)))
    with pytest.raises(KeyboardInterrupt), store.commit() as txn:
        txn.replace("a", pairs(spark, (2, 2)))
        txn.replace("b", pairs(spark, (2, 2)))
        raise KeyboardInterrupt
    for reader in (store, TableStore(spark, str(tmp_path))):
        assert collect_sorted(reader.read("a")) == [(1, 1)] and not reader.has("b")
    assert len(store.folders_in_use()) == 1


def test_conflicting_commit_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    with first_writer.commit() as txn:
        txn.properties["writer"] = "first"
    with pytest.raises(FileExistsError), second_writer.commit() as txn:
        txn.properties["writer"] = "second"
    assert TableStore(spark, str(tmp_path)).properties == {"writer": "first"}


def test_add_counts_rewrites_only_affected_partitions_with_snapshot_isolation(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    with store.commit() as txn:
        txn.add_counts("t", pairs(spark, (1, 5), (1, 15)), "key", make_layout_by_tens())
    snapshot_df = store.read("t")
    with store.commit() as txn:
        txn.add_counts(
            "t", pairs(spark, (2, 15), (4, 25)), "key", make_layout_by_tens()
        )
    assert collect_sorted(store.read("t")) == [(1, 5), (3, 15), (4, 25)]
    assert set(store.read("t").inputFiles()) & set(snapshot_df.inputFiles()) == set(
        store.read("t", [0]).inputFiles()
    )
    assert collect_sorted(snapshot_df) == [(1, 5), (1, 15)]


def test_partition_overwrite_compacts_appended_directories(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    batches = [[(key, 5), (key, 15)] for key in range(3)]
    for batch in batches:
        with store.commit() as txn:
            txn.append("t", pairs(spark, *batch), make_layout_by_tens())
    with store.commit() as txn:
        txn.replace("t", txn.read("t", [0]), make_layout_by_tens(), parts=[0])
    assert collect_sorted(store.read("t")) == sorted(sum(batches, []))
    assert Counter(directory[-1] for directory in store.folders_in_use()) == {
        "0": 1,
        "1": 3,
    }


def test_split_by_time_assigns_each_row_to_exactly_one_batch(spark):
    df = make_df(
        spark,
        "i bigint, at timestamp_ntz",
        [(i, datetime(2015, 3, 8, i % 6)) for i in range(60)],
    )
    batches = [collect_sorted(batch) for batch in split_by_time(df, "at", 3)]
    assert (
        len(batches) == 3
        and all(batches)
        and sorted(sum(batches, [])) == collect_sorted(df)
    )
