"""Tests for the command-line interface. All input files are synthetic."""

import pytest

from tests.support import collect_sorted, make_trip_line, write_lines
from tilewright.cli import main


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out.splitlines()

    return run_command


@pytest.fixture
def points(tmp_path):
    return write_lines(tmp_path / "points.csv", ["0,0", "3,-4", "3,-4", "9,9", "x,y"])


def test_hotspots_with_custom_grid(run, tmp_path):
    trips_path = write_lines(
        tmp_path / "trips.csv", [make_trip_line(lon=-5.5, lat=5.5)]
    )
    [summary] = run(
        "hotspots",
        trips_path,
        tmp_path / "top.csv",
        "-k",
        2,
        "--area",
        0,
        10,
        0,
        -10,
        "--step",
        1,
    )
    assert summary.startswith("trips=1 malformed=0 mean=")
    assert [line[:12] for line in (tmp_path / "top.csv").read_text().splitlines()] == [
        "4.0,-7.0,13,",
        "4.0,-7.0,14,",
    ]


def test_missing_input_exits_with_error(spark, tmp_path, capsys):
    assert (
        main(["hotspots", str(tmp_path / "missing.csv"), str(tmp_path / "top.csv")])
        == 1
    )
    assert "missing.csv" in capsys.readouterr().err


def test_audit(run, tmp_path):
    trips_path = write_lines(
        tmp_path / "t.csv", ["VendorID", "", make_trip_line(), make_trip_line()]
    )
    assert run("audit", trips_path) == [
        "t.csv,blank,1",
        "t.csv,header,1",
        "t.csv,kept,2",
    ]


def test_range_and_knn_with_and_without_index(run, points, tmp_path):
    run("index", points, tmp_path / "index")
    for source_args in ([points], [tmp_path / "index", "--indexed"]):
        assert run("range", *source_args, "--window", 3, 0, -4, 0) == ["3"]
        assert run("knn", *source_args, "--at", 0, 0, "-k", 2) == [
            "1,0.0,0.0,0.0",
            "2,3.0,-4.0,5.0",
        ]


def test_join(run, points, spark, tmp_path):
    rects_path = write_lines(
        tmp_path / "rects.csv", ["0,0,3,-4", "3,0,0,-4", "20,20,30,30"]
    )
    assert run("join", points, rects_path, "--output", tmp_path / "counts") == ["1"]
    assert spark.read.parquet(str(tmp_path / "counts")).collect() == [
        (0.0, -4.0, 3.0, 0.0, 3)
    ]


def test_keep_extra_preserves_extra_fields_with_and_without_index(run, spark, tmp_path):
    points_path = write_lines(tmp_path / "points.csv", ["0,0, a ,b", "1,1,", "9,9,far"])
    rects_path = write_lines(tmp_path / "rects.csv", ["0,0,1,1,yard"])
    run("index", points_path, tmp_path / "index", "--keep-extra")
    for i, source_args in enumerate([[points_path], [tmp_path / "index", "--indexed"]]):
        range_output = tmp_path / f"range{i}"
        join_output = tmp_path / f"join{i}"
        assert run(
            "range",
            *source_args,
            "--keep-extra",
            "--window",
            0,
            1,
            0,
            1,
            "--output",
            range_output,
        ) == ["2"]
        assert run(
            "join",
            *source_args[::-1],
            rects_path,
            "--keep-extra",
            "--pairs",
            "--output",
            join_output,
        ) == ["2"]
        for output, rect_extra in ((range_output, None), (join_output, "yard")):
            expected = [
                (0, 0, 1, 1, rect_extra, 0, 0, " a ,b"),
                (0, 0, 1, 1, rect_extra, 1, 1, None),
            ]
            assert collect_sorted(spark.read.parquet(str(output))) == expected


def test_missing_index_exits_with_error(spark, points, tmp_path, capsys):
    assert main(["join", str(tmp_path / "index"), points, "--indexed"]) == 1
    assert "no point index" in capsys.readouterr().err


def test_named_queries(run, awkward_tables):
    assert any(line.startswith("cube_moments: ") for line in run("list"))
    assert "n_occupied" in run("query", "cube_moments", awkward_tables)[1]
