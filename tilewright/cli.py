"""Spatial queries and hot-spot analysis of CSV files and tables. Paths may be on any file system Spark can read."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tilewright.functions.geometry import Box
from tilewright.jobs import exports
from tilewright.jobs.hotspot_report import write_hotspot_report
from tilewright.jobs.join_strategies import STRATEGIES, count_with_strategy
from tilewright.jobs.loading import audit_trip_lines
from tilewright.jobs.point_index import PointIndex
from tilewright.operators import search
from tilewright.operators.grid import CITY_AREA, CITY_GRID
from tilewright.operators.hotspots import TOP_CELLS
from tilewright.plans.scratch import materialize
from tilewright.queries.catalog import all_queries
from tilewright.session import build_session
from tilewright.sources.csv_files import read_lines, read_points, read_rects


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {query.summary}")
        return 0
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("tilewright").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except (AnalysisException, OSError, ValueError) as error:
        print(f"tilewright {args.command}: {error}", file=sys.stderr)
        return 1
    return 0


def _run_hotspots(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the top hot-spot cells (latitude, longitude, day) from trip files to a single CSV file."""
    grid = replace(
        CITY_GRID,
        area=Box.between(*args.area) if args.area else CITY_AREA,
        step=args.step,
    )
    report = write_hotspot_report(
        spark, args.input, args.output, grid, args.k, args.strict
    )
    print(
        f"trips={report.n_trips} malformed={report.n_malformed} mean={report.mean} stddev={report.stddev}"
    )


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print, per trip file, how many lines the hot-spot job would accept or reject, by reason."""
    audit_df = audit_trip_lines(read_lines(spark.read, args.input), CITY_AREA)
    for row in audit_df.orderBy("file_name", "status").toLocalIterator():
        print(*row, sep=",")


def _index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a spatial index from point files for the range, knn and join commands."""
    exports.index_point_files(
        spark, args.points, args.output, args.offset, args.keep_extra
    )


def _run_range(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the number of points in a query window."""
    points = _points(spark, args)
    window = Box.between(*args.window)
    if args.output:
        print(exports.export_window(points, window, args.output).count())
    else:
        print(
            (
                points.count_in_window(window)
                if args.indexed
                else search.count_in_window(points, window)
            ).first()[0]
        )


def _run_knn(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the rank, x, y, distance and any extra fields of the k nearest neighbors of a query point."""
    points = _points(spark, args)
    knn_args = (*args.at, args.k)
    neighbors_df = (
        points.nearest_points(*knn_args)
        if args.indexed
        else search.nearest_points(points, *knn_args)
    )
    for row in sorted(neighbors_df.take(args.k), key=lambda row: row.rank):
        print(row.rank, row.x, row.y, row.dist, *row.asDict().get("extra", ()), sep=",")


def _join(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the number of distinct rectangles that contain points, or with --pairs the number of matching pairs."""
    if args.pairs and not args.output:
        raise ValueError("--pairs needs --output")
    points = _points(spark, args) if args.indexed else materialize(_points(spark, args))
    rects_df = read_rects(
        spark.read, args.rects, args.rect_offset, args.keep_extra
    ).rows
    strategy = args.strategy or (
        "equal_grid_indexed" if args.indexed else "balanced_grid"
    )
    if args.pairs:
        print(exports.export_join(points, rects_df, strategy, args.output).count())
        return
    matched = count_with_strategy(points, rects_df, strategy)
    if args.output:
        matched.rows.write.parquet(args.output)
    print(matched.n_rows)


def _points(spark: SparkSession, args: argparse.Namespace) -> DataFrame | PointIndex:
    if args.indexed:
        return PointIndex(spark, args.points)
    return read_points(spark.read, args.points, args.offset, args.keep_extra).rows


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a directory of tables, and show the result or write it as Parquet."""
    result_df = all_queries()[args.name].run(spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tilewright", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[..., None], *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        if "points" in path_args:
            subparser.add_argument(
                "--offset",
                type=int,
                default=0,
                help="the field of a point line that holds x",
            )
            subparser.add_argument(
                "--keep-extra",
                action="store_true",
                help="keep the fields after the coordinates",
            )
        return subparser

    hotspots_parser = add_command("hotspots", _run_hotspots, "input", "output")
    hotspots_parser.add_argument(
        "--area", type=float, nargs=4, metavar=("LAT1", "LAT2", "LON1", "LON2")
    )
    hotspots_parser.add_argument(
        "--step",
        type=float,
        default=CITY_GRID.step,
        help="the side of a cell in degrees",
    )
    hotspots_parser.add_argument(
        "-k", type=int, default=TOP_CELLS, help="the number of cells to list"
    )
    hotspots_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on malformed lines and write nothing",
    )

    add_command("audit", _run_audit, "input")
    add_command("index", _index, "points", "output")

    range_parser = add_command("range", _run_range, "points")
    range_parser.add_argument(
        "--window", type=float, nargs=4, metavar=("X1", "X2", "Y1", "Y2"), required=True
    )
    knn_parser = add_command("knn", _run_knn, "points")
    knn_parser.add_argument(
        "--at", type=float, nargs=2, metavar=("X", "Y"), required=True
    )
    knn_parser.add_argument("-k", type=int, default=5)

    join_parser = add_command("join", _join, "points", "rects")
    join_parser.add_argument(
        "--rect-offset",
        type=int,
        default=0,
        help="the field of a rectangle line that holds x1",
    )
    join_parser.add_argument(
        "--strategy",
        choices=STRATEGIES,
        help="by default balanced_grid, or equal tiles on an index",
    )
    join_parser.add_argument(
        "--pairs",
        action="store_true",
        help="write every rectangle with every point in it, not counts",
    )
    for subparser in (range_parser, knn_parser, join_parser):
        subparser.add_argument(
            "--indexed",
            action="store_true",
            help="the points are an existing index, not CSV files",
        )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    for subparser in (range_parser, join_parser, query_parser):
        subparser.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )

    subparsers.add_parser("list", help="List the named queries.")
    return parser
