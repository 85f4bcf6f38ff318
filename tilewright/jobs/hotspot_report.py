"""Read trip CSV files and write a CSV report of the top hotspot cells by latitude, longitude and day."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewright.jobs.loading import REJECTED_LINES_TABLE
from tilewright.operators.cube import Cube
from tilewright.operators.grid import CITY_GRID, DAY_OF_MONTH, Grid
from tilewright.operators.hotspots import TOP_CELLS, hottest_cells
from tilewright.plans.scratch import (
    materialize,
    materialize_with_metrics,
    create_scratch_folder,
)
from tilewright.sources.csv_files import ParseResult, Paths, read_pickup_days
from tilewright.sources.filesystem import FileSystem
from tilewright.sources.store import TableStore

log = logging.getLogger(__name__)


class MalformedInputError(ValueError):
    """Raised in strict mode when the input contains malformed lines."""


@dataclass(frozen=True)
class HotspotReport:
    """The ranked cells (``rank``, ``lat``, ``lon``, ``day_idx``, ``z``) and summary statistics for the run."""

    hotspots: DataFrame
    mean: float
    stddev: float
    n_trips: int
    n_malformed: int


def write_hotspot_report(
    spark: SparkSession,
    input_paths: Paths,
    output_file: str,
    grid: Grid = CITY_GRID,
    k: int = TOP_CELLS,
    strict: bool = False,
) -> HotspotReport:
    """Write ``lat,lon,day_idx,z`` for the top ``k`` hotspot cells in rank order, overwriting ``output_file``.

    A cell is identified by its south-west corner and zero-based day of the month. Malformed lines are quarantined in a
    store at ``<output_file>.rejected``. With ``strict``, they raise ``MalformedInputError`` and nothing is written.
    """
    line_counts, metrics = materialize_with_metrics(
        _aggregate_line_counts(read_pickup_days(spark.read, input_paths), grid),
        n_malformed=F.expr("sum(IF(good, 0, n))"),
    )
    n_malformed = metrics["n_malformed"] or 0
    malformed = line_counts.filter("NOT good").select(
        "rejection.*", F.col("n").alias("n_lines")
    )
    if strict and n_malformed:
        example = malformed.first()
        raise MalformedInputError(
            f"{n_malformed} malformed lines, such as in {example.file_name}: {example.reason}"
        )

    axes = (*grid.axes, DAY_OF_MONTH)
    cube = Cube(
        line_counts.filter("good").select(*(axis.name for axis in axes), "n"), axes
    )
    summary = cube.summary().first()
    lat, lon = grid.corner()
    hotspots = materialize(
        hottest_cells(cube, k).select(
            "rank", lat.alias("lat"), lon.alias("lon"), "day_idx", "z"
        )
    )

    with TableStore(spark, f"{output_file}.rejected").commit() as txn:
        txn.replace(REJECTED_LINES_TABLE, malformed)
        _write_csv_file(
            hotspots.coalesce(1).sortWithinPartitions("rank").drop("rank"), output_file
        )
    report = HotspotReport(
        hotspots,
        summary.moments.mean,
        summary.moments.stddev,
        summary.total,
        n_malformed,
    )
    log.info(
        "cube mean %r, standard deviation %r, %d malformed lines",
        report.mean,
        report.stddev,
        n_malformed,
    )
    return report


def _aggregate_line_counts(parsed: ParseResult, grid: Grid) -> DataFrame:
    """Count valid lines by cell and malformed lines by text in one aggregation, so the files are parsed only once."""
    is_valid = F.col("good")
    cell_columns = (
        F.when(is_valid, index).alias(name) for name, index in grid.cell().items()
    )
    filtered_lines = parsed.lines.filter(~is_valid | grid.area.holds_point())
    return filtered_lines.groupBy(
        is_valid, *cell_columns, DAY_OF_MONTH.name, "rejection"
    ).agg(F.count("*").alias("n"))


def _write_csv_file(single_partition_df: DataFrame, output_file: str) -> None:
    spark = single_partition_df.sparkSession
    staging_dir = f"{create_scratch_folder(spark, 'report')}/csv"
    single_partition_df.write.csv(staging_dir)
    (part_file,) = FileSystem(spark, staging_dir).list_names(staging_dir)
    FileSystem(spark, output_file).copy_in(f"{staging_dir}/{part_file}", output_file)
