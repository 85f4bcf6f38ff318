"""Ingest CSV files as typed data and record the rejected lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewright.functions.geometry import Box
from tilewright.sources import csv_files
from tilewright.sources.csv_files import ParseResult, Paths
from tilewright.sources.store import TableStore

REJECTED_LINES_TABLE = "rejected_lines"
PICKUPS_TABLE = "pickups"


def load_point_files(
    spark: SparkSession,
    paths: Paths,
    store_path: str,
    offset: int = 0,
    keep_extra: bool = False,
) -> DataFrame:
    """Load points from CSV files, writing malformed lines to the ``rejected_lines`` table at ``store_path``."""
    return _quarantine_rejected_lines(
        csv_files.read_points(spark.read, paths, offset, keep_extra), store_path
    )


def load_rect_files(
    spark: SparkSession,
    paths: Paths,
    store_path: str,
    offset: int = 0,
    keep_extra: bool = False,
) -> DataFrame:
    """Load rectangles from CSV files, writing malformed lines to the ``rejected_lines`` table at ``store_path``."""
    return _quarantine_rejected_lines(
        csv_files.read_rects(spark.read, paths, offset, keep_extra), store_path
    )


def load_trip_files(spark: SparkSession, paths: Paths, store_path: str) -> DataFrame:
    """Overwrite the ``pickups`` and ``rejected_lines`` tables from trip files and return the stored pickups."""
    parsed = csv_files.read_trips(spark.read, paths).stored()
    store = TableStore(spark, store_path)
    with store.commit() as txn:
        txn.replace(PICKUPS_TABLE, parsed.rows)
        txn.replace(REJECTED_LINES_TABLE, parsed.rejected)
    return store.read(PICKUPS_TABLE)


def audit_trip_lines(lines: DataFrame, area: Box) -> DataFrame:
    """Count lines by ``file_name`` and ``status``: ``kept`` by the hotspot job, ``outside`` the area, or an error."""
    pickups = csv_files.with_pickup_errors(lines)
    status = F.coalesce(
        "fault", F.when(area.holds_point(), "kept").otherwise("outside")
    )
    return pickups.groupBy("file_name", status.alias("status")).agg(
        F.count("*").alias("n_lines")
    )


def _quarantine_rejected_lines(parsed: ParseResult, store_path: str) -> DataFrame:
    parsed = parsed.stored()
    with TableStore(parsed.lines.sparkSession, store_path).commit() as txn:
        txn.replace(REJECTED_LINES_TABLE, parsed.rejected)
    return parsed.rows
