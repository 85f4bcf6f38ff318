"""Incrementally loaded trip tables: the current record of each trip, and the count cube."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tilewright.operators.cube import Cube
from tilewright.operators.grid import CITY_GRID, DAY_OF_MONTH, Grid
from tilewright.operators.versions import current_trips
from tilewright.sources.csv_files import read_pickup_days
from tilewright.sources.filesystem import escape_glob
from tilewright.sources.store import TableStore, layout_by_id

TRIPS_TABLE = "trips"
CUBE_TABLE = "cube"
LOADED_FILES_TABLE = "loaded_files"


def merge_trip_records(records: DataFrame, store_path: str) -> None:
    """Upsert records into the ``trips`` table, keeping the highest revision of each trip.

    The table is partitioned by trip id, which is immutable, so correcting a trip's time or location cannot leave
    a stale copy in another partition. The merge is idempotent.
    """
    with TableStore(records.sparkSession, store_path).commit() as txn:
        txn.upsert(
            TRIPS_TABLE, records, "trip_id", current_trips, layout_by_id("trip_id")
        )


def load_new_trip_files(
    spark: SparkSession, paths: Sequence[str], store_path: str, grid: Grid = CITY_GRID
) -> list[str]:
    """Add trip counts from files that have not been loaded yet to the ``cube`` table, and return those file names.

    Files are identified by base name, regardless of directory. The counts and the ``loaded_files`` table are
    committed atomically, so an interrupted run can neither lose a file nor double-count one.
    """
    store = TableStore(spark, store_path)
    paths_by_name = {posixpath.basename(path.rstrip("/")): path for path in paths}

    def make_file_name_df(names: list[str]) -> DataFrame:
        return spark.createDataFrame(
            pa.table({"file_name": pa.array(names, pa.string())})
        )

    new_files = sorted(paths_by_name)
    if new_files and store.has(LOADED_FILES_TABLE):
        unprocessed = make_file_name_df(new_files).join(
            store.read(LOADED_FILES_TABLE), "file_name", "left_anti"
        )
        new_files = sorted(row.file_name for row in unprocessed.collect())
    if new_files or not store.has(CUBE_TABLE):
        pickups = read_pickup_days(
            spark.read, [escape_glob(paths_by_name[name]) for name in new_files]
        ).rows
        cube = Cube.of(grid.bin(pickups), (*grid.axes, DAY_OF_MONTH))
        with store.commit() as txn:
            txn.add_counts(CUBE_TABLE, cube.counts, "n")
            txn.append(LOADED_FILES_TABLE, make_file_name_df(new_files).coalesce(1))
    return new_files
