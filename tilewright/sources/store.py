"""A Parquet table store with atomic multi-table commits.

Spark writes every change to a new folder. A small JSON manifest, written last, lists the folders that make up
each table, and readers use the latest manifest. A job that fails midway therefore has no visible effect, readers
never see a partial update, and nothing is overwritten::

    <root>/commits/000000000002.json
    <root>/<table>/<write id>/part=<value>/*.parquet

A table may be partitioned, for example by date or region, so that an update rewrites only the affected
partitions (``parts``). A store supports one writer at a time.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tilewright.plans.joins import SizedFrame, row_salt, shuffle_partition_count
from tilewright.plans.scratch import materialize_with_metrics
from tilewright.sources.filesystem import FileSystem

_EMPTY_MANIFEST = {"tables": {}, "properties": {}}
_UNPARTITIONED_KEY = ""
# Parquet skips data by page, so small pages let a lookup of a few keys skip most of a sorted file.
_SORTED_WRITE_OPTIONS = {"parquet.page.row.count.limit": "1024"}
_PartitionFolders = dict[str, list[str]]


@dataclass(frozen=True)
class TableLayout:
    """A table's partitioning and the sort order within each partition."""

    part: Column
    """The partition expression: a non-null integer or date with at most a few thousand distinct values."""
    sort_by: Sequence[str] = ()
    max_ranges: int | None = None
    """If set, a partition's files are range-partitioned by ``sort_by``. Multiple ranges require a sampling pass."""


def layout_by_id(id_col: str) -> TableLayout:
    """Assign blocks of 131,072 ids round-robin to 256 partitions. If ids increase over time, a batch affects few."""
    return TableLayout(F.pmod(F.shiftright(id_col, 17), 256), sort_by=[id_col])


class Snapshot:
    """The tables of a store as of one commit."""

    def __init__(
        self, spark: SparkSession, root: str, manifest: dict[str, Any]
    ) -> None:
        self.spark = spark
        self.root = root
        self._state = manifest

    @property
    def properties(self) -> dict[str, Any]:
        """Small JSON values that are committed together with the tables."""
        return self._state["properties"]

    def has(self, table: str) -> bool:
        return table in self._state["tables"]

    def parts(self, table: str) -> set[str]:
        """Return the partitions written so far, including empty ones."""
        return set(self._folders(table))

    def read(self, table: str, parts: Iterable[object] | None = None) -> DataFrame:
        """Read a table, optionally pruned to the given partitions."""
        if not self.has(table):
            raise FileNotFoundError(
                f"no table {table!r} has been published in {self.root}"
            )
        folders = self._folders(table)
        selected_parts = (
            folders if parts is None else sorted({str(part) for part in parts})
        )
        return self.read_paths(
            table,
            [folder for part in selected_parts for folder in folders.get(part, ())],
        )

    def read_paths(self, table: str, paths: Sequence[str]) -> DataFrame:
        """Read the given folders or files of a table. Paths are relative to the store root."""
        schema = StructType.fromJson(self._state["tables"][table]["schema"])
        if not paths:
            return self.spark.range(0).select(
                *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{path}" for path in paths)
        )

    def folders_in_use(self) -> list[str]:
        """Return the data folders this commit references. Others hold older or aborted writes and may be expired."""
        tables = self._state["tables"]
        return sorted(
            f"{self.root}/{f}"
            for table in tables
            for part in self._folders(table).values()
            for f in part
        )

    def _folders(self, table: str) -> _PartitionFolders:
        return self._state["tables"][table]["folders"] if self.has(table) else {}


class Transaction(Snapshot):
    """A set of uncommitted changes. Reads within the transaction see its own writes."""

    def replace(
        self,
        table: str,
        df: DataFrame,
        layout: TableLayout | None = None,
        parts: Iterable[object] | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with ``df``."""
        self._write(
            table, df, layout, {} if parts is None else self._without(table, parts)
        )

    def append(
        self, table: str, df: DataFrame, layout: TableLayout | None = None
    ) -> None:
        """Append rows in a new folder. To compact many small folders, ``replace`` the table with its own contents."""
        self._write(table, df, layout, self._folders(table))

    def merge(
        self,
        table: str,
        updates: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        layout: TableLayout | None = None,
    ) -> None:
        """Rewrite the affected partitions by applying ``combine`` to the union of their rows and ``updates``."""
        if not self.has(table):
            self.replace(table, combine(updates), layout)
            return
        affected_parts = None
        if layout:
            updates, metrics = materialize_with_metrics(
                updates, parts=F.collect_set(layout.part)
            )
            affected_parts = metrics["parts"]
        self.replace(
            table,
            combine(self.read(table, affected_parts).unionByName(updates)),
            layout,
            affected_parts,
        )

    def upsert(
        self,
        table: str,
        updates: DataFrame,
        key: str,
        resolve: Callable[[DataFrame], DataFrame],
        layout: TableLayout,
    ) -> None:
        """Upsert into a table with one row per integer ``key``, using ``resolve`` to deduplicate each key's rows.

        A key must always map to the same partition. If the set of updated keys is small enough to broadcast, all
        other rows are copied without a shuffle.
        """
        if not self.has(table):
            self.replace(table, resolve(updates), layout)
            return
        updates, metrics = materialize_with_metrics(
            updates, parts=F.collect_set(layout.part), n_rows=F.count("*")
        )
        keys = SizedFrame.at_most(updates.select(key), metrics["n_rows"])
        affected_parts = metrics["parts"]
        existing, unchanged = self.read(table, affected_parts), None
        if keys.broadcastable:
            existing, unchanged = (
                existing.join(keys.hinted(), key, how)
                for how in ("left_semi", "left_anti")
            )
        resolved = resolve(existing.unionByName(updates, allowMissingColumns=True))
        self._write(
            table, resolved, layout, self._without(table, affected_parts), unchanged
        )

    def add_counts(
        self,
        table: str,
        counts: DataFrame,
        count_col: str,
        layout: TableLayout | None = None,
    ) -> None:
        """Add ``count_col`` to the stored totals, using all other columns as the grouping key."""

        def sum_by_key(df: DataFrame) -> DataFrame:
            return (
                df.groupBy(*df.drop(count_col).columns)
                .agg(F.sum(count_col).alias(count_col))
                .select(*df.columns)
            )

        self.merge(table, counts, sum_by_key, layout)

    def _without(self, table: str, parts: Iterable[object]) -> _PartitionFolders:
        return {**self._folders(table), **{str(part): [] for part in parts}}

    def _write(
        self,
        table: str,
        df: DataFrame,
        layout: TableLayout | None,
        retained: _PartitionFolders,
        unchanged: DataFrame | None = None,
    ) -> None:
        folder = f"{table}/{uuid.uuid4().hex}"
        path = f"{self.root}/{folder}"
        if layout:
            options = _SORTED_WRITE_OPTIONS if layout.sort_by else {}
            _apply_layout(df, layout, unchanged).write.options(**options).partitionBy(
                "part"
            ).parquet(path)
            names = FileSystem(self.spark, path).list_names(path)
            written = {name.removeprefix("part="): f"{folder}/{name}" for name in names}
        else:
            df.write.parquet(path)
            written = {_UNPARTITIONED_KEY: folder}
        folders = {
            **retained,
            **{
                part: [*retained.get(part, ()), new_folder]
                for part, new_folder in written.items()
            },
        }
        self._state["tables"][table] = {
            "schema": df.schema.jsonValue(),
            "folders": folders,
        }


class TableStore(Snapshot):
    """The latest snapshot of the store at ``root``, or an empty one if nothing has been committed yet."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, copy.deepcopy(_EMPTY_MANIFEST))
        self._files = FileSystem(spark, root)
        commits_dir = f"{root}/commits"
        names = (
            self._files.list_names(commits_dir)
            if self._files.exists(commits_dir)
            else []
        )
        self.version = int(names[-1].removesuffix(".json")) if names else 0
        if names:
            self._state = json.loads(
                self._files.read_text(self._commit_file(self.version))
            )

    @contextmanager
    def commit(self, afresh: bool = False) -> Iterator[Transaction]:
        """Yield a transaction that is committed atomically when the block exits, or discarded if it raises.

        With ``afresh``, the transaction starts without any tables or properties.
        Raises ``FileExistsError`` if another writer has committed since this store was opened.
        """
        manifest = copy.deepcopy(_EMPTY_MANIFEST if afresh else self._state)
        transaction = Transaction(self.spark, self.root, manifest)
        yield transaction
        self._files.publish_text(
            self._commit_file(self.version + 1), json.dumps(manifest)
        )
        self._state = manifest
        self.version += 1

    def _commit_file(self, version: int) -> str:
        return f"{self.root}/commits/{version:012d}.json"


def _apply_layout(
    df: DataFrame, layout: TableLayout, unchanged: DataFrame | None
) -> DataFrame:
    """Repartition and sort rows so each table partition has few files, while large ones are written in parallel.

    ``unchanged`` rows come from the table's own files and are already clustered, so they skip the shuffle.
    """
    if "part" in df.columns:
        raise ValueError("the column name 'part' is reserved for a table's folders")
    sort_cols = ["part", *layout.sort_by]
    partitioned = df.withColumn("part", layout.part)
    if layout.max_ranges:
        n_ranges = min(layout.max_ranges, shuffle_partition_count(df.sparkSession))
        salted = partitioned.withColumn("_tie", row_salt(df))
        partitioned = salted.repartitionByRange(n_ranges, *sort_cols, "_tie").drop(
            "_tie"
        )
    else:
        partitioned = partitioned.hint("rebalance", "part")
    if unchanged is not None:
        partitioned = partitioned.unionByName(
            unchanged.withColumn("part", layout.part), allowMissingColumns=True
        )
    return partitioned.sortWithinPartitions(*sort_cols)
