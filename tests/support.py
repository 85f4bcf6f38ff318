"""Helpers shared by the tests."""

from __future__ import annotations

import contextlib
import functools
import io
import itertools
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tilewright.sources.filesystem import FileSystem
from tilewright.sources.tables import SCHEMAS, table_path

POINTS_SCHEMA = "point_id bigint, x double, y double"
RECTS_SCHEMA = "rect_id bigint, xmin double, ymin double, xmax double, ymax double"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from a DDL schema and rows given as tuples or dicts. Missing columns are null."""
    fields = [
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    ]
    records = [
        row if isinstance(row, Mapping) else dict(zip(dict(fields), row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_uniform_points(spark: SparkSession, count: int) -> DataFrame:
    """Return points with sequential IDs, uniformly distributed over the unit square."""
    coordinate_exprs = (
        f"pmod(xxhash64(id, '{axis}'), 1000000) / 1e6 AS {axis}" for axis in "xy"
    )
    return spark.range(count).selectExpr("id AS point_id", *coordinate_exprs)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=_sort_key
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, with a float tolerance for differences in summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@functools.cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a cached in-memory DuckDB connection loaded with the tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE TABLE {name} AS FROM read_parquet(?)", [table_path(data_dir, name)]
        )
    return connection


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as explain_output:
        df.explain()
    lines, skip_indent = [], math.inf
    for line in explain_output.getvalue().splitlines():
        indent = len(line) - len(line.lstrip(" :"))
        if indent <= skip_indent:
            skip_indent = indent if "== Initial Plan ==" in line else math.inf
            lines.append(line)
    return "\n".join(lines)


@contextlib.contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark configuration values, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextlib.contextmanager
def stopped_at_commit(
    number: int = 1, after_publishing: bool = False
) -> Iterator[None]:
    """Inject a failure just before or after the ``number``-th store commit is published, and expect the block to raise."""
    original_publish = FileSystem.publish_text
    commit_counter = itertools.count(1)

    def publish_or_fail(fs: FileSystem, path: str, text: str) -> None:
        should_fail = next(commit_counter) == number
        if after_publishing or not should_fail:
            original_publish(fs, path, text)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with mock.patch.object(FileSystem, "publish_text", publish_or_fail):
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="stopped by the test"
        ):
            yield


def write_lines(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def make_trip_line(
    pickup_time: str = "2015-01-15 19:05:39",
    lon: object = -73.985,
    lat: object = 40.755,
    vendor: str = "1",
) -> str:
    """Return a synthetic CSV line for a trip file."""
    return f"{vendor},{pickup_time},2015-01-15 19:20:00,1,2.5,{lon},{lat},1,N,-73.9,40.7,1,12.5,2.0"


def _sort_key(row: Sequence) -> tuple:
    def value_key(value: object) -> tuple:
        if value is None or value != value:
            return (0 if value is None else 2, 0)
        return (1, float(f"{value:.8g}") if isinstance(value, float) else value)

    return tuple(map(value_key, row))


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
