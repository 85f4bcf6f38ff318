"""Readers for headerless, positional CSV files of points, rectangles and taxi trips.

Lines are split on every comma, with quoting disabled. Every field is read as a string and validated afterwards,
so a malformed line is rejected with a reason instead of failing the job. Files are read as text and parsed with
``from_csv``, because Spark's CSV source silently drops blank lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tilewright.functions.geometry import is_finite, ordered_bounds
from tilewright.functions.parsing import (
    parse_day_of_month,
    parse_decimal,
    parse_timestamp_ntz,
)
from tilewright.plans.expressions import with_columns_once
from tilewright.plans.scratch import materialize

# Trip file format: the first header field, the minimum field count, and the positions of the fields that are read.
TRIP_HEADER = "VendorID"
TRIP_FIELDS = 7
VENDOR_FIELD = 0
TIME_FIELD = 1
LON_FIELD = 5
LAT_FIELD = 6

Paths = str | list[str]
Reader = DataFrameReader | DataStreamReader


@dataclass(frozen=True)
class ParseResult:
    """One row per input line, with its typed values, a ``good`` flag, and a ``rejection`` struct if it is invalid."""

    lines: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The typed values of the valid lines."""
        return self.lines.filter("good").drop("good", "rejection")

    @property
    def rejected(self) -> DataFrame:
        """The ``file_name``, ``line`` and ``reason`` of the rejected lines."""
        return self.lines.filter("NOT good").select("rejection.*")

    def stored(self) -> ParseResult:
        """Return a checkpointed copy, so that using both ``rows`` and ``rejected`` parses the files only once."""
        return ParseResult(materialize(self.lines))


def restore_files(lines: DataFrame, folder: str) -> None:
    """Restore archived ``file_name`` and ``line`` rows as text files under ``folder``, which must not exist yet.

    Each file becomes a ``file_name=<name>`` partition folder of part files, so a large one is written and read in
    parallel. The readers in this module treat each such folder as a single source file.
    """
    lines.select("file_name", "line").write.partitionBy("file_name").text(folder)


def read_lines(reader: Reader, paths: Paths) -> DataFrame:
    """Read every ``line`` of the files, including blank ones, with its ``file_name``.

    ``reader`` is ``spark.read`` or ``spark.readStream``. Raises immediately if a path does not exist.
    """
    return _read_text(reader, paths).select(
        _file_name("_path").alias("file_name"), "line"
    )


def read_points(
    reader: Reader, paths: Paths, offset: int = 0, keep_extra: bool = False
) -> ParseResult:
    """Read ``x`` and ``y`` from the two fields at ``offset``. ``keep_extra`` adds later ones as the array ``extra``."""
    return _read_coordinates(
        reader, paths, ("x", "y"), [F.col("x"), F.col("y")], offset, keep_extra
    )


def read_rects(
    reader: Reader, paths: Paths, offset: int = 0, keep_extra: bool = False
) -> ParseResult:
    """Read rectangles from the four fields at ``offset``, which hold any two opposite corners as x, y, x, y."""
    corners = ("x1", "y1", "x2", "y2")
    bounds = [value.alias(name) for name, value in ordered_bounds(*corners).items()]
    return _read_coordinates(reader, paths, corners, bounds, offset, keep_extra)


def read_trips(reader: Reader, paths: Paths) -> ParseResult:
    """Read ``vendor``, ``pickup_ts``, ``lon`` and ``lat``, skipping header lines anywhere in a file."""
    lines = with_columns_once(
        _with_fields(_read_text(reader, paths), TRIP_FIELDS).filter(~_is_header()),
        pickup_ts=parse_timestamp_ntz(_field(TIME_FIELD)),
        lon=parse_decimal(_field(LON_FIELD)),
        lat=parse_decimal(_field(LAT_FIELD)),
    )
    has_valid_coords = is_finite("lon", "lat")
    reason = F.when(has_valid_coords, "bad_time").otherwise(
        _coordinate_error(TRIP_FIELDS)
    )
    columns = [_field(VENDOR_FIELD).alias("vendor"), "pickup_ts", "lon", "lat"]
    return _build_parse_result(
        lines, columns, has_valid_coords & F.col("pickup_ts").isNotNull(), reason
    )


def read_pickup_days(reader: Reader, paths: Paths) -> ParseResult:
    """Read only the trip columns that a day-of-month cube needs: ``x`` (latitude), ``y`` and zero-based ``day_idx``.

    This accepts more lines than ``read_trips``, because the rest of the timestamp is not validated.
    """
    lines = _with_pickup_day(
        _with_fields(_read_text(reader, paths), TRIP_FIELDS).filter(~_is_header())
    )
    return _build_parse_result(
        lines, ["x", "y", "day_idx"], _has_pickup_day(), _pickup_day_error()
    )


def with_pickup_errors(lines: DataFrame) -> DataFrame:
    """Validate each raw ``line`` as ``read_pickup_days`` does, adding the parsed columns and a ``fault`` error code.

    ``fault`` is the first that applies of ``header``, ``blank``, ``short``, ``bad_coordinate`` and ``bad_day``,
    or null for a valid line.
    """
    error_code = F.when(_is_header(), "header").when(
        ~_has_pickup_day(), _pickup_day_error()
    )
    parsed = _with_pickup_day(_with_fields(lines, TRIP_FIELDS))
    return parsed.select(*lines.columns, "x", "y", "day_idx", error_code.alias("fault"))


def _read_text(reader: Reader, paths: Paths) -> DataFrame:
    return reader.text(paths, recursiveFileLookup=True).selectExpr(
        "value AS line", "_metadata.file_path AS _path"
    )


def _with_fields(lines: DataFrame, n_fields: int) -> DataFrame:
    """Add the first ``n_fields`` fields of each ``line`` as a ``_fields`` struct. Empty and missing fields are null."""
    schema = ", ".join(f"field_{position} string" for position in range(n_fields))
    # Pad or truncate each line to the schema's field count to avoid the parser's slow path for malformed records.
    normalized_line = F.substring_index(
        F.concat("line", F.lit("," * n_fields)), ",", n_fields
    )
    return with_columns_once(
        lines, _fields=F.from_csv(normalized_line, schema, {"quote": "", "escape": ""})
    )


def _read_coordinates(
    reader: Reader,
    paths: Paths,
    names: Sequence[str],
    columns: Sequence[Column],
    offset: int,
    keep_extra: bool,
) -> ParseResult:
    if offset < 0:
        raise ValueError(f"the column offset must not be negative, but is {offset}")
    n_fields = offset + len(names)
    coords = {
        name: parse_decimal(_field(position))
        for position, name in enumerate(names, offset)
    }
    lines = with_columns_once(
        _with_fields(_read_text(reader, paths), n_fields), **coords
    )
    if keep_extra:
        columns = [
            *columns,
            F.slice(F.split("line", ","), n_fields + 1, F.length("line")).alias(
                "extra"
            ),
        ]
    return _build_parse_result(
        lines, columns, is_finite(*names), _coordinate_error(n_fields)
    )


def _build_parse_result(
    df: DataFrame, columns: Sequence[Column | str], valid: Column, reason: Column
) -> ParseResult:
    rejection = F.struct(
        _file_name("_path").alias("file_name"), "line", reason.alias("reason")
    )
    return ParseResult(
        df.select(
            *columns, valid.alias("good"), F.when(~valid, rejection).alias("rejection")
        )
    )


def _with_pickup_day(df: DataFrame) -> DataFrame:
    x = parse_decimal(_field(LAT_FIELD))
    y = parse_decimal(_field(LON_FIELD))
    return with_columns_once(
        df,
        x=x,
        y=y,
        day_idx=F.try_subtract(parse_day_of_month(_field(TIME_FIELD)), F.lit(1)),
    )


def _has_pickup_day() -> Column:
    return is_finite("x", "y") & F.expr(
        "day_idx IS NOT NULL AND day_idx >= 0 AND day_idx <= 30"
    )


def _pickup_day_error() -> Column:
    return F.when(is_finite("x", "y"), "bad_day").otherwise(
        _coordinate_error(TRIP_FIELDS)
    )


def _coordinate_error(n_fields: int) -> Column:
    is_blank = F.col("line").rlike(r"^\s*+\z")
    is_short = F.size(F.split("line", ",", n_fields)) < n_fields
    return F.when(is_blank, "blank").when(is_short, "short").otherwise("bad_coordinate")


def _is_header() -> Column:
    return _field(VENDOR_FIELD).eqNullSafe(TRIP_HEADER)


def _field(position: int) -> Column:
    return F.col(f"_fields.field_{position}")


def _file_name(uri: str) -> Column:
    """Extract the base name from a file URI, or the ``file_name`` partition value for ``restore_files`` output."""

    def decode(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    restored = F.regexp_extract(uri, r"/file_name=([^/]+)/[^/]+$", 1)
    # A restored name is percent-encoded twice: as a folder name, and as part of a URI.
    return F.when(restored == "", decode(F.substring_index(uri, "/", -1))).otherwise(
        decode(decode(restored))
    )
