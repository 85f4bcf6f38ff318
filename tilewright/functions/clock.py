"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` use the session time zone and shift timestamps
near daylight saving transitions. The functions in this module are independent of the time zone.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# This epoch gives every valid timestamp a positive offset, which Spark's watermarks require.
_ORIGIN = "TIMESTAMP_NTZ '0000-01-01'"


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of dates from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the period ends before it starts: {self.first} to {self.last}"
            )

    @property
    def n_days(self) -> int:
        return (self.last - self.first).days + 1

    def dates(self) -> list[date]:
        return [self.first + timedelta(offset) for offset in range(self.n_days)]

    def holds(self, ts_col: str) -> Column:
        """Return a range predicate for timestamps within these dates, suitable for Parquet pushdown."""
        start, end = self.first, self.last + timedelta(1)
        return F.expr(
            f"`{ts_col}` >= TIMESTAMP_NTZ '{start}' AND `{ts_col}` < TIMESTAMP_NTZ '{end}'"
        )

    def day_index(self, ts_col: str) -> Column:
        """Return the number of whole days from ``first`` to the timestamp."""
        return F.datediff(F.col(ts_col).cast("date"), F.lit(self.first))

    def date_at(self, day_index: Column | str) -> Column:
        """Convert a day index to a date."""
        return F.date_add(F.lit(self.first), day_index)


def floor_to_minutes(ts_col: str, minutes: int) -> Column:
    """Truncate a timestamp to the start of its time bucket, with buckets of ``minutes`` aligned to midnight."""
    bucket_start_minute = (
        f"(hour(`{ts_col}`) * 60 + minute(`{ts_col}`)) DIV {minutes} * {minutes}"
    )
    return F.expr(
        f"CAST(CAST(`{ts_col}` AS DATE) AS TIMESTAMP_NTZ) + ({bucket_start_minute}) * INTERVAL 1 MINUTE"
    )


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the number of whole seconds from ``start_col`` to ``end_col``."""
    return (F.col(end_col) - F.col(start_col)).cast("bigint")


def to_micros(ts_col: str) -> Column:
    """Convert a timestamp to the exact number of microseconds since the start of year 0."""
    return F.expr(
        f"CAST(CAST(`{ts_col}` - {_ORIGIN} AS DECIMAL(19, 6)) * 1000000 AS BIGINT)"
    )


def to_event_time(ts_col: str) -> Column:
    """Return a surrogate event time of type ``timestamp``, as streaming requires, preserving order and intervals."""
    return F.timestamp_micros(to_micros(ts_col))


def month_start(ts_col: str) -> Column:
    """Return the first date of the timestamp's month."""
    return F.trunc(F.col(ts_col).cast("date"), "month")


def hour_of_week(ts_col: str) -> Column:
    """Return the number of whole hours since Monday 00:00."""
    return F.weekday(ts_col) * 24 + F.hour(ts_col)
