"""Backfill daily hot-spot reports, each computed over a trailing window of days, for any date range."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright.functions.clock import DateRange
from tilewright.operators.grid import CITY_GRID, Grid, daily_cube
from tilewright.operators.hotspots import TOP_CELLS, hottest_cells_by_window
from tilewright.sources.store import TableLayout, TableStore

REPORTS_TABLE = "reports"


def backfill_reports(
    events_df: DataFrame,
    report_dates: DateRange,
    store_path: str,
    grid: Grid = CITY_GRID,
    window_days: int = 31,
    k: int = TOP_CELLS,
    redo: bool = False,
    dates_per_commit: int = 92,
) -> list[date]:
    """Write the missing reports to the ``reports`` table, partitioned by date, and return the dates written.

    Each report ranks cells over the ``window_days`` days ending on its report date, with ``day_idx`` 0 for the oldest.
    All dates in a commit share a single scan of the events, and an interrupted run resumes after its last commit. With
    ``redo``, existing partitions in ``report_dates`` are overwritten; other partitions are never modified.
    """
    store = TableStore(events_df.sparkSession, store_path)
    completed_partitions = set() if redo else store.parts(REPORTS_TABLE)
    pending_dates = [
        day for day in report_dates.dates() if str(day) not in completed_partitions
    ]
    for start in range(0, len(pending_dates), dates_per_commit):
        batch_dates = pending_dates[start : start + dates_per_commit]
        scan_range = DateRange(
            batch_dates[0] - timedelta(window_days - 1), batch_dates[-1]
        )
        cube = daily_cube(events_df, grid, scan_range).stored()
        top_cells_df = hottest_cells_by_window(
            cube, window_days, [(day - scan_range.first).days for day in batch_dates], k
        )
        reports_df = top_cells_df.select(
            scan_range.date_at("last_step").alias("report_date"),
            "rank",
            *cube.index,
            "z",
        )
        with store.commit() as txn:
            txn.replace(
                REPORTS_TABLE,
                reports_df,
                TableLayout(F.col("report_date")),
                parts=batch_dates,
            )
    return pending_dates
