"""Materialized point counts per rectangle, updated incrementally from a change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright.functions.geometry import BOUNDS_COLUMNS
from tilewright.jobs.point_history import (
    STATE_COLUMNS,
    apply_changes,
    initialise_history,
)
from tilewright.operators.containment import RectCounter
from tilewright.sources.store import TableStore, layout_by_id

COUNTS_TABLE = "counts"


class AreaCounts:
    """Point counts for a fixed set of rectangles, stored at ``path``, with ``points_df`` as the initial snapshot."""

    def __init__(self, points_df: DataFrame, rects_df: DataFrame, path: str) -> None:
        self._points = points_df.select("point_id", "x", "y")
        self._counter = RectCounter(rects_df.select("rect_id", *BOUNDS_COLUMNS))
        self._store = TableStore(points_df.sparkSession, path)

    def read(self) -> DataFrame:
        """Return the initial count ``n_initial`` and the current count ``n_points`` for each ``rect_id``."""
        return self._store.read(COUNTS_TABLE)

    def initialize(self) -> None:
        """Compute the initial counts and point history, unless the counts table already exists."""
        if not self._store.has(COUNTS_TABLE):
            counts_df = self._counter.count(self._points).selectExpr(
                "rect_id", "n_points AS n_initial", "n_points"
            )
            with self._store.commit() as txn:
                txn.replace(COUNTS_TABLE, counts_df, layout_by_id("rect_id"))
                initialise_history(txn, self._points)

    def refresh(self, changes_df: DataFrame) -> None:
        """Decrement the counts at each changed point's old position and increment them at its new position.

        Only changed points are joined. Changes that are not newer than the point's latest change are ignored.
        """

        def sum_counts(df: DataFrame) -> DataFrame:
            return df.groupBy("rect_id").agg(
                *(
                    F.sum(col_name).alias(col_name)
                    for col_name in ("n_initial", "n_points")
                )
            )

        self.initialize()
        with self._store.commit() as txn:
            signed_points_df = apply_changes(
                txn, changes_df.select(*STATE_COLUMNS, "is_delete")
            ).rows.selectExpr("stack(2, x, y, 1, old.x, old.y, -1) AS (x, y, sign)")
            deltas_df = self._counter.count_matched(
                signed_points_df, "sign"
            ).selectExpr("rect_id", "0L AS n_initial", "n_points")
            txn.merge(COUNTS_TABLE, deltas_df, sum_counts, layout_by_id("rect_id"))
