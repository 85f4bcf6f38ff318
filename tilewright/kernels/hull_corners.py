"""Find the convex hull vertices of each group in a sorted partition of points."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def keep_corners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Filter rows sorted by ``group``, ``u`` and ``v`` to hull vertices, flagging the lower hull with ``on_lower``.

    The last group's vertices are carried over to the next batch, so a whole group never has to fit in memory.
    """
    carryover = None
    for batch in batches:
        rows = (
            batch
            if carryover is None
            else pa.concat_batches([carryover.drop_columns("on_lower"), batch])
        )
        group_ids = rows["group"].dictionary_encode("encode").indices.to_numpy()
        points = np.stack([group_ids, rows["u"].to_numpy(), rows["v"].to_numpy()])
        distinct_indices = np.flatnonzero(np.diff(points, prepend=-1).any(axis=0))
        lower_hull, upper_hull = (
            _build_convex_chain(points, distinct_indices, orientation)
            for orientation in (1, -1)
        )
        hull_indices = np.union1d(lower_hull, upper_hull)
        vertices = rows.take(hull_indices).append_column(
            "on_lower", pa.array(np.isin(hull_indices, lower_hull))
        )
        last_group_start = np.searchsorted(
            group_ids[hull_indices], group_ids.max(initial=0)
        )
        yield vertices[:last_group_start]
        carryover = vertices[last_group_start:]
    if carryover is not None:
        yield carryover


def _build_convex_chain(
    points: np.ndarray, indices: np.ndarray, orientation: int
) -> np.ndarray:
    """Drop points until every remaining turn matches ``orientation`` (1 left, -1 right), and return the indices left."""
    converged = [indices[:0]]
    while len(indices):
        group_ids = points[0, indices]
        group_diff, du, dv = np.diff(points[:, indices])
        is_non_convex = np.zeros(len(indices), bool)
        is_non_convex[1:-1] = (
            (group_diff[:-1] == 0)
            & (group_diff[1:] == 0)
            & (orientation * (du[:-1] * dv[1:] - dv[:-1] * du[1:]) <= 0)
        )
        in_active_group = np.isin(group_ids, group_ids[is_non_convex])
        converged.append(indices[~in_active_group])
        indices = indices[in_active_group & ~is_non_convex]
    return np.concatenate(converged)
