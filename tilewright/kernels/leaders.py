"""Find the connected components within one partition of a graph's edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def propose_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each ``node`` to a ``leader``, the node with the lowest priority value in its connected component.

    Each input row is an edge: two nodes followed by their two priorities.
    """
    batches = list(batches)
    if not batches:
        return
    src, dst, *priorities = (
        column.to_numpy() for column in pa.Table.from_batches(batches).columns
    )
    nodes, first_indices, edges = np.unique(
        np.concatenate([src, dst]), return_index=True, return_inverse=True
    )
    priority_order = np.argsort(
        np.concatenate(priorities)[first_indices], kind="stable"
    )
    nodes = nodes[priority_order]
    edges = np.argsort(priority_order)[edges].reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch({"node": nodes, "leader": nodes[parent]})
