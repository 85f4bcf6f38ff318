"""Brute-force reference implementations and edge-case points shared by the operator tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence


def squared_euclidean(a: Sequence[float], b: Sequence[float]) -> float:
    return (a[0] - b[0]) * (a[0] - b[0]) + (a[1] - b[1]) * (a[1] - b[1])


def connected_component_labels(
    edges: Sequence[tuple[int, int]],
) -> list[tuple[int, int]]:
    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return sorted(labels.items())


def gift_wrap_hull(points: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Compute the convex hull by gift wrapping, counter-clockwise from the lexicographically smallest point."""
    points = set(points)
    hull = [min(points)]
    while len(points) > 1:
        (x, y), next_vertex = hull[-1], hull[-1]
        for point in points:
            cross = (next_vertex[0] - x) * (point[1] - y) - (next_vertex[1] - y) * (
                point[0] - x
            )
            if cross < 0 or (
                cross == 0
                and squared_euclidean(point, (x, y))
                > squared_euclidean(next_vertex, (x, y))
            ):
                next_vertex = point
        if next_vertex == hull[0]:
            break
        hull.append(next_vertex)
    return hull


def edge_case_points(n_points: int, seed: int = 0) -> list[tuple[int, float, float]]:
    """Generate ``(id, x, y)`` points with duplicates, distance ties, rounding-error gaps and squares that overflow."""
    rng = random.Random(seed)

    def random_coordinate() -> float:
        integer = float(rng.randint(-4, 4))
        extreme = rng.choice([-0.0, 5e-324, 1e-170, 1e20, -1e160, 1.7e308, -1.7e308])
        return rng.choices(
            [integer, integer + 4e-16, rng.uniform(-9, 9), extreme], [8, 2, 9, 1]
        )[0]

    return [
        (point_id, random_coordinate(), random_coordinate())
        for point_id in range(n_points)
    ]
