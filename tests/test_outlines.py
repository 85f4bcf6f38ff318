"""Tests for polygon dissolve against a reference that traces the boundaries of rasterized cells."""

import itertools
import math
import random

import pytest

from tests.support import assert_same_rows, make_df, collect_sorted, settings
from tilewright.operators.cycles import with_cycle_positions
from tilewright.operators.outlines import dissolve

LABELLED_RECTS_SCHEMA = (
    "code string, xmin double, ymin double, xmax double, ymax double"
)
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def trace_rings(cells):
    """Yield the boundary rings of unit cells given as complex numbers, oriented with the interior on the left."""
    sides = [(0, 1), (1, 1j), (1 + 1j, -1), (1j, -1j)]
    edges = {
        (cell + corner, direction)
        for cell in cells
        for corner, direction in sides
        if cell - direction * 1j not in cells
    }
    unvisited = set(edges)
    while unvisited:
        (vertex, direction), ring = next(iter(unvisited)), []
        while (vertex, direction) in unvisited:
            unvisited.remove((vertex, direction))
            vertex += direction
            turn = next(
                turn for turn in (1j, 1, -1j) if (vertex, direction * turn) in edges
            )
            ring += [(vertex.real, vertex.imag)] * (turn != 1)
            direction *= turn
        start_idx = ring.index(min(ring))
        yield ring[start_idx:] + ring[:start_idx]


def brute_force_outlines(rects):
    cells_by_code = {code: set() for code, *_ in rects}
    for code, xmin, ymin, xmax, ymax in rects:
        cells_by_code[code] |= {
            complex(x, y) for x in range(xmin, xmax) for y in range(ymin, ymax)
        }
    for code, code_cells in cells_by_code.items():
        other_cells = set().union(
            *(
                cells
                for other_code, cells in cells_by_code.items()
                if other_code != code
            )
        )
        for part, cells in {
            "covered": code_cells,
            "exclusive": code_cells - other_cells,
            "shared": code_cells & other_cells,
        }.items():
            for ring in trace_rings(cells):
                signed_area = sum(
                    x * (next_y - y)
                    for (x, y), (_, next_y) in itertools.pairwise(ring + ring[:1])
                )
                yield from (
                    (code, part, *ring[0], signed_area < 0, corner_no, *vertex)
                    for corner_no, vertex in enumerate(ring, 1)
                )


def collect_rings(df):
    rows = collect_sorted(df)
    return {
        ring_key: [row[-2:] for row in ring_rows]
        for ring_key, ring_rows in itertools.groupby(rows, key=lambda row: row[:5])
    }


def test_enclave_forms_hole_in_exclusive_area(spark):
    rects = [
        ("a", 0, 0, 3, 4),
        ("a", 0, 0, 3, 4),
        ("a", 3, -0.0, 4.5, 4),
        (None, 1, 1, 2, 2.1),
    ]
    rects += [
        ("line", 0, 0, 9, 0),
        ("lost", 0, 0, math.inf, 1),
        ("lost", None, 0, 1, 1),
    ]
    enclave = [(1, 1), (2, 1), (2, 2.1), (1, 2.1)]
    assert collect_rings(
        dissolve(
            make_df(spark, LABELLED_RECTS_SCHEMA, rects),
            "code",
            ["exclusive", "shared"],
        )
    ) == {
        ("a", "exclusive", 0, 0, False): [(0, 0), (4.5, 0), (4.5, 4), (0, 4)],
        ("a", "exclusive", 1, 1, True): [(1, 1), (1, 2.1), (2, 2.1), (2, 1)],
        ("a", "shared", 1, 1, False): enclave,
        (None, "shared", 1, 1, False): enclave,
    }


@pytest.mark.parametrize("pieces_per_tile", [64, 12])
def test_rings_match_brute_force_regardless_of_tile_size(spark, pieces_per_tile):
    rng = random.Random(0)
    rects = [
        ("chequered", x, y, x + 1, y + 1)
        for x in range(-6, 3)
        for y in range(9)
        if (x + y) % 2
    ]
    for _ in range(250):
        x, y, code = (
            rng.randrange(40),
            rng.randrange(40),
            rng.choice(["hot", "hot", None, "", 'é "b"']),
        )
        rects.append((code, x, y, x + rng.randint(0, 6), y + rng.randint(1, 6)))
    with settings(spark, NO_COALESCE_CONF):
        actual = dissolve(
            make_df(spark, LABELLED_RECTS_SCHEMA, rects),
            "code",
            pieces_per_tile=pieces_per_tile,
        ).collect()
    assert_same_rows(actual, brute_force_outlines(rects))
    assert (
        any(row.is_hole for row in actual) and max(row.corner_no for row in actual) > 64
    )


def test_dissolve_rejects_unknown_part(spark):
    with pytest.raises(ValueError, match="parts must be among"):
        dissolve(make_df(spark, LABELLED_RECTS_SCHEMA, []), "code", ["outside"])


def test_cycle_positions_start_at_min_node_for_varied_lengths(spark):
    nodes = iter(random.Random(1).sample(range(10_000), 2000))
    edges = []
    expected = []
    for length in [*range(1, 35), 127, 128, 129, 700]:
        cycle = list(itertools.islice(nodes, length))
        edges += [(node, cycle[i - 1]) for i, node in enumerate(cycle)]
        expected += [
            (node, min(cycle), (i - cycle.index(min(cycle))) % length)
            for i, node in enumerate(cycle)
        ]
    result_df = with_cycle_positions(
        make_df(spark, "id bigint, before bigint", edges), "id", "before"
    )
    assert collect_sorted(result_df, "id", "first.id", "position") == sorted(expected)


def test_cycle_positions_for_long_cycle_requiring_many_iterations(spark):
    cycle_df = spark.range(70_000).selectExpr("id", "pmod(id - 3, 70000) AS before")
    result_df = with_cycle_positions(cycle_df, "id", "before")
    assert (
        result_df.filter(
            "first.id = 0 AND id = 3 * position % 70000 AND position < 70000"
        ).count()
        == 70_000
    )
