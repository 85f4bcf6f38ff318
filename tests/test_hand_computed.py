"""Test queries against hand-computed results on small synthetic tables."""

import math
from datetime import datetime, timedelta

import pytest

from tests import made_up_tables
from tests.support import assert_same_rows
from tilewright.queries import areas, demand, neighbors

IN_BOTH_ZONES = (40.601, -74.001)
IN_LARGE_ZONE = (40.801, -73.801)
OUT_OF_TOWN = (0.0, 0.0)


def make_trip(trip_id, pickup, dropoff, pickup_offset, dropoff_offset, passengers=1):
    timestamps = [
        datetime(2015, 3, 8, 1) + timedelta(seconds=offset)
        for offset in (pickup_offset, dropoff_offset)
    ]
    columns = (
        "pickup_ts",
        "dropoff_ts",
        "pickup_lat",
        "pickup_lon",
        "dropoff_lat",
        "dropoff_lon",
    )
    return dict(
        zip(columns, (*timestamps, *pickup, *dropoff)),
        trip_id=trip_id,
        revision=1,
        cab_id=7,
        passengers=passengers,
    )


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tables = {
        "landmarks": [
            (1, 0.5, 0.5, "park"),
            (2, 0.5, 0.502, "lake"),
            (3, 1.5, 0.5, "park"),
            (4, 2.0, 1.0, None),
        ],
        "postal_areas": [
            (1, 0, 0, 2, 1),
            (2, 3, 2, 2, 1),
            (3, 3, 2, 4, 3),
            (4, 9, 9, 9, 9),
        ],
        "city_zones": [
            (1, "large", 40.5, -74.25, 40.9, -73.7),
            (2, "small", 40.61, -74.0, 40.6, -74.01),
        ],
        "taxi_trips": [
            make_trip(1, IN_BOTH_ZONES, IN_LARGE_ZONE, 0, 3500, passengers=2),
            make_trip(2, OUT_OF_TOWN, IN_LARGE_ZONE, 7300.5, 7400, passengers=None),
            make_trip(3, OUT_OF_TOWN, IN_LARGE_ZONE, 7410, 7500, passengers=3),
            make_trip(4, OUT_OF_TOWN, OUT_OF_TOWN, 7490, 7600),
            make_trip(5, OUT_OF_TOWN, IN_BOTH_ZONES, 22_001, 22_002),
        ],
    }
    return made_up_tables.write(tmp_path_factory.mktemp("hand"), tables)


def test_area_profile(spark, data_dir):
    columns = ["rect_id", "n_points", "density", "mean_x", "mean_y", "top_category"]
    result_df = areas.area_profile(spark, data_dir).select(*columns)
    non_empty_areas = [(1, 4, 2.0, 1.125, 0.6255, "park"), (2, 1, 1.0, 2.0, 1.0, None)]
    assert_same_rows(
        result_df.collect(),
        [
            *non_empty_areas,
            (3, 0, 0.0, None, None, None),
            (4, 0, None, None, None, None),
        ],
    )


def test_area_hotspots(spark, data_dir):
    """The areas contain 4, 1, 0 and 0 points (mean 5/4, variance 43/16). Area 2 is adjacent to areas 1 and 3."""
    stddev = math.sqrt(43) / 4
    expected = [
        (1, 4, 2, 5, 2.5 / math.sqrt(4 / 3)),
        (2, 1, 3, 5, 1.25),
        (3, 0, 2, 1, -1.5 / math.sqrt(4 / 3)),
    ]
    expected = [
        (*fields, excess / stddev)
        for *fields, excess in [*expected, (4, 0, 1, 0, -1.25)]
    ]
    assert_same_rows(areas.area_hotspots(spark, data_dir).collect(), expected)


def test_zone_flow_matrix(spark, data_dir):
    expected = [(2, 1, 1, 2), (None, 1, 2, 3), (None, None, 1, 1), (None, 2, 1, 1)]
    assert_same_rows(areas.zone_flow_matrix(spark, data_dir).collect(), expected)


def test_pickup_kernel_density(spark, data_dir):
    """The only pickup within the city is at the centre of cell (50, 124), and each cell is 0.4 bandwidths wide."""
    actual = (
        demand.pickup_kernel_density(spark, data_dir).filter("density > 0").collect()
    )
    kernel_weights = {0: 1.0, 1: 0.84**2, 2: 0.68**2, 4: 0.36**2, 5: 0.2**2}
    offsets = [
        (i, j)
        for i in range(-2, 3)
        for j in range(-2, 3)
        if i * i + j * j in kernel_weights
    ]
    assert_same_rows(
        actual,
        [
            (50 + i, 124 + j, 120_000 / math.pi * kernel_weights[i * i + j * j])
            for i, j in offsets
        ],
    )


def test_cab_waits_by_zone(spark, data_dir):
    """The gaps are 3800.5, 10, -10 and 14,401 seconds. The first spans New York's spring DST transition."""
    expected = [(1, 1, 0, 2, 1905.25, 1905.25), (None, 0, 1, 0, None, None)]
    assert_same_rows(demand.cab_waits_by_zone(spark, data_dir).collect(), expected)


def test_category_colocation(spark, data_dir):
    assert_same_rows(
        neighbors.category_colocation(spark, data_dir).collect(),
        [("lake", "park", 1, 1, 2, 1, 0.5)],
    )
