"""Tests for the physical plan properties that performance on large inputs depends on."""

import re

import pytest

from tests.support import get_final_plan
from tilewright.queries.catalog import all_queries


@pytest.fixture
def plan_of(spark, data_root):
    return lambda name: get_final_plan(
        all_queries()[name].run(spark, str(data_root / "sf0.001"))
    )


def test_range_query_pushes_down_filters_without_shuffle(plan_of):
    plan = plan_of("range_query")
    assert (
        "GreaterThanOrEqual(x,32.99)" in plan
        and "LessThanOrEqual(y,-109.73)" in plan
        and "Exchange" not in plan
    )


def test_indexed_range_query_pushes_down_tile_filters(plan_of):
    [pushed_filters] = re.findall(
        r"PushedFilters: (.*), ReadSchema", plan_of("range_query_indexed")
    )
    assert "(tile_x," in pushed_filters and "(tile_y," in pushed_filters


def test_knn_search_avoids_global_sort(plan_of):
    plan = plan_of("knn_search")
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name", ["hotspots", "gi_star_scores", "local_autocorrelation", "hotspot_episodes"]
)
def test_scoring_scans_trips_once_with_column_pruning(plan_of, name):
    [scan] = re.findall(r"FileScan parquet \[([^]]*)\]", plan_of(name))
    assert re.findall(r"(\w+)#", scan) == ["pickup_ts", "pickup_lon", "pickup_lat"]


@pytest.mark.parametrize("name", ["join_pairs", "distance_join"])
def test_small_rect_table_is_broadcast_without_shuffle(plan_of, name):
    plan = plan_of(name)
    assert "BroadcastHashJoin" in plan and "partitioning" not in plan


def test_nearest_stand_demand_avoids_python_and_shuffles_only_aggregates(plan_of):
    plan = plan_of("nearest_stand_demand")
    assert not re.search("NestedLoop|Cartesian|Python|InArrow|InPandas", plan)
    shuffle_inputs = re.findall(r"Exchange \w+partitioning.*\n.*?(\w+)\(keys", plan)
    assert shuffle_inputs == ["HashAggregate"] * plan.count("partitioning")


@pytest.mark.parametrize(
    "name",
    [
        "join_pairs",
        "range_count_batch",
        "assign_area",
        "zone_flow_matrix",
        "hotspot_trips",
    ],
)
def test_joins_are_equi_joins_without_python_udfs(plan_of, name):
    assert not re.search("NestedLoop|Cartesian|Python|InArrow|InPandas", plan_of(name))


def test_sampling_limits_rows_per_tile_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("spatial_sample"))
