"""Check that every query with a reference SQL definition returns the same schema and rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, database
from tilewright.queries.catalog import all_queries

QUERIES = all_queries()
STREAMING_QUERY_NAMES = [name for name in QUERIES if name.startswith("stream_")]
BATCH_QUERY_NAMES = [
    name
    for name, query in QUERIES.items()
    if query.sql and name not in STREAMING_QUERY_NAMES
]
# Ties in great-circle distance may be broken arbitrarily, so the selected point is not compared.
IGNORED_COLUMNS = {"knn_join_great_circle": {"point_id"}}
SPARK_TYPES = {
    "BOOLEAN": "boolean",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "BIGINT[]": "array<bigint>",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def run(spark, name, data_dir):
    result_df = QUERIES[name].run(spark, data_dir)
    return result_df.dtypes, result_df.collect()


def assert_matches_sql(name, data_dir, dtypes, rows):
    expected = database(data_dir).sql(QUERIES[name].sql)
    assert dtypes == [
        (column, SPARK_TYPES.get(str(sql_type)))
        for column, sql_type in zip(expected.columns, expected.types)
    ]
    compared_columns = [
        column
        for column in expected.columns
        if column not in IGNORED_COLUMNS.get(name, ())
    ]
    assert_same_rows(
        ([row[column] for column in compared_columns] for row in rows),
        expected.select(*compared_columns).fetchall(),
    )


@pytest.fixture(
    scope="module", params=["sample_tables", "awkward_tables", "empty_tables"]
)
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def batch_results(request, spark, data_dir):
    """Run the selected queries concurrently, since a single query on these small tables leaves most cores idle."""
    tests = (
        item for item in request.session.items if "batch_results" in item.fixturenames
    )
    selected_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run, spark, name, data_dir) for name in selected_names
        }


@pytest.mark.parametrize("name", BATCH_QUERY_NAMES)
def test_batch_query(batch_results, data_dir, name):
    assert_matches_sql(name, data_dir, *batch_results[name].result())


@pytest.mark.parametrize("name", STREAMING_QUERY_NAMES)
def test_streaming_query(spark, data_dir, name):
    assert_matches_sql(name, data_dir, *run(spark, name, data_dir))


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "name",
    [
        "join_pairs",
        "join_balanced_grid",
        "range_count_batch",
        "area_overlap_components",
        "zone_flow_matrix",
        "knn_join",
        "knn_join_great_circle",
        "nearest_other_point",
        "nearest_area",
        "point_neighbor_counts",
        "point_density_clusters",
        "point_index_upsert",
        "join_grouped",
        "join_equal_grid_indexed",
        "category_colocation",
        "postal_code_coverage",
        "postal_code_outlines",
        "idle_cabs_at_pickups",
        "cell_peak_loads",
        "spatial_skyline",
    ],
)
def test_query_with_large_input_plan(spark, awkward_tables, name):
    assert_matches_sql(name, awkward_tables, *run(spark, name, awkward_tables))
