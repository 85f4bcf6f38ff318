import math
import random
import re
from collections import Counter
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import with_passthrough_columns
from tests.support import get_final_plan, collect_sorted
from tilewright.llm import queries
from tilewright.llm import top_k_search as search_module
from tilewright.llm.top_k_search import quantized_vectors, search_segment, top_k_search

VECTORS_SCHEMA = "id bigint, terms array<bigint>, weights array<bigint>"


def make_vector_table(vectors):
    list_type = pa.list_(pa.int64())
    schema = pa.schema({"id": pa.int64(), "terms": list_type, "weights": list_type})
    return pa.Table.from_pylist(
        [dict(zip(schema.names, vector)) for vector in vectors], schema
    )


def brute_force_top_k(query_vectors, doc_vectors, k, exclude_own_id=False):
    for query_id, query_terms, query_weights in sorted(query_vectors):
        weight_by_term = Counter()
        for term, weight in zip(query_terms, query_weights):
            weight_by_term[term] += weight
        scores = [
            (-sum(weight_by_term[t] * w for t, w in zip(terms, weights)), doc_id)
            for doc_id, terms, weights in doc_vectors
        ]
        ranked = sorted(
            pair for pair in scores if not (exclude_own_id and pair[1] == query_id)
        )
        yield from (
            (query_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(ranked[:k], 1)
        )


def numbered(postings):
    return [
        (i - 3, [term for term, _ in entries], [weight for _, weight in entries])
        for i, entries in enumerate(postings)
    ]


small_vectors = st.lists(
    st.lists(st.tuples(st.integers(-2, 5), st.integers(-3, 3)), max_size=4), max_size=25
)


@settings(deadline=None)
@given(
    small_vectors.map(numbered),
    small_vectors.map(numbered),
    st.integers(1, 6),
    st.integers(1, 5),
    st.booleans(),
)
def test_pruning_preserves_top_k_and_tie_breaking(
    query_vectors, doc_vectors, k, block_size, exclude_own_id
):
    hits = search_segment(
        make_vector_table(query_vectors),
        make_vector_table(doc_vectors[::-1]),
        k,
        exclude_own_id,
        block_size,
    ).to_pylist()
    expected = [
        (query_id, doc_id, score)
        for query_id, _, doc_id, score in brute_force_top_k(
            query_vectors, doc_vectors, k, exclude_own_id
        )
    ]
    assert sorted((hit["query_id"], hit["id"], hit["score"]) for hit in hits) == sorted(
        expected
    )


def test_single_topic_query_prunes_most_blocks():
    doc_vectors = [(i, [i // 100, 1000], [5 + i % 7, 1]) for i in range(3200)]
    hits = search_segment(
        make_vector_table([(0, [17, 1000], [3, 1])]),
        make_vector_table(doc_vectors),
        5,
        False,
        block_size=32,
    )
    assert len(hits) == 5 and hits["blocks_scored"][0].as_py() == 4


def test_scores_beyond_double_precision_are_exact_or_raise_overflow():
    doc_vectors = make_vector_table([(1, [0], [2**31 + 1])])
    [hit] = search_segment(
        make_vector_table([(0, [0], [2**30 + 1])]), doc_vectors, 1, False, 8
    ).to_pylist()
    assert hit["score"] == 2**61 + 3 * 2**30 + 1
    with pytest.raises(OverflowError):
        search_segment(make_vector_table([(0, [0], [2**40])]), doc_vectors, 1, False, 8)


def test_multiple_segments_and_query_groups_with_invalid_rows(spark):
    rng = random.Random(0)
    valid_rows = [
        (i, rng.sample(range(12), 4), rng.choices(range(-2, 3), k=4))
        for i in range(120)
    ] + [(120, [], [])]
    invalid_rows = [
        (None, [1], [9]),
        (200, None, [9]),
        (201, [1], [None]),
        (202, [1, 2], [9]),
    ]
    valid_rows += [valid_rows[5], (6, [99], [9])]
    vectors_df = with_passthrough_columns(
        spark.createDataFrame(
            make_vector_table(valid_rows + invalid_rows), VECTORS_SCHEMA
        ),
        "part",
        "tile",
        "score",
    )
    result_df = top_k_search(
        vectors_df,
        vectors_df,
        3,
        exclude_own_id=True,
        block_size=4,
        postings_per_task=300,
    )
    assert collect_sorted(result_df) == sorted(
        brute_force_top_k(valid_rows, valid_rows, 3, exclude_own_id=True)
    )


def test_single_topic_queries_prune_unrelated_segments(spark):
    doc_vectors = [(i, [i // 100, 1000], [5 + i % 7, 1]) for i in range(3200)]
    query_vectors = [(topic, [topic, 1000], [3, 1]) for topic in range(32)]
    with mock.patch.object(
        search_module, "_in_tiles", wraps=search_module._in_tiles
    ) as in_tiles_spy:
        input_dfs = (
            spark.createDataFrame(make_vector_table(vectors), VECTORS_SCHEMA)
            for vectors in (query_vectors, doc_vectors)
        )
        result_df = top_k_search(*input_dfs, 5, postings_per_task=480)
    assert collect_sorted(result_df) == list(
        brute_force_top_k(query_vectors, doc_vectors, 5)
    )
    n_first_pass_probes, n_second_pass_probes = (
        call.args[0].count() for call in in_tiles_spy.call_args_list
    )
    assert n_first_pass_probes == 32 and n_second_pass_probes < 20
    assert set(
        re.findall(
            r"hashpartitioning\(segment#\w+, group#\w+, (\d+)\)",
            get_final_plan(result_df),
        )
    ) == {"8"}


def test_empty_queries_or_documents_return_no_hits(spark):
    vectors_df = spark.createDataFrame(
        make_vector_table([(1, [1], [1])]), VECTORS_SCHEMA
    )
    assert (
        top_k_search(vectors_df, vectors_df.limit(0), 2)
        .union(top_k_search(vectors_df.limit(0), vectors_df, 2))
        .isEmpty()
    )


def test_quantization_drops_vectors_with_null_or_non_finite_components(spark):
    vectors = [[0.5, -0.01], None, [None, 1.0], [math.nan], [-math.inf], []]
    vectors_df = spark.createDataFrame(
        pa.table({"i": range(len(vectors)), "v": vectors})
    )
    assert collect_sorted(quantized_vectors(vectors_df, "i", "v", 64)) == [
        (0, [0, 1], [32, -1]),
        (5, [], []),
    ]


def test_best_matches_query_matches_reference_sql(spark, sample_tables):
    connection = duckdb.connect()
    connection.execute(
        "CREATE TABLE embeddings AS FROM read_parquet(?)",
        [f"{sample_tables}/embeddings.parquet"],
    )
    result_df = queries.best_matches(spark, sample_tables)
    assert (
        result_df.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:bigint>"
    )
    assert collect_sorted(result_df) == sorted(
        connection.sql(queries.BEST_MATCHES_SQL).fetchall()
    )
