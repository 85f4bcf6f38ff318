"""Test SimHash and its Hamming join against reference fingerprints and a brute-force all-pairs comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passthrough_columns_unchanged,
    make_documents,
    prose,
    with_passthrough_columns,
    split_words,
)
from tests.support import assert_same_rows, make_df
from tilewright.llm import queries
from tilewright.llm.hamming_join import (
    HammingConfig,
    BitPartitioning,
    allocate_thresholds,
    choose_part_count,
    find_hamming_pairs,
)
from tilewright.llm.simhash import SimHashJoin, drop_near_duplicates, with_fingerprints


def reference_fingerprint(text, shingle_words):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - shingle_words + 1, bool(words)))
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), 42)
            for i in starts
        ],
        np.uint64,
    )
    unsigned = sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )
    return unsigned - (unsigned >> 63 << 64)


def brute_force_pairs(values, max_distance):
    values = np.unique(values)
    distances = np.bitwise_count((values[:, None] ^ values).view(np.uint64))
    return [
        (values[i], values[j], distances[i, j])
        for i, j in zip(*np.nonzero(np.triu(distances <= max_distance, 1)))
    ]


def brute_force_components(rows, shingle_words, max_distance):
    fingerprints = [
        (doc_id, reference_fingerprint(text, shingle_words)) for doc_id, text in rows
    ]
    components = {value: {value} for _, value in fingerprints}
    for a, b, _ in brute_force_pairs(list(components), max_distance):
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    for doc_id, value in fingerprints:
        yield doc_id, value, min(
            (
                i
                for i, other in fingerprints
                if other in components[value] and i is not None
            ),
            default=None,
        )


def make_clustered_fingerprints(seed=0):
    """Generate random fingerprints with neighbours at Hamming distances 1-5, plus one dense cluster."""
    rng = random.Random(seed)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(200))]
    values = {
        flip_random_bits(centre, n_bits) for centre in centres for n_bits in range(6)
    }
    values |= {flip_random_bits(centres[-1], rng.randrange(5)) for _ in range(1000)}
    return np.array(sorted(values), np.uint64).view(np.int64)


def make_fingerprint_df(spark, values):
    return spark.createDataFrame(pa.table({"fingerprint": values}))


@pytest.mark.parametrize("shingle_words", [1, 3, 5])
def test_fingerprints_match_reference(spark, shingle_words):
    texts = [
        *EDGE_CASE_TEXTS,
        "Two WORDS",
        "ÉCOLE A b c",
        "a b a b a b a",
        prose(1),
        prose(2, 200_000),
        prose(1),
    ]
    rows = with_fingerprints(
        with_passthrough_columns(make_documents(spark, texts), "fingerprint"),
        shingle_words,
    ).collect()
    assert_passthrough_columns_unchanged(rows)
    assert [row.fingerprint for row in rows] == [
        reference_fingerprint(row.text, shingle_words) for row in rows
    ]


@pytest.mark.parametrize(
    "hamming",
    [
        HammingConfig(),
        HammingConfig(0),
        HammingConfig(2, n_parts=2),
        HammingConfig(2, probe_cost=0, bucket_rows=8),
        HammingConfig(4, bucket_rows=50),
    ],
    ids=str,
)
def test_pairs_match_brute_force(spark, hamming):
    values = make_clustered_fingerprints()
    pairs = find_hamming_pairs(make_fingerprint_df(spark, values), hamming).collect()
    assert sorted(map(tuple, pairs)) == brute_force_pairs(values, hamming.max_distance)


def test_correlated_bits_are_grouped_and_not_probed_for_common_values(spark):
    random_bits = np.random.default_rng(0).integers(-(2**63), 2**63, 6000)
    correlated_bits = list(range(0, 64, 3))
    is_common = np.arange(6000) < 3000
    values = np.where(
        is_common,
        random_bits & sum(1 << bit for bit in range(64) if bit not in correlated_bits),
        random_bits,
    )
    partitioning = BitPartitioning.fit(
        make_fingerprint_df(spark, values), HammingConfig()
    )
    thresholds = partitioning.thresholds(values)
    assert (
        sorted(partitioning.parts[0]) == correlated_bits
        and (thresholds.sum(axis=0) == 0).all()
    )
    assert (thresholds[0, is_common] == -1).all() and (
        thresholds[:, ~is_common] == 0
    ).all()


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(0).random((4, 4, 50)).cumsum(axis=1)
    thresholds, totals = allocate_thresholds(costs)
    valid_allocations = [
        allocation
        for allocation in itertools.product(range(-1, 4), repeat=4)
        if sum(allocation) == 0
    ]
    for row in range(50):
        allocation_costs = {
            allocation: sum(
                costs[part, t, row] for part, t in enumerate(allocation) if t >= 0
            )
            for allocation in valid_allocations
        }
        assert (
            allocation_costs[tuple(thresholds[:, row])]
            == pytest.approx(totals[row])
            == min(allocation_costs.values())
        )


def test_large_corpus_uses_fewer_parts():
    assert [
        choose_part_count(n_rows, HammingConfig()) for n_rows in (10**5, 10**11)
    ] == [3, 2]


@pytest.mark.usefixtures("as_if_huge")
def test_components_match_brute_force_on_edge_cases(spark):
    original = prose(1, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(30)),
        *[original] * 40,
        *(f"{original} {prose(i, 2)}" for i in range(60)),
    ]
    rows = [
        *enumerate(texts),
        (12, texts[12]),
        (13, prose(99)),
        (None, original.upper()),
        (None, prose(98)),
    ]
    input_df = with_passthrough_columns(
        make_df(spark, "doc_id bigint, text string", rows),
        "fingerprint",
        "component_id",
    )
    join = SimHashJoin(input_df, hamming=HammingConfig(bucket_rows=4))
    assert join.pairs().count() > 10
    assert_same_rows(join.components().collect(), brute_force_components(rows, 5, 2))


def test_deduplication_keeps_one_full_row_per_component(spark):
    original = prose(1, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(2, 200_000),
        *[original] * 9,
        *(f"{original} {prose(i, 2)}" for i in range(20)),
    ]
    representatives = [
        (doc_id, texts[doc_id])
        for doc_id, _, component_id in brute_force_components(enumerate(texts), 5, 2)
        if doc_id == component_id
    ]
    duplicates = [(10, original), (None, original.replace("a", "A"))]
    singletons = [(10, prose(3)), (None, prose(4))]
    input_df = make_df(
        spark,
        "doc_id bigint, text string",
        [*enumerate(texts), *duplicates, *singletons],
    )
    deduplicated = drop_near_duplicates(
        with_passthrough_columns(input_df, "fingerprint", "component_id")
    ).collect()
    assert_passthrough_columns_unchanged(deduplicated)
    assert_same_rows([row[:2] for row in deduplicated], representatives + singletons)
    assert len(representatives) < 20 and {row.fingerprint for row in deduplicated} == {
        "fingerprint"
    }


def test_empty_input_returns_no_rows(spark):
    assert not SimHashJoin(make_documents(spark, [])).components().collect()
    assert not drop_near_duplicates(make_documents(spark, [])).collect()


def test_fingerprint_components_query_matches_brute_force(spark, sample_tables):
    table = pq.read_table(f"{sample_tables}/documents.parquet").to_pydict()
    expected = brute_force_components(zip(table["doc_id"], table["text"]), 3, 2)
    result_df = queries.fingerprint_components(spark, sample_tables)
    assert result_df.dtypes == [
        ("doc_id", "bigint"),
        ("fingerprint", "string"),
        ("component_id", "bigint"),
    ]
    assert_same_rows(
        result_df.collect(),
        [
            (doc_id, f"{value % 2**64:016x}", component_id)
            for doc_id, value, component_id in expected
        ],
    )
