from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_passthrough_columns_unchanged,
    with_passthrough_columns,
    split_words,
)
from tests.support import make_df, collect_sorted
from tilewright.llm import queries
from tilewright.llm.mixing import (
    DataMixture,
    MixConfig,
    compute_capped_targets,
    draw_block_counts,
    permute_indexes,
)
from tilewright.llm.ranking import hash_fraction
from tilewright.llm.words import word_array

MIX_CONFIG = MixConfig(volume=1.2, block_tokens=16, n_shards=5)
WEIGHTS = {"a": 1, "b": 2, None: 9}


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus in which every word has the form ``<doc_id>.<position>``."""
    doc_specs = [
        (i, ["a", "a", "b", "b", None, "unweighted"][i % 6], 900 if i == 2 else i % 40)
        for i in range(120)
    ]
    rows = [
        (i, " ".join(f"{i}.{j}" for j in range(n_words)), None, source)
        for i, source, n_words in doc_specs
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


@pytest.fixture(scope="module")
def mix(corpus):
    return DataMixture(corpus, WEIGHTS, MIX_CONFIG)


@settings(deadline=None)
@given(st.integers(1, 300), st.integers(0, 2**64 - 1))
def test_permute_indexes_is_bijective_for_any_key(size, key):
    assert sorted(
        permute_indexes(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        )
    ) == list(range(size))


def test_permutations_are_uncorrelated_across_keys_and_with_input_order():
    first, second = (
        permute_indexes(np.arange(999), np.full(999, 999), np.full(999, key, np.uint64))
        for key in (1, 2)
    )
    assert np.abs(np.corrcoef([np.arange(999), first, second]) - np.eye(3)).max() < 0.1


def test_excess_from_capped_sources_is_redistributed():
    targets = compute_capped_targets(
        np.array([10, 40, 100, 50, 0]),
        np.array([5.0, 3, 1, 0, 1]),
        MixConfig(volume=1.0),
    )
    assert targets.tolist() == [20, 80, 100, 0, 0]
    assert compute_capped_targets(
        np.array([10, 90]), np.array([1.0, 0]), MixConfig(volume=1.0)
    ).tolist() == [20, 0]


def test_shard_block_counts_are_random_and_meet_quotas():
    counts = draw_block_counts(np.array([50_000, 0, 30_001, 20_000]), 100, seed=0)
    assert (
        counts.sum(axis=0).tolist() == [50_000, 0, 30_001, 20_000]
        and np.ptp(counts.sum(axis=1)) == 1
    )
    assert counts[:, 0].std() == pytest.approx(250**0.5, rel=0.3)


def test_blocks_are_full_contiguous_and_used_once_per_epoch(mix):
    blocks = defaultdict(list)
    token_use_counts = Counter()
    for span in mix.spans().collect():
        blocks[span.shard, span.slot] += [
            (span.offset + i, span.source, span.epoch) for i in range(span.length)
        ]
        token_use_counts.update(
            (span.doc_id, span.epoch, span.start + i) for i in range(span.length)
        )
    assert max(token_use_counts.values()) == 1 and {
        epoch for _, epoch, _ in token_use_counts
    } == {0, 1}
    assert all(slot == 0 or (shard, slot - 1) in blocks for shard, slot in blocks)
    assert all(
        sorted(block) == [(i, *block[0][1:]) for i in range(len(block))]
        for block in blocks.values()
    )
    assert (
        max(
            Counter(
                block[0][1:]
                for block in blocks.values()
                if len(block) != MIX_CONFIG.block_tokens
            ).values()
        )
        == 1
    )


@pytest.mark.parametrize("own_tokens", [False, True])
def test_blocks_contain_span_tokens_in_order(corpus, mix, own_tokens):
    expected = defaultdict(list)
    for shard, slot, _, source, _, doc_id, start, length in collect_sorted(mix.spans()):
        positions = range(start, start + length)
        expected[shard, slot, source] += (
            positions
            if own_tokens
            else [f"{doc_id}.{position}" for position in positions]
        )
    if own_tokens:
        mix = DataMixture(
            corpus,
            WEIGHTS,
            MIX_CONFIG,
            tokens=F.transform(word_array(F.col("text")), lambda _, position: position),
        )
    assert {row[:3]: row.tokens for row in mix.blocks().collect()} == expected


def test_mixed_document_words_match_spans(mix):
    expected = defaultdict(list)
    for doc_id, epoch, start, length in collect_sorted(
        mix.spans(), "doc_id", "epoch", "start", "length"
    ):
        expected[doc_id, epoch] += [
            f"{doc_id}.{position}" for position in range(start, start + length)
        ]
    actual = [
        (row[:2], row[2].split())
        for row in collect_sorted(mix.mixed_documents(), "doc_id", "epoch", "text")
    ]
    assert actual == list(expected.items())


@pytest.mark.usefixtures("as_if_huge")
def test_mix_is_independent_of_partitioning(corpus, mix):
    assert collect_sorted(
        DataMixture(corpus.repartition(3), WEIGHTS, MIX_CONFIG).spans()
    ) == collect_sorted(mix.spans())


def test_blocks_are_aligned_slices_of_concatenated_source_documents(corpus, mix):
    streams = defaultdict(list)
    block_size = MIX_CONFIG.block_tokens
    for row in corpus.orderBy(hash_fraction(MIX_CONFIG.seed, "doc_id")).collect():
        streams[row.source] += split_words(row.text)
    block_use_counts = Counter()
    for block in mix.blocks().collect():
        start = streams[block.source].index(block.tokens[0])
        assert (
            start % block_size == 0
            and block.tokens == streams[block.source][start : start + len(block.tokens)]
        )
        block_use_counts[block.source, start] += 1
    assert all(
        np.ptp(
            [
                block_use_counts[source, start]
                for start in range(0, len(stream), block_size)
            ]
        )
        <= 1
        for source, stream in streams.items()
    )


def test_edge_case_duplicate_and_null_id_rows_appear_once_per_epoch(spark):
    input_rows = [(i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)] * 2
    input_rows += [
        (None, "no id", None, None),
        (None, "none either", None, None),
        (3, "a shared id", None, None),
    ]
    mix = DataMixture(
        with_passthrough_columns(
            make_df(spark, DOCUMENTS_SCHEMA, input_rows), "size", "epoch"
        ),
        {None: 1},
        MixConfig(volume=9),
    )
    rows = mix.mixed_documents().collect()
    sizes = [(doc_id, len(split_words(text))) for doc_id, text, *_ in input_rows]
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        row[:2] for row in input_rows * 2 if split_words(row[1])
    )
    assert_passthrough_columns_unchanged(rows)
    total = sum(size for _, size in sizes)
    usage = collect_sorted(mix.usage(), "doc_id", "size", "source_size", "taken")
    assert Counter(usage) == Counter(
        (doc_id, size, total, 2 * size) for doc_id, size in sizes
    )


def test_empty_input_returns_empty_mix(spark):
    mix = DataMixture(make_df(spark, DOCUMENTS_SCHEMA, []), {})
    assert mix.usage().isEmpty() and mix.mixed_documents().isEmpty()


def test_raises_when_plan_exceeds_max_cells(corpus):
    with pytest.raises(ValueError, match="room for 3 sources"):
        DataMixture(corpus, WEIGHTS, MixConfig(n_shards=2, max_plan_cells=6))


def test_weights_cycle_in_code_point_order():
    assert queries.cycling_weights([None, "b", "é", "B"]) == {
        "B": 5,
        "b": 2,
        "é": 1,
        None: 5,
    }


def test_source_mix_meets_every_target(spark, sample_tables):
    input_rows = pq.read_table(f"{sample_tables}/documents.parquet").to_pylist()
    rows = queries.source_mix(spark, sample_tables).collect()
    sampled_token_counts = Counter()
    assert sorted(row[:2] for row in rows) == sorted(
        (row["doc_id"], len(split_words(row["text"]))) for row in input_rows
    )
    for row in rows:
        assert row.taken <= 2 * row.size and row.target <= 2 * row.source_size
        sampled_token_counts[row.source, row.target] += row.taken
    assert all(
        abs(total - target) <= 0.5
        for (_, target), total in sampled_token_counts.items()
    )
    assert sum(target for _, target in sampled_token_counts) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )
