import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_passthrough_columns_unchanged,
    with_passthrough_columns,
)
from tests.support import get_final_plan, make_df, collect_sorted
from tilewright.llm import queries
from tilewright.llm.columns import group_key
from tilewright.llm.ranking import hash_fraction
from tilewright.llm.sharding import assign_shards, write_shards


@pytest.fixture(scope="module")
def skewed(spark):
    source = "CASE WHEN id < 1000 THEN 'hot' WHEN id >= 1300 THEN CAST(IF(id < 2600, id % 7, id) AS string) END"
    return spark.range(3001).selectExpr("id AS doc_id", f"{source} AS source")


def assert_shards_balanced_and_contiguous(rows, n_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shards_are_stratified_by_source(skewed):
    rows = assign_shards(skewed, 7).collect()
    assert_shards_balanced_and_contiguous(rows, 7)
    source_shard_counts = Counter((row.source, row.shard) for row in rows)
    for source, total in Counter(row.source for row in rows).items():
        assert all(
            abs(source_shard_counts[source, shard] - total / 7) <= 1 + total / 100
            for shard in range(7)
        )
    singleton_counts = Counter(row.shard for row in rows if row.doc_id >= 2600)
    assert max(singleton_counts.values()) < 2 * min(singleton_counts.values())


@pytest.mark.usefixtures("as_if_huge")
def test_order_depends_on_seed_not_partitioning(skewed):
    baseline = collect_sorted(assign_shards(skewed, 7))
    assert (
        baseline
        == collect_sorted(assign_shards(skewed.repartition(5), 7))
        != collect_sorted(assign_shards(skewed, 7, seed=1))
    )


def test_full_rows_are_shuffled_once(skewed):
    assert get_final_plan(assign_shards(skewed, 7)).count("- Exchange") == 1


def test_shard_files_are_sorted_by_slot(skewed, tmp_path):
    write_shards(skewed, str(tmp_path / "out"), 2)
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    assert len(files) > 1
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(1500))


def test_shards_match_reference_interleaving(skewed):
    key = group_key("source", "doc_id")
    stratum = group_key("source")
    by_source = defaultdict(list)
    hashed_df = skewed.select(
        "source", hash_fraction(0, key), hash_fraction(0, stratum), "doc_id"
    )
    for source, *row in sorted(hashed_df.collect(), key=lambda row: row[1]):
        by_source[source].append(row)
    ranked = (
        ((rank + row[1]) / len(source_rows), row[2])
        for source_rows in by_source.values()
        for rank, row in enumerate(source_rows)
    )
    shards = defaultdict(list)
    for position, (_, doc_id) in enumerate(sorted(ranked)):
        shards[position * 7 // 3001].append(doc_id)
    expected = [
        (doc_id, shard, slot)
        for shard, doc_ids in shards.items()
        for slot, doc_id in enumerate(doc_ids)
    ]
    assert collect_sorted(
        assign_shards(skewed, 7), "doc_id", "shard", "slot"
    ) == sorted(expected)


def test_edge_case_duplicate_and_null_id_rows_get_unique_slots(spark, tmp_path):
    input_rows = [(i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "no id", None, "a")
    ] * 30
    input_rows += [
        (doc_id, str(i), None, "a") for doc_id in (None, 3) for i in range(40)
    ] + input_rows[:1] * 20
    input_df = with_passthrough_columns(
        make_df(spark, DOCUMENTS_SCHEMA, input_rows), "Shard", "slot"
    )
    rows = write_shards(input_df, str(tmp_path / "[1]"), 24).collect()
    assert Counter(row[:4] for row in rows) == Counter(input_rows)
    assert_shards_balanced_and_contiguous(rows, 24)
    assert_passthrough_columns_unchanged(rows)


def test_empty_corpus_produces_empty_shards(spark, tmp_path):
    assert (
        write_shards(make_df(spark, DOCUMENTS_SCHEMA, []), str(tmp_path / "out"), 3)
        .select("shard", "slot")
        .isEmpty()
    )


def test_document_shards_preserve_all_texts(spark, sample_tables):
    input_rows = pq.read_table(f"{sample_tables}/documents.parquet").to_pylist()
    rows = queries.document_shards(spark, sample_tables).collect()
    expected = [
        (row["doc_id"], len(data) + 8, zlib.crc32(data))
        for row in input_rows
        for data in [row["text"].encode()]
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert_shards_balanced_and_contiguous(rows, queries.N_SHARDS)
