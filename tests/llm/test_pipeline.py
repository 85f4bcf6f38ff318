"""The test corpus, including its low-quality documents, is synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_passthrough_columns_unchanged,
    prose,
    with_passthrough_columns,
    split_words,
)
from tests.support import make_df
from tilewright.plans.scratch import materialize

CLEAN = range(60)
SPAM = range(100, 130)
SHOUTED = range(200, 202)
COPIES = range(300, 304)


def write_corpus_tables(spark, output_dir, rows, labels):
    documents = make_df(spark, DOCUMENTS_SCHEMA, rows).selectExpr(
        "*", "CAST(length(text) AS bigint) AS n_chars"
    )
    with_passthrough_columns(documents, "score", "kept", "epoch").write.parquet(
        f"{output_dir}/documents.parquet"
    )
    make_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


@pytest.fixture
def data_dir(spark, tmp_path):
    texts = {i: prose(i, 50_000 if i == 9 else 120) for i in CLEAN}
    texts |= {
        i: prose(i) + " win a prize free click here now cheap pills casino bonus offer"
        for i in SPAM
    }
    texts |= {i: prose(i).upper() for i in SHOUTED}
    texts |= {i: prose(i % 2) + " more" * (i > 301) for i in COPIES}
    rows = [
        (i, text, None, ["a", None][i % 2])
        for i, text in [*texts.items(), *enumerate(EDGE_CASE_TEXTS, 400)]
    ]
    labels = [(i, int(i in CLEAN)) for i in [*CLEAN, *SPAM]]
    return write_corpus_tables(
        spark, tmp_path, [*rows, rows[5], (None, prose(6), None, None)], labels
    )


def test_each_stage_produces_expected_output(spark, data_dir, yardstick):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        input_df = docs
        docs = materialize(stage(spark, docs, data_dir))
        assert (
            docs.dtypes[: len(input_df.columns)] == input_df.dtypes
            or stage is corpus_pipeline.encode_tokens
        )
        results.append(docs.collect())
    rule_filtered, classified, deduplicated, mixed, encoded = (
        Counter(row.doc_id for row in rows) for rows in results
    )
    assert rule_filtered == Counter([*CLEAN, *SPAM, *COPIES, 5, None])
    assert classified == Counter([*CLEAN, *COPIES, 5, None])
    assert deduplicated == Counter(CLEAN)
    assert mixed == encoded and set(mixed) <= set(CLEAN) and max(mixed.values()) == 2

    n_words_before = sum(len(split_words(row.text)) for row in results[2])
    n_words_after = sum(len(split_words(row.text)) for row in results[3])
    assert n_words_after == pytest.approx(1.5 * n_words_before, abs=1) and all(
        row.n_chars == len(row.text) for row in results[3]
    )
    assert Counter(yardstick.decode(row.token_ids) for row in results[4]) == Counter(
        row.text for row in results[3]
    )
    assert_passthrough_columns_unchanged(results[3])
    assert [len(rows[0]) - len(results[0][0]) for rows in results[:4]] == [
        0,
        0,
        0,
        len(corpus_pipeline.SHARD_POSITION_COLUMNS),
    ]
    positions = [
        {(row.shard, row.slot, row.offset): row.doc_id for row in rows}
        for rows in results[3:]
    ]
    assert (
        positions[0] == positions[1]
        and len(positions[0]) == mixed.total()
        and len({shard for shard, *_ in positions[0]}) > 1
    )


NON_BLANK_TEXTS = [text for text in EDGE_CASE_TEXTS if split_words(text)]


@pytest.mark.parametrize(
    "name", ["quality_classifier", "near_duplicates", "source_mix", "byte_bpe"]
)
def test_downstream_stages_handle_edge_cases_in_isolation(
    spark, tmp_path, yardstick, name
):
    """Each text appears twice: once with a shared doc_id and once with a null doc_id."""
    data_dir = write_corpus_tables(
        spark,
        tmp_path,
        [(i, text, None, None) for text in EDGE_CASE_TEXTS for i in (7, None)],
        [],
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir).collect()
    if name == "byte_bpe":
        assert Counter(yardstick.decode(row.token_ids) for row in rows) == Counter(
            text or "" for text in EDGE_CASE_TEXTS * 2
        )
        return
    assert_passthrough_columns_unchanged(rows)
    if name == "source_mix":
        assert sum(len(split_words(row.text)) for row in rows) == 3 * len(
            split_words(" ".join(NON_BLANK_TEXTS))
        )
    else:
        dropped = Counter(NON_BLANK_TEXTS if name == "near_duplicates" else [])
        assert (
            Counter(row.text for row in rows) == Counter(EDGE_CASE_TEXTS * 2) - dropped
        )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus_tables(spark, tmp_path, [], []))
        .select("token_ids")
        .isEmpty()
    )
