"""Tests for checkpointing, broadcast size checks, salted joins and window helpers."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import get_final_plan, make_df, collect_sorted, settings
from tilewright.plans import scratch
from tilewright.plans.expressions import with_count_at_or_below
from tilewright.plans.joins import (
    BROADCAST_BYTES_SETTING,
    SizedFrame,
    salted_join,
    skew_safe_join,
)
from tilewright.plans.windows import top_rows, with_previous_row, with_running_total


def make_session_stub(master, configured_dir):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return (
        SimpleNamespace(
            sparkContext=context, conf={scratch.SHARED_FOLDER_SETTING: configured_dir}
        ),
        checkpoint_dirs,
    )


def test_cluster_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = make_session_stub("yarn", "hdfs:///shared")
    assert [scratch.shared_folder(session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(make_session_stub("yarn", None)[0])


def test_materialize_collects_aggregate_metrics(spark):
    materialized_df, metrics = scratch.materialize_with_metrics(
        spark.range(10).repartition(3), total=F.sum("id")
    )
    assert metrics == {"total": 45} and materialized_df.count() == 10


def test_broadcast_threshold_accounts_for_row_width(spark):
    left_df = spark.range(10)
    narrow_df = spark.range(10).withColumn("text", F.lit("a"))
    wide_df = narrow_df.withColumn("text", F.repeat("text", 1000))
    with settings(spark, {BROADCAST_BYTES_SETTING: "5000"}):
        assert "BroadcastHashJoin" in get_final_plan(
            skew_safe_join(left_df, SizedFrame.measure(narrow_df), ["id"])
        )
        assert "SortMergeJoin" in get_final_plan(
            skew_safe_join(left_df, SizedFrame.measure(wide_df), ["id"])
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    rng = random.Random(1)
    left_rows = [
        (rng.choice([0, 0, 1, None, rng.randrange(40)]), i % 7) for i in range(200)
    ]
    left_df = make_df(spark, "key bigint, a bigint", left_rows)
    right_df = make_df(
        spark,
        "key bigint, b bigint",
        [(rng.choice([0, 2, None, rng.randrange(20)]), i) for i in range(60)],
    )
    assert collect_sorted(
        salted_join(left_df, right_df, ["key"], how, sample_fraction=1.0)
    ) == collect_sorted(left_df.join(right_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark):
    left_df = spark.range(0, 90_000, 1, 64).selectExpr("IF(id % 3 = 0, 0, id) AS key")
    joined_df = salted_join(left_df, spark.range(90_000).toDF("key"), ["key"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 90_000 / 4


@pytest.mark.parametrize("key", ["id", "IF(id % 3 = 0, 0, id)"])
def test_salted_join_can_exceed_session_shuffle_partitions(spark, key):
    left_df = spark.range(90_000).selectExpr("id", f"{key} AS key")
    joined_df = salted_join(left_df, spark.range(90_000).toDF("key"), ["key"], width=30)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 90_000
        and len(partition_sizes) == 30
        and max(partition_sizes) < 90_000 / 12
    )


@pytest.mark.parametrize("k", [0, 2, 1500])
def test_top_rows_per_group(spark, k):
    df = spark.range(4000).selectExpr("id", "id < 3 AS small")
    expected = [(i, i < 3, i + 1 if i < 3 else i - 2) for i in range(4000)]
    assert collect_sorted(top_rows(df, ["id"], k, by=["small"])) == [
        row for row in expected if row[2] <= k
    ]


def test_running_total_across_range_buckets(spark):
    df = spark.range(20).selectExpr("id * 30000 AS position", "id AS value")
    totals = collect_sorted(
        with_running_total(df, "position", "value", "total"), "value", "total"
    )
    assert totals == [(i, i * (i + 1) // 2) for i in range(20)]


@pytest.mark.parametrize("rows_per_task", [10, 1000])
def test_previous_row_for_key_spanning_many_partitions(spark, rows_per_task):
    sized_frame = SizedFrame.store(
        spark.range(300).selectExpr(
            "IF(id BETWEEN 50 AND 249, 50, id DIV 5 * 5) AS key", "id"
        )
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        lagged = collect_sorted(
            with_previous_row(sized_frame, "key", ["id"], ["id"], rows_per_task),
            "id",
            "key",
            "previous.id",
        )
    assert [(i, previous) for i, _, previous in lagged] == [
        (i, None if i == key else i - 1) for i, key, _ in lagged
    ]
    assert len(lagged) == 300


@pytest.mark.parametrize("items", [[3], [1, 3, 3, 3], [0, 1, 2, 2, 4, 5, 6]])
def test_binary_search(spark, items):
    df = spark.range(-1, 8).withColumn("items", F.lit(items))
    counts = collect_sorted(
        with_count_at_or_below(df, "items", len(items), n="id"), "id", "n"
    )
    assert counts == [
        (value, sum(item <= value for item in items)) for value in range(-1, 8)
    ]
