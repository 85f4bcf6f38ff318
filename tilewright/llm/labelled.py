"""Bounded sampling of labelled documents for classifier training."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilewright.llm.columns import text_or_empty
from tilewright.llm.jaccard_join import JaccardJoin, SimilarityConfig
from tilewright.plans.joins import SizedFrame, skew_safe_join
from tilewright.plans.scratch import materialize
from tilewright.plans.windows import first_rows


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int,
    seed: int,
    extra_columns: Sequence[Column] = (),
) -> DataFrame:
    """Return a seeded random sample of at most ``max_rows`` labelled documents, independent of partitioning.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1, and rows with a null id, are ignored.
    Conflicting labels resolve to 1, and duplicate ids keep their first text in sort order. The result has ``lot`` (a
    random integer sort key), ``label``, the full ``text`` and the ``extra_columns``.
    """
    matched_labels = _clean_labels(labels).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled = (
        matched_labels.withColumn("lot", F.xxhash64(F.lit(seed), "doc_id"))
        .orderBy("lot")
        .limit(max_rows)
    )
    content = documents.select(
        "doc_id",
        F.struct(text_or_empty().alias("text"), *extra_columns).alias("content"),
    )
    joined = content.join(SizedFrame.at_most(sampled, max_rows).hinted(), "doc_id")
    return materialize(
        first_rows(joined, ["content"], ["doc_id"]).select("lot", "label", "content.*")
    )


def sample_deduplicated_documents(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int,
    seed: int,
    similarity: SimilarityConfig,
    max_pool_rows: int = 40_000,
) -> DataFrame:
    """Sample like ``sample_labelled_documents``, without over-representing duplicates. Adds ``family`` and ``weight``.

    Identical texts are deduplicated to one row with the majority label, or 1 on a tie. A label applies to every text
    with its id. The sample is drawn from a random pool of at most ``max_pool_rows`` such rows, which bounds all
    downstream work. Near-duplicates in the pool, as defined by ``similarity`` and ignoring case and punctuation, form a
    cluster with a random id, ``family``. Texts with the same cluster and label share the sampling probability of a
    single text, and the weights of those sampled sum to 1.
    """
    texts = documents.select("doc_id", text_or_empty().alias("text")).withColumn(
        "lot", F.xxhash64(F.lit(seed), "text")
    )
    labelled = skew_safe_join(
        texts.drop("text"), SizedFrame.store(_clean_labels(labels)), ["doc_id"]
    )
    distinct = labelled.groupBy("lot").agg(
        F.min("doc_id").alias("doc_id"), F.expr("int(avg(label) >= 0.5) AS label")
    )
    pool = SizedFrame.store(distinct.orderBy("lot").limit(max_pool_rows))
    pool_texts = materialize(
        first_rows(
            skew_safe_join(texts, pool, ["doc_id", "lot"]), ["text"], ["lot"]
        ).drop("doc_id")
    )
    normalised = pool_texts.select(
        "lot", F.regexp_replace(F.lower("text"), r"\p{Punct}", "")
    ).toDF("doc_id", "text")
    clusters = (
        JaccardJoin(normalised, similarity)
        .groups()
        .selectExpr("doc_id AS lot", "class_id AS family")
    )
    members = materialize(
        pool.rows.join(clusters, "lot").select("lot", "label", "family")
    )

    group_keys = ["family", "label"]
    group_sizes = SizedFrame.store(
        members.groupBy(*group_keys).count().filter("count > 1")
    )
    priority = (F.xxhash64("lot") / 2.0**64 + 0.5) * F.coalesce("count", F.lit(1))
    sampled = (
        skew_safe_join(members, group_sizes, group_keys, "left")
        .orderBy(priority, "lot")
        .limit(max_rows)
    )
    # Use decimals so that sums do not depend on aggregation order.
    weight = (1 / F.count("*").over(Window.partitionBy(*group_keys))).cast(
        "decimal(16, 15)"
    )
    weighted = SizedFrame.at_most(
        sampled.select("lot", *group_keys, weight.alias("weight")), max_rows
    )
    return materialize(pool_texts.drop("label").join(weighted.hinted(), "lot"))


def collect_up_to_bytes(sample: DataFrame, max_bytes: int) -> pa.Table:
    """Collect sampled documents to the driver in ``lot`` order, up to ``max_bytes`` of text in total."""
    sample = sample.filter(F.octet_length("text") <= max_bytes)
    sizes = (
        sample.select("lot", F.octet_length("text").alias("size"))
        .toArrow()
        .sort_by("lot")
    )
    n_within_limit = np.searchsorted(
        np.cumsum(sizes["size"].to_numpy(), dtype=np.int64), max_bytes, side="right"
    )
    if n_within_limit < len(sizes):
        sample = sample.filter(F.col("lot") < sizes["lot"][n_within_limit].as_py())
    return sample.toArrow().sort_by("lot")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 * (1 + np.tanh(logits / 2))


def _clean_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
