"""Exact top-k search by inner product, with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Documents are split into blocks of consecutive ids. Each block has its own forward index, and its per-term minimum and
maximum weights bound the score of any document in it. A query scans blocks in descending order of upper bound, and
stops when the next bound is below its k-th score.

The Spark job applies the same pruning to *segments* of many blocks. A join on terms computes an upper bound for every
query-segment pair. Each query first searches the segment with the highest bound. Its k-th score then becomes the
threshold for a second pass, which skips segments and documents that cannot reach it.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tilewright.llm.arrays import list_array_to_buffers, list_sums, lengths_to_offsets
from tilewright.plans.joins import SizedFrame, shuffle_partition_count, skew_safe_join
from tilewright.plans.scratch import materialize, materialize_with_metrics
from tilewright.plans.windows import first_rows, top_rows, with_ordered_running_totals

BLOCK_SIZE = 32
POSTINGS_PER_TASK = 1 << 19
# Queries are searched in chunks whose weight, bound and result matrices each have at most this many cells.
_CELLS = 1 << 21
_NO_SCORE = np.iinfo(np.int64).min
_HITS = "query_id bigint, id bigint, score bigint, blocks_scored bigint, number bigint"


class ForwardIndexBlock(NamedTuple):
    """Forward index for a block of documents: the ``terms`` they contain and a term-by-document weight matrix."""

    ids: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's score upper bound in this block. Negative query weights use the term's minimum weight."""
        query_weights = queries[:, self.terms]
        return np.maximum(query_weights, 0) @ self.weights.max(axis=1) + np.minimum(
            query_weights, 0
        ) @ self.weights.min(axis=1)


def quantized_vectors(
    df: DataFrame, id_column: str, vector_column: str, scale: float
) -> DataFrame:
    """Quantize dense vectors to ``id``, ``terms`` and ``weights``.

    Component i becomes term i with weight ``floor(scale * x)``. Null vectors and vectors with a null, NaN or infinite
    component are dropped.
    """
    vector = F.col(vector_column).cast("array<double>")
    return df.filter(F.forall(vector, lambda x: F.abs(x) < math.inf)).select(
        F.col(id_column).alias("id"),
        F.transform(vector, lambda _, position: position).alias("terms"),
        F.transform(vector, lambda x: F.floor(x * scale)).alias("weights"),
    )


def top_k_search(
    queries: DataFrame,
    documents: DataFrame,
    k: int,
    exclude_own_id: bool = False,
    block_size: int = BLOCK_SIZE,
    postings_per_task: int = POSTINGS_PER_TASK,
) -> DataFrame:
    """Return up to ``k`` top-scoring documents per query as ``query_id``, ``rank``, ``id`` and ``score``.

    Both inputs are sparse vectors with an integer ``id`` and integer arrays ``terms`` and ``weights``. Weights may be
    negative and are summed for duplicate terms. An empty vector scores 0. Ties go to the lower id. Rows with nulls or
    mismatched array lengths are dropped. Rows that share an id are treated as separate queries or documents. Other
    columns are ignored, and the result is empty if either input is. Fails if a score could overflow 63 bits.
    """
    if min(k, block_size, postings_per_task) < 1:
        raise ValueError("k, block_size and postings_per_task must be positive")
    # Add k to each query's load to account for the space its results need.
    numbered_queries, _ = _with_cumulative_postings(queries, k)
    numbered_docs, n_postings = _with_cumulative_postings(documents, 1)
    segments = numbered_docs.withColumn(
        "segment", F.expr(f"(number - 1) DIV {postings_per_task}")
    )
    bounds = materialize(
        _segment_bounds(
            numbered_queries, segments, math.ceil(n_postings / postings_per_task)
        )
    )

    def search(pairs: DataFrame) -> DataFrame:
        def search_tile(query_group: pa.Table, segment: pa.Table) -> pa.Table:
            return search_segment(query_group, segment, k, exclude_own_id, block_size)

        query_groups, segment_replicas = _in_tiles(
            pairs.join(numbered_queries, "number"), segments, postings_per_task
        )
        return query_groups.cogroup(segment_replicas).applyInArrow(search_tile, _HITS)

    first_pass_pairs = materialize(
        first_rows(bounds, [F.desc("bound"), "segment"], ["number"])
    )
    first_pass_hits = materialize(
        search(first_pass_pairs.withColumn("least", F.lit(_NO_SCORE)))
    )
    kth_scores = first_pass_hits.groupBy("number").agg(
        F.expr(f"IF(count(*) = {k}, min(score), NULL) AS least")
    )
    thresholds = first_pass_pairs.selectExpr("number", "segment AS visited").join(
        kth_scores, "number", "left"
    )
    candidate_pairs = bounds.join(thresholds, "number").withColumn(
        "least", F.coalesce("least", F.lit(_NO_SCORE))
    )
    hits = first_pass_hits.unionByName(
        search(candidate_pairs.filter("segment != visited AND bound >= least"))
    )
    return top_rows(hits, [F.desc("score"), "id"], k, by=["number"]).select(
        "query_id", "rank", "id", "score"
    )


def _with_cumulative_postings(
    vectors: DataFrame, row_overhead: int
) -> tuple[DataFrame, int]:
    """Return the valid vectors and their total load.

    Adds ``load``, the posting count plus ``row_overhead``, and ``number``, its running total and a unique row key.
    """
    typed_df = vectors.selectExpr(
        "CAST(id AS bigint) AS id",
        "CAST(terms AS array<bigint>) AS terms",
        "CAST(weights AS array<bigint>) AS weights",
    )
    valid_df = typed_df.filter(
        "size(terms) = size(weights) AND size(array_compact(concat(terms, weights))) = 2 * size(terms)"
    )
    sized_df = valid_df.filter("id IS NOT NULL").withColumn(
        "load", F.size("terms") + row_overhead
    )
    numbered_df, metrics = materialize_with_metrics(
        with_ordered_running_totals(sized_df, ["id"], number=F.col("load")),
        total=F.max("number"),
    )
    return numbered_df, metrics["total"] or 0


def _segment_bounds(
    queries: DataFrame, segments: DataFrame, n_segments: int
) -> DataFrame:
    """Compute a score upper ``bound`` per query ``number`` and ``segment``, with a small margin for rounding error."""
    schema = "term bigint, low double, high double, segment bigint"
    term_bounds = segments.groupBy("segment").applyInArrow(_term_weight_bounds, schema)
    postings = queries.selectExpr(
        "number", "inline(arrays_zip(terms, weights)) AS (term, weight)"
    )
    contributions = skew_safe_join(
        postings, SizedFrame.store(term_bounds), ["term"]
    ).selectExpr("number", "segment", "greatest(weight * low, weight * high) AS share")
    # If a query shares no terms with a segment, all of its documents score 0 but may still rank in the top k.
    zeros = queries.selectExpr(
        "number",
        f"explode(sequence(0L, {max(n_segments - 1, 0)}L)) AS segment",
        "0D AS share",
    )
    return (
        contributions.union(zeros)
        .groupBy("number", "segment")
        .agg(F.expr("sum(share + 1e-9 * abs(share)) AS bound"))
    )


def _term_weight_bounds(segment: pa.Table) -> pa.Table:
    """Return each term's ``low`` and ``high`` weight in a segment. Documents without the term count as weight 0."""
    _, (terms, offsets), (weights, _) = _unpack_vectors(segment)
    postings = pa.table(
        {
            "term": terms,
            "owner": np.repeat(np.arange(len(segment)), np.diff(offsets)),
            "w": weights,
        }
    )
    summed = postings.group_by(["term", "owner"], use_threads=False).aggregate(
        [("w", "sum")]
    )
    stats = summed.group_by("term", use_threads=False).aggregate(
        [("w_sum", name) for name in ("min", "max", "count")]
    )
    low = stats["w_sum_min"]
    high = stats["w_sum_max"]
    in_all_docs = np.equal(stats["w_sum_count"], len(segment))
    low, high = np.where(
        in_all_docs, [low, high], [np.minimum(low, 0), np.maximum(high, 0)]
    ).astype(float)
    segment_ids = pa.repeat(segment["segment"][0], len(stats))
    return pa.table(
        {"term": stats["term"], "low": low, "high": high, "segment": segment_ids}
    )


def _in_tiles(
    visitors: DataFrame, segments: DataFrame, postings_per_task: int
) -> list[GroupedData]:
    """Salt each segment's queries (``visitors``) into groups to limit task load, replicating the segment per group."""
    n_groups = F.ceil(F.sum("load") / postings_per_task).alias("n_groups")
    group_counts = SizedFrame.store(visitors.groupBy("segment").agg(n_groups))
    sides = [
        (visitors, "pmod(xxhash64(number), n_groups)"),
        (segments, "explode(sequence(0L, n_groups - 1))"),
    ]
    salted_dfs = (
        skew_safe_join(df, group_counts, ["segment"]).withColumn("group", F.expr(salt))
        for df, salt in sides
    )
    # Both sides may derive from the same table. Re-alias the columns to avoid ambiguous references.
    n_partitions = shuffle_partition_count(segments.sparkSession)
    tile_keys = ["segment", "group"]
    return [
        df.toDF(*df.columns).repartition(n_partitions, *tile_keys).groupBy(*tile_keys)
        for df in salted_dfs
    ]


def search_segment(
    queries: pa.Table, segment: pa.Table, k: int, exclude_own_id: bool, block_size: int
) -> pa.Table:
    """Return each query's top-k documents in one segment, with the number of blocks scored for that query.

    Queries may include a minimum score, ``least``, and a ``number`` that is passed through to their hits.
    """
    query_numbers, min_scores = (
        (
            queries[name].to_numpy()
            if name in queries.column_names
            else np.full(len(queries), _NO_SCORE)
        )
        for name in ("number", "least")
    )
    results = [np.zeros((5, 0), np.int64)]
    if len(queries) and len(segment):
        query_ids, (terms, offsets), (weights, _) = _unpack_vectors(queries)
        vocabulary = np.unique(terms)
        k = min(k, len(segment))
        dtype = _choose_exact_dtype(
            list_sums(np.abs(weights.astype(float)), offsets).max(), segment
        )
        blocks = _blocks(segment.sort_by("id"), vocabulary, block_size, dtype)
        query_indices = np.repeat(np.arange(len(queries)), np.diff(offsets))
        term_indices = np.searchsorted(vocabulary, terms)
        chunk_size = max(_CELLS // max(len(vocabulary), len(blocks), k), 1)
        for start in range(0, len(queries), chunk_size):
            ids = query_ids[start : start + chunk_size]
            postings = slice(offsets[start], offsets[start + len(ids)])
            dense = np.zeros((len(ids), len(vocabulary)), dtype)
            np.add.at(
                dense,
                (query_indices[postings] - start, term_indices[postings]),
                weights[postings],
            )
            rows, *hits = _search_blocks(
                ids,
                dense,
                min_scores[start : start + chunk_size, None],
                blocks,
                k,
                exclude_own_id,
            )
            results.append(np.vstack([ids[rows], *hits, query_numbers[start + rows]]))
    return pa.table(
        dict(
            zip(
                ["query_id", "id", "score", "blocks_scored", "number"],
                np.hstack(results),
            )
        )
    )


def _unpack_vectors(
    table: pa.Table,
) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    terms, weights = (
        list_array_to_buffers(table[name].combine_chunks())
        for name in ("terms", "weights")
    )
    return table["id"].to_numpy(), terms, weights


def _choose_exact_dtype(max_query_l1_norm: float, segment: pa.Table) -> type:
    """Use float64, which multiplies faster and is exact below 2 ** 53, unless the scores could require int64."""
    weights, offsets = list_array_to_buffers(segment["weights"].combine_chunks())
    max_abs_score = max(max_query_l1_norm, 1) * max(
        list_sums(np.abs(weights.astype(float)), offsets).max(), 1
    )
    if max_abs_score >= 2.0**63:
        raise OverflowError(
            "the weights are so large that a score might not fit in 63 bits"
        )
    return np.float64 if max_abs_score < 2.0**53 else np.int64


def _blocks(
    segment: pa.Table, vocabulary: np.ndarray, block_size: int, dtype: type
) -> list[ForwardIndexBlock]:
    """Build forward index blocks from documents sorted by id, keeping only terms in the sorted ``vocabulary``."""
    ids, (terms, offsets), (weights, _) = _unpack_vectors(segment)
    in_vocab = np.isin(terms, vocabulary)
    doc_indices = np.repeat(np.arange(len(ids)), np.diff(offsets))[in_vocab]
    term_indices = np.searchsorted(vocabulary, terms[in_vocab])
    weights = weights[in_vocab]
    offsets = lengths_to_offsets(in_vocab)[offsets]
    blocks = []
    for start in range(0, len(ids), block_size):
        doc_ids = ids[start : start + block_size]
        postings = slice(offsets[start], offsets[start + len(doc_ids)])
        block_terms, rows = np.unique(term_indices[postings], return_inverse=True)
        block_weights = np.zeros((len(block_terms), len(doc_ids)), dtype)
        np.add.at(
            block_weights,
            (rows, doc_indices[postings] - start),
            weights[postings].astype(dtype),
        )
        blocks.append(ForwardIndexBlock(doc_ids, block_terms, block_weights))
    return blocks


def _search_blocks(
    query_ids: np.ndarray,
    queries: np.ndarray,
    min_scores: np.ndarray,
    blocks: list[ForwardIndexBlock],
    k: int,
    exclude_own_id: bool,
) -> np.ndarray:
    """Scan each query's blocks by descending upper bound, advancing all queries together in batches of doubling size.

    A block whose bound equals the k-th score is still scored, since it may contain a tie with a smaller id.
    """
    bounds = np.column_stack([block.bounds(queries) for block in blocks]).astype(
        np.int64
    )
    block_order = np.argsort(-bounds, axis=1, kind="stable")
    top_k = TopKBuffer(len(queries), k)
    n_scored = np.zeros(len(queries), np.int64)
    cursor = 0
    while cursor < len(blocks):
        batch = block_order[:, cursor : 2 * cursor + 1]
        query_indices, positions = np.nonzero(
            np.take_along_axis(bounds, batch, axis=1)
            >= np.maximum(top_k.scores[:, -1:], min_scores)
        )
        if not len(query_indices):
            break
        block_indices = batch[query_indices, positions]
        queries_by_block = query_indices[np.argsort(block_indices, kind="stable")]
        offsets = lengths_to_offsets(np.bincount(block_indices))
        for block_index in np.flatnonzero(np.diff(offsets)):
            block, rows = (
                blocks[block_index],
                queries_by_block[offsets[block_index] : offsets[block_index + 1]],
            )
            scores = (queries[np.ix_(rows, block.terms)] @ block.weights).astype(
                np.int64
            )
            scores[scores < min_scores[rows]] = _NO_SCORE
            if exclude_own_id:
                scores[query_ids[rows, None] == block.ids] = _NO_SCORE
            top_k.offer(rows, block.ids, scores)
        top_k.settle()
        n_scored += np.bincount(query_indices, minlength=len(queries))
        cursor += batch.shape[1]
    rows, ranks = np.nonzero(top_k.scores > _NO_SCORE)
    return np.vstack(
        [rows, top_k.ids[rows, ranks], top_k.scores[rows, ranks], n_scored[rows]]
    )


class TopKBuffer:
    """Running top-k ``scores`` and ``ids`` for each query, in descending score order."""

    def __init__(self, n_queries: int, k: int) -> None:
        self.scores = np.full((n_queries, k), _NO_SCORE)
        self.ids = np.full((n_queries, k), _NO_SCORE)
        self._offers: list[np.ndarray] = []
        self._n_offers = 0

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Buffer a block's candidates that outrank their query's k-th result. ``scores`` has one row per query."""
        kth_score = self.scores[rows, -1:]
        kth_id = self.ids[rows, -1:]
        row, column = np.nonzero(
            (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))
        )
        self._offers.append(np.stack([rows[row], scores[row, column], ids[column]]))
        self._n_offers += len(row)
        if self._n_offers > self.scores.size:
            self.settle()

    def settle(self) -> None:
        """Merge the buffered candidates into the current top k."""
        n_queries, k = self.scores.shape
        current = np.stack(
            [np.repeat(np.arange(n_queries), k), self.scores.ravel(), self.ids.ravel()]
        )
        rows, scores, ids = np.hstack([current, *self._offers])
        top_indices = np.lexsort((ids, ~scores, rows))[
            lengths_to_offsets(np.bincount(rows))[:-1, None] + np.arange(k)
        ]
        self.scores, self.ids, self._offers, self._n_offers = (
            scores[top_indices],
            ids[top_indices],
            [],
            0,
        )
