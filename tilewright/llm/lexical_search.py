"""Rank documents for many search queries (items) at once, computing shared partial scores only once.

1. Reduce each text to its length and the frequencies of the query terms. Spark aggregates the corpus statistics.
2. Greedily mine term sets shared by several items, largest saving first. A set may consist of smaller sets, so
   terms, sets and items form a directed acyclic graph.
3. For each block of documents, give every shared set an *accumulator* holding its partial score per document. These
   are computed once and then propagated along the graph into the item scores.
4. Keep the top-k documents per item in each task, and shuffle only those.

Texts and postings are never shuffled, so a term that occurs in every document does not create a hot key.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright.llm.arrays import (
    list_array_to_buffers,
    list_array_from_buffers,
    lengths_to_offsets,
    concat_ranges,
    batch_slices_by_size,
    string_array_to_buffers,
    string_array_from_buffers,
)
from tilewright.llm.columns import text_or_empty, with_batch_columns
from tilewright.llm.words import TokenizedTexts
from tilewright.plans.joins import SizedFrame
from tilewright.plans.scratch import materialize
from tilewright.plans.windows import top_rows

# Byte translation table: lowercase ASCII letters, keep digits and non-ASCII bytes, and map the rest to spaces.
_TERM_BYTES = np.array(
    [
        b if b > 127 else ord(chr(b).lower() if chr(b).isalnum() else " ")
        for b in range(256)
    ],
    "u1",
)
_CELLS_PER_BLOCK = 1 << 20
# Approximate cost of adding a posting to an accumulator, relative to one element-wise addition of two accumulators.
_POSTING_COST = 16
_WHOLE_CORPUS = -1


@dataclass(frozen=True)
class RankingConfig:
    """BM25 parameters and batch limits. Scores use integer arithmetic, so they do not depend on summation order.

    Items are processed in batches of at most roughly ``batch_items`` items and ``batch_bytes`` of terms, with one
    corpus scan per batch. In each batch, up to ``max_shared_sets`` sets are mined from the same number of most expensive
    terms. Other terms are added to their items individually. None of these three settings affects the result.
    """

    k1_tenths: int = 8
    b_percent: int = 90
    batch_items: int = 4096
    batch_bytes: int = 16 << 20
    max_shared_sets: int = 512

    def __post_init__(self) -> None:
        counts = (
            self.k1_tenths,
            self.max_shared_sets,
            self.batch_items - 1,
            self.batch_bytes - 1,
        )
        if not (0 <= self.b_percent <= 100 and min(counts) >= 0):
            raise ValueError(f"invalid ranking: {self}")


@dataclass(frozen=True)
class CorpusStatistics:
    """The number of documents with terms, their total term count, and each query term's document frequency."""

    n_documents: int
    n_terms: int
    document_counts: np.ndarray

    @classmethod
    def of(cls, postings: DataFrame, n_query_terms: int) -> CorpusStatistics:
        terms = postings.select(
            "length", F.explode(F.array_append("terms", _WHOLE_CORPUS)).alias("term")
        )
        totals = terms.groupBy("term").agg(F.count("*"), F.sum("length")).toArrow()
        term_ids, n_documents, lengths = (
            column.to_numpy() for column in totals.columns
        )
        counts = np.zeros(n_query_terms + 1, np.int64)
        counts[term_ids] = n_documents
        return cls(
            int(counts[_WHOLE_CORPUS]),
            int(lengths[term_ids == _WHOLE_CORPUS].sum()),
            counts[:_WHOLE_CORPUS],
        )

    @functools.cached_property
    def weights(self) -> np.ndarray:
        ratios = (2 * self.n_documents + 2) / (2 * self.document_counts + 1)
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def length_factors(self, lengths: np.ndarray, b_percent: int) -> np.ndarray:
        """Return each document's BM25 length normalisation in percent. Uses Python integers to avoid overflow."""
        relative_lengths = (
            lengths.astype(object) * (b_percent * self.n_documents) // self.n_terms
        )
        return 100 - b_percent + relative_lengths.astype(np.int64)


@dataclass(frozen=True)
class SharingGraph:
    """A DAG that routes partial scores to accumulators, which are indexed with items first and shared sets after.

    Term ``t`` is added to the accumulators ``term_targets[term_offsets[t]:term_offsets[t + 1]]``, and shared set ``s``
    to ``set_targets[s]``, which are items or later sets.
    """

    n_items: int
    term_offsets: np.ndarray
    term_targets: np.ndarray
    set_targets: list[np.ndarray]

    @classmethod
    def mine(
        cls, items: np.ndarray, terms: np.ndarray, densities: np.ndarray, max_sets: int
    ) -> SharingGraph:
        """Build the graph from distinct (item, term) index pairs and the fraction of documents containing each term.

        Repeatedly merge the two terms or sets whose shared sum saves the most work. The new set replaces them in
        all items that contain both.
        """
        n_items = items.max() + 1
        repeated_work = (np.bincount(terms) - 1) * densities
        mined_terms = np.argsort(-repeated_work, kind="stable")[
            : min(max_sets, np.count_nonzero(repeated_work))
        ]
        # Nodes are indexed with the mined terms first, followed by the shared sets.
        term_to_node = np.full(len(densities), -1)
        term_to_node[mined_terms] = np.arange(len(mined_terms))
        is_mined = term_to_node[terms] >= 0
        item_masks = np.zeros((len(mined_terms) + max_sets, n_items), bool)
        item_masks[term_to_node[terms[is_mined]], items[is_mined]] = True
        costs = np.append(densities[mined_terms] * _POSTING_COST, np.ones(max_sets))
        savings = np.zeros((len(item_masks), len(item_masks)), np.float32)

        def update_savings(node: int) -> None:
            n_common = item_masks[:, item_masks[node]].sum(axis=1)
            savings[node] = savings[:, node] = (n_common - 1) * (
                costs + costs[node]
            ) - n_common
            savings[node, node] = 0

        for node in range(len(mined_terms)):
            update_savings(node)
        parent_sets: list[list[int]] = [[] for _ in mined_terms]
        for new_node in range(len(mined_terms), len(item_masks)):
            pair = list(np.unravel_index(savings.argmax(), savings.shape))
            if savings[pair[0], pair[1]] <= 0:
                break
            item_masks[new_node] = item_masks[pair].all(axis=0)
            item_masks[pair] &= ~item_masks[new_node]
            parent_sets.append([])
            for node in pair:
                parent_sets[node].append(n_items + new_node - len(mined_terms))
            for node in (*pair, new_node):
                update_savings(node)

        targets = [
            np.array([*np.flatnonzero(mask), *parents], np.int64)
            for mask, parents in zip(item_masks, parent_sets)
        ]
        mined_targets = targets[: len(mined_terms)]
        set_targets = targets[len(mined_terms) :]
        sources = np.append(
            terms[~is_mined],
            np.repeat(mined_terms, np.fromiter(map(len, mined_targets), int)),
        )
        term_targets = np.concatenate([items[~is_mined], *mined_targets])[
            np.argsort(sources, kind="stable")
        ]
        return cls(
            n_items,
            lengths_to_offsets(np.bincount(sources)),
            term_targets.astype(np.int64),
            set_targets,
        )

    @property
    def n_accumulators(self) -> int:
        return self.n_items + len(self.set_targets)

    def item_scores(
        self,
        doc_indexes: np.ndarray,
        term_ids: np.ndarray,
        posting_scores: np.ndarray,
        n_documents: int,
    ) -> np.ndarray:
        """Aggregate the posting scores of a block of documents into an item-by-document score matrix."""
        accumulators = np.zeros((self.n_accumulators, n_documents), np.int64)
        starts = self.term_offsets[term_ids]
        n_targets = self.term_offsets[term_ids + 1] - starts
        flat_indexes = self.term_targets[
            concat_ranges(starts, n_targets)
        ] * n_documents + np.repeat(doc_indexes, n_targets)
        np.add.at(
            accumulators.reshape(-1), flat_indexes, np.repeat(posting_scores, n_targets)
        )
        for set_index, targets in enumerate(self.set_targets, self.n_items):
            accumulators[targets] += accumulators[set_index]
        return accumulators[: self.n_items]


def search_documents(
    items: DataFrame,
    documents: DataFrame,
    k: int,
    ranking: RankingConfig = RankingConfig(),
) -> DataFrame:
    """Return each item's top ``k`` positive-score documents as ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    An item is a query with an ``item_id`` and a ``text``. A *term* is a run of digits, ASCII letters and non-ASCII
    characters, with A to Z lowercased. Texts are never truncated. Repeated terms in an item count once.

    Null and empty texts have no terms: such items match nothing, and such documents are not counted. Rows with the same
    ``item_id``, including null, form one item. Every row of ``documents`` is a separate document, even if it is a
    duplicate. Ties are broken by ascending ``doc_id``, nulls last. Other columns are ignored, and the result is empty
    if either input is empty.
    """
    if k < 1:
        raise ValueError(f"k must be positive, but is {k}")
    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )
    item_terms = SizedFrame.store(_extract_item_terms(items))
    n_items = item_terms.rows.select("item_id").distinct().count()
    n_batches = math.ceil(
        max(n_items / ranking.batch_items, item_terms.n_bytes / ranking.batch_bytes)
    )

    hits = item_terms.rows.selectExpr("item_id", "0L AS doc_id", "0L AS score").limit(0)
    for batch_index in range(n_batches):
        batch = item_terms.rows.filter(
            F.pmod(F.xxhash64("item_id"), n_batches) == batch_index
        ).toArrow()
        if len(batch):
            hits = hits.unionByName(_search_batch(batch, texts, k, ranking))
    ranked = top_rows(
        hits, [F.desc("score"), F.asc_nulls_last("doc_id")], k, by=["item_id"]
    )
    return ranked.select("item_id", "rank", "doc_id", "score")


def extract_terms(texts: pa.Array) -> TokenizedTexts:
    data, offsets = string_array_to_buffers(texts)
    return TokenizedTexts.of(string_array_from_buffers(_TERM_BYTES[data], offsets))


def _extract_item_terms(items: DataFrame) -> DataFrame:
    def extract_distinct_terms(texts: pa.Array) -> dict[str, pa.Array]:
        terms, _ = extract_terms(texts).distinct()
        return {
            "terms": list_array_from_buffers(
                terms.vocabulary.take(terms.codes), terms.offsets
            )
        }

    tokenized = with_batch_columns(
        items.select("item_id", "text"),
        extract_distinct_terms,
        [text_or_empty()],
        "terms array<string>",
    )
    return tokenized.select("item_id", F.explode("terms").alias("term")).distinct()


def _build_postings(texts: DataFrame, query_terms: pa.Array) -> DataFrame:
    """Return ``length``, query term ids (``terms``) and term frequencies (``counts``) for each document with terms."""

    def count_terms(batch: pa.Array) -> dict[str, object]:
        words = extract_terms(batch)
        vocabulary_term_ids = pc.index_in(
            words.vocabulary, query_terms.cast(words.vocabulary.type)
        )
        term_ids = vocabulary_term_ids.fill_null(-1).to_numpy()[words.codes]
        keys, counts = np.unique(
            (words.owners * len(query_terms) + term_ids)[term_ids >= 0],
            return_counts=True,
        )
        doc_indexes, terms = np.divmod(keys, len(query_terms))
        offsets = lengths_to_offsets(np.bincount(doc_indexes, minlength=len(batch)))
        return {
            "length": words.counts,
            "terms": list_array_from_buffers(terms, offsets),
            "counts": list_array_from_buffers(counts, offsets),
        }

    schema = "length bigint, terms array<int>, counts array<int>"
    return (
        with_batch_columns(texts, count_terms, [F.col("text")], schema)
        .drop("text")
        .filter("length > 0")
    )


def _search_batch(
    batch: pa.Table, texts: DataFrame, k: int, ranking: RankingConfig
) -> DataFrame:
    """Return each partition's top ``k`` documents per item for a batch of (``item_id``, ``term``) pairs."""
    items, terms = (
        batch[name].combine_chunks().dictionary_encode("encode")
        for name in ("item_id", "term")
    )
    postings = materialize(_build_postings(texts, terms.dictionary))
    corpus_stats = CorpusStatistics.of(postings, len(terms.dictionary))
    densities = corpus_stats.document_counts / max(corpus_stats.n_documents, 1)
    graph = SharingGraph.mine(
        items.indices.to_numpy(),
        terms.indices.to_numpy(),
        densities,
        ranking.max_shared_sets,
    )
    idf_weights = corpus_stats.weights

    def score_block(block: pa.RecordBatch) -> np.ndarray:
        (term_ids, offsets), counts = list_array_to_buffers(
            block["terms"]
        ), list_array_to_buffers(block["counts"])[0].astype(np.int64)
        doc_indexes = np.repeat(np.arange(len(block)), np.diff(offsets))
        length_norms = ranking.k1_tenths * corpus_stats.length_factors(
            block["length"].to_numpy(), ranking.b_percent
        )
        posting_scores = idf_weights[term_ids] * (
            1_000_000_000 * counts // (1000 * counts + length_norms[doc_indexes])
        )
        return graph.item_scores(doc_indexes, term_ids, posting_scores, len(block))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_hits = pa.table(
            dict.fromkeys(("item", "doc_id", "score"), pa.array([], pa.int64()))
        )
        min_scores = np.ones(graph.n_items, np.int64)
        for rows in batches:
            for block_slice in batch_slices_by_size(
                rows["terms"].value_lengths().to_numpy() + graph.n_accumulators,
                _CELLS_PER_BLOCK,
            ):
                scores = score_block(rows[block_slice])
                item, row = np.nonzero(scores >= min_scores[:, None])
                candidates = pa.table(
                    {
                        "item": item,
                        "doc_id": rows[block_slice]["doc_id"].take(row),
                        "score": scores[item, row],
                    }
                )
                top_hits = _top_k_hits(
                    pa.concat_tables([top_hits, candidates]), k, min_scores
                )
        yield from top_hits.to_batches()

    item_lookup = pa.table(
        {"item": np.arange(graph.n_items), "item_id": items.dictionary}
    )
    item_lookup_df = texts.sparkSession.createDataFrame(item_lookup)
    hits = postings.mapInArrow(
        search_partition, "item bigint, doc_id bigint, score bigint"
    )
    return hits.join(
        SizedFrame(item_lookup_df, graph.n_items, batch.nbytes).hinted(), "item"
    ).drop("item")


def _top_k_hits(hits: pa.Table, k: int, min_scores: np.ndarray) -> pa.Table:
    """Return the top ``k`` hits per item. Updates ``min_scores`` in place with the score that later hits must reach."""
    hits = hits.sort_by(
        [("item", "ascending"), ("score", "descending"), ("doc_id", "ascending")]
    )
    item = hits["item"].to_numpy()
    ranks = np.arange(1, len(item) + 1) - np.searchsorted(item, item)
    min_scores[item[ranks == k]] = hits["score"].to_numpy()[ranks == k]
    return hits.filter(ranks <= k)
