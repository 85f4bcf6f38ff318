"""Queries that run the corpus operators on full Parquet tables with production settings, given ``(spark, data_dir)``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``embeddings`` (vec_id, embedding), ``benchmark`` (item_id, text) and ``pages`` (page_id, url).
"""

from __future__ import annotations

import itertools
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewright.llm.byte_bpe import encode_documents
from tilewright.llm.columns import text_or_empty
from tilewright.llm.hamming_join import HammingConfig
from tilewright.llm.jaccard_join import JaccardJoin
from tilewright.llm.lexical_search import RankingConfig, search_documents
from tilewright.llm.mixing import DataMixture, MixConfig, SourceWeights
from tilewright.llm.quality_classifier import train_quality_model, with_quality_scores
from tilewright.llm.quality_rules import with_text_statistics, with_verdicts
from tilewright.llm.sharding import write_shards
from tilewright.llm.simhash import SimHashJoin
from tilewright.llm.top_k_search import quantized_vectors, top_k_search
from tilewright.llm.toxicity import train_toxicity_model, with_toxicity_scores
from tilewright.llm.url_filter import classify_urls
from tilewright.llm.whitening import fit_whitening, is_valid_vector, with_whitened
from tilewright.plans.expressions import with_columns_once
from tilewright.plans.scratch import materialize, create_scratch_folder
from tilewright.session import ARROW_SETTINGS, apply_defaults
from tilewright.sources.tables import table_path

RANK_FILE_NAME = "byte_bpe_multi_50k.tiktoken"
N_SHARDS = 24
QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.7
TRAINING_MIX = MixConfig(volume=1.5, max_epochs=2)
URL_RULES = """
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')
"""


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table and limit the session's Arrow batch size to suit text data, unless a size is already configured."""
    apply_defaults(spark, ARROW_SETTINGS)
    return spark.read.parquet(table_path(data_dir, table_name))


def get_rank_file_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the multilingual byte-level BPE vocabulary. The directory defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {RANK_FILE_NAME}"
        )
    return os.path.join(tokenizer_dir, RANK_FILE_NAME)


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th embedding, return the top 20 others by inner product, with components quantized to 1/64."""
    vectors = quantized_vectors(
        read_corpus_table(spark, data_dir, "embeddings"),
        "vec_id",
        "embedding",
        scale=64,
    )
    matches = top_k_search(
        vectors.filter("id % 20 = 0"), vectors, k=20, exclude_own_id=True
    )
    return matches.withColumnRenamed("id", "vec_id")


BEST_MATCHES_SQL = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(64 * CAST(x AS DOUBLE))) AS weights
        FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    ), scored AS (
        SELECT q.vec_id AS query_id, d.vec_id, CAST(list_dot_product(q.weights, d.weights) AS BIGINT) AS score
        FROM vectors q JOIN vectors d ON q.vec_id <> d.vec_id WHERE q.vec_id % 20 = 0
    )
    SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
           vec_id, score
    FROM scored QUALIFY rank <= 20
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    rules = spark.sql(URL_RULES).toDF("host", "path", "verdict")
    pages = read_corpus_table(spark, data_dir, "pages")
    return classify_urls(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


URL_VERDICTS_SQL = f"""
    WITH rules(host, path, verdict) AS ({URL_RULES}), split AS (
        SELECT page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, s.host, s.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
    FROM split s LEFT JOIN rules r ON ends_with('.' || s.host, '.' || r.host) AND starts_with(s.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 24 shards, balanced by row count and stratified by source, and return a manifest."""
    documents = read_corpus_table(spark, data_dir, "documents")
    written = write_shards(
        documents, f"{create_scratch_folder(spark, 'shards')}/documents", N_SHARDS
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return written.select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the base rules and flag outliers within its language and source."""
    stats_df = materialize(
        with_text_statistics(read_corpus_table(spark, data_dir, "documents")).drop(
            "text"
        )
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return with_verdicts(stats_df).select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the third of the documents whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``label_col`` as ``label`` for the documents outside the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out()).select(
        "doc_id", F.col(label_col).alias("label")
    )


def score_quality(documents: DataFrame, data_dir: str) -> DataFrame:
    """Add a quality ``score`` from a model trained on the labelled documents in ``data_dir``.

    The metadata features are the text's size bucket and whether it is pure ASCII, so scores do not encode the source.
    """
    spark = documents.sparkSession
    n_bytes = F.octet_length(text_or_empty())
    metadata = [F.floor(F.log(4.0, n_bytes + 1)), n_bytes == F.length(text_or_empty())]
    training_documents = read_corpus_table(spark, data_dir, "documents")
    model = train_quality_model(
        training_documents, read_training_labels(spark, data_dir, "quality"), metadata
    )
    return with_quality_scores(documents, model, metadata)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    return _to_predictions(
        score_quality(read_corpus_table(spark, data_dir, "documents"), data_dir),
        QUALITY_THRESHOLD,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = train_toxicity_model(
        documents, read_training_labels(spark, data_dir, "toxic")
    )
    return _to_predictions(with_toxicity_scores(documents, model), TOXICITY_THRESHOLD)


def _to_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    """Convert scores to binary predictions. Scores at or above the threshold predict label 1."""
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count (Jaccard threshold 0.8, five-word shingles)."""
    return JaccardJoin(read_corpus_table(spark, data_dir, "documents")).classes()


def cycling_weights(sources: list[str | None]) -> SourceWeights:
    """Assign the weights 5, 2 and 1 round-robin to the sources, sorted by code point with nulls last."""
    return dict(
        zip(
            sorted(sources, key=lambda source: (source is None, source)),
            itertools.cycle((5, 2, 1)),
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a weighted mix of 1.5 times the corpus size, capped at two epochs."""
    return DataMixture(
        read_corpus_table(spark, data_dir, "documents"), cycling_weights, TRAINING_MIX
    ).usage()


def with_token_digests(documents: DataFrame, offsets: bool = False) -> DataFrame:
    """Encode and decode each text, adding the ``encode_documents`` columns, ``n_tokens`` and two SHA-256 digests."""
    token_ids = F.col("token_ids")
    encoded = encode_documents(
        documents, get_rank_file_path(), offsets, decode=True
    ).withColumns(
        {
            "n_tokens": F.size(token_ids).cast("bigint"),
            "ids_sha256": F.sha2(
                F.array_join(token_ids.cast("array<string>"), ","), 256
            ),
            "decoded_sha256": F.sha2("decoded_bytes", 256),
        }
    )
    return encoded.drop("decoded_bytes")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    digests = with_token_digests(
        read_corpus_table(spark, data_dir, "documents"), offsets=True
    )
    encoded_chars = F.coalesce(F.try_element_at("token_ends", F.lit(-1)), F.lit(0))
    return digests.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        encoded_chars.alias("encoded_chars"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize the embeddings to 1/256 and project them onto the top four principal components with unit variance.

    The components are fitted on the ``n`` distinct vectors. ``deviation`` is n^2 times a vector's squared distance
    from their mean. It is exact, or null on 64-bit overflow.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings").filter(
        is_valid_vector(F.col("embedding"))
    )
    vectors = embeddings.selectExpr(
        "vec_id", "transform(embedding, entry -> floor(256 * double(entry))) AS steps"
    )
    model = fit_whitening(vectors, "steps", n_components=4)

    n = F.lit(model.n_rows).cast("bigint")
    sums = F.lit(model.sums.tolist()).cast("array<bigint>")
    scaled_diffs = F.zip_with(
        "steps",
        sums,
        lambda x, total: F.try_subtract(F.try_multiply(n, F.nvl(x, F.lit(0))), total),
    )
    deviation = F.aggregate(
        scaled_diffs,
        F.expr("0L"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )
    whitened = with_columns_once(
        with_whitened(vectors, "steps", model), deviation=deviation
    )
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.get(
            F.lit(model.explained.tolist()).cast("array<double>"), F.col("place")
        ).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 for each benchmark item, as candidates for contamination checks."""
    items, documents = (
        read_corpus_table(spark, data_dir, name) for name in ("benchmark", "documents")
    )
    return search_documents(
        items, documents, k=10, ranking=RankingConfig(k1_tenths=8, b_percent=90)
    )


_TERMS_SQL = r"""unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"""
BENCHMARK_MATCHES_SQL = f"""
    WITH sought AS (SELECT DISTINCT item_id, {_TERMS_SQL} AS term FROM benchmark),
    postings AS (
        SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS n,
               count(*) OVER (PARTITION BY term) AS df
        FROM (SELECT doc_id, {_TERMS_SQL} AS term FROM documents) GROUP BY doc_id, term
    ), corpus AS (SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM postings),
    scored AS (
        SELECT item_id, doc_id,
               sum(floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
                   * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * n_documents // n_terms))))::BIGINT AS score
        FROM sought JOIN postings USING (term), corpus GROUP BY item_id, doc_id
    )
    SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
    FROM scored WHERE score > 0 QUALIFY rank <= 10
"""


def fingerprint_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and the minimum id in its connected component.

    Documents are connected if their fingerprints are within Hamming distance 2.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    join = SimHashJoin(
        documents, shingle_words=3, hamming=HammingConfig(max_distance=2)
    )
    return join.components().withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
