"""Pipeline from raw documents to a tokenized training mix: filter, deduplicate, mix and encode.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables. Its output
is written to Parquet and read back by the next stage, so losing an executor recomputes at most part of one stage. All
stages except the last preserve their input columns, whatever their names, and the mix stage adds
``SHARD_POSITION_COLUMNS``. Long texts are processed without truncation, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewright.llm import queries
from tilewright.llm.columns import flatten_struct, unused_column_name
from tilewright.llm.jaccard_join import drop_near_duplicates
from tilewright.llm.mixing import DataMixture
from tilewright.llm.quality_rules import with_text_statistics, with_verdicts
from tilewright.plans.scratch import create_scratch_folder
from tilewright.session import ARROW_SETTINGS, apply_defaults
from tilewright.sources.filesystem import escape_glob

SHARD_POSITION_COLUMNS = ("shard", "slot", "offset")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short, repetitive and outlier texts. Duplicate rows are all kept or all dropped."""
    # Materialize the statistics so they are computed once per text and fitting scans only the narrow columns.
    stats_df = with_text_statistics(
        _pack_document(docs, "text", "lang", "source")
    ).drop("text")
    materialized_df = _write_and_read_back(
        stats_df, f"{create_scratch_folder(spark, 'corpus')}/measured", "snappy"
    )
    return with_verdicts(materialized_df).filter("kept").select("document.*")


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that score below 0.5. Null is scored as empty text, and duplicate rows are all kept or all dropped.

    The model is trained on the unfiltered corpus because the quality rules have already removed most negative examples
    from ``docs``. If there are no labels, all documents are kept.
    """
    scored_df = queries.score_quality(_pack_document(docs, "text"), sf_dir)
    return scored_df.filter(F.col("score") >= queries.QUALITY_THRESHOLD).select(
        "document.*"
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per cluster of exact and near duplicates. Rows without words are all kept."""
    return drop_near_duplicates(_pack_document(docs, "doc_id", "text")).select(
        "document.*"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit one row each time the mix samples a document, with ``text`` and ``n_chars`` of the sampled portion.

    Sorting a shard by ``slot`` and ``offset`` gives its training order. The three position columns overwrite input
    columns of the same names. Rows without words are never sampled. Duplicate rows and rows with a null id are
    eligible, and a null source is treated like any other source.
    """
    mix = DataMixture(
        _pack_document(docs, "doc_id", "source", "text"),
        queries.cycling_weights,
        queries.TRAINING_MIX,
    )
    document = F.col("document").withField("text", F.col("text"))
    position_col = unused_column_name(docs)
    if "n_chars" in docs.columns:
        document = document.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    mixed_df = mix.mixed_documents().select(
        document.alias("document"),
        F.struct(*SHARD_POSITION_COLUMNS).alias(position_col),
    )
    return flatten_struct(mixed_df.select("document.*", position_col), position_col)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids with SHA-256 digests of the ids and the decoded text. Null text has no tokens."""
    passthrough_cols = [
        "doc_id",
        "source",
        *(name for name in SHARD_POSITION_COLUMNS if name in docs.columns),
    ]
    encoded_df = queries.with_token_digests(
        _pack_document(docs, *passthrough_cols, "text")
    )
    return encoded_df.select(
        *passthrough_cols, "n_tokens", "ids_sha256", "decoded_sha256", "token_ids"
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Outputs stay in the shared scratch folder until the session ends."""
    scratch_dir = create_scratch_folder(spark, "corpus")
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = _write_and_read_back(
            stage(spark, docs, sf_dir), f"{scratch_dir}/{name}", "zstd"
        )
    return docs


def _write_and_read_back(df: DataFrame, path: str, compression: str) -> DataFrame:
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def _pack_document(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` and pack the full row into a ``document`` struct, so operator outputs cannot overwrite it.

    Also applies the defaults for small Arrow batches, because a stage may be run standalone in any session.
    """
    apply_defaults(docs.sparkSession, ARROW_SETTINGS)
    return docs.select(F.struct("*").alias("document"), *input_cols)
