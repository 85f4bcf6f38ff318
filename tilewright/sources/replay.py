"""Replay historical data through the incremental jobs to rebuild their tables or backfill new ones."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tilewright.plans.joins import shuffle_partition_count
from tilewright.plans.scratch import create_scratch_folder
from tilewright.session import SESSION_WINDOW_SETTINGS, new_session_with_settings

_FILES_PER_BATCH = 2
# Every state store partition writes files in every micro-batch, so small inputs use few partitions.
_ROWS_PER_STATE_PARTITION = 20_000


def replay_parquet(
    spark: SparkSession, path: str, schema: str, n_batches: int
) -> DataFrame:
    """Stream a Parquet table in about ``n_batches`` micro-batches.

    A table with enough files is streamed in place. Otherwise it is first copied into smaller files.
    """
    table = spark.read.schema(schema).parquet(path)
    if len(table.inputFiles()) < _FILES_PER_BATCH * n_batches:
        path = _write_batch_files(table, "parquet", n_batches)
    return _stream_reader(spark, path, n_batches).schema(schema).parquet(path)


def replay_lines(lines: DataFrame, n_batches: int) -> tuple[DataStreamReader, str]:
    """Write archived lines as text files, and return a reader and folder that stream them in about ``n_batches``."""
    folder = _write_batch_files(lines.select("line"), "text", n_batches)
    return _stream_reader(lines.sparkSession, folder, n_batches), folder


def replay_in_order(
    df: DataFrame,
    time_col: str,
    n_batches: int,
    start: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Replay ``df`` in about ``n_batches`` batches ordered by ``time_col``, running the query to completion after each.

    Spark orders files only by modification time, so a query that relies on a watermark must finish each batch before
    the next is written. ``start`` takes the stream and starts the query, which resumes from its own checkpoint.
    """
    n_partitions = min(
        _num_state_partitions(df.count()), shuffle_partition_count(df.sparkSession)
    )
    settings = {
        **SESSION_WINDOW_SETTINGS,
        "spark.sql.shuffle.partitions": str(n_partitions),
    }
    spark = new_session_with_settings(df.sparkSession, settings)
    folder = create_scratch_folder(df.sparkSession, "replay")
    batches = split_by_time(df, time_col, n_batches)
    for batch in batches:
        # Expired state is evicted by the next batch, so only the last one needs a no-data micro-batch.
        spark.conf.set(
            "spark.sql.streaming.noDataMicroBatches.enabled", batch is batches[-1]
        )
        batch.write.mode("append").parquet(folder)
        start(spark.readStream.schema(df.schema).parquet(folder)).awaitTermination()


def split_by_time(df: DataFrame, time_col: str, n_batches: int) -> list[DataFrame]:
    """Split all rows into consecutive, disjoint batches of similar size. ``time_col`` must not contain nulls."""
    quantiles = [i / n_batches for i in range(1, n_batches)]
    # Collect the cutoffs as strings, because Python's datetime has a narrower range than Spark's timestamps.
    cutoffs = (
        quantiles
        and df.agg(
            F.percentile_approx(time_col, quantiles, 100).cast("array<string>")
        ).first()[0]
    )
    is_before = [
        F.col(time_col) < F.lit(ts).cast(df.schema[time_col].dataType)
        for ts in dict.fromkeys(cutoffs or [])
    ]
    return [
        df.filter(~start & end)
        for start, end in itertools.pairwise([F.lit(False), *is_before, F.lit(True)])
    ]


def _num_state_partitions(n_rows: int) -> int:
    """Return a state partition count that scales with the square root of the input row count.

    Each task of a stateful operator reports a metric for every state partition, not only its own. The metrics sent
    per batch are therefore quadratic in the partition count, and must not grow faster than the input.
    """
    return math.isqrt(n_rows // _ROWS_PER_STATE_PARTITION) + 2


def _write_batch_files(df: DataFrame, file_format: str, n_batches: int) -> str:
    folder = f"{create_scratch_folder(df.sparkSession, 'replay')}/files"
    rows_per_file = math.ceil(df.count() / (_FILES_PER_BATCH * n_batches))
    df.write.option("maxRecordsPerFile", rows_per_file).format(file_format).save(folder)
    return folder


def _stream_reader(
    spark: SparkSession, folder: str, n_batches: int
) -> DataStreamReader:
    n_files = len(spark.read.text(folder).inputFiles())
    return spark.readStream.option(
        "maxFilesPerTrigger", max(math.ceil(n_files / n_batches), 1)
    )
