"""Materialize intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tilewright.sources.filesystem import FileSystem, escape_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="tilewright-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty subfolder of the shared folder that exists for the lifetime of the application."""
    parent = shared_folder(spark)
    return FileSystem(spark, parent).make_temporary_folder(parent, label)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint, truncating its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and evaluate the named aggregates in the same pass."""
    observation = Observation()
    checkpointed = materialize(
        df.observe(
            observation, *(metric.alias(name) for name, metric in aggregates.items())
        )
    )
    return checkpointed, observation.get


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so that Spark estimates its size from the files.

    A checkpoint inherits its source plan's size estimate, and a join multiplies estimates. In an iterative self-join,
    the estimate's digit count grows exponentially and stalls query planning, unless each iteration writes to a table.
    """
    path = f"{create_scratch_folder(df.sparkSession, 'pass')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
