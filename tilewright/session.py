"""Spark session helpers and recommended settings. The settings affect performance, not results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Merge session windows before the shuffle too, so a hot key sends few rows to the task that processes it.
SESSION_WINDOW_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}

# With Spark's default limit of 64 MB, Arrow batches of long strings can exhaust Python worker memory.
ARROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}

RECOMMENDED_SETTINGS = {
    **SESSION_WINDOW_SETTINGS,
    **ARROW_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Batches and iterations reuse the same plans, which together overflow the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Checkpoints are intermediate results, so Spark can clean them up once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tilewright")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def new_session_with_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a new session in the same application with the given config overrides, leaving ``spark`` unchanged."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if new_session.conf.isModifiable(key) or key.startswith("spark.tilewright."):
            new_session.conf.set(key, value)
    for key, value in settings.items():
        new_session.conf.set(key, value)
    return new_session


def apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply ``settings`` to an existing session without overriding values that are already set."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
