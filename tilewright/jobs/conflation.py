"""Deduplicate a point register by merging nearby entries with the same name into a single place."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewright.functions.geometry import is_finite, filter_valid_points
from tilewright.operators.proximity import radius_components
from tilewright.plans.joins import SizedFrame, skew_safe_join
from tilewright.plans.scratch import materialize
from tilewright.sources.store import TableStore

PLACES_TABLE = "places"
PLACE_OF_POINT_TABLE = "place_of_point"
QUARANTINED_POINTS_TABLE = "quarantined_points"


def conflate_register(points_df: DataFrame, store_path: str, radius: float) -> None:
    """Atomically overwrite ``places``, the ``place_of_point`` mapping and ``quarantined_points``.

    Entries are linked if they are within ``radius`` and have the same ``title``, ignoring surrounding spaces and ASCII
    case. Each connected component becomes one place, and entries without a title are never merged. A place takes its
    ``place_id``, position and title from the entry with the lowest ``point_id``. It also has ``n_entries`` and the most
    frequent ``category``, with ties broken by code point order. Entries without finite coordinates are quarantined
    unchanged.
    """
    valid_df = filter_valid_points(points_df).select(
        "point_id", "x", "y", "title", _normalise_text("category").alias("category")
    )
    named_df = valid_df.withColumn("name", _normalise_text("title")).filter(
        "name IS NOT NULL"
    )
    duplicates = SizedFrame.store(
        radius_components(named_df, radius, by=["name"]).filter("point_id != group_id")
    )
    assigned_df = skew_safe_join(valid_df, duplicates, ["point_id"], "left")
    assigned_df = materialize(
        assigned_df.withColumn("place_id", F.coalesce("group_id", "point_id"))
    )

    canonical_entry = F.when(F.isnull("group_id"), F.struct("x", "y", "title"))
    category_counts_df = assigned_df.groupBy("place_id", "category").agg(
        F.count("*").alias("n"), F.max(canonical_entry).alias("founder")
    )
    category_sort_key = F.when(
        F.isnotnull("category"), F.struct(-F.col("n"), "category")
    )
    places_df = category_counts_df.groupBy("place_id").agg(
        F.max("founder").alias("founder"),
        F.sum("n").alias("n_entries"),
        F.min(category_sort_key)["category"].alias("category"),
    )
    with TableStore(points_df.sparkSession, store_path).commit() as txn:
        txn.replace(
            PLACES_TABLE,
            places_df.select("place_id", "founder.*", "n_entries", "category"),
        )
        txn.replace(PLACE_OF_POINT_TABLE, assigned_df.select("point_id", "place_id"))
        txn.replace(QUARANTINED_POINTS_TABLE, points_df.filter(~is_finite("x", "y")))


def read_point_places(spark: SparkSession, store_path: str) -> DataFrame:
    """Return every ``point_id`` joined to its place. Quarantined points have no place and ``n_entries`` of 0."""
    store = TableStore(spark, store_path)
    assigned_df = skew_safe_join(
        store.read(PLACE_OF_POINT_TABLE),
        SizedFrame.measure(store.read(PLACES_TABLE)),
        ["place_id"],
    )
    quarantined_df = store.read(QUARANTINED_POINTS_TABLE).selectExpr(
        "point_id", "0L AS n_entries"
    )
    return assigned_df.unionByName(quarantined_df, allowMissingColumns=True)


def _normalise_text(col_name: str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters, returning null if the result is empty."""
    return F.nullif(
        F.translate(F.trim(col_name), string.ascii_uppercase, string.ascii_lowercase),
        F.lit(""),
    )
