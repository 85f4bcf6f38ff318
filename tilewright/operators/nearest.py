"""K-nearest-neighbour (kNN) joins without a distance limit.

Results contain the non-coordinate columns of both sides, plus a 1-based ``rank`` and ``dist``. Both sides need a unique
key. Distance ties are broken by the key of the side being searched.

For each probe (query point), the sites (indexed points) in its home patch give an upper bound on the k-th nearest
distance. The probe then traverses the ``PatchIndex``, pruning patches beyond that bound. At each level, the bound may
be tightened to the maximum distance to the nearest patches that together contain k sites. Individual sites are
compared only within their bundles, and each task emits at most k candidates per probe.
"""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilewright.functions.geometry import BOUNDS_COLUMNS, Box, filter_valid_points
from tilewright.operators.containment import RectLookup
from tilewright.operators.patches import PatchIndex
from tilewright.plans.joins import SizedFrame
from tilewright.plans.scratch import materialize
from tilewright.plans.windows import top_rows

EARTH_RADIUS_KM = 6371.0
GLOBE = Box(-90.0, -180.0, 90.0, 180.0)

_UNIT_AXES = ("unit_x", "unit_y", "unit_z")
# Maps each probe coordinate to the columns holding a site's lower and upper bounds on that axis.
_CoordinateSpace = Mapping[str, tuple[str, str]]
_PLANE = {axis: (axis, axis) for axis in "xy"}
_UNIT_SPHERE = {axis: (axis, axis) for axis in _UNIT_AXES}
_RECTANGLES = {"x": ("xmin", "xmax"), "y": ("ymin", "ymax")}


def nearest_join(
    probes: DataFrame,
    points: DataFrame,
    k: int | Column,
    probe_key: str = "probe_id",
    point_key: str = "point_id",
) -> DataFrame:
    """Join each probe to its ``k`` nearest points, or to all if there are fewer. ``k`` may be a probe column."""
    return _nearest_sites(
        filter_valid_points(probes),
        filter_valid_points(points),
        k,
        probe_key,
        point_key,
    )


def nearest_join_on_globe(
    probes: DataFrame,
    points: DataFrame,
    k: int | Column,
    probe_key: str = "probe_id",
    point_key: str = "point_id",
) -> DataFrame:
    """Run a kNN join by great-circle distance ``dist_km``, with ``x`` as latitude and ``y`` as longitude.

    Like ``nearest_join``, but searches by chord distance on the unit sphere, which ranks points the same as arc length
    and needs no special case for the poles or the antimeridian. Rows with out-of-range coordinates are dropped.
    """

    def with_unit_vector(df: DataFrame) -> DataFrame:
        lat, lon = F.radians("x"), F.radians("y")
        unit_vector = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
        return df.filter(GLOBE.holds_point()).withColumns(
            dict(zip(_UNIT_AXES, unit_vector))
        )

    neighbors = _nearest_sites(
        with_unit_vector(probes),
        with_unit_vector(points),
        k,
        probe_key,
        point_key,
        _UNIT_SPHERE,
    )
    arc_km = 2 * EARTH_RADIUS_KM * F.asin(F.least(F.col("dist") / 2, F.lit(1.0)))
    return neighbors.withColumn("dist_km", arc_km).drop("dist")


def nearest_other_points(
    points: DataFrame, k: int, key: str = "point_id", keep_unmatched: bool = False
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours as ``neighbor_id``, excluding the point itself.

    With ``keep_unmatched``, a point with no neighbours gets one row with null neighbour columns.
    """
    probes = filter_valid_points(points).select(key, "x", "y")
    sites = probes.withColumnRenamed(key, "neighbor_id")
    return _nearest_sites(
        probes,
        sites,
        k,
        key,
        "neighbor_id",
        skip_self=True,
        keep_unmatched=keep_unmatched,
    )


def nearest_rects(
    points: DataFrame,
    rects: DataFrame,
    k: int | Column = 1,
    point_key: str = "point_id",
    rect_key: str = "rect_id",
) -> DataFrame:
    """Join each point to its ``k`` nearest rectangles. A rectangle that contains the point is at distance 0.

    If there are no rectangles, each point gets one row with null rectangle columns.
    """
    centres = {
        axis: F.col(low) / 2 + F.col(high) / 2
        for axis, low, high in zip("xy", BOUNDS_COLUMNS[:2], BOUNDS_COLUMNS[2:])
    }
    sites = rects.withColumns(centres)
    return _nearest_sites(
        filter_valid_points(points),
        sites,
        k,
        point_key,
        rect_key,
        _RECTANGLES,
        keep_unmatched=True,
    )


def nearest_rects_from_outside(points: DataFrame, rects: DataFrame) -> DataFrame:
    """Return the nearest rectangle for each point that is not contained in any rectangle."""
    outside_points = RectLookup(
        SizedFrame.store(rects.select(*BOUNDS_COLUMNS).distinct())
    ).outside(points)
    return nearest_rects(materialize(outside_points), rects).drop("rank")


def predict_knn_labels(
    points: DataFrame, label: Column, k: int, key: str = "point_id"
) -> DataFrame:
    """Classify each point with a null label by its ``k`` nearest labelled points.

    Returns ``key`` and ``predicted``, the label with the most ``votes``. Ties go to the label of the nearest neighbour.
    """
    samples = filter_valid_points(points).select(
        key, "x", "y", label.alias("predicted")
    )
    unlabelled = samples.filter("predicted IS NULL").drop("predicted")
    labelled = samples.filter("predicted IS NOT NULL").withColumnRenamed(
        key, "voter_id"
    )
    neighbors = _nearest_sites(
        unlabelled, labelled, k, key, "voter_id", keep_unmatched=True
    ).repartition(key)
    votes = F.count("predicted").cast("int").alias("votes")
    vote_counts = neighbors.groupBy(key, "predicted").agg(
        votes, F.min("rank").alias("first_voter")
    )
    return top_rows(vote_counts, [F.desc("votes"), "first_voter"], 1, by=[key]).select(
        key, "predicted", "votes"
    )


def _nearest_sites(
    probes: DataFrame,
    sites: DataFrame,
    k: int | Column,
    probe_key: str,
    site_key: str,
    space: _CoordinateSpace = _PLANE,
    *,
    skip_self: bool = False,
    keep_unmatched: bool = False,
) -> DataFrame:
    coord_cols = list(
        dict.fromkeys(name for bounds in space.values() for name in bounds)
    )
    probe_cols = [probe_key, *probes.drop(probe_key, "x", "y", *coord_cols).columns]
    site_cols = [site_key, *sites.drop(site_key, "x", "y", *coord_cols).columns]
    probes = probes.withColumns(
        {"_k": F.lit(k).cast("bigint"), "_bound": F.lit(math.inf)}
    ).filter("_k > 0")

    # Among sites with identical coordinates, only those with the lowest keys can appear in the result.
    max_k = k if isinstance(k, int) else probes.agg(F.max("_k")).first()[0] or 0
    eligible = materialize(
        top_rows(sites, [site_key], max(max_k, 0) + skip_self, by=coord_cols).drop(
            "rank"
        )
    )
    lower_bounds = {f"_low_{axis}": F.col(low) for axis, (low, _) in space.items()}
    index = PatchIndex(
        eligible,
        lower_bounds,
        {f"_high_{axis}": F.col(high) for axis, (_, high) in space.items()},
    )
    if index.n_sites <= skip_self:
        dtypes = {
            **{name: sites.schema[name].dataType for name in site_cols},
            "rank": "int",
            "dist": "double",
        }
        null_cols = (
            F.lit(None).cast(dtype).alias(name) for name, dtype in dtypes.items()
        )
        return probes.select(*probe_cols, *null_cols).filter(F.lit(keep_unmatched))

    def sum_squares(template: str) -> Column:
        return F.expr(
            " + ".join(f"{template} * {template}".format(axis) for axis in space)
        )

    min_dist_sq = sum_squares("greatest(_low_{0} - {0}, 0D, {0} - _high_{0})")
    max_dist_sq = sum_squares("greatest({0} - _low_{0}, _high_{0} - {0})")
    n_needed = F.col("_k") + int(skip_self)
    probe_window = Window.partitionBy(probe_key)

    def prune_candidates(candidates: DataFrame) -> DataFrame:
        n_sites = F.col("n_sites")
        # A running total sorts all candidates at every level, so skip it when a single patch holds enough sites.
        if max_k + skip_self > index.sites_per_bundle:
            n_sites = F.sum(n_sites).over(
                probe_window.orderBy("_far").rowsBetween(Window.unboundedPreceding, 0)
            )
        flagged = candidates.withColumn("_far", max_dist_sq).withColumn(
            "_enough", n_sites >= n_needed
        )
        bound = F.least(
            "_bound", F.min(F.expr("IF(_enough, _far, NULL)")).over(probe_window)
        )
        return flagged.withColumn("_bound", bound).filter(
            min_dist_sq <= F.col("_bound")
        )

    def squared_distance_to(site: Column) -> Column:
        deltas = [
            F.greatest(site[low] - F.col(v), F.lit(0.0), F.col(v) - site[high])
            for v, (low, high) in space.items()
        ]
        return functools.reduce(operator.add, (delta * delta for delta in deltas))

    # Fetch twice as many sites as needed, so the nearer half surrounds the probe instead of following the curve.
    seeded = index.at_home(probes, 2.0 * n_needed)
    kth_index = F.least(n_needed - 1, F.size("_home")).cast("int")
    initial_bound = F.get(
        F.sort_array(F.transform("_home", squared_distance_to)), kth_index
    )
    bounded = seeded.withColumn("_bound", F.least("_bound", initial_bound)).drop(
        "_home"
    )

    candidates = index.route_to_bundles(
        bounded, [probe_key], min_dist_sq <= F.col("_bound"), prune_candidates
    )
    within_bound = candidates.withColumn(
        "_near", squared_distance_to(F.col("site"))
    ).filter("_near <= _bound")
    pairs = within_bound.select(
        *probe_cols,
        *(F.col("site")[name].alias(name) for name in site_cols),
        "_k",
        "_near",
    )
    if skip_self:
        pairs = pairs.filter(F.col(probe_key) != F.col(site_key))
    ranked = top_rows(pairs, ["_near", site_key], max(max_k, 0), by=[probe_key])
    return ranked.filter("rank <= _k").select(
        *probe_cols, *site_cols, "rank", F.sqrt("_near").alias("dist")
    )
