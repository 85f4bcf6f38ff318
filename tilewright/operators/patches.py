"""A hierarchical spatial index for unbounded searches between two large point sets, where no single tile size fits.

The *sites* (indexed points) are sorted along a Hilbert curve and split into *patches* of equal row count, which are
small in dense areas and large in sparse ones. Consecutive patches are aggregated into parent patches until only a few
remain. A *probe* (query point) is joined to the top-level summaries, keeps the relevant patches as *candidates*, and is
then joined to their children, level by level.

Patches are assigned by row number, so skewed data cannot overfill one. The coarse levels are small and are broadcast.
Levels too large to broadcast use a shuffle join in which hot patches are salted.

Fan-out is highest in the two finest levels, so these can be nested into *bundles*: one row per group of sibling
patches, with all their sites. A probe is then shuffled once per candidate bundle and fans out only within the task.

Candidates outnumber probes, so they are not sorted on the way to the bundles: the probes are sorted once, and broadcast
joins preserve that order. A shuffle join of candidates uses enough partitions to sort them in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilewright.functions.geometry import hilbert_index
from tilewright.operators.tiling import PointSpread
from tilewright.plans.expressions import with_columns_once, with_count_at_or_below
from tilewright.plans.joins import (
    SizedFrame,
    row_salt,
    salted_join,
    shuffle_partition_count,
    shuffled_by,
    skew_safe_join,
    sort_partition_count,
)
from tilewright.plans.windows import first_rows, with_row_numbers

PATCH_ROWS_SETTING = "spark.tilewright.patchRows"
DEFAULT_PATCH_ROWS = 16


class PatchIndex:
    """A spatial index of nested patches, each summarized by ``n_sites`` and the min and max of given columns."""

    def __init__(
        self,
        sites: DataFrame,
        lowest: Mapping[str, Column],
        highest: Mapping[str, Column] | None = None,
    ) -> None:
        lowest, highest = {**lowest, "_index": F.col("_index")}, highest or {}
        self._n_parts = fanout = int(
            sites.sparkSession.conf.get(PATCH_ROWS_SETTING, str(DEFAULT_PATCH_ROWS))
        )
        if fanout < 2:
            raise ValueError(
                f"{PATCH_ROWS_SETTING} must be at least 2, but is {fanout}"
            )
        self.sites_per_bundle = fanout**2
        self._curve = hilbert_index(PointSpread.of(sites).box)
        indexed = with_columns_once(sites, _index=self._curve, _tie=row_salt(sites))
        numbered = with_row_numbers(indexed, ["_index", "_tie"], "_part")
        self.n_sites = numbered.n_rows

        leaf_cols = [
            value.alias(name)
            for name, value in {
                **lowest,
                **highest,
                "n_sites": F.lit(1).cast("bigint"),
            }.items()
        ]
        min_max_aggs = [F.min(name).alias(name) for name in lowest] + [
            F.max(name).alias(name) for name in highest
        ]
        self._summary = [*min_max_aggs, F.sum("n_sites").alias("n_sites")]
        self.levels = [
            SizedFrame.store(
                numbered.rows.select(
                    "_part", *leaf_cols, F.struct(*sites.columns).alias("site")
                )
            )
        ]
        """Index levels, from the coarsest patches to individual sites. The parent of part ``p`` is ``p DIV fanout``."""
        while self.levels[0].n_rows > fanout:
            by_parent = self.levels[0].rows.groupBy(
                F.expr(f"_part DIV {fanout} AS _part")
            )
            self.levels.insert(0, SizedFrame.store(by_parent.agg(*self._summary)))

    def at_home(self, probes: DataFrame, n_sites: Column) -> DataFrame:
        """Add ``_home``, the sites in the patches around each probe's position on the Hilbert curve.

        Takes enough patches for ``n_sites`` sites, limited to a single bundle. These sites are almost always close to
        the probe, so they give a search a good initial bound.
        """
        fanout = self._n_parts

        def locate_child(df: DataFrame, patches: SizedFrame) -> DataFrame:
            return with_count_at_or_below(
                _look_up_patches(df, patches), "_starts", fanout, _n_started="_index"
            )

        located = with_columns_once(
            probes, _index=self._curve, _patch=F.lit(0).cast("bigint")
        )
        for level in self.levels[:-2]:
            by_parent = level.rows.groupBy(F.expr(f"_part DIV {fanout} AS _patch"))
            starts = level.narrowed(
                by_parent.agg(F.sort_array(F.collect_list("_index")).alias("_starts"))
            )
            child_id = F.expr(
                f"_patch * {fanout} + greatest(_n_started - 1, 0) AS _patch"
            )
            located = locate_child(located, starts).select(
                *probes.columns, "_index", child_id
            )
        bundles = self._bundles.rows.selectExpr(
            "_patch", "_parts._index AS _starts", "_parts._sites"
        )
        n_patches = F.least(F.ceil(n_sites / fanout), F.size("_sites")).cast("int")
        slice_start = F.least(
            F.col("_n_started") - F.shiftright(n_patches, 1),
            F.size("_sites") - n_patches + 1,
        )
        home_sites = F.flatten(
            F.slice("_sites", F.greatest(slice_start, F.lit(1)), n_patches)
        )
        with_bundles = locate_child(located, self._bundles.narrowed(bundles))
        return with_columns_once(with_bundles, _home=home_sites).select(
            *probes.columns, "_home"
        )

    def route(
        self,
        probes: DataFrame,
        key: Sequence[str],
        condition: Column,
        prune: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Join each probe, identified by a unique ``key``, to the summary and ``site`` struct of each matching site.

        A site is treated as a patch of size one. At each level, a probe is joined to the patches whose summary
        satisfies ``condition``. ``prune`` may then drop candidates or update the probe's columns based on its other
        candidates.
        """
        return self._descend(
            _repartition_by_probe(probes, key), self.levels, condition, prune
        ).drop("_patch", "_part")

    def route_to_bundles(
        self,
        probes: DataFrame,
        key: Sequence[str],
        condition: Column,
        prune: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Route one probe per ``key`` down to the bundles, and pair it with each ``site`` of the matching patches.

        The arguments are as for ``route``. ``prune`` receives candidates sorted by ``key``, so a window with no further
        ordering needs no sort. The pairs stay co-located with their bundles, so the caller can filter before a shuffle.
        """
        candidates = first_rows(_repartition_by_probe(probes, key), key, by=key)
        if coarse_levels := self.levels[:-2]:
            candidates = self._descend(candidates, coarse_levels, condition, prune)
        with_bundles = _look_up_patches(
            candidates.select(*probes.columns, F.col("_part").alias("_patch")),
            self._bundles,
        )
        with_patches = with_bundles.select(*probes.columns, F.inline("_parts")).filter(
            condition
        )
        return with_patches.select(*probes.columns, F.explode("_sites").alias("site"))

    @cached_property
    def _bundles(self) -> SizedFrame:
        """One row per patch two levels above the sites, with ordered child summaries and ``_sites`` in ``_parts``."""
        sites = self.levels[-1]
        parent_id = F.expr(f"_part DIV {self._n_parts}")
        contents = sites.rows.withColumn("_part", parent_id)
        if len(self.levels) > 1:
            # The parent level already has one summary per patch, so avoid shuffling the per-site summaries.
            contents = contents.select("_part", "site").unionByName(
                self.levels[-2].rows, allowMissingColumns=True
            )
        shuffled = shuffled_by(
            contents.withColumn("_patch", parent_id),
            ["_patch"],
            sort_partition_count(sites),
        )
        children = shuffled.groupBy("_patch", "_part").agg(
            *self._summary, F.collect_list("site").alias("_sites")
        )
        child_structs = F.collect_list(F.struct(*children.drop("_patch").columns))
        sorted_structs = F.array_sort(
            child_structs, lambda a, b: (a["_part"] - b["_part"]).cast("int")
        )
        return SizedFrame.store(
            children.groupBy("_patch").agg(sorted_structs.alias("_parts"))
        )

    def _descend(
        self,
        probes: DataFrame,
        levels: Sequence[SizedFrame],
        condition: Column,
        prune: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        def prepare_next_level(candidates: DataFrame) -> DataFrame:
            return candidates.select(*probes.columns).withColumnRenamed(
                "_part", "_patch"
            )

        parent_id = F.expr(f"_part DIV {self._n_parts}")
        top_level, *lower_levels = (
            level.narrowed(level.rows.withColumn("_patch", parent_id))
            for level in levels
        )
        candidates = prune(
            prepare_next_level(probes)
            .join(F.broadcast(top_level.rows), "_patch")
            .filter(condition)
        )
        for children in lower_levels:
            candidates = prune(
                _join_on_patch(
                    prepare_next_level(candidates), children, "inner", condition
                )
            )
        return candidates


def _look_up_patches(candidates: DataFrame, patches: SizedFrame) -> DataFrame:
    """Left-join each candidate to the single row for its patch.

    An inner join might split the patch side across salt buckets and replicate the candidates to each bucket.
    """
    return _join_on_patch(candidates, patches, "left")


def _join_on_patch(
    candidates: DataFrame,
    patches: SizedFrame,
    how: str,
    condition: Column | None = None,
) -> DataFrame:
    if patches.broadcastable:
        return skew_safe_join(candidates, patches, ["_patch"], how, condition)
    # Materialize the candidates because a salted join reads its input twice.
    stored = SizedFrame.store(candidates)
    return salted_join(
        stored.rows,
        patches.rows,
        ["_patch"],
        how,
        condition,
        width=sort_partition_count(stored, patches),
    )


def _repartition_by_probe(probes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition probes by ``key`` before they fan out, so that windows over their candidates need no extra shuffle.

    Each probe starts at the root, ``_part`` 0, which is the parent of all top-level patches.
    """
    at_root = with_columns_once(probes, _part=F.lit(0).cast("bigint"))
    return at_root.repartition(shuffle_partition_count(probes.sparkSession), *key)
