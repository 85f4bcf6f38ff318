"""Join results computed from a subset of columns back to the full rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilewright.llm.columns import flatten_struct, unused_column_name
from tilewright.plans.joins import SizedFrame, skew_safe_join
from tilewright.plans.windows import with_row_numbers


def lookup_join(
    df: DataFrame, join_key: Column, lookup: SizedFrame, how: str = "left"
) -> DataFrame:
    """Join to a lookup table on its ``key`` column, adding its other columns unless this is a semi or anti join.

    Rows are packed into one struct to avoid column name collisions. They are not shuffled if the lookup table is small.
    """
    packed = df.select(F.struct("*").alias("_row"), join_key.alias("key"))
    joined = skew_safe_join(packed, lookup, ["key"], how)
    added_columns = [name for name in joined.columns if name not in packed.columns]
    if not added_columns:
        return joined.select("_row.*")
    struct_column = unused_column_name(df, joined)
    return flatten_struct(
        joined.select("_row.*", F.struct(*added_columns).alias(struct_column)),
        struct_column,
    )


class RowKeys:
    """Assigns a unique integer ``key`` to each row, even if ids are null or duplicated.

    The key defaults to the row's id. Rows with a null id, and all but the first row of a duplicate id, get a surrogate
    key above the maximum id, in an order that depends only on row content. Finding these rows reads only the id column,
    and only these rows are shuffled.
    """

    def __init__(self, df: DataFrame, id_column: str) -> None:
        self._name = unused_column_name(df)
        row_id = F.col(id_column).cast("bigint")
        self.key, self.rows, self._renamed = (
            F.col(self._name),
            df.withColumn(self._name, row_id),
            None,
        )
        conflicting_ids = SizedFrame.store(
            df.groupBy(row_id.alias("key"))
            .count()
            .filter("count > 1 OR key IS NULL")
            .select("key")
        )
        if not conflicting_ids.n_rows:
            return
        rows_with_id = df.filter(row_id.isNotNull())
        conflicting_rows = lookup_join(
            rows_with_id, row_id, conflicting_ids, "left_semi"
        ).union(df.filter(row_id.isNull()))
        packed = conflicting_rows.select(
            F.struct("*").alias("row"),
            row_id.alias("id"),
            F.spark_partition_id().alias("task"),
        )
        hashed = packed.withColumn("digest", F.xxhash64(F.to_json("row")))
        numbered = with_row_numbers(hashed, ["id", "digest", "task"], "number")
        first_row_numbers = SizedFrame.at_most(
            numbered.rows.groupBy("id").agg(F.min("number").alias("first")),
            conflicting_ids.n_rows,
        )
        max_id = rows_with_id.agg(F.max(row_id)).first()[0] or 0
        key = F.expr(f"IF(number = first, id, {max_id}L + 1 + number)")
        keyed = skew_safe_join(
            numbered.rows, first_row_numbers, ["id"], "left"
        ).withColumn("key", key)
        self._renamed = SizedFrame.at_most(
            keyed.filter("NOT key <=> id").select("key", "id"), numbered.n_rows
        )
        unique_id_rows = lookup_join(
            rows_with_id, row_id, conflicting_ids, "left_anti"
        ).withColumn(self._name, row_id)
        self.rows = unique_id_rows.union(keyed.select("row.*", "key"))

    def without_keys(self, df: DataFrame) -> DataFrame:
        return df.drop(self._name)

    def as_ids(self, results: DataFrame, *columns: str) -> DataFrame:
        """Map the keys in the given columns back to the original row ids."""
        for name in columns if self._renamed else ():
            id_lookup = self._renamed.rows.select(
                F.col("key").alias(name), F.struct("id").alias("_own")
            )
            joined = skew_safe_join(
                results, self._renamed.narrowed(id_lookup), [name], "left"
            )
            results = joined.withColumn(
                name, F.expr(f"IF(_own IS NULL, `{name}`, _own.id)")
            ).select(*results.columns)
        return results
