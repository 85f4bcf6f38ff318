"""Helpers for adding columns to DataFrames with arbitrary schemas."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from tilewright.llm.arrays import batch_slices_by_size

# Intermediate arrays are tens of times larger than the input text, so limit how much text a task processes at once.
SLICE_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 64


def text_or_empty(name: str = "text") -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by the empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def group_key(*names: str) -> Column:
    """Build a non-null string grouping key from the given columns, treating null as a distinct value."""
    return F.to_json(
        F.array(F.lit(""), *(F.col(name).cast("string") for name in names))
    )


def unused_column_name(*dfs: DataFrame) -> str:
    """Return a column name that is not used by any of the DataFrames, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    return next(
        name
        for suffix in itertools.count()
        if (name := f"_extra{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns. ``explode`` stops downstream filters from re-evaluating it."""
    temp_name = unused_column_name(df)
    return flatten_struct(
        df.withColumn(temp_name, F.explode(F.array(struct))), temp_name
    )


def flatten_struct(df: DataFrame, struct_name: str) -> DataFrame:
    """Replace a struct column with its fields."""
    field_names = df.schema[struct_name].dataType.names
    return df.drop(*field_names).select("*", f"{struct_name}.*").drop(struct_name)


def with_batch_columns(
    df: DataFrame,
    batch_fn: Callable[..., Mapping[str, object]],
    inputs: Sequence[Column],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_fn`` to Arrow arrays of the ``inputs``.

    Only the input columns are sent to Python. The first must contain strings or lists, and its size determines how
    batches are sliced.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in batch_slices_by_size(
                _row_sizes(batch.field(0)), SLICE_BYTES
            ):
                result = batch_fn(*batch[batch_slice].flatten())
                columns = [
                    _to_arrow_array(field.type, result[field.name]) for field in fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)
        # Python workers are reused across tasks and would otherwise retain their largest batch's memory while idle.
        pa.default_memory_pool().release_unused()

    batch_udf = F.arrow_udf(process_batches, result_type)
    return with_struct_fields(
        df,
        batch_udf(
            F.struct(*(column.alias(f"input{i}") for i, column in enumerate(inputs)))
        ),
    )


def _row_sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        return (
            pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64) * 4
            + _ROW_OVERHEAD_BYTES
        )
    return (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )


def _to_arrow_array(data_type: pa.DataType, values: object) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
