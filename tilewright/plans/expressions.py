"""Multi-step column computations, structured to prevent the optimizer from duplicating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that each is evaluated once per row.

    With ``withColumns``, the optimizer inlines an expression into every downstream filter that references it.
    Generator output is never inlined.
    """
    values = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns), F.inline(F.array(values))
    )


def with_count_at_or_below(
    df: DataFrame, array_col: str, max_length: int, **values: str
) -> DataFrame:
    """For each ``output=input`` pair of column names, count the elements of a sorted array that are <= input.

    Uses binary search with one projection per iteration, since a single expression would double in size at each step.
    """
    for bit in reversed(range(max_length.bit_length())):
        step, updated_counts = 1 << bit, {}
        for output_col, input_col in values.items():
            offset = output_col if 2 * step <= max_length else "0"
            updated_counts[output_col] = F.expr(
                f"{offset} + IF(get({array_col}, {offset} + {step - 1}) <= {input_col}, {step}, 0)"
            )
        df = df.withColumns(updated_counts)
    return with_columns_once(
        df, **{output_col: F.col(output_col) for output_col in values}
    )
