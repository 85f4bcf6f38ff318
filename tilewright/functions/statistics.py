"""Test statistics and moments as column expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

Z_95 = 1.96
"""Critical z-score for a two-sided test at the 5% significance level."""

# Hart's rational approximation of the normal tail (Computer Approximations, 1968), highest power first.
_TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
_TAIL_APPROXIMATION_LIMIT = 5 * math.sqrt(2)


def exact_product(a: Column | str, b: Column | str) -> Column:
    """Multiply two integer columns as decimals to avoid overflow and precision loss."""
    a, b = (F.col(factor) if isinstance(factor, str) else factor for factor in (a, b))
    return a.cast("decimal(19, 0)") * b


def scaled_variance(size: Column, total: Column, sum_squares: Column) -> Column:
    """Return ``size`` squared times the population variance of integers. Exact, so constant input gives exactly 0."""
    return sum_squares * size - exact_product(total, total)


def population_moments(size: Column, total: Column, sum_squares: Column) -> Column:
    """Return a struct of ``size``, ``mean`` and ``stddev``, computed from the sum and sum of squares of integers."""
    stddev = F.try_divide(F.sqrt(scaled_variance(size, total, sum_squares)), size)
    return F.struct(
        size.alias("size"),
        F.try_divide(total, size).alias("mean"),
        stddev.alias("stddev"),
    )


def gi_star(sum_col: str = "neighbor_sum", count_col: str = "neighbor_count") -> Column:
    """Compute the Getis-Ord Gi* score from the sum and count of a neighborhood's equally weighted values.

    Requires a ``moments`` column, as returned by ``population_moments``. The score is null if
    all values are equal or the neighborhood is the whole population.
    """
    w = f"CAST({count_col} AS DOUBLE)"
    scale_factor = f"sqrt(try_divide(moments.size * {w} - {w} * {w}, moments.size - 1))"
    return F.expr(
        f"try_divide({sum_col} - moments.mean * {w}, moments.stddev * {scale_factor})"
    )


def two_sided_p_value(z_col: str) -> Column:
    """Compute the two-sided p-value of the z-score in ``z_col`` under the standard normal distribution."""
    abs_z = f"abs({z_col})"

    def build_polynomial(coefficients: Sequence[float]) -> str:
        return reduce(
            lambda acc, c: f"({acc} * {abs_z} + {c}D)",
            coefficients[1:],
            f"{coefficients[0]}D",
        )

    rational_approx = (
        f"{build_polynomial(_TAIL_NUMERATOR)} / {build_polynomial(_TAIL_DENOMINATOR)}"
    )
    continued_fraction = reduce(
        lambda acc, depth: f"({abs_z} + {depth} / {acc})", range(12, 0, -1), abs_z
    )
    far_tail_approx = f"1 / (sqrt(2 * pi()) * {continued_fraction})"
    return F.expr(
        f"2 * exp(-{abs_z} * {abs_z} / 2) * IF({abs_z} < {_TAIL_APPROXIMATION_LIMIT}D, {rational_approx}, {far_tail_approx})"
    )


def mann_kendall_s(series_col: str) -> Column:
    """Compute the Mann-Kendall S statistic (increasing minus decreasing pairs) of a time series in an array column."""
    later_values = f"slice({series_col}, i + 2, size({series_col}))"
    sign_sum_lambda = f"(value, i) -> aggregate({later_values}, 0D, (s, other) -> s + sign(other - value))"
    return F.expr(
        f"CAST(aggregate(transform({series_col}, {sign_sum_lambda}), 0D, (s, part) -> s + part) AS BIGINT)"
    )


def mann_kendall_z(series_col: str, s_col: str) -> Column:
    """Compute the z-score of the Mann-Kendall S statistic in ``s_col``, with tie and continuity corrections."""
    n = f"CAST(size({series_col}) AS BIGINT)"
    tie_sizes = f"transform(array_distinct({series_col}), value -> {n} - size(array_remove({series_col}, value)))"
    tie_correction = (
        f"aggregate({tie_sizes}, 0L, (total, t) -> total + t * (t - 1) * (2 * t + 5))"
    )
    variance = f"({n} * ({n} - 1) * (2 * {n} + 5) - {tie_correction}) / 18"
    return F.expr(f"IF({s_col} = 0, 0D, ({s_col} - sign({s_col})) / sqrt({variance}))")
