import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, settings
from tilewright.functions import clock, geometry, parsing, statistics
from tilewright.functions.geometry import Box
from tilewright.functions.sampling import in_sample


def evaluate_expression(spark, data_type, values, expression):
    """Evaluate the expression on a column ``v`` holding the given values and return the results in order."""
    return [
        row[0]
        for row in make_df(spark, f"v {data_type}", [(value,) for value in values])
        .select(expression)
        .collect()
    ]


def test_box_sorts_bounds_and_rejects_invalid_bounds():
    assert Box.between(35.08, 32.99, -113.79, -109.73) == Box(
        32.99, -113.79, 35.08, -109.73
    )
    for bounds in [(1, 0, 0, 1), (math.nan, 0, 1, 1)]:
        with pytest.raises(ValueError):
            Box(*bounds)


def test_is_finite_is_never_null(spark):
    values = [0.0, -1.7e308, None, math.nan, math.inf, -math.inf]
    assert evaluate_expression(spark, "double", values, geometry.is_finite("v")) == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_snap_to_grid_works_at_any_magnitude(spark):
    assert evaluate_expression(
        spark, "double", [0.3, -0.4, 1.7e308], geometry.snap_to_grid("v", 0.25)
    ) == [0.25, -0.5, 1.7e308]
    assert [geometry.power_of_two_below(length) for length in (0.04, 1.0, 3.0)] == [
        1 / 32,
        0.5,
        2.0,
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_decimal_accepts_only_decimal_notation(spark, ansi):
    cases = {"1": 1.0, " -1.5e1 ": -15.0, "+.5": 0.5, "5.": 5.0, "1E-400": 0.0}
    cases |= dict.fromkeys(
        ["", "NaN", "inf", "1f", "0x1p3", "1 2", "--1", "1e", "1\n", "١", None]
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate_expression(
            spark, "string", cases, parsing.parse_decimal(F.col("v"))
        ) == list(cases.values())


def test_parse_timestamp_ntz_rejects_invalid_input_and_ignores_time_zone(spark):
    cases = {
        "2015-03-08 02:30:00": datetime(2015, 3, 8, 2, 30),
        "2016/02/29 23:59:59": datetime(2016, 2, 29, 23, 59, 59),
    }
    cases |= dict.fromkeys(
        [
            "2015-02-29 00:00:00",
            "2015-01-02T03:04:05",
            "2015-01/02 03:04:05",
            "2015-01-02 03:04",
        ]
    )
    assert evaluate_expression(
        spark, "string", cases, parsing.parse_timestamp_ntz(F.col("v"))
    ) == list(cases.values())


def test_parse_day_of_month_uses_third_token(spark):
    cases = {
        "2015-01-09 07:41": 9,
        "2015/02/31": 31,
        "1/15/2015 10:00": 2015,
        "2015-01-09T07": None,
        "2015-01": None,
    }
    assert evaluate_expression(
        spark, "string", cases, parsing.parse_day_of_month(F.col("v"))
    ) == list(cases.values())


def test_time_functions_ignore_daylight_saving(spark):
    start = datetime(2015, 3, 8, 2, 44, 59)
    end = datetime(2015, 3, 8, 4)
    timestamps_df = make_df(spark, "a timestamp_ntz, b timestamp_ntz", [(start, end)])
    row = timestamps_df.select(
        clock.floor_to_minutes("a", 15),
        clock.seconds_between("a", "b"),
        clock.hour_of_week("a"),
        clock.month_start("a"),
    ).first()
    assert row == (datetime(2015, 3, 8, 2, 30), 4501, 6 * 24 + 2, date(2015, 3, 1))


def test_date_range_includes_entire_end_date(spark):
    date_range = clock.DateRange(date(2015, 1, 1), date(2015, 1, 2))
    timestamps = [
        datetime(2014, 12, 31, 23, 59),
        datetime(2015, 1, 1),
        datetime(2015, 1, 2, 23, 59),
        datetime(2015, 1, 3),
    ]
    assert evaluate_expression(
        spark, "timestamp_ntz", timestamps, date_range.holds("v")
    ) == [False, True, True, False]
    with pytest.raises(ValueError):
        clock.DateRange(date(2015, 1, 2), date(2015, 1, 1))


def test_p_values_match_erfc(spark):
    z_scores = [step / 8 for step in range(-240, 240)]
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores]
    p_values = evaluate_expression(
        spark, "double", z_scores, statistics.two_sided_p_value("v")
    )
    assert p_values == pytest.approx(expected, rel=1e-8, abs=0)


def test_mann_kendall_matches_hand_computed_values(spark):
    series_df = spark.sql("SELECT array(1, 3, 3, 4) AS series").withColumn(
        "s", statistics.mann_kendall_s("series")
    )
    s, z = series_df.select("s", statistics.mann_kendall_z("series", "s")).first()
    assert (s, z) == pytest.approx((5, 4 / math.sqrt((4 * 3 * 13 - 2 * 1 * 9) / 18)))


def test_samples_are_nested_and_match_requested_fraction(spark):
    in_small, in_large = (in_sample(fraction, "id") for fraction in (0.1, 0.3))
    sizes = (
        spark.range(50_000)
        .agg(
            F.count_if(in_small), F.count_if(in_large), F.count_if(in_small & ~in_large)
        )
        .first()
    )
    assert sizes == pytest.approx((5000, 15_000, 0), rel=0.05)
