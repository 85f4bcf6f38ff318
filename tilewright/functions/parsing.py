"""Strict parsers for CSV fields. Malformed input yields null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain cast is too lenient: it also accepts "NaN", "inf", "1f" and hexadecimal numbers.
_DECIMAL_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_DATE_TIME_PATTERN = (
    r"^(?!0000)\d{4}(?:-\d\d-|/\d\d/)\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
)
# Delimiters between the year, month, day and time of day in trip files.
_DATE_SEPARATOR_PATTERN = r"-|/|\s+"


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number as a double, allowing an exponent and surrounding spaces. Overflow yields infinity."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_timestamp_ntz(text: Column) -> Column:
    """Parse a valid timestamp in ``yyyy-MM-dd HH:mm:ss`` or ``yyyy/MM/dd HH:mm:ss`` format."""
    return F.when(
        text.rlike(_DATE_TIME_PATTERN),
        F.replace(text, F.lit("/"), F.lit("-")).try_cast("timestamp_ntz"),
    )


def parse_day_of_month(text: Column) -> Column:
    """Parse the third token of a year-first date as an integer. The other tokens are not validated."""
    day_pattern = rf"^(?>.*?(?:{_DATE_SEPARATOR_PATTERN})){{2}}(.*?)(?:{_DATE_SEPARATOR_PATTERN}|\z)"
    return F.regexp_extract(text, day_pattern, 1).try_cast("int")
