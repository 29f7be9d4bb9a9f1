"""Strict parsing of numbers, dates and flags from loosely typed feeds."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts '12d', 'Infinity' and hexadecimal, none of which are valid numbers in a feed.
NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"

# Larger values would overflow the sums of squares during fitting, so they are treated as infinite.
MAX_FIT_VALUE = 1e100

# Lowercase strings that parse as true.
TRUE_VALUES = ("true", "1", "yes")


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinite values. Relies on Spark ordering NaN above every number."""
    return F.abs(value) <= sys.float_info.max


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def parse_number(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation, or return null if invalid."""
    return F.when(text.rlike(NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_whole_number(text: Column) -> Column:
    """Parse an integer such as '12', '12.0' or '1.2e1', or return null. IDs beyond double precision stay exact."""
    decimal_value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("decimal(38, 18)"))
    return F.when(
        decimal_value == F.floor(decimal_value), decimal_value.try_cast("bigint")
    )


def parse_date(text: Column) -> Column:
    """Parse a calendar date in yyyy-mm-dd format, or return null if invalid."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_flag(value: Column) -> Column:
    """Return 1 if the value is in `TRUE_VALUES` (case-insensitive), else 0. Whitespace is not trimmed."""
    return F.when(F.lower(value.cast("string")).isin(*TRUE_VALUES), 1).otherwise(0)
