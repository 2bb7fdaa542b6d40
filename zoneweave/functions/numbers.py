"""Numeric parsing and arithmetic helpers that return null instead of failing."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

_DIGITS_PATTERN = r"\A[0-9]+\z"
_DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"
_INTEGER_PATTERN = r"\A *-?[0-9]{1,18} *\z"


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    column = col(value) if isinstance(value, str) else value
    return when(F.abs(column) < math.inf, column)


def is_digits(text: Column) -> Column:
    """Check whether the text contains only ASCII digits."""
    return text.rlike(_DIGITS_PATTERN)


def is_number(text: Column) -> Column:
    """Check whether the text is an optionally signed plain decimal, ignoring surrounding spaces."""
    return text.rlike(_DECIMAL_PATTERN)


def parse_number(text: Column) -> Column:
    """Parse a plain decimal string as a double, returning null if it is invalid.

    A cast alone would also accept ``85f`` and ``NaN``.
    """
    return when(is_number(text), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse up to 18 digits with an optional minus sign as a bigint, otherwise return null."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``part / total * 100``, or null if the total is zero."""
    return try_divide(part, total) * 100
