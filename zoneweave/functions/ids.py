"""Extract unit ID prefixes and normalize IDs that were stored as numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    ltrim,
    regexp_extract,
    rpad,
    rtrim,
    substring,
    trim,
    when,
)

from zoneweave.domain import REGION_PREFIX_LENGTH
from zoneweave.functions.numbers import is_digits

_NUMBER_PATTERN = r"\A([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?\z"
# Spreadsheets keep 15 significant digits, so a longer ID stored as a number may lose precision.
_MAX_EXACT_DIGITS = 15


def region_prefix(unit_id: Column | str) -> Column:
    """Return the region prefix of a unit ID."""
    return substring(unit_id, 1, REGION_PREFIX_LENGTH)


def format_numeric_id(number: Column) -> Column:
    """Format a numeric ID as a digit string, or return null if it is not an integer.

    A direct cast to string would produce scientific notation, such as ``7.101E11``.
    """
    decimal_id = number.try_cast("decimal(38, 0)")
    return when(number % 1 == 0, decimal_id.cast("string"))


def clean_id(raw: Column) -> Column:
    """Id text such as ``710100000123.0`` or ``7.10100000123E11`` as plain digits, else null.

    Text of digits alone keeps its leading zeros. The decimal point is moved within the text, so
    no rounding can pass off a fraction as a whole number.
    """
    text = trim(raw)
    int_part, frac_part, exponent = (
        regexp_extract(text, _NUMBER_PATTERN, i) for i in (1, 2, 3)
    )
    significant_digits = ltrim(concat(int_part, frac_part), lit("0"))
    exponent_value = (
        when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
    )
    width = exponent_value + length(significant_digits) - length(frac_part)
    min_width = length(rtrim(significant_digits, lit("0")))
    return (
        when(is_digits(text), text)
        .when((int_part != "") & (significant_digits == ""), "0")
        .when(
            (int_part != "") & width.between(min_width, _MAX_EXACT_DIGITS),
            rpad(significant_digits, width.try_cast("int"), "0"),
        )
    )
