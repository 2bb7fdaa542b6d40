import math
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from zoneweave.domain import AgeBand
from zoneweave.functions.ids import clean_id, format_numeric_id
from zoneweave.functions.labels import age_band, bucket_ages, lookup_label, recode
from zoneweave.functions.numbers import (
    finite_or_null,
    is_digits,
    parse_integer,
    parse_number,
    percentage,
)
from zoneweave.sources.tables import create_literal_table


@pytest.fixture(scope="module")
def apply(spark):
    def evaluate(column_fn, values, data_type="string"):
        df = create_literal_table(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return [result for (result,) in df.select(column_fn(col("value"))).collect()]

    return evaluate


@pytest.fixture(scope="module")
def expect(apply):
    def assert_cases(column_fn, cases, data_type="string"):
        assert dict(zip(cases, apply(column_fn, cases, data_type))) == cases

    return assert_cases


def test_age_bands_are_closed_ranges_with_gaps(expect):
    under_65 = {
        0: "0-17",
        17: "0-17",
        18: "18-44",
        44: "18-44",
        45: "45-64",
        64: "45-64",
    }
    seniors = {65: "65-84", 84: "65-84", 85: "85+", 85.5: "85+", 120: "85+"}
    unmatched = {-1: "Unknown", 17.5: "Unknown", 84.5: "Unknown", None: None}
    expect(age_band, under_65 | seniors | unmatched, "double")


def test_age_band_accepts_custom_bands(expect):
    bands = [AgeBand("minor", 0, 17), AgeBand("adult", 18, None)]
    expect(lambda age: age_band(age, bands), {17: "minor", 99: "adult"}, "int")


def test_bucket_ages_bins_numeric_ages_and_preserves_labels(expect):
    numeric_cases = {"07": "0-17", " 42 ": "18-44", "7.0": "0-17", "-1": "Unknown"}
    expect(
        bucket_ages,
        numeric_cases | {"90+": "90+", "85f": "85f", "NaN": "NaN", None: None},
    )


def test_parse_number_accepts_only_plain_decimals(expect):
    invalid_cases = dict.fromkeys(
        ["90+", "85f", "NaN", "1e1", "7.", ".5", "7\n", "٧", "", None]
    )
    expect(parse_number, {"7": 7, " +17.5 ": 17.5, "-1": -1} | invalid_cases)


def test_parse_integer_accepts_at_most_eighteen_digits(expect):
    invalid_cases = dict.fromkeys(["9" * 19, "+5", "12.5", "1,205", "\t5", ""])
    expect(
        parse_integer, {" 340 ": 340, "-5": -5, "9" * 18: 10**18 - 1} | invalid_cases
    )


def test_is_digits_accepts_only_ascii_digits(expect):
    expect(
        is_digits,
        {"007": True, "7 ": False, "7\n": False, "²": False, "": False, None: None},
    )


def test_finite_or_null_replaces_nan_and_infinities_with_null(apply):
    values = [-1.5, math.nan, math.inf, -math.inf, None]
    assert apply(finite_or_null, values, "double") == [-1.5, None, None, None, None]


def test_percentage_divides_before_multiplying(expect):
    expect(
        lambda total: percentage(lit(7), total),
        {25: 28.000000000000004, 0: None},
        "int",
    )


def test_unmapped_labels_pass_through_recode_and_are_null_in_lookup(expect):
    expect(
        lambda sex: recode(sex, {"W": "F"}), {"W": "F", "M": "M", "w": "w", None: None}
    )
    expect(lambda sex: lookup_label(sex, {"W": "F"}), {"W": "F", "M": None, None: None})


def test_format_numeric_id_returns_digit_strings(expect):
    expect(
        format_numeric_id,
        {710100000123.0: "710100000123", 1.5: None, None: None},
        "double",
    )
    expect(format_numeric_id, {math.inf: None, 1e300: None}, "double")
    expect(format_numeric_id, {35180001: "35180001"}, "bigint")


def test_clean_id_normalizes_without_precision_loss(expect):
    raw_ids = [
        "710100000123.0",
        "7.10100000123E11",
        "7.10100000123e+11",
        " 710100000123 ",
    ]
    invalid_ids = [
        "710100000123.5",
        "1.00000000000000000001",
        "1e15",
        "1e99999999999",
        "(blank)",
    ]
    expect(clean_id, dict.fromkeys(raw_ids, "710100000123"))
    expect(clean_id, dict.fromkeys([*invalid_ids, "-5", "5.", "", None]))
    expect(clean_id, {"007": "007", "007.0": "7", "500e-2": "5", "0e99999999999": "0"})


_NUMERIC_STRINGS = st.from_regex(
    r"[0-2]{1,16}(\.[01]{1,4}|(\.[01]{1,4})?[eE][+-]?1?[0-9])", fullmatch=True
)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(_NUMERIC_STRINGS, min_size=40, max_size=40))
def test_clean_id_matches_decimal_arithmetic_and_is_idempotent(apply, raw_ids):
    numbers = map(Decimal, raw_ids)
    expected = [str(int(n)) if n == int(n) and n < 10**15 else None for n in numbers]
    assert apply(clean_id, raw_ids) == expected
    assert apply(clean_id, expected) == expected
