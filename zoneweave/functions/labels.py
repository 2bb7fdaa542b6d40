"""Recode category labels and bucket ages into bands."""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at, when

from zoneweave.domain import AGE_BANDS, AgeBand
from zoneweave.functions.numbers import is_number

UNKNOWN_AGE = "Unknown"


def lookup_label(label: Column, mapping: Mapping[str, str]) -> Column:
    """Look up the label in ``mapping``, returning null if it is not found."""
    if not mapping:
        return lit(None).cast("string")
    return try_element_at(create_map(*map(lit, chain(*mapping.items()))), label)


def recode(label: Column, mapping: Mapping[str, str]) -> Column:
    """Recode the label using ``mapping``, leaving unmapped labels unchanged."""
    return coalesce(lookup_label(label, mapping), label)


def age_band(age: Column, bands: Sequence[AgeBand] = AGE_BANDS) -> Column:
    """Map a numeric age to its band, or ``Unknown`` if none matches (-1, 17.5). Null stays null."""
    matches = [
        when(
            age >= min_age if max_age is None else age.between(min_age, max_age), label
        )
        for label, min_age, max_age in bands
    ]
    return coalesce(*matches, when(age.isNotNull(), UNKNOWN_AGE))


def bucket_ages(age_text: Column, bands: Sequence[AgeBand] = AGE_BANDS) -> Column:
    """Bucket numeric age strings into bands, leaving non-numeric labels unchanged."""
    band_label = age_band(age_text.try_cast("double"), bands)
    return when(is_number(age_text), band_label).otherwise(age_text)
