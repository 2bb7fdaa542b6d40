"""Domain constants for small-area planning: index dimensions, age bands and ID format."""

from typing import NamedTuple


class AgeBand(NamedTuple):
    """An inclusive age range. ``oldest`` is None for the open-ended top band."""

    label: str
    youngest: int
    oldest: int | None


# Quintile column of the marginalization index -> the dimension's name in reports.
DIMENSIONS = {
    "residential_instability": "Residential_Instability",
    "material_deprivation": "Material_Deprivation",
    "dependency": "Dependency",
    "ethnic_concentration": "Ethnic_Concentration",
}
QUINTILES = (1, 2, 3, 4, 5)

# Age bands used in published projections.
AGE_BANDS = (
    AgeBand("0-17", 0, 17),
    AgeBand("18-44", 18, 44),
    AgeBand("45-64", 45, 64),
    AgeBand("65-84", 65, 84),
    AgeBand("85+", 85, None),
)
BAND_LABELS = tuple(band.label for band in AGE_BANDS)
LIFE_STAGES = {
    "children": ("0-17",),
    "working_age": ("18-44", "45-64"),
    "seniors": ("65-84", "85+"),
}

SEXES = ("M", "F")
# Projections encode female as W, while the census uses F.
PROJECTION_SEX_ALIASES = {"W": "F"}

STRATUM_COLUMNS = ("region_short", "age_group", "sex")

# Lengths of the unit ID prefixes that identify the province and the region.
PROVINCE_PREFIX_LENGTH = 2
REGION_PREFIX_LENGTH = 4

CURRENT_CENSUS = "CA21"
PREVIOUS_CENSUS = "CA16"
UNIT_LEVEL = "DA"
