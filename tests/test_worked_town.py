"""Check queries against hand-calculated results for a synthetic town of four units.

unit      zones (weights)      people   homes   rented     income   quintile
STRADDLER A (3/4), B (1/4)     400      100     20         50       1
TIED      B (1/2), C (1/2)     100      40      20         80       5
PARTIAL   A (1/2), no zone     400      20      suppressed 30       3 and 4
EMPTY     D (1)                0        0       0          10       2
"""

import math
from datetime import datetime

import pytest

from tests.tables import write_tables
from tests.workbooks import workbook
from zoneweave.queries import discover_queries

STRADDLER, TIED, PARTIAL, EMPTY = UNITS = "71011", "71012", "71013", "71014"
MAY, JUNE, JULY = (datetime(2023, month, 1) for month in (5, 6, 7))
INSTABILITY = "Residential_Instability"
DEPRIVATION = "Material_Deprivation"


def make_census_rows(variable, values, dataset="CA21", pulled_at=MAY):
    return [
        (unit, dataset, "DA", variable, value, pulled_at)
        for unit, value in values.items()
    ]


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    locations = [("A", STRADDLER, "M1"), ("A", STRADDLER, "M1"), ("A", STRADDLER, "M2")]
    locations += [
        ("B", STRADDLER, "M2"),
        ("B", TIED, "M2"),
        ("C", TIED, None),
        ("A", PARTIAL, "M1"),
    ]
    locations += [(None, PARTIAL, "M1"), ("D", EMPTY, "M3"), ("A", None, "M1")]
    sheet_rows = [
        ["DA_UID", "AgeGroup", "Sex", "Sum of Pop"],
        [71011, "0-17", "M", 2.5],
    ]
    return write_tables(
        tmp_path_factory.mktemp("town"),
        postal_codes=[(f"P{i}", *location) for i, location in enumerate(locations)],
        postal_changes=[
            *[(1, "P0", "move", "C", TIED, MAY, JULY)] * 2,
            (2, "P0", "move", "B", None, MAY, MAY),
            (3, "P0", "retire", "B", None, JUNE, JUNE),
            (4, "P0", "add", "D", EMPTY, JULY, JULY),
            (5, "P1", "MOVE", "D", EMPTY, JULY, JULY),
        ],
        catchment_zones=[
            ("north", "A"),
            ("north", "A"),
            ("north", "B"),
            ("island", "D"),
        ],
        zone_borders=[
            (1, "A", "B", 9),
            (2, "B", "A", 9),
            (3, "B", "C", 0),
            (4, "C", "D", 9),
        ],
        area_population=zip(UNITS, [400, 100, 400, 0]),
        area_index=[
            (STRADDLER, 1, None, None, None, 1.0, 2.0),
            (TIED, 5, None, None, None, 3.0, 2.0),
            (PARTIAL, 3, None, None, None, 1.0),
            (PARTIAL, 4, None, None, None, math.nan),
            (EMPTY, 2, None, None, None, 9.0),
        ],
        census_catalog=[
            ("v_4", "Boys to 14", "count", None, "M", 0, 14),
            ("v_6", "Boys from 15", "count", None, "M", 15, 17),
            ("v_24", "Men from 65", "count", None, "M", 65, None),
            ("v_26", "Homes", "count"),
            ("v_27", "Rented homes", "count", "v_26"),
            ("v_37", "Income", "statistic"),
        ],
        census_values=[
            *make_census_rows("v_4", {STRADDLER: 10, TIED: 4}),
            *make_census_rows("v_6", {STRADDLER: 5}),
            *make_census_rows("v_24", {STRADDLER: 9}),
            *make_census_rows("v_26", dict(zip(UNITS, [100, 40, 20, 0]))),
            *make_census_rows(
                "v_26", {STRADDLER: 80, PARTIAL: math.nan, EMPTY: 0}, dataset="CA16"
            ),
            *make_census_rows("v_27", dict(zip(UNITS, [20, 20, 10, 0]))),
            *make_census_rows("v_27", {PARTIAL: None}, pulled_at=JUNE),
            *make_census_rows("v_37", dict(zip(UNITS, [50, 80, 30, 10]))),
        ],
        region_prefixes=[("7101", "Town", "Town Board")],
        control_totals=[
            ("Town", "0-17", "M", 100),
            ("Town", "18-44", "F", 50),
            ("Town", "85+", "F", 0),
        ],
        area_baseline=[
            (STRADDLER, "0-17", "M", 20),
            (TIED, "18-44", "F", 10),
            (PARTIAL, "85+", "F", 5),
            (EMPTY, "0-17", "M", 10),
        ],
        region_projections=[
            (2023, "Town Board", "7", "M", 200),
            (2023, "Town Board", "30", "W", 100),
            (2023, "Town Board", "85", "W", 7),
            (2030, "Town Board", "7", "M", 300),
            (2030, "Town Board", "30", "W", 100),
        ],
        source_files=[("a.xlsx", "baseline", workbook({"DA x Age x Sex": sheet_rows}))],
    )


# Query name -> (filter predicate, expected rows).
EXPECTED_RESULTS = {
    "zone_measure_rollup": (
        "vector_code IN ('v_27', 'v_37') AND fsa < 'C'",
        [
            ("A", "v_27", "count", 1, 15),
            ("A", "v_37", "statistic", 2, (37.5 + 15) / 1.25),
            ("B", "v_27", "count", 2, 5 + 10),
            ("B", "v_37", "statistic", 2, (12.5 + 40) / 0.75),
        ],
    ),
    "zone_median_income": (
        "true",
        [("A", 2, 800, 30, 30, 50), ("B", 1, 100, 80, 80, 80)],
    ),
    "catchment_census_rates": (
        "true",
        [("island", "v_27", 0, 0, None), ("north", "v_27", 20 + 10, 100 + 20, 25)],
    ),
    "catchment_equity_gaps": (
        "true",
        [
            ("island", INSTABILITY, "v_27", None, None, None, None),
            (
                "north",
                INSTABILITY,
                "v_27",
                0.2,
                0.5,
                2.5,
                (20 * 50 + 10 * 110) / 120 / 30,
            ),
        ],
    ),
    "zone_census_change": (
        "fsa != 'B'",
        [("A", "v_26", 1, 60, 75, 1.25), ("D", "v_26", 1, 0, 0, None)],
    ),
    "census_age_baseline": (
        "true",
        [(STRADDLER, "0-17", "M", 15, True), (TIED, "0-17", "M", 4, False)],
    ),
    "index_census_correlation": (
        "true",
        [(DEPRIVATION, "v_27", 2, None), (INSTABILITY, "v_27", 2, 1)],
    ),
    "zone_score_quintiles": (
        "true",
        [
            (DEPRIVATION, "A", 300, 2, 1),
            (DEPRIVATION, "B", 150, 2, 2),
            (DEPRIVATION, "C", 50, 2, 4),
            (INSTABILITY, "A", 500, 1, 1),
            (INSTABILITY, "B", 150, 250 / 150, 2),
            (INSTABILITY, "C", 50, 3, 4),
        ],
    ),
    "zone_hot_spots": (
        "fsa != 'B'",
        [
            (DEPRIVATION, "A", 2, 2, 2, None, "none"),
            (DEPRIVATION, "C", 2, 1, 2, None, "none"),
            (INSTABILITY, "A", 1, 2, 4 / 3, -10 / math.sqrt(56), "none"),
            (INSTABILITY, "C", 3, 1, 3, 10 / math.sqrt(56), "none"),
        ],
    ),
    "zone_municipality_crosswalk": (
        "true",
        [
            ("A", "M1", 4, 400, 400 / 500, 400 / 600),
            ("A", "M2", 1, 100, 100 / 500, 100 / 250),
            ("B", "M2", 2, 150, 1, 150 / 250),
            ("D", "M3", 1, 0, None, None),
        ],
    ),
    "postal_quintile_job": (
        "postal_code IN ('P5', 'P6', 'P7')",
        [
            ("P5", "C", TIED, 5, "unit", *[None, "none"] * 3),
            ("P6", "A", PARTIAL, 1, "zone", *[None, "none"] * 3),
            ("P7", None, PARTIAL, *[None, "none"] * 4),
        ],
    ),
    "postal_history": (
        "postal_code <= 'P1'",
        [
            ("P0", 1, "A", STRADDLER, None, MAY),
            ("P0", 2, "B", None, MAY, JUNE),
            ("P0", 3, "D", EMPTY, JULY, None),
            ("P1", 1, "A", STRADDLER, None, None),
        ],
    ),
    "catchment_rings": (
        "true",
        [("island", "D", 0), ("north", "A", 0), ("north", "B", 0), ("north", "C", 1)],
    ),
    "zone_projection": (
        "proj_year = 2023",
        [
            ("A", 2023, "0-17", "M", 30),
            ("B", 2023, "0-17", "M", 10),
            ("B", 2023, "18-44", "F", 10),
            ("C", 2023, "18-44", "F", 10),
            ("D", 2023, "0-17", "M", 20),
        ],
    ),
    "catchment_ageing_outlook": (
        "true",
        [
            ("island", 2023, 20, 0, 0, 20, None, 1),
            ("island", 2030, 30, 0, 0, 30, None, 1.5),
            ("north", 2023, 40, 10, 0, 50, 4, 1),
            ("north", 2030, 60, 10, 0, 70, 6, 1.4),
        ],
    ),
    "delivered_projection_job": (
        "proj_year = 2030",
        [
            (
                2030,
                "Town Board",
                "0-17",
                "M",
                300,
                "Town",
                "a.xlsx",
                2,
                "71011",
                2.5,
                0.025,
                7.5,
            ),
            (2030, "Town Board", "18-44", "F", 100, "Town", *[None] * 6),
        ],
    ),
}


def round_floats(rows):
    return [
        [round(cell, 9) if isinstance(cell, float) else cell for cell in row]
        for row in rows
    ]


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_calculated_result(spark, town, name):
    predicate, expected = EXPECTED_RESULTS[name]
    result_df = discover_queries()[name].run(spark, town).filter(predicate)
    assert round_floats(result_df.orderBy(result_df.columns).collect()) == round_floats(
        expected
    )
