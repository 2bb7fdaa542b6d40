from collections import Counter

import pytest

from tests.comparison import collect_rows
from zoneweave.operators import cleaning, disaggregation
from zoneweave.operators.apportionment import whole_person_projection
from zoneweave.operators.raking import rake_baseline
from zoneweave.sources.columns import MissingColumnsError

PREFIXES = [("7101", "North", "North Board")]
PROJECTIONS = [
    (2030, "North Board", "0", "W", 600),
    (2030, "North Board", "17", "F", 400),
    (2030, "North Board", "18", "M", 500),
    (2030, "North Board", "85", "F", 50),
    (2030, "North Board", "90+", "F", 70),
    (2030, "North Board", "17.5", "F", 9),
    (2030, "North Board", "5", "T", 999),
    (2030, "North Board", "6", "F", None),
    (2030, "Elsewhere", "0", "F", 80),
]
BASELINE = [
    ("71011", "0-17", "F", 30),
    ("71012", "0-17", "F", 10),
    ("71011", "18-44", "M", 20),
    ("71012", "0-17", "W", 5),
    ("79996", "0-17", "F", 7),
]
UNALLOCATED_ROWS = [(50, None, None), (80, None, None)]


@pytest.fixture(scope="module")
def prefixes(table):
    return table("region_prefixes", PREFIXES)


@pytest.fixture(scope="module")
def projection(table, prefixes):
    harmonized_df = cleaning.harmonize_projection(
        table("region_projections", PROJECTIONS)
    )
    return disaggregation.RegionalProjection(harmonized_df, prefixes)


@pytest.fixture(scope="module")
def prepared(table, prefixes):
    return cleaning.prepare_baseline(table("area_baseline", BASELINE), prefixes)


def collect_unit_projections(projection, shares_df):
    units_df = disaggregation.disaggregate(projection, shares_df)
    return collect_rows(units_df, "regional_pop", "da_id", "projected_pop")


def test_control_total_shares_partially_cover_region(table, projection, prepared):
    control_totals_df = table("control_totals", [("North", "0-17", "F", 200)])
    shares_df = disaggregation.with_control_shares(prepared, control_totals_df)
    matched_rows = [(1000, "71011", 150), (1000, "71012", 50), (500, "71011", None)]
    assert collect_unit_projections(projection, shares_df) == Counter(
        matched_rows + UNALLOCATED_ROWS
    )
    rollup_df = disaggregation.projection_rollup(projection, shares_df)
    assert collect_rows(
        rollup_df, "regional_pop", "projected_total", "covered_fraction"
    ) == Counter([(1000, 200, 0.2), (500, 0, 0), (50, 0, 0), (80, 0, 0)])


def test_baseline_shares_allocate_full_regional_total(projection, prepared):
    matched_rows = [(1000, "71011", 750), (1000, "71012", 250), (500, "71011", 500)]
    shares_df = disaggregation.with_baseline_shares(prepared)
    assert collect_unit_projections(projection, shares_df) == Counter(
        matched_rows + UNALLOCATED_ROWS
    )


def test_age_alias_maps_open_ended_label_to_age_group(table):
    raw_df = table("region_projections", PROJECTIONS)
    harmonized_df = cleaning.harmonize_projection(raw_df, age_aliases={"90+": "85+"})
    assert harmonized_df.filter("age_group = '85+'").first()["pop"] == 120


def test_cleaning_error_reports_missing_column(table, prefixes):
    with pytest.raises(MissingColumnsError, match="sex"):
        cleaning.harmonize_projection(table("region_projections", []).drop("sex"))
    with pytest.raises(MissingColumnsError, match="pop"):
        cleaning.prepare_baseline(table("area_baseline", []).drop("pop"), prefixes)


def test_border_fractions_must_sum_to_one(prepared):
    with pytest.raises(ValueError, match="71011"):
        cleaning.split_border_units(prepared, {"71011": {"North": 0.5, "South": 0.4}})


def test_integer_apportionment_is_exact_when_products_overflow_int64(table, prefixes):
    baseline = {
        "71011": 3 * 10**9,
        "71012": 3 * 10**9,
        "71013": 10**9 + 7,
        "71014": 1,
        "71015": 1,
    }
    total = sum(baseline.values())
    pop_by_year = dict(enumerate([0, 1, 2, total, 10**17 + 3]))
    expected = Counter()
    for year, regional_pop in pop_by_year.items():
        floor_quotas = {
            unit: regional_pop * pop // total for unit, pop in baseline.items()
        }
        ranked_units = sorted(
            baseline, key=lambda unit: (-(regional_pop * baseline[unit] % total), unit)
        )
        rounded_up_units = ranked_units[: regional_pop - sum(floor_quotas.values())]
        expected.update(
            (year, unit, floor_quotas[unit] + (unit in rounded_up_units))
            for unit in baseline
        )
    regional_rows = [
        (year, "North Board", "85+", "F", regional_pop)
        for year, regional_pop in pop_by_year.items()
    ]
    apportioned_df = whole_person_projection(
        table("region_projections", regional_rows),
        table(
            "area_baseline", [(unit, "85+", "F", pop) for unit, pop in baseline.items()]
        ),
        prefixes,
    )
    assert collect_rows(apportioned_df, "proj_year", "da_id", "persons") == expected


def test_raking_matches_both_margins_when_consistent(table, prefixes):
    counts = {
        ("71011", "M"): 10,
        ("71011", "F"): 30,
        ("71012", "M"): 20,
        ("71012", "F"): 20,
    }
    counts |= {("71013", "M"): 0, ("71014", "M"): 5}
    fitted_df = rake_baseline(
        table(
            "area_baseline",
            [(unit, "85+", sex, n) for (unit, sex), n in counts.items()],
        ),
        table("area_population", [("71011", 60), ("71012", 40), ("71013", 10)]),
        table("control_totals", [("North", "85+", "M", 45), ("North", "85+", "F", 55)]),
        prefixes,
        passes=6,
    )
    margins = Counter()
    for row in fitted_df.collect():
        margins.update({row.da_id: row.fitted_pop, row.sex: row.fitted_pop})
    assert margins == pytest.approx({"71011": 60, "71012": 40, "M": 45, "F": 55})
