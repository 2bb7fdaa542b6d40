from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests.comparison import collect_rows
from zoneweave.operators import crosswalk, quality, reaggregation
from zoneweave.scaling.joins import BROADCAST_BYTES, can_broadcast
from zoneweave.scaling.staging import estimate_size_bytes, stage
from zoneweave.sources.tables import create_literal_table

FIRST_DIMENSION_FILTER = "dimension = 'Residential_Instability'"

# Unit ID -> (zone of each postal code, quintile, population).
WORKED_EXAMPLE = {
    "straddler": (["A", "A", "A", "B"], 1, 400),
    "plain": (["A", "A"], 2, 100),
    "tied": (["C", "B"], 2, 200),
    "unrated": (["B"], None, 200),
    "uninhabited": (["D"], 3, 0),
    "uncounted": (["A", None], 5, None),
}


def build_input_tables(table, units):
    codes = [
        (f"{unit}-{i}", zone, unit)
        for unit, (zones, _, _) in units.items()
        for i, zone in enumerate(zones)
    ]
    return (
        table(
            "area_index", [(unit, quintile) for unit, (_, quintile, _) in units.items()]
        ),
        table("area_population", [(unit, pop) for unit, (_, _, pop) in units.items()]),
        crosswalk.build_crosswalk(table("postal_codes", codes)),
    )


def cells(distribution_df):
    return {
        row[1:3]: row[3:]
        for row in distribution_df.filter(FIRST_DIMENSION_FILTER).collect()
    }


@pytest.fixture(scope="module")
def inputs(table):
    return build_input_tables(table, WORKED_EXAMPLE)


@pytest.fixture(scope="module")
def tallies(inputs):
    return stage(reaggregation.compute_zone_aggregates(*inputs))


def test_postal_code_with_null_zone_reduces_unit_weights(inputs):
    weights = {
        (unit, zone): w
        for unit, zone, w in collect_rows(inputs[2], "da_id", "fsa", "weight")
    }
    assert (weights["straddler", "A"], weights["straddler", "B"]) == (0.75, 0.25)
    assert [weight for (unit, _), weight in weights.items() if unit == "uncounted"] == [
        0.5
    ]


def test_dominant_zone_tie_resolves_to_lowest_zone_code(inputs):
    dominant_by_unit = {
        unit: rest for unit, *rest in crosswalk.dominant_zones(inputs[2]).collect()
    }
    assert dominant_by_unit["tied"] == ["B", 0.5, True]
    assert dominant_by_unit["uncounted"] == ["A", 0.5, False]


def test_unit_with_null_quintile_counts_only_in_zone_total(tallies):
    assert cells(reaggregation.compute_unit_count_distribution(tallies)) == {
        ("A", 1): (1, 2, 0.5, 50),
        ("A", 2): (1, 2, 0.5, 50),
        ("B", 2): (1, 2, 0.5, 50),
        ("D", 3): (1, 1, 1, 100),
    }


def test_zero_population_zone_has_null_percentages(tallies):
    assert cells(reaggregation.compute_dominant_pop_distribution(tallies)) == {
        ("A", 1): (400, 500, 80),
        ("A", 2): (100, 500, 20),
        ("B", 2): (200, 400, 50),
        ("D", 3): (0, 0, None),
    }


def test_allocation_retains_unit_with_null_population(tallies):
    assert cells(reaggregation.proportional_distribution(tallies)) == {
        ("A", 1): (300, 400, 75),
        ("A", 2): (100, 400, 25),
        ("A", 5): (0, 400, 0),
        ("B", 1): (100, 400, 25),
        ("B", 2): (100, 400, 25),
        ("C", 2): (100, 100, 100),
        ("D", 3): (0, 0, None),
    }


def test_quality_checks_detect_null_quintile_and_zero_population_zone(inputs, tallies):
    assert quality.reconcile_counts(tallies).filter(FIRST_DIMENSION_FILTER).first()[
        1:
    ] == (3, 1, False)
    percent_sums_df = quality.percent_sum_check(tallies).filter(FIRST_DIMENSION_FILTER)
    assert collect_rows(percent_sums_df, "approach", "mean_percent_sum") == Counter(
        [("A2", 50), ("A3", 62.5)]
    )
    assert quality.analysis_summary(tallies).first() == (5, 900, 3, 5 / 3, 2, 4)
    assert quality.allocation_conservation(
        quality.build_merge_stats(*inputs)
    ).first() == (900, 8, 900)


@pytest.mark.parametrize(("lost", "passed"), [(999, True), (1000, False)])
def test_population_tolerance_is_exclusive(table, lost, passed):
    population_df = table("area_population", [("kept", 5), (None, lost)])
    merge_stats = quality.build_merge_stats(
        table("area_index", [("kept",), (None,)]), population_df
    )
    assert quality.reconcile_totals(merge_stats).first() == (5 + lost, 5, lost, passed)


def test_uses_supplied_dominant_zone(spark, inputs):
    crosswalk_df = create_literal_table(
        spark,
        [("straddler", "A", 0.75, "B"), ("straddler", "B", 0.25, "B")],
        "da_id string, fsa string, weight double, dominant_fsa string",
    )
    aggregates_df = reaggregation.compute_zone_aggregates(*inputs[:2], crosswalk_df)
    assert cells(reaggregation.compute_dominant_pop_distribution(aggregates_df)) == {
        ("B", 1): (400, 400, 100)
    }


def test_supplied_dominant_zone_can_be_unweighted_or_null(spark, inputs):
    rows = [
        ("straddler", "A", 1.0, "Z"),
        ("plain", "A", 1.0, None),
        ("tied", None, 1.0, "A"),
    ]
    schema = "da_id string, fsa string, weight double, dominant_fsa string"
    input_dfs = *inputs[:2], create_literal_table(spark, rows, schema)
    aggregates_df = reaggregation.compute_zone_aggregates(*input_dfs)
    assert cells(
        reaggregation.compute_unit_count_distribution(aggregates_df)
    ).keys() == {("Z", 1), ("A", 2)}
    assert cells(reaggregation.compute_dominant_pop_distribution(aggregates_df)) == {
        ("Z", 1): (400, 400, 100),
        ("A", 2): (200, 200, 100),
    }
    assert cells(reaggregation.proportional_distribution(aggregates_df)) == {
        ("A", 1): (400, 500, 80),
        ("A", 2): (100, 500, 20),
    }
    base_rows = collect_rows(
        reaggregation.dominant_base(*input_dfs), "pop", "dominant_fsa"
    )
    assert base_rows == Counter([(400, "Z"), (200, "A")])
    loss = quality.join_loss(quality.build_merge_stats(*input_dfs)).first()
    assert (loss.missing_pop, loss.missing_zone, loss.final_rows) == (1, 3, 2)


@pytest.fixture(scope="class")
def population(spark):
    return stage(spark.range(20_000_000).selectExpr("'plain' AS da_id", "5L AS pop"))


class TestMillionsOfRepeatedRowsInATinyFile:
    def test_not_broadcastable_despite_small_size_estimate(self, population):
        assert estimate_size_bytes(population) < BROADCAST_BYTES and not can_broadcast(
            population
        )

    @pytest.mark.parametrize(
        "merge",
        [
            lambda index_df, population_df, _: reaggregation.join_index_with_population(
                index_df, population_df
            ),
            reaggregation.index_before_losses,
            reaggregation.dominant_base,
            reaggregation.allocate_population,
        ],
    )
    def test_duplicates_are_collapsed_for_join_and_expanded_across_partitions(
        self, inputs, population, merge
    ):
        joined_df = merge(inputs[0], population, inputs[2]).filter("pop = 5")
        assert (
            "broadcast"
            not in joined_df._jdf.queryExecution().optimizedPlan().toString()
        )
        partition_sizes = [
            row_count
            for _, row_count in joined_df.groupBy(spark_partition_id())
            .count()
            .collect()
        ]
        assert sum(partition_sizes) == 20_000_000 and max(partition_sizes) <= 10_000_000


def test_method_comparison_is_unrounded_and_zero_filled(table):
    quintile_pops = [(1, 300), (1, 335), (2, 295), (2, 300), (3, 520)]
    units = {str(n): (["main"], *unit) for n, unit in enumerate(quintile_pops)}
    units["4"] = (["main", "main", "fringe"], 3, 520)
    aggregates_df = reaggregation.compute_zone_aggregates(
        *build_input_tables(table, units)
    )
    rows = (
        reaggregation.compare_methods(aggregates_df)
        .filter(FIRST_DIMENSION_FILTER)
        .collect()
    )
    pcts_by_zone = {row.fsa: list(row[2:]) for row in rows}
    assert pcts_by_zone["main"][:5] == [40, 40, 20, 0, 0]
    assert pcts_by_zone["main"][5:10] == [
        36.285714285714285,
        34,
        29.714285714285715,
        0,
        0,
    ]
    assert pcts_by_zone["fringe"] == [0] * 12 + [100, 0, 0]


def test_many_to_many_join_multiplies_counts_without_row_explosion(spark, inputs):
    duplicates_df = spark.range(1_000_000).selectExpr("'plain' AS da_id")
    index_df = duplicates_df.selectExpr(
        "*", *(f"1 AS {column}" for column in inputs[0].columns[1:5])
    )
    aggregates_df = reaggregation.compute_zone_aggregates(
        index_df, duplicates_df.selectExpr("*", "2L AS pop"), inputs[2]
    )
    assert cells(aggregates_df) == {("A", 1): (10**12, 2 * 10**12, 2e12)}


_UNITS = st.dictionaries(
    st.text("0123", min_size=2, max_size=2),
    st.tuples(
        st.lists(st.sampled_from("ABC"), min_size=1, max_size=4),
        st.integers(1, 5),
        st.integers(1, 999),
    ),
    min_size=3,
)


@settings(max_examples=4, deadline=None, database=None)
@given(_UNITS)
def test_allocation_preserves_total_population_for_complete_data(table, units):
    aggregates_df = reaggregation.compute_zone_aggregates(
        *build_input_tables(table, units)
    )
    allocated = cells(reaggregation.proportional_distribution(aggregates_df))
    total_pop = sum(pop for _, _, pop in units.values())
    assert sum(pop for pop, _, _ in allocated.values()) == pytest.approx(total_pop)
    for zone in {zone for zone, _ in allocated}:
        assert sum(
            v[2] for (z, _), v in allocated.items() if z == zone
        ) == pytest.approx(100)


@settings(max_examples=3, deadline=None, database=None)
@given(_UNITS)
def test_population_methods_agree_for_single_zone_units(table, units):
    single_zone_units = {
        unit: (zones[:1], *rest) for unit, (zones, *rest) in units.items()
    }
    aggregates_df = reaggregation.compute_zone_aggregates(
        *build_input_tables(table, single_zone_units)
    )
    for _, dominant_pop, allocated_pop in cells(aggregates_df).values():
        assert dominant_pop == allocated_pop
