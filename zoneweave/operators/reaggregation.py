"""Re-aggregate index quintiles from units to postal zones using three methods.

A1 counts units and A2 sums population, both assigning each unit entirely to its dominant zone. A3
allocates each unit's population across its zones by crosswalk weight. In every method, null
quintiles have no output row but count toward the zone total, so percentages can sum to under 100.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from zoneweave.domain import DIMENSIONS, QUINTILES
from zoneweave.functions.numbers import percentage
from zoneweave.operators.crosswalk import with_dominant_zone
from zoneweave.operators.units import aggregate_unit_population, count_unit_quintiles
from zoneweave.scaling.joins import count_distinct_rows, expand_by_count

# Method -> (measure column in the zone aggregates, column suffix in the comparison).
METHODS = {
    "a1": ("da_count", "a1_da_pct"),
    "a2": ("population", "a2_dom_pop_pct"),
    "a3": ("allocated_population", "a3_prop_pop_pct"),
}
# Comparison column -> (measure column, quintile).
COMPARISON_COLUMNS = {
    f"q{quintile}_{suffix}": (measure, quintile)
    for measure, suffix in METHODS.values()
    for quintile in QUINTILES
}
_AGGREGATE_KEY = ("dimension", "fsa", "quintile")


def _join_distinct_rows(
    index: DataFrame, population: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join distinct index and population rows by unit, with their multiplicity in ``copies``.

    Duplicates are counted before the shuffle, and downstream joins reuse its partitioning by unit.
    """
    index_counts = count_distinct_rows(index.select("da_id", *DIMENSIONS), "index_rows")
    pop_counts = count_distinct_rows(population.select("da_id", "pop"), "pop_rows")
    return index_counts.join(pop_counts.hint("merge"), "da_id", how).selectExpr(
        "da_id", *DIMENSIONS, "pop", "index_rows * coalesce(pop_rows, 1) AS copies"
    )


def join_index_with_population(index: DataFrame, population: DataFrame) -> DataFrame:
    """Inner join the index and population by unit, preserving duplicates."""
    return expand_by_count(_join_distinct_rows(index, population), "copies")


def index_before_losses(
    index: DataFrame, population: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Left join the index to populations and dominant zones, leaving nulls where unmatched."""
    joined = _join_distinct_rows(index, population, "left")
    return expand_by_count(
        joined.join(get_dominant_assignments(crosswalk), "da_id", "left"), "copies"
    )


def get_dominant_assignments(crosswalk: DataFrame) -> DataFrame:
    """Return distinct ``(da_id, dominant_fsa)`` pairs, excluding units with no dominant zone."""
    return (
        with_dominant_zone(crosswalk)
        .select("da_id", "dominant_fsa")
        .dropna()
        .distinct()
    )


def dominant_base(
    index: DataFrame, population: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Return the A1 and A2 base rows: index rows with both a population and a dominant zone."""
    joined = _join_distinct_rows(index, population.filter("pop IS NOT NULL"))
    return expand_by_count(
        joined.join(get_dominant_assignments(crosswalk), "da_id"), "copies"
    )


def allocate_population(
    index: DataFrame, population: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Return the A3 base rows, one per index row and zone. Null populations are preserved."""
    weights = crosswalk.filter("fsa IS NOT NULL").select("da_id", "fsa", "weight")
    return expand_by_count(
        _join_distinct_rows(index, population).join(weights, "da_id"), "copies"
    ).selectExpr(
        "da_id",
        "fsa",
        *DIMENSIONS,
        "pop",
        "weight",
        "pop * weight AS allocated_population",
    )


def build_zone_assignments(crosswalk: DataFrame) -> DataFrame:
    """Map units to zones, with a ``weight`` for A3 and an ``is_dominant`` flag for A1 and A2.

    If the crosswalk supplies a dominant zone, it gets a separate row with a null weight.
    """
    if "dominant_fsa" not in crosswalk.columns:
        return with_dominant_zone(crosswalk).selectExpr(
            "da_id", "fsa", "weight", "fsa = dominant_fsa AS is_dominant"
        )
    weights = crosswalk.filter("fsa IS NOT NULL").selectExpr(
        "da_id", "fsa", "coalesce(weight, 0) AS weight", "false AS is_dominant"
    )
    return weights.union(
        get_dominant_assignments(crosswalk).selectExpr("*", "NULL", "true")
    )


def compute_zone_aggregates(
    index: DataFrame, population: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Aggregate each method's measure by dimension, zone and quintile, including null quintiles.

    All distributions, comparisons and checks derive from this small table. Unused measures are
    pruned from the query plan. ``allocated_population`` is null for groups in which no unit has
    a weight.
    """
    assignments = build_zone_assignments(crosswalk).join(
        aggregate_unit_population(population), "da_id"
    )
    pop_expr = "index_rows * coalesce(pop, 0)"
    return (
        assignments.join(count_unit_quintiles(index), "da_id")
        .groupBy(*_AGGREGATE_KEY)
        .agg(
            expr("sum(IF(is_dominant, index_rows * known_rows, 0)) AS da_count"),
            expr(f"sum(IF(is_dominant, {pop_expr}, 0)) AS population"),
            expr(f"sum({pop_expr} * weight) AS allocated_population"),
        )
    )


def _with_zone_total(tallies: DataFrame, measure: str, total_column: str) -> DataFrame:
    zone_total = f"sum({measure}) OVER (PARTITION BY dimension, fsa) AS {total_column}"
    return tallies.selectExpr(*_AGGREGATE_KEY, measure, zone_total).filter(
        "quintile IS NOT NULL"
    )


def compute_unit_count_distribution(tallies: DataFrame) -> DataFrame:
    """Compute each zone's unit count and share per quintile (A1)."""
    return _with_zone_total(
        tallies.filter("da_count > 0"), "da_count", "total_das"
    ).selectExpr(
        "*",
        "da_count / total_das AS da_proportion",
        "da_count / total_das * 100 AS da_percentage",
    )


def compute_dominant_pop_distribution(tallies: DataFrame) -> DataFrame:
    """Compute each zone's population and share per quintile, assigned by dominant zone (A2)."""
    zone_pop = _with_zone_total(
        tallies.filter("da_count > 0"), "population", "total_population"
    )
    return zone_pop.withColumn(
        "pop_percentage", percentage("population", "total_population")
    )


def proportional_distribution(tallies: DataFrame) -> DataFrame:
    """Compute each zone's population and share per quintile, allocated by weight (A3)."""
    weighted = tallies.filter("allocated_population IS NOT NULL")
    return _with_zone_total(
        weighted, "allocated_population", "total_population"
    ).withColumn(
        "pop_percentage", percentage("allocated_population", "total_population")
    )


def stack_method_distributions(tallies: DataFrame) -> DataFrame:
    """Unpivot the distributions to ``method``, ``amount``, ``zone_total`` and ``percentage``."""
    stack_expr = (
        "stack(3, 'a1', double(nullif(da_count, 0)), 'a2', IF(da_count > 0, double(population), "
        "NULL), 'a3', allocated_population) AS (method, amount)"
    )
    zone_total = "sum(amount) OVER (PARTITION BY method, dimension, fsa) AS zone_total"
    return (
        tallies.selectExpr(*_AGGREGATE_KEY, stack_expr)
        .selectExpr("method", *_AGGREGATE_KEY, "amount", zone_total)
        .filter("amount IS NOT NULL AND quintile IS NOT NULL")
        .withColumn("percentage", percentage("amount", "zone_total"))
    )


def compare_methods(tallies: DataFrame) -> DataFrame:
    """Pivot each method's percentages to one row per dimension and zone. Missing values are 0."""
    percentages = [
        expr(
            f"coalesce(try_divide(sum({measure}) FILTER (WHERE quintile = {quintile}), "
            f"sum({measure})) * 100, 0) AS {column}"
        )
        for column, (measure, quintile) in COMPARISON_COLUMNS.items()
    ]
    return (
        tallies.groupBy("dimension", "fsa")
        .agg(expr("count(quintile) AS rated"), *percentages)
        .filter("rated > 0")
        .drop("rated")
    )


def compute_method_agreement(comparison: DataFrame) -> DataFrame:
    """Compute pairwise overlap between methods per zone: 100 if identical, 0 if disjoint."""

    def build_overlap_expr(left: str, right: str) -> str:
        minima = (
            f"least(q{q}_{METHODS[left][1]}, q{q}_{METHODS[right][1]})"
            for q in QUINTILES
        )
        return f"{' + '.join(minima)} AS overlap_{left}_{right}"

    overlaps = [build_overlap_expr(*methods) for methods in combinations(METHODS, 2)]
    return comparison.selectExpr("dimension", "fsa", *overlaps)
