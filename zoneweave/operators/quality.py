"""Data-quality checks. Each reports its findings as a table; none stops a job."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, expr, lit
from pyspark.sql.types import DoubleType, FloatType, StructField

from zoneweave.domain import DIMENSIONS
from zoneweave.operators.reaggregation import (
    compute_dominant_pop_distribution,
    proportional_distribution,
    build_zone_assignments,
)
from zoneweave.operators.units import create_dimensions_df
from zoneweave.scaling.joins import count_distinct_rows
from zoneweave.sources.tables import create_literal_table

# The merge with the index may lose or add fewer people than this.
POPULATION_TOLERANCE = 1000


def _union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each table's number of rows, number of columns and column names."""
    return _union_by_name(
        frame.agg(
            lit(name).alias("table_name"),
            expr("count(*) AS n_rows"),
            lit(len(frame.columns)).alias("n_columns"),
            lit(", ".join(frame.columns)).alias("column_names"),
        )
        for name, frame in tables.items()
    )


def profile_columns(
    tables: Mapping[str, DataFrame], distinct: bool = True
) -> DataFrame:
    """Each column's rows, missing values (null or NaN) and, if asked, exact distinct values."""
    return _union_by_name(
        _profile_table_columns(name, frame, distinct) for name, frame in tables.items()
    )


def _profile_table_columns(name: str, frame: DataFrame, distinct: bool) -> DataFrame:
    def comparable(position: int, field: StructField) -> str:
        is_float = isinstance(field.dataType, (DoubleType, FloatType))
        return f"nanvl(c{position}, NULL) + 0" if is_float else f"c{position}"

    values = {n: comparable(n, field) for n, field in enumerate(frame.schema, start=1)}
    numbered = frame.toDF(*(f"c{position}" for position in values))
    profile = (
        _count_value_frequencies(numbered, values)
        if distinct
        else _count_missing_values(numbered, values)
    )
    column_name = element_at(lit(frame.columns), col("column_no"))
    return profile.select(
        lit(name).alias("table_name"), column_name.alias("column_name"), "*"
    )


def _count_missing_values(frame: DataFrame, values: Mapping[int, str]) -> DataFrame:
    columns = ", ".join(
        f"struct({position} AS column_no, count(*) AS n_rows, count(*) - count({value}) n_missing)"
        for position, value in values.items()
    )
    return frame.selectExpr(f"inline(array({columns}))")


def _count_value_frequencies(frame: DataFrame, values: Mapping[int, str]) -> DataFrame:
    """Count narrow rows of column and value. Several distinct counts would copy each whole row."""
    cells = ", ".join(
        f"{position}, string({value})" for position, value in values.items()
    )
    frequencies = frame.selectExpr(
        f"stack({len(values)}, {cells}) AS (column_no, value)"
    )
    every_column = create_literal_table(
        frame.sparkSession, zip(values), "column_no int"
    )
    return (
        _union_by_name([count_distinct_rows(frequencies, "n"), every_column])
        .groupBy("column_no")
        .agg(
            expr("coalesce(sum(n), 0) AS n_rows"),
            expr("coalesce(sum(n) FILTER (WHERE value IS NULL), 0) AS n_missing"),
            expr("count(value) AS n_distinct"),
        )
    )


def audit_unit_keys(
    postal: DataFrame, index: DataFrame, population: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Each unit id's rows in the four inputs, and whether it is missing from or repeated in any."""
    sources = {
        "postal_rows": postal,
        "index_rows": index,
        "population_rows": population,
        "baseline_rows": baseline,
    }
    mentions = _union_by_name(
        frame.selectExpr("da_id", f"{number} AS source")
        for number, frame in enumerate(sources.values())
    )
    counts = [
        expr(f"count_if(source = {n}) AS {name}") for n, name in enumerate(sources)
    ]
    return (
        mentions.filter("da_id IS NOT NULL")
        .groupBy("da_id")
        .agg(*counts)
        .selectExpr(
            "*",
            f"least({', '.join(sources)}) = 0 AS is_missing",
            "greatest(index_rows, population_rows) > 1 AS is_repeated",
        )
    )


def build_merge_stats(
    index: DataFrame, population: DataFrame, crosswalk: DataFrame | None = None
) -> DataFrame:
    """What each unit id brings to the merge of index, population and, if given, crosswalk.

    The merge checks multiply these counts instead of building the merged rows. Null ids share one
    row, whose ``matching_rows`` is 0 because they match nothing.
    """
    entries = [
        index.selectExpr("da_id", "true AS in_index"),
        population.selectExpr("da_id", "true AS in_population", "pop"),
    ]
    figures = [
        "count(in_index) AS index_rows",
        "count(in_index) FILTER (WHERE da_id IS NOT NULL) AS matching_rows",
        "count(in_population) AS pop_rows",
        "count(pop) AS known_rows",
        "coalesce(sum(pop), 0) AS pop",
    ]
    if crosswalk is not None:
        entries.append(build_zone_assignments(crosswalk))
        figures += [
            "count(weight) AS n_zones",
            "count_if(is_dominant) AS dominant_zones",
            "coalesce(sum(weight), 0) AS weight",
        ]
    return _union_by_name(entries).groupBy("da_id").agg(*map(expr, figures))


def _sum_merge_stats(ledger: DataFrame, **amounts: str) -> DataFrame:
    return ledger.selectExpr(
        *(f"coalesce(sum({a}), 0) AS {name}" for name, a in amounts.items())
    )


def join_loss(ledger: DataFrame) -> DataFrame:
    """One row: index rows, rows after the merge, and those lost for want of people or a zone."""
    merged = "IF(da_id IS NULL, index_rows, index_rows * greatest(pop_rows, 1))"
    populated = "matching_rows * known_rows"
    return _sum_merge_stats(
        ledger,
        index_rows="index_rows",
        merged_rows=merged,
        missing_pop=f"{merged} - {populated}",
        missing_zone=f"IF(dominant_zones = 0, {populated}, 0)",
        final_rows=f"dominant_zones * {populated}",
    )


def reconcile_totals(
    ledger: DataFrame, tolerance: int = POPULATION_TOLERANCE
) -> DataFrame:
    """One row: people before and after the merge, and whether they agree within ``tolerance``."""
    return (
        _sum_merge_stats(ledger, source_pop="pop", merged_pop="matching_rows * pop")
        .selectExpr("*", "source_pop - merged_pop AS difference")
        .withColumn("passed", F.abs("difference") < tolerance)
    )


def allocation_conservation(ledger: DataFrame) -> DataFrame:
    """One row: people in the source beside the rows and people that reach zones by weight."""
    return _sum_merge_stats(
        ledger,
        source_pop="pop",
        allocated_rows="matching_rows * pop_rows * n_zones",
        allocated_pop="matching_rows * pop * weight",
    )


def reconcile_counts(tallies: DataFrame) -> DataFrame:
    """Per dimension: whether the units counted by quintile add up to the total in every zone."""
    checks = (
        tallies.groupBy("dimension", "fsa")
        .agg(
            expr("sum(da_count) FILTER (WHERE quintile IS NOT NULL) AS rated"),
            expr("sum(da_count) AS total"),
        )
        .filter("rated > 0")
    )
    return (
        _union_by_name([checks, create_dimensions_df(tallies.sparkSession)])
        .groupBy("dimension")
        .agg(
            expr("count(rated) AS zones_checked"),
            expr("count_if(rated < total) AS zones_failed"),
            expr("coalesce(bool_and(rated = total), true) AS passed"),
        )
    )


def percent_sum_check(tallies: DataFrame) -> DataFrame:
    """Per population method and dimension: the mean over zones of their summed percentages."""
    methods = {
        "A2": compute_dominant_pop_distribution(tallies),
        "A3": proportional_distribution(tallies),
    }
    zone_sums = [
        distribution.groupBy("dimension", "fsa")
        .agg(expr("coalesce(sum(pop_percentage), 0) AS percent_sum"))
        .withColumn("approach", lit(approach))
        for approach, distribution in methods.items()
    ]
    every_check = create_literal_table(
        tallies.sparkSession,
        [
            (approach, dimension)
            for approach in methods
            for dimension in DIMENSIONS.values()
        ],
        "approach string, dimension string",
    )
    return (
        _union_by_name([*zone_sums, every_check])
        .groupBy("approach", "dimension")
        .agg(
            expr("count(fsa) AS n_zones"), expr("avg(percent_sum) AS mean_percent_sum")
        )
    )


def compute_zone_sizes(tallies: DataFrame) -> DataFrame:
    """The analysed units and people that lie wholly in each zone: 0 if it is never dominant."""
    # Every dimension tallies the same units, so any one of them will do.
    one_dimension = tallies.filter(col("dimension") == next(iter(DIMENSIONS.values())))
    return one_dimension.groupBy("fsa").agg(
        expr("sum(da_count) AS n_units"),
        expr("sum(population) AS population"),
        expr("count(allocated_population) > 0 AS has_weight"),
    )


def analysis_summary(tallies: DataFrame) -> DataFrame:
    """One row: units, people and zones analysed, and the mean and median units per zone."""
    # The median keeps a counter per different size, and n units allow under sqrt(2n) sizes.
    return compute_zone_sizes(tallies).selectExpr(
        "coalesce(sum(n_units), 0) AS base_rows",
        "coalesce(sum(population), 0) AS total_pop",
        "count_if(n_units > 0) AS dominant_zones",
        "avg(nullif(n_units, 0)) AS mean_per_zone",
        "median(nullif(n_units, 0)) AS median_per_zone",
        "count_if(has_weight) AS proportional_zones",
    )


def quintile_frequencies(tallies: DataFrame) -> DataFrame:
    """How many analysed units fall in each quintile of each dimension."""
    return (
        tallies.filter("quintile IS NOT NULL AND da_count > 0")
        .groupBy("dimension", "quintile")
        .agg(expr("sum(da_count) AS n_rows"))
    )
