"""Aggregate unit-level census values to zones, catchments and regions.

The catalog classifies a variable as a ``count`` (additive) or a ``statistic`` (non-additive).
Each analysis filters out unused variables before its first shuffle.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, substring, when

from zoneweave.domain import (
    BAND_LABELS,
    CURRENT_CENSUS,
    DIMENSIONS,
    PREVIOUS_CENSUS,
    PROVINCE_PREFIX_LENGTH,
    SEXES,
    UNIT_LEVEL,
)
from zoneweave.functions.ids import region_prefix
from zoneweave.functions.labels import age_band
from zoneweave.functions.numbers import finite_or_null
from zoneweave.operators.census import unit_values
from zoneweave.operators.units import (
    unpivot_dimensions,
    select_finite_scores,
    get_unambiguous_quintiles,
    aggregate_unit_population,
)
from zoneweave.scaling.joins import join_lookup, broadcast_if_small
from zoneweave.scaling.ordering import with_running_totals
from zoneweave.scaling.staging import stage


def _filter_by_variables(census: DataFrame, variables: DataFrame) -> DataFrame:
    return join_lookup(census, variables.select("vector_code"), ["vector_code"], "semi")


def _filter_count_variables(catalog: DataFrame) -> DataFrame:
    return catalog.filter("measure_kind = 'count'")


def build_age_baseline(census: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sum population by unit, age band and sex.

    ``complete`` is true if every contributing variable had a value. An age variable is assigned to
    the band that contains its full range. Variables that span multiple bands are ignored.
    """
    upper_band = age_band(coalesce(col("age_to").cast("double"), lit(math.inf)))
    age_variables = (
        _filter_count_variables(catalog)
        .filter(col("sex").isin(*SEXES))
        .withColumn("age_group", age_band(col("age_from")))
        .filter((col("age_group") == upper_band) & col("age_group").isin(*BAND_LABELS))
        .select("vector_code", "age_group", "sex")
        .withColumn("parts", expr("count(*) OVER (PARTITION BY age_group, sex)"))
    )
    return (
        join_lookup(
            unit_values(_filter_by_variables(census, age_variables)),
            age_variables,
            ["vector_code"],
        )
        .groupBy("da_id", "age_group", "sex")
        .agg(expr("sum(value) AS pop"), expr("count(*) = max(parts) AS complete"))
    )


def roll_up_to_zones(
    census: DataFrame, catalog: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Aggregate variables by zone, using weighted sums for counts and weighted means for statistics."""
    measures = catalog.filter("measure_kind IN ('count', 'statistic')")
    measure_kinds = measures.select("vector_code", "measure_kind")
    weighted_sums = (
        unit_values(_filter_by_variables(census, measure_kinds))
        .join(broadcast_if_small(crosswalk), "da_id")
        .groupBy("fsa", "vector_code")
        .agg(
            expr("count(*) AS n_units"),
            expr("sum(value * weight) AS weighted_sum"),
            expr("sum(weight) AS weights"),
        )
    )
    return join_lookup(weighted_sums, measure_kinds, ["vector_code"]).selectExpr(
        "fsa",
        "vector_code",
        "measure_kind",
        "n_units",
        "IF(measure_kind = 'count', weighted_sum, weighted_sum / weights) AS zone_value",
    )


def _with_parent_values(
    census: DataFrame, variables: DataFrame, units: DataFrame
) -> DataFrame:
    """Return the unit values of ``variables`` with their ``parent_value``, joined to ``units``.

    To scan the census only once, parents and children are keyed by the same ``parent_code`` and a
    window function propagates the parent's value to its children.
    """
    children = variables.filter("parent_code IS NOT NULL").select(
        "vector_code", "parent_code"
    )
    variable_roles = children.selectExpr(
        "parent_code",
        "stack(2, vector_code, false, parent_code, true) AS (vector_code, is_parent)",
    ).distinct()
    parent_value_expr = (
        "max(IF(is_parent, value, NULL)) OVER (PARTITION BY da_id, parent_code)"
    )
    return (
        join_lookup(
            unit_values(_filter_by_variables(census, variable_roles)),
            variable_roles,
            ["vector_code"],
        )
        .repartition("da_id")
        .selectExpr("*", f"{parent_value_expr} AS parent_value")
        .filter("NOT is_parent AND parent_value IS NOT NULL")
        .join(units, "da_id")
    )


def compute_catchment_rates(
    census: DataFrame, catalog: DataFrame, weights: DataFrame
) -> DataFrame:
    """Compute each count as a percentage of its parent total, over catchment units with both values."""
    return (
        _with_parent_values(census, _filter_count_variables(catalog), weights)
        .groupBy("catchment", "vector_code")
        .agg(
            expr("sum(value * weight) AS numerator"),
            expr("sum(parent_value * weight) AS denominator"),
        )
        .selectExpr("*", "try_divide(100 * numerator, denominator) AS rate_percent")
    )


def compute_equity_gaps(
    census: DataFrame, catalog: DataFrame, weights: DataFrame, index: DataFrame
) -> DataFrame:
    """Compare rates between the least and most marginalized units of each catchment.

    ``mean_rank`` is the mean fractional rank (0 to 1) of the cases in the parent population ordered
    by quintile. A value above 0.5 means that cases are concentrated in more marginalized units.
    """
    units = weights.join(get_unambiguous_quintiles(index), "da_id")
    weighted_values = _with_parent_values(
        census, _filter_count_variables(catalog), units
    ).selectExpr("*", "value * weight AS cases", "parent_value * weight AS base")
    group_columns = ("catchment", "dimension", "vector_code")
    cumulative_window = (
        f"OVER (PARTITION BY {', '.join(group_columns)} ORDER BY quintile)"
    )
    return (
        unpivot_dimensions(
            weighted_values, ["catchment", "vector_code", "cases", "base"]
        )
        .filter("quintile IS NOT NULL")
        .groupBy(*group_columns, "quintile")
        .agg(expr("sum(cases) AS cases"), expr("sum(base) AS base"))
        .selectExpr("*", f"sum(base) {cumulative_window} - base / 2 AS place")
        .groupBy(*group_columns)
        .agg(
            expr("max(try_divide(cases, base)) FILTER (WHERE quintile = 1) AS rate_q1"),
            expr("max(try_divide(cases, base)) FILTER (WHERE quintile = 5) AS rate_q5"),
            expr("try_divide(sum(cases * place), sum(cases) * sum(base)) AS mean_rank"),
        )
        .selectExpr(
            *group_columns,
            "rate_q1",
            "rate_q5",
            "try_divide(rate_q5, rate_q1) AS rate_ratio",
            "mean_rank",
        )
    )


def compute_hierarchy_totals(census: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sum each count variable by region, by province and over all units."""
    region_totals = (
        unit_values(_filter_by_variables(census, _filter_count_variables(catalog)))
        .groupBy(region_prefix("da_id").alias("region"), "vector_code")
        .agg(expr("count(*) AS n_units"), expr("sum(value) AS total_value"))
    )
    areas = region_totals.withColumns(
        {"province": substring("region", 1, PROVINCE_PREFIX_LENGTH), "all": lit("all")}
    )
    return (
        areas.unpivot(
            ["vector_code", "n_units", "total_value"], None, "area_level", "area_code"
        )
        .groupBy("area_level", "area_code", "vector_code")
        .agg(expr("sum(n_units) AS n_units"), expr("sum(total_value) AS total_value"))
    )


def compute_zone_weighted_percentiles(
    values: DataFrame,
    population: DataFrame,
    dominant_zones: DataFrame,
    name: str,
    percentiles: Sequence[int] = (25, 50, 75),
) -> DataFrame:
    """Compute exact population-weighted percentiles of one variable in each dominant zone.

    ``<name>_p<percentile>`` is the smallest value whose cumulative population share reaches that
    percentile.
    """
    value_distribution = (
        values.join(aggregate_unit_population(population).filter("pop > 0"), "da_id")
        .join(dominant_zones, "da_id")
        .groupBy(col("dominant_fsa").alias("fsa"), "value")
        .agg(expr("count(*) AS n_units"), expr("sum(pop) AS pop"))
    )
    percentile_exprs = [
        expr(
            f"min(value) FILTER (WHERE running_total * 100 >= group_total * {percentile}) "
            f"AS {name}_p{percentile}"
        )
        for percentile in percentiles
    ]
    return (
        with_running_totals(stage(value_distribution), ["fsa"], ["value"], col("pop"))
        .groupBy("fsa")
        .agg(
            expr("sum(n_units) AS n_units"),
            expr("sum(pop) AS population"),
            *percentile_exprs,
        )
    )


def compute_zone_change(
    census: DataFrame,
    catalog: DataFrame,
    crosswalk: DataFrame,
    earlier_dataset: str = PREVIOUS_CENSUS,
    later_dataset: str = CURRENT_CENSUS,
) -> DataFrame:
    """Compare each zone's counts across two censuses, using only units with a value in both."""
    dataset = col("dataset")
    pulls = census.filter(
        (col("geo_level") == UNIT_LEVEL) & dataset.isin(earlier_dataset, later_dataset)
    )
    # Few variables appear in both censuses. Filter to them first to reduce the shuffle.
    earlier_variables = (
        pulls.filter(dataset == earlier_dataset).select("vector_code").distinct()
    )
    comparable_variables = _filter_count_variables(catalog).join(
        earlier_variables, "vector_code", "semi"
    )
    latest_value_exprs = [
        finite_or_null(
            max_by("obs_value", when(dataset == code, col("pulled_at")))
        ).alias(column)
        for column, code in (("earlier", earlier_dataset), ("later", later_dataset))
    ]
    return (
        _filter_by_variables(pulls, comparable_variables)
        .groupBy(col("geo_id").alias("da_id"), "vector_code")
        .agg(*latest_value_exprs)
        .filter("earlier IS NOT NULL AND later IS NOT NULL")
        .join(broadcast_if_small(crosswalk), "da_id")
        .groupBy("fsa", "vector_code")
        .agg(
            expr("count(*) AS n_units"),
            expr("sum(earlier * weight) AS earlier_value"),
            expr("sum(later * weight) AS later_value"),
        )
        .selectExpr("*", "try_divide(later_value, earlier_value) AS growth_factor")
    )


def compute_index_correlation(
    census: DataFrame, catalog: DataFrame, index: DataFrame
) -> DataFrame:
    """Compute the unit-level Pearson correlation of each census rate with each dimension's score."""
    scores = (
        select_finite_scores(index)
        .groupBy("da_id")
        .agg(*(F.max(d).alias(d) for d in DIMENSIONS))
    )
    rates = (
        _with_parent_values(census, catalog, scores)
        .filter("parent_value > 0")
        .withColumn("rate", expr("value / parent_value"))
    )
    # Detect constant columns with min and max, since their computed variance may not be exactly 0.
    both_non_constant = "min(score) < max(score) AND min(rate) < max(rate)"
    pearson_expr = (
        "try_divide(covar_pop(score, rate), stddev_pop(score) * stddev_pop(rate))"
    )
    return (
        unpivot_dimensions(rates, ["vector_code", "rate"], "score")
        .filter("score IS NOT NULL")
        .groupBy("dimension", "vector_code")
        .agg(
            expr("count(*) AS n_units"),
            expr(f"IF({both_non_constant}, {pearson_expr}, NULL) AS correlation"),
        )
    )
