"""Planning views of the unit projections: by zone, catchment, index quintile and unit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from zoneweave.domain import LIFE_STAGES
from zoneweave.functions.numbers import percentage
from zoneweave.operators.disaggregation import RegionalProjection, sum_shares
from zoneweave.operators.units import count_unit_quintiles
from zoneweave.scaling.ordering import top_n_per_group
from zoneweave.scaling.staging import repartition_for_fan_out

# Round gains before ranking so that floating-point summation order does not affect ties.
_RANKING_DECIMALS = 6


def _aggregate_shares_by_area(
    shares: DataFrame, weights: DataFrame, area_col: str
) -> DataFrame:
    """Aggregate unit shares by ``area_col`` using crosswalk weights."""
    return sum_shares(
        sum_shares(shares, "da_id").join(weights, "da_id"), area_col, weight="weight"
    )


def zone_projection(
    projection: RegionalProjection, shares: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Project each zone's population by year, age band and sex."""
    partition_cols = ("fsa", "age_group", "sex")
    # Co-locate each zone's regions before expanding by year to avoid shuffling the expanded rows.
    zone_shares = repartition_for_fan_out(
        _aggregate_shares_by_area(shares, crosswalk, "fsa"), *partition_cols
    )
    return (
        projection.apply_to(zone_shares)
        .groupBy("fsa", "proj_year", "age_group", "sex")
        .agg(expr("sum(projected_pop) AS projected_pop"))
    )


def catchment_ageing_outlook(
    projection: RegionalProjection, shares: DataFrame, weights: DataFrame
) -> DataFrame:
    """Project each catchment's life-stage populations, dependency ratio and growth by year.

    Growth is relative to the catchment's first year. ``weights`` is the output of
    ``build_catchment_weights``.
    """
    life_stage_sums = [
        F.sum(
            when(col("age_group").isin(*age_bands), col("projected_pop")).otherwise(0)
        ).alias(life_stage)
        for life_stage, age_bands in LIFE_STAGES.items()
    ]
    first_year_total = (
        "first(total_pop) OVER (PARTITION BY catchment ORDER BY proj_year)"
    )
    return (
        projection.apply_to(_aggregate_shares_by_area(shares, weights, "catchment"))
        .groupBy("catchment", "proj_year")
        .agg(*life_stage_sums)
        .selectExpr("*", "children + working_age + seniors AS total_pop")
        .selectExpr(
            "*",
            "try_divide(children + seniors, working_age) AS dependency_ratio",
            f"try_divide(total_pop, {first_year_total}) AS growth_factor",
        )
    )


def project_quintile_distribution(
    projection: RegionalProjection, shares: DataFrame, index: DataFrame
) -> DataFrame:
    """Project each region's yearly population distribution over the current index quintiles."""
    shares_with_quintiles = sum_shares(shares, "da_id").join(
        count_unit_quintiles(index), "da_id"
    )
    quintile_shares = sum_shares(
        shares_with_quintiles, "dimension", "quintile", weight="index_rows"
    )
    region_total = (
        "sum(projected_pop) OVER (PARTITION BY region_short, proj_year, dimension)"
    )
    return (
        projection.apply_to(quintile_shares)
        .groupBy("region_short", "proj_year", "dimension", "quintile")
        .agg(expr("sum(projected_pop) AS projected_pop"))
        .selectExpr("*", f"{region_total} AS total_population")
        .filter("quintile IS NOT NULL")
        .withColumn("pop_percentage", percentage("projected_pop", "total_population"))
    )


def project_unit_totals(
    projection: RegionalProjection, unit_shares: DataFrame
) -> DataFrame:
    """Project each unit's population by year from shares aggregated per unit and stratum."""
    # Co-locate each unit's strata before expanding by year to avoid shuffling the expanded rows.
    return (
        projection.apply_to(repartition_for_fan_out(unit_shares, "da_id"))
        .groupBy("proj_year", "da_id", "region_short")
        .agg(expr("sum(projected_pop) AS projected_pop"))
    )


def find_fastest_ageing_units(
    projection: RegionalProjection,
    shares: DataFrame,
    first_year: int,
    last_year: int,
    per_region: int = 10,
) -> DataFrame:
    """Return each region's units with the largest increase in seniors between two years."""
    first_year_col = f"seniors_{first_year}"
    last_year_col = f"seniors_{last_year}"
    senior_shares = shares.filter(col("age_group").isin(*LIFE_STAGES["seniors"]))
    gains = (
        projection.in_years(first_year, last_year)
        .apply_to(senior_shares)
        .groupBy("region_short", "da_id")
        .agg(
            expr(
                f"sum(projected_pop) FILTER (WHERE proj_year = {first_year}) AS {first_year_col}"
            ),
            expr(
                f"sum(projected_pop) FILTER (WHERE proj_year = {last_year}) AS {last_year_col}"
            ),
        )
        .selectExpr("*", f"{last_year_col} - {first_year_col} AS gain")
        .filter("gain IS NOT NULL")
    )
    sort_cols = [F.round("gain", _RANKING_DECIMALS).desc(), "da_id"]
    return top_n_per_group(gains, ["region_short"], sort_cols, per_region).select(
        "region_short", "place", "da_id", first_year_col, last_year_col, "gain"
    )
