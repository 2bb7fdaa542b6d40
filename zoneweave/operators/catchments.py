"""Operators for catchments, the possibly overlapping sets of zones that health teams serve."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from zoneweave.operators.crosswalk import with_pair_weights
from zoneweave.operators.units import aggregate_unit_population
from zoneweave.scaling.joins import join_lookup
from zoneweave.scaling.staging import stage


def deduplicate_catchment_zones(catchment_zones: DataFrame) -> DataFrame:
    """Return the distinct catchment-zone pairs."""
    return catchment_zones.select("catchment", "fsa").distinct()


def get_catchment_zones(catchment_zones: DataFrame, catchment: str) -> DataFrame:
    """Return the distinct zones of one catchment."""
    return (
        catchment_zones.filter(col("catchment") == catchment).select("fsa").distinct()
    )


def filter_by_zones(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Keep the rows whose ``fsa`` is in ``zones``."""
    return join_lookup(df, zones, ["fsa"], "semi")


def get_units_in_zones(postal: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the distinct units that have a postal code in ``zones``."""
    unit_zones = postal.select("da_id", "fsa").filter("da_id IS NOT NULL")
    return filter_by_zones(unit_zones, zones).select("da_id").distinct()


def build_catchment_weights(
    crosswalk: DataFrame, catchment_zones: DataFrame
) -> DataFrame:
    """Build a crosswalk from units to catchments: ``da_id, catchment, weight``."""
    return (
        join_lookup(crosswalk, deduplicate_catchment_zones(catchment_zones), ["fsa"])
        .groupBy("da_id", "catchment")
        .agg(expr("sum(weight) AS weight"))
    )


def catchment_coverage(
    pair_counts: DataFrame, population: DataFrame, catchment_zones: DataFrame
) -> DataFrame:
    """Summarize zone counts, unit counts and population per catchment.

    ``straddlers`` counts multi-zone units; ``boundary_units`` counts units partly outside the catchment.
    """
    listed_zones = deduplicate_catchment_zones(catchment_zones)
    known_zones = pair_counts.selectExpr("fsa", "true AS found").distinct()
    zone_counts = (
        listed_zones.join(known_zones, "fsa", "left")
        .groupBy("catchment")
        .agg(expr("count(*) AS listed_zones"), expr("count(found) AS found_zones"))
    )
    allocations = (
        with_pair_weights(pair_counts)
        .selectExpr("*", "count(fsa) OVER (PARTITION BY da_id) AS n_zones")
        .join(aggregate_unit_population(population), "da_id", "left")
        .selectExpr("da_id", "fsa", "n_zones", "pop * weight AS people")
    )
    unit_counts = (
        join_lookup(allocations, listed_zones, ["fsa"])
        .groupBy("catchment", "da_id", "n_zones")
        .agg(expr("count(*) AS zones_inside"), expr("sum(people) AS people"))
        .groupBy("catchment")
        .agg(
            expr("count(*) AS n_units"),
            expr("count_if(n_zones > 1) AS straddlers"),
            expr("count_if(n_zones > zones_inside) AS boundary_units"),
            expr("sum(people) AS population"),
        )
    )
    return zone_counts.join(unit_counts, "catchment", "left").fillna(0)


def build_catchment_quintile_profile(
    zone_aggregates: DataFrame, catchment_zones: DataFrame
) -> DataFrame:
    """Compare each catchment's population by quintile with the overall distribution.

    ``zone_aggregates`` is the output of ``compute_zone_aggregates``.
    """
    zone_quintiles = stage(
        zone_aggregates.select("dimension", "fsa", "quintile", "allocated_population")
    )

    def compute_distribution(
        df: DataFrame, group_columns: list[str], percentage_column: str
    ) -> DataFrame:
        total_expr = f"sum(population) OVER (PARTITION BY {', '.join(group_columns)})"
        return (
            df.groupBy(*group_columns, "quintile")
            .agg(expr("sum(allocated_population) AS population"))
            .selectExpr(
                "*",
                f"try_divide(population, {total_expr}) * 100 AS {percentage_column}",
            )
        )

    catchment_rows = join_lookup(
        zone_quintiles, deduplicate_catchment_zones(catchment_zones), ["fsa"]
    )
    catchment_profile = compute_distribution(
        catchment_rows, ["catchment", "dimension"], "pop_percentage"
    )
    overall_profile = compute_distribution(
        zone_quintiles, ["dimension"], "overall_percentage"
    ).drop("population")
    return join_lookup(catchment_profile, overall_profile, ["dimension", "quintile"])
