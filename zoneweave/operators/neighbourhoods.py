"""Divide each catchment into connected neighbourhoods of similar population.

Two zones are connected when they share a unit, and a boundary between them splits that unit. This
module builds the hypergraph of zone loads and hyperedges that ``neighbourhood_search`` partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, expr

from zoneweave.operators.catchments import deduplicate_catchment_zones
from zoneweave.operators.neighbourhood_search import (
    FIXED_POINT_SCALE,
    search_neighbourhoods,
)
from zoneweave.operators.units import aggregate_unit_population
from zoneweave.scaling.joins import join_lookup
from zoneweave.scaling.staging import stage, stage_concurrently

# A zone gets a separate id in each catchment that lists it.
_ZONE_ID_EXPR = "xxhash64(catchment, fsa) AS zone"


def divide_catchments(
    crosswalk: DataFrame,
    population: DataFrame,
    catchment_zones: DataFrame,
    zones_per_neighbourhood: float = 4,
    split_penalty: float = 0.5,
) -> DataFrame:
    """Assign a ``neighbourhood`` to each catchment's zones, with the population of both.

    The target neighbourhood population is ``zones_per_neighbourhood`` times the catchment's mean
    zone population. A higher ``split_penalty`` splits fewer units but gives less balanced
    populations. Each neighbourhood is named after its most populous zone, and an isolated zone
    forms its own neighbourhood.
    """
    unique_zones = deduplicate_catchment_zones(catchment_zones)
    # Sum populations as decimals so that results do not depend on summation order.
    allocated_population = crosswalk.join(
        aggregate_unit_population(population), "da_id", "left"
    ).selectExpr("da_id", "fsa", "CAST(pop * weight AS DECIMAL(28, 9)) AS people")
    allocations = stage(join_lookup(allocated_population, unique_zones, ["fsa"]))
    zones, hyperedges = stage_concurrently(
        allocations.unionByName(unique_zones, allowMissingColumns=True)
        .groupBy("catchment", "fsa", expr(_ZONE_ID_EXPR))
        .agg(expr("coalesce(sum(people), 0) AS people")),
        _build_hyperedges(allocations),
    )
    catchment_targets = stage(
        _compute_catchment_targets(zones, hyperedges, zones_per_neighbourhood)
    )
    population_share = (
        "coalesce(try_divide(double(people), double(all_people)), 1 / n_zones)"
    )
    strength = f"{float(split_penalty)}D * units / all_splits"
    assignments = search_neighbourhoods(
        join_lookup(zones, catchment_targets, ["catchment"]).selectExpr(
            "zone", f"bigint({population_share} * wanted * {FIXED_POINT_SCALE}) AS load"
        ),
        stage(
            join_lookup(hyperedges, catchment_targets, ["catchment"]).selectExpr(
                "bridge",
                "zone",
                f"bigint({strength} * wanted * {FIXED_POINT_SCALE}) AS strength",
            )
        ),
    )
    zones = stage(zones.join(assignments, "zone"))
    totals = zones.groupBy("home").agg(
        expr("min_by(fsa, struct(-people, fsa)) AS neighbourhood"),
        expr("count(*) AS neighbourhood_zones"),
        expr("double(sum(people)) AS neighbourhood_population"),
    )
    return zones.join(totals, "home").selectExpr(
        "catchment",
        "fsa",
        "neighbourhood",
        "double(people) AS zone_population",
        "neighbourhood_zones",
        "neighbourhood_population",
    )


def _build_hyperedges(allocations: DataFrame) -> DataFrame:
    """Build hyperedges from the units that span multiple zones of a catchment.

    Units that span exactly the same two zones share one hyperedge.
    """
    unit_window = "OVER (PARTITION BY catchment, da_id)"
    return (
        allocations.selectExpr("catchment", "da_id", _ZONE_ID_EXPR)
        .selectExpr(
            "*",
            f"min(zone) {unit_window} AS low",
            f"max(zone) {unit_window} AS high",
            f"count(*) {unit_window} AS n_zones",
        )
        .filter("n_zones > 1")
        .withColumn(
            "bridge", expr("struct(low, high, IF(n_zones > 2, da_id, NULL) AS da_id)")
        )
        .groupBy("catchment", "bridge", "zone")
        .agg(expr("count(*) AS units"))
    )


def _compute_catchment_targets(
    zones: DataFrame, hyperedges: DataFrame, zones_per_neighbourhood: float
) -> DataFrame:
    """Compute each catchment's totals and target number of neighbourhoods (``wanted``)."""
    return (
        zones.unionByName(hyperedges, allowMissingColumns=True)
        .groupBy("catchment")
        .agg(
            expr("count(people) AS n_zones"),
            expr("sum(people) AS all_people"),
            expr("sum(units) FILTER (WHERE zone != bridge.low) AS all_splits"),
        )
        .withColumn("wanted", ceil(col("n_zones") / zones_per_neighbourhood))
    )


def evaluate_neighbourhoods(assignments: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Report neighbourhood population balance and split-unit counts for each catchment."""
    population_stats = (
        assignments.filter("fsa = neighbourhood")
        .groupBy("catchment")
        .agg(
            expr("count(*) AS neighbourhoods"),
            expr("min(neighbourhood_population) AS smallest_population"),
            expr("max(neighbourhood_population) AS largest_population"),
            expr(
                "try_divide(stddev_pop(neighbourhood_population), avg(neighbourhood_population)) "
                "AS population_variation"
            ),
        )
    )
    split_counts = (
        join_lookup(
            crosswalk, assignments.select("catchment", "fsa", "neighbourhood"), ["fsa"]
        )
        .groupBy("catchment", "da_id")
        .agg(
            expr("count(*) > 1 AS straddles"),
            expr("min(neighbourhood) != max(neighbourhood) AS is_split"),
        )
        .groupBy("catchment")
        .agg(
            expr("count_if(straddles) AS straddlers"),
            expr("count_if(is_split) AS split_units"),
        )
    )
    return population_stats.join(split_counts, "catchment", "left").fillna(
        0, ["straddlers", "split_units"]
    )
