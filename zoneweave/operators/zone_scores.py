"""Rank zones and their units by the scores underlying the index quintiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, when

from zoneweave.domain import QUINTILES
from zoneweave.operators.units import (
    unpivot_dimensions,
    select_finite_scores,
    aggregate_unit_population,
)
from zoneweave.scaling.joins import join_lookup
from zoneweave.scaling.ordering import with_running_totals, top_n_per_group
from zoneweave.scaling.staging import stage

# Round means before ranking so that floating-point summation order cannot break ties.
_RANKING_DECIMALS = 9
# Critical value of the standard normal distribution for a two-sided test at the 5% level.
_CRITICAL_Z_SCORE = 1.96


def compute_zone_mean_scores(
    index: DataFrame, population: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Compute the scored ``population`` and its weighted ``mean_score`` per dimension and zone."""
    scores = (
        unpivot_dimensions(select_finite_scores(index), ["da_id"], "score")
        .filter("score IS NOT NULL")
        .groupBy("da_id", "dimension")
        .agg(expr("count(*) AS index_rows"), expr("sum(score) AS score_sum"))
    )
    crosswalk_with_pop = crosswalk.join(
        aggregate_unit_population(population.filter("pop > 0")), "da_id"
    )
    return (
        scores.join(crosswalk_with_pop, "da_id")
        .groupBy("dimension", "fsa")
        .agg(
            expr("sum(index_rows * pop * weight) AS population"),
            expr(
                "sum(score_sum * pop * weight) / sum(index_rows * pop * weight) AS mean_score"
            ),
        )
        .withColumn("ranked_score", F.round("mean_score", _RANKING_DECIMALS))
    )


def zone_score_quintiles(zone_means: DataFrame) -> DataFrame:
    """Assign zone quintiles per dimension to the output of ``compute_zone_mean_scores``."""
    ranked = with_running_totals(
        stage(zone_means), ["dimension"], ["ranked_score", "fsa"], lit(1)
    )
    return ranked.selectExpr(
        "dimension",
        "fsa",
        "population",
        "mean_score",
        f"int({len(QUINTILES)} * (running_total - 1) DIV group_total + 1) AS zone_quintile",
    )


def detect_hot_spots(zone_means: DataFrame, borders: DataFrame) -> DataFrame:
    """Detect Getis-Ord hot and cold spots in the output of ``compute_zone_mean_scores``.

    A zone's neighbourhood includes itself and all scored zones sharing a border of positive length.
    ``z_score`` compares the neighbourhood mean with that of an equally sized random sample.
    """
    zone_means = stage(zone_means)
    global_stats = zone_means.groupBy("dimension").agg(
        expr("double(count(*)) AS all_zones"),
        expr("avg(mean_score) AS overall_mean"),
        expr(
            "IF(min(ranked_score) < max(ranked_score), stddev_pop(mean_score), 0) AS spread"
        ),
    )
    adjacency = (
        borders.filter("border_m > 0 AND fsa_a != fsa_b")
        .selectExpr("stack(2, fsa_a, fsa_b, fsa_b, fsa_a) AS (centre, fsa)")
        .distinct()
    )
    local_stats = (
        adjacency.join(zone_means, "fsa")
        .unionByName(zone_means.withColumn("centre", col("fsa")))
        .groupBy("dimension", "centre")
        .agg(
            expr("max(mean_score) FILTER (WHERE fsa = centre) AS mean_score"),
            expr("count(*) AS n_zones"),
            expr("avg(mean_score) AS local_mean"),
        )
        .filter("mean_score IS NOT NULL")
        .withColumnRenamed("centre", "fsa")
    )
    standard_error = (
        "spread * sqrt(try_divide(all_zones - n_zones, n_zones * (all_zones - 1)))"
    )
    z = expr(f"try_divide(local_mean - overall_mean, {standard_error})")
    label = (
        when(z > _CRITICAL_Z_SCORE, "hot")
        .when(z < -_CRITICAL_Z_SCORE, "cold")
        .otherwise("none")
    )
    return join_lookup(local_stats, global_stats, ["dimension"]).select(
        *local_stats.columns, z.alias("z_score"), label.alias("spot")
    )


def find_priority_units(
    index: DataFrame,
    population: DataFrame,
    crosswalk: DataFrame,
    dimension: str = "material_deprivation",
    top_n: int = 5,
) -> DataFrame:
    """Return each zone's ``top_n`` populated units by score, with their allocated population."""
    scores = (
        select_finite_scores(index)
        .groupBy("da_id")
        .agg(F.max(dimension).alias("score"))
    )
    candidates = (
        scores.filter("score IS NOT NULL")
        .join(aggregate_unit_population(population).filter("pop > 0"), "da_id")
        .join(crosswalk, "da_id")
    )
    return top_n_per_group(
        candidates, ["fsa"], [desc("score"), "da_id"], top_n
    ).selectExpr(
        "fsa", "place", "da_id", "score", "pop * weight AS allocated_population"
    )
