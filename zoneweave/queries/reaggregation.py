"""Queries that re-aggregate the marginalization index from units to zones and catchments."""

from pyspark.sql import DataFrame, SparkSession

from zoneweave.domain import DIMENSIONS
from zoneweave.operators import catchments, reaggregation, zone_scores
from zoneweave.plans import postal_quintiles
from zoneweave.plans import reaggregation as reaggregation_plan
from zoneweave.plans.reaggregation import load_unit_inputs, load_zone_aggregates
from zoneweave.queries.fragments import (
    CROSSWALK_CTE,
    CATCHMENT_ZONES_CTE,
    MERGED_CTE,
    METHODS_CTE,
    QUINTILE_COLUMNS,
    UNAMBIGUOUS_QUINTILES_CTE,
    UNIT_POP_CTE,
    unpivot_dimensions_sql,
)
from zoneweave.scaling.staging import create_scratch_folder
from zoneweave.sources.outputs import Output, OutputFolder
from zoneweave.sources.tables import Tables


def _export_by_dimension(distribution: DataFrame, name: str) -> DataFrame:
    spark = distribution.sparkSession
    outputs = OutputFolder(spark, create_scratch_folder(spark, name))
    return outputs.export(name, Output(distribution, partition_by=["dimension"]))


def dominant_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join index rows to their population and dominant zone, dropping rows missing either."""
    return reaggregation.dominant_base(*load_unit_inputs(Tables(spark, data_dir)))


DOMINANT_BASE_SQL = (
    f"WITH {MERGED_CTE} SELECT da_id, {QUINTILE_COLUMNS}, pop, dominant_fsa FROM base"
)


def proportional_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each indexed unit's population to its zones by crosswalk weight."""
    return reaggregation.allocate_population(*load_unit_inputs(Tables(spark, data_dir)))


PROPORTIONAL_ALLOCATION_SQL = f"""
WITH {MERGED_CTE}
SELECT da_id, fsa, {QUINTILE_COLUMNS}, pop, weight, allocated_population FROM allocated
"""


def unit_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export unit counts by dominant zone and quintile, partitioned by dimension."""
    zone_aggregates = load_zone_aggregates(Tables(spark, data_dir))
    return _export_by_dimension(
        reaggregation.compute_unit_count_distribution(zone_aggregates), "method_a1"
    )


UNIT_COUNT_DISTRIBUTION_SQL = f"WITH {METHODS_CTE} SELECT * FROM a1"


def dominant_pop_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export population by dominant zone and quintile, partitioned by dimension."""
    zone_aggregates = load_zone_aggregates(Tables(spark, data_dir))
    return _export_by_dimension(
        reaggregation.compute_dominant_pop_distribution(zone_aggregates), "method_a2"
    )


DOMINANT_POP_DISTRIBUTION_SQL = f"WITH {METHODS_CTE} SELECT * FROM a2"


def proportional_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export proportionally allocated population by zone and quintile, partitioned by dimension."""
    zone_aggregates = load_zone_aggregates(Tables(spark, data_dir))
    return _export_by_dimension(
        reaggregation.proportional_distribution(zone_aggregates), "method_a3"
    )


PROPORTIONAL_DISTRIBUTION_SQL = f"WITH {METHODS_CTE} SELECT * FROM a3"


def method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three methods' quintile percentages for each dimension and zone."""
    return reaggregation.compare_methods(load_zone_aggregates(Tables(spark, data_dir)))


_PERCENTAGE_COLUMNS = ", ".join(
    f"coalesce(max(pct) FILTER (method = '{method}' AND quintile = {q}), 0) AS q{q}_{method}"
    for method in ("a1_da_pct", "a2_dom_pop_pct", "a3_prop_pop_pct")
    for q in range(1, 6)
)
METHOD_COMPARISON_SQL = f"""
WITH {METHODS_CTE}
SELECT dimension, fsa, {_PERCENTAGE_COLUMNS}
FROM (SELECT dimension, fsa, quintile, 'a1_da_pct' AS method, da_percentage AS pct FROM a1
      UNION ALL SELECT dimension, fsa, quintile, 'a2_dom_pop_pct', pop_percentage FROM a2
      UNION ALL SELECT dimension, fsa, quintile, 'a3_prop_pop_pct', pop_percentage FROM a3)
GROUP BY dimension, fsa
"""


def method_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise method agreement per zone to show where the choice of method matters."""
    return reaggregation.compute_method_agreement(method_comparison(spark, data_dir))


_OVERLAP_COLUMNS = ", ".join(
    " + ".join(f"least(q{q}_{left_method}, q{q}_{right_method})" for q in range(1, 6))
    + f" AS {alias}"
    for alias, left_method, right_method in (
        ("overlap_a1_a2", "a1_da_pct", "a2_dom_pop_pct"),
        ("overlap_a1_a3", "a1_da_pct", "a3_prop_pop_pct"),
        ("overlap_a2_a3", "a2_dom_pop_pct", "a3_prop_pop_pct"),
    )
)
METHOD_AGREEMENT_SQL = (
    f"SELECT dimension, fsa, {_OVERLAP_COLUMNS} FROM ({METHOD_COMPARISON_SQL})"
)


def reaggregation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the re-aggregation job and return the published comparison of the three methods."""
    return reaggregation_plan.run(
        spark, data_dir, create_scratch_folder(spark, "reaggregation")
    )


REAGGREGATION_JOB_SQL = f"""
SELECT * EXCLUDE (dimension) FROM ({METHOD_COMPARISON_SQL})
WHERE dimension = 'Residential_Instability'
"""


def catchment_quintile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each catchment's population by quintile with the distribution across all zones."""
    tables = Tables(spark, data_dir)
    return catchments.build_catchment_quintile_profile(
        load_zone_aggregates(tables), tables.catchment_zones
    )


CATCHMENT_QUINTILE_PROFILE_SQL = f"""
WITH {MERGED_CTE}, {CATCHMENT_ZONES_CTE},
given AS (SELECT *, coalesce(allocated_population, 0) AS people FROM ({unpivot_dimensions_sql("allocated")})),
served AS (SELECT * FROM given JOIN listed USING (fsa))
SELECT catchment, dimension, quintile, population,
       100 * population / nullif(catchment_total, 0) AS pop_percentage,
       100 * overall / nullif(overall_total, 0) AS overall_percentage
FROM (SELECT catchment, dimension, quintile, sum(people) AS population FROM served GROUP BY ALL)
JOIN (SELECT catchment, dimension, sum(people) AS catchment_total FROM served GROUP BY ALL)
  USING (catchment, dimension)
JOIN (SELECT dimension, quintile, sum(people) AS overall FROM given GROUP BY ALL)
  USING (dimension, quintile)
JOIN (SELECT dimension, sum(people) AS overall_total FROM given GROUP BY ALL) USING (dimension)
"""


def zone_score_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zone-level index by ranking zones into quintiles by population-weighted mean score."""
    mean_scores = zone_scores.compute_zone_mean_scores(
        *load_unit_inputs(Tables(spark, data_dir))
    )
    return zone_scores.zone_score_quintiles(mean_scores)


ZONE_SCORE_QUINTILES_SQL = f"""
WITH {MERGED_CTE},
zones AS (
    SELECT dimension, fsa, sum(allocated_population) AS population,
           sum(score * allocated_population) / sum(allocated_population) AS mean_score
    FROM ({unpivot_dimensions_sql("allocated", "_score", "score")}) WHERE pop > 0 AND isfinite(score) GROUP BY ALL)
SELECT *, (5 * (row_number() OVER (PARTITION BY dimension ORDER BY round(mean_score, 9), fsa) - 1)
           // count(*) OVER (PARTITION BY dimension) + 1)::INT AS zone_quintile
FROM zones
"""


def zone_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect clusters of high or low marginalization across adjacent zones."""
    tables = Tables(spark, data_dir)
    mean_scores = zone_scores.compute_zone_mean_scores(*load_unit_inputs(tables))
    return zone_scores.detect_hot_spots(mean_scores, tables.zone_borders)


ZONE_HOT_SPOTS_SQL = f"""
WITH scored AS ({ZONE_SCORE_QUINTILES_SQL}),
overall AS (
    SELECT dimension, count(*) AS n, avg(mean_score) AS m, stddev_pop(mean_score) AS s,
           count(DISTINCT round(mean_score, 9)) > 1 AS varies
    FROM scored GROUP BY ALL),
near AS (
    SELECT fsa_a AS centre, fsa_b AS fsa FROM zone_borders WHERE border_m > 0
    UNION SELECT fsa_b, fsa_a FROM zone_borders WHERE border_m > 0
    UNION SELECT fsa, fsa FROM scored),
around AS (
    SELECT dimension, centre AS fsa, count(*) AS n_zones, avg(mean_score) AS local_mean
    FROM near JOIN scored USING (fsa) GROUP BY ALL)
SELECT dimension, fsa, mean_score, n_zones, local_mean,
       CASE WHEN varies AND n_zones < n
            THEN (local_mean - m) / (s * sqrt((n - n_zones) / (n_zones * (n - 1)))) END AS z_score,
       CASE WHEN z_score > 1.96 THEN 'hot' WHEN z_score < -1.96 THEN 'cold' ELSE 'none' END AS spot
FROM scored JOIN around USING (dimension, fsa) JOIN overall USING (dimension)
"""


def postal_quintile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each postal code's four quintiles from its unit, falling back to its zone."""
    return postal_quintiles.run(
        spark, data_dir, create_scratch_folder(spark, "postal-quintiles")
    )


_POSTAL_QUINTILE_COLUMNS = ", ".join(
    f"max(grade) FILTER (dimension = '{name}') AS {column}, "
    f"coalesce(max(source) FILTER (dimension = '{name}'), 'none') AS {column}_source"
    for column, name in DIMENSIONS.items()
)
POSTAL_QUINTILE_JOB_SQL = f"""
WITH {METHODS_CTE}, {UNAMBIGUOUS_QUINTILES_CTE},
prevailing AS (
    SELECT * FROM a3 WHERE quintile BETWEEN 1 AND 5 AND round(allocated_population, 6) > 0
    QUALIFY row_number() OVER (
        PARTITION BY dimension, fsa ORDER BY round(allocated_population, 6) DESC, quintile) = 1),
grades AS (
    FROM (SELECT postal_code, dimension, quintile AS grade, 'unit' AS source
          FROM postal_codes JOIN settled USING (da_id)
          UNION ALL SELECT postal_code, dimension, quintile, 'zone'
          FROM postal_codes JOIN prevailing USING (fsa))
    QUALIFY row_number() OVER (PARTITION BY postal_code, dimension ORDER BY source) = 1)
SELECT postal_code, fsa, da_id, {_POSTAL_QUINTILE_COLUMNS}
FROM postal_codes LEFT JOIN grades USING (postal_code) GROUP BY ALL
"""


def priority_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five populated units per zone by material deprivation score."""
    return zone_scores.find_priority_units(*load_unit_inputs(Tables(spark, data_dir)))


PRIORITY_UNITS_SQL = f"""
WITH {CROSSWALK_CTE}, {UNIT_POP_CTE},
scores AS (
    SELECT da_id, max(material_deprivation_score) AS score
    FROM area_index WHERE isfinite(material_deprivation_score) GROUP BY da_id)
SELECT fsa, row_number() OVER (PARTITION BY fsa ORDER BY score DESC, da_id)::INT AS place, da_id,
       score, pop * weight AS allocated_population
FROM scores JOIN unit_pop USING (da_id) JOIN crosswalk USING (da_id)
WHERE pop > 0 QUALIFY place <= 5
"""
