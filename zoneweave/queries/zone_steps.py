"""Intermediate crosswalk and re-aggregation queries for tracing a result back to its source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from zoneweave.domain import DIMENSIONS, QUINTILES
from zoneweave.operators import catchments, crosswalk, id_repair, quality, reaggregation
from zoneweave.operators.units import unpivot_dimensions, aggregate_unit_population
from zoneweave.plans.reaggregation import load_unit_inputs, load_zone_aggregates
from zoneweave.queries.fragments import (
    CROSSWALK_CTE,
    DOMINANT_CTE,
    CATCHMENT_ZONES_CTE,
    MERGED_CTE,
    METHODS_CTE,
    QUINTILE_COLUMNS,
    STUDY_ZONES_SUBQUERY,
    unpivot_dimensions_sql,
)
from zoneweave.queries.quality import NORMALIZE_UNIT_IDS_SQL
from zoneweave.queries.reaggregation import METHOD_COMPARISON_SQL
from zoneweave.scaling.staging import create_scratch_folder
from zoneweave.settings import STUDY_CATCHMENT, STUDY_PROVINCE
from zoneweave.sources.outputs import Output, OutputFolder
from zoneweave.sources.tables import Tables


def _load_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    return crosswalk.build_crosswalk(Tables(spark, data_dir).postal_codes)


def study_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postal codes in the study catchment."""
    tables = Tables(spark, data_dir)
    zones = catchments.get_catchment_zones(tables.catchment_zones, STUDY_CATCHMENT)
    return catchments.filter_by_zones(
        tables.postal_codes.select("postal_code", "fsa", "da_id"), zones
    )


STUDY_POSTAL_CODES_SQL = f"""
SELECT postal_code, fsa, da_id FROM postal_codes WHERE fsa IN {STUDY_ZONES_SUBQUERY}
"""


def province_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct units in the study province that have postal codes."""
    units = Tables(spark, data_dir).postal_codes.select("da_id")
    return crosswalk.filter_by_province(units, STUDY_PROVINCE).distinct()


PROVINCE_UNITS_SQL = (
    "SELECT DISTINCT da_id FROM postal_codes WHERE left(da_id, 2) = '71'"
)


def codes_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postal codes per unit-zone pair (the numerators of the crosswalk weights)."""
    return crosswalk.count_pairs(Tables(spark, data_dir).postal_codes).dropna()


CODES_PER_PAIR_SQL = f"WITH {CROSSWALK_CTE} SELECT da_id, fsa, n FROM crosswalk"


def zones_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct zones per unit, returning 0 for units with no zone."""
    return crosswalk.count_zones_per_unit(
        crosswalk.count_pairs(Tables(spark, data_dir).postal_codes)
    )


ZONES_PER_UNIT_SQL = """
SELECT da_id, count(DISTINCT fsa) AS n_zones FROM postal_codes WHERE da_id IS NOT NULL GROUP BY ALL
"""


def straddler_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count multi-zone units by the number of zones they span."""
    pair_counts = crosswalk.count_pairs(Tables(spark, data_dir).postal_codes)
    return (
        crosswalk.find_multi_zone_units(pair_counts)
        .groupBy("n_zones")
        .agg(expr("count(*) AS n_units"))
    )


STRADDLER_COUNTS_SQL = f"""
SELECT n_zones, count(*) AS n_units FROM ({ZONES_PER_UNIT_SQL}) WHERE n_zones > 1 GROUP BY ALL
"""


def distinct_geography_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of zones, units and municipalities in the postal lookup."""
    geographies = (
        Tables(spark, data_dir).postal_codes.select("fsa", "da_id", "csd_id").distinct()
    )
    return geographies.selectExpr(
        "count(DISTINCT fsa) AS zones",
        "count(DISTINCT da_id) AS units",
        "count(DISTINCT csd_id) AS municipalities",
    )


DISTINCT_PLACES_SQL = """
SELECT count(DISTINCT fsa) AS zones, count(DISTINCT da_id) AS units,
       count(DISTINCT csd_id) AS municipalities
FROM postal_codes
"""


def missing_geography_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count units with a postal code missing its zone, and zones with a postal code missing its unit."""
    return crosswalk.count_pairs(Tables(spark, data_dir).postal_codes).selectExpr(
        "count(DISTINCT da_id) FILTER (WHERE fsa IS NULL) AS units_with_unzoned_codes",
        "count(DISTINCT fsa) FILTER (WHERE da_id IS NULL) AS zones_with_unassigned_codes",
    )


PLACES_WITH_GAPS_SQL = """
SELECT count(DISTINCT da_id) FILTER (fsa IS NULL) AS units_with_unzoned_codes,
       count(DISTINCT fsa) FILTER (da_id IS NULL) AS zones_with_unassigned_codes
FROM postal_codes
"""


def zones_by_postal_code_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all zones sorted by postal code count in descending order."""
    codes_with_zone = Tables(spark, data_dir).postal_codes.filter("fsa IS NOT NULL")
    return (
        codes_with_zone.groupBy("fsa")
        .agg(expr("count(*) AS n_codes"))
        .orderBy(desc("n_codes"), "fsa")
    )


ZONES_BY_SIZE_SQL = """
SELECT fsa, count(*) AS n_codes FROM postal_codes WHERE fsa IS NOT NULL
GROUP BY fsa ORDER BY n_codes DESC, fsa
"""


def largest_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten crosswalk rows by postal code count, which helps identify mail centres."""
    return _load_crosswalk(spark, data_dir).orderBy(desc("n"), "da_id", "fsa").limit(10)


LARGEST_OVERLAPS_SQL = (
    f"WITH {CROSSWALK_CTE} FROM crosswalk ORDER BY n DESC, da_id, fsa LIMIT 10"
)


def crosswalk_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether any unit spans multiple zones and whether every unit's weights sum to 1."""
    return (
        _load_crosswalk(spark, data_dir)
        .groupBy("da_id")
        .agg(expr("count(*) > 1 AS straddles"), expr("sum(n) = max(unit_n) AS adds_up"))
        .selectExpr(
            "coalesce(bool_or(straddles), false) AS any_straddles",
            "coalesce(bool_and(adds_up), true) AS all_add_up",
        )
    )


CROSSWALK_CHECKS_SQL = f"""
WITH {CROSSWALK_CTE}
SELECT EXISTS (FROM crosswalk SELECT da_id GROUP BY da_id HAVING count(*) > 1) AS any_straddles,
       NOT EXISTS (FROM crosswalk JOIN postal_codes p USING (da_id) WHERE p.fsa IS NULL)
       AS all_add_up
"""


def dominant_zone_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (unit, dominant zone) pairs."""
    return reaggregation.get_dominant_assignments(_load_crosswalk(spark, data_dir))


DOMINANT_ASSIGNMENTS_SQL = (
    f"WITH {DOMINANT_CTE} SELECT da_id, dominant_fsa FROM dominant"
)


def spreadsheet_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crosswalk with dominant zones, using the column names that spreadsheet tools expect."""
    with_dominant = crosswalk.with_dominant_zone(_load_crosswalk(spark, data_dir))
    return with_dominant.withColumnsRenamed(crosswalk.SPREADSHEET_HEADERS)


SPREADSHEET_CROSSWALK_SQL = f"""
WITH {DOMINANT_CTE}
SELECT da_id AS "DAuid", fsa AS "FSA", n AS "Count", unit_n AS "TotalCount",
       crosswalk.weight AS "Proportion", dominant_fsa AS "DominantFSA"
FROM crosswalk JOIN dominant USING (da_id)
"""


def index_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index quintiles without the underlying score columns."""
    return Tables(spark, data_dir).area_index.drop(
        *(f"{name}_score" for name in DIMENSIONS)
    )


INDEX_QUINTILES_SQL = f"SELECT da_id, {QUINTILE_COLUMNS} FROM area_index"


def index_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the index to one row per input row and dimension, keeping null quintiles."""
    return unpivot_dimensions(Tables(spark, data_dir).area_index, ["da_id"])


INDEX_BY_DIMENSION_SQL = (
    f"SELECT da_id, dimension, quintile FROM ({unpivot_dimensions_sql('area_index')})"
)


def normalized_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the population table's unit IDs to digit strings for use as join keys."""
    return id_repair.with_normalized_ids(Tables(spark, data_dir).area_population)


REPAIRED_POPULATION_SQL = f"""
SELECT clean_id AS da_id, pop
FROM area_population LEFT JOIN ({NORMALIZE_UNIT_IDS_SQL}) ON da_id = raw_id
"""


def total_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total population across all rows of the population table."""
    return Tables(spark, data_dir).area_population.selectExpr(
        "coalesce(sum(pop), 0) AS total_pop"
    )


TOTAL_POPULATION_SQL = (
    "SELECT coalesce(sum(pop), 0)::BIGINT AS total_pop FROM area_population"
)


def index_with_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the index to the population table, dropping unmatched rows."""
    tables = Tables(spark, data_dir)
    return reaggregation.join_index_with_population(
        tables.area_index, tables.area_population
    )


INDEX_WITH_POPULATION_SQL = (
    f"WITH {MERGED_CTE} SELECT da_id, {QUINTILE_COLUMNS}, pop FROM merged"
)


def index_before_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the index to population and dominant zone; rows missing either are dropped downstream."""
    return reaggregation.index_before_losses(*load_unit_inputs(Tables(spark, data_dir)))


INDEX_BEFORE_LOSSES_SQL = f"""
WITH {DOMINANT_CTE}
SELECT da_id, {QUINTILE_COLUMNS}, pop, dominant_fsa
FROM area_index LEFT JOIN area_population USING (da_id) LEFT JOIN dominant USING (da_id)
"""


def unit_population_with_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each unit's total population to its zones and crosswalk weights."""
    population = aggregate_unit_population(Tables(spark, data_dir).area_population)
    population_with_weights = population.join(_load_crosswalk(spark, data_dir), "da_id")
    return population_with_weights.select("da_id", "fsa", "pop", "weight")


POPULATION_BY_PIECE_SQL = f"""
WITH {CROSSWALK_CTE}
SELECT da_id, fsa, sum(pop)::BIGINT AS pop, weight
FROM area_population JOIN crosswalk USING (da_id) GROUP BY ALL
"""


def zone_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum weighted population by zone, including units that are not in the index."""
    population_with_weights = unit_population_with_weights(spark, data_dir)
    return population_with_weights.groupBy("fsa").agg(
        expr("sum(pop * weight) AS population")
    )


ZONE_POPULATION_SQL = f"""
WITH {CROSSWALK_CTE}
SELECT fsa, sum(pop * weight) AS population
FROM area_population JOIN crosswalk USING (da_id) GROUP BY ALL
"""


def zone_service_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return population and catchment count per zone, including unserved and unpopulated zones."""
    catchment_zones = catchments.deduplicate_catchment_zones(
        Tables(spark, data_dir).catchment_zones
    )
    catchment_counts = catchment_zones.groupBy("fsa").agg(
        expr("count(*) AS n_catchments")
    )
    return zone_population(spark, data_dir).join(catchment_counts, "fsa", "full")


ZONE_SERVICE_GAPS_SQL = f"""
WITH {CATCHMENT_ZONES_CTE}
SELECT fsa, population, n_catchments
FROM ({ZONE_POPULATION_SQL})
FULL JOIN (SELECT fsa, count(*) AS n_catchments FROM listed GROUP BY fsa) USING (fsa)
"""


def zone_unit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total units per dimension and zone (the denominator of the unit count method)."""
    counts = reaggregation.compute_unit_count_distribution(
        load_zone_aggregates(Tables(spark, data_dir))
    )
    return counts.groupBy("dimension", "fsa").agg(expr("max(total_das) AS total_das"))


ZONE_UNIT_TOTALS_SQL = (
    f"WITH {METHODS_CTE} SELECT DISTINCT dimension, fsa, total_das FROM a1"
)


def zone_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and median number of analysed units per dominant zone."""
    summary = quality.analysis_summary(load_zone_aggregates(Tables(spark, data_dir)))
    return summary.select("mean_per_zone", "median_per_zone")


TYPICAL_ZONE_SIZE_SQL = f"""
WITH {MERGED_CTE}
SELECT avg(n) AS mean_per_zone, median(n) AS median_per_zone
FROM (SELECT count(*) AS n FROM base GROUP BY dominant_fsa)
"""


def wide_unit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each dominant zone's unit counts to one column per quintile, leaving missing counts null."""
    counts = reaggregation.compute_unit_count_distribution(
        load_zone_aggregates(Tables(spark, data_dir))
    )
    pivoted = (
        counts.groupBy("dimension", "fsa")
        .pivot("quintile", list(QUINTILES))
        .max("da_count")
    )
    return pivoted.withColumnsRenamed(
        {str(quintile): f"q{quintile}" for quintile in QUINTILES}
    )


_COUNT_COLUMNS = ", ".join(
    f"max(da_count) FILTER (quintile = {q}) AS q{q}" for q in QUINTILES
)
WIDE_UNIT_COUNTS_SQL = f"""
WITH {METHODS_CTE} SELECT dimension, fsa, {_COUNT_COLUMNS} FROM a1 GROUP BY ALL
"""


def zero_filled_unit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each dominant zone's unit counts to one column per quintile, filling nulls with 0."""
    return wide_unit_counts(spark, data_dir).fillna(0)


FILLED_UNIT_COUNTS_SQL = f"""
SELECT dimension, fsa, coalesce(COLUMNS('q[1-5]'), 0) FROM ({WIDE_UNIT_COUNTS_SQL})
"""


def comparison_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the method comparison for all dimensions to Parquet, partitioned by dimension."""
    comparison = reaggregation.compare_methods(
        load_zone_aggregates(Tables(spark, data_dir))
    )
    outputs = OutputFolder(spark, create_scratch_folder(spark, "comparison"))
    return outputs.export(
        "comparison", Output(comparison, "parquet", partition_by=["dimension"])
    )


COMPARISON_EXPORT_SQL = METHOD_COMPARISON_SQL
