"""Crosswalk and overlap queries for units, zones, municipalities and catchments."""

from pyspark.sql import DataFrame, SparkSession

from zoneweave.operators import catchments, crosswalk, sketches
from zoneweave.plans import crosswalk as crosswalk_plan
from zoneweave.queries.fragments import (
    CROSSWALK_CTE,
    DOMINANT_CTE,
    CATCHMENT_ZONES_CTE,
    STUDY_ZONES_SUBQUERY,
    UNIT_POP_CTE,
)
from zoneweave.scaling.staging import create_scratch_folder
from zoneweave.settings import STUDY_CATCHMENT, STUDY_PROVINCE
from zoneweave.sources.tables import Tables


def crosswalk_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weights that allocate each unit across its postal zones."""
    return crosswalk.build_crosswalk(Tables(spark, data_dir).postal_codes)


CROSSWALK_WEIGHTS_SQL = f"WITH {CROSSWALK_CTE} SELECT * FROM crosswalk"


def crosswalk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the crosswalk job and return the published crosswalk."""
    return crosswalk_plan.run(
        spark, data_dir, create_scratch_folder(spark, "crosswalk")
    )


CROSSWALK_JOB_SQL = CROSSWALK_WEIGHTS_SQL


def crosswalk_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten crosswalk rows for manual inspection."""
    return crosswalk.preview_crosswalk(crosswalk_weights(spark, data_dir))


CROSSWALK_PREVIEW_SQL = f"""
WITH {CROSSWALK_CTE}
SELECT row_number() OVER (ORDER BY da_id, fsa)::INT AS place, * FROM crosswalk QUALIFY place <= 10
"""


def province_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the crosswalk for the study province."""
    postal_codes = Tables(spark, data_dir).postal_codes
    return crosswalk.build_crosswalk(
        crosswalk.filter_by_province(postal_codes, STUDY_PROVINCE)
    )


PROVINCE_CROSSWALK_SQL = (
    f"WITH {CROSSWALK_CTE} SELECT * FROM crosswalk WHERE left(da_id, 2) = '71'"
)


def dominant_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone with the largest share of each unit's postal codes."""
    return crosswalk.dominant_zones(crosswalk_weights(spark, data_dir))


DOMINANT_ZONE_SQL = f"WITH {DOMINANT_CTE} SELECT * FROM dominant"


def straddling_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find units whose postal codes span multiple zones."""
    return crosswalk.find_multi_zone_units(
        crosswalk.count_pairs(Tables(spark, data_dir).postal_codes)
    )


STRADDLING_UNITS_SQL = """
SELECT da_id, count(DISTINCT fsa) AS n_zones
FROM postal_codes WHERE da_id IS NOT NULL GROUP BY da_id HAVING n_zones > 1
"""


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zones and units overall and in the study catchment, plus multi-zone units."""
    tables = Tables(spark, data_dir)
    study_zones = catchments.get_catchment_zones(
        tables.catchment_zones, STUDY_CATCHMENT
    )
    return crosswalk.coverage_summary(
        crosswalk.count_pairs(tables.postal_codes), study_zones
    )


COVERAGE_SUMMARY_SQL = f"""
SELECT count(DISTINCT fsa) AS total_zones,
       count(DISTINCT fsa) FILTER (fsa IN {STUDY_ZONES_SUBQUERY}) AS zones_in_catchment,
       count(DISTINCT da_id) AS total_units,
       count(DISTINCT da_id) FILTER (fsa IN {STUDY_ZONES_SUBQUERY}) AS units_in_catchment,
       (SELECT count(*) FROM ({STRADDLING_UNITS_SQL})) AS straddlers
FROM postal_codes
"""


def catchment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each catchment's zone, unit and boundary-unit counts and its weighted population."""
    tables = Tables(spark, data_dir)
    pair_counts = crosswalk.count_pairs(tables.postal_codes)
    return catchments.catchment_coverage(
        pair_counts, tables.area_population, tables.catchment_zones
    )


CATCHMENT_COVERAGE_SQL = f"""
WITH {CROSSWALK_CTE}, {CATCHMENT_ZONES_CTE},
members AS (SELECT DISTINCT catchment, da_id FROM listed JOIN crosswalk USING (fsa))
SELECT catchment, count(*) AS listed_zones,
       count(*) FILTER (fsa IN (SELECT fsa FROM postal_codes)) AS found_zones,
       (SELECT count(*) FROM members m WHERE m.catchment = c.catchment) AS n_units,
       (SELECT count(*) FROM members m JOIN ({STRADDLING_UNITS_SQL}) USING (da_id)
        WHERE m.catchment = c.catchment) AS straddlers,
       (SELECT count(DISTINCT da_id)
        FROM (FROM members JOIN crosswalk USING (da_id) ANTI JOIN listed USING (catchment, fsa)) m
        WHERE m.catchment = c.catchment) AS boundary_units,
       (SELECT coalesce(sum(pop * weight), 0)
        FROM listed l JOIN crosswalk USING (fsa) JOIN area_population USING (da_id)
        WHERE l.catchment = c.catchment) AS population
FROM listed c GROUP BY catchment
"""


def approx_catchment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct unit and municipality counts per catchment from stored zone sketches."""
    tables = Tables(spark, data_dir)
    zone_sketches = crosswalk_plan.publish_sketches(
        spark, data_dir, create_scratch_folder(spark, "sketches")
    )
    return sketches.estimate_coverage(zone_sketches, tables.catchment_zones)


def zone_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone pairs that share units, with the population of the shared units."""
    tables = Tables(spark, data_dir)
    pair_counts = crosswalk.count_pairs(tables.postal_codes)
    return crosswalk.compute_zone_overlaps(pair_counts, tables.area_population)


ZONE_OVERLAP_PAIRS_SQL = f"""
WITH {CROSSWALK_CTE}, {UNIT_POP_CTE}
SELECT a.fsa AS fsa_a, b.fsa AS fsa_b, count(*) AS shared_units,
       coalesce(sum(pop), 0)::BIGINT AS shared_pop
FROM crosswalk a JOIN crosswalk b USING (da_id) LEFT JOIN unit_pop USING (da_id)
WHERE a.fsa < b.fsa GROUP BY ALL
"""


def zone_municipality_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a bidirectional, population-weighted crosswalk between zones and municipalities."""
    tables = Tables(spark, data_dir)
    return crosswalk.zone_municipality_crosswalk(
        tables.postal_codes, tables.area_population
    )


ZONE_MUNICIPALITY_CROSSWALK_SQL = f"""
WITH {UNIT_POP_CTE},
codes AS (
    SELECT fsa, csd_id, coalesce(pop / count(*) OVER (PARTITION BY da_id), 0) AS people
    FROM postal_codes LEFT JOIN unit_pop USING (da_id))
SELECT fsa, csd_id, n_codes, population, population / nullif(in_zone, 0) AS share_of_zone,
       population / nullif(in_municipality, 0) AS share_of_municipality
FROM (SELECT fsa, csd_id, count(*) AS n_codes, sum(people) AS population FROM codes GROUP BY ALL)
JOIN (SELECT fsa, sum(people) AS in_zone FROM codes GROUP BY ALL) USING (fsa)
JOIN (SELECT csd_id, sum(people) AS in_municipality FROM codes GROUP BY ALL) USING (csd_id)
"""
