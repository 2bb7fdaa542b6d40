"""Extracts and roll-ups of the census store."""

from pyspark.sql import DataFrame, SparkSession

from zoneweave.operators import census, census_profiles, sketches
from zoneweave.operators.catchments import build_catchment_weights
from zoneweave.operators.crosswalk import build_crosswalk, dominant_zones
from zoneweave.plans import census_extract as extract_plan
from zoneweave.queries.fragments import (
    CENSUS_CTE,
    CROSSWALK_CTE,
    DOMINANT_CTE,
    CATCHMENT_ZONES_CTE,
    UNAMBIGUOUS_QUINTILES_CTE,
    STUDY_ZONES_SUBQUERY,
    UNIT_POP_CTE,
    age_band_sql,
    unpivot_dimensions_sql,
)
from zoneweave.scaling.staging import create_scratch_folder
from zoneweave.settings import DRAFT_VARIABLES, INCOME_VARIABLE, REQUESTED_VARIABLES
from zoneweave.sources.tables import Tables

_STUDY_AREAS_CTE = f"""
areas AS (
    SELECT DISTINCT da_id AS geo_id FROM postal_codes
    WHERE da_id IS NOT NULL AND fsa IN {STUDY_ZONES_SUBQUERY})"""

_WITH_PARENTS_CTE = f"""{CENSUS_CTE},
with_parents AS (
    SELECT child.*, measure_kind, parent.obs_value AS parent_value
    FROM unit_values child JOIN census_catalog USING (vector_code)
    JOIN unit_values parent ON parent.da_id = child.da_id AND parent.vector_code = parent_code)"""


def census_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the requested variables for the study catchment, pivoted to one row per unit."""
    tables = Tables(spark, data_dir)
    areas = extract_plan.load_catchment_areas(tables)
    return census.extract_variables(tables.census_values, areas, REQUESTED_VARIABLES)


_VARIABLE_COLUMNS = ", ".join(
    f"max(obs_value) FILTER (vector_code = '{code}') AS {code}"
    for code in dict.fromkeys(REQUESTED_VARIABLES)
)
CENSUS_EXTRACT_SQL = f"""
WITH {CENSUS_CTE}, {_STUDY_AREAS_CTE}
SELECT geo_id, {_VARIABLE_COLUMNS}
FROM cells JOIN areas USING (geo_id) WHERE vector_code IN {REQUESTED_VARIABLES} GROUP BY geo_id
"""


def census_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the census extract job and return the published extract."""
    return extract_plan.run(spark, data_dir, create_scratch_folder(spark, "census"))


CENSUS_EXTRACT_JOB_SQL = CENSUS_EXTRACT_SQL


def census_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current unit-level values with their variable codes and descriptions."""
    tables = Tables(spark, data_dir)
    return census.with_labels(
        census.get_current_cells(tables.census_values), tables.census_catalog
    )


CENSUS_LABELS_SQL = f"""
WITH {CENSUS_CTE}
SELECT geo_id, vector_code, vector_code || coalesce(': ' || vector_label, '') AS variable_name,
       obs_value
FROM cells LEFT JOIN census_catalog USING (vector_code)
"""


def census_request_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the draft request for duplicate and unknown variables, with area counts per variable."""
    tables = Tables(spark, data_dir)
    areas = extract_plan.load_catchment_areas(tables)
    return census.audit_request(
        tables.census_values, tables.census_catalog, areas, DRAFT_VARIABLES
    )


CENSUS_REQUEST_AUDIT_SQL = f"""
WITH {CENSUS_CTE}, {_STUDY_AREAS_CTE},
request AS (
    SELECT vector_code, count(*)::INT AS times_requested
    FROM (SELECT unnest({list(DRAFT_VARIABLES)}) AS vector_code) GROUP BY ALL)
SELECT vector_code, times_requested,
       vector_code IN (SELECT vector_code FROM census_catalog) AS in_catalog,
       count(obs_value) AS areas_with_value, count(geo_id) - count(obs_value) AS areas_withheld,
       (SELECT count(*) FROM areas) - count(geo_id) AS areas_absent
FROM request LEFT JOIN (FROM cells JOIN areas USING (geo_id)) USING (vector_code)
GROUP BY vector_code, times_requested
"""


def census_age_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the base-year population by unit, age band and sex from the census age variables."""
    tables = Tables(spark, data_dir)
    return census_profiles.build_age_baseline(
        tables.census_values, tables.census_catalog
    )


CENSUS_AGE_BASELINE_SQL = f"""
WITH {CENSUS_CTE},
ages AS (
    SELECT vector_code, sex, {age_band_sql("age_from")} AS age_group FROM census_catalog
    WHERE measure_kind = 'count' AND sex IN ('M', 'F')
      AND {age_band_sql("age_from")} = {age_band_sql("coalesce(age_to, 999)")})
SELECT da_id, age_group, sex, sum(obs_value) AS pop,
       count(*) = (SELECT count(*) FROM ages a WHERE (a.age_group, a.sex) = (b.age_group, b.sex))
       AS complete
FROM unit_values JOIN ages b USING (vector_code) GROUP BY da_id, age_group, sex
"""


def zone_measure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all census counts and statistics to zones using crosswalk weights."""
    tables = Tables(spark, data_dir)
    crosswalk = build_crosswalk(tables.postal_codes)
    return census_profiles.roll_up_to_zones(
        tables.census_values, tables.census_catalog, crosswalk
    )


ZONE_MEASURE_ROLLUP_SQL = f"""
WITH {CENSUS_CTE}, {CROSSWALK_CTE}
SELECT fsa, vector_code, measure_kind, count(*) AS n_units,
       sum(obs_value * weight) / CASE measure_kind WHEN 'count' THEN 1 ELSE sum(weight) END
       AS zone_value
FROM unit_values JOIN crosswalk USING (da_id) JOIN census_catalog USING (vector_code)
WHERE measure_kind IN ('count', 'statistic') GROUP BY fsa, vector_code, measure_kind
"""


def catchment_census_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each catchment's census counts as percentages of their parent totals."""
    tables = Tables(spark, data_dir)
    weights = build_catchment_weights(
        build_crosswalk(tables.postal_codes), tables.catchment_zones
    )
    return census_profiles.compute_catchment_rates(
        tables.census_values, tables.census_catalog, weights
    )


CATCHMENT_CENSUS_RATES_SQL = f"""
WITH {_WITH_PARENTS_CTE}, {CROSSWALK_CTE}, {CATCHMENT_ZONES_CTE}
SELECT catchment, vector_code, sum(obs_value * weight) AS numerator,
       sum(parent_value * weight) AS denominator,
       100 * numerator / nullif(denominator, 0) AS rate_percent
FROM with_parents JOIN crosswalk USING (da_id) JOIN listed USING (fsa)
WHERE measure_kind = 'count' GROUP BY catchment, vector_code
"""


def catchment_equity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare census rates between each catchment's least and most marginalized quintiles."""
    tables = Tables(spark, data_dir)
    weights = build_catchment_weights(
        build_crosswalk(tables.postal_codes), tables.catchment_zones
    )
    return census_profiles.compute_equity_gaps(
        tables.census_values, tables.census_catalog, weights, tables.area_index
    )


CATCHMENT_EQUITY_GAPS_SQL = f"""
WITH {_WITH_PARENTS_CTE}, {CROSSWALK_CTE}, {CATCHMENT_ZONES_CTE}, {UNAMBIGUOUS_QUINTILES_CTE},
fifths AS (
    SELECT catchment, dimension, vector_code, quintile, sum(obs_value * weight) AS cases,
           sum(parent_value * weight) AS base
    FROM with_parents JOIN crosswalk USING (da_id) JOIN listed USING (fsa)
    JOIN settled USING (da_id) WHERE measure_kind = 'count' GROUP BY ALL),
ranked AS (
    SELECT own.*, sum(other.base * (sign(own.quintile - other.quintile) + 1) / 2)
                  / nullif(sum(other.base), 0) AS place
    FROM fifths own JOIN fifths other USING (catchment, dimension, vector_code) GROUP BY ALL)
SELECT catchment, dimension, vector_code,
       max(cases / nullif(base, 0)) FILTER (quintile = 1) AS rate_q1,
       max(cases / nullif(base, 0)) FILTER (quintile = 5) AS rate_q5,
       rate_q5 / nullif(rate_q1, 0) AS rate_ratio,
       sum(cases * place) / nullif(sum(cases), 0) AS mean_rank
FROM ranked GROUP BY catchment, dimension, vector_code
"""


def census_hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each census count by region, by province and overall, as benchmarks for catchments."""
    tables = Tables(spark, data_dir)
    return census_profiles.compute_hierarchy_totals(
        tables.census_values, tables.census_catalog
    )


CENSUS_HIERARCHY_TOTALS_SQL = f"""
WITH {CENSUS_CTE},
counts AS (FROM unit_values JOIN census_catalog USING (vector_code) WHERE measure_kind = 'count')
SELECT area_level, area_code, vector_code, count(*) AS n_units, sum(obs_value) AS total_value
FROM (SELECT *, 'region' AS area_level, left(da_id, 4) AS area_code FROM counts
      UNION ALL SELECT *, 'province', left(da_id, 2) FROM counts
      UNION ALL SELECT *, 'all', 'all' FROM counts)
GROUP BY ALL
"""


def zone_median_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population-weighted median and quartiles of unit income per dominant zone."""
    tables = Tables(spark, data_dir)
    return census_profiles.compute_zone_weighted_percentiles(
        census.unit_values(tables.census_values, [INCOME_VARIABLE]),
        tables.area_population,
        dominant_zones(build_crosswalk(tables.postal_codes)),
        name="income",
    )


ZONE_MEDIAN_INCOME_SQL = f"""
WITH {CENSUS_CTE}, {DOMINANT_CTE}, {UNIT_POP_CTE},
units AS (
    SELECT dominant_fsa AS fsa, obs_value, pop, sum(pop) OVER (PARTITION BY dominant_fsa) AS total,
           sum(pop) OVER (PARTITION BY dominant_fsa ORDER BY obs_value) AS at_or_below
    FROM unit_values JOIN unit_pop USING (da_id) JOIN dominant USING (da_id)
    WHERE vector_code = 'v_37' AND pop > 0)
SELECT fsa, count(*) AS n_units, sum(pop)::BIGINT AS population,
       min(obs_value) FILTER (4 * at_or_below >= total) AS income_p25,
       min(obs_value) FILTER (2 * at_or_below >= total) AS income_p50,
       min(obs_value) FILTER (4 * at_or_below >= 3 * total) AS income_p75
FROM units GROUP BY fsa
"""


def zone_census_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's counts across two censuses, using the same units and crosswalk for both."""
    tables = Tables(spark, data_dir)
    crosswalk = build_crosswalk(tables.postal_codes)
    return census_profiles.compute_zone_change(
        tables.census_values, tables.census_catalog, crosswalk
    )


ZONE_CENSUS_CHANGE_SQL = f"""
WITH {CENSUS_CTE}, {CROSSWALK_CTE},
earlier AS (
    SELECT geo_id AS da_id, vector_code, obs_value AS earlier FROM latest
    WHERE dataset = 'CA16' AND geo_level = 'DA' AND obs_value IS NOT NULL)
SELECT fsa, vector_code, count(*) AS n_units, sum(earlier * weight) AS earlier_value,
       sum(obs_value * weight) AS later_value,
       later_value / nullif(earlier_value, 0) AS growth_factor
FROM unit_values JOIN earlier USING (da_id, vector_code) JOIN crosswalk USING (da_id)
JOIN census_catalog USING (vector_code) WHERE measure_kind = 'count' GROUP BY fsa, vector_code
"""


def index_census_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation across units between each census rate and each index dimension."""
    tables = Tables(spark, data_dir)
    return census_profiles.compute_index_correlation(
        tables.census_values, tables.census_catalog, tables.area_index
    )


INDEX_CENSUS_CORRELATION_SQL = f"""
WITH {_WITH_PARENTS_CTE},
scores AS (
    SELECT da_id, dimension, max(score) AS score
    FROM ({unpivot_dimensions_sql("area_index", "_score", "score")}) WHERE isfinite(score) GROUP BY ALL)
SELECT dimension, vector_code, count(*) AS n_units,
       CASE WHEN count(DISTINCT score) > 1 AND count(DISTINCT rate) > 1 THEN corr(score, rate) END
       AS correlation
FROM (SELECT *, obs_value / parent_value AS rate FROM with_parents WHERE parent_value > 0)
JOIN scores USING (da_id) GROUP BY ALL
"""


def approx_quintile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each variable's quintile cut points so it can be binned like the index."""
    return sketches.estimate_quintile_cuts(
        census.unit_values(Tables(spark, data_dir).census_values)
    )
