"""Data quality checks for the inputs, joins and re-aggregation results."""

from pyspark.sql import DataFrame, SparkSession

from zoneweave.operators import cleaning, id_repair, quality
from zoneweave.plans.disaggregation import audit_cleaning, load_prepared_baseline
from zoneweave.plans.reaggregation import load_unit_inputs, load_zone_aggregates
from zoneweave.queries.fragments import (
    DIMENSIONS_CTE,
    AGE_BANDS,
    DOMINANT_CTE,
    MERGED_CTE,
    METHODS_CTE,
    PREPARED_CTE,
    age_band_sql,
    parse_numeric_sql,
    unpivot_dimensions_sql,
)
from zoneweave.scaling.staging import create_scratch_folder
from zoneweave.sources.tables import Tables

_MAIN_INPUTS = (
    "postal_codes",
    "area_index",
    "area_population",
    "area_baseline",
    "region_projections",
)
_MAIN_COLUMNS = [
    (table, position, *column_ddl.split())
    for table in _MAIN_INPUTS
    for position, column_ddl in enumerate(
        getattr(Tables, table).schema.split(", "), start=1
    )
]


def _load_main_inputs(tables: Tables) -> dict[str, DataFrame]:
    return {name: tables.as_stored(name) for name in _MAIN_INPUTS}


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, missing values and distinct values for each column of the five main inputs."""
    return quality.profile_columns(_load_main_inputs(Tables(spark, data_dir)))


INPUT_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS column_no,
           count(*) AS n_rows, count(*) - count(v) AS n_missing, count(DISTINCT v) AS n_distinct
    FROM (SELECT {f"if(isnan({column}), NULL, {column})" if data_type == "double" else column} AS v
          FROM {table})""" for table, position, column, data_type in _MAIN_COLUMNS)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column of the main inputs, skipping the expensive distinct counts."""
    return quality.profile_columns(
        _load_main_inputs(Tables(spark, data_dir)), distinct=False
    )


NULL_PROFILE_SQL = f"SELECT * EXCLUDE (n_distinct) FROM ({INPUT_PROFILE_SQL})"


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, column count and column names of each main input."""
    return quality.profile_tables(_load_main_inputs(Tables(spark, data_dir)))


TABLE_PROFILE_SQL = f"""
SELECT table_name, n_rows, count(*)::INT AS n_columns,
       string_agg(column_name, ', ' ORDER BY column_no) AS column_names
FROM ({INPUT_PROFILE_SQL}) GROUP BY ALL
"""


def unit_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit unit IDs across the inputs for missing or duplicate join keys that drop or multiply rows."""
    tables = Tables(spark, data_dir)
    return quality.audit_unit_keys(
        tables.postal_codes,
        tables.area_index,
        tables.area_population,
        tables.area_baseline,
    )


UNIT_KEY_AUDIT_SQL = """
WITH counts AS (
    SELECT da_id, coalesce(a.n, 0) AS postal_rows, coalesce(b.n, 0) AS index_rows,
           coalesce(c.n, 0) AS population_rows, coalesce(d.n, 0) AS baseline_rows
    FROM (SELECT da_id, count(*) AS n FROM postal_codes GROUP BY ALL) a
    FULL JOIN (SELECT da_id, count(*) AS n FROM area_index GROUP BY ALL) b USING (da_id)
    FULL JOIN (SELECT da_id, count(*) AS n FROM area_population GROUP BY ALL) c USING (da_id)
    FULL JOIN (SELECT da_id, count(*) AS n FROM area_baseline GROUP BY ALL) d USING (da_id))
SELECT *, 0 IN (postal_rows, index_rows, population_rows, baseline_rows) AS is_missing,
       index_rows > 1 OR population_rows > 1 AS is_repeated
FROM counts WHERE da_id IS NOT NULL
"""


def normalize_unit_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the population table's raw and normalized unit IDs, and whether each is in the index."""
    tables = Tables(spark, data_dir)
    return id_repair.audit_id_variants(tables.area_population, tables.area_index)


NORMALIZE_UNIT_IDS_SQL = r"""
WITH spellings AS (
    SELECT da_id AS raw_id, count(*) AS n_rows, trim(da_id, ' ') AS trimmed,
           TRY_CAST(trim(da_id, ' ') AS DOUBLE) AS number
    FROM area_population WHERE da_id IS NOT NULL GROUP BY da_id),
repaired AS (
    SELECT raw_id,
           CASE WHEN regexp_full_match(trimmed, '[0-9]+') THEN trimmed
                WHEN regexp_full_match(trimmed, '[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                     AND number = floor(number) AND number < 1e15
                THEN number::BIGINT::VARCHAR END AS clean_id,
           n_rows
    FROM spellings)
SELECT *, EXISTS (FROM area_index WHERE da_id = raw_id) AS raw_in_index,
       EXISTS (FROM area_index WHERE da_id = clean_id) AS clean_in_index
FROM repaired
"""


def join_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the index rows dropped for a missing population, then for a missing zone."""
    return quality.join_loss(
        quality.build_merge_stats(*load_unit_inputs(Tables(spark, data_dir)))
    )


JOIN_LOSS_SQL = f"""
WITH {DOMINANT_CTE}
SELECT (SELECT count(*) FROM area_index) AS index_rows, count(*) AS merged_rows,
       count(*) - count(pop) AS missing_pop,
       count(pop) FILTER (dominant_fsa IS NULL) AS missing_zone,
       count(pop) FILTER (dominant_fsa IS NOT NULL) AS final_rows
FROM area_index LEFT JOIN area_population USING (da_id) LEFT JOIN dominant USING (da_id)
"""


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that joining to the index changes the total population by less than 1000."""
    tables = Tables(spark, data_dir)
    return quality.reconcile_totals(
        quality.build_merge_stats(tables.area_index, tables.area_population)
    )


RECONCILE_TOTALS_SQL = """
SELECT *, source_pop - merged_pop AS difference, abs(source_pop - merged_pop) < 1000 AS passed
FROM (SELECT (SELECT coalesce(sum(pop), 0) FROM area_population)::BIGINT AS source_pop,
             coalesce(sum(pop), 0)::BIGINT AS merged_pop
      FROM area_index JOIN area_population USING (da_id))
"""


def allocation_conservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the source population with the population allocated to zones."""
    merge_stats = quality.build_merge_stats(*load_unit_inputs(Tables(spark, data_dir)))
    return quality.allocation_conservation(merge_stats)


ALLOCATION_CONSERVATION_SQL = f"""
WITH {MERGED_CTE}
SELECT (SELECT coalesce(sum(pop), 0) FROM area_population)::BIGINT AS source_pop,
       count(*) AS allocated_rows, coalesce(sum(allocated_population), 0) AS allocated_pop
FROM allocated
"""


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that unit counts by quintile sum to the total in every zone."""
    return quality.reconcile_counts(load_zone_aggregates(Tables(spark, data_dir)))


RECONCILE_COUNTS_SQL = f"""
WITH {METHODS_CTE}, {DIMENSIONS_CTE}
SELECT dimension, count(fsa) AS zones_checked, count(*) FILTER (falls_short) AS zones_failed,
       zones_failed = 0 AS passed
FROM dimensions LEFT JOIN (
    SELECT dimension, fsa, sum(da_count) < max(total_das) AS falls_short FROM a1 GROUP BY ALL)
  USING (dimension)
GROUP BY dimension
"""


def percent_sum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the per-zone sums of quintile percentages (ideally 100) by method and dimension."""
    return quality.percent_sum_check(load_zone_aggregates(Tables(spark, data_dir)))


PERCENT_SUM_CHECK_SQL = f"WITH {METHODS_CTE}, {DIMENSIONS_CTE}" + " UNION ALL ".join(
    f"""
    SELECT '{method}' AS approach, dimension, count(fsa) AS n_zones, avg(total) AS mean_percent_sum
    FROM dimensions LEFT JOIN (
        SELECT dimension, fsa, sum(coalesce(pop_percentage, 0)) AS total FROM {method} GROUP BY ALL)
      USING (dimension)
    GROUP BY dimension""" for method in ("A2", "A3")
)


def analysis_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the re-aggregation's unit, population and zone totals, and mean and median zone size."""
    return quality.analysis_summary(load_zone_aggregates(Tables(spark, data_dir)))


ANALYSIS_SUMMARY_SQL = f"""
WITH {MERGED_CTE}
SELECT coalesce(sum(n), 0)::BIGINT AS base_rows, coalesce(sum(pop), 0)::BIGINT AS total_pop,
       count(*) AS dominant_zones, avg(n) AS mean_per_zone, median(n) AS median_per_zone,
       (SELECT count(DISTINCT fsa) FROM allocated) AS proportional_zones
FROM (SELECT count(*) AS n, sum(pop) AS pop FROM base GROUP BY dominant_fsa)
"""


def quintile_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the analysed units by dimension and quintile."""
    return quality.quintile_frequencies(load_zone_aggregates(Tables(spark, data_dir)))


QUINTILE_FREQUENCIES_SQL = f"""
WITH {MERGED_CTE}
SELECT dimension, quintile, count(*) AS n_rows
FROM ({unpivot_dimensions_sql("base")}) WHERE quintile IS NOT NULL GROUP BY ALL
"""


def region_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by valid baseline row count as a check on the region assignment."""
    return cleaning.count_rows_by_region(
        load_prepared_baseline(Tables(spark, data_dir))
    )


REGION_ROW_COUNTS_SQL = f"""
WITH {PREPARED_CTE}
SELECT region_short, count(*) AS n_rows,
       row_number() OVER (ORDER BY count(*) DESC, region_short)::INT AS place
FROM prepared GROUP BY region_short
"""


def cleaning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all projection and baseline rows by cleaning outcome: kept, or the rejection reason."""
    return audit_cleaning(spark, data_dir, create_scratch_folder(spark, "rejects"))


CLEANING_REJECTS_SQL = f"""
WITH fates AS (
    SELECT 'region_projections' AS table_name, pop,
           CASE WHEN proj_year IS NULL OR region_name IS NULL OR age_group IS NULL
                     OR sex IS NULL OR pop IS NULL THEN 'incomplete'
                WHEN sex NOT IN ('M', 'F', 'W') THEN 'sex'
                WHEN age_group NOT IN {AGE_BANDS} AND {age_band_sql(parse_numeric_sql("age_group"))} IS NULL THEN 'age'
                WHEN region_name NOT IN (SELECT region_name FROM region_prefixes) THEN 'region'
                ELSE 'kept' END AS fate
    FROM region_projections
    UNION ALL
    SELECT 'area_baseline', pop,
           CASE WHEN da_id IS NULL OR age_group IS NULL OR sex IS NULL OR pop IS NULL
                THEN 'incomplete'
                WHEN sex NOT IN ('M', 'F') THEN 'sex'
                WHEN age_group NOT IN {AGE_BANDS} THEN 'age'
                WHEN left(da_id, 4) NOT IN (SELECT id_prefix FROM region_prefixes) THEN 'region'
                ELSE 'kept' END
    FROM area_baseline)
SELECT table_name, fate, count(*) AS n_rows, coalesce(sum(pop), 0)::BIGINT AS pop
FROM fates GROUP BY ALL
"""
