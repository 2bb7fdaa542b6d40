"""Intermediate baseline cleaning and projection steps, for tracing a value back to its source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from zoneweave.domain import LIFE_STAGES, PROJECTION_SEX_ALIASES, STRATUM_COLUMNS
from zoneweave.functions.labels import age_band, bucket_ages, lookup_label, recode
from zoneweave.functions.numbers import is_digits, parse_number, percentage
from zoneweave.operators import cleaning, disaggregation, outlook
from zoneweave.plans.disaggregation import (
    load_control_shares,
    load_prepared_baseline,
    load_regional_projection,
)
from zoneweave.queries.fragments import (
    PREPARED_CTE,
    SHARES_CTE,
    UNIT_PROJECTION_CTE,
    age_band_sql,
    parse_numeric_sql,
)
from zoneweave.scaling.joins import join_lookup
from zoneweave.scaling.staging import create_scratch_folder
from zoneweave.sources.outputs import Output, OutputFolder
from zoneweave.sources.tables import Tables, create_literal_table

_LIFE_STAGE_BY_BAND = {
    label: stage for stage, labels in LIFE_STAGES.items() for label in labels
}
_LIFE_STAGE_EXPR = """
    CASE WHEN age_group = '0-17' THEN 'children'
         WHEN age_group IN ('18-44', '45-64') THEN 'working_age'
         WHEN age_group IN ('65-84', '85+') THEN 'seniors' END"""
_AGE_EXPR = parse_numeric_sql("age_group")
_AGE_BAND_EXPR = f"CASE WHEN {_AGE_EXPR} IS NOT NULL THEN coalesce({age_band_sql(_AGE_EXPR)}, 'Unknown') END"


def complete_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline rows that contain no nulls."""
    return cleaning.drop_incomplete_baseline_rows(Tables(spark, data_dir).area_baseline)


COMPLETE_BASELINE_SQL = "SELECT * FROM area_baseline WHERE COLUMNS(*) IS NOT NULL"


def age_label_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count baseline rows per non-null age label."""
    labelled_rows = Tables(spark, data_dir).area_baseline.filter(
        "age_group IS NOT NULL"
    )
    return labelled_rows.groupBy("age_group").agg(expr("count(*) AS n_rows"))


AGE_LABEL_FREQUENCIES_SQL = """
SELECT age_group, count(*) AS n_rows FROM area_baseline WHERE age_group IS NOT NULL GROUP BY ALL
"""


def people_by_raw_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the baseline population by raw age and sex labels, keeping nulls as separate groups."""
    baseline = Tables(spark, data_dir).area_baseline
    return baseline.groupBy("age_group", "sex").agg(
        expr("coalesce(sum(pop), 0) AS pop")
    )


PEOPLE_BY_RAW_LABEL_SQL = """
SELECT age_group, sex, coalesce(sum(pop), 0)::BIGINT AS pop FROM area_baseline GROUP BY ALL
"""


def single_year_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag baseline rows whose age label is a single year rather than an age band."""
    baseline = Tables(spark, data_dir).area_baseline
    return baseline.withColumn("is_single_year", is_digits(col("age_group")))


SINGLE_YEAR_FLAGS_SQL = """
SELECT *, regexp_full_match(age_group, '[0-9]+') AS is_single_year FROM area_baseline
"""


def numeric_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse baseline age labels into a numeric ``age`` column, null for non-numeric labels."""
    return Tables(spark, data_dir).area_baseline.withColumn(
        "age", parse_number(col("age_group"))
    )


NUMERIC_AGES_SQL = f"SELECT *, {_AGE_EXPR} AS age FROM area_baseline"


def bands_of_numeric_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the age band of each numeric age to the baseline."""
    return numeric_ages(spark, data_dir).withColumn("age_band", age_band(col("age")))


BANDS_OF_NUMERIC_AGES_SQL = (
    f"SELECT *, {_AGE_BAND_EXPR} AS age_band FROM ({NUMERIC_AGES_SQL})"
)


def banded_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket single-year baseline ages into bands so those rows are not lost downstream."""
    baseline = Tables(spark, data_dir).area_baseline
    return baseline.withColumn("age_group", bucket_ages(col("age_group")))


BANDED_BASELINE_SQL = f"""
SELECT * REPLACE (coalesce({_AGE_BAND_EXPR}, age_group) AS age_group) FROM area_baseline
"""


def recoded_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode sex W to F in the baseline so those rows are not lost downstream."""
    baseline = Tables(spark, data_dir).area_baseline
    return baseline.withColumn("sex", recode(col("sex"), PROJECTION_SEX_ALIASES))


RECODED_BASELINE_SQL = """
SELECT * REPLACE (CASE sex WHEN 'W' THEN 'F' ELSE sex END AS sex) FROM area_baseline
"""


def baseline_life_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each age band's life stage to the baseline, null for unmapped labels."""
    baseline = Tables(spark, data_dir).area_baseline
    return baseline.withColumn(
        "life_stage", lookup_label(col("age_group"), _LIFE_STAGE_BY_BAND)
    )


BASELINE_LIFE_STAGES_SQL = (
    f"SELECT *, {_LIFE_STAGE_EXPR} AS life_stage FROM area_baseline"
)


def unit_life_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the base-year population by unit and life stage (children, working age, seniors)."""
    life_stages = create_literal_table(
        spark, _LIFE_STAGE_BY_BAND.items(), "age_group string, life_stage string"
    )
    joined = join_lookup(
        load_prepared_baseline(Tables(spark, data_dir)), life_stages, ["age_group"]
    )
    return joined.groupBy("da_id", "life_stage").agg(expr("sum(pop) AS pop"))


UNIT_LIFE_STAGES_SQL = f"""
WITH {PREPARED_CTE}
SELECT da_id, {_LIFE_STAGE_EXPR} AS life_stage, sum(pop)::BIGINT AS pop
FROM prepared WHERE life_stage IS NOT NULL GROUP BY ALL
"""


def unit_life_stage_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each life stage's percentage of its unit's population, null if the unit total is zero."""
    unit_total = expr("sum(pop) OVER (PARTITION BY da_id)")
    return unit_life_stages(spark, data_dir).withColumn(
        "pop_percentage", percentage("pop", unit_total)
    )


UNIT_LIFE_STAGE_PERCENTAGES_SQL = f"""
SELECT *, pop / nullif(sum(pop) OVER (PARTITION BY da_id), 0) * 100 AS pop_percentage
FROM ({UNIT_LIFE_STAGES_SQL})
"""


def unit_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the region of each baseline unit, null for out-of-scope units."""
    tables = Tables(spark, data_dir)
    units = tables.area_baseline.select("da_id").dropna().distinct()
    return cleaning.with_region(units, tables.region_prefixes, "left")


UNIT_REGIONS_SQL = """
SELECT DISTINCT da_id, region_short, region_name
FROM area_baseline LEFT JOIN region_prefixes ON left(da_id, 4) = id_prefix WHERE da_id IS NOT NULL
"""


def baseline_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten prepared baseline rows for manual inspection."""
    prepared = load_prepared_baseline(Tables(spark, data_dir))
    return prepared.orderBy(prepared.columns).limit(10)


BASELINE_PREVIEW_SQL = (
    f"WITH {PREPARED_CTE} SELECT * FROM prepared ORDER BY ALL LIMIT 10"
)


def stratum_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the prepared baseline population by region, age group and sex."""
    prepared = load_prepared_baseline(Tables(spark, data_dir))
    return prepared.groupBy(*STRATUM_COLUMNS).agg(expr("sum(pop) AS pop"))


STRATUM_TOTALS_SQL = f"""
WITH {PREPARED_CTE}
SELECT region_short, age_group, sex, sum(pop)::BIGINT AS pop FROM prepared GROUP BY ALL
"""


def baseline_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the stratum's population, summed over baseline units, to each prepared baseline row."""
    return disaggregation.with_baseline_total(
        load_prepared_baseline(Tables(spark, data_dir))
    )


BASELINE_WITH_TOTALS_SQL = (
    f"WITH {SHARES_CTE} SELECT * EXCLUDE (control_pop, share) FROM shares"
)


def baseline_with_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the stratum's control total to each prepared baseline row, null if unmatched."""
    tables = Tables(spark, data_dir)
    return disaggregation.with_control_total(
        load_prepared_baseline(tables), tables.control_totals
    )


BASELINE_WITH_CONTROLS_SQL = f"""
WITH {SHARES_CTE} SELECT * EXCLUDE (baseline_region_pop, share) FROM shares
"""


def shares_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the base-year shares to CSV with a header and return the exported rows."""
    output_folder = OutputFolder(spark, create_scratch_folder(spark, "shares"))
    return output_folder.export(
        "shares", Output(load_control_shares(Tables(spark, data_dir)))
    )


SHARES_EXPORT_SQL = (
    f"WITH {SHARES_CTE} SELECT * EXCLUDE (baseline_region_pop) FROM shares"
)


def unit_yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unit's projected population for every year of its regional projection."""
    tables = Tables(spark, data_dir)
    unit_shares = disaggregation.sum_shares(load_control_shares(tables), "da_id")
    return outlook.project_unit_totals(load_regional_projection(tables), unit_shares)


UNIT_YEARLY_TOTALS_SQL = f"""
WITH {UNIT_PROJECTION_CTE}
SELECT proj_year, da_id, region_short, sum(projected_pop) AS projected_pop
FROM projected GROUP BY ALL
"""
