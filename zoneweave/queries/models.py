"""Clustering, scoring and imputation queries using models fitted on unit-level data."""

from pyspark.sql import DataFrame, SparkSession

from zoneweave.models import imputation
from zoneweave.operators.census import unit_values
from zoneweave.plans import modelling
from zoneweave.queries.fragments import CENSUS_CTE
from zoneweave.scaling.staging import create_scratch_folder
from zoneweave.settings import HOMES_VARIABLE
from zoneweave.sources.tables import Tables


def area_typology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster units into five neighbourhood types based on their four index scores."""
    return modelling.run_typology(
        spark, data_dir, create_scratch_folder(spark, "typology")
    )


def census_principal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a marginalization score per unit from ten census rates to cross-check the index."""
    return modelling.run_principal_index(
        spark, data_dir, create_scratch_folder(spark, "principal")
    )


def impute_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute index quintiles from census data for units whose index values are suppressed."""
    return modelling.run_quintile_imputation(
        spark, data_dir, create_scratch_folder(spark, "imputation")
    )


def impute_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing unit populations from dwelling counts."""
    tables = Tables(spark, data_dir)
    dwelling_counts = unit_values(tables.census_values, [HOMES_VARIABLE])
    return imputation.impute_population(dwelling_counts, tables.area_population)


IMPUTE_POPULATION_SQL = f"""
WITH {CENSUS_CTE},
units AS (
    SELECT da_id, left(da_id, 4) AS id_prefix, obs_value AS homes, known
    FROM unit_values
    LEFT JOIN (SELECT da_id, avg(pop) AS known FROM area_population GROUP BY ALL) USING (da_id)
    WHERE vector_code = 'v_26'),
lines AS (
    SELECT id_prefix, regr_slope(known, homes) AS slope, regr_intercept(known, homes) AS intercept
    FROM units WHERE known IS NOT NULL GROUP BY ALL HAVING count(DISTINCT homes) > 1)
SELECT da_id, id_prefix, homes,
       CASE WHEN slope IS NOT NULL THEN greatest(intercept + slope * homes, 0) END AS estimated_pop
FROM units LEFT JOIN lines USING (id_prefix) WHERE known IS NULL
"""
