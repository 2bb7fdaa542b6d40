"""Queries that disaggregate regional population projections to units and roll them up for planning."""

from pyspark.sql import DataFrame, SparkSession

from zoneweave.operators import apportionment, cleaning, disaggregation, outlook, raking
from zoneweave.operators.catchments import build_catchment_weights
from zoneweave.operators.crosswalk import build_crosswalk
from zoneweave.plans import disaggregation as disaggregation_plan
from zoneweave.plans.disaggregation import (
    load_control_shares,
    load_prepared_baseline,
    load_regional_projection,
)
from zoneweave.queries.fragments import (
    CROSSWALK_CTE,
    HARMONIZED_CTE,
    CATCHMENT_ZONES_CTE,
    PREPARED_CTE,
    REGIONAL_CTE,
    SHARES_CTE,
    UNIT_POP_CTE,
    UNIT_PROJECTION_CTE,
    unpivot_dimensions_sql,
)
from zoneweave.scaling.staging import create_scratch_folder
from zoneweave.settings import BORDER_UNITS, FIRST_PROJECTED_YEAR, LAST_PROJECTED_YEAR
from zoneweave.sources.tables import Tables


def harmonize_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the regional projections to five age bands and two sexes."""
    return cleaning.harmonize_projection(Tables(spark, data_dir).region_projections)


HARMONIZE_PROJECTION_SQL = f"WITH {HARMONIZED_CTE} SELECT * FROM harmonized"


def prepare_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid baseline rows with their assigned region."""
    return load_prepared_baseline(Tables(spark, data_dir))


PREPARE_BASELINE_SQL = f"WITH {PREPARED_CTE} SELECT * FROM prepared"


def baseline_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each baseline row's share of its control total, plus the total across baseline units."""
    tables = Tables(spark, data_dir)
    baseline_with_totals = disaggregation.with_baseline_total(
        load_prepared_baseline(tables)
    )
    return disaggregation.with_control_shares(
        baseline_with_totals, tables.control_totals
    )


BASELINE_SHARES_SQL = f"WITH {SHARES_CTE} SELECT * FROM shares"


def border_unit_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline with the study's border units split across their regions."""
    return cleaning.split_border_units(
        load_prepared_baseline(Tables(spark, data_dir)), BORDER_UNITS
    )


BORDER_UNIT_SPLIT_SQL = f"""
WITH {PREPARED_CTE},
border(da_id, region, fraction) AS (
    VALUES ('710200000002', 'Brindlemere', 0.125e0), ('710200000002', 'Quorrow', 0.875e0),
           ('710200000003', 'Brindlemere', 0.028e0), ('710200000003', 'Quorrow', 0.972e0))
SELECT da_id, coalesce(region, region_short) AS region_short, age_group, sex,
       coalesce(fraction, 1) AS fraction, pop * coalesce(fraction, 1) AS split_pop
FROM prepared LEFT JOIN border USING (da_id)
"""


def disaggregate_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project population by unit, year, age band and sex using shares of the control totals."""
    tables = Tables(spark, data_dir)
    return disaggregation.disaggregate(
        load_regional_projection(tables), load_control_shares(tables)
    )


DISAGGREGATE_PROJECTION_SQL = (
    f"WITH {UNIT_PROJECTION_CTE} SELECT * FROM unit_projection"
)


def disaggregation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the disaggregation job and return the published unit projections."""
    return disaggregation_plan.run(
        spark, data_dir, create_scratch_folder(spark, "disaggregation")
    )


DISAGGREGATION_JOB_SQL = DISAGGREGATE_PROJECTION_SQL


def delivered_projection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build unit projections from the delivered baseline workbooks, preserving fractional counts."""
    output_dir = create_scratch_folder(spark, "disaggregation")
    return disaggregation_plan.run_from_workbooks(spark, data_dir, output_dir)


def disaggregate_by_baseline_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disaggregate by shares of the baseline total so unit projections sum to the regional total."""
    tables = Tables(spark, data_dir)
    shares = disaggregation.with_baseline_shares(load_prepared_baseline(tables))
    return disaggregation.disaggregate(load_regional_projection(tables), shares)


DISAGGREGATE_BY_BASELINE_TOTAL_SQL = f"""
WITH {REGIONAL_CTE}, {SHARES_CTE}
SELECT regional.*, da_id, pop / nullif(baseline_region_pop, 0) AS share,
       regional_pop * (pop / nullif(baseline_region_pop, 0)) AS projected_pop
FROM regional LEFT JOIN shares USING (region_short, age_group, sex)
"""


def projection_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up unit projections by region and compute the fraction of each regional total covered."""
    tables = Tables(spark, data_dir)
    return disaggregation.projection_rollup(
        load_regional_projection(tables), load_control_shares(tables)
    )


PROJECTION_ROLLUP_SQL = f"""
WITH {UNIT_PROJECTION_CTE}
SELECT proj_year, region_name, age_group, sex, regional_pop,
       coalesce(sum(projected_pop), 0) AS projected_total,
       coalesce(sum(projected_pop), 0) / nullif(regional_pop, 0) AS covered_fraction
FROM unit_projection GROUP BY proj_year, region_name, age_group, sex, regional_pop
"""


def whole_person_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportion projections to units as integer counts that sum exactly to each regional total."""
    tables = Tables(spark, data_dir)
    return apportionment.whole_person_projection(
        harmonize_projection(spark, data_dir),
        tables.area_baseline,
        tables.region_prefixes,
    )


WHOLE_PERSON_PROJECTION_SQL = f"""
WITH {REGIONAL_CTE}, {PREPARED_CTE},
cells AS (
    SELECT *, sum(size) OVER (PARTITION BY region_short, age_group, sex) AS total
    FROM (SELECT da_id, region_short, age_group, sex, sum(pop) AS size FROM prepared GROUP BY ALL)
    WHERE size > 0),
quotas AS (
    SELECT *, regional_pop * size // total AS whole, regional_pop * size % total AS remainder
    FROM regional JOIN cells USING (region_short, age_group, sex) WHERE regional_pop >= 0)
SELECT proj_year, da_id, age_group, sex, region_short,
       (whole + (row_number() OVER (figure ORDER BY remainder DESC, da_id)
                 <= regional_pop - sum(whole) OVER figure)::INT)::BIGINT AS persons
FROM quotas WINDOW figure AS (PARTITION BY proj_year, region_name, age_group, sex)
"""


def rake_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rake the baseline counts to unit populations and control totals over ten iterations."""
    tables = Tables(spark, data_dir)
    return raking.rake_baseline(
        tables.area_baseline,
        tables.area_population,
        tables.control_totals,
        tables.region_prefixes,
    )


_RAKING_PASSES_CTE = ", ".join(f"""pass_{iteration + 1} AS (
    SELECT * REPLACE (fitted * total / sum(fitted) OVER (PARTITION BY da_id) AS fitted)
    FROM (SELECT * REPLACE (
              fitted * control_pop / sum(fitted) OVER (PARTITION BY region_short, age_group, sex)
              AS fitted)
          FROM pass_{iteration}))""" for iteration in range(10))
RAKE_BASELINE_SQL = f"""
WITH {UNIT_POP_CTE},
pass_0 AS (
    SELECT da_id, region_short, age_group, sex, start_pop, pop AS total, control_pop,
           start_pop::DOUBLE AS fitted
    FROM (SELECT da_id, age_group, sex, sum(pop)::BIGINT AS start_pop
          FROM area_baseline GROUP BY ALL)
    JOIN unit_pop USING (da_id) JOIN region_prefixes ON left(da_id, 4) = id_prefix
    JOIN control_totals USING (region_short, age_group, sex)
    WHERE start_pop > 0 AND pop > 0 AND control_pop > 0),
{_RAKING_PASSES_CTE}
SELECT da_id, age_group, sex, start_pop, fitted AS fitted_pop FROM pass_10
"""


def zone_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate projected population by zone, year, age band and sex."""
    tables = Tables(spark, data_dir)
    return outlook.zone_projection(
        load_regional_projection(tables),
        load_control_shares(tables),
        build_crosswalk(tables.postal_codes),
    )


ZONE_PROJECTION_SQL = f"""
WITH {UNIT_PROJECTION_CTE}, {CROSSWALK_CTE}
SELECT fsa, proj_year, age_group, sex, sum(projected_pop * weight) AS projected_pop
FROM projected JOIN crosswalk USING (da_id) GROUP BY ALL
"""


def catchment_ageing_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project child, working-age and senior counts, dependency ratio and growth by catchment and year."""
    tables = Tables(spark, data_dir)
    weights = build_catchment_weights(
        build_crosswalk(tables.postal_codes), tables.catchment_zones
    )
    return outlook.catchment_ageing_outlook(
        load_regional_projection(tables), load_control_shares(tables), weights
    )


CATCHMENT_AGEING_OUTLOOK_SQL = f"""
WITH {UNIT_PROJECTION_CTE}, {CROSSWALK_CTE}, {CATCHMENT_ZONES_CTE},
stages AS (
    SELECT catchment, proj_year,
           coalesce(sum(people) FILTER (age_group = '0-17'), 0) AS children,
           coalesce(sum(people) FILTER (age_group IN ('18-44', '45-64')), 0) AS working_age,
           coalesce(sum(people) FILTER (age_group IN ('65-84', '85+')), 0) AS seniors,
           sum(people) AS total_pop
    FROM (SELECT *, projected_pop * weight AS people
          FROM projected JOIN crosswalk USING (da_id) JOIN listed USING (fsa))
    GROUP BY ALL)
SELECT *, (children + seniors) / nullif(working_age, 0) AS dependency_ratio,
       total_pop / nullif(arg_min(total_pop, proj_year) OVER (PARTITION BY catchment), 0)
       AS growth_factor
FROM stages
"""


def projected_quintile_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each region's population distribution across the current index quintiles by year."""
    tables = Tables(spark, data_dir)
    return outlook.project_quintile_distribution(
        load_regional_projection(tables), load_control_shares(tables), tables.area_index
    )


PROJECTED_QUINTILE_DISTRIBUTION_SQL = f"""
WITH {UNIT_PROJECTION_CTE}, rated AS (SELECT * FROM projected JOIN area_index USING (da_id))
SELECT region_short, proj_year, dimension, quintile, projected_pop, total_population,
       projected_pop / nullif(total_population, 0) * 100 AS pop_percentage
FROM (SELECT region_short, proj_year, dimension, quintile, sum(projected_pop) AS projected_pop
      FROM ({unpivot_dimensions_sql("rated")}) WHERE quintile IS NOT NULL GROUP BY ALL)
JOIN (SELECT region_short, proj_year, sum(projected_pop) AS total_population
      FROM rated GROUP BY ALL) USING (region_short, proj_year)
"""


def fastest_ageing_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten units per region by projected increase in senior population."""
    tables = Tables(spark, data_dir)
    return outlook.find_fastest_ageing_units(
        load_regional_projection(tables),
        load_control_shares(tables),
        FIRST_PROJECTED_YEAR,
        LAST_PROJECTED_YEAR,
    )


FASTEST_AGEING_UNITS_SQL = f"""
WITH {UNIT_PROJECTION_CTE},
seniors AS (
    SELECT region_short, da_id, sum(projected_pop) FILTER (proj_year = 2023) AS seniors_2023,
           sum(projected_pop) FILTER (proj_year = 2051) AS seniors_2051
    FROM projected WHERE age_group IN ('65-84', '85+') GROUP BY ALL)
SELECT region_short,
       row_number() OVER (PARTITION BY region_short ORDER BY round(gain, 6) DESC, da_id)::INT
       AS place, da_id, seniors_2023, seniors_2051, gain
FROM (SELECT *, seniors_2051 - seniors_2023 AS gain FROM seniors)
WHERE gain IS NOT NULL QUALIFY place <= 10
"""
