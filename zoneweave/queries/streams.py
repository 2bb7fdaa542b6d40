"""Streaming queries that return each live table after processing all available input."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from zoneweave.queries.fragments import (
    AGE_BANDS,
    CENSUS_CTE,
    CHANGES_CTE,
    CROSSWALK_CTE,
    DOMINANT_CTE,
    UNIT_PROJECTION_CTE,
)
from zoneweave.scaling.staging import create_scratch_folder
from zoneweave.sources.tables import Tables
from zoneweave.streaming import population, postal
from zoneweave.streaming.live_table import LiveTable


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, table_factory: Callable[..., LiveTable]
) -> DataFrame:
    return table_factory(
        Tables(spark, data_dir), create_scratch_folder(spark, "stream")
    ).catch_up()


def stream_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crosswalk weights and dominant zones from a stream of postal code records."""
    return _run_stream_to_completion(spark, data_dir, postal.live_crosswalk)


STREAM_CROSSWALK_SQL = f"""
WITH {DOMINANT_CTE}
SELECT crosswalk.*, fsa = dominant_fsa AS is_dominant FROM crosswalk JOIN dominant USING (da_id)
"""


def stream_postal_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each changed postal code's latest state from a stream with late and duplicate events."""
    return _run_stream_to_completion(spark, data_dir, postal.live_code_states)


STREAM_POSTAL_LATEST_SQL = f"""
WITH {CHANGES_CTE}
SELECT postal_code, change_id, effective_at, fsa, da_id, change_kind != 'retire' AS is_active
FROM winners
"""


def stream_monthly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count change events by zone and month to show where the crosswalk is becoming stale."""
    return _run_stream_to_completion(spark, data_dir, postal.live_monthly_changes)


STREAM_MONTHLY_CHANGES_SQL = f"""
WITH {CHANGES_CTE}
SELECT fsa, date_trunc('month', effective_at)::DATE AS month_start,
       count(*) FILTER (change_kind = 'add') AS n_add,
       count(*) FILTER (change_kind = 'move') AS n_move,
       count(*) FILTER (change_kind = 'retire') AS n_retire,
       count(*) FILTER (received_at > effective_at + INTERVAL 168 HOUR) AS n_late
FROM valid WHERE fsa IS NOT NULL GROUP BY ALL
"""


def stream_census_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each census cell from a stream of extracts and revisions."""
    return _run_stream_to_completion(spark, data_dir, population.live_census)


STREAM_CENSUS_STORE_SQL = f"WITH {CENSUS_CTE} SELECT * FROM latest"


def stream_zone_age_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate baseline population by zone, age band and sex from a stream of unit-level counts."""
    return _run_stream_to_completion(spark, data_dir, population.live_zone_age_sex)


STREAM_ZONE_AGE_SEX_SQL = f"""
WITH {CROSSWALK_CTE}
SELECT fsa, age_group, sex, sum(pop * weight) AS population
FROM area_baseline JOIN crosswalk USING (da_id)
WHERE pop IS NOT NULL AND sex IN ('M', 'F') AND age_group IN {AGE_BANDS} GROUP BY ALL
"""


def stream_unit_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project population by unit and year from a stream of regional projection rows."""
    return _run_stream_to_completion(spark, data_dir, population.live_unit_projection)


STREAM_UNIT_PROJECTION_SQL = f"""
WITH {UNIT_PROJECTION_CTE}
SELECT proj_year, da_id, region_short, sum(projected_pop) AS projected_pop
FROM projected GROUP BY ALL
"""
