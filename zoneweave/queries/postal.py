"""Queries that apply the postal change feed to the postal lookup and its crosswalk."""

from pyspark.sql import DataFrame, SparkSession

from zoneweave.operators import postal_changes
from zoneweave.operators.crosswalk import build_crosswalk
from zoneweave.plans import postal_store
from zoneweave.queries.fragments import CHANGES_CTE, CROSSWALK_CTE
from zoneweave.scaling.staging import create_scratch_folder
from zoneweave.settings import CROSSWALK_DATE
from zoneweave.sources.tables import Tables


def postal_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge added, moved and retired postal codes into the stored lookup and return the result."""
    return postal_store.upsert_lookup(
        spark, data_dir, create_scratch_folder(spark, "postal")
    )


POSTAL_UPSERT_SQL = f"WITH {CHANGES_CTE} SELECT * FROM updated"


def crosswalk_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to the stored crosswalk and return old and new weights per unit-zone pair."""
    return postal_store.refresh_crosswalk(
        spark, data_dir, create_scratch_folder(spark, "postal")
    )


CROSSWALK_REFRESH_SQL = f"""
WITH {CHANGES_CTE}, {CROSSWALK_CTE},
fresh AS (
    SELECT da_id, fsa, count(*) AS n, sum(count(*)) OVER (PARTITION BY da_id) AS unit_n
    FROM updated WHERE da_id IS NOT NULL GROUP BY da_id, fsa QUALIFY fsa IS NOT NULL)
SELECT da_id, fsa, weight AS old_weight, fresh.n / fresh.unit_n AS new_weight,
       CASE WHEN weight IS NULL THEN 'added' WHEN fresh.n IS NULL THEN 'removed'
            WHEN crosswalk.n * fresh.unit_n = fresh.n * crosswalk.unit_n THEN 'same'
            ELSE 'changed' END AS status
FROM crosswalk FULL JOIN fresh USING (da_id, fsa)
"""


def postal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each postal code's zone and unit."""
    tables = Tables(spark, data_dir)
    return postal_changes.postal_history(tables.postal_codes, tables.postal_changes)


POSTAL_HISTORY_SQL = f"""
WITH {CHANGES_CTE},
timeline AS (
    SELECT postal_code, fsa, da_id, effective_at AS valid_from, change_kind FROM valid
    QUALIFY change_id = max(change_id) OVER (PARTITION BY postal_code, effective_at)
    UNION ALL SELECT postal_code, fsa, da_id, NULL, 'add' FROM postal_codes),
periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY postal_code ORDER BY valid_from NULLS FIRST)
              AS valid_to
    FROM timeline)
SELECT postal_code,
       row_number() OVER (PARTITION BY postal_code ORDER BY valid_from NULLS FIRST)::INT
       AS version_no, fsa, da_id, valid_from, valid_to
FROM periods WHERE change_kind != 'retire'
"""


def crosswalk_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the point-in-time crosswalk as of the projection start date."""
    history = postal_history(spark, data_dir)
    return build_crosswalk(postal_changes.get_lookup_as_of(history, CROSSWALK_DATE))


CROSSWALK_AS_OF_SQL = f"""
SELECT da_id, fsa, count(*) AS n, sum(count(*)) OVER (PARTITION BY da_id)::BIGINT AS unit_n,
       n / unit_n AS weight
FROM ({POSTAL_HISTORY_SQL})
WHERE da_id IS NOT NULL AND coalesce(valid_from <= '2023-07-01', true)
  AND coalesce('2023-07-01' < valid_to, true)
GROUP BY da_id, fsa QUALIFY fsa IS NOT NULL
"""
