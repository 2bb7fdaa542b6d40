"""Live tables built from postal codes and their change events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from zoneweave.operators import postal_changes
from zoneweave.operators.crosswalk import (
    CROSSWALK_SCHEMA,
    count_pairs,
    with_pair_weights,
    with_dominant_zone,
)
from zoneweave.plans.postal_store import get_quarantine_table
from zoneweave.sources.keyed_table import KeyedTable
from zoneweave.sources.tables import Tables
from zoneweave.streaming.live_table import StreamingFlow, LiveTable


def live_crosswalk(
    tables: Tables, folder: str, files_per_batch: int | None = None
) -> LiveTable:
    """Track crosswalk weights and dominant zones, recomputing each unit with new postal records."""
    schema = f"{CROSSWALK_SCHEMA}, is_dominant boolean"
    crosswalk_table = KeyedTable(
        tables.spark, f"{folder}/crosswalk", ["da_id"], schema, bucketed=True
    )

    def recompute_unit_weights(batch_df: DataFrame) -> DataFrame:
        combined_df = batch_df.union(
            crosswalk_table.rows_for(batch_df).select(batch_df.columns)
        )
        pair_counts_df = combined_df.groupBy("da_id", "fsa").agg(expr("max(n) AS n"))
        weighted_df = with_dominant_zone(with_pair_weights(pair_counts_df))
        return weighted_df.withColumn("is_dominant", expr("fsa = dominant_fsa")).drop(
            "dominant_fsa"
        )

    postal_codes_df = tables.stream("postal_codes", files_per_batch).filter(
        "da_id IS NOT NULL"
    )
    flow = StreamingFlow(
        count_pairs(postal_codes_df), crosswalk_table, recompute_unit_weights
    )
    return LiveTable([flow], lambda: crosswalk_table.read().filter("fsa IS NOT NULL"))


def live_code_states(
    tables: Tables, folder: str, files_per_batch: int | None = None
) -> LiveTable:
    """Track the latest state of each changed postal code and quarantine invalid change events."""
    states_table = KeyedTable(
        tables.spark,
        f"{folder}/states",
        ["postal_code"],
        postal_changes.CODE_STATE_SCHEMA,
    )
    changes_df = tables.stream("postal_changes", files_per_batch)
    flows = [
        StreamingFlow(
            postal_changes.get_latest_states(
                postal_changes.changes_to_states(changes_df)
            ),
            states_table,
        ),
        StreamingFlow(
            postal_changes.get_invalid_changes(changes_df),
            get_quarantine_table(tables.spark, folder),
        ),
    ]
    return LiveTable(flows, states_table.read)


def live_monthly_changes(
    tables: Tables, folder: str, files_per_batch: int | None = None
) -> LiveTable:
    """Count change events per zone and month, deduplicating them no matter how late they arrive."""
    counts_table = KeyedTable(
        tables.spark,
        f"{folder}/monthly",
        ["fsa", "month_start"],
        "fsa string, month_start date, n_add bigint, n_move bigint, n_retire bigint, n_late bigint",
    )
    events_df = postal_changes.prepare_change_events(
        tables.stream("postal_changes", files_per_batch)
    )
    return LiveTable(
        [StreamingFlow(postal_changes.count_monthly_changes(events_df), counts_table)],
        counts_table.read,
    )
