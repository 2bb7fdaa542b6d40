"""Incrementally update a stored postal lookup and its crosswalk from a change feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from zoneweave.operators import postal_changes
from zoneweave.operators.crosswalk import (
    CROSSWALK_SCHEMA,
    count_pairs,
    with_pair_weights,
)
from zoneweave.scaling.staging import IterativeStagingScope, run_concurrently, stage
from zoneweave.sources.keyed_table import KeyedTable
from zoneweave.sources.tables import Tables


def get_quarantine_table(spark: SparkSession, store_dir: str) -> KeyedTable:
    """Return the store's deduplicated table of invalid change records and rejection reasons."""
    schema = f"{Tables.postal_changes.schema}, reason string"
    return KeyedTable(spark, f"{store_dir}/quarantine", ["change_id"], schema)


class PostalStore:
    """A directory holding a versioned postal lookup and a crosswalk that tracks its versions.

    Each feed atomically commits one new version. Feeds may overlap, repeat or arrive out of order.
    Applying one reads only the buckets for its postal codes and units, and writes only the changes.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        schema = (
            f"{postal_changes.CODE_STATE_SCHEMA}, left_fsa string, left_da_id string"
        )
        self.states = KeyedTable(
            spark, f"{store_dir}/lookup", ["postal_code"], schema, bucketed=True
        )
        self.weights = KeyedTable(
            spark, f"{store_dir}/crosswalk", ["da_id"], CROSSWALK_SCHEMA, bucketed=True
        )
        self.quarantine = get_quarantine_table(spark, store_dir)

    def lookup(self) -> DataFrame:
        """Return the active postal codes."""
        return postal_changes.get_active_codes(self.states.read())

    def crosswalk(self) -> DataFrame:
        """Return the crosswalk as of its last refresh."""
        return self.weights.read().filter("fsa IS NOT NULL")

    def seed(self, postal_codes: DataFrame) -> None:
        """Load the initial lookup unless the store is already seeded."""
        self.states.upsert(postal_changes.build_initial_states(postal_codes), version=0)

    def apply(self, changes: DataFrame) -> None:
        """Insert, update and retire postal codes from a feed, and quarantine invalid records."""
        # A refresh uses only the lookup's last upsert, so the crosswalk must not lag any further.
        if self.weights.version >= 0:
            self.refresh_crosswalk()
        with IterativeStagingScope() as scope:
            latest_states = stage(
                postal_changes.get_latest_states(
                    postal_changes.changes_to_states(changes)
                )
            )
            stored_states = self.states.rows_for(latest_states)
            upserts = {
                self.states: postal_changes.get_newer_states(
                    stored_states, latest_states
                ),
                self.quarantine: postal_changes.get_invalid_changes(changes),
            }
            run_concurrently(
                self.spark,
                [
                    partial(table.upsert, df, table.version + 1)
                    for table, df in upserts.items()
                ],
            )
            scope.clear()

    def refresh_crosswalk(self) -> None:
        """Sync with the lookup, recomputing weights only for units whose postal codes changed."""
        latest_version = self.states.version
        if self.weights.version < 0:
            self.weights.upsert(
                with_pair_weights(count_pairs(self.lookup())), latest_version
            )
        elif self.weights.version < latest_version:
            with IterativeStagingScope() as scope:
                self.weights.upsert(self._reweighed_units(), latest_version)
                scope.clear()

    def _reweighed_units(self) -> DataFrame:
        deltas = stage(
            postal_changes.compute_pair_count_deltas(self.states.last_upsert())
        )
        stored_counts = self.weights.rows_for(deltas).select(deltas.columns)
        # Write a null-zone count for every affected unit, even if it is 0, so that a unit with no
        # remaining postal codes still has a row to overwrite its old ones in the upsert.
        placeholders = deltas.selectExpr("da_id", "NULL AS fsa", "0 AS n")
        pair_counts = (
            stored_counts.union(deltas)
            .union(placeholders)
            .groupBy("da_id", "fsa")
            .agg(expr("sum(n) AS n"))
            .filter("n > 0 OR fsa IS NULL")
        )
        return with_pair_weights(pair_counts)


def upsert_lookup(spark: SparkSession, input_dir: str, store_dir: str) -> DataFrame:
    """Merge the change feed into the stored lookup, and return the active postal codes."""
    tables = Tables(spark, input_dir)
    store = PostalStore(spark, store_dir)
    changes = tables.postal_changes
    store.seed(tables.postal_codes)
    store.apply(changes)
    return store.lookup()


def refresh_crosswalk(spark: SparkSession, input_dir: str, store_dir: str) -> DataFrame:
    """Apply the change feed to the stored crosswalk, and return each pair's old and new weight."""
    tables = Tables(spark, input_dir)
    store = PostalStore(spark, store_dir)
    changes = tables.postal_changes
    store.seed(tables.postal_codes)
    store.refresh_crosswalk()
    old_crosswalk = store.crosswalk()
    store.apply(changes)
    store.refresh_crosswalk()
    return postal_changes.compare_crosswalks(old_crosswalk, store.crosswalk())
