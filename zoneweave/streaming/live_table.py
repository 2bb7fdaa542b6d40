"""Write streaming aggregations to a table with exactly-once semantics.

Running totals and latest values are kept in Spark's state store. There is no watermark because
late data must not be dropped. In update mode, each micro-batch emits only the changed results,
which are upserted with the batch ID as the table version. Replaying a committed batch after a
restart is a no-op because that version already exists.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from zoneweave.scaling.staging import IterativeStagingScope
from zoneweave.sources.keyed_table import KeyedTable


@dataclass(frozen=True)
class StreamingFlow:
    """A stream whose micro-batches are transformed by ``finish`` and upserted into ``table``."""

    updates: DataFrame
    table: KeyedTable
    finish: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # Staging evaluates the batch exactly once. Even a replayed batch must run to commit state.
        with IterativeStagingScope() as staging:
            files = staging.advance(batch_df).inputFiles()
            # AQE is disabled in the streaming session, so read back with the table's session.
            staged_df = self.table.spark.read.schema(batch_df.schema).parquet(*files)
            self.table.upsert(self.finish(staged_df), batch_id)
            staging.clear()

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval (e.g. ``5 minutes``) or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.updates.writeStream.outputMode("update").foreachBatch(self.absorb)
        checkpoint_path = str(self.table.folder / "checkpoint")
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint_path)
            .start()
        )


@dataclass(frozen=True)
class LiveTable:
    """A table maintained by streaming flows. ``read`` returns its current contents."""

    flows: Sequence[StreamingFlow]
    read: Callable[[], DataFrame]

    def run(self, every: str | None = None) -> None:
        """Run all flows until they terminate. If one fails, the others are stopped."""
        queries = []
        try:
            queries.extend(flow.start(every) for flow in self.flows)
            while not all([query.awaitTermination(timeout=1) for query in queries]):
                pass
        finally:
            for query in queries:
                query.stop()

    def catch_up(self) -> DataFrame:
        """Process all new input since the last run and return the updated table."""
        self.run()
        return self.read()
