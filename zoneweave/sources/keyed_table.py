"""A Parquet table that supports atomic, idempotent upserts."""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, lit, pmod, rank

from zoneweave.sources.filesystem import HadoopPath, OwnedFolder

# Number of hash partitions in a bucketed table, used to prune key lookups.
NUM_BUCKETS = 32


class _Part(NamedTuple):
    version: int
    is_whole: bool
    n_bytes: int
    name: str


class KeyedTable:
    """A merge-on-read table in which an upsert replaces all rows with matching keys.

    An upsert writes its rows to a new delta folder without reading existing data, then commits by
    creating an empty marker file. A failure at any point leaves either the old or the new version.
    The table is compacted only when the deltas outgrow the base snapshot, so the amortized cost of
    an upsert is proportional to its size. Requires non-null keys and a single writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        schema: str,
        bucketed: bool = False,
    ):
        self.spark = spark
        self.folder = HadoopPath(spark, folder)
        self.key = list(key)
        self.schema = schema
        self.bucketed = bucketed
        self._bucket = pmod(F.hash(*key), lit(NUM_BUCKETS if bucketed else 1))
        self._written: dict[str, OwnedFolder] = {}

    @property
    def version(self) -> int:
        """The latest version, or -1 before the first upsert."""
        return max((part.version for part in self._current_parts()), default=-1)

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._current_rows().drop("_version", "_bucket")

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the given keys, pruning buckets and row groups that cannot
        match. ``keys_df`` is evaluated twice.
        """
        first_key = col(self.key[0])
        bounds_df = keys_df.agg(
            collect_set(self._bucket), F.min(first_key), F.max(first_key)
        )
        buckets, min_key, max_key = bounds_df.first()
        pruned_df = self._current_rows().filter(
            col("_bucket").isin(buckets) & first_key.between(min_key, max_key)
        )
        pruned_df = pruned_df.drop("_version", "_bucket")
        return pruned_df.join(keys_df, self.key, "semi").select(pruned_df.columns)

    def last_upsert(self) -> DataFrame:
        """Return the rows written by the latest version."""
        df = self._load(self._current_parts()[:1]).filter(
            col("_version") == self.version
        )
        return df.drop("_version", "_bucket")

    def upsert(self, df: DataFrame, version: int) -> None:
        """Commit ``df`` as a new version. No-op unless ``version`` is newer than the latest."""
        latest_version = self.version
        if version <= latest_version:
            return
        versioned_df = df.withColumn("_version", lit(version).cast("long"))
        self._commit(
            versioned_df.withColumn("_bucket", self._bucket),
            version,
            is_whole=latest_version < 0,
        )
        *deltas, snapshot = self._current_parts()
        if sum(part.n_bytes for part in deltas) > snapshot.n_bytes:
            # Parts superseded by this compaction are kept until the next one for in-flight readers.
            self.expire()
            self._commit(self._current_rows(), version, is_whole=True)

    def expire(self) -> None:
        """Delete superseded parts created by this writer. Parts from earlier runs are kept."""
        for name in self._written.keys() - {
            part.name for part in self._current_parts()
        }:
            self._written.pop(name).remove()

    def _commit(self, df: DataFrame, version: int, is_whole: bool) -> None:
        name = f"{version:012d}-{'whole' if is_whole else 'upsert'}-{uuid.uuid4().hex}"
        folder = self._written[name] = self.folder.new_folder(name)
        if self.bucketed:
            df = df.hint("rebalance", "_bucket").sortWithinPartitions(
                "_bucket", *self.key
            )
        df.write.partitionBy("_bucket").parquet(str(folder), mode="append")
        (self.folder / f"_committed/{name}.{folder.total_bytes()}").touch()

    def _current_parts(self) -> list[_Part]:
        """Return the deltas since the latest snapshot, newest first, followed by that snapshot."""
        parts = []
        for marker in (self.folder / "_committed").names_descending():
            name, n_bytes = marker.split(".")
            version, kind, _ = name.split("-")
            parts.append(_Part(int(version), kind == "whole", int(n_bytes), name))
            if parts[-1].is_whole:
                break
        return parts

    def _load(self, parts: Sequence[_Part]) -> DataFrame:
        schema = f"{self.schema}, _version bigint, _bucket int"
        if not parts:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        return reader.parquet(*(str(self.folder / part.name) for part in parts))

    def _current_rows(self) -> DataFrame:
        parts = self._current_parts()
        if len(parts) <= 1:
            return self._load(parts)
        deltas_df = self._load(parts[:-1])
        snapshot_df = self._load(parts[-1:])
        merge_keys = ["_bucket", *self.key]
        version_rank = rank().over(
            Window.partitionBy(merge_keys).orderBy(desc("_version"))
        )
        latest_df = (
            deltas_df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")
        )
        return latest_df.unionByName(snapshot_df.join(deltas_df, merge_keys, "anti"))
