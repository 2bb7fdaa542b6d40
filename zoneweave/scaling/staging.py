"""Staging of intermediate tables in shared scratch storage, size estimation and partitioning."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from functools import lru_cache, partial
from pathlib import Path
from typing import Self, TypeVar

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from zoneweave.sources.filesystem import HadoopPath, OwnedFolder

# Target compressed input size per task, for regular scans and for fan-out steps.
_SCAN_TASK_BYTES = 128 << 20
_FAN_OUT_TASK_BYTES = 4 << 20
_MOST_TASKS_PER_CORE = 32
_CONCURRENT_ACTIONS = 8

T = TypeVar("T")

# Tables staged so far in this thread's innermost ``IterativeStagingScope``.
_staged_in_block: ContextVar[list[OwnedFolder]] = ContextVar("staged_in_block")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    return str(_new_folder(spark, purpose))


def _new_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    folder = HadoopPath(spark, _get_scratch_root(spark)).new_folder(
        f"{purpose}-{uuid.uuid4().hex}"
    )
    folder.remove_at_exit()
    return folder


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = HadoopPath(spark, Path(tempfile.gettempdir()).as_uri())
    folder = temp_dir.new_folder(f"zoneweave-{uuid.uuid4().hex}")
    folder.remove_at_exit()
    sc.setCheckpointDir(str(folder))
    return sc.getCheckpointDir()


def stage(frame: DataFrame, options: Mapping[str, object] | None = None) -> DataFrame:
    """Materialize a DataFrame to a scratch table and return a DataFrame that reads it back.

    Staging survives executor loss, truncates lineage in loops, and gives the planner an actual
    size instead of an estimate. ``options`` are passed to the Parquet writer.
    """
    spark = frame.sparkSession
    folder = _new_folder(spark, "stage")
    frame.write.options(**(options or {})).parquet(str(folder), mode="append")
    _staged_in_block.get([]).append(folder)
    return spark.read.schema(frame.schema).parquet(str(folder))


class IterativeStagingScope:
    """Context manager that tracks staged tables so a loop can delete those of past iterations."""

    def __enter__(self) -> Self:
        self._staged: list[OwnedFolder] = []
        self._outer = _staged_in_block.set(self._staged)
        return self

    def __exit__(self, *exc_info: object) -> None:
        _staged_in_block.reset(self._outer)
        _staged_in_block.get([]).extend(self._staged)

    def advance(self, state: DataFrame) -> DataFrame:
        """Stage the next iteration's state and delete all tables staged earlier in this scope."""
        state = stage(state)
        self.clear(keep_last=1)
        return state

    def clear(self, keep_last: int = 0) -> None:
        """Delete the tables staged in this scope, except the ``keep_last`` most recent."""
        while len(self._staged) > keep_last:
            self._staged.pop(0).remove()


def ensure_materialized(frame: DataFrame) -> DataFrame:
    """Stage a DataFrame unless it is a file scan with only projections and filters.

    Either way, the result is cheap to reread and has a deterministic row order.
    """
    plan_node = _get_optimized_plan(frame)
    while plan_node.nodeName() in ("Project", "Filter"):
        plan_node = plan_node.child()
    return frame if plan_node.nodeName() == "LogicalRelation" else stage(frame)


def stage_concurrently(*frames: DataFrame) -> list[DataFrame]:
    """Stage independent DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, [partial(stage, frame) for frame in frames]
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as each query finishes instead of waiting for garbage collection.

    Use only when every DataFrame in the block is computed once.
    """
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, True)
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


def _get_optimized_plan(frame: DataFrame) -> JavaObject:
    return frame._jdf.queryExecution().optimizedPlan()


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the planner's size estimate, based on file sizes, without running a job.

    The estimate assumes that filters and aggregates remove no rows and that joins are Cartesian.
    """
    return int(_get_optimized_plan(frame).stats().sizeInBytes())


def get_row_count_upper_bound(frame: DataFrame) -> int:
    """Return the planner's maximum row count for a small DataFrame, falling back to a count."""
    max_rows = _get_optimized_plan(frame).maxRows()
    if max_rows.isDefined():
        return max_rows.get()
    return _cached_row_count(
        _PlanCacheKey(frame.semanticHash(), estimate_size_bytes(frame), frame)
    )


@dataclass(frozen=True)
class _PlanCacheKey:
    """Cache key that identifies a DataFrame by its plan hash and estimated size."""

    plan_hash: int
    size: int
    frame: DataFrame = field(compare=False)


@lru_cache(maxsize=64)
def _cached_row_count(keyed: _PlanCacheKey) -> int:
    """Count rows, caching the result because jobs repeatedly join the same few lookup tables."""
    return keyed.frame.count()


def spread(frame: DataFrame) -> DataFrame:
    """Repartition round-robin into small partitions before a fan-out or compute-heavy step.

    Skips the shuffle if the input files already produce enough partitions.
    """
    num_partitions = get_fan_out_partition_count(frame)
    return (
        frame
        if _estimate_scan_bytes(frame) >= num_partitions * _SCAN_TASK_BYTES
        else frame.repartition(num_partitions)
    )


def repartition_for_fan_out(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before a fan-out or compute-heavy step.

    The partition count is explicit because adaptive query execution would otherwise coalesce
    partitions based on their small size before the fan-out.
    """
    return frame.repartition(get_fan_out_partition_count(frame), *keys)


def _estimate_scan_bytes(frame: DataFrame) -> int:
    scans = _get_optimized_plan(frame).collectLeaves()
    return sum(int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size()))


def get_fan_out_partition_count(frame: DataFrame) -> int:
    """Return the number of partitions to use for a fan-out or compute-heavy step."""
    spark = frame.sparkSession
    cores = spark.sparkContext.defaultParallelism
    max_partitions = max(
        cores * _MOST_TASKS_PER_CORE,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return max(
        cores, min(_estimate_scan_bytes(frame) // _FAN_OUT_TASK_BYTES, max_partitions)
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
