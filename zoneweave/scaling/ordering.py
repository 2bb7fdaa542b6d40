"""Ranks and running totals over groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lead,
    monotonically_increasing_id,
    spark_partition_id,
)

from zoneweave.scaling.joins import join_lookup
from zoneweave.scaling.staging import stage

# Maximum number of rows per group to sort in a single task.
SINGLE_SORT_ROWS = 100_000


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit within each task before the shuffle, so skewed groups stay small.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn("place", row_number).filter(col("place") <= n)


def with_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], amount: Column
) -> DataFrame:
    """Add running totals per group, in ascending order of ``order_cols``, which must have no ties.

    ``running_total`` sums ``amount`` up to and including the row, ``group_total`` sums the whole
    group, and ``next_key`` is the next row's value of the first ordering column.

    Delegates to ``with_range_partitioned_running_totals`` if any group is large. The input is read
    more than once, so it should be materialized or cheap to compute.
    """
    if (
        df.groupBy(*group_cols)
        .count()
        .filter(col("count") > SINGLE_SORT_ROWS)
        .isEmpty()
    ):
        return _apply_running_total_window(
            df.withColumn("_amount", amount), group_cols, order_cols, order_cols[0]
        ).drop("_amount")
    return with_range_partitioned_running_totals(df, group_cols, order_cols, amount)


def with_range_partitioned_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], amount: Column
) -> DataFrame:
    """Add the same columns as ``with_running_totals``, distributing large groups across tasks.

    The data is range-partitioned evenly. Running totals are computed within each partition and then
    offset by the group's total in the preceding partitions.
    """
    df = df.withColumn("_amount", amount)
    # Range boundaries are sampled, so stage the result to keep both reads consistent.
    partitioned = stage(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partition_keys = [*group_cols, "_slice"]
    partition_totals = partitioned.groupBy(partition_keys).agg(
        F.sum("_amount").alias("_amount"), F.min(order_cols[0]).alias("_first_key")
    )
    offsets = _apply_running_total_window(
        partition_totals, group_cols, ["_slice"], "_first_key"
    ).selectExpr(
        *partition_keys,
        "running_total - _amount AS _before",
        "group_total",
        "next_key AS _next_slice",
    )
    return (
        _apply_running_total_window(
            partitioned, partition_keys, order_cols, order_cols[0]
        )
        .drop("group_total")
        .join(offsets, partition_keys)
        .withColumn("running_total", expr("_before + running_total"))
        .withColumn("next_key", coalesce("next_key", "_next_slice"))
        .drop("_amount", "_slice", "_before", "_next_slice")
    )


def with_row_index(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add a 0-based row index per group as ``place``, shuffling the full rows only once.

    Rows are numbered within evenly sized range partitions, then offset by their group's row count
    in the preceding partitions. Ties get consecutive indexes. Group keys must not be null.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order_cols).sortWithinPartitions(
        *group_cols, *order_cols
    )
    position_cols = {
        "_slice": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    partitioned = stage(sorted_df.withColumns(position_cols))
    partition_keys = [*group_cols, "_slice"]
    partition_counts = partitioned.groupBy(partition_keys).agg(
        expr("count(*) _amount"), expr("min(_row) _first")
    )
    offsets = _apply_running_total_window(
        partition_counts, group_cols, ["_slice"], "_slice"
    ).selectExpr(*partition_keys, "running_total - _amount - _first AS _shift")
    return (
        join_lookup(partitioned, stage(offsets), partition_keys)
        .withColumn("place", expr("_row + _shift"))
        .drop(*position_cols, "_shift")
    )


def _apply_running_total_window(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], key: str
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    return df.withColumns(
        {
            "running_total": F.sum("_amount").over(
                window.rowsBetween(start, Window.currentRow)
            ),
            "group_total": F.sum("_amount").over(window.rowsBetween(start, end)),
            "next_key": lead(key).over(window),
        }
    )
