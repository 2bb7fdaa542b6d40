"""Helpers for comparing Spark results with DuckDB query results over the same tables."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query, registering the Parquet tables it uses from ``data_dir`` as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = f"{path}/*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float summation error."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} differs in its nulls"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-8, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), f"{name} differs"


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sort_rows(table: pa.Table) -> pa.Table:
    floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in floats_last])


def collect_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame as a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def track_record_counts(spark: SparkSession) -> Iterator[Counter]:
    """Count the records ``read`` from files, ``written`` to files and ``shuffled`` in the block."""
    context, metrics = spark._jsc.sc(), Counter()
    first_stage_id = context.dagScheduler().nextStageId()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    # Spark soon evicts skipped stages from the status store; they processed no records.
    for stage_id in filter(spark.sparkContext.statusTracker().getStageInfo, stage_ids):
        stage = context.statusStore().lastStageAttempt(stage_id)
        metrics.update(read=stage.inputRecords(), written=stage.outputRecords())
        metrics.update(shuffled=stage.shuffleWriteRecords())
