"""Helpers for writing small Parquet input tables for tests."""

from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from zoneweave.sources.tables import InputTable, Tables

TABLE_NAMES = [
    name for name, table in vars(Tables).items() if isinstance(table, InputTable)
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def build_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the declared schema, filling omitted trailing columns with nulls."""
    columns = (
        column.split() for column in getattr(Tables, table_name).schema.split(", ")
    )
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(data_dir: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write every input table to `data_dir` as Parquet. Tables with no rows provided are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_NAMES:
        pq.write_table(
            build_arrow_table(name, rows_by_table.get(name, ())),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
