"""Extract the required columns from a source file by header name."""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

from zoneweave.sources.columns import clean_header
from zoneweave.sources.decoding import (
    NumericCell,
    UnreadableFileError,
    parse_csv_records,
    parse_sheet_rows,
)

# Each file yields one header record with a null ``position``: ``cells`` holds the required headers
# and ``missing`` lists the absent ones (null if the file is unreadable). Each data row yields one
# record with ``cells`` in the same order. ``problem`` holds the reason a file or row was rejected.
RECORD_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "file_kind": pa.string(),
        "position": pa.int32(),
        "cells": pa.list_(pa.string()),
        "is_number": pa.list_(pa.bool_()),
        "problem": pa.string(),
        "missing": pa.list_(pa.string()),
    }
)


class Record(NamedTuple):
    position: int | None
    cells: list[str | None]
    is_number: list[bool] | None = None
    problem: str | None = None
    missing: list[str] | None = None


class FileFormat(NamedTuple):
    headers: tuple[str, ...]
    sheet: str | int | None
    clean_headers: bool


def parse_file_records(
    content: bytes, file_format: FileFormat, with_rows: bool
) -> Iterator[Record]:
    """Yield a header record, then data records if requested and no required header is missing."""
    required_headers = list(file_format.headers)
    try:
        if file_format.sheet is None:
            csv_rows = parse_csv_records(content)
            header = dict(enumerate(next(csv_rows)))
        else:
            sheet_rows = parse_sheet_rows(content, file_format.sheet)
            header = {
                index: _as_text(cell) for index, cell in sheet_rows.pop(1, {}).items()
            }
    except UnreadableFileError as error:
        yield Record(None, required_headers, problem=str(error))
        return

    index_by_header: dict[str, int] = {}
    for index, name in header.items():
        index_by_header.setdefault(
            clean_header(name) if file_format.clean_headers else name, index
        )
    missing = [name for name in required_headers if name not in index_by_header]
    problem = f"missing columns: {', '.join(missing)}" if missing else None
    yield Record(None, required_headers, problem=problem, missing=missing)
    if missing or not with_rows:
        return

    column_indices = [index_by_header[name] for name in required_headers]
    if file_format.sheet is None:
        yield from _iter_csv_records(csv_rows, column_indices, width=len(header))
    else:
        yield from _iter_workbook_records(sheet_rows, column_indices)


def _iter_csv_records(
    rows: Iterator[list[str]], column_indices: list[int], width: int
) -> Iterator[Record]:
    for row_number, fields in enumerate(rows, start=1):
        if len(fields) == width:
            yield Record(
                row_number, [fields[index] or None for index in column_indices]
            )
        else:
            yield Record(
                row_number, fields, problem=f"{len(fields)} fields instead of {width}"
            )


def _iter_workbook_records(
    rows: dict[int, dict], column_indices: list[int]
) -> Iterator[Record]:
    for row_number, row in rows.items():
        cells = [row.get(index) for index in column_indices]
        yield Record(
            row_number,
            list(map(_as_text, cells)),
            [isinstance(c, NumericCell) for c in cells],
        )


def _as_text(cell: str | NumericCell | None) -> str | None:
    return cell.text if isinstance(cell, NumericCell) else cell
