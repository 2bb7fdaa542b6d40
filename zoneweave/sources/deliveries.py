"""Ingest delivered workbooks and CSV files into tables.

Files are rows of ``file_name, file_kind, file_bytes`` and are decoded in parallel, one file at a
time per task. Invalid files are reported and skipped without affecting the others.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import batched
from urllib.parse import unquote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    expr,
    get,
    lit,
    map_from_arrays,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from zoneweave.functions.numbers import finite_or_null, is_digits, parse_integer
from zoneweave.scaling.staging import spread
from zoneweave.sources import columns, decoding, records
from zoneweave.sources.records import RECORD_SCHEMA, FileFormat, parse_file_records
from zoneweave.sources.tables import create_literal_table

# Pickle the decoder modules by value so executors do not need this package installed.
for _module in (columns, decoding, records):
    cloudpickle.register_pickle_by_value(_module)

_RECORDS_PER_BATCH = 10_000
_IS_VALID_ROW = "position IS NOT NULL AND problem IS NULL"

CellParser = Callable[[Column, Column], Column]


def _parse_text(cell: Column, is_number: Column) -> Column:
    return cell


def _parse_double(cell: Column, is_number: Column) -> Column:
    return when(is_number | is_digits(cell), finite_or_null(cell.try_cast("double")))


def _parse_long(cell: Column, is_number: Column) -> Column:
    return parse_integer(cell)


def _parse_int(cell: Column, is_number: Column) -> Column:
    return parse_integer(cell).try_cast("int")


@dataclass(frozen=True)
class DeliveryLayout:
    """Schema mapping from one kind of delivered file to its target table.

    ``fields`` maps each required header to its output column and parser. ``sheet`` is a name or
    index, or None for CSV. ``drop_if_missing`` drops rows where ``any`` or ``all`` fields are null.
    """

    table: str
    fields: Mapping[str, tuple[str, CellParser]]
    sheet: str | int | None = None
    clean_headers: bool = False
    drop_if_missing: str | None = None

    @property
    def position_column(self) -> str:
        return "record_no" if self.sheet is None else "row_no"


# Layouts by file kind, using the sheet names and headers defined by each publisher.
LAYOUTS = {
    "postal": DeliveryLayout(
        "postal_codes",
        {
            "Postal_Code": ("postal_code", _parse_text),
            "FSA": ("fsa", _parse_text),
            "DAuid": ("da_id", _parse_text),
        },
        sheet=0,
        clean_headers=True,
        drop_if_missing="all",
    ),
    "baseline": DeliveryLayout(
        "area_baseline",
        {
            "DA_UID": ("da_id", _parse_text),
            "AgeGroup": ("age_group", _parse_text),
            "Sex": ("sex", _parse_text),
            "Sum of Pop": ("pop", _parse_double),
        },
        sheet="DA x Age x Sex",
        drop_if_missing="any",
    ),
    "population": DeliveryLayout(
        "area_population",
        {"DA_UID": ("da_id", _parse_text), "Sum of Pop": ("pop", _parse_long)},
    ),
}
# Layouts for the two inputs that are published once rather than on a recurring basis.
ONE_OFF_LAYOUTS = {
    "index": DeliveryLayout(
        "area_index",
        {
            "DAUID": ("da_id", _parse_text),
            "households_dwellings_q_DA21": ("residential_instability", _parse_int),
            "material_resources_q_DA21": ("material_deprivation", _parse_int),
            "age_labourforce_q_DA21": ("dependency", _parse_int),
            "racialized_NC_pop_q_DA21": ("ethnic_concentration", _parse_int),
        },
        sheet="OnMarg2021",
        drop_if_missing="all",
    ),
    "projection": DeliveryLayout(
        "region_projections",
        {
            "YEAR (JULY 1)": ("proj_year", _parse_int),
            "REGION NAME": ("region_name", _parse_text),
            "AgeGroup": ("age_group", _parse_text),
            "Sex": ("sex", _parse_text),
            "Pop": ("pop", _parse_double),
        },
        sheet="Projection_cleaned",
        drop_if_missing="all",
    ),
}


def read_files(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read the files matching a path or glob as binary rows tagged with ``kind``."""
    files = spark.read.format("binaryFile").load(path)
    empty_files = _find_empty_files(files).withColumn("content", lit(b""))
    return (
        files.select(empty_files.columns)
        .union(empty_files)
        .select("path", lit(kind), "content")
        .toDF("file_name", "file_kind", "file_bytes")
    )


def require_non_empty_files(spark: SparkSession, path: str) -> None:
    """Raise if any file under ``path`` is empty, since Spark's readers would silently skip it."""
    if empty_file := _find_empty_files(
        spark.read.format("binaryFile").load(path)
    ).first():
        raise columns.MissingColumnsError(f"{empty_file.path} is empty.")


def _find_empty_files(files: DataFrame) -> DataFrame:
    """Find zero-byte files, which Spark lists as URIs in ``inputFiles`` but returns no rows for."""
    paths = [unquote(uri).replace(":///", ":/", 1) for uri in files.inputFiles()]
    return create_literal_table(files.sparkSession, zip(paths), "path string").join(
        files, "path", "anti"
    )


def decode(
    files: DataFrame, layouts: Mapping[str, DeliveryLayout], with_rows: bool = True
) -> DataFrame:
    """Decode files into raw ``RECORD_SCHEMA`` records, skipping file kinds without a layout."""
    formats = {
        kind: FileFormat(tuple(layout.fields), layout.sheet, layout.clean_headers)
        for kind, layout in layouts.items()
    }

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoded = (
            (name.as_py(), kind.as_py(), *record)
            for batch in batches
            for name, kind, content in zip(*batch.columns)
            for record in parse_file_records(
                content.as_py(), formats[kind.as_py()], with_rows
            )
        )
        for chunk in batched(decoded, _RECORDS_PER_BATCH):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=RECORD_SCHEMA)

    supported_files = files.where(col("file_kind").isin(*layouts))
    return spread(
        supported_files.select("file_name", "file_kind", "file_bytes")
    ).mapInArrow(decode_batches, from_arrow_schema(RECORD_SCHEMA))


def extract_typed_rows(decoded: DataFrame, layout: DeliveryLayout) -> DataFrame:
    """Parse the valid records of one layout into typed rows with their source file and position."""
    fields = {
        column: parser(get("cells", index), get("is_number", index)).alias(column)
        for index, (column, parser) in enumerate(layout.fields.values())
    }
    rows = decoded.where(_IS_VALID_ROW).select(
        "file_name", col("position").alias(layout.position_column), *fields.values()
    )
    if layout.drop_if_missing:
        rows = rows.dropna(layout.drop_if_missing, subset=list(fields))
    return rows


def extract_raw_cells(
    decoded: DataFrame, layouts: Mapping[str, DeliveryLayout]
) -> DataFrame:
    """Unpivot valid records of any layout to one row per non-null cell, with header and text."""
    headers_by_kind = create_map(
        *(
            lit(item)
            for kind, layout in layouts.items()
            for item in (kind, list(layout.fields))
        )
    )
    cells_by_header = map_from_arrays(headers_by_kind[col("file_kind")], "cells")
    return (
        decoded.where(_IS_VALID_ROW)
        .select(
            "file_name",
            "position",
            explode(cells_by_header).alias("header", "cell_text"),
        )
        .where("cell_text IS NOT NULL")
    )


def get_rejected_files(decoded: DataFrame) -> DataFrame:
    """Return the files that were rejected entirely, each with its ``reason``."""
    rejected = decoded.where("position IS NULL AND problem IS NOT NULL")
    return rejected.selectExpr("file_name", "problem AS reason")


def get_malformed_records(decoded: DataFrame) -> DataFrame:
    """Return the CSV records with the wrong field count, including their raw ``fields``."""
    malformed = decoded.where("position IS NOT NULL AND problem IS NOT NULL")
    return malformed.selectExpr(
        "file_name", "position AS record_no", "cells AS fields", "problem AS reason"
    )


def build_column_report(decoded: DataFrame) -> DataFrame:
    """Report each file's required columns as ``present``, ``missing`` or ``unreadable``."""
    status_expr = """
        CASE WHEN missing IS NULL THEN 'unreadable'
             WHEN array_contains(missing, column_name) THEN 'missing'
             ELSE 'present' END AS status"""
    return (
        decoded.where("position IS NULL")
        .selectExpr("file_name", "missing", "explode(cells) AS column_name")
        .selectExpr("file_name", "column_name", status_expr)
    )


def require_delivered_columns(report: DataFrame) -> None:
    """Raise an error listing any missing or unreadable columns in ``build_column_report`` output."""
    failures = (
        report.where("status != 'present'")
        .groupBy("column_name", "status")
        .agg(expr("count(*) AS n_files"), expr("min(file_name) AS first_file"))
        .collect()
    )
    if failures:
        raise columns.MissingColumnsError(
            "; ".join(
                f"{column} is {status} in {n_files} file(s), first in {first_file}"
                for column, status, n_files, first_file in sorted(failures)
            )
        )
