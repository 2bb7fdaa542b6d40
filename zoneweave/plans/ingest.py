"""Ingest job: load source files into a table for downstream jobs."""

from dataclasses import replace

from pyspark.sql import DataFrame

from zoneweave.scaling.staging import stage
from zoneweave.sources import deliveries
from zoneweave.sources.outputs import Output, OutputFolder

LAYOUTS_BY_KIND = {**deliveries.LAYOUTS, **deliveries.ONE_OFF_LAYOUTS}


def run(
    files: DataFrame,
    kind: str,
    output_dir: str,
    sheet: str | int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load all files of one kind into ``<table>.parquet``, and return that table.

    Invalid files are listed under ``rejected/`` and malformed CSV records are written to
    ``quarantine/``. With ``strict``, an invalid file fails the job before any output is written.
    ``sheet`` overrides the default worksheet.
    """
    decoded, layout = _decode(files, kind, sheet, strict)
    table = f"{layout.table}.parquet"
    typed_df = deliveries.extract_typed_rows(decoded, layout)
    results = {
        table: Output(typed_df, "parquet"),
        f"rejected/{layout.table}": Output(deliveries.get_rejected_files(decoded)),
    }
    if layout.sheet is None:
        malformed_df = deliveries.get_malformed_records(decoded)
        results[f"quarantine/{layout.table}"] = Output(malformed_df, "parquet")
    outputs = OutputFolder(files.sparkSession, output_dir)
    outputs.publish(results)
    return outputs.read(table, typed_df.schema, "parquet")


def read_strict(
    files: DataFrame, kind: str, sheet: str | int | None = None
) -> DataFrame:
    """Parse files into a typed DataFrame without publishing it. Fail if any file is invalid."""
    return deliveries.extract_typed_rows(*_decode(files, kind, sheet, strict=True))


def _decode(
    files: DataFrame, kind: str, sheet: str | int | None, strict: bool
) -> tuple[DataFrame, deliveries.DeliveryLayout]:
    layout = (
        LAYOUTS_BY_KIND[kind]
        if sheet is None
        else replace(LAYOUTS_BY_KIND[kind], sheet=sheet)
    )
    decoded = stage(deliveries.decode(files, {kind: layout}))
    if strict:
        deliveries.require_delivered_columns(deliveries.build_column_report(decoded))
    return decoded, layout
