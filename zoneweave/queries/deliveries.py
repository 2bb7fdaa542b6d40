"""Ingestion and validation queries for delivered workbooks and CSV files."""

from pyspark.sql import DataFrame, SparkSession

from zoneweave.plans import ingest
from zoneweave.scaling.staging import create_scratch_folder
from zoneweave.sources import deliveries
from zoneweave.sources.tables import Tables


def _ingest(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return ingest.run(
        Tables(spark, data_dir).source_files, kind, create_scratch_folder(spark, kind)
    )


def workbook_postal_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the first sheet of every postal workbook into one table, with IDs as strings."""
    return _ingest(spark, data_dir, "postal")


def workbook_baseline_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the complete rows of every baseline workbook's age-by-sex sheet into one table."""
    return _ingest(spark, data_dir, "baseline")


def csv_population_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the well-formed records of every population CSV into one typed table."""
    return _ingest(spark, data_dir, "population")


def delivered_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered file is readable and has each column its job requires."""
    files = Tables(spark, data_dir).source_files
    return deliveries.build_column_report(
        deliveries.decode(files, deliveries.LAYOUTS, with_rows=False)
    )


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty cells in the delivered workbooks' required columns, before type casting."""
    workbook_layouts = {
        kind: deliveries.LAYOUTS[kind] for kind in ("postal", "baseline")
    }
    decoded = deliveries.decode(Tables(spark, data_dir).source_files, workbook_layouts)
    return deliveries.extract_raw_cells(decoded, workbook_layouts)
