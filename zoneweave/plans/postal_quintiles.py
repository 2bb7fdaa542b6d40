"""Postal quintile job: build a quintile lookup for records that have only a postal code."""

from pyspark.sql import DataFrame, SparkSession

from zoneweave.operators.postal_quintiles import assign_postal_quintiles
from zoneweave.plans.reaggregation import load_zone_aggregates
from zoneweave.sources.outputs import Output, OutputFolder
from zoneweave.sources.tables import Tables


def run(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Publish each postal code's four quintiles as ``postal_quintiles`` and return that table."""
    tables = Tables(spark, input_dir)
    quintiles = assign_postal_quintiles(
        tables.postal_codes, tables.area_index, load_zone_aggregates(tables)
    )
    return OutputFolder(spark, output_dir).export(
        "postal_quintiles", Output(quintiles, "parquet")
    )
