"""Crosswalk job: compute and publish unit-to-zone weights from the postal lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from zoneweave.functions.numbers import finite_or_null
from zoneweave.operators.catchments import get_catchment_zones
from zoneweave.operators.crosswalk import (
    CROSSWALK_SCHEMA,
    SPREADSHEET_HEADERS,
    count_pairs,
    coverage_summary,
    build_crosswalk_from_pairs,
    preview_crosswalk,
)
from zoneweave.operators.sketches import zone_sketches
from zoneweave.scaling.staging import stage
from zoneweave.settings import STUDY_CATCHMENT
from zoneweave.sources.columns import require_columns
from zoneweave.sources.csv_files import read_csv
from zoneweave.sources.outputs import Output, OutputFolder
from zoneweave.sources.tables import Tables

INPUTS = ("postal_codes", "catchment_zones")
RESULTS = ("crosswalk",)
REPORTS = ("reports/coverage", "reports/crosswalk_preview")


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    catchment: str = STUDY_CATCHMENT,
    run_id: str | None = None,
) -> DataFrame:
    """Publish the crosswalk for the full lookup as CSV and return the written data.

    ``catchment`` applies only to the coverage report: filtering the lookup by it would change the
    weights of units on the catchment boundary.
    """
    tables = Tables(spark, input_dir)
    outputs = OutputFolder(spark, output_dir, run_id)
    tables.check(INPUTS)
    if not outputs.has_finished(RESULTS + REPORTS):
        pair_counts = stage(count_pairs(tables.postal_codes))
        crosswalk = build_crosswalk_from_pairs(pair_counts)
        coverage = coverage_summary(
            pair_counts, get_catchment_zones(tables.catchment_zones, catchment)
        )
        outputs.publish(
            {
                "crosswalk": Output(crosswalk),
                "reports/coverage": Output(coverage),
                "reports/crosswalk_preview": Output(preview_crosswalk(crosswalk)),
            }
        )
    return outputs.read("crosswalk", CROSSWALK_SCHEMA)


def read_crosswalk(spark: SparkSession, path: str) -> DataFrame:
    """A crosswalk CSV from any source: ``da_id, fsa, weight`` and optionally ``dominant_fsa``.

    The columns may also have their spreadsheet headers. A missing weight is 0. A row without a zone
    is kept only for the dominant zone that it may name.
    """
    column_mapping = {header: column for column, header in SPREADSHEET_HEADERS.items()}
    raw_df = read_csv(spark, path).withColumnsRenamed(column_mapping)
    require_columns(raw_df.columns, ("da_id", "fsa", "weight"), path)
    non_null_columns = (
        ["da_id"] if "dominant_fsa" in raw_df.columns else ["da_id", "fsa"]
    )
    weight = coalesce(finite_or_null(raw_df["weight"].cast("double")), lit(0.0))
    return raw_df.withColumn("weight", weight).dropna(subset=non_null_columns)


def publish_sketches(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Publish per-zone sketches as ``zone_sketches`` and return the written data.

    ``sketches.estimate_coverage`` can then evaluate candidate catchments without the postal lookup.
    """
    sketches = zone_sketches(Tables(spark, input_dir).postal_codes)
    return OutputFolder(spark, output_dir).export(
        "zone_sketches", Output(sketches, "parquet")
    )
