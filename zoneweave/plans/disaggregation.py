"""Disaggregation job: allocate regional projections to units by year, age band and sex."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from zoneweave.domain import SEXES, STRATUM_COLUMNS
from zoneweave.operators import cleaning
from zoneweave.operators.disaggregation import (
    RegionalProjection,
    count_disaggregated_rows,
    disaggregate,
    projection_rollup,
    with_control_shares,
)
from zoneweave.plans import ingest
from zoneweave.scaling.staging import stage_concurrently
from zoneweave.sources.outputs import Output, OutputFolder
from zoneweave.sources.tables import Tables

INPUTS = ("region_projections", "area_baseline", "region_prefixes", "control_totals")
RESULTS = ("unit_projection",)
REPORTS = ("reports/region_rows", "reports/projection_rollup")
DENOMINATORS = ("control", "baseline")
# About 500 MB of uncompressed CSV, mostly repeated labels. Larger unit projections are gzipped.
MOST_PLAIN_ROWS = 5_000_000


def load_regional_projection(
    tables: Tables, age_aliases: Mapping[str, str] | None = None
) -> RegionalProjection:
    """Load and harmonize the regional projections."""
    harmonized = cleaning.harmonize_projection(
        tables.region_projections, age_aliases=age_aliases
    )
    return RegionalProjection(harmonized, tables.region_prefixes)


def load_prepared_baseline(tables: Tables) -> DataFrame:
    """Load and clean the baseline."""
    return cleaning.prepare_baseline(tables.area_baseline, tables.region_prefixes)


def load_control_shares(tables: Tables) -> DataFrame:
    """Load the cleaned baseline with each row's share of its control total."""
    return with_control_shares(load_prepared_baseline(tables), tables.control_totals)


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    denominator: str = "control",
    border_units: Mapping[str, Mapping[str, float]] | None = None,
    age_aliases: Mapping[str, str] | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Publish the unit projections as CSV with two validation reports, and return the projections.

    ``denominator`` bases shares on regional ``control`` totals, or on the summed ``baseline`` so
    that units sum to their region. ``border_units`` first splits the listed units across regions.
    ``age_aliases`` maps labels such as ``90+`` whose projection rows would otherwise be dropped.
    Unit projections exceeding ``MOST_PLAIN_ROWS`` rows are written as ``.csv.gz`` part files.
    """
    if denominator not in DENOMINATORS:
        raise ValueError(f"{denominator!r} is not one of {', '.join(DENOMINATORS)}.")
    tables = Tables(spark, input_dir)
    outputs = OutputFolder(spark, output_dir, run_id)
    projection = load_regional_projection(tables, age_aliases)
    baseline = load_prepared_baseline(tables)
    if border_units:
        split_baseline = cleaning.split_border_units(baseline, border_units)
        baseline = split_baseline.withColumnRenamed("split_pop", "pop")
    control_totals = tables.control_totals if denominator == "control" else None
    return _publish(outputs, projection, baseline, control_totals)


def run_from_workbooks(
    spark: SparkSession, input_dir: str, output_dir: str, files: DataFrame | None = None
) -> DataFrame:
    """Run the job on the baseline workbooks in ``files``, which defaults to ``source_files``.

    Each row includes its unrounded ``base_pop`` and the source file and sheet row for lineage.
    Invalid files are listed under ``rejected/``.
    """
    tables = Tables(spark, input_dir)
    projection = load_regional_projection(tables)
    control_totals = tables.control_totals
    ingested = ingest.run(
        tables.source_files if files is None else files, "baseline", output_dir
    )
    baseline = cleaning.with_region(
        ingested.filter(col("sex").isin(*SEXES)), projection.prefixes
    )
    return _publish(
        OutputFolder(spark, output_dir),
        projection,
        baseline.drop("region_name").withColumn("base_pop", col("pop")),
        control_totals,
        unit_columns=("file_name", "row_no", "da_id", "base_pop"),
    )


def _publish(
    outputs: OutputFolder,
    projection: RegionalProjection,
    baseline: DataFrame,
    control_totals: DataFrame | None,
    unit_columns: Sequence[str] = ("da_id",),
) -> DataFrame:
    """Publish outputs in two baseline scans: one for the reports' stratum totals, one to write."""
    aggregations = [expr("count(*) AS n_rows"), expr("sum(pop) AS pop")]
    strata, harmonized = stage_concurrently(
        baseline.groupBy(*STRATUM_COLUMNS).agg(*aggregations), projection.harmonized
    )
    projection = projection._replace(harmonized=harmonized).with_staged_groups()
    if control_totals is None:
        control_totals = strata.withColumnRenamed("pop", "control_pop")
    unit_projection = disaggregate(
        projection, with_control_shares(baseline, control_totals), strata, unit_columns
    )
    rollup = projection_rollup(projection, with_control_shares(strata, control_totals))
    should_compress = count_disaggregated_rows(projection, strata) > MOST_PLAIN_ROWS
    outputs.publish(
        {
            "unit_projection": Output(unit_projection, gzipped=should_compress),
            "reports/region_rows": Output(
                cleaning.count_rows_by_region(strata, "sum(n_rows)")
            ),
            "reports/projection_rollup": Output(rollup),
        }
    )
    return outputs.read("unit_projection", unit_projection.schema)


def audit_cleaning(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Quarantine dropped projection and baseline rows and summarize all rows by cleaning status."""
    tables = Tables(spark, input_dir)
    tagged_df = cleaning.tag_cleaning_status(
        tables.region_projections, tables.area_baseline, tables.region_prefixes
    )
    dropped_df = tagged_df.filter(tagged_df["fate"] != cleaning.STATUS_KEPT)
    OutputFolder(spark, output_dir).publish(
        {"quarantine/cleaning": Output(dropped_df, "parquet")}
    )
    return cleaning.summarize_cleaning_status(tagged_df)
