"""Re-aggregation job that reads user-supplied files instead of the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif, trim

from zoneweave.functions.numbers import finite_or_null
from zoneweave.operators import quality, reaggregation
from zoneweave.plans import ingest
from zoneweave.plans.crosswalk import read_crosswalk
from zoneweave.plans.reaggregation import build_method_outputs
from zoneweave.scaling.staging import stage, stage_concurrently
from zoneweave.sources.columns import require_columns
from zoneweave.sources.csv_files import read_csv
from zoneweave.sources.deliveries import read_files, require_non_empty_files
from zoneweave.sources.outputs import Output, OutputFolder


def run(
    spark: SparkSession,
    index_path: str,
    population_path: str,
    crosswalk_path: str,
    output_dir: str,
    sheet: str | int | None = None,
) -> DataFrame:
    """Publish all three methods' outputs from index workbooks, a population CSV and a crosswalk CSV.

    Weights and dominant zones are used as supplied, and population values may be fractional. An empty
    or invalid file fails the job before any output is written. Returns the three methods in one
    long-format DataFrame, where ``unassigned_pairs`` counts the joined index and population rows that
    have no dominant zone.
    """
    for path in (population_path, crosswalk_path):
        require_non_empty_files(spark, path)
    index = ingest.read_strict(read_files(spark, index_path, "index"), "index", sheet)
    population = _read_population(spark, population_path)
    crosswalk = read_crosswalk(spark, crosswalk_path)
    require_columns(crosswalk.columns, ["dominant_fsa"], crosswalk_path)

    zone_aggregates, join_loss = stage_concurrently(
        reaggregation.compute_zone_aggregates(index, population, crosswalk),
        quality.join_loss(quality.build_merge_stats(index, population, crosswalk)),
    )
    outputs = {
        **build_method_outputs(zone_aggregates),
        "reports/join_loss": Output(join_loss),
    }
    OutputFolder(spark, output_dir).publish(outputs)
    unassigned_count = lit(join_loss.first().missing_zone).cast("long")
    return reaggregation.stack_method_distributions(zone_aggregates).withColumn(
        "unassigned_pairs", unassigned_count
    )


def _read_population(spark: SparkSession, path: str) -> DataFrame:
    raw_df = read_csv(spark, path)
    unit_col, population_col = ingest.LAYOUTS_BY_KIND["population"].fields
    require_columns(raw_df.columns, (unit_col, population_col), path)
    population = finite_or_null(
        nullif(trim(raw_df[population_col]), lit("")).cast("double")
    )
    return stage(
        raw_df.select(raw_df[unit_col].alias("da_id"), population.alias("pop"))
    )
