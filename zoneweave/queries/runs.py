"""Query for the end-to-end planning pipeline."""

from pyspark.sql import DataFrame, SparkSession

from zoneweave.plans import planning
from zoneweave.queries import census, crosswalk, projection, reaggregation
from zoneweave.scaling.staging import create_scratch_folder


def planning_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four jobs and return the row count for each of the seven published outputs."""
    return planning.run(spark, data_dir, create_scratch_folder(spark, "planning"))


PLANNING_RUN_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS output_name, count(*) AS n_rows FROM ({sql})"
    for name, sql in {
        "crosswalk": crosswalk.CROSSWALK_JOB_SQL,
        "method_a1": reaggregation.UNIT_COUNT_DISTRIBUTION_SQL,
        "method_a2": reaggregation.DOMINANT_POP_DISTRIBUTION_SQL,
        "method_a3": reaggregation.PROPORTIONAL_DISTRIBUTION_SQL,
        "comparison": reaggregation.REAGGREGATION_JOB_SQL,
        "unit_projection": projection.DISAGGREGATION_JOB_SQL,
        "census_extract": census.CENSUS_EXTRACT_JOB_SQL,
    }.items()
)
