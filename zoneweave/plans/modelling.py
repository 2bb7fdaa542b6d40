"""Jobs that fit a model over all units and publish its results with a report on the fit."""

from pyspark.sql import DataFrame, SparkSession

from zoneweave.models import imputation, typology
from zoneweave.models.principal_index import principal_index
from zoneweave.settings import MARGINALIZATION_RATES
from zoneweave.sources.outputs import Output, OutputFolder
from zoneweave.sources.tables import Tables


def _publish(
    output_dir: str, name: str, result: DataFrame, report: DataFrame
) -> DataFrame:
    outputs = OutputFolder(result.sparkSession, output_dir)
    outputs.publish(
        {name: Output(result, "parquet"), f"reports/{name}": Output(report)}
    )
    return outputs.read(name, result.schema, "parquet")


def run_typology(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Publish each unit's neighbourhood cluster, and report cluster sizes and mean scores."""
    assignments = typology.assign_clusters(Tables(spark, input_dir).area_index)
    unit_clusters = assignments.select("da_id", "cluster_id", "distance_sq")
    return _publish(
        output_dir, "typology", unit_clusters, typology.summarize_clusters(assignments)
    )


def run_principal_index(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Publish the census-based score, and report its loadings and explained variance."""
    fitted = principal_index(
        Tables(spark, input_dir).census_values, MARGINALIZATION_RATES
    )
    return _publish(output_dir, "principal_index", fitted.scores, fitted.loadings)


def run_quintile_imputation(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Publish predicted quintiles, and report each dimension's error on the held-out units."""
    tables = Tables(spark, input_dir)
    predictions = imputation.impute_quintiles(
        tables.census_values, tables.census_catalog, tables.area_index
    )
    errors = imputation.compute_imputation_error(predictions)
    return _publish(output_dir, "imputed_quintiles", predictions, errors)
