"""Re-aggregation job: compute and validate per-zone quintile distributions using three methods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from zoneweave.domain import DIMENSIONS
from zoneweave.operators import quality, reaggregation
from zoneweave.operators.crosswalk import build_crosswalk
from zoneweave.scaling.staging import stage, stage_concurrently
from zoneweave.settings import COMPARED_DIMENSION
from zoneweave.sources.outputs import Output, OutputFolder
from zoneweave.sources.tables import Tables

INPUTS = ("area_index", "area_population")

_METHODS = {
    "method_a1": reaggregation.compute_unit_count_distribution,
    "method_a2": reaggregation.compute_dominant_pop_distribution,
    "method_a3": reaggregation.proportional_distribution,
}
_MERGE_CHECKS = {
    "reports/join_loss": quality.join_loss,
    "reports/merged_population": quality.reconcile_totals,
    "reports/allocated_population": quality.allocation_conservation,
}
_ZONE_CHECKS = {
    "reports/quintile_frequencies": quality.quintile_frequencies,
    "reports/count_check": quality.reconcile_counts,
    "reports/percent_sum_check": quality.percent_sum_check,
    "reports/analysis_summary": quality.analysis_summary,
}
RESULTS = (*_METHODS, "comparison")
REPORTS = ("reports/input_profile", *_MERGE_CHECKS, *_ZONE_CHECKS)

_COMPARISON_SCHEMA = ", ".join(
    ["fsa string", *(f"{column} double" for column in reaggregation.COMPARISON_COLUMNS)]
)


def load_unit_inputs(tables: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the index, the population and a crosswalk built from the postal lookup."""
    return (
        tables.area_index,
        tables.area_population,
        build_crosswalk(tables.postal_codes),
    )


def load_zone_aggregates(tables: Tables) -> DataFrame:
    """Compute the zone aggregates for all three methods from the input tables."""
    return reaggregation.compute_zone_aggregates(*load_unit_inputs(tables))


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    crosswalk: DataFrame | None = None,
    dimension: str = COMPARED_DIMENSION,
    run_id: str | None = None,
) -> DataFrame:
    """Publish the distributions and quality reports; return one dimension's written comparison.

    Each method's distribution is written as CSV, partitioned by dimension. If ``crosswalk`` is
    omitted, it is built from the postal lookup.
    """
    if dimension not in DIMENSIONS.values():
        raise ValueError(
            f"{dimension!r} is not one of {', '.join(DIMENSIONS.values())}."
        )
    tables = Tables(spark, input_dir)
    outputs = OutputFolder(spark, output_dir, run_id)
    tables.check(INPUTS)
    if not outputs.has_finished(RESULTS + REPORTS):
        if crosswalk is None:
            crosswalk = stage(build_crosswalk(tables.postal_codes))
        outputs.publish(
            _build_analysis_outputs(
                tables.area_index, tables.area_population, crosswalk, dimension
            )
        )
    return outputs.read("comparison", _COMPARISON_SCHEMA)


def build_method_outputs(aggregates: DataFrame) -> dict[str, Output]:
    """Build a CSV output for each method's distribution, partitioned by dimension."""
    return {
        name: Output(method(aggregates), partition_by=["dimension"])
        for name, method in _METHODS.items()
    }


def _build_analysis_outputs(
    index: DataFrame, population: DataFrame, crosswalk: DataFrame, dimension: str
) -> dict[str, Output]:
    aggregates, merge_stats = stage_concurrently(
        reaggregation.compute_zone_aggregates(index, population, crosswalk),
        quality.build_merge_stats(index, population, crosswalk),
    )
    comparison = reaggregation.compare_methods(
        aggregates.filter(col("dimension") == dimension)
    )
    profile = quality.profile_columns(
        {"area_index": index, "area_population": population, "crosswalk": crosswalk}
    )
    return {
        "reports/input_profile": Output(profile),
        "comparison": Output(comparison.drop("dimension"), order_by=["fsa"]),
        **build_method_outputs(aggregates),
        **{name: Output(check(aggregates)) for name, check in _ZONE_CHECKS.items()},
        **{name: Output(check(merge_stats)) for name, check in _MERGE_CHECKS.items()},
    }
