"""Census extract job: export selected variables in wide format, one row per requested area."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from zoneweave.domain import CURRENT_CENSUS, UNIT_LEVEL
from zoneweave.operators import census
from zoneweave.operators.catchments import get_units_in_zones, get_catchment_zones
from zoneweave.settings import REQUESTED_VARIABLES, STUDY_CATCHMENT
from zoneweave.sources.outputs import Output, OutputFolder
from zoneweave.sources.tables import Tables, create_literal_table

INPUTS = ("census_values", "census_catalog")
RESULTS = ("census_extract",)
REPORTS = ()


def load_catchment_areas(tables: Tables, catchment: str = STUDY_CATCHMENT) -> DataFrame:
    """Return the ``geo_id`` of each unit with a postal code in the catchment."""
    zones = get_catchment_zones(tables.catchment_zones, catchment)
    return get_units_in_zones(tables.postal_codes, zones).toDF("geo_id")


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    areas: DataFrame | Sequence[str] | None = None,
    variables: Sequence[str] = REQUESTED_VARIABLES,
    dataset: str = CURRENT_CENSUS,
    level: str = UNIT_LEVEL,
    run_id: str | None = None,
) -> DataFrame:
    """Publish the extract as CSV with descriptive headers; return it with variable-code columns.

    ``areas`` is a list of IDs or a ``geo_id`` DataFrame. Defaults to the study catchment's units.
    """
    tables = Tables(spark, input_dir)
    outputs = OutputFolder(spark, output_dir, run_id)
    tables.check(INPUTS)
    if areas is None:
        areas = load_catchment_areas(tables)
    elif not isinstance(areas, DataFrame):
        areas = create_literal_table(
            spark, [(area,) for area in areas], "geo_id string"
        )
    wide_df = census.extract_variables(
        tables.census_values, areas, variables, dataset, level
    )
    labelled_df = census.with_labelled_headers(wide_df, tables.census_catalog)
    return outputs.export("census_extract", Output(labelled_df)).toDF(*wide_df.columns)
