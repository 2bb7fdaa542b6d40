"""Resumable planning pipeline that runs all four jobs with a shared output directory."""

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from zoneweave import __version__
from zoneweave.operators.catchments import get_units_in_zones, get_catchment_zones
from zoneweave.plans import census_extract, crosswalk, disaggregation, reaggregation
from zoneweave.scaling.staging import run_concurrently
from zoneweave.settings import COMPARED_DIMENSION, REQUESTED_VARIABLES, STUDY_CATCHMENT
from zoneweave.sources.outputs import OutputFolder
from zoneweave.sources.tables import Tables, create_literal_table

_JOBS = (crosswalk, reaggregation, disaggregation, census_extract)
INPUTS = tuple(name for job in _JOBS for name in job.INPUTS)
RESULTS = tuple(name for job in _JOBS for name in job.RESULTS)
REPORTS = tuple(name for job in _JOBS for name in job.REPORTS)


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    catchment: str = STUDY_CATCHMENT,
) -> DataFrame:
    """Publish the seven results and their reports, and return each result's row count.

    Rerunning with the same inputs reuses completed outputs and writes the rest. If an input or
    setting has changed, all outputs are recomputed. Large unit projections are gzipped,
    as in ``disaggregation.run``.
    """
    tables = Tables(spark, input_dir)
    tables.check(INPUTS)
    run_id = _compute_run_id(tables, catchment)
    job_kwargs = {
        "spark": spark,
        "input_dir": input_dir,
        "output_dir": output_dir,
        "run_id": run_id,
    }
    outputs = OutputFolder(spark, output_dir, run_id)
    pending = {name for name in RESULTS if not outputs.has_finished([name])}

    def run_crosswalk_and_downstream_jobs() -> None:
        crosswalk_df = crosswalk.run(**job_kwargs, catchment=catchment)
        areas = get_units_in_zones(
            crosswalk_df, get_catchment_zones(tables.catchment_zones, catchment)
        ).toDF("geo_id")
        downstream_jobs = [
            partial(reaggregation.run, **job_kwargs, crosswalk=crosswalk_df),
            partial(census_extract.run, **job_kwargs, areas=areas),
        ]
        run_concurrently(spark, downstream_jobs)

    run_concurrently(
        spark,
        [run_crosswalk_and_downstream_jobs, partial(disaggregation.run, **job_kwargs)],
    )

    row_counts = run_concurrently(
        spark,
        [
            partial(outputs.count_rows, name, just_written=name in pending)
            for name in RESULTS
        ],
    )
    return create_literal_table(
        spark, zip(RESULTS, row_counts), "output_name string, n_rows bigint"
    )


def _compute_run_id(tables: Tables, catchment: str) -> str:
    """Hash the current input fingerprint and settings into a deterministic run ID."""
    fingerprint = tables.fingerprint(INPUTS)
    settings = (__version__, catchment, COMPARED_DIMENSION, REQUESTED_VARIABLES)
    return hashlib.sha256(repr((fingerprint, settings)).encode()).hexdigest()[:16]
