"""Command-line interface: ``python -m zoneweave COMMAND ...``, locally or via ``spark-submit``."""

import argparse
import json
import logging
import re
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from zoneweave import settings
from zoneweave.domain import CURRENT_CENSUS, DIMENSIONS, UNIT_LEVEL
from zoneweave.plans import (
    census_extract,
    crosswalk,
    disaggregation,
    ingest,
    modelling,
    planning,
    postal_quintiles,
    postal_store,
    reaggregation,
    supplied_files,
)
from zoneweave.queries import discover_queries
from zoneweave.session import build_session
from zoneweave.sources.columns import MissingColumnsError
from zoneweave.sources.csv_files import read_csv
from zoneweave.sources.deliveries import read_files
from zoneweave.sources.outputs import Output, OutputFolder
from zoneweave.sources.tables import Tables
from zoneweave.streaming import population, postal

LIVE_TABLES = {
    "crosswalk": postal.live_crosswalk,
    "code_states": postal.live_code_states,
    "monthly_changes": postal.live_monthly_changes,
    "census": population.live_census,
    "zone_age_sex": population.live_zone_age_sex,
    "unit_projection": population.live_unit_projection,
}
MODELS = {
    "typology": modelling.run_typology,
    "principal_index": modelling.run_principal_index,
    "imputed_quintiles": modelling.run_quintile_imputation,
}
_MAX_PREVIEW_ROWS = 40
_SHEET_HELP = (
    "the sheet to read instead of the usual one: its name, or its position from 0"
)

Arguments = argparse.Namespace


def _parse_sheet_arg(text: str) -> str | int:
    """Parse up to three digits as an index, else as a name, since sheets are named after years."""
    return int(text) if re.fullmatch("[0-9]{1,3}", text) else text


def _show_reports(
    spark: SparkSession, output_dir: str, report_names: Sequence[str]
) -> None:
    for name in report_names:
        print(name)
        read_csv(spark, f"{output_dir}/{name}").show(_MAX_PREVIEW_ROWS, truncate=False)


def _cmd_plan(spark: SparkSession, args: Arguments) -> None:
    """Run all four jobs with a shared output folder, resuming any interrupted run."""
    counts_df = planning.run(spark, args.input_dir, args.output_dir, args.catchment)
    _show_reports(spark, args.output_dir, planning.REPORTS)
    counts_df.show(truncate=False)


def _cmd_crosswalk(spark: SparkSession, args: Arguments) -> None:
    """Publish the weights that split each unit among its postal zones."""
    crosswalk.run(spark, args.input_dir, args.output_dir, args.catchment)
    _show_reports(spark, args.output_dir, crosswalk.REPORTS)


def _cmd_reaggregate(spark: SparkSession, args: Arguments) -> None:
    """Reaggregate index quintiles to zones using three methods and compare the results."""
    weights_df = (
        crosswalk.read_crosswalk(spark, args.crosswalk) if args.crosswalk else None
    )
    reaggregation.run(
        spark, args.input_dir, args.output_dir, weights_df, args.dimension
    )
    _show_reports(spark, args.output_dir, reaggregation.REPORTS)


def _cmd_reaggregate_files(spark: SparkSession, args: Arguments) -> None:
    """Reaggregate quintiles to zones from a folder of index workbooks and two CSV files."""
    paths = args.input_dir, args.population, args.crosswalk, args.output_dir
    supplied_files.run(spark, *paths, args.sheet)
    _show_reports(spark, args.output_dir, ["reports/join_loss"])


def _cmd_grade_codes(spark: SparkSession, args: Arguments) -> None:
    """Publish a lookup from every postal code to its four index quintiles."""
    postal_quintiles.run(spark, args.input_dir, args.output_dir)


def _cmd_disaggregate_files(spark: SparkSession, args: Arguments) -> None:
    """Disaggregate regional projections to the units in the source baseline workbooks."""
    files_df = read_files(spark, args.workbooks, "baseline") if args.workbooks else None
    disaggregation.run_from_workbooks(spark, args.input_dir, args.output_dir, files_df)
    _show_reports(
        spark, args.output_dir, ["rejected/area_baseline", *disaggregation.REPORTS]
    )


def _cmd_disaggregate(spark: SparkSession, args: Arguments) -> None:
    """Disaggregate regional projections to units."""
    options = args.denominator, args.border_units, args.age_aliases
    disaggregation.run(spark, args.input_dir, args.output_dir, *options)
    _show_reports(spark, args.output_dir, disaggregation.REPORTS)


def _cmd_census(spark: SparkSession, args: Arguments) -> None:
    """Extract census variables for a catchment or a list of areas."""
    tables = Tables(spark, args.input_dir)
    areas = args.areas or census_extract.load_catchment_areas(tables, args.catchment)
    census_extract.run(
        spark,
        args.input_dir,
        args.output_dir,
        areas,
        args.variables,
        args.dataset,
        args.level,
    )


def _cmd_audit(spark: SparkSession, args: Arguments) -> None:
    """Quarantine the projection and baseline rows dropped during cleaning."""
    disaggregation.audit_cleaning(spark, args.input_dir, args.output_dir).show(
        truncate=False
    )


def _cmd_sketch(spark: SparkSession, args: Arguments) -> None:
    """Publish per-zone sketches for estimating the size of candidate catchments."""
    crosswalk.publish_sketches(spark, args.input_dir, args.output_dir)


def _cmd_update_postal(spark: SparkSession, args: Arguments) -> None:
    """Apply the change notices to a stored lookup and its crosswalk."""
    changes_df = postal_store.refresh_crosswalk(spark, args.input_dir, args.output_dir)
    changes_df.groupBy("status").count().show()


def _cmd_stream(spark: SparkSession, args: Arguments) -> None:
    """Update a live table once or continuously."""
    tables = Tables(spark, args.input_dir)
    live_table = LIVE_TABLES[args.table](tables, args.output_dir, args.files_per_batch)
    live_table.run(args.every)


def _cmd_model(spark: SparkSession, args: Arguments) -> None:
    """Fit a model over all units, and publish its results and report."""
    MODELS[args.model](spark, args.input_dir, args.output_dir)
    _show_reports(spark, args.output_dir, [f"reports/{args.model}"])


def _cmd_ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest a folder of source workbooks or CSV files into an input table."""
    files_df = read_files(spark, args.input_dir, args.kind)
    ingest.run(files_df, args.kind, args.output_dir, args.sheet, args.strict)
    _show_reports(
        spark, args.output_dir, [f"rejected/{ingest.LAYOUTS_BY_KIND[args.kind].table}"]
    )


def _cmd_query(spark: SparkSession, args: Arguments) -> None:
    """Publish the result of one named query, and show its first rows."""
    result_df = discover_queries()[args.name].run(spark, args.input_dir)
    written_df = OutputFolder(spark, args.output_dir).export(
        args.name, Output(result_df, args.format)
    )
    written_df.show(_MAX_PREVIEW_ROWS)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(
        prog="zoneweave", description="Small-area analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; omit under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Callable[[SparkSession, Arguments], None]
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("input_dir", help="folder of inputs")
        subparser.add_argument("output_dir", help="folder that receives the results")
        subparser.set_defaults(action=handler)
        return subparser.add_argument

    for name, handler in (("plan", _cmd_plan), ("crosswalk", _cmd_crosswalk)):
        add_command(name, handler)("--catchment", default=settings.STUDY_CATCHMENT)

    add_option = add_command("reaggregate", _cmd_reaggregate)
    add_option(
        "--crosswalk", help="a crosswalk CSV to use instead of the postal lookup"
    )
    add_option(
        "--dimension",
        choices=list(DIMENSIONS.values()),
        default=settings.COMPARED_DIMENSION,
    )

    add_option = add_command("disaggregate", _cmd_disaggregate)
    add_option("--denominator", choices=disaggregation.DENOMINATORS, default="control")
    add_option(
        "--border-units",
        type=json.loads,
        help='JSON: {"UNIT": {"REGION": FRACTION, ...}}',
    )
    add_option("--age-aliases", type=json.loads, help='JSON, such as {"90+": "85+"}')

    add_option = add_command("reaggregate-files", _cmd_reaggregate_files)
    add_option("--population", required=True, help="a CSV of DA_UID and 'Sum of Pop'")
    add_option(
        "--crosswalk",
        required=True,
        help="a CSV of DAuid, FSA, Proportion and DominantFSA",
    )
    add_option("--sheet", type=_parse_sheet_arg, help=_SHEET_HELP)

    add_option = add_command("disaggregate-files", _cmd_disaggregate_files)
    add_option(
        "--workbooks",
        help="a folder or pattern to read instead of the source_files table",
    )

    add_option = add_command("census", _cmd_census)
    add_option("--catchment", default=settings.STUDY_CATCHMENT)
    add_option(
        "--areas", nargs="+", help="area ids to use instead of a catchment's units"
    )
    add_option("--variables", nargs="+", default=settings.REQUESTED_VARIABLES)
    add_option("--dataset", default=CURRENT_CENSUS)
    add_option("--level", default=UNIT_LEVEL)

    add_option = add_command("ingest", _cmd_ingest)
    add_option("--kind", choices=list(ingest.LAYOUTS_BY_KIND), required=True)
    add_option("--sheet", type=_parse_sheet_arg, help=_SHEET_HELP)
    add_option("--strict", action="store_true", help="stop if any file cannot be used")

    add_option = add_command("stream", _cmd_stream)
    add_option("--table", choices=list(LIVE_TABLES), required=True)
    add_option(
        "--every",
        help="poll at this interval, such as '5 minutes', instead of stopping",
    )
    add_option("--files-per-batch", type=int)

    add_option = add_command("query", _cmd_query)
    add_option(
        "--name", choices=sorted(discover_queries()), metavar="NAME", required=True
    )
    add_option("--format", choices=["csv", "parquet"], default="csv")

    add_command("model", _cmd_model)("--model", choices=list(MODELS), required=True)
    add_command("grade-codes", _cmd_grade_codes)
    add_command("update-postal", _cmd_update_postal)
    add_command("audit", _cmd_audit)
    add_command("sketch", _cmd_sketch)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name:32} {query.run.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("zoneweave").setLevel(logging.INFO)
    try:
        args.action(build_session(args.master), args)
    except (MissingColumnsError, FileNotFoundError, FileExistsError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
