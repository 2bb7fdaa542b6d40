"""Live tables built from census pulls, baseline counts and regional projections."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from zoneweave.domain import BAND_LABELS, SEXES, STRATUM_COLUMNS
from zoneweave.operators import census, cleaning
from zoneweave.operators.crosswalk import build_crosswalk
from zoneweave.operators.disaggregation import sum_shares
from zoneweave.plans.disaggregation import load_control_shares
from zoneweave.scaling.joins import join_lookup
from zoneweave.scaling.staging import (
    create_scratch_folder,
    repartition_for_fan_out,
    stage,
)
from zoneweave.sources.keyed_table import KeyedTable
from zoneweave.sources.tables import Tables
from zoneweave.streaming.live_table import StreamingFlow, LiveTable


def live_census(
    tables: Tables, folder: str, files_per_batch: int | None = None
) -> LiveTable:
    """Track the latest value of each census cell. An older pull never overwrites a newer one."""
    cells_table = KeyedTable(
        tables.spark,
        f"{folder}/cells",
        census.CELL_KEY,
        "dataset string, geo_level string, geo_id string, vector_code string, obs_value double, "
        "pulled_at timestamp_ntz",
    )
    pulls_df = tables.stream("census_values", files_per_batch)
    return LiveTable(
        [StreamingFlow(census.get_latest_pulls(pulls_df), cells_table)],
        cells_table.read,
    )


def live_zone_age_sex(
    tables: Tables, folder: str, files_per_batch: int | None = None
) -> LiveTable:
    """Track zone population by age band and sex, using a crosswalk snapshot taken at startup.

    A stream-static join would scan the full crosswalk in every micro-batch. Instead, each batch is
    aggregated by unit, joined to only those units' weights, and added to the affected zone totals.
    """
    crosswalk_table = _build_keyed_lookup(build_crosswalk(tables.postal_codes), "da_id")
    zones_table = KeyedTable(
        tables.spark,
        f"{folder}/zones",
        ["fsa", "age_group", "sex"],
        "fsa string, age_group string, sex string, population double",
        bucketed=True,
    )

    def compute_updated_totals(batch_df: DataFrame) -> DataFrame:
        increments_df = stage(
            batch_df.groupBy("da_id", "age_group", "sex")
            .agg(expr("sum(pop) AS pop"))
            .join(
                crosswalk_table.rows_for(batch_df.select("da_id").distinct()), "da_id"
            )
            .groupBy(zones_table.key)
            .agg(expr("sum(pop * weight) AS population"))
        )
        combined_df = increments_df.unionByName(zones_table.rows_for(increments_df))
        return combined_df.groupBy(zones_table.key).agg(
            expr("sum(population) AS population")
        )

    baseline_df = cleaning.filter_male_and_female(
        tables.stream("area_baseline", files_per_batch)
    )
    banded_df = baseline_df.filter(col("age_group").isin(*BAND_LABELS))
    return LiveTable(
        [StreamingFlow(banded_df, zones_table, compute_updated_totals)],
        zones_table.read,
    )


def live_unit_projection(
    tables: Tables, folder: str, files_per_batch: int | None = None
) -> LiveTable:
    """Track projected population by unit and year. Projection rows are summed, never replaced.

    State holds one row per year and region. When a row changes, that region's units are recomputed.
    """
    shares_table = _build_keyed_lookup(
        sum_shares(load_control_shares(tables), "da_id"), "region_short"
    )
    regions_df = tables.region_prefixes.select("region_name", "region_short").distinct()
    units_table = KeyedTable(
        tables.spark,
        f"{folder}/units",
        ["proj_year", "da_id", "region_short"],
        "proj_year int, da_id string, region_short string, projected_pop double",
    )
    strata_sql = ", ".join(
        f"struct('{band}' AS age_group, '{sex}' AS sex, "
        f"sum(pop) FILTER (WHERE age_group = '{band}' AND sex = '{sex}') AS regional_pop)"
        for band, sex in product(BAND_LABELS, SEXES)
    )

    def compute_unit_projections(batch_df: DataFrame) -> DataFrame:
        stratum_totals_df = batch_df.selectExpr(
            "proj_year", "region_short", "inline(strata)"
        ).dropna()
        # Repartition by unit before the join to avoid shuffling after the per-year fan-out.
        affected_shares_df = repartition_for_fan_out(
            shares_table.rows_for(batch_df), "da_id"
        )
        return (
            join_lookup(affected_shares_df, stratum_totals_df, STRATUM_COLUMNS)
            .groupBy(units_table.key)
            .agg(expr("sum(regional_pop * share) AS projected_pop"))
        )

    projections_df = cleaning.normalize_projection_rows(
        tables.stream("region_projections", files_per_batch)
    )
    regional_totals_df = (
        projections_df.join(regions_df, "region_name")
        .groupBy("proj_year", "region_short")
        .agg(expr(f"array({strata_sql}) AS strata"))
    )
    return LiveTable(
        [StreamingFlow(regional_totals_df, units_table, compute_unit_projections)],
        units_table.read,
    )


def _build_keyed_lookup(df: DataFrame, key: str) -> KeyedTable:
    """Copy static data to a bucketed scratch table so each batch reads only the keys it needs."""
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "lookup")
    table = KeyedTable(spark, folder, [key], df.schema.toDDL(), bucketed=True)
    table.upsert(df, version=0)
    return table
