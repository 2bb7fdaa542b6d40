"""Normalize the regional projections and the unit baseline to common strata."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, when

from zoneweave.domain import (
    AGE_BANDS,
    BAND_LABELS,
    PROJECTION_SEX_ALIASES,
    SEXES,
    AgeBand,
)
from zoneweave.functions.ids import region_prefix
from zoneweave.functions.labels import bucket_ages, recode
from zoneweave.scaling.joins import join_lookup
from zoneweave.sources.columns import require_columns
from zoneweave.sources.tables import create_literal_table

PROJECTION_KEY = ("proj_year", "region_name", "age_group", "sex")
PROJECTION_COLUMNS = (*PROJECTION_KEY, "pop")
BASELINE_COLUMNS = ("da_id", "age_group", "sex", "pop")
STATUS_KEPT = "kept"


def harmonize_projection(
    projections: DataFrame,
    bands: Sequence[AgeBand] = AGE_BANDS,
    age_aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Sum the output of ``normalize_projection_rows`` by year, region, age band and sex."""
    normalized = normalize_projection_rows(projections, bands, age_aliases)
    return normalized.groupBy(*PROJECTION_KEY).agg(expr("sum(pop) AS pop"))


def normalize_projection_rows(
    projections: DataFrame,
    bands: Sequence[AgeBand] = AGE_BANDS,
    age_aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Normalize age and sex labels, keeping complete rows with a valid age band and sex M or F.

    Single-year ages are bucketed into bands and W is recoded to F. Rows with other age labels are
    dropped unless the label matches a band or ``age_aliases`` maps it to one, as in
    ``{"90+": "85+"}``. If the input has both a band and its single-year ages, both are counted.
    """
    require_columns(projections.columns, PROJECTION_COLUMNS, "The projection table")
    age_group = bucket_ages(recode(col("age_group"), age_aliases or {}), bands)
    return (
        projections.dropna(subset=PROJECTION_COLUMNS)
        .withColumns(
            {"sex": recode(col("sex"), PROJECTION_SEX_ALIASES), "age_group": age_group}
        )
        .filter(
            col("sex").isin(*SEXES) & col("age_group").isin([b.label for b in bands])
        )
    )


def drop_incomplete_baseline_rows(baseline: DataFrame) -> DataFrame:
    """Select the required baseline columns and drop rows with missing values."""
    require_columns(baseline.columns, BASELINE_COLUMNS, "The baseline table")
    return baseline.select(*BASELINE_COLUMNS).dropna()


def filter_male_and_female(baseline: DataFrame) -> DataFrame:
    """Keep complete baseline rows with sex M or F. Drop totals (T) and other codes, including W."""
    return drop_incomplete_baseline_rows(baseline).filter(col("sex").isin(*SEXES))


def with_region(units: DataFrame, prefixes: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``region_short`` and ``region_name`` by id prefix. A left join retains out-of-scope units."""
    regions = prefixes.select("id_prefix", "region_short", "region_name")
    units_with_prefix = units.withColumn("id_prefix", region_prefix("da_id"))
    return join_lookup(units_with_prefix, regions, ["id_prefix"], how).drop("id_prefix")


def prepare_baseline(baseline: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return complete male and female rows of in-scope units with their region, for all ages."""
    return with_region(filter_male_and_female(baseline), prefixes).select(
        "da_id", "region_short", "age_group", "sex", "pop"
    )


def split_border_units(
    prepared_baseline: DataFrame, border_units: Mapping[str, Mapping[str, float]]
) -> DataFrame:
    """Allocate each border unit's population to regions by fixed fractions, as ``split_pop``."""
    for unit, fractions in border_units.items():
        if abs(sum(fractions.values()) - 1) > 1e-9:
            raise ValueError(f"The fractions of border unit {unit} do not add up to 1.")
    splits = create_literal_table(
        prepared_baseline.sparkSession,
        [
            (unit, *share)
            for unit, shares in border_units.items()
            for share in shares.items()
        ],
        "da_id string, border_region string, fraction double",
    )
    return join_lookup(prepared_baseline, splits, ["da_id"], "left").selectExpr(
        "da_id",
        "coalesce(border_region, region_short) AS region_short",
        "age_group",
        "sex",
        "coalesce(fraction, 1) AS fraction",
        "pop * coalesce(fraction, 1) AS split_pop",
    )


def count_rows_by_region(
    prepared_baseline: DataFrame, count_expr: str = "count(*)"
) -> DataFrame:
    """Rank in-scope regions by their prepared baseline row count, computed with ``count_expr``."""
    return (
        prepared_baseline.groupBy("region_short")
        .agg(expr(f"{count_expr} AS n_rows"))
        .selectExpr(
            "*", "row_number() OVER (ORDER BY n_rows DESC, region_short) AS place"
        )
    )


def tag_cleaning_status(
    projections: DataFrame, baseline: DataFrame, prefixes: DataFrame
) -> DataFrame:
    """Union both tables and set each row's ``fate`` to ``kept`` or its first rejection reason."""
    regions = prefixes.select("region_name", "region_short").dropDuplicates(
        ["region_name"]
    )
    projection_status = _cleaning_status_column(
        PROJECTION_COLUMNS,
        sex=recode(col("sex"), PROJECTION_SEX_ALIASES),
        age_group=bucket_ages(col("age_group")),
    )
    tagged_projections = join_lookup(
        projections, regions, ["region_name"], "left"
    ).select(
        lit("region_projections").alias("table_name"),
        projection_status,
        *PROJECTION_COLUMNS,
    )
    baseline_status = _cleaning_status_column(
        BASELINE_COLUMNS, sex=col("sex"), age_group=col("age_group")
    )
    tagged_baseline = with_region(baseline, prefixes, "left").select(
        lit("area_baseline").alias("table_name"), baseline_status, *BASELINE_COLUMNS
    )
    return tagged_projections.unionByName(tagged_baseline, allowMissingColumns=True)


def _cleaning_status_column(
    required_columns: Sequence[str], sex: Column, age_group: Column
) -> Column:
    return (
        when(reduce(or_, map(isnull, required_columns)), "incomplete")
        .when(~sex.isin(*SEXES), "sex")
        .when(~age_group.isin(*BAND_LABELS), "age")
        .when(isnull("region_short"), "region")
        .otherwise(STATUS_KEPT)
        .alias("fate")
    )


def summarize_cleaning_status(tagged_rows: DataFrame) -> DataFrame:
    """Count rows and sum population by table and cleaning status."""
    return tagged_rows.groupBy("table_name", "fate").agg(
        expr("count(*) AS n_rows"), expr("coalesce(sum(pop), 0) AS pop")
    )
