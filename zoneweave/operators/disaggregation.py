"""Disaggregate regional population projections to units using fixed base-year shares.

    projected(unit, year, stratum) = regional(year, stratum) * share(unit, stratum)

The result is linear in the shares. Sums over units can therefore pre-aggregate the shares before
joining the projection years, which avoids materializing the full unit-by-year table.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from zoneweave.domain import STRATUM_COLUMNS
from zoneweave.operators.cleaning import PROJECTION_KEY
from zoneweave.scaling.joins import join_lookup, with_group_total
from zoneweave.scaling.staging import spread, stage


class RegionalProjection(NamedTuple):
    """The output of ``harmonize_projection`` and the lookup table for its region names."""

    harmonized: DataFrame
    prefixes: DataFrame

    def groups(self) -> DataFrame:
        """Return ``regional_pop`` per year and stratum. Unknown regions have a null ``region_short``."""
        if "regional_pop" in self.harmonized.columns:
            return self.harmonized
        regions = self.prefixes.select("region_name", "region_short").distinct()
        regional_totals = self.harmonized.withColumnRenamed("pop", "regional_pop")
        return join_lookup(
            regional_totals, regions, ["region_name"], "left", bounded_by=self.prefixes
        )

    def with_staged_groups(self) -> "RegionalProjection":
        """Return a copy with the result of ``groups`` staged in ``harmonized`` for reuse."""
        return self._replace(harmonized=stage(self.groups()))

    def in_years(self, *years: int) -> "RegionalProjection":
        return self._replace(
            harmonized=self.harmonized.filter(col("proj_year").isin(*years))
        )

    def apply_to(self, shares: DataFrame) -> DataFrame:
        """Join ``shares`` to every projection year by stratum and add ``projected_pop``.

        The stratum key is low-cardinality and skewed, so a lookup join avoids shuffling ``shares``.
        """
        yearly_shares = join_lookup(
            shares, self.groups(), STRATUM_COLUMNS, bounded_by=self.harmonized
        )
        return yearly_shares.withColumn("projected_pop", expr("regional_pop * share"))


def with_control_total(
    prepared_baseline: DataFrame, control_totals: DataFrame
) -> DataFrame:
    """Add ``control_pop``, the census total for the row's stratum, or null if it is missing."""
    return join_lookup(
        prepared_baseline,
        control_totals.select(*STRATUM_COLUMNS, "control_pop"),
        STRATUM_COLUMNS,
        "left",
    )


def with_baseline_total(prepared_baseline: DataFrame) -> DataFrame:
    """Add ``baseline_region_pop``, the total baseline population of the row's stratum."""
    return with_group_total(
        prepared_baseline, STRATUM_COLUMNS, "pop", "baseline_region_pop"
    )


def with_control_shares(
    prepared_baseline: DataFrame, control_totals: DataFrame
) -> DataFrame:
    """Add each row's ``share`` of its stratum's control total, or null if the total is missing or 0.

    The baseline units cover only part of a region, so these shares may not sum to 1.
    """
    return with_control_total(prepared_baseline, control_totals).withColumn(
        "share", expr("try_divide(pop, control_pop)")
    )


def with_baseline_shares(prepared_baseline: DataFrame) -> DataFrame:
    """Add each row's ``share`` of its stratum's baseline total. Shares sum to 1 per stratum."""
    return with_baseline_total(prepared_baseline).withColumn(
        "share", expr("try_divide(pop, baseline_region_pop)")
    )


def sum_shares(shares: DataFrame, *keys: str, weight: str = "1") -> DataFrame:
    """Sum non-null ``share`` values, multiplied by ``weight``, per stratum and ``keys``."""
    return (
        shares.filter("share IS NOT NULL")
        .groupBy(*keys, *STRATUM_COLUMNS)
        .agg(expr(f"sum(share * {weight}) AS share"))
    )


def disaggregate(
    projection: RegionalProjection,
    shares: DataFrame,
    strata: DataFrame | None = None,
    unit_columns: Sequence[str] = ("da_id",),
) -> DataFrame:
    """Project each baseline row for every year, keeping ``unit_columns``, without rounding or rescaling.

    A regional total with no matching units appears once with a null unit, so it is not silently
    dropped. Pass the distinct ``strata`` in ``shares`` to avoid an extra scan.
    """
    if strata is None:
        strata = shares.select(*STRATUM_COLUMNS).distinct()
    unmatched_totals = projection.groups().join(strata, list(STRATUM_COLUMNS), "anti")
    regional_columns = [*PROJECTION_KEY, "regional_pop", "region_short"]
    return (
        projection.apply_to(
            spread(shares.select(*unit_columns, *STRATUM_COLUMNS, "share"))
        )
        .unionByName(unmatched_totals, allowMissingColumns=True)
        .select(*regional_columns, *unit_columns, "share", "projected_pop")
    )


def count_disaggregated_rows(projection: RegionalProjection, strata: DataFrame) -> int:
    """Compute the output row count of ``disaggregate`` from each stratum's baseline ``n_rows``."""
    groups = projection.groups().join(strata, list(STRATUM_COLUMNS), "left")
    return groups.selectExpr("sum(coalesce(n_rows, 1))").first()[0] or 0


def projection_rollup(projection: RegionalProjection, shares: DataFrame) -> DataFrame:
    """Return each regional total with the sum of its unit projections and the fraction they cover."""
    return (
        projection.groups()
        .join(sum_shares(shares), list(STRATUM_COLUMNS), "left")
        .selectExpr(
            *PROJECTION_KEY,
            "regional_pop",
            "coalesce(regional_pop * share, 0) AS projected_total",
        )
        .selectExpr(
            "*", "try_divide(projected_total, regional_pop) AS covered_fraction"
        )
    )
