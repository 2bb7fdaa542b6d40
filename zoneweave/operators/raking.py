"""Iterative proportional fitting of the baseline to unit totals and regional control totals.

Each fitted cell is its initial count multiplied by a stratum factor and a unit factor. The cells
are pivoted to one row per unit, with an array slot for every stratum of its region. Each iteration
reads those rows in place and exchanges only the stratum factors, so the cells are not reshuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from zoneweave.domain import STRATUM_COLUMNS
from zoneweave.operators.cleaning import drop_incomplete_baseline_rows, with_region
from zoneweave.operators.units import aggregate_unit_population
from zoneweave.scaling.joins import join_lookup
from zoneweave.scaling.staging import IterativeStagingScope, stage


def rake_baseline(
    baseline: DataFrame,
    population: DataFrame,
    control: DataFrame,
    prefixes: DataFrame,
    passes: int = 10,
) -> DataFrame:
    """Rake the baseline and return ``start_pop`` and ``fitted_pop`` per unit, age band and sex.

    Each pass scales every stratum to its control total and then every unit to its population, so
    the result matches the unit totals exactly. A cell is included only if its count, its unit's
    population and its control total are all positive.
    """
    if passes < 1:
        raise ValueError("Raking needs at least one pass.")
    strata = control.filter("control_pop > 0").selectExpr(
        *STRATUM_COLUMNS,
        "control_pop",
        "row_number() OVER (PARTITION BY region_short ORDER BY age_group, sex) - 1 AS slot",
    )
    slots = range(strata.selectExpr("coalesce(max(slot), 0) + 1").first()[0])
    cells = join_lookup(
        with_region(drop_incomplete_baseline_rows(baseline), prefixes),
        strata,
        STRATUM_COLUMNS,
    )
    units = stage(_pivot_to_unit_rows(cells, population, slots))

    stratum_factors = _slot_array_expr(
        "coalesce(try_divide(max(control[{slot}]), sum(start[{slot}] * unit_factor)), 0)",
        slots,
    )
    scaled_total = " + ".join(f"start[{slot}] * factor[{slot}]" for slot in slots)
    fitted = units.withColumn("unit_factor", lit(1.0))
    with IterativeStagingScope() as scope:
        for _ in range(passes):
            factors_by_region = fitted.groupBy("region_short").agg(
                expr(f"{stratum_factors} AS factor")
            )
            fitted = join_lookup(
                units,
                scope.advance(factors_by_region),
                ["region_short"],
                bounded_by=control,
            )
            fitted = fitted.selectExpr("*", f"total / ({scaled_total}) AS unit_factor")

    fitted_cells = (
        fitted.selectExpr("*", "posexplode(start) AS (slot, start_pop)")
        .filter("start_pop > 0")
        .withColumn("fitted_pop", expr("start_pop * factor[slot] * unit_factor"))
    )
    return join_lookup(fitted_cells, strata, ["region_short", "slot"]).select(
        "da_id", "age_group", "sex", "start_pop", "fitted_pop"
    )


def _slot_array_expr(template: str, slots: range) -> str:
    return f"array({', '.join(template.format(slot=slot) for slot in slots)})"


def _pivot_to_unit_rows(
    cells: DataFrame, population: DataFrame, slots: range
) -> DataFrame:
    """Pivot to one row per unit, with its ``total`` and per-slot ``start`` and ``control`` arrays."""
    initial_counts = _slot_array_expr(
        "greatest(sum(pop) FILTER (WHERE slot = {slot}), 0)", slots
    )
    control_totals = _slot_array_expr(
        "max(control_pop) FILTER (WHERE slot = {slot})", slots
    )
    unit_totals = (
        aggregate_unit_population(population)
        .filter("pop > 0")
        .selectExpr("da_id", "pop AS total")
    )
    return (
        cells.groupBy("da_id", "region_short")
        .agg(expr(f"{initial_counts} AS start"), expr(f"{control_totals} AS control"))
        .filter("array_max(start) > 0")
        .join(unit_totals, "da_id")
    )
