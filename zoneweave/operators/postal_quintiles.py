"""Assign index quintiles to postal codes from their unit, falling back to their zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from zoneweave.domain import DIMENSIONS, QUINTILES
from zoneweave.operators.units import get_unambiguous_quintiles
from zoneweave.scaling.joins import join_lookup

# Round populations before comparing so that summation order does not affect ties.
_DECIMALS = 6


def assign_postal_quintiles(
    postal: DataFrame, index: DataFrame, tallies: DataFrame
) -> DataFrame:
    """Return each code's quintile per dimension and its source: ``unit``, ``zone`` or ``none``."""
    codes = postal.select("postal_code", "fsa", "da_id")
    with_unit_quintiles = join_lookup(
        codes, get_unambiguous_quintiles(index), ["da_id"], "left"
    )
    quintile_exprs = []
    for name in DIMENSIONS:
        source = f"nvl2({name}, 'unit', nvl2(zone_{name}, 'zone', 'none'))"
        quintile_exprs += [
            f"coalesce({name}, zone_{name}) AS {name}",
            f"{source} AS {name}_source",
        ]
    with_zone_quintiles = join_lookup(
        with_unit_quintiles, _get_modal_quintiles(tallies), ["fsa"], "left"
    )
    return with_zone_quintiles.selectExpr(*codes.columns, *quintile_exprs)


def _get_modal_quintiles(tallies: DataFrame) -> DataFrame:
    """Return the quintile with the largest allocated population per zone and dimension.

    Ties go to the lowest quintile.
    """
    mode_exprs = [
        expr(
            f"min_by(quintile, struct(-people, quintile)) FILTER (WHERE dimension = '{label}') "
            f"AS zone_{name}"
        )
        for name, label in DIMENSIONS.items()
    ]
    return (
        tallies.withColumn("people", F.round("allocated_population", _DECIMALS))
        .filter(f"people > 0 AND quintile IN {QUINTILES}")
        .groupBy("fsa")
        .agg(*mode_exprs)
    )
