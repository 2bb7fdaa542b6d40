"""Integer population projections using the largest remainder method.

A regional total P is allocated among cells of sizes b that sum to B. Each cell gets floor(P * b / B),
and the residual population goes to the cells with the largest remainders, with ties broken by the
smallest unit id.

Sorting every cell for every year would shuffle an entire region into one task. However, cells of
equal size have equal remainders, and there are fewer than sqrt(2B) distinct positive sizes. The
cutoff is therefore computed over distinct sizes, only the cells tied at the cutoff are ranked, and
each cell is then compared with the cutoff within its own partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from zoneweave.operators.cleaning import filter_male_and_female, with_region
from zoneweave.scaling.joins import join_lookup
from zoneweave.scaling.ordering import with_running_totals
from zoneweave.scaling.staging import spread, stage

_STRATUM_KEY = ("region_name", "age_group", "sex")
_PROJECTION_KEY = ("proj_year", *_STRATUM_KEY)


def _exact_division_expr(operator: str) -> str:
    """Build SQL for the integer quotient or remainder of P * b / B, using DECIMAL on overflow."""
    bigint_expr = f"try_multiply(pop, size) {operator} stratum_size"
    decimal_expr = (
        f"CAST(pop AS DECIMAL(19)) * CAST(size AS DECIMAL(19)) {operator} stratum_size"
    )
    return f"coalesce({bigint_expr}, bigint({decimal_expr}))"


_QUOTA_EXPRS = (
    f"{_exact_division_expr('DIV')} AS whole",
    f"{_exact_division_expr('%')} AS remainder",
)


def whole_person_projection(
    harmonized: DataFrame, baseline: DataFrame, prefixes: DataFrame
) -> DataFrame:
    """Allocate integer ``persons`` per year, unit, age band and sex, preserving regional totals.

    Fractional regional totals are rounded first. Fractional cell sizes are scaled by 1e6 and rounded.
    """
    regional_totals = harmonized.filter("pop >= 0").withColumn(
        "pop", expr("bigint(round(pop))")
    )
    size_expr = (
        "bigint(round(pop * 1e6))"
        if dict(baseline.dtypes)["pop"] == "double"
        else "pop"
    )
    cells = stage(
        with_region(filter_male_and_female(baseline), prefixes)
        .groupBy("da_id", "region_short", *_STRATUM_KEY)
        .agg(expr(f"sum({size_expr}) AS size"))
        .filter("size > 0")
    )
    should_round_up = (
        "remainder > 0 AND (remainder > last_remainder "
        "OR remainder = last_remainder AND da_id <= last_unit)"
    )
    return (
        join_lookup(
            spread(cells),
            _compute_remainder_cutoffs(regional_totals, cells),
            _STRATUM_KEY,
            bounded_by=regional_totals,
        )
        .selectExpr("*", *_QUOTA_EXPRS)
        .selectExpr(
            "proj_year",
            "da_id",
            "age_group",
            "sex",
            "region_short",
            f"whole + IF({should_round_up}, 1, 0) AS persons",
        )
    )


def _compute_remainder_cutoffs(
    regional_totals: DataFrame, cells: DataFrame
) -> DataFrame:
    """Return the remainder and unit id of the last cell rounded up for each regional total."""
    tied_cells = join_lookup(
        cells, _find_cutoff_sizes(regional_totals, cells), [*_STRATUM_KEY, "size"]
    )
    return (
        with_running_totals(
            tied_cells.drop("region_short", "size"), _PROJECTION_KEY, ["da_id"], lit(1)
        )
        .filter("running_total = places")
        .selectExpr(
            *_PROJECTION_KEY,
            "pop",
            "stratum_size",
            "remainder AS last_remainder",
            "da_id AS last_unit",
        )
    )


def _find_cutoff_sizes(regional_totals: DataFrame, cells: DataFrame) -> DataFrame:
    """Find the cell sizes at the cutoff and the number of tied cells to round up (``places``)."""
    stratum_key_sql = ", ".join(_STRATUM_KEY)
    projection_key_sql = ", ".join(_PROJECTION_KEY)
    size_counts = (
        cells.groupBy(*_STRATUM_KEY, "size")
        .agg(expr("count(*) AS n_cells"))
        .selectExpr(
            "*",
            f"sum(size * n_cells) OVER (PARTITION BY {stratum_key_sql}) AS stratum_size",
        )
    )
    window_prefix = f"PARTITION BY {projection_key_sql} ORDER BY remainder DESC RANGE BETWEEN UNBOUNDED PRECEDING"
    return (
        join_lookup(size_counts, regional_totals, _STRATUM_KEY)
        .selectExpr("*", *_QUOTA_EXPRS)
        .selectExpr(
            "*",
            # With no residual, every remainder is 0. Clamp to 1 so the filter keeps the total's row.
            f"greatest(pop - sum(whole * n_cells) OVER (PARTITION BY {projection_key_sql}), 1) AS left_over",
            f"coalesce(sum(n_cells) OVER ({window_prefix} AND 1 PRECEDING), 0) AS ahead",
            f"sum(n_cells) OVER ({window_prefix} AND CURRENT ROW) AS ahead_or_level",
        )
        .filter("ahead < left_over AND left_over <= ahead_or_level")
        .selectExpr(
            *_PROJECTION_KEY,
            "size",
            "pop",
            "stratum_size",
            "remainder",
            "left_over - ahead AS places",
        )
    )
