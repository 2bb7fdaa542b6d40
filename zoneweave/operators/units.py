"""Pre-aggregate unit-level tables and unpivot their dimension columns.

The index and population should have one row per unit, but uniqueness is not enforced. Joining them
directly would fan out on duplicate keys; aggregating first and multiplying the *counts* gives the
same totals in linear time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from zoneweave.domain import DIMENSIONS, QUINTILES
from zoneweave.functions.numbers import finite_or_null
from zoneweave.sources.tables import create_literal_table


def aggregate_unit_population(population: DataFrame) -> DataFrame:
    """Return each unit's row count, non-null count and total ``pop`` (null if all are null)."""
    return (
        population.filter("da_id IS NOT NULL")
        .groupBy("da_id")
        .agg(
            expr("count(*) AS pop_rows"),
            expr("count(pop) AS known_rows"),
            expr("sum(pop) AS pop"),
        )
    )


def count_unit_quintiles(index: DataFrame) -> DataFrame:
    """Count ``index_rows`` per unit, dimension and quintile, including null quintiles."""
    return (
        unpivot_dimensions(index.filter("da_id IS NOT NULL"), ["da_id"])
        .groupBy("da_id", "dimension", "quintile")
        .agg(expr("count(*) AS index_rows"))
    )


def get_unambiguous_quintiles(index: DataFrame) -> DataFrame:
    """Return each unit's valid quintile per dimension, or null if missing or conflicting."""

    def build_quintile_expr(dimension: str) -> str:
        agg_suffix = f"({dimension}) FILTER (WHERE {dimension} IN {QUINTILES})"
        return f"IF(min{agg_suffix} = max{agg_suffix}, min{agg_suffix}, NULL) AS {dimension}"

    return index.groupBy("da_id").agg(
        *(expr(build_quintile_expr(d)) for d in DIMENSIONS)
    )


def select_finite_scores(index: DataFrame) -> DataFrame:
    """Select scores aliased by dimension, dropping null IDs and nulling non-finite values."""
    scores = [
        finite_or_null(f"{dimension}_score").alias(dimension)
        for dimension in DIMENSIONS
    ]
    return index.filter("da_id IS NOT NULL").select("da_id", *scores)


def unpivot_dimensions(
    df: DataFrame, id_columns: Sequence[str], value_column: str = "quintile"
) -> DataFrame:
    """Unpivot the dimension columns into ``dimension`` and ``value_column``, preserving nulls."""
    renamed = df.withColumnsRenamed(DIMENSIONS)
    return renamed.unpivot(
        list(id_columns), list(DIMENSIONS.values()), "dimension", value_column
    )


def create_dimensions_df(spark: SparkSession) -> DataFrame:
    """Create one row per ``dimension`` so reports can include dimensions with no data."""
    return create_literal_table(
        spark, [(name,) for name in DIMENSIONS.values()], "dimension string"
    )
