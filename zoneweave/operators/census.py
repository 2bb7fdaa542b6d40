"""Queries on the census store, which holds one row per area, variable and pull.

A cell's current value comes from its latest pull. If that pull suppressed the value, the cell is
null: there is no fallback to an earlier pull.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    map_from_arrays,
)

from zoneweave.domain import CURRENT_CENSUS, UNIT_LEVEL
from zoneweave.functions.numbers import finite_or_null
from zoneweave.scaling.joins import can_broadcast, join_lookup
from zoneweave.scaling.staging import stage

CELL_KEY = ("dataset", "geo_level", "geo_id", "vector_code")


def get_latest_pulls(
    census: DataFrame, key_columns: Sequence[str] = CELL_KEY
) -> DataFrame:
    """Return each cell's latest ``pulled_at`` and that pull's value, or null if it is not finite."""
    return census.groupBy(*key_columns).agg(
        finite_or_null(expr("max_by(obs_value, pulled_at)")).alias("obs_value"),
        expr("max(pulled_at) AS pulled_at"),
    )


def get_current_cells(
    census: DataFrame, dataset: str = CURRENT_CENSUS, level: str = UNIT_LEVEL
) -> DataFrame:
    """Return ``geo_id, vector_code, obs_value`` for a dataset and level, including suppressed cells."""
    filtered_census = census.filter(
        (col("dataset") == dataset) & (col("geo_level") == level)
    )
    return get_latest_pulls(filtered_census, ["geo_id", "vector_code"]).drop(
        "pulled_at"
    )


def unit_values(
    census: DataFrame,
    variables: Sequence[str] | None = None,
    dataset: str = CURRENT_CENSUS,
) -> DataFrame:
    """Return ``da_id, vector_code, value`` for non-null unit-level cells."""
    if variables is not None:
        census = census.filter(col("vector_code").isin(*variables))
    return (
        get_current_cells(census, dataset)
        .filter("obs_value IS NOT NULL")
        .selectExpr("geo_id AS da_id", "vector_code", "obs_value AS value")
    )


def _get_requested_cells(
    census: DataFrame,
    areas: DataFrame,
    variables: Sequence[str],
    dataset: str,
    level: str,
) -> DataFrame:
    filtered_census = census.filter(col("vector_code").isin(*variables))
    if not can_broadcast(areas):
        areas = stage(areas)
    # Broadcast a small area list to filter the scan. Join a large one after deduplicating pulls.
    if can_broadcast(areas):
        return get_current_cells(
            filtered_census.join(broadcast(areas), "geo_id", "semi"), dataset, level
        )
    return get_current_cells(filtered_census, dataset, level).join(
        areas, "geo_id", "semi"
    )


def _deduplicate_areas(areas: DataFrame) -> DataFrame:
    return areas.select("geo_id").dropna().distinct()


def extract_variables(
    census: DataFrame,
    areas: DataFrame,
    variables: Sequence[str],
    dataset: str = CURRENT_CENSUS,
    level: str = UNIT_LEVEL,
) -> DataFrame:
    """Pivot to one row per requested area (``geo_id``) that has data, with a column per variable.

    Areas and variables are deduplicated. An unknown variable produces a null column.
    """
    codes = list(dict.fromkeys(variables))
    cells = _get_requested_cells(
        census, _deduplicate_areas(areas), codes, dataset, level
    )
    return cells.groupBy("geo_id").pivot("vector_code", codes).agg(F.max("obs_value"))


def _variable_name_column() -> Column:
    return concat_ws(": ", "vector_code", "vector_label").alias("variable_name")


def with_labels(cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``variable_name`` as ``code: description``, or just the code if there is no label."""
    labels = catalog.select("vector_code", "vector_label")
    return join_lookup(cells, labels, ["vector_code"], "left").select(
        "geo_id", "vector_code", _variable_name_column(), "obs_value"
    )


def with_labelled_headers(wide_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rename the variable columns of an extract to ``code: description``."""
    # Codes are unique in the catalog, so this collects at most one row per column.
    catalog_entries = catalog.filter(col("vector_code").isin(wide_df.columns[1:]))
    names_by_code = dict(
        catalog_entries.select("vector_code", _variable_name_column()).collect()
    )
    return wide_df.toDF(
        *(names_by_code.get(column, column) for column in wide_df.columns)
    )


def audit_request(
    census: DataFrame,
    catalog: DataFrame,
    areas: DataFrame,
    variables: Sequence[str],
    dataset: str = CURRENT_CENSUS,
    level: str = UNIT_LEVEL,
) -> DataFrame:
    """Report each requested variable's request count, presence in the catalog and area coverage."""
    areas = stage(_deduplicate_areas(areas))
    request_counts = Counter(variables)
    request_map = map_from_arrays(
        lit(list(request_counts)), lit(list(request_counts.values()))
    )
    requested_variables = areas.selectExpr("count(*) AS n_areas").select(
        "n_areas", explode(request_map).alias("vector_code", "times_requested")
    )
    cell_counts = (
        _get_requested_cells(census, areas, list(request_counts), dataset, level)
        .groupBy("vector_code")
        .agg(expr("count(*) AS n_found"), expr("count(obs_value) AS n_valued"))
    )
    return (
        requested_variables.join(cell_counts, "vector_code", "left")
        .join(
            catalog.selectExpr("vector_code", "true AS in_catalog"),
            "vector_code",
            "left",
        )
        .fillna({"n_found": 0, "n_valued": 0, "in_catalog": False})
        .selectExpr(
            "vector_code",
            "times_requested",
            "in_catalog",
            "n_valued AS areas_with_value",
            "n_found - n_valued AS areas_withheld",
            "n_areas - n_found AS areas_absent",
        )
    )
