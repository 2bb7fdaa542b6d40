"""A marginalization score computed as the first principal component of a set of census rates."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneweave.models.standardize import z_scores
from zoneweave.operators.census import unit_values
from zoneweave.scaling.staging import stage
from zoneweave.sources.tables import create_literal_table


class PrincipalIndex(NamedTuple):
    """PCA result: ``scores`` has columns ``da_id, score``; ``loadings`` has one row per rate."""

    scores: DataFrame
    loadings: DataFrame


def principal_index(census: DataFrame, rates: Mapping[str, str]) -> PrincipalIndex:
    """Score each unit that has all ``rates``, given as numerator code -> denominator code.

    Rates are standardized, and the component's sign is chosen so its loadings have a positive sum.
    """
    units = stage(_pivot_unit_rates(census, rates))
    standardized = units.withColumn("z", z_scores(units, "rates", len(rates)))

    eigenvalues, eigenvectors = np.linalg.eigh(
        _compute_gram_matrix(standardized, len(rates))
    )
    loadings = eigenvectors[:, -1] * (1 if eigenvectors[:, -1].sum() >= 0 else -1)
    variance_explained = (
        float(eigenvalues[-1] / eigenvalues.sum()) if eigenvalues.any() else None
    )

    score_expr = " + ".join(
        f"z[{i}] * {loading:.17e}" for i, loading in enumerate(loadings)
    )
    return PrincipalIndex(
        scores=standardized.selectExpr("da_id", f"{score_expr} AS score"),
        loadings=create_literal_table(
            census.sparkSession,
            [
                (*rate, float(loading), variance_explained)
                for rate, loading in zip(rates.items(), loadings)
            ],
            "vector_code string, parent_code string, loading double, variance_explained double",
        ),
    )


def _pivot_unit_rates(census: DataFrame, rates: Mapping[str, str]) -> DataFrame:
    col_by_code = {
        code: f"value_{i}"
        for i, code in enumerate(dict.fromkeys([*rates, *rates.values()]))
    }
    rate_exprs = ", ".join(
        f"{col_by_code[num]} / {col_by_code[denom]}" for num, denom in rates.items()
    )
    return (
        unit_values(census, list(col_by_code))
        .groupBy("da_id")
        .pivot("vector_code", list(col_by_code))
        .agg(F.max("value"))
        .toDF("da_id", *col_by_code.values())
        .dropna()
        .filter(
            " AND ".join(
                f"{col_by_code[denom]} > 0" for denom in dict.fromkeys(rates.values())
            )
        )
        .selectExpr("da_id", f"array({rate_exprs}) AS rates")
    )


def _compute_gram_matrix(standardized: DataFrame, n_features: int) -> np.ndarray:
    """Compute the lower triangle of the Gram matrix (correlations times unit count) in one pass."""
    rows, columns = np.tril_indices(n_features)
    sum_exprs = ", ".join(
        f"coalesce(sum(z[{i}] * z[{j}]), 0)" for i, j in zip(rows, columns)
    )
    matrix = np.zeros((n_features, n_features))
    matrix[rows, columns] = standardized.selectExpr(f"array({sum_exprs})").first()[0]
    return matrix
