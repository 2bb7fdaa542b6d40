"""Imputation of missing index quintiles and population counts from census features."""

from functools import partial
from statistics import median

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    expr,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    sqrt,
    transform,
    try_divide,
    when,
)

from zoneweave.domain import DIMENSIONS, QUINTILES
from zoneweave.functions.ids import region_prefix
from zoneweave.models.standardize import z_scores
from zoneweave.operators.census import get_current_cells
from zoneweave.operators.units import get_unambiguous_quintiles
from zoneweave.scaling.joins import join_lookup
from zoneweave.scaling.staging import cached, run_concurrently, stage

_IS_HELD_OUT = "right(da_id, 1) IN ('0', '5')"
_IS_TRAINING_UNIT = (
    f"NOT {_IS_HELD_OUT} AND coalesce({', '.join(DIMENSIONS)}) IS NOT NULL"
)
_RIDGE_PENALTY = 0.01
# Rates for very small units are noisy, so features are clipped at this many standard deviations.
_CLIP_THRESHOLD = 3


def impute_population(homes: DataFrame, population: DataFrame) -> DataFrame:
    """Estimate missing unit populations from ``homes``, which has one ``value`` per unit.

    Fits a separate least-squares regression per region. Estimates are floored at 0, and are null
    if the region has too few distinct home counts to fit a regression.
    """
    known_population = population.groupBy("da_id").agg(expr("avg(pop) AS known_pop"))
    # Both fitting and prediction read the units, so stage them to scan the census only once.
    units = stage(
        homes.join(known_population, "da_id", "left").select(
            "da_id",
            region_prefix("da_id").alias("id_prefix"),
            col("value").alias("homes"),
            "known_pop",
        )
    )
    coefs = (
        units.filter("known_pop IS NOT NULL")
        .groupBy("id_prefix")
        .agg(
            expr("regr_slope(known_pop, homes) AS slope"),
            expr("regr_intercept(known_pop, homes) AS intercept"),
            expr("min(homes) < max(homes) AS is_fitted"),
        )
    )
    units_to_impute = units.filter("known_pop IS NULL")
    return join_lookup(units_to_impute, stage(coefs), ["id_prefix"], "left").selectExpr(
        "da_id",
        "id_prefix",
        "homes",
        "IF(is_fitted, greatest(intercept + slope * homes, 0), NULL) AS estimated_pop",
    )


def impute_quintiles(
    census: DataFrame, catalog: DataFrame, index: DataFrame
) -> DataFrame:
    """Compute a ``predicted_quintile`` for every census unit and dimension by ridge regression.

    ``known_quintile`` is set if the unit has exactly one valid quintile in the index. ``fold`` is
    ``missing`` if it is null, ``test`` if the unit id ends in 0 or 5, and ``train`` otherwise.
    Models are fitted on the train labels only.
    """
    variables = (
        catalog.select("vector_code", "parent_code").orderBy("vector_code").collect()
    )
    units = stage(
        _build_features(census, variables).join(
            get_unambiguous_quintiles(index), "da_id", "left"
        )
    )
    scaled = z_scores(units.filter(_IS_TRAINING_UNIT), "features", len(variables))
    clipped = transform(
        scaled,
        lambda z: greatest(least(z, lit(_CLIP_THRESHOLD)), lit(-_CLIP_THRESHOLD)),
    )
    units = units.withColumn("features", array_to_vector(clipped))

    models = _fit(units.filter(_IS_TRAINING_UNIT)) if variables else {}
    for dimension in DIMENSIONS:
        if dimension in models:
            units = models[dimension].transform(units)
        else:
            units = units.withColumn(f"{dimension}_fit", lit(float(median(QUINTILES))))

    stack_args = ", ".join(f"'{name}', {d}, {d}_fit" for d, name in DIMENSIONS.items())
    return units.selectExpr(
        "da_id",
        f"stack({len(DIMENSIONS)}, {stack_args}) AS (dimension, known_quintile, fit)",
    ).selectExpr(
        "dimension",
        "da_id",
        "known_quintile",
        f"IF(known_quintile IS NULL, 'missing', IF({_IS_HELD_OUT}, 'test', 'train')) AS fold",
        f"int(greatest(least(rint(fit), {QUINTILES[-1]}), {QUINTILES[0]})) AS predicted_quintile",
    )


def compute_imputation_error(predictions: DataFrame) -> DataFrame:
    """Compute test-set mean absolute error per dimension for the model and a median baseline."""
    return (
        predictions.withColumn("truth", expr("IF(fold = 'test', known_quintile, NULL)"))
        .groupBy("dimension")
        .agg(
            expr("count(truth) AS test_units"),
            expr("avg(abs(predicted_quintile - truth)) AS model_error"),
            expr(f"avg(abs({median(QUINTILES)} - truth)) AS constant_guess_error"),
        )
    )


def _build_features(census: DataFrame, variables: list[Row]) -> DataFrame:
    """Build one feature array per unit, transformed to reduce skewness.

    Variables with a parent use the square root of their share of its total; the rest use asinh.
    Features are array elements rather than columns, so the query plan is the same for any number.
    """
    positions = {row.vector_code: position for position, row in enumerate(variables)}
    codes = lit(list(positions)).cast("array<string>")
    parent_positions = lit(
        [positions.get(row.parent_code, -1) for row in variables]
    ).cast("array<int>")
    # map_zip_with puts the first map's keys first, in order. Any other codes are sliced off below.
    values_by_code = map_zip_with(
        map_from_arrays(codes, codes), "cells", lambda _, __, value: value
    )

    def to_feature(value: Column, position: Column) -> Column:
        share = try_divide(value, get("values", parent_positions[position]))
        return when(parent_positions[position] >= 0, sqrt(F.abs(share))).otherwise(
            asinh(value)
        )

    return (
        get_current_cells(census)
        .groupBy(col("geo_id").alias("da_id"))
        .agg(
            expr(
                "map_from_entries(collect_list(struct(vector_code, obs_value))) AS cells"
            )
        )
        .withColumn("values", F.slice(map_values(values_by_code), 1, len(positions)))
        .select("da_id", transform("values", to_feature).alias("features"))
    )


def _fit(train: DataFrame) -> dict[str, LinearRegressionModel]:
    """Fit a model for each dimension that has at least one labelled unit."""

    def fit_dimension(dimension: str) -> LinearRegressionModel:
        regression = LinearRegression(
            labelCol=dimension,
            predictionCol=f"{dimension}_fit",
            regParam=_RIDGE_PENALTY,
        )
        return regression.fit(train.dropna(subset=dimension))

    with cached(train):
        label_counts = train.agg(*map(F.count, DIMENSIONS)).first()
        labelled_dims = [
            dimension for dimension, count in zip(DIMENSIONS, label_counts) if count
        ]
        models = run_concurrently(
            train.sparkSession, [partial(fit_dimension, name) for name in labelled_dims]
        )
    return dict(zip(labelled_dims, models))
