"""Feature standardization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, expr, lit, stddev_pop, transform


def z_scores(sample: DataFrame, column: str, n_features: int) -> Column:
    """Standardize each feature in an array column by its mean and standard deviation in ``sample``.

    Missing values and features that are constant in the sample become 0.
    """
    feature_stats = (
        sample.selectExpr(f"posexplode({column}) AS (position, value)")
        .groupBy("position")
        .agg(
            avg("value"), stddev_pop("value"), expr("min(value) < max(value) AS varies")
        )
        .filter("varies")
    )
    means = [0.0] * n_features
    scales = [0.0] * n_features
    for position, mean, stddev, _ in feature_stats.collect():
        means[position], scales[position] = mean, 1 / stddev if stddev else 0.0
    mean, scale = lit(means), lit(scales)
    return transform(
        column, lambda value, i: coalesce((value - mean[i]) * scale[i], lit(0))
    )
