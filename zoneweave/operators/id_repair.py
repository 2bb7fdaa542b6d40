"""Detect and normalize unit ids corrupted by conversion to a numeric type."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from zoneweave.functions.ids import clean_id


def with_normalized_ids(units: DataFrame) -> DataFrame:
    """Normalize ``da_id`` to a digit string, or null if it cannot be recovered."""
    return units.withColumn("da_id", clean_id(col("da_id")))


def audit_id_variants(units: DataFrame, index: DataFrame) -> DataFrame:
    """Report each raw id's normalized form, row count and whether each form is in the index."""
    index_ids = index.select("da_id").distinct()
    id_variants = (
        units.filter("da_id IS NOT NULL")
        .groupBy(col("da_id").alias("raw_id"))
        .agg(expr("count(*) AS n_rows"))
        .withColumn("clean_id", clean_id(col("raw_id")))
    )
    # Fall back to the raw id when normalization fails, to avoid skew from null join keys.
    return (
        id_variants.join(
            index_ids.toDF("raw_match"), expr("raw_id = raw_match"), "left"
        )
        .join(
            index_ids.toDF("clean_match"),
            expr("coalesce(clean_id, raw_id) = clean_match"),
            "left",
        )
        .selectExpr(
            "raw_id",
            "clean_id",
            "n_rows",
            "raw_match IS NOT NULL AS raw_in_index",
            "clean_id IS NOT NULL AND clean_match IS NOT NULL AS clean_in_index",
        )
    )
