"""Approximate aggregations using bounded-size sketches that can be merged across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, percentile_approx

from zoneweave.operators.catchments import deduplicate_catchment_zones
from zoneweave.scaling.joins import join_lookup

# 2^14 HyperLogLog registers: at most 16 KiB per sketch and a standard error of 0.8%.
_REGISTER_BITS = 14
_SKETCH_COLUMNS = {"units": "da_id", "municipalities": "csd_id"}
_QUINTILE_PERCENTILES = (20, 40, 60, 80)


def zone_sketches(postal_codes: DataFrame) -> DataFrame:
    """Compute each zone's postal code count and HLL sketches of its units and municipalities."""
    # Hash the IDs first: HLL sketches ignore empty strings, which are valid IDs here.
    sketches = [
        expr(
            f"hll_sketch_agg(xxhash64({column}), {_REGISTER_BITS}) "
            f"FILTER (WHERE {column} IS NOT NULL) AS {name}"
        )
        for name, column in _SKETCH_COLUMNS.items()
    ]
    return (
        postal_codes.filter("fsa IS NOT NULL")
        .groupBy("fsa", *_SKETCH_COLUMNS.values())
        .agg(expr("count(*) AS n"))
        .groupBy("fsa")
        .agg(expr("sum(n) AS n_codes"), *sketches)
    )


def estimate_coverage(sketches: DataFrame, catchment_zones: DataFrame) -> DataFrame:
    """Count postal codes exactly and estimate distinct units and municipalities per catchment."""
    distinct_zones = deduplicate_catchment_zones(catchment_zones)
    estimates = [
        expr(f"hll_sketch_estimate(hll_union_agg({name})) AS approx_{name}")
        for name in _SKETCH_COLUMNS
    ]
    coverage = (
        join_lookup(sketches, distinct_zones, ["fsa"])
        .groupBy("catchment")
        .agg(expr("sum(n_codes) AS n_codes"), *estimates)
    )
    catchments = catchment_zones.select("catchment").distinct()
    return catchments.join(coverage, "catchment", "left").fillna(0)


def estimate_quintile_cuts(values: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate each variable's four quintile cut points, with a rank error of ``1 / accuracy``."""
    percents = ", ".join(map(str, _QUINTILE_PERCENTILES))
    cuts = percentile_approx(
        "value", [percent / 100 for percent in _QUINTILE_PERCENTILES], accuracy
    )
    return (
        values.groupBy("vector_code")
        .agg(expr("count(*) AS n_units"), cuts.alias("cuts"))
        .selectExpr("*", f"posexplode(array({percents})) AS (position, cut_percent)")
        .selectExpr(
            "vector_code", "cut_percent", "n_units", "cuts[position] AS cut_value"
        )
    )
