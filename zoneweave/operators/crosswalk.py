"""Crosswalk weights that allocate each unit to the postal zones it overlaps.

No geometry is needed. A unit's weight in a zone is the fraction of its postal codes in that zone.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, first, isnull, lit

from zoneweave.operators.units import aggregate_unit_population
from zoneweave.scaling.joins import join_lookup, salted_join
from zoneweave.scaling.staging import stage

CROSSWALK_SCHEMA = "da_id string, fsa string, n bigint, unit_n bigint, weight double"
# Column headers used in the spreadsheet version of the crosswalk.
SPREADSHEET_HEADERS = {
    "da_id": "DAuid",
    "fsa": "FSA",
    "n": "Count",
    "unit_n": "TotalCount",
    "weight": "Proportion",
    "dominant_fsa": "DominantFSA",
}


def count_pairs(postal: DataFrame) -> DataFrame:
    """Count postal rows (``n``) per unit and zone, including null keys.

    Most analyses need no other scan of the postal lookup. Map-side aggregation reduces a hot key,
    such as a mail centre with millions of codes, to a few rows before the shuffle.
    """
    return postal.groupBy("da_id", "fsa").agg(expr("count(*) AS n"))


def with_pair_weights(pair_counts: DataFrame) -> DataFrame:
    """Add each unit's row count ``unit_n`` and ``weight``. Rows with a null zone are retained."""
    return (
        pair_counts.filter("da_id IS NOT NULL")
        .selectExpr("da_id", "fsa", "n", "sum(n) OVER (PARTITION BY da_id) AS unit_n")
        .selectExpr("*", "try_divide(n, unit_n) AS weight")
    )


def build_crosswalk_from_pairs(pair_counts: DataFrame) -> DataFrame:
    """Build the crosswalk from the output of ``count_pairs``."""
    return with_pair_weights(pair_counts).filter("fsa IS NOT NULL")


def build_crosswalk(postal: DataFrame) -> DataFrame:
    """Build the crosswalk with one row per unit and zone: ``da_id, fsa, n, unit_n, weight``.

    Postal rows with a null zone count toward ``unit_n``, so that unit's weights sum to less than 1.
    """
    return build_crosswalk_from_pairs(count_pairs(postal))


def filter_by_province(units: DataFrame, province: str) -> DataFrame:
    """Filter to one province. Whole units are kept or dropped, so weights are unaffected."""
    return units.filter(col("da_id").startswith(province))


def preview_crosswalk(crosswalk: DataFrame, n_rows: int = 10) -> DataFrame:
    """Return the first ``n_rows`` ordered by unit and zone, with the row number in ``place``."""
    preview = crosswalk.orderBy("da_id", "fsa").limit(n_rows)
    return preview.selectExpr("row_number() OVER (ORDER BY da_id, fsa) AS place", "*")


def dominant_zones(crosswalk: DataFrame) -> DataFrame:
    """Return each unit's highest-weight zone. Break ties by smallest code and flag them as ``tied``."""
    return (
        crosswalk.groupBy("da_id")
        .agg(
            expr("min_by(fsa, struct(-weight, fsa)) AS dominant_fsa"),
            expr("max_by(fsa, struct(weight, fsa)) AS last_of_equals"),
            expr("max(weight) AS weight"),
        )
        .selectExpr(
            "da_id", "dominant_fsa", "weight", "dominant_fsa != last_of_equals AS tied"
        )
    )


def with_dominant_zone(crosswalk: DataFrame) -> DataFrame:
    """Add the unit's ``dominant_fsa`` to each row, unless the column already exists.

    An existing ``dominant_fsa`` is not validated: it may be null or refer to a zone with no weight.
    """
    if "dominant_fsa" in crosswalk.columns:
        return crosswalk
    weight_window = Window.partitionBy("da_id").orderBy(
        isnull("fsa"), desc("weight"), "fsa"
    )
    return crosswalk.withColumn("dominant_fsa", first("fsa").over(weight_window))


def count_zones_per_unit(pair_counts: DataFrame) -> DataFrame:
    """Count the zones per unit from the output of ``count_pairs``."""
    return (
        pair_counts.filter("da_id IS NOT NULL")
        .groupBy("da_id")
        .agg(expr("count(fsa) AS n_zones"))
    )


def find_multi_zone_units(pair_counts: DataFrame) -> DataFrame:
    """Return the units that span more than one zone."""
    return count_zones_per_unit(pair_counts).filter("n_zones > 1")


def coverage_summary(pair_counts: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row counting zones and units, overall and in ``zones``, and all multi-zone units."""
    listed_zones = zones.selectExpr("fsa", "true AS listed").distinct()
    # One row per unit and one per zone. Unit rows have a null fsa; zone rows have a null da_id.
    units_and_zones = (
        join_lookup(pair_counts, listed_zones, ["fsa"], "left")
        .withColumn("zoned", expr("fsa IS NOT NULL"))
        .groupingSets([["da_id"], ["fsa"]], "da_id", "fsa")
        .agg(expr("bool_or(listed) AS inside"), expr("count_if(zoned) AS n_zones"))
    )
    return units_and_zones.selectExpr(
        "count(fsa) AS total_zones",
        "count(fsa) FILTER (WHERE inside) AS zones_in_catchment",
        "count(da_id) AS total_units",
        "count(da_id) FILTER (WHERE inside) AS units_in_catchment",
        "count(da_id) FILTER (WHERE n_zones > 1) AS straddlers",
    )


def compute_zone_overlaps(pair_counts: DataFrame, population: DataFrame) -> DataFrame:
    """Count shared units and sum their unweighted population for each pair of overlapping zones.

    The self-join uses only multi-zone units, with one row per unit and zone, to avoid irrelevant
    matches. Salting distributes the matches of a unit with many zones across tasks.
    """
    multi_zone_units = (
        pair_counts.filter("da_id IS NOT NULL AND fsa IS NOT NULL")
        .selectExpr("da_id", "fsa", "count(*) OVER (PARTITION BY da_id) AS n_zones")
        .filter("n_zones > 1")
    )
    unit_zones = stage(
        multi_zone_units.join(
            aggregate_unit_population(population), "da_id", "left"
        ).select("da_id", "fsa", "pop")
    )
    left = unit_zones.withColumnRenamed("fsa", "fsa_a")
    right = unit_zones.selectExpr("da_id", "fsa AS fsa_b")
    return (
        salted_join(left, right, ["da_id"])
        .filter("fsa_a < fsa_b")
        .groupBy("fsa_a", "fsa_b")
        .agg(
            expr("count(*) AS shared_units"),
            expr("coalesce(sum(pop), 0) AS shared_pop"),
        )
    )


def zone_municipality_crosswalk(postal: DataFrame, population: DataFrame) -> DataFrame:
    """Compute the population of each zone-municipality pair and its share of both areas.

    A unit's population is allocated evenly across its postal codes. Codes with a null zone still
    count toward the municipality total, and vice versa.
    """
    unit_weights = (
        postal.groupBy("da_id", "fsa", "csd_id")
        .agg(expr("count(*) AS n"))
        # Salt null unit ids to avoid skew. This is safe because these codes have no population.
        .withColumn("stray", expr("IF(da_id IS NULL, xxhash64(fsa, csd_id), 0)"))
        .selectExpr("*", "n / sum(n) OVER (PARTITION BY da_id, stray) AS weight")
    )
    unit_population = aggregate_unit_population(population).withColumn(
        "stray", lit(0).cast("long")
    )
    overlaps = stage(
        unit_weights.join(unit_population, ["da_id", "stray"], "left")
        .groupBy("fsa", "csd_id")
        .agg(
            expr("sum(n) AS n_codes"),
            expr("coalesce(sum(pop * weight), 0) AS population"),
        )
    )
    zone_totals = overlaps.groupBy("fsa").agg(expr("sum(population) AS zone_total"))
    municipality_totals = overlaps.groupBy("csd_id").agg(
        expr("sum(population) AS municipal_total")
    )
    return (
        overlaps.join(zone_totals, "fsa")
        .join(municipality_totals, "csd_id")
        .selectExpr(
            *overlaps.columns,
            "try_divide(population, zone_total) AS share_of_zone",
            "try_divide(population, municipal_total) AS share_of_municipality",
        )
    )
