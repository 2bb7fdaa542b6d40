"""Zone connectivity queries and nearest-neighbour matching for unassigned postal codes."""

from pyspark.sql import DataFrame, SparkSession

from zoneweave.operators import nearest, neighbourhoods, zone_graph
from zoneweave.operators.crosswalk import build_crosswalk, count_pairs
from zoneweave.queries.fragments import CROSSWALK_CTE
from zoneweave.sources.tables import Tables

_LINKS_CTE = f"""{CROSSWALK_CTE},
zones AS (SELECT DISTINCT fsa FROM postal_codes WHERE fsa IS NOT NULL),
links AS (SELECT DISTINCT a.fsa, b.fsa AS linked FROM crosswalk a JOIN crosswalk b USING (da_id))"""


def zone_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of zones that share units; component totals need no weighting."""
    return zone_graph.zone_components(count_pairs(Tables(spark, data_dir).postal_codes))


ZONE_COMPONENTS_SQL = f"""
WITH RECURSIVE {_LINKS_CTE},
reach(start, fsa) AS (
    SELECT fsa, fsa FROM zones UNION SELECT start, linked FROM reach JOIN links USING (fsa)),
blocks AS (SELECT start AS fsa, min(fsa) AS block_fsa FROM reach GROUP BY start)
SELECT fsa, block_fsa, block_zones, block_units
FROM blocks JOIN (
    SELECT block_fsa, count(DISTINCT fsa) AS block_zones, count(DISTINCT da_id) AS block_units
    FROM blocks LEFT JOIN postal_codes USING (fsa) GROUP BY ALL) USING (block_fsa)
"""


def catchment_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones within three hops of each catchment, with their minimum hop count."""
    tables = Tables(spark, data_dir)
    return zone_graph.catchment_rings(
        count_pairs(tables.postal_codes), tables.catchment_zones
    )


CATCHMENT_RINGS_SQL = f"""
WITH RECURSIVE {_LINKS_CTE},
reach(catchment, fsa, hops) AS (
    SELECT catchment, fsa, 0 FROM catchment_zones JOIN zones USING (fsa)
    UNION SELECT catchment, linked, hops + 1 FROM reach JOIN links USING (fsa) WHERE hops < 3)
SELECT catchment, fsa, min(hops) AS hops FROM reach GROUP BY ALL
"""


def planning_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each catchment into connected neighbourhoods of similar population."""
    tables = Tables(spark, data_dir)
    return neighbourhoods.divide_catchments(
        build_crosswalk(tables.postal_codes),
        tables.area_population,
        tables.catchment_zones,
    )


def neighbourhood_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each catchment's neighbourhoods by population balance and number of split units."""
    crosswalk = build_crosswalk(Tables(spark, data_dir).postal_codes)
    return neighbourhoods.evaluate_neighbourhoods(
        planning_neighbourhoods(spark, data_dir), crosswalk
    )


def locate_unassigned_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unassigned postal code to the unit of the nearest assigned code within 500 metres."""
    return nearest.locate_unassigned_codes(Tables(spark, data_dir).postal_codes)


LOCATE_UNASSIGNED_CODES_SQL = """
WITH located AS (
    SELECT * FROM postal_codes
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
      AND NOT (latitude = 0 AND longitude = 0)),
distances AS (
    SELECT a.postal_code, b.da_id,
           2 * 6371000 * asin(least(1, sqrt(
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS metres
    FROM (FROM located WHERE da_id IS NULL) a
    JOIN (FROM located WHERE da_id IS NOT NULL) b
      ON b.latitude BETWEEN a.latitude - 0.005 AND a.latitude + 0.005),
closest AS (
    SELECT * FROM distances WHERE metres <= 500
    QUALIFY metres <= min(metres) OVER (PARTITION BY postal_code) + 0.001)
SELECT postal_code, min(closest.da_id) AS nearest_da_id, min(metres) AS distance_m
FROM postal_codes LEFT JOIN closest USING (postal_code)
WHERE postal_codes.da_id IS NULL GROUP BY ALL
"""
