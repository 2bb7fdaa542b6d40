"""Graph operations on zones, where two zones are adjacent if they share a unit.

A unit spanning k zones connects all of them. It is represented as a star or a hyperedge, each
taking k rows, to avoid materializing k * k edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from zoneweave.operators.catchments import deduplicate_catchment_zones
from zoneweave.scaling.components import find_connected_components
from zoneweave.scaling.joins import join_lookup
from zoneweave.scaling.staging import IterativeStagingScope, stage

# Rows with a null unit ID must not connect zones, so each gets its own window partition.
_UNIT_WINDOW = "OVER (PARTITION BY da_id, IF(da_id IS NULL, fsa, NULL))"


def zone_components(pair_counts: DataFrame) -> DataFrame:
    """Assign each zone to its connected component (block). No unit spans multiple blocks.

    ``block_fsa`` is the block's minimum zone ID. ``pair_counts`` is the output of ``count_pairs``.
    """
    # Link each zone to its unit's minimum zone ID, and count the unit only in that zone.
    edges = stage(
        pair_counts.filter("fsa IS NOT NULL")
        .selectExpr("da_id", "fsa", f"min(fsa) {_UNIT_WINDOW} AS parent")
        .groupBy("fsa", "parent")
        .agg(expr("count(da_id) FILTER (WHERE fsa = parent) AS n_units"))
    )
    roots = find_connected_components(edges.select("fsa", "parent")).toDF(
        "fsa", "parent"
    )
    zones = (
        edges.groupBy("fsa")
        .agg(expr("sum(n_units) AS n_units"))
        .join(roots, "fsa", "left")
        .selectExpr("fsa", "coalesce(parent, fsa) AS block_fsa", "n_units")
    )
    component_sizes = zones.groupBy("block_fsa").agg(
        expr("count(*) AS block_zones"), expr("sum(n_units) AS block_units")
    )
    return join_lookup(zones, component_sizes, ["block_fsa"], bounded_by=edges).select(
        "fsa", "block_fsa", "block_zones", "block_units"
    )


def catchment_rings(
    pair_counts: DataFrame, catchment_zones: DataFrame, max_hops: int = 3
) -> DataFrame:
    """Find the zones within ``max_hops`` of each catchment, with their minimum ``hops``."""
    hyperedges = stage(_build_hyperedges(pair_counts))
    visited = (
        deduplicate_catchment_zones(catchment_zones)
        .join(hyperedges.select("fsa").distinct(), "fsa", "semi")
        .selectExpr("catchment", "fsa", "0 AS hops")
    )
    with IterativeStagingScope() as scope:
        for hops in range(max_hops):
            visited = _expand_one_hop(scope.advance(visited), hyperedges, hops)
    return visited


def _expand_one_hop(visited: DataFrame, hyperedges: DataFrame, hops: int) -> DataFrame:
    frontier = visited.filter(col("hops") == hops)
    frontier_edges = (
        join_lookup(hyperedges, frontier, ["fsa"])
        .select("catchment", "bridge")
        .distinct()
    )
    return (
        join_lookup(frontier_edges, hyperedges, ["bridge"])
        .select("catchment", "fsa", lit(hops + 1).alias("hops"))
        .unionByName(visited)
        .groupBy("catchment", "fsa")
        .agg(expr("min(hops) AS hops"))
    )


def _build_hyperedges(pair_counts: DataFrame) -> DataFrame:
    """Build one hyperedge per unit, deduplicating units that span the same one or two zones."""
    return (
        pair_counts.filter("fsa IS NOT NULL")
        .selectExpr(
            "*",
            f"min(fsa) {_UNIT_WINDOW} AS low",
            f"max(fsa) {_UNIT_WINDOW} AS high",
            f"count(*) {_UNIT_WINDOW} AS n_zones",
        )
        .selectExpr(
            "struct(low, high, IF(n_zones > 2, da_id, NULL) AS da_id) AS bridge", "fsa"
        )
        .distinct()
    )
