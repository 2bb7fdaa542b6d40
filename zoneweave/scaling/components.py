"""Distributed connected components for graphs that are too large for one machine."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from zoneweave.scaling.joins import join_lookup
from zoneweave.scaling.staging import IterativeStagingScope

# Maximum number of edges that one task holds in memory.
EDGES_PER_TASK = 1_000_000

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two columns of the same orderable type. Edges with a null endpoint are
    ignored.

    Uses the alternating star algorithm (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014). The edge count never grows, and long chains shrink geometrically. Merging
    components locally within each partition between steps avoids most of the iterations.
    """
    edges = (
        edges.toDF("a", "b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .filter("node != root")
    )
    with IterativeStagingScope() as scope:
        while True:
            edges = scope.advance(edges.distinct())
            num_partitions = -(-edges.count() // EDGES_PER_TASK)
            if num_partitions <= 1:
                return scope.advance(_merge_within_partitions(edges.coalesce(1)))
            partitioned_edges = edges.repartitionByRange(num_partitions, "node", "root")
            edges = scope.advance(
                _merge_within_partitions(partitioned_edges).distinct()
            )
            if _has_converged(edges):
                return edges
            edges = _small_star(scope.advance(_large_star(edges)))


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the root of each node in ``range(num_nodes)``, given arrays of edge endpoints."""
    roots = np.arange(num_nodes)
    # Union-find: link the larger root of each edge to the smaller one, then compress paths.
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _min_root_per_node(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root")).toDF(key, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own minimum root, if it has one."""
    joined = join_lookup(edges, _min_root_per_node(edges, "root"), ["root"], "left")
    return joined.selectExpr("node", "coalesce(least, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only the minimum root of each node, and link its other roots to that minimum."""
    joined = join_lookup(edges, _min_root_per_node(edges, "node"), ["node"])
    return joined.selectExpr("IF(root = least, node, root) AS node", "least AS root")


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    """Link each node to the smallest node reachable through the edges in its partition."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_batches = list(batches)
        if not partition_batches:
            return
        endpoints = pa.Table.from_batches(partition_batches).columns
        nodes = (
            pa.chunked_array(endpoints[0].chunks + endpoints[1].chunks).unique().sort()
        )
        roots = find_component_roots(
            len(nodes), *(pc.index_in(column, nodes).to_numpy() for column in endpoints)
        )
        merged = pa.record_batch({"node": nodes, "root": nodes.take(roots)})
        yield merged.filter(roots != np.arange(len(nodes)))

    return edges.mapInArrow(merge_partition, edges.schema)


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one root and is not itself used as a root."""
    return (
        edges.selectExpr("stack(2, node, true, root, false) AS (node, has_root)")
        .groupBy("node")
        .agg(expr("bool_or(has_root) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
