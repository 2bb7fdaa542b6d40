"""Near-duplicate detection and removal using an exact Jaccard self-join on word shingles.

Each document is represented by its distinct shingles of ``width`` words, with A-Z lowercased; a
shorter text forms a single shingle. Two documents *match* when the Jaccard similarity of their sets
is at least the threshold. PartEnum signatures place every potentially matching pair in a common
group (see ``candidate_groups``), and groups are verified exactly, in chunk pairs of bounded size.
Comparing shingles by 64-bit hash is the only approximation.

Edge cases for all functions in this module: null or blank texts have no shingles and never match.
Rows with a null ``doc_id`` never match. Rows that share an id are treated as one document, which
matches whenever any of its texts does. Long texts are not truncated, other columns are ignored, and
empty input gives empty output.
"""

from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode_outer,
    expr,
    lit,
    xxhash64,
)

from zoneweave.llm.candidate_groups import build_candidate_groups
from zoneweave.llm.partenum import PartEnum
from zoneweave.llm.text import iter_slices
from zoneweave.scaling.components import find_connected_components, find_component_roots
from zoneweave.scaling.joins import join_lookup, broadcast_if_small
from zoneweave.scaling.staging import stage

# Approximate text size per chunk. Groups are split into chunks, which are compared two at a time.
CHUNK_BYTES = 2 << 20
# Counting each text as at least this many bytes also bounds the number of texts per chunk pair.
_LEAST_TEXT_BYTES = 2000

_WEIGHT = f"greatest(octet_length(text), {_LEAST_TEXT_BYTES}) AS bytes"
_CLASS_IN_GROUP = ["label", "component_id"]


class SimilarityJoinResult(NamedTuple):
    """Similarity join output, with exact duplicates collapsed to avoid redundant pairs."""

    members: DataFrame
    pairs: DataFrame


def find_similar_texts(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> SimilarityJoinResult:
    """Find all matching ``pairs`` (``doc_id``, ``other_id``, ``similarity``) of representatives.

    ``members`` gives each document's ``n_shingles`` and its representative, ``copy_of``. A cluster
    of n near duplicates has up to n * n / 2 pairs; ``cluster_near_duplicates`` avoids generating them.
    """
    scheme = _build_signature_scheme(threshold, width)
    grouped = build_candidate_groups(docs, scheme)

    def find_matching_pairs(chunk_pair: pa.Table) -> pa.Table:
        left, right, similarity = scheme.matches(scheme.shingle(chunk_pair["text"]))
        pair_ids = np.sort(
            chunk_pair["doc_id"].to_numpy()[np.stack([left, right])], axis=0
        )
        return pa.table(
            {"doc_id": pair_ids[0], "other_id": pair_ids[1], "similarity": similarity}
        )

    members = _explode_groups(grouped)
    chunked = _assign_chunks(members, _count_chunks(members)).withColumn(
        "n_leading", col("chunks")
    )
    pairs = (
        _compare_chunk_pairs(
            chunked,
            find_matching_pairs,
            "doc_id bigint, other_id bigint, similarity double",
        )
        .filter("doc_id != other_id")
        .groupBy("doc_id", "other_id")
        .agg(F.max("similarity").alias("similarity"))
    )
    representative_expr = (
        "IF(n_shingles = 0 OR doc_id IS NULL, doc_id, copy_of) AS copy_of"
    )
    return SimilarityJoinResult(
        grouped.selectExpr("doc_id", "n_shingles", representative_expr), pairs
    )


def cluster_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its
    connected component of matching documents.
    """
    scheme = _build_signature_scheme(threshold, width)
    grouped = build_candidate_groups(docs, scheme)
    members = _explode_groups(grouped)
    chunk_counts = _count_chunks(members)

    # Comparing every chunk with the first takes linear time and connects mutually similar texts.
    first_pass_chunks = _assign_chunks(members, chunk_counts).withColumn(
        "n_leading", lit(1)
    )
    duplicate_edges = grouped.filter("n_shingles > 0").select("doc_id", "copy_of")
    roots = find_connected_components(
        duplicate_edges.union(_spanning_links(first_pass_chunks, scheme))
    )

    large_groups = chunk_counts.filter("chunks > 2").select("label")
    if not large_groups.isEmpty():
        large_group_members = _with_component_id(
            join_lookup(members, large_groups, ["label"]), roots
        )
        roots = find_connected_components(
            roots.union(_find_cross_cluster_edges(large_group_members, scheme))
        )
    return _with_component_id(grouped.select("doc_id", "n_shingles"), roots)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep one copy of the document with the smallest id in each cluster, preserving all columns."""
    duplicate_ids = stage(
        cluster_near_duplicates(docs, threshold, width)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "component_id")
        .count()
        .filter("doc_id != component_id OR count > 1")
        .selectExpr("doc_id", "doc_id = component_id AS stays")
    )
    unique_docs = join_lookup(docs, duplicate_ids.select("doc_id"), ["doc_id"], "anti")
    repeated_root_ids = duplicate_ids.filter("stays").select("doc_id")
    if repeated_root_ids.isEmpty():
        return unique_docs
    deduplicated_roots = join_lookup(
        docs, repeated_root_ids, ["doc_id"], "semi"
    ).dropDuplicates(["doc_id", "text"])
    return unique_docs.union(deduplicated_roots)


def _build_signature_scheme(threshold: float, width: int) -> PartEnum:
    if not (0 < threshold <= 1 and width >= 1):
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the width at least 1."
        )
    return PartEnum(width, Fraction(threshold).limit_denominator(10**6))


def _explode_groups(grouped: DataFrame) -> DataFrame:
    return grouped.selectExpr(
        "doc_id", "n_shingles", "text", _WEIGHT, "explode(groups) AS label"
    )


def _count_chunks(members: DataFrame) -> DataFrame:
    """Return the number of chunks for each group with more than one text."""
    return stage(
        members.groupBy("label")
        .agg(
            expr("count(*) AS texts"),
            expr(f"ceil(sum(bytes) / {CHUNK_BYTES}) AS chunks"),
        )
        .filter("texts > 1")
        .drop("texts")
    )


def _assign_chunks(members: DataFrame, chunk_counts: DataFrame) -> DataFrame:
    chunk_id = expr("pmod(xxhash64(doc_id, text), chunks)")
    return join_lookup(members, chunk_counts, ["label"]).withColumn("chunk", chunk_id)


def _compare_chunk_pairs(
    chunked: DataFrame, compare: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Compare each of a group's first ``n_leading`` chunks with every other chunk in the group."""
    partners_expr = """CASE WHEN chunks = 1 THEN array(0L)
        WHEN chunk < n_leading THEN array_remove(sequence(0L, chunks - 1), chunk)
        ELSE sequence(0L, n_leading - 1) END"""
    return (
        chunked.selectExpr(
            "label", "doc_id", "text", "chunk", f"explode({partners_expr}) AS partner"
        )
        .selectExpr(
            "*", "least(chunk, partner) AS low", "greatest(chunk, partner) AS high"
        )
        .groupBy("label", "low", "high")
        .applyInArrow(compare, schema)
    )


def _spanning_links(chunked: DataFrame, scheme: PartEnum) -> DataFrame:
    """Reduce each chunk pair's matches to at most one edge per text, preserving connectivity."""

    def find_spanning_edges(chunk_pair: pa.Table) -> pa.Table:
        left, right, _ = scheme.matches(scheme.shingle(chunk_pair["text"]))
        ids = chunk_pair["doc_id"].to_numpy()
        roots = ids[find_component_roots(len(ids), left, right)]
        return pa.table({"doc_id": ids[ids != roots], "root": roots[ids != roots]})

    return _compare_chunk_pairs(
        chunked, find_spanning_edges, "doc_id bigint, root bigint"
    )


def _find_cross_cluster_edges(members: DataFrame, scheme: PartEnum) -> DataFrame:
    """Find the remaining edges between existing clusters within large groups.

    A cluster is *large* if it fills more than one chunk of a group. Texts outside large clusters are
    compared with their whole group. Comparisons between large clusters use only the texts that share
    enough shingles with another large cluster, which avoids an all-pairs comparison between two
    heavily duplicated templates.
    """
    members = _prune_unmatchable_texts(members, scheme)
    large_clusters = stage(
        _compute_cluster_sizes(members).filter(col("bytes") > CHUNK_BYTES)
    )
    edges = _spanning_links(_rechunk_with_followers(members, large_clusters), scheme)

    multi_cluster_groups = large_clusters.groupBy("label").count().filter("count > 1")
    if multi_cluster_groups.isEmpty():
        return edges
    candidate_clusters = stage(
        large_clusters.join(multi_cluster_groups, "label", "semi").select(
            _CLASS_IN_GROUP
        )
    )
    members = _prune_unmatchable_texts(
        join_lookup(members, candidate_clusters, _CLASS_IN_GROUP, "semi"), scheme
    )
    largest_cluster = expr(
        "max_by(component_id, struct(bytes, component_id)) AS component_id"
    )
    followers = stage(
        _compute_cluster_sizes(members).groupBy("label").agg(largest_cluster)
    )
    return edges.union(
        _spanning_links(_rechunk_with_followers(members, followers), scheme)
    )


def _compute_cluster_sizes(members: DataFrame) -> DataFrame:
    return members.groupBy(_CLASS_IN_GROUP).agg(expr("sum(bytes) AS bytes"))


def _rechunk_with_followers(members: DataFrame, followers: DataFrame) -> DataFrame:
    """Reassign the ``followers`` clusters to trailing chunks, which are not paired with each other."""
    followers = followers.select(*_CLASS_IN_GROUP, lit(True).alias("follows"))
    members = join_lookup(members, followers, _CLASS_IN_GROUP, "left")
    chunk_counts = members.groupBy("label").agg(
        expr(f"ceil(sum(IF(follows, 0, bytes)) / {CHUNK_BYTES}) AS n_leading"),
        expr(f"ceil(sum(IF(follows, bytes, 0)) / {CHUNK_BYTES}) AS n_following"),
    )
    return (
        join_lookup(members, stage(chunk_counts.filter("n_leading > 0")), ["label"])
        .withColumn("draw", xxhash64("doc_id", "text"))
        .selectExpr(
            "*",
            "n_leading + n_following AS chunks",
            "IF(follows, n_leading + pmod(draw, n_following), pmod(draw, n_leading)) AS chunk",
        )
    )


def _prune_unmatchable_texts(members: DataFrame, scheme: PartEnum) -> DataFrame:
    """Drop texts that share too few shingles with other clusters to reach the threshold.

    This removes texts whose only overlap with other clusters is boilerplate.
    """

    @arrow_udf("array<bigint>")
    def extract_shingles(texts: pa.Array) -> pa.Array:
        shingled_slices = (
            scheme.shingle(texts[row_slice]) for row_slice in iter_slices(texts)
        )
        return pa.concat_arrays(
            pa.ListArray.from_arrays(
                shingle_sets.offsets.astype(np.int32),
                shingle_sets.shingles.view(np.int64),
            )
            for shingle_sets in shingled_slices
        )

    members = members.withColumn("digest", xxhash64("doc_id", "text"))
    doc_shingles = members.dropDuplicates(["digest"]).select(
        "digest",
        "component_id",
        explode_outer(extract_shingles("text")).alias("shingle"),
    )
    shared_shingles = stage(
        doc_shingles.groupBy("shingle")
        .agg(expr("min(component_id) < max(component_id) AS is_shared"))
        .filter("is_shared")
        .select("shingle")
    )
    shared_counts = (
        join_lookup(doc_shingles, shared_shingles, ["shingle"], "semi")
        .groupBy("digest")
        .count()
    )
    numerator = scheme.threshold.numerator
    denominator = scheme.threshold.denominator
    return stage(
        join_lookup(members, stage(shared_counts), ["digest"])
        .filter(f"{denominator} * count >= {numerator} * n_shingles")
        .drop("digest", "count")
    )


def _with_component_id(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(broadcast_if_small(roots.toDF("doc_id", "root")), "doc_id", "left")
    return joined.withColumn("component_id", coalesce("root", "doc_id")).drop("root")
