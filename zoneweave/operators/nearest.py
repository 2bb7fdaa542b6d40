"""Nearest-neighbour search that proposes a unit for each postal code without one.

The search is exact. Assigned codes are indexed in a voxel grid sized to the search radius, and each
query point probes its own voxel and the adjacent ones. Any point in a voxel gives an upper bound on
the nearest distance, so voxels whose bounding boxes lie beyond that bound are pruned. The remaining
voxels are searched by brute force if sparse and subdivided if dense, which keeps the work per query
point small regardless of local density.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from zoneweave.functions.sphere import (
    distance_to_chord,
    chord_to_distance,
    has_valid_coordinates,
    position,
)
from zoneweave.scaling.joins import join_lookup
from zoneweave.scaling.staging import stage

# Voxels with more points than this are subdivided instead of searched by brute force.
CROWDED = 512
# Candidates within this many metres of the minimum distance are tied; the smallest unit id wins.
TIE_M = 0.001

_CUTS_PER_EDGE = 8
_SMALLEST_EDGE_M = 1e-6
_AXES = "xyz"
_ORIGIN = ["origin_x", "origin_y", "origin_z"]


def locate_unassigned_codes(postal: DataFrame, radius_m: float = 500.0) -> DataFrame:
    """Return ``nearest_da_id`` and ``distance_m`` for each postal code without a unit.

    Both are null if no assigned code lies within ``radius_m``.
    """
    has_coordinates = has_valid_coordinates(col("latitude"), col("longitude"))
    coordinates = position("latitude", "longitude")
    points = (
        postal.filter(isnotnull("da_id") & has_coordinates)
        .withColumns(coordinates)
        .select("da_id", *_AXES)
    )
    origin_cols = [
        when(has_coordinates, coordinates[axis]).alias(f"origin_{axis}")
        for axis in _AXES
    ]
    unassigned = stage(
        postal.filter("da_id IS NULL").select("postal_code", *origin_cols)
    )
    max_chord = distance_to_chord(radius_m)
    query_points = unassigned.select(_ORIGIN).dropna().distinct()
    nearest = (
        _find_nearest_candidates(query_points, points, max_chord)
        .filter(col("chord") <= max_chord)
        .selectExpr(
            "*", f"min(chord) OVER (PARTITION BY {', '.join(_ORIGIN)}) AS shortest"
        )
        .filter(f"chord <= shortest + {TIE_M}")
        .groupBy(_ORIGIN)
        .agg(
            F.min("da_id").alias("nearest_da_id"),
            chord_to_distance(F.min("chord")).alias("distance_m"),
        )
    )
    return join_lookup(
        unassigned, nearest, _ORIGIN, "left", bounded_by=query_points
    ).select("postal_code", "nearest_da_id", "distance_m")


def _find_nearest_candidates(
    query_points: DataFrame, points: DataFrame, max_chord: float
) -> DataFrame:
    """Return chord distances to candidate units, including each query point's nearest and ties."""
    voxel_size = max_chord + TIE_M
    points = points.selectExpr(
        "*", "0L AS parent", f"{_voxel_id_expr('{a}', voxel_size)} AS cube"
    )
    voxels = stage(_summarize_voxels(points))
    candidate_voxels = join_lookup(
        _get_neighbouring_voxels(query_points, voxel_size), voxels, ["cube"]
    )
    candidate_voxels = candidate_voxels.withColumn("limit", lit(max_chord))
    distance_dfs = []
    while True:
        candidate_voxels = stage(
            _prune_voxels(candidate_voxels, can_cut=voxel_size > _SMALLEST_EDGE_M)
        )
        dense_voxels = candidate_voxels.filter("crowded").selectExpr(
            *_ORIGIN, "limit", "cube AS parent"
        )
        if dense_voxels.isEmpty():
            return reduce(
                DataFrame.unionByName,
                distance_dfs,
                _search_sparse_voxels(points, candidate_voxels),
            )
        voxel_size /= _CUTS_PER_EDGE
        if not distance_dfs:
            # Before the first subdivision, points is the full lookup, so avoid scanning it twice.
            distances, points = _search_and_subdivide(
                points, candidate_voxels, voxel_size
            )
        else:
            distances = _search_sparse_voxels(points, candidate_voxels)
            points = stage(_subdivide_dense_voxels(points, dense_voxels, voxel_size))
        distance_dfs.append(distances)
        candidate_voxels = join_lookup(
            dense_voxels, _summarize_voxels(points), ["parent"]
        )


def _vector_norm_expr(component: str) -> str:
    """Build SQL for a Euclidean norm, expanding the ``component`` template for each axis ``{a}``."""
    squares = (f"({component}) * ({component})".format(a=axis) for axis in _AXES)
    return f"sqrt({' + '.join(squares)})"


def _voxel_id_expr(coordinate: str, voxel_size: float, step: str = "0") -> str:
    """Build SQL for a voxel id. Hash collisions merge voxels, affecting speed but not results."""
    grid_indices = (
        f"floor({coordinate} / {voxel_size:.17e}) + {step}".format(a=axis)
        for axis in _AXES
    )
    return f"xxhash64({', '.join(grid_indices)})"


def _get_neighbouring_voxels(query_points: DataFrame, voxel_size: float) -> DataFrame:
    for axis in _AXES:
        query_points = query_points.selectExpr(
            "*", f"explode(array(-1, 0, 1)) AS step_{axis}"
        )
    return query_points.selectExpr(
        *_ORIGIN, f"{_voxel_id_expr('origin_{a}', voxel_size, 'step_{a}')} AS cube"
    )


def _summarize_voxels(points: DataFrame) -> DataFrame:
    """Compute each voxel's point count, bounding box and representative point (``member_*``)."""
    agg_exprs = [
        expr(template.format(a=axis))
        for axis in _AXES
        for template in (
            "min({a}) AS low_{a}",
            "max({a}) AS high_{a}",
            "min_by({a}, xxhash64(x, y, z)) AS member_{a}",
        )
    ]
    return points.groupBy("parent", "cube").agg(
        expr("count(*) AS n_points"), *agg_exprs
    )


def _prune_voxels(candidate_voxels: DataFrame, can_cut: bool) -> DataFrame:
    """Tighten each query point's distance bound (``limit``) and drop the voxels beyond it."""
    bbox_distance = _vector_norm_expr(
        "greatest(low_{a} - origin_{a}, origin_{a} - high_{a}, 0)"
    )
    member_distance = _vector_norm_expr("member_{a} - origin_{a}")
    upper_bound = (
        f"least(limit, min(to_member) OVER (PARTITION BY {', '.join(_ORIGIN)}))"
    )
    within_bound = f"gap <= limit + {TIE_M}"
    return (
        candidate_voxels.selectExpr(
            "*", f"{bbox_distance} AS gap", f"{member_distance} AS to_member"
        )
        .filter(within_bound)
        .withColumn("limit", expr(upper_bound))
        .filter(within_bound)
        .selectExpr(
            *_ORIGIN, "cube", "limit", f"{can_cut} AND n_points > {CROWDED} AS crowded"
        )
    )


def _search_sparse_voxels(points: DataFrame, candidate_voxels: DataFrame) -> DataFrame:
    """Return the minimum ``chord`` per query point and unit in sparse voxels, up to ``limit``."""
    return (
        join_lookup(points, candidate_voxels.filter("NOT crowded"), ["cube"])
        .withColumn("chord", expr(_vector_norm_expr("{a} - origin_{a}")))
        .filter(f"chord <= limit + {TIE_M}")
        .groupBy(*_ORIGIN, "da_id")
        .agg(expr("min(chord) AS chord"))
    )


def _subdivide_dense_voxels(
    points: DataFrame, dense_voxels: DataFrame, voxel_size: float
) -> DataFrame:
    """Deduplicate the points in dense voxels by position and assign them to smaller voxels."""
    dense_voxel_ids = dense_voxels.selectExpr("parent AS cube").distinct()
    return (
        join_lookup(points, dense_voxel_ids, ["cube"], "semi")
        .groupBy("cube", *_AXES)
        .agg(expr("min(da_id) AS da_id"))
        .selectExpr(
            "da_id",
            *_AXES,
            "cube AS parent",
            f"{_voxel_id_expr('{a}', voxel_size)} AS cube",
        )
    )


def _search_and_subdivide(
    points: DataFrame, candidate_voxels: DataFrame, voxel_size: float
) -> tuple[DataFrame, DataFrame]:
    """Combine ``_search_sparse_voxels`` and ``_subdivide_dense_voxels`` in a single scan.

    Units at the same position are not deduplicated until the next subdivision. Staged rows flagged
    ``crowded`` are points in dense voxels. The other rows are query points with their minimum chord
    distance to a unit.
    """
    sparse_voxels = candidate_voxels.filter("NOT crowded").drop("crowded")
    # Drop origin and limit so each dense voxel is joined once, however many query points probe it.
    dense_voxel_ids = candidate_voxels.filter("crowded").select("cube").distinct()
    voxel_lookup = sparse_voxels.unionByName(dense_voxel_ids, allowMissingColumns=True)
    coordinate_cols = [
        expr(f"IF(crowded, {axis}, origin_{axis}) AS {axis}") for axis in _AXES
    ]
    matches = stage(
        join_lookup(points, voxel_lookup, ["cube"], bounded_by=candidate_voxels)
        .selectExpr(
            "*",
            "limit IS NULL AS crowded",
            f"{_vector_norm_expr('{a} - origin_{a}')} AS chord",
        )
        .filter(f"crowded OR chord <= limit + {TIE_M}")
        .groupBy("crowded", *coordinate_cols, "da_id")
        .agg(expr("min(chord) AS chord"))
    )
    distances = matches.filter("NOT crowded").withColumnsRenamed(
        dict(zip(_AXES, _ORIGIN))
    )
    voxel_id_exprs = [
        f"{_voxel_id_expr('{a}', voxel_size * _CUTS_PER_EDGE)} AS parent",
        f"{_voxel_id_expr('{a}', voxel_size)} AS cube",
    ]
    return distances.drop("crowded"), matches.filter("crowded").selectExpr(
        "da_id", *_AXES, *voxel_id_exprs
    )
