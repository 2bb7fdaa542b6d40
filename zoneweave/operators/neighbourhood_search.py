"""Parallel local search that groups zones into neighbourhoods.

The cost function is the sum over neighbourhoods of (load - 1) squared, where a load of 1 is the
target population, plus each hyperedge's strength for every neighbourhood it spans beyond the first.
A hyperedge (``bridge``) represents units that lie in the same zones and connects all those zones.

Every zone starts as its own neighbourhood. In each iteration, every neighbourhood selects the best
move that involves it: merging with a neighbour, or transferring one zone across their border. A
move is applied only if both neighbourhoods select it, so moves never conflict and the best move
overall is always applied. The search stops when no move reduces the cost.

A spanning tree keeps each neighbourhood connected, and only its leaves can be transferred. Each
zone stores its degree and the XOR of its tree neighbours' ids, which for a leaf is the id of its
only neighbour. Loads and strengths are integers so that sums do not depend on row partitioning.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from zoneweave.scaling.staging import IterativeStagingScope, stage

# Fixed-point representation of a load, strength or cost of 1.
FIXED_POINT_SCALE = 10**9

_MOVE_STRUCT = (
    "struct(change, xxhash64(mover, target) AS lot, whole, home, target, mover, anchor, load, "
    "target_load, link)"
)


def search_neighbourhoods(zones: DataFrame, hyperedges: DataFrame) -> DataFrame:
    """Assign each ``zone`` to a neighbourhood, identified by the ``home`` column.

    ``zones`` has an integer ``zone`` and its ``load``. ``hyperedges`` has one row per ``bridge``
    and ``zone``, with the hyperedge's ``strength``, and is read in every iteration.
    """
    state = zones.selectExpr(
        "zone", "load", "zone AS home", "load AS home_load", "0 AS degree", "0L AS link"
    )
    with IterativeStagingScope() as scope:
        while True:
            state = scope.advance(state)
            moves = stage(
                _select_mutual_best_moves(
                    _generate_candidate_moves(hyperedges.join(state, "zone"))
                )
            )
            if moves.isEmpty():
                return state.select("zone", "home")
            state = _apply_moves(state, moves)


def _generate_candidate_moves(hyperedge_zones: DataFrame) -> DataFrame:
    """Generate the merges and zone transfers that reduce the cost.

    Each zone is paired only with the least-loaded other neighbourhood on the hyperedge, which is
    its best target there. This avoids expanding large hyperedges into all pairs of zones.
    """
    target_struct = "struct(home_load AS load, home, -degree AS leafiness, zone)"
    hyperedge_window = "OVER (PARTITION BY bridge)"
    move_stats = (
        hyperedge_zones.selectExpr(
            "*", f"min({target_struct}) {hyperedge_window} AS lightest"
        )
        .selectExpr(
            "*",
            f"min(IF(home != lightest.home, {target_struct}, NULL)) {hyperedge_window} AS second",
            "count(*) OVER (PARTITION BY bridge, home) AS fellows",
        )
        .selectExpr("*", "IF(home = lightest.home, second, lightest) AS other")
        .selectExpr("*", "other.home AS target", "other.load AS target_load")
        .selectExpr(
            "*", "explode(IF(degree = 1, array(true, false), array(true))) AS whole"
        )
        .groupBy("whole", expr("IF(whole, home, zone) AS party"), "target")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("home", "home_load", "target_load", "link")
            ),
            expr("max(IF(whole, home_load, load)) AS load"),
            expr("sum(IF(whole, strength DIV fellows, strength)) AS pull"),
            expr("sum(IF(fellows > 1, strength, 0)) AS hold"),
            expr(
                "min(struct(other.leafiness - degree, zone, other.zone AS anchor)) AS tie"
            ),
        )
    )
    merge_cost = f"2 * (load / {FIXED_POINT_SCALE}) * target_load - {FIXED_POINT_SCALE}"
    transfer_cost = (
        f"2 * (load / {FIXED_POINT_SCALE}) * (target_load - home_load + load) "
        "+ sum(hold) OVER (PARTITION BY whole, party)"
    )
    return (
        move_stats.selectExpr(
            "*", f"IF(whole, {merge_cost}, {transfer_cost}) - pull AS change"
        )
        .filter("change <= -1")
        .selectExpr("*", "tie.zone AS mover", "tie.anchor")
        .selectExpr(f"{_MOVE_STRUCT} AS step")
    )


def _select_mutual_best_moves(candidate_moves: DataFrame) -> DataFrame:
    """Return the best move (``step``) per neighbourhood (``home``) where both sides select it."""
    return (
        candidate_moves.selectExpr(
            "explode(array(step.home, step.target)) AS home", "step"
        )
        .groupBy("home")
        .agg(expr("min(step) AS step"))
        .selectExpr("*", "count(*) OVER (PARTITION BY step) AS votes")
        .filter("votes = 2")
        .drop("votes")
    )


def _apply_moves(state: DataFrame, moves: DataFrame) -> DataFrame:
    """Update neighbourhood assignments, loads and spanning trees with the selected moves.

    Each move adds a tree edge between ``mover`` and ``anchor``. A transferred leaf is also detached
    from its previous tree.
    """
    added_neighbour = "CASE zone WHEN step.mover THEN step.anchor WHEN step.anchor THEN step.mover END"
    removed_neighbour = (
        "CASE zone WHEN step.mover THEN step.link WHEN step.link THEN step.mover END"
    )
    return (
        state.join(moves, "home", "left")
        .selectExpr(
            "*",
            "IF(step.whole OR zone = step.mover, step.target, home) AS new_home",
            f"{added_neighbour} AS tied",
            f"IF(step.whole, NULL, {removed_neighbour}) AS untied",
        )
        .selectExpr(
            "zone",
            "load",
            "new_home AS home",
            "CASE new_home WHEN step.target THEN step.target_load + step.load "
            "WHEN step.home THEN home_load - step.load ELSE home_load END AS home_load",
            "degree + int(tied IS NOT NULL) - int(untied IS NOT NULL) AS degree",
            "link ^ nvl(tied, 0) ^ nvl(untied, 0) AS link",
        )
    )
