"""Equi-joins that stay parallel when one key holds much of the data."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    xxhash64,
)

from zoneweave.scaling.staging import (
    estimate_size_bytes,
    get_fan_out_partition_count,
    get_row_count_upper_bound,
    repartition_for_fan_out,
    ensure_materialized,
)

# The largest table that is sent to every executor. Compressed bytes alone would not bound it, since
# millions of repeated rows take almost none.
BROADCAST_BYTES = 16 << 20
BROADCAST_ROWS = 1_000_000
# A key that joins to more rows than this is shared among several tasks.
ROWS_PER_TILE = 2_000_000
# The most copies of a row that are made in one step.
COPIES_PER_ROW = 1000


def can_broadcast(frame: DataFrame) -> bool:
    """Whether a frame is known to be small enough to broadcast."""
    return (
        estimate_size_bytes(frame) <= BROADCAST_BYTES
        and get_row_count_upper_bound(frame) <= BROADCAST_ROWS
    )


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """The smaller side of a join that has no hot keys, marked for broadcast only if it fits."""
    if not can_broadcast(frame):
        frame = ensure_materialized(frame)
    return broadcast(frame) if can_broadcast(frame) else frame


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    bounded_by: DataFrame | None = None,
) -> DataFrame:
    """Join to a table that is usually small: by broadcast if it is, else with hot keys split.

    Estimates of joins and aggregates are far too high, so a lookup that seems large is written
    out and measured. ``bounded_by`` saves that step: it names a frame that has at least as many
    rows as the lookup, and whose size is checked in its place. The columns of ``rows`` stay first.
    """
    is_small = can_broadcast(lookup if bounded_by is None else bounded_by)
    if not is_small:
        lookup = ensure_materialized(lookup)
        is_small = can_broadcast(lookup)
    if is_small:
        joined = rows.join(broadcast(lookup), list(keys), how)
    else:
        joined = salted_join(rows, lookup, keys, how)
    return joined.select(
        _quote_identifiers(dict.fromkeys([*rows.columns, *joined.columns]))
    )


def _quote_identifiers(names: Iterable[str]) -> list[str]:
    return ["`" + name.replace("`", "``") + "`" for name in names]


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """An inner, left, semi or anti join in which no key falls to a single task.

    The matches of a hot key form a rectangle of left rows by right rows. It is cut into a grid of
    tiles: a left row takes one grid row and is copied along it, a right row takes one grid column,
    and so every pair meets in exactly one tile. Other keys have a grid of one tile. Both sides are
    stored first, because they are read once to count their keys and once to join.
    """
    keys = list(keys)
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"Cannot split the keys of a {how} join.")
    left = ensure_materialized(left)
    right = ensure_materialized(right)
    grids = _build_salt_grids(left, right, keys, split_right=how == "inner")
    if grids.isEmpty():
        return left.join(right, keys, how)
    grids = broadcast_if_small(grids)
    tile = [*keys, "_tile_row", "_tile_column"]
    left = _add_salt_columns(
        left, grids, keys, takes="_tile_row", copied_along="_tile_column"
    )
    right = right.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    right = _add_salt_columns(
        right, grids, keys, takes="_tile_column", copied_along="_tile_row"
    )
    return (
        repartition_for_fan_out(left, *tile)
        .join(right, tile, how)
        .drop("_tile_row", "_tile_column")
    )


def _build_salt_grids(
    left: DataFrame, right: DataFrame, keys: list[str], split_right: bool
) -> DataFrame:
    """The grid of each hot key. Only an inner join may show a left row part of its matches."""
    left_rows = left.groupBy(keys).agg(expr("double(count(*)) AS left_rows"))
    right_rows = right.groupBy(keys).agg(expr("count(*) AS right_rows"))
    square_tiles = "least(tiles, ceil(sqrt(tiles * left_rows / right_rows)))"
    grid_rows = square_tiles if split_right else "tiles"
    return (
        left_rows.join(right_rows, keys, "left")
        .fillna({"right_rows": 1})
        .withColumn("tiles", expr(f"ceil(left_rows * right_rows / {ROWS_PER_TILE})"))
        .filter("tiles > 1")
        .selectExpr(
            *(f"{key} AS _hot_{key}" for key in keys),
            f"least({grid_rows}, bigint(left_rows)) AS _tile_rows",
            f"ceil(tiles / {grid_rows}) AS _tile_columns",
        )
    )


def _add_salt_columns(
    frame: DataFrame, grids: DataFrame, keys: list[str], takes: str, copied_along: str
) -> DataFrame:
    # A row's position in its stored table parts identical rows, and is the same on a retry.
    salted = frame.withColumn("_salt", xxhash64(monotonically_increasing_id()))
    same_key = expr(" AND ".join(f"{key} <=> _hot_{key}" for key in keys))
    return salted.join(grids, same_key, "left").select(
        *_quote_identifiers(frame.columns),
        expr(f"pmod(_salt, coalesce({takes}s, 1))").alias(takes),
        expr(f"explode(sequence(0L, coalesce({copied_along}s, 1) - 1))").alias(
            copied_along
        ),
    )


def with_group_total(
    frame: DataFrame, keys: Sequence[str], amount: str, name: str
) -> DataFrame:
    """Put each group's sum of ``amount`` on its rows, without gathering a group as a window does.

    Rows with a null key get a null total.
    """
    totals = frame.groupBy(*keys).agg(F.sum(amount).alias(name))
    return join_lookup(frame, totals, keys, "left")


def count_distinct_rows(frame: DataFrame, name: str) -> DataFrame:
    """Each distinct row once, with its number of occurrences as ``name``."""
    return frame.groupBy(frame.columns).agg(F.count("*").alias(name))


def expand_by_count(frame: DataFrame, count: str) -> DataFrame:
    """Undo ``counted``. A row that occurs very often is written out by many tasks."""
    rare = frame.filter(col(count) <= COPIES_PER_ROW)
    shares = _split_large_counts(
        frame.filter(col(count) > COPIES_PER_ROW), count, COPIES_PER_ROW**2
    )
    common = _split_large_counts(
        shares.repartition(get_fan_out_partition_count(frame)), count, COPIES_PER_ROW
    )
    return _split_large_counts(rare.union(common), count, 1).drop(count)


def _split_large_counts(frame: DataFrame, count: str, longest: int) -> DataFrame:
    """Split each counted row into rows whose counts are at most ``longest``."""
    return (
        frame.withColumn(
            "_done", expr(f"explode(sequence(0L, {count} - 1, {longest}L))")
        )
        .withColumn(count, expr(f"least({count} - _done, {longest})"))
        .drop("_done")
    )
