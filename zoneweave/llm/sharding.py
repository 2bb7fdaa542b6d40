"""Range-partition a table into shards, minimizing the size of the largest shard.

Rows with the same key form a group that is never split. With groups sorted by key, the minimum
shard capacity is found by binary search, testing each capacity by filling shards greedily.

The search runs on key range summaries instead of collecting all groups to the driver. It assumes
that a multi-group range can be split anywhere, so the resulting capacity is a lower bound. Spark
then refines the ranges near the split points, and the search repeats until every split falls on a
group boundary, at which point the bound is attained.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    greatest,
    lit,
    octet_length,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

from zoneweave.llm.columns import unique_column_name
from zoneweave.scaling.ordering import with_row_index
from zoneweave.scaling.staging import stage

# Approximate number of key ranges collected to the driver per refinement pass.
RANGES_PER_LOOK = 1 << 15
# Storage overhead per record, in addition to its text.
RECORD_OVERHEAD_BYTES = 8

# Extra ranges to refine on each side of a split point, since it may move in the next pass.
_MARGIN = 4
_LEAST_KEY = -(1 << 63)


def record_bytes(text: Column | str = "text") -> Column:
    """Return a document's stored size: its UTF-8 byte length (0 if null) plus a fixed overhead."""
    return coalesce(octet_length(text), lit(0)).cast("long") + RECORD_OVERHEAD_BYTES


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Shuffle documents into shards balanced by byte size, co-locating identical texts."""
    return assign_shards(docs, shards, key=xxhash64("text"), size=record_bytes())


def assign_shards(df: DataFrame, shards: int, key: Column, size: Column) -> DataFrame:
    """Add ``size``, a 0-based ``shard`` id and ``slot``, the 0-based row index within the shard.

    Groups are ordered by the integer ``key``, except that oversized groups (larger than an even
    share) come first. Within a group, rows are ordered by ``doc_id``, nulls first, and duplicates
    get consecutive slots. Null keys and null or negative sizes are treated as 0. With fewer groups
    than shards, the trailing shards are empty. An empty input gives no rows.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    sized_rows = df.select(
        struct("*").alias("row"),
        "doc_id",
        coalesce(key.cast("long"), lit(0)).alias("key"),
        greatest(size.cast("long"), lit(0)).alias("size"),
    )
    groups = stage(sized_rows.groupBy("key").agg(expr("sum(size) AS size")))
    sort_key = _oversized_first_key(groups, shards)
    boundary_keys = find_minimax_boundaries(groups.withColumn("key", sort_key), shards)
    sharded_rows = sized_rows.withColumn("key", sort_key).withColumn(
        "shard", _shard_id(boundary_keys)
    )
    indexed_rows = with_row_index(sharded_rows, ["shard"], ["key", "doc_id"])

    temp_col = unique_column_name(df, "added")
    assignment = struct("size", "shard", expr("place AS slot")).alias(temp_col)
    return (
        indexed_rows.select("row.*", assignment)
        .withColumns({name: col(temp_col)[name] for name in ("size", "shard", "slot")})
        .drop(temp_col)
    )


def find_minimax_boundaries(groups: DataFrame, shards: int) -> list[int]:
    """Return the maximum key of each shard except the last, given one ``size`` per ``key``."""
    layout = _KeyRangeLayout(
        _summarize_key_ranges(
            groups, _mask_low_bits(64 - max(RANGES_PER_LOOK.bit_length() - 3, 1))
        )
    )
    if not layout.ranges:
        return []
    while True:
        splits = layout.cuts(shards, layout.least_capacity(shards))
        if all(map(layout.is_boundary, splits)):
            return [
                layout.ranges[max(bisect_left(layout.starts, split) - 1, 0)].high
                for split in splits
            ]
        ranges_to_refine = layout.divisible_near(splits)
        subranges = _summarize_key_ranges(groups, _subrange_id(ranges_to_refine))
        layout = _KeyRangeLayout(
            [*set(layout.ranges).difference(ranges_to_refine), *subranges]
        )


class _KeyRange(NamedTuple):
    low: int
    high: int
    size: int
    groups: int


class _KeyRangeLayout:
    """Sorted key ranges with cumulative size offsets. Multi-group ranges can be split anywhere."""

    def __init__(self, ranges: Sequence[_KeyRange]):
        self.ranges = sorted(ranges)
        self.starts = [0, *accumulate(key_range.size for key_range in self.ranges)]
        self.total = self.starts[-1]

    def least_capacity(self, shards: int) -> int:
        def is_feasible(capacity: int) -> bool:
            assigned_size = 0
            for _ in range(shards):
                assigned_size = self._cuttable_around(assigned_size + capacity)[0]
            return assigned_size == self.total

        return bisect_left(range(self.total + 1), True, key=is_feasible)

    def cuts(self, shards: int, capacity: int) -> list[int]:
        """Return split points that keep each shard as close to an even share as capacity allows.

        Greedily filling every shard to capacity would leave the last ones underfilled or empty.
        """
        lower_bounds = [self.total]
        for _ in range(shards - 1):
            lower_bounds.append(self._cuttable_around(lower_bounds[-1] - capacity)[1])
        splits = [0]
        for remaining in range(shards - 1, 0, -1):
            start = splits[-1]
            target = start + (self.total - start) // (remaining + 1)
            nearest = min(
                self._cuttable_around(target), key=lambda split: abs(split - target)
            )
            min_split = max(
                lower_bounds[remaining], self._cuttable_around(start + 1)[1]
            )
            splits.append(
                min(max(nearest, min_split), self._cuttable_around(start + capacity)[0])
            )
        return splits[1:]

    def is_boundary(self, position: int) -> bool:
        return self.starts[bisect_left(self.starts, position)] == position

    def divisible_near(self, splits: Sequence[int]) -> list[_KeyRange]:
        splittable_indices = [
            i for i, key_range in enumerate(self.ranges) if key_range.groups > 1
        ]
        nearby_indices = set()
        for split in splits:
            next_idx = bisect_right(
                splittable_indices, split, key=self.starts.__getitem__
            )
            nearby_indices.update(
                splittable_indices[max(next_idx - 1 - _MARGIN, 0) : next_idx + _MARGIN]
            )
        return [self.ranges[i] for i in nearby_indices]

    def _cuttable_around(self, position: int) -> tuple[int, int]:
        """Return the nearest valid split points at or before and at or after ``position``."""
        position = min(max(position, 0), self.total)
        range_idx = bisect_right(self.starts, position) - 1
        if self.starts[range_idx] == position or self.ranges[range_idx].groups > 1:
            return position, position
        return self.starts[range_idx], self.starts[range_idx + 1]


def _summarize_key_ranges(groups: DataFrame, range_id: Column) -> list[_KeyRange]:
    by_range = (
        groups.withColumn("piece", range_id)
        .filter("piece IS NOT NULL")
        .groupBy("piece")
    )
    summary = by_range.agg(
        F.min("key"), F.max("key"), F.sum("size"), F.count("*")
    ).drop("piece")
    return [
        _KeyRange(low, high, size, 1 if low == high else count)
        for low, high, size, count in summary.collect()
    ]


def _subrange_id(ranges_to_refine: Sequence[_KeyRange]) -> Column:
    """Return the subrange id for each key, or null for keys outside ``ranges_to_refine``.

    A range consists of all keys with a common bit prefix, so it is found by masking, not searching.
    """
    fan_out_bits = max((RANGES_PER_LOOK // len(ranges_to_refine)).bit_length(), 2)
    prefixes_by_width = defaultdict(list)
    for key_range in ranges_to_refine:
        range_bits = (key_range.low ^ key_range.high).bit_length()
        subrange_bits = (
            0
            if key_range.groups <= 1 << fan_out_bits
            else max(range_bits - fan_out_bits, 0)
        )
        prefixes_by_width[range_bits, subrange_bits].append(
            key_range.low >> range_bits << range_bits
        )
    return coalesce(
        *(
            when(
                _mask_low_bits(range_bits).isin(prefixes), _mask_low_bits(subrange_bits)
            )
            for (range_bits, subrange_bits), prefixes in prefixes_by_width.items()
        )
    )


def _mask_low_bits(n_bits: int) -> Column:
    return shiftleft(shiftright("key", n_bits), n_bits)


def _oversized_first_key(groups: DataFrame, shards: int) -> Column:
    """Remap keys so that groups larger than an even share of the remaining size sort first.

    In the middle of the sort order, such a group would leave the preceding shard underfilled.
    """
    remaining_size = groups.agg(F.sum("size")).first()[0]
    key_overrides = []
    for rank, (key, size) in enumerate(
        groups.orderBy(desc("size"), "key").head(shards)
    ):
        if size * (shards - rank) <= remaining_size:
            break
        key_overrides.append(when(col("key") == key, lit(_LEAST_KEY + rank)))
        remaining_size -= size
    return coalesce(*key_overrides, "key")


def _shard_id(boundary_keys: Sequence[int]) -> Column:
    """Compute a row's shard id by counting the boundary keys below its key."""
    if not boundary_keys:
        return lit(0)
    return F.size(
        F.filter(lit(list(boundary_keys)), lambda boundary: boundary < col("key"))
    )
