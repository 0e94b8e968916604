"""Partition an ordered corpus into contiguous shards, minimizing the size of the largest shard.

Rows form atomic groups, laid out contiguously in key order. A binary search finds the smallest capacity
at which greedy packing fits within the requested number of shards. Spark computes each group's byte
offsets; the search collects only the groups near the candidate shard boundaries.
"""

from bisect import bisect_left, bisect_right
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    DOCUMENTS_PER_SLICE,
    PassthroughColumns,
    materialize_and_cleanup,
)
from tillhouse.llm.expressions import count_below, long_array
from tillhouse.operators import OrderedGroups, scratch_scope

# Storage overhead per row, in addition to its text.
ROW_OVERHEAD_BYTES = 8

# Each fetch prefetches the groups around the next few boundaries, up to a total limit.
_CUTS_PER_FETCH = 32
_GROUPS_EACH_SIDE = 64
_GROUPS_PER_FETCH = 10_000
_MAX_CACHED_GROUPS = 200_000


def assign_shards(
    docs: DataFrame, num_shards: int, group: Column | None = None
) -> DataFrame:
    """Add each row's `size` in bytes, plus its `shard` and `slot` within it, both numbered consecutively from 0.

    Rows with the same `group` key stay together, ordered by `doc_id`; null keys and ids sort first, and
    duplicate rows get adjacent slots. The default key is a hash of the text, which randomizes the order and
    keeps identical texts in one shard. Null text is treated as empty. A shard is empty only if there are
    fewer groups than shards, and a group larger than the average shard size sets the capacity.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    passthrough = PassthroughColumns(
        docs, "doc_id", "text", **({} if group is None else {"key": group})
    )
    text = F.coalesce("text", F.lit(""))
    df = passthrough.rows.withColumn(
        "size", F.octet_length(text).cast("long") + ROW_OVERHEAD_BYTES
    )
    if group is None:
        df = df.withColumn("key", F.xxhash64(text))

    outline = materialize_and_cleanup(df.select("key", "doc_id", "size"))
    with scratch_scope():
        group_index = _GroupOffsetIndex(outline)
        boundaries = _cuts(
            group_index, num_shards, _find_min_capacity(group_index, num_shards)
        )

    ordered = OrderedGroups(
        df,
        [],
        ["key", "doc_id"],
        size=group_index.rows,
        outline=outline,
        slice_rows=DOCUMENTS_PER_SLICE,
    )
    sharded = (
        ordered.with_running_totals(end="size", rank=F.lit(1))
        .withColumn(
            "shard",
            count_below([boundary.start for boundary in boundaries], F.col("end")) - 1,
        )
        .withColumn(
            "slot",
            F.col("rank")
            - 1
            - long_array([boundary.rows_before for boundary in boundaries])[
                F.col("shard")
            ],
        )
    )
    return passthrough.restore(sharded, "size", "shard", "slot")


def assign_shards_in_order(docs: DataFrame, num_shards: int) -> DataFrame:
    """Like `assign_shards`, but preserve source file order and treat each row as its own group.

    Rows not read directly from Parquet files are first materialized in their current order.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        passthrough = PassthroughColumns(docs, "doc_id", "text")
        return passthrough.restore(
            assign_shards_in_order(
                materialize_and_cleanup(passthrough.rows), num_shards
            ),
            "size",
            "shard",
            "slot",
        )
    # Sort by path length first because part file numbers can exceed their zero padding.
    path = metadata["file_path"]
    sort_key = F.struct(
        F.length(path).alias("digits"),
        path.alias("file"),
        metadata["row_index"].alias("row"),
    )
    return assign_shards(docs, num_shards, sort_key)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one `shard=N` partition per shard. Reading its files in name order yields rows in slot order."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


class _ByteRange(NamedTuple):
    """A group's byte range, relative to the start of the corpus."""

    start: int
    end: int
    rows_before: int


class _GroupOffsetIndex:
    """A materialized table of contiguous group byte ranges, with a bounded cache on the driver."""

    def __init__(self, outline: DataFrame) -> None:
        groups = materialize_and_cleanup(
            outline.groupBy("key").agg(
                F.sum("size").alias("size"), F.count("*").alias("rows")
            )
        )
        totals = groups.agg(
            F.count("*"), F.sum("rows"), F.sum("size"), F.max("size")
        ).first()
        num_groups, self.rows, self.length, self.largest = (
            value or 0 for value in totals
        )
        ordered = OrderedGroups(
            groups, [], ["key"], size=num_groups, slice_rows=DOCUMENTS_PER_SLICE
        )
        self._extents = materialize_and_cleanup(
            ordered.with_running_totals(end="size", rank="rows").select(
                (F.col("end") - F.col("size")).alias("start"),
                "end",
                (F.col("rank") - F.col("rows")).alias("before"),
            )
        )
        self._reach = _GROUPS_EACH_SIDE * self.length // max(num_groups, 1)
        self._held: list[_ByteRange] = []

    def at(self, offset: int, stride: int) -> _ByteRange:
        """Return the group containing byte `offset`. `stride` is the expected step between lookups, for prefetching."""
        index = bisect_right(self._held, offset, key=lambda byte_range: byte_range.end)
        if index < len(self._held) and self._held[index].start <= offset:
            return self._held[index]
        prefetch_offsets = [
            position
            for n in range(_CUTS_PER_FETCH)
            if 0 <= (position := offset + n * stride) < self.length
        ]
        predicate = " OR ".join(
            f"`end` > {position - self._reach} AND start <= {position + self._reach}"
            for position in prefetch_offsets
        )
        distance = F.greatest(F.col("start") - offset, offset + 1 - F.col("end"))
        fetched = (
            self._extents.filter(predicate)
            .orderBy(distance)
            .limit(_GROUPS_PER_FETCH)
            .collect()
        )
        cached = self._held if len(self._held) < _MAX_CACHED_GROUPS else []
        self._held = sorted({*cached, *map(_ByteRange._make, fetched)})
        return self.at(offset, stride)


def _find_min_capacity(group_index: _GroupOffsetIndex, num_shards: int) -> int:
    def is_feasible(capacity: int) -> bool:
        start = 0
        for remaining_shards in range(num_shards, 0, -1):
            remaining_bytes = group_index.length - start
            if remaining_bytes > remaining_shards * capacity:
                break
            # In every shard but the last, the unused capacity is smaller than the largest group.
            if (
                remaining_bytes
                <= remaining_shards * capacity
                - (remaining_shards - 1) * group_index.largest
            ):
                return True
            start = (
                group_index.at(start + capacity, capacity).start
                if remaining_bytes > capacity
                else group_index.length
            )
        return False

    avg_shard_size = -(-group_index.length // num_shards)
    capacities = range(
        max(avg_shard_size, group_index.largest),
        avg_shard_size + group_index.largest + 1,
    )
    return capacities[bisect_left(capacities, True, key=is_feasible)]


def _cuts(
    group_index: _GroupOffsetIndex, num_shards: int, capacity: int
) -> list[_ByteRange]:
    """Return each shard's first group, spreading spare capacity across shards instead of leaving it at the end."""
    # Backward pass: the earliest start at which the last n shards fit, and the latest at which none is empty.
    earliest_starts = [group_index.length]
    latest_starts = [group_index.length]
    for _ in range(num_shards - 1):
        overflow_offset = earliest_starts[-1] - capacity - 1
        earliest_starts.append(
            group_index.at(overflow_offset, -capacity).end
            if overflow_offset >= 0
            else 0
        )
        latest_starts.append(
            group_index.at(latest_starts[-1] - 1, -group_index.length).start
            if latest_starts[-1]
            else 0
        )

    boundaries, start = [], 0
    for remaining_shards in reversed(range(num_shards)):
        if start == group_index.length:
            break
        target_size = (group_index.length - start) // (remaining_shards + 1)
        boundaries.append(group_index.at(start, target_size))
        if remaining_shards:
            boundary_group = group_index.at(start + target_size, target_size)
            include_group = (
                boundary_group.end - start <= capacity
                and boundary_group.start + boundary_group.end
                < 2 * (start + target_size)
            )
            start = max(
                min(
                    boundary_group.end if include_group else boundary_group.start,
                    latest_starts[remaining_shards],
                ),
                earliest_starts[remaining_shards],
                boundaries[-1].end,
            )
    return boundaries
