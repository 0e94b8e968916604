"""Exact window functions over groups that may be too large for one task.

A window sends each group to a single task, which becomes a straggler when one order holds a third of
the event log or when the whole catalogue is ranked. This module samples *boundary rows* within the
large groups, runs the window on each *slice* between two boundaries, and combines the results:

* the row before a slice's first row is the boundary row itself, so `lag` needs no second pass;
* a running total is offset by the totals of the group's earlier slices.

Sampling affects only load balancing, never the result. Small groups are not split, and without any
large group the plan is a single ordinary window.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillhouse.functions.columns import ColumnOrName, as_column
from tillhouse.operators.frames import shuffle_partitions

SLICE_ROWS_SETTING = "spark.tillhouse.sliceRows"
DEFAULT_SLICE_ROWS = 50_000

# Boundary rows are embedded in the plan as literals. Beyond this limit, slices grow instead.
MAX_BOUNDARIES = 65_535

# Using every eighth sampled row as a boundary gives far more even slices than using every one.
_SAMPLES_PER_SLICE = 8

_SLICE_COLUMN = "_slice"
_BOUNDARIES_BELOW_COLUMN = "_cuts_below"
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class OrderedGroups:
    """The rows of a DataFrame, grouped by `keys` and sorted by `order` within each group.

    The constructor samples `rows` eagerly and each result reads them again, so pass a scan or a
    materialized table rather than an expensive plan.

    Args:
        keys: Grouping columns. If empty, the whole table is one group. Nulls group together.
        order: Sort keys (ascending, nulls first) that together are unique within a group.
        carry: The columns that `with_previous` copies from the preceding row.
        size: Approximate row count, if known. Saves a pass, and skips sampling entirely for small inputs.
        outline: A projection of `rows` with only the key, sort, carried and summed columns. If given, it is
            read in place of `rows` for everything but the result, so `rows` may be wide or expensive.
        slice_rows: Target rows per slice, for wide rows where the session setting is too high.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[ColumnOrName],
        carry: Sequence[str] = (),
        size: int | None = None,
        outline: DataFrame | None = None,
        slice_rows: int | None = None,
    ) -> None:
        outline = rows if outline is None else outline
        self._keys = list(keys)
        self._order = [as_column(key) for key in order]
        self._carry = list(carry)
        self._group = F.struct(*keys) if keys else F.lit(0)
        self._position = F.struct(
            self._group.alias("group"),
            *(key.alias(f"sort_{i}") for i, key in enumerate(self._order)),
        )
        candidates = outline.select(
            self._position.alias("position"),
            F.struct(*(carry or [F.lit(0)])).alias("carried"),
        )
        self._types = {field.name: field.dataType for field in candidates.schema}
        self._types["group"] = StructType([self._types["position"]["group"]])
        self._size, self._cuts = _choose_slice_boundaries(candidates, size, slice_rows)
        # Without boundaries the slice ID is a constant, which Spark would drop from join keys but not from window keys.
        self._dealt_by = (
            [*keys, _SLICE_COLUMN] if self._cuts or not keys else self._keys
        )
        self._rows = self._sliced(rows)
        self._outline = self._rows if outline is rows else self._sliced(outline)

    def with_previous(self) -> DataFrame:
        """Add `previous_<name>` for each carried column; null on the first row of a group."""
        df = self._dealt().withColumn(
            "_previous", F.lag(F.struct(*self._carry)).over(self._window())
        )
        if self._cuts:
            df = df.withColumn(
                "_previous",
                F.coalesce("_previous", self._carried_by_cut(F.col(_SLICE_COLUMN) - 1)),
            )
        lag_columns = {
            f"previous_{name}": F.col("_previous")[name] for name in self._carry
        }
        return df.withColumns(lag_columns).drop("_previous", _BOUNDARIES_BELOW_COLUMN)

    def with_running_totals(self, **amounts: ColumnOrName) -> DataFrame:
        """Add a running total of each non-null amount, from the start of the group through the current row."""
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = self._rows.withColumns(
            {
                name: F.sum(amount).over(running_window)
                for name, amount in amounts.items()
            }
        )
        if self._cuts:
            # There is one offset per boundary, so at most MAX_BOUNDARIES rows are broadcast.
            df = df.join(
                F.broadcast(self._starting_totals(amounts)), _SLICE_COLUMN, "left"
            ).withColumns(
                {
                    name: F.col(name) + F.zeroifnull(F.col("_start")[name])
                    for name in amounts
                }
            )
        return df.drop("_start", _SLICE_COLUMN, _BOUNDARIES_BELOW_COLUMN)

    def attach(self, windowed_df: DataFrame, *group_dfs: DataFrame) -> DataFrame:
        """Left-join tables with one row per group to the result of `with_previous`, without reshuffling it.

        The slice ID acts as a salt: the row for a large group is replicated to each of its slices.
        """
        for group_df in group_dfs:
            windowed_df = windowed_df.join(
                self._per_slice(group_df), self._dealt_by, "left"
            )
        return windowed_df.drop(_SLICE_COLUMN)

    def _per_slice(self, group_df: DataFrame) -> DataFrame:
        slice_ids = F.array(F.lit(0))
        if self._cuts:
            boundary_indices = group_df.sparkSession.range(
                len(self._cuts), numPartitions=1
            )
            index = F.col("id").cast("int")
            later_slices = (
                boundary_indices.groupBy(self._group_of_cut(index).alias("group"))
                .agg(
                    F.sequence(F.min(index) + 1, F.max(index) + 1).alias(
                        "_later_slices"
                    )
                )
                .select("group.*", "_later_slices")
            )
            group_df = group_df.join(F.broadcast(later_slices), self._keys, "left")
            slice_ids = F.coalesce(F.concat(slice_ids, "_later_slices"), slice_ids)
        replicated_df = group_df.withColumn(
            _SLICE_COLUMN, F.explode(slice_ids) if self._cuts else F.lit(0)
        )
        return replicated_df.drop("_later_slices")

    def _dealt(self) -> DataFrame:
        """Return the rows, repartitioned if sorting at the session's shuffle partition count would spill."""
        spark = self._rows.sparkSession
        num_partitions = shuffle_partitions(spark, self._size)
        return (
            self._rows.repartition(num_partitions, *self._dealt_by)
            if num_partitions > shuffle_partitions(spark)
            else self._rows
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._dealt_by).orderBy(*self._order)

    def _part_of_cut(
        self, field: str, index: Column, boundaries: Sequence[Row]
    ) -> Column:
        """Return a boundary's field by zero-based index, or null if out of range. Only that field enters the plan."""
        json_literal = F.lit(
            f"[{','.join(boundary[field] for boundary in boundaries)}]"
        )
        return F.get(
            F.from_json(
                json_literal, ArrayType(self._types[field]), _LOSSLESS_JSON_OPTIONS
            ),
            index,
        )

    def _carried_by_cut(self, index: Column) -> Column:
        return self._part_of_cut("carried", index, self._cuts)

    def _group_of_cut(self, index: Column) -> Column:
        return self._part_of_cut("group", index, self._cuts)["group"]

    def _in_own_group(self, index: Column) -> Column:
        return self._group_of_cut(index) == self._group

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Assign slice IDs: 0 through a group's first boundary, then 1 + the index of the preceding boundary."""
        if not self._cuts:
            return df.withColumn(_SLICE_COLUMN, F.lit(0))
        # Binary search: each step determines one more bit of the number of boundaries below the row.
        boundaries_below = F.col(_BOUNDARIES_BELOW_COLUMN)
        df = df.withColumn(_BOUNDARIES_BELOW_COLUMN, F.lit(0))
        for bit in reversed(range(len(self._cuts).bit_length())):
            pivot = self._part_of_cut(
                "position", boundaries_below, self._cuts[2**bit - 1 :: 2 ** (bit + 1)]
            )
            is_after_pivot = F.when(pivot < self._position, 1).otherwise(0)
            df = df.withColumn(
                _BOUNDARIES_BELOW_COLUMN, 2 * boundaries_below + is_after_pivot
            )
        return df.withColumn(
            _SLICE_COLUMN,
            F.when(
                self._in_own_group(boundaries_below - 1), boundaries_below
            ).otherwise(0),
        )

    def _starting_totals(self, amounts: dict[str, ColumnOrName]) -> DataFrame:
        """Return the offsets for each slice that follows a boundary: its group's totals through that boundary."""
        boundary_index = F.col(_BOUNDARIES_BELOW_COLUMN)
        running_window = Window.partitionBy(self._group_of_cut(boundary_index)).orderBy(
            boundary_index
        )
        # Rows after their group's last boundary get a null key. A filter would be pushed down into the binary
        # search, doubling the size of its expression at every step.
        return (
            self._outline.groupBy(
                F.when(self._in_own_group(boundary_index), boundary_index).alias(
                    _BOUNDARIES_BELOW_COLUMN
                )
            )
            .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
            .select(
                (F.col(_BOUNDARIES_BELOW_COLUMN) + 1).alias(_SLICE_COLUMN),
                F.struct(
                    *(F.sum(name).over(running_window).alias(name) for name in amounts)
                ).alias("_start"),
            )
        )


def _choose_slice_boundaries(
    candidates: DataFrame, size: int | None, max_slice_rows: int | None
) -> tuple[int, list[Row]]:
    """Return the approximate row count and the slice boundaries.

    Boundaries are at most MAX_BOUNDARIES rows, ascending and evenly spaced within large groups, with JSON-encoded fields.
    """
    slice_rows = int(
        candidates.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    slice_rows = min(slice_rows, max_slice_rows or slice_rows)
    stride = ceil(slice_rows / _SAMPLES_PER_SLICE)
    sample_hash = F.xxhash64("position")
    if size is None:
        # The filter is pushed below any joins, which makes this far cheaper than an exact count.
        size = stride * candidates.filter(sample_hash % stride == 0).count()
    if size <= slice_rows:
        return size, []
    stride = max(stride, ceil(size / (MAX_BOUNDARIES * _SAMPLES_PER_SLICE)))
    row_number = F.row_number().over(
        Window.partitionBy("position.group").orderBy("position")
    )
    boundaries = (
        candidates.filter(sample_hash % stride == 0)
        .withColumn("_place", row_number)
        .filter(F.col("_place") % _SAMPLES_PER_SLICE == 0)
        .orderBy("position")
        .limit(MAX_BOUNDARIES)
        .withColumn("group", F.struct("position.group"))
    )
    json_columns = (
        F.to_json(field, _LOSSLESS_JSON_OPTIONS).alias(field)
        for field in ("position", "group", "carried")
    )
    return size, boundaries.select(*json_columns).collect()
