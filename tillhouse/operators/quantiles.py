"""Exact quantiles per group. Spark's `percentile` would hold a whole group in one task's memory."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import materialize
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered_groups import OrderedGroups

# Bins are about 1% wide, so the bin count is bounded even over the full range of doubles.
_BINS_PER_LOG_UNIT = 100


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with a linearly interpolated quantile of `value_col` for each named fraction.

    Avoids a full sort: a histogram identifies the bins containing the target ranks, and only the
    distinct values in those bins are ranked. Null values are ignored. The input is read twice, so
    pass a scan or a materialized table.
    """
    log_bin = F.floor(
        F.signum(value_col) * F.log1p(F.abs(value_col)) * _BINS_PER_LOG_UNIT
    )
    binned_df = df.filter(F.isnotnull(value_col)).select(
        *keys, value_col, log_bin.alias("_bin")
    )

    positions = {
        name: fraction * (F.col("_size") - 1) for name, fraction in fractions.items()
    }
    ranks = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (F.floor, F.ceil)
    ]
    group_window = Window.partitionBy(*keys)
    target_bins = (
        binned_df.groupBy(*keys, "_bin")
        .count()
        .withColumn("_size", F.sum("count").over(group_window))
        .withColumn(
            "_before",
            F.sum("count").over(group_window.orderBy("_bin")) - F.col("count"),
        )
        .filter(
            reduce(
                or_,
                (
                    (rank - F.col("_before")).between(0, F.col("count") - 1)
                    for rank in ranks
                ),
            )
        )
        .drop("count")
    )
    value_counts = materialize(
        lookup(binned_df, target_bins, ["_bin", *keys], "inner", nulls_match=True)
        .groupBy(*target_bins.columns, value_col)
        .count()
    )

    def get_value_at_rank(rank: Column) -> Column:
        return F.min(
            F.when(F.col("_before") + F.col("_through") > rank, F.col(value_col))
        ).cast("double")

    def interpolate_quantile(position: Column) -> Column:
        lower = get_value_at_rank(F.floor(position))
        upper = get_value_at_rank(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return (
        OrderedGroups(value_counts, ["_bin", *keys], [value_col])
        .with_running_totals(_through="count")
        .groupBy(*keys)
        .agg(
            *(
                interpolate_quantile(position).alias(name)
                for name, position in positions.items()
            )
        )
    )
