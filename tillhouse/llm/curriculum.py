"""Curriculum sampling: mixing sources with weights that vary during training.

A source's schedule is piecewise linear, with weights at evenly spaced knots from the start of training (0)
to the end (1). The area under it is the source's demand in words. Its documents are put in a seeded random
order, repeated each epoch, and each is sampled at the position where cumulative demand reaches its
midpoint. Sorting the samples by that position interleaves the sources according to their schedules.
"""

from collections.abc import Sequence
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    DOCUMENTS_PER_SLICE,
    WORD_PATTERN,
    PassthroughColumns,
    select_exact_columns,
    materialize_and_cleanup,
)
from tillhouse.llm.expressions import bind_once
from tillhouse.operators import OrderedGroups, lookup

MAX_EPOCHS = 3


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Add the ascending training `positions`, from 0 to 1, at which each document is sampled.

    Also adds the document's `size` in words and its source's `source_size` and `target`. A source's sampled
    word count is within half a document of its target. A null source is treated as a regular source. Documents
    without words and sources without a schedule are never sampled. Duplicate rows and null IDs are treated
    as regular documents. The result is deterministic for given rows and seed, regardless of partitioning.

    Args:
        schedules: `source` and a `weights` array, where null and negative values count as 0. A single
            value is a constant weight. If a source has multiple rows, the maximum array is used.
        budget: Words to sample, as a multiple of the corpus word count. Allocated to sources by demand.
        max_epochs: Maximum passes over a source. Any shortfall is redistributed to the other sources.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "the budget can't be negative, and there must be at least one epoch"
        )
    passthrough = PassthroughColumns(docs, "doc_id", "text", "source")
    df = passthrough.rows.withColumns(
        {
            "size": F.regexp_count(
                F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)
            ).cast("long"),
            "lot": F.xxhash64(F.lit(seed), "doc_id", "text"),
        }
    )
    doc_sizes = materialize_and_cleanup(df.select("source", "lot", "size"))
    sources = materialize_and_cleanup(
        _with_targets(_compute_source_demand(doc_sizes, schedules), budget, max_epochs)
    )

    source_groups = OrderedGroups(
        df, ["source"], ["lot"], outline=doc_sizes, slice_rows=DOCUMENTS_PER_SLICE
    )
    docs_with_offsets = lookup(
        source_groups.with_running_totals(end="size"),
        sources,
        "source",
        nulls_match=True,
    )
    midpoints = F.transform(
        F.sequence(F.lit(0), F.lit(max_epochs - 1)),
        lambda epoch: epoch * F.col("source_size") + F.col("end") - F.col("size") / 2,
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (F.col("size") > 0) & (midpoint < F.col("target"))
    )
    plan_df = docs_with_offsets.withColumn(
        "positions",
        F.transform(
            sampled_midpoints,
            lambda midpoint: _inverse_schedule_cdf(midpoint / F.col("target")),
        ),
    )
    return passthrough.restore(plan_df, "size", "source_size", "target", "positions")


def mix_sources(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return the training stream: one unchanged input row per `plan_curriculum` sample, range-sorted by position."""
    passthrough = PassthroughColumns(docs, "doc_id", "text", "source")
    plan_df = plan_curriculum(passthrough.rows, schedules, budget, max_epochs, seed)
    samples = plan_df.select(
        *passthrough.rows.columns, F.explode("positions").alias("position")
    )
    return passthrough.restore(samples.orderBy("position", "source", "doc_id"))


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin to the distinct sources, sorted by code point with nulls last."""
    sources = materialize_and_cleanup(select_exact_columns(docs, "source").distinct())
    ranked = OrderedGroups(
        sources, [], [F.isnull("source"), "source"]
    ).with_running_totals(rank=F.lit(1))
    schedule_array = F.lit(
        [[float(weight) for weight in schedule] for schedule in schedules]
    )
    return ranked.select(
        "source", schedule_array[(F.col("rank") - 1) % len(schedules)].alias("weights")
    )


def _compute_source_demand(doc_sizes: DataFrame, schedules: DataFrame) -> DataFrame:
    """Compute each source's size, schedule `weights`, cumulative `areas` at each knot and `mean` weight."""
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    deduped_schedules = (
        select_exact_columns(schedules, "source", "weights")
        .groupBy("source")
        .agg(F.max("weights").alias("weights"))
    )
    clamped_weights = F.transform(
        "weights",
        lambda weight: F.greatest(
            F.nanvl(weight.cast("double"), F.lit(0.0)), F.lit(0.0)
        ),
    )
    constant_weights = F.array_repeat(
        F.coalesce(F.get(clamped_weights, 0), F.lit(0.0)), 2
    )
    weights = F.col("weights")
    areas = F.aggregate(
        F.sequence(F.lit(1), F.size(weights) - 1),
        F.array(F.lit(0.0)),
        lambda acc, i: F.concat(
            acc, F.array(acc[i - 1] + (weights[i - 1] + weights[i]) / 2)
        ),
    )
    return materialize_and_cleanup(
        lookup(source_sizes, deduped_schedules, "source", nulls_match=True)
        .withColumn(
            "weights",
            F.when(F.size(clamped_weights) > 1, clamped_weights).otherwise(
                constant_weights
            ),
        )
        .withColumn("areas", areas)
        .withColumn("mean", F.element_at("areas", -1) / (F.size("areas") - 1))
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add `target` by water-filling: raise words per unit weight to meet the budget, up to each source's capacity."""
    capacity = F.col("source_size") * float(max_epochs)
    weight = F.col("mean")
    rate = 0.0
    while rate < inf:
        is_capped = weight * rate > capacity
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        required_rate = (
            (budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else inf
        )
        if required_rate <= rate:
            break
        rate = required_rate
    return sources.withColumn(
        "target", F.when(weight > 0, F.least(weight * rate, capacity)).otherwise(0.0)
    )


def _inverse_schedule_cdf(quantile: Column) -> Column:
    """Return the position where a source reaches `quantile` of its demand by solving that segment's quadratic."""
    weights, areas = F.col("weights"), F.col("areas")

    def solve_segment(area: Column, segment: Column) -> Column:
        remaining_area = area - areas[segment]
        start_weight = weights[segment]
        slope = weights[segment + 1] - weights[segment]
        weight_at_position = F.sqrt(
            F.greatest(
                start_weight * start_weight + 2 * slope * remaining_area, F.lit(0.0)
            )
        )
        return (segment + 2 * remaining_area / (start_weight + weight_at_position)) / (
            F.size(areas) - 1
        )

    return bind_once(
        quantile * F.element_at(areas, -1),
        lambda area: bind_once(
            F.size(F.filter(areas, lambda knot_area: knot_area < area)) - 1,
            lambda segment: solve_segment(area, segment),
        ),
    )
