"""Sketch-based approximations, for when an exact result isn't worth shuffling every key."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import month_of
from tillhouse.functions.sketches import HLL_BITS, sketch_merge_key
from tillhouse.models.orders import get_completed_sales
from tillhouse.models.staging import Source, read_shop
from tillhouse.operators import materialize
from tillhouse.reports.customers import filter_attributable_orders
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.warehouse import Warehouse

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def approx_unique_customers(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Estimate distinct buyers per day, per month and overall.

    Writes one HyperLogLog sketch per day to `summaries.daily_buyers` and derives all estimates from that table.
    """
    daily_sketches = (
        filter_attributable_orders(
            get_completed_sales(read_shop(spark, source), settings)
        )
        .groupBy("order_date")
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("customer_id", HLL_BITS).alias("buyers"),
        )
    )
    return estimate_buyers_by_period(
        (warehouse or Warehouse(spark))
        .table("summaries", "daily_buyers")
        .replace(daily_sketches)
    )


def estimate_buyers_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up any set of daily sketches into daily, monthly and overall estimates."""
    return (
        daily_sketches.withColumn("month", month_of("order_date"))
        .rollup("month", "order_date")
        .agg(
            F.sum("orders").alias("orders_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_customers"),
        )
        .select(
            F.when(F.isnull("month"), "all")
            .when(F.isnull("order_date"), "month")
            .otherwise("day")
            .alias("grain"),
            F.coalesce("order_date", "month").alias("period_start"),
            "orders_count",
            "approx_customers",
        )
    )


def approx_order_value_quantiles(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    percents: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate order value percentiles for each month's sales. Every value returned is an actual order total."""
    order_totals = materialize(
        get_completed_sales(read_shop(spark, source), settings)
        .filter(F.isnotnull("order_date"))
        .select(month_of("order_date").alias("month"), "order_total")
        .withColumn("rough", F.col("order_total").cast("double"))
    )
    quantiles = F.percentile_approx(
        "rough", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    estimates = (
        order_totals.groupBy("month")
        .agg(
            F.count("*").alias("orders_count"),
            F.map_from_arrays(F.lit(list(percents)), quantiles).alias("totals"),
        )
        .select("month", "orders_count", F.explode("totals").alias("percent", "rough"))
    )
    # The sketch stores doubles, which lose cent precision on large totals, so join back to recover the decimal.
    # There are only a few estimates per month, so they are safe to broadcast.
    return (
        order_totals.join(F.broadcast(estimates), ["month", "rough"])
        .groupBy("month", "percent", "orders_count")
        .agg(F.min("order_total").alias("order_total"))
    )


def approx_best_sellers(
    spark: SparkSession, source: Source, *, min_share: float = 0.002
) -> DataFrame:
    """Estimate the top products by order line count in a single pass, using a fixed-size top-k sketch.

    Includes every product on at least `min_share` of the lines, and none below half that threshold.
    """
    # The sketch's error is below 3.5 / num_counters of the total line count, here under a fifth of min_share.
    num_counters = ceil(20 / min_share)
    top_k = ceil(2 / min_share)
    return (
        read_shop(spark, source)
        .order_items.filter(F.isnotnull("product_id"))
        .groupBy(sketch_merge_key())
        .agg(
            F.expr(f"approx_top_k_accumulate(product_id, {num_counters})").alias(
                "sketch"
            ),
            F.count("*").alias("lines"),
        )
        # Without a grouping key, Spark would try to merge an empty sketch from each empty partition and fail.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("lines").alias("total_lines"),
        )
        .select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")), "total_lines"
        )
        .toDF("product_id", "approx_lines", "total_lines")
        .filter(F.col("approx_lines") >= 0.75 * min_share * F.col("total_lines"))
    )
