"""Customer acquisition, retention and segmentation reports. Orders without a customer id or date are excluded."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions import days_between, money_sum, month_of
from tillhouse.models.customers import customer_segment, revenue_tier
from tillhouse.models.dates import calendar_days
from tillhouse.models.orders import counted_orders, get_completed_sales
from tillhouse.models.staging import Source, read_shop
from tillhouse.operators import OrderedGroups, materialize
from tillhouse.settings import DEFAULT_SETTINGS, Settings

_SCORE_LEVELS = 5


def filter_attributable_orders(orders: DataFrame) -> DataFrame:
    """Return orders with a non-null `customer_id` and `order_date`."""
    return orders.filter(F.isnotnull("customer_id") & F.isnotnull("order_date"))


def compute_rfm_metrics(orders: DataFrame, settings: Settings) -> DataFrame:
    """Compute each customer's `recency_days` (since last order), `frequency` (order count) and `monetary` (spend)."""
    return (
        filter_attributable_orders(orders)
        .groupBy("customer_id")
        .agg(
            days_between(F.max("order_date"), F.lit(settings.today)).alias(
                "recency_days"
            ),
            F.count("*").alias("frequency"),
            money_sum("order_total").alias("monetary"),
        )
    )


def customer_cohort_retention(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute monthly retention for customer cohorts, defined by the month of their first counted order."""
    months_since = F.months_between("month", "cohort_month").cast("int")
    # Every customer is active in the cohort's first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        filter_attributable_orders(counted_orders(read_shop(spark, source), settings))
        .groupBy("customer_id", month_of("order_date").alias("month"))
        .agg(F.sum("order_total").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"),
            money_sum("revenue").alias("revenue"),
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            (F.col("active_customers") / cohort_size).alias("retention"),
            "revenue",
        )
    )


def customer_segment_history(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build an SCD Type 2 history of each customer's segment and revenue tier.

    `valid_to` is the next record's `valid_from`, or null for the current record.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    segment_and_tier = F.struct(
        customer_segment(F.sum("orders").over(customer_window)).alias(
            "customer_segment"
        ),
        revenue_tier(F.sum("revenue").over(customer_window)).alias("revenue_tier"),
    )
    return (
        filter_attributable_orders(counted_orders(read_shop(spark, source), settings))
        .groupBy("customer_id", "order_date")
        .agg(F.count("*").alias("orders"), F.sum("order_total").alias("revenue"))
        .withColumn("standing", segment_and_tier)
        .withColumn(
            "has_moved",
            ~F.col("standing").eqNullSafe(F.lag("standing").over(customer_window)),
        )
        .filter("has_moved")
        .select(
            "customer_id",
            F.col("order_date").alias("valid_from"),
            F.lead("order_date").over(customer_window).alias("valid_to"),
            "standing.*",
        )
    )


def customer_rfm_scores(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score each customer with a counted order from 1 to 5 on recency, frequency and monetary value (RFM).

    A score is 1 plus the number of quintile boundaries the customer strictly outperforms, so tied
    values get the same score. This needs only the four exact boundaries per metric and avoids
    a global ranking of customers.
    """
    customers = materialize(
        compute_rfm_metrics(
            counted_orders(read_shop(spark, source), settings), settings
        )
    )
    metrics = {
        "recency": -F.col("recency_days"),
        "frequency": F.col("frequency"),
        "monetary": F.col("monetary"),
    }
    boundaries = _compute_quintile_boundaries(customers, metrics)

    def compute_score(metric: str) -> Column:
        return sum(
            (
                (metrics[metric] > boundary).cast("int")
                for boundary in boundaries.get(metric, [])
            ),
            F.lit(1),
        )

    return customers.withColumns(
        {f"{metric}_score": compute_score(metric) for metric in metrics}
    )


def _compute_quintile_boundaries(
    customers: DataFrame, metrics: dict[str, Column]
) -> dict[str, list]:
    customer_count = customers.count()
    histogram = (
        customers.select(*(expr.alias(metric) for metric, expr in metrics.items()))
        .unpivot([], None, "measure", "merit")
        .groupBy("measure", "merit")
        .count()
    )
    boundaries = (
        OrderedGroups(histogram, ["measure"], ["merit"])
        .with_running_totals(at_most="count")
        .groupBy("measure")
        .agg(
            *(
                F.min(
                    F.when(
                        F.col("at_most") * _SCORE_LEVELS >= quintile * customer_count,
                        F.col("merit"),
                    )
                )
                for quintile in range(1, _SCORE_LEVELS)
            )
        )
    )
    return {metric: values for metric, *values in boundaries.collect()}


def rolling_active_customers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count new buyers and exact distinct buyers over the trailing 7 and 30 days for each calendar day.

    Each sale opens an activity interval that ends when the period expires or the customer buys again. A customer's
    intervals never overlap, so a running sum of +1 per start and -1 per end gives the distinct count.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    purchase_dates = (
        filter_attributable_orders(
            get_completed_sales(read_shop(spark, source), settings)
        )
        .filter(F.col("order_date") < settings.calendar_end)
        .select("customer_id", "order_date")
        .distinct()
        .withColumns(
            {
                "next_sale": F.lead("order_date").over(customer_window),
                "turn": F.row_number().over(customer_window),
            }
        )
        .filter(F.col("order_date") > settings.calendar_start - timedelta(days=30))
    )
    end_dates = {
        "active_7d": F.least(F.date_add("order_date", 7), "next_sale"),
        "active_30d": F.least(F.date_add("order_date", 30), "next_sale"),
        "new_customers": F.date_add("order_date", (F.col("turn") == 1).cast("int")),
    }
    interval_endpoints = [
        F.struct(
            F.lit(metric).alias("measure"), day.alias("day"), F.lit(delta).alias("step")
        )
        for metric, end_date in end_dates.items()
        for day, delta in [(F.col("order_date"), 1), (end_date, -1)]
    ]
    daily_deltas = (
        purchase_dates.select(F.inline(F.array(*interval_endpoints)))
        .groupBy(F.greatest("day", F.lit(settings.calendar_start)).alias("sale_date"))
        .agg(
            *(
                F.sum(F.when(F.col("measure") == metric, F.col("step"))).alias(metric)
                for metric in end_dates
            )
        )
    )
    cumulative_window = Window.orderBy("sale_date")
    return (
        calendar_days(spark, settings, "sale_date")
        .join(daily_deltas, "sale_date", "left")
        .withColumns(
            {
                metric: F.zeroifnull(F.sum(metric).over(cumulative_window))
                for metric in end_dates
            }
        )
    )
