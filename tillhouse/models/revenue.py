"""Daily and monthly revenue, computed from completed orders in the order fact."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import mean, money, money_sum, month_of, safe_divide, total
from tillhouse.models.codes import has_order_status


def build_daily_sales_fact(
    order_fact: DataFrame, date_dimension: DataFrame
) -> DataFrame:
    """Build sales for every day in the date dimension, with rolling 7-day metrics and cumulative revenue.

    Sales outside the date dimension are excluded from all metrics, including cumulative revenue.
    """
    date_spine = date_dimension.select(F.col("date_key").alias("sale_date"))
    sales_by_day = _aggregate_sales_by_period(
        order_fact, F.col("order_date").alias("sale_date")
    )
    daily_metrics = date_spine.join(sales_by_day, "sale_date", "left").select(
        "sale_date",
        F.zeroifnull("orders").alias("orders_count"),
        F.zeroifnull("unique_customers").alias("unique_customers"),
        money("gross_revenue").alias("gross_revenue"),
        money("collected_revenue").alias("collected_revenue"),
        money("margin").alias("gross_margin"),
        F.zeroifnull("items_sold").alias("items_sold"),
        F.zeroifnull("avg_order_value").alias("avg_order_value"),
    )
    # Unpartitioned windows are safe here: there is one row per day, regardless of order volume.
    date_window = Window.orderBy("sale_date")
    rolling_7d_window = date_window.rowsBetween(-6, Window.currentRow)
    return daily_metrics.withColumns(
        {
            "rolling_7d_revenue": F.sum("gross_revenue").over(rolling_7d_window),
            "rolling_7d_avg_orders": F.avg("orders_count").over(rolling_7d_window),
            "cumulative_revenue": F.sum("gross_revenue").over(date_window),
        }
    )


def build_monthly_summary(order_fact: DataFrame) -> DataFrame:
    """Aggregate revenue, collections and margin for each month with sales. Undated sales get a null month."""
    return _aggregate_sales_by_period(
        order_fact, month_of("order_date").alias("month")
    ).select(
        "month",
        F.col("orders").alias("total_orders"),
        "unique_customers",
        "gross_revenue",
        "collected_revenue",
        F.col("margin").alias("total_margin"),
        "avg_order_value",
        "items_sold",
        safe_divide("margin", "gross_revenue").alias("margin_pct"),
    )


def _aggregate_sales_by_period(order_fact: DataFrame, period: Column) -> DataFrame:
    return (
        order_fact.filter(has_order_status("completed"))
        .groupBy(period)
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct("customer_id").alias("unique_customers"),
            money_sum("order_total").alias("gross_revenue"),
            money_sum("amount_paid").alias("collected_revenue"),
            money_sum("gross_margin").alias("margin"),
            total("total_quantity").alias("items_sold"),
            mean("order_total").alias("avg_order_value"),
        )
    )
