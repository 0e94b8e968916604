"""The customer dimension and the rules for assigning customer segments and revenue tiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import days_between, money, month_of, safe_divide
from tillhouse.models.staging import Shop
from tillhouse.settings import Settings

CUSTOMER_SEGMENTS = ("prospect", "new", "returning", "loyal")
REVENUE_TIERS = ("none", "low", "medium", "high")


def customer_segment(order_count: Column) -> Column:
    """Return the customer segment for an order count."""
    return (
        F.when(order_count >= 4, "loyal")
        .when(order_count >= 2, "returning")
        .when(order_count == 1, "new")
        .otherwise("prospect")
    )


def revenue_tier(revenue: Column) -> Column:
    """Return the tier for a customer's total order revenue."""
    return (
        F.when(revenue >= 2000, "high")
        .when(revenue >= 500, "medium")
        .when(revenue > 0, "low")
        .otherwise("none")
    )


def build_customer_dimension(
    shop: Shop, order_fact: DataFrame, settings: Settings
) -> DataFrame:
    """Build the customer dimension: every customer with lifetime metrics, segment, revenue tier and recency.

    The metrics cover all orders in the order fact, including returned and cancelled ones.
    """
    customer_metrics = order_fact.groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        F.sum("order_total").alias("revenue"),
        F.sum("gross_margin").alias("margin"),
        F.sum("total_quantity").alias("items"),
        F.size(F.collect_set(month_of("order_date"))).cast("bigint").alias("months"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return shop.customers.join(customer_metrics, "customer_id", "left").select(
        "customer_id",
        "full_name",
        "email",
        "country",
        F.col("created_at").alias("customer_since"),
        F.zeroifnull("orders").alias("lifetime_orders"),
        money("revenue").alias("lifetime_revenue"),
        money("margin").alias("lifetime_margin"),
        safe_divide("revenue", "orders").alias("avg_order_value"),
        F.zeroifnull("items").alias("lifetime_items"),
        F.zeroifnull("months").alias("active_months"),
        "first_order_date",
        "last_order_date",
        customer_segment(F.col("orders")).alias("customer_segment"),
        revenue_tier(F.col("revenue")).alias("revenue_tier"),
        days_between("last_order_date", F.lit(settings.today)).alias(
            "days_since_last_order"
        ),
    )
