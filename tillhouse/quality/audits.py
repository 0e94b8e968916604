"""Cross-table audits that detect issues single-column checks cannot."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import (
    chronological,
    earliest,
    latest,
    lower_case,
    micros_between,
    money_sum,
)
from tillhouse.models.codes import has_event_type, has_order_status, has_payment_status
from tillhouse.models.dates import in_calendar
from tillhouse.models.events import event_sort_keys, filter_traceable_events
from tillhouse.models.orders import aggregate_line_totals, meets_min_order_amount
from tillhouse.models.reviews import CUSTOMER_PRODUCT_KEY, build_review_histories
from tillhouse.models.staging import Source, read_shop
from tillhouse.operators import OrderedGroups, lookup
from tillhouse.settings import DEFAULT_SETTINGS, Settings

# Maps each terminal event type to the order status it implies.
TERMINAL_EVENT_STATUSES = {
    "delivered": "completed",
    "cancelled": "cancelled",
    "refunded": "returned",
}


def revenue_reconciliation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile revenue across marts by bucketing each order line by the first rule that excludes it.

    The "daily_sales" bucket equals the daily mart's revenue. Adding "outside_calendar" gives the
    monthly mart's, and also adding "not_completed" gives the order fact table's. The product dimension
    covers known products in every bucket except "no_order", so it includes "below_minimum".
    """
    shop = read_shop(spark, source)
    order_lines = lookup(
        shop.order_items,
        shop.products.select("product_id", F.lit(True).alias("listed")),
        "product_id",
    )

    def build_subtotal(product_known: bool) -> Column:
        is_match = F.isnotnull("listed") == product_known
        return F.struct(
            F.lit(product_known).alias("product_known"),
            F.count_if(is_match).alias("lines"),
            F.sum(F.when(is_match, F.col("line_total"))).alias("revenue"),
        )

    orders = shop.orders.select(
        "order_id", "order_status", "order_date", F.lit(True).alias("order_exists")
    )
    bucket = (
        F.when(F.isnull("order_exists"), "no_order")
        .when(~meets_min_order_amount(settings), "below_minimum")
        .when(
            has_order_status("completed") & in_calendar("order_date", settings),
            "daily_sales",
        )
        .when(has_order_status("completed"), "outside_calendar")
        .otherwise("not_completed")
    )
    return (
        aggregate_line_totals(
            order_lines,
            F.array(build_subtotal(True), build_subtotal(False)).alias("parts"),
        )
        .join(orders, "order_id", "left")
        .select(bucket.alias("bucket"), F.inline("parts"))
        .filter(F.col("lines") > 0)
        .groupBy("bucket", "product_known")
        .agg(F.sum("lines").alias("line_count"), money_sum("revenue").alias("revenue"))
    )


def order_status_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders whose status differs from the one implied by their latest terminal event.

    An order with events but no terminal event should be "processing". Orders without a timestamped
    event can't be validated and are excluded.
    """
    shop = read_shop(spark, source)
    implied_status = F.coalesce(
        *(
            F.when(has_event_type(event), status)
            for event, status in TERMINAL_EVENT_STATUSES.items()
        )
    )
    terminal_event = F.struct(
        implied_status.alias("status"), "event_id", "event_timestamp"
    )
    latest_terminal_events = (
        filter_traceable_events(shop.order_events)
        .groupBy("order_id")
        .agg(
            latest(
                terminal_event,
                event_sort_keys(),
                among=has_event_type(*TERMINAL_EVENT_STATUSES),
            ).alias("closing")
        )
    )
    return (
        shop.orders.join(latest_terminal_events, "order_id")
        .select(
            "order_id",
            "order_status",
            F.coalesce("closing.status", F.lit("processing")).alias("implied_status"),
            F.col("closing.event_id").alias("closing_event_id"),
            F.col("closing.event_timestamp").alias("closed_at"),
        )
        .filter(~F.col("order_status").eqNullSafe(F.col("implied_status")))
    )


def review_purchase_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per suspicious review and finding.

    Findings are "verified_without_purchase", "before_purchase" (written before the first purchase)
    and "repeat" (the customer had already reviewed the product).
    """
    shop = read_shop(spark, source)
    findings = F.array(
        F.when(
            F.col("is_verified_purchase") & F.isnull("purchased"),
            "verified_without_purchase",
        ),
        F.when(
            F.col("reviewed_at").cast("date") < F.col("first_purchase_date"),
            "before_purchase",
        ),
        F.when(F.col("review_id") != F.col("first_review_id"), "repeat"),
    )
    return (
        lookup(shop.reviews, build_review_histories(shop), CUSTOMER_PRODUCT_KEY)
        .select(
            "review_id", F.explode(findings).alias("finding"), *CUSTOMER_PRODUCT_KEY
        )
        .filter(F.isnotnull("finding"))
    )


def duplicate_customer_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return accounts that share an email address after trimming and lowercasing.

    Each row includes the group's oldest account as the merge target, and order counts for the account and group.
    """
    shop = read_shop(spark, source)
    order_counts = shop.orders.groupBy("customer_id").count()
    accounts = (
        shop.customers.withColumn("email_key", lower_case(F.trim("email")))
        .filter(F.trim("email") != "")
        .join(order_counts, "customer_id", "left")
        .withColumn("own_orders", F.zeroifnull("count"))
    )
    email_groups = accounts.groupBy("email_key").agg(
        earliest("customer_id", chronological("created_at", "customer_id")).alias(
            "main_customer_id"
        ),
        F.count("*").alias("accounts"),
        F.sum("own_orders").alias("group_orders"),
    )
    return lookup(
        accounts, email_groups.filter(F.col("accounts") > 1), "email_key", "inner"
    ).select(
        "customer_id",
        "email_key",
        "main_customer_id",
        "accounts",
        "own_orders",
        "group_orders",
    )


def duplicate_payments(
    spark: SparkSession, source: Source, *, within_seconds: int = 600
) -> DataFrame:
    """Find likely double charges: successful payments soon after one with the same order, amount and method."""
    charge_keys = ["order_id", "amount", "payment_method"]
    sort_keys = ["created_at", "payment_id"]
    charges = (
        read_shop(spark, source)
        .payments.filter(has_payment_status("success"))
        .dropna(subset=[*charge_keys, *sort_keys])
    )
    return (
        OrderedGroups(charges, charge_keys, sort_keys, carry=sort_keys)
        .with_previous()
        .withColumn(
            "seconds_apart",
            micros_between("previous_created_at", "created_at") / 1_000_000,
        )
        .filter(F.col("seconds_apart") <= within_seconds)
        .select("payment_id", *charge_keys, "previous_payment_id", "seconds_apart")
    )
