"""Payment method and accounts receivable reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions import days_between, money_sum, month_of, safe_divide
from tillhouse.models.codes import has_payment_status
from tillhouse.models.orders import get_completed_sales, with_payments
from tillhouse.models.staging import Source, read_shop
from tillhouse.settings import DEFAULT_SETTINGS, Settings


def payment_method_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute attempts, success rate and share of the amount collected by payment method and month."""
    shop = read_shop(spark, source)
    return (
        shop.payments.groupBy(month_of("created_at").alias("month"), "payment_method")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(has_payment_status("success")).alias("successes"),
            money_sum(F.when(has_payment_status("success"), F.col("amount"))).alias(
                "collected"
            ),
            money_sum(F.when(has_payment_status("refunded"), F.col("amount"))).alias(
                "refunded"
            ),
        )
        .join(shop.payment_methods, "payment_method", "left")
        .select(
            "month",
            *shop.payment_methods.columns,
            "attempts",
            "successes",
            safe_divide("successes", "attempts").alias("success_rate"),
            "collected",
            "refunded",
            safe_divide(
                "collected", F.sum("collected").over(Window.partitionBy("month"))
            ).alias("collected_share"),
        )
    )


def receivables_aging(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split each customer's outstanding sales balance into aging buckets. Overpayments don't offset other orders."""
    shop = read_shop(spark, source)
    balance = F.col("amount_outstanding")
    age_days = days_between("order_date", F.lit(settings.today))
    aging_buckets = {
        "due_0_30": age_days <= 30,
        "due_31_60": age_days.between(31, 60),
        "due_61_90": age_days.between(61, 90),
        "due_over_90": age_days > 90,
        "due_undated": age_days.isNull(),
    }
    return (
        with_payments(get_completed_sales(shop, settings), shop)
        .filter(balance > 0)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("unpaid_orders"),
            money_sum(balance).alias("amount_outstanding"),
            *(
                money_sum(F.when(in_bucket, balance)).alias(bucket)
                for bucket, in_bucket in aging_buckets.items()
            ),
        )
    )
