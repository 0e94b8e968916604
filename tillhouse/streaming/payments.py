"""Streaming jobs for payments.

Joins run as batch queries inside each micro-batch. Spark can't split a skewed key in a streaming
join, so an order with many payments would cause a straggler task with oversized state.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions import money_sum
from tillhouse.models.codes import has_payment_status
from tillhouse.models.staging import Shop, read_shop, apply_staging_view
from tillhouse.operators import lookup, matching, materialize, narrowed
from tillhouse.sources.parquet import stream_table
from tillhouse.streaming.sinks import start_foreach_batch_query
from tillhouse.warehouse import Warehouse

DAILY_COLLECTIONS = "daily_collections"
ORDER_PAYMENT_MATCHES = "order_payment_matches"


def start_daily_collections(
    raw_payments: DataFrame, shop: Shop, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Keep the money collected per day and customer country in `live.daily_collections`."""
    table = warehouse.table("live", DAILY_COLLECTIONS)
    keys = ["payment_date", "country"]

    def sum_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("payment_count").alias("payment_count"),
            money_sum("collected").alias("collected"),
        )

    def merge_batch(payments: DataFrame, batch_id: int) -> None:
        # The batch ID is committed with the totals so that a replayed batch isn't double-counted.
        if batch_id <= table.note("last_batch", -1):
            return
        current_shop = shop.reopened()
        row_count = payments.count()
        orders = narrowed(current_shop.orders, payments, "order_id", row_count).select(
            "order_id", "customer_id"
        )
        customers = narrowed(
            current_shop.customers, orders, "customer_id", row_count
        ).select("customer_id", "country")
        payments = lookup(
            lookup(payments, orders, "order_id"), customers, "customer_id"
        )
        totals = sum_totals(
            payments.selectExpr(
                "date(paid_at) AS payment_date",
                "country",
                "1 AS payment_count",
                "amount AS collected",
            )
        )
        if table.exists():
            totals = materialize(totals)
            totals = sum_totals(
                totals.unionByName(
                    lookup(table.read(), totals, keys, "left_semi", nulls_match=True)
                )
            )
        table.upsert(totals, keys, last_batch=batch_id)

    return start_foreach_batch_query(
        _stage_successful_payments(raw_payments), table, merge_batch, every
    )


def start_order_payment_matches(
    raw_orders: DataFrame,
    raw_payments: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    within: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Keep in `live.order_payment_matches` each successful payment made `within` its order's entry.

    Either side may arrive first. Orders are remembered in `live.orders_seen`; a payment waits in
    `live.payments_awaiting_order` only until its order has come. A batch probes both tables for its own
    order ids alone, and writes only the rows that it adds or releases.
    """
    matches = warehouse.table("live", ORDER_PAYMENT_MATCHES)
    seen_orders = warehouse.table("live", "orders_seen")
    pending = warehouse.table("live", "payments_awaiting_order")
    orders = apply_staging_view(raw_orders, "stg_orders").selectExpr(
        "order_id", "customer_id", "created_at AS ordered_at"
    )
    payments = _stage_successful_payments(raw_payments).filter(F.isnotnull("order_id"))

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The pending payments table is written last, so its batch ID marks the whole batch as committed.
        if batch_id <= pending.note("last_batch", -1):
            return
        batch_df = materialize(batch_df)
        row_count = batch_df.count()
        new_orders = batch_df.filter(F.isnull("payment_id")).select(*orders.columns)
        new_payments = batch_df.filter(F.isnotnull("payment_id")).select(
            *payments.columns
        )
        seen_orders.upsert(new_orders, ["order_id"])
        if pending.exists():
            new_payments = new_payments.unionByName(
                matching(pending.read(), new_orders, ["order_id"], row_count)
            )
        known_orders = narrowed(seen_orders.read(), batch_df, "order_id", row_count)
        joined = materialize(
            lookup(
                new_payments,
                known_orders.withColumn("has_order", F.lit(True)),
                "order_id",
            )
        )
        in_window = joined.filter(
            F.abs(F.col("paid_at") - F.col("ordered_at")) <= within
        )
        matches.upsert(
            in_window.select(
                "payment_id",
                "order_id",
                "customer_id",
                "amount",
                "ordered_at",
                "paid_at",
            ),
            ["payment_id"],
        )
        # Pending payments always have an order ID, so a null can serve as the delete marker for matched ones.
        changes = joined.withColumn(
            "order_id", F.when(F.isnull("has_order"), F.col("order_id"))
        )
        pending.upsert(
            changes.select(*payments.columns),
            ["payment_id"],
            F.isnull("order_id"),
            last_batch=batch_id,
        )

    return start_foreach_batch_query(
        orders.unionByName(payments, allowMissingColumns=True),
        matches,
        join_batch,
        every,
    )


def stream_daily_collections(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Process all available payment files in `source_dir` and return the totals by day and country."""
    warehouse = warehouse or Warehouse(spark)
    payments = stream_table(spark, source_dir, "raw_payments")
    start_daily_collections(
        payments, read_shop(spark, source_dir), warehouse
    ).awaitTermination()
    return warehouse.table("live", DAILY_COLLECTIONS).read()


def stream_order_payment_match(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Process all available order and payment files and return payments made within 24 hours of their order."""
    warehouse = warehouse or Warehouse(spark)
    orders, payments = (
        stream_table(spark, source_dir, table)
        for table in ("raw_orders", "raw_payments")
    )
    start_order_payment_matches(orders, payments, warehouse).awaitTermination()
    return warehouse.table("live", ORDER_PAYMENT_MATCHES).read()


def _stage_successful_payments(raw_payments: DataFrame) -> DataFrame:
    return (
        apply_staging_view(raw_payments, "stg_payments")
        .filter(has_payment_status("success") & F.isnotnull("created_at"))
        .selectExpr("payment_id", "order_id", "amount", "created_at AS paid_at")
    )
