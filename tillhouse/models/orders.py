"""Intermediate order models and the order fact, built from orders, order lines and payments.

Lines and payments are pre-aggregated to one row per order before being joined to orders, so skewed
orders benefit from map-side aggregation and the joins are one-to-one.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import money, safe_divide
from tillhouse.models.codes import has_order_status, has_payment_status
from tillhouse.models.staging import Shop, Source, read_shop
from tillhouse.operators import lookup
from tillhouse.settings import Settings

_HEADER_COLUMNS = ("order_status", "order_date", "shipping_date", "days_to_ship")
_BALANCE_COLUMNS = (
    "item_count",
    "total_quantity",
    "order_total",
    "amount_paid",
    "amount_outstanding",
)


def aggregate_line_totals(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate lines by `order_id` into `item_count`, `total_quantity`, `order_total` and any `extra_aggs`."""
    return lines.groupBy("order_id").agg(
        F.count("*").alias("item_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("line_total").alias("order_total"),
        *extra_aggs,
    )


def meets_min_order_amount(settings: Settings) -> Column:
    return F.zeroifnull("order_total") >= settings.min_order_amount


def counted_orders(shop: Shop, settings: Settings) -> DataFrame:
    """Return orders of any status that meet the order fact's minimum amount, with only line totals added."""
    return _with_totals(shop.orders, aggregate_line_totals(shop.order_items)).filter(
        meets_min_order_amount(settings)
    )


def get_completed_sales(shop: Shop, settings: Settings) -> DataFrame:
    """Return completed orders that meet the minimum order amount."""
    return counted_orders(shop, settings).filter(has_order_status("completed"))


def get_order_lines(shop: Shop, orders: DataFrame) -> DataFrame:
    """Return the lines of the given orders, with each order's customer, status and date."""
    headers = orders.select("order_id", "customer_id", "order_status", "order_date")
    return lookup(shop.order_items, headers, "order_id", "inner")


def get_completed_lines(shop: Shop) -> DataFrame:
    """Return the lines of completed orders, regardless of order total."""
    return get_order_lines(shop, shop.orders.filter(has_order_status("completed")))


def with_payments(orders: DataFrame, shop: Shop) -> DataFrame:
    """Add the paid and outstanding amounts to orders, which must have an `order_total` column.

    `payment_method` and `payment_status` are each the lexicographic maximum over all payment attempts,
    so they may come from different payments.
    """
    payments = shop.payments.groupBy("order_id").agg(
        F.sum(F.when(has_payment_status("success"), F.col("amount"))).alias(
            "amount_paid"
        ),
        F.max("payment_method").alias("payment_method"),
        F.max("payment_status").alias("payment_status"),
    )
    amount_paid = money("amount_paid")
    return orders.join(payments, "order_id", "left").withColumns(
        {
            "amount_paid": amount_paid,
            "amount_outstanding": money(F.col("order_total") - amount_paid),
        }
    )


def int_customer_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return all orders, including empty and below-minimum ones, with totals and paid and outstanding amounts."""
    shop = read_shop(spark, source)
    orders = with_payments(
        _with_totals(shop.orders, aggregate_line_totals(shop.order_items)), shop
    )
    return orders.select(
        "customer_id", "order_id", *_HEADER_COLUMNS, *_BALANCE_COLUMNS, "created_at"
    )


def int_order_items_enriched(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich every order line with its product, category, cost, margin and price type.

    The price type compares the charged price with the current list price. It defaults to
    "premium" when either price or the product is missing.
    """
    shop = read_shop(spark, source)
    categories = shop.categories.select(
        "category_id", "category_name", "parent_category_id"
    )
    product_catalog = lookup(shop.products, categories, "category_id")
    line_cost = F.col("quantity") * F.col("cost")
    price_diff = F.col("unit_price") - F.col("price")
    price_type = (
        F.when(price_diff < 0, "discounted")
        .when(price_diff == 0, "full_price")
        .otherwise("premium")
    )
    return lookup(shop.order_items, product_catalog, "product_id").select(
        "order_item_id",
        "order_id",
        "product_id",
        "product_name",
        *categories.columns,
        "supplier_id",
        "quantity",
        "unit_price",
        F.col("price").alias("current_price"),
        F.col("cost").alias("unit_cost"),
        "line_total",
        line_cost.alias("line_cost"),
        (F.col("line_total") - line_cost).alias("line_margin"),
        price_type.alias("price_type"),
    )


def build_order_fact(shop: Shop, settings: Settings) -> DataFrame:
    """Build the order fact: one row per order meeting the minimum amount, with totals, payments, cost and margin.

    When no line has a known margin, `margin_pct` is null but `gross_margin` is 0.
    """
    totals = aggregate_line_totals(
        int_order_items_enriched(shop.spark, shop),
        # Orders have few categories, so collecting a set alongside the sums is cheap and avoids an extra shuffle.
        F.size(F.collect_set("category_name")).cast("bigint").alias("category_count"),
        F.count_if(F.col("price_type") == "discounted").alias("discounted_items"),
        F.sum("line_cost").alias("known_cost"),
        F.sum("line_margin").alias("known_margin"),
    )
    orders = with_payments(
        _with_totals(shop.orders, totals).filter(meets_min_order_amount(settings)), shop
    )
    # Deduplicating on the join key lets Spark eliminate this join for queries that don't use the labels.
    payment_methods = shop.payment_methods.dropDuplicates(["payment_method"])
    return orders.join(payment_methods, "payment_method", "left").select(
        "order_id",
        "customer_id",
        *_HEADER_COLUMNS,
        *_BALANCE_COLUMNS,
        "payment_method",
        "payment_method_label",
        F.col("is_digital").alias("is_digital_payment"),
        "payment_status",
        F.zeroifnull("category_count").alias("category_count"),
        F.zeroifnull("discounted_items").alias("discounted_items"),
        money("known_cost").alias("total_cost"),
        money("known_margin").alias("gross_margin"),
        safe_divide("known_margin", "order_total").alias("margin_pct"),
        "created_at",
    )


def _with_totals(orders: DataFrame, totals: DataFrame) -> DataFrame:
    return orders.join(totals, "order_id", "left").withColumns(
        {
            "item_count": F.zeroifnull("item_count"),
            "total_quantity": F.zeroifnull("total_quantity"),
            "order_total": money("order_total"),
        }
    )
