"""Product performance and the product dimension.

Sales, reviews and inventory are each pre-aggregated to one row per product, so map-side aggregation
handles skew from best sellers. Each product has a single cost, so cost and margin are derived from
total units and the dimension never has to join the catalogue to the order lines.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import MONEY, mean, money, safe_divide, total
from tillhouse.models.codes import has_order_status
from tillhouse.models.orders import get_order_lines
from tillhouse.models.staging import Shop, Source, read_shop
from tillhouse.operators import lookup

STOCK_STATUSES = ("in_stock", "low_stock", "out_of_stock")
RATING_TIERS = ("excellent", "good", "average", "poor", "no_reviews")


def stock_status(available: Column) -> Column:
    """Classify available stock. Zero or null is out of stock; negative (oversold) is low stock."""
    return (
        F.when(available >= 10, "in_stock")
        .when(available != 0, "low_stock")
        .otherwise("out_of_stock")
    )


def rating_tier(avg_rating: Column) -> Column:
    return (
        F.when(avg_rating.isNull(), "no_reviews")
        .when(avg_rating >= 4.5, "excellent")
        .when(avg_rating >= 4, "good")
        .when(avg_rating >= 3, "average")
        .otherwise("poor")
    )


def return_rate() -> Column:
    """Aggregate the share of units in returned orders. Expects order lines with their order status."""
    return safe_divide(
        total(F.when(has_order_status("returned"), F.col("quantity"))),
        F.sum("quantity"),
    )


def int_product_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute sales, margin, return, review and inventory metrics for each product id in an existing order.

    Orders are included regardless of status or total, so these figures intentionally differ from the order fact.
    """
    shop = read_shop(spark, source)
    order_lines = lookup(
        get_order_lines(shop, shop.orders),
        shop.products.select("product_id", "price"),
        "product_id",
    )
    discounted_revenue = _revenue_where(F.col("unit_price") < F.col("price")).alias(
        "discounted_revenue"
    )
    catalogue = lookup(
        shop.products,
        shop.categories.select("category_id", "category_name"),
        "category_id",
    )
    return (
        _aggregate_product_sales(order_lines, discounted_revenue)
        .join(catalogue, "product_id", "left")
        .join(_aggregate_product_reviews(shop), "product_id", "left")
        .join(_aggregate_product_inventory(shop), "product_id", "left")
        .select(
            "product_id",
            "product_name",
            "category_name",
            F.col("orders").alias("total_orders"),
            F.col("units").alias("total_units_sold"),
            F.col("revenue").cast(MONEY).alias("total_revenue"),
            (F.col("units") * F.col("cost")).cast(MONEY).alias("total_cost"),
            _sales_margin().cast(MONEY).alias("total_margin"),
            "avg_selling_price",
            "completed_revenue",
            "discounted_revenue",
            "return_rate",
            *_fill_nulls_with_zero("review_count"),
            "avg_rating",
            *_fill_nulls_with_zero(
                "positive_reviews", "negative_reviews", "verified_reviews"
            ),
            *_fill_nulls_with_zero("inventory_available", "inventory_reserved"),
            F.col("needs_reorder").eqNullSafe(True).alias("needs_reorder"),
        )
    )


def build_product_dimension(shop: Shop) -> DataFrame:
    """Build one row per product with its category, supplier, sales, reviews, stock status and rating tier.

    Reviews are left-joined to sales, so a product that was never sold shows no reviews.
    """
    performance = _aggregate_product_sales(get_order_lines(shop, shop.orders)).join(
        _aggregate_product_reviews(shop), "product_id", "left"
    )
    return (
        _enrich_products(shop)
        .join(performance, "product_id", "left")
        .join(_aggregate_product_inventory(shop), "product_id", "left")
        .select(
            "product_id",
            "product_name",
            F.col("price").alias("current_price"),
            F.col("cost").alias("unit_cost"),
            F.col("margin").alias("unit_margin"),
            "category.*",
            "supplier.*",
            F.zeroifnull("orders").alias("lifetime_orders"),
            F.zeroifnull("units").alias("lifetime_units_sold"),
            money("revenue").alias("lifetime_revenue"),
            money(_sales_margin()).alias("lifetime_margin"),
            "avg_selling_price",
            money("completed_revenue").alias("completed_revenue"),
            "return_rate",
            *_fill_nulls_with_zero("review_count"),
            "avg_rating",
            *_fill_nulls_with_zero("positive_reviews", "negative_reviews"),
            *_fill_nulls_with_zero(
                "inventory_available", "inventory_on_hand", "inventory_reserved"
            ),
            stock_status(F.col("inventory_available")).alias("stock_status"),
            rating_tier(F.col("avg_rating")).alias("rating_tier"),
            F.col("created_at").alias("product_created_at"),
        )
    )


def _enrich_products(shop: Shop) -> DataFrame:
    """Add `category` and `supplier` structs to products. An unmatched struct is null, including its id."""
    parent_categories = shop.categories.selectExpr(
        "category_id AS parent_category_id", "category_name AS parent_category_name"
    )
    categories = lookup(
        shop.categories, parent_categories, "parent_category_id"
    ).select(
        "category_id",
        F.struct("category_id", "category_name", "parent_category_name").alias(
            "category"
        ),
    )
    supplier_struct = F.struct(
        "supplier_id",
        "supplier_name",
        F.col("country").alias("supplier_country"),
        F.col("is_active").alias("supplier_is_active"),
    )
    suppliers = shop.suppliers.select("supplier_id", supplier_struct.alias("supplier"))
    return lookup(
        lookup(shop.products, categories, "category_id"), suppliers, "supplier_id"
    )


def _aggregate_product_sales(order_lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    return order_lines.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").alias("units"),
        F.sum(F.when(F.isnotnull("unit_price"), F.col("quantity"))).alias(
            "priced_units"
        ),
        F.sum("line_total").alias("revenue"),
        mean("unit_price").alias("avg_selling_price"),
        _revenue_where(has_order_status("completed")).alias("completed_revenue"),
        return_rate().alias("return_rate"),
        *extra_aggs,
    )


def _revenue_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("line_total")).otherwise(0)).cast(MONEY)


def _sales_margin() -> Column:
    """Compute revenue minus cost. Unpriced lines have no margin, so their units are excluded from cost."""
    return F.col("revenue") - F.col("priced_units") * F.col("cost")


def _aggregate_product_reviews(shop: Shop) -> DataFrame:
    return shop.reviews.groupBy("product_id").agg(
        F.count("*").alias("review_count"),
        mean("rating").alias("avg_rating"),
        F.count_if(F.col("rating") >= 4).alias("positive_reviews"),
        F.count_if(F.col("rating") <= 2).alias("negative_reviews"),
        F.count_if("is_verified_purchase").alias("verified_reviews"),
    )


def _aggregate_product_inventory(shop: Shop) -> DataFrame:
    return shop.inventory.groupBy("product_id").agg(
        F.sum("quantity_available").alias("inventory_available"),
        F.sum("quantity_on_hand").alias("inventory_on_hand"),
        F.sum("quantity_reserved").alias("inventory_reserved"),
        F.bool_or("is_below_reorder_point").alias("needs_reorder"),
    )


def _fill_nulls_with_zero(*column_names: str) -> list[Column]:
    return [F.zeroifnull(name).alias(name) for name in column_names]
