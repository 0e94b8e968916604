"""Product, supplier, pricing and inventory reports."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions import (
    days_between,
    money,
    money_sum,
    month_of,
    safe_divide,
    total,
)
from tillhouse.models.orders import get_completed_lines, get_order_lines
from tillhouse.models.products import return_rate
from tillhouse.models.staging import Source, read_shop
from tillhouse.operators import OrderedGroups, lookup, materialize
from tillhouse.settings import DEFAULT_SETTINGS, Settings


def top_products_per_category(
    spark: SparkSession, source: Source, *, top: int = 5
) -> DataFrame:
    """Return the top products by completed revenue per category and month, breaking ties by lowest id."""
    shop = read_shop(spark, source)
    catalogue = lookup(
        shop.products,
        shop.categories.select("category_id", "category_name"),
        "category_id",
        "inner",
    )
    # Spark also applies the rank limit before the shuffle, so large categories don't cause skew.
    rank_window = Window.partitionBy("category_id", "month").orderBy(
        F.desc("revenue"), "product_id"
    )
    return (
        get_completed_lines(shop)
        .filter(F.isnotnull("order_date"))
        .groupBy("product_id", month_of("order_date").alias("month"))
        .agg(
            money_sum("line_total").alias("revenue"),
            total("quantity").alias("units_sold"),
        )
        .join(catalogue, "product_id")
        .withColumn("sales_rank", F.row_number().over(rank_window))
        .filter(F.col("sales_rank") <= top)
        .select(
            "category_id",
            "month",
            "sales_rank",
            "category_name",
            "product_id",
            "product_name",
            "revenue",
            "units_sold",
        )
    )


def product_revenue_pareto(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all products with completed revenue and assign ABC classes by cumulative revenue share.

    Class A covers the first 80%, B the next 15% and C the rest. A product that crosses a threshold
    is assigned to the class in which it starts.
    """
    shop = read_shop(spark, source)
    product_revenue = materialize(
        get_completed_lines(shop)
        .groupBy("product_id")
        .agg(money_sum("line_total").alias("revenue"))
        .filter(F.col("revenue") > 0)
        .join(shop.products, "product_id", "left_semi")
    )
    total_revenue = F.lit(product_revenue.agg(money_sum("revenue")).first()[0])
    prior_sum_x100 = (F.col("cumulative_revenue") - F.col("revenue")) * 100
    abc_class = (
        F.when(prior_sum_x100 < total_revenue * 80, "A")
        .when(prior_sum_x100 < total_revenue * 95, "B")
        .otherwise("C")
    )
    return (
        OrderedGroups(product_revenue, [], [-F.col("revenue"), "product_id"])
        .with_running_totals(sales_rank=F.lit(1), cumulative_revenue="revenue")
        .withColumns(
            {
                "cumulative_share": safe_divide("cumulative_revenue", total_revenue),
                "abc_class": abc_class,
            }
        )
    )


def supplier_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each supplier's product count, sales, margin, return rate, ratings and inventory value.

    Includes orders of any status and, unlike the product dimension, reviews of unsold products.
    """
    shop = read_shop(spark, source)
    products = shop.products.select("product_id", "supplier_id", "cost")
    sales_stats = (
        lookup(get_order_lines(shop, shop.orders), products, "product_id", "inner")
        .groupBy("supplier_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("quantity").alias("units"),
            F.sum("line_total").alias("revenue"),
            F.sum(F.col("quantity") * (F.col("unit_price") - F.col("cost"))).alias(
                "margin"
            ),
            return_rate().alias("return_rate"),
        )
    )
    review_stats = shop.reviews.groupBy("product_id").agg(
        F.count("*").alias("reviews"),
        F.count("rating").alias("ratings"),
        F.sum("rating").alias("stars"),
    )
    stock = shop.inventory.groupBy("product_id").agg(
        F.sum("quantity_on_hand").alias("on_hand")
    )
    catalogue_stats = (
        products.join(review_stats, "product_id", "left")
        .join(stock, "product_id", "left")
        .groupBy("supplier_id")
        .agg(
            F.count("*").alias("products"),
            F.sum("reviews").alias("reviews"),
            safe_divide(F.sum("stars"), F.sum("ratings"), default=None).alias(
                "avg_rating"
            ),
            F.sum(F.col("on_hand") * F.col("cost")).alias("stock_value"),
        )
    )
    return (
        shop.suppliers.join(catalogue_stats, "supplier_id", "left")
        .join(sales_stats, "supplier_id", "left")
        .select(
            "supplier_id",
            "supplier_name",
            "is_active",
            F.zeroifnull("products").alias("product_count"),
            F.zeroifnull("orders").alias("orders_count"),
            F.zeroifnull("units").alias("units_sold"),
            money("revenue").alias("revenue"),
            money("margin").alias("margin"),
            F.zeroifnull("return_rate").alias("return_rate"),
            F.zeroifnull("reviews").alias("review_count"),
            "avg_rating",
            money("stock_value").alias("stock_value"),
        )
    )


def discount_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the cost of discounts on completed orders and their relationship to units sold, per category.

    Discount depth is a line's discount as a fraction of the current list price, negative for a premium.
    `units_per_depth` is the least-squares slope of quantity on depth, or null if depth is constant.
    """
    shop = read_shop(spark, source)
    list_prices = shop.products.filter(F.col("price") > 0).select(
        "product_id", "category_id", "price"
    )
    lines = lookup(
        get_completed_lines(shop).dropna(subset=["quantity", "unit_price"]),
        list_prices,
        "product_id",
        "inner",
    )
    discount = F.col("price") - F.col("unit_price")
    # Divide integer cents so that equal fractions produce identical doubles.
    depth = (discount * 100).cast("bigint") / (F.col("price") * 100).cast("bigint")
    quantity = F.col("quantity")
    return lines.groupBy("category_id").agg(
        F.count("*").alias("line_count"),
        F.count_if(discount > 0).alias("discounted_lines"),
        money_sum(F.when(discount > 0, quantity * discount)).alias("discount_given"),
        F.avg(F.when(discount > 0, quantity)).alias("avg_units_discounted"),
        F.avg(F.when(discount <= 0, quantity)).alias("avg_units_other"),
        F.when(F.min(depth) < F.max(depth), F.regr_slope(quantity, depth)).alias(
            "units_per_depth"
        ),
    )


def inventory_reorder_list(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List products at their reorder point in any warehouse, with the warehouses, supplier and days of cover.

    `days_of_cover` is available stock divided by average daily completed sales over the 30 days before today.
    """
    shop = read_shop(spark, source)
    is_low_stock = F.col("is_below_reorder_point")
    low_stock = (
        shop.inventory.groupBy("product_id")
        .agg(
            F.bool_or(is_low_stock).alias("needs_reorder"),
            F.sort_array(
                F.collect_set(F.when(is_low_stock, F.col("warehouse_location")))
            ).alias("low_warehouses"),
            total("quantity_available").alias("available"),
        )
        .filter("needs_reorder")
    )
    demand = (
        get_completed_lines(shop)
        .filter(
            F.col("order_date").between(
                settings.today - timedelta(days=30), settings.today - timedelta(days=1)
            )
        )
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    products = low_stock.join(shop.products, "product_id").join(
        demand, "product_id", "left"
    )
    return lookup(
        products, shop.suppliers.select("supplier_id", "is_active"), "supplier_id"
    ).select(
        "product_id",
        "supplier_id",
        F.col("is_active").alias("supplier_is_active"),
        "low_warehouses",
        "available",
        F.zeroifnull("units").alias("units_30d"),
        F.when(F.col("units") > 0, 30.0 * F.col("available") / F.col("units")).alias(
            "days_of_cover"
        ),
    )


def idle_stock_by_warehouse(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Value each warehouse's stock at cost, bucketed by days since each product's last completed sale.

    Reserved units count as stock. Units with an unknown product or cost are reported as `uncosted_units`, not valued.
    """
    shop = read_shop(spark, source)
    last_sales = (
        get_completed_lines(shop)
        .filter((F.col("quantity") > 0) & (F.col("order_date") <= settings.today))
        .groupBy("product_id")
        .agg(
            days_between(F.max("order_date"), F.lit(settings.today)).alias("idle_days")
        )
    )
    stock = (
        shop.inventory.filter(F.col("quantity_on_hand") > 0)
        .groupBy("product_id", "warehouse_location")
        .agg(F.sum("quantity_on_hand").alias("units"))
    )
    idle_days = F.col("idle_days")
    idle_bucket = (
        F.when(idle_days <= 30, "0_30")
        .when(idle_days <= 90, "31_90")
        .when(idle_days <= 180, "91_180")
        .when(idle_days > 180, "over_180")
        .otherwise("never_sold")
    )
    return (
        lookup(
            lookup(stock, last_sales, "product_id"),
            shop.products.select("product_id", "cost"),
            "product_id",
        )
        .groupBy("warehouse_location", idle_bucket.alias("idle_band"))
        .agg(
            F.count("product_id").alias("product_count"),
            F.sum("units").alias("units_on_hand"),
            money_sum(F.col("units") * F.col("cost")).alias("stock_value"),
            total(F.when(F.isnull("cost"), F.col("units"))).alias("uncosted_units"),
        )
    )
