"""Reports on the category hierarchy, and on sales and reviews by category."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions import money, month_of, total
from tillhouse.models.orders import get_completed_lines
from tillhouse.models.reviews import NPS_CATEGORIES, nps_category, get_product_names
from tillhouse.models.staging import Source, read_shop
from tillhouse.operators import lookup
from tillhouse.operators.hierarchy import find_ancestor_paths


def category_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Return each category's path from the root, at any depth.

    `outcome` is "rooted", "missing_parent" or "loop". For the last two, `root_id` is null and
    the path holds the categories visited before the missing parent or cycle was detected.
    """
    categories = read_shop(spark, source).categories.select(
        "category_id", "category_name", "parent_category_id"
    )
    path_from_root = F.reverse("path")
    return find_ancestor_paths(categories, "category_id", "parent_category_id").select(
        "category_id",
        "outcome",
        F.when(F.col("outcome") == "rooted", path_from_root[0]["category_id"]).alias(
            "root_id"
        ),
        (F.size("path") - 1).alias("depth"),
        path_from_root["category_id"].alias("path_ids"),
        path_from_root["category_name"].alias("path_names"),
    )


def category_subtree_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up completed sales for each category and all of its descendants.

    An order that spans several subcategories counts once for their parent.
    """
    shop = read_shop(spark, source)
    ancestors = category_paths(spark, shop).select(
        "category_id", F.explode("path_ids").alias("ancestor_id")
    )
    subtree_sizes = (
        ancestors.join(
            shop.products.groupBy("category_id").count(), "category_id", "left"
        )
        .groupBy("ancestor_id")
        .agg(
            F.count("*").alias("category_count"), total("count").alias("product_count")
        )
    )
    lines = lookup(
        get_completed_lines(shop),
        shop.products.select("product_id", "category_id"),
        "product_id",
        "inner",
    )
    # Pre-aggregate to limit skew from large orders, then partition by order to deduplicate orders per ancestor locally.
    order_category_totals = (
        lines.groupBy("order_id", "category_id")
        .agg(F.sum("quantity").alias("units"), F.sum("line_total").alias("amount"))
        .repartition("order_id")
    )
    subtree_sales = (
        lookup(order_category_totals, ancestors, "category_id", "inner")
        .groupBy("ancestor_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("units").alias("units"),
            F.sum("amount").alias("revenue"),
            F.sum(
                F.when(F.col("category_id") == F.col("ancestor_id"), F.col("amount"))
            ).alias("own_revenue"),
        )
    )
    subtrees = subtree_sizes.join(
        subtree_sales, "ancestor_id", "left"
    ).withColumnRenamed("ancestor_id", "category_id")
    return shop.categories.join(subtrees, "category_id").select(
        "category_id",
        "category_name",
        "category_count",
        "product_count",
        F.zeroifnull("orders").alias("orders_count"),
        F.zeroifnull("units").alias("units_sold"),
        money("revenue").alias("revenue"),
        money("own_revenue").alias("own_revenue"),
    )


def category_nps_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the monthly net promoter score (NPS) per category name and its month-over-month change.

    The change is null if the previous month has no reviews.
    """
    shop = read_shop(spark, source)
    reviews = lookup(
        shop.reviews.filter(F.isnotnull("reviewed_at")),
        get_product_names(shop),
        "product_id",
    )
    category_window = Window.partitionBy("product_category").orderBy("month")
    is_consecutive = F.lag("month").over(category_window) == F.add_months("month", -1)
    return (
        reviews.groupBy("product_category", month_of("reviewed_at").alias("month"))
        .agg(
            F.count("*").alias("review_count"),
            *(
                F.count_if(nps_category(F.col("rating")) == group).alias(f"{group}s")
                for group in NPS_CATEGORIES
            ),
        )
        .withColumn(
            "nps",
            100 * (F.col("promoters") - F.col("detractors")) / F.col("review_count"),
        )
        .withColumn(
            "nps_change",
            F.when(is_consecutive, F.col("nps") - F.lag("nps").over(category_window)),
        )
    )
