"""Market basket analysis. A basket is the set of products in one completed order."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models.orders import get_completed_lines
from tillhouse.models.staging import Source, read_shop
from tillhouse.operators import lookup
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.components import connected_components


def products_bought_together(
    spark: SparkSession, source: Source, *, min_orders: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` baskets, with confidence and lift."""
    baskets = Baskets(
        get_completed_lines(read_shop(spark, source)).select("order_id", "product_id"),
        min_orders,
    )
    pairs = baskets.frequent_pairs().toDF("product_a", "product_b", "orders_together")
    for side in "ab":
        pairs = lookup(
            pairs,
            baskets.support.toDF(f"product_{side}", f"orders_{side}"),
            f"product_{side}",
        )
    basket_count = baskets.members.agg(F.count_distinct("basket")).scalar()
    confidence = F.col("orders_together") / F.col("orders_a")
    return pairs.withColumns(
        {
            "confidence_a_to_b": confidence,
            "confidence_b_to_a": F.col("orders_together") / F.col("orders_b"),
            "lift": confidence * basket_count / F.col("orders_b"),
        }
    )


def product_families(
    spark: SparkSession,
    source: Source,
    *,
    min_orders: int = 2,
    min_share: Fraction = Fraction(1, 10),
) -> DataFrame:
    """Group all products into families, the connected components of the co-purchase graph.

    Two products share an edge if they co-occur in at least `min_orders` baskets and in at least
    `min_share` of each product's baskets. `family_id` is the lowest product id in the component.
    """
    shop = read_shop(spark, source)
    products = shop.products.select("product_id")
    lines = lookup(get_completed_lines(shop), products, "product_id", "left_semi")
    edges = Baskets(
        lines.select("order_id", "product_id"), min_orders, min_share
    ).connecting_pairs()
    components = connected_components(edges).withColumnRenamed("node", "product_id")
    families = components.groupBy("component").agg(
        F.min("product_id").alias("lowest"), F.count("*").alias("members")
    )
    return products.join(
        lookup(components, families, "component"), "product_id", "left"
    ).select(
        "product_id",
        F.coalesce("lowest", "product_id").alias("family_id"),
        F.coalesce("members", F.lit(1)).alias("family_size"),
    )
