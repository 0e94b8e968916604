"""Product recommendations based on product popularity and each customer's category preferences."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.models.codes import has_order_status
from tillhouse.models.orders import get_order_lines
from tillhouse.models.staging import Shop, Source, read_shop
from tillhouse.operators import (
    OrderedGroups,
    broadcast_if_few,
    lookup,
    materialize,
    shuffle_partitions,
)
from tillhouse.reports.customers import filter_attributable_orders
from tillhouse.settings import DEFAULT_SETTINGS, Settings

# Smoothing prior: at this many purchased products, customer and shop-wide preferences have equal weight.
_PREFERENCE_PRIOR = 20

# Customers with many purchases need many candidates, so their ranks are split into blocks of this size.
_RANKS_PER_BLOCK = 1_000

_RANKING_SCOPE_KEYS = ("category_id", "whole_shop")


def product_recommendations(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    picks: int = 10,
) -> DataFrame:
    """Return the top `picks` unpurchased products for each customer with a purchase before the cutoff.

    A product's `score` is the probability that the customer's next purchase is in its category, times
    the product's share of that category's buyers. The first factor smooths the customer's purchase
    history towards the shop-wide distribution.

    Only a few candidates are scored, but the result is the exact top-k of the full catalogue. A product
    can only qualify if fewer than `picks` unpurchased products are more popular: within its category if
    the customer has purchased from it, and shop-wide otherwise.
    """
    shop = read_shop(spark, source)
    purchases = materialize(_get_distinct_purchases(shop, settings))
    rankings = materialize(
        _rank_within_scopes(materialize(_compute_popularity(shop, purchases)))
    )
    blocks = materialize(_get_candidate_rank_blocks(purchases, picks))
    # Blocks are small until exploded, so partitions are sized by candidate count and must not be coalesced.
    num_partitions = shuffle_partitions(
        spark,
        blocks.agg(F.sum(F.col("last_rank") - F.col("block") + 1)).first()[0] or 0,
    )
    candidates = _generate_candidates(blocks, rankings, num_partitions)

    # A product in a category the customer has purchased from scores higher in the category scope than shop-wide.
    customer_affinity = F.when(F.col("whole_shop"), 0).otherwise(
        F.col("bought") * F.col("category_share")
    )
    score = (customer_affinity + _PREFERENCE_PRIOR * F.col("shop_share")) / (
        F.col("bought_in_all") + _PREFERENCE_PRIOR
    )
    score_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return (
        candidates.select("customer_id", "product_id", score.alias("score"))
        .repartition(num_partitions, "customer_id", "product_id")
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
        .join(purchases, ["customer_id", "product_id"], "left_anti")
        .select(
            "customer_id",
            F.row_number().over(score_window).alias("pick_rank"),
            "product_id",
            "score",
        )
        .filter(F.col("pick_rank") <= picks)
    )


def _get_distinct_purchases(shop: Shop, settings: Settings) -> DataFrame:
    orders = filter_attributable_orders(shop.orders).filter(
        has_order_status("completed") & (F.col("order_date") < settings.training_cutoff)
    )
    lines = lookup(
        get_order_lines(shop, orders),
        shop.products.select("product_id", "category_id"),
        "product_id",
        "inner",
    )
    return lines.select("customer_id", "product_id", "category_id").distinct()


def _compute_popularity(shop: Shop, purchases: DataFrame) -> DataFrame:
    """Return each product's `buyers` count and its share of shop-wide and category purchases."""
    total_purchases = max(purchases.count(), 1)
    category_counts = purchases.groupBy("category_id").agg(
        F.count("*").alias("in_category")
    )
    products = shop.products.join(
        purchases.groupBy("product_id").count(), "product_id", "left"
    )
    buyers = F.zeroifnull("count")
    return lookup(products, category_counts, "category_id", nulls_match=True).select(
        "product_id",
        "category_id",
        buyers.alias("buyers"),
        (buyers / total_purchases).alias("shop_share"),
        F.zeroifnull(buyers / F.col("in_category")).alias("category_share"),
    )


def _explode_ranking_scopes(df: DataFrame) -> DataFrame:
    """Emit each row once per ranking scope: its category, which may be null, and the whole shop."""
    exploded = df.withColumn("whole_shop", F.explode(F.lit([False, True])))
    return exploded.withColumn(
        "category_id", F.when(~F.col("whole_shop"), F.col("category_id"))
    )


def _rank_within_scopes(catalogue: DataFrame) -> DataFrame:
    by_popularity = OrderedGroups(
        _explode_ranking_scopes(catalogue),
        _RANKING_SCOPE_KEYS,
        [-F.col("buyers"), "product_id"],
    )
    return by_popularity.with_running_totals(rank=F.lit(1))


def _get_candidate_rank_blocks(purchases: DataFrame, picks: int) -> DataFrame:
    """Return rank ranges per customer and scope, sized to leave `picks` even if all purchases rank highest."""
    scope_counts = (
        _explode_ranking_scopes(purchases)
        .groupBy("customer_id", *_RANKING_SCOPE_KEYS)
        .agg(F.count("*").alias("bought"))
    )
    customer_counts = purchases.groupBy("customer_id").agg(
        F.count("*").alias("bought_in_all")
    )
    max_rank = F.col("bought") + picks
    block_end = F.least(F.col("block") + _RANKS_PER_BLOCK - 1, max_rank)
    return (
        lookup(scope_counts, customer_counts, "customer_id", "inner")
        .withColumn(
            "block", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_BLOCK)))
        )
        .withColumn("last_rank", block_end)
    )


def _generate_candidates(
    blocks: DataFrame, rankings: DataFrame, num_partitions: int
) -> DataFrame:
    """Join candidate ranks to products. The top ranks are hot keys, so they are broadcast if small enough."""

    def join_products(rank_blocks: DataFrame, products: DataFrame) -> DataFrame:
        ranks = rank_blocks.repartition(
            num_partitions, "customer_id", "block"
        ).withColumn("rank", F.explode(F.sequence("block", "last_rank")))
        return lookup(
            ranks, products, ["rank", *_RANKING_SCOPE_KEYS], "inner", nulls_match=True
        )

    is_first_block = F.col("block") == 1
    is_top_rank = F.col("rank") <= _RANKS_PER_BLOCK
    top_products = rankings.filter(is_top_rank)
    top_candidates = join_products(
        blocks.filter(is_first_block),
        broadcast_if_few(top_products, top_products.count()),
    )
    return top_candidates.unionByName(
        join_products(blocks.filter(~is_first_block), rankings.filter(~is_top_rank))
    )
