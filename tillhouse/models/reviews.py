"""The review fact and review classification rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import chronological, days_between, earliest
from tillhouse.models.orders import get_order_lines
from tillhouse.models.staging import Shop
from tillhouse.operators import lookup

SENTIMENTS = ("positive", "neutral", "negative")
NPS_CATEGORIES = ("promoter", "passive", "detractor")

CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]


def sentiment(rating: Column) -> Column:
    """Map a rating to a sentiment. Null ratings are classified as negative."""
    return (
        F.when(rating >= 4, "positive")
        .when(rating == 3, "neutral")
        .otherwise("negative")
    )


def nps_category(rating: Column) -> Column:
    """Map a rating to an NPS category. Null and out-of-range ratings are classified as detractors."""
    return (
        F.when(rating == 5, "promoter")
        .when(rating.between(3, 4), "passive")
        .otherwise("detractor")
    )


def review_depth(length: Column) -> Column:
    return (
        F.when(length > 500, "detailed")
        .when(length > 100, "moderate")
        .otherwise("brief")
    )


def build_review_histories(shop: Shop) -> DataFrame:
    """Return `first_review_id`, `purchased` and `first_purchase_date` per reviewed customer-product pair.

    Any order counts as a purchase, regardless of status or total. Few purchases are ever reviewed, so
    unreviewed order lines are filtered out before aggregation.
    """
    first_reviews = shop.reviews.groupBy(*CUSTOMER_PRODUCT_KEY).agg(
        earliest("review_id", chronological("reviewed_at", "review_id")).alias(
            "first_review_id"
        )
    )
    purchases = (
        lookup(
            get_order_lines(shop, shop.orders),
            first_reviews,
            CUSTOMER_PRODUCT_KEY,
            "left_semi",
        )
        .groupBy(*CUSTOMER_PRODUCT_KEY)
        .agg(
            F.lit(True).alias("purchased"),
            F.min("order_date").alias("first_purchase_date"),
        )
    )
    return first_reviews.join(purchases, CUSTOMER_PRODUCT_KEY, "left")


def get_product_names(shop: Shop) -> DataFrame:
    """Return `product_id`, `product_name` and `product_category` (the name of the product's direct category)."""
    categories = shop.categories.select(
        "category_id", F.col("category_name").alias("product_category")
    )
    return lookup(shop.products, categories, "category_id").select(
        "product_id", "product_name", "product_category"
    )


def build_review_fact(shop: Shop) -> DataFrame:
    """Build one row per review with names, sentiment, NPS category, length bucket and days since purchase."""
    # Run the three lookups on the id columns only, so the long review text is shuffled at most once.
    review_attributes = shop.reviews.select("review_id", *CUSTOMER_PRODUCT_KEY)
    review_attributes = lookup(
        review_attributes, build_review_histories(shop), CUSTOMER_PRODUCT_KEY
    )
    review_attributes = lookup(
        review_attributes,
        shop.customers.select("customer_id", "full_name"),
        "customer_id",
    )
    review_attributes = lookup(
        review_attributes, get_product_names(shop), "product_id"
    ).drop(*CUSTOMER_PRODUCT_KEY)
    review_length = F.length("review_body")
    return shop.reviews.join(review_attributes, "review_id", "left").select(
        "review_id",
        "product_id",
        "product_name",
        "product_category",
        "customer_id",
        F.col("full_name").alias("customer_name"),
        "rating",
        "review_title",
        "review_body",
        "is_verified_purchase",
        "reviewed_at",
        sentiment(F.col("rating")).alias("sentiment"),
        nps_category(F.col("rating")).alias("nps_category"),
        review_length.alias("review_length"),
        review_depth(review_length).alias("review_depth"),
        "first_purchase_date",
        days_between("first_purchase_date", "reviewed_at").alias("days_since_purchase"),
    )
