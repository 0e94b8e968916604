"""Prediction, at order time, of whether an order will be returned."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.learning.classification import fit_logistic_regression
from tillhouse.models.codes import has_order_status
from tillhouse.models.staging import Shop, Source, read_shop
from tillhouse.operators import lookup, materialize
from tillhouse.settings import DEFAULT_SETTINGS, Settings

# Smoothing priors: at this many lines or orders, a group's return rate and the base rate have equal weight.
_CATEGORY_PRIOR = 50
_CUSTOMER_PRIOR = 6


def order_return_model(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return `return_probability` and `was_returned` for completed and returned orders on or after the cutoff.

    Fits a logistic regression on order size and the pre-cutoff return rates of the order's
    categories and customer.
    """
    shop = read_shop(spark, source)
    is_train = F.col("order_date") < settings.training_cutoff
    orders = shop.orders.filter(
        has_order_status("completed", "returned") & F.isnotnull("order_date")
    ).select(
        "order_id",
        "customer_id",
        has_order_status("returned").alias("was_returned"),
        is_train.cast("int").alias("seen"),
        (is_train & has_order_status("returned")).cast("int").alias("seen_returned"),
    )
    train_count, returned_count = orders.agg(
        F.count_if(F.col("seen") == 1), F.count_if(F.col("seen_returned") == 1)
    ).first()
    base_rate = (returned_count + 1) / (train_count + 2)

    features_df = materialize(
        lookup(orders, _aggregate_return_counts(orders, "customer_id"), "customer_id")
        .withColumn("customer_risk", _relative_risk(base_rate, _CUSTOMER_PRIOR))
        .join(_compute_basket_risks(shop, orders, base_rate), "order_id", "left")
    )
    features = [
        F.log("customer_risk"),
        F.zeroifnull(F.log("mean_category_risk")),
        F.zeroifnull(F.log("max_category_risk")),
        F.log1p(F.zeroifnull("lines")),
        F.log1p(F.greatest("order_total", F.lit(0))),
    ]
    train_df = features_df.filter(F.col("seen") == 1)
    scoring_df = features_df.filter(F.col("seen") == 0)
    probability = fit_logistic_regression(train_df, features, F.col("was_returned"))
    return scoring_df.select(
        "order_id", "was_returned", probability.alias("return_probability")
    )


def _compute_basket_risks(shop: Shop, orders: DataFrame, base_rate: float) -> DataFrame:
    lines = lookup(shop.order_items, orders, "order_id", "inner")
    products = shop.products.select("product_id", "category_id")
    category_counts = (
        _aggregate_return_counts(lines, "product_id")
        .join(products, "product_id")
        .groupBy("category_id")
        .agg(
            F.sum("record_size").alias("record_size"),
            F.sum("record_returns").alias("record_returns"),
        )
    )
    risk = _relative_risk(base_rate, _CATEGORY_PRIOR)
    return (
        lookup(lines, lookup(products, category_counts, "category_id"), "product_id")
        .groupBy("order_id")
        .agg(
            F.avg(risk).alias("mean_category_risk"),
            F.max(risk).alias("max_category_risk"),
            F.count("*").alias("lines"),
            F.sum("line_total").alias("order_total"),
        )
    )


def _aggregate_return_counts(df: DataFrame, group_key: str) -> DataFrame:
    """Count the total and returned pre-cutoff rows for each key."""
    return (
        df.filter(F.col("seen") == 1)
        .groupBy(group_key)
        .agg(
            F.count("*").alias("record_size"),
            F.sum("seen_returned").alias("record_returns"),
        )
    )


def _relative_risk(base_rate: float, prior_weight: int) -> Column:
    """Compute the ratio of a group's return rate to the base rate, smoothed towards 1.

    Each training row is excluded from its own group's counts (leave-one-out) to avoid target leakage.
    """
    returned_count = F.zeroifnull(F.col("record_returns") - F.col("seen_returned"))
    total_count = F.zeroifnull(F.col("record_size") - F.col("seen"))
    return (returned_count / base_rate + prior_weight) / (total_count + prior_weight)
