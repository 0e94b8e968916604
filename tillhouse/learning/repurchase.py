"""Repurchase prediction for identifying customers at risk of churn."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import days_between
from tillhouse.learning.classification import fit_logistic_regression
from tillhouse.models.staging import Source, read_shop
from tillhouse.operators import materialize
from tillhouse.reports.customers import filter_attributable_orders
from tillhouse.settings import DEFAULT_SETTINGS, Settings


def customer_repurchase_model(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    horizon_days: int = 90,
) -> DataFrame:
    """Return `repurchase_probability` and the `ordered_again` label for customers who ordered before the cutoff.

    The model is trained on features as of one horizon before the cutoff, labelled by whether the
    customer ordered between then and the cutoff. It then scores the features as of the cutoff.
    """
    train_as_of_date = settings.training_cutoff - timedelta(days=horizon_days)
    customers = materialize(
        filter_attributable_orders(read_shop(spark, source).orders)
        .groupBy("customer_id")
        .agg(
            _history_as_of(train_as_of_date, horizon_days).alias("rehearsal"),
            _history_as_of(settings.training_cutoff, horizon_days).alias("current"),
        )
    )
    train_df, scoring_df = (
        customers.select("customer_id", f"{history_col}.*").filter(
            F.col("past_orders") > 0
        )
        for history_col in ("rehearsal", "current")
    )
    features = [
        F.log("past_orders"),
        F.log1p("recent_orders"),
        F.log1p(F.col("days_since_last") / horizon_days),
        F.log1p(F.col("days_since_first") / horizon_days),
    ]
    probability = fit_logistic_regression(train_df, features, F.col("ordered_again"))
    return scoring_df.select(
        "customer_id",
        "past_orders",
        "ordered_again",
        probability.alias("repurchase_probability"),
    )


def _history_as_of(as_of_date: date, horizon_days: int) -> Column:
    """Aggregate a customer's orders before `as_of_date` and flag whether they reordered within the horizon."""
    age_days = days_between("order_date", F.lit(as_of_date))
    return F.struct(
        F.count_if(age_days > 0).alias("past_orders"),
        F.count_if(age_days.between(1, horizon_days)).alias("recent_orders"),
        F.min(F.when(age_days > 0, age_days)).alias("days_since_last"),
        F.max(age_days).alias("days_since_first"),
        F.bool_or(age_days.between(1 - horizon_days, 0)).alias("ordered_again"),
    )
