"""Predict transit time from features known at shipping time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import lower_case
from tillhouse.models.staging import Source, read_shop
from tillhouse.operators import lookup, materialize
from tillhouse.reports.lifecycle import get_first_shipments
from tillhouse.settings import DEFAULT_SETTINGS, Settings

_FEATURE_COLUMNS = ("carrier", "country")
_BACKFIT_ITERATIONS = 3

# Pseudo-count of average shipments that shrinks each effect towards zero, to avoid overfitting rare values.
_PRIOR_PARCELS = 2


def delivery_time_model(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return `predicted_hours` and `actual_hours` for each order shipped on or after the training cutoff.

    Each carrier and destination country has a multiplicative effect on transit time, fitted by
    ridge regression on shipments delivered before the cutoff. Fitting in log space targets the
    typical transit time rather than a mean inflated by a few lost shipments.
    """
    shop = read_shop(spark, source)
    shipments = get_first_shipments(shop).join(
        shop.orders.select("order_id", "customer_id"), "order_id", "left"
    )
    shipments = materialize(
        lookup(
            shipments, shop.customers.select("customer_id", "country"), "customer_id"
        ).select(
            "order_id",
            "shipped_at",
            "delivered_at",
            F.col("transit_hours").alias("actual_hours"),
            *map(_normalize_feature, _FEATURE_COLUMNS),
        )
    )
    train_df = shipments.filter(
        F.col("delivered_at").cast("date") < settings.training_cutoff
    )
    test_df = shipments.filter(
        F.col("shipped_at").cast("date") >= settings.training_cutoff
    )
    intercept = train_df.agg(F.zeroifnull(F.avg(F.log1p("actual_hours")))).first()[0]
    # Least squares on route means, weighted by shipment count, is equivalent to fitting on individual shipments.
    routes = train_df.groupBy(*_FEATURE_COLUMNS).agg(
        (F.avg(F.log1p("actual_hours")) - intercept).alias("excess"),
        F.count("*").alias("parcels"),
    )
    prediction = F.lit(intercept)
    for feature, effects in _backfit(materialize(routes)).items():
        test_df = lookup(
            test_df, effects.withColumnRenamed("effect", f"{feature}_effect"), feature
        )
        prediction += F.zeroifnull(f"{feature}_effect")
    return test_df.select(
        "order_id",
        "shipped_at",
        "actual_hours",
        F.greatest(F.expm1(prediction), F.lit(0.0)).alias("predicted_hours"),
    )


def _backfit(routes: DataFrame) -> dict[str, DataFrame]:
    """Estimate the `effect` of each feature value by alternately fitting each feature to the other's residuals."""
    effects, residuals = {}, routes
    for feature in _FEATURE_COLUMNS * _BACKFIT_ITERATIONS:
        regularized_mean = F.sum(F.col("excess") * F.col("parcels")) / (
            F.sum("parcels") + _PRIOR_PARCELS
        )
        effects[feature] = residuals.groupBy(feature).agg(
            regularized_mean.alias("effect")
        )
        residuals = lookup(routes, effects[feature], feature).selectExpr(
            *_FEATURE_COLUMNS, "excess - effect AS excess", "parcels"
        )
    return effects


def _normalize_feature(column: str) -> Column:
    """Trim and lowercase a categorical feature. Nulls become empty strings, so missing values form a category."""
    return lower_case(F.trim(F.coalesce(column, F.lit("")))).alias(column)
