"""Forecast unit sales by category."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import days_between, total
from tillhouse.models.orders import get_completed_lines
from tillhouse.models.staging import Source, read_shop
from tillhouse.operators import lookup, materialize
from tillhouse.settings import DEFAULT_SETTINGS, Settings

# Half-life of the exponentially decaying weekly weights used to estimate a category's level.
_HALF_LIFE_WEEKS = 12
_LATEST_WEEK_WEIGHT = 2**20


def category_demand_forecast(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    horizon_days: int = 28
) -> DataFrame:
    """Return `forecast_units` and `actual_units` for each category and day, starting at the training cutoff.

    The forecast is the category's level times a shop-wide day-of-week seasonality factor. The level is the
    recency-weighted median of weekly units, and seasonality comes from each weekday's median. Medians make both
    robust to a single bulk order or mass return without removing outliers. Pooling seasonality across
    categories keeps it stable for those with low sales volume.
    """
    shop = read_shop(spark, source)
    start_date = settings.training_cutoff
    end_date = start_date + timedelta(days=horizon_days - 1)
    daily_sales = materialize(
        lookup(
            get_completed_lines(shop),
            shop.products.select("product_id", "category_id"),
            "product_id",
            "inner",
        )
        .filter(F.col("order_date") <= end_date)
        .groupBy("category_id", F.col("order_date").alias("sale_date"))
        .agg(total("quantity").alias("units"))
    )
    train_df = daily_sales.filter(F.col("sale_date") < start_date)
    weeks_ago = F.floor((days_between("sale_date", F.lit(start_date)) - 1) / 7).alias(
        "weeks_ago"
    )
    weekly_sales = train_df.groupBy("category_id", weeks_ago).agg(
        F.sum("units").alias("units")
    )
    week_offsets = F.explode(F.sequence(F.lit(0), F.max("weeks_ago")))
    week_spine = weekly_sales.groupBy("category_id").agg(
        week_offsets.alias("weeks_ago")
    )
    weight = F.ceil(
        _LATEST_WEEK_WEIGHT * F.pow(0.5, F.col("weeks_ago") / _HALF_LIFE_WEEKS)
    )
    levels = (
        week_spine.join(weekly_sales, ["category_id", "weeks_ago"], "left")
        .groupBy("category_id")
        .agg(
            F.greatest(
                F.percentile(F.zeroifnull("units"), 0.5, weight) / 7, F.lit(0.0)
            ).alias("level")
        )
    )
    seasonality = F.lit(_weekday_factors(train_df))[F.weekday("sale_date")]
    return (
        shop.categories.join(levels, "category_id", "left")
        .withColumn(
            "sale_date", F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
        )
        .join(daily_sales, ["category_id", "sale_date"], "left")
        .select(
            "category_id",
            "sale_date",
            F.zeroifnull("units").alias("actual_units"),
            (F.zeroifnull("level") * seasonality).alias("forecast_units"),
        )
    )


def _weekday_factors(train_df: DataFrame) -> list[float]:
    """Return each weekday's smoothed median units relative to the average across weekdays, Monday first."""
    daily_totals = train_df.groupBy("sale_date").agg(F.sum("units").alias("units"))
    median_by_weekday = dict(
        daily_totals.groupBy(F.weekday("sale_date")).agg(F.median("units")).collect()
    )
    smoothed = [max(median_by_weekday.get(weekday, 0), 0) + 1 for weekday in range(7)]
    return [7 * units / sum(smoothed) for units in smoothed]
