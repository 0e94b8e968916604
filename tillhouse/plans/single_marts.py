"""Build a single mart directly from the source.

Each job overwrites its table in the `marts` schema and returns the stored rows. Upstream marts are
computed on the fly, with only the required columns, and are not persisted. If `warehouse` is
omitted, a new one is created in the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models.marts import Marts
from tillhouse.models.staging import Source, read_shop
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.warehouse import Warehouse


def build_mart(
    name: str,
    spark: SparkSession,
    source: Source,
    settings: Settings,
    warehouse: Warehouse | None,
) -> DataFrame:
    mart_df = Marts(read_shop(spark, source), settings).in_file_order(name)
    return (warehouse or Warehouse(spark)).mart(name).replace(mart_df)


def dim_dates(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build the date dimension, with attributes for each day in the configured calendar."""
    return build_mart("dim_dates", spark, source, settings, warehouse)


def dim_customers(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build the customer dimension: lifetime order metrics, segment, revenue tier and recency."""
    return build_mart("dim_customers", spark, source, settings, warehouse)


def dim_products(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build the product dimension: category, supplier, sales, returns, reviews, stock status and rating tier."""
    return build_mart("dim_products", spark, source, settings, warehouse)


def fct_orders(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build the order fact table: totals, payments, cost and margin for orders that meet the minimum amount."""
    return build_mart("fct_orders", spark, source, settings, warehouse)


def fct_reviews(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build the review fact table: names, sentiment, NPS category, length bucket and time since purchase."""
    return build_mart("fct_reviews", spark, source, settings, warehouse)


def fct_order_events(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build the event fact table: all events with order context, lifecycle codes and time since the previous event."""
    return build_mart("fct_order_events", spark, source, settings, warehouse)


def fct_daily_sales(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build the daily sales fact table: sales per calendar day, rolling seven-day metrics and a running total."""
    return build_mart("fct_daily_sales", spark, source, settings, warehouse)


def monthly_revenue(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build monthly revenue, collections and margin for completed orders, sorted by month ascending, nulls last."""
    return build_mart("monthly_revenue", spark, source, settings, warehouse).orderBy(
        F.asc_nulls_last("month")
    )
