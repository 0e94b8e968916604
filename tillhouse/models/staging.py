"""Staging layer: one-to-one views of the raw tables, with the column names used downstream.

Staging renames columns and adds a few row-level derived columns. It does no filtering or cleaning,
so data quality checks see the source data unchanged.
"""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.parquet import read_table
from tillhouse.sources.schemas import EVENT_LOADS

# Select expressions for each view, written in SQL so that published views and DataFrames can share them.
STAGING_VIEWS = {
    "stg_categories": [
        "id AS category_id",
        "name AS category_name",
        "parent_category_id",
        "description AS category_description",
        "created_at",
    ],
    "stg_suppliers": [
        "id AS supplier_id",
        "name AS supplier_name",
        "contact_email",
        "country",
        "is_active",
        "created_at",
    ],
    "stg_products": [
        "id AS product_id",
        "name AS product_name",
        "category_id",
        "supplier_id",
        "price",
        "cost",
        "price - cost AS margin",
        "created_at",
    ],
    "stg_customers": [
        "id AS customer_id",
        "first_name",
        "last_name",
        "concat(first_name, ' ', last_name) AS full_name",
        "email",
        "country",
        "created_at",
    ],
    "stg_orders": [
        "id AS order_id",
        "customer_id",
        "status AS order_status",
        "order_date",
        "shipping_date",
        "datediff(shipping_date, order_date) AS days_to_ship",
        "created_at",
    ],
    "stg_order_items": [
        "id AS order_item_id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "quantity * unit_price AS line_total",
    ],
    "stg_payments": [
        "id AS payment_id",
        "order_id",
        "amount",
        "method AS payment_method",
        "status AS payment_status",
        "created_at",
    ],
    "stg_inventory": [
        "id AS inventory_id",
        "product_id",
        "warehouse_location",
        "quantity_on_hand",
        "quantity_reserved",
        "bigint(quantity_on_hand) - quantity_reserved AS quantity_available",
        "reorder_point",
        "quantity_on_hand <= reorder_point AS is_below_reorder_point",
        "last_restocked_at",
        "updated_at",
    ],
    "stg_reviews": [
        "id AS review_id",
        "product_id",
        "customer_id",
        "rating",
        "title AS review_title",
        "body AS review_body",
        "is_verified_purchase",
        "created_at AS reviewed_at",
    ],
    "stg_order_events": [
        "id AS event_id",
        "order_id",
        "event_type",
        "event_data",
        "created_at AS event_timestamp",
    ],
}


def get_raw_table_name(view: str) -> str:
    return "raw_" + view.removeprefix("stg_")


def _staging_view_property(view: str) -> property:
    return property(lambda shop: shop.staged(view), doc=f"The rows of {view}.")


class Shop:
    """The shop's tables as lazy DataFrames, used as the input to every model and report.

    Args:
        read_raw: Returns a source table, given a name such as "raw_orders".
    """

    categories = _staging_view_property("stg_categories")
    suppliers = _staging_view_property("stg_suppliers")
    products = _staging_view_property("stg_products")
    customers = _staging_view_property("stg_customers")
    orders = _staging_view_property("stg_orders")
    order_items = _staging_view_property("stg_order_items")
    payments = _staging_view_property("stg_payments")
    inventory = _staging_view_property("stg_inventory")
    reviews = _staging_view_property("stg_reviews")
    order_events = _staging_view_property("stg_order_events")

    def __init__(
        self, spark: SparkSession, read_raw: Callable[[str], DataFrame]
    ) -> None:
        self.spark = spark
        self._read_raw = read_raw
        # Memoize the reader so that each table's files are listed only once.
        self.raw = cache(read_raw)

    @property
    def payment_methods(self) -> DataFrame:
        return self.raw("payment_methods")

    @property
    def event_loads(self) -> DataFrame:
        """Nightly inserts and corrections to the event log, with their `load_date`."""
        return stage_event_loads(self.raw(EVENT_LOADS))

    def staged(self, view: str) -> DataFrame:
        return apply_staging_view(self.raw(get_raw_table_name(view)), view)

    def reopened(self) -> "Shop":
        """Return a new Shop over the same source that picks up files added since the tables were first read."""
        return Shop(self.spark, self._read_raw)

    def with_tables(self, **overrides: DataFrame) -> "Shop":
        """Return a new Shop with the given source tables overridden."""
        return Shop(
            self.spark,
            lambda name: overrides[name] if name in overrides else self._read_raw(name),
        )


# Job input: the path to a directory of source tables, or an existing Shop.
Source = str | Shop


def read_shop(spark: SparkSession, source: Source) -> Shop:
    return (
        source
        if isinstance(source, Shop)
        else Shop(spark, partial(read_table, spark, str(source)))
    )


def apply_staging_view(raw_df: DataFrame, view: str) -> DataFrame:
    """Apply a staging view's select expressions to a batch or streaming DataFrame of its raw table."""
    return raw_df.selectExpr(*STAGING_VIEWS[view])


def stage_event_loads(raw_df: DataFrame) -> DataFrame:
    return raw_df.selectExpr(*STAGING_VIEWS["stg_order_events"], "load_date")


def stg_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Return the category hierarchy."""
    return read_shop(spark, source).categories


def stg_suppliers(spark: SparkSession, source: Source) -> DataFrame:
    """Return all suppliers, including inactive ones."""
    return read_shop(spark, source).suppliers


def stg_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return products with their unit margin."""
    return read_shop(spark, source).products


def stg_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers with `full_name`, which is null if the first or last name is null."""
    return read_shop(spark, source).customers


def stg_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders with the number of days each took to ship."""
    return read_shop(spark, source).orders


def stg_order_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return order lines with their line totals."""
    return read_shop(spark, source).order_items


def stg_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Return all payment attempts, regardless of status."""
    return read_shop(spark, source).payments


def stg_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Return inventory with the available quantity and a flag for stock on hand at or below the reorder point."""
    return read_shop(spark, source).inventory


def stg_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Return product reviews with their full text."""
    return read_shop(spark, source).reviews


def stg_order_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return order lifecycle events, leaving `event_data` as an unparsed JSON string."""
    return read_shop(spark, source).order_events
