"""Registry of the eight marts by name, with each mart's builder and primary key."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.models.customers import build_customer_dimension
from tillhouse.models.dates import build_date_dimension
from tillhouse.models.events import build_full_event_fact
from tillhouse.models.orders import build_order_fact
from tillhouse.models.products import build_product_dimension
from tillhouse.models.revenue import build_daily_sales_fact, build_monthly_summary
from tillhouse.models.reviews import build_review_fact
from tillhouse.models.staging import Shop
from tillhouse.settings import Settings

EVENT_FACT = "fct_order_events"


class Marts(dict[str, DataFrame]):
    """A shop's mart DataFrames by name, each defined lazily on first access.

    Assign a materialized DataFrame to a mart's name so that downstream marts read it instead of
    recomputing it.
    """

    def __init__(self, shop: Shop, settings: Settings) -> None:
        super().__init__()
        self.shop = shop
        self.settings = settings

    def __missing__(self, name: str) -> DataFrame:
        self[name] = MARTS[name].define(self)
        return self[name]

    def in_file_order(self, name: str) -> DataFrame:
        """Return a mart for writing, sorted within partitions by `read_by` if set. This adds no shuffle."""
        sort_col = MARTS[name].read_by
        return self[name].sortWithinPartitions(sort_col) if sort_col else self[name]


@dataclass(frozen=True)
class Mart:
    """The definition of a mart.

    Attributes:
        key: The primary key column.
        control_column: The column a build sums and reports as a control total, for comparing runs.
        define: Builds the mart's lazy DataFrame from the shop, the settings and other marts.
        read_by: The date column that readers filter a large mart on. Each file is sorted by it, so that
            Parquet can skip row groups and pages outside the requested range.
    """

    key: str
    control_column: str
    define: Callable[[Marts], DataFrame]
    read_by: str | None = None


MARTS = {
    "dim_dates": Mart(
        key="date_key",
        control_column="day_of_month",
        define=lambda marts: build_date_dimension(marts.shop.spark, marts.settings),
    ),
    "dim_customers": Mart(
        key="customer_id",
        control_column="lifetime_revenue",
        define=lambda marts: build_customer_dimension(
            marts.shop, marts["fct_orders"], marts.settings
        ),
    ),
    "dim_products": Mart(
        key="product_id",
        control_column="lifetime_revenue",
        define=lambda marts: build_product_dimension(marts.shop),
    ),
    "fct_orders": Mart(
        key="order_id",
        control_column="order_total",
        define=lambda marts: build_order_fact(marts.shop, marts.settings),
        read_by="order_date",
    ),
    "fct_reviews": Mart(
        key="review_id",
        control_column="rating",
        define=lambda marts: build_review_fact(marts.shop),
    ),
    EVENT_FACT: Mart(
        key="event_id",
        control_column="event_sequence",
        define=lambda marts: build_full_event_fact(marts.shop),
    ),
    "fct_daily_sales": Mart(
        key="sale_date",
        control_column="gross_revenue",
        define=lambda marts: build_daily_sales_fact(
            marts["fct_orders"], marts["dim_dates"]
        ),
    ),
    "monthly_revenue": Mart(
        key="month",
        control_column="gross_revenue",
        define=lambda marts: build_monthly_summary(marts["fct_orders"]),
    ),
}
