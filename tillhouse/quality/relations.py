"""Resolve the shop's relations by name, either read from a warehouse or computed from the source."""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tillhouse.functions import month_of
from tillhouse.models.marts import EVENT_FACT, MARTS, Marts
from tillhouse.models.orders import counted_orders, get_completed_sales
from tillhouse.models.staging import STAGING_VIEWS, Shop, get_raw_table_name
from tillhouse.quality.suite import PRIMARY_KEYS
from tillhouse.settings import Settings
from tillhouse.warehouse import Warehouse


def _get_sales_months(shop: Shop, settings: Settings) -> DataFrame:
    return (
        get_completed_sales(shop, settings)
        .select(month_of("order_date").alias("month"))
        .distinct()
    )


# The base rows of the order fact table and the monthly mart, before any lookup joins.
_KEY_RELATION_BUILDERS = {
    "counted_orders": counted_orders,
    "sales_months": _get_sales_months,
}
_RELATION_KEYS = PRIMARY_KEYS | {"counted_orders": "order_id", "sales_months": "month"}

# Relations that map one-to-one to another relation on the same key. This holds for the marts because
# their lookups join on IDs whose uniqueness is checked separately.
_ROW_ORIGINS = {
    **{get_raw_table_name(view): view for view in STAGING_VIEWS},
    "dim_customers": "stg_customers",
    "dim_products": "stg_products",
    "fct_reviews": "stg_reviews",
    EVENT_FACT: "stg_order_events",
    "fct_daily_sales": "dim_dates",
    "fct_orders": "counted_orders",
    "monthly_revenue": "sales_months",
}
_COLUMN_ORIGINS = {
    **{
        (relation, _RELATION_KEYS[relation]): (origin, _RELATION_KEYS[origin])
        for relation, origin in _ROW_ORIGINS.items()
    },
    **{
        ("fct_orders", column): ("counted_orders", column)
        for column in ("customer_id", "order_total")
    },
}


class ShopRelations:
    """The raw tables, staging views and marts available to data quality checks."""

    def __init__(
        self,
        load_relation: Callable[[str], DataFrame],
        origins: Mapping[tuple[str, str], tuple[str, str]],
    ) -> None:
        self.rows = cache(load_relation)
        self._origins = origins

    @classmethod
    def published_in(cls, warehouse: Warehouse) -> "ShopRelations":
        """Return the published relations. Each is read directly, not through its origin, as it may be stale."""
        return cls(lambda name: warehouse.published(_get_layer(name), name), {})

    @classmethod
    def computed_from(cls, shop: Shop, settings: Settings) -> "ShopRelations":
        """Return the relations a build would publish. Nothing is stored, and only checked columns are computed."""
        layer_loaders = {
            "raw": shop.raw,
            "staging": shop.staged,
            "marts": Marts(shop, settings).__getitem__,
        }

        def load_relation(name: str) -> DataFrame:
            return (
                _KEY_RELATION_BUILDERS[name](shop, settings)
                if name in _KEY_RELATION_BUILDERS
                else layer_loaders[_get_layer(name)](name)
            )

        return cls(load_relation, _COLUMN_ORIGINS)

    def row_id(self, relation: str) -> Column:
        """Return the relation's primary key, or null for marts keyed by date."""
        key_field = self.rows(relation).schema[_RELATION_KEYS[relation]]
        return (
            F.col(key_field.name)
            if key_field.dataType == LongType()
            else F.lit(None).cast("bigint")
        )

    def origin(self, relation: str, column: str) -> tuple[str, str]:
        return self._origins.get((relation, column), (relation, column))


def _get_layer(relation: str) -> str:
    if relation in MARTS:
        return "marts"
    return "staging" if relation in STAGING_VIEWS else "raw"
