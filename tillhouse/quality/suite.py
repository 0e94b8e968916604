"""Data quality checks for the shop's raw tables, staging views and marts."""

from tillhouse.models.codes import (
    EVENT_SEQUENCE,
    ORDER_STATUSES,
    PAYMENT_METHODS,
    PAYMENT_STATUSES,
)
from tillhouse.models.customers import CUSTOMER_SEGMENTS, REVENUE_TIERS
from tillhouse.models.marts import MARTS
from tillhouse.models.products import RATING_TIERS, STOCK_STATUSES
from tillhouse.models.reviews import NPS_CATEGORIES, SENTIMENTS
from tillhouse.quality.checks import (
    AcceptedRange,
    AcceptedValues,
    NotNull,
    Relationship,
    Unique,
)
from tillhouse.sources.schemas import RAW_SCHEMAS

# The primary key of every relation. Each must be unique and non-null.
PRIMARY_KEYS = {
    **dict.fromkeys(RAW_SCHEMAS, "id"),
    "stg_categories": "category_id",
    "stg_suppliers": "supplier_id",
    "stg_products": "product_id",
    "stg_customers": "customer_id",
    "stg_orders": "order_id",
    "stg_order_items": "order_item_id",
    "stg_payments": "payment_id",
    "stg_inventory": "inventory_id",
    "stg_reviews": "review_id",
    "stg_order_events": "event_id",
    **{name: mart.key for name, mart in MARTS.items()},
}

UNIQUE_CHECKS = (
    *(Unique(relation, key) for relation, key in PRIMARY_KEYS.items()),
    Unique("stg_categories", "category_name"),
    Unique("stg_customers", "email"),
)

RELATIONSHIP_CHECKS = (
    Relationship("stg_products", "category_id", parent="stg_categories"),
    Relationship("stg_products", "supplier_id", parent="stg_suppliers"),
    Relationship("stg_orders", "customer_id", parent="stg_customers"),
    Relationship("stg_order_items", "order_id", parent="stg_orders"),
    Relationship("stg_order_items", "product_id", parent="stg_products"),
    Relationship("stg_payments", "order_id", parent="stg_orders"),
    Relationship("stg_inventory", "product_id", parent="stg_products"),
    Relationship("stg_order_events", "order_id", parent="stg_orders"),
    Relationship("fct_orders", "customer_id", parent="dim_customers"),
)

NOT_NULL_CHECKS = (
    *(NotNull(relation, key) for relation, key in PRIMARY_KEYS.items()),
    *(
        NotNull(foreign_key.relation, foreign_key.column)
        for foreign_key in RELATIONSHIP_CHECKS
    ),
    NotNull("stg_categories", "category_name"),
    NotNull("stg_products", "price"),
    NotNull("stg_customers", "email"),
    NotNull("stg_orders", "order_status"),
    NotNull("stg_order_items", "quantity"),
    NotNull("stg_payments", "payment_method"),
    NotNull("stg_payments", "payment_status"),
    NotNull("stg_reviews", "rating"),
    NotNull("stg_order_events", "event_type"),
    NotNull("fct_orders", "order_total"),
)

ACCEPTED_VALUES_CHECKS = (
    AcceptedValues("stg_orders", "order_status", ORDER_STATUSES),
    AcceptedValues("stg_payments", "payment_method", PAYMENT_METHODS),
    AcceptedValues("stg_payments", "payment_status", PAYMENT_STATUSES),
    AcceptedValues("stg_order_events", "event_type", tuple(EVENT_SEQUENCE)),
    AcceptedValues("dim_customers", "customer_segment", CUSTOMER_SEGMENTS),
    AcceptedValues("dim_customers", "revenue_tier", REVENUE_TIERS),
    AcceptedValues("dim_products", "stock_status", STOCK_STATUSES),
    AcceptedValues("dim_products", "rating_tier", RATING_TIERS),
    AcceptedValues("fct_orders", "order_status", ORDER_STATUSES),
    AcceptedValues("fct_reviews", "sentiment", SENTIMENTS),
    AcceptedValues("fct_reviews", "nps_category", NPS_CATEGORIES),
)

ACCEPTED_RANGE_CHECKS = (
    AcceptedRange("stg_products", "price", minimum=0, inclusive=False),
    AcceptedRange("stg_order_items", "quantity", minimum=1),
    AcceptedRange("stg_reviews", "rating", minimum=1, maximum=5),
    AcceptedRange("fct_orders", "order_total", minimum=0),
)
