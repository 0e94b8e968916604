"""Explicit source schemas. Schemas are never inferred, so a missing column or type change fails the read."""

# The ten tables copied from the shop's database.
RAW_SCHEMAS = {
    "raw_categories": """
        id bigint, name string, parent_category_id bigint, description string,
        created_at timestamp_ntz""",
    "raw_suppliers": """
        id bigint, name string, contact_email string, country string, is_active boolean,
        created_at timestamp_ntz""",
    "raw_products": """
        id bigint, name string, category_id bigint, supplier_id bigint, price decimal(10,2),
        cost decimal(10,2), created_at timestamp_ntz""",
    "raw_customers": """
        id bigint, first_name string, last_name string, email string, country string,
        created_at timestamp_ntz""",
    "raw_orders": """
        id bigint, customer_id bigint, status string, order_date date, shipping_date date,
        created_at timestamp_ntz""",
    "raw_order_items": """
        id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(10,2)""",
    "raw_payments": """
        id bigint, order_id bigint, amount decimal(10,2), method string, status string,
        created_at timestamp_ntz""",
    "raw_inventory": """
        id bigint, product_id bigint, warehouse_location string, quantity_on_hand int,
        quantity_reserved int, reorder_point int, last_restocked_at timestamp_ntz,
        updated_at timestamp_ntz""",
    "raw_reviews": """
        id bigint, product_id bigint, customer_id bigint, rating int, title string, body string,
        is_verified_purchase boolean, created_at timestamp_ntz""",
    "raw_order_events": """
        id bigint, order_id bigint, event_type string, event_data string,
        created_at timestamp_ntz""",
}

# Small, manually maintained lookup tables, keyed by the code in the first column.
LOOKUP_SCHEMAS = {
    "payment_methods": "payment_method string, payment_method_label string, is_digital boolean",
    "order_statuses": "order_status string, status_label string, is_active boolean, is_terminal boolean",
}

# Nightly incremental loads of new and updated events, tagged with their load date.
EVENT_LOADS = "order_event_loads"

SCHEMAS = {
    **RAW_SCHEMAS,
    **LOOKUP_SCHEMAS,
    EVENT_LOADS: RAW_SCHEMAS["raw_order_events"] + ", load_date date",
}

# Maps each foreign key column, in any raw table, to the table whose id it references.
FOREIGN_KEYS = {
    "parent_category_id": "raw_categories",
    "category_id": "raw_categories",
    "supplier_id": "raw_suppliers",
    "customer_id": "raw_customers",
    "order_id": "raw_orders",
    "product_id": "raw_products",
}
