"""The order-event fact: each event enriched with its order, customer and previous event."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import chronological, hours_between, latest, money
from tillhouse.models.codes import EVENT_SEQUENCE, has_event_type
from tillhouse.models.orders import aggregate_line_totals
from tillhouse.models.staging import Shop
from tillhouse.operators import OrderedGroups, excluding, lookup, matching

# Columns sourced from the event log, and columns the fact copies from the previous event.
LOGGED_COLUMNS = ("order_id", "event_type", "event_timestamp", "event_data")
LINK_COLUMNS = ("previous_event_type", "previous_event_timestamp")

# Maps order context columns to their names in the fact table.
CONTEXT_COLUMNS = {
    "customer_id": "customer_id",
    "full_name": "customer_name",
    "email": "customer_email",
    "order_status": "current_order_status",
    "order_date": "order_date",
    "order_total": "order_total",
}


def event_sort_keys() -> list[Column]:
    """Return the sort keys for an order's events: timestamp (nulls last), then event id."""
    return chronological("event_timestamp", "event_id")


def filter_traceable_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null order id and timestamp, which can be placed on an order's timeline."""
    return events.filter(F.isnotnull("order_id") & F.isnotnull("event_timestamp"))


def event_timestamp_for(*types: str) -> Column:
    """Return the event timestamp if the event type is in `types`, otherwise null."""
    return F.when(has_event_type(*types), F.col("event_timestamp"))


def build_order_timelines(
    events: DataFrame, row_count: int | None = None
) -> OrderedGroups:
    """Group events by order in chronological sequence. Events with a null order id form a single group."""
    return OrderedGroups(
        events,
        ["order_id"],
        event_sort_keys(),
        carry=["event_type", "event_timestamp"],
        size=row_count,
    )


def get_latest_versions(loads: DataFrame, id_col: str = "event_id") -> DataFrame:
    """Deduplicate events by id, keeping the version with the latest `load_date`."""
    latest_version = latest(F.struct(*loads.columns), [F.col("load_date")])
    return (
        loads.groupBy(id_col).agg(latest_version.alias("version")).select("version.*")
    )


def build_current_event_log(raw_events: DataFrame, raw_loads: DataFrame) -> DataFrame:
    """Return the raw event log with the latest loaded version of each event upserted by id."""
    unchanged_events = excluding(
        raw_events, raw_loads.filter(F.isnotnull("id")), ["id"], raw_loads.count()
    )
    return unchanged_events.unionByName(
        get_latest_versions(raw_loads, "id").drop("load_date")
    )


def get_order_context(shop: Shop, load: DataFrame, max_rows: int) -> DataFrame:
    """Return the fact's context columns for the order ids in a load of at most `max_rows` rows.

    Order lines still produce a total when their order header is missing.
    """
    orders = matching(shop.orders, load, ["order_id"], max_rows)
    customers = matching(shop.customers, orders, ["customer_id"], max_rows)
    headers, totals = _build_context_tables(
        orders, customers, matching(shop.order_items, load, ["order_id"], max_rows)
    )
    return headers.join(totals, "order_id", "full")


def event_fact(
    events: DataFrame, context: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Build fact rows from staged events, linking each to its previous event within `events`."""
    timelines = build_order_timelines(events, row_count)
    return select_fact_columns(timelines.attach(timelines.with_previous(), context))


def link_and_enrich_events(
    events: DataFrame, shop: Shop, row_count: int | None = None
) -> DataFrame:
    """Add order context and the previous event within `events`. Use when they cover a large share of all orders."""
    timelines = build_order_timelines(events, row_count)
    return timelines.attach(
        timelines.with_previous(),
        *_build_context_tables(shop.orders, shop.customers, shop.order_items),
    )


def build_full_event_fact(shop: Shop) -> DataFrame:
    return select_fact_columns(link_and_enrich_events(shop.order_events, shop))


def select_fact_columns(linked_events: DataFrame) -> DataFrame:
    """Project events with previous-event and order context columns onto the fact table schema."""
    when_clauses = " ".join(
        f"WHEN '{event_type}' THEN {step}"
        for event_type, step in EVENT_SEQUENCE.items()
    )
    return linked_events.select(
        "event_id",
        *LOGGED_COLUMNS,
        "customer_id",
        F.col("full_name").alias("customer_name"),
        F.col("email").alias("customer_email"),
        F.col("order_status").alias("current_order_status"),
        "order_date",
        money("order_total").alias("order_total"),
        F.expr(f"CASE event_type {when_clauses} ELSE 0 END").alias("event_sequence"),
        has_event_type("cancelled", "refunded").alias("is_terminal_negative"),
        has_event_type("delivered").alias("is_successful_completion"),
        *LINK_COLUMNS,
        hours_between("previous_event_timestamp", "event_timestamp").alias(
            "hours_since_previous_event"
        ),
    )


def _build_context_tables(
    orders: DataFrame, customers: DataFrame, lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    headers = orders.select("order_id", "customer_id", "order_status", "order_date")
    enriched_headers = lookup(
        headers, customers.select("customer_id", "full_name", "email"), "customer_id"
    )
    return enriched_headers, aggregate_line_totals(lines).select(
        "order_id", "order_total"
    )
