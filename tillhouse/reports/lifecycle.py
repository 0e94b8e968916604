"""Order lifecycle reports built from the event log.

The log can be heavily skewed toward one order, so no report collects an order's events into a list or a plain
window partition. Events are aggregated instead, in two passes when a step depends on the previous one.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import (
    earliest,
    hours_between,
    json_string,
    money_sum,
    month_of,
    safe_divide,
)
from tillhouse.models.codes import EVENT_SEQUENCE, has_event_type
from tillhouse.models.events import (
    event_sort_keys,
    event_timestamp_for,
    build_order_timelines,
    filter_traceable_events,
)
from tillhouse.models.orders import aggregate_line_totals
from tillhouse.models.staging import Shop, Source, read_shop
from tillhouse.operators import lookup, materialize
from tillhouse.operators.quantiles import exact_quantiles


def order_milestones(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's first timestamp per milestone, channel, carrier and cancellation or refund reason."""
    shop = read_shop(spark, source)
    milestones = (
        filter_traceable_events(shop.order_events)
        .groupBy("order_id")
        .agg(
            *(
                F.min(event_timestamp_for(event_type)).alias(f"{event_type}_at")
                for event_type in EVENT_SEQUENCE
            ),
            _first_event_data("placed").alias("placing"),
            _first_event_data("shipped").alias("shipping"),
            _first_event_data("cancelled", "refunded").alias("closing"),
        )
    )
    return shop.orders.join(milestones, "order_id", "left").select(
        "order_id",
        *(f"{event_type}_at" for event_type in EVENT_SEQUENCE),
        json_string("placing", "channel").alias("channel"),
        json_string("shipping", "carrier").alias("carrier"),
        json_string("shipping", "tracking").alias("tracking"),
        json_string("closing", "reason").alias("reason"),
        hours_between("placed_at", "shipped_at").alias("hours_to_ship"),
        hours_between("placed_at", "delivered_at").alias("hours_to_deliver"),
    )


def order_funnel_by_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders per sales channel that were placed, confirmed, shipped and delivered, in that sequence.

    An order completes the funnel if it has a shipment between its first confirmation after placement
    and its last delivery. Matching from both ends of the funnel takes two passes instead of four.
    """
    events = filter_traceable_events(read_shop(spark, source).order_events)
    funnel_bounds = (
        events.filter(has_event_type("placed", "delivered"))
        .groupBy("order_id")
        .agg(
            F.min(event_timestamp_for("placed")).alias("placed_at"),
            F.max(event_timestamp_for("delivered")).alias("last_delivery"),
        )
        .filter(F.isnotnull("placed_at"))
    )
    event_time = F.col("event_timestamp")
    order_stages = (
        lookup(
            events.filter(has_event_type("placed", "confirmed", "shipped")),
            funnel_bounds,
            "order_id",
            "inner",
        )
        .groupBy("order_id")
        .agg(
            _first_event_data("placed").alias("placing"),
            F.min(
                F.when(
                    event_time >= F.col("placed_at"), event_timestamp_for("confirmed")
                )
            ).alias("confirmed_at"),
            F.max(event_timestamp_for("shipped")).alias("last_shipment"),
            F.max(
                F.when(
                    event_time <= F.col("last_delivery"), event_timestamp_for("shipped")
                )
            ).alias("last_delivered_shipment"),
        )
    )
    return (
        order_stages.withColumn("channel", json_string("placing", "channel"))
        .groupBy("channel")
        .agg(
            F.count("*").alias("placed_orders"),
            F.count("confirmed_at").alias("confirmed_orders"),
            F.count_if(F.col("last_shipment") >= F.col("confirmed_at")).alias(
                "shipped_orders"
            ),
            F.count_if(F.col("last_delivered_shipment") >= F.col("confirmed_at")).alias(
                "delivered_orders"
            ),
        )
        .withColumn("delivery_rate", safe_divide("delivered_orders", "placed_orders"))
    )


def event_transition_times(spark: SparkSession, source: Source) -> DataFrame:
    """Count transitions between event types and compute their mean, exact median and 90th percentile duration."""
    events = filter_traceable_events(read_shop(spark, source).order_events)
    transition_keys = ["previous_event_type", "event_type"]
    transitions = materialize(
        build_order_timelines(events)
        .with_previous()
        .filter(F.isnotnull("previous_event_timestamp"))
        .select(
            *transition_keys,
            "order_id",
            hours_between("previous_event_timestamp", "event_timestamp").alias("hours"),
        )
    )
    summary = transitions.groupBy(*transition_keys).agg(
        F.count("*").alias("transitions"),
        F.count_distinct("order_id").alias("orders_count"),
        F.avg("hours").alias("avg_hours"),
    )
    quantiles = exact_quantiles(
        transitions, transition_keys, "hours", {"median_hours": 0.5, "p90_hours": 0.9}
    )
    return lookup(summary, quantiles, transition_keys, nulls_match=True)


def carrier_delivery_times(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate shipments, deliveries and transit hours by carrier and shipping month."""
    return (
        get_first_shipments(read_shop(spark, source))
        .groupBy("carrier", month_of("shipped_at").alias("month"))
        .agg(
            F.count("*").alias("shipments"),
            F.count("delivered_at").alias("deliveries"),
            F.avg("transit_hours").alias("avg_transit_hours"),
            F.max("transit_hours").alias("max_transit_hours"),
        )
    )


def get_first_shipments(shop: Shop) -> DataFrame:
    """Return each order's first shipment with its `carrier` and the first delivery at or after it, if any."""
    events = filter_traceable_events(shop.order_events).filter(
        has_event_type("shipped", "delivered")
    )
    first_shipments = (
        events.filter(has_event_type("shipped"))
        .groupBy("order_id")
        .agg(F.min("event_timestamp").alias("shipped_at"))
    )
    delivery_time = F.when(
        F.col("event_timestamp") >= F.col("shipped_at"),
        event_timestamp_for("delivered"),
    )
    return (
        lookup(events, first_shipments, "order_id", "inner")
        .groupBy("order_id", "shipped_at")
        .agg(
            _first_event_data("shipped").alias("shipping"),
            F.min(delivery_time).alias("delivered_at"),
        )
        .select(
            "order_id",
            json_string("shipping", "carrier").alias("carrier"),
            "shipped_at",
            "delivered_at",
            hours_between("shipped_at", "delivered_at").alias("transit_hours"),
        )
    )


def lost_revenue_by_reason(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate lost revenue by reason, using each order's first cancellation or refund event."""
    shop = read_shop(spark, source)
    losses_by_reason = materialize(
        shop.order_events.filter(
            has_event_type("cancelled", "refunded") & F.isnotnull("order_id")
        )
        .groupBy("order_id")
        .agg(
            earliest(F.struct("event_type", "event_data"), event_sort_keys()).alias(
                "loss"
            )
        )
        .join(aggregate_line_totals(shop.order_items), "order_id", "left")
        .withColumn("reason", json_string("loss.event_data", "reason"))
        .groupBy("loss.event_type", "reason")
        .agg(
            F.count("*").alias("orders_count"),
            money_sum("order_total").alias("lost_revenue"),
        )
    )
    total_lost_revenue = losses_by_reason.agg(F.sum("lost_revenue")).scalar()
    return losses_by_reason.withColumn(
        "revenue_share", safe_divide("lost_revenue", total_lost_revenue)
    )


def _first_event_data(*event_types: str) -> Column:
    return earliest("event_data", event_sort_keys(), among=has_event_type(*event_types))
