"""Alerts for orders that are neither shipped nor cancelled by their deadline."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions import local_time
from tillhouse.models.events import event_timestamp_for, filter_traceable_events
from tillhouse.models.staging import apply_staging_view
from tillhouse.operators import materialize
from tillhouse.sources.parquet import stream_table
from tillhouse.streaming.sinks import start_foreach_batch_query
from tillhouse.warehouse import Warehouse

LATE_SHIPMENT_ALERTS = "late_shipment_alerts"


def start_late_shipment_alerts(
    raw_events: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    allowed: timedelta = timedelta(hours=72),
) -> StreamingQuery:
    """Keep the standing alerts in `live.late_shipment_alerts`.

    An order's deadline is `allowed` after it was first placed. It has an alert once the clock, the
    latest event time seen, has passed the deadline, unless it was shipped or cancelled by then. A
    late event can withdraw an alert. Open orders that aren't due yet wait in
    `live.orders_awaiting_shipment`, so a batch looks only at those and at the orders it touches.
    """
    alerts = warehouse.table("live", LATE_SHIPMENT_ALERTS)
    pending = warehouse.table("live", "orders_awaiting_shipment")
    orders = (
        filter_traceable_events(apply_staging_view(raw_events, "stg_order_events"))
        .groupBy("order_id")
        .agg(
            F.min(event_timestamp_for("placed")).alias("placed_at"),
            (F.min(event_timestamp_for("placed")) + allowed).alias("deadline"),
            F.min(event_timestamp_for("shipped", "cancelled")).alias("resolved_at"),
            F.max("event_timestamp").alias("last_event_at"),
        )
    )

    def update_alerts(batch_df: DataFrame, _: int) -> None:
        updated_orders = materialize(batch_df)
        max_event_time = _advance_event_clock(pending.note("clock"), updated_orders)
        candidates = updated_orders.filter(F.isnotnull("placed_at")).drop(
            "last_event_at"
        )
        if pending.exists():
            candidates = candidates.unionByName(
                pending.read().join(updated_orders, "order_id", "left_anti")
            )
        is_open = F.isnull("resolved_at") | (F.col("resolved_at") > F.col("deadline"))
        is_overdue = F.col("deadline") < local_time(max_event_time)
        # Write alerts first: an order must not leave the pending table until its alert is committed.
        alerts.upsert(candidates, ["order_id"], remove=~(is_open & is_overdue))
        pending.replace(
            candidates.filter(is_open & ~is_overdue),
            clock=max_event_time and max_event_time.isoformat(),
        )

    return start_foreach_batch_query(orders, alerts, update_alerts, every)


def stream_late_shipment_alerts(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Process all available event files in `source_dir` and return the orders that missed the 72-hour deadline."""
    warehouse = warehouse or Warehouse(spark)
    start_late_shipment_alerts(
        stream_table(spark, source_dir, "raw_order_events"), warehouse
    ).awaitTermination()
    return warehouse.table("live", LATE_SHIPMENT_ALERTS).read()


def _advance_event_clock(
    previous_max: str | None, updated_orders: DataFrame
) -> datetime | None:
    return updated_orders.agg(
        F.greatest(F.max("last_event_at"), F.lit(previous_max).cast("timestamp_ntz"))
    ).first()[0]
