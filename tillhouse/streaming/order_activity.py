"""Streaming aggregations of the event log. Hot keys (orders or hours) are partially aggregated before the shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.models.codes import has_event_type
from tillhouse.models.events import filter_traceable_events
from tillhouse.models.staging import apply_staging_view
from tillhouse.sources.parquet import stream_table
from tillhouse.streaming.sinks import start_upsert_query
from tillhouse.warehouse import Warehouse

HOURLY_EVENT_COUNTS = "hourly_event_counts"
ORDER_STATE = "order_state"


def start_hourly_event_counts(
    raw_events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Count dated events by the hour in which they happened and by type, in `live.hourly_event_counts`."""
    counts = (
        apply_staging_view(raw_events, "stg_order_events")
        .groupBy(F.window("event_timestamp", "1 hour"), "event_type")
        .agg(F.count("*").alias("event_count"))
        .select(
            F.col("window.start").alias("window_start"), "event_type", "event_count"
        )
    )
    return start_upsert_query(
        counts,
        warehouse.table("live", HOURLY_EVENT_COUNTS),
        ["window_start", "event_type"],
        every,
    )


def start_order_state(
    raw_events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Keep each order's event count, first and latest event and outcome in `live.order_state`."""
    order_state = (
        filter_traceable_events(apply_staging_view(raw_events, "stg_order_events"))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("event_count"),
            F.min("event_timestamp").alias("first_event_at"),
            F.max(F.struct("event_timestamp", "event_id", "event_type")).alias("last"),
            F.count_if(has_event_type("delivered")).alias("deliveries"),
            F.count_if(has_event_type("cancelled", "refunded")).alias("losses"),
        )
        .select(
            "order_id",
            "event_count",
            "first_event_at",
            F.col("last.event_id").alias("last_event_id"),
            F.col("last.event_type").alias("last_event_type"),
            F.col("last.event_timestamp").alias("last_event_at"),
            (F.col("deliveries") > 0).alias("was_delivered"),
            (F.col("losses") > 0).alias("was_cancelled_or_refunded"),
        )
    )
    return start_upsert_query(
        order_state, warehouse.table("live", ORDER_STATE), ["order_id"], every
    )


def stream_hourly_event_counts(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Process all available event files in `source_dir` and return the counts by hour and type."""
    warehouse = warehouse or Warehouse(spark)
    start_hourly_event_counts(
        stream_table(spark, source_dir, "raw_order_events"), warehouse
    ).awaitTermination()
    return warehouse.table("live", HOURLY_EVENT_COUNTS).read()
