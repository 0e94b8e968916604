"""Streams that maintain one row per event."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.models.events import get_latest_versions
from tillhouse.models.marts import EVENT_FACT
from tillhouse.models.staging import Shop, apply_staging_view, stage_event_loads
from tillhouse.operators import narrowed
from tillhouse.operators.id_sets import deduplicate_rows
from tillhouse.plans.event_loads import merge_events
from tillhouse.streaming.sinks import start_foreach_batch_query
from tillhouse.warehouse import Warehouse

EVENT_LOG = "order_event_log"


def start_event_fact(
    raw_events: DataFrame, shop: Shop, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Keep `marts.fct_order_events` current, linking each event to its predecessor across batches.

    An event that arrives after its successor corrects the successor's stored link. Orders,
    customers and lines are looked up in `shop` as it is at each batch.
    """
    fact = warehouse.mart(EVENT_FACT)

    def merge(events: DataFrame, _: int) -> None:
        merge_events(fact, deduplicate_rows(events, "event_id"), shop.reopened())

    return start_foreach_batch_query(
        apply_staging_view(raw_events, "stg_order_events"), fact, merge, every
    )


def start_event_log(
    raw_loads: DataFrame, shop: Shop, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Keep the current version of every event in `live.order_event_log`.

    The table starts as the shop's event log, with a null `load_date`. A delivered row replaces the
    stored one whole, but only if its load is later, so loads may arrive in any order.
    """
    log = warehouse.table("live", EVENT_LOG)
    if not log.exists():
        log.replace(shop.order_events.withColumn("load_date", F.lit(None).cast("date")))

    def apply_loads(loads: DataFrame, _: int) -> None:
        stored = narrowed(log.read(), loads, "event_id", loads.count())
        # Only rows from other loads can stand in the way, and file statistics skip the rest.
        stored = stored.filter(F.isnotnull("load_date")).selectExpr(
            "event_id AS id", "load_date AS stored_load"
        )
        is_superseded = (F.col("event_id") == F.col("id")) & (
            F.col("load_date") <= F.col("stored_load")
        )
        log.upsert(
            get_latest_versions(loads).join(stored, is_superseded, "left_anti"),
            ["event_id"],
        )

    return start_foreach_batch_query(
        stage_event_loads(raw_loads), log, apply_loads, every
    )
