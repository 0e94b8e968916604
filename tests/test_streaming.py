"""Test each stream with out-of-order rows across several micro-batches, interrupting and restarting it mid-run.

The last file is picked up after another restart and is backdated by a month, simulating a backfill moved into the source.
"""

from datetime import timedelta
from functools import partial

import pytest

from tests.comparing import assert_matches_definition
from tests.shops import generate_edge_case_shop, deliver_file
from tests.stopping import stopped_at_commit
from tillhouse import read_shop
from tillhouse.sources.parquet import stream_table
from tillhouse.streaming import event_log, order_activity, payments, shipment_alerts

NUM_BATCHES = 3


@pytest.fixture
def backfills():
    """Collect callbacks that write the pending backfill files."""
    return []


@pytest.fixture
def stream(spark, tmp_path, backfills):
    """Return a factory that streams an edge-case table out of event-time order, one file per micro-batch."""
    tables = generate_edge_case_shop(seed=1)

    def open_stream(table_name):
        for batch in range(1, NUM_BATCHES):
            deliver_file(tmp_path, table_name, tables[table_name][batch::NUM_BATCHES])
        backfills.append(
            partial(
                deliver_file,
                tmp_path,
                table_name,
                tables[table_name][::NUM_BATCHES],
                timedelta(days=30),
            )
        )
        return stream_table(spark, str(tmp_path), table_name, files_per_batch=1)

    return open_stream


@pytest.fixture
def shop(spark, awkward_dir):
    return read_shop(spark, awkward_dir)


@pytest.fixture
def run_with_a_stop(backfills):
    def run(start_query, table_name, *, just_after):
        with stopped_at_commit(table_name, 2, just_after=just_after):
            start_query().awaitTermination()
        start_query().awaitTermination()
        for write_backfill in backfills:
            write_backfill()
        start_query().awaitTermination()

    return run


def test_event_fact(spark, stream, run_with_a_stop, shop, warehouse, awkward_dir):
    start_query = partial(
        event_log.start_event_fact, stream("raw_order_events"), shop, warehouse
    )
    run_with_a_stop(start_query, "fct_order_events", just_after=True)
    assert_matches_definition(
        spark.table("marts.fct_order_events"), "fct_order_events", awkward_dir
    )


def test_event_log(spark, stream, run_with_a_stop, shop, warehouse, awkward_dir):
    start_query = partial(
        event_log.start_event_log, stream("order_event_loads"), shop, warehouse
    )
    run_with_a_stop(start_query, "order_event_log", just_after=True)
    assert_matches_definition(
        spark.table("live.order_event_log"), "order_event_log", awkward_dir
    )


def test_hourly_event_counts(spark, stream, run_with_a_stop, warehouse, awkward_dir):
    start_query = partial(
        order_activity.start_hourly_event_counts, stream("raw_order_events"), warehouse
    )
    run_with_a_stop(start_query, "hourly_event_counts", just_after=True)
    assert_matches_definition(
        spark.table("live.hourly_event_counts"), "hourly_event_counts", awkward_dir
    )


def test_order_state(spark, stream, run_with_a_stop, warehouse, awkward_dir):
    start_query = partial(
        order_activity.start_order_state, stream("raw_order_events"), warehouse
    )
    run_with_a_stop(start_query, "order_state", just_after=False)
    assert_matches_definition(
        spark.table("live.order_state"), "order_state", awkward_dir
    )


@pytest.mark.parametrize("just_after", [False, True])
def test_late_shipment_alerts(
    spark, stream, run_with_a_stop, warehouse, awkward_dir, just_after
):
    start_query = partial(
        shipment_alerts.start_late_shipment_alerts,
        stream("raw_order_events"),
        warehouse,
    )
    run_with_a_stop(start_query, "orders_awaiting_shipment", just_after=just_after)
    assert not spark.table("live.late_shipment_alerts").isEmpty()
    assert_matches_definition(
        spark.table("live.late_shipment_alerts"), "late_shipment_alerts", awkward_dir
    )


@pytest.mark.parametrize("just_after", [False, True])
def test_daily_collections(
    spark, stream, run_with_a_stop, shop, warehouse, awkward_dir, just_after
):
    start_query = partial(
        payments.start_daily_collections, stream("raw_payments"), shop, warehouse
    )
    run_with_a_stop(start_query, "daily_collections", just_after=just_after)
    assert_matches_definition(
        spark.table("live.daily_collections"), "daily_collections", awkward_dir
    )


@pytest.mark.parametrize("just_after", [False, True])
def test_order_payment_matches(
    spark, stream, run_with_a_stop, warehouse, awkward_dir, just_after
):
    start_query = partial(
        payments.start_order_payment_matches,
        stream("raw_orders"),
        stream("raw_payments"),
        warehouse,
    )
    run_with_a_stop(start_query, "payments_awaiting_order", just_after=just_after)
    assert_matches_definition(
        spark.table("live.order_payment_matches"), "order_payment_matches", awkward_dir
    )


def test_event_time_triggers_alert_and_late_arriving_shipment_retracts_it(
    spark, warehouse, tmp_path
):
    def ingest_and_get_alerts(order_id, event_type, created_at):
        event_id = len(list(tmp_path.glob("*.parquet/*")))
        event = {
            "id": event_id,
            "order_id": order_id,
            "event_type": event_type,
            "created_at": created_at,
        }
        deliver_file(tmp_path, "raw_order_events", [event])
        alerts_df = shipment_alerts.stream_late_shipment_alerts(
            spark, str(tmp_path), warehouse
        )
        return [row.order_id for row in alerts_df.collect()]

    assert ingest_and_get_alerts(1, "placed", "2024-05-01") == []
    assert ingest_and_get_alerts(2, "confirmed", "2024-05-04") == []
    assert ingest_and_get_alerts(2, "confirmed", "2024-05-04 00:00:00.000001") == [1]
    assert ingest_and_get_alerts(1, "shipped", "2024-05-04") == []


def test_running_stream_reads_orders_added_after_startup(spark, warehouse, tmp_path):
    deliver_file(tmp_path, "raw_customers", [{"country": "Norland"}])
    deliver_file(tmp_path, "raw_orders", [])
    deliver_file(tmp_path, "raw_payments", [])
    source_dir = str(tmp_path)
    query = payments.start_daily_collections(
        stream_table(spark, source_dir, "raw_payments"),
        read_shop(spark, source_dir),
        warehouse,
        every="200 milliseconds",
    )
    try:
        query.processAllAvailable()
        deliver_file(tmp_path, "raw_orders", [{"customer_id": 1}])
        deliver_file(
            tmp_path,
            "raw_payments",
            [{"order_id": 1, "status": "success", "created_at": "2024-05-01"}],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert [row.country for row in spark.table("live.daily_collections").collect()] == [
        "Norland"
    ]
