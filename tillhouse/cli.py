"""The command line. The exit status is 1 if data checks fail or a source table is too old."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.learning import (
    clusters,
    complaints,
    delivery,
    demand,
    recommendations,
    repurchase,
    returns,
    sentiment,
)
from tillhouse.models.marts import MARTS
from tillhouse.models.staging import Shop, read_shop
from tillhouse.plans import (
    build,
    event_loads,
    raw_layer,
    refresh,
    single_marts,
    staging_layer,
)
from tillhouse.quality import audits, freshness, profile, violations, volume
from tillhouse.quality.report import CheckReport, check_warehouse
from tillhouse.reports import (
    baskets,
    categories,
    customers,
    estimates,
    lifecycle,
    payments,
    products,
    sales,
)
from tillhouse.session import create_session
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.parquet import stream_table
from tillhouse.sources.schemas import EVENT_LOADS
from tillhouse.streaming.event_log import start_event_fact, start_event_log
from tillhouse.streaming.order_activity import (
    start_hourly_event_counts,
    start_order_state,
)
from tillhouse.streaming.payments import (
    start_daily_collections,
    start_order_payment_matches,
)
from tillhouse.streaming.shipment_alerts import start_late_shipment_alerts
from tillhouse.warehouse import Warehouse

REPORTS = {
    report.__name__: report
    for report in (
        violations.check_unique,
        violations.check_not_null,
        violations.check_accepted_values,
        violations.check_relationships,
        violations.check_accepted_range,
        violations.check_completed_orders_paid,
        violations.check_negative_order_totals,
        profile.approx_column_profile,
        volume.source_volume_anomalies,
        audits.revenue_reconciliation,
        audits.order_status_mismatches,
        audits.review_purchase_audit,
        audits.duplicate_customer_accounts,
        audits.duplicate_payments,
        sales.revenue_by_country_month,
        sales.order_outcomes_by_month,
        sales.open_order_backlog,
        sales.monthly_revenue_bridge,
        products.top_products_per_category,
        products.product_revenue_pareto,
        products.supplier_scorecard,
        products.discount_impact,
        products.inventory_reorder_list,
        products.idle_stock_by_warehouse,
        categories.category_paths,
        categories.category_subtree_sales,
        categories.category_nps_trend,
        baskets.products_bought_together,
        baskets.product_families,
        customers.customer_cohort_retention,
        customers.customer_segment_history,
        customers.customer_rfm_scores,
        customers.rolling_active_customers,
        payments.payment_method_mix,
        payments.receivables_aging,
        lifecycle.order_milestones,
        lifecycle.order_funnel_by_channel,
        lifecycle.event_transition_times,
        lifecycle.carrier_delivery_times,
        lifecycle.lost_revenue_by_reason,
        estimates.approx_unique_customers,
        estimates.approx_order_value_quantiles,
        estimates.approx_best_sellers,
        sentiment.review_sentiment_model,
        complaints.review_complaint_topics,
        returns.order_return_model,
        repurchase.customer_repurchase_model,
        clusters.customer_clusters,
        recommendations.product_recommendations,
        demand.category_demand_forecast,
        delivery.delivery_time_model,
    )
}


class Run:
    """What a command works with, opened when it is first needed."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self.spark = spark
        self.options = options
        self.settings = Settings(
            **{
                setting.name: getattr(options, setting.name)
                for setting in fields(Settings)
            }
        )

    @cached_property
    def warehouse(self) -> Warehouse:
        warehouse = Warehouse(
            self.spark, self.options.warehouse, self.options.schema_prefix
        )
        warehouse.republish()
        return warehouse

    @cached_property
    def shop(self) -> Shop:
        if self.options.source:
            return read_shop(self.spark, self.options.source)
        return raw_layer.raw_shop(self.warehouse)

    def publish_source(self) -> None:
        if self.options.source:
            raw_layer.attach_source(self.warehouse, self.options.source)
        staging_layer.publish_staging(self.warehouse)

    def stream(self, table: str) -> DataFrame:
        return stream_table(
            self.spark, self.options.source, table, self.options.files_per_batch
        )

    def deliver(self, rows: DataFrame) -> None:
        if self.options.output:
            rows.write.parquet(self.options.output)
        else:
            rows.show(self.options.rows, truncate=60)


# Each stream's start function, the tables it follows, and whether it looks things up in the shop.
STREAMS = {
    "event_fact": (start_event_fact, ["raw_order_events"], True),
    "event_log": (start_event_log, [EVENT_LOADS], True),
    "hourly_event_counts": (start_hourly_event_counts, ["raw_order_events"], False),
    "order_state": (start_order_state, ["raw_order_events"], False),
    "late_shipment_alerts": (start_late_shipment_alerts, ["raw_order_events"], False),
    "daily_collections": (start_daily_collections, ["raw_payments"], True),
    "order_payment_matches": (
        start_order_payment_matches,
        ["raw_orders", "raw_payments"],
        False,
    ),
}


def _load_extracts(run: Run) -> None:
    """Load CSV extracts into the raw layer, setting rejected rows aside."""
    run.deliver(raw_layer.load_extracts(run.warehouse, run.options.extracts))


def _build(run: Run) -> int:
    """The first and every later run: rebuild the marts, create or extend the event fact, and run the checks."""
    result = build.build_warehouse(
        run.warehouse, run.options.source, run.options.lookups, run.settings
    )
    run.deliver(build.run_summary(run.warehouse, result.checks).orderBy("relation"))
    return _get_exit_code(result.checks)


def _mart(run: Run) -> None:
    """Rebuild a single mart."""
    run.deliver(
        single_marts.build_mart(
            run.options.name, run.spark, run.shop, run.settings, run.warehouse
        )
    )


def _refresh(run: Run) -> int:
    """Do what `build` does, and count the rows of each mart that changed."""
    result = refresh.nightly_refresh(
        run.warehouse, run.options.source, run.options.lookups, run.settings
    )
    run.deliver(result.changes)
    return _get_exit_code(result.checks)


def _full_refresh(run: Run) -> int:
    """Wipe and rebuild everything derived, list the event facts that were repaired, and run the checks."""
    run.publish_source()
    loads = run.shop.raw(EVENT_LOADS) if run.options.with_event_loads else None
    run.deliver(refresh.full_refresh(run.warehouse, loads, run.settings))
    return _get_exit_code(check_warehouse(run.warehouse))


def _load_events(run: Run) -> None:
    """Apply the nightly event loads that the event fact hasn't seen yet."""
    newer_only = run.options.newer_only
    apply = (
        event_loads.fct_order_events_incremental
        if newer_only
        else event_loads.fct_order_events_late_merge
    )
    apply(run.spark, run.shop, run.warehouse)


def _check(run: Run) -> int:
    """Run all data checks on the built warehouse."""
    run.publish_source()
    report = check_warehouse(run.warehouse)
    run.deliver(report.outcomes.orderBy(F.desc("failures")))
    return _get_exit_code(report)


def _freshness(run: Run) -> int:
    """Tell how old the newest row of each source table is."""
    ages = freshness.check_source_freshness(
        run.spark, run.shop, now=run.options.now
    ).cache()
    run.deliver(ages)
    return 0 if ages.filter(F.col("status") == "error").isEmpty() else 1


def _report(run: Run) -> None:
    """Compute a report, an audit or a learned model."""
    report = REPORTS[run.options.name]
    parameters = inspect.signature(report).parameters
    extras = {"settings": run.settings} if "settings" in parameters else {}
    if "warehouse" in parameters and run.options.warehouse:
        run.publish_source()
        extras["warehouse"] = run.warehouse
    run.deliver(report(run.spark, run.shop, **extras))


def _stream(run: Run) -> None:
    """Follow the source's files and keep a table current."""
    start, tables, needs_shop = STREAMS[run.options.name]
    inputs = [*map(run.stream, tables), *([run.shop] if needs_shop else [])]
    start(*inputs, run.warehouse, run.options.every).awaitTermination()


def _compact(run: Run) -> None:
    """Merge the small files that upserts have left."""
    for table in run.warehouse.stored_tables():
        table.compact()


def _unused(run: Run) -> None:
    """List the data files and folders that no table uses any more. Nothing is removed."""
    for table in run.warehouse.stored_tables():
        for path in table.unused_paths():
            print(path)


def _wipe(run: Run) -> None:
    """Drop all staging views and marts. The raw layer stays."""
    run.warehouse.wipe()


def _get_exit_code(report: CheckReport) -> int:
    print(
        "all data checks passed"
        if report.passed
        else f"{report.failed_checks} data checks failed"
    )
    return 0 if report.passed else 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable[[Run], int | None], *required: str
    ) -> argparse.ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        options.set_defaults(action=action)
        add = options.add_argument
        add(
            "--source",
            required="source" in required,
            help="folder of <table>.parquet (default: the raw layer)",
        )
        add(
            "--warehouse",
            required="warehouse" in required,
            help="folder in which the tables are kept",
        )
        add(
            "--schema-prefix",
            default="",
            help="keeps warehouses apart that share a catalog",
        )
        add(
            "--output",
            help="write the result to this new Parquet folder instead of printing it",
        )
        add("--rows", type=int, default=40, help="rows to print")
        add(
            "--min-order-amount",
            type=Decimal,
            default=DEFAULT_SETTINGS.min_order_amount,
        )
        add(
            "--calendar-start",
            type=date.fromisoformat,
            default=DEFAULT_SETTINGS.calendar_start,
        )
        add(
            "--calendar-end",
            type=date.fromisoformat,
            default=DEFAULT_SETTINGS.calendar_end,
            help="not included",
        )
        add("--today", type=date.fromisoformat, default=date.today())
        add(
            "--training-cutoff",
            type=date.fromisoformat,
            default=DEFAULT_SETTINGS.training_cutoff,
        )
        return options

    command(_load_extracts, "warehouse").add_argument(
        "extracts", help="folder of <table>.csv"
    )
    for nightly in (_build, _refresh):
        command(nightly, "warehouse").add_argument(
            "--lookups", help="folder with the two lookup files"
        )
    command(_mart, "warehouse").add_argument("name", choices=MARTS)
    command(_full_refresh, "warehouse").add_argument(
        "--with-event-loads",
        action="store_true",
        help="let the source's nightly loads supersede its event log",
    )
    command(_load_events, "source", "warehouse").add_argument(
        "--newer-only", action="store_true", help="ignore late events and corrections"
    )
    command(_check, "warehouse")
    command(_freshness).add_argument(
        "--now", type=datetime.fromisoformat, default=datetime.now()
    )
    command(_report).add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    stream = command(_stream, "source", "warehouse")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )
    stream.add_argument("--files-per-batch", type=int)
    for maintenance in (_compact, _unused, _wipe):
        command(maintenance, "warehouse")
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if not options.source and not options.warehouse:
        parser.error("give --source or --warehouse")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    return options.action(Run(spark or create_session(), options)) or 0
