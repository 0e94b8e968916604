"""Refresh a warehouse and report the resulting changes."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.models.events import (
    LINK_COLUMNS,
    LOGGED_COLUMNS,
    build_current_event_log,
)
from tillhouse.models.marts import EVENT_FACT, MARTS
from tillhouse.operators import scratch_scope, union_all
from tillhouse.operators.changes import any_column_changed, diff_versions
from tillhouse.plans.build import build_marts, build_warehouse
from tillhouse.plans.raw_layer import raw_shop
from tillhouse.plans.staging_layer import publish_staging
from tillhouse.quality.report import CheckReport
from tillhouse.session import run_concurrently
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.warehouse import Warehouse

EVENT_FACT_REPAIRS = "event_fact_repairs"


@dataclass(frozen=True)
class RefreshResult:
    """The result of a nightly refresh.

    Attributes:
        changes: Per-mart row counts before and after, and counts of inserted, deleted and changed rows.
        checks: The result of each data quality check.
    """

    changes: DataFrame
    checks: CheckReport


def nightly_refresh(
    warehouse: Warehouse,
    source_dir: str | None = None,
    lookup_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> RefreshResult:
    """Run `build_warehouse` and count the changes per mart. A mart that didn't exist is treated as empty."""
    previous_versions = {name: warehouse.mart(name).version() for name in MARTS}
    checks = build_warehouse(warehouse, source_dir, lookup_dir, settings).checks
    count_jobs = (
        partial(_count_changes, warehouse, name, previous_versions[name])
        for name in MARTS
    )
    return RefreshResult(
        union_all(run_concurrently(warehouse.spark, *count_jobs)), checks
    )


def full_refresh(
    warehouse: Warehouse,
    event_loads: DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Clear the derived layers, rebuild them from the raw layer, and report the repaired event fact rows.

    Writes to `summaries.event_fact_repairs` and returns the `event_id`, `order_id` and `repair` of each
    event that was missing from the fact table ("added"), stale ("corrected") or linked to the wrong
    predecessor ("relinked"). Rerunning an interrupted refresh produces the same report.

    Args:
        event_loads: Rows from the nightly loads, whose latest versions supersede the raw event log.
    """
    shop = raw_shop(warehouse)
    if event_loads is not None:
        shop = shop.with_tables(
            raw_order_events=build_current_event_log(
                shop.raw("raw_order_events"), event_loads
            )
        )

    fact_table = warehouse.mart(EVENT_FACT)
    repairs_table = warehouse.table("summaries", EVENT_FACT_REPAIRS)
    # The annotation persists until the repairs table is replaced, so a restart diffs against the same version.
    if repairs_table.note("wiped_version") is None:
        repairs_table.annotate(wiped_version=fact_table.version())
    warehouse.wipe()
    publish_staging(warehouse)
    build_marts(warehouse, shop, settings)
    with scratch_scope():
        return repairs_table.replace(
            _find_repaired_events(
                *fact_table.rewritten_since(repairs_table.note("wiped_version"))
            )
        )


def _find_repaired_events(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    repair_type = (
        F.when(F.isnull("before"), "added")
        .when(any_column_changed(LOGGED_COLUMNS), "corrected")
        .when(any_column_changed(LINK_COLUMNS), "relinked")
    )
    return (
        diff_versions(before_df, after_df, "event_id", [*LOGGED_COLUMNS, *LINK_COLUMNS])
        .filter(F.isnotnull("after") & repair_type.isNotNull())
        .select("event_id", "after.order_id", repair_type.alias("repair"))
    )


def _count_changes(warehouse: Warehouse, name: str, since: int) -> DataFrame:
    """Return one row of change counts, reading only the rewritten files and the footers of the rest."""
    mart = warehouse.mart(name)
    before_df, after_df = mart.rewritten_since(since)
    # Doubles are ratios of other columns, and comparing them would only add floating-point noise.
    compare_columns = [
        column
        for column, data_type in after_df.dtypes
        if data_type != "double" and column in before_df.columns
    ]
    inserted_count = F.count_if(F.isnull("before"))
    deleted_count = F.count_if(F.isnull("after"))
    row_count = mart.read().agg(F.count("*")).scalar()
    return (
        diff_versions(before_df, after_df, MARTS[name].key, compare_columns)
        .agg(
            inserted_count.alias("inserted"),
            deleted_count.alias("deleted"),
            F.count_if(F.col("before") != F.col("after")).alias("changed"),
        )
        .select(
            F.lit(name).alias("mart"),
            (row_count - F.col("inserted") + F.col("deleted")).alias("rows_before"),
            row_count.alias("rows_after"),
            "*",
        )
    )
