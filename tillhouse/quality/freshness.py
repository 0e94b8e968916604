"""Freshness checks for the source tables."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import hours_between, local_time
from tillhouse.models.staging import Shop, Source, read_shop
from tillhouse.operators import union_all
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.schemas import RAW_SCHEMAS

# The load timestamp column of each table. Order lines have none.
LOADED_AT_COLUMNS = dict.fromkeys(RAW_SCHEMAS, "created_at") | {
    "raw_inventory": "updated_at",
    "raw_order_items": None,
}


def check_source_freshness(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    now: datetime | None = None,
    warn_after_hours: float = 24,
    error_after_hours: float = 48,
) -> DataFrame:
    """Return the age of each source table's latest row, and its status: pass, warn, error or skipped.

    A table with no non-null timestamps is an error; one with no timestamp column is skipped. `now` is
    in the shop's local time and defaults to the start of `settings.today`.
    """
    shop = read_shop(spark, source)
    age_hours = hours_between(
        "max_loaded_at", local_time(now or datetime.combine(settings.today, time.min))
    )
    status = (
        F.when(
            F.col("table_name").isin(
                [table for table, column in LOADED_AT_COLUMNS.items() if not column]
            ),
            "skipped",
        )
        .when(age_hours <= warn_after_hours, "pass")
        .when(age_hours <= error_after_hours, "warn")
        .otherwise("error")
    )
    return union_all(
        _get_max_loaded_at(shop, table) for table in LOADED_AT_COLUMNS
    ).withColumns({"age_hours": age_hours, "status": status})


def _get_max_loaded_at(shop: Shop, table: str) -> DataFrame:
    if column := LOADED_AT_COLUMNS[table]:
        max_loaded_df = shop.raw(table).agg(F.lit(table), F.max(column))
    else:
        max_loaded_df = shop.spark.range(1, numPartitions=1).select(
            F.lit(table), local_time(None)
        )
    return max_loaded_df.toDF("table_name", "max_loaded_at")
