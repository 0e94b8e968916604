"""Row count anomaly detection for source tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.models.staging import Source, read_shop
from tillhouse.operators import union_all
from tillhouse.settings import DEFAULT_SETTINGS, Settings

# Tables expected to receive new rows every day.
GROWING_TABLES = ("raw_orders", "raw_payments", "raw_reviews", "raw_order_events")

_WEEKS_COMPARED = 7


def source_volume_anomalies(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    factor: float = 2,
    fewest_rows: int = 10
) -> DataFrame:
    """Compare each growing table's daily row count with a baseline, from the calendar start through yesterday.

    `expected_rows` is the median for the same weekday over the previous seven weeks, so weekly seasonality
    and past outages don't trigger alerts. `status` is "low" or "high" if the count is off by more than `factor`,
    "skipped" if fewer than `fewest_rows` are expected, and "pass" otherwise. This catches partial loads,
    which pass both freshness and declared data quality checks.
    """
    shop = read_shop(spark, source)
    lookback_start = settings.calendar_start - timedelta(weeks=_WEEKS_COMPARED)
    offsets = spark.range((settings.today - lookback_start).days, numPartitions=1)
    date_spine = offsets.select(
        F.explode(F.lit(list(GROWING_TABLES))),
        F.date_add(F.lit(lookback_start), F.col("id").cast("int")),
        F.lit(0),
    )
    created_date = F.col("created_at").cast("date")
    source_dfs = (
        shop.raw(table).select(F.lit(table), created_date, F.lit(1))
        for table in GROWING_TABLES
    )
    daily_counts = (
        union_all(
            df.toDF("table_name", "date_key", "rows")
            for df in (date_spine, *source_dfs)
        )
        .filter(
            (F.col("date_key") >= lookback_start) & (F.col("date_key") < settings.today)
        )
        .groupBy("table_name", "date_key")
        .agg(F.sum("rows").alias("row_count"))
    )

    weekday_window = Window.partitionBy("table_name", F.weekday("date_key")).orderBy(
        "date_key"
    )
    lookback_window = weekday_window.rowsBetween(-_WEEKS_COMPARED, -1)
    actual = F.col("row_count")
    expected = F.col("expected_rows")
    status = (
        F.when(expected < fewest_rows, "skipped")
        .when(actual * factor < expected, "low")
        .when(actual > expected * factor, "high")
        .otherwise("pass")
    )
    return (
        daily_counts.withColumn(
            "expected_rows",
            F.sort_array(F.collect_list(actual).over(lookback_window))[
                _WEEKS_COMPARED // 2
            ],
        )
        .filter(F.col("date_key") >= settings.calendar_start)
        .withColumn("status", status)
    )
