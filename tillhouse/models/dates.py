"""The date dimension."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.settings import Settings

# Month and day names are right-padded with spaces to match the longest, "September" and "Wednesday".
_NAME_WIDTH = 9


def calendar_days(
    spark: SparkSession, settings: Settings, date_col: str = "date_key"
) -> DataFrame:
    """Generate a daily date spine from `calendar_start` (inclusive) to `calendar_end` (exclusive)."""
    offsets = spark.range(
        (settings.calendar_end - settings.calendar_start).days, numPartitions=1
    )
    return offsets.select(
        F.date_add(F.lit(settings.calendar_start), F.col("id").cast("int")).alias(
            date_col
        )
    )


def in_calendar(date_col: str, settings: Settings) -> Column:
    return (F.col(date_col) >= settings.calendar_start) & (
        F.col(date_col) < settings.calendar_end
    )


def build_date_dimension(spark: SparkSession, settings: Settings) -> DataFrame:
    """Build calendar attributes for each date. Week numbers are ISO weeks, and `day_of_week` is 0 for Sunday."""
    date_key = F.col("date_key")
    return calendar_days(spark, settings).withColumns(
        {
            "year": F.year(date_key),
            "quarter": F.quarter(date_key),
            "month": F.month(date_key),
            "week_of_year": F.weekofyear(date_key),
            "day_of_week": F.dayofweek(date_key) - 1,
            "day_of_month": F.dayofmonth(date_key),
            "month_name": F.rpad(F.date_format(date_key, "MMMM"), _NAME_WIDTH, " "),
            "day_name": F.rpad(F.date_format(date_key, "EEEE"), _NAME_WIDTH, " "),
            "first_day_of_month": F.trunc(date_key, "month"),
            "last_day_of_month": F.last_day(date_key),
            "first_day_of_quarter": F.trunc(date_key, "quarter"),
            "is_weekend": F.weekday(date_key) >= 5,
        }
    )
