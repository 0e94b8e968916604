"""Column expressions. All of them use Spark's built-in functions and run in the JVM."""

from tillhouse.functions.amounts import (
    MONEY,
    cents_to_dollars,
    mean,
    money,
    money_sum,
    safe_divide,
    total,
)
from tillhouse.functions.dates import (
    MICROS_PER_HOUR,
    days_between,
    hours_between,
    local_time,
    micros_between,
    month_of,
)
from tillhouse.functions.ordering import chronological, earliest, latest
from tillhouse.functions.text import json_string, lower_case

__all__ = [
    "MICROS_PER_HOUR",
    "MONEY",
    "cents_to_dollars",
    "chronological",
    "days_between",
    "earliest",
    "hours_between",
    "json_string",
    "latest",
    "local_time",
    "lower_case",
    "mean",
    "micros_between",
    "money",
    "money_sum",
    "month_of",
    "safe_divide",
    "total",
]
