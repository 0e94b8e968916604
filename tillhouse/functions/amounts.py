"""Column expressions for monetary amounts, sums and ratios.

Amounts are summed as decimals, so totals are exact regardless of partitioning. Ratios are computed
as doubles from those exact totals, because Spark's decimal division keeps as few as six decimal places.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column

MONEY = "decimal(38,2)"


def money(amount: ColumnOrName) -> Column:
    """Cast an amount to the decimal type used by published tables, replacing null with 0."""
    return F.zeroifnull(amount).cast(MONEY)


def total(column: ColumnOrName) -> Column:
    """Return the sum of the non-null values in a group, or 0 if there are none."""
    return F.zeroifnull(F.sum(column))


def money_sum(amount: ColumnOrName) -> Column:
    """Return the sum of the non-null amounts in a group as `MONEY`, or 0 if there are none."""
    return money(F.sum(amount))


def mean(column: ColumnOrName) -> Column:
    """Return the unrounded mean of the non-null values in a group, or null if there are none."""
    return F.try_divide(F.sum(column).cast("double"), F.count(column))


def safe_divide(
    numerator: ColumnOrName, denominator: ColumnOrName, default: float | None = 0.0
) -> Column:
    """Return the quotient as a double, or `default` if the denominator is 0 or null."""
    denominator = as_column(denominator).cast("double")
    # Dividing zero by a negative number gives -0.0; adding 0.0 normalizes it to 0.0.
    quotient = as_column(numerator).cast("double") / denominator + 0.0
    return F.when(denominator != 0, quotient).otherwise(default)


def cents_to_dollars(cents: ColumnOrName, scale: int = 2) -> Column:
    """Convert integer cents to dollars with `scale` decimal places, rounding half away from zero."""
    return F.round(as_column(cents).cast("decimal(19,0)") * Decimal("0.01"), scale)
