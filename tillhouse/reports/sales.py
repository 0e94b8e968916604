"""Time series reports on orders and sales."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions import days_between, mean, money, money_sum, month_of
from tillhouse.models.codes import ORDER_STATUSES, has_order_status
from tillhouse.models.dates import calendar_days
from tillhouse.models.orders import counted_orders, get_order_lines, get_completed_sales
from tillhouse.models.staging import Source, read_shop
from tillhouse.operators import materialize
from tillhouse.settings import DEFAULT_SETTINGS, Settings


def revenue_by_country_month(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate sales by customer country and month, with subtotals for each and a grand total.

    `level` distinguishes subtotal rows from groups with a null country or month.
    """
    shop = read_shop(spark, source)
    # Each customer has one country, so at customer-month grain a plain count gives distinct customers:
    # count all rows within a month, and only each customer's first row across months.
    customer_months = (
        get_completed_sales(shop, settings)
        .groupBy("customer_id", month_of("order_date").alias("month"))
        .agg(F.count("*").alias("orders"), F.sum("order_total").alias("revenue"))
        .withColumn(
            "is_first",
            F.row_number().over(Window.partitionBy("customer_id").orderBy("month"))
            == 1,
        )
        .join(shop.customers.select("customer_id", "country"), "customer_id", "left")
    )
    unique_customers = F.when(
        F.grouping("month") == 0, F.count("customer_id")
    ).otherwise(F.count_if(F.col("is_first") & F.isnotnull("customer_id")))
    return (
        customer_months.cube("country", "month")
        .agg(
            F.lit(["country_month", "country", "month", "total"])[
                F.grouping_id()
            ].alias("level"),
            F.sum("orders").alias("orders_count"),
            unique_customers.alias("unique_customers"),
            money_sum("revenue").alias("gross_revenue"),
        )
        .select(
            "level",
            "country",
            "month",
            "orders_count",
            "unique_customers",
            "gross_revenue",
        )
    )


def order_outcomes_by_month(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the status breakdown and average days to ship for each month's counted orders."""
    order_count = F.count("*")
    return (
        counted_orders(read_shop(spark, source), settings)
        .groupBy(month_of("order_date").alias("month"))
        .agg(
            order_count.alias("orders_count"),
            *(
                F.count_if(has_order_status(status)).alias(f"{status}_orders")
                for status in ORDER_STATUSES
            ),
            (order_count - F.count_if(has_order_status(*ORDER_STATUSES))).alias(
                "other_orders"
            ),
            (F.count_if(has_order_status("returned")) / order_count).alias(
                "returned_share"
            ),
            (F.count_if(has_order_status("cancelled")) / order_count).alias(
                "cancelled_share"
            ),
            mean("days_to_ship").alias("avg_days_to_ship"),
        )
    )


def open_order_backlog(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the count, value and maximum age of unshipped orders for each calendar day.

    A counted order that isn't cancelled is open from its order date through the day before it ships.
    Totals are running sums of opening and closing deltas, which avoids exploding each order into one row per day.
    """
    open_intervals = (
        counted_orders(read_shop(spark, source), settings)
        .filter(
            F.isnotnull("order_date") & ~F.col("order_status").eqNullSafe("cancelled")
        )
        .groupBy(
            "order_date",
            F.greatest("order_date", F.lit(settings.calendar_start)).alias("enters"),
            F.least("shipping_date", F.lit(settings.calendar_end)).alias("leaves"),
        )
        .agg(F.count("*").alias("orders"), F.sum("order_total").alias("value"))
        .filter(F.col("enters") < F.col("leaves"))
    )
    daily_deltas = (
        open_intervals.selectExpr(
            "stack(2, enters, orders, value, leaves, -orders, -value) AS (date_key, orders, value)"
        )
        .groupBy("date_key")
        .agg(F.sum("orders").alias("orders"), F.sum("value").alias("value"))
    )
    oldest_order_dates = (
        open_intervals.groupBy("order_date", "enters")
        .agg(F.date_sub(F.max("leaves"), 1).alias("last_day"))
        .select(
            "order_date", F.explode(F.sequence("enters", "last_day")).alias("date_key")
        )
        .groupBy("date_key")
        .agg(F.min("order_date").alias("oldest_order"))
    )
    cumulative_window = Window.orderBy("date_key")
    return (
        calendar_days(spark, settings)
        .join(daily_deltas, "date_key", "left")
        .join(oldest_order_dates, "date_key", "left")
        .select(
            "date_key",
            F.zeroifnull(F.sum("orders").over(cumulative_window)).alias("open_orders"),
            money(F.sum("value").over(cumulative_window)).alias("open_value"),
            days_between("oldest_order", "date_key").alias("oldest_age_days"),
        )
    )


def monthly_revenue_bridge(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Decompose the month-over-month revenue change into four effects that reconcile to the cent.

    For a product sold in both months, `volume_effect` is the change in units at the previous average price
    and `price_effect` is the remainder. For any other product, the entire change is `started_effect` if it sold
    this month and `stopped_effect` otherwise. Months with no sales between the first and last are included.
    """
    shop = read_shop(spark, source)
    monthly_sales = materialize(
        get_order_lines(shop, get_completed_sales(shop, settings))
        .filter(F.isnotnull("order_date") & F.isnotnull("line_total"))
        .groupBy("product_id", month_of("order_date").alias("month"))
        .agg(F.sum("quantity").alias("units"), money_sum("line_total").alias("revenue"))
    )
    # Emit each product-month twice: once for its own month and once as the next month's baseline.
    month_over_month = (
        monthly_sales.selectExpr(
            "product_id",
            "stack(2, month, true, add_months(month, 1), false)",
            "units",
            "revenue",
        )
        .toDF("product_id", "month", "is_own", "units", "revenue")
        .groupBy("product_id", "month")
        .agg(
            F.expr("sum(if(is_own, units, 0)) AS units"),
            F.expr("sum(if(is_own, revenue, 0)) AS revenue"),
            F.expr("sum(if(is_own, 0, units)) AS units_before"),
            F.expr("sum(if(is_own, 0, revenue)) AS revenue_before"),
        )
    )
    units = F.col("units")
    prev_units = F.col("units_before")
    revenue_change = F.col("revenue") - F.col("revenue_before")
    change_at_prev_price = _prorate_amount(
        "revenue_before", units - prev_units, prev_units
    )
    volume_effect = F.when((units > 0) & (prev_units > 0), change_at_prev_price)
    effects = {
        "previous_revenue": F.col("revenue_before"),
        "gross_revenue": F.col("revenue"),
        "volume_effect": volume_effect,
        "price_effect": revenue_change - volume_effect,
        "started_effect": F.when((units > 0) & (prev_units <= 0), revenue_change),
        "stopped_effect": F.when(units <= 0, revenue_change),
    }
    totals = month_over_month.groupBy("month").agg(
        *(F.sum(effect).alias(name) for name, effect in effects.items())
    )
    month_range = F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))
    month_spine = monthly_sales.agg(month_range.alias("months")).select(
        F.posexplode("months").alias("number", "month")
    )
    revenue_bridge = month_spine.filter("number > 0").join(totals, "month", "left")
    return revenue_bridge.select(
        "month", *(money(name).alias(name) for name in effects)
    )


def _prorate_amount(amount_col: str, numerator: Column, denominator: Column) -> Column:
    """Compute `amount_col * numerator / denominator`, rounding half away from zero.

    Uses integer division because decimal division would round twice.
    """
    scaled_cents = (F.col(amount_col).cast("decimal(30,2)") * 100).cast(
        "decimal(32,0)"
    ) * numerator.cast("decimal(19,0)")
    half_cents = F.call_function(
        "div", 2 * scaled_cents, denominator.cast("decimal(19,0)")
    )
    return (half_cents - F.call_function("div", half_cents, F.lit(2))).cast(
        "decimal(19,0)"
    ) * Decimal("0.01")
