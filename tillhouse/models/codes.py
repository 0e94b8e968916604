"""Status and type codes from the shop's database. Comparisons are case- and whitespace-sensitive."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ORDER_STATUSES = ("completed", "processing", "returned", "cancelled")
PAYMENT_METHODS = (
    "credit_card",
    "debit_card",
    "paypal",
    "bank_transfer",
    "cash_on_delivery",
)
PAYMENT_STATUSES = ("success", "pending", "failed", "refunded")

# Position of each event type in the order lifecycle. Negative values are terminal states without a sale.
EVENT_SEQUENCE = {
    "placed": 1,
    "confirmed": 2,
    "processing": 3,
    "shipped": 4,
    "out_for_delivery": 5,
    "delivered": 6,
    "cancelled": -1,
    "refunded": -2,
}


def has_order_status(*statuses: str) -> Column:
    return F.col("order_status").isin(*statuses)


def has_payment_status(*statuses: str) -> Column:
    return F.col("payment_status").isin(*statuses)


def has_event_type(*types: str) -> Column:
    return F.col("event_type").isin(*types)
