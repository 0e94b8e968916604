"""Business parameters shared by models and reports."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal


@dataclass(frozen=True)
class Settings:
    """Parameters for a pipeline run.

    No job reads the wall clock, so the same source and settings always produce the same tables.

    Attributes:
        min_order_amount: Orders with a lower total are excluded from the order fact table and all
            downstream models.
        calendar_start: Start of the date dimension (inclusive).
        calendar_end: End of the date dimension (exclusive).
        today: As-of date for recency and receivables aging.
        training_cutoff: ML models train on data before this date and predict on the rest.
    """

    min_order_amount: Decimal = Decimal(10)
    calendar_start: date = date(2024, 1, 1)
    calendar_end: date = date(2024, 12, 31)
    today: date = date(2025, 1, 15)
    training_cutoff: date = date(2024, 10, 1)

    def __post_init__(self) -> None:
        if self.calendar_end <= self.calendar_start:
            raise ValueError(
                f"the calendar must end after it starts: {self.calendar_start} to {self.calendar_end}"
            )


DEFAULT_SETTINGS = Settings()
