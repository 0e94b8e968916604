"""Helpers for building test source directories. All people, addresses and texts are synthetic."""

import os
import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.models.codes import (
    EVENT_SEQUENCE,
    ORDER_STATUSES,
    PAYMENT_METHODS,
    PAYMENT_STATUSES,
)
from tillhouse.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal": pa.decimal128(10, 2),
}
_STRING_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal": Decimal,
}

# Synthetic test data: strings that are often mishandled in CSV files and comparisons.
EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "two\nlines",
    "dos\r\nlines",
    "#hash",
    "null",
    "\\N",
    "café",
    "café",
    "折り紙",
    "😀",
    "x" * 101,
    "😀" * 100,
    "long " * 101,
]

# Synthetic test data: event payloads, some deliberately malformed.
_EVENT_DATA = [
    "{}",
    "null",
    "[]",
    '"text"',
    "",
    '{"channel": "web"',
    '{"channel": "web"} junk',
    "{'channel': 'web'}",
    '{"channel": "web", "carrier": "Swift", "tracking": "S1", "reason": "late"}',
    '{"channel": "app", "carrier": "Sl\\u00f6w", "tracking": 7, "reason": "not \\"as shown\\""}',
    '{"channel": 5, "carrier": {"name": "Swift"}, "reason": null}',
    '{"nested": {"channel": "web"}, "Carrier": "Swift", "reason": ""}',
    '[{"channel": "web"}]',
]


def arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table, parsing date, timestamp and decimal strings. IDs default to 1..n, other columns to null."""
    columns = {}
    for name, type_name in re.findall(r"(\w+) ([a-z_]+)", SCHEMAS[table]):
        values = [
            row.get(name, row_number if name == "id" else None)
            for row_number, row in enumerate(rows, start=1)
        ]
        parse = _STRING_PARSERS.get(type_name, str)
        columns[name] = pa.array(
            [parse(v) if isinstance(v, str) else v for v in values],
            _ARROW_TYPES[type_name],
        )
    unknown_columns = {name for row in rows for name in row} - columns.keys()
    assert not unknown_columns, f"{table} has no column {unknown_columns}"
    return pa.table(columns)


def write_shop(folder: Path, **tables: list[dict]) -> str:
    """Write all source tables to `folder` as Parquet, leaving unspecified tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS | tables:
        pq.write_table(
            arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def deliver_file(
    folder: Path, table: str, rows: list[dict], age: timedelta = timedelta()
) -> None:
    """Atomically add a Parquet file to a streaming source table."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_path = table_dir / "_unfinished"
    pq.write_table(arrow_table(table, rows), temp_path)
    mtime = (datetime.now() - age).timestamp()
    os.utime(temp_path, (mtime, mtime))
    temp_path.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


class _RandomValueGenerator(random.Random):
    """Generates low-cardinality values so ties and boundary cases are common, with occasional nulls."""

    def ids(self, count: int) -> list[int]:
        return self.sample([*range(-3, 2 * count), *range(2**40, 2**40 + count)], count)

    def one_of(self, *values):
        return None if self.random() < 0.06 else self.choice(values)

    def key(self, ids: list[int]) -> int | None:
        """Return a skewed foreign key: the first ID about a third of the time, occasionally an orphan key or null."""
        return self.one_of(
            *[ids[0]] * 6, *self.choices(ids, k=11), 2**50 + self.randrange(3)
        )

    def day(self) -> date | None:
        boundary_dates = [
            date(2023, 12, 31),
            date(2024, 10, 1),
            date(2024, 12, 16),
            date(2024, 12, 31),
            date(2025, 1, 15),
        ]
        near_boundary = self.choice(boundary_dates) + timedelta(
            days=self.randint(-2, 2)
        )
        return self.one_of(
            near_boundary, date(2023, 11, 20) + timedelta(days=self.randrange(430))
        )

    def time(self, days_later: int = 0) -> datetime | None:
        """Return a nullable timestamp near 2024-03-10 02:30, which falls in a DST gap in some time zones."""
        offset = timedelta(
            days=self.randrange(5) + days_later, minutes=self.choice([0, 10, 30])
        )
        return self.one_of(
            datetime(2024, 3, 8, 2, 30, 0, self.choice([0, 0, 1])) + offset
        )

    def amount(self) -> str | None:
        return self.one_of(
            "0.00",
            "-2.50",
            "2.50",
            "5.00",
            "9.99",
            "10.00",
            "10.00",
            "250.00",
            "500.00",
        )


def generate_edge_case_shop(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case shop data that satisfies only the source data contract, notably unique IDs."""
    rng = _RandomValueGenerator(seed)
    category_ids, supplier_ids, product_ids, customer_ids, order_ids, event_ids = map(
        rng.ids, (14, 6, 40, 50, 220, 900)
    )

    def generate_rows(ids: list[int], **column_samplers) -> list[dict]:
        return [
            {"id": row_id}
            | {name: sampler() for name, sampler in column_samplers.items()}
            for row_id in ids
        ]

    def make_sampler(*values):
        return lambda: rng.one_of(*values)

    def make_key_sampler(ids: list[int]):
        return lambda: rng.key(ids)

    sample_text = make_sampler(*EDGE_CASE_STRINGS)
    sample_flag = make_sampler(True, False)
    sample_stock = make_sampler(-1, 0, 0, 4, 5, 10, 2**31 - 1)
    event_samplers = {
        "order_id": make_key_sampler(order_ids[:70]),
        "event_type": make_sampler(
            *EVENT_SEQUENCE,
            "placed",
            "confirmed",
            "shipped",
            "delivered",
            "Shipped",
            "",
        ),
        "event_data": make_sampler(*_EVENT_DATA),
    }
    event_loads = []
    for load_index in range(3):
        changed_ids = rng.sample(event_ids[:60], 25) + rng.sample(
            range(2**41, 2**41 + 40), 20
        )
        rows = generate_rows(
            changed_ids,
            **event_samplers,
            created_at=lambda: rng.time(days_later=rng.choice([0, 2 + 2 * load_index])),
        )
        event_loads += [
            row | {"load_date": date(2025, 1, 16 + load_index)}
            for row in rows + rows[::7]
        ]
    return {
        "raw_categories": generate_rows(
            category_ids,
            name=lambda: rng.choice(["Tools", "tools", "Tools ", "Yarn", "Tea", ""]),
            parent_category_id=make_sampler(*category_ids, None, None, 2**50),
            description=sample_text,
            created_at=rng.time,
        ),
        "raw_suppliers": generate_rows(
            supplier_ids,
            name=lambda: rng.choice(EDGE_CASE_STRINGS),
            country=sample_text,
            is_active=sample_flag,
        ),
        "raw_products": generate_rows(
            product_ids,
            name=sample_text,
            category_id=make_key_sampler(category_ids),
            supplier_id=make_key_sampler(supplier_ids[:-1]),
            price=rng.amount,
            cost=rng.amount,
            created_at=make_sampler("2025-01-13T00:00:00"),
        ),
        "raw_customers": generate_rows(
            customer_ids,
            first_name=sample_text,
            last_name=sample_text,
            email=lambda: rng.one_of(
                "a@x.test",
                "A@X.test ",
                "É@x.test",
                "é@x.test",
                "\ta@x.test",
                "",
                " ",
                f"{rng.random()}@x.test",
            ),
            country=make_sampler("Norland", "norland", ""),
            created_at=rng.time,
        ),
        "raw_orders": generate_rows(
            order_ids,
            customer_id=make_key_sampler(customer_ids[:-5]),
            status=make_sampler(*ORDER_STATUSES, *["completed"] * 6, "Completed", ""),
            order_date=rng.day,
            shipping_date=rng.day,
            created_at=rng.time,
        ),
        "raw_order_items": generate_rows(
            rng.ids(800),
            order_id=make_key_sampler(order_ids),
            product_id=make_key_sampler(product_ids[:-4]),
            quantity=make_sampler(-1, 0, 1, 1, 1, 2, 4),
            unit_price=rng.amount,
        ),
        "raw_payments": generate_rows(
            rng.ids(600),
            order_id=make_key_sampler(order_ids),
            amount=lambda: rng.choice(["10.00", rng.amount()]),
            method=make_sampler(*PAYMENT_METHODS, *["paypal"] * 5, "Voucher", "émoney"),
            status=make_sampler(*PAYMENT_STATUSES, *["success"] * 5, "SUCCESS"),
            created_at=rng.time,
        ),
        "raw_inventory": generate_rows(
            rng.ids(90),
            product_id=make_key_sampler(product_ids),
            warehouse_location=make_sampler("North", "north", "Öst", "Zed", ""),
            quantity_on_hand=sample_stock,
            quantity_reserved=sample_stock,
            reorder_point=sample_stock,
            updated_at=make_sampler("2025-01-14T00:00:00"),
        ),
        "raw_reviews": generate_rows(
            rng.ids(150),
            product_id=make_key_sampler(product_ids),
            customer_id=make_key_sampler(customer_ids),
            rating=make_sampler(0, 1, 2, 3, 4, 4, 5, 5, 5, 6),
            title=sample_text,
            body=sample_text,
            is_verified_purchase=sample_flag,
            created_at=lambda: (day := rng.day()) and f"{day}T23:59:59.999999",
        ),
        "raw_order_events": generate_rows(
            event_ids, **event_samplers, created_at=rng.time
        ),
        "order_event_loads": event_loads,
        "payment_methods": [
            {
                "payment_method": method,
                "payment_method_label": f'"{method}", spelt out',
                "is_digital": "_" in method,
            }
            for method in PAYMENT_METHODS
        ],
    }
