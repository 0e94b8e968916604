"""Test that approximate results match exact results within their stated error bounds."""

import pytest

from tests.comparing import run_sql_query, sorted_rows
from tillhouse.quality.profile import approx_column_profile
from tillhouse.reports.estimates import (
    approx_best_sellers,
    approx_order_value_quantiles,
    approx_unique_customers,
)
from tillhouse.sources.schemas import RAW_SCHEMAS


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def test_best_sellers_with_more_products_than_counters(spark, shop_with):
    counts = {2**40: 20_000, -1: 130, 0: 55} | dict.fromkeys(range(1, 40_000), 1)
    order_items = [
        {"product_id": product_id}
        for product_id, count in counts.items()
        for _ in range(count)
    ]
    actual = sorted_rows(
        approx_best_sellers(spark, shop_with(raw_order_items=[*order_items, {}]))
    )
    tolerance = 0.001 * len(order_items)
    assert actual == [
        (product_id, pytest.approx(counts[product_id], abs=tolerance), len(order_items))
        for product_id in (-1, 2**40)
    ]


def test_best_sellers(spark, source_dir):
    query = "SELECT product_id, count(*) FROM raw_order_items WHERE product_id NOT NULL GROUP BY 1"
    counts = dict(sorted_rows(run_sql_query(query, source_dir)))
    order_item_count = sum(counts.values())
    best_seller_ids = {
        row.product_id for row in approx_best_sellers(spark, source_dir).collect()
    }
    assert {
        product_id
        for product_id in counts
        if counts[product_id] >= 0.002 * order_item_count
    } <= best_seller_ids
    assert all(
        counts[product_id] >= 0.001 * order_item_count for product_id in best_seller_ids
    )


def test_column_profile(spark, source_dir):
    expected = []
    for table_name in RAW_SCHEMAS:
        table = run_sql_query(f"FROM {table_name}", source_dir)
        for column_name, column in zip(table.column_names, table.columns):
            distinct_count = pytest.approx(len(column.drop_null().unique()), rel=0.04)
            expected.append(
                (
                    table_name,
                    column_name,
                    table.num_rows,
                    column.null_count,
                    distinct_count,
                )
            )
    assert sorted_rows(approx_column_profile(spark, source_dir)) == sorted(expected)


def test_quantiles_preserve_decimal_precision_for_large_totals(spark, shop_with):
    shop_dir = shop_with(
        raw_orders=[{"status": "completed", "order_date": "2024-05-01"}],
        raw_order_items=[
            {"order_id": 1, "quantity": 2_000_001, "unit_price": "99999999.99"}
        ],
    )
    assert {
        str(row.order_total)
        for row in approx_order_value_quantiles(spark, shop_dir).collect()
    } == {"200000099979999.99"}
