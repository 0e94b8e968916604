"""Test physical plan properties that affect performance on large tables."""

import re

import pytest

from tillhouse import Settings, read_shop
from tillhouse.models.marts import MARTS, Marts
from tillhouse.plans.single_marts import fct_orders
from tillhouse.reports.categories import category_subtree_sales
from tillhouse.reports.products import top_products_per_category


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def marts(spark, awkward_dir, as_if_large):
    return Marts(read_shop(spark, awkward_dir), Settings())


def get_scanned_tables(plan):
    return re.findall(r"Location: .*/(\w+)\.parquet", plan)


def get_shuffled_columns(plan):
    """Return the input columns of each shuffle in the plan."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)


@pytest.mark.parametrize("name", MARTS)
def test_marts_avoid_nested_loop_joins_and_python_udfs(marts, plan_of, name):
    assert not re.search("NestedLoop|Cartesian|EvalPython", plan_of(marts[name]))


def test_fct_orders_scans_each_table_once(marts, plan_of):
    tables = get_scanned_tables(plan_of(marts["fct_orders"]))
    assert len(tables) == len(set(tables)) == 6


def test_fct_orders_sorts_files_by_date_and_pushes_down_date_filter(
    spark, awkward_dir, plan_of
):
    filtered_df = fct_orders(spark, awkward_dir).filter(
        "order_date >= DATE '2024-01-01'"
    )
    assert "GreaterThanOrEqual(order_date,2024-01-01)" in plan_of(filtered_df)
    rows_in_file_order = sorted(
        filtered_df.select(
            "_metadata.file_name", "_metadata.row_index", "order_date"
        ).collect()
    )
    file_dates = [
        (file_name, order_date) for file_name, _, order_date in rows_in_file_order
    ]
    assert len(set(file_dates)) > 10 and file_dates == sorted(file_dates)


def test_derived_marts_prune_unused_inputs_and_push_down_filters(marts, plan_of):
    assert "raw_payments" not in get_scanned_tables(plan_of(marts["dim_customers"]))
    monthly_revenue_plan = plan_of(marts["monthly_revenue"])
    assert "EqualTo(status,completed)" in monthly_revenue_plan
    assert "method" not in monthly_revenue_plan


def test_events_are_shuffled_once_with_skew_handling(marts, plan_of):
    (event_columns,) = (
        columns
        for columns in get_shuffled_columns(plan_of(marts["fct_order_events"]))
        if "event_data" in columns
    )
    assert "_slice" in event_columns


def test_review_texts_are_shuffled_once(marts, plan_of):
    assert (
        sum(
            "review_body" in columns
            for columns in get_shuffled_columns(plan_of(marts["fct_reviews"]))
        )
        == 1
    )


def test_orders_are_not_shuffled_per_category_ancestor(spark, awkward_dir, plan_of):
    shuffles = get_shuffled_columns(plan_of(category_subtree_sales(spark, awkward_dir)))
    assert any("ancestor_id" in columns for columns in shuffles)
    assert not any(
        "ancestor_id" in columns and "order_id" in columns for columns in shuffles
    )


def test_top_products_applies_partial_limit_before_shuffle(spark, awkward_dir, plan_of):
    assert "row_number(), 5, Partial" in plan_of(
        top_products_per_category(spark, awkward_dir)
    )
