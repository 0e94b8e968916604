"""Boundary tests for reports and audits, using small synthetic datasets and hand-calculated expected results."""

from datetime import date, timedelta
from decimal import Decimal

from pytest import approx

from tests.comparing import sorted_rows
from tillhouse.quality import audits, volume
from tillhouse.reports import (
    baskets,
    categories,
    customers,
    lifecycle,
    payments,
    products,
    sales,
)

TODAY = date(2025, 1, 15)
JANUARY, FEBRUARY, MARCH, APRIL, MAY = (date(2024, month, 1) for month in range(1, 6))


def order(*lines, day=MARCH, customer=1, status="completed", **extra_fields):
    """Build an order from (product, quantity, price) lines; a bare number is one unit of product 1 at that price."""
    lines = [line if isinstance(line, tuple) else (1, 1, line) for line in lines]
    return {
        "customer_id": customer,
        "status": status,
        "order_date": day,
        **extra_fields,
    }, lines


def make_order_tables(*orders):
    """Build raw_orders and raw_order_items rows, with order IDs starting at 1."""
    items = [
        {
            "order_id": order_id,
            "product_id": product,
            "quantity": quantity,
            "unit_price": str(price),
        }
        for order_id, (_, lines) in enumerate(orders, start=1)
        for product, quantity, price in lines
    ]
    return {"raw_orders": [header for header, _ in orders], "raw_order_items": items}


def make_event_log(*events):
    """Build raw_order_events rows from (order ID, event type, hour on 2024-03-01, optional payload) tuples."""
    rows = [
        {
            "order_id": order_id,
            "event_type": event_type,
            "created_at": hour and f"2024-03-01 {hour:02}:00",
            "event_data": "".join(payload),
        }
        for order_id, event_type, hour, *payload in events
    ]
    return {"raw_order_events": rows}


def select_sorted_rows(df, *columns):
    return sorted_rows(df.select(*columns))


def test_flags_duplicate_payments_within_600_seconds_of_previous_charge(
    spark, shop_with
):
    times = ["12:00:00", "12:00:00", "12:10:00", "12:20:00.000001"]
    charge = {"order_id": 1, "amount": "5.00", "method": "paypal", "status": "success"}
    overrides = [{"amount": "5.01"}, {"method": "PayPal"}, {"status": "failed"}]
    rows = [charge | {"created_at": f"2024-03-01 {time}"} for time in times]
    result_df = audits.duplicate_payments(
        spark,
        shop_with(raw_payments=rows + [rows[0] | override for override in overrides]),
    )
    assert select_sorted_rows(
        result_df, "payment_id", "previous_payment_id", "seconds_apart"
    ) == [(2, 1, 0), (3, 2, 600)]


def test_reconciliation_assigns_each_line_to_first_matching_bucket(spark, shop_with):
    tables = make_order_tables(
        order(9.99, status="returned"),
        order(10, status="Completed"),
        order(11, day=date(2024, 12, 31)),
        order(6, (2, 1, 7), day=date(2024, 12, 30)),
        order(14),
    )
    tables["raw_orders"].pop()
    assert sorted_rows(
        audits.revenue_reconciliation(spark, shop_with(**tables, raw_products=[{}]))
    ) == [
        ("below_minimum", True, 1, Decimal("9.99")),
        ("daily_sales", False, 1, 7),
        ("daily_sales", True, 1, 6),
        ("no_order", True, 1, 14),
        ("not_completed", True, 1, 10),
        ("outside_calendar", True, 1, 11),
    ]


def test_implied_status_breaks_closing_event_ties_by_highest_id(spark, shop_with):
    log = make_event_log(
        (1, "refunded", 5),
        (1, "delivered", 5),
        (2, "delivered", 5),
        (2, "refunded", 5),
        (3, "placed", 1),
        (4, "cancelled", None),
    )
    result_df = audits.order_status_mismatches(
        spark, shop_with(**make_order_tables(*[order()] * 4), **log)
    )
    assert select_sorted_rows(
        result_df, "order_id", "implied_status", "closing_event_id"
    ) == [(2, "returned", 4), (3, "processing", None)]


def test_same_day_review_is_not_flagged_as_before_purchase(spark, shop_with):
    reviews = [(1, "2024-03-01"), (1, "2024-02-29 23:59:59"), (2, None)]
    rows = [
        {
            "customer_id": 1,
            "product_id": product,
            "created_at": created_at,
            "is_verified_purchase": True,
        }
        for product, created_at in reviews
    ]
    result_df = audits.review_purchase_audit(
        spark,
        shop_with(**make_order_tables(order(1, status="cancelled")), raw_reviews=rows),
    )
    assert select_sorted_rows(result_df, "review_id", "finding") == [
        (1, "repeat"),
        (2, "before_purchase"),
        (3, "verified_without_purchase"),
    ]


def test_email_matching_ignores_only_case_and_surrounding_spaces(spark, shop_with):
    accounts = [
        ("é@x.test", None),
        (" É@X.TEST ", "2024-01-01"),
        ("é@x.test\t", None),
        ("", None),
        (" ", None),
    ]
    shop = shop_with(
        raw_customers=[
            {"email": email, "created_at": created_at} for email, created_at in accounts
        ],
        **make_order_tables(order()),
    )
    assert sorted_rows(audits.duplicate_customer_accounts(spark, shop)) == [
        (1, "é@x.test", 2, 2, 1, 1),
        (2, "é@x.test", 2, 2, 0, 1),
    ]


def test_volume_check_passes_at_half_and_double_the_baseline(spark, shop_with):
    baseline_counts = {
        JANUARY + timedelta(days=day - 7 * weeks): 9 if day == 4 else 10
        for day in range(5)
        for weeks in (1, 3, 5, 7)
    }
    counts = baseline_counts | {
        JANUARY + timedelta(days=day): count
        for day, count in enumerate([4, 5, 20, 21, 99])
    }
    shop = shop_with(
        raw_reviews=[
            {"created_at": f"{day} 23:59"}
            for day, count in counts.items()
            for _ in range(count)
        ]
    )
    result_df = volume.source_volume_anomalies(spark, shop)
    review_days_df = result_df.filter("table_name = 'raw_reviews' AND row_count > 0")
    expected = [
        (4, 10, "low"),
        (5, 10, "pass"),
        (20, 10, "pass"),
        (21, 10, "high"),
        (99, 9, "skipped"),
    ]
    assert (
        select_sorted_rows(review_days_df, "row_count", "expected_rows", "status")
        == expected
    )
    assert result_df.count() == 4 * 380


def test_abc_class_changes_when_preceding_revenue_reaches_80_or_95_percent(
    spark, shop_with
):
    shop = shop_with(
        **make_order_tables(
            order((2, 1, 40), (1, 1, 40), (3, 1, 15), (4, 1, 5), (5, 1, 0), (9, 1, 70))
        ),
        raw_products=[{}] * 5,
    )
    assert select_sorted_rows(
        products.product_revenue_pareto(spark, shop),
        "product_id",
        "sales_rank",
        "cumulative_revenue",
        "abc_class",
    ) == [
        (1, 1, 40, "A"),
        (2, 2, 80, "A"),
        (3, 3, 95, "B"),
        (4, 4, 100, "C"),
    ]


def test_top_five_ranking_breaks_ties_by_lowest_product_id(spark, shop_with):
    lines = [(product, 1, 2 if product == 6 else 1) for product in range(1, 7)]
    shop = shop_with(
        **make_order_tables(order(*lines)),
        raw_products=[{"category_id": 1}] * 6,
        raw_categories=[{"name": "Tea"}],
    )
    assert select_sorted_rows(
        products.top_products_per_category(spark, shop), "sales_rank", "product_id"
    ) == list(enumerate([6, 1, 2, 3, 4], 1))


def test_supplier_scorecard_counts_distinct_orders(spark, shop_with):
    shop = shop_with(
        **make_order_tables(
            order((1, 1, 5), (2, 2, 5)), order((1, 1, 5), status="returned")
        ),
        raw_suppliers=[{"name": "Busy"}, {"name": "Idle"}],
        raw_products=[
            {"supplier_id": 1, "cost": "2"},
            {"supplier_id": 1},
            {"supplier_id": 1, "cost": "3"},
        ],
        raw_reviews=[{"product_id": 3, "rating": 4}, {"product_id": 3}],
        raw_inventory=[
            {"product_id": 2, "quantity_on_hand": 9},
            {"product_id": 3, "quantity_on_hand": 7},
        ],
    )
    assert [
        row[3:] for row in sorted_rows(products.supplier_scorecard(spark, shop))
    ] == [
        (3, 2, 4, 20, 6, 0.25, 2, 4, 21),
        (0, 0, 0, 0, 0, 0, 0, None, 0),
    ]


def test_sales_at_or_above_list_price_are_not_discounted(spark, shop_with):
    shop = shop_with(
        **make_order_tables(order((1, 5, 5), (1, 3, 10), (1, 1, 15), (2, 9, -1))),
        raw_products=[{"price": "10"}, {"price": "0"}],
    )
    assert sorted_rows(products.discount_impact(spark, shop)) == [
        (None, 3, 1, 25, 5, 2, approx(4))
    ]


def test_reorder_point_is_inclusive_and_stock_cover_uses_30_day_lookback(
    spark, shop_with
):
    stock = [("b", 5), ("B", 0), ("c", 6)]
    shop = shop_with(
        **make_order_tables(
            *(
                order((1, 2, 1), day=TODAY - timedelta(days=age))
                for age in (0, 1, 30, 31)
            )
        ),
        raw_products=[{}],
        raw_inventory=[
            {
                "product_id": 1,
                "warehouse_location": location,
                "quantity_on_hand": units,
                "quantity_reserved": 1,
                "reorder_point": 5,
            }
            for location, units in stock
        ],
    )
    assert sorted_rows(products.inventory_reorder_list(spark, shop)) == [
        (1, None, None, ["B", "b"], 8, 4, 60)
    ]


def test_idle_stock_buckets_include_upper_bound(spark, shop_with):
    ages = [0, 30, 31, 90, 91, 180, 181, -1]
    shop = shop_with(
        **make_order_tables(
            *(
                order((product, 1, 1), day=TODAY - timedelta(days=age))
                for product, age in enumerate(ages, 1)
            )
        ),
        raw_products=[{"cost": "1.50"}] * 7,
        raw_inventory=[
            {"product_id": product, "quantity_on_hand": 2}
            for product in (*range(1, 9), 7, None)
        ],
    )
    assert [
        row[1:] for row in sorted_rows(products.idle_stock_by_warehouse(spark, shop))
    ] == [
        ("0_30", 2, 4, 6, 0),
        ("31_90", 2, 4, 6, 0),
        ("91_180", 2, 4, 6, 0),
        ("never_sold", 1, 4, 0, 4),
        ("over_180", 1, 4, 6, 0),
    ]


def test_revenue_bridge_rounds_half_away_from_zero_and_includes_empty_months(
    spark, shop_with
):
    shop = shop_with(
        **make_order_tables(
            order((1, 1, 10), (1, 1, 10.01), (2, 1, 7), day=JANUARY),
            order((1, 1, 12), (3, 1, 4), day=FEBRUARY),
            order((1, 1, 10), day=MAY),
        )
    )
    assert sorted_rows(sales.monthly_revenue_bridge(spark, shop)) == [
        (FEBRUARY, Decimal("27.01"), 16, Decimal("-10.01"), 2, 4, -7),
        (MARCH, 16, 0, 0, 0, 0, -16),
        (APRIL, 0, 0, 0, 0, 0, 0),
        (MAY, 0, 10, 0, 0, 10, 0),
    ]


def test_subtotals_count_distinct_customers_and_are_separate_from_null_groups(
    spark, shop_with
):
    assert sorted_rows(
        sales.revenue_by_country_month(
            spark,
            shop_with(**make_order_tables(order(10), order(20, day=None), order(9.99))),
        )
    ) == [
        ("country", None, None, 2, 1, 30),
        ("country_month", None, MARCH, 1, 1, 10),
        ("country_month", None, None, 1, 1, 20),
        ("month", None, MARCH, 1, 1, 10),
        ("month", None, None, 1, 1, 20),
        ("total", None, None, 2, 1, 30),
    ]


def test_unrecognized_or_null_status_counts_as_other_outcome(spark, shop_with):
    shop = shop_with(
        **make_order_tables(
            order(10, shipping_date="2024-03-05"),
            order(10, status="returned", shipping_date="2024-02-29"),
            order(10, status="Completed"),
            order(10, status=None),
            order(9.99, status="cancelled"),
        )
    )
    assert sorted_rows(sales.order_outcomes_by_month(spark, shop)) == [
        (MARCH, 4, 1, 0, 1, 0, 2, 0.25, 0, 1.5)
    ]


def test_backlog_includes_order_date_and_excludes_shipping_date(spark, shop_with):
    shop = shop_with(
        **make_order_tables(
            order(10, day="2023-12-30", shipping_date="2024-01-03"),
            order(20, day="2024-01-02", shipping_date="2024-01-04", status=None),
            order(40, day="2024-01-02", shipping_date="2024-01-02"),
            order(80, status="cancelled"),
        )
    )
    backlog_rows = sorted_rows(
        sales.open_order_backlog(spark, shop).filter("open_orders > 0")
    )
    assert [(day.day, *metrics) for day, *metrics in backlog_rows] == [
        (1, 1, 10, 2),
        (2, 2, 30, 3),
        (3, 1, 20, 1),
    ]


def test_aging_buckets_include_upper_bound_and_ignore_overpayments(spark, shop_with):
    totals_by_age = {-1: 10, 30: 20, 31: 40, 60: 80, 61: 160, 90: 320, 91: 640}
    outstanding_orders = [
        order(total, day=TODAY - timedelta(days=age))
        for age, total in totals_by_age.items()
    ]
    payment_rows = [
        {"order_id": 1, "amount": "999", "status": "success"},
        {"order_id": 2, "amount": "4", "status": "success"},
    ]
    shop = shop_with(
        **make_order_tables(order(50), order(15, day=None), *outstanding_orders),
        raw_payments=payment_rows,
    )
    assert sorted_rows(payments.receivables_aging(spark, shop)) == [
        (1, 8, 1_281, 30, 120, 480, 640, 11)
    ]


def test_payment_method_shares_are_zero_when_monthly_total_is_zero(spark, shop_with):
    attempts = [
        ("paypal", "5", "success"),
        ("paypal", "7", "SUCCESS"),
        (None, "-5", "success"),
        (None, "3", "refunded"),
    ]
    shop = shop_with(
        raw_payments=[
            {"method": method, "amount": amount, "status": status}
            for method, amount, status in attempts
        ]
    )
    actual = select_sorted_rows(
        payments.payment_method_mix(spark, shop),
        "payment_method",
        "success_rate",
        "collected",
        "refunded",
        "collected_share",
    )
    assert actual == [("paypal", 0.5, 5, 0, 0), (None, 0.5, -5, 3, 0)]


def test_tied_customers_get_same_rfm_score(spark, shop_with):
    orders = [
        (1, JANUARY, 10),
        (2, JANUARY, 20),
        (3, FEBRUARY, 20),
        (4, MARCH, 50),
        (5, JANUARY, 10),
        (5, MARCH, 10),
    ]
    shop = shop_with(
        **make_order_tables(
            *(
                order(total, day=day, customer=customer)
                for customer, day, total in orders
            )
        )
    )
    assert select_sorted_rows(
        customers.customer_rfm_scores(spark, shop),
        "customer_id",
        "recency_score",
        "frequency_score",
        "monetary_score",
    ) == [
        (1, 1, 1, 1),
        (2, 1, 1, 2),
        (3, 3, 1, 2),
        (4, 4, 1, 5),
        (5, 4, 5, 2),
    ]


def test_cohorts_use_calendar_months_and_qualifying_orders(spark, shop_with):
    orders = [
        order(10, day="2024-01-31"),
        order(10, day=FEBRUARY),
        order(15, day=FEBRUARY),
    ]
    orders += [
        order(9.99, day="2023-12-01", customer=2),
        order(30, day=JANUARY, customer=2, status="cancelled"),
    ]
    retention_df = customers.customer_cohort_retention(
        spark, shop_with(**make_order_tables(*orders))
    )
    assert sorted_rows(retention_df) == [
        (JANUARY, 0, 2, 2, 1, 40),
        (JANUARY, 1, 2, 1, 0.5, 25),
    ]


def test_segment_history_uses_inclusive_thresholds_and_aggregates_same_day_orders(
    spark, shop_with
):
    orders = [
        order(240, day=JANUARY),
        order(250, day=JANUARY),
        order(10, day=FEBRUARY),
        order(1_500, day=MARCH),
        order(10, day=MAY),
    ]
    assert sorted_rows(
        customers.customer_segment_history(
            spark, shop_with(**make_order_tables(*orders))
        )
    ) == [
        (1, JANUARY, FEBRUARY, "returning", "low"),
        (1, FEBRUARY, MARCH, "returning", "medium"),
        (1, MARCH, None, "loyal", "high"),
    ]


def test_active_customers_use_7_and_30_day_windows_including_sale_date(
    spark, shop_with
):
    shop = shop_with(
        **make_order_tables(
            order(10, day="2023-12-31"),
            order(10, day="2024-01-02"),
            order(10, day="2024-01-09", customer=2),
        )
    )
    counts_by_day = {
        day.timetuple().tm_yday: tuple(counts)
        for day, *counts in sorted_rows(customers.rolling_active_customers(spark, shop))
    }
    expected = {
        1: (1, 1, 0),
        2: (1, 1, 0),
        8: (1, 1, 0),
        9: (1, 2, 1),
        15: (1, 2, 0),
        16: (0, 2, 0),
        31: (0, 2, 0),
        32: (0, 1, 0),
    }
    assert {day: counts_by_day[day] for day in expected} == expected


def test_funnel_requires_ordered_steps_and_allows_equal_timestamps(spark, shop_with):
    log = make_event_log(
        *((1, step, 1) for step in ("delivered", "shipped", "confirmed", "placed")),
        *(
            (2, "placed", 1),
            (2, "shipped", 2),
            (2, "confirmed", 3),
            (2, "delivered", 4),
        ),
        *(
            (3, "confirmed", 1),
            (3, "placed", 2),
            (3, "confirmed", 3),
            (3, "shipped", 4),
        ),
        *(
            (4, "placed", 1, '{"channel": "app"}'),
            (4, "placed", 1, '{"channel": "web"}'),
            (4, "delivered", 2),
        ),
    )
    assert sorted_rows(lifecycle.order_funnel_by_channel(spark, shop_with(**log))) == [
        ("app", 1, 0, 0, 0, 0),
        (None, 3, 3, 2, 1, 1 / 3),
    ]


def test_milestones_use_earliest_events_and_may_precede_order_placement(
    spark, shop_with
):
    log = make_event_log(
        (1, "shipped", 2, '{"carrier": "A", "tracking": 7}'),
        (1, "shipped", 2, '{"carrier": "B"}'),
        (1, "placed", 5),
    )
    result_df = lifecycle.order_milestones(
        spark, shop_with(**log, **make_order_tables(order(), order()))
    )
    assert select_sorted_rows(
        result_df, "order_id", "carrier", "tracking", "hours_to_ship"
    ) == [(1, "A", None, -3), (2, None, None, None)]


def test_delivery_events_before_shipment_are_ignored(spark, shop_with):
    log = make_event_log(
        (1, "delivered", 1),
        (1, "shipped", 2),
        (2, "shipped", 2),
        (2, "delivered", 2),
        (3, "shipped", 1),
        (3, "delivered", 7),
        (3, "delivered", 9),
    )
    assert sorted_rows(lifecycle.carrier_delivery_times(spark, shop_with(**log))) == [
        (None, MARCH, 3, 2, 3, 6)
    ]


def test_transition_percentiles_are_interpolated(spark, shop_with):
    log = make_event_log(
        *((1, "ping", hour) for hour in (1, 2, 4, 8)), (2, "ping", 1), (2, "ping", 15)
    )
    assert sorted_rows(lifecycle.event_transition_times(spark, shop_with(**log))) == [
        ("ping", "ping", 4, 2, 5.25, 3, approx(11))
    ]


def test_lost_revenue_counts_each_order_once_under_earliest_reason(spark, shop_with):
    log = make_event_log(
        (1, "refunded", None, '{"reason": "broken"}'),
        (1, "cancelled", 9, '{"reason": "late"}'),
        (2, "refunded", None),
    )
    result_df = lifecycle.lost_revenue_by_reason(
        spark, shop_with(**log, **make_order_tables(order(1, 2), order(1)))
    )
    assert sorted_rows(result_df) == [
        ("cancelled", "late", 1, 3, 0.75),
        ("refunded", None, 1, 1, 0.25),
    ]


def test_category_paths_stop_at_root_missing_parent_or_cycle(spark, shop_with):
    shop = shop_with(
        raw_categories=[
            {"name": "same", "parent_category_id": parent}
            for parent in (None, 1, 9, 4, 6, 5)
        ]
    )
    assert select_sorted_rows(
        categories.category_paths(spark, shop),
        "category_id",
        "outcome",
        "root_id",
        "path_ids",
    ) == [
        (1, "rooted", 1, [1]),
        (2, "rooted", 1, [1, 2]),
        (3, "missing_parent", None, [3]),
        (4, "loop", None, [4]),
        (5, "loop", None, [6, 5]),
        (6, "loop", None, [5, 6]),
    ]


def test_parent_category_counts_distinct_orders_across_subcategories(spark, shop_with):
    shop = shop_with(
        **make_order_tables(order((1, 1, 1), (2, 2, 2), (3, 3, 3))),
        raw_categories=[
            {"name": "any", "parent_category_id": parent} for parent in (None, 1, 1)
        ],
        raw_products=[{"category_id": category} for category in (1, 2, 3)],
    )
    assert sorted_rows(categories.category_subtree_sales(spark, shop))[0] == (
        1,
        "any",
        3,
        3,
        1,
        6,
        14,
        1,
    )


def test_nps_change_compares_only_consecutive_months(spark, shop_with):
    ratings = [(JANUARY, 5), (JANUARY, 4), (FEBRUARY, 3), (FEBRUARY, None), (APRIL, 6)]
    shop = shop_with(
        raw_reviews=[
            {"created_at": str(day), "rating": rating} for day, rating in ratings
        ]
    )
    expected = [(JANUARY, 50, None), (FEBRUARY, -50, -100), (APRIL, -100, None)]
    assert (
        select_sorted_rows(
            categories.category_nps_trend(spark, shop), "month", "nps", "nps_change"
        )
        == expected
    )


def make_order_with_products(*product_ids):
    return order(*((product, 1, 1) for product in product_ids))


def test_product_pairs_require_three_distinct_baskets(spark, shop_with):
    shop = shop_with(
        **make_order_tables(
            make_order_with_products(1, 2, 3, 3),
            make_order_with_products(1, 2, 3),
            make_order_with_products(1, 2),
            make_order_with_products(1),
            make_order_with_products(4),
            make_order_with_products(),
        )
    )
    assert sorted_rows(baskets.products_bought_together(spark, shop)) == [
        (1, 2, 3, 4, 3, 0.75, 1, 1.25)
    ]


def test_product_family_edges_require_10_percent_confidence_in_both_directions(
    spark, shop_with
):
    orders = (
        [
            make_order_with_products(1, 2),
            make_order_with_products(2, 3),
            make_order_with_products(4, 5),
        ]
        * 2
        + [make_order_with_products(1)] * 18
        + [make_order_with_products(4)] * 19
    )
    families_df = baskets.product_families(
        spark, shop_with(**make_order_tables(*orders), raw_products=[{}] * 5)
    )
    assert sorted_rows(families_df) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
    ]
