"""Test each data quality check on standalone tables, including violations that the shop's key constraints prevent."""

from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import sorted_rows
from tillhouse.quality import checks
from tillhouse.quality.freshness import check_source_freshness


class Tables(dict, checks.Relations):
    def rows(self, relation):
        return self[relation]

    def row_id(self, relation):
        return F.col("id")


@pytest.fixture(scope="module")
def tables(spark):
    things = {
        "id": [1, 2, 3, 4, 5],
        "size": [0, 5, 5, None, None],
        "day": [date(2024, 2, 29)] * 3 + [None] * 2,
    }
    sizes = {"id": [1, 2, 3], "code": [0, 0, None]}
    return Tables(
        things=spark.createDataFrame(pa.table(things)),
        sizes=spark.createDataFrame(pa.table(sizes)),
    )


def test_unique_check_reports_duplicate_values_as_strings(tables):
    unique_checks = [
        checks.Unique("things", column) for column in ("id", "size", "day")
    ] + [checks.Unique("sizes", "id")]
    assert sorted_rows(checks.find_duplicate_values(tables, unique_checks)) == [
        ("things", "day", "2024-02-29", 3),
        ("things", "size", "5", 2),
    ]


def test_not_null_check_reports_each_null_column_in_a_row(tables):
    violations_df = checks.find_null_rows(
        tables, [checks.NotNull("things", column) for column in ("id", "size", "day")]
    )
    assert [row[1:] for row in sorted_rows(violations_df)] == [
        ("day", 4),
        ("day", 5),
        ("size", 4),
        ("size", 5),
    ]


@pytest.mark.parametrize(
    "limits, offenders",
    [
        ({"minimum": 0, "maximum": 5}, []),
        ({"maximum": 4}, [2, 3]),
        ({"minimum": 0, "inclusive": False}, [1]),
    ],
)
def test_accepted_range_check_respects_bounds(tables, limits, offenders):
    violations_df = checks.find_out_of_range_rows(
        tables, [checks.AcceptedRange("things", "size", **limits)]
    )
    assert [row[2] for row in sorted_rows(violations_df)] == offenders


def test_finds_orphan_rows_despite_null_and_duplicate_parent_keys(tables):
    violations_df = checks.find_orphan_rows(
        tables, [checks.Relationship("things", "size", "sizes", "code")]
    )
    assert [row[2:] for row in sorted_rows(violations_df)] == [(2, 5), (3, 5)]


def test_freshness_thresholds_have_microsecond_precision(spark, shop_with):
    source_dir = shop_with(
        raw_orders=[{"created_at": "2030-01-02"}],
        raw_payments=[{"created_at": "2030-01-01 23:59:59.999999"}],
        raw_inventory=[{"updated_at": "2030-01-01"}],
        raw_reviews=[{"created_at": "2029-12-31 23:59:59.999999"}],
    )
    status_by_table = dict(
        check_source_freshness(spark, source_dir, now=datetime(2030, 1, 3))
        .select("table_name", "status")
        .collect()
    )
    table_names = [
        "raw_orders",
        "raw_payments",
        "raw_inventory",
        "raw_reviews",
        "raw_products",
        "raw_order_items",
    ]
    assert [status_by_table[table] for table in table_names] == [
        "pass",
        "warn",
        "warn",
        "error",
        "error",
        "skipped",
    ]
