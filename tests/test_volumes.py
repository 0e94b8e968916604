"""Tests for the optimizations that limit shuffle size, I/O and rows per task on large tables."""

import re
from contextlib import contextmanager
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.comparing import assert_matches_definition, assert_same_rows
from tests.test_checks import Tables
from tillhouse import Settings, read_shop
from tillhouse.learning.recommendations import product_recommendations
from tillhouse.models.events import build_current_event_log, build_full_event_fact
from tillhouse.models.marts import Marts
from tillhouse.operators import excluding, matching
from tillhouse.operators.changes import diff_versions, join_versions
from tillhouse.operators.frames import TASK_ROWS_SETTING
from tillhouse.operators.id_sets import deduplicate_rows
from tillhouse.operators.joins import BROADCAST_KEYS_SETTING
from tillhouse.operators.ordered_groups import SLICE_ROWS_SETTING
from tillhouse.quality import checks
from tillhouse.session import configured


@pytest.fixture(autouse=True)
def few_broadcasts(spark):
    with configured(
        spark,
        {BROADCAST_KEYS_SETTING: "100", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_plans(plan_of):
    """Return a context manager that captures the query plan of every Parquet write."""

    @contextmanager
    def capture_plans():
        plans = []
        original_parquet = DataFrameWriter.parquet

        def record_plan_and_write(writer, *args, **kwargs):
            plans.append(plan_of(writer._df))
            original_parquet(writer, *args, **kwargs)

        with patch.object(DataFrameWriter, "parquet", record_plan_and_write):
            yield plans

    return capture_plans


def count_shuffles_with_column(column, *plans):
    """Count the shuffle exchanges whose input includes the given column."""
    return sum(
        f"{column}#" in columns
        for columns in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "".join(plans))
    )


def ids(spark, values):
    return spark.createDataFrame(pa.table({"id": pa.array(values, pa.int64())}))


def test_event_log_merges_large_loads_without_sort_merge_join(spark, plan_of):
    events_df = spark.range(3_000).selectExpr("id", "string(id) AS logged")
    loads_df = spark.range(0, 4_000, 2).selectExpr(
        "id", "'new' AS logged", "DATE '2025-01-16' AS load_date"
    )
    log_df = build_current_event_log(events_df, loads_df)
    assert "SortMergeJoin" not in plan_of(log_df)
    expected = {n: str(n) for n in range(3_000)} | dict.fromkeys(
        range(0, 4_000, 2), "new"
    )
    assert sorted(log_df.collect()) == sorted(expected.items())


@pytest.mark.parametrize("step", [1, 1_000])
def test_semi_and_anti_joins_are_exact_for_dense_and_sparse_ids(spark, step):
    matched_ids = [
        *range(-900 * step, 900 * step, 3 * step),
        None,
        -(2**63),
        2**63 - 1,
        0,
    ]
    unmatched_ids = [*range(-899 * step, 900 * step, 3 * step), 1 - 2**63, 2**63 - 2]
    source_df = ids(spark, matched_ids + unmatched_ids)
    keys_df = ids(spark, matched_ids)
    assert_same_rows(matching(source_df, keys_df, ["id"], len(matched_ids)), keys_df)
    assert_same_rows(
        excluding(source_df, keys_df, ["id"], len(matched_ids)),
        ids(spark, unmatched_ids),
    )


def test_tables_use_zstd_compression(spark, warehouse):
    (file,) = (
        warehouse.mart("things").replace(spark.range(10, numPartitions=1)).inputFiles()
    )
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_deduplication_runs_only_when_ids_are_duplicated(spark):
    unique_df = ids(spark, [*range(-70, 70), None])
    assert deduplicate_rows(unique_df, "id") is unique_df
    for duplicate_id in (-1, 40, None):
        assert_same_rows(
            deduplicate_rows(unique_df.union(ids(spark, [duplicate_id])), "id"),
            unique_df,
        )


def test_diff_joins_full_rows_only_for_changed_keys(spark, written_plans):
    def make_snapshot(*rows):
        return spark.createDataFrame(
            pa.table(list(map(list, zip(*rows))), ["id", "head", "tail"])
        )

    before_df = make_snapshot(
        (1, "a", None), (2, "a", None), (3, "ab", "c"), (4, "gone", ""), (None, "", "a")
    )
    after_df = make_snapshot(
        (1, "a", None),
        (2, None, "a"),
        (3, "a", "bc"),
        (5, "new", ""),
        (None, None, "a"),
    )
    with written_plans() as plans:
        changes_df = diff_versions(before_df, after_df, "id", ["head", "tail"])
    assert plans and count_shuffles_with_column("head", *plans) == 0
    joined_df = join_versions(before_df, after_df, "id", ["head", "tail"])
    assert (
        changes_df.sort("id").collect()
        == joined_df.filter("id IS DISTINCT FROM 1").sort("id").collect()
    )


@pytest.mark.parametrize(
    "name, key", [("fct_orders", "order_id"), ("dim_customers", "customer_id")]
)
def test_distinct_category_and_month_counts_add_no_shuffle(
    spark, awkward_dir, plan_of, name, key
):
    plan = plan_of(Marts(read_shop(spark, awkward_dir), Settings())[name])
    assert not re.search(rf"hashpartitioning\({key}#\d+L, \D", plan)


def test_large_upsert_does_not_shuffle_target_table(spark, warehouse, written_plans):
    table = warehouse.table("live", "things")
    table.replace(spark.range(3_000).selectExpr("id AS event_id", "id AS payload"))
    with written_plans() as plans:
        table.upsert(
            spark.range(0, 3_000, 3).selectExpr("id AS event_id", "-id AS payload"),
            ["event_id"],
        )
    assert count_shuffles_with_column("payload", *plans) == 0
    assert sorted(table.read().collect()) == [
        (n, n if n % 3 else -n) for n in range(3_000)
    ]


def test_upsert_sorts_only_incoming_rows_and_keeps_files_sorted(
    spark, warehouse, written_plans
):
    table = warehouse.table("live", "things")
    table.replace(
        spark.range(50, numPartitions=1).selectExpr("id AS event_id", "-id AS order_id")
    )
    with written_plans() as plans:
        table.upsert(
            spark.range(40, 60, numPartitions=1).selectExpr(
                "id AS event_id", "-id AS order_id"
            ),
            ["event_id"],
        )
    assert re.findall(r"- (Union|Sort) \(", plans[-1]) == ["Union", "Sort"]
    for file in table.read().inputFiles():
        order_ids = pq.read_table(file)["order_id"].to_pylist()
        assert order_ids == sorted(order_ids)


def test_uniqueness_check_counts_ids_only_in_buckets_with_duplicates(spark, plan_of):
    duplicate_ids = [-64, -1, 0, 63, 63, 2**63 - 1, 2**63 - 1, None, None]
    tables = Tables(
        clean=ids(spark, range(-200, 200)),
        faulty=ids(spark, [*range(-200, 200), *duplicate_ids]),
    )
    duplicates_df = checks.find_duplicate_values(
        tables, [checks.Unique(name, "id") for name in tables]
    )
    assert "BroadcastHashJoin LeftSemi" in plan_of(duplicates_df)
    expected = {-64: 2, -1: 2, 0: 2, 63: 3, 2**63 - 1: 2}
    assert sorted(duplicates_df.collect()) == sorted(
        ("faulty", "id", str(value), count) for value, count in expected.items()
    )


@pytest.mark.parametrize("slice_rows", ["16", "160"])
def test_event_order_join_shuffles_events_once_with_bounded_partition_size(
    spark, awkward_dir, plan_of, slice_rows
):
    with configured(spark, {TASK_ROWS_SETTING: "30", SLICE_ROWS_SETTING: slice_rows}):
        fact_df = build_full_event_fact(read_shop(spark, awkward_dir))
        plan = plan_of(fact_df)
        assert (
            count_shuffles_with_column("event_data", plan),
            count_shuffles_with_column("email", plan),
        ) == (1, 2)
        assert int(re.search(r"(\d+)\), REPARTITION_BY_NUM", plan)[1]) > 4
        assert_matches_definition(fact_df, "fct_order_events", awkward_dir)


def test_candidate_scoring_uses_bounded_partition_size(
    spark, awkward_dir, plan_of, monkeypatch
):
    expected = product_recommendations(spark, awkward_dir).toArrow()
    monkeypatch.setattr("tillhouse.learning.recommendations._RANKS_PER_BLOCK", 3)
    with configured(spark, {TASK_ROWS_SETTING: "50"}):
        recommendations_df = product_recommendations(spark, awkward_dir)
    plan = plan_of(recommendations_df)
    assert "BroadcastHashJoin Inner" in plan
    assert int(re.search(r"product_id#\d+L, (\d+)\), REPARTITION_BY_NUM", plan)[1]) > 4
    assert_same_rows(recommendations_df, expected)
