import random
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import sorted_rows
from tests.stopping import stopped_at_commit
from tillhouse import Warehouse
from tillhouse.operators.joins import BROADCAST_KEYS_SETTING
from tillhouse.session import configured
from tillhouse.warehouse import catalog


@pytest.fixture
def table(warehouse):
    return warehouse.table("live", "things")


@pytest.fixture
def rows(spark):
    def build_df(values: dict):
        columns = {
            "key": pa.array(list(values), pa.int64()),
            "value": pa.array(list(values.values()), pa.int64()),
        }
        return spark.createDataFrame(pa.table(columns)).coalesce(1)

    return build_df


def read_verified_rows(table):
    """Return the table's sorted rows, asserting that a read through the catalog gives the same result."""
    stored_rows = sorted_rows(table.read())
    assert sorted_rows(table.spark.table(table.name)) == stored_rows
    return stored_rows


def test_replace_preserves_snapshot_for_existing_readers(spark, warehouse, rows):
    table = warehouse.mart("things")
    snapshot_df = table.replace(rows({1: 10}))
    table.replace(rows({2: 20}))
    assert read_verified_rows(table) == [(2, 20)]
    assert sorted_rows(snapshot_df) == [(1, 10)]
    assert spark.catalog.getTable("marts.things").tableType == "EXTERNAL"


def test_writes_do_not_drop_table_from_catalog(table, rows):
    table.replace(rows({1: 10}))
    with patch.object(catalog, "drop") as mock_drop:
        table.upsert(rows({2: 20}), ["key"])
        table.compact()
        table.replace(rows({3: 30}))
    mock_drop.assert_not_called()
    assert read_verified_rows(table) == [(3, 30)]


def test_replace_allows_schema_changes(table, rows):
    table.replace(rows({1: 10}))
    table.replace(rows({1: 10}).withColumn("more", F.lit("x")))
    assert read_verified_rows(table) == [(1, 10, "x")]


def test_upsert_updates_inserts_and_deletes_including_null_keys(table, rows):
    table.upsert(rows({1: 10, 2: 20, None: 30}), ["key"])
    table.upsert(rows({2: -1, 3: None, None: 31}), ["key"], remove=F.col("value") < 0)
    assert read_verified_rows(table) == [(1, 10), (3, None), (None, 31)]
    assert len(table.unused_paths()) == 1
    table.upsert(rows({1: -1, 3: -1, None: -1}), ["key"], remove=F.col("value") < 0)
    assert read_verified_rows(table) == []


def test_upsert_rewrites_only_files_with_matching_keys(spark, table, rows):
    original_files = set(
        table.replace(
            spark.range(40, numPartitions=4).selectExpr("id AS key", "0L AS value")
        ).inputFiles()
    )
    table.upsert(rows({15: 1, 99: 1}), ["key"])
    (rewritten_file,) = original_files - set(table.read().inputFiles())
    assert [Path(path).name for path in table.unused_paths()] == [
        Path(rewritten_file).name
    ]
    assert read_verified_rows(table) == [
        (key, int(key in (15, 99))) for key in [*range(40), 99]
    ]


@pytest.mark.parametrize("broadcast_keys", ["0", "1000"])
def test_repeated_upserts_compact_small_files(
    spark, table, rows, monkeypatch, broadcast_keys
):
    monkeypatch.setattr("tillhouse.warehouse.table.MAX_SMALL_FILES", 2)
    rng, expected = random.Random(0), dict.fromkeys(range(10), 0)
    table.replace(rows(expected))
    for batch_id in range(1, 6):
        changes = {key: rng.choice([batch_id, -1]) for key in rng.sample(range(14), 4)}
        with configured(spark, {BROADCAST_KEYS_SETTING: broadcast_keys}):
            table.upsert(
                rows(changes), ["key"], remove=F.col("value") < 0, turn=batch_id
            )
        expected |= changes
    assert read_verified_rows(table) == sorted(
        (key, value) for key, value in expected.items() if value >= 0
    )
    assert table.note("turn") == 5
    assert len(table.read().inputFiles()) <= 2


def test_upsert_rejects_mismatched_columns(table, rows):
    table.replace(rows({1: 10}))
    with pytest.raises(ValueError, match="columns"):
        table.upsert(rows({1: 11}).select("value", "key"), ["key"])


def test_failure_before_commit_leaves_data_and_metadata_unchanged(table, rows):
    table.replace(rows({1: 10}), batch=0)
    with stopped_at_commit("things"):
        table.upsert(rows({1: 11}), ["key"], batch=1)
    with stopped_at_commit("things"):
        table.replace(rows({2: 20}))
    assert (read_verified_rows(table), table.note("batch")) == ([(1, 10)], 0)


def test_republish_restores_catalog_entries(spark, warehouse, table, rows):
    table.replace(rows({1: 10}))
    table.upsert(rows({2: 20}), ["key"])
    catalog.drop(spark, table.name)
    Warehouse(spark, warehouse.folder).republish()
    assert read_verified_rows(table) == [(1, 10), (2, 20)]


def test_wipe_drops_only_derived_layers_and_is_idempotent(spark, tmp_path, rows):
    warehouse = Warehouse(
        spark, str(tmp_path / "it's got spaces"), schema_prefix="wiped_"
    )
    warehouse.wipe()
    warehouse.table("raw", "kept").replace(rows({1: 10}))
    warehouse.publish_view("staging", "seen", "SELECT * FROM wiped_raw.kept")
    warehouse.publish_view("intermediate", "stray", "SELECT 1 AS one")
    warehouse.mart("fct_order_events").replace(rows({1: 10}))
    warehouse.mart("fct_order_events").upsert(rows({2: 20}), ["key"])
    assert read_verified_rows(warehouse.mart("fct_order_events")) == [(1, 10), (2, 20)]
    checkpoint = warehouse.mart("fct_order_events").stream_checkpoint()
    warehouse.wipe()
    warehouse.wipe()
    warehouse.republish()
    assert [
        catalog.list_tables_and_views(spark, f"wiped_{layer}")
        for layer in ("staging", "intermediate", "marts")
    ] == [[], [], []]
    assert read_verified_rows(warehouse.table("raw", "kept")) == [(1, 10)]
    assert warehouse.mart("fct_order_events").stream_checkpoint() != checkpoint
