import os
from functools import partial
from pathlib import Path

import pytest

from tests.shops import generate_edge_case_shop, write_shop
from tillhouse import Warehouse, create_session
from tillhouse.operators.ordered_groups import SLICE_ROWS_SETTING
from tillhouse.session import configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.driver.memory": "4g",
        # The tests run many tiny queries, so the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST to expose any conversion of the shop's timezone-naive timestamps.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = create_session("local[4]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a realistic shop dataset of about 7,000 orders."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write a small edge-case shop dataset with nulls, ties, orphaned foreign keys and skewed keys."""
    return write_shop(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_shop(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def shop_with(tmp_path):
    """Return a function that writes the given rows to a source directory, leaving the other tables empty."""
    return partial(write_shop, tmp_path / "source")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    """Force large-table code paths on small inputs by slicing groups and disabling automatic broadcast joins."""
    with configured(
        spark, {SLICE_ROWS_SETTING: "16", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield
