"""Helpers to union and repartition DataFrames and truncate their lineage."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from tillhouse.folders import ScratchFolder

TASK_ROWS_SETTING = "spark.tillhouse.taskRows"
DEFAULT_TASK_ROWS = 500_000

_scratch_scope: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def spread(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core before expensive per-row work. Large scans aren't shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def shuffle_partitions(spark: SparkSession, row_count: int = 0) -> int:
    """Return the session's shuffle partition count, increased if `row_count` would exceed the per-task row limit."""
    max_rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        ceil(row_count / max_rows_per_task),
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to a Parquet table in the shared folder and read it back.

    The result survives executor loss. Unlike a plain checkpoint, it supports column pruning and has
    accurate size statistics, which Spark uses for broadcast decisions. The table is deleted when the
    enclosing `scratch_scope` exits, or when the application ends if there is no scope.
    """
    return materialize_result(df.sparkSession, lambda: df)


def materialize_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `job` and delete any intermediate tables it materialized."""
    folder = ScratchFolder(spark)
    if (scope := _scratch_scope.get()) is not None:
        scope.append(folder)
    with scratch_scope():
        df = job()
        df.write.parquet(f"{folder.uri}/rows")
    return spark.read.schema(df.schema).parquet(f"{folder.uri}/rows")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables this thread materialized in the block, so loops don't accumulate scratch data."""
    folders: list[ScratchFolder] = []
    token = _scratch_scope.set(folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in folders:
            folder.remove()
