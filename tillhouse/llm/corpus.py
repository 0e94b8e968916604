"""Corpus readers and utilities shared by the corpus operators."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.folders import Folder
from tillhouse.operators import can_broadcast, lookup, materialize_result, scratch_scope
from tillhouse.session import configured
from tillhouse.sources.parquet import table_path

# Matches a word: any sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Documents are wide rows, so each task sorts far fewer rows than usual.
DOCUMENTS_PER_SLICE = 2_000

_MIN_SCAN_BYTES = 4 * 2**20
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_FINISHED_ATTEMPT = "_finished_attempt"


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the `documents` table. Text processing is expensive, so repartition it if too small for Spark to split."""
    path = table_path(source_dir, "documents")
    docs = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism)
        if Folder(spark, path).size() < parallelism * _MIN_SCAN_BYTES
        else docs
    )


def read_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the benchmark items (`item_id`, `text`) that must not leak into the training data."""
    return spark.read.parquet(table_path(source_dir, "benchmark"))


def read_severity_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the toxicity labels (`doc_id`, `grade`) of the annotated documents. Grade 0 means non-toxic."""
    return spark.read.parquet(table_path(source_dir, "labels")).select(
        "doc_id", F.col("toxic").alias("grade")
    )


class PassthroughColumns:
    """Aliases input columns to avoid name collisions with an operator's intermediate columns.

    In `rows`, `required_cols` and `computed_cols` keep their names; all other columns get temporary aliases.
    """

    def __init__(
        self, docs: DataFrame, *required_cols: str, **computed_cols: Column
    ) -> None:
        self._names = docs.columns
        required_indices = {self._names.index(name) for name in required_cols}
        self._aliases = [
            name if i in required_indices else f"carried_{i}"
            for i, name in enumerate(self._names)
        ]
        self.rows = docs.select("*", *computed_cols.values()).toDF(
            *self._aliases, *computed_cols
        )

    def restore(self, df: DataFrame, *added_cols: str) -> DataFrame:
        """Select the input columns from `df` under their original names, followed by `added_cols`."""
        retained_cols = [
            (alias, name)
            for alias, name in zip(self._aliases, self._names)
            if name.lower() not in added_cols
        ]
        return df.select(
            *(F.col(alias).alias(name) for alias, name in retained_cols), *added_cols
        )


def select_exact_columns(df: DataFrame, *names: str) -> DataFrame:
    """Select columns by case-sensitive name, even if other columns differ only in case."""
    return PassthroughColumns(df, *names).rows.select(*names)


def materialize_and_cleanup(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared folder and clean up its shuffle files, which can be very large."""
    return materialize_job(df.sparkSession, lambda: df)


def materialize_job(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `job` like `materialize_and_cleanup`, and also clean up its intermediate tables."""
    with configured(spark, _SHUFFLE_CLEANUP_CONF):
        return materialize_result(spark, job)


def checkpoint_job(
    spark: SparkSession, job: Callable[[], DataFrame], path: str
) -> DataFrame:
    """Like `materialize_job`, but checkpoint the result under `path` so later runs can skip the job.

    Each attempt writes to its own folder, so partial output from an interrupted attempt is never read.
    """
    folder = Folder(spark, path)
    if not folder.has(_FINISHED_ATTEMPT):
        attempt_dir = f"attempt-{uuid4().hex}"
        with configured(spark, _SHUFFLE_CLEANUP_CONF), scratch_scope():
            job().write.parquet(f"{folder.uri}/{attempt_dir}")
        folder.create_text(_FINISHED_ATTEMPT, attempt_dir)
    return spark.read.parquet(f"{folder.uri}/{folder.read_text(_FINISHED_ATTEMPT)}")


def filter_by_ids(df: DataFrame, ids: DataFrame, *, keep: bool) -> DataFrame:
    """Keep or drop rows whose `doc_id` is in the materialized `ids`, broadcast if small enough to avoid a shuffle."""
    ids = ids.select("doc_id")
    if can_broadcast(ids.sparkSession, ids.count()):
        ids = F.broadcast(ids)
    return lookup(df, ids, "doc_id", "left_semi" if keep else "left_anti")
