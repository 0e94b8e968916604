"""Parquet source readers. Each table is stored as `<table>.parquet`, either a single file or a directory."""

import re

from pyspark.sql import DataFrame, SparkSession

from tillhouse.folders import Folder
from tillhouse.sources.schemas import SCHEMAS

# Limits how much data is reprocessed if a stream restarts while catching up on a backlog.
BYTES_PER_BATCH = 256 * 2**30

# By default Spark skips files over a week older than the newest one, such as backfills with preserved mtimes.
_NO_FILE_EXPIRY_OPTIONS = {"maxFileAge": "36500d"}


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a source table with its declared schema."""
    require_columns(spark, source_dir, table)
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(source_dir, table))


def stream_table(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a source table's existing and new files, oldest first."""
    require_columns(spark, source_dir, table)
    limits = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    # The file source requires a directory or a glob; using a glob also supports single-file tables.
    pattern = table_path(source_dir, f"{{{table}}}")
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(**limits, **_NO_FILE_EXPIRY_OPTIONS)
        .parquet(pattern)
    )


def require_columns(spark: SparkSession, source_dir: str, table: str) -> None:
    """Raise if the table's first or last file lacks a declared column, which Spark would read as all nulls."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    for path in Folder(spark, table_path(source_dir, table)).outermost_files():
        # Read the footer on the driver to avoid an extra Spark job per table in every query.
        schema = (
            parquet.ParquetFileReader.readFooter(hadoop_conf, hadoop_path(path))
            .getFileMetaData()
            .getSchema()
        )
        file_columns = re.findall(
            r"^  \w+ \S+ (\w+)", schema.toString().lower(), re.MULTILINE
        )
        if missing := [
            name
            for name in re.findall(r"(\w+) [a-z]", SCHEMAS[table])
            if name not in file_columns
        ]:
            raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
