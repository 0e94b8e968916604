"""Helpers for registering tables and views in the Spark catalog.

An existing entry is altered atomically, so readers see either its old or its new contents. It is
dropped and recreated only when its columns change or it switches between table and view. Tables
are external, so dropping one doesn't delete its files.
"""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def create_schema(spark: SparkSession, schema: str, location: str) -> None:
    if not spark.catalog.databaseExists(schema):
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {_quote_sql_string(location)}"
        )


def publish_table(
    spark: SparkSession, name: str, columns: StructType, location: str
) -> None:
    """Create or update `name` as an external table over the Parquet files at `location`."""
    if _get_table_type(spark, name) == "EXTERNAL" and _get_table_column_types(
        spark, name
    ) == _get_schema_column_types(columns):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(location)}")
    else:
        drop(spark, name)
        spark.sql(
            f"CREATE TABLE {name} ({columns.toDDL()}) USING parquet LOCATION {_quote_sql_string(location)}"
        )


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or update `name` as a view defined by `query`."""
    if _get_table_type(spark, name) == "VIEW":
        spark.sql(f"ALTER VIEW {name} AS {query}")
    else:
        drop(spark, name)
        spark.sql(f"CREATE VIEW {name} AS {query}")


def drop(spark: SparkSession, name: str) -> None:
    """Drop a table or view if it exists."""
    if table_type := _get_table_type(spark, name):
        spark.sql(
            f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} IF EXISTS {name}"
        )


def list_tables_and_views(spark: SparkSession, schema: str) -> list[str]:
    """Return the table and view names in a schema, or an empty list if the schema doesn't exist."""
    if not spark.catalog.databaseExists(schema):
        return []
    return [
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN {schema}").collect()
        if not row.isTemporary
    ]


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    return (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )


def _get_table_column_types(spark: SparkSession, name: str) -> list[tuple[str, str]]:
    return [
        (row.col_name, row.data_type)
        for row in spark.sql(f"DESCRIBE TABLE {name}").collect()
    ]


def _get_schema_column_types(columns: StructType) -> list[tuple[str, str]]:
    return [(column.name, column.dataType.simpleString()) for column in columns]


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
