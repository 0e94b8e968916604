"""Column profiling in a single pass per table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.sketches import HLL_BITS, sketch_merge_key
from tillhouse.models.staging import Source, read_shop
from tillhouse.operators import union_all
from tillhouse.sources.schemas import RAW_SCHEMAS


def count_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per `table_name` and `column_name`, with `row_count` and `null_count`."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        stats_sql = ", ".join(
            f"('{column}', count(*), count(*) - count({column}))"
            for column in df.columns
        )
        return df.agg(
            F.lit(name).alias("table_name"), F.expr(f"array({stats_sql}) AS cells")
        )

    profiles = union_all(profile_table(name, df) for name, df in tables.items())
    return profiles.selectExpr(
        "table_name", "inline(cells) AS (column_name, row_count, null_count)"
    )


def approx_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row, null and approximate distinct counts for every column of the ten raw tables."""
    shop = read_shop(spark, source)
    tables = {name: shop.raw(name) for name in RAW_SCHEMAS}
    # An empty table produces no partial profile, but its columns must still appear in the result.
    all_columns_sql = ", ".join(
        f"('{name}', '{column}')"
        for name, df in tables.items()
        for column in df.columns
    )
    return (
        union_all(_compute_partial_profiles(name, df) for name, df in tables.items())
        .unionByName(
            spark.sql(f"VALUES {all_columns_sql} AS listed (table_name, column_name)"),
            allowMissingColumns=True,
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.zeroifnull(F.sum("row_count")).alias("row_count"),
            F.zeroifnull(F.sum("null_count")).alias("null_count"),
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch", allowDifferentLgConfigK=True)
            ).alias("approx_distinct"),
        )
    )


def _compute_partial_profiles(name: str, df: DataFrame) -> DataFrame:
    def build_stats_sql(column: str) -> str:
        # Hashing lets the sketch accept any type and count empty strings, which it would otherwise ignore.
        sketch_sql = f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {HLL_BITS})"
        return f"('{name}', '{column}', count(*), count(*) - count({column}), {sketch_sql})"

    return (
        df.groupBy(sketch_merge_key())
        .agg(F.expr(f"array({', '.join(map(build_stats_sql, df.columns))}) AS cells"))
        .selectExpr(
            "inline(cells) AS (table_name, column_name, row_count, null_count, sketch)"
        )
    )
