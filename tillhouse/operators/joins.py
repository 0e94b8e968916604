"""A skew-tolerant many-to-one join and size-checked broadcasts of join keys."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

from tillhouse.operators.frames import materialize
from tillhouse.operators.id_sets import IDS_PER_WORD, build_id_bitmap, filter_by_bitmap

BROADCAST_KEYS_SETTING = "spark.tillhouse.broadcastKeys"
DEFAULT_BROADCAST_KEYS = 4_000_000

# Maximum keys to inline in an IN predicate, which is pushed down to Parquet to skip row groups and pages.
_MAX_IN_LIST_KEYS = 500


def can_broadcast(spark: SparkSession, num_keys: int) -> bool:
    """Return whether `num_keys` is within the broadcast limit. Assumes each key is only a few numeric values."""
    return num_keys <= int(
        spark.conf.get(BROADCAST_KEYS_SETTING, str(DEFAULT_BROADCAST_KEYS))
    )


def broadcast_if_few(df: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint to a narrow `df` of at most `size` rows if within the limit; otherwise let Spark decide."""
    return F.broadcast(df) if can_broadcast(df.sparkSession, size) else df


def prefiltered(df: DataFrame, keys_df: DataFrame, key: str, size: int) -> DataFrame:
    """Push down a null-safe IN filter if `keys_df` has few enough integer keys; otherwise return `df` unchanged."""
    if size > _MAX_IN_LIST_KEYS or not isinstance(
        keys_df.schema[key].dataType, IntegralType
    ):
        return df
    ids = {value for (value,) in keys_df.select(key).collect()}
    in_predicate = F.expr(
        f"`{key}` IN ({', '.join(map(str, sorted(ids - {None}))) or 'NULL'})"
    )
    return df.filter(in_predicate | F.isnull(key) if None in ids else in_predicate)


def matching(
    df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str], size: int
) -> DataFrame:
    """Semi-join a large `df` to `keys_df`, which has at most `size` rows, using null-safe equality."""
    return _filter_by_membership(
        prefiltered(df, keys_df, join_keys[0], size),
        keys_df,
        join_keys,
        size,
        members=True,
    )


def excluding(
    df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str], size: int
) -> DataFrame:
    """Anti-join a large `df` to `keys_df`, returning the complement of `matching`."""
    return _filter_by_membership(df, keys_df, join_keys, size, members=False)


def narrowed(
    lookup_df: DataFrame, keys_df: DataFrame, key: str, size: int
) -> DataFrame:
    """Prune a large lookup table at scan time to the keys in `keys_df`, which has at most `size` rows.

    A left join can't broadcast its left side, so even a tiny batch would shuffle the whole lookup table.
    If `keys_df` is too large to broadcast, `lookup_df` is returned unchanged.
    """
    if not can_broadcast(keys_df.sparkSession, size):
        return lookup_df
    broadcast_keys = F.broadcast(keys_df.select(F.col(key).alias("_wanted")))
    return prefiltered(lookup_df, keys_df, key, size).join(
        broadcast_keys, F.col(key) == F.col("_wanted"), "semi"
    )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join `df`, whose join key may be skewed, to a `lookup_df` with few rows per key.

    Spark broadcasts `lookup_df` if its measured size is small enough. Otherwise both sides are shuffled
    and adaptive query execution (AQE) splits skewed partitions of `df` across tasks. AQE only does this
    for a join with its own shuffles: if `lookup_df` was just aggregated on the key, or the result is
    grouped by the key next, the partitioning is reused and the hot key stays in one task. Joining on
    an equivalent expression of the key prevents that reuse.

    One-to-one joins have no hot keys and should use `DataFrame.join`, which may save a shuffle.

    Args:
        how: "left", "inner", "left_semi" or "left_anti".
        nulls_match: Compare join keys with null-safe equality.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    key_pairs = [(F.col(key), F.col(key_aliases[key])) for key in join_keys]
    key_pairs[0] = tuple(
        _equivalent_join_key(key_col, df.schema[join_keys[0]].dataType)
        for key_col in key_pairs[0]
    )
    conditions = [
        left.eqNullSafe(right) if nulls_match else left == right
        for left, right in key_pairs
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def _filter_by_membership(
    df: DataFrame,
    keys_df: DataFrame,
    join_keys: Sequence[str],
    size: int,
    *,
    members: bool,
) -> DataFrame:
    """Semi- or anti-join, broadcasting large integer id sets as a bitmap. Shuffles `df` only if that is too large."""
    spark = keys_df.sparkSession
    is_integer_key = len(join_keys) == 1 and all(
        isinstance(side.schema[join_keys[0]].dataType, IntegralType)
        for side in (df, keys_df)
    )
    if (
        is_integer_key
        and size > _MAX_IN_LIST_KEYS
        and can_broadcast(spark, ceil(size / IDS_PER_WORD))
    ):
        bitmap = build_id_bitmap(keys_df, join_keys[0])
        max_words = size
        if not can_broadcast(spark, max_words):
            bitmap = materialize(bitmap)
            max_words = bitmap.count()
        if can_broadcast(spark, max_words):
            return filter_by_bitmap(
                df, F.broadcast(bitmap), join_keys[0], members=members
            )
    lookup_df = broadcast_if_few(keys_df.select(*join_keys), size)
    return lookup(
        df,
        lookup_df,
        join_keys,
        "left_semi" if members else "left_anti",
        nulls_match=True,
    )


def _equivalent_join_key(key: Column, data_type: DataType) -> Column:
    """Apply a cheap one-to-one transform to the join key. The result is null if and only if the key is null."""
    if isinstance(data_type, IntegralType):
        return F.bitwise_not(key)
    if isinstance(data_type, StringType):
        return key.cast("binary")
    return F.when(key.isNotNull(), F.struct(key.alias("key")))
