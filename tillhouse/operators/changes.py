"""Row-level change detection between two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import materialize
from tillhouse.operators.joins import matching


def join_versions(
    before: DataFrame, after: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Full outer join two versions on `key`, returning `columns` as `before` and `after` structs.

    A struct is null if the key is missing from that version. Keys, including null, must be unique per version.
    """
    old_df = before.select(
        F.col(key).alias("_old_key"), F.struct(*columns).alias("before")
    )
    new_df = after.select(
        F.col(key).alias("_new_key"), F.struct(*columns).alias("after")
    )
    return old_df.join(
        new_df, F.col("_old_key").eqNullSafe(F.col("_new_key")), "full"
    ).select(F.coalesce("_new_key", "_old_key").alias(key), "before", "after")


def diff_versions(
    before: DataFrame, after: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Like `join_versions`, but omit keys whose `columns` are unchanged. Both versions are read twice.

    Changes are detected with a 128-bit hash, so full rows are shuffled only for changed keys.
    """
    # xxhash64 skips nulls, so also hash a null flag for each column.
    hash_inputs = [*columns, *map(F.isnull, columns)]
    hash_columns = {
        "_forwards": F.xxhash64(*hash_inputs),
        "_backwards": F.xxhash64(*reversed(hash_inputs)),
    }
    row_hashes = join_versions(
        before.withColumns(hash_columns),
        after.withColumns(hash_columns),
        key,
        list(hash_columns),
    )
    changed_keys = materialize(
        row_hashes.filter(~F.col("before").eqNullSafe(F.col("after"))).select(key)
    )
    num_changed = changed_keys.count()
    return join_versions(
        matching(before, changed_keys, [key], num_changed),
        matching(after, changed_keys, [key], num_changed),
        key,
        columns,
    )


def any_column_changed(columns: Sequence[str]) -> Column:
    """Return a null-safe predicate for whether any of `columns` changed in the output of `join_versions`."""
    old_values, new_values = (
        F.struct(*(f"{version}.{name}" for name in columns))
        for version in ("before", "after")
    )
    return old_values != new_values
