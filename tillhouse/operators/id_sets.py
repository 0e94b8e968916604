"""Exact sets of integer ids, stored as bitmaps with 64 consecutive ids per word.

Dense ids take far less space than a list. Sparse ids take one word each.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import materialize

IDS_PER_WORD = 64

# Sentinel word index for null keys. No bigint id maps to it.
_NULL_WORD = 2**57


def word_index(key: str) -> Column:
    return F.coalesce(F.shiftright(F.col(key).cast("bigint"), 6), F.lit(_NULL_WORD))


def build_id_bitmap(df: DataFrame, key: str) -> DataFrame:
    """Build a bitmap of the ids in `key`, with one row of `_word` and `_bits` per non-empty word."""
    return df.groupBy(word_index(key).alias("_word")).agg(
        F.bit_or(_bit_mask(key)).alias("_bits")
    )


def filter_by_bitmap(
    df: DataFrame, bitmap: DataFrame, key: str, *, members: bool
) -> DataFrame:
    """Return the rows whose id is in the bitmap, or those whose id is not if `members` is False."""
    is_member = F.zeroifnull("_bits").bitwiseAND(_bit_mask(key)) != 0
    joined_df = df.join(bitmap, word_index(key) == F.col("_word"), "left")
    return joined_df.filter(is_member if members else ~is_member).select(*df.columns)


def find_words_with_duplicates(df: DataFrame, key: str, *group_cols: str) -> DataFrame:
    """Return each `_word` containing duplicate ids within a `group_cols` group. The result is computed eagerly."""
    words = df.groupBy(*group_cols, word_index(key).alias("_word")).agg(
        (F.count("*") > F.bit_count(F.bit_or(_bit_mask(key)))).alias("_repeats")
    )
    return materialize(words.filter("_repeats").drop("_repeats"))


def deduplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Drop duplicate rows. Checks the ids first and skips the full-row shuffle if they are unique."""
    return df if find_words_with_duplicates(df, key).isEmpty() else df.distinct()


def _bit_mask(key: str) -> Column:
    return F.expr(f"shiftleft(1L, int(coalesce(`{key}`, 0) & {IDS_PER_WORD - 1}))")
