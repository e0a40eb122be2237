"""Semi and anti joins that avoid a full shuffle when the key set is too large to broadcast."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import fits_broadcast, fits_one_split

# Maximum size of the broadcast bitmap, in 64-bit words. Selective up to about ten million keys.
BITMAP_WORDS = 2**20


def split_by_bitmap_filter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], num_words: int = BITMAP_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match the materialized ``keys_df`` and rows that cannot.

    The keys are hashed into a fixed-size bitmap, which is broadcast to filter rows map-side.
    The ``on`` columns must have the same types in both DataFrames.
    """
    key_hash = F.xxhash64(*on)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(num_words)).alias(
        "bitmap_word"
    )
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = F.broadcast(
        keys_df.groupBy(word_index).agg(F.bit_or(bit_mask).alias("bitmap_bits"))
    )
    joined_df = df.select("*", word_index).join(bitmap, "bitmap_word", "left")
    is_set = F.coalesce("bitmap_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined_df.filter(is_set).drop(*bitmap.columns), joined_df.filter(
        ~is_set
    ).drop(*bitmap.columns)


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` with a match in ``keys_df``. Both should be materialized."""
    if _should_use_bitmap_filter(df, keys_df):
        df, _ = split_by_bitmap_filter(df, keys_df, keys_df.columns)
    return df.join(keys_df, keys_df.columns, "left_semi")


def anti_join(
    df: DataFrame,
    keys_df: DataFrame,
    join_func: Callable[..., DataFrame] = DataFrame.join,
) -> DataFrame:
    """Return the rows of ``df`` with no match in ``keys_df``. Both should be materialized.

    ``join_func`` performs the exact join on rows that the bitmap filter has not ruled out.
    """
    if not _should_use_bitmap_filter(df, keys_df):
        return join_func(df, keys_df, keys_df.columns, "left_anti")
    candidates_df, unmatched_df = split_by_bitmap_filter(df, keys_df, keys_df.columns)
    return join_func(candidates_df, keys_df, keys_df.columns, "left_anti").unionByName(
        unmatched_df
    )


def _should_use_bitmap_filter(df: DataFrame, keys_df: DataFrame) -> bool:
    key_types_match = set(keys_df.dtypes) <= set(df.dtypes)
    return key_types_match and not fits_broadcast(keys_df) and not fits_one_split(df)
