"""Exact sets of integer ids, stored as bitmaps with one row per 64 consecutive values.

For sequential ids, this cuts the rows to group or broadcast by a factor of 64. Sparse ids do not
benefit and fall back to regular joins and aggregations. ``ids`` is always a one-column DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tablewright.functions.columns import named
from tablewright.operators.skew import with_size_stats
from tablewright.session import fits_broadcast

_WORD_COLUMN = "_id_word"
_BITS_COLUMN = "_id_bits"


def is_single_integer_key(keys: DataFrame) -> bool:
    """Return whether ``keys`` consists of a single integer column."""
    return len(keys.columns) == 1 and isinstance(keys.schema[0].dataType, IntegralType)


def build_broadcast_bitmap(ids: DataFrame) -> DataFrame | None:
    """Build a bitmap of ``ids``, or return None if it is too large to broadcast."""
    bitmap = with_size_stats(_words(ids).select(_WORD_COLUMN, _BITS_COLUMN))
    return bitmap if fits_broadcast(bitmap) else None


def flag_members(
    df: DataFrame, column: str, bitmap: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column``, true if ``column`` is in a `build_broadcast_bitmap` result."""
    joined = df.join(bitmap, _word_index(column) == F.col(_WORD_COLUMN), "left")
    is_set = F.col(_BITS_COLUMN).bitwiseAND(_bit_mask(column)) != 0
    return joined.withColumn(flag_column, is_set.eqNullSafe(True)).drop(
        _WORD_COLUMN, _BITS_COLUMN
    )


def find_duplicate_id_candidates(ids: DataFrame) -> DataFrame:
    """Return every occurrence of each duplicate id, possibly with false positives.

    A bitmap word contains a duplicate if and only if its id count exceeds its number of set bits.
    """
    words_with_duplicates = with_size_stats(
        _words(ids)
        .filter(F.col("id_count") > F.bit_count(_BITS_COLUMN))
        .select(_WORD_COLUMN)
    )
    if not fits_broadcast(words_with_duplicates):
        return ids
    return ids.join(
        words_with_duplicates,
        _word_index(ids.columns[0]) == F.col(_WORD_COLUMN),
        "left_semi",
    )


def _words(ids: DataFrame) -> DataFrame:
    (column,) = ids.columns
    by_word = ids.filter(named(column).isNotNull()).groupBy(
        _word_index(column).alias(_WORD_COLUMN)
    )
    return by_word.agg(
        F.bit_or(_bit_mask(column)).alias(_BITS_COLUMN), F.count("*").alias("id_count")
    )


def _word_index(column: str) -> Column:
    return F.shiftright(named(column).cast("long"), 6)


def _bit_mask(column: str) -> Column:
    bit_position = named(column).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
