"""Skew-resistant window operations, per key or over a whole table.

A standard window puts all rows of a key into one partition. Here, a hot key's rows are split into
consecutive slices, each with its own window, and one summary row per slice carries state into the
next. Other keys are not split and cost one shuffle, as with a standard window.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tablewright.functions.columns import quote_identifiers, struct_of
from tablewright.operators.skew import (
    KEY_HASH,
    sample_slice_boundaries,
    find_hot_hashes,
    key_hash,
)

_SLICE = "_slice"
_CARRIED = "_carried"


class Timeline:
    """Window operations per ``key`` in ascending ``order_by`` order; an empty key spans all rows.

    The constructor samples ``df``, and counts it unless ``row_count`` is given, so pass a
    materialized table. Each method takes ``df`` or any deterministic DataFrame derived from it and
    adds one column. Chained calls share one shuffle. ``order_by`` should be unique within a key.
    """

    def __init__(
        self,
        df: DataFrame,
        key: Sequence[str],
        order_by: Sequence[str],
        row_count: int | None = None,
    ) -> None:
        self.row_count = df.count() if row_count is None else row_count
        self._key, self._order = list(key), list(order_by)
        sort_columns = [key_hash(key).alias(KEY_HASH), *quote_identifiers(order_by)]
        sort_keys_df = df.select(*sort_columns)
        boundaries = sample_slice_boundaries(sort_keys_df, self.row_count)
        self._hot = find_hot_hashes(boundaries)
        hot_boundaries = [
            boundary for boundary in boundaries if boundary[KEY_HASH] in self._hot
        ]
        boundary_array = F.sort_array(
            F.from_json(
                F.lit(json.dumps(hot_boundaries)), ArrayType(sort_keys_df.schema)
            )
        )
        self._slice = count_at_most(
            boundary_array, len(hot_boundaries), F.struct(*sort_columns)
        )

    def previous(self, df: DataFrame, output_column: str, value: Column) -> DataFrame:
        """Add the last non-null ``value`` among the key's preceding rows."""
        return self._nearest(df, output_column, value, F.asc, F.max_by)

    def following(self, df: DataFrame, output_column: str, value: Column) -> DataFrame:
        """Add the first non-null ``value`` among the key's following rows."""
        return self._nearest(df, output_column, value, F.desc, F.min_by)

    def running_total(
        self, df: DataFrame, output_column: str, value: Column
    ) -> DataFrame:
        """Add the cumulative sum of the non-null ``value`` per key, including the current row."""
        df = self._sliced(df)
        totals_df = df.withColumn(
            output_column, F.sum(value).over(self._within(F.asc, Window.currentRow))
        )
        if not self._hot:
            return totals_df
        joined_df = self._carry(totals_df, df, F.sum(value), F.sum(_CARRIED), F.asc)
        return joined_df.withColumn(
            output_column, F.col(output_column) + F.coalesce(_CARRIED, F.lit(0))
        ).drop(_CARRIED)

    def number(self, df: DataFrame, output_column: str, after: int = 0) -> DataFrame:
        """Add consecutive row numbers per key, starting at ``after + 1``."""
        numbered_df = self.running_total(df, output_column, F.lit(1))
        return numbered_df.withColumn(output_column, F.col(output_column) + after).drop(
            _SLICE
        )

    def _nearest(
        self,
        df: DataFrame,
        output_column: str,
        value: Column,
        direction: Callable,
        agg_func: Callable,
    ) -> DataFrame:
        df = self._sliced(df)
        nearest_df = df.withColumn(
            output_column, F.last(value, True).over(self._within(direction, -1))
        )
        if not self._hot:
            return nearest_df
        boundary_value = agg_func(
            value, F.when(value.isNotNull(), struct_of(self._order))
        )
        joined_df = self._carry(
            nearest_df, df, boundary_value, F.last(_CARRIED, True), direction
        )
        return joined_df.withColumn(
            output_column, F.coalesce(output_column, _CARRIED)
        ).drop(_CARRIED)

    def _sliced(self, df: DataFrame) -> DataFrame:
        return df if _SLICE in df.columns else df.withColumn(_SLICE, self._slice)

    def _within(self, direction: Callable, frame_end: int) -> WindowSpec:
        return (
            Window.partitionBy(*quote_identifiers(self._key), _SLICE)
            .orderBy(*map(direction, quote_identifiers(self._order)))
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def _carry(
        self,
        result_df: DataFrame,
        source_df: DataFrame,
        slice_agg: Column,
        prefix_agg: Column,
        direction: Callable,
    ) -> DataFrame:
        """Join each slice to the aggregate of its preceding slices.

        The summaries are broadcast because their size is bounded at two rows per slice boundary.
        """
        key = quote_identifiers(self._key)
        prefix_window = (
            Window.partitionBy(*key)
            .orderBy(direction(_SLICE))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        join_key = struct_of([*self._key, _SLICE])
        summaries_df = (
            source_df.filter(key_hash(self._key).isin(*self._hot))
            .groupBy(*key, _SLICE)
            .agg(slice_agg.alias(_CARRIED))
            .select(
                join_key.alias("_place"), prefix_agg.over(prefix_window).alias(_CARRIED)
            )
        )
        return result_df.join(
            F.broadcast(summaries_df), join_key == F.col("_place"), "left"
        ).drop("_place")


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's row with the highest ``order_by``. Each task shuffles one row per key."""
    return _pick_per_key(df, key, F.max_by, struct_of(order_by))


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's row with the lowest ``order_by``, sorting nulls last."""
    nulls_last = ", ".join(
        f"{name} IS NULL, {name}" for name in quote_identifiers(order_by)
    )
    return _pick_per_key(df, key, F.min_by, F.expr(f"struct({nulls_last})"))


def _pick_per_key(
    df: DataFrame, key: Sequence[str], agg_func: Callable, sort_key: Column
) -> DataFrame:
    deduplicated_df = df.groupBy(*quote_identifiers(key)).agg(
        agg_func(struct_of(df.columns), sort_key).alias("_row")
    )
    return deduplicated_df.selectExpr(
        *(
            identifier if name in key else f"_row.{identifier} AS {identifier}"
            for name, identifier in zip(df.columns, quote_identifiers(df.columns))
        )
    )


def count_at_most(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of an ascending array that are at most ``value``, using binary search.

    The loop runs inside a single expression. If it were unrolled, the optimiser would inline each
    step into the next.
    """
    steps = F.lit([2**bit for bit in reversed(range(length.bit_length()))]).cast(
        "array<int>"
    )

    def binary_search(target: Column) -> Column:
        def advance(count: Column, step: Column) -> Column:
            next_index = count + step
            return F.when(
                F.try_element_at(sorted_array, next_index) <= target, next_index
            ).otherwise(count)

        return F.aggregate(steps, F.lit(0), advance)

    return F.transform(F.array(value), binary_search)[0]
