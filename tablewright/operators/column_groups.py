"""Compute group-by statistics for many column sets per scan.

A row with a singleton value (one that occurs only once in its column) cannot match another row on
any set containing that column. Singletons are identified once, and their rows are filtered out of
those sets before the shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import quote_identifiers
from tablewright.operators.skew import repartition_small_input
from tablewright.sources.scratch import materialize, materialize_with_metrics

# Spark falls back to sort-based aggregation once a task holds 128 sketches in memory.
_SETS_PER_SCAN = 120

# Limit task size because each row is exploded into one row per column set in the scan.
_ROWS_PER_TASK = 50_000

# The margin is more than seven standard errors for an HLL sketch of this precision.
_SKETCH_PRECISION = 16
_SKETCH_MARGIN = 0.03


class DependencyFit(NamedTuple):
    """Counts of rows that duplicate a determinant value and that differ from their group's mode."""

    repeats: int = 0
    rows_to_fix: int = 0


class Bounds(NamedTuple):
    least: float = 0
    most: float = 0


class ColumnGroups:
    """The 64-bit hashes of a materialized table's values, with singletons replaced by null."""

    def __init__(self, df: DataFrame) -> None:
        self.columns = df.columns
        self._neutral = [f"column_{index}" for index in range(len(self.columns))]
        hashed = df.select(
            F.monotonically_increasing_id(),
            *map(F.xxhash64, quote_identifiers(self.columns)),
        ).toDF("row_no", *self._neutral)
        hashed, self.row_count = materialize_with_metrics(hashed, F.count("*"))
        self._shared = materialize(_nullify_singletons(hashed, self._neutral))

    def agreements(
        self, column_sets: Sequence[Collection[str]]
    ) -> Iterator[frozenset[str]]:
        """Group by each column set and yield agree sets: columns constant in a multi-row group."""
        values = [F.coalesce(name, "row_no") for name in self._neutral]
        for chunk in batched(column_sets, _SETS_PER_SCAN):
            patterns = (
                self._members(self._in_small_tasks(), chunk)
                .groupBy("set_no", "value")
                .agg(
                    F.count("*").alias("rows"),
                    *(F.min(value) == F.max(value) for value in values),
                )
                .filter("rows > 1")
                .drop("set_no", "value", "rows")
                .distinct()
            )
            for pattern in patterns.collect():
                yield frozenset(
                    name
                    for name, is_constant in zip(self.columns, pattern)
                    if is_constant
                )

    def repeat_bounds(self, column_sets: Sequence[Collection[str]]) -> Iterator[Bounds]:
        """Yield bounds on `DependencyFit.repeats` per set, in order. Only sketches are shuffled."""
        approx_distinct = F.hll_sketch_estimate(
            F.hll_sketch_agg("value", _SKETCH_PRECISION)
        )
        margin = approx_distinct * _SKETCH_MARGIN + 1
        duplicate_count = F.count("*") - approx_distinct
        for chunk in batched(column_sets, _SETS_PER_SCAN):
            by_set = self._members(
                repartition_small_input(self._shared), chunk
            ).groupBy("set_no")
            bounds = by_set.agg(duplicate_count - margin, duplicate_count + margin)
            yield from (
                Bounds(*metrics) for metrics in _order_by_set_number(bounds, len(chunk))
            )

    def fits(
        self, candidates: Sequence[tuple[Collection[str], str]]
    ) -> Iterator[DependencyFit]:
        """Yield exact fit metrics for each (determinant, dependent column) pair, in order."""
        cases = " ".join(
            f"WHEN {index} THEN {name}" for index, name in enumerate(self._neutral)
        )
        for chunk in batched(candidates, _SETS_PER_SCAN):
            dependent_indices = ", ".join(
                str(self.columns.index(name)) for _, name in chunk
            )
            fits = (
                self._members(
                    self._in_small_tasks(), [determinant for determinant, _ in chunk]
                )
                .withColumn("place", F.expr(f"array({dependent_indices})[set_no]"))
                .groupBy(
                    "set_no",
                    "value",
                    F.expr(f"coalesce(CASE place {cases} END, row_no)"),
                )
                .count()
                .groupBy("set_no", "value")
                .agg(F.sum("count").alias("rows"), F.max("count").alias("majority"))
                .groupBy("set_no")
                .agg(F.expr("sum(rows - 1)"), F.expr("sum(rows - majority)"))
            )
            yield from (
                DependencyFit(*metrics)
                for metrics in _order_by_set_number(fits, len(chunk))
            )

    def _in_small_tasks(self) -> DataFrame:
        parallelism = self._shared.sparkSession.sparkContext.defaultParallelism
        return self._shared.repartition(
            max(parallelism, self.row_count // _ROWS_PER_TASK), "row_no"
        )

    def _members(
        self, df: DataFrame, column_sets: Sequence[Collection[str]]
    ) -> DataFrame:
        """Explode rows by set into ``set_no`` and a ``value`` hash, skipping singletons."""
        masks = ", ".join(
            f"array({', '.join(str(name in column_set) for name in self.columns)})"
            for column_set in column_sets
        )
        indexed_columns = list(enumerate(self._neutral))
        has_singleton = " OR ".join(
            f"chosen[{index}] AND {name} IS NULL" for index, name in indexed_columns
        )
        values = ", ".join(
            f"if(chosen[{index}], {name}, NULL)" for index, name in indexed_columns
        )
        return (
            df.selectExpr("*", f"posexplode(array({masks})) AS (set_no, chosen)")
            .filter(f"NOT ({has_singleton})")
            .withColumn("value", F.expr(f"xxhash64({values})"))
        )


def _nullify_singletons(hashed: DataFrame, columns: Sequence[str]) -> DataFrame:
    singleton_flags = (
        hashed.select("row_no", F.posexplode(F.array(*columns)).alias("place", "value"))
        .groupBy("place", "value")
        .agg(F.count("*").alias("rows"), F.min("row_no").alias("row_no"))
        .filter("rows = 1")
        .groupBy("row_no")
        .agg(
            *(
                F.expr(f"bool_or(place = {index}) AS lone_{name}")
                for index, name in enumerate(columns)
            )
        )
    )
    nullify_exprs = (f"if(lone_{name}, NULL, {name}) AS {name}" for name in columns)
    return hashed.join(singleton_flags, "row_no", "left").selectExpr(
        "row_no", *nullify_exprs
    )


def _order_by_set_number(metrics_df: DataFrame, num_sets: int) -> list[list]:
    """Collect metrics in ``set_no`` order, with an empty list for each set that has no rows."""
    metrics_by_set = {set_no: values for set_no, *values in metrics_df.collect()}
    return [metrics_by_set.get(set_no, []) for set_no in range(num_sets)]
