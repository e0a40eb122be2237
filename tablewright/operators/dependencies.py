"""Discover functional dependencies and candidate keys for second and third normal form.

Dependency and key checks use null-safe equality.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    prepend_literal_columns,
    named,
    quote_identifiers,
    union_all,
)
from tablewright.operators.duplicates import find_duplicate_candidates
from tablewright.operators.profiling import unpivot_columns, estimate_distinct_counts
from tablewright.operators.skew import repartition_small_input
from tablewright.sources.scratch import materialize

ColumnSet = frozenset[int]

# Column sets tested per scan. Limits how many copies of the table are shuffled at once.
SETS_PER_SCAN = 32


def find_dependency_violations(
    df: DataFrame, determinant: Sequence[str], dependent: Sequence[str]
) -> DataFrame:
    """Return determinant values with multiple dependent ``variants``, and their ``row_count``."""
    determinant_columns = quote_identifiers(determinant)
    return (
        df.groupBy(*determinant_columns, *quote_identifiers(dependent))
        .agg(F.count("*").alias("_rows"))
        .groupBy(*determinant_columns)
        .agg(F.count("*").alias("variants"), F.sum("_rows").alias("row_count"))
        .filter("variants > 1")
    )


def profile_pairwise_dependencies(df: DataFrame) -> DataFrame:
    """Measure how closely ``determinant`` -> ``dependent`` holds for each pair of string columns.

    ``rows_to_fix`` is the fewest rows that must change for the dependency to hold. One scan counts
    the value combinations of each unordered pair, and both directions derive from those counts.
    """
    indexes = range(len(df.columns))
    pairs_sql = ", ".join(
        f"struct({left}, {right})" for left, right in combinations(indexes, 2)
    )
    explode_pairs_sql = (
        f"inline(CAST(array({pairs_sql}) AS ARRAY<STRUCT<one: INT, other: INT>>))"
    )
    counts = (
        _pack_as_array(df)
        .selectExpr("cells", explode_pairs_sql)
        .groupBy(
            "one",
            "other",
            F.expr("cells[one] AS value"),
            F.expr("cells[other] AS other_value"),
        )
        .agg(F.count("*").alias("weight"))
    )
    # Add a zero-weight row per pair so that an empty table still produces results.
    placeholders = df.sparkSession.range(1, numPartitions=1).selectExpr(
        explode_pairs_sql, "0L AS weight"
    )
    column_names = F.lit(df.columns)
    return (
        counts.unionByName(placeholders, allowMissingColumns=True)
        .selectExpr(
            "stack(2, one, other, value, other, one, other_value) AS (x, y, value)",
            "weight",
        )
        .groupBy("x", "y", "value")
        .agg(F.sum("weight").alias("size"), F.max("weight").alias("majority"))
        .groupBy("x", "y")
        .agg(
            F.expr("count_if(size > 0) AS group_count"),
            F.expr("count_if(size > majority) AS broken_groups"),
            F.expr("sum(size - majority) AS rows_to_fix"),
        )
        .select(
            F.get(column_names, "x").alias("determinant"),
            F.get(column_names, "y").alias("dependent"),
            "group_count",
            "broken_groups",
            "rows_to_fix",
            F.expr("rows_to_fix = 0 AS holds"),
        )
    )


def find_minimal_keys(df: DataFrame) -> list[list[str]]:
    """Return all minimal sets of string columns that uniquely identify each distinct row.

    Testing every subset would take 2**n aggregations. Instead, two rows that violate a candidate
    also prune every subset of their agree set (the columns on which they match), and only the
    minimal remaining sets are tested next. The search ends when all of those are verified.

    Most keys include the highest-cardinality column, the pivot. Sets containing it are tested only
    on rows with a duplicate pivot value, which are usually few.
    """
    all_columns = frozenset(range(len(df.columns)))
    (pivot_name,) = (
        estimate_distinct_counts(df)
        .selectExpr("max_by(column_name, distinct_estimate)")
        .first()
    )
    pivot = df.columns.index(pivot_name)
    pivot_duplicates = materialize(
        find_duplicate_candidates(df, [pivot_name]).distinct()
    )
    candidates = {frozenset([index]) for index in all_columns}
    verified = {all_columns}
    # Rows that differ in a single column prune the most candidates, so look for them first.
    untested = {
        frozenset([pivot]),
        *(all_columns - singleton for singleton in candidates),
    } - {frozenset()}
    while untested:
        batch = sorted(untested, key=sorted)[:SETS_PER_SCAN]
        agree_sets = [
            *_find_agree_sets(
                pivot_duplicates, [columns for columns in batch if pivot in columns]
            ),
            *_find_agree_sets(
                df, [columns for columns in batch if pivot not in columns]
            ),
        ]
        verified |= {
            columns for columns in batch if not any(columns <= a for a in agree_sets)
        }
        candidates = find_minimal_uncovered_sets(agree_sets, all_columns, candidates)
        untested = candidates - verified
    return [
        [df.columns[index] for index in key] for key in sorted(map(sorted, candidates))
    ]


def find_minimal_uncovered_sets(
    agree_sets: Iterable[frozenset],
    columns: frozenset,
    seeds: Iterable[frozenset] = (frozenset(),),
) -> set[frozenset]:
    """Return the minimal supersets of ``seeds``, within ``columns``, that no agree set contains."""
    candidates = set(seeds)
    for agree_set in sorted(agree_sets, key=len, reverse=True):
        covered = {candidate for candidate in candidates if candidate <= agree_set}
        candidates -= covered
        extended = {
            candidate | {column}
            for candidate in covered
            for column in columns - agree_set
        }
        candidates |= {
            new for new in extended if not any(old <= new for old in candidates)
        }
    return candidates


def profile_inclusion_dependencies(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Measure value containment between columns of different tables, compared as strings.

    Each table is scanned once. Values are pre-aggregated per column to avoid hot keys, then paired
    only across the columns that contain them. Column pairs with no shared values are omitted.
    """
    string_tables = {
        name: df.select(*(named(column).cast("string") for column in df.columns))
        for name, df in tables.items()
    }
    values = union_all(
        prepend_literal_columns(unpivot_columns(df), table=name)
        for name, df in string_tables.items()
    ).dropna()
    column = F.struct("table", "column_name").alias("column")
    counts = materialize(values.groupBy(column, "cell").agg(F.count("*").alias("rows")))
    totals = counts.groupBy("column").agg(
        F.count("*").alias("values"), F.sum("rows").alias("rows")
    )
    columns_by_value = counts.groupBy("cell").agg(
        F.collect_list(F.struct("column", "rows")).alias("holders")
    )
    overlaps = (
        columns_by_value.filter("size(holders) > 1")
        .selectExpr("holders", "inline(holders) AS (child, rows)")
        .selectExpr("child", "rows", "explode(holders.column) AS parent")
        .filter("child.table != parent.table")
        .groupBy("child", "parent")
        .agg(F.count("*").alias("shared_values"), F.sum("rows").alias("matched_rows"))
    )
    for side in ("child", "parent"):
        overlaps = overlaps.join(
            totals.toDF(side, f"{side}_values", f"{side}_rows"), side
        )
    return overlaps.selectExpr(
        "child.table AS child_table",
        "child.column_name AS child_column",
        "parent.table AS parent_table",
        "parent.column_name AS parent_column",
        "child_values",
        "shared_values",
        "child_rows - matched_rows AS orphan_rows",
        "parent_values = parent_rows AS parent_unique",
        "parent_values = parent_rows AND child_rows = matched_rows AS can_declare",
    )


def _find_agree_sets(
    df: DataFrame, column_sets: Sequence[ColumnSet]
) -> list[ColumnSet]:
    """Return agree sets of distinct rows, covering each of ``column_sets`` that is not a key.

    Each group's minimum and maximum rows serve as the counterexample. Only their distinct match
    masks are collected, so the result size is bounded by the column count, not the row count.
    """
    if not column_sets:
        return []
    projections = ", ".join(
        f"array({', '.join(f'cells[{index}]' for index in sorted(columns))})"
        for columns in column_sets
    )
    match_masks = (
        _pack_as_array(df)
        .selectExpr(
            "cells", f"posexplode(array({projections})) AS (set_no, projection)"
        )
        .groupBy(F.xxhash64("set_no", "projection"), "set_no", "projection")
        .agg(F.min("cells").alias("lowest"), F.max("cells").alias("highest"))
        .filter("lowest != highest")
        .selectExpr("zip_with(lowest, highest, (one, other) -> one <=> other)")
        .distinct()
    )
    return [
        frozenset(index for index, is_match in enumerate(mask) if is_match)
        for (mask,) in match_masks.collect()
    ]


def _pack_as_array(df: DataFrame) -> DataFrame:
    return repartition_small_input(df).selectExpr(
        f"array({', '.join(quote_identifiers(df.columns))}) AS cells"
    )
