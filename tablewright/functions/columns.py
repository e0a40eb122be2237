"""Helpers for working with dynamic column names.

Names come from CSV headers, so they may contain dots, spaces or backticks.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    return [quote_identifier(name) for name in names]


def named(column: Column | str) -> Column:
    """Return the column with this exact name. A Column argument is returned unchanged."""
    return F.col(quote_identifier(column)) if isinstance(column, str) else column


def make_unique_name(candidate: str, existing_names: Iterable[str]) -> str:
    """Append underscores to ``candidate`` until it is not in ``existing_names``, ignoring case."""
    existing_lower = {name.lower() for name in existing_names}
    while candidate.lower() in existing_lower:
        candidate += "_"
    return candidate


def struct_of(names: Iterable[str]) -> Column:
    """Pack the columns into a struct. Structs sort field by field and null fields compare equal."""
    return F.expr(f"struct({', '.join(quote_identifiers(names))})")


def all_not_null(names: Iterable[str]) -> Column:
    """Check whether all of the named columns are non-null."""
    return F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in quote_identifiers(names))
        or "true"
    )


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def first_matching_label(*cases: tuple[Column, str]) -> Column:
    """Return the label of the first true condition, or null if none matches."""
    (condition, label), *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, F.when(condition, label))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive columns, such as parsed JSON or CSV, without predicate pushdown.

    Spark pushes a regular filter below the projection and then repeats the parsing for every
    reference to such a column. A generator cannot be pushed down this way.
    """
    return df.withColumn("_kept", F.explode(F.when(condition, F.array(F.lit(0))))).drop(
        "_kept"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def prepend_literal_columns(df: DataFrame, **literals: str | int) -> DataFrame:
    """Prepend literal columns, used to identify each row's source in a union."""
    return df.select(
        *(F.lit(value).alias(name) for name, value in literals.items()), "*"
    )
