"""Validate type, length, not-null, unique, primary key and foreign key constraints with Spark.

The ``find_*`` functions return violations as rows. `with_rejection_reason` tags each incoming row
with its first failed check, and `require_no_violations` turns any violation into an error.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from tablewright.errors import ConstraintError
from tablewright.functions.casts import matches_type_format, parse_as
from tablewright.functions.columns import (
    all_not_null,
    any_of,
    first_matching_label,
    named,
    quote_identifiers,
    make_unique_name,
)
from tablewright.functions.text import fit_width, split_items, rtrimmed_length
from tablewright.operators.id_sets import (
    is_single_integer_key,
    flag_members,
    find_duplicate_id_candidates,
    build_broadcast_bitmap,
)
from tablewright.operators.probing import filter_new_rows, get_possible_key_matches
from tablewright.operators.profiling import unpivot_columns, aggregate_columns
from tablewright.operators.skew import flag_matches, with_size_stats
from tablewright.schema import Field, ForeignKey, TableSpec
from tablewright.session import run_concurrently, estimated_bytes, fits_broadcast
from tablewright.sources.warehouse import Publication, Snapshot

# Holds the rejection reason for a row or file, alongside the table's own columns.
REASON_COLUMN = "refused_for"


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise `ConstraintError` with a count and an example if ``violations`` is not empty."""
    count, example = violations.selectExpr(
        "count(*)", "min(to_json(struct(*)))"
    ).first()
    if count:
        raise ConstraintError(
            f"{message} ({count} found), for example {example:.500}", count
        )


def require_unique(rows: DataFrame, key: Sequence[str], table: str) -> None:
    key_aliases = [f"key_{index}" for index in range(1, len(key) + 1)]
    duplicates = find_unique_violations(
        rows.select(*quote_identifiers(key)).toDF(*key_aliases), key_aliases
    )
    require_no_violations(duplicates, f'"{table}" is not unique on {", ".join(key)}')


@contextmanager
def keeping_unique(
    publication: Publication, table: str, key: Sequence[str]
) -> Iterator[None]:
    """Wrap a write that requires and preserves uniqueness on ``key``.

    The table is checked before the first such write, and again only after another kind of write.
    """
    if list(key) not in (
        publication.stored(table).unique_on,
        list(publication.spec(table).key),
    ):
        publication.require(
            partial(require_unique, publication.read(table), key, table)
        )
    yield
    publication.amend(table, unique_on=list(key))


def require_same_rows(expected: DataFrame, actual: DataFrame, message: str) -> None:
    """Raise unless both DataFrames contain the same multiset of rows.

    They are compared by row count and the sum of their 64-bit row hashes, which needs no shuffle.
    """
    if expected.dtypes != actual.dtypes:
        raise ConstraintError(
            f"{message}: the columns {actual.dtypes} are not {expected.dtypes}."
        )
    hash_inputs = ", ".join(
        f"{name} IS NULL, {name}" for name in quote_identifiers(expected.columns)
    )
    checksum_exprs = (
        "count(*)",
        f"sum(CAST(xxhash64({hash_inputs}) AS DECIMAL(28, 0)))",
    )
    before, after = run_concurrently(
        expected.sparkSession,
        [df.selectExpr(*checksum_exprs).first for df in (expected, actual)],
    )
    if before != after:
        raise ConstraintError(
            f"{message}: {before[0]} rows became {after[0]} with other content."
        )


def enforce_constraints(
    publication: Publication,
    table: str,
    added: DataFrame | None,
    removed: DataFrame | None = None,
) -> None:
    """Fail the publication if the preceding write violates a stored constraint.

    Only the ``added`` rows and references to the ``removed`` rows are checked. Foreign key checks
    are deferred until the publication ends, so parents and children may be written in any order.
    """
    spec = publication.spec(table)
    error_message = f'Some rows cannot be stored in "{table}"'

    def require_valid_rows() -> None:
        checked = added.withColumn(REASON_COLUMN, invalid_value_reason(added, spec))
        rejected = flag_missing_parents(checked, spec, publication).filter(
            F.isnotnull(REASON_COLUMN)
        )
        require_no_violations(
            rejected.select(REASON_COLUMN, *quote_identifiers(spec.columns)),
            error_message,
        )
        if spec.key:
            require_unique(
                get_possible_key_matches(publication.read(table), added, spec.key),
                spec.key,
                table,
            )

    def require_no_orphans(child: str, foreign_key: ForeignKey) -> None:
        deleted = filter_new_rows(
            removed, publication.read(table), [foreign_key.parent_column]
        )
        child_keys = (
            publication.read(child).select(named(foreign_key.column)).distinct()
        )
        orphans = child_keys.join(
            select_parent_keys(deleted, foreign_key), foreign_key.column, "left_semi"
        )
        require_no_violations(orphans, f'"{child}" still refers to "{table}"')

    if added is not None and publication.tables[table].rules:
        publication.require_at_end(require_valid_rows)
    for child in publication.children(table) if removed is not None else ():
        for foreign_key in publication.spec(child).references:
            if foreign_key.parent.name == table:
                publication.require_at_end(
                    partial(require_no_orphans, child, foreign_key)
                )


def find_unique_violations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate values of ``columns`` with their ``row_count``. Nulls never conflict.

    Here and below, an underscore is appended to the count column's name if it collides with one of
    the input columns.
    """
    counts = _count_by(rows.filter(all_not_null(columns)), columns)
    return counts.filter(counts[-1] > 1)


def find_primary_key_violations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return keys whose ``problem`` is ``null_key`` or ``repeated``, with their ``row_count``."""
    counts = _count_by(rows, columns)
    problem_column = make_unique_name("problem", columns)
    problem = first_matching_label(
        (~all_not_null(columns), "null_key"), (counts[-1] > 1, "repeated")
    )
    checked = counts.select(
        *quote_identifiers(columns), problem.alias(problem_column), counts[-1]
    )
    return checked.filter(F.isnotnull(problem_column))


def count_nulls(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``row_count``, ``null_count`` and ``passed`` for each required column in one scan."""
    counts = aggregate_columns(
        rows.select(*quote_identifiers(columns)),
        lambda column: {
            "row_count": F.count("*"),
            "null_count": F.count_if(F.isnull(column)),
        },
    )
    return counts.withColumn("passed", F.col("null_count") == 0)


def find_length_violations(
    rows: DataFrame, row_key: str, widths: Mapping[str, int], lists: Sequence[str] = ()
) -> DataFrame:
    """Return values that exceed their column's width. Columns in ``lists`` are checked per item."""

    def build_length_check(name: str, width: int) -> Column:
        values = split_items(name) if name in lists else F.array(named(name))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.filter(values, lambda value: rtrimmed_length(value) > width).alias(
                "bad_values"
            ),
            F.lit(width).alias("max_length"),
        )

    candidates = rows.filter(
        any_of(F.length(named(name)) > width for name, width in widths.items())
    )
    return (
        candidates.select(
            named(row_key).cast("string").alias("row_key"),
            F.inline(
                F.array(
                    *(build_length_check(name, width) for name, width in widths.items())
                )
            ),
        )
        .withColumn("bad_value", F.explode("bad_values"))
        .withColumn("value_length", rtrimmed_length("bad_value"))
        .select("column_name", "row_key", "bad_value", "value_length", "max_length")
    )


def find_cast_failures(rows: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Return strings that are ``malformed`` or ``out_of_range`` for their type, with counts."""
    problem = F.coalesce(
        *(
            F.when(
                (F.col("column_name") == name) & parse_as("cell", data_type).isNull(),
                F.when(
                    matches_type_format("cell", data_type), "out_of_range"
                ).otherwise("malformed"),
            )
            for name, data_type in types.items()
        )
    )
    failures = (
        unpivot_columns(rows.select(*quote_identifiers(types)))
        .select(
            "column_name", F.col("cell").alias("bad_value"), problem.alias("problem")
        )
        .dropna()
    )
    return _count_by(failures, failures.columns)


def find_foreign_key_violations(
    child: DataFrame, foreign_key: ForeignKey, parent: DataFrame
) -> DataFrame:
    """Return each ``missing_id`` with its ``row_count``. Aggregating first avoids a skewed join."""
    key_counts = _count_by(
        child.filter(all_not_null([foreign_key.column])), [foreign_key.column]
    )
    missing = key_counts.join(
        select_parent_keys(parent, foreign_key), foreign_key.column, "left_anti"
    )
    return missing.withColumnRenamed(foreign_key.column, "missing_id")


def select_parent_keys(parent: DataFrame, foreign_key: ForeignKey) -> DataFrame:
    """Select the referenced column of ``parent``, aliased to the foreign key column's name."""
    return parent.select(named(foreign_key.parent_column).alias(foreign_key.column))


def build_coercions(rows: DataFrame, spec: TableSpec) -> dict[str, Column]:
    """Build the expressions that parse, truncate or pad columns of ``rows`` to match ``spec``."""
    parsed = {
        field.name: parse_as(field.name, field.type)
        for field in _get_fields_to_parse(rows, spec)
    }
    resized = {
        field.name: fit_width(field.name, field.width, field.padded)
        for field in spec.fields
        if field.width is not None
    }
    return parsed | resized


def invalid_value_reason(rows: DataFrame, spec: TableSpec) -> Column:
    """Return the row-level error: ``missing_value``, ``bad_value``, ``too_long`` or null."""
    unparsable = (
        named(field.name).isNotNull() & parse_as(field.name, field.type).isNull()
        for field in _get_fields_to_parse(rows, spec)
    )
    return first_matching_label(
        (~all_not_null(spec.required_columns), "missing_value"),
        (any_of(unparsable), "bad_value"),
        (
            any_of(
                rtrimmed_length(name) > width for name, width in spec.widths.items()
            ),
            "too_long",
        ),
    )


def flag_missing_parents(
    rows: DataFrame, spec: TableSpec, snapshot: Snapshot
) -> DataFrame:
    """Set `REASON_COLUMN` to each row's first foreign key violation, unless it is already set.

    If the parent keys are too large to broadcast and the child side is at least as large, they are
    broadcast as a bitmap, provided it is small enough. Otherwise only the distinct child keys are
    checked against the parent. Usually few are missing, so the rows themselves need no shuffle.
    """
    checked = rows
    for foreign_key in spec.references:
        parent_keys = select_parent_keys(
            snapshot.read(foreign_key.parent.name), foreign_key
        )
        child_keys = rows.select(named(foreign_key.column))
        is_orphan = named(foreign_key.column).isNotNull() & ~F.col("_listed")
        if fits_broadcast(parent_keys):
            checked = flag_matches(checked, parent_keys, "_listed", keys_like=rows)
        elif (bitmap := _build_parent_bitmap(parent_keys, child_keys)) is not None:
            checked = flag_members(checked, foreign_key.column, bitmap, "_listed")
        else:
            missing = with_size_stats(
                filter_new_rows(
                    child_keys.dropna().distinct(), parent_keys, child_keys.columns
                )
            )
            checked = flag_matches(checked, missing, "_listed", keys_like=rows)
            is_orphan = F.col("_listed")
        checked = reject_where(checked, is_orphan, foreign_key.problem).drop("_listed")
    return checked.select(*quote_identifiers(rows.columns))


def with_rejection_reason(
    rows: DataFrame, spec: TableSpec, snapshot: Snapshot, are_stored: bool = False
) -> DataFrame:
    """Add `REASON_COLUMN` with the first reason a row cannot be appended, or null if it is valid.

    Values are checked first, then foreign keys, then the primary key: ``repeated_key`` rejects
    rows whose key already exists and all incoming rows that share a key. If ``are_stored`` is
    true, ``rows`` is the whole table, so its keys are only checked against each other.
    """
    checked = flag_missing_parents(
        rows.withColumn(REASON_COLUMN, invalid_value_reason(rows, spec)), spec, snapshot
    )
    if spec.key:
        keys = rows.select(*quote_identifiers(spec.key))
        if not are_stored:
            keys = keys.union(
                get_possible_key_matches(snapshot.read(spec.name), rows, spec.key)
            )
        if is_single_integer_key(keys) and not fits_broadcast(keys):
            keys = find_duplicate_id_candidates(keys)
        duplicates = with_size_stats(
            find_unique_violations(keys, spec.key).select(*quote_identifiers(spec.key))
        )
        checked = flag_matches(checked, duplicates, "_repeated", keys_like=rows)
        checked = reject_where(checked, F.col("_repeated"), "repeated_key")
    return checked.select(*quote_identifiers(rows.columns), REASON_COLUMN)


def reject_where(rows: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set `REASON_COLUMN` on rows matching ``condition``, keeping any existing reason."""
    return rows.withColumn(
        REASON_COLUMN, F.coalesce(REASON_COLUMN, F.when(condition, reason))
    )


def _build_parent_bitmap(
    parent_keys: DataFrame, child_keys: DataFrame
) -> DataFrame | None:
    """Build a bitmap of integer parent keys if the batch is large enough to justify a full scan."""
    if (
        is_single_integer_key(parent_keys)
        and is_single_integer_key(child_keys)
        and estimated_bytes(child_keys) >= estimated_bytes(parent_keys)
    ):
        return build_broadcast_bitmap(parent_keys)
    return None


def _get_fields_to_parse(rows: DataFrame, spec: TableSpec) -> list[Field]:
    string_columns = {
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    }
    return [
        f
        for f in spec.fields
        if f.name in string_columns and not isinstance(f.type, StringType)
    ]


def _count_by(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    count = F.count("*").alias(make_unique_name("row_count", columns))
    return rows.groupBy(*quote_identifiers(columns)).agg(count)
