"""Inserts, upserts, updates and deletes on published tables.

Each function stages its changes in a `Publication`, so several writes can be committed together.
Every write enforces the table's stored constraints and is logged if the table is audited.
Columns that are not in the table's schema are stored with the written rows as lineage.

To avoid repeating work, callers pass ``checked`` if the rows are already validated against the
stored constraints, or ``logged_in`` with the name of the change log they write to themselves.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.errors import ConstraintError
from tablewright.functions.columns import (
    all_not_null,
    named,
    quote_identifiers,
    struct_of,
    union_all,
)
from tablewright.functions.images import to_row_image
from tablewright.operators.change_log import (
    get_audit_config,
    log_write,
    pair_changes_by_key,
)
from tablewright.operators.constraints import (
    REASON_COLUMN,
    enforce_constraints,
    require_no_violations,
    build_coercions,
    invalid_value_reason,
    flag_missing_parents,
    with_rejection_reason,
)
from tablewright.operators.layout import RowSelector, rewrite
from tablewright.operators.ordering import Timeline, first_per_key
from tablewright.operators.probing import (
    filter_new_rows,
    highest_id,
    get_possible_key_matches,
    filter_to_batch_range,
)
from tablewright.operators.screening import anti_join
from tablewright.operators.skew import lookup
from tablewright.schema import TableSpec
from tablewright.sources.scratch import materialize
from tablewright.sources.warehouse import Publication, Snapshot


def quarantine_table_name(table: str) -> str:
    """Return the name of the table that stores rows rejected from ``table``, with the reasons."""
    return f"{table}_quarantine"


def insert(
    publication: Publication,
    table: str,
    df: DataFrame,
    checked: bool = False,
    logged_in: str | None = None,
) -> None:
    """Append rows, creating the table if it does not exist."""
    path = publication.append(
        table, apply_column_widths(publication, table, df), vetted=True
    )
    if _has_rules_or_audit(publication, table):
        _validate_and_audit(
            publication,
            table,
            publication.read_files(table, [path]),
            None,
            checked,
            logged_in,
        )


def upsert(
    publication: Publication,
    table: str,
    key: Sequence[str],
    df: DataFrame,
    checked: bool = False,
) -> None:
    """Overwrite the rows whose key is in ``df``, even with null values, and insert the rest.

    ``df`` must be unique on the key. A key containing a null never matches and is always inserted.
    """
    replace_rows(publication, table, _non_null_keys(df, key), df, checked)


def update(
    publication: Publication, table: str, key: Sequence[str], df: DataFrame
) -> None:
    """Overwrite matching rows like `upsert`, but ignore rows whose key is not in the table."""
    matched_df = df.join(
        get_possible_key_matches(publication.read(table), df, key),
        list(key),
        "left_semi",
    )
    upsert(publication, table, key, materialize(matched_df))


def delete(publication: Publication, table: str, keys_df: DataFrame) -> None:
    """Delete the rows that match ``keys_df``. A key containing a null never matches.

    Fails if another table still references them; use `deletes.delete_cascading` to cascade.
    """
    replace_rows(publication, table, _non_null_keys(keys_df, keys_df.columns))


def update_where(
    publication: Publication,
    table: str,
    condition: Column,
    assignments: Mapping[str, Column],
) -> None:
    """Set columns in all rows matching ``condition``. A key change is logged as a single update."""
    matched_df = publication.read(table).filter(condition)
    audit_config = get_audit_config(publication, table)
    changes_df = materialize(
        preview_assignments(publication, table, matched_df, assignments)
    )
    replace_rows_where(
        publication,
        table,
        condition,
        changes_df.select("after.*"),
        audit_config and audit_config.log,
    )
    if audit_config:
        log_write(publication, audit_config, changes_df)


def delete_where(publication: Publication, table: str, condition: Column) -> None:
    """Delete all rows matching ``condition``."""
    replace_rows_where(publication, table, condition)


def replace_rows(
    publication: Publication,
    table: str,
    keys_df: DataFrame,
    df: DataFrame | None = None,
    checked: bool = False,
    logged_in: str | None = None,
) -> None:
    """Delete the rows that match ``keys_df`` on its columns (null-safe) and insert ``df``.

    Both inputs are read several times, so materialize them first. A large table is clustered by
    the first key column.
    """
    key_struct = struct_of(keys_df.columns).alias("_swapped_key")
    delete_keys_df = keys_df.select(key_struct)

    def select_rows(target_df: DataFrame, to_delete: bool) -> DataFrame:
        target_df = (
            filter_to_batch_range(target_df, keys_df, keys_df.columns[0])
            if to_delete
            else target_df
        )
        keyed_df = target_df.select("*", key_struct)
        if to_delete:
            return lookup(keyed_df, delete_keys_df, "_swapped_key", "left_semi").drop(
                "_swapped_key"
            )
        return anti_join(
            keyed_df, delete_keys_df, partial(lookup, keys_like=keyed_df)
        ).drop("_swapped_key")

    _apply_replacement(publication, table, select_rows, df, keys_df, checked, logged_in)


def replace_rows_where(
    publication: Publication,
    table: str,
    condition: Column,
    df: DataFrame | None = None,
    logged_in: str | None = None,
) -> None:
    """Delete the rows where ``condition`` is true and insert ``df``, without a join."""

    def select_rows(target_df: DataFrame, to_delete: bool) -> DataFrame:
        return target_df.filter(condition if to_delete else ~condition.eqNullSafe(True))

    _apply_replacement(publication, table, select_rows, df, None, False, logged_in)


def insert_if_absent(
    publication: Publication,
    table: str,
    key: Sequence[str],
    df: DataFrame,
    order_by: Sequence[str],
) -> None:
    """Append the first row by ``order_by`` for each key that is not already in the table.

    A key containing a null never conflicts.
    """
    deduplicated_df = first_per_key(df.filter(all_not_null(key)), key, order_by)
    new_df = filter_new_rows(deduplicated_df, publication.read(table), key)
    insert(publication, table, new_df.unionByName(df.filter(~all_not_null(key))))


def append_numbered(
    publication: Publication,
    table: str,
    id_column: str,
    df: DataFrame,
    order_by: Sequence[str],
    child_table: str | None = None,
    checked: bool = False,
) -> None:
    """Append rows with consecutive ids in ``order_by`` order, starting after the highest id.

    The ids don't depend on the input partitioning. ``df`` is read several times. Ids that
    ``child_table`` already references are skipped, so its orphans don't match unrelated new rows.
    """
    max_id = highest_id(publication, table, id_column)
    if (
        child_table in publication.tables
        and publication.stored(table).highest_id is None
    ):
        max_id = max(max_id, highest_id(publication, child_table, id_column))
    timeline = Timeline(df, (), order_by)
    insert(publication, table, timeline.number(df, id_column, after=max_id), checked)
    publication.amend(table, highest_id=max_id + timeline.row_count)


def append_or_quarantine(
    publication: Publication, table: str, validated_df: DataFrame, checked: bool = False
) -> None:
    """Append rows with a null `REASON_COLUMN` and quarantine the rest, in a single pass."""
    flagged_df = validated_df.withColumn("_accepted", F.isnull(REASON_COLUMN))
    paths = publication.write_groups(table, flagged_df, "_accepted")
    accepted_paths, rejected_paths = (
        [paths[flag]] if flag in paths else [] for flag in ("true", "false")
    )
    publication.append_files(
        table, accepted_paths, validated_df.drop(REASON_COLUMN).schema, vetted=True
    )
    publication.append_files(
        quarantine_table_name(table), rejected_paths, validated_df.schema
    )
    if _has_rules_or_audit(publication, table):
        _validate_and_audit(
            publication,
            table,
            publication.read_files(table, accepted_paths),
            None,
            checked,
            None,
        )


def quarantine_rows(
    publication: Publication, table: str, rejected_df: DataFrame
) -> None:
    """Append rows to the quarantine table, skipping those quarantined by an earlier run."""
    publication.append(
        quarantine_table_name(table),
        exclude_quarantined(publication, table, rejected_df),
    )


def exclude_quarantined(tables: Snapshot, table: str, df: DataFrame) -> DataFrame:
    """Filter out rows that are already quarantined with the same `REASON_COLUMN` value."""
    if not tables.has(quarantine_table_name(table)):
        return df
    row_struct = struct_of(df.columns).alias("_refused_row")
    quarantined_df = union_all(
        [tables.read(quarantine_table_name(table), lineage=True), df.limit(0)]
    )
    new_df = lookup(
        df.select("*", row_struct),
        quarantined_df.select(row_struct).distinct(),
        "_refused_row",
        "left_anti",
    )
    return new_df.drop("_refused_row")


def apply_column_widths(tables: Snapshot, table: str, df: DataFrame) -> DataFrame:
    """Truncate or pad string columns to the table's declared widths."""
    if not tables.has(table) or not tables.tables[table].rules:
        return df
    spec = tables.spec(table)
    sized_fields = tuple(
        f for f in spec.fields if f.width is not None and f.name in df.columns
    )
    return df.withColumns(build_coercions(df, TableSpec(table, sized_fields)))


def preview_assignments(
    tables: Snapshot, table: str, df: DataFrame, assignments: Mapping[str, Column]
) -> DataFrame:
    """Return ``before`` and ``after`` structs showing the assignments' effect on each row."""
    values = {
        name: value.cast(df.schema[name].dataType)
        for name, value in assignments.items()
    }
    row_struct = struct_of(df.columns)
    updated_df = apply_column_widths(
        tables, table, df.withColumns({"_before": row_struct, **values})
    )
    return updated_df.select(
        F.col("_before").alias("before"), row_struct.alias("after")
    )


def require_none_quarantined(publication: Publication, table: str) -> None:
    """Fail the publication if it has quarantined any rows for the table."""
    rejected_df = publication.added(quarantine_table_name(table))
    violations_df = rejected_df.select(
        REASON_COLUMN, *quote_identifiers(rejected_df.drop(REASON_COLUMN).columns)
    )
    require_no_violations(violations_df, f'Some rows cannot be stored in "{table}"')


def append_checked(
    publication: Publication, spec: TableSpec, df: DataFrame, strict: bool = False
) -> None:
    """Append typed rows with their existing keys, enforcing all constraints of ``spec``.

    Rejected rows are quarantined; with ``strict``, any rejected row fails the publication.
    """
    publication.declare(spec)
    spec = spec.with_rules(publication.tables[spec.name].rules)
    validated_df = with_rejection_reason(df, spec, publication).withColumns(
        build_coercions(df, spec)
    )
    append_or_quarantine(
        publication, spec.name, validated_df, covers_rules(publication, spec)
    )
    if strict:
        require_none_quarantined(publication, spec.name)


def covers_rules(tables: Snapshot, spec: TableSpec) -> bool:
    """Return whether rows satisfying ``spec`` plus the stored rules need no further validation."""
    return tables.spec(spec.name).key in ((), spec.key)


def append_with_defaults(
    publication: Publication,
    spec: TableSpec,
    df: DataFrame,
    order_by: Sequence[str] = (),
) -> None:
    """Append rows with a subset of columns, typed or as strings, generating the single-column key.

    A missing column gets its default, or null if it has none; explicit nulls are preserved.
    Rejected rows are quarantined with an image of the input row in ``offered_row``. Ids are
    assigned in ``order_by`` order.
    """
    (id_column,) = spec.key
    if id_column in df.columns:
        raise ConstraintError(
            f"{id_column} is generated; use append_checked to supply it."
        )
    publication.declare(spec)
    spec = spec.with_rules(publication.tables[spec.name].rules)
    input_spec = replace(
        spec, fields=tuple(f for f in spec.fields if f.name != id_column), key=()
    )
    with_defaults_df = df.withColumns(
        {
            field.name: (field.default() if field.default else F.lit(None)).cast(
                field.type
            )
            for field in input_spec.fields
            if field.name not in df.columns
        }
    )
    typed_df = with_defaults_df.withColumns(
        {
            **build_coercions(with_defaults_df, input_spec),
            REASON_COLUMN: invalid_value_reason(with_defaults_df, input_spec),
            "offered_row": struct_of(df.columns),
        }
    )
    validated_df = materialize(
        flag_missing_parents(typed_df, input_spec, publication).withColumns(
            {
                "offered_row": F.when(
                    F.isnotnull(REASON_COLUMN), to_row_image("offered_row")
                ),
                "append_order": F.monotonically_increasing_id(),
            }
        )
    )
    rejected_df = validated_df.filter(F.isnotnull(REASON_COLUMN)).drop("append_order")
    publication.append(quarantine_table_name(spec.name), rejected_df)
    accepted_df = validated_df.filter(F.isnull(REASON_COLUMN)).drop(
        "offered_row", REASON_COLUMN
    )
    order_by = [*order_by, "append_order"]
    rules_covered = covers_rules(publication, spec)
    append_numbered(
        publication, spec.name, id_column, accepted_df, order_by, checked=rules_covered
    )


def preview_upsert(
    target_df: DataFrame, source_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the outcome an upsert would have for each source row, without writing.

    Adds ``outcome`` (``insert``, ``update`` or ``unchanged``), the array ``changed_columns`` and
    ``erased``, the number of values that would be overwritten by null.
    """
    existing_df = target_df.filter(all_not_null(key)).select(
        *quote_identifiers(key), struct_of(target_df.columns).alias("_stored")
    )
    column_pairs = [
        (name, F.col("_stored")[name], named(name)) for name in target_df.columns
    ]
    is_new = F.isnull("_stored")
    changed_columns = [
        F.when(~is_new & ~old.eqNullSafe(new), name) for name, old, new in column_pairs
    ]
    nulled_columns = [
        F.when(F.isnotnull(old) & F.isnull(new), name)
        for name, old, new in column_pairs
    ]
    diff_df = source_df.join(existing_df, list(key), "left").withColumns(
        {
            "changed_columns": F.array_compact(F.array(*changed_columns)),
            "erased": F.array_size(F.array_compact(F.array(*nulled_columns))),
        }
    )
    outcome = F.when(is_new, "insert").when(
        F.array_size("changed_columns") > 0, "update"
    )
    return diff_df.withColumn("outcome", outcome.otherwise("unchanged")).drop("_stored")


def _non_null_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.filter(all_not_null(key)).select(*quote_identifiers(key))


def _has_rules_or_audit(tables: Snapshot, table: str) -> bool:
    return bool(tables.tables[table].rules or tables.tables[table].audit)


def _apply_replacement(
    publication: Publication,
    table: str,
    select_rows: RowSelector,
    df: DataFrame | None,
    keys_df: DataFrame | None,
    checked: bool,
    logged_in: str | None,
) -> None:
    df = df if df is None else apply_column_widths(publication, table, df)
    affected_df = rewrite(publication, table, select_rows, df, keys_df)
    if _has_rules_or_audit(publication, table) or publication.children(table):
        aligned_df = df if df is None else union_all([affected_df.limit(0), df])
        _validate_and_audit(
            publication,
            table,
            aligned_df,
            select_rows(affected_df, True),
            checked,
            logged_in,
        )


def _validate_and_audit(
    publication: Publication,
    table: str,
    added: DataFrame | None,
    removed: DataFrame | None,
    checked: bool,
    logged_in: str | None,
) -> None:
    """Validate a write against the stored constraints, and log it if the table is audited."""
    enforce_constraints(publication, table, None if checked else added, removed)
    audit_config = get_audit_config(publication, table)
    if audit_config and audit_config.log != logged_in:
        columns = publication.tables[table].columns
        log_write(
            publication,
            audit_config,
            pair_changes_by_key(audit_config.key, columns, removed, added),
        )
