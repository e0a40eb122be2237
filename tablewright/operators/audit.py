"""Audited writes: every affected row gets a log entry with its before and after images.

Entries come from the write itself, not from diffing table snapshots. A no-op update is therefore
logged, and a key change is a single ``UPDATE`` under the old key. The table and its log are updated
atomically in one publication.

After `enable_audit`, all writes through `tablewright.operators.writes` are logged automatically.
The maintenance writes in this module specify their own log table and timestamp, and quarantine rows
with unloggable keys instead of failing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    named,
    quote_identifier,
    quote_identifiers,
    struct_of,
)
from tablewright.functions.dates import write_timestamp
from tablewright.operators.change_log import AuditedTable, log_changes
from tablewright.operators.constraints import REASON_COLUMN, require_unique
from tablewright.operators.ordering import Timeline
from tablewright.operators.probing import filter_new_rows, get_possible_key_matches
from tablewright.operators.skew import lookup, with_size_stats
from tablewright.operators.writes import (
    preview_assignments,
    apply_column_widths,
    insert,
    quarantine_rows,
    replace_rows_where,
)
from tablewright.sources.scratch import materialize
from tablewright.sources.warehouse import Publication


def enable_audit(publication: Publication, table: AuditedTable) -> None:
    """Mark the table as audited in its metadata, so that every later write is logged."""
    df = publication.read(table.name)
    publication.require(partial(require_unique, df, [table.key], table.name))
    publication.declare(table.log_spec)
    publication.amend(table.name, audit={"key": table.key, "log": table.log})


def disable_audit(publication: Publication, table: str) -> None:
    """Stop logging the table's writes. The existing log is preserved."""
    publication.stored(table)
    publication.amend(table, audit=None)


def insert_rows(
    publication: Publication,
    table: AuditedTable,
    df: DataFrame,
    logged_at: datetime | None = None,
) -> None:
    """Append rows and log them. Omitted columns are null; a duplicate key fails the write."""
    existing = publication.read(table.name)
    aligned = existing.limit(0).unionByName(
        df.select(
            *(named(name).cast(existing.schema[name].dataType) for name in df.columns)
        ),
        allowMissingColumns=True,
    )
    inserted = materialize(
        _quarantine_unloggable_rows(
            publication, table, apply_column_widths(publication, table.name, aligned)
        )
    )
    insert(publication, table.name, inserted, logged_in=table.log)
    log_changes(publication, table, _as_inserts(inserted, existing.columns, logged_at))
    possible_duplicates = get_possible_key_matches(
        publication.read(table.name), inserted, [table.key]
    )
    require_unique(possible_duplicates, [table.key], table.name)


def update_where(
    publication: Publication,
    table: AuditedTable,
    condition: Column,
    assignments: Mapping[str, Column],
    logged_at: datetime | None = None,
) -> None:
    """Apply ``assignments`` to all rows that match ``condition``, and log each update.

    Matching rows with unloggable keys are left unchanged and recorded in the quarantine table.
    """
    matched = _quarantine_unloggable_rows(
        publication, table, publication.read(table.name).filter(condition)
    )
    changes = preview_assignments(publication, table.name, matched, assignments)
    _write_changes(publication, table, condition, changes, logged_at)
    if table.key in assignments:
        require_unique(publication.read(table.name), [table.key], table.name)


def delete_where(
    publication: Publication,
    table: AuditedTable,
    condition: Column,
    logged_at: datetime | None = None,
) -> None:
    """Delete all rows that match ``condition``, and log the before image of each.

    Matching rows with unloggable keys are left in place and recorded in the quarantine table.
    """
    matched = _quarantine_unloggable_rows(
        publication, table, publication.read(table.name).filter(condition)
    )
    changes = matched.select(
        struct_of(matched.columns).alias("before"),
        F.lit(None).cast(matched.schema).alias("after"),
    )
    _write_changes(publication, table, condition, changes, logged_at)


def normalize_keys(
    publication: Publication, table: AuditedTable, logged_at: datetime | None = None
) -> None:
    """Rewrite string keys like ``'017'`` in canonical form, and log each change under the old key.

    A non-canonical key whose numeric value collides with another row's is instead assigned the next
    sequential key above the current maximum.
    """
    df = publication.read(table.name)
    numeric_key = table.key_number
    is_noncanonical = numeric_key.cast("string") != named(table.key)
    noncanonical = df.filter(is_noncanonical).select(
        struct_of(df.columns).alias("before"),
        named(table.key).alias("row_key"),
        numeric_key.alias("log_key"),
    )
    noncanonical = materialize(
        lookup(noncanonical, _find_log_key_collisions(df, table), "log_key", "left")
    )
    max_key = F.lit(df.agg(F.max(numeric_key)).first()[0]).cast("decimal(20,0)")
    collisions = noncanonical.filter("spellings IS NOT NULL")
    renumbered = Timeline(collisions, (), ["row_key"]).number(collisions, "place")

    def build_key_changes(subset: DataFrame, new_key: Column) -> DataFrame:
        after = F.col("before").withField(
            quote_identifier(table.key), new_key.cast("string")
        )
        return subset.select("before", after.alias("after"))

    changes = build_key_changes(
        noncanonical.filter("spellings IS NULL"), F.col("log_key")
    ).union(build_key_changes(renumbered, max_key + F.col("place")))
    _write_changes(publication, table, is_noncanonical, changes, logged_at)
    require_unique(publication.read(table.name), [table.key], table.name)


def backfill(
    publication: Publication, table: AuditedTable, logged_at: datetime | None = None
) -> None:
    """Log an ``INSERT`` for each row whose numeric key has no entry. The table is not modified."""
    publication.declare(table.log_spec)
    loggable = _quarantine_unloggable_rows(
        publication, table, publication.read(table.name)
    )
    logged_keys = (
        publication.read(table.log).select(named(table.key).alias("_number")).distinct()
    )
    unlogged = filter_new_rows(
        loggable.withColumn("_number", table.key_number), logged_keys, ["_number"]
    )
    log_changes(
        publication,
        table,
        _as_inserts(materialize(unlogged), loggable.columns, logged_at),
    )


def restore_deleted(
    publication: Publication, table: AuditedTable, logged_at: datetime | None = None
) -> None:
    """Reinsert and log the before image of each missing key whose latest entry is a ``DELETE``.

    The restored rows carry ``deleted_log_id`` and ``deleted_at`` as lineage.
    """
    existing = publication.read(table.name)
    latest_entries = table.trail(publication).last_states(
        "operation_type", "before", "logged_at", "log_key"
    )
    deleted = latest_entries.filter(
        "operation_type = 'DELETE' AND before IS NOT NULL"
    ).selectExpr(
        "before.*",
        "log_id AS deleted_log_id",
        "logged_at AS deleted_at",
        "log_key AS logged_under",
    )
    restored = materialize(filter_new_rows(deleted, existing, [table.key]))
    insert(publication, table.name, restored.drop("logged_under"), logged_in=table.log)
    log_changes(publication, table, _as_inserts(restored, existing.columns, logged_at))


def find_unloggable_keys(df: DataFrame, table: AuditedTable) -> DataFrame:
    """Return each ``row_key`` that has no valid log key or shares its log key with another row."""
    keys = df.select(
        named(table.key).alias("row_key"),
        table.key_problem.alias("problem"),
        table.key_number.alias("log_key"),
    )
    checked = lookup(keys, _find_log_key_collisions(df, table), "log_key", "left")
    return checked.filter("problem IS NOT NULL OR spellings IS NOT NULL").selectExpr(
        "row_key",
        "coalesce(problem, 'shared_number') AS problem",
        "log_key",
        "spellings",
    )


def _find_log_key_collisions(df: DataFrame, table: AuditedTable) -> DataFrame:
    counts = df.groupBy(table.key_number.alias("log_key")).agg(
        F.count("*").alias("spellings")
    )
    return with_size_stats(counts.filter("log_key IS NOT NULL AND spellings > 1"))


def _quarantine_unloggable_rows(
    publication: Publication, table: AuditedTable, df: DataFrame
) -> DataFrame:
    """Record rows with unloggable keys in the quarantine table, and return the remaining rows."""
    rejected = df.filter(table.key_number.isNull()).withColumn(
        REASON_COLUMN, table.key_problem
    )
    quarantine_rows(publication, table.name, rejected)
    return df.filter(table.key_number.isNotNull())


def _as_inserts(
    df: DataFrame, columns: Sequence[str], logged_at: datetime | None
) -> DataFrame:
    extra_columns = quote_identifiers(
        name for name in df.columns if name not in columns
    )
    inserts = df.select(struct_of(columns).alias("after"), *extra_columns)
    null_image = F.lit(None).cast(inserts.schema["after"].dataType)
    return inserts.withColumns(
        {"before": null_image, "logged_at": write_timestamp(logged_at)}
    )


def _write_changes(
    publication: Publication,
    table: AuditedTable,
    condition: Column,
    changes: DataFrame,
    logged_at: datetime | None,
) -> None:
    """Replace loggable rows that match ``condition`` with their ``after`` images, and log them."""
    changes = materialize(changes)
    after_images = changes.filter("after IS NOT NULL").select("after.*")
    replace_condition = condition & table.key_number.isNotNull()
    replace_rows_where(
        publication, table.name, replace_condition, after_images, logged_in=table.log
    )
    log_changes(
        publication, table, changes.withColumn("logged_at", write_timestamp(logged_at))
    )
