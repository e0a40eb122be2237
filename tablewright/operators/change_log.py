"""The audit log of a table, and how the rows that a write affected become its entries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, TimestampNTZType

from tablewright.errors import ConstraintError
from tablewright.functions.casts import to_bigint
from tablewright.functions.columns import (
    first_matching_label,
    named,
    struct_of,
    union_all,
)
from tablewright.functions.dates import write_timestamp
from tablewright.functions.images import to_row_image
from tablewright.operators.history import AuditTrail
from tablewright.operators.ordering import Timeline
from tablewright.operators.probing import highest_id
from tablewright.schema import Field, TableSpec
from tablewright.sources.scratch import materialize_with_metrics
from tablewright.sources.warehouse import Publication, Snapshot


@dataclass(frozen=True)
class AuditedTable:
    """The table ``name``, unique on ``key``, whose writes are recorded in the table ``log``.

    The log holds the key as a 64-bit integer, and as lineage its exact text in ``row_key``.
    """

    name: str
    key: str
    log: str

    @property
    def log_spec(self) -> TableSpec:
        fields = (
            Field("log_id", LongType(), required=True),
            Field(self.key, LongType(), required=True),
            Field("operation_type"),
            Field("old_data"),
            Field("new_data"),
            Field("logged_at", TimestampNTZType()),
        )
        return TableSpec(self.log, fields, key=("log_id",))

    @property
    def key_number(self) -> Column:
        """The key as the log stores it, or null if the log cannot take it."""
        return to_bigint(named(self.key).cast("string"))

    @property
    def key_problem(self) -> Column:
        """``null_key`` or ``not_integer`` for a row that cannot be logged, else null."""
        return first_matching_label(
            (named(self.key).isNull(), "null_key"),
            (self.key_number.isNull(), "not_integer"),
        )

    def trail(self, tables: Snapshot) -> AuditTrail:
        return AuditTrail(
            tables.read(self.log), tables.read(self.name).schema, self.key
        )


def log_changes(
    publication: Publication,
    table: AuditedTable,
    changes: DataFrame,
    order: Sequence[str] = (),
    row_count: int | None = None,
) -> None:
    """Log each row of ``changes``: the structs ``before`` and ``after``, and ``logged_at``.

    Log ids rise with ``order``, then with the key. A column ``logged_under`` supplies the number
    for keys that are none. ``changes`` is read several times, so pass it stored.
    """
    before, after = F.col("before"), F.col("after")
    # Taken from each side on its own, the key can be read without the other fields.
    row_key = F.when(before.isNull(), after[table.key]).otherwise(before[table.key])
    keyed = changes.withColumn("row_key", row_key.cast("string"))
    number = to_bigint("row_key")
    if "logged_under" in changes.columns:
        number = F.coalesce(number, "logged_under")
    operation = (
        F.when(before.isNull(), "INSERT")
        .when(after.isNull(), "DELETE")
        .otherwise("UPDATE")
    )
    entries = keyed.select(
        number.alias(table.key),
        operation.alias("operation_type"),
        to_row_image(before).alias("old_data"),
        to_row_image(after).alias("new_data"),
        *dict.fromkeys(["logged_at", "row_key", *order]),
    )
    publication.declare(table.log_spec)
    last = highest_id(publication, table.log, "log_id")
    timeline = Timeline(entries, (), [*order, "row_key"], row_count)
    numbered = timeline.number(entries, "log_id", after=last)
    publication.append(table.log, numbered, last + timeline.row_count, vetted=True)


def get_audit_config(tables: Snapshot, table: str) -> AuditedTable | None:
    """The auditing that is switched on for a table, if any."""
    setting = tables.tables[table].audit if tables.has(table) else None
    return AuditedTable(table, **setting) if setting else None


def pair_changes_by_key(
    key: str, columns: Sequence[str], removed: DataFrame | None, added: DataFrame | None
) -> DataFrame:
    """A write as changes: a removed row and an added one with the same key are one update."""
    sides = [
        rows.select(named(key).alias("row_key"), struct_of(columns).alias(side))
        for side, rows in (("before", removed), ("after", added))
        if rows is not None
    ]
    if len(sides) == 2:
        return sides[0].join(sides[1], "row_key", "full").drop("row_key")
    (only,) = sides
    neither = only.limit(0).select(only[1].alias("before"), only[1].alias("after"))
    return union_all([neither, only.drop("row_key")])


def log_write(
    publication: Publication, table: AuditedTable, changes: DataFrame
) -> None:
    """Log one write's ``changes`` under one time. A key that the log cannot take fails it."""
    row = F.coalesce("after", "before")
    keys = [F.coalesce("before", "after")[table.key], row[table.key]]
    unloggable = F.exists(
        F.array(*keys), lambda key: to_bigint(key.cast("string")).isNull()
    )
    stored, count, example = materialize_with_metrics(
        changes, F.count("*"), F.min(F.when(unloggable, to_row_image(row)))
    )
    if example:
        raise ConstraintError(
            f'"{table.log}" needs integer keys (unloggable_key): {example:.500}'
        )
    log_changes(
        publication,
        table,
        stored.withColumn("logged_at", write_timestamp()),
        row_count=count,
    )
