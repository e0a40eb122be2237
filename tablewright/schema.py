"""Table specifications: columns, length limits, defaults, unique keys and foreign keys.

Parquet enforces none of these, so they are declared here and validated by Spark jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tablewright.errors import ConstraintError


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``width`` is the maximum length in characters, and ``padded`` pads shorter strings with spaces.
    ``default`` builds the value for appends that omit the column, e.g. ``F.localtimestamp``.
    """

    name: str
    type: DataType = StringType()
    required: bool = False
    width: int | None = None
    padded: bool = False
    default: Callable[[], Column] | None = None


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from ``column`` to the single-column key of ``parent``.

    ``problem`` is the rejection reason for orphan rows. With ``cascade``, deleting a parent row
    deletes its child rows; without it, child rows block the delete.
    """

    column: str
    parent: TableSpec
    problem: str = "no_parent"
    cascade: bool = False

    @property
    def parent_column(self) -> str:
        (column,) = self.parent.key
        return column


@dataclass(frozen=True)
class TableSpec:
    """A table's name, columns and constraints.

    ``key`` is a unique key. Rows with a null key column never conflict, so a primary key also
    needs its fields to be marked as required.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    references: tuple[ForeignKey, ...] = ()

    def __post_init__(self) -> None:
        for column in (*self.key, *(fk.column for fk in self.references)):
            if column not in self.columns:
                raise ConstraintError(f'"{self.name}" has no column {column}.')

    @classmethod
    def of_text(
        cls, name: str, columns: Sequence[str], key: Sequence[str] = ()
    ) -> TableSpec:
        """Create a spec whose columns are all unconstrained strings."""
        return cls(name, tuple(Field(column) for column in columns), tuple(key))

    @classmethod
    def like(cls, name: str, schema: StructType, key: Sequence[str] = ()) -> TableSpec:
        """Create a spec with the column order and types of an existing schema."""
        return cls(
            name,
            tuple(Field(field.name, field.dataType) for field in schema),
            tuple(key),
        )

    def with_layout(self, schema: StructType) -> TableSpec:
        """Return a copy with the same constraints and the column order and types of ``schema``."""
        declared = {field.name: field for field in self.fields}
        fields = (
            replace(declared.get(f.name, Field(f.name)), type=f.dataType)
            for f in schema
        )
        return replace(self, fields=tuple(fields))

    def rules(self) -> dict[str, Any]:
        """Serialize the constraints to the dict that is stored with the table."""
        return {
            "key": list(self.key),
            "required": self.required_columns,
            "widths": self.widths,
            "padded": [field.name for field in self.fields if field.padded],
            "references": [
                {
                    **vars(fk),
                    "parent": fk.parent.name,
                    "parent_column": fk.parent_column,
                }
                for fk in self.references
            ],
        }

    def with_rules(self, rules: Mapping[str, Any] | None) -> TableSpec:
        """Return this spec merged with the stored `rules`. This spec's key takes precedence."""
        if not rules:
            return self

        def merge_constraints(field: Field) -> Field:
            widths = {field.width, rules["widths"].get(field.name)} - {None}
            return replace(
                field,
                required=field.required or field.name in rules["required"],
                width=min(widths, default=None),
                padded=field.padded or field.name in rules["padded"],
            )

        foreign_keys = {(fk.column, fk.parent.name): fk for fk in self.references}
        for entry in rules["references"]:
            key = [entry["parent_column"]]
            parent = TableSpec.of_text(entry["parent"], key, key)
            stored_fk = ForeignKey(
                entry["column"], parent, entry["problem"], entry["cascade"]
            )
            foreign_keys.setdefault((stored_fk.column, parent.name), stored_fk)
        fields = tuple(map(merge_constraints, self.fields))
        key = self.key or tuple(rules["key"])
        return TableSpec(self.name, fields, key, tuple(foreign_keys.values()))

    def renamed(self, column_mapping: Mapping[str, str]) -> TableSpec:
        """Return a copy with every column renamed according to ``column_mapping``."""
        return TableSpec(
            self.name,
            tuple(
                replace(field, name=column_mapping[field.name]) for field in self.fields
            ),
            tuple(column_mapping[column] for column in self.key),
            tuple(
                replace(fk, column=column_mapping[fk.column]) for fk in self.references
            ),
        )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def widths(self) -> dict[str, int]:
        return {
            field.name: field.width for field in self.fields if field.width is not None
        }

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )
