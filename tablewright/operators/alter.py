"""Add constraints to a stored table, so that later writes enforce them automatically."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.errors import ConstraintError
from tablewright.functions.columns import quote_identifiers
from tablewright.operators.constraints import (
    REASON_COLUMN,
    require_no_violations,
    with_rejection_reason,
)
from tablewright.operators.writes import quarantine_table_name, replace_rows
from tablewright.schema import TableSpec
from tablewright.sources.scratch import materialize_with_metrics
from tablewright.sources.warehouse import Publication, Snapshot


def add_constraints(
    publication: Publication, spec: TableSpec, quarantine: bool = False
) -> int:
    """Validate existing rows against ``spec``, then save its constraints in the table metadata.

    Any violation fails the publication. With ``quarantine``, violating rows are instead moved to
    the quarantine table with their rejection reason, and their count is returned. A missing table
    is created. Existing constraints are preserved, and a table can have only one key. A column
    referenced by a foreign key becomes the key of the parent table.
    """
    publication.declare(spec)
    current_spec = publication.spec(spec.name)
    if unknown_columns := set(spec.columns) - set(current_spec.columns):
        raise ConstraintError(f'"{spec.name}" has no column {min(unknown_columns)}.')
    if spec.key and current_spec.key not in ((), spec.key):
        raise ConstraintError(
            f'"{spec.name}" already has the key {", ".join(current_spec.key)}.'
        )
    target_spec = current_spec.with_rules(spec.rules())
    num_quarantined = 0
    if target_spec == current_spec:
        return num_quarantined
    for parent in (reference.parent for reference in spec.references):
        if parent.name != spec.name and publication.spec(parent.name).key != parent.key:
            add_constraints(
                publication, TableSpec.of_text(parent.name, parent.key, parent.key)
            )
    violations = find_violations(publication, target_spec)
    if quarantine:
        num_quarantined = _move_to_quarantine(publication, target_spec, violations)
    else:
        require_no_violations(
            violations, f'Some rows of "{spec.name}" break the constraints'
        )
    publication.amend(spec.name, rules=target_spec.rules())
    return num_quarantined


def drop_constraints(publication: Publication, table: str) -> None:
    publication.stored(table)
    publication.amend(table, rules=None)


def find_violations(snapshot: Snapshot, spec: TableSpec) -> DataFrame:
    """Return the stored rows that violate ``spec``, with the first violation in `REASON_COLUMN`."""
    checked = with_rejection_reason(
        snapshot.read(spec.name), spec, snapshot, are_stored=True
    )
    return checked.filter(F.isnotnull(REASON_COLUMN)).select(
        REASON_COLUMN, *quote_identifiers(checked.columns[:-1])
    )


def _move_to_quarantine(
    publication: Publication, spec: TableSpec, violations: DataFrame
) -> int:
    violations, count = materialize_with_metrics(violations, F.count("*"))
    publication.append(
        quarantine_table_name(spec.name),
        violations.select(*quote_identifiers(spec.columns), REASON_COLUMN),
    )
    if count:
        key_first_columns = dict.fromkeys([*spec.key, *spec.columns])
        replace_rows(
            publication,
            spec.name,
            violations.select(*quote_identifiers(key_first_columns)).distinct(),
        )
    return count
