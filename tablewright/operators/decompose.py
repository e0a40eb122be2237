"""Decompose a flat, all-string table into third normal form using its inferred structure.

Approximate functional dependencies lose no data: tables are linked by surrogate keys, so a
violating value gets its own row. The tables are rejoined to verify that the result is lossless.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tablewright.functions.columns import (
    quote_identifier,
    quote_identifiers,
    union_all,
    make_unique_name,
)
from tablewright.functions.text import LIST_SEPARATOR
from tablewright.operators.constraints import require_same_rows
from tablewright.operators.normalize import (
    ListColumn,
    extend_dimension,
    get_links_with_names,
    extract_dimension,
)
from tablewright.operators.skew import lookup
from tablewright.operators.structure import (
    Columns,
    ColumnSet,
    Structure,
    discover_structure,
)
from tablewright.schema import Field, TableSpec
from tablewright.session import run_concurrently
from tablewright.sources.scratch import materialize
from tablewright.sources.warehouse import Publication


@dataclass(frozen=True)
class DecomposedTable:
    """One table of a decomposition. Its surrogate ``key`` represents the ``natural_key`` columns."""

    name: str
    kind: str
    key: Columns
    natural_key: Columns = ()
    parents: tuple[DecomposedTable, ...] = ()
    key_violations: int = 0


def decompose(publication: Publication, name: str, rows: DataFrame) -> DataFrame:
    """Write ``rows`` as normalized tables prefixed with ``name``; return a summary row for each.

    * The ``entity`` has one row per distinct input row, with its count in ``row_copies``.
    * Each list column becomes a ``dimension`` of names and a ``links`` table.
    * Columns with repeated values, and all columns they determine, become a ``lookup`` table.

    ``key_violations`` counts a table's rows in excess of one per ``natural_key`` value. It is
    0 for an exact key or dependency, and the number of exceptions for an approximate one.
    """
    row_id = f"{name}_row_id"
    deduplicated = _deduplicate_with_ids(rows, row_id)
    structure = discover_structure(
        deduplicated.select(*quote_identifiers(rows.columns))
    )
    spec = TableSpec(name, (Field(row_id, LongType(), required=True),), (row_id,))
    list_columns = [
        ListColumn.of(spec, c, f"{name}_{c}", f"{name}_{c}_links")
        for c in structure.lists
    ]
    root_table = DecomposedTable(name, "entity", (row_id,), structure.key)
    scalars = deduplicated.drop(*structure.lists)
    column_lineage = {
        column: frozenset([column]) for column in (row_id, *structure.columns)
    }
    entity, *list_tables = run_concurrently(
        publication.spark,
        [
            partial(
                _decompose_and_write,
                publication,
                name,
                root_table,
                scalars,
                structure,
                column_lineage,
            ),
            *(
                partial(_write_list_tables, publication, list_column, deduplicated)
                for list_column in list_columns
            ),
        ],
    )
    rejoined = _rejoin(publication, entity)
    for list_column in list_columns:
        rejoined = rejoined.join(
            _rebuild_list_column(publication, list_column), row_id, "left"
        )
    require_same_rows(
        deduplicated,
        rejoined.select(*quote_identifiers(deduplicated.columns)),
        f'The parts of "{name}" lose data',
    )
    tables = [
        *_with_ancestors(entity),
        *(table for pair in list_tables for table in pair),
    ]
    return union_all(_describe_table(publication, table) for table in tables)


def _deduplicate_with_ids(rows: DataFrame, row_id: str) -> DataFrame:
    """Deduplicate rows and assign consecutive ids, using partition offsets to avoid a reshuffle."""
    counted = rows.groupBy(*quote_identifiers(rows.columns)).agg(
        F.count("*").alias("row_copies")
    )
    position_columns = {
        "_task": F.spark_partition_id(),
        "_arrival": F.monotonically_increasing_id(),
    }
    indexed = materialize(counted.withColumns(position_columns))
    partition_stats = indexed.groupBy("_task").agg(F.count("*"), F.max("_arrival"))
    offsets, total = {0: 0}, 0
    for partition_id, count, max_id in sorted(partition_stats.collect()):
        total += count
        offsets[partition_id] = total - max_id
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L" for partition_id in range(max(offsets) + 1)
    )
    id_expr = F.expr(f"_arrival + array({offsets_sql})[_task]").alias(row_id)
    return indexed.select(id_expr, *quote_identifiers(counted.columns))


def _decompose_and_write(
    publication: Publication,
    prefix: str,
    part: DecomposedTable,
    rows: DataFrame,
    structure: Structure,
    stands_for: Mapping[str, ColumnSet],
) -> DecomposedTable:
    """Extract partial and transitive dependencies into lookup tables, then write the table.

    Well-supported dependencies are extracted first, largest closure first. Any exact dependency
    that still violates third normal form follows, regardless of how few rows support it.
    ``stands_for`` maps each column to the source columns it represents.
    """
    parents = {table.key[0]: table for table in part.parents}
    column_lineage = dict(stands_for)

    def extract_lookup_table(
        rows: DataFrame, determinant: Columns, moved_columns: list[str]
    ) -> DataFrame:
        source_columns = frozenset().union(
            *(column_lineage[column] for column in determinant)
        )
        natural_key = tuple(
            column for column in structure.columns if column in source_columns
        )
        existing_names = [part.name, *publication.written_tables()]
        name = make_unique_name("_".join([prefix, *natural_key]), existing_names)
        inherited_parents = tuple(
            parents.pop(column) for column in moved_columns if column in parents
        )
        parent = DecomposedTable(
            name, "lookup", (f"{name}_id",), natural_key, inherited_parents
        )
        parent_rows, rows = extract_dimension(rows, moved_columns, *parent.key)
        parent_lineage = {
            column: column_lineage.pop(column) for column in moved_columns
        }
        column_lineage[f"{name}_id"] = frozenset().union(*parent_lineage.values())
        parents[f"{name}_id"] = _decompose_and_write(
            publication, prefix, parent, parent_rows, structure, parent_lineage
        )
        return rows

    key_violations = _count_key_violations(
        rows, part.natural_key, column_lineage, structure
    )
    closures = {
        lhs: _attribute_closure(lhs, structure.dependencies)
        for lhs in structure.dependencies
    }
    for determinant, closure in sorted(
        closures.items(), key=lambda entry: -len(entry[1])
    ):
        moved_columns = [column for column in column_lineage if column in closure]
        is_alternate_key = bool(part.natural_key) and closure >= set(part.natural_key)
        if (
            set(column_lineage) > set(moved_columns) > set(determinant)
            and not is_alternate_key
        ):
            rows = extract_lookup_table(rows, determinant, moved_columns)
    while violation := structure.violation(column_lineage):
        rows = extract_lookup_table(materialize(rows), *violation)
    publication.replace(part.name, rows)
    return replace(part, parents=tuple(parents.values()), key_violations=key_violations)


def _count_key_violations(
    rows: DataFrame,
    key: Columns,
    column_lineage: Mapping[str, ColumnSet],
    structure: Structure,
) -> int:
    if key and structure.decides(key, frozenset().union(*column_lineage.values())):
        return 0
    key_columns = quote_identifiers(
        name for name, sources in column_lineage.items() if sources <= set(key)
    )
    duplicate_counts = rows.groupBy(*key_columns).agg(
        (F.count("*") - 1).alias("_surplus")
    )
    return duplicate_counts.agg(F.sum("_surplus")).first()[0] or 0


def _attribute_closure(
    columns: Sequence[str], dependencies: Mapping[Columns, set[str]]
) -> set[str]:
    """Return ``columns`` and every column they determine, directly or transitively."""
    closure = set(columns)
    expanded = closure.union(
        *(rhs for lhs, rhs in dependencies.items() if closure >= set(lhs))
    )
    return (
        closure
        if expanded == closure
        else _attribute_closure(list(expanded), dependencies)
    )


def _write_list_tables(
    publication: Publication, listed: ListColumn, rows: DataFrame
) -> list[DecomposedTable]:
    """Write a list column's dimension and link tables, preserving item order and padding."""
    extend_dimension(publication, listed, rows)
    key = quote_identifier(listed.key)
    items = rows.selectExpr(
        key,
        f"posexplode(split({quote_identifier(listed.column)}, ',')) AS (index, item)",
    ).selectExpr(
        key,
        "index + 1 AS item_no",
        "trim(item) AS name",
        "length(item) - length(ltrim(item)) AS spaces_before",
        "length(ltrim(item)) - length(trim(item)) AS spaces_after",
    )
    links = lookup(items, publication.read(listed.dimension.name), "name").drop("name")
    publication.replace(listed.links.name, links)
    entity = DecomposedTable(
        listed.links.references[0].parent.name, "entity", (listed.key,)
    )
    dimension = DecomposedTable(
        listed.dimension.name, "dimension", (listed.id_column,), ("name",)
    )
    return [
        dimension,
        DecomposedTable(
            listed.links.name, "links", (listed.key, "item_no"), (), (entity, dimension)
        ),
    ]


def _rejoin(publication: Publication, part: DecomposedTable) -> DataFrame:
    rows = stored = publication.read(part.name)
    for parent in part.parents:
        rows = lookup(rows, _rejoin(publication, parent), parent.key, keys_like=stored)
    return rows


def _rebuild_list_column(publication: Publication, listed: ListColumn) -> DataFrame:
    item_sql = "concat(space(spaces_before), name, space(spaces_after))"
    list_expr = F.expr(
        f"array_join(sort_array(collect_list(struct(item_no, {item_sql} AS item))).item, ',')"
    )
    links = get_links_with_names(publication, listed)
    return links.groupBy(quote_identifier(listed.key)).agg(
        list_expr.alias(listed.column)
    )


def _with_ancestors(part: DecomposedTable) -> Sequence[DecomposedTable]:
    return [
        part,
        *(ancestor for parent in part.parents for ancestor in _with_ancestors(parent)),
    ]


def _describe_table(publication: Publication, part: DecomposedTable) -> DataFrame:
    rows = publication.read(part.name)
    metadata = {
        "table_name": part.name,
        "kind": part.kind,
        "key_columns": LIST_SEPARATOR.join(part.key),
        "natural_key": LIST_SEPARATOR.join(part.natural_key) or None,
        "column_names": LIST_SEPARATOR.join(rows.columns),
        "refers_to": LIST_SEPARATOR.join(parent.name for parent in part.parents)
        or None,
    }
    metadata_columns = [
        F.lit(value).cast("string").alias(name) for name, value in metadata.items()
    ]
    violations = F.lit(part.key_violations).cast("long").alias("key_violations")
    return rows.agg(F.count("*").alias("row_count")).select(
        *metadata_columns, "row_count", violations
    )
