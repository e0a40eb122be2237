"""Deletes that enforce foreign keys with cascade or restrict semantics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import any_of, named, quote_identifiers, union_all
from tablewright.operators.constraints import select_parent_keys, require_no_violations
from tablewright.operators.skew import flag_matches
from tablewright.operators.writes import replace_rows
from tablewright.schema import TableSpec
from tablewright.session import run_concurrently
from tablewright.sources.scratch import materialize
from tablewright.sources.warehouse import Publication, Snapshot


def with_blocking_row_count(
    snapshot: Snapshot, model: Sequence[TableSpec], parent: TableSpec, df: DataFrame
) -> DataFrame:
    """Add ``blocking_rows``, the number of non-cascading references to each ``parent`` row."""
    (key,) = parent.key
    child_key_dfs = [
        snapshot.read(child.name).select(named(reference.column).alias(key))
        for child in model
        for reference in child.references
        if reference.parent.name == parent.name and not reference.cascade
    ]
    referenced_keys = union_all([df.select(named(key)).limit(0), *child_key_dfs])
    counts = referenced_keys.groupBy(named(key)).agg(
        F.count("*").alias("blocking_rows")
    )
    return df.join(counts, key, "left").fillna({"blocking_rows": 0})


def delete_cascading(
    publication: Publication, table: str, keys: DataFrame
) -> dict[str, DataFrame]:
    """Run `delete_rows` on one table, using the foreign keys stored in the table metadata."""
    other_tables = [
        name
        for name, stored in publication.tables.items()
        if stored.rules and name != table
    ]
    model = [
        replace(spec, key=spec.key or tuple(spec.columns))
        for spec in map(publication.spec, other_tables)
    ]
    target_spec = replace(publication.spec(table), key=tuple(keys.columns))
    return delete_rows(publication, [target_spec, *model], {table: keys})


def delete_rows(
    publication: Publication,
    model: Sequence[TableSpec],
    keys_by_table: Mapping[str, DataFrame],
) -> dict[str, DataFrame]:
    """Delete the rows matching ``keys_by_table`` and cascade to their dependent rows.

    Raises if a remaining row references a deleted row. Returns the deleted keys for each
    affected table in ``model``.
    """
    specs = {spec.name: spec for spec in model}
    sorter = TopologicalSorter(
        {
            spec.name: {r.parent.name for r in spec.references} & specs.keys()
            for spec in model
        }
    )
    sorter.prepare()
    removed: dict[str, DataFrame] = {}
    while ready_tables := sorter.get_ready():
        jobs = [
            partial(
                _delete_from_table,
                publication,
                specs[name],
                keys_by_table.get(name),
                removed,
            )
            for name in ready_tables
        ]
        deleted_keys = run_concurrently(publication.spark, jobs)
        removed |= {
            name: keys
            for name, keys in zip(ready_tables, deleted_keys)
            if keys is not None
        }
        sorter.done(*ready_tables)
    return removed


def _delete_from_table(
    publication: Publication,
    spec: TableSpec,
    chosen: DataFrame | None,
    removed: Mapping[str, DataFrame],
) -> DataFrame | None:
    """Delete the ``chosen`` keys from one table and cascade or restrict ``removed`` parent keys."""
    affected_references = [
        (reference, select_parent_keys(removed[reference.parent.name], reference))
        for reference in spec.references
        if reference.parent.name in removed
    ]
    delete_key_dfs = [
        parent_keys
        for reference, parent_keys in affected_references
        if reference.cascade
    ]
    if chosen is not None:
        delete_key_dfs.append(chosen.select(*quote_identifiers(spec.key)).distinct())
    deleted_keys = None
    if delete_key_dfs:
        df = flagged = publication.read(spec.name)
        flags = [f"_cause_{index}" for index in range(len(delete_key_dfs))]
        for flag, keys in zip(flags, delete_key_dfs):
            flagged = flag_matches(flagged, keys, flag, keys_like=df)
        deleted_keys = materialize(
            flagged.filter(any_of(map(F.col, flags))).select(
                *quote_identifiers(spec.key)
            )
        )
        replace_rows(publication, spec.name, deleted_keys)
    for reference, parent_keys in affected_references:
        if not reference.cascade:
            referenced_keys = (
                publication.read(spec.name).select(named(reference.column)).distinct()
            )
            blocking_keys = referenced_keys.join(
                parent_keys, reference.column, "left_semi"
            )
            require_no_violations(
                blocking_keys,
                f'"{spec.name}" still refers to "{reference.parent.name}"',
            )
    return deleted_keys
