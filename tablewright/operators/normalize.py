"""Normalisation of flat tables: multivalued columns become a dimension and a link table, and
functionally dependent columns are extracted into their own table.

Loads insert only missing rows, so the same code handles initial and incremental loads.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tablewright.functions.columns import quote_identifier, quote_identifiers, struct_of
from tablewright.functions.text import split_items
from tablewright.operators.constraints import REASON_COLUMN
from tablewright.operators.ordering import Timeline
from tablewright.operators.probing import filter_new_rows
from tablewright.operators.skew import flag_matches, lookup
from tablewright.operators.writes import (
    append_numbered,
    append_or_quarantine,
    insert,
    exclude_quarantined,
    require_none_quarantined,
    replace_rows_where,
)
from tablewright.schema import Field, ForeignKey, TableSpec
from tablewright.sources.scratch import materialize, materialize_with_metrics
from tablewright.sources.warehouse import Publication, Snapshot


@dataclass(frozen=True)
class ListColumn:
    """A ``column`` of comma-separated names, with its target dimension and link tables.

    Items in ``placeholders`` are not treated as names. With ``whole_cell``, a row is linked only
    to the name matching its entire cell, so a cell containing several names produces no link.
    """

    column: str
    dimension: TableSpec
    links: TableSpec
    placeholders: tuple[str, ...] = ()
    whole_cell: bool = False

    @classmethod
    def of(
        cls,
        entity: TableSpec,
        column: str,
        dimension_table: str,
        link_table: str,
        placeholders: Sequence[str] = (),
        width: int | None = None,
        whole_cell: bool = False,
    ) -> ListColumn:
        """Define a dimension ``(<column>_id, name)`` and links ``(<entity key>, <column>_id)``."""
        (key_field,) = (field for field in entity.fields if field.name in entity.key)
        id_field = Field(f"{column}_id", LongType(), required=True)
        dimension_spec = TableSpec(
            dimension_table,
            (id_field, Field("name", required=True, width=width)),
            (id_field.name,),
        )
        foreign_keys = (
            ForeignKey(key_field.name, entity, cascade=True),
            ForeignKey(id_field.name, dimension_spec, cascade=True),
        )
        link_spec = TableSpec(
            link_table,
            (key_field, id_field),
            (key_field.name, id_field.name),
            foreign_keys,
        )
        return cls(column, dimension_spec, link_spec, tuple(placeholders), whole_cell)

    @property
    def key(self) -> str:
        return self.links.key[0]

    @property
    def id_column(self) -> str:
        return self.links.key[1]


def flatten_lists(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode list columns into first normal form, with one row per combination of items.

    ``<column>_no`` is the 1-based position. A null cell yields one null item, so no row is lost.
    """
    for column in columns:
        other_columns = quote_identifiers(
            name for name in rows.columns if name != column
        )
        items = F.posexplode_outer(split_items(column)).alias("_index", column)
        rows = rows.select(*other_columns, items).selectExpr(
            *other_columns,
            f"_index + 1 AS {quote_identifier(f'{column}_no')}",
            quote_identifier(column),
        )
    return rows


def explode_list_items(
    rows: DataFrame, listed: ListColumn, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per non-placeholder ``name``, with its ``item_index`` in the original list."""
    items = F.posexplode(split_items(listed.column)).alias("item_index", "name")
    is_name = ~F.col("name").isin(list(listed.placeholders))
    return rows.select(*quote_identifiers(keep_columns), items).filter(is_name)


def extend_dimension(
    publication: Publication, listed: ListColumn, rows: DataFrame
) -> None:
    """Append new names to the dimension, assigning the next ids in code point order."""
    table = listed.dimension.name
    publication.declare(listed.dimension)
    names_df = explode_list_items(rows, listed).select("name").distinct()
    existing_df = publication.read(table).select("name").distinct()
    new_df = materialize(names_df.join(existing_df, "name", "left_anti"))
    append_numbered(
        publication, table, listed.id_column, new_df, ["name"], listed.links.name
    )


def extract_links(rows: DataFrame, listed: ListColumn) -> DataFrame:
    """Return the distinct (key, ``name``) pairs in ``rows``.

    ``is_first`` is true if the name is the first item in any of the key's cells, and
    ``is_whole_cell`` is true if it equals any of those cells in full.
    """
    key = quote_identifier(listed.key)
    list_column = quote_identifier(listed.column)
    if listed.whole_cell:
        items_df = rows.selectExpr(
            key, "0 AS item_index", f"{list_column} AS name", f"{list_column} AS _cell"
        )
    else:
        items_df = explode_list_items(
            rows.withColumn("_cell", F.col(list_column)), listed, [listed.key, "_cell"]
        )
    return items_df.groupBy(key, "name").agg(
        F.expr("min(item_index) = 0 AS is_first"),
        F.expr("bool_or(name = _cell) AS is_whole_cell"),
    )


def append_missing_links(
    publication: Publication,
    listed: ListColumn,
    rows: DataFrame,
    parent_df: DataFrame | None = None,
    strict: bool = False,
) -> None:
    """Link each row's key to the names in its list column, skipping links that already exist.

    Duplicate dimension names resolve to their lowest id. If ``parent_df`` is given, its keys must
    be unique. Links with no parent are quarantined once, or fail the publication if ``strict``.
    """
    publication.declare(listed.links)
    links_df = extract_links(rows, listed)
    if publication.stored(listed.links.name).paths:
        links_df = materialize(links_df)
        links_df = filter_new_rows(
            links_df, get_links_with_names(publication, listed), [listed.key, "name"]
        )
    ids_df = _min_id_per_name(publication, listed)
    links_df = lookup(
        links_df, ids_df, "name", keys_like=explode_list_items(rows, listed)
    )
    if parent_df is None:
        insert(publication, listed.links.name, links_df)
        return
    flagged_df = flag_matches(
        links_df,
        parent_df.select(quote_identifier(listed.key)),
        "_found",
        keys_like=rows,
    )
    flagged_df = flagged_df.withColumn(
        REASON_COLUMN, F.when(~F.col("_found"), "no_parent")
    ).drop("_found")
    if strict:
        append_or_quarantine(publication, listed.links.name, flagged_df)
        require_none_quarantined(publication, listed.links.name)
    else:
        new_df = exclude_quarantined(publication, listed.links.name, flagged_df)
        append_or_quarantine(publication, listed.links.name, new_df)


def get_links_with_names(snapshot: Snapshot, listed: ListColumn) -> DataFrame:
    """Join links to the dimension to add ``name``, dropping links with an unknown id."""
    links_df = snapshot.read(listed.links.name)
    dimension_df = snapshot.read(listed.dimension.name)
    return lookup(links_df, dimension_df, listed.id_column)


def collect_linked_names(
    snapshot: Snapshot, listed: ListColumn, output_column: str
) -> DataFrame:
    """Collect each linked key's distinct names into a sorted array in ``output_column``."""
    names = F.sort_array(F.collect_set("name")).alias(output_column)
    return (
        get_links_with_names(snapshot, listed)
        .groupBy(quote_identifier(listed.key))
        .agg(names)
    )


def merge_repeated_names(publication: Publication, listed: ListColumn) -> None:
    """Deduplicate the dimension by name, keeping the lowest id and remapping links to it.

    Links with an unknown id are dropped. The rest carry ``name`` and ``merged_links`` (the number
    of original links merged) as lineage columns.
    """
    id_column = quote_identifier(listed.id_column)
    deduplicated_df = _min_id_per_name(publication, listed)
    dimension_df = publication.read(listed.dimension.name)
    id_mapping_df = lookup(
        dimension_df,
        deduplicated_df.withColumnRenamed(listed.id_column, "_kept_id"),
        "name",
    )
    links_df = (
        lookup(publication.read(listed.links.name), id_mapping_df, listed.id_column)
        .groupBy(
            quote_identifier(listed.key),
            F.col("_kept_id").alias(listed.id_column),
            "name",
        )
        .agg(F.count("*").alias("merged_links"))
    )
    replace_rows_where(
        publication,
        listed.dimension.name,
        F.lit(True),
        deduplicated_df.select(id_column, "name"),
    )
    replace_rows_where(publication, listed.links.name, F.lit(True), links_df)


def extract_dimension(
    rows: DataFrame, columns: Sequence[str], id_column: str
) -> tuple[DataFrame, DataFrame]:
    """Extract distinct combinations of ``columns`` into a dimension keyed by ``id_column``.

    Return the dimension, and ``rows`` with ``columns`` replaced by the surrogate key. Matching is
    null-safe, so joining the two restores every row, even if the functional dependency between
    the columns is only approximate.
    """
    natural_key = struct_of(columns).alias("_values")
    distinct_df = rows.select(*quote_identifiers(columns)).distinct()
    combinations_df, row_count = materialize_with_metrics(distinct_df, F.count("*"))
    numbered_df = Timeline(combinations_df, (), columns, row_count).number(
        combinations_df, id_column
    )
    dimension_df = materialize(
        numbered_df.select(*quote_identifiers([id_column, *columns]))
    )
    other_columns = quote_identifiers(
        name for name in rows.columns if name not in columns
    )
    ids_df = dimension_df.select(quote_identifier(id_column), natural_key)
    return dimension_df, lookup(
        rows.select(*other_columns, natural_key), ids_df, "_values"
    ).drop("_values")


def _min_id_per_name(snapshot: Snapshot, listed: ListColumn) -> DataFrame:
    min_id = F.min(quote_identifier(listed.id_column)).alias(listed.id_column)
    return snapshot.read(listed.dimension.name).groupBy("name").agg(min_id)
