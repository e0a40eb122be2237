"""Range-partitioned table layout that limits how much data a small change rewrites.

The first keyed write to a large table sorts it into key ranges of about one input split each, one
folder per range. Later writes use their keys to find the affected ranges, rewrite only those, and
split any that have grown. Only range indexes and sampled boundaries are collected to the driver,
never file names.

Streaming micro-batches often affect every range, so they use merge-on-read deletes: deleted keys
are recorded and filtered out by readers, and the files are rewritten once enough accumulate.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import takewhile
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType

from tablewright.functions.columns import named, union_all, make_unique_name
from tablewright.operators.ordering import count_at_most
from tablewright.operators.skew import sample_quantile_boundaries
from tablewright.session import estimated_bytes, fits_one_split, split_bytes
from tablewright.sources.filesystem import Folder
from tablewright.sources.warehouse import Publication, StoredTable

# Given existing rows, returns the rows to delete (True) or the rows to retain (False).
RowSelector = Callable[[DataFrame, bool], DataFrame]
Ranges = Sequence[tuple[Any, str | None]]

# Tables with more input splits than this get larger ranges rather than more ranges.
DEFAULT_MAX_RANGES = 4096

# Number of consecutive small appended folders that triggers compaction.
FOLDERS_PER_MERGE = 16

# Limits on deferred deletes: the number of pending writes, and the ratio of keys to stored rows.
MAX_REMOVALS = 8
MAX_DELETED_FRACTION = 0.2

_RANGE_COLUMN = "key_range"


def rewrite(
    publication: Publication,
    table: str,
    select_rows: RowSelector,
    new_df: DataFrame | None,
    delete_keys: DataFrame | None = None,
) -> DataFrame:
    """Delete the selected rows and insert ``new_df``. Return the affected data's previous rows.

    ``delete_keys``, if given, holds a subset of columns for every row to delete, which avoids
    scanning the table to find those rows.
    """
    stored = publication.stored(table)
    table_df = publication.read(table, lineage=True)
    inserts = [] if new_df is None else [new_df]
    default_key = publication.spec(table).key or stored.unique_on or stored.columns
    column = (
        stored.ranged_by
        or (default_key if delete_keys is None else delete_keys.columns)[0]
    )
    raw_df = (
        publication.read_as_written(table, stored.paths)
        if stored.removals
        else table_df
    )
    if fits_one_split(raw_df) or not isinstance(
        table_df.schema[column].dataType, AtomicType
    ):
        retained_df = select_rows(table_df, False)
        publication.retain_files(table, [])
        publication.append(table, union_all([retained_df, *inserts]), vetted=True)
        return table_df

    ranges, affected_indexes = stored.ranges or [(None, None)], {0}
    if stored.ranges:
        deletes_df = (
            delete_keys
            if delete_keys is not None and column in delete_keys.columns
            else select_rows(table_df, True)
        )
        unpartitioned_df = publication.read_files(table, stored.loose_paths)
        range_key = named(column).cast(table_df.schema[column].dataType)
        range_keys_df = union_all(
            df.select(range_key) for df in (deletes_df, unpartitioned_df, *inserts)
        )
        indexes_df = range_keys_df.select(
            _range_index(table_df, column, ranges)
        ).distinct()
        affected_indexes = {index for (index,) in indexes_df.collect()}
    paths = _get_range_paths(stored, affected_indexes)
    if (
        publication.defers_removals
        and delete_keys is not None
        and _try_defer_deletes(publication, table, delete_keys, paths)
    ):
        for df in inserts:
            publication.append(table, df, vetted=True)
        return table_df

    affected_indexes |= {
        i
        for i, (_, path) in enumerate(ranges)
        if stored.first_removal(path) is not None
    }
    paths = _get_range_paths(stored, affected_indexes)
    affected_df = publication.read_files(table, paths)
    raw_affected_df = publication.read_as_written(table, paths)
    ranges = [
        (lower, None if i in affected_indexes else folder)
        for i, (lower, folder) in enumerate(ranges)
    ]
    target_bytes = max(
        split_bytes(raw_df), estimated_bytes(raw_df) // DEFAULT_MAX_RANGES
    )
    if (num_splits := estimated_bytes(raw_affected_df) // target_bytes) >= 2 * max(
        len(affected_indexes), 1
    ):
        ranges = _split_ranges(ranges, raw_affected_df, column, num_splits)
    _write_ranges(
        publication,
        table,
        union_all([select_rows(affected_df, False), *inserts]),
        column,
        ranges,
    )
    return affected_df


def compact(
    publication: Publication, table: str, paths: Sequence[str] | None = None
) -> None:
    """Compact appended folders (all by default) into evenly sized files without changing rows."""
    stored = publication.stored(table)
    paths_to_compact = stored.loose_paths if paths is None else paths
    df = publication.read_files(table, paths_to_compact).hint("rebalance")
    publication.retain_files(
        table, [path for path in stored.paths if path not in paths_to_compact]
    )
    publication.append(table, df, stored.highest_id, vetted=True)
    publication.amend(
        table,
        unique_on=stored.unique_on,
        ranged_by=stored.ranged_by,
        ranges=stored.ranges,
    )


def compact_small_appends(publication: Publication) -> None:
    """Compact the latest folders of each written table once enough small ones accumulate."""
    for table in publication.written_tables():
        paths = publication.tables[table].loose_paths
        if len(paths) >= FOLDERS_PER_MERGE and (
            small_paths := _find_small_recent_folders(publication, table)
        ):
            compact(publication, table, small_paths)


def _get_range_paths(stored: StoredTable, range_indexes: set[int]) -> list[str]:
    """Return the folders of the given ranges, plus all unpartitioned folders."""
    range_paths = (
        path
        for i, (_, path) in enumerate(stored.ranges or ())
        if path and i in range_indexes
    )
    return [*range_paths, *stored.loose_paths]


def _try_defer_deletes(
    publication: Publication, table: str, delete_keys: DataFrame, paths: Sequence[str]
) -> bool:
    """Record ``delete_keys`` as deleted from ``paths``, or return False if a rewrite is needed."""
    stored = publication.stored(table)
    pending = stored.removals or []
    raw_df = publication.read_as_written(table, stored.paths)
    is_same_key = all(removal["key"] == delete_keys.columns for removal in pending)
    if (
        len(pending) >= MAX_REMOVALS
        or not is_same_key
        or set(delete_keys.dtypes) - set(raw_df.dtypes)
    ):
        return False
    key_count = delete_keys.count()
    if (
        key_count + sum(removal["count"] for removal in pending)
        > MAX_DELETED_FRACTION * raw_df.count()
    ):
        return False
    if key_count:
        publication.record_removal(table, delete_keys, key_count, paths)
    return True


def _find_small_recent_folders(publication: Publication, table: str) -> list[str]:
    threshold_bytes = split_bytes(publication.read_files(table, []))
    newest_first = reversed(publication.stored(table).loose_paths)
    small_paths = list(
        takewhile(
            lambda path: Folder(publication.spark, path).size() < threshold_bytes,
            newest_first,
        )
    )
    return small_paths if len(small_paths) >= FOLDERS_PER_MERGE else []


def _range_index(df: DataFrame, column: str, ranges: Ranges) -> Column:
    """Return the index of the range containing each value. Nulls map to the first range."""
    bounds_json = F.lit(json.dumps([lower for lower, _ in ranges[1:]]))
    lower_bounds = F.from_json(bounds_json, ArrayType(df.schema[column].dataType))
    return count_at_most(lower_bounds, len(ranges) - 1, named(column))


def _split_ranges(
    ranges: Ranges, df: DataFrame, column: str, num_splits: int
) -> Ranges:
    """Return ``ranges`` with extra boundaries that divide ``df`` into ``num_splits`` even parts."""
    values_df = df.select(
        _range_index(df, column, ranges).alias("number"), named(column).alias("low")
    )
    new_bounds = defaultdict(dict)
    for boundary in sample_quantile_boundaries(
        values_df.dropna(), df.count(), num_splits
    ):
        new_bounds[boundary["number"]][boundary["low"]] = None
    return [
        entry
        for index, (lower, folder) in enumerate(ranges)
        for entry in ({lower: folder} | new_bounds[index]).items()
    ]


def _write_ranges(
    publication: Publication, table: str, df: DataFrame, column: str, ranges: Ranges
) -> None:
    """Write ``df`` to the ``ranges`` that have no folder, then point the table at all ranges."""
    range_column = make_unique_name(_RANGE_COLUMN, df.columns)
    partitioned_df = df.withColumn(range_column, _range_index(df, column, ranges)).hint(
        "rebalance", range_column
    )
    written_paths = publication.write_groups(
        table,
        partitioned_df.sortWithinPartitions(range_column, named(column)),
        range_column,
    )
    publication.retain_files(table, [folder for _, folder in ranges if folder])
    publication.append_files(
        table, list(written_paths.values()), df.schema, vetted=True
    )
    updated_ranges = [
        (lower, written_paths.get(str(i), folder))
        for i, (lower, folder) in enumerate(ranges)
    ]
    publication.amend(table, ranged_by=column, ranges=updated_ranges)
