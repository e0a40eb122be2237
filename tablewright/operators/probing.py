"""Key lookups of a small batch against a large table, at a cost that scales with the batch size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import named, quote_identifiers
from tablewright.session import estimated_bytes, fits_broadcast, fits_one_split
from tablewright.sources.warehouse import Snapshot


def highest_id(snapshot: Snapshot, table: str, id_column: str) -> int:
    """Return the highest id in the table, or 0 if it is empty."""
    stored = snapshot.stored(table)
    if stored.highest_id is not None or not stored.paths:
        return stored.highest_id or 0
    return snapshot.read(table).agg(F.max(named(id_column))).first()[0] or 0


def filter_to_batch_range(
    existing_df: DataFrame, batch_df: DataFrame, column: str
) -> DataFrame:
    """Filter ``existing_df`` to the batch's min/max range of ``column``, keeping nulls.

    The predicate is pushed down to the Parquet scan to skip row groups. When ids or dates increase
    over time, this prunes nearly the whole table. Computing the range requires a scan of the batch,
    so a table that is small, or no larger than the batch, is returned unfiltered.
    """
    if fits_one_split(existing_df) or estimated_bytes(existing_df) <= estimated_bytes(
        batch_df
    ):
        return existing_df
    value = named(column)
    min_value, max_value = (
        batch_df.agg(agg_func(value)).scalar() for agg_func in (F.min, F.max)
    )
    return existing_df.filter(
        value.isNull() | ((value >= min_value) & (value <= max_value))
    )


def get_possible_key_matches(
    existing_df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the existing keys that appear in the batch, possibly with false positives.

    A batch within the broadcast threshold is broadcast to avoid shuffling the table.
    """
    existing_keys = existing_df.select(*quote_identifiers(key))
    if fits_broadcast(existing_keys):
        return existing_keys
    batch_keys = batch_df.select(*quote_identifiers(key))
    existing_keys = filter_to_batch_range(existing_keys, batch_keys, key[0])
    return (
        existing_keys.join(batch_keys, list(key), "left_semi")
        if fits_broadcast(batch_keys)
        else existing_keys
    )


def filter_new_rows(
    batch_df: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``. Neither side should have a hot key."""
    new_df = batch_df.join(
        get_possible_key_matches(existing_df, batch_df, key), list(key), "left_anti"
    )
    return new_df.select(*quote_identifiers(batch_df.columns))
