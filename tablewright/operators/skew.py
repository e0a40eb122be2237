"""Skew-resistant joins for data where one key accounts for a large share of the rows.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle,
which excludes any join to an aggregate. `lookup` counts keys in a sample and salts the hot ones.
Sampling only affects partitioning, never the result.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import named, quote_identifiers
from tablewright.session import SHUFFLE_PARTITIONS, estimated_bytes, fits_broadcast
from tablewright.sources.scratch import materialize

MIN_SLICE_ROWS_SETTING = "spark.tablewright.minSliceRows"
KEY_HASH = "_key_hash"

_DEFAULT_MIN_SLICE_ROWS = 20_000
_SLICES_PER_PARTITION = 4
_SLICES_PER_TASK = 25
_MAX_SLICES = 10_000
_SAMPLES_PER_SLICE = 40
_FEW_TASKS_BYTES = 8 * 2**20
_HASHED_BYTES_PER_TASK = 2 * 2**20
_SALT = "_salt"


def key_hash(key: Sequence[str]) -> Column:
    """Hash the key columns. Collisions are harmless: those keys are just distributed alike."""
    return F.expr(f"xxhash64({', '.join(quote_identifiers(key)) or 0})")


def sample_slice_boundaries(
    positions_df: DataFrame, row_count: int
) -> list[dict[str, Any]]:
    """Sample boundary rows that split ``positions_df``, sorted by all columns, into equal slices.

    The sample is capped at about 400,000 rows regardless of table size. Returns no boundaries if
    the input is too small to be worth splitting.
    """
    min_rows, max_slices = _slice_limits(positions_df)
    num_slices = min(row_count // min_rows, max_slices)
    return (
        sample_quantile_boundaries(positions_df, row_count, num_slices)
        if num_slices >= 3
        else []
    )


def sample_quantile_boundaries(
    positions_df: DataFrame, row_count: int, num_slices: int
) -> list[dict[str, Any]]:
    """Sample boundaries like `sample_slice_boundaries`, for a given number of slices."""
    sample_df = positions_df.sample(
        min(1.0, num_slices * _SAMPLES_PER_SLICE / max(row_count, 1)), seed=0
    )
    (sample_json,) = sample_df.selectExpr(
        "to_json(sort_array(collect_list(struct(*))))"
    ).first()
    samples = json.loads(sample_json)
    return [
        samples[len(samples) * i // num_slices] for i in range(1, num_slices) if samples
    ]


def find_hot_hashes(boundaries: Sequence[dict[str, Any]]) -> dict[int, int]:
    """Map each key hash that fills at least one whole slice to the number of slices it spans."""
    boundary_counts = Counter(boundary[KEY_HASH] for boundary in boundaries)
    return {
        hash_value: count + 1
        for hash_value, count in boundary_counts.items()
        if count > 1
    }


def find_hot_keys(
    df: DataFrame, key: Sequence[str], row_weight: int = 1, tasks: int | None = None
) -> dict[int, int]:
    """Map the hash of each key that exceeds one slice to the number of slices it needs.

    ``df`` is scanned once. The sampling rate is derived from the minimum slice size, so no row
    count is needed up front, and at most one key per slice is collected. Each row counts as
    ``row_weight`` ordinary rows. With ``tasks``, several slices are allowed per task, however few
    shuffle partitions the session has, so that slice size doesn't grow with the table.
    """
    min_rows, max_slices = _slice_limits(df, row_weight)
    max_slices = max(max_slices, _SLICES_PER_PARTITION * (tasks or 0))
    min_samples = min(min_rows, _SAMPLES_PER_SLICE)
    sample_df = df.select(key_hash(key).alias(KEY_HASH)).sample(
        min_samples / min_rows, seed=0
    )
    counts_df = sample_df.rollup(KEY_HASH).count().filter(F.col("count") > min_samples)
    top_keys_df = counts_df.orderBy(F.desc("count")).limit(max_slices + 1)
    sample_counts = dict(top_keys_df.selectExpr("collect_list(struct(*))").first()[0])
    samples_per_slice = max(min_samples, sample_counts.pop(None, 0) / max_slices)
    slice_counts = {
        hash_value: math.ceil(count / samples_per_slice)
        for hash_value, count in sample_counts.items()
    }
    return {
        hash_value: num_slices
        for hash_value, num_slices in slice_counts.items()
        if num_slices > 1
    }


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
    spread_by: Sequence[str] = ("*",),
    row_weight: int = 1,
    expansion: int = 1,
    tasks: int | None = None,
) -> DataFrame:
    """Join skewed ``facts`` to a ``dimension`` with few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. A dimension within the
    session's broadcast threshold is left to Spark to broadcast. Otherwise, fact rows with a hot key
    are salted with a content hash, which is deterministic across task retries, and only the
    dimension rows for those keys are replicated. ``keys_like`` is a cheaper DataFrame to sample
    for hot keys. ``spread_by`` names columns that distinguish fact rows; only these are hashed, so
    the others can still be pruned. ``row_weight`` is the cost of a fact row relative to an ordinary
    row; higher values lower the salting threshold. With ``tasks``, facts that need a shuffle get
    at least that many partitions, however well they compress.

    Spark estimates each side from its compressed size and ignores growth from exploded arrays.
    Setting ``expansion`` scales the dimension's size estimate and prevents broadcasting the facts.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    can_broadcast = fits_broadcast(dimension, expansion)
    key_source_df = facts if keys_like is None else keys_like
    hot_keys = (
        {}
        if can_broadcast
        else find_hot_keys(key_source_df, join_keys, row_weight, tasks)
    )
    if expansion > 1:
        dimension = dimension.hint("broadcast" if can_broadcast else "merge")
    elif tasks:
        dimension = _with_shuffle_hash_hint(dimension, tasks)
    if hot_keys:
        facts, dimension = _add_salt(facts, dimension, join_keys, hot_keys, spread_by)
        join_keys = [*join_keys, _SALT]
    if tasks and not can_broadcast:
        facts = facts.repartition(tasks, *quote_identifiers(join_keys))
    joined_df = facts.join(dimension, join_keys, how)
    return joined_df.drop(_SALT) if hot_keys else joined_df


def aggregate_and_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: str,
    sum_column: str,
    keys_like: DataFrame,
    tasks: int | None = None,
) -> DataFrame:
    """Sum ``sum_column`` grouped by all other fact columns, then join the totals via `lookup`.

    With ``tasks``, the aggregation and the join share one shuffle into that many partitions.
    """
    group_columns = quote_identifiers(
        name for name in facts.columns if name != sum_column
    )
    total = F.sum(named(sum_column)).alias(sum_column)
    if not tasks:
        return lookup(
            facts.groupBy(*group_columns).agg(total), dimension, on, keys_like=keys_like
        )
    hot_keys = find_hot_keys(keys_like, [on], tasks=tasks)
    salted_df, replicated_df = _add_salt(
        facts, _with_shuffle_hash_hint(dimension, tasks), [on], hot_keys, group_columns
    )
    totals_df = (
        salted_df.repartition(tasks, named(on), _SALT)
        .groupBy(*group_columns, _SALT)
        .agg(total)
    )
    return totals_df.join(replicated_df, [on, _SALT]).drop(_SALT)


def estimate_task_count(df: DataFrame) -> int | None:
    """Return a task count that limits rows per task for a stored table, or None if it is small.

    AQE sizes tasks by compressed bytes, which greatly underestimates narrow rows once they are
    joined, sorted and grouped.
    """
    if fits_broadcast(df):
        return None
    min_rows, _ = _slice_limits(df)
    num_tasks = math.ceil(df.count() / (min_rows * _SLICES_PER_TASK))
    return max(num_tasks, df.sparkSession.sparkContext.defaultParallelism)


def with_size_stats(dimension: DataFrame) -> DataFrame:
    """Materialize a derived dimension if needed, so Spark knows whether it can be broadcast.

    If Spark only learns the size at runtime, it has already started shuffling the facts.
    """
    return dimension if fits_broadcast(dimension) else materialize(dimension)


def flag_matches(
    df: DataFrame,
    keys_df: DataFrame,
    flag_column: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean ``flag_column`` marking rows that match ``keys_df``, which must be distinct."""
    joined_df = lookup(
        df,
        keys_df.withColumn(flag_column, F.lit(True)),
        keys_df.columns,
        "left",
        keys_like,
    )
    return joined_df.withColumn(flag_column, F.col(flag_column).isNotNull())


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition input too small for a parallel scan across all cores, for costly per-row work."""
    if estimated_bytes(df) > _FEW_TASKS_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def _slice_limits(df: DataFrame, row_weight: int = 1) -> tuple[int, int]:
    """Return the minimum rows per slice and the maximum number of slices."""
    conf = df.sparkSession.conf
    min_rows = int(conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS)))
    max_slices = _SLICES_PER_PARTITION * int(conf.get(SHUFFLE_PARTITIONS))
    return max(min_rows // row_weight, 1), min(max_slices, _MAX_SLICES)


def _with_shuffle_hash_hint(dimension: DataFrame, tasks: int) -> DataFrame:
    """Hint a shuffle hash join so that tasks don't have to buffer and sort their fact rows.

    The hash table cannot spill, so large dimension partitions fall back to a sort-merge join.
    """
    if (
        fits_broadcast(dimension)
        or estimated_bytes(dimension) > tasks * _HASHED_BYTES_PER_TASK
    ):
        return dimension
    return dimension.hint("shuffle_hash")


def _add_salt(
    facts: DataFrame,
    dimension: DataFrame,
    key: Sequence[str],
    hot_keys: dict[int, int],
    spread_by: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    num_salts = _salt_count(key, hot_keys)
    return (
        facts.withColumn(_SALT, F.hash(*spread_by).bitwiseAND(num_salts - 1)),
        dimension.withColumn(_SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))),
    )


def _salt_count(key: Sequence[str], hot_keys: dict[int, int]) -> Column:
    """Return each key's slice count, rounded up to a power of two to limit the branch count."""
    hashes_by_salt_count = defaultdict(list)
    for hash_value, num_slices in hot_keys.items():
        hashes_by_salt_count[1 << (num_slices - 1).bit_length()].append(hash_value)
    branches = (
        F.when(key_hash(key).isin(hashes), num_salts)
        for num_salts, hashes in hashes_by_salt_count.items()
    )
    return F.coalesce(*branches, F.lit(1))
