"""DataFrame helpers for processing text in size-bounded Arrow slices and limiting scratch space."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.functions.columns import quote_identifiers
from tablewright.llm.arrays import lengths_to_offsets, run_start_mask
from tablewright.operators import screening
from tablewright.session import arrow_batch_bytes
from tablewright.sources.scratch import materialize, scratch_scope

BatchFunction = Callable[[pa.RecordBatch], Sequence]

SLICE_SIZE = 2**20

_BITMAP_WORDS = screening.BITMAP_WORDS

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Several copies of each batch are held off-heap, in the JVM and in the Python worker.
BATCH_BYTES = 2**22
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_slices(
    rows: DataFrame,
    func: BatchFunction,
    schema: str | StructType,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply ``func``, which returns a list of output columns, to each slice of ``rows``.

    A slice holds about ``slice_size`` bytes or list items of the first column, or one larger row.
    The session's Arrow batch size limit is lowered to `BATCH_BYTES` and is not restored, because
    Spark reads it only at execution time.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _split_batch(batch, slice_size):
                yield pa.record_batch(list(func(batch_slice)), schema=arrow_schema)
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()

    if not 0 < arrow_batch_bytes(rows) <= BATCH_BYTES:
        rows.sparkSession.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    return rows.mapInArrow(process_batches, schema)


def with_computed_columns(
    rows: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    keep: Sequence[str] | None = None,
    inputs: Sequence[str] = ("text",),
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in ``schema``, computed by ``func`` from ``inputs`` with one value per row.

    ``keep`` lists the passthrough columns (default: all). A new column replaces any existing
    column with the same name.
    """
    added_schema = StructType.fromDDL(schema)
    passthrough_df = rows.select(
        *quote_identifiers(get_passthrough_columns(rows, keep, added_schema.names))
    )
    num_inputs = len(inputs)

    def append_columns(batch: pa.RecordBatch) -> list:
        return [*batch.columns[num_inputs:], *func(*batch.columns[:num_inputs])]

    input_df = rows.select(*quote_identifiers([*inputs, *passthrough_df.columns]))
    positional_df = input_df.toDF(*(f"c{i}" for i in range(len(input_df.columns))))
    return map_slices(
        positional_df,
        append_columns,
        StructType([*passthrough_df.schema, *added_schema]),
        slice_size,
    )


def get_passthrough_columns(
    rows: DataFrame, keep: Sequence[str] | None, added: Iterable[str]
) -> list[str]:
    """Return the ``keep`` columns (default: all), excluding those replaced by ``added`` columns."""
    added_lower = {name.lower() for name in added}
    return [
        name
        for name in (rows.columns if keep is None else keep)
        if name.lower() not in added_lower
    ]


def pack_passthrough_columns(
    rows: DataFrame, keep: Sequence[str] | None, added: Iterable[str]
) -> Column:
    """Pack passthrough columns into a ``row`` struct to avoid collisions with temporary columns."""
    return F.struct(
        *quote_identifiers(get_passthrough_columns(rows, keep, added))
    ).alias("row")


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches of materialized ``keys_df``."""
    return screening.split_by_bitmap_filter(rows, keys_df, on, _BITMAP_WORDS)


def join_with_prefilter(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join wide ``rows`` to materialized ``keys_df``, prefiltering to reduce the shuffle."""
    candidates_df, _ = prefilter_by_keys(rows, keys_df, on)
    return candidates_df.join(keys_df, list(on))


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to the shared directory and let Spark clean up their shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize_and_cleanup(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df`` and clean up its intermediate scratch data."""
    outer_context = contextvars.copy_context()
    with scratch_scope():
        return outer_context.run(store, build_df())


def _split_batch(batch: pa.RecordBatch, slice_size: int) -> Iterator[pa.RecordBatch]:
    column = batch.column(0)
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(column).fill_null(0).to_numpy())[:-1]
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(offsets // slice_size)), len(batch)]
    ):
        yield batch.slice(start, end - start)
