"""Sequence packing for tokenized documents using Sum-of-Squares bin packing.

The algorithm (Csirik et al., 2006) counts open sequences by remaining capacity and places each
chunk so as to minimize the sum of the squared counts. This keeps gaps of every size available, so
most sequences end with an exact fit. Since all chunks are known up front, they are placed longest
first, and a new sequence is opened only when a chunk does not fit in any open one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    from_list_array,
    parent_indices,
    ranges,
)
from tablewright.llm.bpe import ENCODING_SLICE_SIZE
from tablewright.llm.frames import pack_passthrough_columns, map_slices, store
from tablewright.llm.vocabulary import Vocabulary
from tablewright.operators.skew import flag_matches

_CHUNKS_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_ID_TYPE = np.dtype("<u4")


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian uint32). Only the first chunk can be shorter
    than ``capacity``. Null or empty text yields one chunk containing just ``end_id``. Rows are
    processed independently, so null ids and duplicates are preserved. Other columns are ignored.
    """

    def chunk_batch(batch: pa.RecordBatch) -> list:
        token_ids, offsets = from_list_array(vocabulary.encode(batch["text"]))
        terminated_ids = np.insert(token_ids.to_numpy(), offsets[1:], end_id).astype(
            _ID_TYPE
        )
        doc_lengths = np.diff(offsets) + 1
        chunk_counts = -(-doc_lengths // capacity)
        doc_idx = parent_indices(chunk_counts)
        chunk_idx = ranges(0, chunk_counts)
        ends = doc_lengths[doc_idx] - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
        lengths = np.minimum(ends, capacity)
        chunk_bytes = to_binary_array(
            terminated_ids.view(np.uint8),
            lengths_to_offsets(lengths) * _ID_TYPE.itemsize,
        )
        return [
            batch["doc_id"].take(doc_idx),
            chunk_idx,
            ends - lengths,
            lengths,
            chunk_bytes,
        ]

    texts = docs.select("text", F.col("doc_id").cast("long"))
    return map_slices(texts, chunk_batch, _CHUNKS_SCHEMA, ENCODING_SLICE_SIZE)


def pack_chunks(
    chunks: DataFrame, capacity: int = 2048, shard_pieces: int = 50_000
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``. ``length`` must not exceed ``capacity``.

    Chunks are hash-partitioned on ``doc_id`` and ``piece`` into shards of about ``shard_pieces``
    rows, which are packed in parallel. Only keys and lengths are shuffled for this step. A shard
    skewed by a duplicate id is redistributed across all shards. Chunks within a sequence are
    contiguous from offset 0. Every row, including duplicates, is placed exactly once and retains
    its other columns; existing ``sequence_id`` and ``offset`` columns are overwritten. Ties in
    length are broken by id.
    """
    indexed_chunks = store(
        chunks.select(
            pack_passthrough_columns(chunks, None, ["sequence_id", "offset"]),
            F.monotonically_increasing_id().alias("number"),
        )
    )
    num_shards = max(1, math.ceil(indexed_chunks.count() / shard_pieces))
    chunk_sizes = indexed_chunks.select(
        "number", "row.doc_id", "row.piece", "row.length"
    )
    chunk_sizes = _assign_shards(chunk_sizes, num_shards, most_pieces=2 * shard_pieces)

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        shard = shard.sort_by([*sort_keys, ("number", "ascending")])
        bins, offsets = pack_sum_of_squares(shard["length"].to_pylist(), capacity)
        sequence_ids = bins * num_shards + key[0].as_py()
        return pa.table(
            {"number": shard["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments = chunk_sizes.groupBy("shard").applyInArrow(
        pack_shard, "number long, sequence_id long, offset long"
    )
    return indexed_chunks.join(assignments, "number").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids`` and chunk start ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


def pack_sum_of_squares(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin index and offset of each item, breaking ties by tightest fit."""
    if not all(length and 0 < length <= capacity for length in lengths):
        raise ValueError(f"Every length must be between 1 and {capacity}.")
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Change in the sum of squares from removing or adding a bin at each gap size. Full bins are
    # not counted, and opening a new bin costs more than using any open one.
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost = np.ones(capacity + 1)
    remove_cost[capacity], add_cost[0] = 2 * len(lengths), 0
    bins, offsets, num_bins = [], [], 0
    for length in lengths:
        new_gap = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        gap = new_gap + length
        bins.append(num_bins if gap == capacity else bins_by_gap[gap].pop())
        offsets.append(capacity - gap)
        num_bins += gap == capacity
        bins_by_gap[new_gap].append(bins[-1])
        for gap_size in {gap, new_gap} - {0, capacity}:
            count = len(bins_by_gap[gap_size])
            remove_cost[gap_size], add_cost[gap_size] = (
                1 - 2 * count if count else np.inf
            ), 2 * count + 1
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def _assign_shards(
    chunk_sizes: DataFrame, num_shards: int, most_pieces: int
) -> DataFrame:
    """Add a ``shard`` column by hashing ids, which is independent of input partitioning.

    Rows in shards larger than ``most_pieces`` are rehashed by row id to mitigate skew.
    """

    def shard_by(*columns: Column | str) -> Column:
        return F.pmod(F.hash(*columns), F.lit(num_shards))

    sharded = chunk_sizes.withColumn(
        "shard", shard_by(F.coalesce("doc_id", "number"), "piece")
    )
    skewed = (
        sharded.groupBy("shard")
        .count()
        .filter(F.col("count") > most_pieces)
        .drop("count")
    )
    flagged = flag_matches(sharded, store(skewed), "crowded")
    shard = F.when(F.col("crowded"), shard_by("number")).otherwise(F.col("shard"))
    return flagged.withColumn("shard", shard).drop("crowded")
