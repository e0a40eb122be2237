"""Build the distinct shingle sets of a corpus and prune those that cannot have a near-duplicate.

Each shingle is hashed to a 64-bit *token*. A set's id is the sum of its tokens, so exact duplicates
map to the same set. A token is *private* if it occurs in only one set. Private tokens cannot be in
any intersection, so counting them rules out most documents as near-duplicate candidates.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tablewright.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    ranges,
    duplicate_mask,
    segment_sums,
)
from tablewright.llm.frames import (
    with_computed_columns,
    map_slices,
    join_with_prefilter,
    store,
)
from tablewright.llm.words import NgramHasher, Words

# `variant` is a hash of the text that distinguishes rows with the same id.
DOCUMENT_KEY = ["doc_id", "variant"]
_TOKENS_PER_BUCKET = 2**21
_SLICE_SIZE = 2**22
_MULTIPLE_OWNERS = 0
_POSTINGS_SCHEMA = "bucket int, keys array<int>, owners array<long>, counts array<int>"
_PARTIAL_COUNTS_SCHEMA = "bucket int, owners array<long>, counts array<int>"


def shingle_tokens(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct tokens as a flat array, with per-text offsets.

    A text with at least one word but fewer than ``width`` yields a single shingle.
    """
    words = Words(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, width)
    counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    tokens = NgramHasher(words).at(
        ranges(words.bounds[:-1], counts), widths.repeat(counts)
    )
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        tokens[start:end].sort()
    distinct_mask = run_start_mask(tokens)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return tokens[distinct_mask].view(np.int64), lengths_to_offsets(
        segment_sums(distinct_mask, offsets)
    )


def build_document_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return each row's ``doc_id``, ``variant`` and its shingle set's ``set_id`` and ``size``."""

    def summarize_sets(text_batch: pa.Array) -> list:
        tokens, offsets = shingle_tokens(text_batch, width)
        return [segment_sums(tokens, offsets), np.diff(offsets)]

    return with_computed_columns(
        texts, summarize_sets, "set_id long, size long", DOCUMENT_KEY
    )


def linkable_sets(
    texts: DataFrame, documents: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the sets that may share at least ``percent`` percent of their tokens with other sets.

    The output columns are ``set_id``, ``size``, ``private`` and ``tokens``.
    """
    (total_tokens,) = documents.agg(F.sum("size")).first()
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    private_counts = _estimate_private_token_counts(
        texts, width, parallelism + (total_tokens or 0) // _TOKENS_PER_BUCKET
    )
    docs_by_set = documents.filter("size > 0 AND doc_id IS NOT NULL").groupBy("set_id")
    representatives = docs_by_set.agg(
        F.min(F.struct("doc_id", "variant", "size")).alias("holder")
    )
    set_stats = representatives.join(private_counts, "set_id", "left").select(
        "set_id", "holder.*", "private"
    )
    overlap_condition = f"100 * (size - private) >= {percent} * size"
    candidates = store(set_stats.fillna({"private": 0}).filter(overlap_condition))

    def compute_tokens(text_batch: pa.Array) -> list:
        return [to_list_array(*shingle_tokens(text_batch, width))]

    candidate_texts = join_with_prefilter(
        texts, candidates, DOCUMENT_KEY
    ).dropDuplicates(DOCUMENT_KEY)
    return with_computed_columns(
        candidate_texts,
        compute_tokens,
        "tokens array<long>",
        ["set_id", "size", "private"],
    )


def _estimate_private_token_counts(
    texts: DataFrame, width: int, buckets: int
) -> DataFrame:
    """Compute a lower bound on each set's private token count across the whole corpus.

    Tokens are shuffled in packed arrays, each reduced to a bucket id and a 32-bit key. Colliding
    tokens count as shared, which slightly weakens pruning but never causes a false negative. The
    partial counts are also shuffled in packed arrays.
    """
    build_postings = partial(_build_postings, width, buckets)
    postings = map_slices(
        texts.select("text"), build_postings, _POSTINGS_SCHEMA, _SLICE_SIZE
    )

    def compute_partial_counts(bucket: pa.Table) -> pa.Table:
        packed_counts = _bucket_by_owner(*_count_private_tokens(bucket), buckets)
        pa.default_memory_pool().release_unused()
        return packed_counts

    def group_by_bucket(df: DataFrame) -> GroupedData:
        return df.repartitionById(buckets, "bucket").groupBy("bucket")

    partial_counts = group_by_bucket(postings).applyInArrow(
        compute_partial_counts, _PARTIAL_COUNTS_SCHEMA
    )
    return group_by_bucket(partial_counts).applyInArrow(
        _sum_partial_counts, "set_id long, private long"
    )


def _build_postings(width: int, buckets: int, part: pa.RecordBatch) -> list:
    """Build one row per bucket with the batch's distinct tokens and run-length encoded owner ids.

    To avoid bucket skew, a token in multiple rows is emitted once, as ``_MULTIPLE_OWNERS``.
    """
    tokens, offsets = shingle_tokens(part["text"], width)
    owners = segment_sums(tokens, offsets).repeat(np.diff(offsets))
    is_shared = duplicate_mask(tokens)
    shared_tokens = pc.unique(pa.array(tokens[is_shared])).to_numpy()
    tokens = np.concatenate([tokens[~is_shared], shared_tokens]).view(np.uint64)
    owners = np.concatenate(
        [owners[~is_shared], np.full(len(shared_tokens), _MULTIPLE_OWNERS)]
    )
    bucket_ids = (tokens >> 32) * buckets >> 32
    sorted_pairs = np.sort(
        bucket_ids << 32 | np.arange(len(tokens), dtype=np.uint64)
    ).view(np.int64)
    bucket_ids = sorted_pairs >> 32
    order = sorted_pairs & 0xFFFFFFFF
    keys = tokens[order].astype(np.int32)
    owners = owners[order]
    bucket_offsets = np.append(np.flatnonzero(run_start_mask(bucket_ids)), len(keys))
    run_offsets = np.append(
        np.flatnonzero(run_start_mask(bucket_ids) | run_start_mask(owners)), len(keys)
    )
    bucket_run_offsets = np.searchsorted(run_offsets, bucket_offsets)
    return [
        bucket_ids[bucket_offsets[:-1]],
        to_list_array(keys, bucket_offsets),
        to_list_array(owners[run_offsets[:-1]], bucket_run_offsets),
        to_list_array(np.diff(run_offsets).astype(np.int32), bucket_run_offsets),
    ]


def _count_private_tokens(postings: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of sets with private tokens in this bucket, and the count for each."""
    keys, owners, run_lengths = (
        postings[name].combine_chunks().flatten()
        for name in ("keys", "owners", "counts")
    )
    owners = owners.dictionary_encode()
    pairs = keys.to_numpy().astype(np.int64) << 32
    pairs |= owners.indices.to_numpy().repeat(run_lengths.to_numpy())
    pairs.sort()
    pairs = pairs[run_start_mask(pairs)]
    is_new_key = run_start_mask(pairs >> 32)
    private_pairs = pairs[is_new_key & np.append(is_new_key[1:], True)]
    counts = np.bincount(private_pairs & 0xFFFFFFFF, minlength=len(owners.dictionary))
    return owners.dictionary.to_numpy()[counts > 0], counts[counts > 0].astype(np.int32)


def _bucket_by_owner(owners: np.ndarray, counts: np.ndarray, buckets: int) -> pa.Table:
    bucket_ids = (owners % buckets).astype(np.int32)
    order = np.argsort(bucket_ids)
    offsets = np.append(np.flatnonzero(run_start_mask(bucket_ids[order])), len(order))
    list_arrays = [to_list_array(values[order], offsets) for values in (owners, counts)]
    return pa.table(
        [bucket_ids[order[offsets[:-1]]], *list_arrays], ["bucket", "owners", "counts"]
    )


def _sum_partial_counts(tallies: pa.Table) -> pa.Table:
    flattened = pa.table(
        {name: pc.list_flatten(tallies[name]) for name in ("owners", "counts")}
    )
    totals = flattened.group_by("owners", use_threads=False).aggregate(
        [("counts", "sum")]
    )
    return pa.table({"set_id": totals["owners"], "private": totals["counts_sum"]})
