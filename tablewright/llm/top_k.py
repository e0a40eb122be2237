"""Exact top-k search by inner product, with the threshold algorithm (Fagin, Lotem and Naor, 2001).

The corpus and the queries are partitioned into blocks of bounded size, and each task searches one
corpus block for one query block. It sorts the block once per dimension and scans those lists,
descending for a positive query component and ascending for a negative one. No unseen vector can
score more than the query's inner product with the values at the current depth, so a query stops as
soon as its k-th score exceeds that bound. Spark then merges the per-block results.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.arrays import from_list_array, parent_indices, ranges

_QUERY_BATCH_SIZE = 64
_INT64_INFO = np.iinfo(np.int64)
_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null if any is null or not finite."""
    all_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    corpus_block: int = 2**15,
    query_block: int = 2**15,
) -> DataFrame:
    """Return up to ``k`` vectors with the highest inner product for each query.

    Both inputs have an integer ``vec_id`` and an integer ``vector``; other columns are ignored.
    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id.
    ``exclude_self`` drops matches on the query's own id. Rows with a null id, vector or component
    are skipped, and duplicate ids keep the smallest vector. Shorter vectors are zero-padded. Scores
    are exact, and clamped if they exceed 64 bits. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries, num_query_blocks = _assign_blocks(queries, "query_block", query_block)
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    corpus, num_corpus_blocks = _assign_blocks(
        corpus, "corpus_block", corpus_block, least=parallelism
    )

    def replicate_and_group(df: DataFrame, block_column: str, num_blocks: int):
        replicated = df.withColumn(
            block_column, F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        return replicated.groupBy("corpus_block", "query_block")

    def search(query_table: pa.Table, corpus_table: pa.Table) -> pa.Table:
        return _search_block(query_table, corpus_table, k, exclude_self)

    block_pairs = replicate_and_group(
        queries, "corpus_block", num_corpus_blocks
    ).cogroup(replicate_and_group(corpus, "query_block", num_query_blocks))
    hits = block_pairs.applyInArrow(search, "query_id long, vec_id long, score long")
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(rank_window).alias("rank")
    return hits.select("query_id", rank, "vec_id", "score").filter(F.col("rank") <= k)


class SortedLists:
    """An index over a block of ``vectors``, with one sorted list per dimension."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._vectors = vectors
        self._rows = np.argsort(vectors, axis=0)
        self._values = np.take_along_axis(vectors, self._rows, axis=0)

    def search(
        self, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the top ``k`` row indices, their scores and the scan depth for each query.

        Ties go to the earlier row. All queries scan the lists together, doubling the depth at each
        step, and share their candidates, so scoring takes one matrix product per step.
        """
        num_vectors = len(self._vectors)
        k = min(k, len(self._vectors))
        rows = np.tile(np.arange(k), (len(queries), 1))
        scores = queries @ self._vectors[:k].T
        seen = np.arange(num_vectors) < k
        depths = np.zeros(len(queries), np.int64)
        active = np.flatnonzero((queries != 0).any(axis=1))
        depth = 0
        while len(active) and not seen.all():
            active_queries = queries[active]
            depth_range = slice(depth, min(num_vectors, max(k, 2 * depth)))
            depth = depths[active] = depth_range.stop
            candidates = np.flatnonzero(self._met(active_queries, depth_range) & ~seen)
            seen[candidates] = True
            rows[active], scores[active] = _select_top_k(
                np.hstack(
                    [
                        rows[active],
                        np.broadcast_to(candidates, (len(active), len(candidates))),
                    ]
                ),
                np.hstack(
                    [scores[active], active_queries @ self._vectors[candidates].T]
                ),
                k,
            )
            active = active[scores[active, -1] <= self._bounds(active_queries, depth)]
        return *_select_top_k(rows, scores, k), depths

    def _met(self, queries: np.ndarray, depth_range: slice) -> np.ndarray:
        """Return a mask of the rows within ``depth_range`` in any list that the queries scan."""
        mask = np.zeros(len(self._vectors), bool)
        mask[self._rows[::-1][depth_range, (queries > 0).any(axis=0)]] = True
        mask[self._rows[depth_range, (queries < 0).any(axis=0)]] = True
        return mask

    def _bounds(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """Return each query's upper bound on the score of a vector still unseen at ``depth``."""
        highest = self._values[-depth]
        lowest = self._values[depth - 1]
        return np.maximum(queries, 0) @ highest + np.minimum(queries, 0) @ lowest


def _select_top_k(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the top ``k`` candidates per query, by descending score, then ascending row index."""
    query_idx, candidate_idx = np.nonzero(
        scores >= np.partition(scores, -k, axis=1)[:, [-k]]
    )
    rows, scores, query_range = (
        rows[query_idx, candidate_idx],
        scores[query_idx, candidate_idx],
        np.arange(len(scores)),
    )
    order = np.lexsort((rows, -scores, query_idx))
    selected = order[np.searchsorted(query_idx, query_range)[:, None] + np.arange(k)]
    return rows[selected], scores[selected]


def _assign_blocks(
    df: DataFrame, block_column: str, block_size: int, least: int = 1
) -> tuple[DataFrame, int]:
    """Hash valid rows into blocks, and return them with the block count.

    Rows are deduplicated by id so that a repeated id cannot skew its block.
    """
    typed = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    valid = typed.dropna().filter(F.forall("vector", lambda x: x.isNotNull()))
    deduplicated = valid.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    num_blocks = max(least, math.ceil(df.count() / block_size))
    return (
        deduplicated.withColumn(
            block_column, F.pmod(F.hash("vec_id"), F.lit(num_blocks))
        ),
        num_blocks,
    )


def _to_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ids and a zero-padded matrix with one row per id."""
    ids = table["vec_id"].to_numpy()
    values, offsets = from_list_array(table["vector"].combine_chunks())
    lengths = np.diff(offsets)
    matrix = np.zeros((len(ids), lengths.max()), np.int64)
    matrix[parent_indices(lengths), ranges(0, lengths)] = values.to_numpy()
    order = np.argsort(ids)
    return ids[order], matrix[order]


def _search_block(
    query_table: pa.Table, corpus_table: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    if not len(query_table) or not len(corpus_table):
        return _HITS_SCHEMA.empty_table()
    (query_ids, queries), (vec_ids, vectors) = _to_matrix(query_table), _to_matrix(
        corpus_table
    )
    num_dims = min(queries.shape[1], vectors.shape[1])
    # Doubles multiply fastest, and are exact as long as no sum can reach 2**53.
    max_product = math.prod(
        np.abs(matrix.astype(float)).max(initial=1) for matrix in (queries, vectors)
    )
    exact_dtype = float if max_product * num_dims < 2**52 else object
    index = SortedLists(vectors[:, :num_dims].astype(exact_dtype))
    batches = np.array_split(
        queries[:, :num_dims], math.ceil(len(queries) / _QUERY_BATCH_SIZE)
    )
    results = [
        index.search(batch.astype(exact_dtype), k + exclude_self) for batch in batches
    ]
    rows, scores, _ = map(np.concatenate, zip(*results))
    hit_query_ids = np.repeat(query_ids, rows.shape[1])
    hit_vec_ids = vec_ids[rows.ravel()]
    scores = np.clip(scores.ravel(), _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
    hits = pa.table([hit_query_ids, hit_vec_ids, scores], schema=_HITS_SCHEMA)
    return hits.filter(hit_query_ids != hit_vec_ids) if exclude_self else hits
