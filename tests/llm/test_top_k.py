"""Tests that the threshold algorithm matches brute-force top-k and terminates early when possible."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import jobs, jobs_sql
from tablewright.llm.top_k import SortedLists, _assign_blocks, quantize, top_k
from tests.llm.corpora import run_sql, with_clashing_columns
from tests.support import assert_same_table, to_multiset, make_df

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def top_k_reference(vectors, k):
    for query_id, query in vectors.items():
        scores = {
            vec_id: sum(map(math.prod, zip(query, vector)))
            for vec_id, vector in vectors.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        )


def test_matches_reference_with_ties_edge_cases_and_multiple_blocks(spark):
    rng = random.Random(10)
    vectors = {vec_id: rng.choices(range(-2, 3), k=3) for vec_id in range(150)}
    vectors |= {
        200: [],
        201: [0, 0, 0],
        202: [1],
        203: [1, 1, 1, 9],
        204: [2**58 + 1, 1, 0],
    }
    invalid_rows = [
        (300, None),
        (301, [1, None, 1]),
        (None, [9, 9, 9]),
        (5, vectors[5]),
        (6, [9, 9, 9]),
    ]
    df = with_clashing_columns(
        make_df(spark, VECTORS_SCHEMA, [*vectors.items(), *invalid_rows]), "query_block"
    )
    assert to_multiset(top_k(df, df, corpus_block=40, query_block=60)) == to_multiset(
        top_k_reference(vectors, 5)
    )


def test_skewed_vec_id_does_not_exceed_block_size(spark):
    df = spark.range(3_000).selectExpr(
        "if(id % 2 = 0, 7, id) AS vec_id", "array(id) AS vector"
    )
    blocks, _ = _assign_blocks(df, "block", 100)
    assert max(to_multiset(blocks.select("block")).values()) <= 100
    assert to_multiset(blocks.filter("vec_id = 7").select("vector")) == to_multiset(
        [([0],)]
    )


def test_handles_few_or_no_candidates_and_int64_score_overflow(spark):
    df = make_df(spark, VECTORS_SCHEMA, [(1, [2**62]), (2, [4])])
    assert to_multiset(top_k(df, df)) == to_multiset(
        [(1, 1, 2, 2**63 - 1), (2, 1, 1, 2**63 - 1)]
    )
    assert top_k(df, df.limit(0)).isEmpty() and top_k(df.limit(0), df).isEmpty()


@pytest.mark.parametrize("spread", [3, 1_000])
def test_search_terminates_early_with_exact_results(spread):
    rng = np.random.default_rng(spread)
    vectors, queries = (
        rng.integers(-spread, spread, (n, 2)).astype(float) for n in (5_000, 40)
    )
    for query in queries:
        (indices,), _, (depth,) = SortedLists(vectors).search(query[None], 5)
        assert (
            indices.tolist()
            == np.argsort(-(vectors @ query), kind="stable")[:5].tolist()
        )
        assert depth < len(vectors) / 3


def test_quantize_floors_values_and_returns_null_for_non_finite_input(spark):
    rows = [([0.5, -0.001],), ([math.nan],), ([-math.inf],), ([1.0, None],), (None,)]
    actual = make_df(spark, "v array<float>", rows).select(quantize(F.col("v")))
    assert to_multiset(actual) == to_multiset([([128, -1],), *[(None,)] * 4])


def test_job_matches_reference_sql(spark, medium_dir):
    expected = run_sql(medium_dir, jobs_sql.NEAREST_VECTORS_SQL)
    assert_same_table(jobs.nearest_vectors(spark, medium_dir).toArrow(), expected)
