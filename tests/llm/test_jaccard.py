"""Tests that the Jaccard similarity join exactly matches a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from tablewright.llm import jaccard, jobs, jobs_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_random_words,
    run_sql,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_table, to_multiset


def shingles(text):
    words = [word.encode().lower() for word in split_words(text)]
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def links(rows):
    shingle_sets = [
        (doc_id, shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    for (left_id, left), (right_id, right) in combinations(
        sorted(shingle_sets, key=lambda s: s[0]), 2
    ):
        if left and 100 * len(left & right) >= 75 * len(left | right):
            yield left_id, right_id, len(left & right) / len(left | right)


def connected_components_reference(rows):
    component_ids = {doc_id: doc_id for doc_id, _ in rows}
    for left_id, right_id, _ in links(rows):
        low, high = sorted([component_ids[left_id], component_ids[right_id]])
        component_ids = {
            doc_id: low if label == high else label
            for doc_id, label in component_ids.items()
        }
    return [
        (doc_id, len(shingles(text)), component_ids[doc_id]) for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def rows():
    """Build texts on both sides of the threshold: edits, sliding windows and a shared passage."""
    rng = random.Random(4)
    base = make_random_words(rng, 90)
    chain = make_random_words(rng, 300)
    passage = make_random_words(rng, 34)
    texts = [
        [word if rng.random() > 0.025 else f"x{n}" for word in base] for n in range(70)
    ]
    texts += [chain[i : i + 46] for i in range(0, 250, 6)]
    texts += [make_random_words(rng, rng.randrange(2, 12)) + passage for _ in range(45)]
    texts += [
        ["A", "b"],
        ["a", "B"],
        ["\xc9"],
        ["\xe9"],
        [],
        list("abcdefg"),
        list("abcdefgh"),
    ]
    rng.shuffle(texts)
    return [(n, " ".join(words)) for n, words in enumerate(texts)]


def test_components_match_reference_on_borderline_long_and_edge_case_rows(spark, rows):
    long_doc = make_random_words(random.Random(5), 120_000)
    rows = [
        *rows,
        *EDGE_CASE_ROWS,
        (800, " ".join(long_doc)),
        (801, " ".join(long_doc[9_000:])),
        (None, "a b"),
    ]
    actual = jaccard.find_similarity_components(
        with_clashing_columns(make_documents(spark, rows))
    )
    assert to_multiset(actual) == to_multiset(connected_components_reference(rows))


def test_components_match_reference_without_preclustering(spark, rows, monkeypatch):
    monkeypatch.setattr(jaccard, "_CLUSTERS_PER_SET", 0)
    assert to_multiset(
        jaccard.find_similarity_components(make_documents(spark, rows))
    ) == to_multiset(connected_components_reference(rows))


def test_finds_all_similar_pairs_between_distinct_shingle_sets(
    spark, rows, as_if_large, monkeypatch
):
    monkeypatch.setattr(jaccard, "_GROUP_SETS", 3)
    representative_ids = {}
    members = [
        (doc_id, representative_ids.setdefault(shingles(text), doc_id))
        for doc_id, text in rows
    ]
    actual = jaccard.find_similar_pairs(make_documents(spark, rows))
    assert to_multiset(actual.members) == to_multiset(members)
    assert to_multiset(actual.pairs) == to_multiset(
        links([rows[doc_id] for doc_id in representative_ids.values()])
    )


def test_drop_near_duplicates_keeps_distinct_text_with_same_id(spark):
    originals = [(1, "a b c"), (2, "d e f"), (4, None), (None, "a b c")]
    duplicates = [(2, "A b c"), (3, "d e f"), (1, "a b c"), (4, None), (None, "a b c")]
    docs = with_clashing_columns(
        make_documents(spark, originals + duplicates), "copy", "place"
    )
    deduped = jaccard.drop_near_duplicates(docs)
    assert deduped.columns == docs.columns and to_multiset(
        deduped.select("doc_id", "text")
    ) == to_multiset(originals)


def test_empty_input_returns_no_rows(spark):
    assert jaccard.find_similarity_components(make_documents(spark, [])).isEmpty()


def test_near_duplicate_components_match_reference_sql(spark, medium_dir):
    expected = run_sql(medium_dir, jobs_sql.NEAR_DUPLICATE_COMPONENTS_SQL)
    assert_same_table(
        jobs.near_duplicate_components(spark, medium_dir).toArrow(), expected
    )
