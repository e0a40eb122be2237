"""Tests that substring deduplication matches a brute-force sliding-window reference."""

import random

import pyarrow as pa

from tablewright.llm import jobs, jobs_sql, substring_dedup
from tablewright.llm.substring_dedup import remove_repeated_spans
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_random_words,
    run_sql,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_table, to_multiset


def deduplicate_reference(rows, window_size):
    tokenized = [(doc_id, split_words(text)) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - window_size + 1):
            first_doc_by_ngram.setdefault(
                tuple(words[start : start + window_size]), doc_id
            )
    for doc_id, words in tokenized:
        removed = set()
        for start in range(len(words) - window_size + 1 if doc_id is not None else 0):
            if first_doc_by_ngram[tuple(words[start : start + window_size])] < doc_id:
                removed.update(range(start, start + window_size))
        yield doc_id, len(words), len(removed), [
            w for i, w in enumerate(words) if i not in removed
        ]


def collect_dedup_results(deduped_df):
    return to_multiset(
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in deduped_df.collect()
    )


def test_matches_reference_on_graph_with_branches_and_cycles(spark, as_if_large):
    rng = random.Random(1)
    rows = [
        (n % 37, " ".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(40)
    ]
    rows += [
        (50, "a " * 40),
        (51, "a " * 90),
        (52, "a b " * 30),
        rows[3],
        (None, rows[5][1]),
    ]
    assert collect_dedup_results(
        remove_repeated_spans(make_documents(spark, rows), 9)
    ) == to_multiset(deduplicate_reference(rows, 9))


def test_matches_reference_on_duplicates_edits_long_texts_and_edge_cases(spark):
    rng = random.Random(2)
    passage = make_random_words(rng, 120)
    long_passage = make_random_words(rng, 200_000)
    texts = [
        passage[:49],
        passage + passage,
        passage[:49],
        passage[10:60],
        long_passage,
        long_passage[70_000:75_000],
    ]
    for _ in range(30):
        edited = [word if rng.random() > 0.01 else word.upper() for word in passage]
        texts.append(
            make_random_words(rng, 20)
            + edited[rng.randrange(40) :]
            + make_random_words(rng, 5)
        )
    rows = [
        (n, rng.choice([" ", "\n", " \t"]).join(words)) for n, words in enumerate(texts)
    ]
    docs = with_clashing_columns(make_documents(spark, rows + EDGE_CASE_ROWS))
    deduped_df = remove_repeated_spans(docs)
    assert collect_dedup_results(deduped_df) == to_multiset(
        deduplicate_reference(rows + EDGE_CASE_ROWS, 50)
    )
    assert set(to_multiset(deduped_df.select("variant", "spans"))) == {
        ("variant", "spans")
    }


def test_exact_duplicate_is_one_unitig_and_remaining_whitespace_is_preserved(spark):
    passage = " ".join(make_random_words(random.Random(3), 400))
    docs = make_documents(spark, [(1, passage), (2, passage)])
    (candidate,) = substring_dedup._find_candidate_spans(
        docs.selectExpr("text", "doc_id", "0 variant"), 50
    ).collect()
    (span,) = candidate.spans
    assert (candidate.doc_id, span.start, span.words) == (2, 0, 400)

    aligned_span = {**span.asDict(), "start": 2}
    misaligned_span = {**span.asDict(), "start": 1}
    texts = pa.array([f" a\tb\n{passage}  c\n\nd "] * 2)
    deduped, _, counts, removed = substring_dedup._remove_verified_spans(
        texts, pa.array([[aligned_span], [misaligned_span]])
    )
    assert (deduped[0], counts, removed) == (
        b" a\tb\nc\n\nd ",
        [400, 0],
        [[(2, 402)], []],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_documents(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, medium_dir):
    expected = run_sql(medium_dir, jobs_sql.REPEATED_SPAN_REMOVAL_SQL)
    assert_same_table(jobs.repeated_span_removal(spark, medium_dir).toArrow(), expected)
