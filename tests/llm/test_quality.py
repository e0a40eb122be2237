"""Tests that text statistics are exact and the model is accurate and calibrated on held-out data."""

import random
from collections import Counter

import pytest

from tablewright.llm import jobs
from tablewright.llm.quality import score_quality, train_quality_model
from tablewright.llm.text_statistics import STATISTICS
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_random_words,
    run_sql,
    with_clashing_columns,
    split_words,
)
from tests.support import to_multiset, make_df

LABELS_SCHEMA = "doc_id long, quality int"


def quality_metrics_reference(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_statistics_and_base_rules_match_reference_on_arbitrary_text(spark):
    rng = random.Random(12)
    fragments = [
        "a ",
        "a ",
        "b\n",
        "\n",
        " \n",
        "\xe9#",
        "<😀>\r\n",
        "\xa0",
        "\x1c",
        "\x0c",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(80)))) for n in range(300)
    ]
    rows += [*EDGE_CASE_ROWS, (400, " ".join(make_random_words(rng, 150_000)))]
    docs = with_clashing_columns(
        make_documents(spark, rows), "kept", "good", "draw", "quality"
    )
    labels = [
        *((doc_id, len(text or "") % 2) for doc_id, text in rows),
        (1, None),
        (2, 0),
        (2, 1),
    ]
    model = train_quality_model(
        docs, make_df(spark, LABELS_SCHEMA, labels), max_bytes=50_000
    )
    scored = score_quality(docs, model)
    expected = [(doc_id, *quality_metrics_reference(text)) for doc_id, text in rows]
    assert to_multiset(
        scored.select("doc_id", *STATISTICS, "base_failed")
    ) == to_multiset(expected)
    assert scored.filter("kept != (NOT base_failed AND probability >= 0.5)").isEmpty()


@pytest.mark.parametrize(("labels", "probability"), [([], 1 / 2), ([(9004, 1)], 2 / 3)])
def test_model_falls_back_to_prior_when_a_class_is_missing(spark, labels, probability):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    model = train_quality_model(docs, make_df(spark, LABELS_SCHEMA, labels))
    assert set(to_multiset(score_quality(docs, model).select("probability"))) == set(
        to_multiset([(probability,)])
    )
    assert score_quality(make_documents(spark, []), model).isEmpty()


def test_model_is_accurate_and_calibrated_on_held_out_rows(spark, medium_dir):
    docs = jobs.read_table(spark, medium_dir)
    labels = jobs.read_table(spark, medium_dir, "labels")
    model = train_quality_model(docs, labels.filter("doc_id % 3 != 0"))
    rows = (
        score_quality(docs, model)
        .join(labels.filter("doc_id % 3 = 0"), "doc_id")
        .collect()
    )
    num_correct = sum(row.kept == row.quality for row in rows)
    assert num_correct >= 0.93 * len(rows) and num_correct > sum(
        row.base_failed != row.quality for row in rows
    )
    assert abs(sum(row.probability - row.quality for row in rows)) < 0.05 * len(rows)
    assert sum((row.probability - row.quality) ** 2 for row in rows) < 0.07 * len(rows)


def test_job_statistics_match_reference(spark, small_dir):
    texts = to_multiset(run_sql(small_dir, "SELECT doc_id, text FROM documents"))
    actual = jobs.quality_verdicts(spark, small_dir).drop("kept", "probability")
    assert to_multiset(actual) == to_multiset(
        (doc_id, *quality_metrics_reference(text)) for doc_id, text in texts
    )
