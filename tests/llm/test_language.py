"""Tests for language identification on held-out documents and rejection of low-confidence texts."""

import random

import pytest

from tablewright.llm import jobs
from tablewright.llm.language import identify_languages, train_dictionaries
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_random_words,
    with_clashing_columns,
)
from tests.support import to_multiset, make_df

LABELLED_SCHEMA = "text string, lang string"

# Two synthetic languages with disjoint vocabularies.
WORDS = {
    "xx": make_random_words(random.Random(1), 60),
    "yy": make_random_words(random.Random(2), 60, "абвгде"),
}


def make_random_text(lang, word_count, seed=0):
    return " ".join(random.Random(seed).choices(WORDS[lang], k=word_count))


@pytest.fixture(scope="module")
def examples():
    rows = [
        (make_random_text(lang, 200, seed), lang)
        for lang in WORDS
        for seed in range(1, 6)
    ]
    return [*rows, (None, "zz"), ("123 !", "zz"), ("unlabelled words", None)]


def test_training_enforces_limits_and_ignores_row_order_and_duplicates(spark, examples):
    dictionaries = train_dictionaries(make_df(spark, LABELLED_SCHEMA, examples), 2_048)
    shuffled = make_df(spark, LABELLED_SCHEMA, examples[::-1] * 2).repartition(3)
    assert dictionaries == train_dictionaries(
        with_clashing_columns(shuffled, "draw", "piece"), 2_048
    )
    assert (
        list(dictionaries) == ["xx", "yy"]
        and max(map(len, dictionaries.values())) <= 2_048
    )
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_dictionaries(shuffled, max_languages=1)


def test_accepts_unambiguous_texts_and_rejects_ties_and_non_alphabetic_texts(
    spark, examples
):
    dictionaries = train_dictionaries(make_df(spark, LABELLED_SCHEMA, examples))
    rows = [
        (1, make_random_text("xx", 9).upper()),
        (2, make_random_text("yy", 100_000)),
        (3, "qqq"),
        (4, "1 + 2 😀"),
    ]
    docs = with_clashing_columns(
        make_documents(spark, rows + EDGE_CASE_ROWS), "lang_pred", "rejected"
    )
    predictions = identify_languages(docs, dictionaries).collect()
    predictions_by_id = {
        row.doc_id: (row.lang_pred, row.rejected) for row in predictions
    }
    assert [predictions_by_id[n] for n in (1, 2, 3)] == [
        ("xx", False),
        ("yy", False),
        ("xx", True),
    ]
    assert {predictions_by_id[n] for n in (4, 9001, 9002, 9003)} == {("und", True)}
    assert len(predictions) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predictions
    )


def test_identifies_two_word_texts_and_rejects_unknown_language(spark, examples):
    dictionaries = train_dictionaries(make_df(spark, LABELLED_SCHEMA, examples))
    short_rows = [
        (make_random_text(lang, 2, seed), lang)
        for lang in WORDS
        for seed in range(10, 60)
    ]
    unknown_lang_rows = [
        (" ".join(make_random_words(random.Random(seed), 40, "jqvwxyz")), None)
        for seed in range(20)
    ]
    predictions = identify_languages(
        make_df(spark, LABELLED_SCHEMA, short_rows + unknown_lang_rows), dictionaries
    ).collect()
    accepted = [row for row in predictions if not row.rejected]
    assert all(row.lang_pred == row.lang for row in accepted)
    assert len(accepted) >= 0.95 * len(short_rows)


def test_handles_single_language_no_languages_and_empty_input(spark):
    docs = make_documents(
        spark, [(1, make_random_text("xx", 30)), (2, make_random_text("yy", 30))]
    )
    single_lang_predictions = identify_languages(
        docs, {"xx": make_random_text("xx", 500).encode()}
    )
    assert to_multiset(
        single_lang_predictions.select("doc_id", "lang_pred", "rejected")
    ) == to_multiset([(1, "xx", False), (2, "xx", True)])
    empty_dictionaries = train_dictionaries(make_df(spark, LABELLED_SCHEMA, []))
    assert set(to_multiset(identify_languages(docs, empty_dictionaries, keep=[]))) == {
        ("und", 0, True)
    }
    assert identify_languages(docs.limit(0), empty_dictionaries).isEmpty()


def test_language_predictions_are_accurate_on_held_out_documents(spark, medium_dir):
    predictions = jobs.language_predictions(spark, medium_dir).filter("held_out")
    rows = predictions.join(jobs.read_table(spark, medium_dir), "doc_id").collect()
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.99 * len(rows) > 0
    assert sum(row.rejected for row in rows) <= 0.01 * len(rows)
