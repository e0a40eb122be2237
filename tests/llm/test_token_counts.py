"""Tests that incremental token totals match a full recount, even when batches are redelivered."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewright import Warehouse
from tablewright.llm import jobs
from tablewright.llm.token_counts import TokenRollup, count_tokens
from tablewright.llm.vocabulary import Vocabulary, get_tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, with_clashing_columns
from tests.support import to_multiset, make_df

COUNTS_SCHEMA = (
    "doc_id long, source string, lang string, tokenizer string, n_tokens long"
)


def aggregate_counts_reference(rows):
    doc_counts, token_counts = Counter(), Counter()
    for _, *group, count in rows:
        doc_counts[*group] += 1
        token_counts[*group] += count or 0
    return to_multiset(
        (*group, doc_counts[group], token_counts[group]) for group in doc_counts
    )


def test_rollup_applies_inserts_updates_and_deletes_exactly_once(spark, warehouse):
    rng, state, batches = random.Random(11), {}, []
    for batch_id in range(3):
        deleted_ids = rng.sample(range(30), 8)
        counts = {
            (n, version): (
                n,
                rng.choice("ab"),
                rng.choice(["x", None]),
                version,
                rng.randrange(9),
            )
            for n in rng.sample(range(30), 15)
            for version in rng.sample(["v1", "v2"], rng.randint(1, 2))
        }
        state = {
            key: row for key, row in state.items() if key[0] not in deleted_ids
        } | counts
        batches.append(
            (
                make_df(spark, COUNTS_SCHEMA, counts.values()),
                make_df(spark, "doc_id long", zip(deleted_ids)),
            )
        )
        rollup = TokenRollup(Warehouse(spark, warehouse.root))
        assert rollup.commit(batch_id, *batches[-1]) and not rollup.commit(
            0, *batches[0]
        )
        assert to_multiset(rollup.totals()) == aggregate_counts_reference(
            state.values()
        )
    assert (
        rollup.commit("end", deleted=spark.range(30).toDF("doc_id"))
        and rollup.totals().isEmpty()
    )


def test_rollup_handles_edge_cases_empty_batches_and_failed_commits(spark, warehouse):
    rollup = TokenRollup(warehouse)
    assert (
        rollup.commit("empty", make_df(spark, COUNTS_SCHEMA, []))
        and rollup.totals().isEmpty()
    )
    expected_rows = [
        (1, "a", "x", "v", 7),
        (2, None, None, "v", None),
        *[(None, "a", "x", "v", 2)] * 2,
    ]
    batch_df = make_df(
        spark, COUNTS_SCHEMA, [*expected_rows, expected_rows[0], (1, "b", "x", "v", 3)]
    )
    with pytest.raises(Exception, match="made to fail"):
        rollup.commit(
            "odd", batch_df.filter(F.raise_error(F.lit("made to fail")).isNull())
        )
    assert rollup.commit(
        "odd", with_clashing_columns(batch_df, "n_documents", "entry", "rows")
    )
    assert to_multiset(rollup.totals()) == aggregate_counts_reference(expected_rows)


def test_counts_match_tokenizers_library(spark):
    paths = [
        get_tokenizer_path(name) for name in (jobs.BYTE_TOKENIZER, jobs.WORD_TOKENIZER)
    ]
    vocabularies = list(map(Vocabulary, paths))
    rows = [*EDGE_CASE_ROWS, (1, "Long text. " * 50_000)]
    docs = with_clashing_columns(
        make_documents(spark, rows), "source", "lang", "tokenizer", "count_0"
    )
    expected = [
        (
            doc_id,
            "source",
            "lang",
            vocabulary.version,
            len(tokenizer.encode(text or "")),
        )
        for vocabulary, tokenizer in zip(vocabularies, map(Tokenizer.from_file, paths))
        for doc_id, text in rows
    ]
    assert to_multiset(count_tokens(docs, vocabularies)) == to_multiset(expected)
