"""Tests that BPE encoding and decoding match the tokenizers library and use enough lookahead."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tablewright.llm import bpe, jobs
from tablewright.llm.arrays import to_list_array, from_binary_array
from tablewright.llm.transducer import MergeTransducer
from tablewright.llm.vocabulary import Vocabulary, get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    run_sql,
    with_clashing_columns,
)
from tests.support import to_multiset

BYTES = list(range(256))

TEXT_FRAGMENTS = [
    *map(chr, range(0x260)),
    *"   \n\n\t'''stredlmS\N{GREEK CAPITAL LETTER SIGMA}\N{COMBINING ACUTE ACCENT}中文😀"
    * 8,
    *"\N{IDEOGRAPHIC SPACE}\N{LINE SEPARATOR}\N{OGHAM SPACE MARK}\N{MEDIUM MATHEMATICAL SPACE}"
    * 8,
    *["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>"] * 5,
]


@pytest.fixture(scope="module", params=[jobs.BYTE_TOKENIZER, jobs.WORD_TOKENIZER])
def both(request):
    path = get_tokenizer_path(request.param)
    return Vocabulary(path), Tokenizer.from_file(path)


def round_trip_reference(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def merge_reference(word, merges):
    tokens = list(word)
    for left, right, merged in merges:
        for i in range(len(tokens)):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
    return tokens


def run_transducer(transducer, words):
    return to_list_array(
        *transducer.run(*from_binary_array(pa.array(words)))
    ).to_pylist()


def test_encode_and_decode_match_reference_tokenizer(spark, both):
    vocabulary, tokenizer = both
    rng = random.Random(6)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(3_000)
    ]
    texts += [
        "a" * 100_001,
        "".join(rng.choices("etaoinshr", k=10_000)),
        "many words, " * 50_000,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    docs = with_clashing_columns(make_documents(spark, rows), "ids", "decoded")
    actual = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).select(
        "doc_id", "ids", "decoded"
    )
    assert to_multiset(actual) == to_multiset(
        (doc_id, *round_trip_reference(tokenizer, text)) for doc_id, text in rows
    )
    assert bpe.round_trip(make_documents(spark, []), vocabulary).isEmpty()


def test_incremental_decode_matches_reference_on_invalid_utf8(both):
    vocabulary, tokenizer = both
    ids = np.random.default_rng(7).integers(0, 400, 3_000)
    text = "".join(vocabulary.decode(np.split(np.append(ids, 10**6), len(ids) + 1)))
    assert text == tokenizer.decode(ids.tolist(), skip_special_tokens=False)


@pytest.mark.parametrize("seed", range(30))
def test_transducer_with_minimal_buffer_matches_whole_word_merge(seed):
    rng, pairs = random.Random(seed), {}
    for _ in range(rng.randrange(3, 14)):
        token_ids = [0, 1, *pairs.values()]
        pairs.setdefault(
            (rng.choice(token_ids), rng.choice(token_ids)), 256 + len(pairs)
        )
    merges = [(*pair, merged) for pair, merged in pairs.items()]
    words = [bytes(rng.choices([0, 1], k=rng.randrange(200))) for _ in range(20)]
    transducer = MergeTransducer(merges, BYTES, BYTES, step=1)
    assert run_transducer(transducer, words) == [
        merge_reference(word, merges) for word in words
    ]


def test_lookahead_covers_merge_chain_where_last_byte_changes_first_token():
    merges = [(byte, byte + 1, 256 + byte) for byte in reversed(range(20))]
    transducer = MergeTransducer(merges, BYTES, BYTES, step=1)
    words = [bytes(range(20)) * 3, bytes(range(21)) * 3]
    short_word_tokens, long_word_tokens = run_transducer(transducer, words)
    assert transducer.lookahead == 20 and short_word_tokens[0] != long_word_tokens[0]
    assert [short_word_tokens, long_word_tokens] == [
        merge_reference(word, merges) for word in words
    ]


def test_encoding_digests_match_reference_tokenizer(spark, small_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(jobs.WORD_TOKENIZER))
    expected = []
    for doc_id, text in to_multiset(
        run_sql(small_dir, "SELECT doc_id, text FROM documents")
    ):
        ids, decoded = round_trip_reference(tokenizer, text)
        digests = (
            hashlib.sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), decoded)
        )
        expected.append((doc_id, len(ids), *digests))
    assert to_multiset(jobs.encoding_digests(spark, small_dir)) == to_multiset(expected)
