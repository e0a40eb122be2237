"""Encode text to BPE token ids and decode it back, in a single pass without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from tablewright.llm.arrays import from_list_array
from tablewright.llm.frames import with_computed_columns
from tablewright.llm.vocabulary import Vocabulary

# BPE merges run once per distinct word in a slice, so larger slices reduce repeated work.
ENCODING_SLICE_SIZE = 2**23

_DECODE_BATCH_TOKENS = 2**16


def encode(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] | None = None
) -> DataFrame:
    """Tokenize the full ``text`` into an ``ids`` column, which is empty for null or empty text.

    Special tokens that appear literally in the text are mapped to their ids. Words of any length
    are processed with a fixed-size buffer. Returns every row with the ``keep`` columns (default:
    all), replacing any existing ``ids`` column.
    """

    def encode_slice(texts: pa.Array) -> list:
        return [vocabulary.encode(texts)]

    return with_computed_columns(
        docs, encode_slice, "ids array<int>", keep, slice_size=ENCODING_SLICE_SIZE
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add or replace ``decoded`` with the text of ``ids``. Null and unknown ids produce no text."""

    def decode_slice(ids: pa.Array) -> list:
        return [_decode_batch(vocabulary, ids)]

    return with_computed_columns(
        df, decode_slice, "decoded string", keep, inputs=["ids"]
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] | None = None
) -> DataFrame:
    """Encode and then decode in one Python worker, to get the text as a model will see it."""

    def round_trip_slice(texts: pa.Array) -> list:
        ids = vocabulary.encode(texts)
        return [ids, _decode_batch(vocabulary, ids)]

    schema = "ids array<int>, decoded string"
    return with_computed_columns(
        docs, round_trip_slice, schema, keep, slice_size=ENCODING_SLICE_SIZE
    )


def _decode_batch(vocabulary: Vocabulary, id_lists: pa.Array) -> list[str]:
    values, offsets = from_list_array(id_lists)
    ids = values.fill_null(-1).to_numpy()
    texts = []
    for start, end in pairwise(offsets.tolist()):
        chunks = (
            ids[i : min(i + _DECODE_BATCH_TOKENS, end)]
            for i in range(start, end, _DECODE_BATCH_TOKENS)
        )
        texts.append("".join(vocabulary.decode(chunks)))
    return texts
