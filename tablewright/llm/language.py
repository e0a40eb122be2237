"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary sampled from its training text. A text
compresses best with its own language's dictionary, and the margin over the runner-up measures
confidence. A fast profile classifies most texts; low-margin texts are retried with a deeper search.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.arrays import lengths_to_offsets, segment_sums
from tablewright.llm.frames import with_computed_columns, map_slices

UNDETERMINED = "und"

_SAMPLE_CHUNK_BYTES = 256
# Sample each language in this many buckets first, so no single task receives all its candidates.
_SAMPLE_BUCKETS = 256
# Compress long texts in chunks; otherwise matches within the text dominate and shrink the margins.
_CHUNK_BYTES = 2048
_SLICE_SIZE = 2**23
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_IGNORED_BYTES = (string.digits + string.punctuation).encode()
_CONFIDENT_MARGIN = 0.1


class _CompressionProfile(NamedTuple):
    """Zstandard match search parameters and the padding added around each chunk."""

    search: Mapping[str, int]
    before: bytes = b""
    after: bytes = b""


# The fastest mode leaves literals uncompressed, so the output size depends only on the matches.
_FAST_PROFILE = _CompressionProfile(
    dict(strategy=zstandard.STRATEGY_FAST, target_length=1, min_match=5, hash_log=16)
)
# A block that compresses poorly is stored raw, giving the same size for every language. Zero
# padding always compresses, so savings show even on very short texts. The spaces let the first and
# last words match in full.
_THOROUGH_PROFILE = _CompressionProfile(
    dict(
        strategy=zstandard.STRATEGY_LAZY2,
        min_match=4,
        search_log=6,
        hash_log=17,
        chain_log=17,
    ),
    before=b" ",
    after=b" " + bytes(64),
)


def train_dictionaries(
    docs: DataFrame, dictionary_bytes: int = 2**16, max_languages: int = 1000
) -> dict[str, bytes]:
    """Build a dictionary of at most ``dictionary_bytes`` for each ``lang`` in ``docs``.

    Texts are split into chunks, and the distinct chunks with the lowest hashes are kept. This gives
    a uniform sample that is independent of row order and duplicates. Rows with a null ``lang`` or
    no letters are ignored. To bound the result size, raises ``ValueError`` if there are more than
    ``max_languages`` languages.
    """
    sample_size = max(1, dictionary_bytes // _SAMPLE_CHUNK_BYTES)
    labelled = docs.select("text", F.col("lang").cast("string")).dropna()
    sample_chunks = partial(_select_lowest_hash_chunks, sample_size)
    candidates = map_slices(
        labelled, sample_chunks, "lang string, draw long, piece binary", _SLICE_SIZE
    )
    for partition_cols in (["lang", F.col("draw") % _SAMPLE_BUCKETS], ["lang"]):
        rank = F.dense_rank().over(Window.partitionBy(*partition_cols).orderBy("draw"))
        candidates = candidates.withColumn("place", rank).filter(
            F.col("place") <= sample_size
        )
    samples = candidates.groupBy("lang").agg(F.sort_array(F.collect_set("piece")))
    rows = samples.limit(max_languages + 1).collect()
    if len(rows) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages.")
    return {lang: b"".join(sample) for lang, sample in sorted(rows)}


def identify_languages(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.05,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected``, based only on each row's full ``text``.

    ``score`` is the fraction of bytes the best dictionary saves over the runner-up, or over using
    no dictionary if there is only one. Predictions below ``min_margin`` are returned but marked
    ``rejected``; ties go to the language that sorts first. If the text is null or has no letters,
    or there are no dictionaries, the result is ``und`` with score 0 and is rejected. Every row is
    returned with the columns in ``keep``; the new columns replace any with the same name.
    """
    classify = partial(_classify, dict(sorted(dictionaries.items())), min_margin)
    return with_computed_columns(
        docs, classify, "lang_pred string, score double, rejected boolean", keep
    )


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase and strip ASCII digits and punctuation. Texts without letters become empty."""
    letter_mask = pc.match_substring_regex(texts, r"\pL").to_pylist()
    lowercased = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    return [
        text.translate(_WHITESPACE_TO_SPACE, _IGNORED_BYTES) if has_letter else b""
        for text, has_letter in zip(lowercased, letter_mask)
    ]


def _split_chunks(text: bytes, size: int) -> list[bytes]:
    return [text[start : start + size] for start in range(0, len(text), size)]


def _select_lowest_hash_chunks(count: int, part: pa.RecordBatch) -> list:
    chunks_by_lang: dict[str, dict[int, bytes]] = {}
    for text, lang in zip(_normalize_texts(part["text"]), part["lang"].to_pylist()):
        by_hash = chunks_by_lang.setdefault(lang, {})
        for chunk in _split_chunks(text, _SAMPLE_CHUNK_BYTES):
            by_hash[xxhash.xxh3_64_intdigest(chunk) >> 1] = chunk
    rows = [
        (lang, digest, by_hash[digest])
        for lang, by_hash in chunks_by_lang.items()
        for digest in sorted(by_hash)[:count]
    ]
    return [[row[column] for row in rows] for column in range(3)]


def _compressed_sizes(
    dict_content: bytes, chunks: list[bytes], profile: _CompressionProfile
) -> np.ndarray:
    dictionary = zstandard.ZstdCompressionDict(
        dict_content, zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters(
        window_log=(len(dict_content) + _CHUNK_BYTES).bit_length(),
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
        **profile.search,
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    )
    frames = (
        compressor.compress(profile.before + chunk + profile.after) for chunk in chunks
    )
    overhead = (
        len(compressor.compress(profile.before + profile.after)) if profile.after else 0
    )
    return np.maximum(
        np.fromiter(map(len, frames), np.int64, len(chunks)) - overhead, 0
    )


def _find_best_dictionary(
    dict_contents: list[bytes], texts: list[bytes], profile: _CompressionProfile
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the best dictionary for each text and its margin over the runner-up."""
    chunked_texts = [_split_chunks(text, _CHUNK_BYTES) for text in texts]
    chunks = [chunk for text_chunks in chunked_texts for chunk in text_chunks]
    offsets = lengths_to_offsets(list(map(len, chunked_texts)))
    candidates = dict_contents if len(dict_contents) > 1 else [*dict_contents, b""]
    sizes = np.stack(
        [
            segment_sums(_compressed_sizes(candidate, chunks, profile), offsets)
            for candidate in candidates
        ]
    )
    eligible = sizes[: len(dict_contents)]
    runner_up = np.partition(sizes, 1, axis=0)[1]
    return eligible.argmin(axis=0), (runner_up - eligible.min(axis=0)) / np.maximum(
        runner_up, 1
    )


def _classify(
    dictionaries: dict[str, bytes], min_margin: float, texts: pa.Array
) -> list:
    if not dictionaries:
        return [[value] * len(texts) for value in (UNDETERMINED, 0.0, True)]
    dict_contents = list(dictionaries.values())
    normalized = _normalize_texts(texts)
    has_letters = np.array(list(map(bool, normalized)), bool)
    best_indices, margins = _find_best_dictionary(
        dict_contents, normalized, _FAST_PROFILE
    )
    retry_rows = np.flatnonzero(has_letters & (margins < _CONFIDENT_MARGIN))
    if len(retry_rows):
        retry_texts = [normalized[row] for row in retry_rows]
        best_indices[retry_rows], margins[retry_rows] = _find_best_dictionary(
            dict_contents, retry_texts, _THOROUGH_PROFILE
        )
    predictions = np.where(
        has_letters, np.array(list(dictionaries))[best_indices], UNDETERMINED
    )
    return [predictions.tolist(), margins, ~has_letters | (margins < min_margin)]
