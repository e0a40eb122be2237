"""Exact word, symbol and repetition counts used by the heuristic quality rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm.arrays import range_mask, duplicate_mask, segment_sums
from tablewright.llm.words import NgramHasher, Words

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 5


def compute_text_statistics(
    texts: pa.Array, words: Words, hasher: NgramHasher
) -> dict[str, np.ndarray]:
    """Compute `STATISTICS` for each text. All counts are 0 for null text.

    ``word_chars`` counts code points in words, and ``n_symbols`` counts characters in ``#*$%&|<>``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words covered by a 5-gram that repeats within the text, including its first occurrence.
    """
    texts = texts.fill_null("")
    contents = texts.cast(pa.binary()).to_pylist()
    byte_lengths = pc.binary_length(texts).to_numpy()
    whitespace_counts = byte_lengths - segment_sums(
        words.ends - words.starts, words.bounds
    )
    return {
        "n_words": words.counts,
        "word_chars": pc.utf8_length(texts).to_numpy() - whitespace_counts,
        "n_symbols": byte_lengths
        - [len(content.translate(None, _SYMBOLS)) for content in contents],
        "n_dup_lines": np.array(
            [_count_duplicate_lines(content) for content in contents]
        ),
        "n_repeat_words": _count_repeated_words(words, hasher),
    }


def _count_duplicate_lines(content: bytes) -> int:
    lines = list(filter(bytes.strip, content.split(b"\n")))
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words, hasher: NgramHasher) -> np.ndarray:
    starts, counts = words.windows(_REPEAT_WINDOW)
    text_indices = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    repeat_starts = starts[
        duplicate_mask(hasher.at(starts, _REPEAT_WINDOW) + text_indices)
    ]
    return segment_sums(
        range_mask(len(words.starts), repeat_starts, repeat_starts + _REPEAT_WINDOW),
        words.bounds,
    )
