"""Word splitting and n-gram hashing for a batch of texts, without allocating a string per word."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tablewright.llm.arrays import from_binary_array, ranges, mix64

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def is_blank(data: np.ndarray) -> np.ndarray:
    """Return a mask of space, tab, line feed, vertical tab, form feed and carriage return bytes."""
    return (data == 32) | (data - 9 <= 4)


class Words:
    """The words of ``texts``, indexed consecutively across the batch. A null text has no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has ``counts[t]`` words, starting at index
    ``bounds[t]``.
    """

    def __init__(
        self,
        texts: pa.Array,
        is_separator: Callable[[np.ndarray], np.ndarray] = is_blank,
    ) -> None:
        # Padding terminates each text's last word and makes an 8-byte read safe at any word.
        padded = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" " * 8)
        self.data, text_offsets = from_binary_array(padded)
        boundaries = np.flatnonzero(np.diff(is_separator(self.data), prepend=True))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.text_starts = text_offsets[:-1]
        self.bounds = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(
            max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,)
        )
        prefixes = uint64_view[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        hashes = mix64(prefixes + lengths.view(np.uint64) * _HASH_BASE)
        over_8_bytes = np.flatnonzero(lengths > 8)
        hashes[over_8_bytes] = mix64(
            hashes[over_8_bytes] ^ uint64_view[self.ends[over_8_bytes] - 8]
        )
        over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
        buffer = memoryview(self.data)
        spans = zip(
            self.starts[over_16_bytes].tolist(), self.ends[over_16_bytes].tolist()
        )
        digests = (xxhash.xxh3_64_intdigest(buffer[start:end]) for start, end in spans)
        hashes[over_16_bytes] = np.fromiter(digests, np.uint64, len(over_16_bytes))
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each ``width``-word n-gram within a text, and the count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return ranges(self.bounds[:-1], counts), counts


class NgramHasher:
    """Hashes any n-gram in constant time, using a polynomial rolling hash over the word hashes."""

    def __init__(self, words: Words) -> None:
        num_words = len(words.starts)
        self._totals = np.zeros(num_words + 1, np.uint64)
        powers = np.cumprod(np.full(num_words, _HASH_BASE, np.uint64))
        np.cumsum(words.hashes() * powers, out=self._totals[1:])
        self._inverse_powers = np.cumprod(
            np.full(num_words, _HASH_BASE_INVERSE, np.uint64)
        )

    def at(self, starts: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        """Return the hashes of the n-grams that begin at the word indices ``starts``."""
        ngram_sums = self._totals[starts + widths] - self._totals[starts]
        return mix64(ngram_sums * self._inverse_powers[starts])
