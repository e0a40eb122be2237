"""License detection using MinHash LSH for candidates and exact containment for verification.

Texts are compared as shingles of three lowercased words, ignoring punctuation. A template matches
when a span of text slightly longer than the template contains enough of its shingles. Texts are
covered by sliding windows with 50% overlap and doubling sizes, and each template is searched at the
smallest size guaranteed to contain such a span in full. This gives a lower bound on the Jaccard
similarity between the window and the template, which determines the number of bands.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablewright.llm.arrays import lengths_to_offsets, parent_indices, ranges, mix64
from tablewright.llm.frames import with_computed_columns
from tablewright.llm.license_templates import LICENSE_TEMPLATES
from tablewright.llm.words import NgramHasher, Words

_SHINGLE_WORDS = 3
_MIN_STRIDE = 4
_MATCHES_SCHEMA = (
    "licenses array<struct<license: string, start: int, end: int, containment: double>>"
)


class Match(NamedTuple):
    license: str
    start: int
    end: int
    containment: float


@dataclass(frozen=True, eq=False)
class _Template:
    """A parsed license template.

    It matches when ``needed`` of its distinct ``shingles`` occur in a span of ``stretch`` shingles.
    """

    license: str
    shingles: np.ndarray
    needed: int
    stretch: int

    @property
    def stride(self) -> int:
        """The stride at which any matching span fits in a sliding window two strides wide."""
        return max(_MIN_STRIDE, 1 << max(self.stretch - 2, 0).bit_length())

    @property
    def least_similarity(self) -> float:
        return self.needed / (2 * self.stride + len(self.shingles) - self.needed)


class LicenseIndex:
    """MinHash LSH index over ``templates``, which maps licenses to texts of at least three words.

    ``bands`` is the minimum number of bands needed to retrieve, with probability ``recall``, a span
    that contains ``min_containment`` of any template.
    """

    def __init__(
        self,
        templates: Mapping[str, Sequence[str]] = LICENSE_TEMPLATES,
        min_containment: float = 0.8,
        recall: float = 0.9999,
        rows_per_band: int = 1,
    ) -> None:
        parsed = list(_parse_templates(templates, min_containment))
        collision_prob = (
            min(template.least_similarity for template in parsed) ** rows_per_band
        )
        self.bands = math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))
        seeds = mix64(np.arange(1, self.bands * rows_per_band + 1, dtype=np.uint64))
        self._multipliers = (seeds.astype(np.uint32) | 1).reshape(
            self.bands, rows_per_band
        )
        self._widest = max(template.stride for template in parsed)
        self._buckets: dict[tuple[int, int], dict[int, list[_Template]]] = {}
        for template in parsed:
            hashed = self._multipliers[:, :, None] * template.shingles.astype(np.uint32)
            for band, key in enumerate(
                hashed.min(axis=2).sum(axis=1, dtype=np.uint32).tolist()
            ):
                bucket = self._buckets.setdefault((band, template.stride), {})
                bucket.setdefault(key, []).append(template)

    def search(self, texts: pa.Array) -> list[list[Match]]:
        """Return the matches in each text, ordered by position, with offsets in code points."""
        words, first_words, shingles, offsets = _shingle_texts(texts)
        matches_by_row: list[list[Match]] = [[] for _ in range(len(texts))]
        for (row, template), window_starts in self._candidates(
            shingles, offsets
        ).items():
            search_range = np.arange(
                -template.stretch, 2 * template.stride + template.stretch
            )
            positions = np.unique(np.add.outer(list(window_starts), search_range))
            positions = positions[
                (positions >= offsets[row]) & (positions < offsets[row + 1])
            ]
            for first, last, containment in _verify_candidates(
                template, shingles, positions
            ):
                start = words.starts[first_words[first]] - words.text_starts[row]
                end = (
                    words.ends[first_words[last] + _SHINGLE_WORDS - 1]
                    - words.text_starts[row]
                )
                matches_by_row[row].append(
                    Match(template.license, start, end, containment)
                )
        return [
            (
                _to_code_point_offsets(_resolve_overlaps(matches), texts[row])
                if matches
                else []
            )
            for row, matches in enumerate(matches_by_row)
        ]

    def _candidates(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, _Template], set[int]]:
        """Map each (row, template) pair to the start positions of windows with a band collision."""
        levels = list(_build_window_levels(offsets, self._widest))
        base_level = levels[0]
        positions = np.add.outer(np.arange(_MIN_STRIDE), base_level.starts)
        blocks = shingles.astype(np.uint32)[
            np.minimum(positions, offsets[base_level.rows + 1] - 1)
        ]
        candidates = defaultdict(set)
        for band, multipliers in enumerate(self._multipliers):
            block_minhashes = (multipliers[:, None, None] * blocks).min(axis=1)
            for level in levels:
                window_minhashes = np.minimum(
                    block_minhashes, block_minhashes.take(level.partners, axis=1)
                )
                bucket = self._buckets.get((band, level.stride), {})
                for window, template in _find_band_collisions(window_minhashes, bucket):
                    candidates[level.rows[window], template].add(level.starts[window])
                block_minhashes = window_minhashes.take(level.even, axis=1)
        return candidates


def scan_licenses(
    docs: DataFrame,
    index: LicenseIndex | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a ``licenses`` column listing the notices in ``text`` by position, without a shuffle.

    Each match has a ``license``, a ``start`` and an exclusive ``end`` in code points, and the exact
    ``containment`` of its template. Overlaps are resolved by highest containment, then longest
    span, then earliest start. A null or empty text has no matches. Every row is returned with the
    columns in ``keep`` (all by default); an existing ``licenses`` column is replaced.
    """
    index = index or LicenseIndex()
    return with_computed_columns(
        docs, lambda texts: [index.search(texts)], _MATCHES_SCHEMA, keep
    )


class _WindowLevel(NamedTuple):
    """Blocks at one stride. A window spans a block and the next one in its text (``partners``)."""

    stride: int
    rows: np.ndarray
    starts: np.ndarray
    partners: np.ndarray
    even: np.ndarray


def _build_window_levels(
    offsets: np.ndarray, max_stride: int
) -> Iterator[_WindowLevel]:
    """Yield one level per stride, doubling up to ``max_stride``.

    Each level's even-indexed windows become the next level's blocks, so a shingle is hashed once.
    """
    stride = _MIN_STRIDE
    while stride <= max_stride:
        counts = -(-np.diff(offsets) // stride)
        rows = parent_indices(counts)
        block_indices = ranges(0, counts)
        next_blocks = np.arange(len(rows)) + (block_indices + 1 < counts[rows])
        even_blocks = np.flatnonzero(block_indices & 1 == 0)
        yield _WindowLevel(
            stride,
            rows,
            offsets[rows] + block_indices * stride,
            next_blocks,
            even_blocks,
        )
        stride *= 2


def _find_band_collisions(
    window_minhashes: np.ndarray, bucket: dict[int, list[_Template]]
) -> Iterator[tuple[int, _Template]]:
    if bucket:
        keys = window_minhashes.sum(axis=0, dtype=np.uint32)
        prefilter = np.zeros(2**16, bool)
        prefilter[[key & 0xFFFF for key in bucket]] = True
        for window in np.flatnonzero(prefilter.take(keys & 0xFFFF)).tolist():
            for template in bucket.get(int(keys[window]), ()):
                yield window, template


def _not_alphanumeric(data: np.ndarray) -> np.ndarray:
    return (data - ord("a") >= 26) & (data - ord("0") >= 10)


def _shingle_texts(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Return the words, each shingle's first word index and hash, and per-text shingle offsets."""
    words = Words(pc.ascii_lower(texts), _not_alphanumeric)
    first_words, counts = words.windows(_SHINGLE_WORDS)
    return (
        words,
        first_words,
        NgramHasher(words).at(first_words, _SHINGLE_WORDS),
        lengths_to_offsets(counts),
    )


def _parse_templates(
    templates: Mapping[str, Sequence[str]], min_containment: float
) -> Iterator[_Template]:
    for name, template_texts in templates.items():
        *_, shingles, offsets = _shingle_texts(pa.array(template_texts, pa.string()))
        for start, end in pairwise(offsets.tolist()):
            if start == end:
                raise ValueError(
                    f"A template of {name} has fewer than {_SHINGLE_WORDS} words."
                )
            distinct = np.unique(shingles[start:end])
            min_overlap = math.ceil(round(min_containment * len(distinct), 9))
            yield _Template(
                name, distinct, min_overlap, math.floor((end - start) / min_containment)
            )


def _verify_candidates(
    template: _Template, shingles: np.ndarray, positions: np.ndarray
) -> Iterator[tuple[int, int, float]]:
    """Yield the first and last shingle index and the containment of each match in ``positions``."""
    hits = positions[np.isin(shingles[positions], template.shingles)]
    hit_hashes = shingles[hits].tolist()
    for first, end in enumerate(
        np.searchsorted(hits, hits + template.stretch).tolist()
    ):
        first_seen = {hit_hashes[hit]: hit for hit in reversed(range(first, end))}
        if len(first_seen) >= template.needed:
            yield hits[first], hits[max(first_seen.values())], len(first_seen) / len(
                template.shingles
            )


def _resolve_overlaps(matches: list[Match]) -> list[Match]:
    covered = np.zeros(max(match.end for match in matches), bool)
    selected = []
    for match in sorted(
        matches, key=lambda m: (-m.containment, m.start - m.end, m.start, m)
    ):
        if not covered[match.start : match.end].any():
            covered[match.start : match.end] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.start)


def _to_code_point_offsets(matches: list[Match], text: pa.Scalar) -> list[Match]:
    continuation_offsets = np.flatnonzero(
        np.frombuffer(text.as_buffer(), np.uint8) & 0xC0 == 0x80
    )

    def convert_offset(byte_offset: int) -> int:
        return int(byte_offset - np.searchsorted(continuation_offsets, byte_offset))

    return [
        match._replace(start=convert_offset(match.start), end=convert_offset(match.end))
        for match in matches
    ]
