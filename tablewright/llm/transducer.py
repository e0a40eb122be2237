"""Byte-pair merging as a streaming transducer with bounded lookahead.

Later bytes in a word can affect earlier tokens only through a chain of merges of increasing rank,
so their effect is limited to a bounded distance (Berglund and van der Merwe, 2023). The transducer
buffers a fixed number of bytes per word, emits the tokens that lie further back than that distance,
and refills the buffer.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from tablewright.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    parent_indices,
    ranges,
    segment_sums,
)

Merge = tuple[int, int, int]

_NO_MERGE = np.iinfo(np.uint32).max


def compute_lookahead(merges: Sequence[Merge], widths: Sequence[int]) -> int:
    """Return how many bytes must follow a token before further input can no longer change it.

    Apply the merges in order to both a word and a prefix of it. The results agree up to a frontier,
    initially the end of the prefix. A merge moves the frontier back by the width of its left token,
    and only if its right token is at the frontier. ``max_distance`` tracks how far back the
    frontier can be when each token is there.
    """
    max_distance = [0] * len(widths)
    for left, right, merged in merges:
        max_distance[left] = max_distance[merged] = max(
            max_distance[left], widths[left] + max_distance[right]
        )
    return max(max_distance)


class MergeTransducer:
    """Converts the bytes of words into token ids.

    ``merges`` are triples of left, right and merged id, in priority order. ``inner`` and ``final``
    map each byte to its id inside a word and at the end of a word, respectively.
    """

    def __init__(
        self,
        merges: Sequence[Merge],
        inner: Sequence[int],
        final: Sequence[int],
        step: int = 4096,
    ) -> None:
        merge_table = np.array(merges, np.int64).reshape(-1, 3)
        widths = [0] * (max(merge_table.max(initial=0), *inner, *final) + 1)
        for token in (*inner, *final):
            widths[token] = 1
        for left, right, merged in merges:
            if not widths[left] or not widths[right] or widths[merged]:
                raise ValueError(
                    "Each merge must make a new token from two earlier ones."
                )
            widths[merged] = widths[left] + widths[right]
        self.lookahead = compute_lookahead(merges, widths)
        self.capacity = self.lookahead + max(widths) + step
        self._widths = np.array(widths, np.int32)
        self._inner = np.array(inner, np.int32)
        self._final = np.array(final, np.int32)
        self._pairs = pd.Index(merge_table[:, 0] * len(widths) + merge_table[:, 1])
        self._merged = merge_table[:, 2].astype(np.int32)

    def run(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Stream each word through its own buffer, and return the token ids and their offsets."""
        cursors, ends = offsets[:-1].copy(), offsets[1:]
        emitted = []
        while len(active := np.flatnonzero(cursors < ends)):
            buffer_lengths = np.minimum(ends[active] - cursors[active], self.capacity)
            is_complete = cursors[active] + buffer_lengths == ends[active]
            buffer_ends = np.cumsum(buffer_lengths)
            symbols = self._inner[data[ranges(cursors[active], buffer_lengths)]]
            symbols[buffer_ends[is_complete] - 1] = self._final[
                data[ends[active[is_complete]] - 1]
            ]
            tokens, token_offsets = self._merge(symbols, buffer_lengths)
            widths = self._widths[tokens]
            frontiers = buffer_ends - np.where(is_complete, 0, self.lookahead)
            is_stable = np.cumsum(widths) <= np.repeat(
                frontiers, np.diff(token_offsets)
            )
            emitted.append(
                (active, segment_sums(is_stable, token_offsets), tokens[is_stable])
            )
            cursors[active] += segment_sums(widths * is_stable, token_offsets)
        return _collate(emitted, len(ends))

    def _merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge within every buffer at once: each pass applies each buffer's best-ranked pair."""
        num_buffers = len(lengths)
        buffer_ids = np.arange(len(lengths))
        finished = []
        ranks = self._ranks(symbols, np.arange(len(symbols)))
        while len(buffer_ids):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            best_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            target_ranks = np.repeat(best_ranks, lengths)
            is_active = best_ranks != _NO_MERGE
            keep_mask = target_ranks != _NO_MERGE
            finished.append(
                (buffer_ids[~is_active], lengths[~is_active], symbols[~keep_mask])
            )
            positions = _drop_overlapping_merges(
                np.flatnonzero((ranks == target_ranks) & keep_mask)
            )
            symbols[positions] = self._merged[ranks[positions]]
            keep_mask[positions + 1] = False
            lengths = lengths - np.bincount(
                parent_indices(lengths)[positions], minlength=len(lengths)
            )
            stale = np.zeros(len(symbols), bool)
            stale[positions] = stale[positions - 1] = True
            remaining = np.flatnonzero(keep_mask)
            symbols = symbols[remaining]
            ranks = ranks[remaining]
            stale = np.flatnonzero(stale[remaining])
            ranks[stale] = self._ranks(symbols, stale)
            buffer_ids = buffer_ids[is_active]
            lengths = lengths[is_active]
        return _collate(finished, num_buffers)

    def _ranks(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Look up the rank of the pair at each position; a miss (-1) wraps to ``_NO_MERGE``."""
        left_ids = symbols[positions].astype(np.int64)
        right_ids = symbols.take(positions + 1, mode="clip")
        return self._pairs.get_indexer(left_ids * len(self._widths) + right_ids).astype(
            np.uint32
        )


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep alternate positions in each consecutive run, leftmost first: ``aaa`` gives ``aa a``."""
    indices = np.arange(len(positions))
    run_starts = np.maximum.accumulate(
        np.where(run_start_mask(positions - indices), indices, 0)
    )
    return positions[(indices - run_starts) & 1 == 0]


def _collate(chunks: list[tuple], num_lists: int) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``(list_ids, lengths, values)`` chunks by list into flat values and offsets."""
    total_lengths = np.zeros(num_lists, np.int64)
    for list_ids, lengths, _ in chunks:
        total_lengths[list_ids] += lengths
    offsets = lengths_to_offsets(total_lengths)
    collated = np.empty(offsets[-1], np.int32)
    cursors = offsets[:-1].copy()
    for list_ids, lengths, values in chunks:
        collated[ranges(cursors[list_ids], lengths)] = values
        cursors[list_ids] += lengths
    return collated, offsets
