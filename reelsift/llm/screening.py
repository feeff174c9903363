"""Prune source documents in bulk before verification, using an upper bound on what each could remove from a region.

Jaccard similarity meets ``threshold`` when the margin is non-negative, where each shared shingle adds ``1 - threshold``
and each shingle on only one side subtracts ``threshold``. Margins are never underestimated here, so pruning produces
no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from reelsift.llm.probes import SLACK, candidate_positions, previous_occurrences
from reelsift.llm.ragged import RaggedArray, index_in, concat_ranges, lengths_to_offsets
from reelsift.llm.words import first_occurrences
from reelsift.operators.blocks import row_slices

_CELLS_PER_BATCH = 1 << 18
# Positions start here so that none is consecutive with 0, the sentinel for a missing shingle.
_ORIGIN = 2


class Spans(NamedTuple):
    """Shingle ranges ``start:stop`` of a region, sorted by the index of the ``source`` they may duplicate."""

    source: np.ndarray
    start: np.ndarray
    stop: np.ndarray


class _RepeatCounts(NamedTuple):
    """Prefix counts of first occurrences (``fresh``) and of shingles that occur more than once (``repeated``)."""

    fresh: np.ndarray
    repeated: np.ndarray

    @classmethod
    def of(cls, is_first: np.ndarray, earlier_positions: np.ndarray) -> _RepeatCounts:
        is_repeated = ~is_first
        is_repeated[earlier_positions[~is_first]] = True
        return cls(lengths_to_offsets(is_first), lengths_to_offsets(is_repeated))


class CandidateRegion:
    """A region's shingle hashes, the positions of its shared and probe shingles, and the words removed so far."""

    def __init__(
        self,
        hashes: np.ndarray,
        shared: np.ndarray,
        probes: np.ndarray,
        width: int,
        shingle_words: int,
        threshold: float,
    ):
        self.hashes = hashes
        self.probes = probes
        self.width = width
        self.least = threshold
        self.previous = previous_occurrences(hashes)
        self.repeats = _RepeatCounts.of(self.previous < 0, self.previous)
        self._is_held = np.bincount(shared, minlength=len(hashes)) > 0
        self._is_left = np.ones(len(hashes) + shingle_words - 1, bool)
        self.cut([])

    def has_left(self, word_ranges: list[tuple[int, int]]) -> bool:
        """Return whether any word in ``word_ranges`` has not been removed yet."""
        return any(self._is_left[start:stop].any() for start, stop in word_ranges)

    def cut(self, word_ranges: list[tuple[int, int]]) -> None:
        for start, stop in word_ranges:
            self._is_left[max(start, 0) : max(stop, 0)] = False
        n_remaining = lengths_to_offsets(self._is_left)
        self._is_open = (
            n_remaining[-len(self.hashes) :] > n_remaining[: len(self.hashes)]
        )

    def is_settled(self) -> bool:
        """Return True if no earlier document could cause any more words to be removed."""
        return not candidate_positions(
            self._is_held, self.previous, self._is_open, self.width, self.least
        ).any()

    def promising(self, spans: Spans) -> Iterator[int]:
        """Yield each source whose spans cover a remaining word, accounting for removals made between yields."""
        while len(spans.source):
            n_active = lengths_to_offsets(self._is_open)
            idx = np.flatnonzero(n_active[spans.stop] > n_active[spans.start])
            if len(idx):
                yield (source := spans.source[idx[0]])
                idx = idx[spans.source[idx] > source]
            spans = Spans(*(column[idx] for column in spans))


class SourceFilter:
    """An index of where each shingle of the ``regions`` first occurs in each of a small batch of ``sources``."""

    def __init__(self, sources: RaggedArray, regions: Sequence[CandidateRegion]):
        first_positions = first_occurrences(sources)
        is_first = first_positions == np.arange(len(first_positions))
        self._repeats = _RepeatCounts.of(is_first, first_positions)
        positions = np.flatnonzero(is_first)
        hashes = [region.hashes for region in regions]
        query_hashes = RaggedArray.from_lengths(
            np.concatenate(hashes), np.array([len(row) for row in hashes])
        )
        positions = positions[
            index_in(sources.values[positions], query_hashes.values) >= 0
        ]
        shared_hashes, codes = np.unique(sources.values[positions], return_inverse=True)
        # The last row is a sentinel for shingles that occur in no source.
        self._places = np.zeros((len(shared_hashes) + 1, len(sources)), np.int32)
        self._places[codes, sources.row_numbers()[positions]] = positions + _ORIGIN
        self._codes = dict(
            zip(
                regions,
                query_hashes.with_values(index_in(query_hashes.values, shared_hashes)),
            )
        )

    def promising(
        self, region: CandidateRegion, is_allowed: np.ndarray
    ) -> Iterator[int]:
        """Lazily yield each allowed source that contains a probe of the region and may match a remaining word."""
        codes = np.append(self._codes[region], -1)
        candidates = np.flatnonzero(
            is_allowed & self._places[codes[region.probes]].any(axis=0)
        )
        for batch in row_slices(len(candidates), 1 + _CELLS_PER_BATCH // len(codes)):
            first, last = candidates[batch][[0, -1]]
            positions = self._places[codes, first : last + 1].T[
                candidates[batch] - first
            ]
            spans = self._spans(region, positions)
            yield from region.promising(
                spans._replace(source=candidates[batch][spans.source])
            )

    def _spans(self, region: CandidateRegion, positions: np.ndarray) -> Spans:
        """Return the spans of the region that may duplicate each source.

        ``positions`` is a sources x shingles matrix with a trailing column of zeros. A block is a run of shingles that
        matches exactly on both sides.
        """
        flat = positions.ravel()
        is_match = flat > 0
        is_boundary = np.concatenate([[True], flat[1:] != flat[:-1] + 1, [True]])
        first_idx = np.flatnonzero(is_match & is_boundary[:-1])
        last_idx = np.flatnonzero(is_match & is_boundary[1:])
        source, start = np.divmod(first_idx, positions.shape[1])
        blocks = Spans(source, start, start + last_idx - first_idx + 1)
        if not len(source):
            return blocks

        is_first = np.diff(source, prepend=-1) > 0
        prev_stop = np.where(is_first, start, np.append(0, blocks.stop[:-1]))
        gains = (1 - region.least) * _count_new_in_run(
            region.previous, blocks, is_first | (prev_stop < start)
        )
        costs = region.least * (
            region.repeats.fresh[start] - region.repeats.fresh[prev_stop]
        )
        costs[1:] += (prev_stop < start)[1:] * self._gap_costs(
            region, blocks, flat[first_idx] - _ORIGIN
        )
        margin = np.cumsum(gains - costs - is_first * positions.shape[1])
        last_block = (
            len(source)
            - 1
            - np.maximum.accumulate(margin[::-1]).searchsorted(margin - gains - SLACK)
        )
        max_reach = np.maximum.accumulate(
            np.where(blocks.stop[last_block] - start >= region.width, last_block, -1)
        )
        idx = np.flatnonzero(max_reach >= np.arange(len(source)))
        is_small_gap = start[idx] - prev_stop[idx] <= math.ceil(
            (1 - region.least) * region.width
        )
        return Spans(
            source[idx],
            np.where(
                is_small_gap & (max_reach[idx - 1] >= idx), prev_stop[idx], start[idx]
            ),
            blocks.stop[idx],
        )

    def _gap_costs(
        self, region: CandidateRegion, blocks: Spans, src_start: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on the cost of the source-only shingles between consecutive blocks.

        ``src_start`` is each block's start position in the source. The matching source passage can avoid those shingles
        only by dropping one of the two blocks. When the blocks are in order and have no repeats, verification drops no
        more shingles than the total excess width of the source's gaps.
        """
        (source, start, stop), sizes = blocks, blocks.stop - blocks.start
        src_stop = src_start + sizes
        order = src_start.argsort(stable=True)
        rank = np.empty(len(src_start), np.int64)
        rank[order] = np.arange(len(src_start))
        gap_start = np.maximum.accumulate(src_stop[order])[rank[:-1]]
        n_src_only = np.maximum(
            self._repeats.fresh[src_start[1:]] - self._repeats.fresh[gap_start], 0
        ) * (np.diff(rank) == 1)

        src_dups = self._repeats.repeated
        region_dups = region.repeats.repeated
        same_source = source[1:] == source[:-1]
        n_dups = (
            src_dups[src_stop]
            - src_dups[src_start]
            + region_dups[stop]
            - region_dups[start]
        )
        src_gaps = src_start[1:] - src_stop[:-1]
        excess = np.append(
            0.0, same_source * np.maximum(src_gaps - (start[1:] - stop[:-1]), 0)
        )
        excess[(n_dups > 0) | np.append(False, same_source & (src_gaps < 0))] = np.inf
        drop_costs = np.where(
            sizes > np.bincount(source, excess)[source],
            np.inf,
            np.maximum(sizes - n_dups, 0),
        )
        return np.minimum(
            region.least * n_src_only, np.minimum(drop_costs[:-1], drop_costs[1:])
        )


def _count_new_in_run(
    previous: np.ndarray, blocks: Spans, is_run_start: np.ndarray
) -> np.ndarray:
    """Count the shingles in each block that have not occurred earlier in the same contiguous run of matches."""
    sizes = blocks.stop - blocks.start
    repeat_positions = np.flatnonzero(previous >= 0)
    if not len(repeat_positions):
        return sizes
    run_start = blocks.start[is_run_start][np.cumsum(is_run_start) - 1]
    low = repeat_positions.searchsorted(blocks.start)
    high = repeat_positions.searchsorted(blocks.stop)
    seen_in_run = previous[
        repeat_positions[concat_ranges(low, high - low)]
    ] >= run_start.repeat(high - low)
    return sizes - RaggedArray.from_lengths(seen_in_run, high - low).sums()
