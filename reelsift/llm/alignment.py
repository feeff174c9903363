"""Exact comparison of an excerpt with a source document, used to verify candidate duplicate passages."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from reelsift.llm.probes import previous_occurrences
from reelsift.llm.ragged import RaggedArray, run_bounds

Runs = list[tuple[int, int]]


class SourceIndex:
    """An index of a document's shingles and minimum-length passage contents, reusable across excerpts."""

    def __init__(self, hashes: np.ndarray, contents: np.ndarray):
        order = hashes.argsort()
        self._positions = RaggedArray(order, run_bounds(hashes[order]))
        self._first_places = np.minimum.reduceat(order, self._positions.offsets[:-1])
        self._distinct, self._recurs = (
            hashes[self._first_places],
            self._positions.lengths > 1,
        )
        self._previous = previous_occurrences(hashes)
        self._contents = np.sort(contents)

    def verbatim_starts(self, contents: np.ndarray) -> list[tuple[int, int]]:
        """Return the index ranges of ``contents`` whose values also occur in this document."""
        return _group_into_runs(_lookup_sorted(self._contents, contents)[0], 0)

    def similar_stretches(
        self, excerpt: np.ndarray, width: int, threshold: float
    ) -> Iterator[tuple[Runs, float]]:
        """Yield ``(runs, similarity)`` for each span of the excerpt that is similar to a span of this document.

        Similarity is computed over the whole span, including gaps. The runs exclude any gap too wide for a
        minimum-length passage, so that original text inside a duplicate is never removed with it.
        """
        matches, codes = _lookup_sorted(self._distinct, excerpt)
        if not len(matches) or matches[-1] - matches[0] + 1 < width:
            return
        max_gap = math.ceil((1 - threshold) * width)
        previous = previous_occurrences(excerpt)
        spans = list(
            self._by_splitting(previous, matches, codes, width, threshold, max_gap)
        )
        is_uncovered = np.ones(len(excerpt), bool)
        for run, _ in spans:
            is_uncovered[run] = False
        for run, similarity in self._by_joining(
            previous, matches, codes, width, threshold, is_uncovered[matches]
        ):
            spans = [
                span for span in spans if span[0][0] < run[0] or run[-1] < span[0][-1]
            ] + [(run, similarity)]
        for run, similarity in spans:
            yield _group_into_runs(run, max_gap), similarity

    def _by_splitting(
        self,
        previous: np.ndarray,
        matches: np.ndarray,
        codes: np.ndarray,
        width: int,
        threshold: float,
        max_gap: int,
    ) -> Iterator[tuple[np.ndarray, float]]:
        """Test all matches as one span, then repeatedly split failing spans at their largest gap or discontinuity."""
        stack = [matches]
        n_repeats = np.count_nonzero(previous >= 0)
        while stack:
            run = stack.pop()
            if (length := run[-1] + 1 - run[0]) < width:
                continue
            is_dense = len(run) / max(length - n_repeats, 1) >= threshold
            if (
                is_dense
                and (
                    similarity := self._best_similarity(previous, run, codes, threshold)
                )
                >= threshold
            ):
                yield run, similarity
            else:
                gaps = run[1:] - run[:-1]
                if gaps.max() <= max_gap + 1:
                    source_positions = self._first_places[codes[run]]
                    gaps = np.maximum(
                        gaps, np.abs(source_positions[1:] - source_positions[:-1])
                    )
                (largest_gap_indices,) = (gaps == gaps.max()).nonzero()
                split_index = largest_gap_indices[len(largest_gap_indices) // 2] + 1
                stack += run[:split_index], run[split_index:]

    def _by_joining(
        self,
        previous: np.ndarray,
        matches: np.ndarray,
        codes: np.ndarray,
        width: int,
        threshold: float,
        is_uncovered: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, float]]:
        """Extend each exact-match block to the longest similar span that includes an uncovered match.

        This recovers spans broken up by splitting, and spans whose source span is longer because words were deleted.
        """
        if not is_uncovered.any():
            return
        source_positions = self._first_places[codes[matches]]
        ranks = np.arange(len(matches))
        bounds = run_bounds(((matches - ranks) << 32) + source_positions - ranks)
        firsts, all_lasts = bounds[:-1], bounds[1:] - 1
        # Across a similar span, the surplus of matches over the number required by the threshold does not decrease.
        surplus = ranks - threshold * matches
        suffix_max = np.concatenate(
            [np.maximum.accumulate(surplus[::-1])[::-1], [-np.inf]]
        )
        max_surplus = suffix_max[matches.searchsorted(matches[firsts] + width - 1)]
        lows = source_positions[firsts]
        highs = source_positions[all_lasts] + 1
        stops = matches[all_lasts] + 1
        for block in (max_surplus + 1 >= surplus[firsts]).nonzero()[0].tolist():
            first = firsts[block]
            if not is_uncovered[
                first_uncovered := first + is_uncovered[first:].argmax()
            ]:
                return
            lasts = all_lasts[block:]
            low = np.minimum.accumulate(lows[block:])
            high = np.maximum.accumulate(highs[block:])
            length = stops[block:] - matches[first]
            max_common = np.minimum(bounds[block + 1 :] - first, high - low)
            is_candidate = (length >= width) & (
                max_common / (length + high - low - max_common) >= threshold
            )
            for end in (
                (is_candidate & (lasts >= first_uncovered)).nonzero()[0][::-1].tolist()
            ):
                # The source span covers the first occurrence of each matched shingle, so all of them are shared.
                run = matches[first : lasts[end] + 1]
                n_source = _count_distinct(self._previous, low[end], high[end])
                n_excerpt = _count_distinct(previous, run[0], run[-1] + 1)
                n_common = len(_first_occurrences(previous, run))
                if (
                    similarity := n_common / (n_source + n_excerpt - n_common)
                ) >= threshold:
                    is_uncovered[first : lasts[end] + 1] = False
                    yield run, similarity
                    break

    def _best_similarity(
        self, previous: np.ndarray, run: np.ndarray, codes: np.ndarray, threshold: float
    ) -> float:
        """Return the Jaccard similarity to the equal-length source span that contains the most shingles from the run.

        Return 0 if too few shingles match for any span to reach ``threshold``.
        """
        matched = codes[_first_occurrences(previous, run)]
        n_excerpt = _count_distinct(previous, run[0], run[-1] + 1)
        if len(matched) / n_excerpt < threshold:
            return 0.0
        positions = (
            self._positions.take(matched).values
            if self._recurs[matched].any()
            else self._first_places[matched]
        )
        positions.sort()
        stops = positions.searchsorted(positions + (run[-1] + 1 - run[0]))
        first = (stops - np.arange(len(positions))).argmax()
        best_span = positions[first : stops[first]]
        n_common = len(_first_occurrences(self._previous, best_span))
        return n_common / (
            _count_distinct(self._previous, best_span[0], best_span[-1] + 1)
            + n_excerpt
            - n_common
        )


def _lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``values`` found in ``sorted_keys``, and the insertion point of every value."""
    indices = sorted_keys.searchsorted(values)
    return (
        (sorted_keys.take(indices, mode="clip") == values).nonzero()[0]
        if len(sorted_keys)
        else indices[:0]
    ), indices


def _group_into_runs(positions: np.ndarray, max_gap: int) -> Runs:
    if not len(positions):
        return []
    (run_ends,) = (positions[1:] - positions[:-1] > max_gap + 1).nonzero()
    bounds = pairwise([-1, *run_ends.tolist(), len(positions) - 1])
    return [
        (int(positions[prev_end + 1]), int(positions[end]) + 1)
        for prev_end, end in bounds
    ]


def _count_distinct(previous: np.ndarray, start: int, stop: int) -> int:
    """Count the distinct shingles in ``start:stop``, given the position of each one's previous occurrence."""
    return np.count_nonzero(previous[start:stop] < start)


def _first_occurrences(previous: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Filter the ascending ``positions`` to each shingle's first occurrence at or after ``positions[0]``."""
    return positions[previous[positions] < positions[0]]
