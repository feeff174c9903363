"""Prefix filtering for passages: select a few rare shingles (probes) such that every source must contain at least one."""

from __future__ import annotations

import math

import numpy as np

from reelsift.llm.ragged import (
    RaggedArray,
    concat_ranges,
    run_bounds,
    lengths_to_offsets,
)
from reelsift.llm.words import first_occurrences, mix64

_EPSILON = 1e-9
# Bounds accumulated over a whole text need a larger tolerance for rounding error.
SLACK = 1e-3


def choose_probes(
    hashes: np.ndarray,
    doc_freqs: np.ndarray,
    is_unresolved: np.ndarray,
    width: int,
    min_similarity: float,
) -> list[tuple[int, int, np.ndarray]]:
    """Return ``(start, stop, probes)`` positions for each region where a passage could cover an unresolved shingle.

    ``doc_freqs`` is 0 for shingles that occur in no earlier document. The others are selected as probes, rarest first,
    until the remaining ones cannot form such a passage. Documents that share a common line therefore become candidates
    only if no rarer shingle rules them out.
    """
    shared_positions = np.flatnonzero(doc_freqs)
    if (
        not len(shared_positions)
        or shared_positions[-1] - shared_positions[0] + 1 < width
    ):
        return []
    previous = previous_occurrences(hashes)
    is_available, is_probe = doc_freqs > 0, np.zeros(len(hashes), bool)
    is_candidate = candidate_positions(
        is_available, previous, is_unresolved, width, min_similarity
    )
    regions = zip(*_true_runs(is_candidate))
    while len(remaining := (is_candidate & is_available).nonzero()[0]):
        rarest = remaining[doc_freqs[remaining] < 2 * doc_freqs[remaining].min()]
        probe_hashes = np.sort(hashes[rarest[::4]])
        is_probe |= (
            probe_hashes.take(probe_hashes.searchsorted(hashes), mode="clip") == hashes
        )
        is_available &= ~is_probe
        is_candidate = candidate_positions(
            is_available, previous, is_unresolved, width, min_similarity
        )
    return [
        (start, stop, start + np.flatnonzero(is_probe[start:stop]))
        for start, stop in regions
    ]


def min_required_matches(hashes: np.ndarray, width: int, min_similarity: float) -> int:
    """Return the minimum number of distinct shingles a source must share with a region to match any passage in it."""
    previous = previous_occurrences(hashes)
    repeat_counts = np.append(
        0, np.cumsum((previous >= 0) & (np.arange(len(hashes)) - previous < width))
    )
    return math.ceil(
        min_similarity
        * (width - (repeat_counts[width:] - repeat_counts[:-width]).max())
        - _EPSILON
    )


def rows_to_probe(
    hashes: RaggedArray,
    is_shared: np.ndarray,
    is_unresolved: np.ndarray,
    width: int,
    min_similarity: float,
) -> np.ndarray:
    """Return the rows of a batch whose shared shingles are dense enough to form a passage around an unresolved shingle."""
    positions = np.flatnonzero(is_shared)
    unresolved_counts = lengths_to_offsets(is_unresolved)
    row = hashes.row_numbers()[positions]
    max_stops = _batch_stop_bounds(
        positions, row, _cumulative_distinct_count(hashes), min_similarity
    )
    return np.unique(
        row[
            (max_stops - positions >= width)
            & (unresolved_counts[max_stops] > unresolved_counts[positions])
        ]
    )


def dense_layouts(
    hashes: RaggedArray,
    doc_freqs: np.ndarray,
    min_matches: np.ndarray,
    min_similarity: float,
) -> np.ndarray:
    """Fingerprint the shingles around each probe in a batch of sources, returning the rows ``position`` and ``layout``.

    Probes are chosen rarest first, so if a shingle is the first probe that a passage shares with its source, all their
    other shared shingles have more than half its document frequency. The layout is a hash of such shingles, their
    positions and the repeats between them, over the range where they are dense enough to form a passage. Sources with
    equal layouts therefore yield the same passages for that probe. ``min_matches`` is the number of such shingles that
    each probe requires, and is 0 for non-probes.
    """
    shared_positions = np.flatnonzero(doc_freqs)
    distinct_counts = _cumulative_distinct_count(hashes)
    results = [np.zeros((2, 0), np.int64)]
    row = hashes.row_numbers()
    probes = np.flatnonzero(min_matches)
    min_freqs = 4 ** (
        np.log2(np.maximum(doc_freqs[probes] // 2, 1)).astype(np.int64) // 2
    )
    for min_freq in np.unique(min_freqs):
        positions = shared_positions[doc_freqs[shared_positions] >= min_freq]
        bucket_probes = probes[min_freqs == min_freq]
        max_stops = np.maximum.accumulate(
            _batch_stop_bounds(
                positions, row[positions], distinct_counts, min_similarity
            )
        )
        bounds = np.flatnonzero(
            np.concatenate([[True], positions[1:] >= max_stops[:-1], [True]])
        )
        run_idx = positions[bounds[:-1]].searchsorted(bucket_probes, "right") - 1
        has_enough_matches = np.diff(bounds)[run_idx] >= min_matches[bucket_probes]
        runs, run_idx = np.unique(run_idx[has_enough_matches], return_inverse=True)
        starts = positions[bounds[runs]]
        stops = positions[bounds[runs + 1] - 1] + 1
        run_positions = concat_ranges(starts, stops - starts)
        run_hashes = RaggedArray.from_lengths(
            hashes.values[run_positions], stops - starts
        )
        repeat_distances = (
            np.arange(len(run_positions)) - first_occurrences(run_hashes)
        ).view(np.uint64)
        tokens = np.where(
            doc_freqs[run_positions] >= min_freq, run_hashes.values, repeat_distances
        )
        layouts = run_hashes.with_values(
            mix64(mix64(tokens) + run_hashes.positions().view(np.uint64))
        ).sums()
        results.append(
            np.stack(
                [
                    bucket_probes[has_enough_matches],
                    layouts.view(np.int64)[run_idx] + min_freq,
                ]
            )
        )
    return np.hstack(results)


def candidate_positions(
    is_available: np.ndarray,
    previous: np.ndarray,
    is_unresolved: np.ndarray,
    width: int,
    min_similarity: float,
) -> np.ndarray:
    """Return a mask of the positions in regions that could form a passage covering an unresolved shingle.

    A region must span at least ``width`` shingles, and both its endpoints and a ``min_similarity`` fraction of its
    distinct shingles must be available. Unresolved shingles in a wide gap between available ones are ignored, because
    no passage would remove them.
    """
    is_candidate = np.zeros(len(is_available), bool)
    bounds = run_bounds(is_available)
    lengths = bounds[1:] - bounds[:-1]
    is_removable = is_available[bounds[:-1]]
    starts = bounds[:-1][is_removable]
    covered_stop = 0
    is_removable[1:-1] |= lengths[1:-1] <= math.ceil((1 - min_similarity) * width)
    is_unresolved = is_unresolved & is_removable.repeat(lengths)
    if not is_unresolved.any():
        return is_candidate
    for start, max_stop in zip(
        starts.tolist(),
        _stop_bounds(is_available, previous, starts, min_similarity).tolist(),
    ):
        if (
            max_stop > covered_stop
            and max_stop - start >= width
            and is_unresolved[start:max_stop].any()
        ):
            scores = (
                (previous[start:max_stop] < start)
                * (is_available[start:max_stop] - min_similarity)
            ).cumsum()
            stop = (
                start
                + (is_available[start:max_stop] & (scores > -_EPSILON)).nonzero()[0][-1]
                + 1
            )
            if stop - start >= width and is_unresolved[start:stop].any():
                is_candidate[start:stop], covered_stop = True, max(covered_stop, stop)
    return is_candidate


def _true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bounds = run_bounds(mask)
    is_true = mask[bounds[:-1]]
    return bounds[:-1][is_true], bounds[1:][is_true]


def _stop_bounds(
    is_available: np.ndarray,
    previous: np.ndarray,
    starts: np.ndarray,
    min_similarity: float,
) -> np.ndarray:
    """Return an upper bound on the stop position for each available start.

    No region extending past the bound has a ``min_similarity`` fraction of its distinct shingles available.
    """
    scores = np.where(
        is_available, 1 - min_similarity, -min_similarity * (previous < 0)
    ).cumsum()
    suffix_max = np.maximum.accumulate(np.where(is_available, scores, -np.inf)[::-1])
    return len(is_available) - suffix_max.searchsorted(
        scores[starts] - (1 - min_similarity) - SLACK
    )


def _batch_stop_bounds(
    positions: np.ndarray,
    row: np.ndarray,
    distinct_counts: np.ndarray,
    min_similarity: float,
) -> np.ndarray:
    """Compute ``_stop_bounds`` for all available ``positions`` in a batch. A score penalty keeps bounds within their row."""
    is_first_occurrence = distinct_counts[positions + 1] - distinct_counts[positions]
    scores = (
        (1 - min_similarity) * np.arange(len(positions))
        - min_similarity
        * (distinct_counts[positions + 1] - np.cumsum(is_first_occurrence))
        - row * len(positions)
    )
    suffix_max = np.maximum.accumulate(scores[::-1])
    return (
        positions[
            len(positions)
            - 1
            - suffix_max.searchsorted(scores - (1 - min_similarity) - SLACK)
        ]
        + 1
    )


def _cumulative_distinct_count(hashes: RaggedArray) -> np.ndarray:
    """Return the running count of shingles that occur for the first time in their text."""
    return lengths_to_offsets(
        first_occurrences(hashes) == np.arange(len(hashes.values))
    )


def previous_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Return the position of each shingle's previous occurrence, or -1 if there is none."""
    sorted_hashes = np.sort(hashes)
    previous = np.full(len(hashes), -1)
    (duplicate_idx,) = (sorted_hashes[1:] == sorted_hashes[:-1]).nonzero()
    if len(duplicate_idx):
        order = hashes.argsort(stable=True)
        previous[order[duplicate_idx + 1]] = order[duplicate_idx]
    return previous
