"""Gini split finding over all features and thresholds, using branch and bound on aggregated histograms.

Each pass divides feature intervals into bins and sums the class weights per bin. Impurity is concave, so the gain of
any threshold inside a bin is bounded by that of sending the bin's two classes to opposite sides. Only bins whose
upper bound exceeds the best gain so far are refined in the next pass.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np

from reelsift.models.binning import BIN_BYTES, BinStats, between
from reelsift.operators.blocks import RowBlocks, SampleBlock, row_slices

# A split's weighted impurity is within this tolerance of the optimum. A positive gain is always found if one exists.
TOLERANCE = 1e-3
ROUNDING_NOISE = 1e-12
MAX_NODES = 256

# ``low`` and ``all`` are the class weights of the left child and the whole node; ``gain`` is the impurity decrease.
SPLIT_DTYPE = np.dtype(
    [
        ("feature", "i8"),
        ("cut", "f8"),
        ("gain", "f8"),
        ("low", "f8", 2),
        ("all", "f8", 2),
    ]
)

_INTERVAL_DTYPE = np.dtype(
    [
        ("feature", "i8"),
        ("node", "i8"),
        ("least", "f8"),
        ("most", "f8"),
        ("below", "f8", 2),
        ("promise", "f8"),
    ]
)
_BINS_PER_PASS = 1 << 18
_FEWEST_BINS, _MOST_BINS = 8, 256
_VALUES_PER_BATCH = 1 << 14

# Returns the node index (negative to exclude the row) and the weight of each row in a block.
NodeAssigner = Callable[[SampleBlock], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class SplitFinder:
    """Finds splits over row blocks, given the minimum and maximum value of each feature."""

    blocks: RowBlocks[SampleBlock]
    least: np.ndarray
    most: np.ndarray

    @classmethod
    def of(cls, blocks: RowBlocks[SampleBlock]) -> SplitFinder:
        negated_mins, maxs = blocks.reduce(_feature_bounds, np.maximum)
        return cls(blocks, -negated_mins, maxs)

    def purest_splits(self, place: NodeAssigner, n_nodes: int) -> np.ndarray:
        """Return the best split, as a ``SPLIT_DTYPE`` record, for each of at most ``MAX_NODES`` non-empty nodes.

        A node whose rows have identical features gets a threshold above all values.
        """
        best = np.zeros(n_nodes, SPLIT_DTYPE)
        pending = np.zeros(len(self.least) * n_nodes, _INTERVAL_DTYPE)
        pending["feature"], pending["node"] = np.divmod(
            np.arange(len(pending)), n_nodes
        )
        pending["least"], pending["most"] = (
            self.least[pending["feature"]],
            self.most[pending["feature"]],
        )
        pending["promise"], best["cut"], best["gain"] = np.inf, np.finfo(float).max, -1
        while len(pending):
            intervals, pending = np.split(pending, [_BINS_PER_PASS // _FEWEST_BINS])
            intervals = intervals[
                np.lexsort([intervals[field] for field in ("least", "node", "feature")])
            ]
            n_bins = min(_BINS_PER_PASS // len(intervals), _MOST_BINS)
            compute_stats = partial(_compute_bin_stats, place, intervals, n_bins)
            select_splits = partial(_select_splits, best, intervals)
            best, subintervals = self.blocks.reduce(
                compute_stats,
                BinStats.merge,
                BIN_BYTES * len(intervals) * n_bins,
                select_splits,
            )
            pending = np.concatenate([_prune_intervals(best, pending), subintervals])
        return best


def best_presorted_split(
    values: np.ndarray, class_weights: np.ndarray, sorted_idx: np.ndarray
) -> np.void:
    """Return the best split of one in-memory node as a ``SPLIT_DTYPE`` record.

    ``sorted_idx`` holds the node's row indices sorted by each feature; ``values`` is ``features x rows``.
    """
    best = np.zeros(1, SPLIT_DTYPE)[0]
    best["all"], best["gain"] = class_weights[sorted_idx[0]].sum(axis=0), -1
    for batch in row_slices(
        len(sorted_idx), 1 + _VALUES_PER_BATCH // sorted_idx.shape[1]
    ):
        sorted_values = np.take_along_axis(values[batch], sorted_idx[batch], axis=1)
        left = class_weights.take(sorted_idx[batch, :-1], axis=0).cumsum(axis=1)
        gains = (
            _gini_gains(left.reshape(-1, 2), best["all"][None])
            .round(14)
            .reshape(len(left), -1)
        )
        gains[sorted_values[:, :-1] == sorted_values[:, 1:]] = -1
        feature, pos = np.unravel_index(gains.argmax(), gains.shape)
        if gains[feature, pos] > best["gain"]:
            best["feature"], best["gain"], best["low"] = (
                batch.start + feature,
                gains[feature, pos],
                left[feature, pos],
            )
            best["cut"] = between(
                sorted_values[feature, pos], sorted_values[feature, pos + 1]
            )
    return best


def right_class_weights(splits: np.ndarray) -> np.ndarray:
    """Return the right child's class weights, zeroing values that are only floating-point error."""
    right = splits["all"] - splits["low"]
    return right * (right > ROUNDING_NOISE * splits["all"])


def _feature_bounds(block: SampleBlock) -> np.ndarray:
    return np.stack([-block.features.min(axis=0), block.features.max(axis=0)])


def _compute_bin_stats(
    place: NodeAssigner, intervals: np.ndarray, n_bins: int, block: SampleBlock
) -> BinStats:
    nodes, weights = place(block)
    if (nodes < 0).any():
        block, nodes, weights = (
            block.take(nodes >= 0),
            nodes[nodes >= 0],
            weights[nodes >= 0],
        )
    feature_stats = []
    for group in np.split(intervals, np.flatnonzero(np.diff(intervals["feature"])) + 1):
        values = np.ascontiguousarray(block.features[:, group["feature"][0]])
        # Complex numbers sort by their real part first, so one search finds both the node and the interval.
        interval_idx = np.maximum(
            np.searchsorted(
                group["node"] + 1j * group["least"], nodes + 1j * values, "right"
            )
            - 1,
            0,
        )
        mins = group["least"][interval_idx]
        maxs = group["most"][interval_idx]
        rows = np.flatnonzero(
            (group["node"][interval_idx] == nodes) & (mins <= values) & (values <= maxs)
        )
        values = values[rows]
        mins = mins[rows]
        maxs = maxs[rows]
        fraction = (values / 2 - mins / 2) / np.maximum(
            maxs / 2 - mins / 2, np.finfo(float).smallest_subnormal
        )
        bins = interval_idx[rows] * n_bins + np.where(
            values == maxs, n_bins - 1, fraction * (n_bins - 2)
        ).astype(int)
        feature_stats.append(
            BinStats.of(
                bins, len(group) * n_bins, values, block.labels[rows], weights[rows]
            )
        )
    return BinStats.concatenate(feature_stats)


def _select_splits(
    best: np.ndarray, intervals: np.ndarray, sums: BinStats
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best splits after a pass over ``intervals``, and the bins that could still improve on them."""
    best, sums = best.copy(), BinStats(
        *(field.reshape(len(intervals), -1, *field.shape[1:]) for field in sums)
    )
    if not best["all"].any():
        best["all"] = best["low"] = sums.weights[: len(best)].sum(axis=1)
    bins = _update_best_splits(best, intervals, sums)
    return best, _prune_intervals(best, bins)


def _prune_intervals(best: np.ndarray, intervals: np.ndarray) -> np.ndarray:
    min_gain = np.where(
        best["gain"] > ROUNDING_NOISE, best["gain"] + TOLERANCE, ROUNDING_NOISE
    )
    return intervals[intervals["promise"] > min_gain[intervals["node"]]]


def _update_best_splits(
    best: np.ndarray, intervals: np.ndarray, sums: BinStats
) -> np.ndarray:
    """Update ``best`` in place with any better splits at bin boundaries, and return multi-valued bins as intervals."""
    interval_idx, bin_idx = np.nonzero(sums.least <= sums.most)
    bins = intervals[interval_idx]
    weights = sums.weights[interval_idx, bin_idx]
    bins["least"], bins["most"] = (
        sums.least[interval_idx, bin_idx],
        sums.most[interval_idx, bin_idx],
    )
    left = bins["below"] + sums.weights.cumsum(axis=1)[interval_idx, bin_idx]
    totals = best["all"][bins["node"]]
    bins["below"] = left - weights
    bins["promise"] = np.maximum(
        *(_gini_gains(left - weights * class_mask, totals) for class_mask in np.eye(2))
    )

    candidates = np.flatnonzero(interval_idx[:-1] == interval_idx[1:])
    gains = _gini_gains(left[candidates], totals[candidates]).round(14)
    order = np.lexsort((-gains, bins["node"][candidates]))
    nodes, first_idx = np.unique(bins["node"][candidates[order]], return_index=True)
    is_better = gains[order[first_idx]] > best["gain"][nodes]
    nodes = nodes[is_better]
    best_idx = order[first_idx][is_better]
    pos = candidates[best_idx]
    best["feature"][nodes], best["gain"][nodes], best["low"][nodes] = (
        bins["feature"][pos],
        gains[best_idx],
        left[pos],
    )
    best["cut"][nodes] = between(bins["most"][pos], bins["least"][pos + 1])
    return bins[bins["least"] < bins["most"]]


def _gini_gains(left: np.ndarray, totals: np.ndarray) -> np.ndarray:
    def impurity(weights: np.ndarray) -> np.ndarray:
        negatives, positives = np.maximum(weights, 0).T
        return (
            2
            * negatives
            * (positives / np.maximum(negatives + positives, np.finfo(float).tiny))
        )

    return (impurity(totals) - impurity(left) - impurity(totals - left)) / totals.sum(
        axis=1
    )
