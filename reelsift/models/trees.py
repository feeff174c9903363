"""Regression trees built from aggregated gradient histograms rather than individual rows.

A tree is an array of ``NODE_DTYPE`` records with the root first. A row goes to node ``left`` if its feature value is at
most the threshold ``cut``, otherwise to ``left + 1``. A leaf has an infinite ``cut`` and its ``left`` points to itself.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from reelsift.operators.blocks import row_slices

NODE_DTYPE = np.dtype(
    [("feature", "i8"), ("cut", "f8"), ("left", "i8"), ("value", "f8"), ("gain", "f8")]
)

# Indices of the statistics on a histogram's first axis. Row counts are included only if min_leaf_rows > 1.
GRADIENT, CURVATURE, ROWS = range(3)

# A leaf's best split, with each child's value, Hessian sum and whether it is large enough to split further.
_SPLIT_DTYPE = np.dtype(
    [("leaf", "i8"), ("feature", "i8"), ("cut", "i8"), ("gain", "f8")]
    + [("values", "f8", 2), ("curvatures", "f8", 2), ("divisible", "?", 2)]
)
# Split scores within this relative tolerance are tied. Ties go to the first feature and threshold.
_TIE_TOLERANCE = 1e-9
_MIN_GAIN = 1e-6
_MAX_ROW_HESSIAN = 0.25
_PATHS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient-boosted trees. At least one of ``max_depth`` and ``max_leaves`` must be set.

    ``min_leaf_weight`` is a leaf's minimum Hessian sum, and ``l2`` regularizes leaf values. ``row_share`` and
    ``feature_share`` are per-tree subsampling fractions. Each feature is discretized into ``max_bins`` bins.
    """

    n_trees: int = 100
    learning_rate: float = 0.1
    max_depth: int | None = None
    max_leaves: int | None = None
    min_leaf_rows: int = 1
    min_leaf_weight: float = 1e-3
    l2: float = 1.0
    row_share: float = 1.0
    feature_share: float = 1.0
    max_bins: int = 32

    def __post_init__(self) -> None:
        if not (self.max_depth or self.max_leaves):
            raise ValueError("set max_depth or max_leaves")
        if not 2 <= self.max_bins <= 256:
            raise ValueError("max_bins must be from 2 to 256")

    def on_rows(self, n_rows: int) -> BoostingSettings:
        """Return equivalent settings with the tree size limits capped at what ``n_rows`` unweighted rows can reach."""
        leaf_limit = min(
            n_rows // self.min_leaf_rows,
            int(n_rows * _MAX_ROW_HESSIAN / self.min_leaf_weight),
        )
        if leaf_limit < 2:
            return BoostingSettings(self.n_trees, max_leaves=1, max_bins=self.max_bins)
        return replace(
            self,
            max_depth=self.max_depth and min(self.max_depth, leaf_limit - 1),
            max_leaves=self.max_leaves and min(self.max_leaves, leaf_limit),
        )


class TreeStack(NamedTuple):
    """The concatenated nodes of several trees, so that one NumPy call advances the rows one level in every tree."""

    roots: np.ndarray = np.zeros(0, np.int64)
    features: np.ndarray = np.zeros(0, np.int64)
    cuts: np.ndarray = np.zeros(0)
    lefts: np.ndarray = np.zeros(0, np.int64)
    values: np.ndarray = np.zeros(0)

    def plus(self, trees: Sequence[np.ndarray]) -> TreeStack:
        roots = np.cumsum([len(self.cuts), *map(len, trees)])
        tree_fields = (
            ([root], tree["feature"], tree["cut"], tree["left"] + root, tree["value"])
            for root, tree in zip(roots, trees)
        )
        return TreeStack(*map(np.concatenate, zip(self, *tree_fields)))

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's leaf index in each tree as a ``trees x rows`` array."""
        flat_rows = rows.ravel()
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        nodes = self.roots[:, None].repeat(len(rows), axis=1)
        while np.isfinite(thresholds := self.cuts.take(nodes)).any():
            nodes = self.lefts.take(nodes) + (
                flat_rows.take(row_offsets + self.features.take(nodes)) > thresholds
            )
        return nodes

    def add_values(self, margins: np.ndarray | float, rows: np.ndarray) -> np.ndarray:
        """Return ``margins`` plus each row's leaf values, added in tree order. Rows are batched to fit in CPU cache."""
        totals = margins + np.zeros(len(rows))
        for batch in row_slices(
            len(rows), 1 + _PATHS_PER_BATCH // (1 + len(self.roots))
        ):
            totals[batch] = np.vstack(
                [totals[batch], self.values.take(self.leaves(rows[batch]))]
            ).cumsum(axis=0)[-1]
        return totals


def leaf_indices(tree: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the leaf index for each row."""
    fields = (tree[field].copy() for field in ("feature", "cut", "left"))
    return TreeStack(np.zeros(1, np.int64), *fields).leaves(rows)[0]


def feature_importances(nodes: np.ndarray, n_features: int) -> np.ndarray:
    """Return each feature's fraction of the total split gain."""
    gains = np.bincount(nodes["feature"], nodes["gain"], n_features)
    return gains / gains.sum() if gains.any() else gains


class TreeBuilder:
    """Builds a tree over ``features``. The tree is complete once ``frontier`` (leaves awaiting histograms) is empty.

    Uses histogram subtraction: a histogram is computed only for the child with the smaller Hessian sum, and is
    subtracted from the parent's to get the sibling's.
    """

    def __init__(self, features: np.ndarray, settings: BoostingSettings):
        self.features = features
        self.frontier = np.array([0])
        self.nodes = make_leaves(self.frontier, 0.0)
        self._settings = settings
        self._splits = np.zeros(0, _SPLIT_DTYPE)
        self._depths = np.array([0])
        self._is_open = np.array([True])
        self._sums: dict[int, np.ndarray] = {}
        self._families: list[tuple[int, int, int]] = []

    def grow(self, histograms: np.ndarray) -> None:
        """Grow the tree by one step from the frontier's ``statistics x leaves x features x bins`` histograms.

        Without ``max_leaves``, every leaf with a positive gain is split. With it, only the top half of the leaves by
        gain are split, which spends the leaf budget on the best splits while still needing only a few steps.
        """
        sums = dict(zip(self.frontier.tolist(), histograms.swapaxes(0, 1)))
        sums |= {
            larger: self._sums.pop(parent) - sums[smaller]
            for parent, smaller, larger in self._families
        }
        leaves = [leaf for leaf in sums if self._is_open[leaf]]
        new_splits = self._best_splits(
            leaves, np.stack([sums[leaf] for leaf in leaves], axis=1)
        )
        self._sums |= {leaf: sums[leaf] for leaf in new_splits["leaf"].tolist()}
        splits = np.concatenate([self._splits, new_splits], dtype=_SPLIT_DTYPE)
        self._splits = splits[np.lexsort((splits["leaf"], -splits["gain"].round(9)))]

        self.frontier = self.frontier[:0]
        while not len(self.frontier) and (n_splits := self._n_splits_to_make()):
            top_splits, self._splits = self._splits[:n_splits], self._splits[n_splits:]
            self._make_splits(top_splits)

    def _make_splits(self, splits: np.ndarray) -> None:
        parents = splits["leaf"]
        children = len(self.nodes) + np.arange(2 * len(splits))
        for field in ("feature", "cut", "gain"):
            self.nodes[field][parents] = splits[field]
        self.nodes["left"][parents] = lefts = children[::2]
        self.nodes = np.concatenate(
            [self.nodes, make_leaves(children, splits["values"].ravel())],
            dtype=NODE_DTYPE,
        )
        depths = self._depths[parents].repeat(2) + 1
        below_leaf_limit = self._n_leaves < (self._settings.max_leaves or np.inf)
        can_split = (
            splits["divisible"].ravel()
            & (depths < (self._settings.max_depth or np.inf))
            & below_leaf_limit
        )
        self._depths, self._is_open = np.append(self._depths, depths), np.append(
            self._is_open, can_split
        )

        smaller = splits["curvatures"].argmin(axis=1)
        needs_histogram = can_split[::2] | can_split[1::2]
        self._families = np.column_stack(
            [parents, lefts + smaller, lefts + 1 - smaller]
        )[needs_histogram].tolist()
        self.frontier = (lefts + smaller)[needs_histogram]

    @property
    def _n_leaves(self) -> int:
        return (len(self.nodes) + 1) // 2

    def _n_splits_to_make(self) -> int:
        n_leaves = self._n_leaves
        limit = self._settings.max_leaves
        return (
            min(len(self._splits), math.ceil(n_leaves / 2), limit - n_leaves)
            if limit
            else len(self._splits)
        )

    def _best_splits(self, leaf_ids: list[int], histograms: np.ndarray) -> np.ndarray:
        """Return the split with the highest second-order gain for each leaf, omitting leaves with no valid split."""
        settings = self._settings
        leaves = np.arange(len(leaf_ids))

        def score(sums: np.ndarray) -> np.ndarray:
            return np.square(sums[GRADIENT]) / (
                sums[CURVATURE] + (settings.l2 + _MIN_GAIN)
            )

        left = histograms.cumsum(axis=3)
        right = left[..., -1:] - left
        scores = (score(left) + score(right)) * (
            self._is_large_enough(left) & self._is_large_enough(right)
        )
        is_best = scores >= scores.max(axis=(1, 2), keepdims=True) * (
            1 - _TIE_TOLERANCE
        )
        columns, thresholds = np.divmod(
            is_best.reshape(len(leaves), -1).argmax(axis=1), histograms.shape[3]
        )
        sides = np.stack(
            [
                left[:, leaves, columns, thresholds],
                right[:, leaves, columns, thresholds],
            ],
            axis=2,
        )

        splits = np.empty(len(leaves), _SPLIT_DTYPE)
        splits["leaf"], splits["feature"], splits["cut"] = (
            leaf_ids,
            self.features[columns],
            thresholds,
        )
        splits["gain"] = scores[leaves, columns, thresholds] - score(
            sides.sum(axis=2)
        ) * (1 + _MIN_GAIN)
        splits["values"] = (
            -settings.learning_rate
            * sides[GRADIENT]
            / (sides[CURVATURE] + (settings.l2 + _MIN_GAIN))
        )
        splits["curvatures"], splits["divisible"] = sides[
            CURVATURE
        ], self._is_large_enough(sides / 2)
        return splits[splits["gain"] > _MIN_GAIN]

    def _is_large_enough(self, sums: np.ndarray) -> np.ndarray:
        has_min_weight = sums[CURVATURE] >= self._settings.min_leaf_weight
        return (
            has_min_weight & (sums[ROWS] >= self._settings.min_leaf_rows)
            if len(sums) > ROWS
            else has_min_weight
        )


def make_leaves(leaf_ids: np.ndarray, values: np.ndarray | float) -> np.ndarray:
    nodes = np.zeros(len(leaf_ids), NODE_DTYPE)
    nodes["cut"], nodes["left"], nodes["value"] = np.inf, leaf_ids, values
    return nodes
