"""Quantile binning of features, so that split finding reduces to summing histograms across blocks."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from reelsift.operators.blocks import RowBlocks, SampleBlock, row_slices

# Each partition emits histograms on hundreds of passes, so cap the count until they reach ROWS_PER_PARTITION rows each.
HISTOGRAM_PARTITIONS = 12
ROWS_PER_PARTITION = 1 << 20

BIN_BYTES = 4 * np.dtype(float).itemsize

_VALUES_PER_BATCH = 1 << 15
_SKETCH_BINS_PER_BIN = 8
_SUBDIVISION = np.arange(32) / 32


@dataclass(frozen=True)
class BinnedRows:
    """Blocks of binned features. A bin index is at most ``b`` if and only if the value is at most ``cuts[f, b]``."""

    blocks: RowBlocks[SampleBlock]
    cuts: np.ndarray

    @property
    def n_features(self) -> int:
        return self.cuts.shape[0]

    @property
    def n_bins(self) -> int:
        return self.cuts.shape[1] + 1


class BinStats(NamedTuple):
    """Per-bin class weights and min/max values. Statistics from different blocks merge exactly."""

    weights: np.ndarray
    least: np.ndarray
    most: np.ndarray

    @classmethod
    def of(
        cls,
        bins: np.ndarray,
        n_bins: int,
        values: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
    ) -> BinStats:
        mins = np.full(n_bins, np.inf)
        maxs = np.full(n_bins, -np.inf)
        np.minimum.at(mins, bins, values)
        np.maximum.at(maxs, bins, values)
        return cls(
            np.bincount(2 * bins + labels, weights, 2 * n_bins).reshape(-1, 2),
            mins,
            maxs,
        )

    @classmethod
    def concatenate(cls, parts: Iterable[BinStats]) -> BinStats:
        return cls(*map(np.concatenate, zip(*parts)))

    def merge(self, other: BinStats) -> BinStats:
        mins = np.minimum(self.least, other.least)
        maxs = np.maximum(self.most, other.most)
        return BinStats(self.weights + other.weights, mins, maxs)


def between(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return thresholds in ``[low, high)``: the midpoints, or ``low`` where the two are adjacent floats."""
    midpoint = low / 2 + high / 2
    return np.where((low <= midpoint) & (midpoint < high), midpoint, low)


@contextmanager
def binned(exact: RowBlocks[SampleBlock], max_bins: int) -> Iterator[BinnedRows]:
    """Discretize each feature into at most ``max_bins`` (up to 256) quantile bins and cache the result.

    A feature with fewer distinct values gets one bin per value; its unused thresholds are set to the largest float.
    """
    sketches = _quantile_sketches(
        exact, exact.n_rows / (_SKETCH_BINS_PER_BIN * max_bins)
    )
    cuts = np.full(
        (len(sketches), max(1, min(max_bins, exact.n_rows) - 1)), np.finfo(float).max
    )
    ranks = np.linspace(0, exact.n_rows, cuts.shape[1] + 2)[1:-1]
    for feature_cuts, (weights, mins, maxs) in zip(cuts, sketches):
        cut_idx = np.arange(len(weights) - 1)
        if len(cut_idx) > len(feature_cuts):
            cut_idx = np.unique(
                np.minimum(
                    np.searchsorted(weights.sum(axis=1).cumsum(), ranks), cut_idx[-1]
                )
            )
        feature_cuts[: len(cut_idx)] = between(maxs[cut_idx], mins[cut_idx + 1])
    max_partitions = max(
        HISTOGRAM_PARTITIONS, math.ceil(exact.n_rows / ROWS_PER_PARTITION)
    )
    with exact.map(partial(_to_bins, cuts), max_partitions) as blocks:
        blocks.checkpoint()
        yield BinnedRows(blocks, cuts)


def _quantile_sketches(
    blocks: RowBlocks[SampleBlock], max_rows: float
) -> list[BinStats]:
    """Return each feature's non-empty bins, refined until every bin has a single value or at most ``max_rows`` rows."""
    edges = [np.zeros(0)] * blocks.reduce(SampleBlock.n_features, max)
    while True:
        n_bytes = BIN_BYTES * sum(len(feature_edges) + 1 for feature_edges in edges)
        stats, sketches, converged = (
            blocks.reduce(partial(_compute_bin_stats, edges), BinStats.merge, n_bytes),
            [],
            True,
        )
        offsets = np.cumsum([len(feature_edges) + 1 for feature_edges in edges])[:-1]
        for feature, bins in enumerate(np.split(np.arange(len(stats.least)), offsets)):
            sketch = BinStats(
                *(field[bins[stats.weights[bins].any(axis=1)]] for field in stats)
            )
            oversized = (sketch.weights.sum(axis=1) > max_rows) & (
                sketch.least < sketch.most
            )
            new_edges = np.outer(sketch.least[oversized], 1 - _SUBDIVISION) + np.outer(
                sketch.most[oversized], _SUBDIVISION
            )
            edges[feature], converged = (
                np.union1d(edges[feature], new_edges),
                converged and not oversized.any(),
            )
            sketches.append(sketch)
        if converged:
            return sketches


def _compute_bin_stats(edges: list[np.ndarray], block: SampleBlock) -> BinStats:
    unit_weights = np.ones(len(block.ids))
    return BinStats.concatenate(
        BinStats.of(
            np.searchsorted(feature_edges, values),
            len(feature_edges) + 1,
            values,
            block.labels,
            unit_weights,
        )
        for feature_edges, values in zip(edges, block.features.T)
    )


def _to_bins(cuts: np.ndarray, block: SampleBlock) -> SampleBlock:
    bins = [
        np.searchsorted(edges, values).astype(np.uint8)
        for edges, values in zip(cuts, block.features.T)
    ]
    return block._replace(features=np.stack(bins, axis=1))


def histograms(
    bins: np.ndarray, groups: np.ndarray, stats: np.ndarray, n_groups: int, n_bins: int
) -> np.ndarray:
    """Sum each row of ``stats`` by group, feature and bin, into a ``stats x groups x features x bins`` array.

    ``bins`` is ``features x rows``. Features are processed in small batches so that their sums stay in the CPU cache.
    """
    n_features, n_rows = bins.shape
    batch_size = max(1, min(_VALUES_PER_BATCH // max(n_rows, 1), n_features))
    offsets = (groups * batch_size + np.arange(batch_size)[:, None]) * n_bins
    tiled_stats = np.tile(stats, batch_size)
    sums = np.empty((len(stats), n_groups, n_features, n_bins))
    for features in row_slices(n_features, batch_size):
        n_batch_features = features.stop - features.start
        flat_idx = (offsets[:n_batch_features] + bins[features]).ravel()
        for stat, hist in zip(tiled_stats, sums):
            totals = np.bincount(
                flat_idx, stat[: len(flat_idx)], n_groups * batch_size * n_bins
            )
            hist[:, features] = totals.reshape(n_groups, batch_size, n_bins)[
                :, :n_batch_features
            ]
    return sums
