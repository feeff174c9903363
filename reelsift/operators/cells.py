"""Partition vector space into Voronoi cells around k-means centroids to narrow a nearest-neighbour search."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelsift.functions.draws import random_uniform
from reelsift.functions.vectors import to_matrix
from reelsift.operators.blocks import RowBlocks, row_slices

KMEANS_ITERATIONS = 5
MAX_DISTANCES_PER_CHUNK = 1 << 16
# Conservative bound on the relative rounding error of a squared distance computed with a matrix product.
DOT_PRODUCT_TOLERANCE = 1e-12


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return squared_norms(left)[:, None] - 2 * left @ right.T + squared_norms(right)


def distance_chunks(n_rows: int, n_targets: int) -> list[slice]:
    """Return row slices small enough for their distances to ``n_targets`` vectors to fit in the CPU cache."""
    return list(row_slices(n_rows, max(128, MAX_DISTANCES_PER_CHUNK // n_targets)))


def sample_vectors(
    df: DataFrame, n_rows: int, n_samples: int, purpose: str
) -> np.ndarray:
    """Return the ``features`` of ``n_samples`` rows sampled by id. A pre-filter keeps the final sort small."""
    random_value = random_uniform("row_id", purpose)
    candidates = df.where(random_value * n_rows < 2 * n_samples + 100)
    return to_matrix(
        candidates.orderBy(random_value, "row_id")
        .limit(n_samples)
        .select("features")
        .toArrow()["features"]
    )


@dataclass(frozen=True)
class VoronoiCells:
    """A Voronoi partition that assigns each point to the cell of its nearest centroid."""

    centres: np.ndarray

    @classmethod
    def fit(
        cls, blocks: RowBlocks[np.ndarray], initial_centroids: np.ndarray
    ) -> VoronoiCells:
        """Run a fixed number of k-means iterations starting from ``initial_centroids``."""
        cells = cls(np.unique(initial_centroids, axis=0))
        for _ in range(KMEANS_ITERATIONS):
            sums, counts = blocks.sum(cells._sums_and_counts, cells.centres.nbytes)
            cells = cls(sums[counts > 0] / counts[counts > 0, None])
        return cells

    def __len__(self) -> int:
        return len(self.centres)

    def _sums_and_counts(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        assignments = self.homes(points)
        sums = np.zeros_like(self.centres)
        np.add.at(sums, assignments, points)
        return sums, np.bincount(assignments, minlength=len(self))

    def homes(self, points: np.ndarray) -> np.ndarray:
        chunk_distances = (
            squared_distances(points[chunk], self.centres)
            for chunk in distance_chunks(len(points), len(self))
        )
        return np.concatenate(
            [distances.argmin(axis=1) for distances in chunk_distances]
        ).astype(np.int32)

    def nearest(
        self, points: np.ndarray, n_cells: int, sizes: np.ndarray, min_members: int
    ) -> pa.ListArray:
        """Return each point's ``n_cells`` nearest cells, adding more until they contain ``min_members`` points."""
        max_cells = min(
            max(n_cells, min_members + np.count_nonzero(sizes == 0)), len(self)
        )
        cell_lists = []
        for chunk in distance_chunks(len(points), len(self)):
            distances = squared_distances(points[chunk], self.centres)
            all_cells = np.broadcast_to(np.arange(len(self)), distances.shape)
            distances, cells = _select_k_nearest(max_cells, distances, all_cells)
            cells = np.take_along_axis(cells, distances.argsort(axis=1), axis=1).astype(
                np.int32
            )
            preceding_members = np.cumsum(sizes[cells], axis=1) - sizes[cells]
            is_selected = (np.arange(max_cells) < n_cells) | (
                preceding_members < min_members
            )
            cell_lists.append(
                pa.ListArray.from_arrays(
                    np.append(0, is_selected.sum(axis=1).cumsum()), cells[is_selected]
                )
            )
        return pa.concat_arrays(cell_lists)

    def count_for_recall(
        self, blocks: RowBlocks[np.ndarray], queries: np.ndarray, k: int, recall: float
    ) -> int:
        """Return the number of cells to search to reach ``recall`` on the ``k`` nearest neighbours of ``queries``.

        The exact neighbours of this small query set are computed in one pass over all blocks.
        """
        _, neighbour_cells = blocks.reduce(
            partial(self._closest_points, queries, k), partial(_merge_k_nearest, k)
        )
        cell_ranks = (
            squared_distances(queries, self.centres).argsort(axis=1).argsort(axis=1)
        )
        return 1 + int(
            np.quantile(
                np.take_along_axis(cell_ranks, neighbour_cells, axis=1),
                recall,
                method="higher",
            )
        )

    def _closest_points(
        self, queries: np.ndarray, k: int, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        distances = squared_distances(queries, points)
        return _select_k_nearest(
            k, distances, np.broadcast_to(self.homes(points), distances.shape)
        )


def _select_k_nearest(
    k: int, distances: np.ndarray, cells: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = distances.argpartition(min(k, distances.shape[1]) - 1, axis=1)[:, :k]
    return np.take_along_axis(distances, indices, axis=1), np.take_along_axis(
        cells, indices, axis=1
    )


def _merge_k_nearest(
    k: int, left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...]
) -> tuple[np.ndarray, ...]:
    return _select_k_nearest(k, *map(np.hstack, zip(left, right)))
