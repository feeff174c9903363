"""A decision tree that searches for thresholds at each node, unlike Spark ML, which fixes the candidates up front."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from reelsift.models.base import Classifier, batch_score, with_probability
from reelsift.models.gini import (
    MAX_NODES,
    ROUNDING_NOISE,
    SplitFinder,
    right_class_weights,
    best_presorted_split,
)
from reelsift.models.training_set import TrainingSet
from reelsift.models.trees import (
    NODE_DTYPE,
    TreeStack,
    feature_importances,
    leaf_indices,
    make_leaves,
)
from reelsift.operators.blocks import RowBlocks, SampleBlock, row_slices

MAX_TREE_DEPTH = 30
# Once a level exceeds WIDE_LEVEL nodes, any node with at most BRANCH_ROWS rows has its subtree grown in a single task.
WIDE_LEVEL = 64
BRANCH_ROWS = 65_536


@dataclass(frozen=True)
class DecisionTree(Classifier):
    """A decision tree whose ``probability`` is the fraction of spoilers among the training rows in a row's leaf."""

    nodes: np.ndarray
    n_features: int

    def transform(self, rows: DataFrame) -> DataFrame:
        predict_proba = partial(TreeStack().plus([self.nodes]).add_values, 0.0)
        return with_probability(rows, batch_score(rows.sparkSession, predict_proba))

    def importances(self) -> np.ndarray:
        return feature_importances(self.nodes, self.n_features)


def fit_decision_tree(
    train: TrainingSet, max_depth: int = MAX_TREE_DEPTH
) -> DecisionTree:
    """Split by Gini impurity until each leaf is pure, cannot be improved or reaches ``max_depth``.

    The upper levels grow one at a time in passes over all rows. The small subtrees below share a single shuffle.
    """
    finder, frontier, subtrees = SplitFinder.of(train.blocks()), np.array([0]), {}
    class_weights = train.blocks().sum(SampleBlock.class_weights)
    nodes = make_leaves(frontier, class_weights[1] / class_weights.sum())
    for depth in range(max_depth):
        if subtrees or len(frontier) > WIDE_LEVEL:
            sizes = train.blocks().sum(partial(_count_rows, nodes, frontier))
            is_small = sizes <= BRANCH_ROWS
            subtrees |= {
                leaf: (size, max_depth - depth)
                for leaf, size in zip(frontier[is_small], sizes[is_small])
            }
            frontier = frontier[~is_small]
        if not len(frontier):
            break
        batches = (
            frontier[batch_slice]
            for batch_slice in row_slices(len(frontier), MAX_NODES)
        )
        splits = np.concatenate(
            [
                finder.purest_splits(
                    partial(_assign_to_leaves, nodes, batch), len(batch)
                )
                for batch in batches
            ]
        )
        parents = frontier[splits["gain"] > ROUNDING_NOISE]
        splits = splits[splits["gain"] > ROUNDING_NOISE]
        children = len(nodes) + np.arange(2 * len(parents))
        child_weights = np.stack(
            [splits["low"], right_class_weights(splits)], axis=1
        ).reshape(-1, 2)
        nodes["feature"][parents], nodes["cut"][parents] = (
            splits["feature"],
            splits["cut"],
        )
        nodes["left"][parents], nodes["gain"][parents] = children[::2], splits[
            "gain"
        ] * splits["all"].sum(axis=1)
        nodes = np.concatenate(
            [
                nodes,
                make_leaves(children, child_weights[:, 1] / child_weights.sum(axis=1)),
            ]
        )
        frontier = children[child_weights.all(axis=1)]
    return DecisionTree(
        _attach_subtrees(train.blocks(), nodes, subtrees) if subtrees else nodes,
        len(finder.least),
    )


def _attach_subtrees(
    blocks: RowBlocks[SampleBlock],
    top_nodes: np.ndarray,
    subtrees: dict[int, tuple[int, int]],
) -> np.ndarray:
    """Grow and attach subtrees to ``top_nodes``. ``subtrees`` maps a leaf to its row count and remaining depth."""
    sizes = np.array([size for size, _ in subtrees.values()])
    rows_per_task = min(
        BRANCH_ROWS,
        math.ceil(sizes.sum() / (2 * blocks.rdd.context.defaultParallelism)),
    )
    leaf_to_task = np.full(len(top_nodes), -1)
    leaf_to_task[list(subtrees)] = np.unique(
        (sizes.cumsum() - sizes) // rows_per_task, return_inverse=True
    )[1]

    def key_by_task(
        block: SampleBlock,
    ) -> Iterator[tuple[int, tuple[int, SampleBlock]]]:
        leaves = leaf_indices(top_nodes, block.features)
        for leaf in np.unique(leaves[leaf_to_task[leaves] >= 0]).tolist():
            yield int(leaf_to_task[leaf]), (leaf, block.take(leaves == leaf))

    def grow_subtrees(
        records: Iterable[tuple[int, SampleBlock]],
    ) -> Iterator[tuple[int, np.ndarray]]:
        blocks_by_leaf = {}
        for leaf, block in records:
            blocks_by_leaf.setdefault(leaf, []).append(block)
        for leaf in list(blocks_by_leaf):
            yield leaf, _grow_subtree(
                SampleBlock.concatenate(blocks_by_leaf.pop(leaf)), subtrees[leaf][1]
            )

    subtrees_rdd = (
        blocks.rdd.flatMap(key_by_task)
        .partitionBy(int(leaf_to_task.max()) + 1, int)
        .values()
        .mapPartitions(grow_subtrees)
    )
    node_arrays = [top_nodes.copy()]
    n_nodes = len(top_nodes)
    for leaf, subtree in sorted(subtrees_rdd.collectAsMap().items()):
        subtree["left"] = np.where(
            subtree["left"] > 0, subtree["left"] + n_nodes - 1, leaf
        )
        node_arrays[0][leaf], n_nodes = subtree[0], n_nodes + len(subtree) - 1
        node_arrays.append(subtree[1:])
    subtrees_rdd.cleanShuffleDependencies()
    return np.concatenate(node_arrays)


def _grow_subtree(rows: SampleBlock, max_depth: int) -> np.ndarray:
    """Grow a tree in memory. Rows are sorted once per feature, with ties broken by ID; splits preserve that order."""
    values = rows.features.T.copy()
    class_weights = np.eye(2)[rows.labels] * rows.weights[:, None]
    id_order = rows.ids.argsort().astype(np.int32)
    totals = class_weights[id_order].sum(axis=0)
    nodes = [(0, np.inf, 0, totals[1] / totals.sum(), 0.0)]
    stack = [
        (
            0,
            0,
            np.stack(
                [id_order[column[id_order].argsort(stable=True)] for column in values]
            ),
        )
    ]
    while stack:
        node_id, depth, sorted_idx = stack.pop()
        if sorted_idx.shape[1] < 2:
            continue
        split = best_presorted_split(values, class_weights, sorted_idx)
        if split["gain"] > ROUNDING_NOISE:
            probability = nodes[node_id][3]
            gain = split["gain"] * split["all"].sum()
            nodes[node_id] = (
                split["feature"],
                split["cut"],
                len(nodes),
                probability,
                gain,
            )
            is_left = values[split["feature"]].take(sorted_idx) <= split["cut"]
            for mask, weights in (
                (is_left, split["low"]),
                (~is_left, right_class_weights(split)),
            ):
                if weights.all() and depth + 1 < max_depth:
                    stack.append(
                        (
                            len(nodes),
                            depth + 1,
                            sorted_idx[mask].reshape(len(sorted_idx), -1),
                        )
                    )
                nodes.append((0, np.inf, len(nodes), weights[1] / weights.sum(), 0.0))
    return np.array(nodes, NODE_DTYPE)


def _count_rows(
    nodes: np.ndarray, leaves: np.ndarray, block: SampleBlock
) -> np.ndarray:
    return np.bincount(leaf_indices(nodes, block.features), minlength=len(nodes))[
        leaves
    ]


def _assign_to_leaves(
    nodes: np.ndarray, leaves: np.ndarray, block: SampleBlock
) -> tuple[np.ndarray, np.ndarray]:
    node_to_slot = np.full(len(nodes), -1)
    node_to_slot[leaves] = np.arange(len(leaves))
    return node_to_slot[leaf_indices(nodes, block.features)], block.weights
