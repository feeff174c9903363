"""Gradient-boosted trees on log loss, limited by depth or leaf count.

Spark ML's boosting has no leaf limit, second-order leaves or per-tree feature sampling, and fits one model at a time.
Here each pass is a single job that aggregates histograms across partitions and grows the current tree of many fits
by one step. Each tree is completed before gradients are computed for the next, and only aggregates leave a partition.
Unless the dataset is small, splits are also chosen on the executors and only tree nodes are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame

from reelsift.functions.draws import SEED
from reelsift.functions.vectors import sigmoid
from reelsift.models.base import Classifier, batch_score, logistic, with_probability
from reelsift.models.binning import BinnedRows, histograms
from reelsift.models.training_set import TrainingSet
from reelsift.models.trees import (
    BoostingSettings,
    TreeBuilder,
    TreeStack,
    feature_importances,
    leaf_indices,
    make_leaves,
)
from reelsift.operators.blocks import RowBlocks, SampleBlock, add_results

DEPTHWISE = BoostingSettings(max_depth=6, learning_rate=0.3, min_leaf_weight=1)
LEAFWISE = BoostingSettings(max_leaves=31, min_leaf_rows=20, l2=0.0)
SHALLOW = BoostingSettings(max_depth=3)

PASSES_PER_CACHED_MARGIN = 48
# Up to this many rows across all fits, collecting histograms to the driver is cheaper than a shuffle on every pass.
MAX_ROWS_WITHOUT_SHUFFLE = 16_384

_CELL_BYTES = 3 * np.dtype(float).itemsize
_TASKS_PER_CORE = 8


@dataclass(frozen=True)
class BoostedTrees(Classifier):
    """A boosted ensemble, stored as the concatenated nodes of all trees and a base margin in log-odds."""

    nodes: np.ndarray
    tree_sizes: np.ndarray
    base_margin: float
    n_features: int

    def trees(self) -> list[np.ndarray]:
        return np.split(self.nodes, np.cumsum(self.tree_sizes)[:-1])

    def transform(self, rows: DataFrame) -> DataFrame:
        margin = batch_score(
            rows.sparkSession,
            partial(TreeStack().plus(self.trees()).add_values, self.base_margin),
        )
        return with_probability(rows, sigmoid(margin))

    def importances(self) -> np.ndarray:
        return feature_importances(self.nodes, self.n_features)


class FitSpec(NamedTuple):
    """Configuration for one fit, optionally holding out a fold."""

    settings: BoostingSettings
    held_out_fold: int = -1
    seed: int = SEED


class Ensemble(NamedTuple):
    """Fitted trees whose split thresholds are bin indices."""

    base_margin: float
    trees: list[np.ndarray]


def fit_boosted_trees(
    train: TrainingSet, settings: BoostingSettings, seed: int = SEED
) -> BoostedTrees:
    [model] = fit_boosted_together(train, [settings], seed)
    return model


def fit_boosted_together(
    train: TrainingSet, settings: Sequence[BoostingSettings], seed: int = SEED
) -> list[BoostedTrees]:
    """Fit one model per entry in ``settings``, sharing passes over the data. All must use the same ``max_bins``."""
    [max_bins] = {config.max_bins for config in settings}
    rows = train.binned(max_bins)
    return [
        _with_feature_thresholds(rows, *fitted)
        for fitted in boost(rows, [FitSpec(config, seed=seed) for config in settings])
    ]


def _with_feature_thresholds(
    rows: BinnedRows, base_margin: float, trees: list[np.ndarray]
) -> BoostedTrees:
    """Convert the trees' split thresholds from bin indices back to feature values."""
    nodes = np.concatenate(trees)
    is_split = np.isfinite(nodes["cut"])
    nodes["cut"][is_split] = rows.cuts[
        nodes["feature"][is_split], nodes["cut"][is_split].astype(int)
    ]
    return BoostedTrees(
        nodes, np.array([len(tree) for tree in trees]), base_margin, rows.n_features
    )


def boost(rows: BinnedRows, fits: Sequence[FitSpec]) -> list[Ensemble]:
    """Train ``fits`` in shared passes. Each produces the same trees as it would if trained alone."""
    trees = [[] for _ in fits]

    def accumulate_trees(
        _: RowBlocks[_ScoredBlock], completed: list[_NewTrees]
    ) -> None:
        for fit_trees, batch in zip(trees, completed):
            fit_trees += batch.trees

    return list(map(Ensemble, _run_fits(rows, fits, accumulate_trees), trees))


def evaluate_holdout(
    rows: BinnedRows, eval_rounds: Mapping[FitSpec, Sequence[int]]
) -> list[tuple[np.ndarray, int]]:
    """Return, per fit, the correct holdout prediction counts at each of its ``eval_rounds`` and the holdout size.

    Counts are computed from the cached margins during training, so trees are discarded once added to the margins.
    """
    results = {}

    def evaluate_pending(
        scored: RowBlocks[_ScoredBlock], completed: list[_NewTrees]
    ) -> None:
        pending = {
            (fit, n_trees): (
                fit_id,
                fit.held_out_fold,
                TreeStack().plus(batch.trees[: n_trees - batch.n_before]),
            )
            for fit_id, (fit, batch) in enumerate(zip(eval_rounds, completed))
            for n_trees in eval_rounds[fit]
            if (fit, n_trees) not in results
            and n_trees <= batch.n_before + len(batch.trees)
        }
        if pending:
            results.update(
                zip(
                    pending,
                    scored.sum(
                        lambda block: np.array(
                            [block.tally(*args) for args in pending.values()]
                        )
                    ),
                )
            )

    _run_fits(rows, list(eval_rounds), evaluate_pending)
    by_fit = (
        np.array([results[fit, n_trees] for n_trees in rounds])
        for fit, rounds in eval_rounds.items()
    )
    return [(counts[:, 0], int(counts[0, 1])) for counts in by_fit]


def evaluate_holdout_by_fit(
    rows: BinnedRows, eval_rounds: Mapping[FitSpec, Sequence[int]]
) -> list[tuple[np.ndarray, int]]:
    """Single-job ``evaluate_holdout`` for many fits on a small sample, parallelized over fits instead of rows.

    The sample is replicated to every task, as it is far smaller than the histograms the fits would otherwise transfer.
    """
    indexed_fits = list(enumerate(eval_rounds.items()))
    n_tasks = min(
        len(indexed_fits), _TASKS_PER_CORE * rows.blocks.rdd.context.defaultParallelism
    )
    replicas = rows.blocks.rdd.mapPartitionsWithIndex(
        partial(_replicate_to_tasks, n_tasks)
    ).partitionBy(n_tasks, int)
    results_rdd = replicas.mapPartitions(
        partial(_evaluate_assigned_fits, indexed_fits, n_tasks, rows.n_bins)
    )
    results_by_fit = results_rdd.collectAsMap()
    results_rdd.cleanShuffleDependencies()
    return [results_by_fit[fit_id] for fit_id in range(len(indexed_fits))]


def _replicate_to_tasks(
    n_tasks: int, index: int, blocks: Iterable[SampleBlock]
) -> Iterator[tuple[int, tuple]]:
    return (
        (task, (index, block_idx, block))
        for block_idx, block in enumerate(blocks)
        for task in range(n_tasks)
    )


def _evaluate_assigned_fits(
    numbered: list[tuple[int, tuple]],
    n_tasks: int,
    n_bins: int,
    copies: Iterable[tuple[int, tuple]],
) -> Iterator[tuple[int, tuple[np.ndarray, int]]]:
    records = sorted(
        ((task, *replica) for task, replica in copies), key=itemgetter(0, 1, 2)
    )
    for task, task_records in groupby(records, itemgetter(0)):
        sample = SampleBlock.concatenate(map(itemgetter(3), task_records))
        for fit_id, (fit, eval_rounds) in numbered[task::n_tasks]:
            yield fit_id, _evaluate_fit(sample, n_bins, fit, eval_rounds)


def _evaluate_fit(
    sample: SampleBlock, n_bins: int, fit: FitSpec, eval_rounds: Sequence[int]
) -> tuple[np.ndarray, int]:
    booster = _Booster(fit, sample.n_features())
    is_holdout = sample.folds == fit.held_out_fold
    n_correct = []
    margins = np.full(
        len(sample.ids), _log_odds(*_class_weights([fit.held_out_fold], sample))
    )
    while not booster.is_finished:
        tree = TreeBuilder(booster.next_step().features, fit.settings)
        while len(tree.frontier):
            tree.grow(booster.next_step().histograms(sample, margins, n_bins))
            booster.advance(tree.nodes, tree.frontier)
        for nodes in booster.hand_over().trees:
            margins += nodes["value"][leaf_indices(nodes, sample.features)]
            n_correct.append(np.sum(is_holdout & ((margins > 0) == sample.labels)))
    return np.array([n_correct[n_trees - 1] for n_trees in eval_rounds]), int(
        is_holdout.sum()
    )


class _NewTrees(NamedTuple):
    """The trees that a fit has completed after its first ``n_before``."""

    n_before: int
    trees: list[np.ndarray]


def _run_fits(
    rows: BinnedRows,
    fits: Sequence[FitSpec],
    callback: Callable[[RowBlocks[_ScoredBlock], list[_NewTrees]], None],
) -> list[float]:
    """Grow all trees and return the base margins.

    ``callback`` periodically receives the newly completed trees and the cached margins, which do not include them yet.
    The margins are then updated with those trees and checkpointed.
    """
    class_weights = rows.blocks.sum(
        partial(_class_weights, [fit.held_out_fold for fit in fits])
    )
    boosters = [_Booster(fit, rows.n_features) for fit in fits]
    base_margins = list(map(_log_odds, class_weights))
    scored = rows.blocks.map(partial(_ScoredBlock.start, base_margins))
    is_small = rows.blocks.n_rows * len(fits) <= MAX_ROWS_WITHOUT_SHUFFLE
    grower = (
        _LocalTreeGrower(rows.n_bins)
        if is_small
        else _DistributedTreeGrower(rows.n_bins, len(fits))
    )
    try:
        while True:
            should_continue = all(
                _run_pass(scored, boosters, grower)
                for _ in range(PASSES_PER_CACHED_MARGIN)
            )
            completed = [booster.hand_over() for booster in boosters]
            callback(scored, completed)
            if not should_continue:
                return base_margins
            with scored:
                stacks = [TreeStack().plus(batch.trees) for batch in completed]
                scored = scored.map(partial(_ScoredBlock.plus, trees=stacks))
                scored.checkpoint()
    finally:
        scored.rdd.unpersist()


def _run_pass(
    scored: RowBlocks[_ScoredBlock],
    boosters: list[_Booster],
    sums: _LocalTreeGrower | _DistributedTreeGrower,
) -> bool:
    """Advance each unfinished fit by one step. Return False if all fits were already finished."""
    steps = {
        fit_id: booster.next_step()
        for fit_id, booster in enumerate(boosters)
        if not booster.is_finished
    }
    if steps:
        for fit_id, nodes, frontier in sums.grow(scored, steps):
            boosters[fit_id].advance(nodes, frontier)
    return bool(steps)


# (fit ID, tree nodes, frontier) after a growth step.
_GrowthResult = tuple[int, np.ndarray, np.ndarray]


class _LocalTreeGrower:
    """Grows trees on the driver from collected histograms."""

    def __init__(self, n_bins: int):
        self._n_bins, self._trees = n_bins, {}

    def grow(
        self, scored: RowBlocks[_ScoredBlock], steps: dict[int, _GrowthStep]
    ) -> Iterator[_GrowthResult]:
        hists = reduce(
            add_results, _partial_histograms(scored, steps, self._n_bins, 1).collect()
        )
        for (fit_id, step), hist in zip(steps.items(), hists, strict=True):
            if step.is_first:
                self._trees[fit_id] = TreeBuilder(step.features, step.fit.settings)
            tree = self._trees[fit_id]
            tree.grow(hist)
            yield fit_id, tree.nodes, tree.frontier


class _DistributedTreeGrower:
    """Grows each tree in a task, from the shuffled histograms of all its steps so far.

    Replaying the earlier steps keeps the tasks stateless. New trees start only once all current trees are complete,
    so that the shuffle files can be cleaned up.
    """

    def __init__(self, n_bins: int, n_fits: int):
        self._n_bins = n_bins
        self._n_fits = n_fits
        self._shuffled = []

    def grow(
        self, scored: RowBlocks[_ScoredBlock], steps: dict[int, _GrowthStep]
    ) -> list[_GrowthResult]:
        steps = {
            fit_id: step for fit_id, step in steps.items() if not step.is_first
        } or steps
        n_tasks = min(self._n_fits, scored.rdd.context.defaultParallelism)
        hists_rdd = _partial_histograms(scored, steps, self._n_bins, n_tasks)
        keyed_rdd = hists_rdd.mapPartitionsWithIndex(
            partial(_key_by_fit, list(steps), len(self._shuffled))
        )
        self._shuffled.append(keyed_rdd.partitionBy(n_tasks, int))
        roots = {
            fit_id: (step.features, step.fit.settings) for fit_id, step in steps.items()
        }
        trees_rdd = (
            reduce(RDD.union, self._shuffled)
            .partitionBy(n_tasks, int)
            .mapPartitions(partial(_grow_trees, roots))
        )
        results = trees_rdd.collect()
        if not any(len(frontier) for *_, frontier in results):
            trees_rdd.cleanShuffleDependencies()
            self._shuffled = []
        return results


def _partial_histograms(
    scored: RowBlocks[_ScoredBlock],
    steps: dict[int, _GrowthStep],
    n_bins: int,
    n_reducers: int,
) -> RDD:
    n_cells = n_bins * sum(
        len(step.frontier) * len(step.features) for step in steps.values()
    )
    compute_histograms = partial(_ScoredBlock.measure, steps=steps, n_bins=n_bins)
    return scored.partial_results(
        compute_histograms, add_results, n_cells * _CELL_BYTES, n_reducers
    )


def _key_by_fit(
    numbers: list[int], step_no: int, index: int, results: Iterable[tuple]
) -> Iterator[tuple[int, tuple]]:
    return (
        (fit_id, (step_no, index, hist))
        for result in results
        for fit_id, hist in zip(numbers, result)
    )


def _grow_trees(
    roots: dict[int, tuple], parts: Iterable[tuple[int, tuple]]
) -> Iterator[_GrowthResult]:
    records = sorted(
        ((fit_id, *part) for fit_id, part in parts if fit_id in roots),
        key=itemgetter(0, 1, 2),
    )
    for fit_id, fit_records in groupby(records, itemgetter(0)):
        tree = TreeBuilder(*roots[fit_id])
        for _, step_records in groupby(fit_records, itemgetter(1)):
            tree.grow(reduce(np.add, map(itemgetter(3), step_records)))
        yield fit_id, tree.nodes, tree.frontier


class _GrowthStep(NamedTuple):
    """The frontier leaves that need histograms, and the completed trees not yet included in the cached margins."""

    fit: FitSpec
    tree_no: int
    recent_trees: TreeStack
    nodes: np.ndarray
    frontier: np.ndarray
    features: np.ndarray

    @property
    def is_first(self) -> bool:
        return len(self.nodes) == 1

    def histograms(
        self, rows: SampleBlock, margins: np.ndarray, n_bins: int
    ) -> np.ndarray:
        """Build gradient and Hessian histograms, plus row counts if ``min_leaf_rows`` requires them."""
        settings = self.fit.settings
        node_to_slot = np.full(len(self.nodes), -1)
        node_to_slot[self.frontier] = np.arange(len(self.frontier))
        slots = node_to_slot[leaf_indices(self.nodes, rows.features)]
        row_idx = np.flatnonzero((slots >= 0) & (rows.folds != self.fit.held_out_fold))
        if settings.row_share < 1:
            row_idx = row_idx[
                _random_uniform(rows.ids[row_idx], self.fit.seed, self.tree_no)
                < settings.row_share
            ]

        rows = rows.take(row_idx)
        probs = logistic(self.recent_trees.add_values(margins[row_idx], rows.features))
        counts = [np.ones(len(row_idx))] if settings.min_leaf_rows > 1 else []
        stats = np.array(
            [
                rows.weights * (probs - rows.labels),
                rows.weights * probs * (1 - probs),
                *counts,
            ]
        )
        return histograms(
            rows.features.T[self.features],
            slots[row_idx],
            stats,
            len(self.frontier),
            n_bins,
        )


class _ScoredBlock(NamedTuple):
    """Binned rows with their margins for each fit."""

    rows: SampleBlock
    margins: list[np.ndarray]

    @classmethod
    def start(cls, base_margins: Sequence[float], rows: SampleBlock) -> _ScoredBlock:
        return cls(rows, [np.full(len(rows.ids), margin) for margin in base_margins])

    def plus(self, trees: Sequence[TreeStack]) -> _ScoredBlock:
        margins = [
            stack.add_values(previous, self.rows.features)
            for stack, previous in zip(trees, self.margins)
        ]
        return self._replace(margins=margins)

    def tally(self, fit_id: int, fold: int, new_trees: TreeStack) -> tuple[int, int]:
        """Return a fit's number of correct predictions on ``fold`` and the number of rows evaluated."""
        is_holdout = self.rows.folds == fold
        margins = new_trees.add_values(
            self.margins[fit_id][is_holdout], self.rows.features[is_holdout]
        )
        return np.sum((margins > 0) == self.rows.labels[is_holdout]), len(margins)

    def measure(
        self, steps: dict[int, _GrowthStep], n_bins: int
    ) -> tuple[np.ndarray, ...]:
        return tuple(
            step.histograms(self.rows, self.margins[fit_id], n_bins)
            for fit_id, step in steps.items()
        )


class _Booster:
    """Training state for one fit."""

    def __init__(self, fit: FitSpec, n_features: int):
        self._fit = fit
        self._n_features = n_features
        self._n_trees = 0
        self._new = _NewTrees(0, [])
        self._recent = TreeStack()
        self._start_tree()

    @property
    def is_finished(self) -> bool:
        return self._n_trees >= self._fit.settings.n_trees

    def next_step(self) -> _GrowthStep:
        return _GrowthStep(
            self._fit,
            self._n_trees,
            self._recent,
            self._nodes,
            self._frontier,
            self._features,
        )

    def advance(self, nodes: np.ndarray, frontier: np.ndarray) -> None:
        settings = self._fit.settings
        self._nodes, self._frontier = nodes, frontier
        if not len(frontier):
            # A single-leaf tree leaves the gradients unchanged, so without subsampling all later trees are identical.
            converged = (
                len(nodes) == 1 and settings.row_share == settings.feature_share == 1
            )
            n_added = settings.n_trees - self._n_trees if converged else 1
            self._new.trees.extend([nodes] * n_added)
            self._n_trees, self._recent = self._n_trees + n_added, self._recent.plus(
                [nodes]
            )
            self._start_tree()

    def hand_over(self) -> _NewTrees:
        """Return and clear the trees completed since the last call. The caller adds them to the cached margins."""
        completed, self._new, self._recent = (
            self._new,
            _NewTrees(self._n_trees, []),
            TreeStack(),
        )
        return completed

    def _start_tree(self) -> None:
        n_sampled = max(1, int(self._fit.settings.feature_share * self._n_features))
        random_keys = _random_uniform(
            np.arange(self._n_features), self._fit.seed + 1, self._n_trees
        )
        self._features, self._frontier = np.sort(
            random_keys.argsort()[:n_sampled]
        ), np.array([0])
        self._nodes = make_leaves(self._frontier, 0.0)


def _class_weights(held_out_folds: Sequence[int], block: SampleBlock) -> np.ndarray:
    return np.array(
        [
            np.bincount(block.labels, block.weights * (block.folds != fold), 2)
            for fold in held_out_folds
        ]
    )


def _log_odds(class_weights: np.ndarray) -> float:
    """Return the smoothed log-odds. A pseudocount of 0.5 per class keeps them finite when a class is absent."""
    return float(np.log((class_weights[1] + 0.5) / (class_weights[0] + 0.5)))


def _random_uniform(ids: np.ndarray, seed: int, tree_no: int) -> np.ndarray:
    """Return a deterministic value in [0, 1) per ID and tree, regardless of partitioning. Uses SplitMix64 constants."""
    bits = ids.astype(np.uint64) * 0x9E3779B97F4A7C15 + (seed << 32 | tree_no)
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return (bits >> 11) / 2.0**53
