"""Linear classifiers.

Log loss and squared hinge loss are minimized with Newton's method. Each pass aggregates a gradient and a
``features x features`` Hessian. It converges in about eight passes, versus eighty for Spark ML's quasi-Newton solver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from reelsift.functions.draws import SEED
from reelsift.functions.vectors import sigmoid
from reelsift.models.base import (
    Classifier,
    batch_score,
    logistic,
    with_margin,
    with_probability,
)
from reelsift.models.replicas import REPLICAS, Replicas
from reelsift.models.training_set import TrainingSet
from reelsift.operators.blocks import RowBlocks, SampleBlock, row_slices

MAX_PASSES = 1000
NEWTON_TOLERANCE = 1e-9

SGD_PENALTY = 1e-4
SGD_BATCH_ROWS = 32
SGD_STEP_SCALE = 8.0
# SGD stops early after this many consecutive epochs that improve the loss by less than the tolerance.
SGD_PATIENCE = 5
SGD_TOLERANCE = 1e-3

_SATURATION_MARGIN = 30.0

# Maps margins (positive for correct predictions) to the loss and its first and second derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]
# Maps a mask of non-constant features to the coefficients followed by the intercept.
Solver = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class LinearModel(Classifier):
    """Linear classifier that outputs a ``probability`` if its margins are log-odds, otherwise the raw ``margin``."""

    coefficients: np.ndarray
    intercept: float
    gives_log_odds: bool

    def transform(self, rows: DataFrame) -> DataFrame:
        margin = batch_score(rows.sparkSession, self.margins)
        return (
            with_probability(rows, sigmoid(margin))
            if self.gives_log_odds
            else with_margin(rows, margin)
        )

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Compute margins with a row-wise sum, since a matrix product may round identical rows differently."""
        return (features * self.coefficients).sum(axis=1) + self.intercept

    def importances(self) -> np.ndarray:
        return np.abs(self.coefficients)


def fit_logistic_regression(train: TrainingSet) -> LinearModel:
    """Minimize the total log loss plus half the squared L2 norm of the coefficients."""
    return _fit(
        train.blocks(),
        partial(_solve_newton, _log_loss, train.blocks()),
        gives_log_odds=True,
    )


def fit_linear_svc(train: TrainingSet) -> LinearModel:
    """Minimize the total squared hinge loss plus half the squared L2 norm of the coefficients."""
    return _fit(
        train.blocks(),
        partial(_solve_newton, _squared_hinge, train.blocks()),
        gives_log_odds=False,
    )


def fit_sgd_linear(
    train: TrainingSet, seed: int = SEED, replicas: int = REPLICAS
) -> LinearModel:
    """Approximately minimize the mean hinge loss with a small L2 penalty using SGD.

    Each of the ``replicas`` trains on its own shard, and their parameters are averaged (McDonald et al. 2010).
    """
    replica_set = train.replicas(replicas)
    return _fit(
        replica_set.shares,
        partial(_solve_averaged_sgd, replica_set, seed),
        gives_log_odds=False,
    )


def _fit(
    blocks: RowBlocks[SampleBlock], solver: Solver, gives_log_odds: bool
) -> LinearModel:
    """Fit a linear model. Constant features get a zero coefficient because they are redundant with the intercept."""
    maxima, negated_minima = blocks.reduce(_column_bounds, np.maximum)
    *varies, has_both_classes = maxima > -negated_minima
    if has_both_classes:
        parameters = solver(np.array(varies))
    else:
        parameters = np.append(
            np.zeros(len(varies)),
            _SATURATION_MARGIN if maxima[-1] else -_SATURATION_MARGIN,
        )
    return LinearModel(parameters[:-1], float(parameters[-1]), gives_log_odds)


def _column_bounds(block: SampleBlock) -> np.ndarray:
    """Return the maximum and the negated minimum of each feature and of the label."""
    columns = np.column_stack([block.features, block.labels])
    return np.stack([columns.max(axis=0), -columns.min(axis=0)])


def _signed_rows(block: SampleBlock, varies: np.ndarray) -> np.ndarray:
    """Return the features plus an intercept column, negated for class 0 so that correct predictions score positive."""
    return np.column_stack([block.features * varies, np.ones(len(block.ids))]) * (
        2 * block.labels[:, None] - 1
    )


def _log_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    error_probs = logistic(-margins)
    return np.logaddexp(0, -margins), -error_probs, error_probs * (1 - error_probs)


def _squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    violations = np.maximum(1 - margins, 0)
    return violations**2, -2 * violations, 2.0 * (violations > 0)


def _solve_newton(
    loss: Loss, blocks: RowBlocks[SampleBlock], varies: np.ndarray
) -> np.ndarray:
    """Run Newton's method with backtracking: halve and retry any step that increases the objective."""
    penalty_mask = np.append(np.ones(len(varies)), 0)
    parameters = step = np.zeros(len(penalty_mask))
    best_objective = np.inf
    for _ in range(MAX_PASSES):
        trial = parameters + step
        total_loss, gradient, hessian = blocks.sum(
            partial(_loss_terms, loss, trial, varies), len(trial) * trial.nbytes
        )
        objective = total_loss + penalty_mask @ trial**2 / 2
        gradient = gradient + penalty_mask * trial
        if objective > best_objective:
            step = step / 2
            continue
        parameters, best_objective = trial, objective
        step = -np.linalg.solve(
            hessian + np.diag(penalty_mask + NEWTON_TOLERANCE), gradient
        )
        if -step @ gradient <= NEWTON_TOLERANCE * objective:
            break
    return parameters


def _loss_terms(
    loss: Loss, parameters: np.ndarray, varies: np.ndarray, block: SampleBlock
) -> tuple[float, np.ndarray, np.ndarray]:
    rows = _signed_rows(block, varies)
    losses, gradients, hessians = (
        block.weights * terms for terms in loss(rows @ parameters)
    )
    scaled = rows * np.sqrt(hessians)[:, None]
    return losses.sum(), gradients @ rows, scaled.T @ scaled


def _solve_averaged_sgd(
    replicas: Replicas, seed: int, varies: np.ndarray
) -> np.ndarray:
    parameters = np.zeros(len(varies) + 1)
    best_loss = np.inf
    n_bad_epochs = 0
    for pass_no in range(1, MAX_PASSES + 1):
        train_fn = partial(_run_hinge_sgd_epoch, varies, pass_no, seed)
        loss = 0.0
        weight = 0.0
        for round_index in replicas.turns():
            results, losses, weights = zip(
                *replicas.take_turn(round_index, parameters, train_fn)
            )
            parameters = np.average(results, 0, weights)
            loss = loss + sum(losses)
            weight = weight + sum(weights)
        n_bad_epochs = (
            0 if loss / weight < best_loss - SGD_TOLERANCE else n_bad_epochs + 1
        )
        best_loss = min(best_loss, loss / weight)
        if n_bad_epochs == SGD_PATIENCE:
            break
    return parameters


def _run_hinge_sgd_epoch(
    varies: np.ndarray,
    pass_no: int,
    seed: int,
    parameters: np.ndarray,
    block: SampleBlock,
    _replica: int,
) -> tuple[np.ndarray, float, float]:
    """Run one shuffled SGD pass over a block and return the updated parameters, total loss and total sample weight."""
    block = block.take(
        block.random_generator(seed, pass_no).permutation(len(block.ids))
    )
    rows, loss = _signed_rows(block, varies), 0.0
    rate = SGD_STEP_SCALE / (pass_no * np.square(rows).sum(axis=1).mean())
    for batch in row_slices(len(rows), SGD_BATCH_ROWS):
        violations = 1 - rows[batch] @ parameters
        active_weights = block.weights[batch] * (violations > 0)
        loss += active_weights @ violations
        parameters = parameters + rate * (
            active_weights @ rows[batch] / SGD_BATCH_ROWS - SGD_PENALTY * parameters
        )
    return parameters, loss, block.weights.sum()
