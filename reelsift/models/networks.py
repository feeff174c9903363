"""Data-parallel neural network training with learning rate decay and early stopping.

Each replica runs mini-batch Adam on its own shard, starting from the current weights. The results are averaged,
weighted by row count (McMahan et al. 2017). Only weights and Adam moments are passed between tasks, and a failed task
is simply retried.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from reelsift.functions.draws import SEED
from reelsift.functions.vectors import sigmoid
from reelsift.models.base import Classifier, batch_score, with_probability
from reelsift.models.layers import Network, build_layers
from reelsift.models.replicas import REPLICAS, Replicas
from reelsift.models.training_set import TrainingSet
from reelsift.operators.blocks import RowBlocks, SampleBlock, row_slices
from reelsift.operators.splits import split_train_test, with_exact_split
from reelsift.sources.tables import create_local_dataframe

VALIDATION_PERCENT = 15
LR_DECAY_FACTOR = 10
EPOCH_SCHEMA = (
    "epoch int, train_loss double, train_accuracy double, val_loss double, val_accuracy double, "
    "learning_rate double, improved boolean"
)

# Standard Adam hyperparameters (Kingma and Ba 2015).
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_ADAM_EPSILON = 1e-8
_WEIGHTS_PER_CHUNK = 1 << 16
_SCORING_BATCH_SIZE = 1024


@dataclass(frozen=True)
class NetworkSettings:
    kind: str
    hidden_dim: int
    num_layers: int
    dropout_rate: float
    learning_rate: float
    batch_size: int


class TrainingSchedule(NamedTuple):
    """Epoch limit, and patience (epochs without a lower validation loss) for learning rate decay and early stopping."""

    max_epochs: int
    slow_down_after: int
    stop_after: int


SHORT_SCHEDULE = TrainingSchedule(max_epochs=25, slow_down_after=3, stop_after=5)


class EpochMetrics(NamedTuple):
    """Metrics for one epoch. Training metrics accumulate during the epoch; validation metrics are computed after it."""

    epoch: int
    train_loss: float
    train_accuracy: float
    val_loss: float
    val_accuracy: float
    learning_rate: float
    improved: bool


@dataclass(frozen=True)
class NetworkModel(Classifier):
    """Neural network classifier, stored as its ``build_layers`` arguments and a flat weight vector."""

    architecture: dict
    parameters: np.ndarray

    @classmethod
    def untrained(
        cls, settings: NetworkSettings, n_features: int, seed: int
    ) -> NetworkModel:
        layer_args = {
            name: asdict(settings)[name]
            for name in ("kind", "hidden_dim", "num_layers", "dropout_rate")
        }
        architecture = {"n_features": n_features, **layer_args}
        network = Network(build_layers(**architecture))
        rng = np.random.default_rng(seed)
        for layer in network.layers:
            layer.initialize(rng)
        return cls(architecture, network.parameters)

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Compute logits in the dtype of ``features``."""
        network = Network(
            build_layers(**self.architecture),
            self.parameters.astype(features.dtype, copy=False),
        )
        batches = row_slices(len(features), _SCORING_BATCH_SIZE)
        return np.concatenate([network.logits(features[batch]) for batch in batches])

    def transform(self, rows: DataFrame) -> DataFrame:
        return with_probability(
            rows, sigmoid(batch_score(rows.sparkSession, self.logits))
        )


class NetworkData(NamedTuple):
    """Cached training and validation data, reusable across training runs."""

    fitting: Replicas
    validation: RowBlocks[SampleBlock]
    n_features: int


@contextmanager
def network_data(
    train: DataFrame,
    validation: DataFrame | None = None,
    seed: int = SEED,
    replicas: int = REPLICAS,
) -> Iterator[NetworkData]:
    """Yield cached training and validation data. If ``validation`` is None, hold out a random split of ``train``."""
    if validation is None:
        train, validation = split_train_test(
            with_exact_split(train, "row_id", VALIDATION_PERCENT, seed)
        )
    with TrainingSet(train) as train_set, TrainingSet(validation) as validation_set:
        n_features = validation_set.blocks().reduce(SampleBlock.n_features, max)
        yield NetworkData(
            train_set.replicas(replicas), validation_set.blocks(), n_features
        )


def train_network(
    data: NetworkData,
    settings: NetworkSettings,
    schedule: TrainingSchedule,
    seed: int = SEED,
) -> Iterator[tuple[EpochMetrics, NetworkModel]]:
    """Yield the metrics and model after each epoch until the schedule ends or the caller stops iterating."""
    model = NetworkModel.untrained(settings, data.n_features, seed)
    rate = settings.learning_rate
    best_loss = math.inf
    n_bad_epochs = 0
    moments = None
    for epoch in range(1, schedule.max_epochs + 1):
        train_fn = partial(_train_on_shard, rate, settings.batch_size, seed, epoch)
        model, new_moments, sums = data.fitting.take_all_turns(
            (model, moments, np.zeros(2)), train_fn, _average_updates
        )
        moments = new_moments or moments
        train_loss, train_accuracy = (sums / data.fitting.shares.n_rows).tolist()
        val_loss, val_accuracy = (
            data.validation.sum(partial(_validate, model)) / data.validation.n_rows
        ).tolist()
        improved = val_loss < best_loss
        yield EpochMetrics(
            epoch, train_loss, train_accuracy, val_loss, val_accuracy, rate, improved
        ), model

        best_loss, n_bad_epochs = (
            (val_loss, 0) if improved else (best_loss, n_bad_epochs + 1)
        )
        if n_bad_epochs == schedule.stop_after:
            return
        if n_bad_epochs and n_bad_epochs % schedule.slow_down_after == 0:
            rate /= LR_DECAY_FACTOR


def train_and_save_best(
    spark: SparkSession,
    data: NetworkData,
    settings: NetworkSettings,
    schedule: TrainingSchedule,
    model_dir: str,
) -> DataFrame:
    """Train a network, save it whenever the validation loss improves, and return one row of metrics per epoch."""
    history = []
    for metrics, model in train_network(data, settings, schedule):
        history.append(metrics)
        if metrics.improved:
            model.save(spark, model_dir)
    if not any(metrics.improved for metrics in history):
        raise ArithmeticError(f"training diverged at once with {settings}")
    return create_local_dataframe(spark, history, EPOCH_SCHEMA)


def _compute_metric_sums(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the total log loss and the number of correct predictions."""
    loss = np.logaddexp(0, np.where(labels == 1, -logits, logits), dtype=float).sum()
    return np.array([loss, np.sum((logits > 0) == labels)])


def _validate(model: NetworkModel, block: SampleBlock) -> np.ndarray:
    return _compute_metric_sums(
        model.logits(block.features.astype(np.float32)), block.labels
    )


class _AdamMoments(NamedTuple):
    """Adam's moving averages of the gradient and the squared gradient after ``n_steps`` steps."""

    means: np.ndarray
    squares: np.ndarray
    n_steps: int


# The model, the Adam moments (None before the first update), and the epoch's running metric sums.
_State = tuple[NetworkModel, _AdamMoments | None, np.ndarray]


class _ReplicaUpdate(NamedTuple):
    """A replica's model after training on ``n_rows`` rows, with metric sums for those rows and for earlier rounds."""

    model: NetworkModel
    moments: _AdamMoments | None
    n_rows: int
    tally: np.ndarray
    earlier_tally: np.ndarray


def _average_updates(descents: list[_ReplicaUpdate]) -> _State:
    first = descents[0]
    n_rows = sum(u.n_rows for u in descents)
    model = replace(
        first.model,
        parameters=sum(u.model.parameters * (u.n_rows / n_rows) for u in descents),
    )
    return model, first.moments, first.earlier_tally + sum(u.tally for u in descents)


def _train_on_shard(
    rate: float,
    batch_size: int,
    seed: int,
    epoch: int,
    state: _State,
    share: SampleBlock,
    replica: int,
) -> _ReplicaUpdate:
    """Run one shuffled training pass over a shard.

    Only replica 0 returns its Adam moments: they are twice the size of the weights, and every replica estimates the
    same quantities.
    """
    model, moments, previous_sums = copy.deepcopy(state)
    moments = moments or _AdamMoments(
        np.zeros_like(model.parameters), np.zeros_like(model.parameters), 0
    )
    network = Network(build_layers(**model.architecture), model.parameters)
    rng = share.random_generator(seed, epoch)
    features = share.features.astype(np.float32)
    sums = np.zeros(2)
    for batch in np.array_split(
        rng.permutation(len(features)), math.ceil(len(features) / batch_size)
    ):
        sums += _compute_metric_sums(
            network.backpropagate(features[batch], share.labels[batch], rng),
            share.labels[batch],
        )
        moments = _adam_step(network, moments, rate)
    return _ReplicaUpdate(
        model, None if replica else moments, len(features), sums, previous_sums
    )


def _adam_step(network: Network, moments: _AdamMoments, rate: float) -> _AdamMoments:
    """Apply one Adam update to the weights in place and return the updated moments."""
    n_steps = moments.n_steps + 1
    step_size = (
        rate * math.sqrt(1 - _SQUARE_DECAY**n_steps) / (1 - _MEAN_DECAY**n_steps)
    )
    for chunk in row_slices(len(network.parameters), _WEIGHTS_PER_CHUNK):
        gradient = network.gradient[chunk]
        mean = moments.means[chunk]
        square = moments.squares[chunk]
        mean += (1 - _MEAN_DECAY) * (gradient - mean)
        square += (1 - _SQUARE_DECAY) * (gradient * gradient - square)
        network.parameters[chunk] -= (
            step_size * mean / (np.sqrt(square) + _ADAM_EPSILON)
        )
    return moments._replace(n_steps=n_steps)
