"""Test neural network gradients, training schedules and persisted hyperparameter studies."""

import math
from dataclasses import replace

import numpy as np
import pytest

from reelsift.models import linear, replicas
from reelsift.models.catalog import fit_classifier, load_classifier
from reelsift.models.layers import FEEDFORWARD, NETWORK_KINDS, Network, build_layers
from reelsift.models.networks import (
    SHORT_SCHEDULE,
    EpochMetrics,
    NetworkModel,
    NetworkSettings,
    network_data,
    train_and_save_best,
    train_network,
)
from tests.helpers import LabelledVectors, to_sorted_pandas

SMALL_NETWORK_SETTINGS = NetworkSettings(
    FEEDFORWARD,
    hidden_dim=16,
    num_layers=2,
    dropout_rate=0.1,
    learning_rate=0.05,
    batch_size=16,
)


@pytest.mark.parametrize("kind", NETWORK_KINDS)
def test_gradients_match_finite_differences(kind):
    model = NetworkModel.untrained(
        replace(SMALL_NETWORK_SETTINGS, kind=kind, hidden_dim=3), n_features=6, seed=0
    )
    dataset = LabelledVectors.learnable(12)
    initial_params = model.parameters.astype(float)

    def loss_and_gradient(params):
        network = Network(build_layers(**model.architecture), params.copy())
        logits = network.backpropagate(
            dataset.features, dataset.labels, np.random.default_rng(0)
        )
        return (
            np.logaddexp(0, (1 - 2 * dataset.labels) * logits).mean(),
            network.gradient,
        )

    deltas = 1e-6 * np.eye(len(initial_params))
    numerical_gradient = [
        (
            loss_and_gradient(initial_params + delta)[0]
            - loss_and_gradient(initial_params - delta)[0]
        )
        / 2e-6
        for delta in deltas
    ]
    np.testing.assert_allclose(
        loss_and_gradient(initial_params)[1], numerical_gradient, atol=1e-6
    )


@pytest.mark.parametrize("kind", NETWORK_KINDS)
def test_training_decays_learning_rate_stops_early_and_saves_best_epoch(
    spark, tmp_path, kind
):
    train_df, validation_df = (
        split.frame(spark) for split in LabelledVectors.learnable(300).scaled().split()
    )
    with network_data(train_df, validation_df) as data:
        epochs_df = train_and_save_best(
            spark,
            data,
            replace(SMALL_NETWORK_SETTINGS, kind=kind),
            SHORT_SCHEDULE,
            str(tmp_path),
        )
    history = to_sorted_pandas(epochs_df, "epoch")
    learning_rate = SMALL_NETWORK_SETTINGS.learning_rate
    best_loss = math.inf
    n_stalled = 0
    for epoch_no, epoch in enumerate(history.itertuples(), start=1):
        assert n_stalled < 5
        assert (epoch.epoch, epoch.learning_rate, epoch.improved) == (
            epoch_no,
            learning_rate,
            epoch.val_loss < best_loss,
        )
        best_loss = min(best_loss, epoch.val_loss)
        n_stalled = 0 if epoch.improved else n_stalled + 1
        learning_rate = learning_rate / 10 if n_stalled == 3 else learning_rate
    assert n_stalled == 5 or len(history) == 25

    scored = to_sorted_pandas(
        load_classifier(spark, str(tmp_path)).transform(validation_df), "row_id"
    )
    assert -np.log(
        np.abs(1 - scored.label - scored.probability)
    ).mean() == pytest.approx(best_loss, abs=1e-5)
    assert best_loss < 0.3


def make_training_history(*accuracies):
    return [
        EpochMetrics(epoch_no, 0.0, 0.0, 0.0, accuracy, 0.1, True)
        for epoch_no, accuracy in enumerate(accuracies, start=1)
    ]


def test_training_metrics_are_stable_across_block_counts(spark, monkeypatch):
    train, validation = LabelledVectors.learnable(15_000).scaled().split()
    losses, accuracies = [], []
    for n_blocks in (4, 64):
        monkeypatch.setattr(
            replicas, "ROWS_BETWEEN_AVERAGINGS", math.ceil(12_000 / n_blocks)
        )
        monkeypatch.setattr(linear, "MAX_PASSES", 1)
        with network_data(train.frame(spark), validation.frame(spark)) as data:
            assert data.fitting.shares.rdd.count() == n_blocks
            epoch, _ = next(
                train_network(
                    data,
                    replace(SMALL_NETWORK_SETTINGS, learning_rate=0.003),
                    SHORT_SCHEDULE,
                )
            )
        margins = fit_classifier("sgd_linear", train.frame(spark)).margins(
            validation.features
        )
        losses.append(epoch.val_loss)
        accuracies.append(np.mean((margins > 0) == validation.labels))
    assert (
        max(losses) < 0.3
        and np.ptp(losses) < 0.03
        and min(accuracies) > 0.85
        and np.ptp(accuracies) < 0.03
    )
