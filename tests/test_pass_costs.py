"""Test the overhead of running many short training passes, using synthetic data."""

import gc
from dataclasses import replace

import numpy as np

from reelsift.models import boosting
from reelsift.models.catalog import BOOSTING_PRESETS
from reelsift.models.training_set import TrainingSet
from tests.helpers import LabelledVectors


def test_joint_boosting_pass_count_equals_longest_individual_fit(spark, monkeypatch):
    pass_counts = []
    original_run_pass = boosting._run_pass

    def run_and_count_pass(*args):
        pass_counts[-1] += 1
        return original_run_pass(*args)

    def fit(train, settings):
        pass_counts.append(0)
        return boosting.fit_boosted_together(train, settings)

    monkeypatch.setattr(boosting, "_run_pass", run_and_count_pass)
    settings = [replace(preset, n_trees=2) for preset in BOOSTING_PRESETS.values()]
    with TrainingSet(LabelledVectors.learnable(400).frame(spark)) as train:
        for joint_model, model_settings in zip(
            fit(train, settings), settings, strict=True
        ):
            [single_model] = fit(train, [model_settings])
            assert (
                np.array_equal(joint_model.nodes, single_model.nodes)
                and joint_model.base_margin == single_model.base_margin
            )
    assert pass_counts[0] == max(pass_counts[1:])


def test_workers_freeze_gc_to_avoid_rescanning_imports(spark):
    with TrainingSet(LabelledVectors.learnable(50).frame(spark)) as train:
        assert train.blocks().reduce(lambda block: gc.get_freeze_count(), min) > 10_000
