"""Tests for cross-validation and successive halving of boosted trees."""

from dataclasses import replace

import numpy as np
import pytest
from reelsift.models.boosting import DEPTHWISE, LEAFWISE, FitSpec, boost
from reelsift.models.training_set import TrainingSet
from reelsift.operators.splits import StratifiedOrder
from tests.helpers import LabelledVectors


@pytest.mark.parametrize(
    "settings",
    [
        replace(LEAFWISE, max_leaves=70),
        replace(DEPTHWISE, min_leaf_weight=5),
        replace(DEPTHWISE, min_leaf_weight=20),
    ],
)
def test_clamping_unreachable_limits_does_not_change_trees(spark, settings):
    assert settings.on_rows(100) != settings
    with TrainingSet(LabelledVectors.learnable(100).frame(spark)) as train:
        (_, original_trees), (_, clamped_trees) = boost(
            train.binned(6), [FitSpec(settings), FitSpec(settings.on_rows(100))]
        )
    assert np.array_equal(np.concatenate(original_trees), np.concatenate(clamped_trees))
