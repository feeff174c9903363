"""Test the model training queries on held-out data."""

import itertools
import shutil
from dataclasses import replace

import numpy as np
import pytest

from reelsift.models.catalog import ModelStore
from reelsift.models.linear import LinearModel
from reelsift.plans.end_to_end import run_from_lines
from reelsift.session import map_concurrently
from reelsift.sources.tables import read_table
from tests.helpers import LabelledVectors, roc_auc


@pytest.fixture(scope="module")
def sides(medium_dir):
    return LabelledVectors.read(medium_dir).split()


def test_leaderboard_excludes_models_from_previous_runs(spark, empty_dir, tmp_path):
    stale_model = LinearModel(np.zeros(149), 0.0, gives_log_odds=True)
    ModelStore(spark, str(tmp_path / "models")).save(
        stale_model, "base", "logistic_regression"
    )
    line_dfs = (
        read_table(spark, empty_dir, name) for name in ("review_lines", "movie_lines")
    )
    assert run_from_lines(*line_dfs, str(tmp_path)).isEmpty()


def assert_best_is_marked(candidates):
    np.testing.assert_allclose(
        np.stack(candidates.fold_accuracy).mean(axis=1), candidates.mean_accuracy
    )
    assert candidates.index[candidates.is_best].tolist() == [
        candidates.mean_accuracy.idxmax()
    ]
