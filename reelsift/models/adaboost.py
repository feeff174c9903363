"""AdaBoost (Freund and Schapire 1997) with decision stumps.

Each round evaluates all split thresholds using the current sample weights. The weights are recomputed from the
previous stumps on each pass instead of being stored, so the lineage never grows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.functions.vectors import array_literal
from reelsift.models.base import Classifier, with_margin
from reelsift.models.gini import ROUNDING_NOISE, SplitFinder, right_class_weights
from reelsift.models.training_set import TrainingSet
from reelsift.operators.blocks import SampleBlock
from reelsift.sources.tables import create_local_dataframe

N_ROUNDS = 50

_STUMP_SCHEMA = "feature_index int, threshold double, low_class int, high_class int, weighted_error double, alpha double"


class DecisionStump(NamedTuple):
    """Predicts ``low_class`` if the feature is at most ``threshold``, else ``high_class``; weighted by ``alpha``."""

    feature_index: int
    threshold: float
    low_class: int
    high_class: int
    weighted_error: float
    alpha: float


@dataclass(frozen=True)
class AdaBoost(Classifier):
    """An ensemble with one ``DecisionStump`` per round, stored as dicts in ``rules``.

    The ``margin`` is the weighted vote for the spoiler class minus the weighted vote against it.
    """

    rules: list[dict]

    def transform(self, df: DataFrame) -> DataFrame:
        def add_vote(margin, stump):
            is_left = df["features"][stump.feature_index] <= stump.threshold
            return margin + stump.alpha * (
                2 * F.when(is_left, stump.low_class).otherwise(stump.high_class) - 1
            )

        return with_margin(
            df,
            F.aggregate(
                array_literal(self.rules, f"struct<{_STUMP_SCHEMA}>"),
                F.lit(0.0),
                add_vote,
            ),
        )

    def rounds(self, spark: SparkSession) -> DataFrame:
        rows = (
            (round_no, *DecisionStump(**stump))
            for round_no, stump in enumerate(self.rules, start=1)
        )
        return create_local_dataframe(spark, rows, f"round_no int, {_STUMP_SCHEMA}")


def fit_adaboost(train: TrainingSet, n_rounds: int = N_ROUNDS) -> AdaBoost:
    """Fit up to ``n_rounds`` stumps, stopping early if the best stump has zero error or is no better than chance."""
    finder = SplitFinder.of(train.blocks())
    stumps = []
    while len(stumps) < n_rounds and (not stumps or stumps[-1].weighted_error > 0):
        [split] = finder.purest_splits(
            partial(_reweight_samples, tuple(stumps)), n_nodes=1
        )
        stump = _stump_from_split(split)
        if stump.weighted_error >= 0.5 - ROUNDING_NOISE:
            break
        stumps.append(stump)
    return AdaBoost([stump._asdict() for stump in stumps])


def _reweight_samples(
    rules: tuple[DecisionStump, ...], block: SampleBlock
) -> tuple[np.ndarray, np.ndarray]:
    log_multipliers = np.zeros(len(block.ids))
    for stump in rules:
        predicted = np.where(
            block.features[:, stump.feature_index] <= stump.threshold,
            stump.low_class,
            stump.high_class,
        )
        log_multipliers += stump.alpha * (predicted != block.labels)
    return np.zeros(len(block.ids), int), block.weights * np.exp(log_multipliers)


def _stump_from_split(split: np.void) -> DecisionStump:
    left = split["low"]
    right = right_class_weights(split)
    error = float((left.min() + right.min()) / split["all"].sum())
    low_class, high_class = (
        int(weights[1] > weights[0] * (1 + ROUNDING_NOISE)) for weights in (left, right)
    )
    alpha = math.log((1 - error) / error) if error else 1.0
    return DecisionStump(
        int(split["feature"]), float(split["cut"]), low_class, high_class, error, alpha
    )
