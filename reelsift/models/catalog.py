"""Classifier registry and storage for fitted models."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelsift.models.adaboost import AdaBoost, fit_adaboost
from reelsift.models.base import Classifier
from reelsift.models.boosting import (
    DEPTHWISE,
    LEAFWISE,
    SHALLOW,
    BoostedTrees,
    fit_boosted_trees,
)
from reelsift.models.decision_tree import DecisionTree, fit_decision_tree
from reelsift.models.forests import Forest, fit_random_forest
from reelsift.models.linear import (
    LinearModel,
    fit_linear_svc,
    fit_logistic_regression,
    fit_sgd_linear,
)
from reelsift.models.networks import NetworkModel
from reelsift.models.training_set import TrainingSet
from reelsift.models.voting import NeighborVote, fit_nearest_neighbors
from reelsift.sources import files
from reelsift.sources.artifacts import read_artifact_type
from reelsift.sources.samples import VARIANTS

BOOSTING_PRESETS = {
    "depthwise_boosting": DEPTHWISE,
    "leafwise_boosting": LEAFWISE,
    "gradient_boosting": SHALLOW,
}

TRAINERS: dict[str, Callable[[TrainingSet], Classifier]] = {
    "logistic_regression": fit_logistic_regression,
    "sgd_linear": fit_sgd_linear,
    "linear_svc": fit_linear_svc,
    "random_forest": fit_random_forest,
    "nearest_neighbors": fit_nearest_neighbors,
    **{
        name: partial(fit_boosted_trees, settings=settings)
        for name, settings in BOOSTING_PRESETS.items()
    },
    "adaboost": fit_adaboost,
    "decision_tree": fit_decision_tree,
}

MODEL_SUFFIX = "_model"

_MODEL_CLASSES = {
    cls.__name__: cls
    for cls in (
        LinearModel,
        DecisionTree,
        Forest,
        NeighborVote,
        BoostedTrees,
        AdaBoost,
        NetworkModel,
    )
}


def fit_classifier(name: str, rows: DataFrame, **options: object) -> Classifier:
    """Fit one of the ``TRAINERS`` on ``(row_id, label, features)`` rows. To fit several, share a ``TrainingSet``."""
    with TrainingSet(rows) as train:
        return TRAINERS[name](train, **options)


def load_classifier(spark: SparkSession, path: str) -> Classifier:
    """Load the classifier saved at ``path``, resolving its class from the artifact type."""
    artifact_type = read_artifact_type(spark, path)
    if artifact_type not in _MODEL_CLASSES:
        raise ValueError(f"{path} holds no saved classifier")
    return _MODEL_CLASSES[artifact_type].load(spark, path)


@dataclass(frozen=True)
class ModelStore:
    """Saves and loads classifiers under ``<path>/<variant>/<name>_model``."""

    spark: SparkSession
    path: str

    def folder(self, variant: str, name: str) -> str:
        return f"{self.path}/{variant}/{name}{MODEL_SUFFIX}"

    def save(self, model: Classifier, variant: str, name: str) -> None:
        model.save(self.spark, self.folder(variant, name))

    def load(self, variant: str, name: str) -> Classifier:
        return load_classifier(self.spark, self.folder(variant, name))

    def saved_models(self) -> list[tuple[str, str]]:
        """List ``(variant, name)`` for each saved classifier, skipping incomplete saves and unrelated entries."""
        candidates = (
            (variant, entry.removesuffix(MODEL_SUFFIX))
            for variant in VARIANTS
            for entry in files.list_names(self.spark, f"{self.path}/{variant}")
            if entry.endswith(MODEL_SUFFIX)
        )
        return [
            entry
            for entry in candidates
            if read_artifact_type(self.spark, self.folder(*entry)) in _MODEL_CLASSES
        ]
