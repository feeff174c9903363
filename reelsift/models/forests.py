"""Random forests, trained with Spark ML.

They are fitted as regressors on the 0/1 label. Its variance is half the Gini impurity, so the splits are the same, and
each leaf predicts its spoiler fraction. Spark's classifiers would merge same-class leaves and lose that fraction.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.functions.draws import SEED
from reelsift.models.base import Classifier, with_probability
from reelsift.models.training_set import TrainingSet
from reelsift.operators.blocks import repartition_by_id_hash

FOREST_DEPTH = 10
FOREST_SIZE = 100

# Slightly above zero, so that floating-point error in the variance is not mistaken for a gain.
_MIN_GAIN = 1e-12


@dataclass(frozen=True)
class Forest(Classifier):
    """A random forest whose ``probability`` is the mean spoiler fraction across a row's leaves."""

    trees: RandomForestRegressionModel

    def transform(self, rows: DataFrame) -> DataFrame:
        scored_df = self.trees.transform(
            rows.withColumn("_vector", array_to_vector("features"))
        )
        return with_probability(scored_df, F.col("_share")).drop("_vector", "_share")

    def importances(self) -> np.ndarray:
        return self.trees.featureImportances.toArray()


def fit_random_forest(
    train: TrainingSet,
    n_trees: int = FOREST_SIZE,
    max_depth: int = FOREST_DEPTH,
    max_bins: int = 32,
    seed: int = SEED,
) -> Forest:
    """Fit trees on bootstrap samples, considering ``sqrt(n_features)`` random features at each split."""
    estimator = RandomForestRegressor(
        featuresCol="_vector", predictionCol="_share", minInfoGain=_MIN_GAIN
    )
    estimator.setParams(
        numTrees=n_trees,
        featureSubsetStrategy="sqrt",
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
    )
    if "weight" in train.rows.columns:
        estimator.setWeightCol("weight")
    train_df = repartition_by_id_hash(train.rows, train.count()).withColumn(
        "_vector", array_to_vector("features")
    )
    return Forest(estimator.fit(train_df))
