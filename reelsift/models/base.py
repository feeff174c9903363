"""Base class and shared scoring helpers for classifiers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.functions.vectors import to_matrix
from reelsift.session import ship_package
from reelsift.sources.artifacts import Artifact


class Classifier(Artifact, ABC):
    """Base class for fitted binary classifiers."""

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Add the model's score and its 0/1 ``prediction``."""


def with_probability(
    df: DataFrame, probability: Column, threshold: float = 0.5
) -> DataFrame:
    """Add ``probability``, and a ``prediction`` of 1 where it exceeds the threshold."""
    scored_df = df.withColumn("probability", probability)
    return scored_df.withColumn(
        "prediction", (F.col("probability") > threshold).cast("int")
    )


def with_margin(df: DataFrame, margin: Column) -> DataFrame:
    """Add ``margin``, and a ``prediction`` of 1 where it is positive."""
    return df.withColumn("margin", margin).withColumn(
        "prediction", (F.col("margin") > 0).cast("int")
    )


def batch_score(
    spark: SparkSession, score_fn: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Score ``features`` with an Arrow UDF. ``score_fn`` maps a feature matrix to one score per row."""
    ship_package(spark)

    @F.arrow_udf("double")
    def score_batch(features: pa.Array) -> pa.Array:
        return pa.array(score_fn(to_matrix(features)), pa.float64())

    return score_batch("features")


def logistic(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic sigmoid, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
