"""Standard scaling of ``features`` by the population standard deviation. Null and non-finite entries count as 0."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.functions.vectors import array_literal, finite_or_zero
from reelsift.sources.artifacts import Artifact


def fill_missing(df: DataFrame) -> DataFrame:
    """Replace null and non-finite entries of ``features`` with 0, for models that need no scaling."""
    return df.withColumn("features", F.transform("features", finite_or_zero))


@dataclass(frozen=True)
class Scaler(Artifact):
    """Per-feature mean and standard deviation. A constant feature uses its exact value and 1, respectively."""

    mean: np.ndarray
    deviation: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame) -> Scaler:
        """Fit with a single aggregation that returns one row per feature. Empty input gives an empty scaler."""
        is_constant = (F.min("value") == F.max("value")) | (F.stddev_pop("value") == 0)
        moments = (
            df.select(F.posexplode("features").alias("index", "value"))
            .withColumn("value", finite_or_zero(F.col("value")))
            .groupBy("index")
            .agg(
                F.when(is_constant, F.min("value"))
                .otherwise(F.avg("value"))
                .alias("mean"),
                F.when(is_constant, 1.0)
                .otherwise(F.stddev_pop("value"))
                .alias("deviation"),
            )
        )
        feature_stats = sorted(moments.collect())
        return cls(
            np.array([row.mean for row in feature_stats]),
            np.array([row.deviation for row in feature_stats]),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with their scaled values. A scaler fitted on empty input returns no rows."""
        if not len(self.mean):
            return df.limit(0)
        mean = array_literal(self.mean)
        stddev = array_literal(self.deviation)
        scaled = F.transform(
            "features",
            lambda value, index: (finite_or_zero(value) - mean[index]) / stddev[index],
        )
        return df.withColumn("features", scaled)


def standardize(df: DataFrame) -> DataFrame:
    """Scale ``features`` to zero mean and unit variance, using statistics fitted on ``df``."""
    return Scaler.fit(df).transform(df)
