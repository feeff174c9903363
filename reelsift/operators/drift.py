"""Measure distribution drift between the numeric columns of two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.functions.vectors import is_finite
from reelsift.operators.numbering import with_group_running_totals
from reelsift.sources.tables import create_local_dataframe

DRIFT_DATASETS = ("stored", "delivered")


def compute_feature_drift(reference: DataFrame, current: DataFrame) -> DataFrame:
    """Compute, per column, each dataset's finite-value count and mean and the exact Kolmogorov-Smirnov ``distance``."""
    columns, value = reference.columns, F.col("value")
    reference, current = (
        df.select(
            F.lit(side).alias("side"), *(F.col(name).cast("double") for name in columns)
        )
        for side, df in zip(DRIFT_DATASETS, (reference, current))
    )
    feature_structs = F.array(
        *(
            F.struct(F.lit(name).alias("feature"), F.col(name).alias("value"))
            for name in columns
        )
    )
    unpivoted = (
        reference.union(current)
        .select("side", F.inline_outer(feature_structs))
        .where(is_finite(value))
    )
    counts = unpivoted.groupBy("feature", "value").agg(
        *(F.count_if(F.col("side") == side).alias(side) for side in DRIFT_DATASETS)
    )

    reference_cdf, current_cdf = (
        F.try_divide(f"{side}_so_far", f"{side}_in_all") for side in DRIFT_DATASETS
    )
    report = (
        with_group_running_totals(counts, "feature", "value", DRIFT_DATASETS)
        .groupBy("feature")
        .agg(
            *(F.sum(side).alias(f"n_{side}") for side in DRIFT_DATASETS),
            *(
                F.try_divide(F.sum(value * F.col(side)), F.sum(side)).alias(
                    f"{side}_mean"
                )
                for side in DRIFT_DATASETS
            ),
            F.max(F.abs(reference_cdf - current_cdf)).alias("distance"),
        )
    )
    features = create_local_dataframe(
        reference.sparkSession, zip(columns), "feature string"
    )
    return features.join(report, "feature", "left").fillna(
        0, [f"n_{side}" for side in DRIFT_DATASETS]
    )
