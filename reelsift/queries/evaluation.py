"""Queries for the model registry and for evaluation reports and rankings built from logged predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsift.operators import metrics, rankings
from reelsift.operators.registry import build_model_registry
from reelsift.plans.evaluation import compare_by_metric, write_evaluation_report
from reelsift.session import scratch_path
from reelsift.sources.tables import read_table


def _load_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.summarize_scores(read_table(spark, data_dir, "model_scores"))


def _build_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.build_wide_report(_load_confusion_counts(spark, data_dir))


def scan_model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved models in the file listing, with their version, variant and name."""
    return build_model_registry(read_table(spark, data_dir, "model_files"))


def model_confusion_and_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts, accuracy and mean log loss for each model."""
    return _load_confusion_counts(spark, data_dir).select(
        "model",
        metrics.n_scored().alias("n"),
        *metrics.CONFUSION_COLUMNS,
        metrics.accuracy().alias("accuracy"),
        "mean_loss",
    )


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support for each model, with macro and weighted averages."""
    return metrics.unpivot_report(_build_report(spark, data_dir))


def evaluation_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all classification reports to CSV as one wide table and return it."""
    return write_evaluation_report(
        _load_confusion_counts(spark, data_dir), scratch_path(spark, "evaluation")
    )


def compare_models_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all models on each of 14 metrics, including each model's type and data variant in the result."""
    return compare_by_metric(
        _build_report(spark, data_dir), scratch_path(spark, "comparison")
    )


def top_models_by_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaderboard of the top ten models by accuracy."""
    return rankings.build_leaderboard(_build_report(spark, data_dir))


def best_model_per_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best model for each quality metric and the model with the lowest evaluation time."""
    return rankings.best_per_metric(_build_report(spark, data_dir))


def resampling_effect_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model type's SMOTE and SMOTE + PCA variants with its base variant on paired samples."""
    return rankings.compare_variants_to_base(
        read_table(spark, data_dir, "model_scores")
    )


def threshold_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's spoiler precision and recall at decision thresholds from 5% to 95%."""
    return metrics.threshold_sweep(read_table(spark, data_dir, "model_scores"))
