"""Hyperparameter tuning for boosted trees on a 10% sample of the stored base training set."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.models.boosting import DEPTHWISE, LEAFWISE, fit_boosted_trees
from reelsift.models.catalog import ModelStore
from reelsift.models.search import (
    DEPTHWISE_GRID,
    LEAFWISE_GRID,
    Grid,
    Outcome,
    all_candidates,
    best_of,
    random_candidates,
    search_subset,
    successive_halving,
)
from reelsift.models.training_set import TrainingSet
from reelsift.models.trees import BoostingSettings
from reelsift.plans.evaluation import score_model, write_classification_reports
from reelsift.sources.artifacts import write_json
from reelsift.sources.samples import BASE, SampleStore
from reelsift.sources.tables import create_local_dataframe, write_table

logger = logging.getLogger(__name__)

N_RANDOM_CANDIDATES = 30


def tune_by_grid(
    spark: SparkSession, samples_dir: str, models_dir: str, output_dir: str
) -> DataFrame:
    """Run a cross-validated grid search for leaf-wise boosting, then refit, evaluate and save the best model."""
    sample_store = SampleStore(spark, samples_dir)
    results = search_subset(
        sample_store.train(), all_candidates(LEAFWISE, LEAFWISE_GRID)
    )
    test_accuracy = _refit_best_model(
        sample_store,
        best_of(results).settings,
        "leafwise_boosting_tuned",
        models_dir,
        output_dir,
    )
    candidates = _candidates_table(spark, results, LEAFWISE_GRID)
    scored_candidates = candidates.withColumn(
        "test_accuracy", F.when(F.col("is_best"), test_accuracy)
    )
    return _write_candidates(scored_candidates, output_dir)


def tune_by_random_draws(
    spark: SparkSession,
    samples_dir: str,
    output_dir: str,
    n_candidates: int = N_RANDOM_CANDIDATES,
) -> DataFrame:
    """Run a cross-validated random search for depth-wise boosting to explore the search space cheaply."""
    candidates = random_candidates(DEPTHWISE, DEPTHWISE_GRID, n_candidates)
    results = search_subset(SampleStore(spark, samples_dir).train(), candidates)
    return _write_candidates(
        _candidates_table(spark, results, DEPTHWISE_GRID), output_dir
    )


def tune_by_halving(
    spark: SparkSession, samples_dir: str, models_dir: str, output_dir: str
) -> DataFrame:
    """Run successive halving over the full depth-wise boosting grid, then refit, evaluate and save the best model."""
    sample_store = SampleStore(spark, samples_dir)
    rungs = successive_halving(
        sample_store.train(), all_candidates(DEPTHWISE, DEPTHWISE_GRID)
    )
    best_result = rungs[-1][0]
    test_accuracy = _refit_best_model(
        sample_store,
        best_result.settings,
        "depthwise_boosting_tuned",
        models_dir,
        output_dir,
    )
    rows = [
        (
            rung,
            rank,
            *_grid_param_values(result, DEPTHWISE_GRID),
            result.n_rows,
            result.mean_accuracy,
        )
        + (test_accuracy if result is best_result else None,)
        for rung, results in enumerate(rungs)
        for rank, result in enumerate(results, start=1)
    ]
    ddl = f"rung int, place int, {_grid_ddl(DEPTHWISE_GRID)}, n_rows bigint, mean_accuracy double, test_accuracy double"
    return _write_candidates(create_local_dataframe(spark, rows, ddl), output_dir)


def _refit_best_model(
    sample_store: SampleStore,
    settings: BoostingSettings,
    model_name: str,
    models_dir: str,
    output_dir: str,
) -> float:
    """Refit on the full training set, save the model with its settings and report, and return the test accuracy."""
    logger.info("best settings for %s: %s", model_name, settings)
    write_json(sample_store.spark, f"{output_dir}/best_settings.json", asdict(settings))
    with TrainingSet(sample_store.train()) as training_set:
        model = fit_boosted_trees(training_set, settings)
    ModelStore(sample_store.spark, models_dir).save(model, BASE, model_name)
    score = score_model(model, sample_store.test())
    write_classification_reports(
        sample_store.spark, {f"{BASE}_{model_name}": score}, output_dir
    )
    return score.accuracy


def _candidates_table(
    spark: SparkSession, results: Sequence[Outcome], grid: Grid
) -> DataFrame:
    best_result = best_of(results)
    rows = [
        (
            candidate_id,
            *_grid_param_values(result, grid),
            *result[1:],
            result is best_result,
        )
        for candidate_id, result in enumerate(results, start=1)
    ]
    results_ddl = "n_rows bigint, fold_accuracy array<double>, mean_accuracy double, is_best boolean"
    return create_local_dataframe(
        spark, rows, f"candidate int, {_grid_ddl(grid)}, {results_ddl}"
    )


def _write_candidates(candidates: DataFrame, output_dir: str) -> DataFrame:
    return write_table(candidates.coalesce(1), f"{output_dir}/candidates")


def _grid_param_values(result: Outcome, grid: Grid) -> list[float]:
    return [getattr(result.settings, name) for name in grid]


def _grid_ddl(grid: Grid) -> str:
    return ", ".join(
        f"{name} {'int' if isinstance(values[0], int) else 'double'}"
        for name, values in grid.items()
    )
