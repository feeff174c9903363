"""End-to-end pipeline, from the raw JSON files to the model leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsift.models.catalog import ModelStore
from reelsift.operators.neighbors import DEFAULT_RECALL
from reelsift.plans.engineer import DEFAULT_KEYWORDS, engineer_cleaned
from reelsift.plans.evaluation import compare_evaluated, evaluate_listed
from reelsift.plans.preprocess import preprocess_movie_lines, preprocess_review_lines
from reelsift.plans.training import SUITE, train_suite
from reelsift.plans.variants import prepare_engineered
from reelsift.session import run_in_parallel
from reelsift.sources.json_files import JsonLayout, read_json_records
from reelsift.sources.samples import SampleStore
from reelsift.sources.schemas import MOVIES, REVIEW_FIELDS

# PCA needs at least two rows, since a single row has no variance.
MIN_TRAINING_ROWS = 2


def run_from_files(
    spark: SparkSession,
    reviews_path: str,
    movies_path: str,
    output_dir: str,
    lexicon_path: str | None = None,
    keywords: str = DEFAULT_KEYWORDS,
    layout: JsonLayout = "lines",
    recall: float = DEFAULT_RECALL,
) -> DataFrame:
    """Run the full pipeline on the review and movie JSON files and return the top ten models.

    The stages are cleaning, feature engineering, resampling, training and evaluation. Nearest-neighbor searches are
    approximate, with ``recall`` as the target; a recall of 1 makes them exact but quadratic in the row count.
    """
    review_lines = read_json_records(spark, reviews_path, REVIEW_FIELDS, layout)
    movie_lines = read_json_records(spark, movies_path, MOVIES, layout)
    return run_from_lines(
        review_lines, movie_lines, output_dir, lexicon_path, keywords, recall
    )


def run_from_lines(
    review_lines: DataFrame,
    movie_lines: DataFrame,
    output_dir: str,
    lexicon_path: str | None = None,
    keywords: str = DEFAULT_KEYWORDS,
    recall: float = DEFAULT_RECALL,
) -> DataFrame:
    """Run the full pipeline on raw JSON lines and return the leaderboard.

    Each stage reads the previous stage's output and writes to its own subdirectory of ``output_dir``. Only models
    trained in this run are ranked, so the leaderboard is empty if too few labeled reviews match a known movie.
    """
    spark = review_lines.sparkSession
    cleaned_dir, engineered_dir, samples_dir, models_dir, reports_dir = (
        f"{output_dir}/{stage}"
        for stage in ("cleaned", "engineered", "prepared", "models", "reports")
    )
    run_in_parallel(
        spark,
        lambda: preprocess_review_lines(review_lines, cleaned_dir),
        lambda: preprocess_movie_lines(movie_lines, cleaned_dir),
    )
    engineer_cleaned(spark, cleaned_dir, engineered_dir, lexicon_path, keywords)
    prepare_engineered(spark, engineered_dir, samples_dir, recall=recall)
    model_suite = (
        SUITE
        if SampleStore(spark, samples_dir).train().count() >= MIN_TRAINING_ROWS
        else ()
    )
    if model_suite:
        train_suite(spark, samples_dir, models_dir, f"{reports_dir}/training", recall)
    evaluate_listed(
        ModelStore(spark, models_dir),
        model_suite,
        SampleStore(spark, samples_dir),
        reports_dir,
    )
    return compare_evaluated(spark, reports_dir, f"{reports_dir}/comparison")
