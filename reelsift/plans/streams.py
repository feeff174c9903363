"""Structured Streaming jobs that read new files from an input directory.

With a trigger ``interval`` such as '1 minute', a job runs until it is stopped. Without one, it processes all available
files and exits, and the next run resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from reelsift.models.reviews import TextClassifier
from reelsift.plans.preprocess import read_cleaned_reviews
from reelsift.session import materialize_columns
from reelsift.sources.schemas import MOVIES, REVIEWS
from reelsift.streaming import aggregates, cleaning, scoring
from reelsift.streaming.running import (
    FILES_PER_BATCH,
    SourceFormat,
    read_parquet_stream,
    read_line_stream,
)


def clean_arriving_lines(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    interval: str | None = None,
    inbox_format: SourceFormat = "json",
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Clean a stream of review lines, deduplicating by review text."""
    lines = read_line_stream(spark, inbox, inbox_format, files_per_batch)
    cleaning.start_cleaning(lines, output_dir, interval).awaitTermination()


def count_arriving_reviews(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Incrementally update monthly review and spoiler counts from a stream of Parquet review files."""
    reviews = read_parquet_stream(spark, inbox, REVIEWS, files_per_batch)
    aggregates.start_monthly_counts(reviews, output_dir, interval).awaitTermination()


def rate_arriving_reviews(
    spark: SparkSession,
    inbox: str,
    movies_path: str,
    output_dir: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Incrementally update rating features for the movies at ``movies_path`` from a stream of Parquet review files."""
    reviews = read_parquet_stream(spark, inbox, REVIEWS, files_per_batch)
    movies = spark.read.schema(MOVIES).parquet(movies_path)
    aggregates.start_rating_stats(
        reviews, movies, output_dir, interval
    ).awaitTermination()


def train_text_scorer(spark: SparkSession, cleaned_dir: str, model_dir: str) -> None:
    """Fit and save the text-only classifier used for streaming inference."""
    TextClassifier.fit(
        materialize_columns(read_cleaned_reviews(spark, cleaned_dir))
    ).save(spark, model_dir)


def score_arriving_lines(
    spark: SparkSession,
    inbox: str,
    model_dir: str,
    output_dir: str,
    interval: str | None = None,
    inbox_format: SourceFormat = "json",
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Flag likely spoilers in a stream of review lines using a saved text classifier."""
    lines = read_line_stream(spark, inbox, inbox_format, files_per_batch)
    scoring.start_scoring(lines, model_dir, output_dir, interval).awaitTermination()
