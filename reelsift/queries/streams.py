"""Streaming queries, each backfilled from a table in several batches with a restart between batches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelsift.models.reviews import TextClassifier
from reelsift.queries.inputs import read_repartitioned
from reelsift.session import scratch_path
from reelsift.sources.tables import read_table
from reelsift.streaming import aggregates, cleaning, scoring
from reelsift.streaming.running import backfill


def stream_clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a stream of JSON lines and return the accepted reviews, deduplicated by text."""
    work_dir = scratch_path(spark, "clean-stream")
    lines = read_table(spark, data_dir, "review_lines")
    backfill(
        lines,
        "line_no",
        f"{work_dir}/inbox",
        partial(cleaning.start_cleaning, output_dir=work_dir),
    )
    return cleaning.read_accepted_reviews(spark, work_dir)


def stream_monthly_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all reviews and return the final review and spoiler counts by review month."""
    work_dir = scratch_path(spark, "month-stream")
    reviews = read_table(spark, data_dir, "reviews").select(
        "review_id", "review_date", "is_spoiler"
    )
    backfill(
        reviews,
        "review_id",
        f"{work_dir}/inbox",
        partial(aggregates.start_monthly_counts, output_dir=work_dir),
    )
    return aggregates.read_monthly_counts(spark, work_dir)


def stream_movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all reviews and return the final rating statistics for each known movie."""
    work_dir = scratch_path(spark, "rating-stream")
    movies = read_table(spark, data_dir, "movies")
    reviews = read_table(spark, data_dir, "reviews").select(
        "review_id", "movie_id", "rating"
    )
    start_job = partial(
        aggregates.start_rating_stats, movies=movies, output_dir=work_dir
    )
    backfill(reviews, "review_id", f"{work_dir}/inbox", start_job)
    return aggregates.read_rating_stats(spark, work_dir)


def stream_spoiler_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a text classifier on the reviews table and predict spoiler probabilities for a stream of JSON lines."""
    work_dir = scratch_path(spark, "score-stream")
    TextClassifier.fit(read_repartitioned(spark, data_dir, "reviews")).save(
        spark, f"{work_dir}/model"
    )
    start_job = partial(
        scoring.start_scoring, model_dir=f"{work_dir}/model", output_dir=work_dir
    )
    backfill(
        read_table(spark, data_dir, "review_lines"),
        "line_no",
        f"{work_dir}/inbox",
        start_job,
    )
    return scoring.read_scores(spark, work_dir)
