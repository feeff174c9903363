"""Exploratory data analysis queries: summary statistics, distributions and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsift.operators import profiles, statistics
from reelsift.operators.dedupe import deduplicate_by_text
from reelsift.operators.features import with_review_dates
from reelsift.operators.keywords import compute_spoiler_rates
from reelsift.plans.explore import explore
from reelsift.queries.inputs import read_repartitioned
from reelsift.session import scratch_path
from reelsift.sources.tables import read_table


def _cleaned_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_by_text(
        with_review_dates(read_table(spark, data_dir, "reviews")), "review_id"
    )


def explore_reviews_and_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated reviews by rating, label and month, and movies by genre."""
    reviews = _cleaned_reviews(spark, data_dir)
    movies = read_table(spark, data_dir, "movies")
    return explore(reviews, movies, scratch_path(spark, "report"))


def describe_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every raw review column except ``review_id``."""
    return statistics.describe(read_table(spark, data_dir, "reviews").drop("review_id"))


def describe_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every raw movie column, treating each genre array as a single value."""
    return statistics.describe(read_table(spark, data_dir, "movies"))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of reviews and of distinct users and movies, overall and for spoilers only."""
    return profiles.headline_counts(read_table(spark, data_dir, "reviews"))


def approx_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dataset profile per year and overall, using approximate distinct counts for users and movies."""
    return profiles.approx_counts_by_year(
        with_review_dates(read_table(spark, data_dir, "reviews"))
    )


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values, range and approximate quartiles for each unscaled feature."""
    return statistics.profile_features(
        read_repartitioned(spark, data_dir, "feature_matrix")
    )


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact median and standard deviation of review ratings for each movie."""
    return statistics.rating_stats(
        statistics.rating_counts(read_table(spark, data_dir, "reviews"))
    )


def keyword_spoiler_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spoiler rate and lift for reviews containing each spoiler keyword."""
    return compute_spoiler_rates(read_repartitioned(spark, data_dir, "reviews"))


def spoiler_rate_by_genre_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, spoiler rate and mean rating of deduplicated reviews by genre and year."""
    return profiles.genre_trends(
        _cleaned_reviews(spark, data_dir), read_table(spark, data_dir, "movies")
    )
