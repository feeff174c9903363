"""Queries that read, clean, encode and update reviews and movies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsift.operators.dedupe import deduplicate_by_text
from reelsift.operators.encoding import with_category_codes
from reelsift.operators.numbering import with_row_index
from reelsift.operators.splits import shuffle_order
from reelsift.plans import deliveries, preprocess
from reelsift.queries.inputs import read_repartitioned
from reelsift.session import scratch_path
from reelsift.sources.csv_files import read_csv, write_csv
from reelsift.sources.schemas import REVIEWS
from reelsift.sources.tables import read_table


def preprocess_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw review JSON lines: deduplicate by text, parse dates and encode user IDs."""
    lines = read_repartitioned(spark, data_dir, "review_lines")
    return preprocess.preprocess_review_lines(lines, scratch_path(spark, "cleaned"))


def preprocess_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw movie JSON lines, parsing mixed-format release dates."""
    lines = read_table(spark, data_dir, "movie_lines")
    return preprocess.preprocess_movie_lines(lines, scratch_path(spark, "cleaned"))


def validate_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation errors for each incoming line and quarantine the invalid lines."""
    lines = read_repartitioned(spark, data_dir, "review_lines")
    movies = read_table(spark, data_dir, "movies")
    return deliveries.quarantine_invalid_lines(
        lines, movies, scratch_path(spark, "validation")
    )


def reviews_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reviews to CSV and read them back as a downstream stage would."""
    path = scratch_path(spark, "reviews-csv")
    write_csv(read_repartitioned(spark, data_dir, "reviews"), path)
    return read_csv(spark, path, REVIEWS)


def dedupe_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews by text, keeping the lowest ``review_id`` and adding an occurrence count."""
    return deduplicate_by_text(
        read_table(spark, data_dir, "reviews"), "review_id", count_as="n_copies"
    )


def shuffle_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each review an index in a reproducible random order."""
    reviews = read_table(spark, data_dir, "reviews").select("review_id", "movie_id")
    return with_row_index(reviews, shuffle_order("review_id"), "shuffled_index")


def encode_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each review's user ID as a dense integer code."""
    reviews = read_table(spark, data_dir, "reviews").select("review_id", "user_id")
    return with_category_codes(reviews, "user_id", "user_code", "review_id")


def merge_review_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge an incoming batch into the review table, inserting only new texts, and return the updated table."""
    table = deliveries.init_review_table(
        read_table(spark, data_dir, "reviews"), scratch_path(spark, "reviews")
    )
    deliveries.merge_review_lines(
        table, read_repartitioned(spark, data_dir, "review_lines")
    )
    return table.read()


def upsert_movie_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert an incoming batch into the movie table and return the updated table."""
    table = deliveries.init_movie_table(
        read_table(spark, data_dir, "movies"), scratch_path(spark, "movies")
    )
    deliveries.upsert_movie_lines(table, read_table(spark, data_dir, "movie_lines"))
    return table.read()
