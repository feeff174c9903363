"""Stage 1: clean the raw review and movie JSON and write the results as CSV."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.functions.draws import SEED
from reelsift.operators.dedupe import deduplicate_by_text, keep_latest_per_key
from reelsift.operators.encoding import with_category_codes
from reelsift.operators.features import with_release_dates, with_review_dates
from reelsift.operators.splits import shuffle_order
from reelsift.session import materialize_columns, run_in_parallel
from reelsift.sources.artifacts import write_json
from reelsift.sources.csv_files import first_csv_rows, read_csv, write_csv
from reelsift.sources.json_files import (
    JsonLayout,
    accepted_records,
    decode_and_materialize,
    read_json_documents,
    read_json_records,
    rejected_lines,
)
from reelsift.sources.schemas import CLEAN_MOVIES, CLEAN_REVIEWS, MOVIES, REVIEW_FIELDS
from reelsift.sources.tables import ensure_parallelism, write_table

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 5


def preprocess_review_file(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    seed: int = SEED,
    layout: JsonLayout = "lines",
) -> DataFrame:
    """Clean a JSON file of reviews: deduplicate by text, parse dates, encode user IDs and write in random order."""
    return preprocess_review_lines(
        read_json_records(spark, input_path, REVIEW_FIELDS, layout), output_dir, seed
    )


def preprocess_movie_file(
    spark: SparkSession, input_path: str, output_dir: str, layout: JsonLayout = "lines"
) -> DataFrame:
    """Clean a JSON file of movies, parsing mixed-format release dates."""
    return preprocess_movie_lines(
        read_json_records(spark, input_path, MOVIES, layout), output_dir
    )


def preprocess_review_lines(
    lines: DataFrame, output_dir: str, seed: int = SEED
) -> DataFrame:
    """Write ``reviews``, ``reviews_rejected`` and ``reviews_summary.json``, and return the cleaned reviews."""
    decoded = decode_and_materialize(lines, REVIEW_FIELDS)
    deduplicated = materialize_columns(
        with_review_dates(deduplicate_by_text(accepted_records(decoded), "line_no"))
    )
    cleaned = with_category_codes(
        deduplicated, "user_id", "user_code", "line_no"
    ).select(*CLEAN_REVIEWS.names)
    _write_outputs(
        cleaned.orderBy(*shuffle_order("line_no", seed)),
        "review_date",
        decoded,
        f"{output_dir}/reviews",
    )
    return cleaned


def preprocess_movie_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write ``movies``, ``movies_rejected`` and ``movies_summary.json``, and return the cleaned movies."""
    decoded = decode_and_materialize(lines, MOVIES)
    cleaned = with_release_dates(accepted_records(decoded))
    _write_outputs(
        cleaned.orderBy("line_no"), "release_date", decoded, f"{output_dir}/movies"
    )
    return cleaned


def load_movie_documents(spark: SparkSession, input_path: str) -> DataFrame:
    """Load and clean movies from files that each contain a single JSON array rather than JSON Lines."""
    return with_release_dates(read_json_documents(spark, input_path, MOVIES))


def read_cleaned_reviews(spark: SparkSession, cleaned_dir: str) -> DataFrame:
    """Read the cleaned reviews, using the source line number as ``review_id``."""
    reviews = read_csv(spark, f"{cleaned_dir}/reviews", CLEAN_REVIEWS)
    return ensure_parallelism(reviews, "line_no").withColumnRenamed(
        "line_no", "review_id"
    )


def read_cleaned_movies(spark: SparkSession, cleaned_dir: str) -> DataFrame:
    """Read the cleaned movies, keeping the latest record by line number for each non-null ``movie_id``."""
    movies = read_csv(spark, f"{cleaned_dir}/movies", CLEAN_MOVIES).where(
        F.col("movie_id").isNotNull()
    )
    return keep_latest_per_key(movies, ["movie_id"], "line_no").drop("line_no")


def read_cleaned(spark: SparkSession, cleaned_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_cleaned_reviews(spark, cleaned_dir), read_cleaned_movies(
        spark, cleaned_dir
    )


def _write_outputs(
    cleaned: DataFrame, date_column: str, decoded: DataFrame, path: str
) -> None:
    """Write the cleaned rows, the rejected lines and a summary reconciling input and output row counts."""
    spark = cleaned.sparkSession
    (n_lines, n_objects), (n_rows, n_rows_with_date), *_ = run_in_parallel(
        spark,
        decoded.agg(F.count("*"), F.count_if("is_object")).first,
        cleaned.agg(F.count("*"), F.count(date_column)).first,
        lambda: write_csv(cleaned, path),
        lambda: write_table(rejected_lines(decoded), f"{path}_rejected"),
    )
    counts = {
        "n_lines": n_lines,
        "n_rejected": n_lines - n_objects,
        "n_duplicates": n_objects - n_rows,
        "n_rows": n_rows,
        "n_rows_without_date": n_rows - n_rows_with_date,
        "n_columns": len(cleaned.columns),
    }
    preview_rows = [
        row.asDict()
        for row in first_csv_rows(spark, path, cleaned.schema, PREVIEW_ROWS)
    ]
    write_json(spark, f"{path}_summary.json", counts | {"first_rows": preview_rows})
    logger.info("wrote %s: %s", path, counts)
