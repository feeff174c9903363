"""Incremental ingestion of reviews and movies: validation, merging and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.models.reviews import ReviewClassifier
from reelsift.operators.dedupe import keep_latest_per_key
from reelsift.operators.features import with_review_dates
from reelsift.operators.profiles import value_distribution
from reelsift.operators.splits import with_label
from reelsift.operators.validation import find_invalid_review_lines
from reelsift.plans.preprocess import read_cleaned, read_cleaned_movies
from reelsift.session import materialize, materialize_columns
from reelsift.sources.json_files import parse_records, read_json_lines
from reelsift.sources.living_tables import ReviewTable, UpsertTable
from reelsift.sources.schemas import MOVIES, REVIEW_FIELDS
from reelsift.sources.tables import write_table

MOVIE_TABLE_COLUMNS = ("movie_id", "line_no", *MOVIES.names[1:])


def quarantine_invalid_lines(
    lines: DataFrame, movies: DataFrame, output_dir: str
) -> DataFrame:
    """Write ``quarantine`` and ``problem_counts``, and return ``(line_no, problem)``."""
    quarantined = write_table(
        find_invalid_review_lines(lines, movies), f"{output_dir}/quarantine"
    )
    problems = quarantined.select("line_no", F.explode("problems").alias("problem"))
    write_table(value_distribution(problems, "problem"), f"{output_dir}/problem_counts")
    return problems


def init_review_table(reviews: DataFrame, path: str) -> ReviewTable:
    """Store the first review for each distinct text, with ``origin`` 'stored' and its id as ``source_no``."""
    table = ReviewTable(reviews.sparkSession, path)
    table.merge(_with_origin(reviews, "stored", "review_id"), "source_no")
    return table


def merge_review_lines(table: ReviewTable, lines: DataFrame) -> None:
    """Insert incoming reviews whose text is new, with ``origin`` 'delivered' and their line number as ``source_no``."""
    table.merge(
        _with_origin(parse_records(lines, REVIEW_FIELDS), "delivered", "line_no"),
        "source_no",
    )


def _with_origin(reviews: DataFrame, origin: str, source_no_col: str) -> DataFrame:
    fields = (F.col(field.name).cast(field.dataType) for field in REVIEW_FIELDS)
    return reviews.select(
        F.lit(origin).alias("origin"), F.col(source_no_col).alias("source_no"), *fields
    )


def movie_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(spark, path, ["movie_id"])


def init_movie_table(movies: DataFrame, path: str) -> UpsertTable:
    """Load the initial movies. ``line_no`` stays null until an incremental load updates the movie."""
    table = movie_table(movies.sparkSession, path)
    table.upsert(
        movies.withColumn("line_no", F.lit(None).cast("bigint")).select(
            *MOVIE_TABLE_COLUMNS
        )
    )
    return table


def upsert_movie_lines(table: UpsertTable, lines: DataFrame) -> None:
    """Upsert the last incoming line for each movie. Only new or changed rows are written."""
    incoming = parse_records(lines, MOVIES).where(F.col("movie_id").isNotNull())
    changes = materialize(
        keep_latest_per_key(incoming, ["movie_id"], "line_no").select(
            *MOVIE_TABLE_COLUMNS
        )
    )
    if table.exists():
        changes = materialize(changes.subtract(table.rows_with_keys_of(changes)))
    if not changes.isEmpty():
        table.upsert(changes)


def score_review_lines(lines: DataFrame, model_dir: str, output_dir: str) -> DataFrame:
    """Write and return ``scores``: ``(line_no, label, probability, prediction)`` from a saved ``ReviewClassifier``."""
    model = ReviewClassifier.load(lines.sparkSession, model_dir)
    incoming = materialize_columns(
        with_review_dates(parse_records(lines, REVIEW_FIELDS))
    )
    scored = with_label(
        model.transform(incoming.withColumn("review_id", F.col("line_no")))
    )
    return write_table(
        scored.select("line_no", "label", "probability", "prediction"),
        f"{output_dir}/scores",
    )


def validate_review_file(
    spark: SparkSession, input_path: str, cleaned_dir: str, output_dir: str
) -> DataFrame:
    """Quarantine the lines of a review file that downstream stages would drop, and count their problems."""
    movies = materialize(read_cleaned_movies(spark, cleaned_dir).select("movie_id"))
    return quarantine_invalid_lines(
        read_json_lines(spark, input_path), movies, output_dir
    )


def merge_review_file(
    spark: SparkSession, input_path: str, table_dir: str
) -> DataFrame:
    """Insert reviews with new text from a JSON-lines file into a review table, creating the table if needed."""
    table = ReviewTable(spark, table_dir)
    merge_review_lines(table, read_json_lines(spark, input_path))
    return table.read()


def upsert_movie_file(
    spark: SparkSession, input_path: str, table_dir: str
) -> DataFrame:
    """Upsert movies from a JSON-lines file into a movie table, creating the table if needed."""
    table = movie_table(spark, table_dir)
    upsert_movie_lines(table, read_json_lines(spark, input_path))
    return table.read()


def train_review_scorer(spark: SparkSession, cleaned_dir: str, model_dir: str) -> None:
    """Fit feature transformers and a classifier on the cleaned tables, and save them for scoring new reviews."""
    ReviewClassifier.fit(
        *map(materialize_columns, read_cleaned(spark, cleaned_dir))
    ).save(spark, model_dir)


def score_review_file(
    spark: SparkSession, input_path: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Flag the likely spoilers in a JSON-lines file of reviews with a saved scorer."""
    return score_review_lines(read_json_lines(spark, input_path), model_dir, output_dir)
