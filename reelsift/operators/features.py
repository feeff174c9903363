"""Build review feature columns and assemble them into vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from reelsift.functions.dates import calendar_features, english_date, mixed_date
from reelsift.functions.films import duration_minutes
from reelsift.functions.keywords import SPOILER_KEYWORDS, keyword_flags
from reelsift.functions.text import text_features
from reelsift.functions.vectors import assemble_vector
from reelsift.operators.encoding import with_genre_codes
from reelsift.operators.joins import lookup_join, merge
from reelsift.operators.statistics import rating_counts, rating_stats
from reelsift.session import materialize

RATING_STATS = ("rating_mean", "rating_median", "rating_std")

# Features that need no text processing, in vector order.
TABULAR_FEATURES = (
    "rating_x",
    "review_year",
    "review_month",
    "review_day",
    "genre_code",
    "rating_y",
    "duration_minutes",
    *RATING_STATS,
)

# Numeric id and label columns, which are excluded from the features.
NON_FEATURE_COLUMNS = ("review_id", "user_code", "label")


def with_review_dates(reviews: DataFrame) -> DataFrame:
    """Parse ``review_date`` as a date if it is still a string column."""
    if isinstance(reviews.schema["review_date"].dataType, StringType):
        return reviews.withColumn("review_date", english_date(F.col("review_date")))
    return reviews


def with_release_dates(movies: DataFrame) -> DataFrame:
    return movies.withColumn("release_date", mixed_date(F.col("release_date")))


def with_duration_minutes(movies: DataFrame) -> DataFrame:
    return movies.withColumn("duration_minutes", duration_minutes(F.col("duration")))


def review_row_features(
    keywords: Sequence[str] = SPOILER_KEYWORDS,
) -> dict[str, Column]:
    """Return the feature expressions that depend only on a review's text and date, keyed by column name."""
    text = F.col("review_text")
    return (
        text_features(text)
        | keyword_flags(text, keywords)
        | calendar_features(F.col("review_date"))
    )


def with_rating_stats(movies: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add the mean, median and standard deviation of each movie's review ratings."""
    return movies.join(
        rating_stats(rating_counts(reviews)).select("movie_id", *RATING_STATS),
        "movie_id",
        "left",
    )


def filter_to_known_movies(reviews: DataFrame, movies: DataFrame) -> DataFrame:
    """Keep the reviews whose ``movie_id`` has an exact match in ``movies``."""
    return lookup_join(
        reviews, movies.select("movie_id"), ["movie_id"], "review_id", "semi"
    )


def join_movies(reviews: DataFrame, movies: DataFrame) -> DataFrame:
    """Inner-join reviews to movies. Their rating columns become ``rating_x`` and ``rating_y`` respectively."""
    return merge(reviews, movies, "movie_id", "review_id")


def build_tabular_features(reviews: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``review_id``, ``is_spoiler`` and the ``TABULAR_FEATURES`` for reviews of known movies."""
    encoded_movies = with_duration_minutes(with_genre_codes(movies))
    movie_features = encoded_movies.select(
        "movie_id", "genre_code", "rating", "duration_minutes"
    )
    review_features = with_review_dates(reviews).withColumns(
        calendar_features(F.col("review_date"))
    )
    joined = join_movies(
        review_features, materialize(with_rating_stats(movie_features, reviews))
    )
    return joined.select("review_id", "is_spoiler", *TABULAR_FEATURES)


def numeric_feature_names(df: DataFrame) -> list[str]:
    """Return the numeric column names in schema order, excluding ids and labels."""
    numeric_cols = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric_cols if name not in NON_FEATURE_COLUMNS]


def with_feature_vector(
    df: DataFrame, array_widths: dict[str, int] | None = None
) -> DataFrame:
    """Add ``features``: all numeric feature columns, followed by the elements of the given array columns.

    Feature names are stored in the column metadata, which Parquet preserves; read them with ``feature_names``.
    """
    scalar_cols = numeric_feature_names(df)
    array_cols = array_widths or {}
    names = scalar_cols + [
        f"{name}_{index}"
        for name, width in array_cols.items()
        for index in range(width)
    ]
    return df.select(
        "*",
        F.concat(assemble_vector(scalar_cols), *array_cols).alias(
            "features", metadata={"names": names}
        ),
    )


def feature_names(df: DataFrame) -> Sequence[str] | None:
    """Return the feature names in vector order, if ``features`` was created by ``with_feature_vector``."""
    return df.schema["features"].metadata.get("names")
