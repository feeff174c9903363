"""Summary statistics for profiling reviews and movies.

Operators that use ``review_date`` expect it to be a date column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 registers per sketch give a standard error of 0.8%.
SKETCH_BITS = 14


def headline_counts(reviews: DataFrame) -> DataFrame:
    """Return one row of exact review, user and movie counts, both overall and for spoiler reviews."""
    ids = reviews.select("is_spoiler", "user_id", "movie_id").unpivot(
        "is_spoiler", None, "kind", "id"
    )
    per_id = ids.groupBy("kind", "id").agg(
        F.count("*").alias("reviews"), F.count_if("is_spoiler").alias("spoilers")
    )
    is_user = F.col("kind") == "user_id"
    is_movie = F.col("kind") == "movie_id"
    has_id = F.col("id").isNotNull()
    has_spoiler = has_id & (F.col("spoilers") > 0)

    def sum_counts(column: str) -> Column:
        return F.coalesce(F.sum(F.when(is_movie, F.col(column))), F.lit(0))

    return per_id.agg(
        sum_counts("reviews").alias("n_reviews"),
        F.count_if(is_user & has_id).alias("n_users"),
        F.count_if(is_movie & has_id).alias("n_movies"),
        sum_counts("spoilers").alias("n_spoilers"),
        F.count_if(is_user & has_spoiler).alias("n_spoiler_users"),
        F.count_if(is_movie & has_spoiler).alias("n_spoiler_movies"),
    )


def approx_counts_by_year(reviews: DataFrame) -> DataFrame:
    """Return the headline counts per year, for ``unknown`` dates and for ``all``, with approximate distinct counts.

    The overall counts come from the union of the yearly HyperLogLog sketches, so the reviews are scanned once.
    """
    all_rows = F.lit(True)
    is_spoiler = F.col("is_spoiler")
    sketch_specs = {
        "n_users": ("user_id", all_rows),
        "n_movies": ("movie_id", all_rows),
        "n_spoiler_users": ("user_id", is_spoiler),
        "n_spoiler_movies": ("movie_id", is_spoiler),
    }
    # Ids are hashed first because the sketch would ignore the empty string.
    sketches = [
        F.hll_sketch_agg(
            F.when(condition & F.col(column).isNotNull(), F.xxhash64(column)),
            SKETCH_BITS,
        ).alias(name)
        for name, (column, condition) in sketch_specs.items()
    ]
    yearly = reviews.groupBy(F.year("review_date").alias("year")).agg(
        *_review_counts(), *sketches
    )
    periods = F.array(
        F.coalesce(F.col("year").cast("string"), F.lit("unknown")), F.lit("all")
    )
    return (
        yearly.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_reviews").alias("n_reviews"),
            F.sum("n_spoilers").alias("n_spoilers"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_specs
            ),
        )
    )


def _review_counts() -> list[Column]:
    return [
        F.count("*").alias("n_reviews"),
        F.count_if("is_spoiler").alias("n_spoilers"),
    ]


def value_distribution(df: DataFrame, column: str) -> DataFrame:
    """Return ``(column, n)`` with the row count of each non-null value."""
    return (
        df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
    )


def genre_distribution(movies: DataFrame) -> DataFrame:
    """Return ``(genre, n)`` counts over the exploded genre arrays, most frequent first."""
    return value_distribution(
        movies.select(F.explode("genre").alias("genre")), "genre"
    ).orderBy(F.desc("n"), "genre")


def monthly_counts(reviews: DataFrame) -> DataFrame:
    """Return ``(month_end, n_reviews, n_spoilers)`` for each month that has dated reviews."""
    dated_reviews = reviews.where(F.col("review_date").isNotNull())
    return dated_reviews.groupBy(F.last_day("review_date").alias("month_end")).agg(
        *_review_counts()
    )


def fill_empty_months(counts: DataFrame) -> DataFrame:
    """Add a zero-filled row for each missing month between the first and last ``month_end``."""
    date_range = counts.agg(
        F.min("month_end").alias("first"), F.max("month_end").alias("last")
    )
    offsets = F.sequence(F.lit(0), F.months_between("last", "first").cast("int"))
    months = F.transform(
        offsets, lambda offset: F.last_day(F.add_months("first", offset))
    )
    return (
        date_range.select(F.explode(months).alias("month_end"))
        .join(counts, "month_end", "left")
        .fillna(0)
    )


def genre_trends(reviews: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute review volume, spoiler rate and mean rating per genre and year.

    Reviews are pre-aggregated by movie and year, so popular movies do not skew the join.
    """
    movie_year_stats = reviews.groupBy(
        "movie_id", F.year("review_date").alias("review_year")
    ).agg(
        *_review_counts(),
        F.count("is_spoiler").alias("n_labelled"),
        F.count("rating").alias("n_rated"),
        F.sum("rating").alias("rating_sum"),
    )
    genres = movies.select(
        "movie_id", F.explode(F.array_distinct(F.array_compact("genre"))).alias("genre")
    )
    return (
        movie_year_stats.where(F.col("review_year").isNotNull())
        .join(genres, "movie_id")
        .groupBy("genre", "review_year")
        .agg(
            F.sum("n_reviews").alias("n_reviews"),
            F.count("*").alias("n_movies"),
            F.sum("n_spoilers").alias("n_spoilers"),
            F.try_divide(F.sum("n_spoilers"), F.sum("n_labelled")).alias(
                "spoiler_rate"
            ),
            F.try_divide(F.sum("rating_sum"), F.sum("n_rated")).alias("mean_rating"),
        )
    )
