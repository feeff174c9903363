"""Streaming aggregation of monthly counts and per-movie rating features. Late reviews are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelsift.operators.features import RATING_STATS, with_review_dates
from reelsift.operators.profiles import fill_empty_months, monthly_counts
from reelsift.operators.statistics import rating_counts, rating_stats
from reelsift.session import materialize
from reelsift.sources.living_tables import UpsertTable
from reelsift.streaming.running import start_stream


def _month_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    return UpsertTable(spark, f"{output_dir}/months", ["month_end"])


def _movie_stats_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    return UpsertTable(spark, f"{output_dir}/films", ["movie_id"])


def start_monthly_counts(
    reviews: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the monthly counts updated by each batch. State is one row per month, so no watermark is needed."""

    def write_batch(changed_months: DataFrame, batch_id: int) -> None:
        _month_table(changed_months.sparkSession, output_dir).upsert(
            changed_months, batch_id
        )

    return start_stream(
        monthly_counts(with_review_dates(reviews)),
        write_batch,
        output_dir,
        interval,
        "update",
    )


def read_monthly_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return ``(month_end, n_reviews, n_spoilers)`` for every month from the first to the last, filling any gaps."""
    return fill_empty_months(_month_table(spark, output_dir).read())


def start_rating_stats(
    reviews: DataFrame, movies: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert rating features for the movies reviewed in each batch, ignoring any that are not in ``movies``.

    Each movie's row stores a rating histogram, so the median is exact. Batches are pre-aggregated and then merged
    with the stored counts. This avoids skew: state keyed by movie would send all of a movie's reviews to one task.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = _movie_stats_table(batch_df.sparkSession, output_dir)
        counts = materialize(rating_counts(batch_df))
        if table.exists(before=batch_id):
            previous_counts = table.rows_with_keys_of(counts, before=batch_id).select(
                "movie_id", F.inline("counts")
            )
            counts = (
                counts.unionByName(previous_counts)
                .groupBy("movie_id", "rating")
                .agg(F.sum("n").alias("n"))
            )
        stats = rating_stats(
            counts, F.collect_list(F.struct("rating", "n")).alias("counts")
        )
        table.upsert(
            stats.join(
                movies.select("movie_id", F.col("rating").alias("rating_y")), "movie_id"
            ),
            batch_id,
        )

    return start_stream(
        reviews.select("movie_id", "rating"), write_batch, output_dir, interval
    )


def read_rating_stats(spark: SparkSession, output_dir: str) -> DataFrame:
    return (
        _movie_stats_table(spark, output_dir)
        .read()
        .select("movie_id", "rating_y", "n_reviews", *RATING_STATS)
    )
