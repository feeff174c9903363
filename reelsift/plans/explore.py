"""Exploratory report: summary statistics for reviews and movies, plus the distributions for its four charts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.operators.profiles import (
    fill_empty_months,
    genre_distribution,
    monthly_counts,
    value_distribution,
)
from reelsift.operators.statistics import describe
from reelsift.plans.preprocess import read_cleaned
from reelsift.session import materialize_columns, map_concurrently
from reelsift.sources.tables import write_table

SECTIONS = ("rating", "is_spoiler", "month", "genre")


def explore_cleaned(
    spark: SparkSession, cleaned_dir: str, output_dir: str
) -> DataFrame:
    """Profile the cleaned tables, counting reviews by rating, label and month, and movies by genre."""
    return explore(*read_cleaned(spark, cleaned_dir), output_dir)


def explore(reviews: DataFrame, movies: DataFrame, output_dir: str) -> DataFrame:
    """Write one table per summary and distribution, and return all distributions as ``(section, bucket, n)``."""
    reviews = materialize_columns(reviews.drop("review_id"))
    builders = {
        "review_summary": lambda: describe(reviews),
        "movie_summary": lambda: describe(movies),
        "rating": lambda: value_distribution(reviews, "rating").orderBy("rating"),
        "is_spoiler": lambda: value_distribution(reviews, "is_spoiler").orderBy(
            "is_spoiler"
        ),
        "month": lambda: fill_empty_months(monthly_counts(reviews)).orderBy(
            "month_end"
        ),
        "genre": lambda: genre_distribution(movies),
    }
    written_tables = map_concurrently(
        reviews.sparkSession,
        lambda name: (name, write_table(builders[name](), f"{output_dir}/{name}")),
        builders,
    )
    section_dfs = (
        df.select(
            F.lit(name).alias("section"),
            df[0].cast("string").alias("bucket"),
            df[1].alias("n"),
        )
        for name, df in written_tables
        if name in SECTIONS
    )
    return reduce(DataFrame.union, section_dfs)
