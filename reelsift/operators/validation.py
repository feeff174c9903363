"""Data quality checks that find incoming review lines which downstream stages would drop or fail on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.functions.dates import english_date
from reelsift.functions.text import is_blank
from reelsift.operators.joins import lookup_join
from reelsift.sources.json_files import decode_lines
from reelsift.sources.schemas import REVIEW_FIELDS


def find_invalid_review_lines(lines: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``(line_no, line, problems)`` for each invalid line. A ``not_json`` line reports no other problems."""
    known_movies = movies.select("movie_id", F.lit(True).alias("is_known"))
    decoded = lookup_join(
        decode_lines(lines, REVIEW_FIELDS),
        known_movies,
        ["movie_id"],
        "line_no",
        "left",
    )
    checks = {
        "no_text": is_blank(F.col("review_text")),
        "no_label": F.col("is_spoiler").isNull(),
        "no_rating": F.col("rating").isNull(),
        "bad_date": english_date(F.col("review_date")).isNull(),
        "unknown_movie": F.col("is_known").isNull(),
    }
    field_problems = F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in checks.items()))
    )
    problems = F.when(F.col("is_object"), field_problems).otherwise(
        F.array(F.lit("not_json"))
    )
    return decoded.select("line_no", "line", problems.alias("problems")).where(
        F.size("problems") > 0
    )
