"""DuckDB reference SQL for the feature queries."""

from reelsift.queries.common_sql import (
    DISTINCT_REVIEWS,
    dense_code,
    duration_minutes,
    english_date,
    mixed_date,
    rating_stats,
)
from reelsift.queries.text_sql import (
    movie_cosine_similarities,
    keyword_flags,
    sentiment_scores,
    text_statistics,
)

_DATE_PARTS = "year(written)::INT AS review_year, month(written)::INT AS review_month, day(written)::INT AS review_day"

DATE_FEATURES = f"""
SELECT review_id, written AS review_date, {_DATE_PARTS}, (isodow(written) - 1)::INT AS day_of_week,
    strftime(written::TIMESTAMP, '%H:%M:%S') AS review_time
FROM (SELECT review_id, {english_date('review_date')} AS written FROM reviews)"""

MOVIE_DETAILS = f"""
SELECT movie_id, {duration_minutes('duration')} AS duration_minutes, {mixed_date('release_date')} AS release_date
FROM movies"""

GENRE_CODES = f"""
SELECT movie_id, genre_text, ({dense_code('genre_text')})::INT AS genre_code
FROM (
    SELECT movie_id, CASE WHEN genre IS NOT NULL THEN concat(
        '[', list_aggregate(list_transform(genre, lambda g: '''' || g || ''''), 'string_agg', ', '), ']'
    ) END AS genre_text
    FROM movies
)"""

GENRE_FLAGS = """
SELECT movie_id, list_transform(known, lambda g: coalesce(list_contains(genre, g), false)::INT) AS genre_flags,
    coalesce(list_unique(genre), 0)::INT AS n_genres
FROM (SELECT *, list_sort(list_distinct(flatten(list(genre) OVER ()))) AS known FROM movies)"""

REVIEWS_WITH_MOVIES = """
SELECT review_id, review_date, movie_id, user_id, is_spoiler, review_text, reviews.rating AS rating_x,
    coalesce(review_summary, '') AS review_summary, plot_summary, duration, genre, movies.rating AS rating_y,
    release_date, coalesce(plot_synopsis, '') AS plot_synopsis
FROM reviews JOIN movies USING (movie_id)"""

TABULAR_VECTORS = f"""
SELECT review_id, is_spoiler::INT AS label, list_transform(
    [dated.rating, year(written), month(written), day(written), genre_code, movies.rating,
     {duration_minutes('duration')}, rating_mean, rating_median, rating_std]::DOUBLE[],
    lambda v: CASE WHEN isfinite(v) THEN v ELSE 0 END
) AS features
FROM (SELECT *, {english_date('review_date')} AS written FROM reviews) AS dated
JOIN movies USING (movie_id) JOIN ({GENRE_CODES}) USING (movie_id) JOIN ({rating_stats('reviews')}) USING (movie_id)
WHERE is_spoiler IS NOT NULL"""

# All engineered columns except the SVD components, which cannot be expressed in SQL.
EXACT_ENGINEERED_FEATURES = f"""
WITH kept AS (
    SELECT *, {english_date('review_date')} AS written FROM ({DISTINCT_REVIEWS}) SEMI JOIN movies USING (movie_id)
)
SELECT kept.review_id, kept.movie_id, is_spoiler, kept.rating AS rating_x, word_count, avg_word_length, num_sentences,
    compound_sentiment_score, flags.* EXCLUDE (review_id), {_DATE_PARTS}, movies.rating AS rating_y,
    {duration_minutes('duration')} AS duration_minutes, rating_mean, rating_median, rating_std,
    cosine_sim_review_plot, cosine_sim_summary_synopsis
FROM kept
JOIN movies USING (movie_id)
JOIN ({rating_stats('kept')}) USING (movie_id)
JOIN ({text_statistics('kept')}) USING (review_id)
JOIN ({sentiment_scores('kept')}) USING (review_id)
JOIN ({keyword_flags('kept')}) AS flags USING (review_id)
JOIN ({movie_cosine_similarities('kept', 'review_text', 'plot_summary', 'cosine_sim_review_plot')}) USING (review_id)
JOIN ({movie_cosine_similarities('kept', 'review_summary', 'plot_synopsis', 'cosine_sim_summary_synopsis')}) USING (review_id)"""


def _spoiler_history(join_key: str, prefix: str) -> str:
    return f"""
    SELECT own.review_id, count(earlier.is_spoiler) AS {prefix}_reviews,
        count(*) FILTER (earlier.is_spoiler) AS {prefix}_spoilers, avg(earlier.is_spoiler::INT) AS {prefix}_spoiler_rate
    FROM dated AS own LEFT JOIN dated AS earlier ON own.{join_key} = earlier.{join_key} AND earlier.day < own.day GROUP BY ALL"""


SPOILER_HISTORY = f"""
WITH dated AS (SELECT *, {english_date('review_date')} AS day FROM ({DISTINCT_REVIEWS}))
SELECT * FROM ({_spoiler_history('user_id', 'user')}) JOIN ({_spoiler_history('movie_id', 'movie')}) USING (review_id)"""
