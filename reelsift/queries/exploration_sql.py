"""DuckDB reference SQL for the exploration queries."""

from reelsift.functions.keywords import SPOILER_KEYWORDS
from reelsift.queries.common_sql import (
    DISTINCT_REVIEWS,
    english_date,
    monthly_counts,
    rating_stats,
)


def _column_statistics(table: str, string_exprs: dict[str, str]) -> str:
    """Build SQL that profiles ``rating`` as numeric and the other columns using their ``string_exprs`` entries."""
    subqueries = [
        f"""SELECT '{column}' AS column_name, coalesce(sum(n), 0)::BIGINT AS n_values, count(*) AS n_unique,
            first(v ORDER BY n DESC, v) AS top_value, max(n) AS top_count
        FROM (SELECT {expr} AS v, count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY v)"""
        for column, expr in string_exprs.items()
    ]
    subqueries.append(
        f"""SELECT 'rating' AS column_name, count(v) AS n_values, avg(v) AS mean_value, stddev_samp(v) AS std_value,
            min(v) AS min_value, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
            quantile_cont(v, 0.75) AS p75, max(v) AS max_value
        FROM (SELECT rating::DOUBLE AS v FROM {table}) WHERE NOT isnan(v)"""
    )
    return "\nUNION ALL BY NAME\n".join(subqueries)


REVIEW_STATISTICS = _column_statistics(
    "reviews",
    {
        name: f"{name}::VARCHAR"
        for name in (
            "review_date",
            "movie_id",
            "user_id",
            "is_spoiler",
            "review_text",
            "review_summary",
        )
    },
)

MOVIE_STATISTICS = _column_statistics(
    "movies",
    {
        name: name
        for name in (
            "movie_id",
            "plot_summary",
            "duration",
            "release_date",
            "plot_synopsis",
        )
    }
    | {"genre": "coalesce(list_aggregate(genre, 'string_agg', '|'), '')"},
)

DISTRIBUTIONS = f"""
WITH kept AS ({DISTINCT_REVIEWS}),
buckets AS (
    SELECT 'rating' AS section, rating::VARCHAR AS bucket FROM kept
    UNION ALL SELECT 'is_spoiler', is_spoiler::VARCHAR FROM kept
    UNION ALL SELECT 'genre', unnest(genre) FROM movies
)
SELECT section, bucket, count(*) AS n FROM buckets WHERE bucket IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'month', month_end::VARCHAR, n_reviews FROM ({monthly_counts('kept')})"""

HEADLINE_COUNTS = """
SELECT count(*) AS n_reviews, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
    count(*) FILTER (is_spoiler) AS n_spoilers, count(DISTINCT user_id) FILTER (is_spoiler) AS n_spoiler_users,
    count(DISTINCT movie_id) FILTER (is_spoiler) AS n_spoiler_movies
FROM reviews"""

MOVIE_RATING_STATS = rating_stats("reviews")

KEYWORD_RATES = f"""
WITH hits AS (
    SELECT is_spoiler,
        unnest(list_filter({list(SPOILER_KEYWORDS)}, lambda k: contains(lower(review_text), k))) AS keyword
    FROM reviews WHERE is_spoiler IS NOT NULL
)
SELECT keyword, count(is_spoiler) AS n_reviews, count(*) FILTER (is_spoiler) AS n_spoilers,
    avg(is_spoiler::INT) AS spoiler_rate,
    avg(is_spoiler::INT) / (SELECT nullif(avg(is_spoiler::INT), 0) FROM reviews) AS lift
FROM (SELECT unnest({list(SPOILER_KEYWORDS)}) AS keyword) LEFT JOIN hits USING (keyword)
GROUP BY keyword"""

GENRE_TRENDS = f"""
SELECT genre, year({english_date('review_date')})::INT AS review_year, count(*) AS n_reviews,
    count(DISTINCT movie_id) AS n_movies, count(*) FILTER (is_spoiler) AS n_spoilers,
    avg(is_spoiler::INT) AS spoiler_rate, avg(rating) AS mean_rating
FROM ({DISTINCT_REVIEWS}) JOIN (SELECT DISTINCT movie_id, unnest(genre) AS genre FROM movies) USING (movie_id)
WHERE genre IS NOT NULL AND review_year IS NOT NULL
GROUP BY ALL"""
