"""DuckDB reference SQL for the cleaning queries."""

from reelsift.queries.common_sql import (
    DISTINCT_REVIEWS,
    FIRST_RECORD_PER_TEXT,
    MOVIE_RECORDS,
    REVIEW_RECORDS,
    WHITE_SPACE,
    dense_code,
    english_date,
    mixed_date,
)

CLEANED_REVIEWS = f"""
SELECT line_no, {english_date('review_date')} AS review_date, movie_id, {dense_code('user_id')} AS user_code,
    is_spoiler, review_text, rating, review_summary
FROM ({FIRST_RECORD_PER_TEXT})"""

CLEANED_MOVIES = f"SELECT * REPLACE ({mixed_date('release_date')} AS release_date) FROM ({MOVIE_RECORDS})"

LINE_PROBLEMS = f"""
WITH records AS ({REVIEW_RECORDS})
SELECT line_no, 'not_json' AS problem FROM review_lines ANTI JOIN records USING (line_no)
UNION ALL SELECT line_no, 'no_text' FROM records WHERE NOT regexp_matches(coalesce(review_text, ''), '[^{WHITE_SPACE}]')
UNION ALL SELECT line_no, 'no_label' FROM records WHERE is_spoiler IS NULL
UNION ALL SELECT line_no, 'no_rating' FROM records WHERE rating IS NULL
UNION ALL SELECT line_no, 'bad_date' FROM records WHERE {english_date('review_date')} IS NULL
UNION ALL SELECT line_no, 'unknown_movie' FROM records ANTI JOIN movies USING (movie_id)"""

REVIEWS_EMPTY_AS_NULL = """
SELECT review_id, nullif(review_date, '') AS review_date, nullif(movie_id, '') AS movie_id,
    nullif(user_id, '') AS user_id, is_spoiler, nullif(review_text, '') AS review_text, rating,
    nullif(review_summary, '') AS review_summary
FROM reviews"""

FIRST_REVIEW_PER_TEXT = """
SELECT *, count(*) OVER (PARTITION BY review_text) AS n_copies
FROM reviews QUALIFY review_id = min(review_id) OVER (PARTITION BY review_text)"""

USER_CODES = (
    f"SELECT review_id, user_id, {dense_code('user_id')} AS user_code FROM reviews"
)

MERGED_REVIEWS = f"""
SELECT 'stored' AS origin, review_id AS source_no, * EXCLUDE (review_id) FROM ({DISTINCT_REVIEWS})
UNION ALL
SELECT 'delivered', * FROM ({FIRST_RECORD_PER_TEXT}) AS delivered
WHERE NOT EXISTS (SELECT 1 FROM reviews WHERE reviews.review_text IS NOT DISTINCT FROM delivered.review_text)"""

UPSERTED_MOVIES = f"""
SELECT movie_id, line_no, * EXCLUDE (movie_id, line_no)
FROM (SELECT * FROM movies UNION ALL BY NAME {MOVIE_RECORDS})
WHERE movie_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC NULLS LAST) = 1"""
