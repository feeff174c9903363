"""DuckDB reference SQL for the final results of the streaming queries."""

from reelsift.queries.common_sql import (
    FIRST_RECORD_PER_TEXT,
    english_date,
    monthly_counts,
    rating_stats,
)

CLEANED_REVIEWS = f"SELECT * REPLACE ({english_date('review_date')} AS review_date) FROM ({FIRST_RECORD_PER_TEXT})"

MONTHLY_COUNTS = monthly_counts("reviews")

KNOWN_MOVIE_RATING_STATS = f"""
SELECT movie_id, rating AS rating_y, n_reviews, rating_mean, rating_median, rating_std
FROM movies JOIN ({rating_stats('reviews')}) USING (movie_id)"""
