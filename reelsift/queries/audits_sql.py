"""DuckDB reference SQL for the audit queries."""

from reelsift.queries.common_sql import DISTINCT_REVIEWS, REVIEW_RECORDS
from reelsift.queries.text_sql import keyword_flags, sentiment_scores, text_statistics

SUPPLIED_SENTIMENT_BY_RATING = f"""
SELECT rating, count(*) AS n_reviews, count(*) FILTER (n_hits > 0) AS supplied_covered,
    avg(compound_sentiment_score) AS supplied_mean
FROM reviews JOIN ({sentiment_scores('reviews')}) USING (review_id) WHERE rating IS NOT NULL GROUP BY rating"""

TOP_SPOILER_KEYWORDS = rf"""
WITH labelled AS (
    SELECT is_spoiler, regexp_extract_all(lower(coalesce(review_text, '')), '[\p{{L}}\p{{N}}_]{{2,}}') AS terms,
        count(*) OVER () AS n, count(*) FILTER (is_spoiler) OVER () AS all_spoilers
    FROM ({DISTINCT_REVIEWS}) WHERE is_spoiler IS NOT NULL
),
held AS (
    SELECT is_spoiler, n, all_spoilers,
        unnest(list_distinct(terms || list_transform(terms[2:], lambda term, i: terms[i] || ' ' || term))) AS keyword
    FROM labelled
),
cells AS (
    SELECT keyword, count(*) FILTER (is_spoiler)::DOUBLE AS a, count(*) - a AS b, all_spoilers - a AS c,
        n - a - b - c AS d, n * (a * d - b * c) ** 2 / ((a + b) * (c + d) * (a + c) * (b + d)) AS chi_square
    FROM held GROUP BY keyword, n, all_spoilers
)
SELECT row_number() OVER (ORDER BY round(chi_square, 6) DESC, keyword)::INT AS place, keyword,
    (a + b)::BIGINT AS n_reviews, a::BIGINT AS n_spoilers, chi_square
FROM cells WHERE a * d > b * c QUALIFY place <= 33"""


def _review_row_features(table: str) -> str:
    return f"""
    SELECT '{table}' AS side, COLUMNS(* EXCLUDE (review_id, review_length, n_hits))::DOUBLE
    FROM (SELECT review_id, rating, is_spoiler FROM {table}) JOIN ({text_statistics(table)}) USING (review_id)
        JOIN ({sentiment_scores(table)}) USING (review_id) JOIN ({keyword_flags(table)}) USING (review_id)"""


FEATURE_DRIFT = f"""
WITH delivery AS (SELECT line_no AS review_id, * FROM ({REVIEW_RECORDS})),
wide AS ({_review_row_features('reviews')} UNION ALL {_review_row_features('delivery')} UNION ALL BY NAME SELECT '' AS side),
entries AS (
    SELECT feature, x, CASE WHEN isfinite(x) AND side = 'reviews' THEN x END AS stored,
        CASE WHEN isfinite(x) AND side = 'delivery' THEN x END AS delivered
    FROM wide UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE side)))
),
gaps AS (
    SELECT *, count(stored) OVER so_far / nullif(count(stored) OVER whole, 0)
        - count(delivered) OVER so_far / nullif(count(delivered) OVER whole, 0) AS gap
    FROM entries WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY x)
)
SELECT feature, count(stored) AS n_stored, count(delivered) AS n_delivered, avg(stored) AS stored_mean,
    avg(delivered) AS delivered_mean, max(abs(gap)) AS distance
FROM gaps GROUP BY feature"""

RANKING_QUALITY = """
WITH ranked AS (
    SELECT model, is_spoiler, avg(is_spoiler::INT) OVER (PARTITION BY model ORDER BY logit DESC) AS precision_here,
        rank() OVER (PARTITION BY model ORDER BY logit) + (count(*) OVER (PARTITION BY model, logit) - 1) / 2 AS midrank
    FROM (SELECT DISTINCT * FROM model_scores WHERE is_spoiler IS NOT NULL AND NOT isnan(logit))
)
SELECT model, count(*) AS n, count(*) FILTER (is_spoiler) AS n_spoilers,
    (avg(midrank) FILTER (is_spoiler) - (n_spoilers + 1) / 2) / nullif(n - n_spoilers, 0) AS roc_auc,
    avg(precision_here) FILTER (is_spoiler) AS average_precision
FROM ranked GROUP BY model"""
