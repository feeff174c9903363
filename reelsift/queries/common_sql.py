"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations

from reelsift.functions.dates import MONTH_NAMES

WHITE_SPACE = r" \t\n\x0B\f\r"

DISTINCT_REVIEWS = "SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_text ORDER BY review_id) = 1"


def english_date(column: str) -> str:
    pattern = rf"(?i)[0-9]{{1,2}} ({'|'.join(MONTH_NAMES)}) [0-9]{{4}}"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN try_strptime({column}, '%d %B %Y')::DATE END"


def mixed_date(column: str) -> str:
    return f"""CASE WHEN regexp_full_match({column}, '[0-9]{{4}}(-[0-9]{{2}}){{0,2}}')
        THEN try_strptime(left({column} || '-01-01', 10), '%Y-%m-%d')::DATE ELSE {english_date(column)} END"""


def duration_minutes(column: str) -> str:
    hours, minutes = (
        f"try_cast(regexp_extract({column}, '^([0-9]+)h ([0-9]+)min', {n}) AS DOUBLE)"
        for n in (1, 2)
    )
    return f"coalesce(try_cast(60 * {hours} + {minutes} AS INT), 0)"


def rating_stats(table: str) -> str:
    return f"""SELECT movie_id, count(*) AS n_reviews, count(rating) AS n_ratings, avg(rating) AS rating_mean,
        median(rating::DOUBLE) AS rating_median, stddev_samp(rating) AS rating_std
        FROM {table} WHERE movie_id IS NOT NULL GROUP BY movie_id"""


def monthly_counts(table: str) -> str:
    return f"""
    WITH dated AS (SELECT date_trunc('month', {english_date('review_date')}) AS month, is_spoiler FROM {table}),
    months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM dated)
    SELECT last_day(months.month) AS month_end, count(dated.month) AS n_reviews,
        count(*) FILTER (is_spoiler) AS n_spoilers
    FROM months LEFT JOIN dated ON months.month = dated.month GROUP BY ALL"""


def dense_code(column: str) -> str:
    return f"CASE WHEN {column} IS NULL THEN -1 ELSE dense_rank() OVER (ORDER BY {column} NULLS LAST) - 1 END"


def _json_objects(table: str) -> str:
    return f"""(SELECT * FROM (SELECT line_no, try_cast(line AS JSON) AS record FROM {table})
        WHERE json_type(record) = 'OBJECT')"""


def _json_string(field: str) -> str:
    return f"CASE WHEN json_type(record, '{field}') = 'VARCHAR' THEN record ->> '{field}' END AS {field}"


_JSON_RATING = "try_cast(record ->> 'rating' AS DOUBLE) AS rating"

REVIEW_RECORDS = f"""
SELECT line_no, {_json_string('review_date')}, {_json_string('movie_id')}, {_json_string('user_id')},
    CASE WHEN json_type(record, 'is_spoiler') = 'BOOLEAN' THEN (record ->> 'is_spoiler')::BOOLEAN END AS is_spoiler,
    {_json_string('review_text')}, {_JSON_RATING}, {_json_string('review_summary')}
FROM {_json_objects('review_lines')}"""

MOVIE_RECORDS = f"""
SELECT line_no, {_json_string('movie_id')}, {_json_string('plot_summary')}, {_json_string('duration')},
    CASE WHEN json_type(record, 'genre') = 'ARRAY' THEN list_transform(
        json_extract(record, '$.genre[*]'), lambda g: CASE WHEN json_type(g) = 'VARCHAR' THEN g ->> '$' END
    ) END AS genre,
    {_JSON_RATING}, {_json_string('release_date')}, {_json_string('plot_synopsis')}
FROM {_json_objects('movie_lines')}"""

FIRST_RECORD_PER_TEXT = f"""
SELECT * FROM ({REVIEW_RECORDS}) QUALIFY row_number() OVER (PARTITION BY review_text ORDER BY line_no) = 1"""
