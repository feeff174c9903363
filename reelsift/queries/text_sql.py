"""DuckDB reference SQL for the text queries. The SQL builders take the name of a reviews table."""

from reelsift.functions.keywords import GENRE_KEYWORDS, SPOILER_KEYWORDS, flag_name
from reelsift.queries.common_sql import REVIEW_RECORDS, WHITE_SPACE

_WORD = r"\p{L}\p{M}\p{N}_"


def _tokens(text_expr: str) -> str:
    return f"regexp_extract_all(coalesce({text_expr}, ''), '[{_WORD}]+|[^{_WORD}{WHITE_SPACE}]')"


def _term_counts(documents_table: str, key: str, text_col: str) -> str:
    terms = rf"regexp_extract_all(lower({text_col}), '[\p{{L}}\p{{N}}_]{{2,}}')"
    return f"SELECT *, count(*) AS tf FROM (SELECT {key}, unnest({terms}) AS term FROM {documents_table}) GROUP BY ALL"


def text_statistics(reviews_table: str) -> str:
    return f"""
    SELECT review_id, length(coalesce(review_text, ''))::INT AS review_length,
        len({_tokens('review_text')})::INT AS word_count,
        list_avg(list_transform({_tokens('review_text')}, lambda t: length(t))) AS avg_word_length,
        len(list_filter(
            regexp_split_to_array(coalesce(review_text, ''), '[.!?]'), lambda s: regexp_matches(s, '[^{WHITE_SPACE}]')
        ))::INT AS num_sentences
    FROM {reviews_table}"""


def sentiment_scores(reviews_table: str) -> str:
    return f"""
    WITH entries AS (
        SELECT word, kind, coalesce(weight, 0) AS w FROM sentiment_lexicon
        QUALIFY row_number() OVER (PARTITION BY word ORDER BY entry_no DESC) = 1
    ),
    words AS (
        SELECT review_id, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place
        FROM (SELECT review_id, {_tokens('lower(review_text)')} AS tokens FROM {reviews_table})
    ),
    scores AS (
        SELECT review_id, (w + sign(w) * coalesce(sum(w) FILTER (kind = 'booster') OVER earlier, 0))
            * CASE WHEN bool_or(kind = 'negator') OVER earlier THEN -0.74 ELSE 1 END AS score
        FROM words LEFT JOIN entries USING (word)
        WINDOW earlier AS (PARTITION BY review_id ORDER BY place ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
        QUALIFY kind = 'valence'
    )
    SELECT review_id, count(score)::INT AS n_hits,
        coalesce(round(sum(score) / sqrt(sum(score) ** 2 + 15), 4), 0) AS compound_sentiment_score
    FROM {reviews_table} LEFT JOIN scores USING (review_id) GROUP BY review_id"""


def keyword_flags(reviews_table: str) -> str:
    lowercase_text = "lower(coalesce(review_text, ''))"
    flags = (
        f"contains({lowercase_text}, '{keyword}')::INT AS {flag_name(keyword)}"
        for keyword in SPOILER_KEYWORDS
    )
    return f"SELECT review_id, {', '.join(flags)} FROM {reviews_table}"


def _paired_corpus(
    reviews_table: str, review_text_col: str, movie_text_col: str
) -> str:
    return f"""
    WITH pairs AS (SELECT review_id, movie_id, {review_text_col}, {movie_text_col} FROM {reviews_table} JOIN movies USING (movie_id)),
    texts AS (
        SELECT review_id, 'review' AS side, {review_text_col} AS body FROM pairs
        UNION ALL SELECT review_id, 'film', {movie_text_col} FROM pairs
    ),
    counts AS ({_term_counts('texts', 'review_id, side', 'body')}),
    idfs AS (
        SELECT term, count(*) AS df, ln((1 + (SELECT count(*) FROM texts)) / (1 + count(*))) + 1 AS idf
        FROM counts GROUP BY term
    )"""


def movie_cosine_similarities(
    reviews_table: str, review_text_col: str, movie_text_col: str, output_col: str
) -> str:
    return f"""{_paired_corpus(reviews_table, review_text_col, movie_text_col)},
    units AS (
        SELECT review_id, term, tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY review_id, side)) AS w
        FROM counts JOIN idfs USING (term)
    ),
    shared AS (SELECT review_id, product(w) AS w FROM units GROUP BY review_id, term HAVING count(*) = 2)
    SELECT review_id, movie_id, coalesce(sum(w), 0) AS {output_col}
    FROM pairs LEFT JOIN shared USING (review_id) GROUP BY ALL"""


TEXT_STATISTICS = text_statistics("reviews")
SENTIMENT_SCORES = sentiment_scores("reviews")
SPOILER_KEYWORD_FLAGS = keyword_flags("reviews")
REVIEW_PLOT_IDF = (
    f"{_paired_corpus('reviews', 'review_text', 'plot_summary')} SELECT * FROM idfs"
)
REVIEW_PLOT_COSINES = movie_cosine_similarities(
    "reviews", "review_text", "plot_summary", "cosine_sim_review_plot"
)
SUMMARY_SYNOPSIS_COSINES = movie_cosine_similarities(
    "reviews", "review_summary", "plot_synopsis", "cosine_sim_summary_synopsis"
)

GENRE_KEYWORD_HITS = f"""
SELECT review_id, keyword, regexp_matches(body, '(^|[^{_WORD}])' || keyword || '($|[^{_WORD}])') AS whole_word
FROM (SELECT review_id, lower(review_text) AS body, unnest({list(GENRE_KEYWORDS)}) AS keyword FROM reviews)
WHERE contains(body, keyword)"""

VOCABULARY = f"""
SELECT *, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index
FROM (
    SELECT term, sum(tf)::BIGINT AS n_occurrences, count(*) AS n_reviews,
        row_number() OVER (ORDER BY sum(tf) DESC, term)::INT AS place
    FROM ({_term_counts('reviews', 'review_id', 'review_text')}) GROUP BY term
)
WHERE place <= 5000"""


def _normalized_tfidf(documents_table: str, key: str) -> str:
    return f"""
    SELECT {key}, term, tf::INT AS tf, tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY {key})) AS weight
    FROM ({_term_counts(documents_table, key, 'review_text')})
    JOIN (SELECT term, ln((1 + (SELECT count(*) FROM reviews)) / (1 + n_reviews)) + 1 AS idf FROM ({VOCABULARY}))
    USING (term)"""


REVIEW_TFIDF = _normalized_tfidf("reviews", "review_id")
NEW_REVIEW_TFIDF = f"SELECT * EXCLUDE (tf) FROM ({_normalized_tfidf(f'({REVIEW_RECORDS})', 'line_no')})"
