"""Brute-force DuckDB reference SQL for the corpus queries that have exact results."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"


def _word_positions_sql(text_expr: str) -> str:
    return f"""
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all({text_expr}, {_WORD_PATTERN}) AS words FROM documents)
    """


NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
    FROM ({_word_positions_sql(f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')")})
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n_shingles FROM shingles
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized one JOIN sized other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 80 * (one.n_shingles + other.n_shingles - count(*))
), reachable(doc_id, root) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT other_id, root FROM reachable JOIN links USING (doc_id) WHERE root < other_id
)
SELECT doc_id, coalesce(min(n_shingles), 0) AS n_shingles, min(root) AS component_id, min(root) = doc_id AS kept
FROM reachable LEFT JOIN (SELECT DISTINCT doc_id, n_shingles FROM sized) USING (doc_id)
GROUP BY doc_id
"""

BASE_RULE_RESULTS_SQL = f"""
WITH words AS ({_word_positions_sql("text")}), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER w || ' ' || lead(word, 2) OVER w AS spelled
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
    FROM (FROM windows QUALIFY count(spelled) OVER (PARTITION BY doc_id, spelled) > 1)
), lines AS (
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM documents) WHERE regexp_matches(line, {_WORD_PATTERN})
)
SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM (
    SELECT doc_id,
        (SELECT count(*) FROM words WHERE doc_id = own.doc_id) AS n_words,
        (SELECT coalesce(sum(length(word)), 0)::BIGINT FROM words WHERE doc_id = own.doc_id) AS word_chars,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        (SELECT count(*) - count(DISTINCT line) FROM lines WHERE doc_id = own.doc_id) AS n_dup_lines,
        (SELECT count(DISTINCT place) FROM repeated WHERE doc_id = own.doc_id) AS n_repeat_words
    FROM documents own
)
"""
