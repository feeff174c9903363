"""Rule-based token, sentence and term extraction. Text is never Unicode-normalised, and null is treated as empty."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHARACTER = r"[\p{L}\p{M}\p{N}_]"
TOKEN_PATTERN = rf"{WORD_CHARACTER}+|\S"
SENTENCE_PATTERN = r"[^.!?\s][^.!?]*"
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"
DIGEST_BYTES = 32

# Splits a text column into an array of strings.
Splitter = Callable[[Column], Column]


def null_to_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def is_blank(text: Column) -> Column:
    """Return true if the text is null, empty or only ASCII whitespace."""
    return ~null_to_empty(text).rlike(r"\S")


def text_digest(text: Column) -> Column:
    """Return the text's SHA-256 as a compact key for shuffles and comparisons. Nulls map to an empty digest."""
    return F.coalesce(F.unhex(F.sha2(text, 256)), F.lit(b""))


def tokens(text: Column) -> Column:
    """Split text into words and individual symbols, in order. For example, ``don't`` has three tokens."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(TOKEN_PATTERN), 0)


def sentences(text: Column) -> Column:
    """Split text on ``.``, ``!`` and ``?``, skipping blank segments."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(SENTENCE_PATTERN), 0)


def text_features(
    text: Column, tokenizer: Splitter = tokens, segmenter: Splitter = sentences
) -> dict[str, Column]:
    """Return the token count, mean token length and sentence count, keyed by column name.

    Either splitter can be overridden, for example with a pandas UDF that wraps a trained tokenizer.
    """
    text_tokens = tokenizer(text)
    return {
        "word_count": F.size(text_tokens),
        "avg_word_length": F.try_divide(
            F.length(F.concat_ws("", text_tokens)), F.size(text_tokens)
        ),
        "num_sentences": F.size(segmenter(text)),
    }


def extract_terms(text: Column) -> Column:
    """Extract TF-IDF terms: lowercased words of two or more characters."""
    return F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(TERM_PATTERN), 0)


def term_counts(text: Column) -> Column:
    """Return the text's term frequencies as the column ``terms`` of type ``array<struct<term, tf>>``.

    The sorted terms are run-length encoded within each row to avoid shuffling every token.
    """

    def run_length_encode(sorted_terms: Column) -> Column:
        boundaries = F.filter(
            F.sequence(F.lit(0), F.size(sorted_terms)),
            lambda index: ~F.get(sorted_terms, index).eqNullSafe(
                F.get(sorted_terms, index - 1)
            ),
        )
        return evaluate_once(
            boundaries,
            lambda starts: F.transform(
                F.slice(starts, 2, F.size(starts)),
                lambda end, i: F.struct(
                    F.get(sorted_terms, end - 1).alias("term"),
                    (end - starts[i]).alias("tf"),
                ),
            ),
        )

    return evaluate_once(F.sort_array(extract_terms(text)), run_length_encode).alias(
        "terms"
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind ``value`` to a lambda variable; used directly inside a lambda it would be recomputed per element."""
    return F.transform(F.array(value), func)[0]
