"""Counts that tell prose from junk, computed within each row by built-in expressions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3


def text_statistics(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by its counts, all 0 for a null or empty text. The work is ``n log n`` in a text's words.

    ``word_chars`` are the code points within words. ``n_lines`` are the lines that have a word, and ``n_dup_lines``
    those among them that equal an earlier one. ``n_repeat_words`` are the words within three-word windows that occur
    more than once, the first occurrence included.
    """
    carried = texts.drop("text").columns
    text = F.coalesce("text", F.lit(""))
    words = F.col("words")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    split = texts.select(
        *carried,
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        lines.alias("lines"),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.col("n_symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
    }
    counted = split.withColumns(
        {name: count.cast("bigint") for name, count in counts.items()}
    )
    return _with_repeat_words(counted).select(*carried, *counts, "n_repeat_words")


def shape_features() -> dict[str, Column]:
    """The counts as ratios that do not grow with the text, transformed to be roughly symmetric for prose."""

    def ratio(part: str, whole: str) -> Column:
        return F.col(part) / (F.col(whole) + 1)

    return {
        "length": F.log1p("n_words"),
        "word_length": F.log1p(ratio("word_chars", "n_words")),
        "symbols": F.sqrt(ratio("n_symbols", "n_words")),
        "duplicate_lines": F.sqrt(ratio("n_dup_lines", "n_lines")),
        "repetition": F.sqrt(ratio("n_repeat_words", "n_words")),
    }


def _with_repeat_words(rows: DataFrame) -> DataFrame:
    """Sort the windows as plain numbers, hash then position, and compare by their words only those that collide.

    Each array is a column of its own, since an expression inside a lambda would be evaluated once per element.
    """
    words = F.col("words")
    repeated = F.col("repeated")

    def window(position: Column) -> list[Column]:
        return [F.get(words, position + shift) for shift in range(REPEAT_WINDOW)]

    def spell(key: Column) -> Column:
        position = key.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *window(position)).alias("words"),
            position.alias("position"),
        )

    positions = F.when(
        F.size(words) >= REPEAT_WINDOW,
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW),
    )
    keys = F.transform(
        positions,
        lambda position: F.shiftleft(F.xxhash64(*window(position)), 31) + position,
    )
    colliding = _filter_adjacent_duplicates(
        F.col("keys"), lambda key: F.shiftright(key, 31)
    )
    equal = _filter_adjacent_duplicates(
        F.col("spelled"), lambda spelled: spelled["words"]
    )
    words_before_next = F.transform(
        repeated,
        lambda at, i: F.least(F.get(repeated, i + 1) - at, F.lit(REPEAT_WINDOW)),
    )
    total = F.aggregate(words_before_next, F.lit(0), lambda so_far, more: so_far + more)
    return (
        rows.withColumn("keys", F.sort_array(keys))
        .withColumn("spelled", F.sort_array(F.transform(colliding, spell)))
        .withColumn("repeated", F.sort_array(equal["position"]))
        .withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("bigint"))
    )


def _filter_adjacent_duplicates(
    ordered: Column, key: Callable[[Column], Column]
) -> Column:
    return F.filter(
        ordered,
        lambda item, i: key(item).isin(
            key(F.get(ordered, i - 1)), key(F.get(ordered, i + 1))
        ),
    )
