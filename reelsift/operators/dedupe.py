"""Deduplicate rows by key.

These operators use aggregations rather than window functions: with map-side partial aggregation, even a key with
billions of duplicates shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.functions.text import text_digest


def deduplicate_by_text(
    df: DataFrame,
    order_col: str,
    text_col: str = "review_text",
    count_as: str | None = None,
) -> DataFrame:
    """Keep the row with the lowest ``order_col`` for each distinct text, treating null texts as equal.

    Rows are grouped by the text's SHA-256, so the text itself is only shuffled if the caller selects it.
    ``count_as`` names an optional extra column with the number of rows that share the text.
    """
    agg_exprs = [F.min_by(name, order_col).alias(name) for name in df.columns]
    if count_as:
        agg_exprs.append(F.count("*").alias(count_as))
    return (
        df.groupBy(text_digest(F.col(text_col)).alias("_digest"))
        .agg(*agg_exprs)
        .drop("_digest")
    )


def keep_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Keep the row with the highest ``order_col`` for each key."""
    agg_exprs = [
        F.max_by(name, order_col).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)
