"""Match keywords in reviews and measure how well they predict spoilers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsift.functions.keywords import SPOILER_KEYWORDS, holds_keyword, keyword_flags
from reelsift.functions.text import extract_terms
from reelsift.functions.vectors import array_literal
from reelsift.operators.numbering import first_rows
from reelsift.operators.splits import count_by_class, filter_labelled


def find_keyword_matches(reviews: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return a ``(review_id, keyword, whole_word)`` row for each keyword found in a review's text."""
    lowercase_text = F.col("lowered")
    match_exprs = [
        F.when(
            holds_keyword(lowercase_text, keyword),
            holds_keyword(lowercase_text, keyword, whole_word=True),
        )
        for keyword in keywords
    ]
    return (
        reviews.select("review_id", F.lower("review_text").alias("lowered"))
        .select(
            "review_id",
            F.posexplode(F.array(*match_exprs)).alias("index", "whole_word"),
        )
        .where(F.col("whole_word").isNotNull())
        .select(
            "review_id",
            array_literal(keywords, "string")[F.col("index")].alias("keyword"),
            "whole_word",
        )
    )


def select_spoiler_keywords(reviews: DataFrame, n_keywords: int) -> DataFrame:
    """Return the top ``n_keywords`` unigrams and bigrams positively associated with spoilers, ranked by chi-square."""
    terms = F.col("terms")
    bigrams = F.zip_with(
        terms,
        F.slice(terms, 2, F.size(terms)),
        lambda first, second: F.concat(first, F.lit(" "), second),
    )
    tokenized = filter_labelled(reviews).select(
        "label", extract_terms(F.col("review_text")).alias("terms")
    )
    occurrences = tokenized.select(
        "label", F.explode_outer(F.array_union(terms, bigrams)).alias("keyword")
    ).dropna()
    counts = occurrences.groupBy("keyword").agg(
        F.count("*").alias("n_reviews"), F.sum("label").alias("n_spoilers")
    )

    total_non_spoilers, total_spoilers = map(
        float, count_by_class(filter_labelled(reviews))
    )
    n = total_non_spoilers + total_spoilers
    n_reviews = F.col("n_reviews")
    excess = F.col("n_spoilers") * n - n_reviews * total_spoilers
    chi_square = F.try_divide(
        n * excess * excess,
        n_reviews * (n - n_reviews) * total_spoilers * total_non_spoilers,
    )
    sort_order = [F.round("chi_square", 6).desc(), "keyword"]
    top_keywords = first_rows(
        counts.where(excess > 0).withColumn("chi_square", chi_square),
        sort_order,
        n_keywords,
    )
    return top_keywords.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("place"), "*"
    )


def compute_spoiler_rates(
    reviews: DataFrame, keywords: Sequence[str] = SPOILER_KEYWORDS
) -> DataFrame:
    """Compute each keyword's count of matching labelled reviews, spoiler rate and lift over the overall rate."""
    flags = keyword_flags(F.col("review_text"), keywords)
    flagged = reviews.where(F.col("is_spoiler").isNotNull()).withColumns(flags)
    per_class = flagged.groupBy("is_spoiler").agg(
        F.count("*").alias("n"), F.array(*map(F.sum, flags)).alias("hits")
    )
    totals = per_class.agg(
        F.try_divide(F.sum(F.when(F.col("is_spoiler"), F.col("n"))), F.sum("n")).alias(
            "overall_rate"
        ),
        F.max(F.when(F.col("is_spoiler"), F.col("hits"))).alias("spoiler_hits"),
        F.max(F.when(~F.col("is_spoiler"), F.col("hits"))).alias("other_hits"),
    )
    n_spoilers, n_non_spoilers = (
        F.coalesce(F.col(hits_col)[F.col("index")], F.lit(0))
        for hits_col in ("spoiler_hits", "other_hits")
    )
    rate = F.try_divide(n_spoilers, n_spoilers + n_non_spoilers)
    return totals.select(
        "*", F.posexplode(array_literal(keywords, "string")).alias("index", "keyword")
    ).select(
        "keyword",
        (n_spoilers + n_non_spoilers).alias("n_reviews"),
        n_spoilers.alias("n_spoilers"),
        rate.alias("spoiler_rate"),
        F.try_divide(rate, "overall_rate").alias("lift"),
    )
