"""Point-in-time reviewer and movie history features, built only from earlier reviews to avoid label leakage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsift.operators.joins import lookup_join
from reelsift.session import materialize


def with_spoiler_history(reviews: DataFrame, key: str, prefix: str) -> DataFrame:
    """Add ``<prefix>_reviews``, ``_spoilers`` and ``_spoiler_rate`` per ``key`` from labelled reviews on earlier days.

    Reviews are pre-aggregated by key and day, so the running totals span only one row per day even for a hot key.
    Reviews with a null key or ``review_date`` get no history and do not count towards that of other reviews.
    """
    daily_groups = reviews.dropna(subset=[key, "review_date"]).groupBy(
        key, "review_date"
    )
    prior_days_window = (
        Window.partitionBy(key)
        .orderBy("review_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = {
        f"{prefix}_reviews": F.count("is_spoiler"),
        f"{prefix}_spoilers": F.count_if("is_spoiler"),
    }
    history = materialize(
        daily_groups.agg(
            *(
                F.sum(count).over(prior_days_window).alias(name)
                for name, count in counts.items()
            )
        )
    )
    joined = lookup_join(
        reviews, history, [key, "review_date"], "review_id", "left"
    ).fillna(0, list(counts))
    rate = F.try_divide(f"{prefix}_spoilers", f"{prefix}_reviews").alias(
        f"{prefix}_spoiler_rate"
    )
    return joined.select(*reviews.columns, *counts, rate)
