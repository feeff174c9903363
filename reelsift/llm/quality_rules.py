"""Adaptive quality rules based on robust outlier detection over document statistics, per language and source.

Only DataFrame operations are used; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.llm.corpus import select_texts
from reelsift.llm.robust_covariance import (
    MinimumCovarianceDeterminant,
    chi_square_quantile,
)
from reelsift.llm.text_statistics import shape_features, text_statistics
from reelsift.operators.joins import lookup_join
from reelsift.session import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Deviation floor per feature, so small differences are not flagged even in a source with near-identical documents.
MIN_DEVIATIONS = {
    "length": 0.5,
    "word_length": 0.05,
    "symbols": 0.07,
    "duplicate_lines": 0.15,
    "repetition": 0.12,
}


def apply_quality_rules(
    docs: DataFrame, false_alarm_rate: float = 1e-6, min_group_rows: int = 50
) -> DataFrame:
    """Return ``doc_id``, the ``text_statistics``, ``base_failed``, ``distance``, ``scope`` and ``kept`` for every row.

    The base rule rejects texts that are too short (including null and empty ones) or mostly repetition. Other texts are
    scored against the minimum covariance determinant estimate for their ``lang`` and ``source``, and are kept unless the
    tail probability of their distance under a normal distribution is below ``false_alarm_rate``. A source with fewer
    than ``min_group_rows`` distinct rows falls back to its language, and then to the whole corpus; ``scope`` records the
    level used. If the corpus is also too small, only the base rule applies.

    Long texts are not truncated. A null language or source forms its own group. Rows with identical statistics, such as
    copies and duplicate rows, count once in an estimate and get the same result. Rows with a null id are treated like
    any other. Extra columns are ignored, and empty input produces empty output.
    """
    statistics = text_statistics(
        select_texts(docs, F.col("lang").cast("string"), F.col("source").cast("string"))
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    features = shape_features()
    derived_columns = {
        "base_failed": (F.col("n_words") < MIN_WORDS) | too_repetitive,
        "vector": F.array(*features.values()),
    }
    doc_features = materialize(statistics.withColumns(derived_columns))

    group_keys = [
        _group_key("source", "lang", "source"),
        _group_key("language", "lang"),
        _group_key("corpus"),
    ]
    distinct_vectors = (
        doc_features.where("NOT base_failed")
        .select(F.explode(F.array(*group_keys)).alias("group"), "vector")
        .distinct()
    )
    estimator = MinimumCovarianceDeterminant(
        [MIN_DEVIATIONS[name] for name in features]
    )
    estimates = estimator.fit(materialize(distinct_vectors), min_group_rows)

    sources = doc_features.select("lang", "source").distinct()
    candidate_groups = sources.select(
        group_keys[0].alias("own"),
        F.posexplode(F.array(*group_keys)).alias("rank", "group"),
    )
    most_specific_estimate = F.min_by(
        F.struct("group.scope", "centre", "cholesky"), "rank"
    ).alias("estimate")
    source_estimates = (
        lookup_join(candidate_groups, estimates, ["group"], "own")
        .groupBy("own")
        .agg(most_specific_estimate)
    )
    source_estimates = materialize(source_estimates.select("own", "estimate.*"))

    scored = lookup_join(
        doc_features.withColumn("own", group_keys[0]),
        source_estimates,
        ["own"],
        "doc_id",
        "left",
    )
    scored = scored.withColumn("distance", F.sqrt(estimator.squared_distance()))
    is_outlier = (
        F.col("distance")
        > chi_square_quantile(1 - false_alarm_rate, len(features)) ** 0.5
    )
    passes_rules = ~F.col("base_failed") & ~F.coalesce(is_outlier, F.lit(False))
    stat_columns = statistics.drop("lang", "source").columns
    return scored.select(
        *stat_columns, "base_failed", "distance", "scope", passes_rules.alias("kept")
    )


def _group_key(scope: str, *keys: str) -> Column:
    return F.struct(
        F.lit(scope).alias("scope"),
        F.to_json(F.array(*keys).cast("array<string>")).alias("key"),
    )
