"""A document quality classifier with host and path priors estimated by hierarchical empirical Bayes.

A logistic regression on text statistics scores each document. Each host's mean score is shrunk towards the corpus mean,
and each path's towards its host's, according to the observed variance between hosts and between paths. The path's
leave-one-out posterior then replaces the classifier's prior.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.llm.corpus import binary_labels, bounded_sample, select_texts
from reelsift.llm.text_statistics import shape_features, text_statistics
from reelsift.operators.joins import lookup_join
from reelsift.session import materialize
from reelsift.sources.artifacts import Artifact

# Prior weight, as a pseudo-count of documents, used when the data show no between-group variance.
FULL_POOLING = 1e12

_KNOT_QUANTILES = (0.05, 0.5, 0.95)
_RIDGE = 0.01


def url_host(url: Column | str) -> Column:
    """Return the lowercase host without a leading ``www.`` or ``m.``, or null for a malformed URL."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www|m)\.", ""
    )


def url_section(url: Column | str) -> Column:
    """Return the first directory of the URL path, such as ``/blog``, or an empty string for a top-level page."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^(/[^/]*)/", 1)


def extract_quality_features(docs: DataFrame, host: Column, path: Column) -> DataFrame:
    """Materialize ``(doc_id, host, path, features)``. This is the only pass over the texts, which are read in full."""
    texts = select_texts(
        docs, host.cast("string").alias("host"), path.cast("string").alias("path")
    )
    features = F.array(*shape_features().values()).alias("features")
    return materialize(
        text_statistics(texts).select("doc_id", "host", "path", features)
    )


@dataclass(frozen=True)
class QualityClassifier(Artifact):
    """A logistic model with piecewise linear log odds. ``knots`` and ``slopes`` have one row per feature."""

    knots: np.ndarray
    slopes: np.ndarray
    intercept: float
    prior_log_odds: float

    @classmethod
    def fit(
        cls, features_df: DataFrame, labels: DataFrame, max_rows: int = 100_000
    ) -> QualityClassifier:
        """Fit by Newton's method on a sample of at most ``max_rows`` rows that have a 0 or 1 in ``labels.quality``.

        Null and conflicting labels are ignored. With no labels, every text gets a probability of 0.5.
        """
        labelled = features_df.select("doc_id", "features").join(
            binary_labels(labels, "quality"), "doc_id"
        )
        sample = bounded_sample(materialize(labelled), max_rows).toArrow()
        x = (
            sample["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(shape_features()))
        )
        y = sample["label"].to_numpy()
        # Features are never negative, so the knot at 0 gives the plain linear term.
        knots = np.quantile(
            np.vstack([x, np.zeros(x.shape[1])]), (0, *_KNOT_QUANTILES), axis=0
        ).T
        design = np.column_stack(
            [
                np.ones(len(x)),
                np.maximum(x[:, :, None] - knots, 0).reshape(len(x), knots.size),
            ]
        )
        weights = _fit_logistic_regression(design, y)
        prior_log_odds = np.log((y.sum() + 1) / (len(y) - y.sum() + 1))
        return cls(
            knots,
            weights[1:].reshape(knots.shape),
            float(weights[0]),
            float(prior_log_odds),
        )

    def log_odds(self) -> Column:
        hinge_terms = (
            slope
            * F.greatest(
                F.col("features")[feature] - self.knots[feature, knot], F.lit(0.0)
            )
            for (feature, knot), slope in zip(
                np.ndindex(self.slopes.shape), self.slopes.ravel().tolist()
            )
        )
        return sum(hinge_terms, F.lit(self.intercept))

    def score(self, features_df: DataFrame) -> DataFrame:
        """Return each row's ``text_score``, ``host_posterior``, ``path_posterior``, combined ``score`` and ``kept``.

        All rows contribute to the posteriors through sums that are partially aggregated before each shuffle. Null or
        empty text is scored as having no words. A null host or path forms its own group, and a null id does not affect
        scoring. Duplicate rows are each counted and get the same score. A score of exactly 0.5 is kept. Empty input
        produces empty output.
        """
        df = features_df.withColumn("log_odds", self.log_odds()).withColumn(
            "text_score", _sigmoid(F.col("log_odds"))
        )
        text_score = F.col("text_score")
        aggs = (
            F.count("*").alias("n"),
            F.sum(text_score).alias("total"),
            F.sum(text_score * text_score).alias("squares"),
        )
        path_stats = materialize(df.groupBy("host", "path").agg(*aggs))
        host_stats = materialize(_aggregate_by_host(path_stats))
        corpus_mean, host_weight, path_weight = _fit_priors(host_stats)

        # Wrap the join keys in structs for a null-safe join: null struct fields compare as equal.
        join_keys = {"host_key": F.struct("host"), "path_key": F.struct("host", "path")}
        df = df.withColumns(join_keys)
        for level, stats in (("host", host_stats), ("path", path_stats)):
            key = f"{level}_key"
            stat_cols = (f"{level}_n", f"{level}_total")
            df = lookup_join(
                df,
                stats.select(join_keys[key], "n", "total").toDF(key, *stat_cols),
                [key],
                "doc_id",
            )

        host_n, host_total, path_n, path_total = map(
            F.col, ("host_n", "host_total", "path_n", "path_total")
        )
        other_paths_mean = _smoothed_mean(
            host_total - path_total, host_n - path_n, F.lit(corpus_mean), host_weight
        )
        prior = _smoothed_mean(
            path_total - text_score, path_n - 1, other_paths_mean, path_weight
        )
        prior = F.least(F.greatest(prior, F.lit(1e-6)), F.lit(1 - 1e-6))
        score = _sigmoid(
            F.col("log_odds") - self.prior_log_odds + F.log(prior / (1 - prior))
        )
        return df.withColumn("score", score).select(
            "doc_id",
            "score",
            (F.col("score") >= 0.5).alias("kept"),
            "text_score",
            "host",
            _smoothed_mean(host_total, host_n, F.lit(corpus_mean), host_weight).alias(
                "host_posterior"
            ),
            "path",
            _smoothed_mean(path_total, path_n, other_paths_mean, path_weight).alias(
                "path_posterior"
            ),
        )


def _aggregate_by_host(path_stats: DataFrame) -> DataFrame:
    n = F.col("n").cast("double")
    total = F.col("total")
    return path_stats.groupBy("host").agg(
        *(F.sum(name).alias(name) for name in ("n", "total", "squares")),
        F.count("*").alias("n_paths"),
        F.sum(n * n).alias("path_pairs"),
        F.sum(total * total / n).alias("path_squares"),
    )


def _fit_priors(host_stats: DataFrame) -> tuple[float, float, float]:
    """Return the corpus mean and the host and path prior weights, as pseudo-counts of documents.

    The variances between hosts and between paths within a host are method-of-moments estimates from a nested ANOVA.
    Each is converted to the concentration of a beta distribution with that variance.
    """
    size, total = F.col("n").cast("double"), F.col("total")
    terms = [size, total, "squares", "n_paths", "path_pairs", "path_squares"]
    terms += [F.lit(1), size * size, total * total / size, F.col("path_pairs") / size]
    sums = host_stats.agg(*map(F.sum, terms)).first()
    (
        n,
        total,
        squares,
        n_paths,
        path_pairs,
        path_squares,
        n_hosts,
        host_pairs,
        host_squares,
        pairs_by_host,
    ) = sums
    if not n:
        return 0.5, FULL_POOLING, FULL_POOLING

    def estimate_variance(sum_squares: float, dof: float) -> float:
        return max(sum_squares, 0) / dof if dof > 1e-6 else 0.0

    residual_var = estimate_variance(squares - path_squares, n - n_paths)
    path_var = estimate_variance(
        path_squares - host_squares - (n_paths - n_hosts) * residual_var,
        n - pairs_by_host,
    )
    expected_squares = (n_hosts - 1) * residual_var + (
        pairs_by_host - path_pairs / n
    ) * path_var
    host_var = estimate_variance(
        host_squares - total * total / n - expected_squares, n - host_pairs / n
    )

    def to_prior_weight(variance: float) -> float:
        return (
            max(total / n * (1 - total / n) / variance - 1, 1.0)
            if variance > 1 / FULL_POOLING
            else FULL_POOLING
        )

    return total / n, to_prior_weight(host_var), to_prior_weight(path_var)


def _smoothed_mean(
    total: Column, n: Column, prior_mean: Column, prior_weight: float
) -> Column:
    return (total + prior_weight * prior_mean) / (n + prior_weight)


def _sigmoid(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2


def _fit_logistic_regression(design: np.ndarray, labels: np.ndarray) -> np.ndarray:
    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + _RIDGE * weights @ weights / 2

    weights = np.zeros(design.shape[1])
    while True:
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = design.T * (probs * (1 - probs)) @ design + _RIDGE * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, design.T @ (probs - labels) + _RIDGE * weights)
        prev_loss = loss(weights)
        while loss(weights - step) > prev_loss:
            step /= 2
        weights = weights - step
        if prev_loss - loss(weights) < 1e-6:
            return weights
