"""Build classification reports from predictions. Class 1 (spoiler) is the positive class.

Reports are derived from the four confusion counts per model, so only the initial aggregation scans the samples.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.functions.vectors import array_literal
from reelsift.operators.numbering import with_group_running_totals

CLASS_METRICS = ("precision", "recall", "f1")
CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
THRESHOLD_PERCENTS = tuple(range(5, 100, 5))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 where the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def n_scored() -> Column:
    return F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")


def accuracy() -> Column:
    return safe_divide(F.col("tp") + F.col("tn"), n_scored())


def class_metric_columns(label: int) -> dict[str, Column]:
    """Return count and metric expressions for one class, derived from the confusion counts."""
    true_positives, false_positives, false_negatives = map(
        F.col, ("tp", "fp", "fn") if label else ("tn", "fn", "fp")
    )
    n_predicted = true_positives + false_positives
    support = true_positives + false_negatives
    return {
        "precision": safe_divide(true_positives, n_predicted),
        "recall": safe_divide(true_positives, support),
        "f1": safe_divide(2 * true_positives, n_predicted + support),
        "support": support,
        "n_predicted": n_predicted,
        "n_correct": true_positives,
    }


def confusion_aggregates(
    is_positive: Column, predicted_positive: Column, weight: Column | int = 1
) -> list[Column]:
    """Return aggregate expressions for ``tp``, ``fp``, ``fn`` and ``tn``."""
    conditions = (
        is_positive & predicted_positive,
        ~is_positive & predicted_positive,
        is_positive & ~predicted_positive,
        ~is_positive & ~predicted_positive,
    )
    return [
        F.coalesce(F.sum(F.when(condition, weight)), F.lit(0)).alias(name)
        for name, condition in zip(CONFUSION_COLUMNS, conditions)
    ]


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Aggregate ``(label, prediction)`` rows into a single row of confusion counts."""
    return predictions.agg(
        *confusion_aggregates(F.col("label") == 1, F.col("prediction") == 1)
    )


def filter_valid_scores(score_log: DataFrame) -> DataFrame:
    """Drop rows with a missing label or logit and deduplicate on ``(model, sample_id)``."""
    return score_log.dropna(subset=["is_spoiler", "logit"]).dropDuplicates(
        ["model", "sample_id"]
    )


def compute_ranking_metrics(
    scores: DataFrame, score_col: str, is_positive: Column
) -> DataFrame:
    """Compute exact ``roc_auc`` (ties count as half) and ``average_precision`` per ``model``; null if undefined."""
    class_counts = F.count_if(is_positive).alias("spoilers"), F.count_if(
        ~is_positive
    ).alias("others")
    counts_by_score = scores.groupBy(
        "model", (-F.col(score_col)).alias("negated_score")
    ).agg(*class_counts)
    positives = F.col("spoilers")
    cum_positives = F.col("spoilers_so_far")
    negatives = F.col("others")
    cum_negatives = F.col("others_so_far")
    frac_negatives_below = 1 - F.try_divide(
        cum_negatives - negatives / 2, "others_in_all"
    )
    precision = cum_positives / (cum_positives + cum_negatives)
    return (
        with_group_running_totals(
            counts_by_score, "model", "negated_score", ["spoilers", "others"]
        )
        .groupBy("model")
        .agg(
            F.sum(positives + negatives).alias("n"),
            F.sum(positives).alias("n_spoilers"),
            F.try_divide(
                F.sum(positives * frac_negatives_below), F.sum(positives)
            ).alias("roc_auc"),
            F.try_divide(F.sum(positives * precision), F.sum(positives)).alias(
                "average_precision"
            ),
        )
    )


def summarize_scores(score_log: DataFrame) -> DataFrame:
    """Aggregate logged logits into confusion counts, ``mean_loss`` and ``eval_time`` (in seconds) per model."""
    is_spoiler = F.col("is_spoiler")
    logit = F.col("logit")
    negated_margin = F.when(is_spoiler, -logit).otherwise(logit)
    # Numerically stable ln(1 + e^x), which avoids overflow for large logits.
    loss = F.greatest(negated_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(logit)))
    return (
        filter_valid_scores(score_log)
        .groupBy("model")
        .agg(
            *confusion_aggregates(is_spoiler, logit > 0),
            F.avg(loss).alias("mean_loss"),
            (F.coalesce(F.sum("micros"), F.lit(0)) / 1e6).alias("eval_time"),
        )
    )


def build_wide_report(confusion: DataFrame) -> DataFrame:
    """Build a report with one row per model and one column per metric from ``(model, tp, fp, fn, tn, eval_time)``.

    A class absent from both a model's labels and its predictions gets null metrics and is excluded from the averages.
    """
    per_class = {}
    for label in (0, 1):
        metrics = class_metric_columns(label)
        is_present = metrics["support"] + metrics["n_predicted"] > 0
        per_class |= {
            f"{name}_{label}": F.when(is_present, metrics[name])
            for name in (*CLASS_METRICS, "support")
        }

    averages = {}
    for average, class_weight in {
        "macro": lambda support: F.lit(1),
        "weighted": lambda support: support,
    }.items():
        supports = [F.col(f"support_{label}") for label in (0, 1)]
        weights = [
            F.when(support.isNotNull(), class_weight(support)).otherwise(0)
            for support in supports
        ]
        for name in CLASS_METRICS:
            values = [F.coalesce(f"{name}_{label}", F.lit(0.0)) for label in (0, 1)]
            averages[f"{average}_{name}"] = safe_divide(
                values[0] * weights[0] + values[1] * weights[1], weights[0] + weights[1]
            )
        averages[f"{average}_support"] = n_scored()

    report = confusion.withColumns(per_class).withColumns(
        {"accuracy": accuracy(), **averages}
    )
    return report.select("model", *per_class, "accuracy", *averages, "eval_time")


def unpivot_report(report: DataFrame) -> DataFrame:
    """Unpivot a wide report into one row per model and observed class, plus macro and weighted average rows."""
    column_patterns = {
        "0": "{}_0",
        "1": "{}_1",
        "macro avg": "macro_{}",
        "weighted avg": "weighted_{}",
    }
    row_structs = [
        F.struct(
            F.lit(row_label).alias("report_line"),
            *(
                F.col(pattern.format(name)).alias(f"{name}_value")
                for name in CLASS_METRICS
            ),
            F.col(pattern.format("support")).alias("support"),
        )
        for row_label, pattern in column_patterns.items()
    ]
    return report.select("model", F.inline(F.array(*row_structs)), "accuracy").where(
        F.col("support").isNotNull()
    )


def threshold_sweep(
    score_log: DataFrame, percents: Sequence[int] = THRESHOLD_PERCENTS
) -> DataFrame:
    """Compute confusion counts and spoiler precision, recall and F1 per model and probability threshold.

    Samples are pre-aggregated by the number of thresholds they exceed, to avoid exploding each sample per threshold.
    """
    percents = sorted(percents)
    n_passed = sum(
        (F.col("logit") > math.log(percent / (100 - percent))).cast("int")
        for percent in percents
    )
    bucket_counts = (
        filter_valid_scores(score_log)
        .groupBy("model", "is_spoiler", n_passed.alias("n_passed"))
        .count()
    )
    per_threshold = bucket_counts.select(
        "*", F.posexplode(array_literal(percents, "int")).alias("step", "threshold_pct")
    )
    counts = per_threshold.groupBy("model", "threshold_pct").agg(
        *confusion_aggregates(
            F.col("is_spoiler"), F.col("n_passed") > F.col("step"), F.col("count")
        )
    )
    spoiler_metrics = class_metric_columns(1)
    return counts.withColumns(
        {f"{name}_1": spoiler_metrics[name] for name in CLASS_METRICS}
    )
