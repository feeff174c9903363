"""Model ranking and comparison. Models are named ``<variant>_<type>``.

Rankings take a wide-format report, which has one row per model regardless of how many samples were scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsift.operators.metrics import safe_divide
from reelsift.sources.samples import BASE, VARIANTS

# Maps the published name of each comparison metric to its report column.
METRIC_COLUMNS = {
    "0_precision": "precision_0",
    "0_recall": "recall_0",
    "0_f1-score": "f1_0",
    "1_precision": "precision_1",
    "1_recall": "recall_1",
    "1_f1-score": "f1_1",
    "accuracy": "accuracy",
    "macro avg_precision": "macro_precision",
    "macro avg_recall": "macro_recall",
    "macro avg_f1-score": "macro_f1",
    "weighted avg_precision": "weighted_precision",
    "weighted avg_recall": "weighted_recall",
    "weighted avg_f1-score": "weighted_f1",
    "eval_time": "eval_time",
}
LEADERBOARD_COLUMNS = (
    "accuracy",
    "precision_0",
    "f1_0",
    "precision_1",
    "f1_1",
    "weighted_precision",
    "weighted_f1",
    "eval_time",
)
TIE_DECIMALS = 9

_VARIANT_PREFIX = rf"\A({'|'.join(sorted(VARIANTS, key=len, reverse=True))})_"


def parse_model_name(model: Column) -> dict[str, Column]:
    """Return ``variant`` (null if not recognised) and ``model_type`` expressions, keyed by column name."""
    return {
        "variant": F.nullif(F.regexp_extract(model, _VARIANT_PREFIX, 1), F.lit("")),
        "model_type": F.regexp_replace(model, _VARIANT_PREFIX, ""),
    }


def _unpivot_metrics(report: DataFrame) -> DataFrame:
    values = [
        F.coalesce(column, F.lit(0.0)).alias(metric)
        for metric, column in METRIC_COLUMNS.items()
    ]
    return report.select("model", *values).unpivot(
        "model", None, "metric", "metric_value"
    )


def rank_by_metric(report: DataFrame) -> DataFrame:
    """Return each model's value and rank (``place``) for every metric, ranking the highest value first."""
    window = Window.partitionBy("metric").orderBy(
        F.round("metric_value", TIE_DECIMALS).desc(), "model"
    )
    ranked = _unpivot_metrics(report).withColumns(
        {**parse_model_name(F.col("model")), "place": F.row_number().over(window)}
    )
    return ranked.select(
        "metric", "model", "variant", "model_type", "metric_value", "place"
    )


def best_per_metric(report: DataFrame) -> DataFrame:
    """Return the best model per metric (the fastest for ``eval_time``) and the number of models tied for best."""
    rounded = F.round("metric_value", TIE_DECIMALS)
    sort_key = F.when(F.col("metric") == "eval_time", rounded).otherwise(-rounded)
    ranked = _unpivot_metrics(report).withColumn(
        "rank", F.rank().over(Window.partitionBy("metric").orderBy(sort_key))
    )
    return (
        ranked.where(F.col("rank") == 1)
        .groupBy("metric")
        .agg(
            F.min("model").alias("model"),
            F.min_by("metric_value", "model").alias("metric_value"),
            F.count("*").cast("int").alias("n_tied"),
        )
    )


def build_leaderboard(report: DataFrame, size: int = 10) -> DataFrame:
    """Return the ``size`` most accurate models with their key metrics."""
    order_by = [F.desc("accuracy"), "model"]
    top = report.orderBy(*order_by).limit(size).fillna(0.0, list(LEADERBOARD_COLUMNS))
    return top.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"),
        "model",
        *LEADERBOARD_COLUMNS,
    )


def compare_variants_to_base(score_log: DataFrame) -> DataFrame:
    """Compare each resampled variant with the base model of the same type, on the same samples.

    A single aggregation pivots each sample's predictions by variant and also deduplicates repeated rows.
    """
    scores = score_log.dropna(subset=["is_spoiler", "logit"]).withColumns(
        parse_model_name(F.col("model"))
    )
    per_sample = scores.groupBy("model_type", "sample_id", "is_spoiler").agg(
        *(
            F.max(F.when(F.col("variant") == name, F.col("logit") > 0)).alias(name)
            for name in VARIANTS
        )
    )
    resampled = [name for name in VARIANTS if name != BASE]
    pairs = per_sample.unpivot(
        ["model_type", "is_spoiler", BASE], resampled, "variant", "resampled"
    ).dropna()

    label = F.col("is_spoiler")
    preds = {"base": F.col(BASE), "variant": F.col("resampled")}
    differs = preds["base"] != preds["variant"]
    n_gained = F.count_if(differs & (preds["variant"] == label))
    n_lost = F.count_if(differs & (preds["base"] == label))
    true_positives = {name: F.count_if(pred & label) for name, pred in preds.items()}
    return pairs.groupBy("model_type", "variant").agg(
        F.count("*").alias("n_pairs"),
        n_gained.alias("n_gained"),
        n_lost.alias("n_lost"),
        ((n_gained - n_lost) / F.count("*")).alias("accuracy_change"),
        *(
            safe_divide(true_positives[name], F.count_if(label)).alias(f"{name}_recall")
            for name in preds
        ),
        *(
            safe_divide(true_positives[name], F.count_if(pred)).alias(
                f"{name}_precision"
            )
            for name, pred in preds.items()
        ),
    )
