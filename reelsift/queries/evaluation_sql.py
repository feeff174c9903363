"""DuckDB reference SQL for the evaluation queries."""

_SCORES = """
scores AS (
    SELECT DISTINCT *, logit > 0 AS predicted,
        nullif(regexp_extract(model, '^(base|smote_pca|smote)_', 1), '') AS variant,
        regexp_replace(model, '^(base|smote_pca|smote)_', '') AS model_type
    FROM model_scores WHERE is_spoiler IS NOT NULL AND NOT isnan(logit)
)"""


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


_REPORT = f"""{_SCORES},
totals AS (
    SELECT model, variant, model_type, avg((predicted = is_spoiler)::INT) AS accuracy,
        coalesce(sum(micros), 0) / 1e6 AS eval_time
    FROM scores GROUP BY ALL
),
classes AS (
    SELECT model, class, count(*) FILTER (is_spoiler = class) AS support, count(*) FILTER (predicted = class) AS given,
        count(*) FILTER (predicted = class AND is_spoiler = class) AS correct,
        {_safe_divide('correct', 'given')} AS p, {_safe_divide('correct', 'support')} AS r, {_safe_divide('2 * p * r', 'p + r')} AS f,
        support + given > 0 AS occurs
    FROM (SELECT *, unnest([false, true]) AS class FROM scores) GROUP BY model, class
),
lines AS (
    SELECT model, class::INT::VARCHAR AS line, p, r, f, support, occurs FROM classes
    UNION ALL SELECT model, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT, true
    FROM classes WHERE occurs GROUP BY model
    UNION ALL SELECT model, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support),
        weighted_avg(f, support), sum(support)::BIGINT, true
    FROM classes GROUP BY model
),
metrics AS (
    SELECT model, line || unnest(['_precision', '_recall', '_f1-score']) AS metric, unnest([p, r, f]) AS metric_value
    FROM lines
    UNION ALL SELECT model, unnest(['accuracy', 'eval_time']), unnest([accuracy, eval_time]) FROM totals
)"""


def _pivot_report_line(report_line: str, alias_template: str) -> str:
    metric_names = {"p": "precision", "r": "recall", "f": "f1", "support": "support"}
    return ", ".join(
        f"max({column}) FILTER (line = '{report_line}' AND occurs) AS {alias_template.format(metric)}"
        for column, metric in metric_names.items()
    )


MODEL_REGISTRY = """
SELECT file_path, parts[2] AS model_version, parts[3] AS variant,
    parts[3] || '_' || split_part(parts[4], '_model.pkl', 1) AS model,
    ends_with(parts[4], 'tuned_model.pkl') AS tuned, size_bytes
FROM (SELECT *, string_split(file_path, '/') AS parts FROM model_files)
WHERE len(parts) = 4 AND parts[1] = 'models' AND parts[3] IN ('base', 'smote', 'smote_pca')
    AND ends_with(parts[4], '_model.pkl')"""

CONFUSION_AND_LOSS = f"""
WITH {_SCORES}
SELECT model, count(*) AS n, count(*) FILTER (is_spoiler AND predicted) AS tp,
    count(*) FILTER (NOT is_spoiler AND predicted) AS fp, count(*) FILTER (is_spoiler AND NOT predicted) AS fn,
    count(*) FILTER (NOT is_spoiler AND NOT predicted) AS tn, (tp + tn) / n AS accuracy,
    avg(CASE WHEN against > 40 THEN against ELSE ln(1 + exp(against)) END) AS mean_loss
FROM (SELECT *, CASE WHEN is_spoiler THEN -logit ELSE logit END AS against FROM scores) GROUP BY model"""

REPORT_LINES = f"""
WITH {_REPORT}
SELECT model, line AS report_line, p AS precision_value, r AS recall_value, f AS f1_value, support, accuracy
FROM lines JOIN totals USING (model) WHERE occurs"""

WIDE_REPORT = f"""
WITH {_REPORT}
SELECT model, {_pivot_report_line('0', '{}_0')}, {_pivot_report_line('1', '{}_1')}, accuracy,
    {_pivot_report_line('macro avg', 'macro_{}')}, {_pivot_report_line('weighted avg', 'weighted_{}')}, eval_time
FROM lines JOIN totals USING (model) GROUP BY ALL"""

METRIC_RANKINGS = f"""
WITH {_REPORT}
SELECT metric, model, variant, model_type, metric_value,
    row_number() OVER (PARTITION BY metric ORDER BY round(metric_value, 9) DESC, model)::INT AS place
FROM metrics JOIN totals USING (model)"""

BEST_MODEL_PER_METRIC = f"""
WITH {_REPORT}
SELECT metric, model, metric_value, count(*) OVER (PARTITION BY metric, badness)::INT AS n_tied
FROM (SELECT *, round(metric_value, 9) * CASE metric WHEN 'eval_time' THEN 1 ELSE -1 END AS badness FROM metrics)
QUALIFY row_number() OVER (PARTITION BY metric ORDER BY badness, model) = 1"""

LEADERBOARD = f"""
SELECT row_number() OVER (ORDER BY accuracy DESC, model)::INT AS place, model, accuracy,
    coalesce(precision_0, 0) AS precision_0, coalesce(f1_0, 0) AS f1_0, coalesce(precision_1, 0) AS precision_1,
    coalesce(f1_1, 0) AS f1_1, weighted_precision, weighted_f1, eval_time
FROM ({WIDE_REPORT}) QUALIFY place <= 10"""

VARIANT_EFFECTS = f"""
WITH {_SCORES}
SELECT model_type, other.variant, count(*) AS n_pairs,
    count(*) FILTER (other.predicted = is_spoiler AND base.predicted <> is_spoiler) AS n_gained,
    count(*) FILTER (other.predicted <> is_spoiler AND base.predicted = is_spoiler) AS n_lost,
    (n_gained - n_lost) / n_pairs AS accuracy_change,
    coalesce(avg(base.predicted::INT) FILTER (is_spoiler), 0) AS base_recall,
    coalesce(avg(other.predicted::INT) FILTER (is_spoiler), 0) AS variant_recall,
    coalesce(avg(is_spoiler::INT) FILTER (base.predicted), 0) AS base_precision,
    coalesce(avg(is_spoiler::INT) FILTER (other.predicted), 0) AS variant_precision
FROM scores AS base JOIN scores AS other USING (model_type, sample_id, is_spoiler)
WHERE base.variant = 'base' AND other.variant <> 'base'
GROUP BY model_type, other.variant"""

THRESHOLD_SWEEP = f"""
WITH {_SCORES},
decisions AS (
    SELECT *, logit > ln(threshold_pct / (100 - threshold_pct)) AS flagged
    FROM (SELECT *, unnest(range(5, 100, 5))::INT AS threshold_pct FROM scores)
)
SELECT model, threshold_pct, count(*) FILTER (is_spoiler AND flagged) AS tp,
    count(*) FILTER (NOT is_spoiler AND flagged) AS fp, count(*) FILTER (is_spoiler AND NOT flagged) AS fn,
    count(*) FILTER (NOT is_spoiler AND NOT flagged) AS tn, {_safe_divide('tp', 'tp + fp')} AS precision_1,
    {_safe_divide('tp', 'tp + fn')} AS recall_1, {_safe_divide('2 * precision_1 * recall_1', 'precision_1 + recall_1')} AS f1_1
FROM decisions GROUP BY model, threshold_pct"""
