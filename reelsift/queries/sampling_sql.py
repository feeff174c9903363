"""DuckDB reference SQL for the scaling, split and class weight queries."""


def _scaled_samples(fit_predicate: str = "true") -> str:
    """Build SQL that scales all rows by the mean and standard deviation of the rows matching ``fit_predicate``."""
    return f"""
    WITH entries AS (
        SELECT row_id, is_spoiler::INT AS label, generate_subscripts(features, 1) AS feature,
            unnest(list_transform(features, lambda v: CASE WHEN isfinite(v) THEN v ELSE 0 END)) AS v
        FROM feature_matrix
    ),
    moments AS (
        SELECT feature, avg(v) AS mean, CASE WHEN min(v) = max(v) THEN 1 ELSE stddev_pop(v) END AS deviation
        FROM entries WHERE {fit_predicate} GROUP BY feature
    )
    SELECT row_id, label, list((v - mean) / deviation ORDER BY feature) AS features
    FROM entries JOIN moments USING (feature) GROUP BY ALL"""


STANDARDIZED_SAMPLES = _scaled_samples()
SCALED_TEST_SAMPLES = (
    f"SELECT * FROM ({_scaled_samples('row_id % 5 <> 0')}) WHERE row_id % 5 = 0"
)

STABLE_SPLIT_COUNTS = """
WITH sides AS (
    SELECT is_spoiler::INT AS label, unnest([
        CASE WHEN ('0x' || left(md5('42:' || review_id), 8))::BIGINT % 100 < 20 THEN 'test' ELSE 'train' END, 'all'
    ]) AS split
    FROM reviews WHERE is_spoiler IS NOT NULL
)
SELECT split, label, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM sides GROUP BY split, label"""

CLASS_WEIGHTS = """
SELECT review_id, is_spoiler::INT AS label,
    count(*) OVER () / (count(DISTINCT is_spoiler) OVER () * count(*) OVER (PARTITION BY is_spoiler)) AS weight
FROM reviews WHERE is_spoiler IS NOT NULL"""
