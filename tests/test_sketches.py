"""Tests that compare approximate profiles with exact counts and ranks."""

import numpy as np
import pandas as pd
import pytest

from reelsift.queries import exploration
from reelsift.queries.common_sql import english_date
from reelsift.sources.tables import table_path
from tests.helpers import to_sorted_pandas, run_sql

EXACT_COUNTS_SQL = f"""
SELECT period, count(*) AS n_reviews, count(*) FILTER (is_spoiler) AS n_spoilers,
    count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
    count(DISTINCT user_id) FILTER (is_spoiler) AS n_spoiler_users,
    count(DISTINCT movie_id) FILTER (is_spoiler) AS n_spoiler_movies
FROM (
    SELECT *, unnest([coalesce(year({english_date('review_date')})::VARCHAR, 'unknown'), 'all']) AS period
    FROM reviews
)
GROUP BY period ORDER BY period"""


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    actual = to_sorted_pandas(
        exploration.approx_dataset_profile(spark, data_dir), "period"
    )
    expected = run_sql(EXACT_COUNTS_SQL, data_dir).to_pandas()
    assert list(actual.columns) == list(expected.columns) and actual.iloc[:, :3].equals(
        expected.iloc[:, :3]
    )
    np.testing.assert_allclose(actual.iloc[:, 3:], expected.iloc[:, 3:], rtol=0.03)


def test_approx_quartile_rank_error_is_within_one_percent(spark, data_dir):
    actual = to_sorted_pandas(
        exploration.approx_feature_quartiles(spark, data_dir), "feature_index"
    )
    matrix = np.stack(pd.read_parquet(table_path(data_dir, "feature_matrix")).features)
    assert actual.feature_index.tolist() == list(range(149))
    for row, column in zip(actual.itertuples(), matrix.T):
        values = column[np.isfinite(column)]
        assert (row.n_values, row.n_missing) == (len(values), len(column) - len(values))
        assert (row.min_value, row.max_value) == (values.min(), values.max())
        for probability, quartile in {
            0.25: row.p25,
            0.5: row.p50,
            0.75: row.p75,
        }.items():
            assert (values < quartile).sum() <= (probability + 0.01) * len(values) + 1
            assert (values <= quartile).sum() >= (probability - 0.01) * len(values) - 1
