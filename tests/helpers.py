"""Assertion helpers and single-machine reference implementations of the library's computations."""

import itertools
import math
from collections import Counter
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import regex

from reelsift.sources.schemas import TABLES
from reelsift.sources.tables import table_path


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(sql))


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for left, right in zip(
        *(sorted(table.to_pylist(), key=_row_sort_key) for table in (actual, expected))
    ):
        assert all(
            _is_close(left[name], right[name]) for name in left
        ), f"{left} differs from {right}"


def _row_sort_key(row):
    return [
        repr(value) for value in row.values() if not isinstance(value, (float, list))
    ]


def _is_close(left, right):
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def collect_sorted_rows(df):
    """Collect a DataFrame as a sorted list of tuples, with nulls last."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def to_sorted_pandas(df, *keys):
    """Convert a Spark DataFrame to pandas, sorted by ``keys``."""
    return df.toArrow().to_pandas().sort_values(list(keys), ignore_index=True)


def get_query_plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


class LabelledVectors(NamedTuple):
    """Labelled feature vectors, sorted by ID."""

    ids: np.ndarray
    labels: np.ndarray
    features: np.ndarray

    @classmethod
    def read(cls, data_dir):
        """Read the feature matrix, replacing missing and infinite values with 0."""
        table = pq.read_table(table_path(data_dir, "feature_matrix")).sort_by("row_id")
        features = np.nan_to_num(
            np.array(table["features"].to_pylist(), float), posinf=0, neginf=0
        )
        return cls(
            table["row_id"].to_numpy(),
            table["is_spoiler"].to_numpy().astype(int),
            features,
        )

    @classmethod
    def learnable(cls, n_rows, seed=0):
        """Generate a noisy classification dataset of six features: the first three informative, the last constant."""
        rng = np.random.default_rng(seed)
        x = np.column_stack(
            [
                rng.normal(size=(n_rows, 4)),
                rng.random(n_rows) < 0.2,
                np.full(n_rows, 7.0),
            ]
        )
        margins = (
            2 * x[:, 0]
            - x[:, 1]
            + np.abs(x[:, 2])
            - 2
            + rng.normal(scale=0.5, size=n_rows)
        )
        return cls(3 * np.arange(n_rows) - 10, (margins > 0).astype(int), x)

    def take(self, rows):
        return LabelledVectors(*(column[rows] for column in self))

    def scaled(self):
        has_variance = np.ptp(self.features, axis=0) > 0
        centred = (self.features - self.features.mean(axis=0)) * has_variance
        return self._replace(
            features=centred / np.where(has_variance, self.features.std(axis=0), 1)
        )

    def split(self):
        return self.take(self.ids % 5 != 0), self.take(self.ids % 5 == 0)

    def vectors_of(self, ids):
        assert np.isin(ids, self.ids).all()
        return self.features[np.searchsorted(self.ids, ids)]

    def frame(self, spark):
        columns = {
            "row_id": self.ids,
            "label": self.labels.astype(np.int32),
            "features": self.features.tolist(),
        }
        return spark.createDataFrame(pa.table(columns))


def roc_auc(labels, scores):
    """Compute ROC AUC: the probability that a positive scores above a negative, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def brute_force_neighbors(queries, k, candidates=None):
    """Return the exact k-NN as ``(row_id, place, neighbor_id, distance)`` by computing all pairwise distances."""
    neighbors = []
    for row_id, point in zip(queries.ids, queries.features):
        search_set = (
            queries.take(queries.ids != row_id) if candidates is None else candidates
        )
        distances = np.linalg.norm(search_set.features - point, axis=1)
        nearest = np.lexsort((search_set.ids, distances.round(9)))[:k]
        neighbors += zip(
            itertools.repeat(row_id),
            itertools.count(1),
            search_set.ids[nearest],
            distances[nearest],
        )
    return neighbors


def assert_same_neighbors(df, expected):
    actual = collect_sorted_rows(df)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    np.testing.assert_allclose(
        [row[3] for row in actual], [row[3] for row in expected], atol=1e-8
    )


def compute_tfidf_matrix(texts, vocabulary_size=5000):
    counts = [
        Counter(regex.findall(r"[\p{L}\p{N}_]{2,}", (text or "").lower()))
        for text in texts
    ]
    totals = Counter(
        itertools.chain.from_iterable(count.elements() for count in counts)
    )
    vocabulary = sorted(totals, key=lambda term: (-totals[term], term))[
        :vocabulary_size
    ]
    matrix = np.array(
        [[count.get(term, 0) for term in vocabulary] for count in counts], float
    )
    matrix *= np.log((1 + len(texts)) / (1 + (matrix > 0).sum(axis=0))) + 1
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)
