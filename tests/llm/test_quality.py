"""Tests for text statistics, robust outlier detection, and the quality classifier with site priors."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelsift.llm.quality_rules import apply_quality_rules
from reelsift.llm.robust_covariance import (
    MinimumCovarianceDeterminant,
    chi_square_cdf,
    chi_square_quantile,
)
from reelsift.llm.site_quality import (
    QualityClassifier,
    extract_quality_features,
    url_host,
    url_section,
)
from reelsift.llm.text_statistics import text_statistics
from reelsift.sources.tables import create_local_dataframe
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_words,
    table,
    text,
)


def compute_expected_statistics(content):
    content, word_pattern = content or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, content)
    lines = [line for line in content.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", content))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_low_quality_text(seed):
    return " | ".join(word + "###" for word in generate_words(seed, 60 + seed % 50))


def test_text_statistics_match_reference_implementation(spark):
    rng, fragments = random.Random(5), [
        "a",
        "b",
        "A",
        "é😀",
        "<#>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        " ",
        "\x1c",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id))) for doc_id in range(300)
    ] + make_edge_case_rows()
    stats_df = text_statistics(documents(spark, rows).select("doc_id", "text"))
    assert collect_sorted_rows(stats_df) == sort_rows(
        (doc_id, *compute_expected_statistics(content)) for doc_id, content in rows
    )


def test_chi_square_matches_known_values():
    assert chi_square_quantile(0.975, 5) == pytest.approx(12.8325, abs=1e-4)
    assert chi_square_cdf(3.0, 2) == pytest.approx(1 - np.exp(-1.5))


def test_covariance_estimate_is_robust_to_20_percent_outliers_per_group(
    spark, as_if_large
):
    rng = np.random.default_rng(6)
    covariance = np.array([[1, 0.9], [0.9, 1]])
    rows = [("tiny", [0.0, 0.0])]
    for group, centre in {"near": 0, "far": 50}.items():
        # These multivariate outliers cannot be detected from either coordinate alone.
        points = [
            rng.multivariate_normal([0, 0], covariance, 1600),
            rng.normal([1.7, -1.7], 0.2, (400, 2)),
        ]
        rows += [(group, point) for point in (np.vstack(points) + centre).tolist()]
    points = create_local_dataframe(spark, rows, "group string, vector array<double>")
    estimator = MinimumCovarianceDeterminant([0.01, 0.01])
    estimates_df = estimator.fit(points, min_rows=10)
    distances_pdf = (
        points.join(estimates_df, "group")
        .select("*", estimator.squared_distance().alias("distance"))
        .toPandas()
    )
    assert set(distances_pdf.group) == {"near", "far"}

    for _, group in distances_pdf.groupby("group"):
        vectors, (a, b, c), centre = (
            np.stack(group.vector),
            group.cholesky.iloc[0],
            group.centre.iloc[0],
        )
        fitted_cov = np.array([[a * a, a * b], [a * b, b * b + c * c]])
        distances = np.einsum(
            "ij,jk,ik->i", vectors - centre, np.linalg.inv(fitted_cov), vectors - centre
        )
        np.testing.assert_allclose(group.distance, distances, atol=1e-6)
        np.testing.assert_allclose(
            centre, vectors[distances.argsort()[:1500]].mean(axis=0), atol=0.02
        )
        assert fitted_cov[0, 1] / np.sqrt(
            fitted_cov[0, 0] * fitted_cov[1, 1]
        ) == pytest.approx(0.9, abs=0.02)
        assert 400 <= (distances > chi_square_quantile(0.999, 2)).sum() <= 405


def test_outliers_are_detected_per_language_and_source(spark):
    rows = [
        (doc_id, text(generate_words(doc_id, 60 + 3 * doc_id)), "aa", "essays")
        for doc_id in range(100)
    ]
    rows += [
        (doc_id, make_low_quality_text(doc_id), "aa", None)
        for doc_id in range(100, 160)
    ]
    rows += [
        (doc_id, make_low_quality_text(doc_id), "aa", "essays")
        for doc_id in range(200, 210)
    ]
    rows += [
        (doc_id, make_low_quality_text(0), "aa", "essays") for doc_id in range(300, 500)
    ]
    rows += [
        (
            doc_id,
            text(generate_words(doc_id, doc_id - 420, "bb")),
            "bb",
            f"blog{doc_id}",
        )
        for doc_id in range(500, 560)
    ]
    rows += [
        (600, make_low_quality_text(1), "bb", "new"),
        (601, text(generate_words(1, 49)), "aa", "essays"),
        *make_edge_case_rows(),
    ]
    actual = apply_quality_rules(documents(spark, rows)).collect()
    rows_by_id = {row.doc_id: row for row in actual}

    assert len(actual) == len(rows)
    assert {row.doc_id for row in actual if row.kept and row.doc_id in range(700)} == {
        *range(160),
        *range(500, 560),
    }
    assert [rows_by_id[doc_id].scope for doc_id in (0, 100, 600, 1100)] == [
        "source",
        "source",
        "language",
        "corpus",
    ]
    assert [
        rows_by_id[doc_id].base_failed for doc_id in (200, 601, 1000, 1013, 1014)
    ] == [False, True, True, True, False]
    assert not any(row.kept for row in actual if row.base_failed)


@pytest.mark.parametrize("rows", [[], [(1, make_low_quality_text(1)), (2, None)]])
def test_falls_back_to_base_rule_with_too_few_rows(spark, rows):
    result_df = apply_quality_rules(documents(spark, rows)).select(
        "doc_id", "distance", "kept"
    )
    assert (
        collect_sorted_rows(result_df)
        == [(1, None, True), (2, None, False)][: len(rows)]
    )


def test_classifier_separates_held_out_low_quality_text_from_prose(spark):
    rows = [
        (
            i,
            text(generate_words(i, 60 + i)) if i % 4 else make_low_quality_text(i),
            "aa",
            f"site{i % 7}",
        )
        for i in range(300)
    ] + make_edge_case_rows()
    labels = [(i, int(i % 4 > 0), None) for i in [*range(150), 0]] + [
        (None, 1, 1),
        (1000, None, 1),
        (1001, 0, 0),
    ]
    features_df = extract_quality_features(
        documents(spark, rows), F.col("source"), F.col("lang")
    )
    scored_rows = (
        QualityClassifier.fit(features_df, table(spark, "labels", labels), max_rows=100)
        .score(features_df)
        .collect()
    )
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert all(
        row.kept == (row.doc_id % 4 > 0)
        for row in scored_rows
        if row.doc_id in range(150, 300)
    )


def test_site_prior_shifts_borderline_scores_according_to_sample_size(
    spark, as_if_large
):
    rng = random.Random(7)
    sites = {
        (f"site{host}", f"/{path}"): (40, 0.2 + 0.6 * (host % 2))
        for host in range(20)
        for path in range(2)
    }
    sites |= {
        ("good", "/"): (200, 1),
        ("sparse", "/"): (2, 1),
        ("unknown", "/"): (0, 1),
        (None, None): (200, 0),
    }
    sites |= {
        ("good", "/new"): (0, 1),
        ("mixed", "/news"): (100, 1),
        ("mixed", "/spam"): (100, 0),
    }
    rows = [(0, *site, [4.0]) for site in sites]
    rows += [
        (1, *site, [8.0 * (rng.random() < positive_rate)])
        for site, (n_docs, positive_rate) in sites.items()
        for _ in range(n_docs)
    ]
    features_df = create_local_dataframe(
        spark, rows, "doc_id bigint, host string, path string, features array<double>"
    )
    scored_rows = (
        QualityClassifier(np.zeros((1, 1)), np.ones((1, 1)), -4.0, 0.0)
        .score(features_df)
        .collect()
    )
    scores = {(row.host, row.path): row.score for row in scored_rows if row.doc_id == 0}

    assert len(scored_rows) == len(rows)
    assert scores["unknown", "/"] == pytest.approx(
        np.mean([row.text_score for row in scored_rows])
    )
    assert (
        scores[None, None]
        < 0.1
        < scores["unknown", "/"]
        < scores["sparse", "/"]
        < scores["good", "/new"]
    )
    assert (
        scores["mixed", "/spam"] < 0.2
        and min(scores["mixed", "/news"], scores["good", "/"]) > 0.8
    )


@pytest.mark.parametrize("rows", [[], [(1, "word")]])
def test_classifier_without_labels_keeps_all_documents_with_neutral_score(spark, rows):
    features_df = extract_quality_features(
        documents(spark, rows), F.col("source"), F.col("lang")
    )
    scored_df = QualityClassifier.fit(features_df, table(spark, "labels", [])).score(
        features_df
    )
    assert collect_sorted_rows(scored_df.select("score", "kept")) == [
        (0.5, True)
    ] * len(rows)


def test_extracts_host_and_section_from_url(spark):
    urls = [
        "https://WWW.Example.org/blog/1?x=/y/",
        "http://m.a.example.net/top.html",
        "not a url",
        None,
    ]
    parts = (
        create_local_dataframe(spark, zip(urls), "url string")
        .select(url_host("url"), url_section("url"))
        .collect()
    )
    assert list(map(tuple, parts)) == [
        ("example.org", "/blog"),
        ("a.example.net", ""),
        (None, None),
        (None, None),
    ]
