"""Test CLI options for the early pipeline stages, using synthetic review and movie records."""

import json

import pandas as pd
import pytest

from reelsift.__main__ import main

REVIEWS = [
    {
        "review_text": "A really great twist.\nThe butler did it.",
        "movie_id": "m1",
        "rating": "9",
        "is_spoiler": True,
    },
    {
        "review_text": "Not good, a dull comedy.",
        "movie_id": "m1",
        "rating": 2,
        "is_spoiler": False,
        "extra": [1],
    },
    {"review_text": 7, "movie_id": "m1", "is_spoiler": "maybe"},
]
MOVIES = [
    {
        "movie_id": "m1",
        "plot_summary": "A butler",
        "genre": ["Comedy"],
        "release_date": "1999-05",
    }
]


def run_cli(*args):
    main(list(map(str, args)))


@pytest.fixture(scope="module")
def cleaned(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("documents")
    for kind, records in {"reviews": REVIEWS, "movies": MOVIES}.items():
        (base_dir / f"{kind}.json").write_text(json.dumps(records, indent=2))
        run_cli(
            f"preprocess-{kind}",
            base_dir / f"{kind}.json",
            base_dir / "cleaned",
            "--layout",
            "documents",
        )
    return base_dir / "cleaned"


def run_feature_engineering(cleaned_dir, output_dir, *options):
    run_cli("engineer", cleaned_dir, output_dir, *options)
    return pd.read_parquet(output_dir / "v1/final_engineered").sort_values("review_id")


def test_json_documents_are_cleaned_and_scored_with_bundled_lexicon(cleaned, tmp_path):
    features = run_feature_engineering(cleaned, tmp_path)
    assert features.review_id.tolist() == [1, 2, 3] and features.rating_x.tolist()[
        :2
    ] == [9, 2]
    assert features.review_text.fillna("").tolist() == [
        REVIEWS[0]["review_text"],
        REVIEWS[1]["review_text"],
        "",
    ]
    positive, negative, neutral = features.compound_sentiment_score
    assert (
        positive > 0.5
        and negative < 0
        and neutral == 0
        and features.has_twist.tolist() == [1, 0, 0]
    )


def test_audit_jobs_run_from_cli(cleaned, tmp_path):
    (tmp_path / "new.json").write_text(json.dumps(REVIEWS[0]) + "\n")
    run_cli("drift", tmp_path / "new.json", cleaned, tmp_path)
    assert (
        pd.read_parquet(tmp_path / "drift").set_index("feature").distance["rating"]
        == 0.5
    )

    run_cli("discover-keywords", cleaned, tmp_path, "--count", 2)
    assert run_feature_engineering(
        cleaned, tmp_path, "--keywords", tmp_path / "keywords.txt"
    ).has_butler_did.tolist() == [1, 0, 0]
    run_cli(
        "compare-features", tmp_path, tmp_path, "--keywords", tmp_path / "keywords.txt"
    )
    feature_sets = pd.read_parquet(tmp_path / "feature_sets")
    assert (
        feature_sets.n_features.tolist() == [117, 125, 115, 116, 115, 17]
        and feature_sets.roc_auc.isna().all()
    )

    run_cli("cross-validate", cleaned, tmp_path)
    assert pd.read_parquet(tmp_path / "predictions").probability.tolist() == [0, 0]
