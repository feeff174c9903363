"""Test the batch jobs and their outputs through the CLI, from raw files to the leaderboard."""

import json
import shutil

import numpy as np
import pandas as pd
import pytest

from reelsift.__main__ import JOBS, build_parser, main
from reelsift.models.catalog import ModelStore
from reelsift.sources.tables import table_path


def run_cli(*args):
    main(list(map(str, args)))


def read_csv_folder(folder):
    return pd.concat(map(pd.read_csv, sorted(folder.glob("*.csv"))), ignore_index=True)


@pytest.fixture(scope="module")
def raw(medium_dir, tmp_path_factory):
    """The delivered lines as ``reviews.json`` and ``movies.json``."""
    raw_dir = tmp_path_factory.mktemp("raw")
    for kind in ("review", "movie"):
        lines = pd.read_parquet(table_path(medium_dir, f"{kind}_lines")).line.fillna("")
        (raw_dir / f"{kind}s.json").write_text(
            "\n".join(lines) + "\n", encoding="utf-8"
        )
    with (raw_dir / "movies.json").open("a", encoding="utf-8") as file:
        pd.read_parquet(table_path(medium_dir, "movies")).to_json(
            file, orient="records", lines=True
        )
    return raw_dir


@pytest.fixture(scope="module")
def output(spark, raw, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("output")
    run_cli("run-all", raw / "reviews.json", raw / "movies.json", output_dir)
    return output_dir


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([job, "--help"])
    assert exc_info.value.code == 0 and f"reelsift {job}" in capsys.readouterr().out


def test_option_types_and_defaults_match_job_signature():
    args = build_parser().parse_args(
        ["search-network", "recurrent", "in", "out", "--epochs", "3"]
    )
    assert (args.kind, args.trials, args.epochs) == ("recurrent", 100, 3)
    with pytest.raises(SystemExit):
        build_parser().parse_args(["search-network", "convolutional", "in", "out"])


def test_cleaning_row_counts_reconcile_with_input(raw, output):
    lines = (raw / "reviews.json").read_text(encoding="utf-8").split("\n")[:-1]
    summary = json.loads((output / "cleaned/reviews_summary.json").read_text())
    valid = read_csv_folder(output / "cleaned/reviews")
    rejected = pd.read_parquet(output / "cleaned/reviews_rejected")
    assert (summary["n_rows"], summary["n_columns"]) == valid.shape and summary[
        "n_rejected"
    ] == len(rejected) > 0
    assert len(valid) + len(rejected) + summary["n_duplicates"] == len(lines)
    assert summary["n_rows_without_date"] == valid.review_date.isna().sum() > 0
    assert all(lines[row.line_no - 1] == row.line for row in rejected.itertuples())
    assert [row["line_no"] for row in summary["first_rows"]] == valid.line_no[
        :5
    ].tolist()
    assert abs(np.corrcoef(valid.index, valid.line_no)[0, 1]) < 0.15


def test_cleaning_rerun_overwrites_output_and_preserves_other_files(
    raw, output, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep")
    for seed in (1, 2):
        run_cli("preprocess-reviews", raw / "reviews.json", tmp_path, "--seed", seed)
    original = read_csv_folder(output / "cleaned/reviews")
    rerun = read_csv_folder(tmp_path / "reviews")
    assert (
        sorted(rerun.line_no) == sorted(original.line_no)
        and rerun.line_no.tolist() != original.line_no.tolist()
    )
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_explore_writes_summaries_and_distributions(output, tmp_path):
    run_cli("explore", output / "cleaned", tmp_path)
    assert [
        len(pd.read_parquet(tmp_path / f"{kind}_summary"))
        for kind in ("review", "movie")
    ] == [7, 7]
    assert pd.read_parquet(tmp_path / "genre").n.is_monotonic_decreasing
    assert (
        pd.read_parquet(tmp_path / "rating").n.sum()
        == read_csv_folder(output / "cleaned/reviews").rating.count()
    )


def test_engineered_tables_extend_upstream_tables(output):
    table_names = (
        "reviews_engineered",
        "movies_engineered",
        "merged",
        "final_engineered",
    )
    reviews, movies, merged, final = (
        pd.read_parquet(output / "engineered/v1" / name) for name in table_names
    )
    assert (
        len(reviews) == len(read_csv_folder(output / "cleaned/reviews"))
        and "duration_minutes" in movies
    )
    expected = reviews.merge(movies, on="movie_id")
    assert list(merged.columns) == list(expected.columns) and set(merged.columns) < set(
        final.columns
    )
    assert (
        sorted(merged.review_id)
        == sorted(final.review_id)
        == sorted(expected.review_id)
    )


def test_evaluation_skips_invalid_model_paths(spark, output, tmp_path):
    shutil.copytree(
        output / "models/base/adaboost_model", tmp_path / "base/adaboost_model"
    )
    shutil.copytree(output / "prepared/scaler", tmp_path / "base/scaler_model")
    (tmp_path / "base/unfinished_model").mkdir()
    (tmp_path / "base/file_model").write_text("no model")
    assert ModelStore(spark, str(tmp_path)).saved_models() == [("base", "adaboost")]
    for _ in range(2):
        run_cli("evaluate", tmp_path, output / "prepared", tmp_path, "--version", "v2")
    assert read_csv_folder(tmp_path / "evaluation_report_v2").model.tolist() == [
        "base_adaboost"
    ]


def test_invalid_lines_are_quarantined_unchanged(raw, output, tmp_path):
    run_cli("validate", raw / "reviews.json", output / "cleaned", tmp_path)
    lines = (raw / "reviews.json").read_text(encoding="utf-8").split("\n")
    quarantined = pd.read_parquet(tmp_path / "quarantine")
    counts = pd.read_parquet(tmp_path / "problem_counts")
    assert all(lines[row.line_no - 1] == row.line for row in quarantined.itertuples())
    assert (
        dict(zip(counts.problem, counts.n))
        == quarantined.problems.explode().value_counts().to_dict()
    )


@pytest.mark.parametrize(
    ("job", "file", "key"),
    [
        ("merge-reviews", "reviews.json", "review_text"),
        ("upsert-movies", "movies.json", "movie_id"),
    ],
)
def test_reingesting_same_batch_writes_no_new_files(
    spark, raw, tmp_path, job, file, key
):
    run_cli(job, raw / file, tmp_path)
    initial_paths = sorted(tmp_path.rglob("*"))
    run_cli(job, raw / file, tmp_path)
    assert (
        sorted(tmp_path.rglob("*")) == initial_paths
        and pd.read_parquet(tmp_path)[key].is_unique
    )


def test_saved_scorer_scores_review_files_consistently(raw, output, tmp_path):
    run_cli("train-scorer", output / "cleaned", tmp_path / "model")
    run_cli("score", raw / "reviews.json", tmp_path / "model", tmp_path / "all")
    (tmp_path / "one.json").write_text(
        (raw / "reviews.json").read_text(encoding="utf-8").split("\n")[0], "utf-8"
    )
    run_cli("score", tmp_path / "one.json", tmp_path / "model", tmp_path / "one")
    batch, single = (
        pd.read_parquet(tmp_path / name / "scores").set_index("line_no")
        for name in ("all", "one")
    )
    assert batch.probability.between(0, 1).all() and single.probability[
        1
    ] == pytest.approx(batch.probability[1])
