"""CLI entry point: ``python -m reelsift <job> ...``. Each job's arguments come from its function signature."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from reelsift.command_line import build_job_parser, run_job
from reelsift.plans import (
    audits,
    deliveries,
    end_to_end,
    engineer,
    evaluation,
    explore,
    networks,
    preprocess,
    streams,
    training,
    tuning,
    variants,
)

JOBS = {
    "preprocess-reviews": preprocess.preprocess_review_file,
    "preprocess-movies": preprocess.preprocess_movie_file,
    "explore": explore.explore_cleaned,
    "engineer": engineer.engineer_cleaned,
    "prepare": variants.prepare_engineered,
    "train": training.train_suite,
    "train-weighted": training.train_class_weighted,
    "tune-grid": tuning.tune_by_grid,
    "tune-halving": tuning.tune_by_halving,
    "tune-random": tuning.tune_by_random_draws,
    "search-network": networks.search_network,
    "train-network": networks.train_final_network,
    "evaluate": evaluation.evaluate_models,
    "compare": evaluation.compare_evaluated,
    "run-all": end_to_end.run_from_files,
    "discover-keywords": audits.discover_cleaned,
    "compare-features": audits.compare_engineered,
    "cross-validate": audits.cross_validate_cleaned,
    "drift": audits.report_file_drift,
    "validate": deliveries.validate_review_file,
    "merge-reviews": deliveries.merge_review_file,
    "upsert-movies": deliveries.upsert_movie_file,
    "train-scorer": deliveries.train_review_scorer,
    "score": deliveries.score_review_file,
    "stream-clean": streams.clean_arriving_lines,
    "stream-months": streams.count_arriving_reviews,
    "stream-ratings": streams.rate_arriving_reviews,
    "train-text-scorer": streams.train_text_scorer,
    "stream-scores": streams.score_arriving_lines,
}


def build_parser() -> argparse.ArgumentParser:
    return build_job_parser(
        "reelsift", "Spoiler detection for film reviews on Spark.", JOBS
    )


def main(argv: Sequence[str] | None = None) -> None:
    run_job(build_parser(), argv)


if __name__ == "__main__":
    main()
