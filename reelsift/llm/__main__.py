"""The command line for corpora: ``python -m reelsift.llm <job> ...``."""

from __future__ import annotations

from collections.abc import Sequence

from reelsift.command_line import build_job_parser, run_job
from reelsift.llm import jobs

JOBS = {
    "train-toxicity": jobs.train_toxicity,
    "drop-toxic": jobs.drop_toxic,
    "train-language": jobs.train_language,
    "identify-language": jobs.identify_language,
    "score-quality": jobs.score_quality,
    "find-outliers": jobs.find_outliers,
    "drop-near-duplicates": jobs.drop_near_duplicates,
    "cut-passages": jobs.cut_passages,
    "decontaminate": jobs.decontaminate,
    "count-tokens": jobs.write_token_counts,
    "write-tokens": jobs.write_tokens,
    "pack": jobs.pack,
}


def main(argv: Sequence[str] | None = None) -> None:
    run_job(
        build_job_parser(
            "reelsift.llm", "Prepare text corpora for language models on Spark.", JOBS
        ),
        argv,
    )


if __name__ == "__main__":
    main()
