"""Tests for stopping and resuming streaming jobs. The reviews and malformed lines are synthetic."""

import json
import os
from datetime import date

import pytest
from reelsift.sources.living_tables import ReviewTable
from reelsift.sources.tables import read_table, create_local_dataframe
from tests.helpers import collect_sorted_rows


def line(line_no, text, **fields):
    return line_no, json.dumps({"review_text": text, **fields})


def test_batch_reads_few_digest_dirs_after_many_batches(spark, tmp_path):
    table = ReviewTable(spark, str(tmp_path))
    batch_ids = [0, 7, 9, 63, 64, 72]
    for batch_id in batch_ids:
        reviews_df = create_local_dataframe(
            spark,
            [(batch_id, f"text {batch_id}"), (99, "text 0")],
            "line_no bigint, review_text string",
        )
        table.merge(reviews_df, "line_no", batch_id)
    assert collect_sorted_rows(table.read()) == [
        (batch_id, f"text {batch_id}") for batch_id in batch_ids
    ]
    digest_dirs = table.digest_folders(before=73)
    assert len(digest_dirs) == 3 and sum(
        spark.read.parquet(path).count() for path in digest_dirs
    ) == len(batch_ids)
