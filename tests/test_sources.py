"""Tests for readers, writers and stores. The malformed lines and corrupt files are synthetic."""

import csv
import gzip
import json
from dataclasses import dataclass

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from reelsift.operators.scaling import Scaler
from reelsift.sources import living_tables
from reelsift.sources.artifacts import MANIFEST, Artifact, read_artifact_type
from reelsift.sources.json_files import (
    parse_records,
    read_json_documents,
    read_json_lines,
)
from reelsift.sources.living_tables import ReviewTable, UpsertTable
from reelsift.sources.schemas import LINES, MOVIES, REVIEW_FIELDS
from reelsift.sources.tables import create_local_dataframe, write_table
from tests.helpers import collect_sorted_rows

JOB_EXCEPTIONS = (PySparkException, Py4JJavaError)


def test_line_numbers_are_consecutive_across_files_and_splits(
    spark, tmp_path, configure
):
    lines = [
        json.dumps({"n": number, "padding": "x" * (number % 50)})
        for number in range(600)
    ]
    (tmp_path / "a.json").write_text("\n".join(lines[:100]) + "\n")
    (tmp_path / "b.jsonl").write_text("\r\n".join(lines[100:550]))
    (tmp_path / "c.json.gz").write_bytes(gzip.compress("\n".join(lines[550:]).encode()))
    configure("spark.sql.files.maxPartitionBytes", "3000")
    configure("spark.sql.files.openCostInBytes", "1")
    assert collect_sorted_rows(read_json_lines(spark, str(tmp_path))) == list(
        enumerate(lines, start=1)
    )


def test_read_json_lines_rejects_unsupported_file_types(spark, tmp_path):
    (tmp_path / "reviews.csv").write_text("a,b\n")
    with pytest.raises(ValueError, match="unsupported file type"):
        read_json_lines(spark, str(tmp_path))


def test_parse_records_requires_exactly_one_json_object_per_line(spark):
    valid_lines = ["{}", ' {"rating": 1}\t', '{"_end": "x", "review_text": "}"}']
    invalid_lines = [
        '{"rating": 1} x',
        '{"rating": 1},',
        '{},{"_end": 1}',
        "{}]",
        "{'rating': 1}",
        '{"rating": 1,}',
        "[{}]",
    ]
    lines_df = spark.createDataFrame(
        list(enumerate(valid_lines + invalid_lines)), LINES
    )
    assert collect_sorted_rows(
        parse_records(lines_df, REVIEW_FIELDS).select("line_no")
    ) == [(0,), (1,), (2,)]


def test_parses_quoted_and_unquoted_numeric_ratings(spark):
    ratings = {"8": 8.0, '"8"': 8.0, '"7.5"': 7.5, "1e1": 10.0, "-0.1": -0.1}
    ratings |= dict.fromkeys(['"n/a"', '""', '"NaN"', '"8d"', "true", "[8]", "null"])
    lines_df = spark.createDataFrame(
        [(index, f'{{"rating": {value}}}') for index, value in enumerate(ratings)],
        LINES,
    )
    assert collect_sorted_rows(
        parse_records(lines_df, REVIEW_FIELDS).select("line_no", "rating")
    ) == list(enumerate(ratings.values()))


def test_read_json_documents_parses_arrays_and_rejects_truncated_files(spark, tmp_path):
    movies = [
        {"movie_id": "a", "genre": ["x", None], "rating": "7", "plot_summary": ""},
        {"movie_id": "b", "genre": []},
    ]
    (tmp_path / "films.json").write_text(json.dumps(movies, indent=2))
    (tmp_path / "none.json").write_text("[\n]")
    movies_df = read_json_documents(spark, str(tmp_path), MOVIES).select(
        "movie_id", "genre", "rating", "plot_summary"
    )
    assert collect_sorted_rows(movies_df) == [
        ("a", ["x", None], 7.0, ""),
        ("b", [], None, None),
    ]

    (tmp_path / "cut.json").write_text('[{"movie_id": "c"}, {"mov')
    with pytest.raises(JOB_EXCEPTIONS):
        read_json_documents(spark, str(tmp_path), MOVIES).collect()


@pytest.mark.parametrize("write", [write_table])
def test_write_only_overwrites_previous_output(spark, tmp_path, write):
    for _ in range(2):
        write(spark.range(1, numPartitions=1), str(tmp_path / "output"))
    assert len(list(tmp_path.glob("output/part-*"))) == 1

    (tmp_path / "input").mkdir()
    (tmp_path / "input/raw.json").write_text("{}")
    with pytest.raises(FileExistsError):
        write(spark.range(1), str(tmp_path / "input"))
    assert (tmp_path / "input/raw.json").exists()


@dataclass(frozen=True)
class Bundle(Artifact):
    names: list[str]
    weights: np.ndarray
    table: DataFrame
    scaler: Scaler


def test_artifact_save_load_round_trip(spark, tmp_path):
    weights = np.random.default_rng(0).random((1000, 100))
    Bundle(
        ["é", "b"], weights, spark.range(3), Scaler(np.ones(2), np.full(2, 3.0))
    ).save(spark, str(tmp_path))
    loaded = Bundle.load(spark, str(tmp_path))
    assert loaded.names == ["é", "b"] and loaded.scaler.deviation.tolist() == [3, 3]
    assert np.array_equal(loaded.weights, weights) and collect_sorted_rows(
        loaded.table
    ) == [(0,), (1,), (2,)]
    with pytest.raises(ValueError, match="no saved Scaler"):
        Scaler.load(spark, str(tmp_path))


def test_failed_save_leaves_no_loadable_artifact(spark, tmp_path):
    scaler = Scaler(np.ones(1), np.ones(1))
    Bundle([], np.ones(1), spark.range(1), scaler).save(spark, str(tmp_path))
    with pytest.raises(JOB_EXCEPTIONS):
        Bundle(
            [], np.zeros(1), spark.range(1).selectExpr("1 / id AS failing"), scaler
        ).save(spark, str(tmp_path))
    assert (tmp_path / MANIFEST).exists() and read_artifact_type(
        spark, str(tmp_path)
    ) is None


def simulate_partial_write(df, output_dir):
    """Simulate an interrupted commit by writing data files without a _SUCCESS marker."""
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(str(output_dir))


def test_review_merge_is_idempotent_and_recovers_from_partial_write(spark, tmp_path):
    table = ReviewTable(spark, str(tmp_path))
    schema = "no int, review_text string"
    table.merge(
        create_local_dataframe(spark, [(2, "a"), (1, "a"), (3, None)], schema), "no"
    )
    batch_df = create_local_dataframe(
        spark, [(0, "a"), (5, None), (7, "A"), (6, "A"), (8, "")], schema
    )
    simulate_partial_write(batch_df, tmp_path / "increment=1")
    for _ in range(2):
        table.merge(batch_df, "no")
        assert collect_sorted_rows(table.read()) == [
            (1, "a"),
            (3, None),
            (6, "A"),
            (8, ""),
        ]
    assert len(list(tmp_path.glob("increment=*"))) == 2


def test_upserts_across_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(living_tables, "SNAPSHOT_INTERVAL", 3)
    table = UpsertTable(spark, str(tmp_path), ["key"])
    expected = {}
    for step in range(5):
        previous_state = dict(expected)
        changes = {step: "new", step // 2: None if step % 2 else f"changed {step}"}
        expected |= changes
        table.upsert(
            create_local_dataframe(spark, changes.items(), "key int, value string")
        )
        assert dict(
            collect_sorted_rows(table.read())
        ) == expected and table.read().count() == len(expected)
    assert dict(collect_sorted_rows(table.read(before=4))) == previous_state
