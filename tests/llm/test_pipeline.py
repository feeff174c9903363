"""Tests for the corpus pipeline and built-in queries, using tables seeded with known cases."""

import zlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelsift.llm import queries
from reelsift.llm.tokenizing import tokenizer_path
from reelsift.sources.tables import table_path
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    INSULTS,
    documents,
    replace_words,
    sort_rows,
    make_edge_case_rows,
    generate_words,
    table,
    text,
)

PASSAGE = generate_words("passage", 60)
ITEM = generate_words("item", 30)
CLEAN_ROWS = [(doc_id, text(generate_words(doc_id, 120))) for doc_id in range(60)] + [
    (60, text(generate_words(60, 90), PASSAGE))
]
TOXIC_ROWS = [
    (doc_id, text(generate_words(doc_id, 100), INSULTS)) for doc_id in range(100, 130)
]
DUPLICATE_ROWS = [
    (200, CLEAN_ROWS[0][1]),
    (201, text(replace_words(generate_words(1, 120), [50]))),
]
CONTAMINATED_ROWS = [(300, text(generate_words(300, 80), replace_words(ITEM, [9, 19])))]
ROWS = (
    CLEAN_ROWS
    + TOXIC_ROWS
    + DUPLICATE_ROWS
    + CONTAMINATED_ROWS
    + [(400, text(PASSAGE, generate_words(400, 90)))]
    + make_edge_case_rows()[:-1]
)


def write_tables(spark, output_dir, rows):
    labels = [
        (doc_id, 1, int(doc_id >= 100))
        for doc_id, _ in CLEAN_ROWS[:50] + TOXIC_ROWS[:25]
        if rows
    ]
    tables = {
        "documents": documents(
            spark, [(*row, "aa", "site") for row in rows], clashing=False
        ),
        "labels": table(spark, "labels", labels),
        "benchmark": table(spark, "benchmark", [(0, text(ITEM))] * bool(rows)),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(table_path(str(output_dir), name))
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), ROWS)


def test_pipeline_packs_only_clean_deduplicated_text(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TRAINING_TOKENIZER))
    rows_with_ids = {row for row in make_edge_case_rows()[:-1] if row[0] is not None}
    retained_rows = [
        *CLEAN_ROWS,
        (400, text(generate_words(400, 90))),
        *rows_with_ids,
        *(row for row in make_edge_case_rows() if row[0] is None),
    ]
    expected = [
        (doc_id, len(tokenizer.encode(content or "").ids) + 1)
        for doc_id, content in retained_rows
    ]
    pieces_df = corpus_pipeline.run(spark, corpus_dir).selectExpr("inline(pieces)")
    assert collect_sorted_rows(
        pieces_df.where("start = 0").select("doc_id", "doc_tokens")
    ) == sort_rows(expected)


def test_stages_accept_empty_input_and_filters_preserve_schema(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, [])
    empty_df = documents(spark, [])
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, empty_df, data_dir)
        assert result_df.collect() == [] and (
            name == "packing" or result_df.dtypes == empty_df.dtypes
        )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (queries.repeated_passages, "has_repeats:boolean"),
        (queries.document_quality, "score:double,kept:boolean"),
        (queries.benchmark_contamination, "contaminated:boolean"),
        (
            queries.near_duplicate_components,
            "n_shingles:bigint,component_id:bigint,kept:boolean",
        ),
        (queries.stored_token_digests, "start:bigint,n_tokens:bigint,ids_crc32:bigint"),
        (queries.token_counts, "n_bytes:bigint,n_tokens:bigint,over_limit:boolean"),
        (
            queries.quality_rule_verdicts,
            "n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint",
        ),
    ],
)
def test_queries_return_one_row_per_document(spark, corpus_dir, query, columns):
    result_df = query(spark, corpus_dir)
    assert result_df.schema.simpleString().startswith(f"struct<doc_id:bigint,{columns}")
    assert sort_rows(row[:1] for row in result_df.collect()) == sort_rows(
        row[:1] for row in ROWS
    )


@pytest.mark.parametrize(
    ("query", "fold", "n"),
    [(queries.document_languages, 1, 3), (queries.toxicity_scores, 0, 5)],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, corpus_dir, tmp_path, query, fold, n
):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % n == fold

    relabel_by_table = {
        "documents": lambda row: (*row[:2], "zz", *row[3:]),
        "labels": lambda row: (*row[:2], 1 - row[2]),
    }
    for name, relabel in relabel_by_table.items():
        original_rows = collect_sorted_rows(queries.read_table(spark, corpus_dir, name))
        rows = [relabel(row) if is_held_out(row[0]) else row for row in original_rows]
        table(spark, name, rows).write.parquet(table_path(str(tmp_path), name))
    baseline = collect_sorted_rows(query(spark, corpus_dir))
    assert len(baseline) == len(ROWS) and all(
        row[1] == is_held_out(row[0]) for row in baseline
    )
    assert baseline == collect_sorted_rows(query(spark, str(tmp_path)))
