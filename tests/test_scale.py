"""Scalability tests: data skew, bounded result sizes, fault recovery, and query plans."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelsift.operators import blocks, joins
from reelsift.operators.blocks import RowBlocks, partition_count
from reelsift.operators.numbering import first_rows, with_row_index, with_running_total
from reelsift.queries import cleaning, exploration, sampling, text
from reelsift.sources.tables import ensure_parallelism
from tests.helpers import get_query_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed table and its lookup: a third of the keys are 7, a sixth are null, and some are unmatched."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 6 != 1, F.col("id") % 1000)
    return spark.range(12_000).select("id", key.alias("key")), spark.range(
        900
    ).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(skewed, as_if_large, how):
    df, lookup_df = skewed
    assert collect_sorted_rows(
        joins.lookup_join(df, lookup_df, ["key"], "id", how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_keys_across_partitions(
    skewed, as_if_large, configure, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    configure("spark.sql.shuffle.partitions", "32")
    joined_df = joins.lookup_join(*skewed, ["key"], "id", "left")
    rows_per_partition = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(rows_per_partition) < 2.5 * 12_000 / 32


@pytest.mark.parametrize(
    "payload",
    [
        "repeat('é', 5000)",
        "array_repeat(1.0D, 1250)",
        "array_repeat(repeat('x', 100), 100)",
    ],
)
def test_broadcast_threshold_uses_uncompressed_size(spark, monkeypatch, payload):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 100_000)
    assert joins.fits_broadcast(
        spark.range(8).selectExpr("id", f"{payload} AS payload")
    )
    assert not joins.fits_broadcast(
        spark.range(11).selectExpr("id", f"{payload} AS payload")
    )


def test_row_index_and_running_total_continue_across_partitions(spark, as_if_large):
    df = spark.range(1000).repartition(5)
    assert collect_sorted_rows(with_row_index(df, [F.desc("id")], "position")) == [
        (n, 999 - n) for n in range(1000)
    ]
    assert collect_sorted_rows(with_running_total(df, ["id"], "id", "sum")) == [
        (n, n * (n + 1) // 2) for n in range(1000)
    ]


def test_top_n_rows_limits_each_partition_before_shuffle(spark):
    top_df = first_rows(
        spark.range(10_000, numPartitions=7), [F.col("id") % 100, F.desc("id")], 150
    )
    assert [row.id for row in top_df.collect()] == sorted(
        range(10_000), key=lambda n: (n % 100, -n)
    )[:150]
    assert re.search(
        r"Exchange.*\n.*Filter.*< 150.*\n.*Sort",
        top_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_partition_size_stays_bounded_as_row_count_grows():
    row_counts = [10**exponent for exponent in range(13)]
    partition_counts = list(map(partition_count, row_counts))
    assert partition_counts == sorted(partition_counts) and partition_counts[0] > 1
    assert (
        max(np.divide(row_counts, partition_counts))
        <= blocks.MAX_BLOCKS_PER_PARTITION * blocks.BLOCK_ROWS
    )


def pack_ids(df):
    return RowBlocks.pack(df, "id", lambda table: table["id"].to_pylist(), df.count())


def test_blocks_depend_only_on_ids_and_survive_cache_eviction(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 16)
    with pack_ids(spark.range(1000)) as row_blocks:
        expected = row_blocks.sum(lambda block: [block])
        row_blocks.rdd.unpersist(blocking=True)
        assert row_blocks.sum(lambda block: [block]) == expected
    assert (
        sorted(sum(expected, [])) == list(range(1000)) and max(map(len, expected)) == 16
    )

    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    with pack_ids(spark.range(999, -1, -1).repartition(3)) as row_blocks:
        assert (
            row_blocks.sum(
                lambda block: [block], result_bytes=blocks.MAX_COLLECT_BYTES // 2
            )
            == expected
        )
    assert not row_blocks.rdd.is_cached


def test_ensure_parallelism_is_noop_with_enough_partitions(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert ensure_parallelism(df, "id") is df


@pytest.mark.parametrize(
    ("query", "columns", "n_shuffles"),
    [
        (text.review_text_measures, ["review_id", "review_text"], 0),
        (text.spoiler_keyword_flags, ["review_id", "review_text"], 0),
        (text.genre_keyword_hits, ["review_id", "review_text"], 0),
        (text.review_tfidf_weights, ["review_id", "review_text"], 0),
        (text.review_sentiment, ["review_id", "review_text"], 0),
        (text.top_vocabulary, ["review_text"], 2),
        (sampling.random_holdout_split, ["row_id", "is_spoiler"], 0),
        (sampling.stratified_folds, ["row_id", "is_spoiler"], 0),
        (exploration.movie_rating_stats, ["movie_id", "rating"], 2),
        (exploration.dataset_profile, ["movie_id", "user_id", "is_spoiler"], 2),
    ],
)
def test_queries_prune_columns_and_avoid_python_udfs(
    spark, small_dir, configure, capsys, query, columns, n_shuffles
):
    configure("spark.sql.files.maxPartitionBytes", "1024")
    plan = get_query_plan(query(spark, small_dir), capsys)
    assert (
        re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])
        == columns
    )
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == n_shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_text_deduplication_uses_partial_aggregation(spark, small_dir, capsys):
    plan = get_query_plan(cleaning.dedupe_review_texts(spark, small_dir), capsys)
    assert "partial_min_by" in plan and "Window" not in plan
