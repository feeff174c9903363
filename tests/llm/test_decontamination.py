import random
import re
from collections import defaultdict

import pytest

from reelsift.llm import decontamination
from reelsift.llm.decontamination import Decontaminator
from tests.helpers import get_query_plan, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    replace_words,
    sort_rows,
    make_edge_case_rows,
    generate_words,
    table,
    text,
)

BENCHMARK_ITEMS = {
    item_id: generate_words(("item", item_id), n_words)
    for item_id, n_words in enumerate([5, 6, 9, 12, 14, 15, 16, 25, 40])
}
# Minimum number of matching words in a window, keyed by benchmark item length.
MIN_OVERLAP_BY_LENGTH = {6: 6, 9: 8, 12: 10, 14: 12, 15: 13}


@pytest.fixture(scope="module")
def benchmark(spark):
    rows = [(item_id, text(words)) for item_id, words in BENCHMARK_ITEMS.items()]
    return table(
        spark,
        "benchmark",
        [
            *rows,
            rows[-1],
            (20, None),
            (21, ""),
            (None, text(generate_words("no id", 20))),
        ],
    )


def overlaps_by_brute_force(words, item_words):
    matches_by_offset = defaultdict(list)
    for doc_pos, word in enumerate(words):
        for item_pos in (
            pos for pos, item_word in enumerate(item_words) if item_word == word
        ):
            matches_by_offset[doc_pos - item_pos].append(doc_pos)
    counts = (
        sum(start <= pos < start + 16 for pos in positions)
        for positions in matches_by_offset.values()
        for start in positions
    )
    return max(counts, default=0) >= MIN_OVERLAP_BY_LENGTH.get(len(item_words), 13)


@pytest.mark.parametrize("filter_words", [decontamination.MAX_FILTER_WORDS, 1])
def test_seed_based_overlap_search_matches_brute_force(
    spark, benchmark, monkeypatch, filter_words
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", filter_words)
    rng, texts = random.Random(4), {}
    for doc_id in range(500):
        item_words = rng.choice(list(BENCHMARK_ITEMS.values()))[
            rng.choice([0, 0, 1, 3, 12]) :
        ]
        mutated_words = replace_words(
            item_words,
            rng.sample(range(len(item_words)), rng.randint(0, len(item_words) // 3)),
        )
        texts[doc_id] = (
            generate_words(doc_id, rng.choice([0, 2, 30]))
            + mutated_words
            + generate_words(-doc_id, rng.choice([0, 30]))
        )
    expected = [
        (i, j)
        for i in texts
        for j in BENCHMARK_ITEMS
        if overlaps_by_brute_force(texts[i], BENCHMARK_ITEMS[j])
    ]
    overlaps_df = Decontaminator().overlaps(
        documents(spark, [(i, text(words)) for i, words in texts.items()]), benchmark
    )
    assert (
        100 < len(expected) < 400
        and collect_sorted_rows(overlaps_df.select("doc_id", "item_id")) == expected
    )


def test_contamination_is_checked_per_row_on_full_text(spark, benchmark):
    contaminated_rows = [
        (
            1,
            text(generate_words(1, 10))
            + ' "'
            + ",\n".join(BENCHMARK_ITEMS[8]).upper()
            + '"!',
        ),
        (2, text(generate_words("long", 60_000), BENCHMARK_ITEMS[7])),
        (3, text(generate_words("no id", 20))),
        *[(None, text(BENCHMARK_ITEMS[7]))] * 2,
        (1000, text(BENCHMARK_ITEMS[7])),
    ]
    docs_df = documents(spark, contaminated_rows + make_edge_case_rows())
    report_rows = Decontaminator().report(docs_df, benchmark).collect()
    assert len(report_rows) == len(contaminated_rows + make_edge_case_rows())
    assert sort_rows(
        (row.doc_id, *row.overlaps[0]) for row in report_rows if row.contaminated
    ) == [
        (1, 8, 10, 50),
        (2, 7, 60_000, 60_025),
        (3, None, 0, 20),
        (1000, 7, 0, 25),
        *[(None, 7, 0, 25)] * 2,
    ]
    assert collect_sorted_rows(
        Decontaminator().drop(docs_df, benchmark)
    ) == collect_sorted_rows(documents(spark, make_edge_case_rows()))


def test_report_does_not_shuffle_text_when_too_large_to_broadcast(
    spark, benchmark, as_if_large, capsys
):
    docs_df = documents(
        spark,
        [
            (1, text(BENCHMARK_ITEMS[8])),
            (1, "clean"),
            (None, text(BENCHMARK_ITEMS[7])),
            (None, None),
        ],
    )
    report_df = Decontaminator().report(docs_df, benchmark)
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput .*", get_query_plan(report_df, capsys)
    )
    assert len(shuffle_inputs) == 2 and not any(
        re.search(r"\b(text|doc)#", columns) for columns in shuffle_inputs
    )
    assert collect_sorted_rows(report_df.select("doc_id", "contaminated")) == [
        (1, False),
        (1, True),
        (None, False),
        (None, True),
    ]


def test_empty_tables_produce_no_overlaps(spark, benchmark):
    assert Decontaminator().report(documents(spark, []), benchmark).collect() == []
    report_df = Decontaminator().report(
        documents(spark, [(1, text(BENCHMARK_ITEMS[8]))]), table(spark, "benchmark", [])
    )
    assert collect_sorted_rows(report_df) == [(1, False, 0, [])]
