import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelsift.llm import passages, recurrences
from reelsift.llm.alignment import SourceIndex
from reelsift.llm.corpus import text_key
from reelsift.llm.passages import PassageDeduplicator
from reelsift.llm.screening import CandidateRegion, SourceFilter
from reelsift.llm.words import Words, hash_shingles
from tests.llm.corpora import (
    documents,
    replace_words,
    sort_rows,
    make_edge_case_rows,
    generate_words,
    build_shingle_set,
    split_words,
    text,
)

SHARED_PASSAGE = generate_words("shared", 120)


def wrap_with_filler(seed, words):
    return text(
        generate_words(("before", seed), 70), words, generate_words(("after", seed), 70)
    )


def find_exact_duplicate_positions(rows):
    """Map each document ID to the word positions covered by 50-word windows that also occur in a lower-ID document."""
    first_seen, duplicate_positions = {}, {}
    for doc_id, content in sorted(rows):
        words, duplicate_positions[doc_id] = split_words(content), set()
        for start in range(len(words) - 49):
            if first_seen.setdefault(tuple(words[start : start + 50]), doc_id) < doc_id:
                duplicate_positions[doc_id].update(range(start, start + 50))
    return duplicate_positions


@pytest.fixture(scope="module")
def report(spark):
    rows = [
        (1, wrap_with_filler(1, SHARED_PASSAGE)),
        (2, wrap_with_filler(2, SHARED_PASSAGE).upper().replace(" ", "\n")),
        (3, wrap_with_filler(3, replace_words(SHARED_PASSAGE, [35, 80]))),
        (4, wrap_with_filler(4, SHARED_PASSAGE[10:60])),
        (5, wrap_with_filler(5, SHARED_PASSAGE[10:59])),
        (6, wrap_with_filler(6, replace_words(SHARED_PASSAGE, range(0, 120, 8)))),
        (7, wrap_with_filler(1, SHARED_PASSAGE)),
        (8, text(SHARED_PASSAGE[:60], generate_words("news", 30), SHARED_PASSAGE[60:])),
        (9, text(generate_words("refrain", 60) * 2)),
        (2000, wrap_with_filler(10, generate_words("long", 60_000)[-70:])),
        *make_edge_case_rows(),
    ]
    return rows, PassageDeduplicator().report(documents(spark, rows)).collect()


def test_finds_duplicate_passages_with_exact_spans(report):
    _, report_rows = report
    spans = {
        row.doc_id: [passage[:3] for passage in row.passages]
        for row in report_rows
        if row.passages
    }
    assert spans == {
        2: [(70, 190, 1)],
        3: [(70, 190, 1)],
        4: [(70, 120, 1)],
        7: [(0, 260, 1)],
        8: [(0, 60, 1), (90, 150, 1)],
        2000: [(70, 140, 1014)],
    }
    assert [row.passages[0].similarity for row in report_rows if row.doc_id == 3] == [
        pytest.approx(106 / 126)
    ]


def test_removes_only_duplicate_passages(report):
    rows, report_rows = report
    modified = {row.doc_id: row for row in report_rows if row.n_removed_words}
    assert (modified[3].text, modified[3].n_words, modified[3].n_removed_words) == (
        wrap_with_filler(3, []),
        260,
        120,
    )
    assert (modified[7].text, modified[8].text) == (
        "",
        text(generate_words("news", 30)) + " ",
    )
    unchanged = sort_rows(
        (row.doc_id, row.text) for row in report_rows if row.doc_id not in modified
    )
    assert unchanged == sort_rows(row for row in rows if row[0] not in modified)


def test_finds_all_exact_duplicates_in_texts_built_from_common_lines(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(passages, "WORDS_PER_TASK", 300)
    rng = random.Random(3)
    lines = [generate_words(("line", i), 14 + i) for i in range(7)]
    rows = [
        (doc_id, wrap_with_filler(doc_id, line)) for doc_id, line in enumerate(lines)
    ]
    rows += [(doc_id, text(*rng.choices(lines, k=9))) for doc_id in range(10, 70)]
    rows += [
        (doc_id, wrap_with_filler(doc_id, SHARED_PASSAGE)) for doc_id in range(70, 110)
    ]
    texts = dict(rows)
    expected = find_exact_duplicate_positions(rows)
    assert sum(map(bool, expected.values())) > 70

    for passage in PassageDeduplicator().find(documents(spark, rows)).collect():
        shingles = build_shingle_set(
            split_words(texts[passage.doc_id])[passage.start : passage.stop], 5
        )
        assert passage.stop - passage.start >= 50 and passage.source_id < passage.doc_id
        assert (
            len(shingles & build_shingle_set(split_words(texts[passage.source_id]), 5))
            / len(shingles)
            >= passage.similarity
            >= 0.8
        )
        expected[passage.doc_id] -= set(range(passage.start, passage.stop))
    assert not any(expected.values())


def jaccard(left, right):
    left = build_shingle_set(left, 5)
    right = build_shingle_set(right, 5)
    return len(left & right) / len(left | right)


def test_earlier_variants_do_not_mask_near_duplicates(spark):
    variants = []
    for seed in range(200):
        original = generate_words(("template", seed), 60)
        variants += [
            replace_words(original, [15, 45], "aa"),
            original,
            replace_words(original, [30]),
        ]
    expected = {
        (doc_id, 70, 130, source_id)
        for doc_id, words in enumerate(variants)
        for source_id in range(doc_id - doc_id % 3, doc_id)
        if jaccard(words, variants[source_id]) >= 0.8
    }
    filler = [
        replace_words([""] * 70, range(70), f"doc{doc_id}x")
        for doc_id in range(len(variants))
    ]
    rows = [
        (doc_id, text(filler[doc_id], words, filler[doc_id]))
        for doc_id, words in enumerate(variants)
    ]
    actual = (
        PassageDeduplicator()
        .find(documents(spark, rows))
        .select("doc_id", "start", "stop", "source_id")
        .collect()
    )
    assert len(actual) == len(expected) == 200 and set(map(tuple, actual)) == expected


def test_finds_source_whose_shingles_occur_in_many_earlier_documents(
    spark, as_if_large
):
    original = SHARED_PASSAGE[:60]
    variants = [
        replace_words(original, [10 + i % 3 * 5, 40 + i % 3 * 5], f"v{i}x")
        for i in range(3)
    ] * 40
    rows = [
        (doc_id, text(words))
        for doc_id, words in enumerate(
            [*variants, original, replace_words(original, [30])]
        )
    ]
    actual = (
        PassageDeduplicator()
        .find(documents(spark, rows))
        .where("doc_id = 121")
        .collect()
    )
    assert [(row.start, row.stop, row.source_id) for row in actual] == [(0, 60, 120)]


def test_matches_passage_across_inserted_phrase_and_preserves_phrase(spark):
    phrase = generate_words("phrase", 7)
    originals = [generate_words(("original", seed), 90) for seed in range(5)]
    copies = [
        originals[0][:45] + phrase + originals[0][45:],
        originals[1][:70] + phrase + originals[1][70:],
        originals[2][:41] + originals[2][48:],
        originals[3][:45] + generate_words("paragraph", 30) + originals[3][45:],
        originals[4][:30] + phrase + originals[4][37:] + SHARED_PASSAGE,
    ]
    originals[4] += SHARED_PASSAGE
    rows = [
        (doc_id, wrap_with_filler(doc_id, words))
        for doc_id, words in enumerate(originals + copies)
    ]
    modified = {
        row.doc_id: row
        for row in PassageDeduplicator().report(documents(spark, rows)).collect()
        if row.passages
    }
    expected = {
        5: wrap_with_filler(5, phrase),
        6: wrap_with_filler(6, phrase),
        7: wrap_with_filler(7, []),
        9: wrap_with_filler(9, phrase),
    }
    assert {doc_id: row.text for doc_id, row in modified.items()} == expected
    assert list(map(tuple, modified[5].passages)) == [
        (70, 115, 0, 82 / 97),
        (122, 167, 0, 82 / 97),
    ]


def test_remove_preserves_schema_and_drops_fully_duplicated_documents(spark):
    docs_df = documents(
        spark,
        [
            (1, text(SHARED_PASSAGE)),
            (2, text(SHARED_PASSAGE)),
            (3, text(["né"], SHARED_PASSAGE)),
            (4, ""),
            (None, None),
        ],
    )
    deduplicated_df = PassageDeduplicator().remove(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    actual = sort_rows(
        deduplicated_df.select("doc_id", "text", "n_chars", "passages").collect()
    )
    assert actual[1:] == [
        (3, "né ", 3, "extra"),
        (4, "", 0, "extra"),
        (None, None, 0, "extra"),
    ]


def test_empty_table_has_no_passages(spark):
    assert PassageDeduplicator().report(documents(spark, [])).collect() == []


def test_comparisons_are_not_quadratic_in_documents_sharing_common_lines(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = PassageDeduplicator._verified

    def verify_spy(self, excerpts_df, involved_df):
        pair_counts.append(excerpts_df.count())
        return original_verify(self, excerpts_df, involved_df)

    def make_unique_words(doc_id, section, n_words):
        return replace_words([""] * n_words, range(n_words), f"doc{doc_id}{section}x")

    monkeypatch.setattr(PassageDeduplicator, "_verified", verify_spy)
    rows = [
        (
            n,
            text(
                make_unique_words(n, "a", 20),
                SHARED_PASSAGE[:60],
                make_unique_words(n, "b", 10),
                SHARED_PASSAGE[100:],
                make_unique_words(n, "c", 20),
            ),
        )
        for n in range(150)
    ]
    passages_df = (
        PassageDeduplicator()
        .find(documents(spark, rows))
        .groupBy("doc_id", "start", "stop")
        .min("source_id")
    )
    assert sorted(map(tuple, passages_df.collect())) == [
        (doc_id, 20, 80, 0) for doc_id in range(1, 150)
    ]
    assert sum(pair_counts) < 10 * 150


def test_recurring_keys_are_reported_once_per_block(spark, monkeypatch):
    monkeypatch.setattr(recurrences, "KEYS_PER_BUCKET", 100)
    rows = [
        (doc_id, f"all own{doc_id} pair{doc_id // 2} twice{doc_id} twice{doc_id}")
        for doc_id in range(400)
    ]
    texts_df = recurrences.assign_blocks(
        documents(spark, rows).select("doc_id", "text", text_key()), 1
    )

    def extract_word_keys(batch):
        word_hashes = Words.split(batch["text"]).hashes()
        return word_hashes.values, word_hashes.row_numbers(), True

    recurring_keys_df = recurrences.find_recurring_keys(
        recurrences.cluster_by_block(texts_df), extract_word_keys, 2000
    )
    actual = recurring_keys_df.select(
        "block", F.inline(F.arrays_zip("key", "first_id", "n_holders"))
    ).collect()
    assert {row[2:] for row in actual} == {
        (0, 400),
        *((doc_id, 2) for doc_id in range(0, 400, 2)),
    }
    assert len(set(actual)) == len(actual)
    assert (
        sum(row.n_holders == 400 for row in actual)
        == texts_df.select("block").distinct().count()
    )


def test_variants_just_below_similarity_threshold_skip_pairwise_verification(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = PassageDeduplicator._verified

    def verify_spy(self, excerpts_df, involved_df):
        pair_counts.append(excerpts_df.count())
        return original_verify(self, excerpts_df, involved_df)

    monkeypatch.setattr(PassageDeduplicator, "_verified", verify_spy)
    monkeypatch.setattr(passages, "WORDS_PER_TILE", 2000, raising=False)
    monkeypatch.setattr(passages, "SOURCES_PER_TILE", 40, raising=False)
    variants = [
        replace_words(SHARED_PASSAGE[:60], [12 + i % 12, 34 + i // 12], f"v{i}x")
        for i in range(144)
    ]
    rows = list(
        enumerate(
            map(
                text,
                [
                    *variants,
                    SHARED_PASSAGE[:60],
                    replace_words(SHARED_PASSAGE[:60], [30]),
                ],
            )
        )
    )
    actual = (
        PassageDeduplicator()
        .find(documents(spark, rows))
        .select("doc_id", "start", "stop", "source_id")
        .collect()
    )
    assert list(map(tuple, actual)) == [(145, 0, 60, 144)]
    assert sum(pair_counts) < 20 * len(rows)


def screen_and_verify_sources(words, sources, removed_spans):
    """Return the indices of sources that pass screening, and of those with a verified match outside ``removed_spans``."""
    doc_shingles, source_shingles = (
        hash_shingles(Words.split(pa.array(map(text, word_lists))).hashes(), 5)
        for word_lists in ([words], sources)
    )
    positions = np.arange(len(doc_shingles[0]))
    region = CandidateRegion(doc_shingles[0], positions, positions, 46, 5, 0.8)
    verified = set()
    region.cut(removed_spans)
    for source_idx, shingles in enumerate(source_shingles):
        for spans, _ in SourceIndex(shingles, shingles).similar_stretches(
            doc_shingles[0], 46, 0.8
        ):
            if region.has_left([(start, stop + 4) for start, stop in spans]):
                verified.add(source_idx)
    return (
        set(
            SourceFilter(source_shingles, [region]).promising(
                region, np.ones(len(sources), bool)
            )
        ),
        verified,
    )


def test_source_filter_has_no_false_negatives():
    rng = random.Random(5)
    n_candidates = 0
    n_verified = 0

    def mutate_words(words):
        words = list(words)
        for _ in range(rng.randrange(6)):
            pos, size, copy_start = (
                rng.randrange(len(words)),
                rng.choice([1, 1, 1, 2, 9]),
                rng.randrange(len(words)),
            )
            new_words = [f"new{rng.random()}" for _ in range(size)]
            repeats = [words[copy_start : copy_start + 12], [words[pos]] * 20]
            words[pos : pos + rng.choice([0, size])] = rng.choice(
                [new_words, new_words, new_words, [], *repeats]
            )
        return words

    for seed in range(300):
        original, start = mutate_words(
            generate_words(("screened", seed), 110)
        ), rng.randrange(80)
        removed_spans = [(start, start + rng.choice([0, 50, 100]))]
        candidates, verified = screen_and_verify_sources(
            mutate_words(original),
            [mutate_words(original) for _ in range(30)],
            removed_spans,
        )
        assert verified <= candidates
        n_candidates = n_candidates + len(candidates)
        n_verified = n_verified + len(verified)
    assert 1000 < n_verified <= n_candidates < 1.5 * n_verified
