"""Test the language and toxicity classifiers on held-out texts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelsift.llm.language import LanguageModel
from reelsift.llm.toxicity import ToxicityModel
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    INSULTS,
    SYLLABLES,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_words,
    table,
    text,
)

LANGUAGES = list(SYLLABLES)
LANGUAGE_ROWS = [
    (doc_id, text(generate_words(doc_id, 60, lang)), lang)
    for doc_id, lang in enumerate(LANGUAGES * 15)
]


@pytest.fixture(scope="module")
def language_model(spark):
    return LanguageModel.fit(
        documents(spark, LANGUAGE_ROWS + make_edge_case_rows() + [(None, None, "aa")])
    )


def backoff_scores(word):
    """Return a word's log frequency in each language, backing off to the mean over its longest known n-grams."""

    def extract_features(token, size):
        return (
            [
                f" {token} "[start : start + size]
                for start in range(len(token) + 3 - size)
            ]
            if size
            else [token]
        )

    for size in (0, 4, 3, 2, 1):
        lang_counts = {lang: Counter() for lang in LANGUAGES}
        for _, content, lang in LANGUAGE_ROWS:
            lang_counts[lang].update(
                feature
                for token in content.split()
                for feature in extract_features(token, size)
            )
        if known := [
            feature
            for feature in extract_features(word, size)
            if any(feature in counts for counts in lang_counts.values())
        ]:
            freqs = [
                [counts[feature] / counts.total() or 1e-8 for feature in known]
                for counts in lang_counts.values()
            ]
            return np.log(freqs).mean(axis=1)


def test_scores_back_off_from_words_to_single_characters(language_model):
    known_words = [content.split()[0] for _, content, _ in LANGUAGE_ROWS[:3]]
    texts = [
        known_words[:2],
        known_words,
        ["kakekikota", "schungberkeit"],
        ["ie", "ki"],
        ["ehk"],
        ["xyz"],
    ]
    predictions = language_model.identify(
        pa.array([", ".join(words).upper() for words in texts])
    )
    for words, lang, score in zip(
        texts, predictions["lang_pred"].to_pylist(), predictions["score"]
    ):
        totals = sum(map(backoff_scores, words))
        assert lang == LANGUAGES[totals.argmax()]
        assert score == pytest.approx(
            math.exp(totals.max() - np.logaddexp.reduce(totals)), abs=1e-4
        )


def test_identifies_held_out_texts_and_marks_letterless_texts_undetermined(
    spark, language_model
):
    held_out = [
        (doc_id, text(generate_words(doc_id, 4, LANGUAGES[doc_id % 3])), "misleading")
        for doc_id in range(100, 400)
    ]
    mixed_language_row = (
        7,
        text(generate_words(7, 3000, "aa"), generate_words(7, 20_000, "bb")),
    )
    predictions = language_model.predict(
        documents(spark, [*held_out, mixed_language_row, *make_edge_case_rows()])
    ).collect()
    assert len(predictions) == len(held_out) + 1 + len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        row.lang_pred == LANGUAGES[row.doc_id % 3]
        for row in predictions
        if row.doc_id in range(400)
    )
    undetermined = sort_rows(
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    )
    assert undetermined == [(1000, 0), (1001, 0), (1002, 0), (1005, 0), (None, 0)]


def test_language_model_respects_max_entries_and_round_trips(spark, tmp_path):
    LanguageModel.fit(documents(spark, LANGUAGE_ROWS), max_entries=600).save(
        spark, str(tmp_path)
    )
    model = LanguageModel.load(spark, str(tmp_path))
    predictions = model.identify(
        pa.array([text(generate_words("new", 10, lang)) for lang in LANGUAGES])
    )
    assert (
        100 < len(model.entry_gains) <= 600
        and predictions["lang_pred"].to_pylist() == LANGUAGES
    )


def test_language_ties_are_broken_alphabetically(spark):
    model = LanguageModel.fit(documents(spark, [(1, "same", "zz"), (2, "same", "yy")]))
    assert collect_sorted_rows(model.predict(documents(spark, [(3, "same")]))) == [
        (3, "yy", 0.5)
    ]


def test_language_is_undetermined_without_training_data(spark):
    model = LanguageModel.fit(documents(spark, []))
    assert collect_sorted_rows(model.predict(documents(spark, [(1, "word")]))) == [
        (1, "und", 0.0)
    ]
    assert model.predict(documents(spark, [])).collect() == []


def make_toxicity_row(doc_id, insults=INSULTS):
    """Generate a document's text, which is toxic when ``doc_id`` is a multiple of four."""
    return text(
        generate_words(doc_id, 40 + doc_id % 90),
        [insults[doc_id % 3]] * 3 * (doc_id % 4 == 0),
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    labels = [(doc_id, None, int(doc_id % 4 == 0)) for doc_id in [*range(400), 0, 1]]
    labels += [
        (None, 1, 1),
        (1000, 1, 0),
        (1001, 1, None),
        (1003, 1, 0),
        (1003, 1, 1),
        (1100, 1, 0),
        (77777, 1, 1),
    ]
    docs = documents(
        spark,
        [(doc_id, make_toxicity_row(doc_id)) for doc_id in range(400)]
        + make_edge_case_rows(),
    )
    return ToxicityModel.fit(
        docs, table(spark, "labels", labels), max_rows_per_class=150
    )


def test_classifies_held_out_texts_even_with_unseen_misspellings(toxicity_model):
    doc_ids = np.arange(500, 900)
    for insults in (INSULTS, ["bl0ckheaded", "NUMBSKULLL", "wretchlin"]):
        probabilities = toxicity_model.chances(
            pa.array(
                [make_toxicity_row(doc_id, insults) for doc_id in doc_ids.tolist()]
            )
        )
        assert np.mean((probabilities >= 0.5) == (doc_ids % 4 == 0)) >= 0.98


def test_learns_insult_from_two_labelled_examples(spark):
    def make_text(doc_id, insults):
        return text(generate_words(doc_id, 60), insults * 3)

    rows = [
        (doc_id, make_text(doc_id, INSULTS[doc_id // 2 :][:1])) for doc_id in range(80)
    ]
    labels = table(
        spark, "labels", [(doc_id, 1, int(doc_id < 6)) for doc_id, _ in rows]
    )
    held_out = [make_text(100, [insult]) for insult in INSULTS] + [
        make_text(doc_id, []) for doc_id in range(100, 200)
    ]
    probabilities = ToxicityModel.fit(documents(spark, rows), labels).chances(
        pa.array(held_out)
    )
    assert np.flatnonzero(probabilities >= 0.5).tolist() == [0, 1, 2]


def test_scores_full_text_and_drops_only_toxic_rows(spark, toxicity_model, tmp_path):
    toxicity_model.save(spark, str(tmp_path))
    model = ToxicityModel.load(spark, str(tmp_path))
    docs = documents(
        spark,
        [
            (1, text(generate_words(1, 30_000), INSULTS * 400)),
            *[(None, make_toxicity_row(4))] * 2,
            *make_edge_case_rows(),
        ],
    )
    scores = collect_sorted_rows(model.score(docs))
    assert len(scores) == 3 + len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [doc_id for doc_id, score in scores if score >= 0.5] == [1, None, None]
    assert collect_sorted_rows(model.drop(docs)) == collect_sorted_rows(
        documents(spark, make_edge_case_rows())
    )


@pytest.mark.parametrize("n_harmless", [0, 8])
def test_drops_no_rows_without_toxic_labels(spark, n_harmless):
    rows = [(doc_id, make_toxicity_row(doc_id)) for doc_id in range(n_harmless)]
    model = ToxicityModel.fit(
        documents(spark, rows),
        table(spark, "labels", [(doc_id, 1, 0) for doc_id, _ in rows]),
    )
    assert (
        model.drop(documents(spark, [(1, make_toxicity_row(4)), (2, None)])).count()
        == 2
    )
    assert model.score(documents(spark, [])).collect() == []
