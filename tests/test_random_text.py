"""Fuzz test text, date, JSON and CSV handling against pure Python reference implementations."""

import itertools
import json
import math
import random
from collections import Counter
from datetime import datetime

import pytest
import regex
from pyspark.sql import functions as F

from reelsift.functions.dates import english_date
from reelsift.functions.text import term_counts, text_features
from reelsift.operators.keywords import find_keyword_matches
from reelsift.sources.json_files import parse_records
from reelsift.sources.schemas import REVIEW_FIELDS
from reelsift.sources.tables import create_local_dataframe
from tests.helpers import collect_sorted_rows

TEXT_FRAGMENTS = [
    *"    \t\n\r\x0b\x0c\x1c\x85\xa0\u2028\u200b\u0301.!?,'\"\\_-#1",
    *"aZ\u0130\u03a3\xdf\u212a\xb2\u0663\u6620",
    "\U0001f600",
    "\U0001d400",
    " good",
    " BAD ",
    " not ",
    " very",
    "Action",
    "sci-fi",
]
LEXICON = {
    "good": ("valence", 1.9),
    "bad": ("valence", -2.5),
    "very": ("booster", 0.3),
    "not": ("negator", None),
}


def reference_tokenize(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}_]+|[^ \t\n\r\x0b\x0c]", text)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(3000)
    ]


@pytest.fixture(scope="module")
def reviews(spark, texts):
    return create_local_dataframe(
        spark, enumerate(texts), "review_id bigint, review_text string"
    ).repartition(2)


def test_text_features_and_term_counts_match_reference(reviews, texts):
    def compute_expected(text):
        tokens = reference_tokenize(text)
        sentences = [
            segment
            for segment in regex.split("[.!?]", text)
            if reference_tokenize(segment)
        ]
        terms = Counter(regex.findall(r"[\p{L}\p{N}_]{2,}", text.lower()))
        mean_length = len("".join(tokens)) / len(tokens) if tokens else None
        return len(tokens), mean_length, len(sentences), sorted(terms.items())

    text_col = F.col("review_text")
    actual = collect_sorted_rows(
        reviews.select(
            "review_id", *text_features(text_col).values(), term_counts(text_col)
        )
    )
    assert [row[1:] for row in actual] == list(map(compute_expected, texts))


def test_keyword_search_matches_reference(reviews, texts):
    expected = [
        (
            review_id,
            keyword,
            bool(
                regex.search(
                    rf"(?<![\pL\pM\pN_]){keyword}(?![\pL\pM\pN_])", text.lower()
                )
            ),
        )
        for review_id, text in enumerate(texts)
        for keyword in ("action", "sci-fi")
        if keyword in text.lower()
    ]
    assert (
        collect_sorted_rows(find_keyword_matches(reviews, ["action", "sci-fi"]))
        == expected
    )


def test_malformed_json_parsing_matches_reference(spark, texts):
    rng, lines, expected = random.Random(1), [], []
    for line_no, text in enumerate(texts):
        record = {
            "review_text": rng.choice([text, text, 1.5, [text], {"a": None}]),
            "is_spoiler": rng.random() < 0.5,
        }
        line = json.dumps(record, ensure_ascii=False)
        offset = rng.randrange(len(line) + 1)
        lines.append(
            (
                line_no,
                line[:offset]
                + rng.choice(["", *' ,:"{}[]\\0\t'])
                + line[offset + rng.randrange(2) :],
            )
        )
        try:
            parsed = json.loads(lines[-1][1])
        except ValueError:
            continue
        fields = ((parsed.get("review_text"), str), (parsed.get("is_spoiler"), bool))
        expected.append(
            (
                line_no,
                *(
                    value if isinstance(value, field_type) else None
                    for value, field_type in fields
                ),
            )
        )
    records_df = parse_records(
        create_local_dataframe(spark, lines, "line_no bigint, line string"),
        REVIEW_FIELDS,
    )
    assert (
        collect_sorted_rows(records_df.select("line_no", "review_text", "is_spoiler"))
        == expected
    )


def test_date_parsing_matches_strptime_across_centuries(spark):
    def parse_expected_date(text):
        try:
            return datetime.strptime(text, "%d %B %Y").date()
        except ValueError:
            return None

    days = ["0", "1", "09", "10", "29", "30", "31", "32"]
    months = ["February", "april", "OCTOBER"]
    date_strings = list(
        map(
            " ".join,
            itertools.product(
                days, months, ["0000", "0001", "1582", "1900", "2000", "9999"]
            ),
        )
    )
    dates_df = create_local_dataframe(spark, zip(date_strings), "text string").select(
        "text", english_date(F.col("text"))
    )
    assert dict(dates_df.collect()) == {
        text: parse_expected_date(text) for text in date_strings
    }
