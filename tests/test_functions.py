"""Test column expressions against hand-computed expected values."""

from datetime import date, datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelsift.functions import dates, draws, text


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(column_fn, values, value_type="string"):
        df = spark.createDataFrame(
            [(value,) for value in values], f"value {value_type}"
        )
        return dict(
            zip(
                values,
                (row[0] for row in df.select(column_fn(F.col("value"))).collect()),
            )
        )

    return evaluate_expression


ENGLISH_DATES = {
    "7 March 2011": date(2011, 3, 7),
    "07 MARCH 2011": date(2011, 3, 7),
    "29 february 2012": date(2012, 2, 29),
    **dict.fromkeys(
        [
            "29 February 2011",
            "7 Mar 2011",
            "7 March 11",
            " 7 March 2011",
            "7 March 2011\n",
            "",
            None,
        ]
    ),
}


@pytest.mark.parametrize("zone", ["Pacific/Kiritimati", "America/Los_Angeles"])
def test_english_date_parsing_is_strict_in_any_time_zone(evaluate, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    expected = ENGLISH_DATES | {"2014-05-09": None}
    assert evaluate(dates.english_date, expected) == expected


def test_mixed_format_date_parsing(evaluate):
    expected = ENGLISH_DATES | {
        "1992-06-05": date(1992, 6, 5),
        "1993-03": date(1993, 3, 1),
        "1994": date(1994, 1, 1),
    }
    expected |= dict.fromkeys(
        ["1993-13", "1992-6-5", "1992-06-05T10", "94", "1994 ", "0000"]
    )
    assert evaluate(dates.mixed_date, expected) == expected


def test_time_features_from_timestamp(evaluate):
    sunday = datetime(2024, 3, 31, 2, 30, 5)
    actual = evaluate(
        lambda timestamp: F.struct(*dates.time_features(timestamp).values()),
        [sunday],
        "timestamp_ntz",
    )
    assert actual == {sunday: (6, "02:30:05")}


def test_text_features(evaluate):
    expected = {
        "don't": (3, 5 / 3, 1),
        "Good... very good": (6, 2.5, 2),
        "?!": (2, 1.0, 0),
        "\U0001f600\u00a0": (2, 1.0, 1),
        " \t\n": (0, None, 0),
        None: (0, None, 0),
    }
    assert (
        evaluate(lambda value: F.struct(*text.text_features(value).values()), expected)
        == expected
    )


def test_text_features_with_custom_tokenizer(evaluate):
    @F.pandas_udf("array<string>")
    def split_on_whitespace(texts: pd.Series) -> pd.Series:
        return texts.str.split()

    expected = {"don't stop. Go": (3, 4.0, 2)}
    assert (
        evaluate(
            lambda value: F.struct(
                *text.text_features(value, split_on_whitespace).values()
            ),
            expected,
        )
        == expected
    )


def test_term_counts(evaluate):
    expected = {
        "To be or NOT to be, a café_1": [
            ("be", 2),
            ("café_1", 1),
            ("not", 1),
            ("or", 1),
            ("to", 2),
        ],
        "so so so": [("so", 3)],
        "a ?": [],
        None: [],
    }
    assert evaluate(text.term_counts, expected) == expected


def test_text_digest_distinguishes_null_empty_and_near_duplicates(evaluate):
    texts = [None, "", " ", "café", "cafe\u0301", "Café"]
    assert len(set(map(bytes, evaluate(text.text_digest, texts).values()))) == len(
        texts
    )


def test_random_values_are_uniform_and_uncorrelated_across_salts(spark):
    first = draws.random_uniform("id", "first")
    second = draws.random_uniform("id", "second")
    summary_df = spark.range(20_000).agg(
        F.min(first), F.max(first), F.avg(first), F.corr(first, second)
    )
    minimum, maximum, mean, correlation = summary_df.first()
    assert 0 <= minimum < 0.001 and 0.999 < maximum < 1
    assert mean == pytest.approx(0.5, abs=0.01) and abs(correlation) < 0.03
