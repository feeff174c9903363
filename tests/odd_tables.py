"""Small tables of edge-case rows. All reviews, movies and malformed lines are synthetic test data."""

import json
import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reelsift.sources.schemas import MOVIES, REVIEW_FIELDS, TABLES
from reelsift.sources.tables import table_path

LONG_TEXT = (
    "The harbour scenes go on and on. " * 1500
    + "Only now the killer dies, not very good Comedy"
)

TEXTS = [
    None,
    "",
    " ",
    " \t\r\n",
    "?!",
    "NA",
    "null",
    "#1",
    '"',
    '""',
    "\\",
    "ends in a backslash\\",
    "a",
    "Great film.",
    "great film.",
    "Great film. ",
    "Good... very good",
    "don't",
    "\u00a0",
    'She said "no, never", then\\n left\ttwice',
    "first line\r\nsecond line\nthird\rfourth",
    "lone\rreturn",
    "café ACTION!",
    "cafe\u0301 reaction",
    "\U0001f600 sci-fi \U0001d400\U0001d401 drama_queen",
    "映画 は 最高 фильм",
    "The PLOT TWIST: Studies show",
    "plot  twist",
    "not not very barely good, bad",
    "never ! ! ! good",
    "meh good",
    "The keeper of the harbour hides a secret.",
    LONG_TEXT,
]
DATES = [
    "7 March 2011",
    "07 MARCH 2011",
    "29 February 2012",
    "29 February 2011",
    "31 December 2011",
    "1 january 2013",
    "2014-05-09",
    "7 March 2011 ",
    "7 March 2011\n",
    "7 Mar 2011",
    "",
    None,
    "0 May 2012",
]
MOVIE_IDS = ["m1", "m2", "m1", "m3", "m1", "m4", "M1", "m1", "", "m1 ", None]
USER_IDS = ["u9", "u10", "u9", "U9", "", None, "\uffee", "\U0001f600", "u9"]
RATINGS = [7, 1, None, 10, 0, 11, 7]
LABELS = [True, False, False, None, False]


def _get_cyclic_value(values, index):
    return values[index % len(values)]


def _make_review(index, text):
    fields = (DATES, MOVIE_IDS, USER_IDS, LABELS, [text], RATINGS, TEXTS[::-1])
    return tuple(_get_cyclic_value(values, index) for values in fields)


# Each text appears twice, and one repeated value fills a third of the table to simulate skew.
_REVIEWS = [
    _make_review(index, text)
    for index, text in enumerate(TEXTS[::-1] + TEXTS + ["Great film."] * len(TEXTS))
]

_MOVIES = [
    ("m1", TEXTS[-2], "2h 30min", ["Action", "Drama"], 7.5, "1992-06-05", LONG_TEXT),
    ("m2", None, "2h", ["Drama", None, "Drama", "drama"], math.nan, "1993-03", None),
    ("m3", "", "1h 5min x", [], None, "1994", ""),
    (
        "m4",
        'A "great" film,\r\nin a café',
        None,
        None,
        7.5,
        "10 FEBRUARY 2006",
        "great great film",
    ),
    ("m5", "Nobody reviewed this.", "99999999999h 1min", [None], 1.0, "1993-13", "\\"),
    ("", "Great film.", " 1h 5min", ["It's", ""], 9.9, "1994 ", "NA"),
    (
        "m6",
        "Great film.",
        "35791394h 8min",
        ["Drama", "Action"],
        2.25,
        "2001-02-30",
        " ",
    ),
]


def _lines(field_names, records):
    return [
        json.dumps(dict(zip(field_names, record)), ensure_ascii=index % 2 == 0)
        for index, record in enumerate(records)
    ]


_INVALID_JSON_RECORDS = [
    None,
    "",
    "null",
    "[]",
    "7",
    '"text"',
    '{"movie_id": "m1", "rev',
    '{"a": 1} {"a": 2}',
    '[{"a": 1}]',
]

_REVIEW_LINES = [
    '{"review_text": "quoted", "rating": "8", "is_spoiler": "maybe", "extra": {"deep": [1]}, "movie_id": "m1"}',
    '{"rating": "n/a", "review_text": "mistyped", "user_id": 5, "movie_id": ["m1"], "is_spoiler": 1}',
    *_lines(REVIEW_FIELDS.names, _REVIEWS[3:]),
    *_INVALID_JSON_RECORDS,
    ' {"review_text": 5, "rating": 7.5} ',
    "{}",
    '{"review_text": "quoted", "rating": "9"}',
]
_MOVIE_LINES = [
    *_lines(MOVIES.names, _MOVIES[2:]),
    *_INVALID_JSON_RECORDS,
    '{"movie_id": "m1", "rating": "6.5", "genre": "Drama", "duration": 95}',
    '{"movie_id": "new", "genre": ["Drama", null]}',
    '{"movie_id": "new", "plot_summary": "corrected"}',
    '{"movie_id": null, "plot_summary": "no id"}',
]


def _make_feature_matrix():
    """Build 60 rows that include null, NaN, infinite and constant features; a third share one vector across both labels."""
    rng = np.random.default_rng(1)
    labels = np.arange(60) % 4 == 1
    features = (
        rng.normal(size=(60, 149)) * np.geomspace(0.01, 1000, 149) + labels[:, None]
    )
    features[::3], features[:, 5] = features[0], 0.1
    vectors = features.tolist()
    vectors[1][:4] = [None, math.nan, math.inf, -math.inf]
    return [
        (7 * index - 21, bool(label), vector)
        for index, (label, vector) in enumerate(zip(labels, vectors))
    ]


def _make_model_scores():
    logits = [2.0, -1.0, 0.0, 800.0, -800.0, None, math.nan, 0.3, -0.2, 1.1, -3.0]
    models = [
        "base_tree",
        "smote_tree",
        "smote_pca_tree",
        "smote_alone",
        "Base_tree",
        "other",
        "",
    ]
    scores = [
        (
            model,
            sample_id,
            _get_cyclic_value(LABELS, sample_id),
            _get_cyclic_value(logits, sample_id * step),
            _get_cyclic_value([5, None, 11], sample_id),
        )
        for step, model in enumerate(models, start=1)
        for sample_id in range(25)
    ]
    duplicate_model_scores = [("base_twin", *score[1:]) for score in scores[:25]]
    single_class_scores = [
        ("base_no", 1, False, -1.0, None),
        ("base_shy", 1, True, -1.0, 2),
        ("base_void", 1, None, 1.0, 1),
    ]
    return scores + duplicate_model_scores + single_class_scores + scores[::4]


ROWS = {
    "reviews": [(3 * index - 4, *review) for index, review in enumerate(_REVIEWS)][
        ::-1
    ],
    "movies": _MOVIES,
    "review_lines": [(2 * index + 1, line) for index, line in enumerate(_REVIEW_LINES)],
    "movie_lines": [(2 * index + 1, line) for index, line in enumerate(_MOVIE_LINES)],
    "sentiment_lexicon": [
        (1, "good", "valence", 1.0),
        (9, "good", "valence", 1.9),
        (2, "bad", "valence", -2.5),
        (3, "very", "booster", 0.3),
        (4, "barely", "booster", -0.2),
        (5, "not", "negator", None),
        (6, "never", "negator", None),
        (7, "Great", "valence", 3.0),
        (8, "meh", "valence", None),
        (10, None, "valence", 1.0),
        (11, "film", None, 1.0),
        (12, "\U0001f600", "valence", 2.0),
    ],
    "feature_matrix": _make_feature_matrix(),
    "model_scores": _make_model_scores(),
    "model_files": [
        (path, size)
        for size, path in enumerate(
            [
                "models/v1/base/a_model.pkl",
                "models/v2/smote_pca/b_tuned_model.pkl",
                "models//smote/_model.pkl",
                "models/v1/base/a_model.pkl_model.pkl",
                "models/v1/Base/a_model.pkl",
                "models/v1/base/x/a_model.pkl",
                "models/v1/base/a_model.pkl\n",
                "models/v1/base/a_modelxpkl",
                "/models/v1/base/a_model.pkl",
                "",
            ]
        )
    ],
}


def write_tables(output_dir, tables):
    for name, rows in tables.items():
        records = [dict(zip(TABLES[name].names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(TABLES[name])),
            table_path(output_dir, name),
        )
    return str(output_dir)
