"""Explicit schemas. Skipping schema inference saves a pass over the data and keeps types stable between runs."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from ``base``, overriding the types of existing ``columns`` and appending new ones."""
    types = {field.name: field.dataType for field in base or []} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _prepend_key(key: str, base: StructType) -> StructType:
    return StructType([StructField(key, LongType()), *base])


REVIEW_FIELDS = _build_schema(
    review_date=StringType(),
    movie_id=StringType(),
    user_id=StringType(),
    is_spoiler=BooleanType(),
    review_text=StringType(),
    rating=DoubleType(),
    review_summary=StringType(),
)
REVIEWS = _prepend_key("review_id", _build_schema(REVIEW_FIELDS, rating=IntegerType()))
CLEAN_REVIEWS = _build_schema(
    line_no=LongType(),
    review_date=DateType(),
    movie_id=StringType(),
    user_code=LongType(),
    is_spoiler=BooleanType(),
    review_text=StringType(),
    rating=DoubleType(),
    review_summary=StringType(),
)

MOVIES = _build_schema(
    movie_id=StringType(),
    plot_summary=StringType(),
    duration=StringType(),
    genre=ArrayType(StringType()),
    rating=DoubleType(),
    release_date=StringType(),
    plot_synopsis=StringType(),
)
CLEAN_MOVIES = _prepend_key("line_no", _build_schema(MOVIES, release_date=DateType()))

LINES = _build_schema(line_no=LongType(), line=StringType())
SENTIMENT_LEXICON = _build_schema(
    entry_no=LongType(), word=StringType(), kind=StringType(), weight=DoubleType()
)
FEATURE_MATRIX = _build_schema(
    row_id=LongType(), is_spoiler=BooleanType(), features=ArrayType(DoubleType())
)
MODEL_SCORES = _build_schema(
    model=StringType(),
    sample_id=LongType(),
    is_spoiler=BooleanType(),
    logit=DoubleType(),
    micros=LongType(),
)
MODEL_FILES = _build_schema(file_path=StringType(), size_bytes=LongType())

# Training input for all classifiers. Stored samples also record the lineage of synthetic rows.
SAMPLES = _build_schema(
    row_id=LongType(), label=IntegerType(), features=ArrayType(DoubleType())
)
STORED_SAMPLES = _build_schema(
    SAMPLES, synthetic_no=LongType(), parent_id=LongType(), split=StringType()
)

_REPORT_METRIC_TYPES = {
    "precision": DoubleType(),
    "recall": DoubleType(),
    "f1": DoubleType(),
    "support": LongType(),
}
EVALUATION_REPORT = _build_schema(
    model=StringType(),
    **{
        f"{name}_{label}": data_type
        for label in (0, 1)
        for name, data_type in _REPORT_METRIC_TYPES.items()
    },
    accuracy=DoubleType(),
    **{
        f"{avg}_{name}": data_type
        for avg in ("macro", "weighted")
        for name, data_type in _REPORT_METRIC_TYPES.items()
    },
    eval_time=DoubleType(),
)

TABLES = {
    "reviews": REVIEWS,
    "movies": MOVIES,
    "review_lines": LINES,
    "movie_lines": LINES,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "feature_matrix": FEATURE_MATRIX,
    "model_scores": MODEL_SCORES,
    "model_files": MODEL_FILES,
}
