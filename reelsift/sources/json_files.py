"""Readers for JSON Lines and multiline JSON files with strict schema enforcement.

Spark's built-in reader coerces numbers and objects to text in string fields, tolerates some syntax errors, and
ignores trailing content after the first value on a line. This module validates each line's syntax separately and
parses its fields as variants first, so that values of the wrong type become null.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StructField,
    StructType,
    VariantType,
)

from reelsift.functions.text import evaluate_once
from reelsift.functions.vectors import is_finite
from reelsift.operators.joins import broadcast_if_small
from reelsift.operators.numbering import with_running_total
from reelsift.session import materialize_columns

JsonLayout = Literal["lines", "documents"]

JSON_SUFFIXES = (".json", ".jsonl", ".ndjson")
COMPRESSION_SUFFIXES = ("", ".gz", ".bz2", ".zst")

_STRICT_SYNTAX = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMBER = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines file or directory as raw ``(line_no, line)`` rows, numbered from 1 in file name order.

    Raises ``ValueError`` for unsupported file types.
    """
    text_df = spark.read.text(path)
    _require_json_files(text_df)
    return number_lines(text_df.select(F.col("value").alias("line"), file_split()))


def read_json_records(
    spark: SparkSession, path: str, schema: StructType, layout: JsonLayout = "lines"
) -> DataFrame:
    """Read ``(line_no, line)`` rows from JSON Lines or, for the ``documents`` layout, from JSON arrays of objects."""
    if layout == "lines":
        return read_json_lines(spark, path)
    objects = _read_objects(spark, path, schema)
    return number_lines(
        objects.select(F.to_json(F.struct(*schema.names)).alias("line"), file_split())
    )


def file_split() -> Column:
    """Return a struct identifying a row's input split by file path and block offset."""
    return F.struct("_metadata.file_path", "_metadata.file_block_start").alias(
        "file_split"
    )


def number_lines(df: DataFrame) -> DataFrame:
    """Convert ``(line, file_split)`` rows from a file scan to ``(line_no, line)``, numbered from 1 in file name order."""
    monotonic_id = F.monotonically_increasing_id()
    lines = materialize_columns(
        df.withColumns({"split_id": F.xxhash64("file_split"), "serial": monotonic_id})
    )
    # The generated IDs are consecutive within a split, so one offset per split converts them to line numbers.
    splits = lines.groupBy("file_split", "split_id").agg(
        F.count("*").alias("n"), F.max("serial").alias("last_serial")
    )
    cumulative_counts = with_running_total(splits, ["file_split"], "n", "last_line_no")
    offsets = cumulative_counts.select(
        "split_id", (F.col("last_line_no") - F.col("last_serial")).alias("shift")
    )
    lines_with_offsets = lines.join(broadcast_if_small(offsets), "split_id")
    return lines_with_offsets.select(
        (F.col("serial") + F.col("shift")).alias("line_no"), "line"
    )


def read_json_documents(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read one row per object from files that each contain a JSON array of objects. Fails on malformed files.

    These files are table exports, so ``NaN`` and ``Infinity`` values are preserved.
    """
    return _read_objects(spark, path, schema).withColumns(
        {
            field.name: _cast_variant(
                F.col(field.name), field.dataType, keep_non_finite=True
            )
            for field in schema
        }
    )


def decode_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``line`` into the schema's columns and add ``is_object``, true if the line is exactly one JSON object."""
    record = F.col("_record")
    fields = {
        field.name: _cast_variant(record[field.name], field.dataType)
        for field in schema
    }
    # The explode blocks predicate pushdown, so each line is parsed only once regardless of downstream filters.
    parsed_lines = lines.withColumn(
        "_record", F.explode(F.array(_parse_single_object(F.col("line"), schema)))
    )
    return parsed_lines.withColumns({"is_object": record.isNotNull(), **fields}).drop(
        "_record"
    )


def decode_and_materialize(lines: DataFrame, schema: StructType) -> DataFrame:
    """Run ``decode_lines`` and materialize the result for reuse. Only rejected lines keep their raw text."""
    decoded = decode_lines(lines, schema)
    return materialize_columns(
        decoded.withColumn("line", F.when(~F.col("is_object"), F.col("line")))
    )


def accepted_records(decoded: DataFrame) -> DataFrame:
    """Return ``line_no`` and the parsed fields for decoded lines that are valid JSON objects."""
    return decoded.where("is_object").drop("line", "is_object")


def rejected_lines(decoded: DataFrame) -> DataFrame:
    """Return ``(line_no, line)`` for decoded lines that are not valid JSON objects."""
    return decoded.where(~F.col("is_object")).select("line_no", "line")


def parse_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return ``line_no`` and the schema's fields for each line that parses as exactly one JSON object."""
    return accepted_records(decode_lines(lines, schema))


def _read_objects(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (
        spark.read.schema(_to_variant_schema(schema))
        .options(multiLine=True, mode="FAILFAST")
        .json(path)
    )


def _require_json_files(df: DataFrame) -> None:
    suffixes = tuple(
        suffix + compression
        for suffix in JSON_SUFFIXES
        for compression in COMPRESSION_SUFFIXES
    )
    for path in df.inputFiles():
        if not path.lower().endswith(suffixes):
            raise ValueError(
                f"unsupported file type: {path} (expected {', '.join(JSON_SUFFIXES)})"
            )


def _parse_single_object(line: Column, schema: StructType) -> Column:
    """Parse a line's fields as variants, returning null unless it is one well-formed object with no trailing content.

    The line is wrapped in an array, followed by a sentinel element containing the line's hash. The parser only
    reaches the sentinel if the line is complete. Checking the array length catches errors that the parser tolerates.
    """
    sentinel = F.xxhash64(line)
    wrapped = F.concat(
        F.lit("["), line, F.lit(',{"_end":'), sentinel.cast("string"), F.lit("}]")
    )
    parsed = F.from_json(
        wrapped,
        ArrayType(_to_variant_schema(schema).add("_end", LongType())),
        _STRICT_SYNTAX,
    )
    record = evaluate_once(
        parsed,
        lambda values: F.when(F.get(values, 1)["_end"] == sentinel, F.get(values, 0)),
    )
    return F.when(F.json_array_length(wrapped) == 2, record)


def _to_variant_schema(schema: StructType) -> StructType:
    return StructType([StructField(name, VariantType()) for name in schema.names])


def _cast_variant(
    value: Column, data_type: DataType, keep_non_finite: bool = False
) -> Column:
    """Cast a variant to ``data_type``, returning null on a JSON type mismatch. Quoted numbers are accepted."""
    if isinstance(data_type, ArrayType):
        return F.transform(
            value.try_cast("array<variant>"),
            lambda element: _cast_variant(element, data_type.elementType),
        )
    if isinstance(data_type, DoubleType):
        text = value.try_cast("string")
        number = text.try_cast("double")
        return F.when(
            F.when(is_finite(number), text.rlike(_NUMBER)).otherwise(keep_non_finite),
            number,
        )
    return F.when(
        F.schema_of_variant(value) == data_type.simpleString().upper(),
        value.try_cast(data_type),
    )
