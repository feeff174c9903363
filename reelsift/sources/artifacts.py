"""Persistence for fitted transformers and models, using formats that do not execute code on load."""

from __future__ import annotations

import dataclasses
import io
import json
import typing
from typing import Any, Self

import numpy as np
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from reelsift.sources import files
from reelsift.sources.tables import write_table

MANIFEST = "manifest.json"


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    files.write_bytes(spark, path, json.dumps(content, indent=2, default=str).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(files.read_bytes(spark, path))


def read_artifact_type(spark: SparkSession, artifact_dir: str) -> str | None:
    """Return the class name of the artifact in ``artifact_dir``, or None if it is missing or incomplete."""
    manifest_path = f"{artifact_dir}/{MANIFEST}"
    content = (
        files.read_bytes(spark, manifest_path)
        if files.exists(spark, manifest_path)
        else b""
    )
    return json.loads(content)["kind"] if content else None


class Artifact:
    """Mixin that saves and loads a dataclass field by field.

    Arrays are saved as ``.npy`` files, DataFrames as Parquet, and Spark ML models and nested artifacts as subdirectories.
    All other fields go into the manifest, which is populated last so that a partially saved artifact is never loaded.
    """

    def save(self, spark: SparkSession, artifact_dir: str) -> None:
        files.write_bytes(spark, f"{artifact_dir}/{MANIFEST}", b"")
        manifest_fields = {}
        for field in dataclasses.fields(self):
            value = getattr(self, field.name)
            path = f"{artifact_dir}/{field.name}"
            if isinstance(value, np.ndarray):
                buffer = io.BytesIO()
                np.save(buffer, value, allow_pickle=False)
                files.write_bytes(spark, f"{path}.npy", buffer.getvalue())
            elif isinstance(value, DataFrame):
                write_table(value, path)
            elif isinstance(value, Artifact):
                value.save(spark, path)
            elif isinstance(value, MLWritable):
                files.mark_as_output(spark, path)
                value.write().overwrite().save(path)
            else:
                manifest_fields[field.name] = value
        write_json(
            spark,
            f"{artifact_dir}/{MANIFEST}",
            {"kind": type(self).__name__, "fields": manifest_fields},
        )

    @classmethod
    def load(cls, spark: SparkSession, artifact_dir: str) -> Self:
        if read_artifact_type(spark, artifact_dir) != cls.__name__:
            raise ValueError(f"{artifact_dir} holds no saved {cls.__name__}")
        field_values = read_json(spark, f"{artifact_dir}/{MANIFEST}")["fields"]
        field_types = typing.get_type_hints(cls)
        for name in (field.name for field in dataclasses.fields(cls)):
            if name not in field_values:
                field_values[name] = _load_field(
                    spark, f"{artifact_dir}/{name}", field_types[name]
                )
        return cls(**field_values)


def _load_field(spark: SparkSession, path: str, field_type: type) -> Any:
    if field_type is np.ndarray:
        return np.load(
            io.BytesIO(files.read_bytes(spark, f"{path}.npy")), allow_pickle=False
        )
    if field_type is DataFrame:
        return spark.read.parquet(path)
    if issubclass(field_type, Artifact):
        return field_type.load(spark, path)
    return field_type.load(path)
