"""Directory listing and small-file I/O through the Hadoop FileSystem API."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# The Py4J gateway decodes byte by byte, so larger files are faster to read with a Spark job.
_MAX_GATEWAY_BYTES = 512 * 1024


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def mark_as_output(spark: SparkSession, path: str) -> None:
    """Write a hidden marker file next to ``path`` to identify it as an output that later runs may overwrite.

    Raises ``FileExistsError`` if ``path`` exists without a marker, for example if it is the job's own input.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    marker_path = f"{fs.makeQualified(hadoop_path).getParent().toString()}/.{hadoop_path.getName()}.output"
    if not exists(spark, marker_path):
        if fs.exists(hadoop_path):
            raise FileExistsError(
                f"{path} exists and is not the output of an earlier run"
            )
        write_bytes(spark, marker_path, b"")


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.getFileStatus(hadoop_path).getLen() > _MAX_GATEWAY_BYTES:
        return bytes(spark.read.format("binaryFile").load(path).first().content)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a single file, creating parent directories as needed."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
