"""SparkSession setup and helpers for shared scratch storage, checkpointing and concurrent jobs."""

from __future__ import annotations

import io
import operator
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from importlib import resources
from typing import Any, TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from reelsift.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Set above the feature count so that per-feature sketches do not fall back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}
# Halves the latency of short jobs in iterative training. Also usable on a cluster if its socket paths are short.
LOCAL_SETTINGS = {"spark.python.unix.domain.socket.enabled": "true"}

_setup_lock = threading.RLock()
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset when using ``spark-submit``."""
    defaults = SESSION_SETTINGS | (
        LOCAL_SETTINGS if master and master.startswith("local") else {}
    )
    builder = SparkSession.builder.appName("reelsift").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors can reach"
                )
            shared_dir = tempfile.mkdtemp(prefix="reelsift-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_columns(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, which is much smaller for text-heavy data and allows column pruning."""
    spark = rows.sparkSession
    path = scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``job`` to independent items in a thread pool to keep the cluster utilized."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results in argument order."""
    return map_concurrently(spark, operator.call, jobs)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc not in _contexts_with_package:
            archive_path = scratch_path(spark, "code") + ".zip"
            files.write_bytes(spark, archive_path, _build_package_archive())
            sc.addPyFile(files.qualify_path(spark, archive_path))
            _contexts_with_package.add(sc)


def _build_package_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending_dirs = [(resources.files(__package__), __package__)]
        while pending_dirs:
            directory, prefix = pending_dirs.pop()
            for entry in directory.iterdir():
                if entry.is_dir():
                    pending_dirs.append((entry, f"{prefix}/{entry.name}"))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
    return buffer.getvalue()
