from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from reelsift import session
from tests.helpers import collect_sorted_rows


def make_stub_session(master, settings):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings), checkpoint_dirs


def test_scratch_path_uses_configured_checkpoint_dir():
    spark, checkpoint_dirs = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert session.scratch_path(spark, "job").startswith("hdfs:///shared/job-")
    assert checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(make_stub_session("yarn", {})[0])


def test_local_session_creates_shared_dir():
    assert Path(session.get_shared_dir(make_stub_session("local[2]", {})[0])).is_dir()


@pytest.mark.parametrize(
    "materialize", [session.materialize, session.materialize_columns]
)
def test_materialize_computes_once_and_writes_to_shared_dir(spark, materialize):
    df = materialize(
        spark.range(10).withColumn("moment", F.current_timestamp().cast("double"))
    )
    assert collect_sorted_rows(df.where("id < 5")) == collect_sorted_rows(df)[:5]
    shared_dir = urlparse(session.get_shared_dir(spark)).path
    assert all(
        shared_dir in path
        for path in [spark.sparkContext.getCheckpointDir(), *df.inputFiles()]
    )


def test_concurrent_jobs_preserve_result_order_and_propagate_errors(spark):
    assert session.map_concurrently(
        spark, lambda size: spark.range(size).count(), [30, 10, 20]
    ) == [30, 10, 20]
    with pytest.raises(ZeroDivisionError):
        session.run_in_parallel(spark, lambda: 1, lambda: 1 / 0)
