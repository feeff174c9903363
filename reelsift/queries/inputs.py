"""Input helpers shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsift.operators.neighbors import DEFAULT_RECALL
from reelsift.operators.scaling import fill_missing, standardize
from reelsift.operators.splits import modulo_split, split_train_test, with_label
from reelsift.plans.variants import prepare_variants
from reelsift.session import scratch_path
from reelsift.sources.samples import BASE, SampleStore
from reelsift.sources.tables import read_table, ensure_parallelism


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table and ensure it has enough partitions for compute-heavy processing."""
    df = read_table(spark, data_dir, table_name)
    return ensure_parallelism(df, key=df.columns[0])


def _labelled_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_label(read_repartitioned(spark, data_dir, "feature_matrix")).select(
        "row_id", "label", "features"
    )


def read_raw_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unscaled feature matrix, filling missing values with 0."""
    return fill_missing(_labelled_matrix(spark, data_dir))


def read_scaled_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feature matrix and standardize it using statistics from all rows."""
    return standardize(_labelled_matrix(spark, data_dir))


def with_split(samples: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Add the ``split`` column shared by all queries: rows with an ID divisible by 5 form the test set."""
    return samples.withColumn("split", modulo_split(id_col))


def train_test_split(
    samples: DataFrame, id_col: str = "row_id"
) -> tuple[DataFrame, DataFrame]:
    return split_train_test(with_split(samples, id_col))


def write_base_variant(samples: DataFrame, job_name: str) -> str:
    """Split the samples, write them as the base variant to a new scratch directory, and return its path."""
    output_dir = scratch_path(samples.sparkSession, job_name)
    SampleStore(samples.sparkSession, output_dir).write(BASE, with_split(samples))
    return output_dir


def write_all_variants(
    spark: SparkSession, data_dir: str, recall: float | None = DEFAULT_RECALL
) -> str:
    """Write all three feature matrix variants to a new scratch directory and return its path."""
    output_dir = scratch_path(spark, "variants")
    prepare_variants(
        with_split(_labelled_matrix(spark, data_dir)),
        output_dir,
        scale_on_all_rows=True,
        recall=recall,
    )
    return output_dir
