"""Training data preparation queries: scaling, splits, class weights, PCA, nearest neighbors and oversampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.models.search import TUNING_PERCENT
from reelsift.models.voting import N_VOTERS
from reelsift.operators import splits
from reelsift.operators.neighbors import DEFAULT_RECALL, nearest_neighbors
from reelsift.operators.oversampling import (
    N_NEIGHBORS,
    minority_label,
    synthetic_samples,
    with_synthetic_rows,
)
from reelsift.operators.pca import Projection
from reelsift.operators.scaling import Scaler
from reelsift.queries.inputs import (
    read_raw_samples,
    read_scaled_samples,
    write_all_variants,
    train_test_split,
    with_split,
)
from reelsift.session import scratch_path
from reelsift.sources.samples import SampleStore
from reelsift.sources.tables import read_table, write_table


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.with_label(read_table(spark, data_dir, "feature_matrix")).select(
        "row_id", "label"
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each feature to zero mean and unit population standard deviation."""
    return read_scaled_samples(spark, data_dir)


def apply_saved_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scaler on the training set, save and reload it, and apply it to the test set."""
    (train, test), scaler_dir = train_test_split(
        read_raw_samples(spark, data_dir)
    ), scratch_path(spark, "scaler")
    Scaler.fit(train).save(spark, scaler_dir)
    return Scaler.load(spark, scaler_dir).transform(test)


def random_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign each row to train or test, holding out exactly 20%."""
    return splits.with_exact_split(_read_labels(spark, data_dir), "row_id")


def stable_split_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a hash-based split that stays stable as reviews are added, and return its class counts."""
    reviews = read_table(spark, data_dir, "reviews").withColumn(
        "split", splits.hash_split("review_id")
    )
    saved_reviews = write_table(
        reviews, scratch_path(spark, "split-reviews"), partition_by=["split"]
    )
    return splits.class_counts_by_split(splits.filter_labelled(saved_reviews))


def stratified_tuning_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the rows selected for a 10% stratified random sample."""
    order = splits.StratifiedOrder.of(_read_labels(spark, data_dir))
    is_selected = order.is_selected(order.n_rows * TUNING_PERCENT // 100)
    return order.rows.select("row_id", "label", is_selected.alias("selected"))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row to one of three shuffled, stratified folds."""
    return splits.StratifiedOrder.of(_read_labels(spark, data_dir)).folds()


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each labelled review so that both classes have the same total weight."""
    labels = splits.filter_labelled(read_table(spark, data_dir, "reviews")).select(
        "review_id", "label"
    )
    return splits.with_balanced_weights(labels)


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training variance explained by each principal component, flagging those needed to retain 95%."""
    train, _ = train_test_split(read_scaled_samples(spark, data_dir))
    return Projection.fit(train).explained_variance(spark)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all rows onto the saved principal components that retain 95% of the training variance."""
    samples = read_scaled_samples(spark, data_dir)
    projection_dir = scratch_path(spark, "projection")
    Projection.fit(train_test_split(samples)[0]).save(spark, projection_dir)
    projected = Projection.load(spark, projection_dir).transform(with_split(samples))
    return projected.select(
        "row_id", "split", "label", F.col("features").alias("components")
    )


def minority_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the four exact nearest neighbors of each minority-class row within that class."""
    is_minority = F.col("label") == minority_label(
        splits.count_by_class(_read_labels(spark, data_dir))
    )
    return nearest_neighbors(
        read_scaled_samples(spark, data_dir).where(is_minority), N_NEIGHBORS
    )


def approx_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbors for each row, with about 90% recall."""
    return nearest_neighbors(
        read_scaled_samples(spark, data_dir), N_VOTERS, recall=DEFAULT_RECALL
    )


def _oversample(spark: SparkSession, data_dir: str, recall: float | None) -> DataFrame:
    train, _ = train_test_split(read_scaled_samples(spark, data_dir))
    synthetic = synthetic_samples(train, recall=recall)
    balanced = write_table(
        with_synthetic_rows(train, synthetic), scratch_path(spark, "balanced")
    )
    return balanced.where(F.col("synthetic_no").isNotNull()).select(*synthetic.columns)


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a training set balanced by SMOTE with exact nearest neighbors, and return its synthetic rows."""
    return _oversample(spark, data_dir, recall=None)


def approx_smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``smote_oversample``, but use approximate neighbors for a minority class too large for exact search."""
    return _oversample(spark, data_dir, DEFAULT_RECALL)


def prepare_training_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the base, SMOTE and SMOTE + PCA variants and return all their samples."""
    return (
        SampleStore(spark, write_all_variants(spark, data_dir, recall=None))
        .all_variants()
        .select(
            "variant",
            F.col("synthetic_no").isNotNull().alias("synthetic"),
            F.coalesce("synthetic_no", "row_id").alias("sample_no"),
            "split",
            "label",
            "parent_id",
            "features",
        )
    )
