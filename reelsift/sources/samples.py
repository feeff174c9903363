"""Storage for model-ready samples, partitioned by data variant and split."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.sources import files
from reelsift.sources.artifacts import read_json, write_json
from reelsift.sources.schemas import SAMPLES, STORED_SAMPLES
from reelsift.sources.tables import write_table

BASE, SMOTE, SMOTE_PCA = VARIANTS = ("base", "smote", "smote_pca")
TRAIN, TEST = "train", "test"


@dataclass(frozen=True)
class SampleStore:
    """Parquet samples under ``<path>/samples/variant=<variant>/split=<split>``. Reads prune unneeded partitions."""

    spark: SparkSession
    path: str

    def write(self, variant: str, samples: DataFrame) -> None:
        """Overwrite a variant with ``samples``, whose ``split`` column assigns each row to train or test."""
        columns = [
            (
                field.name
                if field.name in samples.columns
                else F.lit(None).cast(field.dataType).alias(field.name)
            )
            for field in STORED_SAMPLES
        ]
        write_table(
            samples.select(*columns), self._folder(variant), partition_by=["split"]
        )

    def variant(self, variant: str) -> DataFrame:
        return self.spark.read.schema(STORED_SAMPLES).parquet(self._folder(variant))

    def train(self, variant: str = BASE) -> DataFrame:
        return (
            self.variant(variant).where(F.col("split") == TRAIN).select(*SAMPLES.names)
        )

    def test(self, variant: str = BASE) -> DataFrame:
        return (
            self.variant(variant).where(F.col("split") == TEST).select(*SAMPLES.names)
        )

    def all_variants(self) -> DataFrame:
        """Return the union of all variants, with an added ``variant`` column."""
        variant_dfs = (
            self.variant(variant).withColumn("variant", F.lit(variant))
            for variant in VARIANTS
        )
        return reduce(DataFrame.unionByName, variant_dfs)

    def write_feature_names(self, names: Sequence[str] | None) -> None:
        write_json(self.spark, self._names_file, names)

    def feature_names(self) -> list[str] | None:
        """Return the names of the features before PCA projection, or ``None`` if unavailable."""
        return (
            read_json(self.spark, self._names_file)
            if files.exists(self.spark, self._names_file)
            else None
        )

    @property
    def _names_file(self) -> str:
        return f"{self.path}/feature_names.json"

    def _folder(self, variant: str) -> str:
        return f"{self.path}/samples/variant={variant}"
