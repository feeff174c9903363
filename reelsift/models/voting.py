"""K-nearest neighbors classification by majority vote."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.models.base import Classifier
from reelsift.models.training_set import TrainingSet
from reelsift.operators.joins import lookup_join
from reelsift.operators.neighbors import nearest_neighbors
from reelsift.sources.schemas import SAMPLES

N_VOTERS = 5


@dataclass(frozen=True)
class NeighborVote(Classifier):
    """Stores the training data and scores rows by ``spoiler_votes``. Set ``recall`` to use approximate search."""

    voters: DataFrame
    k: int
    recall: float | None

    def transform(self, rows: DataFrame) -> DataFrame:
        neighbors = nearest_neighbors(rows, self.k, self.voters, self.recall)
        labels = self.voters.select(F.col("row_id").alias("neighbor_id"), "label")
        labeled_neighbors = lookup_join(neighbors, labels, ["neighbor_id"], "row_id")
        votes = labeled_neighbors.groupBy("row_id").agg(
            F.sum("label").cast("int").alias("spoiler_votes"),
            (F.avg("label") > 0.5).cast("int").alias("prediction"),
        )
        return rows.join(votes, "row_id", "left").fillna(
            0, ["spoiler_votes", "prediction"]
        )


def fit_nearest_neighbors(
    train: TrainingSet, k: int = N_VOTERS, recall: float | None = None
) -> NeighborVote:
    return NeighborVote(train.rows.select(*SAMPLES.names), k, recall)
