"""A fitted segmentation, stored as a table so that later users can be placed in it."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import ml

_SCHEMA = (
    "features array<string>, means array<double>, stds array<double>, "
    "mean_vector array<double>, components array<array<double>>, centres array<array<double>>"
)


@dataclass(frozen=True)
class SegmentModel:
    """Mean vector and components, scaling and centres of one segmentation."""

    components: ml.Components
    scaling: ml.Scaling
    centres: list[list[float]]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a table of one row; its size depends on the vectors' length only."""
        names = list(self.scaling.means)
        row = (
            names,
            [self.scaling.means[c] for c in names],
            [self.scaling.stds[c] for c in names],
            self.components.mean.tolist(),
            self.components.vectors.T.tolist(),
            self.centres,
        )
        spark.createDataFrame([row], _SCHEMA).write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> SegmentModel:
        row = spark.read.schema(_SCHEMA).parquet(path).first()
        vectors = np.array(row["components"], dtype=float).reshape(len(row["components"]), -1).T
        components = ml.Components(np.array(row["mean_vector"]), vectors, [None] * vectors.shape[1], vectors.shape[1])
        scaling = ml.Scaling(dict(zip(row["features"], row["means"])), dict(zip(row["features"], row["stds"])))
        return SegmentModel(components, scaling, [list(c) for c in row["centres"]])

    def place(self, users: DataFrame) -> DataFrame:
        """``user_id`` and ``cluster``, the segment with the nearest centre; nothing is refitted."""
        scored = users.select("*", *self.components.scores())
        points = [self.scaling.z(c) for c in self.scaling.means]
        return scored.select("user_id", ml.nearest(points, self.centres).alias("cluster"))
