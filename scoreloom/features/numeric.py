"""Feature steps over multiple numeric columns: standardisation, truncated SVD and k-means clustering."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.features.steps import Step
from scoreloom.functions import sql, values
from scoreloom.operators.batches import sum_over_batches
from scoreloom.operators.moments import compute_column_moments

_EPSILON = 1e-12


@dataclass(frozen=True)
class Standardisation(Step):
    """Replaces each column with its z-score. Missing values and constant columns become 0."""

    columns: Sequence[str]
    means: Sequence[float]
    scales: Sequence[float]

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> "Standardisation":
        moments = compute_column_moments(train_df, [*map(values.reading, columns)])
        return cls(
            columns,
            [stats.mean for stats in moments],
            [stats.inverse_stddev for stats in moments],
        )

    def apply(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: F.expr(
                    f"coalesce(({values.reading(name)} - {sql.double(mean)}) * {sql.double(scale)}, 0D)"
                )
                for name, mean, scale in zip(self.columns, self.means, self.scales)
            }
        )


@dataclass(frozen=True)
class SingularVectors(Step):
    """Projects columns with no missing values onto their top right singular vectors, as ``svd_1``, ``svd_2``, etc."""

    columns: Sequence[str]
    vectors: Sequence[Sequence[float]]

    @classmethod
    def fit(
        cls, train_df: DataFrame, columns: Sequence[str], count: int = 3
    ) -> "SingularVectors":
        """Fit from the Gram matrix in one pass. Signs are chosen so each vector's first non-zero entry is positive."""
        num_columns = len(columns)
        gram = sum_over_batches(
            train_df.select(*map(sql.column, columns)),
            lambda x: (x.T @ x).ravel(),
            num_columns * num_columns,
        )
        top_vectors = np.linalg.eigh(
            gram.reshape(num_columns, num_columns)
        ).eigenvectors.T[::-1][:count]
        return cls(
            columns,
            [
                (vector * np.sign(vector[abs(vector) > _EPSILON][0])).tolist()
                for vector in top_vectors
            ],
        )

    def apply(self, df: DataFrame) -> DataFrame:
        projections = (
            sql.total(
                [
                    f"{sql.double(weight)} * {sql.quote(name)}"
                    for name, weight in zip(self.columns, vector)
                ]
            )
            for vector in self.vectors
        )
        return df.selectExpr(
            "*",
            *(
                f"{projection} AS svd_{index}"
                for index, projection in enumerate(projections, 1)
            ),
        )


@dataclass(frozen=True)
class Clusters(Step):
    """Adds ``dist_<k>``, the Euclidean distance to each k-means centroid, and ``cluster_id``, the nearest centroid.

    Ties resolve to the lowest cluster index.
    """

    columns: Sequence[str]
    centroids: Sequence[Sequence[float]]

    @classmethod
    def fit(
        cls, train_df: DataFrame, columns: Sequence[str], count: int = 5, seed: int = 1
    ) -> "Clusters":
        """Fit k-means centroids. The columns must not contain missing values.

        If there are fewer distinct points than clusters, the last centroid is repeated.
        """
        features_df = train_df.select(
            array_to_vector(F.array(*map(sql.column, columns))).alias("features")
        )
        if features_df.isEmpty():
            return cls(columns, [[0.0] * len(columns)] * count)
        centroids = (
            KMeans(k=count, seed=seed, maxIter=100, tol=0.01)
            .fit(features_df)
            .clusterCenters()
        )
        return cls(
            columns,
            [
                centroids[min(index, len(centroids) - 1)].tolist()
                for index in range(count)
            ],
        )

    def apply(self, df: DataFrame) -> DataFrame:
        distances = {}
        for index, centroid in enumerate(self.centroids):
            deltas = [
                f"({sql.quote(name)} - {sql.double(value)})"
                for name, value in zip(self.columns, centroid)
            ]
            squared_distance = sql.total([f"{delta} * {delta}" for delta in deltas])
            distances[f"dist_{index}"] = F.expr(
                sql.split_codegen_methods(f"sqrt({squared_distance})")
            )
        distance_array = F.array(*distances)
        nearest_cluster = (
            F.array_position(distance_array, F.array_min(distance_array)) - 1
        ).cast("int")
        return df.withColumns(distances).withColumn("cluster_id", nearest_cluster)
