"""Unsupervised learning: k-means segmentation and principal component analysis (PCA)."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.models.scaling import Standardizer
from riskframe.operators.correlation import correlation_matrix
from riskframe.operators.splits import SEED
from riskframe.runtime.execution import cached, in_parallel
from riskframe.runtime.workspace import create_local_df


@dataclass(frozen=True)
class Segmentation:
    """A k-means segmentation of standardised columns. ``model`` is ``None`` if all points are identical."""

    scale: Standardizer
    model: KMeansModel | None

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], k: int) -> "Segmentation":
        """Cluster all rows into ``k`` segments, or fewer only if there are fewer distinct points."""
        scaler = Standardizer.fit(df, columns)
        if not scaler.has_spread:
            return cls(scaler, None)
        with cached(
            _with_scaled_features(df, scaler).select("features")
        ) as features_df:
            return cls(scaler, _fit_kmeans(features_df, k))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``segment``, each row's zero-based cluster index."""
        if self.model is None:
            return df.withColumn("segment", F.lit(0))
        return self.model.transform(_with_scaled_features(df, self.scale)).drop(
            "features"
        )

    def with_distance(
        self, assigned_df: DataFrame, centroids_df: DataFrame
    ) -> DataFrame:
        """Add each row's standardised ``distance`` to its segment's centroid. ``centroids_df`` is in original units."""
        columns = list(self.scale.means)
        lookup_df = F.broadcast(
            centroids_df.select("segment", F.struct(*columns).alias("centre"))
        )
        distance = self.scale.distance_to([F.col("centre")[name] for name in columns])
        return (
            assigned_df.join(lookup_df, "segment")
            .withColumn("distance", distance)
            .drop("centre")
        )


def compare_segment_counts(
    df: DataFrame, columns: Sequence[str], k_values: Sequence[int]
) -> DataFrame:
    """Fit k-means for each of ``k_values`` and recommend the highest ``silhouette``; ties go to the first.

    The silhouette uses squared distances, so it takes two passes over the data and no pairwise comparisons.
    It is null if all points are identical. ``within_squares`` and ``smallest_segment`` are additional diagnostics.
    """
    scaler = Standardizer.fit(df, columns)

    def evaluate_k(
        features_df: DataFrame, k: int
    ) -> tuple[int, float | None, float, int]:
        if not scaler.has_spread:
            return k, None, 0.0, features_df.count()
        model = _fit_kmeans(features_df, k)
        silhouette = ClusteringEvaluator(predictionCol="segment").evaluate(
            model.transform(features_df)
        )
        return (
            k,
            silhouette,
            model.summary.trainingCost,
            min(filter(None, model.summary.clusterSizes)),
        )

    with cached(_with_scaled_features(df, scaler).select("features")) as features_df:
        results = in_parallel(
            df.sparkSession, [partial(evaluate_k, features_df, k) for k in k_values]
        )
    best_result = max(
        results, key=lambda result: -np.inf if result[1] is None else result[1]
    )
    return create_local_df(
        df.sparkSession,
        [(*result, result is best_result) for result in results],
        "n_segments int, silhouette double, within_squares double, smallest_segment bigint, is_recommended boolean",
    )


def component_loadings(
    df: DataFrame, columns: Sequence[str], n_components: int
) -> DataFrame:
    """Compute the leading principal components of the columns' correlation matrix in a single pass.

    Returns one row per ``component`` (one-based) and ``input_name``, with its ``loading`` and the component's
    explained variance ratio, ``explained_share``. Each component's largest-magnitude loading is positive.
    Constant columns contribute no variance.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.nan_to_num(correlation_matrix(df, columns))
    )
    total_variance = eigenvalues.sum()
    rows = []
    for component, index in enumerate(np.argsort(-eigenvalues)[:n_components], start=1):
        loadings = eigenvectors[:, index]
        # Round so that the first of any tied loadings determines the sign, regardless of floating-point noise.
        loadings = loadings * np.sign(loadings[np.abs(loadings).round(12).argmax()])
        variance_ratio = (
            max(eigenvalues[index], 0.0) / total_variance if total_variance else None
        )
        rows += [
            (component, name, loading, variance_ratio)
            for name, loading in zip(columns, loadings)
        ]
    schema = "component int, input_name string, loading double, explained_share double"
    return create_local_df(df.sparkSession, rows, schema)


def _with_scaled_features(df: DataFrame, scaler: Standardizer) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array(*scaler.standardized())))


def _fit_kmeans(features_df: DataFrame, k: int) -> KMeansModel:
    # Converges once no centroid moves by more than 0.02 standard deviations.
    return KMeans(k=k, predictionCol="segment", maxIter=30, tol=0.02, seed=SEED).fit(
        features_df
    )
