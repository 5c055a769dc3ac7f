"""Principal component analysis (PCA) for plotting the clusters in two dimensions.

Spark aggregates the trips into a covariance matrix in one pass; only that small matrix is
decomposed. Unlike MLlib's PCA, the projection is centred and the component signs are deterministic.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmosaic.columns import FEATURES
from tripmosaic.functions.expressions import double
from tripmosaic.operators.correlation import compute_pairwise_correlations
from tripmosaic.operators.sampling import SEED, exact_sample
from tripmosaic.sources.small import collect_bounded_rows, create_small_df

SCATTER_POINTS = 50_000


@dataclass(frozen=True, eq=False)
class PrincipalComponents:
    """A fitted PCA. ``loadings`` has one row per component; ``variance_ratios`` are None if total variance is 0."""

    features: tuple[str, ...]
    means: list[float]
    loadings: np.ndarray
    variance_ratios: list[float | None]

    @classmethod
    def fit(
        cls,
        scaled_df: DataFrame,
        features: Sequence[str] = FEATURES,
        num_components: int = 2,
    ) -> Self:
        """Fit the components, each signed so that its largest-magnitude loading (the first, if tied) is positive."""
        pair_stats = {
            (row.a, row.b): row
            for row in compute_pairwise_correlations(scaled_df, features).collect()
        }
        covariance = [
            [pair_stats[a, b].covariance or 0.0 for b in features] for a in features
        ]
        variances, eigenvectors = np.linalg.eigh(covariance)
        loadings = eigenvectors.T[::-1][:num_components]
        max_loading_idx = np.abs(loadings).round(12).argmax(axis=1, keepdims=True)
        total_var = np.trace(covariance)
        return cls(
            tuple(features),
            [pair_stats[name, name].mean_a or 0.0 for name in features],
            loadings * np.sign(np.take_along_axis(loadings, max_loading_idx, axis=1)),
            [
                max(variance, 0) / total_var if total_var else None
                for variance in variances[::-1][:num_components]
            ],
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (number, feature, loading, self.variance_ratios[number - 1])
            for number, component in enumerate(self.loadings, 1)
            for feature, loading in zip(self.features, component, strict=True)
        ]
        schema = "component int, feature string, loading double, variance_ratio double"
        return create_small_df(spark, rows, schema)

    def project(self, scaled_df: DataFrame) -> DataFrame:
        """Add the projected coordinates as columns ``pc1``, ``pc2`` and so on."""
        projection_exprs = (
            " + ".join(
                f"({feature} - {double(mean)}) * {double(loading)}"
                for feature, mean, loading in zip(
                    self.features, self.means, component, strict=True
                )
            )
            + f" AS pc{number}"
            for number, component in enumerate(self.loadings, 1)
        )
        return scaled_df.selectExpr("*", *projection_exprs)


def scatter_points(
    projected_df: DataFrame, size: int = SCATTER_POINTS, seed: int = SEED
) -> DataFrame:
    """Return a reproducible sample of projected, labelled trips, with cluster sizes from the full dataset."""
    cluster_sizes = collect_bounded_rows(
        projected_df.groupBy("cluster").count(), "A list of clusters"
    )
    sizes_df = create_small_df(
        projected_df.sparkSession, cluster_sizes, "cluster int, cluster_trips bigint"
    )
    points_df = projected_df.select("trip_key", "pc1", "pc2", "cluster")
    sample_df = exact_sample(
        points_df, size, seed, rows=sum(trip_count for _, trip_count in cluster_sizes)
    )
    return sample_df.join(F.broadcast(sizes_df), "cluster", "left").select(
        *points_df.columns, "cluster_trips"
    )
