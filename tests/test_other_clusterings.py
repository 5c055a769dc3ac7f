"""Tests for the Gaussian mixture, DBSCAN segments and PCA."""

import numpy as np
import pytest

from tests import brute_force
from tests.compare import sql_to_matrix
from tripmosaic.clustering import pca
from tripmosaic.clustering.components import connected_components
from tripmosaic.columns import FEATURES
from tripmosaic.queries import models, segments_sql
from tripmosaic.sources.small import create_small_df


def assert_matches_dbscan(rows, points: np.ndarray) -> None:
    keys, segments, roles, (radius, *_), (min_trips, *_) = map(
        np.array, zip(*sorted(rows), strict=True)
    )
    components, adjacency = brute_force.dbscan(points, radius, min_trips)
    is_core = components >= 0
    assert (
        roles
        == np.select(
            [is_core, adjacency[:, is_core].any(axis=1)], ["core", "border"], "noise"
        )
    ).all()
    assert ((segments == -1) == (roles == "noise")).all()
    assert (segments[is_core] == keys[components[is_core]]).all()
    nearest_core, _ = brute_force.nearest_centres(
        points[roles == "border"], points[is_core]
    )
    assert (segments[roles == "border"] == segments[is_core][nearest_core]).all()


def test_mixture_converges_to_likelihood_optimum(spark, any_dir, scaled_points):
    _, weights, means, covariances, trips, log_likelihoods = zip(
        *sorted(models.gaussian_mixture_segments(spark, any_dir).collect()), strict=True
    )

    def log_likelihood(params) -> float:
        return np.log(
            brute_force.mixture_densities(scaled_points, *params).sum(axis=1)
        ).mean()

    densities = brute_force.mixture_densities(
        scaled_points, weights, means, covariances
    )
    assert len(weights) == 7 and min(weights) > 0 and sum(weights) == pytest.approx(1)
    assert all(
        (np.transpose(c) == c).all() and np.linalg.eigvalsh(c).min() > 0.0099
        for c in covariances
    )
    np.testing.assert_allclose(
        np.dot(weights, means), scaled_points.mean(axis=0), atol=1e-9
    )
    assert list(trips) == np.bincount(densities.argmax(axis=1), minlength=7).tolist()
    assert log_likelihoods == pytest.approx(
        [log_likelihood((weights, means, covariances))] * 7
    )
    next_params = brute_force.mixture_m_step(
        scaled_points, densities / densities.sum(axis=1, keepdims=True)
    )
    single_gaussian = brute_force.mixture_m_step(
        scaled_points, np.ones((len(scaled_points), 1))
    )
    assert (
        log_likelihood(single_gaussian) < log_likelihoods[0]
        and log_likelihood(next_params) < log_likelihoods[0] + 0.005
    )


def test_mixture_versus_kmeans_cross_tabulates_trip_assignments(
    spark, any_dir, scaled_points
):
    components = sorted(models.gaussian_mixture_segments(spark, any_dir).collect())
    densities = brute_force.mixture_densities(
        scaled_points, *list(zip(*components, strict=True))[1:4]
    )
    max_posterior = densities.max(axis=1) / densities.sum(axis=1)
    centres = models.kmeans_restarts(spark, any_dir).filter("is_best").first().centres
    labels, _ = brute_force.nearest_centres(scaled_points, centres)
    crosstab = models.mixture_versus_kmeans(spark, any_dir).collect()
    assert sum(row.trips for row in crosstab) == len(scaled_points)
    for row in crosstab:
        mask = (labels == row.cluster) & (densities.argmax(axis=1) == row.component)
        assert (row.trips, row.mean_probability) == (
            mask.sum(),
            pytest.approx(max_posterior[mask].mean()),
        )
        assert row.share_pct == pytest.approx(
            100 * mask.sum() / (labels == row.cluster).sum()
        )


def test_density_segments_match_dbscan_on_unrounded_points(
    spark, any_dir, scaled_points
):
    rows = models.density_segments(spark, any_dir).collect()
    assert_matches_dbscan(rows, scaled_points)
    assert np.mean([row.role == "core" for row in rows]) == pytest.approx(0.5, abs=0.1)


@pytest.mark.parametrize("edges_per_chunk", [1, 7, 1000])
def test_connected_components_of_chain_star_and_isolated_node(spark, edges_per_chunk):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(100, n) for n in range(101, 140)]
        + [(200, 200)]
    )
    edges_df = create_small_df(
        spark, edges + [edge[::-1] for edge in edges], "source bigint, target bigint"
    )
    nodes_by_component = {}
    for node, component in sorted(
        connected_components(edges_df, edges_per_chunk).collect()
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert list(nodes_by_component.values()) == [
        list(range(61)),
        list(range(100, 140)),
        [200],
    ]


def test_pca_components_and_projection_match_svd(spark, any_dir, scaled_points):
    centred = scaled_points - scaled_points.mean(axis=0)
    _, singular_values, singular_vectors = np.linalg.svd(centred, full_matrices=False)
    loadings = np.array(
        [row * np.sign(row[abs(row).argmax()]) for row in singular_vectors[:2]]
    )
    components = models.pca_components(spark, any_dir).collect()
    assert len(components) == 14
    for row in components:
        expected = loadings[row.component - 1, FEATURES.index(row.feature)]
        assert row.loading == pytest.approx(expected, abs=1e-8)
        assert row.variance_ratio == pytest.approx(
            singular_values[row.component - 1] ** 2 / (singular_values**2).sum()
        )

    projection = np.array(sorted(models.pca_projection(spark, any_dir).collect()))
    np.testing.assert_allclose(projection[:, 1:], centred @ loadings.T, atol=1e-7)
    labels = sql_to_matrix(any_dir, segments_sql.ASSIGN_CLUSTERS)[1][:, 0].astype(int)
    scatter = sorted(models.pca_scatter_points(spark, any_dir).collect())
    np.testing.assert_allclose(
        scatter, np.c_[projection, labels, np.bincount(labels)[labels]], atol=1e-7
    )


def test_scatter_points_are_sampled_but_report_full_cluster_sizes(spark):
    columns = ("id AS trip_key", "0D AS pc1", "0D AS pc2", "int(id < 1000) AS cluster")
    points = pca.scatter_points(
        spark.range(4_000).selectExpr(*columns), size=300
    ).collect()
    assert len({row.trip_key for row in points}) == 300
    assert {(row.cluster, row.cluster_trips) for row in points} == {
        (0, 3_000),
        (1, 1_000),
    }
