"""Test that models scored in one batch compute the distances to a shared anchor only once."""

import numpy as np

from tests.samples import make_blobs
from tripmosaic.clustering import silhouette
from tripmosaic.clustering.blocks import Sample
from tripmosaic.clustering.geometry import ClusterSums, cluster_sums


def test_batch_scoring_reuses_distances_and_matches_individual_scores(monkeypatch):
    points = make_blobs(5_000).T
    rng = np.random.default_rng(99)
    models = [
        ClusterSums(points.T[:k], *cluster_sums(points, [points.T[:k]]))
        for k in range(2, 11)
    ]
    draws = rng.random(5_000)
    block = points[:, :1] + rng.normal(0, 0.05, (7, 200))
    probabilities = [
        silhouette._anchor_probabilities(points, model, 400, 40) for model in models
    ]
    samples = [
        [Sample(points[:, draws < row], row[draws < row]) for row in rows]
        for rows in probabilities
    ]
    compute_ratios = silhouette._mean_over_root_mean_square
    distance_counts = []

    def compute_ratios_spy(block, anchors, weights, middle=None):
        distance_counts[-1] += block.shape[1] * np.count_nonzero(weights.any(axis=0))
        return compute_ratios(block, anchors, weights, middle)

    def score_models(indices):
        distance_counts.append(0)
        selected_models = [models[index] for index in indices]
        anchors = silhouette._Anchors.of(
            [sample for index in indices for sample in samples[index]], selected_models
        )
        return np.concatenate(
            silhouette._euclidean_sums(block, selected_models, anchors)
        )

    monkeypatch.setattr(silhouette, "_mean_over_root_mean_square", compute_ratios_spy)
    batch_scores = score_models(range(9))
    individual_scores = [score_models([index]) for index in range(9)]
    np.testing.assert_allclose(
        batch_scores / 200, np.concatenate(individual_scores) / 200, atol=1e-6
    )
    assert distance_counts[0] < sum(distance_counts[1:]) / 2
