"""Cluster sums computed for many models in one pass over a block match the per-model results."""

import numpy as np
import pytest

from tests.samples import make_blobs
from tripmosaic.clustering import geometry


@pytest.mark.parametrize("offset", [0, 300])
def test_batched_cluster_sums_are_exact_with_ties_and_large_offsets(offset):
    models = [
        offset + make_blobs(k, seed=seed)
        for k in (1, 2, 7, 10, 300)
        for seed in range(6)
    ]
    midpoints = [
        model[0] + weight * (model[-1] - model[0])
        for model in models
        for weight in (0.5, 0.5 + 1e-8)
    ]
    block = np.vstack([offset + make_blobs(2_000), midpoints]).T
    models.append(np.repeat(models[8], 2, axis=0))
    terms = np.column_stack([np.ones(block.shape[1]), block.T, (block**2).sum(axis=0)])
    for centres, sums in zip(models, geometry.cluster_sums(block, models), strict=True):
        labels = geometry.squared_distances(block, centres).argmin(axis=0)
        expected = [
            terms[labels == cluster].sum(axis=0) for cluster in range(len(centres))
        ]
        np.testing.assert_allclose(sums, expected, rtol=1e-12, atol=1e-9)


def test_only_points_near_cluster_boundaries_use_double_precision(monkeypatch):
    original_membership = geometry.membership
    point_counts = []

    def membership_spy(points, centres):
        point_counts.append(points.shape[1])
        return original_membership(points, centres)

    monkeypatch.setattr(geometry, "membership", membership_spy)
    block = make_blobs(5_000).T
    geometry.cluster_sums(block, np.split(block.T[:140], 20))
    assert sum(point_counts) < 500


def test_single_point_at_its_centre_has_zero_inertia():
    for point in make_blobs(50)[:, None]:
        (sums,) = geometry.cluster_sums(point.T, [point])
        assert geometry.ClusterSums(point, sums).inertias.tolist() == [0]


def test_block_within_one_cluster_skips_per_point_assignment(monkeypatch):
    monkeypatch.delattr(geometry, "membership")
    monkeypatch.delattr(geometry, "nearest_centres")
    block = np.random.default_rng(0).random((7, 5_000))
    models = [
        np.roll(5.0 * np.arange(4), shift)[:, None].repeat(7, axis=1)
        for shift in range(4)
    ]
    sizes = [sums[:, 0] for sums in geometry.cluster_sums(block, models)]
    assert (np.array(sizes) == 5_000 * np.eye(4)).all()


def test_constant_feature_sums_are_derived_from_counts(monkeypatch):
    original_sums_by_cell = geometry._sums_by_cell
    term_counts = []

    def sums_by_cell_spy(terms, clusters, k):
        term_counts.append(len(terms))
        return original_sums_by_cell(terms, clusters, k)

    monkeypatch.setattr(geometry, "_sums_by_cell", sums_by_cell_spy)
    block = make_blobs(3_000).T
    models = [make_blobs(7, seed=seed) for seed in range(6)]
    block[3:6] = [[0], [1], [-0.3]]
    terms = np.column_stack([np.ones(3_000), block.T, (block**2).sum(axis=0)])
    for centres, sums in zip(models, geometry.cluster_sums(block, models), strict=True):
        labels = geometry.squared_distances(block, centres).argmin(axis=0)
        np.testing.assert_allclose(
            sums, np.eye(7)[labels].T @ terms, rtol=1e-12, atol=1e-9
        )
    assert term_counts == [6]
