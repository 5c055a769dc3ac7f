"""Tests for the E-step when several mixtures share one precomputed matrix of feature products."""

import numpy as np

from tests import brute_force
from tests.samples import make_blobs
from tripmosaic.clustering import mixture


def test_em_step_with_shared_products_matches_reference():
    points = make_blobs(2_000)
    terms = mixture.products(points.T)
    for k in (2, 5):
        labels, _ = brute_force.nearest_centres(points, points[:k])
        initial_params = [
            np.array(param)
            for param in brute_force.mixture_m_step(points, np.eye(k)[labels])
        ]
        e_step = mixture.Mixture(*initial_params).expect(points.T, terms)
        densities = brute_force.mixture_densities(points, *initial_params)
        assert (
            e_step.points_won.tolist() == np.bincount(densities.argmax(axis=1)).tolist()
        )
        np.testing.assert_allclose(
            e_step.log_likelihood, np.log(densities.sum(axis=1)).mean(), rtol=1e-11
        )
        updated = mixture.Mixture.from_moments(e_step.moments)
        reference = brute_force.mixture_m_step(
            points, densities / densities.sum(axis=1, keepdims=True)
        )
        for actual, expected in zip(
            (updated.weights, updated.means, updated.covariances),
            reference,
            strict=True,
        ):
            np.testing.assert_allclose(actual, expected, atol=1e-10)
