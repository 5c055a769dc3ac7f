"""Test that candidate initial centres are sampled from all points without computing every distance."""

import numpy as np
import pytest

from tests.samples import make_blobs
from tripmosaic.clustering import seeding
from tripmosaic.clustering.geometry import squared_distances


@pytest.mark.parametrize("pool_size", [0, 1, 41])
def test_pruned_sampling_matches_exhaustive_weighted_sampling(pool_size):
    block = np.vstack([make_blobs(5_000), 90 + make_blobs(2)]).T
    hash_multiplier = 0x1E3779B97F4A7C15
    draws = np.random.default_rng(1).random(5_002)
    pool = block.T[:pool_size]
    (keys,) = seeding._sampling_keys(
        block, draws, [pool], [hash_multiplier], winners=20
    )
    uniforms = (
        (draws * 2**53).astype(np.uint64) * np.uint64(hash_multiplier) >> 11
    ) / 2**53
    weights = squared_distances(block, pool).min(axis=0) if pool_size else 1
    assert (
        keys.argsort()[:20].tolist()
        == (weights / np.log1p(-uniforms)).argsort()[:20].tolist()
    )
    assert np.isfinite(keys).sum() < 1_000


@pytest.mark.parametrize("pool_size", [0, 1, 41])
def test_threshold_prunes_most_points_but_keeps_smallest_keys(pool_size):
    block = make_blobs(5_000).T / 100
    draws = np.random.default_rng(1).random(5_000)
    sampling_args = block, draws, [make_blobs(41)[:pool_size]], [0x1E3779B97F4A7C15], 20
    (keys,) = seeding._sampling_keys(*sampling_args)
    (pruned_keys,) = seeding._sampling_keys(*sampling_args, bars=[np.sort(keys)[2]])
    assert pruned_keys.argsort()[:3].tolist() == keys.argsort()[:3].tolist()
    assert np.isfinite(pruned_keys).sum() < 20
