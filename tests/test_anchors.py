"""Silhouette anchors are sampled from all points without computing every point's sampling probability."""

import numpy as np

from tests.samples import make_blobs
from tripmosaic.clustering import silhouette
from tripmosaic.clustering.geometry import ClusterSums, cluster_sums
from tripmosaic.clustering.regions import split_into_compact_blocks


def test_compact_blocks_bound_anchor_probabilities_and_preserve_score_sums():
    points = make_blobs(40_000).T
    centres = points.T[:10]
    model = ClusterSums(centres, *cluster_sums(points, [centres]))
    blocks = [
        block[:-1]
        for block in split_into_compact_blocks(
            np.vstack([points, np.zeros(40_000)]), 100
        )
    ]
    upper_bounds = [
        silhouette._max_anchor_probability(block, [model], 100, 10) for block in blocks
    ]
    for block, upper_bound in zip(blocks, upper_bounds, strict=True):
        assert (
            silhouette._anchor_probabilities(block, model, 100, 10).max() <= upper_bound
        )
    assert np.median(upper_bounds) < 0.1
    blockwise_sums = sum(silhouette._score_sums(block, model, None) for block in blocks)
    np.testing.assert_allclose(
        blockwise_sums, silhouette._score_sums(points, model, None), rtol=1e-10
    )
