"""Silhouette scores (Rousseeuw, 1987) over all points, computed in linear time.

A silhouette compares a point's mean distance to its own cluster with its mean distance to the nearest
other cluster. The mean *squared* distance to a cluster follows exactly from the cluster's mean and
variance. The mean *Euclidean* distance is the square root of that, times a correction factor just under
1 that depends on the cluster's shape. Only this factor is estimated, from a sample of the cluster's
points (its anchors) sized to meet the requested tolerance. No pairs of trips are emitted or shuffled.

All models sample with the same random numbers, so most anchors are shared between models and their
distances are computed only once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np

from tripmosaic.clustering.blocks import PointBlocks, Sample
from tripmosaic.clustering.geometry import (
    ClusterSums,
    bounding_box,
    candidate_centre_mask,
    max_squared_distances,
    membership,
    squared_distances,
)

# With n anchors, a mean silhouette has a standard error below ANCHOR_NOISE / sqrt(n). Samples are
# sized so that the tolerance spans STANDARD_ERRORS standard errors.
ANCHOR_NOISE = 0.1
STANDARD_ERRORS = 4

# Number of point-to-anchor distances computed per tile, chosen to fit in the CPU cache.
STRIP_DISTANCES = 100_000
# Rounding error in shared distances scales with the block's extent, so its squared radius is limited to
# this multiple of a cluster's variance.
WIDEST_BLOCK = 4


@dataclass(frozen=True)
class Silhouette:
    """Mean silhouette scores, overall and per cluster.

    An empty cluster scores None. All scores are None if fewer than two clusters are non-empty.
    """

    overall: float | None
    by_cluster: list[float | None]


@dataclass(frozen=True, eq=False)
class _Anchors:
    """Distinct anchor ``points`` and per-model ``weights``, with one row per cluster that sums to 1."""

    points: np.ndarray
    weights: list[np.ndarray]

    @classmethod
    def of(cls, samples: Sequence[Sample], models: Sequence[ClusterSums]) -> Self:
        points, inverse = np.unique(
            np.hstack([s.points for s in samples]), axis=1, return_inverse=True
        )
        rows = np.repeat(np.arange(len(samples)), [len(s.chances) for s in samples])
        sample_weights = np.concatenate(
            [1 / s.chances / (1 / s.chances).sum() for s in samples]
        )
        weights = np.zeros((len(samples), points.shape[1]))
        np.add.at(weights, (rows, inverse.ravel()), sample_weights)
        return cls(
            points,
            np.split(weights, np.cumsum([len(model.centres) for model in models[:-1]])),
        )


def squared_silhouettes(
    points: PointBlocks, models: Sequence[ClusterSums]
) -> list[Silhouette]:
    """Compute exact squared-distance silhouettes for all models in one pass."""
    return _mean_scores(
        points,
        models,
        lambda block: [_score_sums(block, model, None) for model in models],
    )


def euclidean_silhouettes(
    points: PointBlocks,
    models: Sequence[ClusterSums],
    tolerance: float = 0.01,
    cluster_tolerance: float = 0.03,
) -> list[Silhouette]:
    """Estimate Euclidean silhouettes, using one pass to sample anchors and one to score.

    The overall mean is accurate to ``tolerance`` and each cluster's mean to ``cluster_tolerance``. Halving
    a tolerance quadruples the number of anchors, and therefore the work, regardless of the number of points.
    """
    per_model, per_cluster = (
        (STANDARD_ERRORS * ANCHOR_NOISE / t) ** 2
        for t in (tolerance, cluster_tolerance)
    )
    samples = points.samples(
        lambda block: np.vstack(
            [_anchor_probabilities(block, m, per_model, per_cluster) for m in models]
        ),
        sum(len(model.centres) for model in models),
        lambda block: _max_anchor_probability(block, models, per_model, per_cluster),
    )
    anchors = _Anchors.of(samples, models)
    return _mean_scores(
        points, models, lambda block: _euclidean_sums(block, models, anchors)
    )


def _anchor_probabilities(
    block: np.ndarray, model: ClusterSums, per_model: float, per_cluster: float
) -> np.ndarray:
    """Return each point's probability of being an anchor of each cluster; 0 except for its own cluster."""
    sq_dists = squared_distances(block, model.means)
    return membership(block, model.centres) * _sampling_probabilities(
        sq_dists, model, per_model, per_cluster
    )


def _sampling_probabilities(
    sq_dists: np.ndarray, model: ClusterSums, per_model: float, per_cluster: float
) -> np.ndarray:
    """Mix uniform and squared-distance sampling equally to capture rare outliers (Bachem et al., 2018)."""
    sizes = model.sizes[:, None]
    variances = model.variances[:, None]
    target_counts = np.maximum(per_cluster, per_model * sizes / sizes.sum())
    return (
        target_counts
        / np.maximum(sizes, 1)
        * (1 + sq_dists / np.maximum(variances, 1e-12))
        / 2
    )


def _max_anchor_probability(
    block: np.ndarray,
    models: Sequence[ClusterSums],
    per_model: float,
    per_cluster: float,
) -> float:
    """Return an upper bound on the anchor probability of any point in the block, across all models."""
    box = bounding_box(block)
    max_probs = [
        _sampling_probabilities(
            max_squared_distances(box, m.means)[:, None], m, per_model, per_cluster
        )
        for m in models
    ]
    return np.concatenate(max_probs)[
        candidate_centre_mask(box, [model.centres for model in models])
    ].max()


def _mean_scores(
    points: PointBlocks,
    models: Sequence[ClusterSums],
    score_block: Callable[[np.ndarray], list[np.ndarray]],
) -> list[Silhouette]:
    totals = points.total(score_block, [model.sizes.shape for model in models])
    results = []
    for model, sums in zip(models, totals, strict=True):
        is_defined = np.count_nonzero(model.sizes) > 1
        sums_and_sizes = zip(sums.tolist(), model.sizes.tolist(), strict=True)
        by_cluster = [
            total / size if is_defined and size else None
            for total, size in sums_and_sizes
        ]
        results.append(
            Silhouette(
                float(sums.sum() / model.sizes.sum()) if is_defined else None,
                by_cluster,
            )
        )
    return results


def _euclidean_sums(
    block: np.ndarray, models: Sequence[ClusterSums], anchors: _Anchors
) -> list[np.ndarray]:
    """Compute ``_score_sums`` per model, sharing distances among large clusters near the block's centroid."""
    centroid, shared_factors = block.mean(axis=1, keepdims=True), {}
    if len(models) > 1:
        sq_radius = ((block - centroid) ** 2).sum(axis=0).max()
        shared_keys = [
            (n, row)
            for n, model in enumerate(models)
            for row in _large_nearby_clusters(centroid, sq_radius, model)
        ]
        if shared_keys:
            weights = np.array([anchors.weights[n][row] for n, row in shared_keys])
            factors = _mean_over_root_mean_square(
                block, anchors.points, weights, centroid
            )
            shared_factors = dict(zip(shared_keys, factors, strict=True))

    def get_factors(model_index: int, cluster: int, indices: np.ndarray) -> np.ndarray:
        if (model_index, cluster) in shared_factors:
            return shared_factors[model_index, cluster][indices]
        cluster_weights = anchors.weights[model_index][[cluster]]
        return _mean_over_root_mean_square(
            block.take(indices, 1), anchors.points, cluster_weights
        )[0]

    return [
        _score_sums(block, model, partial(get_factors, index))
        for index, model in enumerate(models)
    ]


def _large_nearby_clusters(
    middle: np.ndarray, squared_radius: float, model: ClusterSums
) -> list[int]:
    """Return the cluster nearest to a block's centroid and the candidates for second nearest.

    Clusters that are small relative to the block are excluded.
    """
    non_empty = np.flatnonzero(model.sizes)
    if len(non_empty) < 2:
        return []
    sq_dists = ((model.means[non_empty] - middle.T) ** 2).sum(axis=1)
    variances = model.variances[non_empty]
    is_near = sq_dists <= np.delete(sq_dists + variances, sq_dists.argmin()).min()
    return non_empty[is_near & (squared_radius < WIDEST_BLOCK * variances)].tolist()


def _score_sums(
    block: np.ndarray,
    model: ClusterSums,
    get_factors: Callable[[int, np.ndarray], np.ndarray] | None,
) -> np.ndarray:
    """Sum the block's silhouette scores by cluster.

    Scores use squared distance if ``get_factors`` is None and Euclidean distance otherwise. It takes a
    cluster and point indices, and returns each point's ratio of mean to root mean square distance.
    """
    sizes = model.sizes
    if np.count_nonzero(sizes) < 2:
        return np.zeros(len(sizes))
    is_member = membership(block, model.centres)
    candidates = _candidate_clusters(block, model, is_member.any(axis=1))
    is_member, sizes, sums = (
        is_member[candidates],
        sizes[candidates],
        np.zeros(len(sizes)),
    )
    own_or_empty = is_member | (sizes == 0)[:, None]
    sq_dists = squared_distances(block, model.means[candidates])
    distances = sq_dists + model.variances[candidates, None]
    if get_factors is not None:
        # A mean distance lies between the distance to the mean and the root mean square distance.
        # These bounds prune most candidates for the nearest other cluster without using any anchors.
        needs_factor = is_member | ~own_or_empty & (
            sq_dists <= np.where(own_or_empty, np.inf, distances).min(axis=0)
        )
        distances = np.sqrt(distances)
        for row in np.flatnonzero(sizes * needs_factor.any(axis=1)):
            indices = np.flatnonzero(needs_factor[row])
            distances[row, indices] *= get_factors(candidates[row], indices)

    own_size = sizes @ is_member
    within = (
        (distances * is_member).sum(axis=0) * own_size / np.maximum(own_size - 1, 1)
    )
    between = np.where(own_or_empty, np.inf, distances).min(axis=0)
    max_dist = np.maximum(within, between)
    is_defined = (own_size > 1) & (max_dist > 0)
    sums[candidates] = is_member @ np.divide(
        between - within, max_dist, out=np.zeros_like(max_dist), where=is_defined
    )
    return sums


def _candidate_clusters(
    block: np.ndarray, model: ClusterSums, has_points: np.ndarray
) -> np.ndarray:
    """Return clusters that have points in the block or may be among the two nearest in its bounding box."""
    box = box_centre, half_widths = bounding_box(block)
    lower_bounds = (
        np.maximum(abs(model.means - box_centre) - half_widths, 0) ** 2
    ).sum(axis=1)
    upper_bounds = (max_squared_distances(box, model.means) + model.variances)[
        model.sizes > 0
    ]
    return np.flatnonzero(
        has_points | ~(lower_bounds > np.partition(upper_bounds, 1)[1])
    )


def _mean_over_root_mean_square(
    block: np.ndarray,
    anchors: np.ndarray,
    weights: np.ndarray,
    middle: np.ndarray | None = None,
) -> np.ndarray:
    """Return the ratio of mean to root mean square anchor distance, per row of ``weights`` and per point.

    Distances are most precise near ``middle``, which defaults to the mean of the first row's anchors.
    """
    active = np.flatnonzero(weights.any(axis=0))
    anchors, weights = anchors.take(active, 1), weights.take(active, 1)
    middle = anchors @ weights[:1].T if middle is None else middle
    centred_points = block - middle
    centred_anchors = anchors - middle
    point_sq_norms = (centred_points**2).sum(axis=0)
    anchor_sq_norms = (centred_anchors**2).sum(axis=0)
    # Augment both matrices so that a single product gives |x|^2 - 2 x.a + |a|^2.
    left = np.column_stack(
        [centred_points.T, point_sq_norms, np.ones_like(point_sq_norms)]
    )
    right = np.vstack(
        [-2 * centred_anchors, np.ones_like(anchor_sq_norms), anchor_sq_norms]
    )
    root_mean_squares = np.sqrt(abs(weights @ right.T @ left.T))
    left, right, weights_t = (
        matrix.astype(np.float32, order="C") for matrix in (left, right, weights.T)
    )
    means = np.empty((len(left), len(weights)), np.float32)
    tile_rows = max(STRIP_DISTANCES // len(active), 1)
    buffer = np.empty((tile_rows, len(active)), np.float32)
    for start in range(0, len(left), tile_rows):
        tile = np.matmul(
            left[start : start + tile_rows], right, out=buffer[: len(left) - start]
        )
        np.sqrt(np.abs(tile, out=tile), out=tile)
        np.matmul(tile, weights_t, out=means[start : start + tile_rows])
    ones = np.ones_like(root_mean_squares)
    return np.divide(means.T, root_mean_squares, out=ones, where=root_mean_squares > 0)
