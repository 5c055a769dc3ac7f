"""Nearest-centre assignment and per-cluster sums for one block of points.

A block has one row per feature and one column per point; centres have one row per cluster.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched, groupby, pairwise

import numpy as np

# Near-ties within this tolerance are rechecked with direct distances, avoiding the dot-product rounding error.
NEAR_TIE = 1e-9

# A block's scores for this many centres fit in the CPU cache.
CENTRES_AT_ONCE = 32
# With fewer models than this, grouping points by their cluster assignments costs more than it saves.
MODELS_WORTH_GROUPING = 3

Box = tuple[np.ndarray, np.ndarray]


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances from each centre (row) to each point (column), summed by feature as in SQL."""
    return sum(
        (values - coords[:, None]) ** 2
        for values, coords in zip(points, centres.T, strict=True)
    )


def membership(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return a one-hot mask of the nearest centre (row) for each point (column). Ties go to the lowest index."""
    scores = centres @ points
    scores -= (centres**2).sum(axis=1, keepdims=True) / 2
    is_nearest = scores >= scores.max(axis=0) - NEAR_TIE
    if np.count_nonzero(is_nearest) > points.shape[1]:
        is_tied = is_nearest.sum(axis=0) > 1
        exact_labels = squared_distances(points[:, is_tied], centres).argmin(axis=0)
        is_nearest[:, is_tied] = np.arange(len(centres))[:, None] == exact_labels
    return is_nearest


def min_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each point's squared distance to its nearest centre, which is exactly 0 only on a centre."""
    scores = centres @ points
    scores -= (centres**2).sum(axis=1, keepdims=True) / 2
    distances = (points**2).sum(axis=0) - 2 * scores.max(axis=0)
    if (near_zero := distances < NEAR_TIE).any():
        distances[near_zero] = squared_distances(points[:, near_zero], centres).min(
            axis=0
        )
    return distances


def nearest_centres(
    points: np.ndarray, box: Box, models: Sequence[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield each point's nearest centre index for each model, consistent with ``membership``.

    Models are scored in float32 batches, falling back to ``membership`` where rounding could change the result.
    Coordinates are taken relative to the midpoint of the bounding ``box``, so constant features drop out.
    """
    midpoint, half_widths = box
    varying_axes = np.flatnonzero(half_widths)
    squared_radius = half_widths @ half_widths
    augmented = np.ones((len(varying_axes) + 1, points.shape[1]), np.float32)
    for row, axis in enumerate(varying_axes):
        augmented[row] = points[axis] - midpoint[axis]
    for k, same_k_models in groupby(models, len):
        cluster_ids = np.arange(k, dtype=np.min_scalar_type(k))[:, None]
        for batch in map(
            np.array, batched(same_k_models, max(CENTRES_AT_ONCE // k, 1))
        ):
            offsets = batch - midpoint
            norms = (offsets**2).sum(axis=2, keepdims=True)
            weights = np.concatenate(
                [offsets[..., varying_axes], -norms / 2], axis=2, dtype=np.float32
            )
            scores = (weights.reshape(-1, len(augmented)) @ augmented).reshape(
                len(batch), k, -1
            )
            error = (
                np.float32(squared_radius / 2 + norms.max())
                * (len(augmented) + 4)
                * np.finfo(np.float32).eps
            )
            is_near = (
                scores >= scores.max(axis=1, keepdims=True) - (error + NEAR_TIE)
            ).view(np.uint8)
            labels = (is_near * cluster_ids).max(axis=1)
            ambiguous = is_near.sum(axis=1, dtype=cluster_ids.dtype) != 1
            for model_idx in np.flatnonzero(ambiguous.any(axis=1)):
                recheck_idx = np.flatnonzero(ambiguous[model_idx])
                labels[model_idx, recheck_idx] = membership(
                    points[:, recheck_idx], batch[model_idx]
                ).argmax(axis=0)
            yield from labels


def bounding_box(points: np.ndarray) -> Box:
    """Return the midpoint and half-widths of the points' axis-aligned bounding box."""
    low, high = points.min(axis=1), points.max(axis=1)
    return (low + high) / 2, (high - low) / 2


def max_squared_distances(box: Box, centres: np.ndarray) -> np.ndarray:
    """Return an upper bound on each centre's squared distance to any point in the box, allowing for rounding."""
    midpoint, half_widths = box
    return ((abs(centres - midpoint) + half_widths) ** 2).sum(axis=1) * (
        1 + NEAR_TIE
    ) + NEAR_TIE * (midpoint @ midpoint)


def candidate_centre_mask(box: Box, models: Sequence[np.ndarray]) -> np.ndarray:
    """Return a mask over all models' concatenated centres, marking those that may be nearest within the box.

    A centre is pruned if the one nearest to the box's midpoint is closer at every corner (Kanungo et al., 2002).
    """
    midpoint, half_widths = box
    sizes = np.fromiter(map(len, models), int)
    offsets = np.concatenate(models) - midpoint
    distances = np.einsum("ij,ij->i", offsets, offsets)
    distances_by_model = np.full((len(sizes), sizes.max()), np.inf)
    distances_by_model[np.arange(sizes.max()) < sizes[:, None]] = distances
    nearest_idx = (sizes.cumsum() - sizes + distances_by_model.argmin(axis=1)).repeat(
        sizes
    )
    min_margin = (
        distances
        - distances[nearest_idx]
        - 2 * abs(offsets - offsets[nearest_idx]) @ half_widths
    )
    return ~(
        min_margin
        > NEAR_TIE * (1 + distances + midpoint @ midpoint + half_widths @ half_widths)
    )


def cluster_sums(points: np.ndarray, models: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Return the ``ClusterSums.sums`` array for each model. Results are additive across blocks.

    Points are compared only with centres in ``candidate_centre_mask``, and not at all if a model has just one.
    Sums of features that are constant within the block, as most flags are, are derived from the counts.
    """
    if not (points.size and len(models)):
        return [np.zeros(sums_shape(centres)) for centres in models]
    box = midpoint, half_widths = bounding_box(points)
    varying_axes = np.flatnonzero(half_widths)
    terms = np.array(
        [
            np.ones(points.shape[1]),
            *(points[axis] for axis in varying_axes),
            (points**2).sum(axis=0),
        ]
    )
    model_bounds = [0, *accumulate(map(len, models))]
    candidates = np.flatnonzero(candidate_centre_mask(box, models))
    starts = candidates.searchsorted(model_bounds)
    counts = np.diff(starts)
    term_sums = np.zeros((model_bounds[-1], len(terms)))
    term_sums[candidates[starts[:-1][counts == 1]]] = terms.sum(axis=1)
    if candidate_sets := sorted(
        (candidates[starts[i] : starts[i + 1]] for i in np.flatnonzero(counts > 1)),
        key=len,
    ):
        centres = np.concatenate(models)
        candidate_sums = _sums_by_nearest(
            points, box, terms, [centres[indices] for indices in candidate_sets]
        )
        term_sums[np.concatenate(candidate_sets)] = np.concatenate(candidate_sums)
    sums = term_sums[:, :1] * [1, *midpoint, 1]
    sums[:, [0, *varying_axes + 1, -1]] = term_sums
    return [sums[start:end] for start, end in pairwise(model_bounds)]


def _sums_by_nearest(
    points: np.ndarray, box: Box, terms: np.ndarray, models: Sequence[np.ndarray]
) -> list[np.ndarray]:
    if len(models) < MODELS_WORTH_GROUPING:
        return [
            membership(points, centres).astype(float) @ terms.T for centres in models
        ]
    max_k = max(map(len, models))
    label_batches = batched(
        nearest_centres(points, box, models), 63 // max_k.bit_length()
    )
    sums = (
        rows
        for labels in label_batches
        for rows in _sums_by_cell(terms, np.array(labels), max_k)
    )
    return [rows[: len(centres)] for rows, centres in zip(sums, models, strict=True)]


def _sums_by_cell(terms: np.ndarray, clusters: np.ndarray, k: int) -> np.ndarray:
    """Sum ``terms`` per cluster, pre-aggregating cells of points that share a cluster in every model (row)."""
    cell_keys = np.zeros(terms.shape[1], dtype=np.int64)
    for labels in clusters:
        cell_keys *= k
        cell_keys += labels
    order = cell_keys.argsort()
    starts = np.flatnonzero(np.diff(cell_keys[order], prepend=-1))
    cell_sums = np.add.reduceat(terms.take(order, axis=1), starts, axis=1)
    bins = (clusters[:, order[starts]].T + k * np.arange(len(clusters))).ravel()
    sums = [
        np.bincount(bins, term.repeat(len(clusters)), k * len(clusters))
        for term in cell_sums
    ]
    return np.transpose(sums).reshape(len(clusters), k, -1)


def contingency_tables(
    points: np.ndarray, models: Sequence[np.ndarray], reference: np.ndarray
) -> list[np.ndarray]:
    """Return a contingency table of each model's clusters (rows) against those of the ``reference`` model."""
    models = [*models, reference]
    masks = np.split(
        candidate_centre_mask(bounding_box(points), models),
        np.cumsum([len(m) for m in models[:-1]]),
    )

    def assign_labels(centres: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        if len(candidates) == 1:
            return candidates.repeat(points.shape[1])
        return (membership(points, centres[candidates]) * candidates[:, None]).max(
            axis=0
        )

    *model_labels, ref_labels = map(assign_labels, models, map(np.flatnonzero, masks))
    return [
        np.bincount(
            labels * len(reference) + ref_labels,
            minlength=len(centres) * len(reference),
        ).reshape(-1, len(reference))
        for labels, centres in zip(model_labels, models[:-1], strict=True)
    ]


def sums_shape(centres: np.ndarray) -> tuple[int, int]:
    return len(centres), centres.shape[1] + 2


@dataclass(frozen=True, eq=False)
class ClusterSums:
    """Centres with each cluster's sufficient statistics: count, coordinate sums and sum of squared norms."""

    centres: np.ndarray
    sums: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return self.sums[:, 0].astype(np.int64)

    @property
    def means(self) -> np.ndarray:
        """The mean of each cluster's points, or its centre if the cluster is empty."""
        sizes = self.sums[:, :1]
        return np.where(
            sizes > 0, self.sums[:, 1:-1] / np.maximum(sizes, 1), self.centres
        )

    @property
    def inertias(self) -> np.ndarray:
        """Each cluster's sum of squared distances to its centre."""
        return self._spread_about(self.centres)

    @property
    def variances(self) -> np.ndarray:
        """Each cluster's mean squared distance to its own mean."""
        return self._spread_about(self.means) / np.maximum(self.sizes, 1)

    def _spread_about(self, origins: np.ndarray) -> np.ndarray:
        cross_terms = (
            origins * (self.sums[:, :1] * origins - 2 * self.sums[:, 1:-1])
        ).sum(axis=1)
        return np.maximum(self.sums[:, -1] + cross_terms, 0)
