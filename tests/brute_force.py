"""Brute-force reference implementations of the clustering algorithms and metrics, for in-memory data."""

import numpy as np


def squared_distances(points: np.ndarray, others) -> np.ndarray:
    return np.column_stack([((points - other) ** 2).sum(axis=1) for other in others])


def nearest_centres(points: np.ndarray, centres) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the squared distance to it."""
    distances = squared_distances(points, centres)
    return distances.argmin(axis=1), distances.min(axis=1)


def lloyd(
    points: np.ndarray, centres, steps: int = 300, tolerance: float = 1e-4
) -> tuple[np.ndarray, int]:
    centres = np.array(centres)
    for step in range(1, steps + 1):
        labels = nearest_centres(points, centres)[0]
        previous_centres = centres.copy()
        for label in np.unique(labels):
            centres[label] = points[labels == label].mean(axis=0)
        if ((centres - previous_centres) ** 2).sum() <= tolerance * points.var(
            axis=0
        ).mean():
            return centres, step
    return centres, steps


def best_inertia(points: np.ndarray, k: int, starts: int) -> float:
    rng = np.random.default_rng(7)
    unique_points = np.unique(points, axis=0)
    fits = (
        lloyd(points, rng.choice(unique_points, k, replace=False))[0]
        for _ in range(starts)
    )
    return min(nearest_centres(points, centres)[1].sum() for centres in fits)


def converged_fraction(points: np.ndarray, labels: np.ndarray) -> float:
    """Return the fraction of points whose nearest cluster mean is that of their assigned cluster."""
    return (nearest_centres(points, cluster_means(points, labels))[0] == labels).mean()


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )


def silhouettes(
    points: np.ndarray, labels: np.ndarray, squared: bool = False
) -> np.ndarray:
    """Compute each point's silhouette coefficient from all pairwise distances."""
    _, labels, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    scores = np.zeros(len(points))
    for i, (point, label) in enumerate(zip(points, labels, strict=True)):
        if sizes[label] > 1:
            totals = np.bincount(
                labels, ((points - point) ** 2).sum(axis=1) ** (1 if squared else 0.5)
            )
            within = totals[label] / (sizes[label] - 1)
            between = np.delete(totals / sizes, label).min()
            scores[i] = (between - within) / max(within, between)
    return scores


def adjusted_rand_index(labels: np.ndarray, other_labels: np.ndarray) -> float:
    """Compute the adjusted Rand index from the point pairs that share a cluster in each clustering."""
    pairs = np.triu_indices(len(labels), 1)
    first, second = (
        (labelling[:, None] == labelling)[pairs] for labelling in (labels, other_labels)
    )
    expected = first.mean() * second.mean()
    return ((first & second).mean() - expected) / (
        (first.mean() + second.mean()) / 2 - expected
    )


def mixture_densities(points: np.ndarray, weights, means, covariances) -> np.ndarray:
    columns = []
    for weight, mean, covariance in zip(
        weights, means, np.array(covariances), strict=True
    ):
        exponent = (
            ((points - mean) @ np.linalg.inv(covariance)) * (points - mean)
        ).sum(axis=1)
        columns.append(
            weight
            * np.exp(-exponent / 2)
            / np.sqrt(np.linalg.det(2 * np.pi * covariance))
        )
    return np.column_stack(columns)


def mixture_m_step(points: np.ndarray, responsibilities: np.ndarray) -> tuple:
    """Return the mixture weights, means and covariances for the given responsibilities."""
    ridge = 0.01 * np.eye(points.shape[1])
    return (
        responsibilities.mean(axis=0),
        [np.average(points, axis=0, weights=resp) for resp in responsibilities.T],
        [
            np.cov(points.T, aweights=resp, bias=True) + ridge
            for resp in responsibilities.T
        ],
    )


def dbscan(
    points: np.ndarray, radius: float, min_points: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's connected component (-1 for non-core points) and the adjacency matrix."""
    adjacency = squared_distances(points, points) <= radius**2 + 1e-9
    is_core = adjacency.sum(axis=1) >= min_points
    components = np.full(len(points), -1)
    for start in np.flatnonzero(is_core):
        frontier = [start] if components[start] < 0 else []
        while len(frontier):
            components[frontier] = start
            frontier = np.flatnonzero(
                adjacency[frontier].any(axis=0) & is_core & (components < 0)
            )
    return components, adjacency
