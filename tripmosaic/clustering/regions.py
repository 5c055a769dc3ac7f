"""Partition the feature space into compact regions with roughly equal point counts, as a k-d tree does.

Matrices here have one column per point: its features, followed by its random value. The splits only affect
which points are stored together, never the computed results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

# Each point's position is offset by this fraction of its random value, so that duplicates can be split too.
JITTER = 1e-9
# Split on a binary flag only if its minority value fills at least this fraction of a region.
MIN_FILL_RATIO = 0.2


@dataclass(frozen=True, eq=False)
class Regions:
    """A k-d tree node with ``count`` regions: a leaf, or two subtrees (``sides``) split at ``cut`` on ``axis``."""

    count: int = 1
    axis: int = 0
    cut: float = 0
    sides: tuple[Self, ...] = ()

    @classmethod
    def fit(cls, points: np.ndarray, max_points: int) -> Self:
        """Build regions that each hold at most ``max_points`` of the given points."""
        if points.shape[1] <= max_points:
            return cls()
        axis, below, above = _bisect_points(points, max_points)
        threshold = (
            _jittered_positions(below, axis).max()
            + _jittered_positions(above, axis).min()
        ) / 2
        children = cls.fit(below, max_points), cls.fit(above, max_points)
        return cls(sum(child.count for child in children), axis, threshold, children)

    def split(
        self, points: np.ndarray, first_id: int = 0
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(region_id, points)`` for each non-empty region, numbering regions from ``first_id``."""
        if points.size and self.sides:
            lower, upper = self.sides
            is_above = _jittered_positions(points, self.axis) > self.cut
            yield from lower.split(points.compress(~is_above, axis=1), first_id)
            yield from upper.split(
                points.compress(is_above, axis=1), first_id + lower.count
            )
        elif points.size:
            yield first_id, points


def split_into_compact_blocks(
    points: np.ndarray, max_points: int
) -> Iterator[np.ndarray]:
    """Yield all points in blocks of at most ``max_points``, each with a small bounding box."""
    if points.shape[1] <= max_points:
        yield points
        return
    for subset in _bisect_points(points, max_points)[1:]:
        yield from split_into_compact_blocks(subset, max_points)


def _bisect_points(
    points: np.ndarray, max_points: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return ``(axis, below, above)``, splitting on a binary flag or else at a block boundary on the widest feature."""
    features, size = points[:-1], points.shape[1]
    low = features.min(axis=1)
    high = features.max(axis=1)
    num_blocks = math.ceil(size / max_points)
    for axis in np.flatnonzero((low == 0) & (high == 1)):
        num_below, num_above = (
            np.count_nonzero(features[axis] == value) for value in (0, 1)
        )
        if (
            num_below + num_above == size
            and min(num_below, num_above) >= MIN_FILL_RATIO * max_points
        ):
            break
    else:
        spreads = [
            span and span * values.std()
            for span, values in zip(high - low, features, strict=True)
        ]
        axis, num_below = np.argmax(spreads), size * (num_blocks // 2) // num_blocks
    order = _jittered_positions(points, axis).argpartition(num_below)
    return (
        int(axis),
        points.take(order[:num_below], axis=1),
        points.take(order[num_below:], axis=1),
    )


def _jittered_positions(points: np.ndarray, axis: int) -> np.ndarray:
    return points[axis] + JITTER * points[-1]
