"""Random initialisation with k-means|| (Bahmani et al., 2012), sampling all starts in shared passes.

Each start has its own candidate pool. Every round samples from the full dataset in proportion to squared distance
from the pool, so even tiny, remote clusters are represented. A final pass weights each candidate by the number of
points nearest to it. Only the pools, a small multiple of k, are collected to the driver and reduced to k centres.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import count, zip_longest

import numpy as np

from tripmosaic.clustering.blocks import PointBlocks, measure
from tripmosaic.clustering.geometry import (
    NEAR_TIE,
    ClusterSums,
    bounding_box,
    max_squared_distances,
    min_squared_distances,
    membership,
    squared_distances,
)
from tripmosaic.errors import TooFewRowsError

DRAWING_PASSES = 3
DRAWS_PER_CLUSTER = 2
# All k up to the next multiple of this share one pool, so a sweep samples no more than a single fit.
K_STEP = 10
POOL_ITERATIONS = 30
# Pilot points per requested sample. A block's lowest random values form a pilot set that sets the pruning threshold.
PACERS_PER_WINNER = 6


def random_starts(
    points: PointBlocks, starts_per_k: Mapping[int, int], required_k: int
) -> dict[int, list[np.ndarray]]:
    """Return the initial centres of each start, keyed by k. Raise if distinct points are fewer than ``required_k``.

    Start i for a given k depends only on the points and their seed, not on the other starts sampled with it.
    """
    if points.count < required_k:
        raise TooFewRowsError(
            f"{required_k} clusters need as many points, not {points.count}"
        )
    max_k = {k: math.ceil(k / K_STEP) * K_STEP for k in starts_per_k}
    pool_ids = sorted(
        {
            (max_k[k], start)
            for k, starts in starts_per_k.items()
            for start in range(starts)
        }
    )
    pools = dict(
        zip(pool_ids, measure(points, _draw_pools(points, pool_ids)), strict=True)
    )
    num_distinct = max(len(pool.centres) for pool in pools.values())
    if num_distinct < required_k:
        raise TooFewRowsError(
            f"{required_k} clusters need as many distinct points, not {num_distinct}"
        )
    return {
        k: [
            _reduce_candidates(
                pools[max_k[k], i], k, np.random.default_rng([points.seed, k, i])
            )
            for i in range(starts)
        ]
        for k, starts in starts_per_k.items()
        if k <= num_distinct
    }


def _draw_pools(
    points: PointBlocks, names: Sequence[tuple[int, int]]
) -> list[np.ndarray]:
    """For each ``(max_k, start)`` in ``names``, sample at least ``max_k`` distinct points, or all if fewer exist."""
    pools = {name: np.empty((0, len(points.features))) for name in names}
    for round_idx in count():
        if not names:
            return list(pools.values())
        multipliers = [
            np.random.default_rng([points.seed, round_idx, *name]).integers(2**63) | 1
            for name in names
        ]
        sample_sizes = {
            name: DRAWS_PER_CLUSTER * name[0] if round_idx else 1 for name in names
        }
        max_size = max(sample_sizes.values())
        active_pools = [pools[name] for name in names]
        samples, names = (
            zip(
                names,
                _sample_candidates(points, active_pools, multipliers, max_size),
                strict=True,
            ),
            [],
        )
        for name, candidates in samples:
            pools[name] = np.unique(
                np.vstack([pools[name], candidates[: sample_sizes[name]]]), axis=0
            )
            if len(candidates) and (
                round_idx < DRAWING_PASSES or len(pools[name]) < name[0]
            ):
                names.append(name)


def _sample_candidates(
    points: PointBlocks,
    pools: Sequence[np.ndarray],
    multipliers: Sequence[int],
    winners: int,
) -> list[np.ndarray]:
    """For each pool, return up to ``winners`` points with the smallest sampling keys."""

    def compute_keys(
        block: np.ndarray, draws: np.ndarray, bars: np.ndarray
    ) -> Iterator[np.ndarray]:
        return _sampling_keys(block, draws, pools, multipliers, winners, bars)

    return points.lowest(compute_keys, len(pools), winners)


def _sampling_keys(
    block: np.ndarray,
    draws: np.ndarray,
    pools: Sequence[np.ndarray],
    multipliers: Sequence[int],
    winners: int,
    bars: Sequence[float] = (),
) -> Iterator[np.ndarray]:
    """Yield exponential keys for each pool. The smallest form a sample weighted by squared distance to the pool.

    A key is at least the point's uniform value divided by its squared distance. Points that cannot be among the
    ``winners`` smallest even at the maximum distance get an infinite key, which skips their distance computation.
    ``bars`` holds the key thresholds from earlier blocks.
    """
    int_draws = (draws * 2**53).astype(np.uint64)
    box = bounding_box(block)
    for pool, multiplier, threshold in zip_longest(
        pools, multipliers, bars, fillvalue=np.inf
    ):
        hashes = (int_draws * np.uint64(multiplier) >> 11).view(np.int64)
        keys = np.full(len(draws), np.inf)
        cutoff = (
            threshold * max_squared_distances(box, pool).min()
            if len(pool) and threshold < np.inf
            else threshold
        )
        if cutoff * len(hashes) < min(PACERS_PER_WINNER * winners, len(hashes)):
            eligible_idx = np.flatnonzero(hashes <= math.ceil(cutoff * 2**53))
        else:
            eligible_idx = _prune_points(block, hashes / 2**53, pool, winners)
        if len(eligible_idx):
            keys[eligible_idx] = _exponential_keys(
                block[:, eligible_idx], hashes[eligible_idx] / 2**53, pool
            )
        yield keys


def _prune_points(
    block: np.ndarray, uniforms: np.ndarray, pool: np.ndarray, winners: int
) -> np.ndarray:
    """Return indices of points whose keys may fall within the threshold set by the block's pilot points.

    A point's distance to the pool is bounded by its distance to the candidate nearest the block's mean.
    """
    pilot_idx = np.flatnonzero(uniforms < PACERS_PER_WINNER * winners / len(uniforms))
    pilot_keys = np.sort(
        _exponential_keys(block[:, pilot_idx], uniforms[pilot_idx], pool)
    )
    if not (len(pilot_keys) >= winners and pilot_keys[winners - 1] < np.inf):
        return np.arange(len(uniforms))
    distance_bound = 1 + NEAR_TIE
    if len(pool):
        pivot = pool[((pool - block.mean(axis=1)) ** 2).sum(axis=1).argmin()]
        norms = np.einsum("ij,ij->j", block, block)
        distance_bound = (norms + pivot @ pivot) * (1 + NEAR_TIE) - 2 * pivot @ block
    return np.flatnonzero(uniforms <= pilot_keys[winners - 1] * distance_bound)


def _exponential_keys(
    points: np.ndarray, uniforms: np.ndarray, pool: np.ndarray
) -> np.ndarray:
    distances = (
        min_squared_distances(points, pool) if len(pool) else np.ones(len(uniforms))
    )
    return np.divide(
        -np.log1p(-uniforms),
        distances,
        out=np.full(len(uniforms), np.inf),
        where=distances > 0,
    )


def _reduce_candidates(
    pool: ClusterSums, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Cluster the weighted candidates from a greedy k-means++ start and sort the centres, shortest trips first."""
    candidates, weights = pool.means.T, pool.sizes
    pairwise_distances = squared_distances(candidates, candidates.T)
    chosen = [rng.choice(len(weights), p=weights / weights.sum())]
    while len(chosen) < k:
        distances = pairwise_distances[chosen].min(axis=0)
        trials = rng.choice(
            len(distances),
            size=2 + int(math.log(k)),
            p=distances * weights / (distances @ weights),
        )
        chosen.append(
            trials[
                (np.minimum(distances, pairwise_distances[trials]) @ weights).argmin()
            ]
        )

    centres = candidates.T[chosen]
    for _ in range(POOL_ITERATIONS):
        centres, previous_centres = (
            ClusterSums(centres, membership(candidates, centres) @ pool.sums).means,
            centres,
        )
        if (centres == previous_centres).all():
            break
    return centres[np.lexsort(centres.round(9).T[::-1])]
