"""K-means over the full dataset, updating every random start and every k in the same pass.

MLlib fits one start at a time and does not accept initial centres, so a sweep over nine values of k with
ten starts would scan the data thousands of times. Here the slowest start alone determines the number of
passes. Initialisation, centre updates and reseeding of empty clusters all use the full dataset.
"""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from tripmosaic.clustering.blocks import PointBlocks, measure
from tripmosaic.clustering.geometry import (
    ClusterSums,
    min_squared_distances,
    contingency_tables,
)
from tripmosaic.clustering.seeding import random_starts

FINAL_STARTS = 20
SWEEP_STARTS = 10
MAX_ITERATIONS = 300

# A fit has converged when its squared centre shifts sum to at most this fraction of the mean variance.
TOLERANCE = 1e-4


@dataclass(frozen=True, eq=False)
class Fit(ClusterSums):
    """A k-means result: final centres, their cluster sums and the number of iterations over the full dataset."""

    iterations: int

    @property
    def inertia(self) -> float:
        """Total inertia, rounded to 11 significant digits so that summation order cannot break ties."""
        return float(f"{self.inertias.sum():.10e}")


def select_best_fit(fits: Sequence[Fit]) -> Fit:
    """Return the fit with the lowest inertia. Ties go to the first."""
    return min(fits, key=lambda fit: fit.inertia)


def refine(points: PointBlocks, centres: np.ndarray) -> Fit:
    """Run standard Lloyd iterations from the given centres, preserving cluster IDs.

    The centre of an empty cluster is left unchanged.
    """
    return _run_until_converged(points, [_LloydRun(centres)], restart_empty=False)[0]


def fit_kmeans(
    points: PointBlocks,
    starts_per_k: Mapping[int, int],
    required_k: int | None = None,
    with_momentum: Collection[int] = (),
) -> dict[int, list[Fit]]:
    """Run Lloyd's algorithm from each random start and return the fits keyed by k.

    A k above the number of distinct points raises an error if it is at most ``required_k`` (default: the
    largest k) and is omitted otherwise. Values of k in ``with_momentum`` take about half as many passes.
    """
    starts = random_starts(points, starts_per_k, required_k or max(starts_per_k))
    run_classes = {
        k: _MomentumLloydRun if k in with_momentum else _LloydRun for k in starts
    }
    fits = iter(
        _run_until_converged(
            points, [run_classes[k](centres) for k in starts for centres in starts[k]]
        )
    )
    return {k: [next(fits) for _ in starts[k]] for k in starts}


def final_fit(points: PointBlocks, k: int, drawn: Sequence[np.ndarray] = ()) -> Fit:
    """Return the best of ``FINAL_STARTS`` fits. Pass existing ``random_starts`` as ``drawn`` to skip seeding."""
    if len(drawn) >= FINAL_STARTS:
        return select_best_fit(
            _run_until_converged(
                points, [_LloydRun(centres) for centres in drawn[:FINAL_STARTS]]
            )
        )
    return select_best_fit(fit_kmeans(points, {k: FINAL_STARTS})[k])


def enforce_monotonic_inertia(points: PointBlocks, fits: Sequence[Fit]) -> list[Fit]:
    """Return the fits sorted by k. If inertia increases, refit from the previous fit's centres."""
    monotonic_fits = []
    for fit in sorted(fits, key=lambda fit: len(fit.centres)):
        if monotonic_fits and fit.inertia > monotonic_fits[-1].inertia:
            # The added centres are duplicates, so their clusters are empty and get reseeded at the farthest points.
            (fit,) = _run_until_converged(
                points,
                [_LloydRun(np.resize(monotonic_fits[-1].centres, fit.centres.shape))],
            )
        monotonic_fits.append(fit)
    return monotonic_fits


def agreement(points: PointBlocks, fits: Sequence[Fit], reference: Fit) -> list[float]:
    """Return each fit's adjusted Rand index (Hubert and Arabie, 1985) against ``reference``, over all points."""
    models = [fit.centres for fit in fits]
    reference_centres = reference.centres

    def count_pairs(counts: np.ndarray) -> int:
        return sum(math.comb(int(count), 2) for count in np.ravel(counts))

    scores = []
    shapes = [(len(centres), len(reference_centres)) for centres in models]
    for table in points.total(
        lambda block: contingency_tables(block, models, reference_centres), shapes
    ):
        row_pairs = count_pairs(table.sum(1))
        col_pairs = count_pairs(table.sum(0))
        all_pairs = count_pairs(table.sum())
        numerator = 2 * (count_pairs(table) * all_pairs - row_pairs * col_pairs)
        denominator = (row_pairs + col_pairs) * all_pairs - 2 * row_pairs * col_pairs
        scores.append(numerator / denominator if denominator else 1.0)
    return scores


class _LloydRun:
    """One run of Lloyd's algorithm."""

    def __init__(self, centres: np.ndarray):
        self.centres = self.next_to_measure = centres
        self.iterations = 0

    def advance(self, stats: ClusterSums, means: np.ndarray) -> float:
        """Move the centres to ``means`` and return the sum of squared shifts."""
        self.iterations += 1
        self.centres = self.next_to_measure = means
        return ((means - stats.centres) ** 2).sum()


class _MomentumLloydRun(_LloydRun):
    """Lloyd's algorithm with Nesterov momentum, extrapolating the last update while inertia decreases."""

    inertia, streak = math.inf, -1

    def advance(self, stats: ClusterSums, means: np.ndarray) -> float:
        previous_centres = self.centres
        inertia = stats.inertias.sum()
        shift = super().advance(stats, means)
        self.streak = (
            self.streak + 1 if inertia < self.inertia and stats.sizes.all() else 0
        )
        self.inertia = inertia
        self.next_to_measure = means + self.streak / (self.streak + 3) * (
            means - previous_centres
        )
        return shift


def _run_until_converged(
    points: PointBlocks, runs: Sequence[_LloydRun], restart_empty: bool = True
) -> list[Fit]:
    """Iterate all runs in shared passes, dropping each once it converges or reaches ``MAX_ITERATIONS``."""
    active_runs, tolerance = runs, TOLERANCE * points.variance
    while active_runs:
        stats = measure(points, [run.next_to_measure for run in active_runs])
        new_centres = (
            _reseed_empty_clusters(points, stats)
            if restart_empty
            else [sums.means for sums in stats]
        )
        active_runs = [
            run
            for run, sums, means in zip(active_runs, stats, new_centres, strict=True)
            if run.advance(sums, means) > tolerance and run.iterations < MAX_ITERATIONS
        ]
    final_stats = measure(points, [run.centres for run in runs])
    return [
        Fit(c.centres, c.sums, run.iterations)
        for c, run in zip(final_stats, runs, strict=True)
    ]


def _reseed_empty_clusters(
    points: PointBlocks, stats: Sequence[ClusterSums]
) -> list[np.ndarray]:
    """Return the cluster means, reseeding each empty cluster at the point farthest from its nearest centre."""
    models = [(sums.means, sums.sizes > 0) for sums in stats]
    while pending := [(means, in_use) for means, in_use in models if not in_use.all()]:

        def negate_distances(block: np.ndarray, *_: np.ndarray) -> list[np.ndarray]:
            return [
                -min_squared_distances(block, means[in_use])
                for means, in_use in pending
            ]

        for (means, in_use), (farthest,) in zip(
            pending, points.lowest(negate_distances, len(pending), 1), strict=True
        ):
            empty_idx = in_use.argmin()
            means[empty_idx], in_use[empty_idx] = farthest, True
    return [means for means, _ in models]
