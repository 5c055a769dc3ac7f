"""A full-covariance Gaussian mixture model, for segments that are not spherical.

MLlib's implementation has no ridge regularisation on the covariances, so a component collapses onto any
flag that is constant within it. Each expectation-maximisation (EM) step here is one pass over all points.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmosaic.clustering.blocks import PointBlocks
from tripmosaic.clustering.centres import DEFAULT_K
from tripmosaic.clustering.geometry import membership
from tripmosaic.clustering.seeding import random_starts
from tripmosaic.columns import FEATURES
from tripmosaic.functions.vectors import as_block, vector
from tripmosaic.sources.small import create_small_df

RIDGE = 0.01
MIXTURE_STARTS = 8
MAX_STEPS = 200

# The fit stops when a step changes the mean log-likelihood by less than this.
TOLERANCE = 5e-4

# Clip log odds here: lower values do not affect the sums, and floating-point underflow is very slow.
MIN_LOG_ODDS = -500.0


class EStepResult(NamedTuple):
    """Statistics from the expectation step. All fields are additive across blocks."""

    moments: np.ndarray
    points_won: np.ndarray
    summed_log_density: float

    @property
    def log_likelihood(self) -> float:
        return float(self.summed_log_density / self.points_won.sum())


@dataclass(frozen=True, eq=False)
class Mixture:
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def from_moments(cls, moments: np.ndarray) -> Self:
        """Run the maximisation step on ``weighted_moments`` summed over all points."""
        mass = np.maximum(moments[:, 0, 0], np.finfo(float).eps)
        means = moments[:, 0, 1:] / mass[:, None]
        scatter = (
            moments[:, 1:, 1:] / mass[:, None, None]
            - means[:, :, None] * means[:, None, :]
        )
        covariances = (scatter + scatter.transpose(0, 2, 1)) / 2
        return cls(
            mass / mass.sum(), means, covariances + RIDGE * np.eye(means.shape[1])
        )

    @cached_property
    def coefficients(self) -> np.ndarray:
        """Coefficients of each component's weighted log density as a linear function of a point's ``products``."""
        dimensions = self.means.shape[1]
        cholesky_factors = np.linalg.cholesky(self.covariances)
        half_log_dets = np.log(np.diagonal(cholesky_factors, axis1=1, axis2=2)).sum(
            axis=1
        )
        inverse_factors = np.linalg.inv(cholesky_factors)
        whitening = np.concatenate(
            [-inverse_factors @ self.means[:, :, None], inverse_factors], axis=2
        )
        quadratic_forms = -whitening.transpose(0, 2, 1) @ whitening / 2
        quadratic_forms[:, 0, 0] += (
            np.log(self.weights) - half_log_dets - dimensions / 2 * math.log(math.tau)
        )
        rows, columns = np.triu_indices(dimensions + 1)
        return np.ascontiguousarray(
            quadratic_forms[:, rows, columns] * np.where(rows == columns, 1, 2)
        )

    def posterior(self, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probability of each component (row) for each point (column), and the log densities."""
        return self._posterior(products(block))

    def expect(self, block: np.ndarray, terms: np.ndarray | None = None) -> EStepResult:
        """Run the expectation step on a block. Pass its ``products`` as ``terms`` to reuse them across mixtures."""
        terms = products(block) if terms is None else terms
        responsibilities, log_densities = self._posterior(terms)
        counts = np.array(
            [
                np.count_nonzero(row)
                for row in responsibilities == responsibilities.max(axis=0)
            ]
        )
        if counts.sum() > block.shape[1]:
            counts = np.bincount(
                responsibilities.argmax(axis=0), minlength=len(responsibilities)
            )
        return EStepResult(
            weighted_moments(terms, responsibilities), counts, log_densities.sum()
        )

    def _posterior(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        odds = self.coefficients @ terms
        max_log_density = odds.max(axis=0)
        odds -= max_log_density
        np.exp(np.maximum(odds, MIN_LOG_ODDS, out=odds), out=odds)
        total = odds.sum(axis=0)
        odds *= 1 / total
        return odds, max_log_density + np.log(total)

    def assign(
        self, points_df: DataFrame, features: Sequence[str] = FEATURES
    ) -> DataFrame:
        """Add each point's most probable ``component`` and its ``probability``. Ties go to the lowest index."""

        @F.arrow_udf("component int, probability double")
        def predict_component(vectors: pa.Array) -> pa.Array:
            responsibilities, _ = self.posterior(as_block(vectors))
            fields = [
                responsibilities.argmax(axis=0).astype(np.int32),
                responsibilities.max(axis=0),
            ]
            return pa.StructArray.from_arrays(fields, ["component", "probability"])

        scored_df = points_df.withColumn(
            "_likeliest", predict_component(F.expr(vector(features)))
        )
        return scored_df.select(*points_df.columns, "_likeliest.*")


class MixtureFit(NamedTuple):
    """A fitted mixture and its E-step statistics on the training data."""

    mixture: Mixture
    expectation: EStepResult

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per component with its parameters, assigned trip count and the mean log-likelihood."""
        mixture, expectation = self
        trip_counts = expectation.points_won.astype(np.int64)
        columns = (
            column.tolist()
            for column in (
                mixture.weights,
                mixture.means,
                mixture.covariances,
                trip_counts,
            )
        )
        return create_small_df(
            spark,
            [
                (i, *row, expectation.log_likelihood)
                for i, row in enumerate(zip(*columns, strict=True))
            ],
            "component int, weight double, mean array<double>, covariance array<array<double>>,"
            " trips bigint, log_likelihood double",
        )


def products(block: np.ndarray) -> np.ndarray:
    """Return one row per pairwise product of (1, x). Log densities and moments are both linear in these."""
    augmented = np.vstack([np.ones(block.shape[1]), block])
    terms = np.empty((math.comb(len(augmented) + 1, 2), block.shape[1]))
    for axis, indices in enumerate(_product_indices(len(augmented))):
        np.multiply(
            augmented[axis],
            augmented[axis:],
            out=terms[indices[axis] : indices[-1] + 1],
        )
    return terms


def weighted_moments(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum the weighted ``products`` into one matrix of zeroth, first and second moments per row of weights."""
    return (weights @ terms.T)[:, _product_indices(math.isqrt(2 * len(terms)))]


def _product_indices(num_factors: int) -> np.ndarray:
    """Return the row index in ``products`` for each pair of factors."""
    low, high = np.sort(np.indices((num_factors, num_factors)), axis=0)
    return low * num_factors - low * (low + 1) // 2 + high


def fit_mixture(
    points: PointBlocks,
    num_components: int = DEFAULT_K,
    num_starts: int = MIXTURE_STARTS,
    drawn: Sequence[np.ndarray] = (),
) -> MixtureFit:
    """Fit several starts to all points and return the most likely. Starts share passes until each converges.

    Pass existing ``random_starts`` for these points as ``drawn`` to skip seeding.
    """
    num_factors = len(points.features) + 1
    shapes = [(num_components, num_factors, num_factors), (num_components,), ()]
    if len(drawn) < num_starts:
        drawn = random_starts(points, {num_components: num_starts}, num_components)[
            num_components
        ]
    initial_moments = points.total(
        partial(_moments_by_cluster, seeds=drawn[:num_starts]), shapes[:1] * num_starts
    )

    fits = {}
    unconverged = dict(enumerate(map(Mixture.from_moments, initial_moments)))
    for _ in range(MAX_STEPS):
        mixtures, unconverged = unconverged, {}
        sums = points.total(
            partial(_run_e_steps, mixtures=list(mixtures.values())),
            shapes * len(mixtures),
        )
        for (start, mixture), fields in zip(
            mixtures.items(), batched(sums, len(shapes)), strict=True
        ):
            e_step = EStepResult(*fields)
            if (
                start not in fits
                or abs(e_step.log_likelihood - fits[start].expectation.log_likelihood)
                >= TOLERANCE
            ):
                unconverged[start] = Mixture.from_moments(e_step.moments)
            fits[start] = MixtureFit(mixture, e_step)
        if not unconverged:
            break
    return max(fits.values(), key=lambda fit: round(fit.expectation.log_likelihood, 9))


def _moments_by_cluster(
    block: np.ndarray, seeds: Sequence[np.ndarray]
) -> list[np.ndarray]:
    terms = products(block)
    return [
        weighted_moments(terms, membership(block, centres).astype(float))
        for centres in seeds
    ]


def _run_e_steps(block: np.ndarray, mixtures: Sequence[Mixture]) -> list[np.ndarray]:
    terms = products(block)
    return [field for mixture in mixtures for field in mixture.expect(block, terms)]
