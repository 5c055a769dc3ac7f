"""Locality-sensitive hashing of unit vectors with the E8 lattice, the densest packing in eight dimensions."""

import math
from dataclasses import dataclass
from itertools import product

import numpy as np

# The 240 offsets from a lattice point to the centres of its adjacent cells.
NEIGHBOUR_OFFSETS = np.array(
    [step for step in product((-1, 0, 1), repeat=8) if sum(map(abs, step)) == 2]
    + [step for step in product((-0.5, 0.5), repeat=8) if sum(step) % 2 == 0]
)
# Standard deviation, per projected coordinate, of the difference between two vectors at the threshold.
SPREAD_AT_THRESHOLD = 0.142
# Values quantised to this step multiply and add exactly, so cell ids are deterministic across machines.
QUANTISATION_STEP = 2.0**-20
ROWS_PER_CHUNK = 64


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each point along the last axis (Conway and Sloane, 1982)."""
    integer_points = _nearest_d8(points)
    half_points = _nearest_d8(points - 0.5) + 0.5
    use_integer = ((points - integer_points) ** 2 - (points - half_points) ** 2).sum(
        axis=-1, keepdims=True
    ) <= 0
    return np.where(use_integer, integer_points, half_points)


def _nearest_d8(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    error = points - rounded
    max_error_mask = np.arange(8) == abs(error).argmax(axis=-1, keepdims=True)
    return rounded + np.copysign(
        max_error_mask * (rounded.sum(axis=-1, keepdims=True) % 2), error
    )


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH in which each of the ``tables`` randomly projects a vector to ``blocks`` * 8 coordinates.

    A vector's cell is the combination of the nearest lattice points of its blocks. A search also probes the
    ``probes`` adjacent cells with the closest boundaries. The defaults give about 97% recall for pairs at
    the ``threshold`` and nearly 100% for more similar pairs, while two unrelated vectors collide about once
    in 300 million. Beyond a few hundred million vectors, add a block and double the tables.
    """

    threshold: float = 0.95
    tables: int = 20
    blocks: int = 4
    probes: int = 2
    seed: int = 42

    def __post_init__(self):
        if not 0 < self.threshold < 1:
            raise ValueError("The cosine threshold must lie between 0 and 1")

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return cell ids indexed by vector, table and probe, with the vector's own cell first.

        An id modulo ``tables`` is its table index.
        """
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        shape = self.tables, self.blocks, 8
        scale = SPREAD_AT_THRESHOLD / math.sqrt(2 - 2 * self.threshold)
        projection = _quantise(
            rng.normal(scale=scale, size=(unit_vectors.shape[1], math.prod(shape)))
        )
        offset = _quantise(rng.uniform(0, 2, shape))
        multipliers = rng.integers(2**63, size=shape)

        hashes = np.empty(
            (len(unit_vectors), self.tables, 1 + self.probes), dtype=np.int64
        )
        for start in range(0, len(unit_vectors), ROWS_PER_CHUNK):
            rows = slice(start, start + ROWS_PER_CHUNK)
            points = (_quantise(unit_vectors[rows]) @ projection).reshape(
                -1, *shape
            ) + offset
            hashes[rows] = self._visits(points, multipliers)
        return (
            hashes // (2 * self.tables) * self.tables + np.arange(self.tables)[:, None]
        )

    def _visits(self, points: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        """Hash each point's own cell and the adjacent cells to probe.

        The hash is linear in the coordinates, so a neighbour's hash differs by the hash of its offset.
        """
        centres = nearest_e8(points)
        hashes = [((2 * centres).astype(np.int64) * multipliers).sum(axis=(2, 3))]
        proximity = ((points - centres).reshape(-1, 8) @ NEIGHBOUR_OFFSETS.T).reshape(
            len(points), self.tables, -1
        )
        for _ in range(self.probes):
            nearest_boundary = proximity.argmax(axis=2)
            np.put_along_axis(proximity, nearest_boundary[..., None], -np.inf, axis=2)
            block, neighbour = np.divmod(nearest_boundary, len(NEIGHBOUR_OFFSETS))
            delta = (2 * NEIGHBOUR_OFFSETS[neighbour]).astype(np.int64) * multipliers[
                np.arange(self.tables), block
            ]
            hashes.append(hashes[0] + delta.sum(axis=2))
        return np.stack(hashes, axis=2)


def _quantise(values: np.ndarray) -> np.ndarray:
    return np.rint(values / QUANTISATION_STEP) * QUANTISATION_STEP
