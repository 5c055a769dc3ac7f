"""Hamming distance search over 64-bit fingerprints in a bit-sliced layout, one bit plane per word."""

import numpy as np

from tripmosaic.llm.batches import expand_ranges

LANES = 64
ALL_LANES = np.uint64(2**LANES - 1)
PLANES_BETWEEN_CHECKS = 8


class BitPlanes:
    """Blocks of 64 fingerprints, transposed: bit ``i`` of ``planes[p, b]`` is bit ``p`` of row ``64b + i``.

    Each bitwise operation on a word therefore updates the distances to 64 fingerprints at once.
    """

    def __init__(self, fingerprints: np.ndarray):
        self.fingerprints = fingerprints
        padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
        by_plane = np.ascontiguousarray(unpack_bits(padded).T)
        self.planes = np.packbits(by_plane, axis=1, bitorder="little").view("<u8")

    def within(
        self, rows: np.ndarray, ends: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return index pairs within Hamming distance ``radius``.

        Each of ``rows`` is compared with the rows after it, up to its exclusive bound in ``ends``.
        """
        first_blocks = (rows + 1) // LANES
        query_ids, blocks = expand_ranges(
            first_blocks, (ends - 1) // LANES - first_blocks + 1
        )
        rows, offsets = rows[query_ids], blocks * LANES
        exceeded = _low_lanes_mask(rows + 1 - offsets) | ~_low_lanes_mask(
            ends[query_ids] - offsets
        )

        # Bias the counters so that a carry out of the top bit means the distance exceeds the radius.
        width = max(radius.bit_length(), 1)
        bias = 2**width - 1 - radius
        counter_bits = [
            np.full(len(rows), ALL_LANES * (bias >> bit & 1)) for bit in range(width)
        ]
        for first_plane in range(0, LANES, PLANES_BETWEEN_CHECKS):
            queries = self.fingerprints[rows]
            for plane in range(first_plane, first_plane + PLANES_BETWEEN_CHECKS, 2):
                a, b = (
                    self.planes[p, blocks] ^ (queries >> p & 1) * ALL_LANES
                    for p in (plane, plane + 1)
                )
                counter_bits[0], carry = _carry_save_add(counter_bits[0], a, b)
                for bit in range(1, width):
                    counter_bits[bit], carry = (
                        counter_bits[bit] ^ carry,
                        counter_bits[bit] & carry,
                    )
                exceeded |= carry
            active = exceeded != ALL_LANES
            rows, blocks, exceeded, *counter_bits = (
                arr[active] for arr in (rows, blocks, exceeded, *counter_bits)
            )
        matches, lanes = np.nonzero(unpack_bits(~exceeded))
        return rows[matches], blocks[matches] * LANES + lanes


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        words.astype("<u8", copy=False).view(np.uint8), bitorder="little"
    ).reshape(-1, LANES)


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    partial_sum = a ^ b
    return partial_sum ^ c, a & b | partial_sum & c


def _low_lanes_mask(count: np.ndarray) -> np.ndarray:
    return ~(ALL_LANES << np.clip(count, 0, LANES).astype(np.uint64))
