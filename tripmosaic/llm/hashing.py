"""Vectorised 64-bit hashing of NumPy arrays."""

from collections.abc import Iterable

import numpy as np

HASH_SEED = 42
# SplitMix64 constants (Steele, Lea and Flood, 2014).
GOLDEN, *SCRAMBLERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def extended(hashes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Return the hash of each sequence after appending one token, given the prefix ``hashes``."""
    mixed = hashes.view(np.uint64) * GOLDEN + tokens.view(np.uint64)
    buffer = np.empty_like(mixed)
    for shift, multiplier in zip((30, 27), SCRAMBLERS, strict=True):
        mixed ^= np.right_shift(mixed, shift, out=buffer)
        mixed *= multiplier
    mixed ^= np.right_shift(mixed, 31, out=buffer)
    return mixed.view(np.int64)


def spread(columns: Iterable[np.ndarray], shards: int) -> np.ndarray:
    """Hash-partition rows uniformly into shard ids, using multiply-shift as it is much faster than modulo."""
    mixed = np.uint64(0)
    for column in columns:
        mixed = column.view(np.uint64) + mixed
        mixed *= GOLDEN
    mixed >>= 32
    mixed *= shards
    mixed >>= 32
    return mixed.view(np.int64)
