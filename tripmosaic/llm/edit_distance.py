"""Myers' bit-parallel edit distance (1999) between a pattern and the best-matching substring of a text.

Following the usual notation, ``vp``/``vn`` are the bit vectors of positive/negative vertical deltas in the
dynamic programming (DP) matrix, and ``hp``/``hn`` are the horizontal equivalents.
"""

import numpy as np


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance between ``pattern`` and any substring of ``text``.

    Python integers have arbitrary precision, so one integer holds a full DP column for any pattern length.
    """
    match_masks = {}
    for position, character in enumerate(pattern):
        match_masks[character] = match_masks.get(character, 0) | 1 << position
    column_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vp, vn = column_mask, 0
    min_distance = distance = len(pattern)
    for character in text:
        vp, vn, hp, hn = _next_column(match_masks.get(character, 0), vp, vn)
        vp &= column_mask
        distance += (hp >> last_row & 1) - (hn >> last_row & 1)
        min_distance = min(min_distance, distance)
    return min_distance


def substring_edit_distances(
    match_masks: np.ndarray,
    pattern_ids: np.ndarray,
    lengths: np.ndarray,
    text: np.ndarray,
    starts: np.ndarray,
    width: int,
) -> np.ndarray:
    """Compute substring edit distances for many (pattern, window) pairs in one vectorised pass.

    Each pattern has at most 64 symbols, and each window covers ``width`` symbols of ``text``.
    ``match_masks[pattern_id, symbol]`` is a bitmask of the positions where the symbol occurs in the pattern.
    """
    last_row_mask = np.uint64(1) << (lengths - 1).astype(np.uint64)
    vp = ~np.zeros(len(starts), dtype=np.uint64)
    vn = np.zeros(len(starts), dtype=np.uint64)
    min_distance = distance = lengths.astype(np.int8)
    flat_masks = match_masks.ravel()
    row_offsets = pattern_ids * match_masks.shape[1]
    for step in range(width):
        match_mask = flat_masks[row_offsets + text.take(starts + step, mode="clip")]
        vp, vn, hp, hn = _next_column(match_mask, vp, vn)
        distance = distance + (hp & last_row_mask != 0) - (hn & last_row_mask != 0)
        min_distance = np.minimum(min_distance, distance)
    return min_distance


def _next_column[Bits: (int, np.ndarray)](
    match_mask: Bits, vp: Bits, vn: Bits
) -> tuple[Bits, ...]:
    """Advance the DP matrix by one column and return its delta vectors (vp, vn, hp, hn)."""
    diagonal_zero = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
    hp = vn | ~(diagonal_zero | vp)
    hn = vp & diagonal_zero
    hp_shifted = hp << 1
    return hn << 1 | ~(diagonal_zero | hp_shifted), hp_shifted & diagonal_zero, hp, hn
