"""A run-length Burrows-Wheeler (BWT) index sampled at run boundaries (Gagie, Navarro and Prezza, 2020).

Each index covers one shard of short texts within a task. Duplicate texts are sorted only once; their
copies just increase the run lengths.
"""

from collections.abc import Iterator

import numpy as np

from tripmosaic.llm.batches import changes, run_starts

# Two ranks and a position are packed into one 64-bit sort key.
POSITION_BITS = 21
MAX_SYMBOLS = 2**POSITION_BITS - 1
TERMINATOR = 0


class RunLengthIndex:
    """Stores each BWT run's symbol, its first row, that row's last-to-first (LF) mapping, and the suffix
    array samples at its first and last rows. The full suffix array is not retained.
    """

    def __init__(self, data: np.ndarray, lengths: np.ndarray, copies: np.ndarray):
        """Build the index from ``data``, the concatenated bytes of all texts."""
        self.symbols = np.insert(data.astype("<u2") + 1, np.cumsum(lengths), TERMINATOR)
        self.lengths = lengths
        suffix_array = build_suffix_array(self.symbols)
        row_offsets = np.cumsum(
            np.append(0, np.repeat(copies, lengths + 1)[suffix_array])
        )
        self.end_rows = row_offsets[np.argsort(suffix_array[: len(lengths)])]

        bwt = self.symbols[suffix_array - 1]
        run_bounds = np.append(run_starts(bwt), len(bwt))
        self.heads = bwt[run_bounds[:-1]]
        self.first_rows = row_offsets[run_bounds]
        self.first_samples = suffix_array[run_bounds[:-1]]
        self.last_samples = suffix_array[run_bounds[1:] - 1]
        self.by_symbol = np.argsort(self.heads, kind="stable")
        run_lengths = np.diff(self.first_rows)[self.by_symbol]
        self.targets = np.empty_like(run_lengths)
        self.targets[self.by_symbol] = np.cumsum(run_lengths) - run_lengths

        is_run_start = np.zeros((row_offsets[-1] // 64 + 1) * 64, dtype=bool)
        is_run_start[self.first_rows] = True
        self._marks = np.packbits(is_run_start, bitorder="little").view("<u8")
        self._marks_before = np.cumsum(np.append(0, np.bitwise_count(self._marks)))

    def run_of(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's run index, using a rank query on the bit vector of run starts."""
        word_index = rows >> 6
        shift = (63 - (rows & 63)).astype(np.uint64)
        return (
            self._marks_before[word_index]
            + np.bitwise_count(self._marks[word_index] << shift)
            - 1
        )

    def matching_statistics(
        self,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (text, offset, length) arrays for the longest substring at each offset that occurs elsewhere.

        All texts are traversed backwards in lockstep. The longest other match is in the row above or below.
        Within a run, the LF mapping preserves that neighbour and the match grows by one; at a run boundary,
        the samples give the match length with the new neighbour.
        """
        first_row_lcp, last_row_lcp = self._matches_between_runs()
        text_ids = np.argsort(-self.lengths, kind="stable")
        offsets = self.lengths[text_ids]
        rows = self.end_rows[text_ids]
        lcp_above = lcp_below = np.zeros(len(text_ids), dtype=np.int64)
        while n_active := np.count_nonzero(offsets):
            offsets = offsets[:n_active] - 1
            rows = rows[:n_active]
            runs = self.run_of(rows)
            offset_in_run = rows - self.first_rows[runs]
            lcp_above = np.where(
                offset_in_run == 0, first_row_lcp[runs], lcp_above[:n_active] + 1
            )
            lcp_below = np.where(
                rows + 1 == self.first_rows[runs + 1],
                last_row_lcp[runs],
                lcp_below[:n_active] + 1,
            )
            rows = self.targets[runs] + offset_in_run
            yield text_ids[:n_active], offsets, np.maximum(lcp_above, lcp_below)

    def _matches_between_runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the LCP lengths between each run's LF-mapped first and last rows and their adjacent rows."""
        prev_runs = self.by_symbol[:-1]
        next_runs = self.by_symbol[1:]
        same_symbol = (self.heads[prev_runs] == self.heads[next_runs]) & (
            self.heads[next_runs] != TERMINATOR
        )
        prev_runs = prev_runs[same_symbol]
        next_runs = next_runs[same_symbol]
        first_row_lcp, last_row_lcp = np.zeros((2, len(self.heads)), dtype=np.int32)
        first_row_lcp[next_runs] = last_row_lcp[prev_runs] = self._common(
            self.last_samples[prev_runs] - 1, self.first_samples[next_runs] - 1
        )
        return first_row_lcp, last_row_lcp

    def _common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each suffix pair, within text boundaries.

        Compares four symbols at a time.
        """
        padded = np.pad(self.symbols, (0, 3))
        words = np.ndarray(len(self.symbols), "<u8", padded, strides=padded.strides)
        max_lcp = (
            np.repeat(np.cumsum(self.lengths + 1) - 1, self.lengths + 1)[left] - left
        )
        lcp = np.zeros(len(left), dtype=np.int64)
        active_pairs = np.arange(len(left))
        for offset in range(0, max_lcp.max(initial=0), 4):
            diff_bits = (
                words[left[active_pairs] + offset] ^ words[right[active_pairs] + offset]
            )
            lcp[active_pairs] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 4
            active_pairs = active_pairs[diff_bits == 0]
            active_pairs = active_pairs[max_lcp[active_pairs] > offset + 4]
        return np.minimum(lcp, max_lcp)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size, prefix_len = len(symbols), 4
    if size > MAX_SYMBOLS:
        raise ValueError(f"A shard of the index holds at most {MAX_SYMBOLS:,} symbols")
    padded = np.pad(symbols.astype(np.int64) + 1, (0, prefix_len))
    prefixes = sum(
        padded[offset : offset + size] << 9 * (prefix_len - 1 - offset)
        for offset in range(prefix_len)
    )
    suffix_array = np.empty(size, dtype=np.int64)
    ranks = np.zeros(size + 1, dtype=np.int32)
    rows = positions = np.arange(size)
    while len(rows):
        keys = np.sort(prefixes << POSITION_BITS | positions)
        suffix_array[rows] = positions = keys & MAX_SYMBOLS
        is_group_start = changes(keys >> POSITION_BITS)
        ranks[positions] = group_ranks = (
            np.maximum.accumulate(rows * is_group_start) + 1
        )
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        rows, positions = rows[tied], positions[tied]
        prefixes = group_ranks[tied] << POSITION_BITS | ranks.take(
            positions + prefix_len, mode="clip"
        )
        prefix_len *= 2
    return suffix_array
