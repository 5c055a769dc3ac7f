"""Helpers for resizing a task's Arrow batches to bound the memory used by NumPy code."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tripmosaic.sources.settings import overridden


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit Arrow batches to a few megabytes. Both the JVM and Python buffer them off-heap."""
    return overridden(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def split_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``max_bytes`` of ``column`` before their last value. Values are not split."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy()
        offsets = np.cumsum(lengths) - lengths
        for start, end in pairwise([*run_starts(offsets // max_bytes), len(batch)]):
            yield batch[start:end]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by ``keys`` so that no group spans two batches.

    A batch holds at most ``max_rows`` rows before its last group. The caller must bound the group sizes.
    """
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        group_starts = run_starts(*(batch[key].to_numpy() for key in keys))
        splits = group_starts[run_starts(group_starts // max_rows)]
        for start, end in pairwise(splits):
            yield batch[start:end]
        pending = [batch[splits[-1] :]]
    yield from pending


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and every row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), dtype=bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    return np.flatnonzero(changes(*columns))


def run_bounds(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return, for every row, the start and exclusive end of its run of equal rows."""
    starts = run_starts(*columns)
    lengths = np.diff(starts, append=len(columns[0]))
    return np.repeat(starts, lengths), np.repeat(starts + lengths, lengths)


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges into parallel arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - np.cumsum(lengths) + lengths)[range_ids],
    )
