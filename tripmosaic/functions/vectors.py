"""Pass numeric columns to NumPy as one array column, which Arrow transfers faster than separate columns."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa


def vector(expressions: Iterable[str]) -> str:
    """Combine the expressions into an array of doubles."""
    return f"array({', '.join(f'double({expression})' for expression in expressions)})"


def as_block(vectors: pa.ListArray) -> np.ndarray:
    """Convert a non-empty batch of vectors to a matrix with one column per vector. Nulls become NaN."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(len(vectors), -1).T)
