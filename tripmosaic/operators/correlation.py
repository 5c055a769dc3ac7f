"""Single-pass covariances and Pearson correlations between columns.

Each task reduces its partition to one set of moments per column pair with four matrix products, which
is an order of magnitude cheaper than a hundred separate aggregates. Spark then merges these moments.
"""

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmosaic.functions.expressions import exprs
from tripmosaic.functions.vectors import as_block, vector
from tripmosaic.sources.small import create_small_df

# Two measures are considered redundant if their absolute correlation exceeds this threshold.
HIGH_CORRELATION = 0.8

_MOMENTS_SCHEMA = (
    "i bigint, j bigint, n bigint, products double,"
    " mean_x double, squares_x double, low_x double, high_x double,"
    " mean_y double, squares_y double, low_y double, high_y double"
)


def compute_pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ordered column pair: a, b, a_is_earlier, n, mean_a, covariance and r.

    Each pair uses the ``n`` rows in which neither column is null or NaN. ``covariance`` is the
    population covariance; ``r`` is null if either column is constant on those rows.
    """
    vectors = df.selectExpr(f"{vector(columns)} AS vector")
    pair_window = "OVER (PARTITION BY i, j)"
    mean_offsets = (
        f"mean_{side} - sum(n * mean_{side}) {pair_window} / sum(n) {pair_window} AS off_{side}"
        for side in "xy"
    )
    pooled_moments = (
        vectors.mapInArrow(_compute_partition_moments, _MOMENTS_SCHEMA)
        .selectExpr("*", *mean_offsets)
        .groupBy("i", "j")
        .agg(
            *exprs(
                "sum(n) AS n",
                "sum(n * mean_x) / sum(n) AS mean_x",
                "sum(n * mean_y) / sum(n) AS mean_y",
                "min(low_x) = max(high_x) OR min(low_y) = max(high_y) AS has_constant",
                "sum(products + n * off_x * off_y) AS products",
                "sum(squares_x + n * off_x * off_x) AS squares_x",
                "sum(squares_y + n * off_y * off_y) AS squares_y",
            )
        )
    )
    ordered_pairs = product(enumerate(columns), repeat=2)
    all_pairs = create_small_df(
        df.sparkSession,
        [(min(i, j), max(i, j), a, b, i < j) for (i, a), (j, b) in ordered_pairs],
        "i bigint, j bigint, a string, b string, a_is_earlier boolean",
    )
    r = "try_divide(products, sqrt(squares_x * squares_y))"
    return all_pairs.join(pooled_moments, ["i", "j"], "left").selectExpr(
        "a",
        "b",
        "a_is_earlier",
        "coalesce(n, 0) AS n",
        "IF(a_is_earlier, mean_x, mean_y) AS mean_a",
        "IF(has_constant, 0D, products / n) AS covariance",
        f"IF(has_constant, NULL, {r} / greatest(abs({r}), 1D)) AS r",
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's central moments. Matrix cell [i, j] covers column i where j is not missing."""
    totals = 0
    shift = None
    minima = np.inf
    maxima = -np.inf
    for batch in filter(len, batches):
        values = as_block(batch[0])
        present = ~np.isnan(values)
        if shift is None:
            # Centre on the first batch's mean so that a large offset does not cause precision loss.
            shift = np.nansum(values, axis=1) / np.maximum(present.sum(axis=1), 1)
        mask = present.astype(float)
        shifted = np.where(present, values - shift[:, None], 0)
        totals += np.array(
            [mask @ mask.T, shifted @ mask.T, shifted**2 @ mask.T, shifted @ shifted.T]
        )
        minima = np.fmin(minima, _pairwise_extremes(np.fmin, values, present))
        maxima = np.fmax(maxima, _pairwise_extremes(np.fmax, values, present))
    if shift is None:
        return

    counts, sums, squares, products = totals
    i, j = np.nonzero(np.triu(counts))
    n = counts[i, j]
    moments = {"i": i, "j": j, "n": n.astype(np.int64)}
    moments["products"] = (
        np.where(i == j, squares[i, j], products[i, j]) - sums[i, j] * sums[j, i] / n
    )
    for side, index in (("x", (i, j)), ("y", (j, i))):
        moments[f"mean_{side}"] = shift[index[0]] + sums[index] / n
        moments[f"squares_{side}"] = squares[index] - sums[index] ** 2 / n
        moments[f"low_{side}"], moments[f"high_{side}"] = minima[index], maxima[index]
    yield pa.record_batch(moments)


def _pairwise_extremes(
    ufunc: np.ufunc, values: np.ndarray, present: np.ndarray
) -> np.ndarray:
    overall = ufunc.reduce(values, axis=1)
    return np.column_stack(
        [
            (
                overall
                if row_mask.all()
                else ufunc.reduce(values, axis=1, where=row_mask, initial=np.nan)
            )
            for row_mask in present
        ]
    )
