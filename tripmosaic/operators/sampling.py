"""Deterministic random sampling: rows are selected by a hash of their key, not by their position."""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame

from tripmosaic.errors import InputError, TooFewRowsError
from tripmosaic.functions.expressions import double
from tripmosaic.sources.scratch import materialise

SEED = 42
MAX_LOTTERIES = 8


def sample_key_expr(seed: int, salt: int = 0) -> str:
    """Return SQL for a pseudorandom 64-bit sample key per trip, independent across salts for the same seed.

    The hash is a permutation of 64-bit keys, so no two trips share a sample key.
    """
    return f"xxhash64({int(seed)}L, {int(salt)}, trip_key)"


def draw(seed: int, salt: int = 0) -> str:
    """Return SQL that maps the sample key to a uniform value in [0, 1)."""
    return f"(shiftright({sample_key_expr(seed, salt)}, 11) / {2**53}D + 0.5D)"


def exact_sample(
    frame: DataFrame,
    size: int,
    seed: int = SEED,
    fail_if_short: bool = False,
    rows: int | None = None,
) -> DataFrame:
    """Return the ``size`` rows with the lowest sample keys, or all rows if there are at most ``size``.

    The same keys and seed give the same sample under any row order or partitioning. The table is not sorted
    or shuffled: the cutoff key is known to lie in a narrow band, so one pass over the keys
    counts those below the band and collects the few inside it (Meng, 2013). The sample is then a
    filter on the cutoff. Pass ``rows`` to skip the count when the row count is already known.
    """
    if size < 0:
        raise ValueError(f"A sample cannot have {size} rows")
    rows = frame.count() if rows is None else rows
    if rows < size and fail_if_short:
        raise TooFewRowsError(
            f"A sample of {size:,} rows was asked for, but there are {rows:,}"
        )
    if rows <= size:
        return frame
    if size == 0:
        return frame.limit(0)

    # Over ten standard deviations: by the Chernoff bound, the band misses the cutoff with probability under 1e-21.
    margin = 10 * math.sqrt(size) + 100
    low = double((size - margin) / rows)
    high = double((size + margin) / rows)
    # The band can still miss if the input was already sampled by the same keys, so retry with the next salt.
    for salt in range(MAX_LOTTERIES):
        key_expr = sample_key_expr(seed, salt)
        uniform_expr = draw(seed, salt)
        num_accepted, band_keys = frame.selectExpr(
            f"count_if({uniform_expr} < {low})",
            f"sort_array(collect_list(IF({uniform_expr} BETWEEN {low} AND {high}, {key_expr}, NULL)))",
        ).first()
        if len(set(band_keys)) < len(band_keys):
            break
        if num_accepted < size <= num_accepted + len(band_keys):
            return frame.filter(f"{key_expr} <= {band_keys[size - num_accepted - 1]}L")
    raise InputError("An exact sample needs a trip_key that is unique")


def materialise_sample(
    frame: DataFrame, size: int, rows: int, seed: int = SEED
) -> DataFrame:
    """Materialise an ``exact_sample`` into a few files, so that later reads do not rescan the source table."""
    if rows <= size:
        return frame
    return materialise(
        exact_sample(frame, size, seed, rows=rows).repartition("trip_key")
    )


def materialise_nested_samples(
    frame: DataFrame, sizes: Iterable[int], rows: int
) -> dict[int, DataFrame]:
    """Materialise a sample of each size. Samples take the lowest keys, so each is drawn from the next larger one."""
    samples = {}
    for size in sorted(set(sizes), reverse=True):
        frame = samples[size] = materialise_sample(frame, size, rows)
    return samples
