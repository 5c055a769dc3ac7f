"""Compute exact quantiles without sorting the values or collecting a group in one task.

Spark's ``percentile`` keeps every distinct value of a group in one task's memory, and
``percentile_approx`` sends a sketch from every task to a single one. This module only counts values, in
ordered buckets that also track their minimum and maximum. Cumulative counts locate the bucket holding a
target rank; if its bounds do not determine the value, only that bucket is split and counted again. The
initial buckets are finer than a cent, a thousandth of a mile or a second, so recorded amounts take one pass.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tripmosaic.columns import to_ddl
from tripmosaic.functions.expressions import double, exprs, first_match
from tripmosaic.sources.small import collect_bounded_rows, create_small_df

# Buckets per unit of log(1 + |value|), and sub-buckets per refinement. Magnitudes above MAX_MAGNITUDE
# share one bucket, which limits a group to 3.7 million buckets regardless of its values.
NUM_BUCKETS = 65_536
MAX_MAGNITUDE = 1e12


class Quantiles(NamedTuple):
    """A group's value count and its quantiles, in the order requested."""

    total: int
    values: list[float]


@dataclass(frozen=True)
class _RankRange:
    """The values from ``low`` to ``high``, which occupy the zero-based ranks ``first`` to ``last``."""

    low: float
    high: float
    first: int
    last: int

    def value_at(self, rank: int, tolerance: float) -> float | None:
        """Return the value at ``rank``, within ``tolerance`` ranks, or None if the bounds do not determine it."""
        from_low = rank - self.first
        from_high = self.last - rank
        if self.low != self.high and min(from_low, from_high) > tolerance:
            return None
        return self.low if from_low <= from_high else self.high


def group_quantiles(
    values_df: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[float],
    weight: str = "1L",
    rank_error: float = 0,
) -> dict[tuple, Quantiles]:
    """Return the quantiles of ``value`` per group, linearly interpolated at zero-based rank q(n-1).

    Groups may be of any size but must be few, such as measures or clusters. ``weight`` is each row's
    frequency weight. Nulls are ignored, and groups without values are omitted. A ``rank_error``
    above 0, as a fraction of the group size, avoids the extra passes that continuous values can need.
    """
    values_df = values_df.filter("value IS NOT NULL").selectExpr(
        *keys, "value", f"{weight} AS weight"
    )
    ranges, totals = _find_initial_ranges(values_df, keys, probabilities)

    def value_at(group: tuple, rank: int) -> float | None:
        return ranges[group, rank].value_at(rank, rank_error * totals[group])

    def interpolate(group: tuple, position: float) -> float:
        lower, upper = (value_at(group, rank) for rank in _bounding_ranks(position))
        return lower + (upper - lower) * (position % 1) if lower != upper else lower

    while unresolved := {
        target: rank_range
        for target, rank_range in ranges.items()
        if value_at(*target) is None
    }:
        ranges |= _refine_ranges(values_df, keys, unresolved)
    return {
        group: Quantiles(
            total,
            [
                interpolate(group, probability * (total - 1))
                for probability in probabilities
            ],
        )
        for group, total in totals.items()
    }


def quantile_table(
    values_df: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    weight: str = "1L",
    rank_error: float = 0,
) -> DataFrame:
    """Return ``group_quantiles`` as a DataFrame with the keys, ``total``, and a named column per probability."""
    quantiles_by_group = group_quantiles(
        values_df, keys, list(probabilities.values()), weight, rank_error
    )
    dtypes = {
        **dict(values_df.select(*keys).dtypes),
        "total": "bigint",
        **dict.fromkeys(probabilities, "double"),
    }
    rows = [
        (*group, total, *quantiles)
        for group, (total, quantiles) in quantiles_by_group.items()
    ]
    return create_small_df(values_df.sparkSession, rows, to_ddl(dtypes))


def _bounding_ranks(position: float) -> tuple[int, int]:
    return math.floor(position), math.ceil(position)


def _rank_buckets(
    values_df: DataFrame, keys: Sequence[str], bucket_expr: str
) -> DataFrame:
    """Return each bucket's minimum, maximum and rank range; ``bucket_expr`` must be non-decreasing in ``value``."""
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING"
    return (
        values_df.groupBy(*keys, F.expr(f"{bucket_expr} AS bucket"))
        .agg(*exprs("sum(weight) AS n", "min(value) AS low", "max(value) AS high"))
        .selectExpr(
            "*",
            f"sum(n) OVER ({window_prefix} AND CURRENT ROW) AS so_far",
            f"sum(n) OVER ({window_prefix} AND UNBOUNDED FOLLOWING) AS total",
        )
        .selectExpr(
            *keys,
            "low",
            "high",
            "so_far - n AS first_rank",
            "so_far - 1 AS last_rank",
            "total",
        )
    )


def _bucket_to_range(bucket: Row, offset: int = 0) -> _RankRange:
    return _RankRange(
        bucket.low, bucket.high, offset + bucket.first_rank, offset + bucket.last_rank
    )


def _find_initial_ranges(
    values_df: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> tuple[dict[tuple, _RankRange], dict[tuple, int]]:
    """Return the range of every target (group, rank), at most two per quantile, and each group's size."""
    log_magnitude = f"log1p(least(abs(value), {double(MAX_MAGNITUDE)}))"
    buckets_df = _rank_buckets(
        values_df, keys, f"floor(signum(value) * {log_magnitude} * {NUM_BUCKETS})"
    )
    positions = (
        f"{double(probability)} * (total - 1)" for probability in probabilities
    )
    has_target_rank = " OR ".join(
        f"({pos} > first_rank - 1 AND {pos} < last_rank + 1)" for pos in positions
    )

    ranges, totals = {}, {}
    for bucket in collect_bounded_rows(
        buckets_df.filter(has_target_rank), "The quantiles of all groups"
    ):
        group = tuple(bucket[key] for key in keys)
        rank_range = _bucket_to_range(bucket)
        totals[group] = bucket.total
        for probability in probabilities:
            for rank in _bounding_ranks(probability * (bucket.total - 1)):
                if rank_range.first <= rank <= rank_range.last:
                    ranges[group, rank] = rank_range
    return ranges, totals


def _refine_ranges(
    values_df: DataFrame, keys: Sequence[str], unresolved: dict[tuple, _RankRange]
) -> dict[tuple, _RankRange]:
    """Split each range evenly and keep the sub-bucket holding its target rank. Each endpoint gets its own bucket."""
    targets = list(unresolved)
    ranges_df = create_small_df(
        values_df.sparkSession,
        [
            (*group, index, rank_range.low, rank_range.high, rank - rank_range.first)
            for index, ((group, rank), rank_range) in enumerate(unresolved.items())
        ],
        f"{values_df.select(*keys).schema.toDDL()}, search_no int, start double, stop double, wanted bigint",
    )
    in_range_df = values_df.join(F.broadcast(ranges_df), list(keys)).filter(
        "value BETWEEN start AND stop"
    )
    bucket_expr = first_match(
        [("value = start", "-1"), ("value = stop", str(NUM_BUCKETS + 1))],
        otherwise=f"floor((value - start) / (stop - start) * {NUM_BUCKETS})",
    )
    buckets_df = _rank_buckets(in_range_df, ["search_no", "wanted"], bucket_expr)
    matches = collect_bounded_rows(
        buckets_df.filter("wanted BETWEEN first_rank AND last_rank"),
        "The quantiles of all groups",
    )
    return {
        targets[row.search_no]: _bucket_to_range(
            row, unresolved[targets[row.search_no]].first
        )
        for row in matches
    }
