"""Descriptive statistics, box plots and histograms from a single scan of the data.

The scan computes value counts. They are partially aggregated before the shuffle, so a dominant
value (a tip of zero, the minimum fare) causes no skew, and every later pass reads the counts
instead of the trips.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmosaic.functions.expressions import exprs, percent, explode_rows
from tripmosaic.functions.moments import is_constant, value_count
from tripmosaic.operators.quantiles import quantile_table
from tripmosaic.operators.reshape import unpivot
from tripmosaic.sources.scratch import materialise

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
SUMMARY_QUANTILES = {**QUARTILES, "p99": 0.99}
DESCRIBE_COLUMNS = ("n", "mean", "std", "min_value", "q1", "median", "q3", "max_value")
FENCE_IQR_MULTIPLIER = 1.5
HISTOGRAM_BINS = 60

# Floating-point tolerance for values that lie on an outlier fence or a bin edge.
BIN_EDGE_TOLERANCE = 1e-9


def count_trips_expr(condition: str) -> str:
    """Build a SQL aggregate that counts the trips whose value meets the condition."""
    return f"sum(IF({condition}, trips, 0))"


@dataclass(frozen=True)
class Distribution:
    """Value counts: ``all_counts`` holds the number of ``trips`` per group and ``value``, including null.

    A value may span several rows if a transform mapped distinct values to it. Groups are identified
    by ``keys`` and have low cardinality: measures, stages or clusters. Only tables with one row per
    group are broadcast.
    """

    all_counts: DataFrame
    keys: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        name_column: str = "measure",
        by: Sequence[str] = (),
        first_keys: bool = False,
    ) -> Self:
        """Count the values of numeric ``columns``, optionally grouped by the ``by`` columns.

        With ``first_keys``, also record the lowest ``trip_key`` for each value as ``first_key``.
        """
        id_columns = list(by)
        agg_exprs = ["count(*) AS trips"]
        if first_keys:
            id_columns.append("trip_key")
            agg_exprs.append("min(trip_key) AS first_key")
        counts = (
            unpivot(df, columns, name_column, id_columns)
            .groupBy(*by, name_column, "value")
            .agg(*exprs(*agg_exprs))
        )
        return cls(materialise(counts), (*by, name_column))

    @cached_property
    def counts(self) -> DataFrame:
        """The counts of non-null values."""
        return self.all_counts.filter("value IS NOT NULL")

    @cached_property
    def landmarks(self) -> DataFrame:
        """The quartiles and the 99th percentile of each group."""
        return quantile_table(self.counts, self.keys, SUMMARY_QUANTILES, weight="trips")

    def beside(self, per_group: DataFrame) -> DataFrame:
        """Broadcast-join a table with one row per group to the non-null counts."""
        return self.counts.join(F.broadcast(per_group), list(self.keys))

    def with_means(self, **extra_exprs: str) -> DataFrame:
        """Return all counts with the group ``mean`` and the mean of each named expression in ``extra_exprs``."""
        mean_exprs = (
            f"try_divide(sum(trips * {value_expr}), {value_count(value_expr, 'trips')}) AS {name}"
            for name, value_expr in {"mean": "value", **extra_exprs}.items()
        )
        per_group = self.all_counts.groupBy(*self.keys).agg(*exprs(*mean_exprs))
        return self.all_counts.join(F.broadcast(per_group), list(self.keys))

    def only(self, columns: Sequence[str]) -> Self:
        """Filter the distribution to a subset of the counted columns."""
        return type(self)(
            self.all_counts.filter(F.col(self.keys[-1]).isin(*columns)), self.keys
        )

    def mapped(self, value_expr: str, **key_exprs: str) -> Self:
        """Return the distribution of an expression of ``value``, grouped by the named ``key_exprs``."""
        group_exprs = (
            f"{expression} AS {key}" for key, expression in key_exprs.items()
        )
        return type(self)(
            self.all_counts.selectExpr(*group_exprs, f"{value_expr} AS value", "trips"),
            tuple(key_exprs),
        )

    def up_to_p99(self) -> Self:
        """Drop values above each group's 99th percentile, which would flatten a histogram."""
        trimmed = self.beside(self.landmarks).filter("value <= p99")
        return type(self)(trimmed.select(self.counts.columns), self.keys)

    def at_stages(self, stages: Mapping[str, str]) -> Self:
        """Return the distribution of each {stage: expression of ``value``}, with ``stage`` as a new key."""
        stage_rows = explode_rows(
            {"stage": f"'{stage}'", "value": value_expr}
            for stage, value_expr in stages.items()
        )
        return type(self)(
            self.counts.selectExpr(*self.keys, stage_rows, "trips"),
            (*self.keys, "stage"),
        )

    def describe(self) -> DataFrame:
        """Compute count, mean, sample std, min, max, quantiles and percentages of negatives and zeros."""
        # The median is within one standard deviation of the mean, so centring on it avoids cancellation.
        squares_about_median = "sum(trips * (value - median) * (value - median))"
        squares_about_mean = f"{squares_about_median} - pow(sum(trips * (value - median)), 2) / sum(trips)"
        return (
            self.beside(self.landmarks)
            .groupBy(*self.keys, *SUMMARY_QUANTILES)
            .agg(
                *exprs(
                    "sum(trips) AS n",
                    f"IF({is_constant('value')}, min(value), sum(trips * value) / sum(trips)) AS mean",
                    f"sqrt(try_divide({squares_about_mean}, sum(trips) - 1)) AS std",
                    "min(value) AS min_value",
                    "max(value) AS max_value",
                    f"{percent(count_trips_expr('value < 0'), 'sum(trips)')} AS negative_pct",
                    f"{percent(count_trips_expr('value = 0'), 'sum(trips)')} AS zero_pct",
                )
            )
        )

    def boxes(self) -> DataFrame:
        """Compute box plot statistics: quartiles, whiskers and the number of outliers beyond the fences."""
        fence_offset = f"{FENCE_IQR_MULTIPLIER}D * (q3 - q1)"
        within_fences = f"value BETWEEN q1 - {fence_offset} - {BIN_EDGE_TOLERANCE} AND q3 + {fence_offset} + {BIN_EDGE_TOLERANCE}"
        return (
            self.beside(self.landmarks)
            .selectExpr("*", f"{within_fences} AS inside")
            .groupBy(*self.keys)
            .agg(
                *exprs(
                    "sum(trips) AS n",
                    "min(q1) AS q1",
                    "min(median) AS median",
                    "min(q3) AS q3",
                    "min(IF(inside, least(value, q1), q1)) AS whisker_low",
                    "max(IF(inside, greatest(value, q3), q3)) AS whisker_high",
                    f"{count_trips_expr('NOT inside')} AS outliers",
                )
            )
        )

    def histogram(self, bins: int = HISTOGRAM_BINS) -> DataFrame:
        """Count trips in equal-width bins from each group's minimum to its maximum, including empty bins.

        Bins include their lower edge; the last also includes its upper edge. A constant group gets a
        range of one unit.
        """
        margin = "IF(min(value) = max(value), 0.5D, 0D)"
        low = f"(min(value) - {margin})"
        high = f"(max(value) + {margin})"
        ranges = self.counts.groupBy(*self.keys).agg(
            *exprs(f"{low} AS low", f"({high} - {low}) / {bins} AS width")
        )
        range_columns = (*self.keys, "low", "width")
        bin_no = f"int(least(floor((value - low) / width + {BIN_EDGE_TOLERANCE}), {bins - 1}))"
        binned = self.beside(ranges).selectExpr(
            *range_columns, f"{bin_no} AS bin_no", "trips"
        )
        empty_bins = ranges.selectExpr(
            *range_columns, f"explode(sequence(0, {bins - 1})) AS bin_no", "0L AS trips"
        )
        return (
            binned.unionByName(empty_bins)
            .groupBy(*range_columns, "bin_no")
            .agg(F.expr("sum(trips) AS trips"))
            .selectExpr(
                *self.keys,
                "bin_no",
                "low + bin_no * width AS bin_low",
                "low + (bin_no + 1) * width AS bin_high",
                "trips",
            )
        )

    def bars_or_histogram(self, max_bars: int, bins: int) -> DataFrame:
        """Return one bar per value for groups with at most ``max_bars`` distinct values, else a histogram."""
        distinct_values = self.counts.groupBy(*self.keys, "value").agg(
            F.expr("sum(trips) AS trips")
        )
        cardinality_flags = distinct_values.groupBy(*self.keys).agg(
            F.expr(f"count(*) <= {max_bars} AS few")
        )
        counts = Distribution(distinct_values, self.keys).beside(cardinality_flags)
        bars = counts.filter("few").selectExpr(
            *self.keys,
            f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY value) - 1 AS bin_no",
            "'bar' AS kind",
            "value AS bin_low",
            "value AS bin_high",
            "trips",
        )
        high_cardinality = Distribution(counts.filter("NOT few").drop("few"), self.keys)
        return bars.unionByName(
            high_cardinality.histogram(bins).selectExpr("*", "'histogram' AS kind")
        )
