"""Profile and label clusters using trip metrics in their original units.

Everything after the first aggregation operates on one row per cluster.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmosaic.columns import LOGGED_MEASURES, PROFILE_METRICS
from tripmosaic.functions.expressions import exprs, percent, explode_rows, texts
from tripmosaic.functions.moments import mean
from tripmosaic.functions.naming import LABEL_RULES, segment_label
from tripmosaic.operators.distributions import Distribution

MEAN_COLUMNS = tuple(f"{metric}_mean" for metric in PROFILE_METRICS)

# A clustering is balanced when its smallest-to-largest cluster size ratio exceeds this threshold.
MIN_SIZE_BALANCE = 0.3

# Radar chart axes, in drawing order.
RADAR_SPOKES = {
    "Miles": "trip_miles",
    "Fare": "base_passenger_fare",
    "Airport": "is_airport_trip",
    "Congestion": "is_congestion_zone",
    "Tip": "has_tip",
    "Duration": "trip_duration_min",
}


def cluster_means(
    labelled_df: DataFrame, by: Sequence[str] = ("cluster",), also: Sequence[str] = ()
) -> DataFrame:
    """Return the trip count and metric means per cluster, plus any extra aggregates in ``also``."""
    mean_exprs = (
        f"{mean(f'double({metric})')} AS {metric}_mean" for metric in PROFILE_METRICS
    )
    return labelled_df.groupBy(*by).agg(*exprs("count(*) AS trips", *mean_exprs, *also))


def summarise(means_df: DataFrame, rules: Mapping[str, str] = LABEL_RULES) -> DataFrame:
    """Return the label, size, share of trips and metric means of each cluster."""
    return means_df.selectExpr(
        "cluster",
        f"{segment_label(rules)} AS segment_label",
        "trips",
        f"{percent('trips', 'sum(trips) OVER ()')} AS share_pct",
        *MEAN_COLUMNS,
    )


def with_size_balance(sizes: DataFrame, per: str | None = None) -> DataFrame:
    """Add the smallest-to-largest cluster size ratio and its status, optionally partitioned by ``per``."""
    window = f"(PARTITION BY {per})" if per else "()"
    return sizes.selectExpr(
        "*", f"min(trips) OVER {window} / max(trips) OVER {window} AS size_balance"
    ).selectExpr(
        "*", f"IF(size_balance > {MIN_SIZE_BALANCE}D, 'OK', 'WARNING') AS verdict"
    )


def radar(summary_df: DataFrame) -> DataFrame:
    """Return a closed radar chart polygon per cluster, with each axis min-max scaled across clusters."""
    axes = list(RADAR_SPOKES.items())
    vertices_expr = explode_rows(
        {
            "point_no": str(index),
            "segment_label": "segment_label",
            "metric": f"'{title}'",
            "angle": f"{math.tau * (index % len(axes)) / len(axes)!r}D",
            "mean": f"{metric}_mean",
        }
        for index, (title, metric) in enumerate([*axes, axes[0]])
    )
    min_mean, max_mean = (
        f"{agg_func}(mean) OVER (PARTITION BY metric)" for agg_func in ("min", "max")
    )
    scaled_mean = (
        f"coalesce(try_divide(mean - {min_mean}, {max_mean} - {min_mean}), mean)"
    )
    return (
        summary_df.selectExpr("cluster", vertices_expr)
        .selectExpr("*", f"{scaled_mean} AS value")
        .drop("mean")
    )


class SegmentProfile:
    """Per-cluster means, exact medians and box plot statistics from one scan of the labelled trips."""

    def __init__(
        self, labelled_df: DataFrame, metrics: Sequence[str] = PROFILE_METRICS
    ):
        self.metrics = metrics
        self.distribution = Distribution.of(labelled_df, metrics, by=["cluster"])

    def means_and_medians(self) -> DataFrame:
        pivot_exprs = (
            f"max(IF(measure = '{metric}', {statistic}, NULL)) AS {metric}_{statistic}"
            for metric in self.metrics
            for statistic in ("mean", "median")
        )
        stats_df = self.distribution.describe()
        return stats_df.groupBy("cluster").agg(
            F.expr("max(n) AS trips"), *exprs(*pivot_exprs)
        )

    def boxes(self) -> DataFrame:
        return self.distribution.boxes().filter(
            f"measure IN ({texts(LOGGED_MEASURES)})"
        )
