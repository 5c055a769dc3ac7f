"""Measure feature drift between new trips and a model's baseline data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmosaic.columns import FEATURES
from tripmosaic.functions.expressions import exprs
from tripmosaic.operators.reshape import unpivot, union_all, fill_missing_groups
from tripmosaic.sources.scratch import materialise


def feature_drift(
    baseline: DataFrame, new: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's means, mean shift in baseline standard deviations and exact KS distance.

    The Kolmogorov-Smirnov distance is the largest absolute cumulative sum over the sorted values. The
    distinct values are range-partitioned, each partition reports its total, minimum and maximum, and
    only those summary rows are combined, so no task has to process a whole feature.
    """
    values = union_all(
        unpivot(df, features, "feature").selectExpr("*", f"{is_new} AS is_new")
        for df, is_new in ((baseline, False), (new, True))
    )
    counts = materialise(
        values.filter("value IS NOT NULL")
        .groupBy("feature", "value")
        .agg(*exprs("count_if(NOT is_new) AS in_base", "count_if(is_new) AS in_new"))
    )
    feature_stats = counts.groupBy("feature").agg(
        *exprs(
            "sum(in_base) AS base_n",
            "sum(in_new) AS new_n",
            "try_divide(sum(in_base * value), sum(in_base)) AS base_mean",
            "try_divide(sum(in_new * value), sum(in_new)) AS new_mean",
            "count_if(in_base > 0) > 1 AS base_varies",
        )
    )
    frequency_diff = "try_divide(in_new, new_n) - try_divide(in_base, base_n)"
    cumulative_window = (
        "OVER (PARTITION BY feature, range_no ORDER BY value ROWS UNBOUNDED PRECEDING)"
    )
    partition_stats = (
        counts.repartitionByRange("feature", "value")
        .selectExpr("*", "spark_partition_id() AS range_no")
        .join(F.broadcast(feature_stats), "feature")
        .selectExpr(
            "*",
            f"{frequency_diff} AS step",
            f"sum({frequency_diff}) {cumulative_window} AS climb",
        )
        .groupBy(*feature_stats.columns, "range_no")
        .agg(
            *exprs(
                "sum(step) AS total",
                "min(climb) AS lowest",
                "max(climb) AS highest",
                "sum(in_base * pow(value - base_mean, 2)) AS squares",
            )
        )
    )
    report = (
        partition_stats.selectExpr(
            "*",
            "sum(total) OVER (PARTITION BY feature ORDER BY range_no) - total AS start",
        )
        .groupBy(*feature_stats.columns)
        .agg(
            *exprs(
                "IF(base_varies, (new_mean - base_mean) / sqrt(sum(squares) / base_n), NULL) AS shift_in_std",
                "round(max(greatest(abs(start + lowest), abs(start + highest))), 12) AS max_gap",
            )
        )
    )
    return fill_missing_groups(
        report.drop("base_varies"), "feature", features, zero=("base_n", "new_n")
    )
