"""Aggregate expressions for a column's mean, skewness and kurtosis.

Spark's built-in ``skewness`` and ``kurtosis`` are population statistics; these versions apply the usual
small-sample corrections (G1 and G2). Constant columns are detected by comparing min and max, since
merging partial moments can leave a tiny non-zero variance.

Spark's moment aggregates do not support weights. When ``weight`` gives a row's frequency, moments are
computed from power sums around ``centre``, which must be the mean of the row's group.
"""

from tripmosaic.functions.expressions import first_match

# Absolute skewness thresholds above which a measure is highly or moderately skewed.
HIGH_SKEW = 2
MODERATE_SKEW = 1


def is_constant(column: str) -> str:
    return f"min({column}) = max({column})"


def mean(column: str) -> str:
    """Return the mean, avoiding floating-point error for a constant column."""
    return f"IF({is_constant(column)}, min({column}), avg({column}))"


def value_count(column: str, weight: str | None = None) -> str:
    """Count non-null values, optionally weighted."""
    return f"sum(nvl2({column}, {weight}, 0))" if weight else f"count({column})"


def sample_skewness(
    column: str, weight: str | None = None, centre: str = "mean"
) -> str:
    """Return bias-corrected skewness: null for fewer than three values, 0 for a constant column."""
    n = f"double({value_count(column, weight)})"
    skewness = f"skewness({column})"
    if weight:
        m2, m3 = (_power_sum(column, weight, centre, power) for power in (2, 3))
        skewness = f"try_divide(sqrt({n}) * {m3}, sqrt(pow({m2}, 3)))"
    return first_match(
        [(f"{n} < 3", "NULL"), (is_constant(column), "0D")],
        otherwise=f"{skewness} * sqrt({n} * ({n} - 1)) / ({n} - 2)",
    )


def sample_kurtosis(
    column: str, weight: str | None = None, centre: str = "mean"
) -> str:
    """Return bias-corrected excess kurtosis: null for fewer than four values, 0 for a constant column."""
    n = f"double({value_count(column, weight)})"
    kurtosis = f"kurtosis({column})"
    if weight:
        m2, m4 = (_power_sum(column, weight, centre, power) for power in (2, 4))
        kurtosis = f"(try_divide({n} * {m4}, pow({m2}, 2)) - 3)"
    return first_match(
        [(f"{n} < 4", "NULL"), (is_constant(column), "0D")],
        otherwise=f"(({n} + 1) * {kurtosis} + 6) * ({n} - 1) / (({n} - 2) * ({n} - 3))",
    )


def skew_severity(skewness: str) -> str:
    """Classify skewness as 'HIGH' (log transform recommended), 'MODERATE' or 'OK'."""
    return first_match(
        [
            (f"abs({skewness}) > {HIGH_SKEW}", "'HIGH'"),
            (f"abs({skewness}) > {MODERATE_SKEW}", "'MODERATE'"),
        ],
        otherwise="'OK'",
    )


def _power_sum(column: str, weight: str, centre: str, power: int) -> str:
    return f"sum({weight} * pow({column} - {centre}, {power}))"
