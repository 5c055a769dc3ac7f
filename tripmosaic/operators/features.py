"""Feature encoding for cleaned trips, and the reports used to select the final seven features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmosaic.columns import (
    CANDIDATE_FEATURES,
    CANDIDATE_FLAGS,
    FEATURES,
    LOG_FEATURES,
    LOGGED_MEASURES,
    existing_columns,
)
from tripmosaic.functions.encoding import DECODINGS, ENCODINGS
from tripmosaic.functions.expressions import exprs, texts
from tripmosaic.functions.moments import sample_skewness, value_count
from tripmosaic.operators.correlation import compute_pairwise_correlations
from tripmosaic.operators.distributions import DESCRIBE_COLUMNS, Distribution
from tripmosaic.operators.reshape import unpivot, fill_missing_groups

# Correlations within this tolerance of each other are treated as tied.
CORRELATION_TIE_TOLERANCE = 1e-9


def with_features(cleaned: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Add feature columns to cleaned trips."""
    return cleaned.selectExpr(
        "*", *(f"{ENCODINGS[name]} AS {name}" for name in features)
    )


def encode(cleaned: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return only ``trip_key`` and the encoded features, in the order given."""
    return with_features(cleaned, features).select("trip_key", *features)


def with_original_units(features: DataFrame) -> DataFrame:
    """Add miles, fare and minutes by inverting the log transform."""
    return features.withColumns(
        {name: F.expr(formula) for name, formula in DECODINGS.items()}
    )


def count_values_before_log(cleaned: DataFrame) -> Distribution:
    """Count the values of all candidate features, with miles, fare and duration before the log transform.

    Pass the result to a report as ``counts`` to avoid scanning the trips again.
    """
    non_log_features = [name for name in CANDIDATE_FEATURES if name not in LOG_FEATURES]
    return Distribution.of(
        with_features(cleaned, non_log_features), (*LOGGED_MEASURES, *non_log_features)
    )


def compare_log_skewness(
    cleaned: DataFrame, counts: Distribution | None = None
) -> DataFrame:
    """Compare the skewness of miles, fare and duration before and after the log transform."""
    if counts:
        values = counts.only(LOGGED_MEASURES).with_means(logged_mean="log1p(value)")
        weight = "trips"
    else:
        values = unpivot(cleaned, LOGGED_MEASURES)
        weight = None
    skewness = (
        values.selectExpr("*", "log1p(value) AS logged")
        .groupBy("measure")
        .agg(
            *exprs(
                f"{value_count('value', weight)} AS n",
                f"{sample_skewness('value', weight)} AS skew_before",
                f"{sample_skewness('logged', weight, 'logged_mean')} AS skew_after",
            )
        )
    )
    return fill_missing_groups(skewness, "measure", LOGGED_MEASURES)


def describe(features: DataFrame, counts: Distribution | None = None) -> DataFrame:
    """Compute descriptive statistics per feature, and the percentage of trips with each flag set."""
    feature_names = existing_columns(features, CANDIDATE_FEATURES)
    if counts:
        is_log_measure = f"measure IN ({texts(LOGGED_MEASURES)})"
        distribution = counts.mapped(
            f"IF({is_log_measure}, log1p(value), value)",
            feature=f"IF({is_log_measure}, 'log_' || measure, measure)",
        )
    else:
        distribution = Distribution.of(features, feature_names, "feature")
    return fill_missing_groups(
        distribution.describe(), "feature", feature_names
    ).selectExpr(
        "feature",
        f"feature IN ({texts(FEATURES)}) AS is_final",
        *DESCRIBE_COLUMNS,
        f"IF(feature IN ({texts(CANDIDATE_FLAGS)}), 100 * mean, NULL) AS share_pct",
    )


def screen_features(candidates: DataFrame) -> DataFrame:
    """Report each candidate's variance, correlation with distance and most correlated other feature."""
    abs_correlation = "IF(a != b, abs(r), NULL)"
    max_abs_correlation = f"max({abs_correlation}) OVER (PARTITION BY a)"
    return (
        compute_pairwise_correlations(
            candidates, existing_columns(candidates, CANDIDATE_FEATURES)
        )
        .selectExpr(
            "*",
            f"IF({abs_correlation} >= {max_abs_correlation} - {CORRELATION_TIE_TOLERANCE}, b, NULL) AS closest",
        )
        .groupBy(F.expr("a AS feature"))
        .agg(
            *exprs(
                "max(IF(a = b, covariance, NULL)) AS variance",
                "max(IF(b = 'log_trip_miles', r, NULL)) AS r_with_miles",
                "min(closest) AS closest_feature",
                "min_by(r, closest) AS closest_r",
            )
        )
    )
