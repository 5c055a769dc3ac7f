"""Scale features to comparable ranges, so that none dominates the Euclidean distance.

MLlib's scalers are not used: they divide by the sample standard deviation and map a constant feature to 0.5.
"""

import math
from collections.abc import Mapping
from dataclasses import astuple, dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmosaic.columns import (
    FEATURES,
    LOG_FEATURES,
    LOGGED_MEASURES,
    to_ddl,
    require_columns,
)
from tripmosaic.errors import InvalidModelError
from tripmosaic.functions.expressions import double, exprs, first_match, assert_expr
from tripmosaic.functions.moments import is_constant, mean, value_count
from tripmosaic.operators.cleaning import Caps
from tripmosaic.operators.distributions import Distribution, count_trips_expr
from tripmosaic.operators.reshape import unpivot
from tripmosaic.sources.small import collect_bounded_rows, create_small_df

# Log features are roughly normal and are standardised; the hour is ordinal and is min-max scaled to [0, 1].
# Binary flags are already in that range.
SCALER_KINDS = {**dict.fromkeys(LOG_FEATURES, "standard"), "hour_of_day": "minmax"}

SCALER_TYPES = {
    "feature": "string",
    "scaler_kind": "string",
    "shift_by": "double",
    "divide_by": "double",
    "raw_cap": "double",
}

# Features with at most MAX_DISCRETE_VALUES distinct values are plotted as bars, the rest in FEATURE_BINS bins.
MAX_DISCRETE_VALUES = 10
FEATURE_BINS = 50


@dataclass(frozen=True)
class FeatureScale:
    """Parameters that scale one feature as (x - shift_by) / divide_by; both are None if fitted on no rows.

    ``raw_cap`` is the cap, in original units, applied to the training data before the log transform.
    """

    feature: str
    scaler_kind: str
    shift_by: float | None
    divide_by: float | None
    raw_cap: float | None = None

    @property
    def measure(self) -> str:
        return self.feature.removeprefix("log_")

    def scale(self, value: str) -> str:
        return f"({value} - {double(self.shift_by)}) / {double(self.divide_by)}"

    def unscale(self, value: str) -> str:
        return f"{value} * {double(self.divide_by)} + {double(self.shift_by)}"

    def is_usable(self) -> bool:
        params = (self.shift_by, self.divide_by)
        return (
            None not in params
            and all(map(math.isfinite, params))
            and self.divide_by > 0
        )


@dataclass(frozen=True)
class Scaler:
    """Fitted scaling parameters. They are inlined in query plans as literals, so applying them needs no join."""

    scales: tuple[FeatureScale, ...]

    @classmethod
    def fit(
        cls, features_df: DataFrame, kinds: Mapping[str, str] = SCALER_KINDS
    ) -> Self:
        """Fit the mean and population standard deviation, or the minimum and range. Constant features get divisor 1."""
        require_columns(features_df, kinds, "Scaling")
        agg_exprs = []
        for name, kind in kinds.items():
            value = f"double({name})"
            shift, spread = {
                "standard": (mean(value), f"stddev_pop({value})"),
                "minmax": (f"min({value})", f"max({value}) - min({value})"),
            }[kind]
            agg_exprs.append(
                f"array({shift}, IF({is_constant(value)}, 1D, {spread})) AS {name}"
            )
        params = features_df.selectExpr(*agg_exprs).first()
        return cls(
            tuple(
                FeatureScale(name, kind, *params[name]) for name, kind in kinds.items()
            )
        )

    @classmethod
    def from_table(cls, params_df: DataFrame) -> Self:
        """Load saved parameters, which must cover each of the four scaled features exactly once."""
        require_columns(params_df, SCALER_TYPES, "Loading a scaler")
        scales = [
            FeatureScale(*row)
            for row in collect_bounded_rows(params_df.select(*SCALER_TYPES), "A scaler")
        ]
        loaded_features = sorted(str(scale.feature) for scale in scales)
        if loaded_features != sorted(SCALER_KINDS):
            raise InvalidModelError(
                f"The scaler covers {loaded_features}, not {sorted(SCALER_KINDS)}"
            )
        if invalid_features := [
            scale.feature for scale in scales if not scale.is_usable()
        ]:
            raise InvalidModelError(
                f"The scaler has no usable shift and divisor for {invalid_features}"
            )
        return cls(
            tuple(sorted(scales, key=lambda scale: FEATURES.index(scale.feature)))
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_small_df(spark, map(astuple, self.scales), to_ddl(SCALER_TYPES))

    @property
    def caps(self) -> Caps:
        """The training caps by measure, used to cap new trips the same way."""
        return {s.measure: s.raw_cap for s in self.scales if s.feature in LOG_FEATURES}

    def with_caps(self, caps: Caps) -> Self:
        return type(self)(
            tuple(replace(s, raw_cap=caps.get(s.measure)) for s in self.scales)
        )

    def formulas(self) -> dict[str, str]:
        """Return the SQL scaling expression for each scaled feature."""
        return {scale.feature: scale.scale(scale.feature) for scale in self.scales}

    def transform(self, features_df: DataFrame) -> DataFrame:
        return features_df.withColumns(
            {name: F.expr(sql) for name, sql in self.formulas().items()}
        )

    def inverse_transform(self, scaled_df: DataFrame) -> DataFrame:
        return scaled_df.withColumns(
            {s.feature: F.expr(s.unscale(s.feature)) for s in self.scales}
        )


def assert_no_missing_features(scaled_df: DataFrame) -> DataFrame:
    """Add a lazy assertion that fails the job on a null or NaN feature, so that no such row can be written."""
    is_complete = " AND ".join(
        f"nanvl(double({name}), NULL) IS NOT NULL" for name in FEATURES
    )
    return scaled_df.filter(
        assert_expr(
            is_complete, "concat('Scaling left a missing feature in trip ', trip_key)"
        )
    )


def count_feature_values(features_df: DataFrame) -> Distribution:
    """Count the values of the unscaled features. Reports given these ``counts`` do not rescan the trips."""
    return Distribution.of(features_df, FEATURES, "feature")


def verify_scaling(
    scaled_df: DataFrame, scaler: Scaler, counts: Distribution | None = None
) -> DataFrame:
    """Return the fitted parameters with each scaled column's mean, sample standard deviation and missing count."""
    feature_names = [scale.feature for scale in scaler.scales]
    is_missing = "value IS NULL OR isnan(value)"
    if counts:
        values_df = (
            counts.only(feature_names)
            .mapped(_scaled_value_expr(scaler), feature="feature")
            .with_means()
        )
        variance_expr = f"try_divide(sum(trips * pow(value - mean, 2)), {value_count('value', 'trips')} - 1)"
        mean_expr = "min(mean)"
        stddev_expr = f"sqrt({variance_expr})"
        missing_count = count_trips_expr(is_missing)
    else:
        values_df = unpivot(scaled_df, feature_names, "feature")
        mean_expr = "avg(value)"
        stddev_expr = "stddev_samp(value)"
        missing_count = f"count_if({is_missing})"
    stats_df = values_df.groupBy("feature").agg(
        *exprs(
            f"round({mean_expr}, 4) AS mean_after",
            f"round({stddev_expr}, 4) AS std_after",
            f"{missing_count} AS nulls_after",
        )
    )
    params_df = scaler.to_table(scaled_df.sparkSession).drop("raw_cap")
    return params_df.join(stats_df, "feature", "left").fillna({"nulls_after": 0})


def transform_histograms(cleaned_df: DataFrame, scaler: Scaler) -> DataFrame:
    """Return histograms of miles, fare and duration after cleaning, log transformation and standardisation.

    The trips are aggregated once; the later stages transform the aggregated values.
    """
    scaled_expr = first_match(
        (f"measure = '{s.measure}'", s.scale("log1p(value)")) for s in scaler.scales
    )
    stages = {"cleaned": "value", "log": "log1p(value)", "scaled": scaled_expr}
    return Distribution.of(cleaned_df, LOGGED_MEASURES).at_stages(stages).histogram()


def log_histograms(
    cleaned_df: DataFrame, counts: Distribution | None = None
) -> DataFrame:
    """Return the first two stages of ``transform_histograms``, from the trips or ``count_values_before_log``."""
    distribution = (
        counts.only(LOGGED_MEASURES)
        if counts
        else Distribution.of(cleaned_df, LOGGED_MEASURES)
    )
    return distribution.at_stages(
        {"cleaned": "value", "log": "log1p(value)"}
    ).histogram()


def scaling_histograms(
    features_df: DataFrame, scaler: Scaler, counts: Distribution | None = None
) -> DataFrame:
    """Return the last two stages of ``transform_histograms``, computed from the features alone."""
    if counts:
        distribution = counts.only(LOG_FEATURES).mapped(
            "value", measure="replace(feature, 'log_')"
        )
    else:
        log_features_df = features_df.selectExpr(
            *(f"log_{measure} AS {measure}" for measure in LOGGED_MEASURES)
        )
        distribution = Distribution.of(log_features_df, LOGGED_MEASURES)
    scaled_expr = first_match(
        (f"measure = '{s.measure}'", s.scale("value")) for s in scaler.scales
    )
    return distribution.at_stages({"log": "value", "scaled": scaled_expr}).histogram()


def feature_distributions(
    features_df: DataFrame, scaler: Scaler, counts: Distribution | None = None
) -> DataFrame:
    """Return bar counts or a histogram for each final feature, before and after scaling."""
    stages = {"features": "value", "scaled": _scaled_value_expr(scaler)}
    return (
        (counts or count_feature_values(features_df))
        .at_stages(stages)
        .bars_or_histogram(MAX_DISCRETE_VALUES, FEATURE_BINS)
        .select("stage", "feature", "bin_no", "kind", "bin_low", "bin_high", "trips")
    )


def _scaled_value_expr(scaler: Scaler) -> str:
    """Return SQL that scales a row's ``value`` using the parameters of its ``feature``."""
    cases = (
        (f"feature = '{scale.feature}'", scale.scale("value"))
        for scale in scaler.scales
    )
    return first_match(cases, otherwise="value")
