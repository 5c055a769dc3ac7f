"""The model that assigns trips to segments: caps, scaler and cluster centres."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from tripmosaic.clustering.centres import DEFAULT_K, Centres
from tripmosaic.columns import (
    CLEANING_REQUIRED_COLUMNS,
    FEATURE_SOURCES,
    FEATURE_REQUIRED_COLUMNS,
    PROFILE_METRICS,
    require_columns,
)
from tripmosaic.errors import InvalidModelError
from tripmosaic.operators import cleaning
from tripmosaic.operators.features import with_features, with_original_units
from tripmosaic.operators.reshape import unpivot
from tripmosaic.operators.scaling import Scaler


@dataclass(frozen=True)
class SegmentModel:
    scaler: Scaler
    centres: Centres

    def __post_init__(self):
        if unknown_features := sorted(
            set(self.scaler.formulas()) - set(self.centres.features)
        ):
            raise InvalidModelError(
                f"The scaler has features that the centres lack: {unknown_features}"
            )

    @classmethod
    def from_tables(
        cls, scaler_df: DataFrame, centres_df: DataFrame, k: int | None = DEFAULT_K
    ) -> Self:
        return cls(Scaler.from_table(scaler_df), Centres.from_table(centres_df, k))

    def label(self, cleaned_df: DataFrame, runner_up: bool = False) -> DataFrame:
        """Add the unscaled features, ``cluster`` and ``squared_distance`` to capped trips."""
        return self.centres.assign(
            with_features(cleaned_df), self.scaler.formulas(), runner_up
        )

    def score(self, uncapped_df: DataFrame) -> DataFrame:
        """Apply the training caps to valid trips and label them, flagging capped rows in ``was_capped``.

        Nothing is fitted, so each trip is scored independently, in both batch and streaming queries.
        """
        caps = self.scaler.caps
        flagged_df = uncapped_df.selectExpr(
            "*", f"{cleaning.exceeds_cap_expr(caps)} AS was_capped"
        )
        return self.label(cleaning.apply_caps(flagged_df, caps))

    def score_delivery(self, raw_df: DataFrame) -> DataFrame:
        """Validate, deduplicate and label a batch of raw records."""
        require_columns(
            raw_df, (*CLEANING_REQUIRED_COLUMNS, *FEATURE_REQUIRED_COLUMNS), "Scoring"
        )
        return self.score(
            cleaning.strict_survivors(raw_df, ("trip_key", *FEATURE_SOURCES))
        ).select(
            "trip_key", "pickup_datetime", "cluster", "squared_distance", "was_capped"
        )

    def centres_beside_means(self, means_df: DataFrame) -> DataFrame:
        """Join each centre in original units (miles, fare, minutes, hours) to the actual means of its trips.

        They differ because the mean of logarithms is not the logarithm of the mean.
        """
        centres_df = self.centres.to_table(means_df.sparkSession).withColumnRenamed(
            "cluster_no", "cluster"
        )
        unscaled_df = with_original_units(self.scaler.inverse_transform(centres_df))
        metric_means_df = means_df.selectExpr(
            "cluster", *(f"{m}_mean AS {m}" for m in PROFILE_METRICS)
        )
        centre_values_df, trip_means_df = (
            unpivot(df, PROFILE_METRICS, "metric", keep=["cluster"]).withColumnRenamed(
                "value", name
            )
            for df, name in (
                (unscaled_df, "centre_value"),
                (metric_means_df, "trips_mean"),
            )
        )
        return centre_values_df.join(trip_means_df, ["cluster", "metric"], "left")
