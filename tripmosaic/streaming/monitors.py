"""Streaming jobs that maintain running metrics for demand, data quality and feature drift."""

from pyspark.sql import DataFrame

from tripmosaic.functions.clock import RECEIVED_DAY, hour_start
from tripmosaic.functions.expressions import exprs, percent
from tripmosaic.operators import audits, cleaning
from tripmosaic.operators.features import with_features
from tripmosaic.operators.reshape import unpivot
from tripmosaic.operators.scaling import SCALER_KINDS, Scaler
from tripmosaic.sources.ledger import DayPartitionedLedger
from tripmosaic.sources.small import create_small_df
from tripmosaic.sources.workspace import Workspace
from tripmosaic.streaming.feed import ParquetFeed, IncrementalAggregate

LATE_THRESHOLD_HOURS = 24


def track_hourly_demand(workspace: Workspace, feed: ParquetFeed) -> DataFrame:
    """Maintain ``hourly_demand``: pickups per hour, and how many were received more than a day late.

    Late records are counted in their event-time hour, no matter how late they arrive.
    """
    pickups_df = (
        feed.records(workspace.spark)
        .filter("pickup_datetime IS NOT NULL")
        .selectExpr(
            "trip_key",
            f"{hour_start('pickup_datetime')} AS hour_start",
            f"received_at > pickup_datetime + INTERVAL {LATE_THRESHOLD_HOURS} HOURS AS is_late",
            RECEIVED_DAY,
        )
    )
    dedup_ledger = DayPartitionedLedger(workspace, "counted_pickups", pickups_df.schema)
    demand_agg = IncrementalAggregate(
        workspace,
        "hourly_demand",
        pickups_df,
        summarise=lambda records: _aggregate_by_hour(
            records, "count(*)", "count_if(is_late)"
        ),
        combine=lambda partials_df: _aggregate_by_hour(
            partials_df, "sum(trips)", "sum(late_trips)"
        ),
    )
    feed.process(
        pickups_df,
        lambda batch_df, batch_id: demand_agg.update(
            dedup_ledger.add_unseen(batch_df, batch_id), batch_id
        ),
        demand_agg.batches,
    )
    return demand_agg.current()


def track_quality(workspace: Workspace, feed: ParquetFeed) -> DataFrame:
    """Maintain ``feed_quality``: record counts by received date and outcome (valid or first failed check).

    Duplicates are counted too, so no per-record state is needed, only seven counters per day.
    """
    outcomes_df = audits.with_first_failed_check(
        feed.records(workspace.spark)
    ).selectExpr(
        "date(received_at) AS received_date",
        "coalesce(failed_column, 'valid') AS outcome",
        "failed_column IS NOT NULL AND failed_value IS NULL AS is_missing",
    )
    quality_agg = IncrementalAggregate(
        workspace,
        "feed_quality",
        outcomes_df,
        summarise=lambda records: _aggregate_by_outcome(
            records, "count(*)", "count_if(is_missing)"
        ),
        combine=lambda partials_df: _aggregate_by_outcome(
            partials_df, "sum(records)", "sum(missing)"
        ),
    )
    feed.process(outcomes_df, quality_agg.update, quality_agg.batches)
    return quality_agg.current()


def track_scaler(workspace: Workspace, feed: ParquetFeed, saved: Scaler) -> DataFrame:
    """Maintain ``running_scaler``: scaler parameters fitted incrementally on all valid records so far.

    ``drift`` is the difference between the current and ``saved`` shifts, divided by the saved divisor.
    """
    capped_df = cleaning.apply_caps(
        cleaning.filter_valid_records(feed.records(workspace.spark)), saved.caps
    )
    features_df = with_features(capped_df).selectExpr(
        "trip_key", *SCALER_KINDS, RECEIVED_DAY
    )
    dedup_ledger = DayPartitionedLedger(
        workspace, "measured_features", features_df.schema
    )
    moments_agg = IncrementalAggregate(
        workspace, "feature_moments", features_df, _compute_moments, _merge_moments
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        moments_df = moments_agg.update(
            dedup_ledger.add_unseen(batch_df, batch_id), batch_id
        )
        workspace.write(
            "running_scaler", _compute_scaler_drift(moments_df, saved), batch_id
        )

    feed.process(features_df, process_batch, moments_agg.batches)
    return _compute_scaler_drift(moments_agg.current(), saved)


def _aggregate_by_hour(
    df: DataFrame, trips_expr: str, late_trips_expr: str
) -> DataFrame:
    return df.groupBy("hour_start").agg(
        *exprs(f"{trips_expr} AS trips", f"{late_trips_expr} AS late_trips")
    )


def _aggregate_by_outcome(df: DataFrame, records: str, missing_expr: str) -> DataFrame:
    day_pct_expr = percent("records", "sum(records) OVER (PARTITION BY received_date)")
    return (
        df.groupBy("received_date", "outcome")
        .agg(*exprs(f"{records} AS records", f"{missing_expr} AS missing"))
        .selectExpr("*", f"{day_pct_expr} AS day_pct")
    )


def _compute_moments(records: DataFrame) -> DataFrame:
    return (
        unpivot(records, list(SCALER_KINDS), "feature")
        .groupBy("feature")
        .agg(
            *exprs(
                "count(*) AS n",
                "avg(value) AS mean",
                "var_pop(value) AS variance",
                "min(value) AS low",
                "max(value) AS high",
            )
        )
    )


def _merge_moments(parts: DataFrame) -> DataFrame:
    """Merge partial moments per feature. Total variance is within-group plus between-group variance."""
    feature_window = "OVER (PARTITION BY feature)"
    return (
        parts.selectExpr(
            "*", f"sum(n * mean) {feature_window} / sum(n) {feature_window} AS pooled"
        )
        .groupBy("feature")
        .agg(
            *exprs(
                "sum(n) AS n",
                "max(pooled) AS mean",
                "sum(n * (variance + pow(mean - pooled, 2))) / sum(n) AS variance",
                "min(low) AS low",
                "max(high) AS high",
            )
        )
    )


def _compute_scaler_drift(moments_df: DataFrame, saved: Scaler) -> DataFrame:
    baseline_df = create_small_df(
        moments_df.sparkSession,
        [
            (s.feature, SCALER_KINDS[s.feature] == "standard", s.shift_by, s.divide_by)
            for s in saved.scales
        ],
        "feature string, is_standard boolean, saved_shift double, saved_divisor double",
    )
    shift_expr = "IF(is_standard AND low < high, mean, low)"
    return baseline_df.join(moments_df, "feature", "left").select(
        "feature",
        *exprs(
            "coalesce(n, 0) AS n",
            f"{shift_expr} AS shift_by",
            "IF(low = high, 1D, IF(is_standard, sqrt(variance), high - low)) AS divide_by",
            f"({shift_expr} - saved_shift) / saved_divisor AS drift",
        ),
    )
