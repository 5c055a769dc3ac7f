"""Strict and lenient cleaning jobs, and audits of the rows they remove or modify."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripmosaic.columns import CAPPED_MEASURES, MOSTLY_ZERO_MEASURES
from tripmosaic.operators import audits, cleaning, profiling
from tripmosaic.operators.reshape import union_all
from tripmosaic.parallel import run_concurrently
from tripmosaic.plans import preparation
from tripmosaic.plans.merging import TripStore
from tripmosaic.queries.dataset import Dataset
from tripmosaic.sources.scratch import materialise
from tripmosaic.sources.workspace import Workspace, storing_job


def clean_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Filter to valid trips, deduplicate, cap outliers, and write the cleaned table."""
    raw_path = Dataset(spark, data_dir).path("trips")
    return preparation.clean_strictly(Workspace(spark, output_dir), raw_path)


def clean_lenient(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop out-of-range rows, deduplicate, cap outliers, drop nulls, and write the table and audits."""
    with storing_job(spark, output_dir) as workspace:
        raw_path = Dataset(spark, data_dir).path("trips")
        return preparation.clean_leniently(workspace, raw_path)


def merge_new_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the trips and the feed into the trip store, then refresh the caps and the cleaned table."""
    dataset = Dataset(spark, data_dir)
    store = TripStore(Workspace(spark, output_dir))
    for table in ("trips", "trip_feed"):
        store.merge(dataset.path(table), source=table)
    return store.refresh_cleaned().select(
        "source_table",
        "trip_key",
        "pickup_datetime",
        "dropoff_datetime",
        *CAPPED_MEASURES,
    )


def rejected_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every record that strict cleaning removes, and return the rejection reasons."""
    with storing_job(spark, output_dir) as workspace:
        rejected_df = audits.get_rejected_records(Dataset(spark, data_dir).raw())
        quarantine_df = workspace.write("quarantine", rejected_df)
        return quarantine_df.select(
            "trip_key", "reason", "failed_column", "failed_value", "kept_trip_key"
        )


def cleaning_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by each lenient cleaning rule."""
    return audits.rule_audit(Dataset(spark, data_dir).raw())


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group of duplicate trips with its number of records and distinct versions."""
    return audits.duplicate_groups(Dataset(spark, data_dir).raw())


def cap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact 99.5th-percentile caps and capped row counts for both cleaning policies."""
    raw_df = Dataset(spark, data_dir).raw()
    policies = {
        "strict": cleaning.strict_survivors,
        "lenient": cleaning.lenient_survivors,
    }

    def audit_policy(policy: str) -> DataFrame:
        deduped_df = materialise(policies[policy](raw_df, CAPPED_MEASURES))
        report_df = audits.cap_audit(deduped_df, cleaning.fit_caps(deduped_df))
        return report_df.selectExpr(f"'{policy}' AS policy", "*")

    return union_all(
        run_concurrently(spark, *(partial(audit_policy, policy) for policy in policies))
    )


def cap_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a percentile cap with an IQR fence by rows capped and amount lost."""
    raw_df = Dataset(spark, data_dir).raw()
    return audits.compare_cap_methods(
        cleaning.strict_survivors(raw_df, CAPPED_MEASURES + MOSTLY_ZERO_MEASURES)
    )


def minimum_fare_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operator's three most frequent fares among valid trips, to identify its minimum fare."""
    columns = ("hvfhs_license_num", "base_passenger_fare")
    return profiling.get_most_frequent_fares(
        cleaning.strict_survivors(Dataset(spark, data_dir).raw(), columns)
    )


def approx_outlier_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and outlier caps in a single pass that retains only value counts."""
    deduped_df = cleaning.strict_survivors(
        Dataset(spark, data_dir).raw(), CAPPED_MEASURES
    )
    return audits.approximate_caps(deduped_df)


def nonzero_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report non-zero tips and tolls, to confirm that cleaning preserves these mostly zero columns."""
    deduped_df = cleaning.lenient_survivors(
        Dataset(spark, data_dir).raw(), MOSTLY_ZERO_MEASURES
    )
    return audits.nonzero_audit(deduped_df)


def remaining_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column after the lenient rules, and the rows where only that column is null."""
    return audits.remaining_nulls(
        cleaning.lenient_survivors(Dataset(spark, data_dir).raw())
    )


def describe_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, with exact quartiles, for numeric columns after lenient cleaning."""
    return audits.CleanedProfile(
        cleaning.clean_lenient(Dataset(spark, data_dir).raw())
    ).describe()


def cleaned_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 60-bin histograms and medians of eight measures after lenient cleaning."""
    return audits.CleanedProfile(
        cleaning.clean_lenient(Dataset(spark, data_dir).raw())
    ).histograms()


def cleaning_policy_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that strict cleaning keeps but lenient cleaning drops, with the reason."""
    return audits.compare_cleaning_policies(Dataset(spark, data_dir).raw())


def quality_by_operator_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, duplicate and incomplete records by operator and pickup month."""
    return audits.quality_by_operator_month(Dataset(spark, data_dir).raw())
