"""Exploratory profiling of the raw tables, before any cleaning."""

from pyspark.sql import DataFrame, SparkSession

from tripmosaic.columns import UNUSED_COLUMNS
from tripmosaic.operators import checks, demand, profiling
from tripmosaic.operators.reshape import union_all
from tripmosaic.plans import exploration
from tripmosaic.queries.dataset import Dataset
from tripmosaic.sources.raw import load_files
from tripmosaic.sources.workspace import Workspace, storing_job


def explore_quick_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report null rates, skewness and highly correlated pairs for the raw measures."""
    raw_path = Dataset(spark, data_dir).path("trips")
    return exploration.explore_quickly(Workspace(spark, output_dir), raw_path)


def explore_full_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all exploration tables and return their metrics as a single long-format report."""
    with storing_job(spark, output_dir) as workspace:
        raw_path = Dataset(spark, data_dir).path("trips")
        return exploration.explore_fully(workspace, raw_path)


def load_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union trips from the current and legacy schemas, selecting the columns used in cleaning."""
    dataset = Dataset(spark, data_dir)
    return load_files(
        spark, {table: dataset.path(table) for table in ("trips", "old_trips")}
    )


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each raw table for missing columns and nulls, and report whether a pipeline step is blocked."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        checks.check_required_columns(dataset.raw(table)).selectExpr(
            f"'{table}' AS source_table", "*"
        )
        for table in ("trips", "trip_feed", "old_trips")
    )


def column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null count, distinct count and an example value for each raw column."""
    return profiling.column_overview(Dataset(spark, data_dir).raw())


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column per month and overall, using approximate distinct counts to reduce cost."""
    return profiling.approximate_overview(Dataset(spark, data_dir).raw())


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, median, 99th percentile and negative and zero rates of each raw measure."""
    return profiling.MeasureProfile(Dataset(spark, data_dir).raw()).summary()


def raw_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for each raw measure."""
    return profiling.MeasureProfile(Dataset(spark, data_dir).raw()).boxes()


def raw_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 60-bin histograms of the raw measures, excluding values above the 99th percentile."""
    return profiling.MeasureProfile(Dataset(spark, data_dir).raw()).histograms()


def skewness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bias-corrected skewness and kurtosis to identify measures that need a log transform."""
    return profiling.compute_shape_statistics(Dataset(spark, data_dir).raw()).drop(
        "missing_pct"
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between all raw measures and flag highly correlated pairs."""
    return profiling.correlation_matrix(Dataset(spark, data_dir).raw())


def categorical_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each categorical column, including null."""
    return profiling.top_categories(Dataset(spark, data_dir).raw())


def unused_column_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nine columns dropped in cleaning to check they are still as sparse or constant as assumed."""
    return profiling.profile_dominant_values(
        Dataset(spark, data_dir).raw(), UNUSED_COLUMNS
    )


def reported_time_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ``trip_time`` with the timestamp difference per operator, to check whether it is redundant."""
    return profiling.reported_time_check(Dataset(spark, data_dir).raw())


def demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups by hour of day and rank the five busiest hours."""
    return demand.count_pickups_by_hour(Dataset(spark, data_dir).raw())


def demand_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups by day of week, always returning all seven days from Monday to Sunday."""
    return demand.count_pickups_by_weekday(Dataset(spark, data_dir).raw())
