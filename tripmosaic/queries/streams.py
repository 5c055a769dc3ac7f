"""Streaming jobs over ``trip_feed``. Each processes all available data and returns its output table.

When rerun with the same ``output_dir``, a job resumes where it stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from tripmosaic.queries.dataset import Dataset
from tripmosaic.sources.workspace import Workspace
from tripmosaic.streaming import monitors, trips
from tripmosaic.streaming.feed import ParquetFeed


def stream_clean_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and deduplicate incoming trips, maintaining a table of accepted records."""
    feed = ParquetFeed(Dataset(spark, data_dir).path("trip_feed"))
    return trips.clean_feed(Workspace(spark, output_dir), feed)


def stream_score_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming trips with the saved caps, scaler and centres."""
    dataset = Dataset(spark, data_dir)
    feed = ParquetFeed(dataset.path("trip_feed"))
    return trips.score_feed(Workspace(spark, output_dir), feed, dataset.saved_model())


def stream_hourly_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly pickup counts, including the number of late-arriving trips."""
    feed = ParquetFeed(Dataset(spark, data_dir).path("trip_feed"))
    return monitors.track_hourly_demand(Workspace(spark, output_dir), feed)


def stream_rule_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain counts of accepted and rejected records by received date and validation rule."""
    feed = ParquetFeed(Dataset(spark, data_dir).path("trip_feed"))
    return monitors.track_quality(Workspace(spark, output_dir), feed)


def stream_scaler_parameters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running scaler parameters to detect drift from the saved scaler."""
    dataset = Dataset(spark, data_dir)
    feed = ParquetFeed(dataset.path("trip_feed"))
    return monitors.track_scaler(
        Workspace(spark, output_dir), feed, dataset.saved_scaler()
    )
