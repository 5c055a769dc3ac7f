"""Queries that score trips with the saved seven-cluster model and profile its segments."""

from pyspark.sql import DataFrame, SparkSession

from tripmosaic.clustering.centres import DEFAULT_K
from tripmosaic.columns import EXTRA_SOURCES, FEATURES, LOGGED_MEASURES, PROFILE_METRICS
from tripmosaic.operators import segment_reports, segments
from tripmosaic.operators.features import with_original_units
from tripmosaic.plans import modelling, scoring
from tripmosaic.queries.dataset import Dataset
from tripmosaic.sources.workspace import Workspace, storing_job

ROUTE = ("pulocationid", "dolocationid")


def assign_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each cleaned trip to its nearest saved centre and write the cluster and squared distance."""
    with storing_job(spark, output_dir) as workspace:
        labels_df = Dataset(spark, data_dir).labelled().select(*modelling.LABEL_COLUMNS)
        return workspace.write("labels", labels_df)


def score_new_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the feed's trips with the saved caps, scaler and centres, and write the labels."""
    dataset = Dataset(spark, data_dir)
    return scoring.score_file(
        Workspace(spark, output_dir), dataset.saved_model(), dataset.path("trip_feed")
    )


def labelled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's cluster and its features in original units (miles, fare and minutes)."""
    labelled_df = with_original_units(Dataset(spark, data_dir).labelled())
    return labelled_df.select("trip_key", "cluster", *PROFILE_METRICS)


def evaluate_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the evaluation step on the saved model, returning each cluster's size, profile and label."""
    with storing_job(spark, output_dir) as workspace:
        labelled_df = Dataset(spark, data_dir).labelled()
        workspace.write_all(
            {
                "features": labelled_df.select("trip_key", *FEATURES),
                "labels": labelled_df.select(*modelling.LABEL_COLUMNS, *FEATURES),
            }
        )
        return modelling.evaluate(workspace)


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact median of every feature per segment, in original units."""
    return segments.SegmentProfile(
        Dataset(spark, data_dir).labelled()
    ).means_and_medians()


def cluster_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outliers of miles, fare and duration per segment."""
    return segments.SegmentProfile(
        Dataset(spark, data_dir).labelled(), LOGGED_MEASURES
    ).boxes()


def radar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the radar chart data: six metrics per segment, as closed polygons."""
    means_df = segments.cluster_means(Dataset(spark, data_dir).labelled())
    return segments.radar(segments.summarise(means_df))


def centres_original_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved centres in original units, alongside each cluster's observed means."""
    model, cleaned_df = Dataset(spark, data_dir).model_and_cleaned()
    return model.centres_beside_means(segments.cluster_means(model.label(cleaned_df)))


def segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total fares, tips and driver pay per segment, and compare its trip share with its fare share."""
    return segment_reports.revenue_by_segment(
        Dataset(spark, data_dir).labelled("driver_pay")
    )


def segment_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each segment's trips by day of week and hour, with lift over overall demand."""
    return segment_reports.weekly_demand(Dataset(spark, data_dir).labelled())


def segment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's monthly trip share and mean fare using a single fixed model."""
    return segment_reports.mix_by_month(Dataset(spark, data_dir).labelled(), DEFAULT_K)


def segment_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in segment shares and distance to centre between historical trips and the feed."""
    dataset = Dataset(spark, data_dir)
    score = dataset.saved_model().score_delivery
    return segment_reports.segment_drift(
        score(dataset.raw("trips")), score(dataset.raw("trip_feed"))
    )


def segment_dropped_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile segments by flags the model excludes: tolls, operator, sharing, wheelchair and peak times."""
    return segment_reports.dropped_flag_shares(
        Dataset(spark, data_dir).labelled(*EXTRA_SOURCES)
    )


def segment_geography_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each segment's fee-based flags against its trips' pickup and dropoff zones."""
    dataset = Dataset(spark, data_dir)
    return segment_reports.check_flags_against_zones(
        dataset.labelled(*ROUTE), dataset.table("city_zones")
    )


def segment_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's top ten zone-to-zone routes by trip count."""
    dataset = Dataset(spark, data_dir)
    return segment_reports.top_routes(
        dataset.labelled(*ROUTE), dataset.table("city_zones")
    )


def zone_leading_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment map data: the top segment in each pickup zone, with its share and lift."""
    dataset = Dataset(spark, data_dir)
    return segment_reports.top_segment_by_zone(
        dataset.labelled("pulocationid"), dataset.table("city_zones")
    )


def segment_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and borderline trips for each pair of nearest and second-nearest segments."""
    model, cleaned_df = Dataset(spark, data_dir).model_and_cleaned()
    return segment_reports.segment_overlap(model.label(cleaned_df, runner_up=True))


def typical_and_odd_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's ten trips closest to its centre and ten farthest from it."""
    return segment_reports.typical_and_odd_trips(Dataset(spark, data_dir).labelled())
