"""Feature encoding, sampling and scaling of the cleaned trips, with diagnostic reports."""

from pyspark.sql import DataFrame, SparkSession

from tripmosaic.columns import LOGGED_MEASURES
from tripmosaic.operators import cleaning, drift, features, scaling
from tripmosaic.operators.sampling import SEED, exact_sample
from tripmosaic.parallel import run_concurrently
from tripmosaic.plans.preparation import MODELLING_SAMPLE_SIZE
from tripmosaic.queries.dataset import Dataset


def build_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the trips, then build the seven clustering features from the persisted table and write them."""
    return Dataset(spark, data_dir).segmentation(output_dir).run([2, 3])[3]


def scale_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise the log features, min-max scale the hour to [0, 1], and write the table and scaler."""
    return Dataset(spark, data_dir).segmentation(output_dir).run([2, 3, 4])[4]


def scale_modelling_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = MODELLING_SAMPLE_SIZE,
) -> DataFrame:
    """Draw a modelling sample, fit the scaler on that sample only, and write both."""
    return (
        Dataset(spark, data_dir)
        .segmentation(output_dir, sample_size=size)
        .run([2, 3, 4])[4]
    )


def sample_exact(
    spark: SparkSession,
    data_dir: str,
    size: int = 20_000,
    seed: int = SEED,
    fail_if_short: bool = False,
) -> DataFrame:
    """Return a reproducible random sample of exactly ``size`` feature rows, without replacement."""
    return exact_sample(Dataset(spark, data_dir).features(), size, seed, fail_if_short)


def apply_saved_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the features with the saved scaler so they are on the same scale as the saved centres."""
    dataset = Dataset(spark, data_dir)
    scaler, features_df = run_concurrently(
        spark, dataset.saved_scaler, dataset.features
    )
    return scaler.transform(features_df)


def encode_candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all 15 candidate features for each trip, before the final seven are selected."""
    return Dataset(spark, data_dir).candidates()


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for all candidate features, including the positive rate of each flag."""
    return features.describe(Dataset(spark, data_dir).candidates())


def candidate_feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate feature's variance and the other candidate most correlated with it."""
    return features.screen_features(Dataset(spark, data_dir).candidates())


def skew_before_after_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the skewness of miles, fare and duration before and after the log transform."""
    cleaned_df = cleaning.clean_strict(Dataset(spark, data_dir).raw(), LOGGED_MEASURES)
    return features.compare_log_skewness(cleaned_df)


def transform_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of miles, fare and duration after cleaning, log transform and standardisation."""
    cleaned_df = Dataset(spark, data_dir).cleaned()
    return scaling.transform_histograms(
        cleaned_df, scaling.Scaler.fit(features.encode(cleaned_df))
    )


def feature_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each final feature's histogram (value counts if low-cardinality) before and after scaling."""
    features_df = Dataset(spark, data_dir).features()
    return scaling.feature_distributions(features_df, scaling.Scaler.fit(features_df))


def scaling_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted scaler parameters with statistics of the scaled columns for verification."""
    features_df = Dataset(spark, data_dir).features()
    scaler = scaling.Scaler.fit(features_df)
    return scaling.verify_scaling(scaler.transform(features_df), scaler)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the historical trips and the feed."""
    dataset = Dataset(spark, data_dir)
    return drift.feature_drift(
        *run_concurrently(
            spark, dataset.features, lambda: dataset.features("trip_feed")
        )
    )
