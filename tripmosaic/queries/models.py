"""Queries that fit clustering models and compare fitted and saved models."""

from pyspark.sql import DataFrame, SparkSession

from tripmosaic.clustering import density, mixture, pca, seasonal, selection
from tripmosaic.clustering.blocks import PointBlocks, measure
from tripmosaic.clustering.centres import DEFAULT_K
from tripmosaic.clustering.silhouette import euclidean_silhouettes
from tripmosaic.columns import CANDIDATE_FEATURES, FEATURES
from tripmosaic.operators.correlation import compute_pairwise_correlations
from tripmosaic.operators.features import with_features
from tripmosaic.operators.scaling import SCALER_KINDS, Scaler
from tripmosaic.plans import modelling
from tripmosaic.plans.preparation import MODELLING_SAMPLE_SIZE
from tripmosaic.queries.dataset import Dataset
from tripmosaic.sources.small import create_small_df
from tripmosaic.sources.workspace import storing_job


def k_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute inertia and silhouette for the best of ten fits at k = 2 to 10; also write them as CSV."""
    with storing_job(spark, output_dir) as workspace:
        with PointBlocks(Dataset(spark, data_dir).scaled()) as points:
            return modelling.store_sweep(workspace, selection.sweep(points))


def kmeans_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the seven segments' sensitivity to initialisation across the final fit's twenty restarts."""
    with PointBlocks(Dataset(spark, data_dir).scaled()) as points:
        return selection.compare_restarts(points)


def sample_size_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether 1%, 10% and 100% of the modelling sample size reproduce the full-data segments."""
    sample_sizes = [MODELLING_SAMPLE_SIZE // divisor for divisor in (100, 10, 1)]
    return selection.compare_sample_sizes(
        Dataset(spark, data_dir).scaled(), sample_sizes
    )


def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cluster separation using the final seven features versus all fifteen candidates."""
    candidates_df = Dataset(spark, data_dir).candidates()
    scaled_df = Scaler.fit(
        candidates_df, {**SCALER_KINDS, "day_of_week": "minmax"}
    ).transform(candidates_df)
    feature_sets = {"final": FEATURES, "candidates": CANDIDATE_FEATURES}
    return selection.compare_feature_sets(scaled_df, feature_sets, ks=(2, DEFAULT_K))


def gaussian_mixture_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a seven-component Gaussian mixture, which unlike k-means can model elongated clusters."""
    with PointBlocks(Dataset(spark, data_dir).scaled()) as points:
        return mixture.fit_mixture(points).to_table(spark)


def mixture_versus_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate trips by k-means cluster and Gaussian mixture component."""
    return selection.compare_methods(Dataset(spark, data_dir).scaled())


def density_segments(
    spark: SparkSession,
    data_dir: str,
    radius: float | None = None,
    min_trips: int | None = None,
) -> DataFrame:
    """Run density-based clustering on the scaled features to find arbitrarily shaped segments and noise."""
    return density.density_segments(
        Dataset(spark, data_dir).scaled(), radius, min_trips
    )


def kmeans_refine_saved(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain the saved model, warm-starting from its centres so that cluster IDs stay stable."""
    with storing_job(spark, output_dir) as workspace:
        model, cleaned_df = Dataset(spark, data_dir).model_and_cleaned()
        scaled_df = model.scaler.transform(with_features(cleaned_df))
        return modelling.refine(workspace, scaled_df, model.centres)


def monthly_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the saved model on each month separately to check the segments for seasonality."""
    model, cleaned_df = Dataset(spark, data_dir).model_and_cleaned()
    return seasonal.refit_by_month(
        model.scaler.transform(with_features(cleaned_df)), model.centres
    )


def silhouette_euclidean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's Euclidean silhouette score, per cluster and overall."""
    model, cleaned_df = Dataset(spark, data_dir).model_and_cleaned()
    with PointBlocks(model.scaler.transform(with_features(cleaned_df))) as points:
        (cluster_stats,) = measure(points, [model.centres.coordinates])
        (silhouette,) = euclidean_silhouettes(points, [cluster_stats])
    rows = [
        (cluster, trip_count, silhouette.by_cluster[cluster], silhouette.overall)
        for cluster, trip_count in enumerate(cluster_stats.sizes)
        if trip_count
    ]
    schema = "cluster int, trips bigint, cluster_silhouette double, overall_silhouette double"
    return create_small_df(spark, rows, schema)


def saved_model_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elbow curve of the saved models on the current trips."""
    return Dataset(spark, data_dir).saved_models().elbow()


def silhouette_squared_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's exact squared-distance silhouette, flagging the best k and local peaks."""
    return Dataset(spark, data_dir).saved_models().silhouettes()


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster sizes, shares and the size balance check result for every saved model."""
    return Dataset(spark, data_dir).saved_models().sizes()


def segment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment labels of every saved model, showing which k gives distinct segments."""
    return Dataset(spark, data_dir).saved_models().labels()


def cluster_flows_between_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how clusters split from k to k + 1, to assess whether the extra cluster is meaningful."""
    return Dataset(spark, data_dir).saved_models().flows()


def approx_cluster_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of miles, fare and duration per cluster for every saved model."""
    return Dataset(spark, data_dir).saved_models().quartiles()


def feature_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population covariance of every ordered pair of scaled features."""
    pairs_df = compute_pairwise_correlations(
        Dataset(spark, data_dir).scaled(), FEATURES
    )
    return pairs_df.selectExpr("a AS feature_a", "b AS feature_b", "n", "covariance")


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings and explained variance ratios of the first two principal components."""
    return pca.PrincipalComponents.fit(Dataset(spark, data_dir).scaled()).to_table(
        spark
    )


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every trip onto the first two principal components."""
    scaled_df = Dataset(spark, data_dir).scaled()
    return (
        pca.PrincipalComponents.fit(scaled_df)
        .project(scaled_df)
        .select("trip_key", "pc1", "pc2")
    )


def pca_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster scatter plot data: 50,000 projected trips labelled by the saved model."""
    labelled_df = Dataset(spark, data_dir).labelled()
    scaled_df = Scaler.fit(labelled_df).transform(labelled_df)
    return pca.scatter_points(pca.PrincipalComponents.fit(scaled_df).project(scaled_df))
