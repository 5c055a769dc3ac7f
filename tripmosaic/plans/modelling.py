"""Steps 5 and 6: fit k-means on the stored ``scaled`` table, then profile and label the segments."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmosaic.clustering import kmeans, pca, selection
from tripmosaic.clustering.blocks import PointBlocks
from tripmosaic.clustering.centres import DEFAULT_K, Centres
from tripmosaic.clustering.silhouette import Silhouette, euclidean_silhouettes
from tripmosaic.columns import FEATURES, require_columns
from tripmosaic.functions.naming import LABEL_RULES
from tripmosaic.operators import segments
from tripmosaic.operators.features import with_original_units
from tripmosaic.operators.sampling import SEED
from tripmosaic.operators.scaling import Scaler
from tripmosaic.sources.small import create_small_df
from tripmosaic.sources.workspace import Workspace

log = logging.getLogger(__name__)

LABEL_COLUMNS = ("trip_key", "cluster", "squared_distance")


def train(
    workspace: Workspace,
    k: int = DEFAULT_K,
    seed: int = SEED,
    sweep_ks: Sequence[int] = (),
) -> DataFrame:
    """Write the best of twenty k-means runs as ``centres`` with its ``fit_report``; return its ``labels``.

    For each k in ``sweep_ks``, ten initialisations are fitted in the same passes and written to ``sweep``.
    The sweep is diagnostic only and never changes ``k``. Values that exceed the number of distinct points
    are listed in the report as ``skipped_ks``. A snapshot of the scaler is saved as ``model_scaler``, so
    scoring stays correct if the scaling step is rerun. The stored labels include the unscaled features,
    which avoids a join during evaluation.
    """
    spark = workspace.spark
    scaled_df = workspace.read("scaled", needed_by="Modelling")
    origin = workspace.origin("scaled")
    n_init_by_k = {
        **dict.fromkeys(sweep_ks, kmeans.SWEEP_STARTS),
        k: kmeans.FINAL_STARTS,
    }
    with PointBlocks(scaled_df, seed=seed) as points:
        fits = kmeans.fit_kmeans(
            points, n_init_by_k, required_k=k, with_momentum=set(sweep_ks) - {k}
        )
        best_fit = kmeans.select_best_fit(fits[k])
        sweep_fits = [
            kmeans.select_best_fit(fits[sweep_k][: kmeans.SWEEP_STARTS])
            for sweep_k in sweep_ks
            if sweep_k in fits
        ]
        sweep_fits = kmeans.enforce_monotonic_inertia(points, sweep_fits)
        silhouette, *sweep_silhouettes = euclidean_silhouettes(
            points, [best_fit, *sweep_fits]
        )
    if skipped_ks := [sweep_k for sweep_k in sweep_ks if sweep_k not in fits]:
        log.warning("There are too few distinct points to try k = %s", skipped_ks)
    log.info(
        "k = %d: inertia %.1f, silhouette %s, cluster sizes %s",
        k,
        best_fit.inertia,
        silhouette.overall,
        best_fit.sizes.tolist(),
    )
    if sweep_fits:
        store_sweep(
            workspace, selection.elbow_table(spark, sweep_fits, sweep_silhouettes)
        )
    centres = Centres(best_fit.centres)
    labelled_df = centres.assign(scaled_df).select(*LABEL_COLUMNS, *FEATURES)
    tables = {
        "labels": labelled_df.select(*LABEL_COLUMNS),
        "centres": centres.to_table(spark),
        "fit_report": _build_fit_report(spark, best_fit, silhouette, skipped_ks),
    }
    if workspace.has("scaler"):
        tables["model_scaler"] = workspace.read("scaler")
        unscaled_df = Scaler.from_table(tables["model_scaler"]).inverse_transform(
            labelled_df
        )
        tables["labels"] = unscaled_df.withColumn(
            "hour_of_day", F.expr("int(rint(hour_of_day))")
        )
    return workspace.write_all(tables, origin)["labels"].select(*LABEL_COLUMNS)


def store_sweep(workspace: Workspace, sweep_df: DataFrame) -> DataFrame:
    """Write the full ``sweep`` table and export its k, inertia and silhouette as a single CSV file."""
    workspace.write_csv(
        "sweep_csv", sweep_df.select("k", "inertia", "silhouette"), order_by="k"
    )
    return workspace.write("sweep", sweep_df)


def refine(
    workspace: Workspace, scaled_df: DataFrame, initial_centres: Centres
) -> DataFrame:
    """Warm-start k-means from a model's saved centroids and write the result as ``refined_centres``."""
    with PointBlocks(scaled_df) as points:
        fit = kmeans.refine(points, initial_centres.coordinates)
    workspace.write("refined_centres", Centres(fit.centres).to_table(workspace.spark))
    cluster_stats = zip(fit.centres.tolist(), fit.sizes, fit.inertias, strict=True)
    return create_small_df(
        workspace.spark,
        [
            (cluster_id, *stats, fit.iterations)
            for cluster_id, stats in enumerate(cluster_stats)
        ],
        "cluster int, centre array<double>, trips bigint, inertia double, rounds int",
    )


def project(workspace: Workspace, seed: int = SEED) -> DataFrame:
    """Write the two principal components, every trip's ``projection``, and a sample for plotting."""
    scaled_df = workspace.read("scaled", needed_by="Projection")
    centres = Centres.from_table(
        workspace.read("centres", needed_by="Projection"), k=None
    )
    components = pca.PrincipalComponents.fit(scaled_df)
    projected_df = components.project(centres.assign(scaled_df)).select(
        "trip_key", "pc1", "pc2", "cluster"
    )
    tables = {
        "projection": projected_df,
        "components": components.to_table(workspace.spark),
    }
    stored_projection_df = workspace.write_all(tables)["projection"]
    workspace.write(
        "scatter_points", pca.scatter_points(stored_projection_df, seed=seed)
    )
    return stored_projection_df


def evaluate(workspace: Workspace, rules: Mapping[str, str] = LABEL_RULES) -> DataFrame:
    """Write the profile, box plot, size and radar tables for the labelled trips; return ``segments``.

    If the labels lack the feature columns, they are joined to ``features`` on ``trip_key``.
    """
    labels_df = workspace.read("labels", needed_by="Evaluation")
    features_df = workspace.read("features", needed_by="Evaluation")
    require_columns(labels_df, ("trip_key", "cluster"), "Evaluation")
    require_columns(features_df, ("trip_key", *FEATURES), "Evaluation")
    origin = workspace.common_origin("features", "labels")
    if not set(FEATURES) <= set(labels_df.columns):
        labels_df = features_df.join(
            labels_df.select("trip_key", "cluster"), "trip_key"
        )
    profile = segments.SegmentProfile(with_original_units(labels_df))
    reports = {"profile": profile.means_and_medians(), "segment_boxes": profile.boxes()}
    stored_tables = workspace.write_all(reports, origin)
    summary_df = segments.summarise(stored_tables["profile"], rules)
    stored_tables = workspace.write_all(
        {
            "segments": summary_df,
            "radar": segments.radar(summary_df),
            "sizes": segments.with_size_balance(
                summary_df.select("cluster", "trips", "share_pct")
            ),
        },
        origin,
    )
    if balance_row := stored_tables["sizes"].first():
        log.info("Size balance %.3f: %s", balance_row.size_balance, balance_row.verdict)
    return stored_tables["segments"]


def summarise_run(workspace: Workspace) -> DataFrame:
    """Write the ``summary`` table: each segment with this run's inertia, centroid and silhouette score."""
    segments_df = workspace.read("segments", needed_by="The summary")
    fit_report_df = workspace.read("fit_report", needed_by="The summary").drop("trips")
    summary_df = segments.with_size_balance(
        segments_df.join(fit_report_df, "cluster")
    ).select(
        *segments_df.columns,
        "inertia",
        "centre",
        "size_balance",
        "verdict",
        "silhouette",
    )
    return workspace.write("summary", summary_df.orderBy("cluster"))


def _build_fit_report(
    spark: SparkSession, fit: kmeans.Fit, silhouette: Silhouette, skipped_ks: list[int]
) -> DataFrame:
    cluster_stats = zip(
        fit.sizes,
        fit.inertias,
        fit.centres.tolist(),
        silhouette.by_cluster,
        strict=True,
    )
    return create_small_df(
        spark,
        [
            (cluster_id, *stats, silhouette.overall, skipped_ks)
            for cluster_id, stats in enumerate(cluster_stats)
        ],
        "cluster int, trips bigint, inertia double, centre array<double>,"
        " cluster_silhouette double, silhouette double, skipped_ks array<int>",
    )
