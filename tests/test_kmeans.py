import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler

from tests import brute_force
from tests.compare import assert_same_rows, run_sql, sql_to_matrix
from tests.samples import make_blobs, make_points_df
from tripmosaic.clustering import blocks, kmeans, seasonal, selection
from tripmosaic.clustering.blocks import PointBlocks
from tripmosaic.clustering.centres import Centres
from tripmosaic.clustering.geometry import membership
from tripmosaic.clustering.seeding import random_starts
from tripmosaic.clustering.silhouette import squared_silhouettes
from tripmosaic.columns import FEATURES
from tripmosaic.errors import InputError, InvalidModelError, TooFewRowsError
from tripmosaic.operators.sampling import exact_sample
from tripmosaic.queries import features_sql, models
from tripmosaic.queries.cleaning_sql import CLEAN_STRICT
from tripmosaic.sources.small import create_small_df


def best_fit(df, k: int, num_starts: int = 5) -> kmeans.Fit:
    with PointBlocks(df) as point_blocks:
        return kmeans.select_best_fit(
            kmeans.fit_kmeans(point_blocks, {k: num_starts})[k]
        )


def saved_centres(data_dir: str) -> np.ndarray:
    centres = (
        pd.read_parquet(f"{data_dir}/saved_centres.parquet")
        .query("k == 7")
        .sort_values("cluster_no")
    )
    return centres[list(FEATURES)].to_numpy()


def assert_good_fit(points: np.ndarray, row, k: int) -> None:
    labels, distances = brute_force.nearest_centres(points, row.centres)
    assert set(labels) == set(range(k))
    assert row.inertia == pytest.approx(distances.sum(), rel=1e-9)
    assert row.inertia <= 1.05 * brute_force.best_inertia(points, k, starts=10)
    assert row.silhouette == pytest.approx(
        brute_force.silhouettes(points, labels).mean(), abs=0.01
    )


def test_best_fit_converges_on_full_dataset(spark):
    points = make_blobs(12_000)
    fit = best_fit(make_points_df(spark, points), k=5)
    labels, distances = brute_force.nearest_centres(points, fit.centres)
    assert fit.iterations > 1
    assert fit.sizes.tolist() == np.bincount(labels).tolist()
    assert fit.inertia == pytest.approx(distances.sum(), rel=1e-9)
    assert brute_force.converged_fraction(points, labels) >= 0.99
    assert fit.inertia <= 1.02 * brute_force.best_inertia(points, 5, starts=10)


def test_iteration_count_includes_every_update_and_respects_max_iterations(
    spark, monkeypatch
):
    points = make_blobs(3_000)
    with PointBlocks(make_points_df(spark, points)) as point_blocks:
        starts = random_starts(point_blocks, {6: 4}, 6)[6]
        assert len({start.tobytes() for start in starts}) == 4
        np.testing.assert_allclose(
            random_starts(point_blocks, {2: 1, 6: 2, 11: 1}, 6)[6], starts[:2]
        )
        for max_iterations in (300, 3):
            monkeypatch.setattr(kmeans, "MAX_ITERATIONS", max_iterations)
            for start, fit in zip(
                starts, kmeans.fit_kmeans(point_blocks, {6: 4})[6], strict=True
            ):
                centres, iterations = brute_force.lloyd(
                    points, start, steps=max_iterations
                )
                assert fit.iterations == iterations > 1
                np.testing.assert_allclose(fit.centres, centres)


def test_small_outlier_cluster_in_large_dataset_is_found_by_every_restart(spark):
    points = np.vstack([make_blobs(60_000), 400 + make_blobs(3)])
    with PointBlocks(make_points_df(spark, points)) as point_blocks:
        assert all(3 in fit.sizes for fit in kmeans.fit_kmeans(point_blocks, {5: 5})[5])


def test_fit_with_higher_inertia_than_smaller_k_is_refitted(spark):
    points = make_blobs(1_000)
    with PointBlocks(make_points_df(spark, points)) as point_blocks:
        good_fit = kmeans.refine(point_blocks, points[:3])
        poor_fit = kmeans.refine(point_blocks, 99 + np.eye(7)[:5] * [[0], *[[50]] * 4])
        unchanged, refitted = kmeans.enforce_monotonic_inertia(
            point_blocks, [poor_fit, good_fit]
        )
    assert (
        unchanged is good_fit and poor_fit.inertia > good_fit.inertia > refitted.inertia
    )
    assert len(refitted.centres) == 5 and refitted.sizes.all()


def test_sweep_raises_when_max_k_exceeds_distinct_points(spark):
    with pytest.raises(
        TooFewRowsError, match="10 clusters need as many distinct points, not 5"
    ):
        selection.sweep(
            PointBlocks(make_points_df(spark, np.repeat(np.eye(7)[:5], 9, axis=0)))
        )


def test_fit_and_squared_silhouette_match_mllib(spark):
    df = make_points_df(spark, make_blobs(1_500))
    vectors_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(df)
    fit = best_fit(df, k=4)
    assert (
        fit.inertia <= 1.001 * KMeans(k=4, seed=1).fit(vectors_df).summary.trainingCost
    )
    mllib_score = ClusteringEvaluator(predictionCol="cluster").evaluate(
        Centres(fit.centres).assign(vectors_df)
    )
    assert squared_silhouettes(PointBlocks(df), [fit])[0].overall == pytest.approx(
        mllib_score
    )


def test_fit_is_independent_of_partitioning_and_merge_fan_in(spark, monkeypatch):
    df = make_points_df(spark, make_blobs(2_000))
    baseline = best_fit(df.coalesce(1), k=4)
    monkeypatch.setattr(blocks, "FAN_IN", 3)
    np.testing.assert_allclose(
        best_fit(df.repartition(11), k=4).centres, baseline.centres, atol=1e-12
    )


def test_evicted_blocks_are_recomputed_with_same_points_and_samples(spark):
    centres = make_blobs(3)
    with PointBlocks(make_points_df(spark, make_blobs(2_000))) as point_blocks:
        sample, (before,) = point_blocks.sample(100), blocks.measure(
            point_blocks, [centres]
        )
        spark.catalog.clearCache()
        assert (point_blocks.sample(100) == sample).all()
        assert (blocks.measure(point_blocks, [centres])[0].sums == before.sums).all()


def test_block_sampling_is_independent_of_upstream_sampling(spark):
    sample_df = exact_sample(make_points_df(spark, make_blobs(20_000)), 2_000)
    assert PointBlocks(sample_df).sample(200).shape[1] == pytest.approx(200, abs=60)


def test_rare_points_get_own_clusters_among_many_duplicates(spark):
    points = np.vstack([np.zeros((5_000, 7)), np.eye(7)[:6]])
    fit = best_fit(make_points_df(spark, points), k=7)
    assert sorted(fit.sizes) == [1] * 6 + [5_000]
    assert fit.inertia == 0


@pytest.mark.parametrize("copies", [0, 10])
def test_fewer_distinct_points_than_clusters_raises(spark, copies):
    with pytest.raises(TooFewRowsError):
        best_fit(make_points_df(spark, np.repeat(np.eye(7)[:6], copies, axis=0)), k=7)


def test_missing_feature_raises(spark):
    points = make_blobs(50)
    points[3, 2] = np.nan
    with pytest.raises(InputError, match="missing"):
        best_fit(make_points_df(spark, points), k=2)


def test_ties_resolve_to_lowest_cluster_index_in_sql_and_numpy(spark):
    centres = np.array(
        [np.full(7, 9.0), 0.3 * np.eye(7)[0], -0.3 * np.eye(7)[0], np.full(7, 9.0)]
    )
    points = np.array([np.r_[0, np.full(6, 0.7)], np.full(7, 8.9)])
    assigned_df = (
        Centres(centres).assign(make_points_df(spark, points)).orderBy("trip_key")
    )
    assert [row.cluster for row in assigned_df.collect()] == [1, 0]
    assert membership(points.T, centres).T.nonzero()[1].tolist() == [1, 0]


def test_centres_round_trip_through_storage_and_invalid_tables_raise(spark, workspace):
    model = Centres(make_blobs(7))
    stored_df = workspace.write("centres", model.to_table(spark))
    assert (
        Centres.from_table(stored_df.select(stored_df.columns[::-1])).coordinates
        == model.coordinates
    ).all()
    with pytest.raises(InvalidModelError, match="has the clusters"):
        Centres.from_table(stored_df.where("cluster_no != 3"))
    with pytest.raises(InvalidModelError, match="k = 5"):
        Centres.from_table(stored_df, k=5)
    with pytest.raises(InvalidModelError, match="has_tolls"):
        Centres.from_table(
            Centres(make_blobs(7, dimensions=8), (*FEATURES, "has_tolls")).to_table(
                spark
            )
        )


def test_flags_best_score_and_local_peaks_of_silhouette_curve(spark):
    scores = zip(
        range(2, 11),
        [0.43, 0.33, 0.26, 0.22, 0.23, 0.25, 0.24, 0.22, 0.43],
        strict=True,
    )
    scores_df = create_small_df(spark, scores, "k int, s double")
    flagged_rows = scores_df.selectExpr("k", *selection.peak_flag_exprs("s")).collect()
    assert [row.k for row in flagged_rows if row.is_best] == [2]
    assert [row.k for row in flagged_rows if row.is_local_peak] == [7]


def test_k_sweep_fits_every_k_and_writes_csv(spark, any_dir, scaled_points, tmp_path):
    sweep = sorted(models.k_sweep(spark, any_dir, str(tmp_path)).collect())
    assert [row.k for row in sweep] == list(range(2, 11))
    for row in sweep:
        assert_good_fit(scaled_points, row, row.k)
    inertia_drops = -np.diff([row.inertia for row in sweep])
    assert (inertia_drops >= 0).all() and [row.inertia_drop for row in sweep] == [
        None,
        *inertia_drops,
    ]
    (csv_file,) = tmp_path.glob("sweep_csv/*.csv")
    csv_pdf = pd.read_csv(csv_file)
    assert list(csv_pdf.columns) == ["k", "inertia", "silhouette"]
    np.testing.assert_allclose(
        csv_pdf, [(row.k, row.inertia, row.silhouette) for row in sweep]
    )


def test_restarts_converge_and_are_reproducible(spark, any_dir, scaled_points):
    restarts = sorted(models.kmeans_restarts(spark, any_dir).collect())
    assert [row.start_no for row in restarts] == list(range(1, 21))
    (best,) = (row for row in restarts if row.is_best)
    assert best == min(restarts, key=lambda row: row.inertia) and best.agreement == 1
    assert best.inertia <= 1.02 * brute_force.best_inertia(scaled_points, 7, starts=20)
    best_labels, _ = brute_force.nearest_centres(scaled_points, best.centres)
    for row in restarts:
        labels, distances = brute_force.nearest_centres(scaled_points, row.centres)
        assert (
            1 <= row.rounds <= 300
            and brute_force.converged_fraction(scaled_points, labels) >= 0.99
        )
        assert row.inertia == pytest.approx(distances.sum(), rel=1e-9)
        assert row.agreement == pytest.approx(
            brute_force.adjusted_rand_index(labels, best_labels)
        )
    assert_same_rows(models.kmeans_restarts(spark, any_dir).collect(), restarts)


def test_feature_set_comparison_fits_each_feature_set(spark, any_dir, scaled_points):
    extra_features = sql_to_matrix(any_dir, features_sql.ENCODE_CANDIDATE_FEATURES)[1][
        :, 7:
    ]
    extra_features[:, 4] /= 6
    feature_matrices = {
        "final": scaled_points,
        "candidates": np.hstack([scaled_points, extra_features]),
    }
    rows = sorted(models.feature_set_comparison(spark, any_dir).collect())
    assert [row[:2] for row in rows] == [
        ("candidates", 2),
        ("candidates", 7),
        ("final", 2),
        ("final", 7),
    ]
    for row in rows:
        assert_good_fit(feature_matrices[row.feature_set], row, row.k)


def test_sample_fits_are_evaluated_on_full_dataset(spark):
    points = make_blobs(3_000)
    comparison_df = selection.compare_sample_sizes(
        make_points_df(spark, points), [60, 9_000], k=4
    )
    small, full = sorted(comparison_df.collect())
    assert (
        small.fitted_on,
        full.fitted_on,
        full.excess_inertia_pct,
        full.agreement,
    ) == (60, 3_000, 0, 1)
    assert full.inertia == pytest.approx(
        brute_force.best_inertia(points, 4, starts=10), rel=1e-3
    )
    assert small.excess_inertia_pct == pytest.approx(
        100 * (small.inertia / full.inertia - 1)
    )
    assert 0 < small.excess_inertia_pct < 50


def test_sample_size_check_includes_full_dataset_fit(spark, any_dir, scaled_points):
    full = max(models.sample_size_check(spark, any_dir).collect())
    assert full.fitted_on == len(scaled_points)
    assert full.inertia <= 1.02 * brute_force.best_inertia(scaled_points, 7, starts=20)


def test_refining_saved_model_matches_reference_lloyd(spark, any_dir, workspace):
    _, points = sql_to_matrix(any_dir, features_sql.APPLY_SAVED_SCALER)
    centres, iterations = brute_force.lloyd(points, saved_centres(any_dir))
    labels, distances = brute_force.nearest_centres(points, centres)
    expected = [
        (
            i,
            centres[i].tolist(),
            int((labels == i).sum()),
            float(distances[labels == i].sum()),
            iterations,
        )
        for i in range(7)
    ]
    assert_same_rows(
        models.kmeans_refine_saved(spark, any_dir, workspace.root).collect(), expected
    )
    np.testing.assert_allclose(
        Centres.from_table(workspace.read("refined_centres")).coordinates, centres
    )


def test_monthly_models_are_refitted_per_month(spark, any_dir, monkeypatch):
    monkeypatch.setattr(seasonal, "MONTHS_AT_ONCE", 8)
    _, points = sql_to_matrix(any_dir, features_sql.APPLY_SAVED_SCALER)
    pickups = (
        run_sql(any_dir, CLEAN_STRICT).df().sort_values("trip_key").pickup_datetime
    )
    months = np.array([pickup.date().replace(day=1) for pickup in pickups])
    initial_centres = saved_centres(any_dir)
    expected = []
    for month in set(months):
        centres, _ = brute_force.lloyd(
            points[months == month], initial_centres, steps=10, tolerance=0
        )
        labels, distances = brute_force.nearest_centres(
            points[months == month], centres
        )
        for i, centre in enumerate(centres):
            cluster_distances = distances[labels == i]
            shift = np.linalg.norm(centre - initial_centres[i])
            expected.append(
                (
                    month,
                    i,
                    centre.tolist(),
                    shift,
                    len(cluster_distances),
                    cluster_distances.sum(),
                )
            )
    assert_same_rows(models.monthly_models(spark, any_dir).collect(), expected)
