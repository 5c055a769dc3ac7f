import numpy as np
import pytest

from tests import brute_force
from tests.compare import sql_to_matrix
from tests.samples import make_blobs, make_points_df
from tripmosaic.clustering.blocks import PointBlocks, measure
from tripmosaic.clustering.silhouette import euclidean_silhouettes, squared_silhouettes
from tripmosaic.queries import features_sql, models, segments_sql


def score(spark, points: np.ndarray, centres: np.ndarray, method=euclidean_silhouettes):
    with PointBlocks(make_points_df(spark, points)) as blocks:
        return method(blocks, measure(blocks, [centres]))[0]


@pytest.mark.parametrize(
    ("method", "squared"), [(euclidean_silhouettes, False), (squared_silhouettes, True)]
)
def test_small_clusters_are_exact_with_duplicates_singleton_and_empty_cluster(
    spark, method, squared
):
    points = np.vstack([make_blobs(150), np.full((20, 7), 6.0), np.full((1, 7), -30.0)])
    centres = np.vstack([points[[0, 1, 150, 170]], np.full(7, 99.0)])
    labels, _ = brute_force.nearest_centres(points, centres)
    expected = brute_force.silhouettes(points, labels, squared)
    actual = score(spark, points, centres, method)
    assert actual.overall == pytest.approx(expected.mean(), abs=1e-5)
    assert actual.by_cluster[:4] == pytest.approx(
        [expected[labels == cluster].mean() for cluster in range(4)], abs=1e-5
    )
    assert actual.by_cluster[3:] == [0, None]


@pytest.mark.parametrize("copies", [0, 3_000])
def test_large_clusters_are_within_tolerance_with_outliers_and_duplicates(
    spark, copies
):
    points = make_blobs(9_000)
    points[:15] *= 12
    points[9_000 - copies :] = points[20]
    centres, _ = brute_force.lloyd(points[20:], points[20:23])
    labels, _ = brute_force.nearest_centres(points, centres)
    expected = brute_force.silhouettes(points, labels)
    actual = score(spark, points, centres)
    assert actual.overall == pytest.approx(expected.mean(), abs=0.005)
    assert actual.by_cluster == pytest.approx(
        [expected[labels == cluster].mean() for cluster in range(3)], abs=0.015
    )


def test_silhouette_is_undefined_for_single_cluster(spark):
    actual = score(spark, make_blobs(30), np.array([np.zeros(7), np.full(7, 99.0)]))
    assert (actual.overall, actual.by_cluster) == (None, [None, None])


def test_saved_model_silhouette_matches_brute_force(spark, any_dir):
    _, points = sql_to_matrix(any_dir, features_sql.APPLY_SAVED_SCALER)
    labels = sql_to_matrix(any_dir, segments_sql.ASSIGN_CLUSTERS)[1][:, 0]
    expected = brute_force.silhouettes(points, labels)
    clusters = models.silhouette_euclidean(spark, any_dir).collect()
    assert {row.cluster for row in clusters} == set(labels)
    for row in clusters:
        assert row.trips == (labels == row.cluster).sum()
        assert row.cluster_silhouette == pytest.approx(
            expected[labels == row.cluster].mean(), abs=0.03
        )
        assert row.overall_silhouette == pytest.approx(expected.mean(), abs=0.01)
