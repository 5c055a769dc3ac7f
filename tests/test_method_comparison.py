"""K-means and the Gaussian mixture share the same random initialisation."""

from collections import Counter
from unittest.mock import patch

from tests import brute_force
from tests.samples import make_blobs, make_points_df
from tripmosaic.clustering import kmeans, mixture, seeding, selection
from tripmosaic.clustering.blocks import PointBlocks


def test_compare_methods_seeds_once_and_matches_separate_fits(spark):
    points = make_blobs(400)
    df = make_points_df(spark, points).coalesce(1)
    with patch.object(
        seeding, "_draw_pools", wraps=seeding._draw_pools
    ) as draw_pools_spy:
        crosstab = selection.compare_methods(df, k=3).collect()
    assert draw_pools_spy.call_count == 1
    with PointBlocks(df) as point_blocks:
        clusters, _ = brute_force.nearest_centres(
            points, kmeans.final_fit(point_blocks, 3).centres
        )
        components = (
            mixture.fit_mixture(point_blocks, 3)
            .mixture.posterior(points.T)[0]
            .argmax(axis=0)
        )
    assert {row[:2]: row.trips for row in crosstab} == Counter(
        zip(clusters, components, strict=True)
    )
