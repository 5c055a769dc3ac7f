"""Test that drawing samples and comparing their fitted models avoids redundant full-table scans."""

import numpy as np

from tests.samples import make_blobs
from tripmosaic.clustering import geometry
from tripmosaic.operators import sampling


def test_only_largest_sample_scans_source_table(spark, monkeypatch):
    trips_df = spark.range(0, 20_000, 1, 2).toDF("trip_key")
    exact_sample = sampling.exact_sample
    sources = []

    def exact_sample_spy(df, *args, **kwargs):
        sources.append(df)
        return exact_sample(df, *args, **kwargs)

    monkeypatch.setattr(sampling, "exact_sample", exact_sample_spy)
    samples = sampling.materialise_nested_samples(trips_df, [20, 2_000, 1_999], 20_000)
    assert [source is trips_df for source in sources] == [True, False, False]
    for size in (20, 1_999, 2_000):
        assert sorted(samples[size].collect()) == sorted(
            exact_sample(trips_df, size, rows=20_000).collect()
        )


def test_contingency_tables_count_points_per_cluster_pair():
    block, (*models, reference) = make_blobs(2_000).T, (
        make_blobs(k, seed=k) for k in (1, 3, 10, 7)
    )
    for points in block, block / 1_000 + reference[2, :, None]:
        reference_labels = geometry.squared_distances(points, reference).argmin(axis=0)
        for centres, table in zip(
            models, geometry.contingency_tables(points, models, reference), strict=True
        ):
            labels = geometry.squared_distances(points, centres).argmin(axis=0)
            assert (
                table == np.eye(len(centres))[labels].T @ np.eye(7)[reference_labels]
            ).all()
