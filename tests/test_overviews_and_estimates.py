"""Check queries with approximate results or engine-specific formatting against exact values."""

import numpy as np
import pandas as pd
import pytest

from tests.compare import run_sql
from tripmosaic.columns import RECORD_COLUMNS
from tripmosaic.operators import profiling
from tripmosaic.queries import cleaning, exploration, models
from tripmosaic.queries.dataset_sql import WITH_CLEANED, WITH_LABELLED


@pytest.fixture(params=["larger_data_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_rank_within(
    values: pd.Series, estimate: float, quantile: float, rank_error: float
) -> None:
    assert (values < estimate - 1e-9).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate + 1e-9).sum() >= (quantile - rank_error) * len(
        values
    ) - 1


def test_column_overview(spark, folder):
    trips = (
        pd.read_parquet(f"{folder}/trips.parquet").set_index("trip_key").sort_index()
    )
    overview = exploration.column_overview(spark, folder).collect()
    assert sorted(row.column_name for row in overview) == sorted(RECORD_COLUMNS)
    for row in overview:
        non_null = trips[row.column_name].dropna()
        assert (row.missing, row.distinct_values) == (
            len(trips) - len(non_null),
            non_null.nunique(),
        )
        assert row.missing_pct == pytest.approx(100 * row.missing / len(trips))
        assert row.sample_trip_key == non_null.index[0]
        assert (
            pd.Series([row.sample_value]).astype(non_null.dtype)[0] == non_null.iloc[0]
        )


def test_approx_distinct_counts_per_month_and_overall(spark, folder):
    trips = pd.read_parquet(f"{folder}/trips.parquet")
    months = trips.pickup_datetime.dt.strftime("%Y-%m").fillna("unknown")
    trips_by_period = {"all": trips, **dict(list(trips.groupby(months)))}
    estimates = exploration.approx_distinct_counts(spark, folder).collect()
    assert len(estimates) == len(trips_by_period) * len(RECORD_COLUMNS)
    for row in estimates:
        column = trips_by_period[row.period][row.column_name]
        assert row.missing == column.isna().sum()
        assert row.distinct_estimate == pytest.approx(column.nunique(), rel=0.05)


def test_approx_outlier_caps_are_within_rank_error(spark, folder):
    valid_trips = run_sql(folder, f"{WITH_CLEANED} SELECT * FROM survivors").df()
    estimates = sorted(cleaning.approx_outlier_caps(spark, folder).collect())
    assert (np.diff(np.reshape([row.estimate for row in estimates], (4, 5))) >= 0).all()
    for row in estimates:
        assert row.n == len(valid_trips)
        assert_rank_within(
            valid_trips[row.measure], row.estimate, row.per_mille / 1000, 0.0005
        )


def test_approx_cluster_quartiles_are_within_rank_error_for_all_models(spark, folder):
    clusters = (
        run_sql(folder, f"{WITH_LABELLED} SELECT * FROM labelled_by_k")
        .df()
        .groupby(["k", "cluster"])
    )
    quartiles = models.approx_cluster_quartiles(spark, folder).collect()
    assert len(quartiles) == 3 * clusters.ngroups
    for row in quartiles:
        values = clusters.get_group((row.k, row.cluster))[row.measure]
        assert row.n == len(values)
        for estimate, quantile in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            assert_rank_within(values, estimate, quantile, 0.001)


def test_value_count_partitions_scale_with_timestamp_count(spark, monkeypatch):
    monkeypatch.setattr(profiling, "TIMESTAMPS_PER_TASK", 100)
    timestamp_expr = (
        "timestampadd(MICROSECOND, {}, TIMESTAMP_NTZ'2023-03-12 02:30:00')".format
    )
    columns = (
        f"{timestamp_expr('id')} AS pickup_datetime",
        f"{timestamp_expr('nullif(id % 4, 0)')} AS dropoff_datetime",
    )
    raw_df = spark.range(1_000).selectExpr("id AS trip_key", *columns)
    assert (
        profiling._value_counts(raw_df, raw_df.columns[1:]).rdd.getNumPartitions() == 20
    )
    assert sorted(profiling.column_overview(raw_df).drop("data_type").collect()) == [
        ("dropoff_datetime", 250, 25.0, 3, 1, "2023-03-12 02:30:00.000001"),
        ("pickup_datetime", 0, 0.0, 1_000, 0, "2023-03-12 02:30:00"),
    ]
