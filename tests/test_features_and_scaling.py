import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, sql_to_matrix
from tests.samples import SAVED_SCALER, random_trips, make_raw_df, make_trip
from tripmosaic.columns import CANDIDATE_FEATURES, CANDIDATE_FLAGS, FEATURES, to_ddl
from tripmosaic.errors import InputError, InvalidModelError, TooFewRowsError
from tripmosaic.operators import cleaning, features
from tripmosaic.operators.records import with_duration
from tripmosaic.operators.sampling import SEED, exact_sample, sample_key_expr
from tripmosaic.operators.scaling import (
    SCALER_TYPES,
    Scaler,
    assert_no_missing_features,
)
from tripmosaic.queries import features_sql
from tripmosaic.queries.features import sample_exact, scale_modelling_sample
from tripmosaic.sources.small import create_small_df


@pytest.fixture(scope="module")
def cleaned(spark):
    return cleaning.clean_strict(make_raw_df(spark, random_trips(600)))


def to_sorted_matrix(df) -> np.ndarray:
    return np.array(sorted(df.collect()))


def encode_candidate_features(spark, record):
    return features.encode(
        with_duration(make_raw_df(spark, [record])), CANDIDATE_FEATURES
    ).first()


def test_encode_returns_seven_non_null_features_in_range(cleaned):
    encoded_df = features.encode(cleaned)
    values = to_sorted_matrix(encoded_df)[:, 1:]
    assert encoded_df.columns == ["trip_key", *FEATURES]
    assert (values >= 0).all() and values[:, 6].max() <= 23
    assert set(values[:, 3:6].ravel()) == {0, 1}


def test_log_transform_reduces_skewness(cleaned):
    for row in features.compare_log_skewness(cleaned).collect():
        assert abs(row.skew_after) < min(row.skew_before, 2.5)


@pytest.mark.parametrize("gap", [None, math.nan])
def test_missing_amounts_and_malformed_codes_encode_as_zero_flags(spark, gap):
    amounts = dict.fromkeys(
        ("tips", "tolls", "airport_fee", "congestion_surcharge"), gap
    )
    record = make_trip(
        0,
        **amounts,
        hvfhs_license_num="hv0003",
        shared_match_flag="Y ",
        wav_match_flag=None,
    )
    encoded_row = encode_candidate_features(spark, record)
    assert [encoded_row[flag] for flag in CANDIDATE_FLAGS] == [0] * 10


@pytest.mark.parametrize(
    ("moment", "expected"),
    [
        ("2023-05-01 06:59:59", (0, 0, 0, 0)),
        ("2023-05-05 09:59:59", (4, 0, 1, 0)),
        ("2023-05-06 20:59:00", (5, 1, 0, 1)),
        ("2023-05-07 21:00:00", (6, 1, 0, 0)),
    ],
)
def test_calendar_features(spark, moment, expected):
    assert (
        encode_candidate_features(
            spark, make_trip(0, pickup=datetime.fromisoformat(moment))
        )[-4:]
        == expected
    )


def test_scaler_standardises_logs_min_max_scales_hour_and_preserves_flags(cleaned):
    encoded_df = features.encode(cleaned)
    scaler = Scaler.fit(encoded_df)
    unscaled = to_sorted_matrix(encoded_df)
    scaled = to_sorted_matrix(scaler.transform(encoded_df))
    np.testing.assert_allclose(scaled[:, 1:4].mean(axis=0), 0, atol=1e-10)
    np.testing.assert_allclose(scaled[:, 1:4].std(axis=0), 1, atol=1e-10)
    assert (scaled[:, 7].min(), scaled[:, 7].max()) == (0, 1)
    assert (scaled[:, 4:7] == unscaled[:, 4:7]).all()
    np.testing.assert_allclose(
        to_sorted_matrix(scaler.inverse_transform(scaler.transform(encoded_df))),
        unscaled,
    )


def test_constant_features_scale_to_exactly_zero(spark):
    constant_df = make_raw_df(spark, [make_trip(key) for key in range(53)]).repartition(
        7
    )
    encoded_df = features.encode(with_duration(constant_df))
    scaler = Scaler.fit(encoded_df)
    assert [scale.divide_by for scale in scaler.scales] == [1] * 4
    assert not to_sorted_matrix(scaler.transform(encoded_df))[:, 1:].any()


def test_scaler_round_trips_through_storage(spark, cleaned, workspace):
    scaler = Scaler.fit(features.encode(cleaned)).with_caps({"trip_miles": 30.0})
    workspace.write("scaler", scaler.to_table(spark))
    assert Scaler.from_table(workspace.read("scaler")) == scaler


@pytest.mark.parametrize(
    "rows",
    [
        SAVED_SCALER[1:],
        SAVED_SCALER + SAVED_SCALER[:1],
        [("hour_of_day", "minmax", 0.0, 0.0, None), *SAVED_SCALER[1:]],
    ],
)
def test_incomplete_or_invalid_scaler_raises(spark, rows):
    with pytest.raises(InvalidModelError):
        Scaler.from_table(create_small_df(spark, rows, to_ddl(SCALER_TYPES)))


def test_missing_feature_fails_validation(spark):
    encoded_df = features.encode(
        with_duration(make_raw_df(spark, [make_trip(5, trip_miles=math.nan)]))
    )
    with pytest.raises(PySparkException, match="missing feature in trip 5"):
        assert_no_missing_features(encoded_df).collect()


def test_sample_depends_only_on_keys_and_seed(spark):
    df = spark.range(0, 30_000, 3).toDF("trip_key")
    sampled_rows = set(exact_sample(df, 500).collect())
    assert len(sampled_rows) == 500
    assert (
        set(exact_sample(df.orderBy(-df.trip_key).repartition(3), 500).collect())
        == sampled_rows
    )
    assert len(set(exact_sample(df, 500, seed=7).collect()) & sampled_rows) < 60


@pytest.mark.parametrize("size", [0, 1, 4_999])
def test_sample_selects_rows_with_lowest_sample_keys(spark, size):
    df = spark.range(-2_500, 2_500).toDF("trip_key")
    expected = df.orderBy(F.expr(sample_key_expr(SEED))).take(size)
    assert sorted(exact_sample(df, size).collect()) == sorted(expected)


def test_sample_and_remainder_can_be_resampled_with_same_seed(spark):
    df = spark.range(50_000).toDF("trip_key")
    sample_df = exact_sample(df, 5_000)
    assert exact_sample(sample_df, 1_000).count() == 1_000
    assert exact_sample(df.exceptAll(sample_df), 1_000).count() == 1_000


def test_duplicate_keys_raise_instead_of_returning_wrong_sample_size(spark):
    with pytest.raises(InputError, match="unique"):
        exact_sample(spark.range(1_000).selectExpr("id DIV 2 AS trip_key"), 101)


def test_sample_larger_than_input_returns_all_rows_or_raises(spark):
    df = spark.range(10).toDF("trip_key")
    assert (
        exact_sample(df, 11).count()
        == exact_sample(df, 10, fail_if_short=True).count()
        == 10
    )
    with pytest.raises(TooFewRowsError):
        exact_sample(df, 11, fail_if_short=True)


def test_sample_is_uniform_and_preserves_row_values(spark, larger_data_dir):
    keys, population = sql_to_matrix(larger_data_dir, features_sql.BUILD_FEATURES)
    sample = to_sorted_matrix(sample_exact(spark, larger_data_dir))
    indices = np.searchsorted(keys, sample[:, 0])
    assert len(set(indices)) == len(sample) == 20_000
    np.testing.assert_allclose(sample[:, 1:], population[indices])
    assert (
        abs(sample[:, 1:].mean(0) - population.mean(0))
        < 5 * population.std(0) / math.sqrt(20_000)
    ).all()
    np.testing.assert_allclose(
        np.bincount(indices * 10 // len(keys)) / 20_000, 0.1, atol=0.01
    )


def test_modelling_sample_is_scaled_with_sample_statistics(spark, any_dir):
    keys, population = sql_to_matrix(any_dir, features_sql.BUILD_FEATURES)
    sample = to_sorted_matrix(scale_modelling_sample(spark, any_dir, size=150))
    logs = population[np.searchsorted(keys, sample[:, 0]), :3]
    assert len(set(sample[:, 0])) == len(sample) == 150
    np.testing.assert_allclose(
        sample[:, 1:4], (logs - logs.mean(axis=0)) / logs.std(axis=0), atol=1e-9
    )


def test_modelling_sample_larger_than_input_is_logged(spark, awkward_dir, caplog):
    assert_matches_sql(
        scale_modelling_sample(spark, awkward_dir),
        awkward_dir,
        features_sql.SCALE_FEATURES,
    )
    assert "all of them are used" in caplog.text
