"""Test that reports sharing value counts need fewer table scans and match their standalone results."""

import math

import pytest
from pyspark.sql import DataFrame

from tests.compare import assert_same_rows
from tests.samples import (
    edge_case_feed,
    edge_case_trips,
    random_trips,
    make_raw_df,
    make_trip,
    write_records,
)
from tripmosaic.columns import CANDIDATE_FEATURES
from tripmosaic.operators import audits, cleaning, demand, features, profiling, scaling
from tripmosaic.operators.distributions import Distribution
from tripmosaic.plans import exploration, preparation
from tripmosaic.sources.raw import read_raw

# Synthetic records, many of them deliberately invalid.
RECORDS_BY_CASE = {
    "gaps": [
        *edge_case_trips(),
        make_trip(1, trip_key=None, trip_miles=0.125, hvfhs_license_num="HV0009"),
    ],
    "repeated keys": [
        record | {"tolls": None, "wav_match_flag": None} for record in edge_case_feed()
    ],
    "three rows": [
        make_trip(1, tips=None),
        make_trip(2, 4, trip_time=2**62),
        make_trip(3, 30, trip_time=2**62 + 1),
    ],
    "no rows": [],
}


@pytest.fixture
def trip_scans(spark, monkeypatch):
    """Return a function that counts the Parquet scans of trip-level tables since its last call."""
    df_class = type(spark.range(0))
    scanned_schemas = []

    def track_scans(action):
        def wrapper(df):
            leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
            for leaf in map(leaves.apply, range(leaves.size())):
                if leaf.nodeName().startswith("Scan parquet"):
                    scanned_schemas.append(
                        list(leaf.relation().dataSchema().fieldNames())
                    )
            return action(df)

        return wrapper

    for name in ("collect", "count", "toArrow"):
        monkeypatch.setattr(df_class, name, track_scans(getattr(df_class, name)))
    monkeypatch.setattr(df_class, "write", property(track_scans(df_class.write.fget)))

    def count_and_reset() -> int:
        scan_count = sum("trip_key" in columns for columns in scanned_schemas)
        scanned_schemas.clear()
        return scan_count

    return count_and_reset


def assert_same_table(actual_df: DataFrame, expected_df: DataFrame) -> None:
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_exploration_scans_once_each_for_measures_categories_timestamps_and_correlations(
    workspace, tmp_path, trip_scans
):
    exploration.explore_fully(
        workspace, write_records(tmp_path / "raw.parquet", random_trips(50))
    )
    assert trip_scans() == 4


@pytest.mark.parametrize("case", RECORDS_BY_CASE)
def test_exploration_tables_match_standalone_reports(spark, workspace, tmp_path, case):
    path = write_records(tmp_path / "raw.parquet", RECORDS_BY_CASE[case])
    exploration.explore_fully(workspace, path)
    raw_df = read_raw(spark, path)
    profile = profiling.MeasureProfile(raw_df)
    expected_tables = {
        "column_overview": profiling.column_overview(raw_df),
        "shapes": profiling.compute_shape_statistics(raw_df),
        "top_categories": profiling.top_categories(raw_df),
        "demand_by_hour": demand.count_pickups_by_hour(raw_df),
        "demand_by_weekday": demand.count_pickups_by_weekday(raw_df),
        "numeric_summary": profile.summary(),
        "raw_boxes": profile.boxes(),
        "raw_histograms": profile.histograms(),
    }
    for name, expected_df in expected_tables.items():
        assert_same_table(workspace.read(name), expected_df)


def test_exploration_handles_file_with_single_measure(workspace, tmp_path):
    path = write_records(
        tmp_path / "raw.parquet", random_trips(20), {"trip_miles": "double"}
    )
    report_df = exploration.explore_fully(workspace, path)
    assert {row.subject for row in report_df.collect()} == {"trip_miles"}
    assert workspace.read("top_categories").isEmpty() and not workspace.has(
        "demand_by_hour"
    )


def test_shape_statistics_from_counts_handle_infinities_and_large_offsets(
    spark, tmp_path
):
    records = [
        make_trip(
            key, tips=tips, tolls=math.inf, bcf=abs(tips), driver_pay=1e6 + key**2
        )
        for key, tips in enumerate([1.0, 1.0, 2.0, math.inf, -math.inf])
    ]
    raw_df = read_raw(spark, write_records(tmp_path / "raw.parquet", records))
    actual_df = profiling.compute_shape_statistics(raw_df, profiling.RawCounts(raw_df))
    expected_df = profiling.compute_shape_statistics(raw_df)
    for actual, expected in zip(
        sorted(actual_df.collect()), sorted(expected_df.collect()), strict=True
    ):
        assert (actual.measure, actual.skew_flag) == (
            expected.measure,
            expected.skew_flag,
        )
        assert actual[1:-1] == pytest.approx(expected[1:-1], rel=1e-9, nan_ok=True)


def test_preparation_reports_share_value_counts_within_each_step(
    workspace, tmp_path, trip_scans
):
    preparation.clean_leniently(
        workspace, write_records(tmp_path / "raw.parquet", random_trips(50))
    )
    scan_counts = {"clean": trip_scans()}
    preparation.build_features(workspace, reports=True)
    scan_counts["encode"] = trip_scans()
    preparation.scale_features(workspace, reports=True)
    scan_counts["scale"] = trip_scans()
    assert scan_counts == {"clean": 6, "encode": 2, "scale": 3}


@pytest.mark.parametrize("case", RECORDS_BY_CASE)
def test_preparation_tables_match_standalone_reports(spark, workspace, tmp_path, case):
    path = write_records(tmp_path / "raw.parquet", RECORDS_BY_CASE[case])
    cleaned_df = preparation.clean_leniently(workspace, path)
    encoded_df = preparation.build_features(workspace, reports=True)
    scaled_df = preparation.scale_features(workspace, reports=True)
    raw_df = read_raw(spark, path)
    valid_df = cleaning.lenient_survivors(raw_df)
    caps = cleaning.fit_caps(valid_df)
    scaler = scaling.Scaler.fit(encoded_df)
    assert dict(workspace.read("caps").collect()) == caps
    profile = audits.CleanedProfile(cleaned_df)
    expected_tables = {
        "rule_audit": audits.rule_audit(raw_df, valid_df),
        "cap_audit": audits.cap_audit(valid_df, caps),
        "nonzero_audit": audits.nonzero_audit(valid_df),
        "cleaned_statistics": profile.describe(),
        "cleaned_histograms": profile.histograms(),
        "log_skew": features.compare_log_skewness(cleaned_df),
        "feature_statistics": features.describe(
            features.encode(cleaned_df, CANDIDATE_FEATURES)
        ),
        "log_histograms": scaling.log_histograms(cleaned_df),
        "scaling_check": scaling.verify_scaling(scaled_df, scaler),
        "feature_distributions": scaling.feature_distributions(encoded_df, scaler),
        "scaling_histograms": scaling.scaling_histograms(encoded_df, scaler),
    }
    for name, expected_df in expected_tables.items():
        assert_same_table(workspace.read(name), expected_df)


def test_scaling_check_detects_nulls_from_value_counts(spark):
    encoded_df = features.encode(
        cleaning.lenient_survivors(make_raw_df(spark, RECORDS_BY_CASE["gaps"]))
    )
    scaler = scaling.Scaler.fit(encoded_df)
    scaled_df = scaler.transform(encoded_df)
    actual_df = scaling.verify_scaling(
        scaled_df, scaler, scaling.count_feature_values(encoded_df)
    )
    assert all(row.nulls_after > 0 for row in actual_df.collect())
    assert_same_table(actual_df, scaling.verify_scaling(scaled_df, scaler))


def test_values_mapped_to_constant_have_one_bar_and_zero_std(spark):
    distribution = Distribution.of(spark.range(3), ["id"]).at_stages({"flat": "0.1D"})
    assert distribution.bars_or_histogram(1, 5).select(
        "kind", "bin_low", "trips"
    ).collect() == [("bar", 0.1, 3)]
    assert distribution.describe().select("mean", "std").collect() == [(0.1, 0)]
