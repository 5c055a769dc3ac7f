"""On empty input, reports keep their fixed rows, with zero counts and null statistics."""

import pytest

from tests.samples import write_tables
from tripmosaic.queries.catalogue import all_queries


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), [], [])


@pytest.mark.parametrize(
    ("name", "rows", "values"),
    [
        (
            "column_overview",
            24,
            {"missing": 0, "missing_pct": None, "sample_value": "ALL NULL"},
        ),
        ("numeric_summary", 10, {"n": 0, "median": None, "zero_pct": None}),
        ("raw_box_stats", 10, {"n": 0, "outliers": 0, "outlier_pct": None}),
        ("raw_histograms", 0, {}),
        ("skewness_report", 10, {"n": 0, "skewness": None, "skew_flag": "OK"}),
        ("correlation_matrix", 100, {"n": 0, "r": None, "is_high": False}),
        ("demand_by_weekday", 7, {"trips": None}),
        ("clean_lenient", 0, {}),
        (
            "cleaning_rule_audit",
            9,
            {"removed": 0, "remaining": 0, "pct_of_input": None},
        ),
        (
            "cap_audit",
            8,
            {"total_rows": 0, "cap": None, "capped_rows": 0, "capped_pct": None},
        ),
        ("nonzero_audit", 2, {"positive_rows": 0, "positive_pct": None}),
        ("approx_outlier_caps", 20, {"n": 0, "estimate": None}),
        ("stage_checks", 20, {"checked_rows": 0, "passed": True}),
        ("feature_drift", 7, {"base_n": 0, "new_n": 0, "max_gap": None}),
        ("feature_covariance", 49, {"n": 0, "covariance": None}),
        ("silhouette_squared_by_k", 9, {"silhouette_squared": None, "is_best": False}),
        ("evaluate_segments", 0, {}),
        ("density_segments", 0, {}),
    ],
)
def test_empty_input_returns_fixed_rows(spark, empty_dir, name, rows, values):
    report = all_queries()[name](spark, empty_dir).collect()
    assert [{column: row[column] for column in values} for row in report] == [
        values
    ] * rows
