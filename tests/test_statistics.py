"""Tests for quantiles, distributions, moments, correlations and drift on numerical edge cases."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tripmosaic.functions.moments import sample_kurtosis, sample_skewness
from tripmosaic.operators.correlation import compute_pairwise_correlations
from tripmosaic.operators.distributions import Distribution
from tripmosaic.operators.drift import feature_drift
from tripmosaic.operators.quantiles import group_quantiles

PROBABILITIES = [0, 0.25, 0.5, 0.75, 0.99, 0.995, 1]


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns)).repartition(5)


def test_quantiles_are_exact_for_edge_case_values(spark):
    rng = np.random.default_rng(0)
    groups = {
        "cents": rng.lognormal(2, 1, 3_000).round(2),
        "both signs": rng.normal(0, 1e-7, 3_000),
        "huge": rng.uniform(-1, 1, 3_000) * 10.0 ** rng.integers(12, 300, 3_000),
        "crowded": 5 + rng.uniform(0, 1, 3_000) ** 8 * 1e-6,
        "adjacent": 1 + np.arange(2_000) * np.finfo(float).eps,
        "mostly zero": np.r_[np.zeros(2_000), -np.zeros(990), rng.uniform(1, 9, 10)],
        "pair": np.array([1.0, 2.0]),
        "single": np.array([-3.5]),
    }
    names = [name for name, values in groups.items() for _ in values]
    df = table(spark, name=names, value=np.concatenate(list(groups.values())))
    actual = group_quantiles(df, ["name"], PROBABILITIES)
    for name, group in groups.items():
        expected = np.quantile(group, PROBABILITIES)
        np.testing.assert_array_max_ulp(np.array(actual[name,].values), expected, 16)


def test_quantiles_apply_weights_and_ignore_nulls(spark):
    df = table(
        spark,
        name=list("aaab"),
        value=[1.0, 9.0, None, None],
        n=[3 * 10**12, 10**12, 5, 5],
    )
    actual = group_quantiles(df, ["name"], [0.5, 0.75, 0.8], "n")
    assert actual == {("a",): (4 * 10**12, [1.0, 3.0, 9.0])}


@pytest.mark.parametrize("width", [1e-9, 1e-2])
def test_approximate_quantiles_stay_within_rank_error_on_narrow_ranges(spark, width):
    values = np.sort(5 + np.random.default_rng(4).uniform(0, width, 20_000))
    df = table(spark, name=["a"] * len(values), value=values)
    _, estimates = group_quantiles(df, ["name"], PROBABILITIES, rank_error=0.002)["a",]
    assert estimates == sorted(estimates)
    ranks = np.searchsorted(values, estimates)
    np.testing.assert_allclose(
        ranks, np.multiply(PROBABILITIES, 19_999), atol=0.002 * 20_000 + 1
    )


def test_histogram_handles_bin_edges_and_constant_columns(spark):
    df = table(spark, edges=[0.0, 0.1, 0.2, 0.3, 0.3], flat=[7.0] * 5)
    bins = sorted(Distribution.of(df, ["edges", "flat"]).histogram(bins=3).collect())
    assert [row.trips for row in bins] == [1, 1, 3, 0, 5, 0]
    assert (bins[3].bin_low, bins[5].bin_high) == (6.5, 7.5)


def test_box_plot_with_zero_iqr_counts_differing_values_as_outliers(spark):
    (box,) = (
        Distribution.of(table(spark, tips=[0.0] * 9 + [0.01]), ["tips"])
        .boxes()
        .collect()
    )
    assert (box.whisker_low, box.whisker_high, box.outliers) == (0, 0, 1)


def test_stddev_is_numerically_stable_with_large_offset(spark):
    values = 1e9 + np.random.default_rng(1).normal(size=500)
    (summary,) = Distribution.of(table(spark, x=values), ["x"]).describe().collect()
    assert summary.std == pytest.approx(values.std(ddof=1), rel=1e-9)


@pytest.mark.parametrize(
    "values", [[1.0, 2.0], [1.0, 2.0, 9.0], [1.0, 2.0, 3.0, 4.0, 50.0], [0.1] * 37]
)
def test_skewness_and_kurtosis_apply_sample_bias_correction(spark, values):
    actual = (
        table(spark, x=values)
        .selectExpr(sample_skewness("x"), sample_kurtosis("x"))
        .first()
    )
    expected = [pd.Series(values).skew(), pd.Series(values).kurt()]
    np.testing.assert_allclose(np.array(actual, dtype=float), expected, atol=1e-12)


def test_correlation_uses_pairwise_complete_rows(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame({"a": rng.normal(size=900), "flat": 0.1, "empty": np.nan})
    pdf["far"] = 1e7 + pdf.a + rng.normal(size=900)
    pdf["gappy"] = (pdf.a**2).mask(rng.random(900) < 0.4)
    pdf["flat_beside_gappy"] = np.where(pdf.gappy.isna(), pdf.a, 0.3)
    pairs = compute_pairwise_correlations(
        table(spark, **pdf), list(pdf.columns)
    ).collect()
    assert len(pairs) == 36
    for pair in pairs:
        complete = pdf[pdf[pair.a].notna() & pdf[pair.b].notna()]
        assert pair.n == len(complete)
        if min(complete[pair.a].nunique(), complete[pair.b].nunique()) < 2:
            assert (pair.r, pair.covariance) == (None, 0 if pair.n else None)
        else:
            assert pair.r == pytest.approx(
                complete[pair.a].corr(complete[pair.b]), abs=1e-9
            )
            assert pair.mean_a == pytest.approx(complete[pair.a].mean())


def test_drift_is_exact_across_multiple_range_partitions(spark):
    rng = np.random.default_rng(3)
    baseline = rng.normal(size=4_000).round(2)
    current = rng.normal(0.1, 1.3, 1_500).round(2)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        (drift,) = feature_drift(
            table(spark, x=baseline), table(spark, x=current), ["x"]
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    cdf_gaps = [
        abs((baseline <= x).mean() - (current <= x).mean())
        for x in np.union1d(baseline, current)
    ]
    assert drift.max_gap == pytest.approx(max(cdf_gaps), abs=1e-11)
    assert drift.shift_in_std == pytest.approx(
        (current.mean() - baseline.mean()) / baseline.std()
    )
