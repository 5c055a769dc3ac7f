"""Model selection diagnostics for k, initialisation, sample size, algorithm and feature set."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripmosaic.clustering.blocks import PointBlocks, measure
from tripmosaic.clustering.centres import DEFAULT_K, Centres
from tripmosaic.clustering.kmeans import (
    FINAL_STARTS,
    SWEEP_STARTS,
    Fit,
    agreement,
    select_best_fit,
    final_fit,
    fit_kmeans,
    enforce_monotonic_inertia,
)
from tripmosaic.clustering.mixture import fit_mixture
from tripmosaic.clustering.seeding import random_starts
from tripmosaic.clustering.silhouette import Silhouette, euclidean_silhouettes
from tripmosaic.functions.expressions import double, exprs, percent
from tripmosaic.operators.reshape import union_all
from tripmosaic.operators.sampling import materialise_nested_samples
from tripmosaic.parallel import run_concurrently
from tripmosaic.sources.small import create_small_df

SWEEP_KS = range(2, 11)

# Decrease in inertia from the previous k. Expects one row per k.
INERTIA_DROP = "lag(inertia) OVER (ORDER BY k) - inertia AS inertia_drop"


def peak_flag_exprs(score_col: str) -> tuple[str, str]:
    """Build the ``is_best`` and ``is_local_peak`` expressions for a table with one scored row per k."""
    rank = f"row_number() OVER (ORDER BY {score_col} DESC, k)"
    is_peak = " AND ".join(
        f"{score_col} > {func}({score_col}) OVER (ORDER BY k)"
        for func in ("lag", "lead")
    )
    return (
        f"{score_col} IS NOT NULL AND {rank} = 1 AS is_best",
        f"({is_peak}) IS TRUE AS is_local_peak",
    )


def elbow_table(
    spark: SparkSession, fits: Sequence[Fit], silhouettes: Sequence[Silhouette]
) -> DataFrame:
    """Tabulate inertia, inertia drop, silhouette, peak flags and centres, given one fit per k."""
    rows = [
        (len(fit.centres), fit.inertia, silhouette.overall, fit.centres.tolist())
        for fit, silhouette in zip(fits, silhouettes, strict=True)
    ]
    schema = "k int, inertia double, silhouette double, centres array<array<double>>"
    return create_small_df(spark, rows, schema).selectExpr(
        "k",
        "inertia",
        INERTIA_DROP,
        "silhouette",
        *peak_flag_exprs("silhouette"),
        "centres",
    )


def sweep(
    points: PointBlocks, ks: Sequence[int] = SWEEP_KS, num_starts: int = SWEEP_STARTS
) -> DataFrame:
    """Return the elbow table for the best of ``num_starts`` fits per k.

    Raises an error if there are too few distinct points.
    """
    fits = fit_kmeans(points, dict.fromkeys(ks, num_starts), with_momentum=ks)
    best_fits = enforce_monotonic_inertia(
        points, [select_best_fit(k_fits) for k_fits in fits.values()]
    )
    return elbow_table(
        points.spark, best_fits, euclidean_silhouettes(points, best_fits)
    )


def compare_restarts(
    points: PointBlocks, k: int = DEFAULT_K, num_starts: int = FINAL_STARTS
) -> DataFrame:
    """Report the result of each random restart and its agreement with the best fit."""
    fits = fit_kmeans(points, {k: num_starts})[k]
    best_fit = select_best_fit(fits)
    rows = [
        (
            start_no,
            fit.iterations,
            fit.inertia,
            fit is best_fit,
            score,
            fit.centres.tolist(),
        )
        for start_no, (fit, score) in enumerate(
            zip(fits, agreement(points, fits, best_fit), strict=True), 1
        )
    ]
    schema = (
        "start_no int, rounds int, inertia double, is_best boolean, agreement double,"
        " centres array<array<double>>"
    )
    return create_small_df(points.spark, rows, schema)


def compare_sample_sizes(
    scaled_df: DataFrame, sizes: Sequence[int], k: int = DEFAULT_K
) -> DataFrame:
    """Compare models fitted on samples with the full-data fit, evaluating each on all trips."""
    with PointBlocks(scaled_df) as points:
        row_count = points.count
        sample_sizes = sorted({size for size in sizes if size < row_count})
        samples = materialise_nested_samples(scaled_df, sample_sizes, row_count)

        def fit_sample(size: int) -> Fit:
            if size == row_count:
                return final_fit(points, k)
            with PointBlocks(samples[size]) as sample:
                return final_fit(sample, k)

        fits = run_concurrently(
            points.spark,
            *(partial(fit_sample, size) for size in [*sample_sizes, row_count]),
        )
        inertias = [
            clusters.inertias.sum()
            for clusters in measure(points, [fit.centres for fit in fits])
        ]
        results = zip(
            [*sample_sizes, row_count],
            inertias,
            agreement(points, fits, fits[-1]),
            strict=True,
        )
    results_df = create_small_df(
        points.spark, results, "fitted_on bigint, inertia double, agreement double"
    )
    excess_pct = percent(f"inertia - {double(inertias[-1])}", double(inertias[-1]))
    return results_df.selectExpr(
        "fitted_on", "inertia", f"{excess_pct} AS excess_inertia_pct", "agreement"
    )


def compare_methods(scaled_df: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Cross-tabulate k-means clusters and mixture components, with the mean assignment probability."""
    with PointBlocks(scaled_df) as points:
        initial_centres = random_starts(points, {k: FINAL_STARTS}, k)[k]
        centres = Centres(final_fit(points, k, initial_centres).centres)
        mixture, _ = fit_mixture(points, k, drawn=initial_centres)
    return (
        centres.assign(mixture.assign(scaled_df))
        .groupBy("cluster", "component")
        .agg(*exprs("count(*) AS trips", "avg(probability) AS mean_probability"))
        .selectExpr(
            "*",
            f"{percent('trips', 'sum(trips) OVER (PARTITION BY cluster)')} AS share_pct",
        )
    )


def compare_feature_sets(
    scaled_df: DataFrame, feature_sets: Mapping[str, Sequence[str]], ks: Sequence[int]
) -> DataFrame:
    """Report the inertia and silhouette of the best fit per k, measured in each feature set's own space."""

    def score_feature_set(name: str) -> DataFrame:
        with PointBlocks(scaled_df, feature_sets[name]) as points:
            elbow_df = sweep(points, ks)
        return elbow_df.selectExpr(
            f"'{name}' AS feature_set", "k", "inertia", "silhouette", "centres"
        )

    jobs = (partial(score_feature_set, name) for name in feature_sets)
    return union_all(run_concurrently(scaled_df.sparkSession, *jobs))
