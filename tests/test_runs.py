"""End-to-end tests of the segmentation pipeline, including partial and resumed runs."""

import re
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest

from tests import brute_force
from tests.compare import assert_matches_sql, assert_same_rows, run_sql, sql_to_matrix
from tests.samples import random_trips, make_trip, write_records
from tripmosaic import cli
from tripmosaic.columns import RAW_TYPES, RECORD_TYPES
from tripmosaic.errors import (
    InputError,
    InvalidModelError,
    MissingColumnsError,
    MissingInputError,
    TooFewRowsError,
)
from tripmosaic.operators import scaling, segments
from tripmosaic.operators.segments import MEAN_COLUMNS
from tripmosaic.plans import modelling, scoring
from tripmosaic.plans.modelling import LABEL_COLUMNS
from tripmosaic.plans.segmentation import SegmentationPipeline
from tripmosaic.queries import dataset_sql, features_sql, runs, segments_sql
from tripmosaic.queries.catalogue import all_queries

RUN_TABLES = {
    *(
        "cleaned",
        "caps",
        "features",
        "scaled",
        "scaler",
        "sweep",
        "sweep_csv",
        "centres",
        "labels",
    ),
    *("model_scaler", "fit_report", "components", "projection", "scatter_points"),
    *("profile", "segment_boxes", "segments", "radar", "sizes", "summary"),
}
THOROUGH_REPORTS = {
    *(
        "column_overview",
        "numeric_summary",
        "shapes",
        "correlations",
        "raw_boxes",
        "raw_histograms",
    ),
    *("top_categories", "demand_by_hour", "demand_by_weekday"),
    *(
        "rule_audit",
        "cap_audit",
        "nonzero_audit",
        "remaining_nulls",
        "cleaned_statistics",
    ),
    *(
        "cleaned_histograms",
        "log_skew",
        "feature_statistics",
        "scaling_check",
        "feature_distributions",
    ),
    *("log_histograms", "scaling_histograms"),
}
WITH_LENIENT_SCALED = f"""{dataset_sql.WITH_LENIENT},
features AS ({dataset_sql.encode_features_sql("lenient")}),
scaler AS ({dataset_sql.fit_scaler_sql("features")}),
scaled AS ({dataset_sql.scaled("features", "scaler")})"""


def stored_tables(workspace) -> set[str]:
    return {
        table_dir.name
        for table_dir in Path(workspace.root).iterdir()
        if workspace.has(table_dir.name)
    }


def check_summary(summary, input_dir: str, ctes: str) -> tuple[np.ndarray, np.ndarray]:
    """Assert that the summary is consistent with its centres, and return the points and their labels."""
    encoded, points = (
        sql_to_matrix(
            input_dir,
            f"{ctes} SELECT trip_key, {dataset_sql.FEATURE_COLUMNS} FROM {table}",
        )[1]
        for table in ("features", "scaled")
    )
    encoded[:, :3] = np.expm1(encoded[:, :3])
    labels, distances = brute_force.nearest_centres(
        points, [row.centre for row in summary]
    )
    assert [row.cluster for row in summary] == list(range(7))
    for row in summary:
        in_cluster = labels == row.cluster
        assert (row.trips, row.share_pct) == (
            in_cluster.sum(),
            pytest.approx(100 * in_cluster.mean()),
        )
        assert row.inertia == pytest.approx(
            distances[in_cluster].sum(), abs=1e-9, rel=1e-9
        )
        assert [row[name] for name in MEAN_COLUMNS] == pytest.approx(
            encoded[in_cluster].mean(axis=0)
        )
        means_sql = ", ".join(f"{row[name]}::DOUBLE AS {name}" for name in MEAN_COLUMNS)
        label_result = run_sql(
            input_dir,
            f"SELECT {dataset_sql.SEGMENT_LABEL_EXPR} FROM (SELECT {means_sql})",
        )
        assert label_result.fetchall() == [(row.segment_label,)]
    assert brute_force.converged_fraction(points, labels) >= 0.99
    assert distances.sum() <= 1.02 * brute_force.best_inertia(points, 7, starts=20)
    return points, labels


def test_full_run(spark, any_dir, workspace):
    summary = sorted(
        runs.segmentation_full_run(spark, any_dir, workspace.root).collect()
    )
    check_summary(summary, any_dir, dataset_sql.WITH_SCALED)
    assert stored_tables(workspace) == RUN_TABLES | {"quick_report"}


def test_stepwise_run(spark, any_dir, workspace):
    summary = sorted(
        runs.segmentation_stepwise_run(spark, any_dir, workspace.root).collect()
    )
    points, labels = check_summary(summary, any_dir, WITH_LENIENT_SCALED)
    balance = np.bincount(labels).min() / np.bincount(labels).max()
    silhouette = pytest.approx(brute_force.silhouettes(points, labels).mean(), abs=0.01)
    for row in summary:
        assert row[-3:] == (balance, "OK" if balance > 0.3 else "WARNING", silhouette)
    assert stored_tables(workspace) == RUN_TABLES | THOROUGH_REPORTS


def test_train_and_score_with_saved_model(spark, any_dir, scaled_points, workspace):
    rows = sorted(runs.train_save_and_score(spark, any_dir, workspace.root).collect())
    history, feed = (
        np.array([row[1:] for row in rows if row[0] == name])
        for name in ("trips", "trip_feed")
    )
    np.testing.assert_allclose(
        history, sorted(workspace.read("labels").select(*LABEL_COLUMNS).collect())
    )
    means = brute_force.cluster_means(scaled_points, history[:, 1].astype(int))
    assert (
        len(means) == 7
        and brute_force.converged_fraction(scaled_points, history[:, 1].astype(int))
        >= 0.99
    )
    assert history[:, 2].sum() == pytest.approx(
        brute_force.nearest_centres(scaled_points, means)[1].sum(), rel=1e-3
    )
    assert history[:, 2].sum() <= 1.02 * brute_force.best_inertia(
        scaled_points, 7, starts=20
    )

    scoring_sql = segments_sql.SCORE_NEW_TRIPS
    for table in ("scaler", "centres"):
        table_path = workspace.path(table)
        scoring_sql = scoring_sql.replace(f"saved_{table}", f"'{table_path}/*.parquet'")
    expected = run_sql(
        any_dir, f"SELECT trip_key, cluster, squared_distance FROM ({scoring_sql})"
    )
    np.testing.assert_allclose(feed, sorted(expected.fetchall()))


def test_changed_labels_fail_verification(spark):
    labels_df = spark.range(5).selectExpr("id AS trip_key", "0 AS cluster")
    with pytest.raises(InvalidModelError, match="changes 1 training"):
        scoring.verify_labels_match(
            labels_df, labels_df.selectExpr("trip_key", "int(trip_key = 3) AS cluster")
        )


def test_resumed_run_matches_uninterrupted_run(workspace, awkward_dir):
    with pytest.raises(MissingInputError, match=r"Step 3 \(encode\) needs .*cleaned"):
        SegmentationPipeline(workspace).run([4, 3])
    SegmentationPipeline(workspace, f"{awkward_dir}/trips.parquet").run(
        [1, 2], skip_exploration=True
    )
    with pytest.raises(MissingInputError, match=r"Step 6 \(evaluate\) needs .*labels"):
        SegmentationPipeline(workspace, "/no/such/file").run([6, 4, 3])
    SegmentationPipeline(workspace).run([3])
    assert not workspace.has("quick_report")
    assert_matches_sql(
        workspace.read("features"), awkward_dir, features_sql.BUILD_FEATURES
    )
    assert_matches_sql(
        workspace.read("scaled"), awkward_dir, features_sql.SCALE_FEATURES
    )


@pytest.mark.parametrize("step", [1, 2, 4, 5])
def test_step_reports_missing_input_path(workspace, step):
    with pytest.raises(MissingInputError, match=f"Step {step} .* needs /"):
        SegmentationPipeline(workspace, "/no/such/file").run([step])


def test_legacy_schema_is_explored_and_cleaned_but_fails_feature_encoding(
    workspace, tmp_path
):
    legacy_types = {
        name: dtype
        for name, dtype in RAW_TYPES.items()
        if name not in ("bcf", "airport_fee")
    }
    raw_path = write_records(tmp_path / "old.parquet", random_trips(30), legacy_types)
    pipeline = SegmentationPipeline(workspace, raw_path, thorough=True)
    report_df = pipeline.run([1, 2])[1]
    assert report_df.filter("section = 'correlation'").count() == 8 * 8
    with pytest.raises(MissingColumnsError, match="airport_fee"):
        pipeline.run([3])


def test_pipeline_requires_at_least_k_distinct_points(workspace, tmp_path):
    def run_pipeline(num_distinct: int):
        records = [
            make_trip(key, trip_miles=1.0 + key % num_distinct)
            for key in range(4 * num_distinct)
        ]
        return SegmentationPipeline(
            workspace, write_records(tmp_path / f"{num_distinct}.parquet", records)
        ).run(range(2, 7))

    assert [row.trips for row in run_pipeline(7)[6].collect()] == [4] * 7
    assert workspace.read("fit_report").first().skipped_ks == [8, 9, 10]
    with pytest.raises(TooFewRowsError):
        run_pipeline(6)


def test_preparing_new_dataset_preserves_model_and_fails_evaluation(
    workspace, tmp_path
):
    first_path, second_path = (
        write_records(tmp_path / f"{n}.parquet", random_trips(60, n, seed=n))
        for n in (1, 30)
    )
    SegmentationPipeline(workspace, first_path, k=2, sweep_ks=()).run([2, 3, 4, 5])
    scaler = scoring.load_model(workspace).scaler
    with pytest.raises(InputError, match="different trips"):
        SegmentationPipeline(workspace, second_path).run([2, 3, 4, 6])
    assert scoring.load_model(workspace).scaler == scaler


def test_rejects_tables_from_different_datasets_with_same_keys(
    workspace, tmp_path, monkeypatch
):
    first_path, second_path = (
        write_records(tmp_path / f"{n}.parquet", random_trips(60, seed=n))
        for n in (1, 2)
    )
    SegmentationPipeline(workspace, first_path, k=2, sweep_ks=()).run([2, 3, 4, 5])
    profile_spy = Mock(wraps=segments.SegmentProfile)
    monkeypatch.setattr(segments, "SegmentProfile", profile_spy)
    modelling.evaluate(workspace)
    assert not re.search(
        "Join|Exchange",
        profile_spy.call_args.args[0]._jdf.queryExecution().executedPlan().toString(),
    )
    with pytest.raises(InputError, match="caps and features are of different trips"):
        SegmentationPipeline(workspace, second_path).run([2, 4])
    with pytest.raises(InputError, match="features and labels are of different trips"):
        SegmentationPipeline(workspace, second_path).run([2, 3, 6])


def test_second_run_overwrites_all_outputs_at_fixed_paths(
    spark, awkward_dir, workspace
):
    report = {
        row[:2]: row[2:]
        for row in runs.publish_run_outputs(
            spark, awkward_dir, workspace.root
        ).collect()
    }
    assert len(report) == 12
    for run_no, table in enumerate(("trips", "trip_feed"), 1):
        ctes = re.sub(r"FROM trips\b", f"FROM {table}", dataset_sql.WITH_LENIENT)
        stats_sql = "SELECT count(*), min(trip_key), max(trip_key), max(trip_miles) FROM lenient"
        (expected,) = run_sql(awkward_dir, f"{ctes} {stats_sql}").fetchall()
        assert report[run_no, "cleaned"] == pytest.approx(expected)
        assert report[run_no, "features"] == pytest.approx(
            (*expected[:3], np.log1p(expected[3]))
        )
        assert (
            report[run_no, "labels"]
            == (*report[run_no, "scaled"][:3], 6)
            == (*expected[:3], 6)
        )
    histogram_rows = scaling.transform_histograms(
        workspace.read("cleaned"), scoring.load_model(workspace).scaler
    ).collect()
    for name, excluded_stage in (
        ("log_histograms", "scaled"),
        ("scaling_histograms", "cleaned"),
    ):
        assert_same_rows(
            workspace.read(name).collect(),
            [row for row in histogram_rows if row.stage != excluded_stage],
        )


@pytest.mark.parametrize(
    "name", ["assign_clusters", "rejected_trips", "scale_modelling_sample"]
)
def test_job_cleans_up_scratch_dir_after_writing_output(
    spark, awkward_dir, workspace, tmp_path, name
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path / "scratch"))
    assert (
        all_queries()[name](session, awkward_dir, output_dir=workspace.root).count() > 0
    )
    assert list((tmp_path / "scratch").iterdir()) == []


def test_cli_trains_and_scores_file_without_keys(spark, tmp_path, workspace, capsys):
    raw_path = write_records(tmp_path / "raw.parquet", random_trips(300), RECORD_TYPES)
    output_args = ["--output", workspace.root]
    assert cli.main(["run", "--steps", "scale", *output_args]) == 1
    assert "Step 4 (scale) needs" in capsys.readouterr().err
    options = ["--skip-exploration", "--skip-sweep", "--k", "3", "--sample-size", "200"]
    assert cli.main(["run", "--data", raw_path, *options, *output_args]) == 0
    assert "segment_label" in capsys.readouterr().out
    assert (workspace.read("summary").count(), workspace.read("labels").count()) == (
        3,
        200,
    )
    assert (
        cli.main(["score", "--model", workspace.root, "--data", raw_path, *output_args])
        == 0
    )
    scoring.verify_labels_match(
        workspace.read("labels"), workspace.read("delivery_labels")
    )
    assert workspace.read("delivery_labels").count() == 300


def test_cli_lists_runs_and_shows_queries(spark, data_dir, workspace, capsys):
    assert cli.main(["list"]) == 0
    assert (
        cli.main(
            [
                "query",
                "demand_by_weekday",
                "--data-dir",
                data_dir,
                "--output",
                workspace.root,
            ]
        )
        == 0
    )
    assert cli.main(["show", "demand_by_weekday", "--output", workspace.root]) == 0
    stdout = capsys.readouterr().out
    assert "k_sweep: " in stdout and stdout.count("Wednesday") == 2
