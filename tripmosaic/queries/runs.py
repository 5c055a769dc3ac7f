"""Full and partial runs of the segmentation pipeline, from raw trips to stored segments."""

from collections.abc import Iterator, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tripmosaic.errors import MissingInputError
from tripmosaic.operators import checks, cleaning
from tripmosaic.operators.reshape import union_all
from tripmosaic.plans import modelling, scoring
from tripmosaic.plans.segmentation import STEPS, SegmentationPipeline
from tripmosaic.queries.dataset import Dataset
from tripmosaic.sources.small import create_small_df
from tripmosaic.sources.workspace import Workspace

# The outputs most used by downstream tools, each mapped to a column whose maximum distinguishes runs.
PUBLISHED_OUTPUTS = {
    "cleaned": "trip_miles",
    "features": "log_trip_miles",
    "scaled": "log_trip_miles",
    "labels": "cluster",
    "log_histograms": "trips",
    "scaling_histograms": "trips",
}


def segmentation_full_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explore, clean, encode, scale, cluster and evaluate all trips, returning seven labelled segments."""
    summary_df = Dataset(spark, data_dir).segmentation(output_dir).run()[6]
    return summary_df.drop("size_balance", "verdict", "silhouette")


def segmentation_stepwise_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the six steps in ``thorough`` mode as separate invocations sharing only an output directory."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    for step in STEPS:
        dataset.segmentation(workspace.root, thorough=True).run([step])
    return workspace.read("summary")


def publish_run_outputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run on historical trips, then on the feed, and report what plain Parquet readers see after each."""
    dataset = Dataset(spark, data_dir)
    root_dir = Workspace(spark, output_dir).root
    rows = []
    for run_no, table in enumerate(("trips", "trip_feed"), 1):
        for step in STEPS:
            SegmentationPipeline(
                Workspace(spark, root_dir), dataset.path(table), thorough=True
            ).run([step])
        for name, column in PUBLISHED_OUTPUTS.items():
            output_df = spark.read.parquet(f"{root_dir}/{name}")
            key = "trip_key" if "trip_key" in output_df.columns else "NULL"
            stats_df = output_df.selectExpr(
                "count(*)", f"min({key})", f"max({key})", f"double(max({column}))"
            )
            rows.append((run_no, name, *stats_df.first()))
    schema = "run_no int, output_name string, stored_rows bigint, min_key bigint, max_key bigint, max_value double"
    return create_small_df(spark, rows, schema)


def train_segment_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preprocess the trips, fit seven clusters, and save the model and every trip's label."""
    pipeline = Dataset(spark, data_dir).segmentation(output_dir)
    pipeline.run([2, 3, 4])
    return modelling.train(pipeline.workspace)


def train_save_and_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on historical trips, then score them and the feed using only the saved model artifacts."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    training_labels_df = train_segment_model(spark, data_dir, workspace.root)
    model = scoring.load_model(workspace)
    labels_by_table = {
        table: scoring.score_file(
            workspace, model, dataset.path(table), f"{table}_labels"
        )
        for table in ("trips", "trip_feed")
    }
    scoring.verify_labels_match(training_labels_df, labels_by_table["trips"])
    return union_all(
        labels_df.selectExpr(f"'{table}' AS source_table", *modelling.LABEL_COLUMNS)
        for table, labels_df in labels_by_table.items()
    )


def stage_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run data quality checks on the raw and stage tables to validate what downstream steps assume."""
    dataset = Dataset(spark, data_dir)
    step_outputs = dataset.segmentation(output_dir).run([2, 3, 4])
    reports = {
        "raw": checks.check_trips(cleaning.prepare_for_validation(dataset.raw())),
        "cleaned": checks.check_trips(step_outputs[2]),
        "features": checks.check_features(step_outputs[3], last_hour=23),
        "scaled": checks.check_features(step_outputs[4], last_hour=1),
    }
    return union_all(
        report.selectExpr(f"'{stage}' AS stage", "*")
        for stage, report in reports.items()
    )


def resume_selected_steps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Exercise recovery with four pipeline calls on an initially empty directory, reporting each step.

    The calls request steps before their inputs exist, run cleaning, resume without the raw file,
    and rerun a completed step.
    """
    pipeline = Dataset(spark, data_dir).segmentation(output_dir)
    pipeline_without_raw = replace(
        pipeline, raw_path=pipeline.workspace.path("no_such_file.parquet")
    )
    calls = [
        (pipeline, [3, 4]),
        (pipeline, [2]),
        (pipeline_without_raw, [6, 4, 3]),
        (pipeline, [3]),
    ]
    rows = [
        (call_no, *result)
        for call_no, call in enumerate(calls, 1)
        for result in _iter_step_results(*call)
    ]
    schema = (
        "call_no int, step_no int, status string, stored_rows bigint, max_miles double"
    )
    return create_small_df(spark, rows, schema)


def _iter_step_results(
    pipeline: SegmentationPipeline, steps: Sequence[int]
) -> Iterator[tuple]:
    """Yield (step, status, row count, max distance) for each attempted step."""
    pending_steps = set(steps)
    try:
        for step, output_df in pipeline.run_stepwise(steps):
            pending_steps.remove(step)
            miles_column = (
                "trip_miles" if "trip_miles" in output_df.columns else "log_trip_miles"
            )
            yield step, "done", *output_df.selectExpr(
                "count(*)", f"max({miles_column})"
            ).first()
    except MissingInputError:
        yield min(pending_steps), "missing_input", None, None
