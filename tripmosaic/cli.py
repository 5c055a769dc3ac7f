"""Segment ride-hailing trips on Spark."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripmosaic.clustering.centres import DEFAULT_K
from tripmosaic.clustering.selection import SWEEP_KS
from tripmosaic.errors import InputError
from tripmosaic.operators.sampling import SEED
from tripmosaic.plans import scoring
from tripmosaic.plans.importing import import_files
from tripmosaic.plans.merging import TripStore
from tripmosaic.plans.segmentation import STEPS, SegmentationPipeline
from tripmosaic.queries.catalogue import all_queries
from tripmosaic.sources.workspace import Workspace

DISPLAY_ROWS = 40
DISPLAY_DECIMALS = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. On an ``InputError``, print a one-line message to stderr and return 1."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tripmosaic").setLevel(logging.INFO)
    try:
        options.command(options)
    except InputError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _run(options: argparse.Namespace) -> None:
    """Run the segmentation pipeline, or selected steps, on a raw file or folder."""
    pipeline = SegmentationPipeline(
        Workspace(_get_spark_session(), options.output),
        options.data,
        thorough=options.thorough,
        k=options.k,
        sweep_ks=() if options.skip_sweep else SWEEP_KS,
        sample_size=options.sample_size,
        seed=options.seed,
    )
    step_results = pipeline.run(options.steps, options.skip_exploration)
    if 1 in step_results and not pipeline.thorough:
        _print_table(step_results[1].orderBy("section", "measure"))
    if 5 in step_results and pipeline.sweep_ks:
        _print_table(pipeline.workspace.read("sweep").drop("centres").orderBy("k"))
    if 6 in step_results:
        _print_table(step_results[6].drop("centre").orderBy("cluster"))


def _score(options: argparse.Namespace) -> None:
    """Assign the trips in a raw file to clusters using the model from an earlier run."""
    model = scoring.load_model(Workspace(_get_spark_session(), options.model))
    labels_df = scoring.score_file(
        Workspace(_get_spark_session(), options.output), model, options.data
    )
    _print_table(labels_df.groupBy("cluster").count().orderBy("cluster"))


def _import(options: argparse.Namespace) -> None:
    """Append new raw files to the table of imported records. No trip id is required."""
    records_df = import_files(
        Workspace(_get_spark_session(), options.output), *options.data
    )
    _print_table(records_df.groupBy("source_file").count().orderBy("source_file"))


def _merge(options: argparse.Namespace) -> None:
    """Merge a delivery into the trip store and refresh its cleaned table."""
    store = TripStore(Workspace(_get_spark_session(), options.output))
    print(store.merge(options.data, options.name))
    store.refresh_cleaned()


def _query(options: argparse.Namespace) -> None:
    """Run a built-in query on a data folder."""
    query = all_queries()[options.name]
    writes_tables = "output_dir" in inspect.signature(query).parameters
    result_df = query(
        _get_spark_session(),
        options.data_dir,
        **({"output_dir": options.output} if writes_tables else {}),
    )
    if options.output and not writes_tables:
        result_df = Workspace(_get_spark_session(), options.output).write(
            options.name, result_df
        )
    _print_table(result_df)


def _list(options: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _show(options: argparse.Namespace) -> None:
    """Print the path and first rows of a stored table."""
    workspace = Workspace(_get_spark_session(), options.output)
    print(workspace.path(options.table))
    _print_table(workspace.read(options.table))


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("tripmosaic").getOrCreate()


def _print_table(df: DataFrame) -> None:
    display_exprs = (
        f"round({name}, {DISPLAY_DECIMALS}) AS {name}" if dtype == "double" else name
        for name, dtype in df.dtypes
    )
    df.selectExpr(*display_exprs).show(DISPLAY_ROWS, truncate=32)


def _parse_steps(text: str) -> list[int]:
    step_by_alias = {
        alias: step for step, name in STEPS.items() for alias in (str(step), name)
    }
    try:
        return [step_by_alias[part.strip()] for part in text.split(",")]
    except KeyError as error:
        raise argparse.ArgumentTypeError(
            f"there is no step {error}; choose from {STEPS}"
        ) from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripmosaic", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    run_parser = add_command("run", _run)
    run_parser.add_argument("--data", help="raw trips; only steps 1 and 2 read them")
    run_parser.add_argument("--output", required=True, help="the workspace folder")
    run_parser.add_argument(
        "--steps",
        type=_parse_steps,
        default=list(STEPS),
        help=f"comma-separated, from {STEPS}",
    )
    run_parser.add_argument(
        "--skip-exploration", action="store_true", help="leave out step 1"
    )
    run_parser.add_argument(
        "--skip-sweep", action="store_true", help="fit only the chosen k"
    )
    run_parser.add_argument(
        "--thorough", action="store_true", help="lenient cleaning and a report per step"
    )
    run_parser.add_argument(
        "--sample-size", type=int, help="model on a sample of this many trips"
    )
    run_parser.add_argument(
        "--k", type=int, default=DEFAULT_K, help="the number of segments"
    )
    run_parser.add_argument("--seed", type=int, default=SEED)

    score_parser = add_command("score", _score)
    score_parser.add_argument(
        "--model", required=True, help="the workspace of a finished run"
    )
    score_parser.add_argument("--data", required=True, help="raw trips")
    score_parser.add_argument(
        "--output", required=True, help="the workspace for the labels"
    )

    import_parser = add_command("import", _import)
    import_parser.add_argument(
        "--data", required=True, nargs="+", help="raw files, folders or globs"
    )
    import_parser.add_argument(
        "--output", required=True, help="the workspace of the imported records"
    )

    merge_parser = add_command("merge", _merge)
    merge_parser.add_argument("--data", required=True, help="raw trips")
    merge_parser.add_argument(
        "--name", required=True, help="the delivery's name, kept with its trips"
    )
    merge_parser.add_argument(
        "--output", required=True, help="the workspace of the store"
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument(
        "--data-dir",
        required=True,
        help="a folder with trips.parquet and the other tables",
    )
    query_parser.add_argument(
        "--output", help="a workspace in which to keep the tables"
    )

    add_command("list", _list)

    show_parser = add_command("show", _show)
    show_parser.add_argument("table")
    show_parser.add_argument("--output", required=True, help="the workspace folder")
    return parser
