"""Storage for a job's stage tables, fitted parameters and reports.

Each table is stored as plain Parquet at ``<workspace>/<table>``, so any tool can read it. Writes go to a
staging directory and are moved into place when complete, so an interrupted job leaves the previous version
readable. Nothing is deleted: overwritten tables are archived under ``<workspace>/_replaced``.

A commit marker flags a table as complete and records its origin, a lineage ID. Tables derived from the same
cleaning run share an origin, so a step can reject inputs built from different trip datasets.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tripmosaic.errors import InputError, MissingInputError
from tripmosaic.parallel import run_concurrently
from tripmosaic.sources.files import glob_paths, rename_path, touch
from tripmosaic.sources.scratch import create_scratch_dir, scratch_scope

COMMIT_MARKER = "_PUBLISHED"


class Workspace:
    """Named tables under a root directory. Concurrent writers are not supported.

    If no root is given, tables are stored in a scratch directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else create_scratch_dir(spark)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def origin(self, table: str) -> str | None:
        """Return the table's lineage ID, or None if the table is missing or uncommitted."""
        markers = glob_paths(self.spark, f"{self.path(table)}/{COMMIT_MARKER}-*")
        return markers[0].rpartition("-")[2] if markers else None

    def has(self, table: str) -> bool:
        return self.origin(table) is not None

    def common_origin(self, *tables: str) -> str:
        """Return the lineage ID shared by the committed tables; raise unless there is exactly one."""
        lineage_ids = {self.origin(table) for table in tables} - {None}
        if len(lineage_ids) != 1:
            raise InputError(
                f"The stored {' and '.join(tables)} are of different trips; repeat the steps between"
            )
        return lineage_ids.pop()

    def read(self, table: str, needed_by: str | None = None) -> DataFrame:
        """Read the latest committed table. ``needed_by`` names the step in the error if it is missing."""
        if not self.has(table):
            raise MissingInputError(self.path(table), needed_by)
        return self.spark.read.parquet(self.path(table))

    def write(
        self, table: str, df: DataFrame, lineage_id: str | None = None
    ) -> DataFrame:
        """Overwrite a table with ``df`` and read it back. A new lineage ID is generated by default."""
        return self.write_all({table: df}, lineage_id)[table]

    def write_all(
        self, tables: Mapping[str, DataFrame], lineage_id: str | None = None
    ) -> dict[str, DataFrame]:
        """Overwrite a group of related tables, writing them concurrently.

        Nothing is published unless every write succeeds. The first table is archived first and published
        last, so if a step's main table exists, its matching parameters and reports do too.
        """
        write_tasks = (
            partial(self.draft, df.write.format("parquet")) for df in tables.values()
        )
        staging_dirs = dict(
            zip(tables, run_concurrently(self.spark, *write_tasks), strict=True)
        )
        lineage_id = lineage_id or uuid.uuid4().hex
        self.set_aside(next(iter(tables)))
        for table, staging_dir in reversed(staging_dirs.items()):
            self.publish(staging_dir, table, lineage_id)
        return {
            name: self.spark.read.schema(df.schema).parquet(self.path(name))
            for name, df in tables.items()
        }

    def write_csv(self, table: str, report_df: DataFrame, order_by: str) -> None:
        """Overwrite a small report as a single sorted CSV file with a header."""
        sorted_df = report_df.repartition(1).sortWithinPartitions(order_by)
        self.publish(
            self.draft(sorted_df.write.format("csv").option("header", True)), table
        )

    def draft(self, writer: DataFrameWriter) -> str:
        """Write to a staging directory hidden from readers and return its path."""
        staging_dir = self.path(f"_drafts/{uuid.uuid4().hex}")
        writer.save(staging_dir)
        return staging_dir

    def publish(
        self, staging_dir: str, table: str, lineage_id: str | None = None
    ) -> None:
        """Move staged output into place and commit it.

        The commit marker is written last because directory renames are not atomic on object stores.
        """
        self.set_aside(table)
        rename_path(self.spark, staging_dir, self.path(table))
        touch(
            self.spark,
            f"{self.path(table)}/{COMMIT_MARKER}-{lineage_id or uuid.uuid4().hex}",
        )
        self.spark.catalog.refreshByPath(self.path(table))

    def set_aside(self, table: str) -> None:
        if glob_paths(self.spark, self.path(table)):
            rename_path(
                self.spark,
                self.path(table),
                self.path(f"_replaced/{table}-{uuid.uuid4().hex}"),
            )


@contextmanager
def storing_job(spark: SparkSession, root: str | None) -> Iterator[Workspace]:
    """Yield a workspace for a job that persists its output, and clean up the job's scratch space on exit."""
    workspace = Workspace(spark, root)
    with scratch_scope(spark):
        yield workspace
