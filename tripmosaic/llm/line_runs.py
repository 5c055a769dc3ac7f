"""Line hash counts, persisted across incremental loads as LSM-style levels of sorted runs.

A run is a Parquet table bucketed and sorted by hash, so it can be sort-merge joined without a shuffle.
Each batch adds one run at level 0, and every ``fanout`` runs of a level are compacted into one run at
the next level. A hash is therefore rewritten only a logarithmic number of times.
"""

import re
import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from tripmosaic.functions.expressions import exprs
from tripmosaic.sources.files import glob_paths, touch
from tripmosaic.sources.scratch import SHUFFLE_CLEANUP_KEY
from tripmosaic.sources.settings import shuffle_partitions, enable_conf
from tripmosaic.sources.small import create_small_df
from tripmosaic.sources.workspace import Workspace

# Line hashes are 128 bits wide to avoid collisions even in a very large corpus.
RUN_SCHEMA = "hash binary, n_docs bigint, keeper bigint"
COMMIT_MARKER = "_PUBLISHED"
RUN_NAME_PATTERN = re.compile(r"level(\d+)-from(\d+)-to(\d+)-buckets(\d+)-\w+$")
BUCKET_ORDERING_CONF = "spark.sql.legacy.bucketedTableScan.outputOrdering"


class Run(NamedTuple):
    """Metadata for a sorted run that holds the counts for batch ids ``first`` through ``last``."""

    level: int
    first: int
    last: int
    buckets: int
    folder: str


class LineCountStore:
    """Stores each line hash's document count and its ``keeper``, the largest ``doc_id`` containing the line.

    Counts are exact only up to ``min_docs``, which is enough to identify frequent lines. The result does
    not depend on how documents are batched, but a ``doc_id`` must not appear in more than one batch.
    """

    def __init__(self, workspace: Workspace, min_docs: int = 3, fanout: int = 3):
        if fanout < 2:
            raise ValueError("A compaction needs at least two runs")
        self.spark = workspace.spark
        self.folder = workspace.path(f"line_runs_of_{min_docs}")
        self.min_docs = min_docs
        self.fanout = fanout

    def runs(self) -> list[Run]:
        """Return the committed runs, oldest first, excluding those superseded by compaction."""
        folders = (
            path.removesuffix(f"/{COMMIT_MARKER}")
            for path in glob_paths(self.spark, f"{self.folder}/*/{COMMIT_MARKER}")
        )
        committed_runs = [
            Run(*map(int, RUN_NAME_PATTERN.search(folder).groups()), folder)
            for folder in folders
        ]
        active_runs = []
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.last)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Add a batch of (hash, doc_id) rows. Batch ids must increase; an already added batch is skipped.

        A line that is already frequent in a run cannot change the result unless the batch has a larger
        ``keeper``. A sort-merge anti join drops such lines, so boilerplate is not stored repeatedly.
        """
        runs = self.runs()
        if not runs or batch_id > runs[-1].last:
            n_buckets = runs[0].buckets if runs else shuffle_partitions(self.spark)
            occurrences = (
                lines.filter("doc_id IS NOT NULL").select("hash", "doc_id").distinct()
            )
            counts = occurrences.groupBy("hash").agg(
                *exprs("count(*) AS n_docs", "bigint(max(doc_id)) AS keeper")
            )
            counts = counts.repartition(n_buckets, "hash")
            for run in runs:
                frequent = (
                    self._read(run).filter(f"n_docs >= {self.min_docs}").hint("merge")
                )
                counts = counts.join(
                    frequent,
                    [
                        counts["hash"] == frequent["hash"],
                        counts.keeper <= frequent.keeper,
                    ],
                    "left_anti",
                )
            runs.append(self._write(counts, 0, batch_id, batch_id, n_buckets))
        while (
            len(level_runs := [run for run in runs if run.level == runs[-1].level])
            >= self.fanout
        ):
            oldest, newest = level_runs[0], level_runs[-1]
            compacted = self._write(
                self._merged(level_runs),
                oldest.level + 1,
                oldest.first,
                newest.last,
                oldest.buckets,
            )
            runs = [*runs[: -len(level_runs)], compacted]

    def frequent(self) -> DataFrame:
        """Return ``hash`` and ``keeper`` for the lines that occur in at least ``min_docs`` documents."""
        return (
            self._merged(self.runs())
            .filter(f"n_docs >= {self.min_docs}")
            .select("hash", "keeper")
        )

    def _merged(self, runs: list[Run]) -> DataFrame:
        """Sort-merge join the runs from newest to oldest, so the oldest and largest is never shuffled.

        Aggregating a union would be simpler, but Spark 4.1 assumes a union of bucketed Parquet scans is
        also bucketed, skips the shuffle, and fails to combine equal hashes.
        """

        def merge(newer: DataFrame, older: DataFrame) -> DataFrame:
            joined = newer.join(
                older.toDF("hash", "earlier_docs", "earlier_keeper").hint("merge"),
                "hash",
                "full",
            )
            n_docs = "coalesce(n_docs, 0) + coalesce(earlier_docs, 0) AS n_docs"
            return joined.selectExpr(
                "hash", n_docs, "greatest(keeper, earlier_keeper) AS keeper"
            )

        return reduce(
            merge,
            [self._read(run) for run in runs[::-1]]
            or [create_small_df(self.spark, [], RUN_SCHEMA)],
        )

    def _write(
        self,
        counts: DataFrame,
        level: int,
        first_batch: int,
        last_batch: int,
        n_buckets: int,
    ) -> Run:
        """Write and commit a bucketed run.

        Spark only buckets catalog tables, so this creates an external table and drops it, leaving the files.
        """
        table_name = f"run_{uuid.uuid4().hex}"
        folder = f"{self.folder}/level{level}-from{first_batch}-to{last_batch}-buckets{n_buckets}-{table_name}"
        with enable_conf(self.spark, BUCKET_ORDERING_CONF), enable_conf(
            self.spark, SHUFFLE_CLEANUP_KEY
        ):
            counts.write.bucketBy(n_buckets, "hash").sortBy("hash").saveAsTable(
                table_name, "parquet", path=folder
            )
        self.spark.sql(f"DROP TABLE {table_name}")
        touch(self.spark, f"{folder}/{COMMIT_MARKER}")
        return Run(level, first_batch, last_batch, n_buckets, folder)

    def _read(self, run: Run) -> DataFrame:
        table_name = f"run_{uuid.uuid4().hex}"
        bucket_spec = f"CLUSTERED BY (hash) SORTED BY (hash) INTO {run.buckets} BUCKETS"
        self.spark.sql(
            f"CREATE TABLE {table_name} ({RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION {{at}}",
            at=run.folder,
        )
        try:
            return self.spark.table(table_name)
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
