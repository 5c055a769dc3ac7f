"""Streaming source for the trip feed, and state management for exactly-once processing.

There is no watermark: records may arrive arbitrarily late, and one bad timestamp must not cause other
records to be dropped. Deduplication state is therefore kept in tables rather than in Spark's state store,
where it could never be evicted. Batch n reads only the output of earlier batches, so replays are idempotent.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripmosaic.columns import FEED_TYPES, to_ddl
from tripmosaic.errors import MissingInputError
from tripmosaic.functions.expressions import assert_expr
from tripmosaic.sources.files import resolve_hadoop_path, glob_paths
from tripmosaic.sources.ledger import Ledger
from tripmosaic.sources.small import create_small_df
from tripmosaic.sources.workspace import Workspace


@dataclass(frozen=True)
class ParquetFeed:
    """Streaming Parquet source at ``path``, which may be a directory, a glob or a single file.

    By default a job processes all available files and returns, which suits scheduled runs. With a trigger
    ``interval`` such as '1 minute' it keeps running. ``files_per_batch`` limits the micro-batch size.
    """

    path: str
    files_per_batch: int | None = 1_000
    interval: str | None = None

    def records(self, spark: SparkSession) -> DataFrame:
        """Read the raw records as a streaming DataFrame with the declared schema."""
        if not glob_paths(spark, self.path):
            raise MissingInputError(self.path, "The stream")
        file_system, hadoop_path = resolve_hadoop_path(spark, self.path)
        # The file source treats a plain path as a directory, so a single file must be passed as a glob.
        pattern = (
            f"{self.path[:-1]}[{self.path[-1]}]"
            if file_system.isFile(hadoop_path)
            else self.path
        )
        reader = spark.readStream.schema(to_ddl(FEED_TYPES))
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        has_required_fields = "trip_key IS NOT NULL AND received_at IS NOT NULL"
        error_message = "'A record of the feed has no trip_key or no received_at'"
        return reader.parquet(pattern).filter(
            assert_expr(has_required_fields, error_message)
        )

    def process(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        ledger: Ledger,
    ) -> None:
        """Call ``process_batch`` on each micro-batch of ``stream_df``, resuming from the last checkpoint.

        The checkpoint is stored inside the job's main ledger so that the two are always moved together.
        """

        def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
            try:
                process_batch(batch_df.persist(), batch_id)
            finally:
                batch_df.unpersist()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(process_cached_batch).trigger(
            **trigger
        )
        checkpoint_path = ledger.workspace.path(f"{ledger.table}/_checkpoint")
        query = writer.option("checkpointLocation", checkpoint_path).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


class IncrementalAggregate:
    """A small aggregate table, refreshed after each micro-batch from a ledger of partial aggregates.

    ``summarise`` computes a batch's partial aggregate, and ``combine`` merges partial aggregates.
    """

    def __init__(
        self,
        workspace: Workspace,
        table: str,
        stream_df: DataFrame,
        summarise: Callable[[DataFrame], DataFrame],
        combine: Callable[[DataFrame], DataFrame],
    ):
        self.workspace = workspace
        self.table = table
        self.summarise = summarise
        self.combine = combine
        empty_summary_df = summarise(
            create_small_df(workspace.spark, [], stream_df.schema.toDDL())
        )
        self.batches = Ledger(
            workspace, f"{table}_by_batch", empty_summary_df.schema, condense=combine
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write and return the cumulative aggregate up to and including ``batch_id``."""
        self.batches.add(self.summarise(batch_df), batch_id)
        return self.workspace.write(self.table, self.combine(self.batches.read()))

    def current(self) -> DataFrame:
        """Return the stored aggregate, or an empty DataFrame if no data has arrived yet."""
        return (
            self.workspace.read(self.table)
            if self.workspace.has(self.table)
            else self.batches.read()
        )
