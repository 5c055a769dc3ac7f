"""Append-only tables whose contents are the union of all committed writes."""

import re
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tripmosaic.columns import existing_columns
from tripmosaic.operators.joins import prefilter_by_keys
from tripmosaic.sources.files import glob_paths
from tripmosaic.sources.small import collect_bounded_rows, create_small_df
from tripmosaic.sources.workspace import COMMIT_MARKER, Workspace

COMPACTION_FANOUT = 8
ENTRY_PATH_PATTERN = re.compile(rf"/entry=(\d+)-(\d+)-level(\d+)/{COMMIT_MARKER}")


class LedgerEntry(NamedTuple):
    """An entry covering sequence numbers ``first`` to ``last``, compacted ``level`` times."""

    first: int
    last: int
    level: int

    @property
    def name(self) -> str:
        return f"entry={self.first:06d}-{self.last:06d}-level{self.level}"


class Ledger:
    """An append-only table of numbered entries, each committed atomically and written at most once.

    This makes appending a batch or micro-batch safe to retry after a failure. Every ``fanout`` older
    entries at a level are compacted into one using ``condense``, so the entry count grows logarithmically.
    """

    partition_by: tuple[str, ...] = ()

    def __init__(
        self,
        workspace: Workspace,
        table: str,
        schema: StructType,
        fanout: int | None = COMPACTION_FANOUT,
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.workspace = workspace
        self.table = table
        self.schema = schema
        self.fanout = fanout
        self.condense = condense

    def entries(self) -> list[LedgerEntry]:
        """List committed entries in order, skipping superseded ones left by an interrupted compaction."""
        markers = glob_paths(
            self.workspace.spark,
            f"{self.workspace.path(self.table)}/entry=*/{COMMIT_MARKER}-*",
        )
        committed = (
            LedgerEntry(*map(int, ENTRY_PATH_PATTERN.search(marker).groups()))
            for marker in markers
        )
        active = []
        for entry in sorted(committed, key=lambda entry: (entry.first, -entry.last)):
            if not active or entry.first > active[-1].last:
                active.append(entry)
        return active

    def next_number(self) -> int:
        return max((entry.last + 1 for entry in self.entries()), default=0)

    def add(self, df: DataFrame, entry_no: int | None = None) -> DataFrame:
        """Append ``df`` as entry ``entry_no`` (by default the next one) and return the stored rows.

        The write is skipped if ``entry_no`` is already the latest entry. Schema columns missing from
        ``df`` are read as null.
        """
        next_no = self.next_number()
        entry = (
            LedgerEntry(next_no, next_no, 0)
            if entry_no is None
            else LedgerEntry(entry_no, entry_no, 0)
        )
        if entry.first >= next_no:
            self._write(df.select(existing_columns(df, self.schema.names)), entry)
        self._fold(self.entries()[:-1])
        return self._read(self._folders([entry]))

    def read(self) -> DataFrame:
        """Read all entries. The result is only valid until the next ``add``."""
        return self._read(self._folders(self.entries()))

    def _fold(self, older_entries: list[LedgerEntry]) -> None:
        while (
            self.fanout
            and len(
                to_compact := [
                    entry
                    for entry in older_entries
                    if entry.level == older_entries[-1].level
                ]
            )
            >= self.fanout
        ):
            compacted = LedgerEntry(
                to_compact[0].first, to_compact[-1].last, to_compact[0].level + 1
            )
            self._write(self.condense(self._read(self._folders(to_compact))), compacted)
            for entry in to_compact:
                self.workspace.set_aside(f"{self.table}/{entry.name}")
            older_entries = [*older_entries[: -len(to_compact)], compacted]

    def _write(self, df: DataFrame, entry: LedgerEntry) -> None:
        if self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        staged = self.workspace.draft(
            df.write.partitionBy(*self.partition_by).format("parquet")
        )
        self.workspace.publish(staged, f"{self.table}/{entry.name}")

    def _folders(self, entries: Collection[LedgerEntry]) -> list[str]:
        return [self.workspace.path(f"{self.table}/{entry.name}") for entry in entries]

    def _read(self, paths: list[str]) -> DataFrame:
        spark = self.workspace.spark
        if not paths:
            return create_small_df(spark, [], self.schema.toDDL())
        reader = spark.read.schema(self.schema).option(
            "basePath", self.workspace.path(self.table)
        )
        return reader.parquet(*paths).select(self.schema.names)


class DayPartitionedLedger(Ledger):
    """A ledger partitioned by a string column ``day``, which must be the same for all rows sharing a key."""

    partition_by = ("day",)

    def earlier(
        self, batch_df: DataFrame, entry_no: int, keys: Sequence[str]
    ) -> DataFrame:
        """Return rows from entries before ``entry_no`` that may share a key with the batch.

        Only the ``day`` partitions present in the batch are read.
        """
        day_counts = dict(
            collect_bounded_rows(batch_df.groupBy("day").count(), "A calendar")
        )
        entry_dirs = self._folders(
            [entry for entry in self.entries() if entry.last < entry_no]
        )
        partitions = (
            path
            for entry in entry_dirs
            for path in glob_paths(self.workspace.spark, f"{entry}/day=*")
        )
        pruned_df = self._read(
            [path for path in partitions if path.rpartition("=")[2] in day_counts]
        )
        return prefilter_by_keys(pruned_df, batch_df, keys, sum(day_counts.values()))

    def add_unseen(self, batch_df: DataFrame, entry_no: int) -> DataFrame:
        """Deduplicate on ``trip_key`` within the batch and against earlier entries; append and return new rows."""
        new_df = batch_df.dropDuplicates(["trip_key"])
        if entry_no > 0:
            new_df = new_df.join(
                self.earlier(batch_df, entry_no, ["trip_key"]), "trip_key", "left_anti"
            )
        return self.add(new_df, entry_no)
