"""Streaming cleaning and scoring jobs that maintain one row per trip."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmosaic.clustering.model import SegmentModel
from tripmosaic.columns import (
    CLEANED_COLUMNS,
    CLEANED_TYPES,
    DUPLICATE_KEY,
    FEED_TYPES,
    to_ddl,
)
from tripmosaic.functions.clock import PICKUP_DAY, RECEIVED_DAY
from tripmosaic.operators import audits, cleaning
from tripmosaic.parallel import run_concurrently
from tripmosaic.sources.ledger import DayPartitionedLedger
from tripmosaic.sources.workspace import Workspace
from tripmosaic.streaming.feed import ParquetFeed

ACCEPTED_TYPES = {**CLEANED_TYPES, "replaces": "bigint", "day": "string"}
QUARANTINE_TYPES = {
    **FEED_TYPES,
    "failed_column": "string",
    "failed_value": "double",
    "day": "string",
}


def clean_feed(workspace: Workspace, feed: ParquetFeed) -> DataFrame:
    """Append valid trips to ``accepted`` and invalid records to ``feed_quarantine``; return accepted trips.

    Deduplication keeps the lowest ``trip_key`` per trip, even if it arrives later. Stored rows are immutable:
    the new row is appended with the superseded key in ``replaces``, and the old row is filtered out on read.
    """
    accepted_ledger = _get_accepted_ledger(workspace)
    quarantine_ledger = _get_quarantine_ledger(workspace)
    dedup_key = list(DUPLICATE_KEY)

    def append_valid(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = cleaning.filter_valid_records(batch_df).selectExpr(
            *CLEANED_COLUMNS, PICKUP_DAY
        )
        deduped_df = cleaning.deduplicate_trips(valid_df, valid_df.columns)
        if batch_id > 0:
            existing_by_key = accepted_ledger.earlier(
                valid_df, batch_id, dedup_key
            ).groupBy(dedup_key)
            deduped_df = deduped_df.join(
                existing_by_key.agg(F.expr("min(trip_key) AS replaces")),
                dedup_key,
                "left",
            )
            deduped_df = deduped_df.filter("replaces IS NULL OR trip_key < replaces")
        accepted_ledger.add(deduped_df, batch_id)

    def quarantine_invalid(batch_df: DataFrame, batch_id: int) -> None:
        invalid_df = audits.with_first_failed_check(batch_df).filter(
            "failed_column IS NOT NULL"
        )
        quarantine_ledger.add_unseen(invalid_df.selectExpr("*", RECEIVED_DAY), batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            workspace.spark,
            lambda: append_valid(batch_df, batch_id),
            lambda: quarantine_invalid(batch_df, batch_id),
        )

    feed.process(feed.records(workspace.spark), process_batch, accepted_ledger)
    return read_accepted_trips(workspace)


def read_accepted_trips(workspace: Workspace) -> DataFrame:
    """Return the accepted trips from all committed batches, excluding superseded rows."""
    trips_df = _get_accepted_ledger(workspace).read()
    superseded_keys_df = trips_df.filter("replaces IS NOT NULL").selectExpr(
        "replaces AS trip_key"
    )
    return trips_df.join(superseded_keys_df, "trip_key", "left_anti").select(
        *CLEANED_COLUMNS
    )


def read_quarantined_records(workspace: Workspace) -> DataFrame:
    """Return the deduplicated invalid records, each with its first failed validation check."""
    return _get_quarantine_ledger(workspace).read().drop("day")


def score_feed(
    workspace: Workspace, feed: ParquetFeed, model: SegmentModel
) -> DataFrame:
    """Score valid records, append one label per ``trip_key`` to ``feed_labels``, and return all labels."""
    scored_df = model.score(
        cleaning.filter_valid_records(feed.records(workspace.spark))
    ).selectExpr("trip_key", "received_at", "cluster", "squared_distance", RECEIVED_DAY)
    labels_ledger = DayPartitionedLedger(workspace, "feed_labels", scored_df.schema)
    feed.process(scored_df, labels_ledger.add_unseen, labels_ledger)
    return labels_ledger.read().drop("day")


def _get_accepted_ledger(workspace: Workspace) -> DayPartitionedLedger:
    return DayPartitionedLedger(
        workspace, "accepted", StructType.fromDDL(to_ddl(ACCEPTED_TYPES))
    )


def _get_quarantine_ledger(workspace: Workspace) -> DayPartitionedLedger:
    return DayPartitionedLedger(
        workspace, "feed_quarantine", StructType.fromDDL(to_ddl(QUARANTINE_TYPES))
    )
