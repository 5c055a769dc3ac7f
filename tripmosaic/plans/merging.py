"""Incrementally merge batches of trips into a deduplicated store."""

import logging
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmosaic.columns import CLEANED_TYPES, DUPLICATE_KEY, to_ddl
from tripmosaic.functions.clock import PICKUP_DAY
from tripmosaic.functions.validity import IS_VALID
from tripmosaic.operators import cleaning
from tripmosaic.plans.preparation import build_caps_table
from tripmosaic.sources.ledger import DayPartitionedLedger
from tripmosaic.sources.raw import read_raw
from tripmosaic.sources.small import create_small_df
from tripmosaic.sources.workspace import Workspace

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeReport:
    """Counts of inserted, duplicate and invalid records for one merged batch."""

    source_table: str
    inserted: int
    duplicates: int
    invalid: int


class TripStore:
    """Store of valid, deduplicated, uncapped trips, keyed by source name and per-source ``trip_key``.

    A merge reads only the days present in the batch and appends the new trips. Values are stored uncapped
    because the caps change with every batch, while the deduplication key must stay stable.
    """

    def __init__(self, workspace: Workspace):
        self.workspace = workspace
        schema = StructType.fromDDL(
            to_ddl({"source_table": "string", **CLEANED_TYPES, "day": "string"})
        )
        self.ledger = DayPartitionedLedger(workspace, "store", schema)

    def merge(self, raw_path: str, source: str) -> MergeReport:
        """Insert the batch's valid trips that are not already stored. The merge is idempotent."""
        raw_df = read_raw(self.workspace.spark, raw_path)
        num_records, num_valid = (
            cleaning.prepare_for_validation(raw_df)
            .selectExpr("count(*)", f"count_if({IS_VALID})")
            .first()
        )
        deduplicated_df = cleaning.strict_survivors(raw_df)
        new_df = deduplicated_df.withColumn("source_table", F.lit(source)).selectExpr(
            "*", PICKUP_DAY
        )
        if batch_id := self.ledger.next_number():
            existing_df = self.ledger.earlier(
                cleaning.filter_valid_records(raw_df).selectExpr("*", PICKUP_DAY),
                batch_id,
                DUPLICATE_KEY,
            )
            new_df = new_df.join(existing_df, list(DUPLICATE_KEY), "left_anti")
        num_inserted = self.ledger.add(new_df, batch_id).count()

        report = MergeReport(
            source, num_inserted, num_valid - num_inserted, num_records - num_valid
        )
        log.info("%s", report)
        schema = (
            "source_table string, inserted bigint, duplicates bigint, invalid bigint"
        )
        self.workspace.write(
            "merge_report",
            create_small_df(self.workspace.spark, [astuple(report)], schema),
        )
        return report

    def refresh_cleaned(self) -> DataFrame:
        """Refit the caps on the whole store and overwrite ``store_cleaned`` and ``store_caps``."""
        trips_df = self.ledger.read().drop("day")
        caps = cleaning.fit_caps(trips_df)
        tables = {
            "store_cleaned": cleaning.apply_caps(trips_df, caps),
            "store_caps": build_caps_table(self.workspace, caps),
        }
        return self.workspace.write_all(tables)["store_cleaned"]
