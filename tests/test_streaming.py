"""Tests that streaming output is independent of micro-batch boundaries, failures and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql
from tests.samples import NOON, edge_case_feed, make_trip, write_records, write_tables
from tripmosaic.columns import FEED_TYPES, RECORD_TYPES
from tripmosaic.errors import MissingInputError
from tripmosaic.queries import streams_sql
from tripmosaic.queries.dataset import Dataset
from tripmosaic.sources.ledger import DayPartitionedLedger
from tripmosaic.sources.workspace import Workspace
from tripmosaic.streaming import monitors, trips
from tripmosaic.streaming.feed import ParquetFeed

# Each case: the job, loaders for its arguments after workspace and feed, and SQL for its expected output.
JOBS = [
    pytest.param(trips.clean_feed, [], streams_sql.STREAM_CLEAN_TRIPS, id="clean"),
    pytest.param(
        trips.score_feed,
        [Dataset.saved_model],
        streams_sql.STREAM_SCORE_TRIPS,
        id="score",
    ),
    pytest.param(
        monitors.track_hourly_demand, [], streams_sql.STREAM_HOURLY_DEMAND, id="demand"
    ),
    pytest.param(
        monitors.track_quality, [], streams_sql.STREAM_RULE_AUDIT, id="quality"
    ),
    pytest.param(
        monitors.track_scaler,
        [Dataset.saved_scaler],
        streams_sql.STREAM_SCALER_PARAMETERS,
        id="scaler",
    ),
]


class FailingWorkspace(Workspace):
    """Workspace that fails after the second micro-batch writes output but before it is committed."""

    def publish(self, draft, table, origin=None):
        super().publish(draft, table, origin)
        if "entry=000001" in table:
            raise OSError("made-up outage")


@pytest.mark.parametrize(("job", "needs", "sql"), JOBS)
def test_output_is_unaffected_by_batching_and_restarts(
    spark, awkward_dir, workspace, tmp_path, job, needs, sql
):
    artifacts = [load(Dataset(spark, awkward_dir)) for load in needs]
    feed = ParquetFeed(str(tmp_path / "inbox"), files_per_batch=1)
    records = edge_case_feed()
    for part in range(2):
        write_records(
            tmp_path / "inbox" / f"{part}.parquet", records[part::3], FEED_TYPES
        )
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        job(FailingWorkspace(spark, workspace.root), feed, *artifacts)
    job(workspace, feed, *artifacts)
    write_records(tmp_path / "inbox" / "2.parquet", records[2::3], FEED_TYPES)
    assert_matches_sql(job(workspace, feed, *artifacts), awkward_dir, sql)
    assert_matches_sql(job(workspace, feed, *artifacts), awkward_dir, sql)


@pytest.mark.parametrize(("job", "needs", "sql"), JOBS)
def test_handles_empty_feed(spark, workspace, tmp_path, job, needs, sql):
    data_dir = write_tables(tmp_path / "data", [], [])
    (tmp_path / "inbox").mkdir()
    artifacts = [load(Dataset(spark, data_dir)) for load in needs]
    assert_matches_sql(
        job(workspace, ParquetFeed(str(tmp_path / "inbox")), *artifacts), data_dir, sql
    )


def test_deduplication_keeps_lowest_key_and_quarantines_once(
    workspace, tmp_path, no_broadcasts
):
    feed = ParquetFeed(str(tmp_path / "inbox"))
    invalid_trip = make_trip(1, tips=-1.0)
    for batch_id, (key, min_key) in enumerate([(30, 30), (20, 20), (25, 20), (10, 10)]):
        records = [make_trip(key, pickup=NOON, tips=float(key)), invalid_trip]
        write_records(tmp_path / "inbox" / f"{batch_id}.parquet", records, FEED_TYPES)
        assert trips.clean_feed(workspace, feed).select(
            "trip_key", "tips"
        ).collect() == [(min_key, min_key)]
    assert trips.read_quarantined_records(workspace).select(
        "trip_key", "failed_column"
    ).collect() == [(1, "tips")]


def test_ledger_compacts_entries_and_prunes_day_partitions(spark, workspace):
    def make_batch(keys: range):
        return spark.range(keys.start, keys.stop, 1, 1).selectExpr(
            "id AS trip_key", "string(id DIV 4) AS day"
        )

    ledger = DayPartitionedLedger(
        workspace, "seen", make_batch(range(0)).schema, fanout=3
    )
    for batch_id in range(25):
        ledger.add_unseen(make_batch(range(2 * batch_id, 2 * batch_id + 3)), batch_id)
    assert [entry.level for entry in ledger.entries()] == [2, 2, 1, 1, 0]
    assert ledger.add_unseen(make_batch(range(48, 51)), 24).count() == 2
    assert sorted(
        row.trip_key for row in spark.read.parquet(workspace.path("seen")).collect()
    ) == list(range(51))
    seen_df = ledger.earlier(make_batch(range(9, 10)), 25, ["trip_key"])
    assert seen_df.collect() == [(9, "2")]
    assert [path.split("/")[-2] for path in seen_df.inputFiles()] == ["day=2"]


def test_records_without_trip_key_fail_instead_of_being_deduplicated(
    workspace, tmp_path
):
    path = write_records(
        tmp_path / "keyless.parquet", [make_trip(1), make_trip(2)], RECORD_TYPES
    )
    with pytest.raises(StreamingQueryException, match="no trip_key"):
        monitors.track_hourly_demand(workspace, ParquetFeed(path))


def test_missing_feed_raises_missing_input_error(workspace, tmp_path):
    with pytest.raises(MissingInputError):
        trips.clean_feed(workspace, ParquetFeed(str(tmp_path / "absent")))
