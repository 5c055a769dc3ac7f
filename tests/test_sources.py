import logging
import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.compare import assert_matches_sql, assert_same_rows
from tests.samples import NOON, arrow_table, make_trip, write_records
from tripmosaic.columns import RAW_TYPES, RECORD_TYPES
from tripmosaic.errors import InputError, MissingInputError
from tripmosaic.parallel import run_concurrently
from tripmosaic.plans.importing import import_files
from tripmosaic.plans.merging import MergeReport, TripStore
from tripmosaic.plans.preparation import clean_strictly
from tripmosaic.queries import cleaning, cleaning_sql, exploration
from tripmosaic.sources import scratch, small
from tripmosaic.sources.raw import read_raw
from tripmosaic.sources.workspace import COMMIT_MARKER


def mark_incomplete(workspace, table: str) -> None:
    """Delete the table's latest commit marker to simulate a write interrupted just before commit."""
    max(Path(workspace.path(table)).rglob(f"{COMMIT_MARKER}-*")).unlink()


def test_read_raw_generates_keys_in_file_order_and_matches_columns_case_insensitively(
    spark, tmp_path
):
    for name, miles in (("b 2.parquet", [3.0, 4.0, 5.0]), ("a.parquet", [1.0, 2.0])):
        table = arrow_table(
            [make_trip(0, trip_miles=m) for m in miles],
            RECORD_TYPES | {"trip_time": "int"},
        )
        table = table.rename_columns({"pulocationid": "PULocationID"})
        pq.write_table(table, tmp_path / name, row_group_size=1)
    raw_df = read_raw(spark, str(tmp_path))
    assert dict(raw_df.dtypes) == RAW_TYPES
    assert raw_df.select("trip_key").distinct().count() == 5
    assert [row.trip_miles for row in raw_df.orderBy("trip_key").collect()] == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_read_raw_merges_schemas_across_files(spark, tmp_path, caplog):
    legacy_types = {
        name: dtype for name, dtype in reversed(RAW_TYPES.items()) if name != "bcf"
    } | {"trip_time": "int"}
    write_records(tmp_path / "a [old].parquet", [make_trip(1)], legacy_types)
    write_records(tmp_path / "b.parquet", [make_trip(2, trip_time=2**40)])
    with caplog.at_level(logging.INFO, "tripmosaic"):
        raw_df = read_raw(spark, str(tmp_path))
    assert raw_df.dtypes == list(RAW_TYPES.items())
    assert sorted(raw_df.select("trip_key", "bcf", "trip_time").collect()) == [
        (1, None, 600),
        (2, 0.3, 2**40),
    ]
    assert "absent ['bcf']" in caplog.text and "absent []" in caplog.text


def test_imported_records_have_stable_keys_and_can_be_cleaned(
    spark, workspace, tmp_path
):
    landing_dir = tmp_path / "inbox"
    write_records(
        landing_dir / "may +1%.parquet",
        [make_trip(1), make_trip(1), make_trip(2, bcf=math.nan)],
        RECORD_TYPES,
    )
    initial_rows = sorted(import_files(workspace, str(landing_dir)).collect())
    assert [(row.source_file, row.row_no, row.bcf) for row in initial_rows] == [
        ("may +1%", row_no, bcf) for row_no, bcf in enumerate([0.3, 0.3, None])
    ]
    write_records(
        landing_dir / "april.parquet",
        [make_trip(3)],
        {k: v for k, v in RECORD_TYPES.items() if k != "airport_fee"},
    )
    for _ in range(2):
        april_row, *may_rows = sorted(
            import_files(workspace, str(landing_dir)).collect()
        )
        assert may_rows == initial_rows and april_row.airport_fee is None
    assert (
        may_rows[0].trip_key
        < may_rows[1].trip_key
        < may_rows[2].trip_key
        < april_row.trip_key
    )
    cleaned_df = clean_strictly(workspace, workspace.path("imported"))
    assert {row.trip_key for row in cleaned_df.collect()} == {
        may_rows[0].trip_key,
        may_rows[2].trip_key,
        april_row.trip_key,
    }
    with pytest.raises(MissingInputError):
        import_files(workspace, str(tmp_path / "absent"))


def test_load_logs_dropped_and_missing_columns(spark, awkward_dir, caplog):
    with caplog.at_level(logging.INFO, "tripmosaic"):
        exploration.load_trip_files(spark, awkward_dir)
    assert "'remark']; absent ['bcf', 'airport_fee']" in caplog.text


def test_read_raw_raises_on_missing_file_or_empty_directory(spark, tmp_path):
    for path in (tmp_path, tmp_path / "absent.parquet"):
        with pytest.raises(MissingInputError, match=path.name):
            read_raw(spark, str(path))


def test_write_replaces_table_only_after_commit(spark, workspace):
    workspace.write("table", spark.range(5))
    mark_incomplete(workspace, "table")
    with pytest.raises(MissingInputError):
        workspace.read("table")
    workspace.write("table", spark.range(3))
    workspace.write("table", workspace.read("table").filter("id > 0"))
    with pytest.raises(PySparkException):
        workspace.write("table", spark.range(9).filter("assert_true(id < 8) IS NULL"))
    assert sorted(workspace.read("table").collect()) == [(1,), (2,)]
    assert sorted(spark.read.parquet(f"{workspace.root}/table").collect()) == [
        (1,),
        (2,),
    ]
    assert pq.read_table(f"{workspace.root}/table").num_rows == 2


def test_write_all_replaces_no_tables_if_one_write_fails(spark, workspace):
    workspace.write_all({"scaled": spark.range(1), "scaler": spark.range(1)})
    failing_df = spark.range(9).filter("assert_true(id < 8) IS NULL")
    with pytest.raises(PySparkException):
        workspace.write_all({"scaled": failing_df, "scaler": spark.range(2)})
    assert workspace.read("scaled").count() == workspace.read("scaler").count() == 1


def test_scratch_tables_use_checkpoint_dir_and_preserve_unrelated_paths(
    spark, tmp_path
):
    unrelated_dir = tmp_path / "bystander"
    unrelated_dir.mkdir()
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    with scratch.temporary_copy(session.range(4)) as temp_df:
        assert temp_df.count() == 4 and all(
            str(tmp_path) in name for name in temp_df.inputFiles()
        )
    assert list(tmp_path.iterdir()) == [unrelated_dir]
    scratch.materialise(session.range(4))
    assert len(list(tmp_path.iterdir())) == 2
    scratch.release_scratch(session)
    assert list(tmp_path.iterdir()) == [unrelated_dir]


def test_scratch_scope_deletes_intermediates_and_keeps_result(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    with scratch.scratch_scope(session):
        with scratch.scratch_scope(session) as keep:
            intermediate_dfs = run_concurrently(
                session, *[lambda: scratch.materialise(session.range(4))] * 2
            )
            result_df = keep(intermediate_dfs[0].union(intermediate_dfs[1]))
        assert result_df.count() == 8 and len(list(tmp_path.iterdir())) == 1
    assert list(tmp_path.iterdir()) == []
    assert session.conf.get(scratch.SHUFFLE_CLEANUP_KEY) == "false"


def test_collect_over_row_limit_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(small, "MAX_SMALL_ROWS", 3)
    assert len(small.collect_bounded_rows(spark.range(3), "A test table")) == 3
    with pytest.raises(InputError):
        small.collect_bounded_rows(spark.range(4), "A test table")


def test_merge_is_idempotent_and_recovers_from_interrupted_write(workspace, tmp_path):
    history_path = write_records(
        tmp_path / "history.parquet", [make_trip(5, pickup=NOON), make_trip(6)]
    )
    batch_path = write_records(
        tmp_path / "delivery.parquet",
        [
            make_trip(1, pickup=NOON, tips=9.0),
            make_trip(2),
            make_trip(2),
            make_trip(3, tolls=-1.0),
        ],
        {name: dtype for name, dtype in RAW_TYPES.items() if name != "bcf"},
    )
    store = TripStore(workspace)
    store.merge(history_path, "history")
    store.merge(batch_path, "delivery")
    mark_incomplete(workspace, "store")
    assert store.merge(batch_path, "delivery") == MergeReport(
        "delivery", inserted=1, duplicates=2, invalid=1
    )
    merged_rows = store.refresh_cleaned().collect()
    assert sorted(row[:2] for row in merged_rows) == [
        ("delivery", 2),
        ("history", 5),
        ("history", 6),
    ]
    assert store.merge(batch_path, "delivery") == MergeReport(
        "delivery", inserted=0, duplicates=3, invalid=1
    )
    assert_same_rows(store.refresh_cleaned().collect(), merged_rows)


def test_merge_matches_sql_when_batch_is_too_large_to_broadcast(
    spark, awkward_dir, no_broadcasts
):
    merged_df = cleaning.merge_new_trips(spark, awkward_dir)
    assert_matches_sql(merged_df, awkward_dir, cleaning_sql.MERGE_NEW_TRIPS)
