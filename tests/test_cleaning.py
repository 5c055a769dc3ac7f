import math
from datetime import datetime

import pytest

from tests.compare import assert_matches_sql
from tests.samples import NOON, random_trips, make_raw_df, make_trip
from tripmosaic.columns import CLEANED_COLUMNS
from tripmosaic.errors import MissingColumnsError
from tripmosaic.operators import audits, cleaning
from tripmosaic.queries import cleaning_sql
from tripmosaic.queries.cleaning import clean_lenient, rejected_trips

INVALID_OVERRIDES = [
    {"base_passenger_fare": -50.0},
    {"driver_pay": -20.0},
    {"trip_miles": 0.0},
    {"minutes": 0},
    {"minutes": 0.5},
    {"tips": -1.0},
    {"tolls": -1.0},
]


def keys(df) -> list[int]:
    return sorted(row.trip_key for row in df.collect())


@pytest.mark.parametrize("clean", [cleaning.clean_strict, cleaning.clean_lenient])
def test_drops_invalid_records_and_keeps_boundary_values(spark, clean):
    boundary_overrides = [
        {"minutes": 1},
        {"base_passenger_fare": 0.0},
        {"driver_pay": 0.0},
    ]
    cleaned_df = clean(
        make_raw_df(
            spark,
            [
                make_trip(key, **override)
                for key, override in enumerate(boundary_overrides + INVALID_OVERRIDES)
            ],
        )
    )
    assert keys(cleaned_df) == [0, 1, 2]
    assert tuple(cleaned_df.columns) == CLEANED_COLUMNS


def test_rule_audit_attributes_each_rejected_record_to_first_failed_rule(spark):
    records = [
        make_trip(key, **override) for key, override in enumerate(INVALID_OVERRIDES)
    ]
    records += [
        make_trip(10, minutes=-5, tips=-1.0),
        make_trip(11, pickup=NOON),
        make_trip(12, pickup=NOON),
    ]
    audit = sorted(
        audits.rule_audit(
            make_raw_df(spark, [*records, make_trip(13, bcf=math.nan)])
        ).collect()
    )
    assert [rule.removed for rule in audit] == [1, 1, 1, 2, 1, 1, 1, 1, 1]
    assert audit[-1].remaining == 1


def test_incomplete_record_displaces_its_duplicate_only_under_lenient_policy(spark):
    raw_df = make_raw_df(
        spark, [make_trip(2, pickup=NOON), make_trip(1, pickup=NOON, tips=math.nan)]
    )
    assert keys(cleaning.clean_strict(raw_df)) == [2]
    assert keys(cleaning.clean_lenient(raw_df)) == []
    assert audits.compare_cleaning_policies(raw_df).collect() == [
        (2, "displaced", 1, [])
    ]


def test_deduplication_keeps_first_record_including_its_nulls(spark):
    duplicates = [
        make_trip(key, pickup=NOON, tips=float(key), bcf=None if key == 1 else 0.5)
        for key in (3, 1, 2)
    ]
    (row,) = cleaning.strict_survivors(
        make_raw_df(spark, duplicates).repartition(3)
    ).collect()
    assert (row.trip_key, row.tips, row.bcf) == (1, 1.0, None)


def test_outliers_are_capped_except_for_tips_and_tolls(spark):
    records = [
        *random_trips(400),
        make_trip(999, trip_miles=99_999.0, tips=500.0, tolls=90.0),
    ]
    outlier = (
        cleaning.clean_strict(make_raw_df(spark, records))
        .filter("trip_key = 999")
        .first()
    )
    assert outlier.trip_miles < 100
    assert (outlier.tips, outlier.tolls) == (500, 90)


def test_apply_caps_preserves_nulls_and_ignores_null_caps(spark):
    trips_df = make_raw_df(
        spark, [make_trip(1, trip_miles=None), make_trip(2, trip_miles=9.0)]
    )
    capped_df = cleaning.apply_caps(
        trips_df, {"trip_miles": 5.0, "driver_pay": None}
    ).orderBy("trip_key")
    assert capped_df.select("trip_miles", "driver_pay").collect() == [
        (None, 8.0),
        (5.0, 8.0),
    ]


def test_duration_uses_wall_clock_time_across_dst_transition(spark):
    raw_df = make_raw_df(
        spark, [make_trip(1, minutes=70.5, pickup=datetime(2023, 3, 12, 1, 55))]
    )
    assert cleaning.filter_valid_records(raw_df).first().trip_duration_min == 70.5


def test_missing_columns_raise_only_when_required(spark):
    raw_df = make_raw_df(spark, [make_trip(1)])
    assert (
        cleaning.clean_lenient(
            raw_df.drop("bcf", "airport_fee", "pulocationid")
        ).count()
        == 1
    )
    with pytest.raises(MissingColumnsError, match="driver_pay, tolls"):
        cleaning.clean_strict(raw_df.drop("tolls", "driver_pay"))


def test_quarantine_keeps_all_raw_columns(spark):
    raw_df = make_raw_df(spark, [make_trip(1, tips=math.nan)])
    (rejected,) = audits.get_rejected_records(raw_df).collect()
    assert set(raw_df.columns) < set(rejected.asDict())
    assert (rejected.reason, rejected.failed_column, rejected.failed_value) == (
        "missing",
        "tips",
        None,
    )


def test_lenient_job_writes_audit_tables(spark, awkward_dir, workspace):
    clean_lenient(spark, awkward_dir, workspace.root)
    sql_by_table = {
        "rule_audit": cleaning_sql.CLEANING_RULE_AUDIT,
        "cap_audit": f"SELECT * EXCLUDE (policy) FROM ({cleaning_sql.CAP_AUDIT}) WHERE policy = 'lenient'",
        "nonzero_audit": cleaning_sql.NONZERO_AUDIT,
        "remaining_nulls": cleaning_sql.REMAINING_NULLS,
        "cleaned_statistics": cleaning_sql.DESCRIBE_CLEANED,
    }
    for table, sql in sql_by_table.items():
        assert_matches_sql(workspace.read(table), awkward_dir, sql)


def test_rejected_trips_match_reference_with_salted_join(
    spark, awkward_dir, no_broadcasts
):
    assert_matches_sql(
        rejected_trips(spark, awkward_dir), awkward_dir, cleaning_sql.REJECTED_TRIPS
    )
