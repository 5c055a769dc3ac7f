"""Test report queries on a small synthetic dataset against manually calculated results."""

import math
from datetime import date, datetime, timedelta

import pytest

from tests.compare import assert_same_rows
from tests.samples import NOON, make_trip, write_records, write_tables
from tripmosaic.columns import FEATURES
from tripmosaic.operators.scaling import SCALER_KINDS, SCALER_TYPES
from tripmosaic.queries.catalogue import all_queries

MAY, JUNE = date(2023, 5, 1), date(2023, 6, 1)
SATURDAY_MORNING = datetime(2023, 6, 3, 8)
LN2 = math.log(2)

# Five valid trips, then two duplicates of the first, one with a null tip and one with a negative toll.
RAW_TRIPS = [
    make_trip(1, pickup=NOON, trip_miles=1.0, base_passenger_fare=10.0),
    make_trip(
        2, trip_miles=1.0, base_passenger_fare=10.0, tolls=5.0, trip_time=660, bcf=None
    ),
    make_trip(
        3,
        pickup=SATURDAY_MORNING,
        trip_miles=3.0,
        base_passenger_fare=10.0,
        pulocationid=2,
        hvfhs_license_num=None,
        trip_time=4_200,
        bcf=math.nan,
    ),
    make_trip(
        4,
        trip_miles=7.0,
        base_passenger_fare=30.0,
        pulocationid=2,
        dolocationid=5,
        airport_fee=2.0,
    ),
    make_trip(
        5,
        trip_miles=7.0,
        base_passenger_fare=230.0,
        pulocationid=99,
        tips=4.0,
        trip_time=661,
    ),
    make_trip(
        6,
        pickup=NOON,
        trip_miles=1.0,
        base_passenger_fare=10.0,
        originating_base_num=None,
    ),
    make_trip(
        7,
        pickup=NOON,
        trip_miles=1.0,
        base_passenger_fare=10.0,
        originating_base_num=None,
        tips=9.0,
    ),
    make_trip(
        8,
        trip_miles=1.0,
        base_passenger_fare=10.0,
        tips=None,
        trip_time=None,
        hvfhs_license_num="hv0003",
    ),
    make_trip(
        9,
        trip_miles=1.0,
        base_passenger_fare=10.0,
        tolls=-1.0,
        originating_base_num="A",
        on_scene_datetime=None,
    ),
]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Return a function that runs a named query and collects the filtered rows.

    Only log2(1 + miles) and the flags affect distances in the saved model. On the log-miles
    axis, the reachable centres are at 0 and 4, or at 1 for k = 2.
    """
    input_dir = tmp_path_factory.mktemp("by_hand")
    write_tables(
        input_dir,
        RAW_TRIPS,
        [
            make_trip(key, trip_miles=miles)
            for key, miles in enumerate([1.0, 7.0, 7.0, 7.0])
        ],
    )
    scaler = [
        dict(
            zip(
                SCALER_TYPES,
                (name, kind, 0.0, LN2 if name == "log_trip_miles" else 1e12, None),
                strict=True,
            )
        )
        for name, kind in SCALER_KINDS.items()
    ]
    write_records(input_dir / "saved_scaler.parquet", scaler, SCALER_TYPES)
    centres = [
        {
            **dict.fromkeys(FEATURES, 0.0),
            "k": k,
            "cluster_no": cluster_no,
            "log_trip_miles": coordinate,
        }
        for k in range(2, 11)
        for cluster_no, coordinate in enumerate(
            [1, 10] if k == 2 else [0, 4, *range(10, 8 + k)]
        )
    ]
    centre_types = {
        **dict.fromkeys(FEATURES, "double"),
        "k": "int",
        "cluster_no": "int",
    }
    write_records(input_dir / "saved_centres.parquet", centres, centre_types)
    return (
        lambda name, where="true": all_queries()[name](spark, str(input_dir))
        .filter(where)
        .collect()
    )


# Each case is (query name, filter condition, expected rows).
EXPECTED = [
    (
        "unused_column_evidence",
        "column_name LIKE '%base_num'",
        [
            ("dispatching_base_num", 0.0, 1, "B1", 100.0),
            ("originating_base_num", 200 / 9, 2, "B1", 600 / 9),
        ],
    ),
    (
        "reported_time_check",
        "true",
        [
            ("HV0003", 7, 7, 6, 0, 600 / 7, 61.0),
            (None, 1, 1, 0, 1, 0.0, 3600.0),
            ("hv0003", 1, 0, 0, 0, None, None),
        ],
    ),
    (
        "cap_method_comparison",
        "measure IN ('base_passenger_fare', 'tips')",
        [
            ("base_passenger_fare", "percentile", 226.0, 1, 20.0, 400 / 290),
            ("base_passenger_fare", "quartile_fence", 90.0, 1, 20.0, 14_000 / 290),
            ("tips", "percentile", 3.92, 1, 20.0, 2.0),
            ("tips", "quartile_fence", 0.0, 1, 20.0, 100.0),
        ],
    ),
    (
        "minimum_fare_spikes",
        "true",
        [
            ("HV0003", 1, 10.0, 2, 50.0),
            ("HV0003", 2, 30.0, 1, 25.0),
            ("HV0003", 3, 230.0, 1, 25.0),
            (None, 1, 10.0, 1, 100.0),
        ],
    ),
    (
        "segment_mix_shift",
        "true",
        [(0, 3, 1, 60.0, 25.0, -35.0, 0.5), (1, 2, 3, 40.0, 75.0, 35.0, 0.5)],
    ),
    (
        "segment_dropped_flags",
        "cluster = 0 AND flag IN ('has_tolls', 'is_uber', 'is_shared', 'is_weekend')",
        [
            (0, "has_tolls", 3, 1, 100 / 3, 5 / 3),
            (0, "is_uber", 3, 2, 200 / 3, 5 / 6),
            (0, "is_shared", 3, 0, 0.0, None),
            (0, "is_weekend", 3, 1, 100 / 3, 5 / 3),
        ],
    ),
    (
        "zone_leading_segments",
        "true",
        [
            (1, "Quay", "North", 2, 0, 100.0, 5 / 3),
            (2, "Quay", "North", 2, 0, 50.0, 5 / 6),
            (99, None, None, 1, 1, 100.0, 2.5),
        ],
    ),
    ("segment_overlaps", "true", [(0, 1, 3, 1, 100 / 3), (1, 0, 2, 0, 0.0)]),
    (
        "explore_quick_report",
        "measure IN ('bcf', 'airport_fee')",
        [
            ("null_rate", "bcf", "", 200 / 9, None),
            ("null_rate", "airport_fee", "", 0.0, None),
            ("skewness", "bcf", "", 0.0, None),
            ("skewness", "airport_fee", "", 3.0, "HIGH"),
        ],
    ),
    (
        "explore_full_report",
        "subject = 'airport_fee' AND item IN ('', 'airport_fee') OR section = 'hour'",
        [
            *(
                ("hour", "pickup_datetime", hour, trips)
                for hour, trips in [("8", 1.0), ("12", 8.0)]
            ),
            ("correlation", "airport_fee", "airport_fee", 1.0),
            *(
                (section, "airport_fee", "", float(value))
                for section, value in zip(
                    "missing distinct_values median negative_pct zero_pct p99 max_value "
                    "skewness kurtosis outliers".split(),
                    [0, 2, 0, 0, 800 / 9, 1.84, 2, 3, 9, 1],
                    strict=True,
                )
            ),
        ],
    ),
    (
        "required_columns_check",
        "source_table != 'trip_feed' AND column_name IN ('bcf', 'airport_fee', 'tips')",
        [
            ("trips", "bcf", True, 2, None, "ok"),
            ("trips", "airport_fee", True, 0, "features", "ok"),
            ("trips", "tips", True, 1, "cleaning", "ok"),
            ("old_trips", "bcf", False, None, None, "tolerated"),
            ("old_trips", "airport_fee", False, None, "features", "blocks"),
            ("old_trips", "tips", True, 0, "cleaning", "ok"),
        ],
    ),
    (
        "categorical_top10",
        "column_name = 'hvfhs_license_num'",
        [
            ("hvfhs_license_num", *row)
            for row in [(1, "HV0003", 7), (2, "hv0003", 1), (3, None, 1)]
        ],
    ),
    ("demand_by_hour", "true", [(8, 1, 2), (12, 8, 1)]),
    (
        "demand_by_weekday",
        "day_of_week IN (0, 5, 6)",
        [(0, "Monday", 8), (5, "Saturday", 1), (6, "Sunday", None)],
    ),
    (
        "stage_checks",
        "NOT passed OR check_name IN ('duplicates', 'hour_range')",
        [
            *(
                ("raw", check, 9, failed_rows, False)
                for check, failed_rows in [("tips", 1), ("tolls", 1), ("duplicates", 2)]
            ),
            ("cleaned", "duplicates", 5, 0, True),
            *((stage, "hour_range", 5, 0, True) for stage in ("features", "scaled")),
        ],
    ),
    (
        "duplicate_groups",
        "true",
        [(1, NOON, NOON + timedelta(minutes=10), 1.0, 10.0, 3, 2)],
    ),
    (
        "cap_audit",
        "measure IN ('trip_miles', 'base_passenger_fare')",
        [
            ("strict", "trip_miles", 5, 7.0, 7.0, 0, 0.0),
            ("lenient", "trip_miles", 6, 7.0, 7.0, 0, 0.0),
            ("strict", "base_passenger_fare", 5, 226.0, 230.0, 1, 20.0),
            ("lenient", "base_passenger_fare", 6, 225.0, 230.0, 1, 100 / 6),
        ],
    ),
    (
        "nonzero_audit",
        "true",
        [("tips", 6, 1, 100 / 6, 4.0), ("tolls", 6, 1, 100 / 6, 5.0)],
    ),
    (
        "remaining_nulls",
        "true",
        [
            ("bcf", 2, 1),
            ("hvfhs_license_num", 1, 0),
            ("tips", 1, 0),
            ("trip_time", 1, 0),
        ],
    ),
    (
        "quality_by_operator_month",
        "true",
        [
            ("HV0003", MAY, 7, 1, 2, 4, 1, 2, 300 / 7),
            ("hv0003", MAY, 1, 1, 0, 0, 0, 0, 100.0),
            (None, JUNE, 1, 0, 0, 1, 0, 0, 0.0),
        ],
    ),
    (
        "candidate_feature_screening",
        "feature IN ('is_weekend', 'is_shared')",
        [
            ("is_weekend", 0.16, 0.0, "day_of_week", 1.0),
            ("is_shared", 0.0, None, None, None),
        ],
    ),
    (
        "feature_distributions",
        "feature = 'hour_of_day'",
        [
            (stage, "hour_of_day", bin_no, "bar", value, value, (1, 4)[bin_no])
            for stage, values in [("features", (8.0, 12.0)), ("scaled", (0.0, 1.0))]
            for bin_no, value in enumerate(values)
        ],
    ),
    (
        "transform_histograms",
        "measure = 'trip_miles' AND trips > 0",
        [
            (
                "trip_miles",
                stage,
                bin_no,
                low + bin_no * span / 60,
                low + (bin_no + 1) * span / 60,
                trips,
            )
            for stage, low, span, middle_bin in [
                ("cleaned", 1, 6, 20),
                ("log", LN2, 2 * LN2, 30),
                ("scaled", -(1.25**0.5), 5**0.5, 30),
            ]
            for bin_no, trips in [(0, 2), (middle_bin, 1), (59, 2)]
        ],
    ),
    (
        "scaling_check",
        "feature != 'log_base_passenger_fare'",
        [
            ("log_trip_miles", "standard", 2 * LN2, 0.8**0.5 * LN2, 0.0, 1.118, 0),
            ("log_trip_duration_min", "standard", math.log(11), 1.0, 0.0, 0.0, 0),
            ("hour_of_day", "minmax", 8.0, 4.0, 0.8, 0.4472, 0),
        ],
    ),
    (
        "saved_model_elbow",
        "k < 5",
        [(2, 5, 1, 11.0, None), (3, 5, 2, 10.0, 1.0), (4, 5, 2, 10.0, 0.0)],
    ),
    (
        "cluster_flows_between_k",
        "k < 4",
        [
            (2, 0, 0, 3, 60.0, True),
            (2, 0, 1, 2, 40.0, True),
            (3, 0, 0, 3, 100.0, True),
            (3, 1, 1, 2, 100.0, True),
        ],
    ),
    (
        "centres_original_units",
        "cluster < 3 AND metric = 'trip_miles'",
        [
            (0, "trip_miles", 0.0, 5 / 3),
            (1, "trip_miles", 15.0, 7.0),
            (2, "trip_miles", 1023.0, None),
        ],
    ),
    (
        "segment_revenue",
        "true",
        [
            (0, "Non-Zone Short", 3, 30.0, 0.0, 24.0, 60.0, 3_000 / 290, 10.0, 1.0),
            (
                1,
                "Airport Fee Trips (Long-Haul)",
                2,
                260.0,
                4.0,
                16.0,
                40.0,
                26_000 / 290,
                130.0,
                13.0,
            ),
        ],
    ),
    (
        "segment_weekly_demand",
        "lift IS NOT NULL",
        [
            (0, 0, 12, 2, 200 / 3, 5 / 6, True),
            (0, 5, 8, 1, 100 / 3, 5 / 3, False),
            (1, 0, 12, 2, 100.0, 1.25, True),
            (1, 5, 8, 0, 0.0, 0.0, False),
        ],
    ),
    (
        "segment_mix_by_month",
        "cluster < 2",
        [
            (MAY, 0, 2, 50.0, None, 10.0),
            (MAY, 1, 2, 50.0, None, 128.0),
            (JUNE, 0, 1, 100.0, 50.0, 10.0),
            (JUNE, 1, 0, 0.0, -50.0, None),
        ],
    ),
    (
        "segment_geography_check",
        "true",
        [
            (0, "is_airport_trip", 0, 0, 0, 3, 0, 100.0),
            (0, "is_congestion_zone", 0, 2, 0, 1, 0, 100 / 3),
            (1, "is_airport_trip", 1, 0, 0, 0, 1, 100.0),
            (1, "is_congestion_zone", 0, 0, 0, 1, 1, 100.0),
        ],
    ),
    (
        "segment_top_routes",
        "true",
        [
            (0, 1, 1, 2, "Quay", "Quay", False, 2, 10.0),
            (0, 2, 2, 2, "Quay", "Quay", False, 1, 10.0),
            (1, 1, 2, 5, "Quay", "Åsen", True, 1, 30.0),
            (1, 2, 99, 2, None, "Quay", None, 1, 226.0),
        ],
    ),
    (
        "typical_and_odd_trips",
        "rank_no = 2",
        [
            (0, "typical", 2, 2, 1.0, 1.0, 10.0, 10.0),
            (0, "odd", 2, 1, 1.0, 1.0, 10.0, 10.0),
            *((1, kind, 2, 5, 2.0, 7.0, 230.0, 10.0) for kind in ("typical", "odd")),
        ],
    ),
]


@pytest.mark.parametrize(
    ("name", "where", "rows"), EXPECTED, ids=[name for name, *_ in EXPECTED]
)
def test_report_matches_expected_rows(report, name, where, rows):
    assert_same_rows(report(name, where), rows)
