"""Synthetic trip records and models for the tests, including deliberately invalid ones."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tripmosaic.columns import FEATURES, FEED_TYPES, RAW_TYPES, RECORD_TYPES, to_ddl
from tripmosaic.operators.scaling import SCALER_TYPES

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
NOON = datetime(2023, 5, 1, 12)

SAVED_SCALER = [
    ("hour_of_day", "minmax", 0.0, 23.0, None),
    ("log_trip_miles", "standard", 1.4, 0.7, 20.0),
    ("log_base_passenger_fare", "standard", 2.8, 0.6, None),
    ("log_trip_duration_min", "standard", 2.7, 0.6, 60.0),
]


def make_trip(
    key: int, minutes: float = 10, pickup: datetime | None = None, **overrides
) -> dict:
    """Build a valid trip record. Unless ``pickup`` is given, each key gets a unique pickup time."""
    pickup = pickup or NOON + timedelta(minutes=key)
    record = {
        "trip_key": key,
        "hvfhs_license_num": "HV0003",
        "dispatching_base_num": "B1",
        "originating_base_num": "B1",
        "request_datetime": pickup - timedelta(minutes=5),
        "on_scene_datetime": pickup - timedelta(minutes=1),
        "pickup_datetime": pickup,
        "dropoff_datetime": pickup + timedelta(minutes=minutes),
        "pulocationid": 1,
        "dolocationid": 2,
        "trip_miles": 2.5,
        "trip_time": int(minutes * 60),
        "base_passenger_fare": 12.0,
        "bcf": 0.3,
        "sales_tax": 1.1,
        "driver_pay": 8.0,
        **dict.fromkeys(("tolls", "congestion_surcharge", "airport_fee", "tips"), 0.0),
        **{name: "N" for name in RECORD_TYPES if name.endswith("_flag")},
        "received_at": pickup + timedelta(hours=2),
    }
    return record | overrides


def random_trips(count: int, first_key: int = 1, seed: int = 0) -> list[dict]:
    """Generate valid records with skewed, correlated measures, spread over four months."""
    rng = random.Random(seed)
    records = []
    for key in range(first_key, first_key + count):
        miles = round(rng.lognormvariate(1, 0.8), 2)
        fare = max(7.0, round(3 + 3 * miles + rng.gauss(0, 2), 2))
        records.append(
            make_trip(
                key,
                minutes=round(120 + 200 * miles * rng.uniform(0.6, 1.4)) / 60,
                pickup=datetime(2023, 1, 1)
                + timedelta(seconds=rng.randrange(120 * 86_400)),
                hvfhs_license_num=rng.choice(["HV0003", "HV0003", "HV0005"]),
                pulocationid=rng.randint(1, 6),
                dolocationid=rng.randint(1, 6),
                trip_miles=miles,
                base_passenger_fare=fare,
                sales_tax=round(0.08 * fare, 2),
                driver_pay=round(0.7 * fare, 2),
                tolls=rng.choice([0.0] * 9 + [6.5]),
                tips=rng.choice([0.0] * 4 + [round(fare / 5, 2)]),
                congestion_surcharge=rng.choice([0.0, 0.0, 2.6]),
                airport_fee=2.4 if miles > 7 and rng.random() < 0.6 else 0.0,
                wav_match_flag=rng.choice("NNNNY"),
            )
        )
    return records


def edge_case_trips() -> list[dict]:
    """Build a few hundred records covering missing and invalid values, timestamp edge cases and duplicates."""
    overrides = [{name: None} for name in RECORD_TYPES]
    overrides += [
        {name: math.nan} for name, dtype in RECORD_TYPES.items() if dtype == "double"
    ]
    for name in ("base_passenger_fare", "driver_pay", "trip_miles", "tips", "tolls"):
        overrides += [{name: -1.0}, {name: 0.0}, {name: -0.0}, {name: 5_000.0}]
    overrides += [
        {"minutes": minutes}
        for minutes in (-60, 0, 0.5, 1 - 1 / 6e7, 1, 1.000001, 9_000)
    ]
    overrides += [
        {"tips": -1.0, "base_passenger_fare": None},
        {"tolls": -1.0, "driver_pay": -1.0},
    ]
    overrides += [{"bcf": None, "wav_match_flag": None}]
    # Synthetic malformed codes.
    for code in (
        "",
        " ",
        "hv0003",
        "HV0003 ",
        "y",
        "Ｙ",
        "é",
        "é",
        "\U0001f695",
        "x" * 5_000,
    ):
        overrides += [
            {
                "hvfhs_license_num": code,
                "dispatching_base_num": code,
                "shared_match_flag": code,
            }
        ]
    # Pickups around and during the session time zone's DST transitions, at day boundaries and on extreme dates.
    for timestamp in (
        "2023-03-12 01:55",
        "2023-03-12 02:30",
        "2023-11-05 01:55",
        "2023-07-02 20:59:59",
    ):
        overrides += [{"pickup": datetime.fromisoformat(timestamp)}]
    for timestamp in (
        "2023-12-31 23:59:59.999999",
        "1901-01-01 00:00",
        "2236-02-07 06:28",
    ):
        overrides += [{"pickup": datetime.fromisoformat(timestamp)}]
    # Duplicates: a heavily repeated trip; pairs whose first record is invalid or has a null or NaN; null vs. NaN keys.
    overrides += [{"pickup": NOON, "tips": float(i % 3)} for i in range(150)]
    for day, bad_values in enumerate(
        [{"tips": -1.0}, {"tips": None}, {"bcf": math.nan}], 2
    ):
        overrides += [
            {"pickup": NOON.replace(day=day), **bad_values},
            {"pickup": NOON.replace(day=day)},
        ]
    overrides += [
        {"pickup": NOON, "trip_miles": missing_value}
        for missing_value in (None, math.nan)
    ]
    overrides += [{"pickup": NOON, "base_passenger_fare": zero} for zero in (-0.0, 0.0)]
    return random_trips(220) + [
        make_trip(1_000 + 3 * i, **override) for i, override in enumerate(overrides)
    ]


def edge_case_feed() -> list[dict]:
    """Build a shuffled feed of new records, existing trips with new keys, exact duplicates and late arrivals."""
    rekeyed_trips = [
        record | {"trip_key": 9_000 - record["trip_key"]}
        for record in edge_case_trips()[200:]
    ]
    delays = (
        timedelta(hours=24),
        timedelta(hours=24, microseconds=1),
        timedelta(days=400),
    )
    late_trips = [
        make_trip(key, pickup=NOON, received_at=NOON + delay)
        for key, delay in enumerate(delays, 500)
    ]
    records = random_trips(120, seed=1) + rekeyed_trips + late_trips
    records += records[::7] + [records[0]] * 100
    random.Random(2).shuffle(records)
    return records


def arrow_table(records: list[dict], types: dict[str, str] = RAW_TYPES) -> pa.Table:
    return pa.Table.from_pylist(
        records, pa.schema({name: ARROW_TYPES[dtype] for name, dtype in types.items()})
    )


def make_raw_df(spark, records: list[dict]):
    return spark.createDataFrame(arrow_table(records), to_ddl(RAW_TYPES))


def write_records(
    path: Path, records: list[dict], types: dict[str, str] = RAW_TYPES
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(records, types), path)
    return str(path)


def write_tables(data_dir: Path, trips: list[dict], feed: list[dict]) -> str:
    """Write the given trips and feed, plus all supporting tables, to ``data_dir``."""
    write_records(data_dir / "trips.parquet", trips)
    write_records(data_dir / "trip_feed.parquet", feed, FEED_TYPES)
    missing_columns = ("bcf", "airport_fee", "request_datetime", "wav_request_flag")
    legacy_types = {
        name: dtype
        for name, dtype in reversed(RAW_TYPES.items())
        if name not in missing_columns
    }
    write_records(
        data_dir / "old_trips.parquet",
        trips[::2],
        legacy_types | {"trip_time": "int", "remark": "string"},
    )

    scaler = [dict(zip(SCALER_TYPES, row, strict=True)) for row in SAVED_SCALER]
    write_records(data_dir / "saved_scaler.parquet", scaler, SCALER_TYPES)
    centres = [
        {"k": k, "cluster_no": cluster_no, **dict(zip(FEATURES, centre, strict=True))}
        for k in range(2, 11)
        for cluster_no, centre in enumerate(_saved_centres(k))
    ]
    centre_types = {
        **dict.fromkeys(reversed(FEATURES), "double"),
        "k": "int",
        "cluster_no": "int",
    }
    write_records(data_dir / "saved_centres.parquet", centres[::-1], centre_types)

    zones = {
        "locationid": [1, 2, 3, 4, 5],
        "borough": ["North", "North", "north", None, "South"],
        "zone_name": ["Quay", "Quay", None, "Nowhere", "Åsen"],
        "service_zone": ["Congestion", "Outer", "airport", None, "Airport"],
    }
    pq.write_table(pa.table(zones), data_dir / "city_zones.parquet")
    return str(data_dir)


def write_edge_case_tables(data_dir: Path) -> str:
    return write_tables(data_dir, edge_case_trips()[::-1], edge_case_feed())


def make_points_df(spark, points: np.ndarray, features=FEATURES):
    """Build a DataFrame with one row per point, keyed by row index."""
    columns = {
        "trip_key": np.arange(len(points)),
        **dict(zip(features, points.T, strict=True)),
    }
    return spark.createDataFrame(pa.table(columns))


def make_blobs(
    count: int, n_clusters: int = 4, dimensions: int = 7, seed: int = 0
) -> np.ndarray:
    """Generate overlapping Gaussian clusters of unequal size and variance."""
    rng = np.random.default_rng(seed)
    labels = rng.choice(
        n_clusters, count, p=np.arange(1, n_clusters + 1) / math.comb(n_clusters + 1, 2)
    )
    stddevs = rng.uniform(0.3, 1.0, (n_clusters, dimensions))
    return rng.normal(0, 1.5, (n_clusters, dimensions))[labels] + rng.normal(
        0, stddevs[labels]
    )


def _saved_centres(k: int) -> np.ndarray:
    """Generate centres along the diagonal. For k >= 7, one is far from every trip and two are identical."""
    rng = np.random.default_rng(k)
    offsets = rng.permutation(np.linspace(-1.2, 1.8, k))[:, None]
    centres = np.hstack(
        [offsets + rng.normal(0, 0.1, (k, 3)), rng.uniform(0, 0.6, (k, 4))]
    )
    if k >= 7:
        centres[2] = 40.0
        centres[5] = centres[1]
    return centres
