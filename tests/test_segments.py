import pytest

from tripmosaic.functions.naming import LABEL_METRICS, segment_label
from tripmosaic.operators import segments
from tripmosaic.sources.small import create_small_df

MEANS_SCHEMA = ", ".join(f"{metric}_mean double" for metric in LABEL_METRICS)


@pytest.mark.parametrize(
    ("miles", "fare", "airport", "congestion", "label"),
    [
        # One typical profile for each segment.
        (4.4, 18.9, 0.04, 0.0, "Non-Zone Mid-Distance"),
        (1.7, 11.6, 0.0, 1.0, "Congestion Zone Short"),
        (17.5, 54.7, 0.41, 0.42, "Airport Fee Trips (Long-Haul)"),
        (1.0, 8.2, 0.0, 0.18, "Minimum Fare Micro-Trip"),
        (3.8, 20.3, 0.0, 1.0, "Congestion Zone Mid"),
        (2.1, 11.6, 0.01, 0.0, "Non-Zone Short"),
        (8.5, 30.7, 0.12, 0.52, "Cross-Borough Long"),
        # Boundary cases: values exactly on the thresholds.
        (6.0, 10.0, 0.3, 0.05, "Unclassified"),
        (3.0, 9.0, 0.0, 0.99, "Congestion Zone Mid"),
        (3.0, 9.0, 0.0, 0.0, "Non-Zone Short"),
    ],
)
def test_default_label_rules(spark, miles, fare, airport, congestion, label):
    means_df = create_small_df(
        spark, [(miles, fare, airport, congestion)], MEANS_SCHEMA
    )
    assert means_df.selectExpr(segment_label()).first()[0] == label


def test_custom_label_rules(spark):
    means_df = create_small_df(spark, [(1.0, 5.0, 0.0, 0.0)], MEANS_SCHEMA)
    rules = {"A stone's throw": "trip_miles_mean < 2"}
    assert means_df.selectExpr(segment_label(rules)).first()[0] == "A stone's throw"


@pytest.mark.parametrize(("smallest", "verdict"), [(30, "WARNING"), (31, "OK")])
def test_size_balance(spark, smallest, verdict):
    sizes_df = create_small_df(spark, [(smallest,), (100,)], "trips bigint")
    assert {row[1:] for row in segments.with_size_balance(sizes_df).collect()} == {
        (smallest / 100, verdict)
    }


def test_radar_does_not_normalise_constant_metrics(spark):
    labelled_df = spark.range(30).selectExpr(
        "int(id < 7) AS cluster",
        "double(id) AS trip_miles",
        "0.1D AS base_passenger_fare",
        *(
            f"0 AS {name}"
            for name in ("trip_duration_min", "is_airport_trip", "is_congestion_zone")
        ),
        *(f"0 AS {name}" for name in ("has_tip", "hour_of_day")),
    )
    radar_rows = sorted(
        segments.radar(
            segments.summarise(segments.cluster_means(labelled_df))
        ).collect()
    )
    assert [row.value for row in radar_rows] == [
        1,
        0.1,
        0,
        0,
        0,
        0,
        1,
        0,
        0.1,
        0,
        0,
        0,
        0,
        0,
    ]
