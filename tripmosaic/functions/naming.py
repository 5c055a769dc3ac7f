"""Rule-based segment labels derived from each cluster's mean trip metrics."""

from collections.abc import Mapping

from tripmosaic.functions.expressions import first_match

UNCLASSIFIED = "Unclassified"

# Metrics whose means are referenced by the label rules.
LABEL_METRICS = (
    "trip_miles",
    "base_passenger_fare",
    "is_airport_trip",
    "is_congestion_zone",
)

# Segment labels and their conditions, most distinctive first. The first matching rule is used.
LABEL_RULES = {
    "Airport Fee Trips (Long-Haul)": "is_airport_trip_mean > 0.3",
    "Cross-Borough Long": "trip_miles_mean > 6",
    "Congestion Zone Short": "is_congestion_zone_mean >= 0.99 AND trip_miles_mean < 3",
    "Congestion Zone Mid": "is_congestion_zone_mean >= 0.99",
    "Non-Zone Mid-Distance": "is_congestion_zone_mean < 0.05 AND trip_miles_mean > 3",
    "Non-Zone Short": "is_congestion_zone_mean < 0.05",
    "Minimum Fare Micro-Trip": "base_passenger_fare_mean < 10",
}


def segment_label(rules: Mapping[str, str] = LABEL_RULES) -> str:
    """Return the first label whose condition on the ``*_mean`` columns is true, or 'Unclassified'."""
    cases = [
        (condition, "'" + label.replace("\\", "\\\\").replace("'", "\\'") + "'")
        for label, condition in rules.items()
    ]
    return first_match(cases, otherwise=f"'{UNCLASSIFIED}'")
