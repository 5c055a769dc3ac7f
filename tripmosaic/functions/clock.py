"""Wall-clock arithmetic on ``TIMESTAMP_NTZ`` values.

``timestampdiff``, ``date_trunc`` and ``date_format`` are deliberately avoided: they convert through the
session time zone, which shifts timestamps that fall within a daylight saving transition.
"""

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def minutes_between(start: str, end: str) -> str:
    """Return the fractional minutes from ``start`` to ``end``, with microsecond precision."""
    return f"CAST(CAST({end} - {start} AS DECIMAL(18, 6)) AS DOUBLE) / 60"


def hour_start(timestamp: str) -> str:
    """Truncate a timestamp to the hour."""
    midnight = f"CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ)"
    return f"{midnight} + make_dt_interval(0, hour({timestamp}))"


def month_start(timestamp: str) -> str:
    """Return the first day of the timestamp's month as a date."""
    return f"trunc(CAST({timestamp} AS DATE), 'month')"


TRIP_DURATION = minutes_between("pickup_datetime", "dropoff_datetime")
PICKUP_MONTH = month_start("pickup_datetime")

# Partition column expressions for ledger tables partitioned by day.
PICKUP_DAY = "string(date(pickup_datetime)) AS day"
RECEIVED_DAY = "string(date(received_at)) AS day"
