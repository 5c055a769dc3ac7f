"""Pickup counts by hour and weekday, in local wall-clock time.

To avoid scanning the records, pass precomputed value ``counts`` for ``TIME_SLOT_COLUMNS`` as rows of
(column_name, value, trips).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmosaic.functions.clock import DAY_NAMES
from tripmosaic.functions.encoding import ENCODINGS
from tripmosaic.sources.small import create_small_df

NUM_PEAK_HOURS = 5
TIME_SLOT_COLUMNS = ("hour_of_day", "day_of_week")


def with_time_slots(raw: DataFrame) -> DataFrame:
    """Add the pickup hour and weekday if the table has a ``pickup_datetime`` column."""
    if "pickup_datetime" not in raw.columns:
        return raw
    return raw.withColumns(
        {
            slot_column: F.expr(ENCODINGS[slot_column])
            for slot_column in TIME_SLOT_COLUMNS
        }
    )


def count_pickups_by_hour(
    raw: DataFrame, top_n: int = NUM_PEAK_HOURS, counts: DataFrame | None = None
) -> DataFrame:
    """Count pickups per hour of day and rank the ``top_n`` busiest hours, earliest first on ties."""
    rank = "row_number() OVER (ORDER BY trips DESC, hour_of_day)"
    return _count_pickups_by(raw, "hour_of_day", counts).selectExpr(
        "*", f"IF({rank} <= {top_n}, {rank}, NULL) AS busiest_rank"
    )


def count_pickups_by_weekday(
    raw: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Count pickups for each day from Monday to Sunday; days without pickups get a null count."""
    weekdays = create_small_df(
        raw.sparkSession, enumerate(DAY_NAMES), "day_of_week int, day_name string"
    )
    return weekdays.join(
        _count_pickups_by(raw, "day_of_week", counts), "day_of_week", "left"
    )


def _count_pickups_by(
    raw: DataFrame, slot_column: str, counts: DataFrame | None
) -> DataFrame:
    if counts is not None:
        slot_counts = counts.filter(
            f"column_name = '{slot_column}' AND value IS NOT NULL"
        )
        return slot_counts.selectExpr(
            f"try_cast(value AS int) AS {slot_column}", "trips"
        )
    pickups = raw.filter("pickup_datetime IS NOT NULL")
    grouped = pickups.groupBy(F.expr(f"{ENCODINGS[slot_column]} AS {slot_column}"))
    return grouped.agg(F.expr("count(*) AS trips"))
