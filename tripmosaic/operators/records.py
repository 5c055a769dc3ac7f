"""Normalise raw records before analysis: replace NaN with null and derive the trip duration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmosaic.functions.clock import TRIP_DURATION


def with_duration(raw: DataFrame) -> DataFrame:
    """Add ``trip_duration_min`` if both the pickup and dropoff timestamp columns exist."""
    if not {"pickup_datetime", "dropoff_datetime"} <= set(raw.columns):
        return raw
    return raw.withColumn("trip_duration_min", F.expr(TRIP_DURATION))


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns, so that null is the only missing-value marker."""
    return df.selectExpr(
        *(
            f"nanvl(`{name}`, NULL) AS `{name}`" if dtype == "double" else f"`{name}`"
            for name, dtype in df.dtypes
        )
    )


def normalise(raw: DataFrame) -> DataFrame:
    """Replace NaN with null and add the trip duration."""
    return with_duration(nan_as_null(raw))
