"""The trip record schema and the column groups used by the pipeline steps."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from tripmosaic.errors import MissingColumnsError

# The 24 columns of a raw record, in file order, with their declared types.
RECORD_TYPES = {
    "hvfhs_license_num": "string",
    "dispatching_base_num": "string",
    "originating_base_num": "string",
    "request_datetime": "timestamp_ntz",
    "on_scene_datetime": "timestamp_ntz",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "trip_miles": "double",
    "trip_time": "bigint",
    "base_passenger_fare": "double",
    "tolls": "double",
    "bcf": "double",
    "sales_tax": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "tips": "double",
    "driver_pay": "double",
    "shared_request_flag": "string",
    "shared_match_flag": "string",
    "access_a_ride_flag": "string",
    "wav_request_flag": "string",
    "wav_match_flag": "string",
}
RECORD_COLUMNS = tuple(RECORD_TYPES)
RAW_TYPES = {"trip_key": "bigint", **RECORD_TYPES}
FEED_TYPES = {**RAW_TYPES, "received_at": "timestamp_ntz"}

# Columns dropped during cleaning: mostly null, nearly constant, redundant, or raw zone IDs.
UNUSED_COLUMNS = (
    "dispatching_base_num",
    "originating_base_num",
    "request_datetime",
    "on_scene_datetime",
    "pulocationid",
    "dolocationid",
    "shared_request_flag",
    "access_a_ride_flag",
    "wav_request_flag",
)
USED_COLUMNS = tuple(name for name in RECORD_COLUMNS if name not in UNUSED_COLUMNS)
TRIP_COLUMNS = (*USED_COLUMNS, "trip_duration_min")
CLEANED_COLUMNS = ("trip_key", *TRIP_COLUMNS)
CLEANED_TYPES = {name: RAW_TYPES.get(name, "double") for name in CLEANED_COLUMNS}

# Deduplication key: records that match on these four columns describe the same trip.
DUPLICATE_KEY = (
    "pickup_datetime",
    "dropoff_datetime",
    "trip_miles",
    "base_passenger_fare",
)

# Raw columns required by the cleaning and feature engineering steps.
CLEANING_REQUIRED_COLUMNS = (*DUPLICATE_KEY, "driver_pay", "tips", "tolls")
FEATURE_REQUIRED_COLUMNS = (
    "congestion_surcharge",
    "airport_fee",
    "hvfhs_license_num",
    "shared_match_flag",
    "wav_match_flag",
)

# Numeric and categorical columns used in exploratory analysis.
RAW_MEASURES = (
    *(name for name, dtype in RECORD_TYPES.items() if dtype == "double"),
    "trip_duration_min",
)
CATEGORICAL_COLUMNS = (
    "hvfhs_license_num",
    "dispatching_base_num",
    *(name for name in RECORD_COLUMNS if name.endswith("_flag")),
)

# Right-skewed measures are capped. Zero-inflated ones are not, as a cap would erase their signal.
CAPPED_MEASURES = (
    "trip_miles",
    "base_passenger_fare",
    "driver_pay",
    "trip_duration_min",
)
MOSTLY_ZERO_MEASURES = ("tips", "tolls")

# The seven clustering features, in feature order, and the eight candidates that were not selected.
LOGGED_MEASURES = ("trip_miles", "base_passenger_fare", "trip_duration_min")
LOG_FEATURES = tuple(f"log_{measure}" for measure in LOGGED_MEASURES)
FLAG_FEATURES = ("is_airport_trip", "is_congestion_zone", "has_tip")
FEATURES = (*LOG_FEATURES, *FLAG_FEATURES, "hour_of_day")
EXTRA_FEATURES = (
    "has_tolls",
    "is_uber",
    "is_shared",
    "is_wav",
    "day_of_week",
    "is_weekend",
    "is_peak_morning",
    "is_peak_evening",
)
CANDIDATE_FEATURES = (*FEATURES, *EXTRA_FEATURES)
CANDIDATE_FLAGS = tuple(
    name for name in CANDIDATE_FEATURES if name.startswith(("is_", "has_"))
)

# Cleaned source columns for the seven features and for the remaining candidates.
FEATURE_SOURCES = (
    "pickup_datetime",
    *LOGGED_MEASURES,
    "airport_fee",
    "congestion_surcharge",
    "tips",
)
EXTRA_SOURCES = ("tolls", "hvfhs_license_num", "shared_match_flag", "wav_match_flag")

# The seven features in their original units, as reported in segment profiles.
PROFILE_METRICS = (*LOGGED_MEASURES, *FLAG_FEATURES, "hour_of_day")


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


def existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` that exist in ``df``, in the order given."""
    available = set(df.columns)
    return [name for name in columns if name in available]


def require_columns(df: DataFrame, columns: Iterable[str], needed_by: str) -> None:
    """Raise ``MissingColumnsError`` listing any of ``columns`` that are missing from ``df``."""
    available = set(df.columns)
    missing = [name for name in columns if name not in available]
    if missing:
        raise MissingColumnsError(missing, needed_by)
