"""SQL expressions that derive the fifteen candidate features from a cleaned trip."""

from tripmosaic.columns import LOGGED_MEASURES


def flag(condition: str) -> str:
    """Encode a condition as 1 if true and 0 if false or null."""
    return f"IF({condition}, 1, 0)"


def is_positive(amount: str) -> str:
    """Flag amounts above zero. Spark orders NaN above every number, so NaN is replaced with null first."""
    return flag(f"nanvl({amount}, NULL) > 0")


# Feature definitions. HV0003 is the largest operator's licence; weeks start with Monday = 0.
ENCODINGS = {
    **{f"log_{measure}": f"log1p({measure})" for measure in LOGGED_MEASURES},
    "is_airport_trip": is_positive("airport_fee"),
    "is_congestion_zone": is_positive("congestion_surcharge"),
    "has_tip": is_positive("tips"),
    "hour_of_day": "hour(pickup_datetime)",
    "has_tolls": is_positive("tolls"),
    "is_uber": flag("hvfhs_license_num = 'HV0003'"),
    "is_shared": flag("shared_match_flag = 'Y'"),
    "is_wav": flag("wav_match_flag = 'Y'"),
    "day_of_week": "weekday(pickup_datetime)",
    "is_weekend": flag("weekday(pickup_datetime) >= 5"),
    "is_peak_morning": flag("hour(pickup_datetime) BETWEEN 7 AND 9"),
    "is_peak_evening": flag("hour(pickup_datetime) BETWEEN 17 AND 20"),
}

# Inverse transforms from the log features to miles, fare and minutes.
DECODINGS = {measure: f"expm1(log_{measure})" for measure in LOGGED_MEASURES}
