"""DuckDB SQL for the intermediate tables in ``dataset``, shared by the other ``*_sql`` modules.

These statements are a deliberately simple reference implementation of each result. They share no
code with the Spark operators, and the tests compare the two.
"""

AMOUNT_COLUMNS = (
    "trip_miles, base_passenger_fare, tolls, bcf, sales_tax, congestion_surcharge, airport_fee,"
    " tips, driver_pay"
)
DEDUP_KEY_COLUMNS = "pickup_datetime, dropoff_datetime, trip_miles, base_passenger_fare"
CAPPED_COLUMNS = "trip_miles, base_passenger_fare, driver_pay, trip_duration_min"
LOG_INPUT_COLUMNS = "trip_miles, base_passenger_fare, trip_duration_min"
NON_LOG_FEATURE_COLUMNS = "is_airport_trip, is_congestion_zone, has_tip, hour_of_day"
FEATURE_COLUMNS = f"log_trip_miles, log_base_passenger_fare, log_trip_duration_min, {NON_LOG_FEATURE_COLUMNS}"
SCALED_COLUMNS = (
    "log_trip_miles, log_base_passenger_fare, log_trip_duration_min, hour_of_day"
)
METRIC_COLUMNS = f"{LOG_INPUT_COLUMNS}, {NON_LOG_FEATURE_COLUMNS}"
CANDIDATE_COLUMNS = (
    f"{FEATURE_COLUMNS}, has_tolls, is_uber, is_shared, is_wav, day_of_week, is_weekend, is_peak_morning,"
    " is_peak_evening"
)
CLEANED_COLUMNS = (
    "hvfhs_license_num, pickup_datetime, dropoff_datetime, trip_miles, trip_time,"
    " base_passenger_fare, tolls, bcf, sales_tax, congestion_surcharge, airport_fee, tips,"
    " driver_pay, shared_match_flag, wav_match_flag, trip_duration_min"
)


def format_each(names: str, template: str, separator: str = ", ") -> str:
    """Format ``template`` for each comma-separated name ({c}) and its index ({i}), and join the results."""
    return separator.join(
        template.format(c=name, i=index) for index, name in enumerate(names.split(", "))
    )


def long(table: str, columns: str, name_column: str = "measure", keep: str = "") -> str:
    """Build SQL that unpivots ``columns`` into (``keep``, ``name_column``, place, v) rows, including nulls."""
    id_prefix = f"{keep}, " if keep else ""
    select_template = f"SELECT {id_prefix}'{{c}}' AS {name_column}, {{i}} AS place, {{c}}::DOUBLE AS v FROM {table}"
    return "(" + format_each(columns, select_template, " UNION ALL ") + ")"


def histogram(source: str, keys: str, bins: int) -> str:
    """Build SQL for an equal-width histogram of ``v`` grouped by ``keys``, including empty bins."""
    return f"""(
    WITH points AS (SELECT {keys}, v FROM {source}),
    axes AS (
        SELECT {keys}, lo, (hi - lo) / {bins} AS w FROM (
            SELECT {keys}, min(v) - if(min(v) = max(v), 0.5, 0) AS lo,
                max(v) + if(min(v) = max(v), 0.5, 0) AS hi
            FROM points GROUP BY ALL)),
    filled AS (
        SELECT {keys}, least(floor((v - lo) / w + 1e-9), {bins - 1})::INT AS bin_no, count(*) AS n
        FROM points JOIN axes USING ({keys}) GROUP BY ALL)
    SELECT {keys}, bin_no, lo + bin_no * w AS bin_low, lo + (bin_no + 1) * w AS bin_high,
        coalesce(n, 0) AS trips
    FROM (SELECT *, unnest(range({bins}))::INT AS bin_no FROM axes)
    LEFT JOIN filled USING ({keys}, bin_no))"""


def boxes(source: str, keys: str) -> str:
    """Build SQL for box-plot statistics of ``v`` grouped by ``keys``."""
    return f"""(
    WITH points AS (SELECT {keys}, v FROM {source}),
    quartiles AS (SELECT {keys}, {QUARTILE_AGGREGATES} FROM points GROUP BY ALL)
    SELECT {keys}, count(v) AS n, q1, median, q3,
        least(q1, min(v) FILTER (inside)) AS whisker_low,
        greatest(q3, max(v) FILTER (inside)) AS whisker_high,
        count(*) FILTER (NOT inside) AS outliers
    FROM (
        SELECT *, v >= q1 - 1.5 * (q3 - q1) - 1e-9 AND v <= q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
        FROM points JOIN quartiles USING ({keys}))
    GROUP BY {keys}, q1, median, q3)"""


def skew(expr: str) -> str:
    return (
        f"CASE WHEN count({expr}) < 3 THEN NULL WHEN min({expr}) = max({expr}) THEN 0"
        f" ELSE skewness({expr}) END"
    )


def records(table: str) -> str:
    """Build SQL that replaces NaN with null and adds each row's duration and first failed strict check."""
    return f"""
    SELECT *, CASE
        WHEN (base_passenger_fare >= 0) IS NOT TRUE THEN 'base_passenger_fare'
        WHEN (driver_pay >= 0) IS NOT TRUE THEN 'driver_pay'
        WHEN (trip_miles > 0) IS NOT TRUE THEN 'trip_miles'
        WHEN (trip_duration_min >= 1) IS NOT TRUE THEN 'trip_duration_min'
        WHEN (tips >= 0) IS NOT TRUE THEN 'tips'
        WHEN (tolls >= 0) IS NOT TRUE THEN 'tolls' END AS failed_column
    FROM (
        SELECT * REPLACE ({format_each(AMOUNT_COLUMNS, "if(isnan({c}), NULL, {c}) AS {c}")}),
            date_diff('microsecond', pickup_datetime, dropoff_datetime) / 6e7 AS trip_duration_min
        FROM {table})"""


def deduplicate_sql(source: str) -> str:
    return f"SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY {DEDUP_KEY_COLUMNS} ORDER BY trip_key) = 1"


def apply_caps_sql(table: str) -> str:
    cap_template = f"if({{c}} IS NULL, NULL, least({{c}}, (SELECT quantile_cont({{c}}, 0.995) FROM {table})))"
    return f"SELECT * REPLACE ({format_each(CAPPED_COLUMNS, cap_template + ' AS {c}')}) FROM {table}"


def encode_features_sql(table: str) -> str:
    return f"""
    SELECT *, {format_each(LOG_INPUT_COLUMNS, "ln(1 + {c}) AS log_{c}")},
        if(airport_fee > 0, 1, 0) AS is_airport_trip,
        if(congestion_surcharge > 0, 1, 0) AS is_congestion_zone,
        if(tips > 0, 1, 0) AS has_tip,
        hour(pickup_datetime)::INT AS hour_of_day,
        if(tolls > 0, 1, 0) AS has_tolls,
        if(hvfhs_license_num = 'HV0003', 1, 0) AS is_uber,
        if(shared_match_flag = 'Y', 1, 0) AS is_shared,
        if(wav_match_flag = 'Y', 1, 0) AS is_wav,
        (isodow(pickup_datetime) - 1)::INT AS day_of_week,
        if(isodow(pickup_datetime) >= 6, 1, 0) AS is_weekend,
        if(hour(pickup_datetime) IN (7, 8, 9), 1, 0) AS is_peak_morning,
        if(hour(pickup_datetime) IN (17, 18, 19, 20), 1, 0) AS is_peak_evening
    FROM {table}"""


def scaled(table: str, scaler_table: str) -> str:
    param_lookup = f"(SELECT {{0}} FROM {scaler_table} WHERE feature = '{{{{c}}}}')"
    scale_template = f"({{c}} - {param_lookup.format('shift_by')}) / {param_lookup.format('divide_by')} AS {{c}}"
    return (
        f"SELECT * REPLACE ({format_each(SCALED_COLUMNS, scale_template)}) FROM {table}"
    )


def fit_scaler_sql(table: str) -> str:
    return f"""
    SELECT feature, if(feature = 'hour_of_day', 'minmax', 'standard') AS scaler_kind, count(*) AS n,
        if(feature = 'hour_of_day', min(v), avg(v)) AS shift_by,
        CASE WHEN min(v) = max(v) THEN 1 WHEN feature = 'hour_of_day' THEN max(v) - min(v)
            ELSE stddev_pop(v) END AS divide_by
    FROM {long(table, SCALED_COLUMNS, "feature")} GROUP BY feature"""


def centre_distances_sql(points_table: str) -> str:
    """Build SQL for the squared Euclidean distance from each point to every saved centre."""
    return f"""
    SELECT trip_key, k, cluster_no AS cluster,
        {format_each(FEATURE_COLUMNS, "(p.{c} - c.{c}) * (p.{c} - c.{c})", " + ")} AS squared_distance
    FROM {points_table} p, saved_centres c"""


def nearest_centre_sql(points_table: str) -> str:
    """Build SQL that assigns each point to its nearest centre in every saved model."""
    return f"""{centre_distances_sql(points_table)}
    QUALIFY row_number() OVER (PARTITION BY trip_key, k ORDER BY squared_distance, cluster) = 1"""


def score_sql(table: str) -> str:
    """Build SQL that caps, encodes and assigns a cluster to valid rows, using the saved caps and model."""
    cap_lookup = "(SELECT raw_cap FROM saved_scaler WHERE feature = 'log_{c}')"
    return f"""
    WITH limited AS (
        SELECT * REPLACE ({format_each(LOG_INPUT_COLUMNS, "least({c}, " + cap_lookup + ") AS {c}")}),
            ({format_each(LOG_INPUT_COLUMNS, "{c} > " + cap_lookup, " OR ")}) IS TRUE AS was_capped
        FROM {table}),
    unscaled AS ({encode_features_sql("limited")}),
    placed AS ({scaled("unscaled", "saved_scaler")})
    SELECT * FROM unscaled JOIN ({nearest_centre_sql("placed")}) USING (trip_key) WHERE k = 7"""


QUARTILE_AGGREGATES = "quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3"
SUMMARY_AGGREGATES = (
    "count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,"
    f" {QUARTILE_AGGREGATES}, max(v) AS max_value"
)
FAILED_VALUE_EXPR = f"""CASE failed_column {format_each(CAPPED_COLUMNS + ", tips, tolls", "WHEN '{c}' THEN {c}", " ")} END"""
SEGMENT_LABEL_EXPR = """CASE
    WHEN is_airport_trip_mean > 0.3 THEN 'Airport Fee Trips (Long-Haul)'
    WHEN trip_miles_mean > 6 THEN 'Cross-Borough Long'
    WHEN is_congestion_zone_mean >= 0.99
        THEN if(trip_miles_mean < 3, 'Congestion Zone Short', 'Congestion Zone Mid')
    WHEN is_congestion_zone_mean < 0.05
        THEN if(trip_miles_mean > 3, 'Non-Zone Mid-Distance', 'Non-Zone Short')
    WHEN base_passenger_fare_mean < 10 THEN 'Minimum Fare Micro-Trip'
    ELSE 'Unclassified' END"""

WITH_RECORDS = f"WITH records AS ({records('trips')})"

WITH_CLEANED = f"""{WITH_RECORDS},
survivors AS ({deduplicate_sql("records WHERE failed_column IS NULL")}),
cleaned AS ({apply_caps_sql("survivors")})"""

WITH_LENIENT = f"""{WITH_CLEANED},
plausible AS (
    SELECT * FROM records
    WHERE (base_passenger_fare < 0 OR driver_pay < 0 OR trip_miles <= 0 OR trip_duration_min < 1
        OR tips < 0 OR tolls < 0) IS NOT TRUE),
lenient_survivors AS ({deduplicate_sql("plausible")}),
lenient AS (
    SELECT * FROM ({apply_caps_sql("lenient_survivors")}) WHERE {format_each(CLEANED_COLUMNS, "{c} IS NOT NULL", " AND ")})"""

WITH_FEATURES = f"{WITH_CLEANED},\nfeatures AS ({encode_features_sql('cleaned')})"

WITH_SCALED = f"""{WITH_FEATURES},
scaler AS ({fit_scaler_sql("features")}),
scaled AS ({scaled("features", "scaler")})"""

WITH_LABELLED = f"""{WITH_FEATURES},
saved_scaled AS ({scaled("features", "saved_scaler")}),
labelled_by_k AS (SELECT * FROM features JOIN ({nearest_centre_sql("saved_scaled")}) USING (trip_key)),
labelled AS (SELECT * FROM labelled_by_k WHERE k = 7),
segments_by_k AS (
    SELECT *, {SEGMENT_LABEL_EXPR} AS segment_label, 100 * trips / sum(trips) OVER (PARTITION BY k) AS share_pct
    FROM (
        SELECT k, cluster, count(*) AS trips, {format_each(METRIC_COLUMNS, "avg({c}) AS {c}_mean")}
        FROM labelled_by_k GROUP BY ALL)),
segments AS (SELECT * FROM segments_by_k WHERE k = 7)"""

WITH_FEED = f"""WITH feed AS ({records("trip_feed")}),
valid_feed AS (SELECT DISTINCT * FROM feed WHERE failed_column IS NULL)"""

WITH_SCORED_FEED = f"{WITH_FEED},\nscored_feed AS ({score_sql('valid_feed')})"
