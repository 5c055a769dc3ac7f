"""DuckDB reference SQL for the queries in ``exploration``."""

from tripmosaic.queries.dataset_sql import (
    AMOUNT_COLUMNS,
    CLEANED_COLUMNS,
    WITH_RECORDS,
    boxes,
    format_each,
    histogram,
    long,
    records,
    skew,
)

_UNPIVOTED_MEASURES = long(
    "records", f"{AMOUNT_COLUMNS}, trip_duration_min", keep="trip_key"
)
_CATEGORICAL_COLUMNS = (
    "hvfhs_license_num, dispatching_base_num, shared_request_flag, shared_match_flag,"
    " access_a_ride_flag, wav_request_flag, wav_match_flag"
)
_RAW_COLUMNS = (
    f"{_CATEGORICAL_COLUMNS}, {AMOUNT_COLUMNS}, originating_base_num, request_datetime, on_scene_datetime,"
    " pickup_datetime, dropoff_datetime, pulocationid, dolocationid, trip_time"
)
_ALL_FILES = format_each(
    "trips, trip_feed, old_trips",
    "SELECT '{c}' AS source_table, * FROM {c}",
    " UNION ALL BY NAME ",
)
_NULL_COUNTS_TEMPLATE = "SELECT source_table, '{c}' AS column_name, count(*) - count({c}) AS gaps FROM files GROUP BY 1"

LOAD_TRIP_FILES = f"""
SELECT source_table, trip_key, {CLEANED_COLUMNS} FROM ({records(f"({_ALL_FILES})")})
WHERE source_table != 'trip_feed'"""

REQUIRED_COLUMNS_CHECK = f"""
WITH files AS ({records(f"({_ALL_FILES})")})
SELECT source_table, column_name, data_type IS NOT NULL AS is_present,
    if(is_present, gaps, NULL) AS missing,
    CASE
        WHEN column_name IN ('pickup_datetime', 'dropoff_datetime', 'trip_miles',
            'base_passenger_fare', 'driver_pay', 'tips', 'tolls') THEN 'cleaning'
        WHEN column_name IN ('congestion_surcharge', 'airport_fee', 'hvfhs_license_num',
            'shared_match_flag', 'wav_match_flag') THEN 'features' END AS needed_by,
    CASE WHEN is_present THEN 'ok' WHEN needed_by IS NULL THEN 'tolerated' ELSE 'blocks' END AS verdict
FROM ({format_each(_RAW_COLUMNS, _NULL_COUNTS_TEMPLATE, " UNION ALL ")})
LEFT JOIN (SELECT table_name AS source_table, column_name, data_type FROM information_schema.columns)
    USING (source_table, column_name)"""

NUMERIC_SUMMARY = f"""{WITH_RECORDS}
SELECT measure, count(v) AS n, min(v) AS min_value, quantile_cont(v, 0.5) AS median,
    quantile_cont(v, 0.99) AS p99, max(v) AS max_value,
    100 * count_if(v < 0) / count(v) AS negative_pct, 100 * count_if(v = 0) / count(v) AS zero_pct
FROM {_UNPIVOTED_MEASURES} GROUP BY measure"""

SKEWNESS_REPORT = f"""{WITH_RECORDS}
SELECT *, CASE WHEN abs(skewness) > 2 THEN 'HIGH' WHEN abs(skewness) > 1 THEN 'MODERATE' ELSE 'OK' END
    AS skew_flag
FROM (
    SELECT measure, count(v) AS n, {skew("v")} AS skewness,
        CASE WHEN count(v) < 4 THEN NULL WHEN min(v) = max(v) THEN 0 ELSE kurtosis(v) END AS kurtosis
    FROM {_UNPIVOTED_MEASURES} GROUP BY measure)"""

CORRELATION_MATRIX = f"""{WITH_RECORDS}, measures AS {_UNPIVOTED_MEASURES}
SELECT a.measure AS measure_a, b.measure AS measure_b, count(a.v + b.v) AS n,
    if(isnan(corr(a.v, b.v)), NULL, corr(a.v, b.v)) AS r,
    (a.place < b.place AND abs(r) > 0.8) IS TRUE AS is_high
FROM measures a JOIN measures b USING (trip_key)
GROUP BY a.measure, b.measure, a.place, b.place"""

RAW_BOX_STATS = f"""{WITH_RECORDS}
SELECT *, 100 * outliers / nullif(n, 0) AS outlier_pct FROM {boxes(_UNPIVOTED_MEASURES, "measure")}"""

RAW_HISTOGRAMS = f"""{WITH_RECORDS},
kept AS (SELECT * FROM {_UNPIVOTED_MEASURES} QUALIFY v <= quantile_cont(v, 0.99) OVER (PARTITION BY measure))
SELECT * FROM {histogram("kept", "measure", 60)}"""

_VALUE_COUNTS_TEMPLATE = "SELECT '{c}' AS column_name, {c} AS value, count(*) AS trips FROM trips GROUP BY ALL"

CATEGORICAL_TOP10 = f"""
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY trips DESC, value NULLS LAST)::INT AS rank_no,
    value, trips
FROM ({format_each(_CATEGORICAL_COLUMNS, _VALUE_COUNTS_TEMPLATE, " UNION ALL ")}) QUALIFY rank_no <= 10"""

_UNUSED_COLUMNS = (
    "dispatching_base_num, originating_base_num, request_datetime, on_scene_datetime, pulocationid,"
    " dolocationid, shared_request_flag, access_a_ride_flag, wav_request_flag"
)
_DOMINANT_VALUE_TEMPLATE = """SELECT '{c}' AS column_name, 100 * sum(if(v IS NULL, n, 0)) / sum(n) AS missing_pct,
    count(v) AS distinct_values, first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value,
    100 * max(n) FILTER (v IS NOT NULL) / sum(n) AS top_value_pct
FROM (SELECT {c}::VARCHAR AS v, count(*) AS n FROM trips GROUP BY v)"""

UNUSED_COLUMN_EVIDENCE = format_each(
    _UNUSED_COLUMNS, _DOMINANT_VALUE_TEMPLATE, " UNION ALL "
)

REPORTED_TIME_CHECK = """
SELECT hvfhs_license_num, count(*) AS records, count(gap) AS comparable,
    count(*) FILTER (gap <= 60) AS agreeing, count(*) FILTER (gap BETWEEN 3540 AND 3660) AS off_by_an_hour,
    100 * agreeing / nullif(comparable, 0) AS agreeing_pct, max(gap) AS widest_gap_seconds
FROM (
    SELECT *, abs(date_diff('microsecond', pickup_datetime, dropoff_datetime) / 1e6 - trip_time) AS gap
    FROM trips)
GROUP BY hvfhs_license_num"""

DEMAND_BY_HOUR = """
SELECT hour_of_day, trips, if(place <= 5, place::INT, NULL) AS busiest_rank
FROM (
    SELECT hour(pickup_datetime)::INT AS hour_of_day, count(*) AS trips,
        row_number() OVER (ORDER BY count(*) DESC, hour_of_day) AS place
    FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY hour_of_day)"""

DEMAND_BY_WEEKDAY = """
SELECT d::INT AS day_of_week, dayname(DATE '2024-01-01' + d::INT) AS day_name,
    nullif((SELECT count(*) FROM trips WHERE isodow(pickup_datetime) = d + 1), 0) AS trips
FROM range(7) week(d)"""

EXPLORE_QUICK_REPORT = f"""{WITH_RECORDS}
SELECT 'null_rate' AS section, measure, '' AS other_measure,
    100 * count_if(v IS NULL) / count(*) AS value, NULL::VARCHAR AS flag
FROM {long("records", AMOUNT_COLUMNS)} GROUP BY measure
UNION ALL
SELECT 'skewness', measure, '', skewness, if(skew_flag = 'HIGH', 'HIGH', NULL) FROM ({SKEWNESS_REPORT})
UNION ALL
SELECT 'high_correlation', measure_a, measure_b, r, NULL FROM ({CORRELATION_MATRIX}) WHERE is_high"""

_COLUMN_OVERVIEW_SQL = (
    "SELECT '{c}' AS measure, count(*) - count({c}) AS missing,"
    " count(DISTINCT {c}) AS distinct_values FROM records"
)

EXPLORE_FULL_REPORT = f"""{WITH_RECORDS},
overview AS ({format_each(_RAW_COLUMNS, _COLUMN_OVERVIEW_SQL, " UNION ALL ")}),
summary AS ({NUMERIC_SUMMARY}),
shapes AS ({SKEWNESS_REPORT})
SELECT section, measure AS subject, '' AS item, v AS value FROM (
    {long("overview", "missing, distinct_values", "section", "measure")}
    UNION ALL {long("summary", "median, negative_pct, zero_pct, p99, max_value", "section", "measure")}
    UNION ALL {long("shapes", "skewness, kurtosis", "section", "measure")})
UNION ALL SELECT 'outliers', measure, '', outliers FROM ({RAW_BOX_STATS})
UNION ALL SELECT 'correlation', measure_a, measure_b, r FROM ({CORRELATION_MATRIX})
UNION ALL SELECT 'histogram', measure, bin_no::VARCHAR, trips FROM ({RAW_HISTOGRAMS})
UNION ALL SELECT 'category', column_name, rank_no::VARCHAR, trips FROM ({CATEGORICAL_TOP10})
UNION ALL SELECT 'hour', 'pickup_datetime', hour_of_day::VARCHAR, trips FROM ({DEMAND_BY_HOUR})
UNION ALL SELECT 'weekday', 'pickup_datetime', day_name, trips FROM ({DEMAND_BY_WEEKDAY})"""
