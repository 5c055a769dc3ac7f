"""DuckDB reference SQL for the streaming jobs' output after processing the entire feed."""

from tripmosaic.queries.dataset_sql import (
    FAILED_VALUE_EXPR,
    CLEANED_COLUMNS,
    WITH_FEED,
    WITH_SCORED_FEED,
    deduplicate_sql,
    fit_scaler_sql,
)

STREAM_CLEAN_TRIPS = f"{WITH_FEED} SELECT trip_key, {CLEANED_COLUMNS} FROM ({deduplicate_sql('valid_feed')})"

STREAM_SCORE_TRIPS = f"""{WITH_SCORED_FEED}
SELECT trip_key, received_at, cluster, squared_distance FROM scored_feed"""

STREAM_HOURLY_DEMAND = """
SELECT date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS trips,
    count(*) FILTER (received_at > pickup_datetime + INTERVAL 24 HOURS) AS late_trips
FROM (SELECT DISTINCT trip_key, pickup_datetime, received_at FROM trip_feed)
WHERE pickup_datetime IS NOT NULL GROUP BY hour_start"""

STREAM_RULE_AUDIT = f"""{WITH_FEED}
SELECT received_at::DATE AS received_date, coalesce(failed_column, 'valid') AS outcome,
    count(*) AS records, count(failed_column) - count({FAILED_VALUE_EXPR}) AS missing,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY received_date) AS day_pct
FROM feed GROUP BY received_date, outcome"""

STREAM_SCALER_PARAMETERS = f"""{WITH_SCORED_FEED}
SELECT feature, coalesce(n, 0) AS n, fitted.shift_by, fitted.divide_by,
    (fitted.shift_by - saved.shift_by) / saved.divide_by AS drift
FROM saved_scaler saved LEFT JOIN ({fit_scaler_sql("scored_feed")}) fitted USING (feature)"""
