"""DuckDB reference SQL for the ``runs`` queries that do not fit a clustering model."""

from tripmosaic.queries.dataset_sql import (
    FEATURE_COLUMNS,
    DEDUP_KEY_COLUMNS,
    WITH_SCALED,
    format_each,
)

_TRIP_CHECKS = f"""count(*) AS checked_rows,
    count(*) FILTER ((base_passenger_fare >= 0) IS NOT TRUE) AS base_passenger_fare,
    count(*) FILTER ((driver_pay >= 0) IS NOT TRUE) AS driver_pay,
    count(*) FILTER ((trip_miles > 0) IS NOT TRUE) AS trip_miles,
    count(*) FILTER ((trip_duration_min >= 1) IS NOT TRUE) AS trip_duration_min,
    count(*) FILTER ((tips >= 0) IS NOT TRUE) AS tips,
    count(*) FILTER ((tolls >= 0) IS NOT TRUE) AS tolls,
    count(*) - count(DISTINCT row({DEDUP_KEY_COLUMNS})) AS duplicates"""

_FEATURE_CHECKS = f"""count(*) AS checked_rows,
    count(*) FILTER ({format_each(FEATURE_COLUMNS, "{c} IS NULL OR isnan({c})", " OR ")}) AS "nulls",
    count(*) FILTER (
        is_airport_trip NOT IN (0, 1) OR is_congestion_zone NOT IN (0, 1) OR has_tip NOT IN (0, 1))
        AS flags,
    count(*) FILTER (hour_of_day < 0 OR hour_of_day > last_hour) AS hour_range"""

STAGE_CHECKS = f"""{WITH_SCALED},
counted AS (
    SELECT 'raw' AS stage, {_TRIP_CHECKS} FROM records
    UNION ALL BY NAME SELECT 'cleaned' AS stage, {_TRIP_CHECKS} FROM cleaned
    UNION ALL BY NAME
    SELECT 'features' AS stage, {_FEATURE_CHECKS} FROM (SELECT *, 23 AS last_hour FROM features)
    UNION ALL BY NAME
    SELECT 'scaled' AS stage, {_FEATURE_CHECKS} FROM (SELECT *, 1 AS last_hour FROM scaled))
SELECT stage, check_name, checked_rows, violations, violations = 0 AS passed
FROM counted UNPIVOT (violations FOR check_name IN (COLUMNS(* EXCLUDE (stage, checked_rows))))"""

RESUME_SELECTED_STEPS = f"""{WITH_SCALED},
stored AS (
    SELECT 2 AS step_no, count(*) AS stored_rows, max(trip_miles) AS max_miles FROM cleaned
    UNION ALL SELECT 3, count(*), max(log_trip_miles) FROM features
    UNION ALL SELECT 4, count(*), max(log_trip_miles) FROM scaled),
calls(call_no, step_no, status) AS (
    VALUES (1, 3, 'missing_input'), (2, 2, 'done'), (3, 3, 'done'), (3, 4, 'done'),
        (3, 6, 'missing_input'), (4, 3, 'done'))
SELECT calls.*, stored_rows, max_miles
FROM calls LEFT JOIN stored ON calls.step_no = stored.step_no AND status = 'done'"""
