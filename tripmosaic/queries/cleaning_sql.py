"""DuckDB reference SQL for the queries in ``cleaning``."""

from tripmosaic.queries.dataset_sql import (
    CAPPED_COLUMNS,
    FAILED_VALUE_EXPR,
    CLEANED_COLUMNS,
    SUMMARY_AGGREGATES,
    DEDUP_KEY_COLUMNS,
    WITH_CLEANED,
    WITH_LENIENT,
    apply_caps_sql,
    format_each,
    deduplicate_sql,
    histogram,
    long,
    records,
)

_CHARTED_COLUMNS = f"{CAPPED_COLUMNS}, tips, tolls, congestion_surcharge, airport_fee"
_MISSING_COLUMNS_EXPR = f"""list_sort(list_distinct([{format_each(CLEANED_COLUMNS, "if({c} IS NULL, '{c}', NULL)")}]))"""

CLEAN_STRICT = f"{WITH_CLEANED} SELECT trip_key, {CLEANED_COLUMNS} FROM cleaned"

CLEAN_LENIENT = f"{WITH_LENIENT} SELECT trip_key, {CLEANED_COLUMNS} FROM lenient"

MERGE_NEW_TRIPS = f"""{WITH_CLEANED},
feed AS ({records("trip_feed")}),
store AS (
    SELECT 'trips' AS source_table, * FROM survivors
    UNION ALL BY NAME
    SELECT 'trip_feed' AS source_table, *
    FROM ({deduplicate_sql("feed WHERE failed_column IS NULL")}) ANTI JOIN survivors USING ({DEDUP_KEY_COLUMNS}))
SELECT source_table, trip_key, pickup_datetime, dropoff_datetime, {CAPPED_COLUMNS} FROM ({apply_caps_sql("store")})"""

REJECTED_TRIPS = f"""{WITH_CLEANED}
SELECT trip_key, if(({FAILED_VALUE_EXPR}) IS NULL, 'missing', 'out_of_range') AS reason, failed_column,
    {FAILED_VALUE_EXPR} AS failed_value, NULL::BIGINT AS kept_trip_key
FROM records WHERE failed_column IS NOT NULL
UNION ALL
SELECT r.trip_key, 'duplicate', NULL, NULL, s.trip_key
FROM records r JOIN survivors s USING ({DEDUP_KEY_COLUMNS})
WHERE r.failed_column IS NULL AND r.trip_key != s.trip_key"""

CLEANING_RULE_AUDIT = f"""{WITH_LENIENT},
charged AS (
    SELECT CASE WHEN base_passenger_fare < 0 THEN 1 WHEN driver_pay < 0 THEN 2
        WHEN trip_miles <= 0 THEN 3 WHEN trip_duration_min <= 0 THEN 4
        WHEN trip_duration_min < 1 THEN 5 WHEN tips < 0 THEN 6 WHEN tolls < 0 THEN 7
        WHEN trip_key NOT IN (SELECT trip_key FROM lenient_survivors) THEN 8
        WHEN trip_key NOT IN (SELECT trip_key FROM lenient) THEN 9 ELSE 10 END AS fate
    FROM records),
rules AS (
    SELECT unnest(range(1, 10))::INT AS rule_no,
        unnest(['negative_fare', 'negative_driver_pay', 'no_distance', 'no_duration',
            'under_one_minute', 'negative_tips', 'negative_tolls', 'duplicate', 'remaining_null'])
            AS rule_name)
SELECT *, 100 * removed / nullif((SELECT count(*) FROM trips), 0) AS pct_of_input,
    100 * removed / nullif(remaining, 0) AS pct_of_remaining
FROM (
    SELECT *, (SELECT count(*) FROM charged WHERE fate = rule_no) AS removed,
        (SELECT count(*) FROM charged WHERE fate > rule_no) AS remaining
    FROM rules)"""

DUPLICATE_GROUPS = f"""{WITH_LENIENT}
SELECT min(trip_key) AS kept_trip_key, {DEDUP_KEY_COLUMNS}, count(*) AS records,
    count(DISTINCT row({CLEANED_COLUMNS})) AS versions
FROM plausible GROUP BY ALL HAVING count(*) > 1"""

CAP_AUDIT = f"""{WITH_LENIENT},
both_policies AS (
    SELECT 'strict' AS policy, * FROM survivors UNION ALL SELECT 'lenient', * FROM lenient_survivors)
SELECT policy, measure, count(*) AS total_rows, cap, max(v) AS max_before,
    count(*) FILTER (v > cap) AS capped_rows, 100 * capped_rows / total_rows AS capped_pct
FROM (
    SELECT *, quantile_cont(v, 0.995) OVER (PARTITION BY policy, measure) AS cap
    FROM {long("both_policies", CAPPED_COLUMNS, keep="policy")})
GROUP BY policy, measure, cap"""

CAP_METHOD_COMPARISON = f"""{WITH_CLEANED},
measures AS {long("survivors", f"{CAPPED_COLUMNS}, tips, tolls")},
caps AS (
    SELECT measure, 'percentile' AS method, quantile_cont(v, 0.995) AS cap FROM measures GROUP BY 1
    UNION ALL
    SELECT measure, 'quartile_fence', 4 * quantile_cont(v, 0.75) - 3 * quantile_cont(v, 0.25)
    FROM measures GROUP BY 1)
SELECT measure, method, cap, count(*) FILTER (v > cap + 1e-9) AS capped_rows,
    100 * capped_rows / count(*) AS capped_pct,
    100 * (1 - sum(least(v, cap)) / nullif(sum(v), 0)) AS amount_lost_pct
FROM measures JOIN caps USING (measure) GROUP BY measure, method, cap"""

MINIMUM_FARE_SPIKES = f"""{WITH_CLEANED}
SELECT hvfhs_license_num,
    row_number() OVER (PARTITION BY hvfhs_license_num ORDER BY count(*) DESC, base_passenger_fare)::INT
        AS rank_no,
    base_passenger_fare, count(*) AS trips,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY hvfhs_license_num) AS share_pct
FROM survivors GROUP BY hvfhs_license_num, base_passenger_fare QUALIFY rank_no <= 3"""

NONZERO_AUDIT = f"""{WITH_LENIENT}
SELECT measure, count(*) AS total_rows, count(*) FILTER (v > 0) AS positive_rows,
    100 * positive_rows / total_rows AS positive_pct, max(v) AS max_value
FROM {long("lenient_survivors", "tips, tolls")} GROUP BY measure"""

REMAINING_NULLS = f"""{WITH_LENIENT}
SELECT column_name, count(*) AS missing, count(*) FILTER (len(gaps) = 1) AS only_missing
FROM (SELECT gaps, unnest(gaps) AS column_name FROM (SELECT {_MISSING_COLUMNS_EXPR} AS gaps FROM lenient_survivors))
GROUP BY column_name"""

DESCRIBE_CLEANED = f"""{WITH_LENIENT}
SELECT column_name, {SUMMARY_AGGREGATES}
FROM {long("lenient", f"{_CHARTED_COLUMNS}, trip_time, bcf, sales_tax", "column_name")} GROUP BY column_name"""

CLEANED_HISTOGRAMS = f"""{WITH_LENIENT}, measures AS {long("lenient", _CHARTED_COLUMNS)}
SELECT * FROM {histogram("measures", "measure", 60)}
JOIN (SELECT measure, quantile_cont(v, 0.5) AS median FROM measures GROUP BY 1) USING (measure)"""

CLEANING_POLICY_DIFF = f"""{WITH_LENIENT},
lost AS (SELECT *, {_MISSING_COLUMNS_EXPR} AS missing_columns FROM survivors ANTI JOIN lenient USING (trip_key))
SELECT lost.trip_key, if(kept.trip_key = lost.trip_key, 'incomplete', 'displaced') AS reason,
    nullif(kept.trip_key, lost.trip_key) AS displaced_by, missing_columns
FROM lost JOIN lenient_survivors kept USING ({DEDUP_KEY_COLUMNS})"""

QUALITY_BY_OPERATOR_MONTH = f"""{WITH_CLEANED}
SELECT hvfhs_license_num, date_trunc('month', pickup_datetime)::DATE AS pickup_month,
    count(*) AS records, count(failed_column) AS invalid,
    count(*) FILTER (failed_column IS NULL AND NOT survives) AS duplicates,
    count(*) FILTER (survives) AS kept,
    count(*) - count(on_scene_datetime) AS no_on_scene,
    count(*) - count(originating_base_num) AS no_originating_base,
    100 * count(*) FILTER (NOT survives) / count(*) AS removed_pct
FROM (SELECT *, trip_key IN (SELECT trip_key FROM survivors) AS survives FROM records)
GROUP BY 1, 2"""
