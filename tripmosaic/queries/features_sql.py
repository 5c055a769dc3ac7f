"""DuckDB reference SQL for the queries in ``features``."""

from tripmosaic.queries.dataset_sql import (
    CANDIDATE_COLUMNS,
    FEATURE_COLUMNS,
    LOG_INPUT_COLUMNS,
    SCALED_COLUMNS,
    SUMMARY_AGGREGATES,
    WITH_CLEANED,
    WITH_FEATURES,
    WITH_SCALED,
    apply_caps_sql,
    format_each,
    encode_features_sql,
    deduplicate_sql,
    histogram,
    long,
    records,
    scaled,
    skew,
)

_LOG_COLUMNS = format_each(LOG_INPUT_COLUMNS, "log_{c}")

BUILD_FEATURES = f"{WITH_FEATURES} SELECT trip_key, {FEATURE_COLUMNS} FROM features"

ENCODE_CANDIDATE_FEATURES = (
    f"{WITH_FEATURES} SELECT trip_key, {CANDIDATE_COLUMNS} FROM features"
)

SCALE_FEATURES = f"{WITH_SCALED} SELECT trip_key, {FEATURE_COLUMNS} FROM scaled"

APPLY_SAVED_SCALER = f"""{WITH_FEATURES}
SELECT trip_key, {FEATURE_COLUMNS} FROM ({scaled("features", "saved_scaler")})"""

DESCRIBE_FEATURES = f"""{WITH_FEATURES}
SELECT feature, place < 7 AS is_final, {SUMMARY_AGGREGATES},
    if(regexp_matches(feature, '^(is|has)_'), 100 * count_if(v = 1) / count(*), NULL) AS share_pct
FROM {long("features", CANDIDATE_COLUMNS, "feature")} GROUP BY feature, place"""

CANDIDATE_FEATURE_SCREENING = f"""{WITH_FEATURES},
cells AS {long("features", CANDIDATE_COLUMNS, "feature", "trip_key")},
pairs AS (
    SELECT a.feature, b.feature AS other, var_pop(a.v) AS variance,
        if(min(a.v) < max(a.v) AND min(b.v) < max(b.v), corr(a.v, b.v), NULL) AS r
    FROM cells a JOIN cells b USING (trip_key) GROUP BY ALL),
closest AS (
    SELECT feature, min(other) AS closest_feature, arg_min(r, other) AS closest_r
    FROM (
        SELECT * FROM pairs WHERE feature != other
        QUALIFY abs(r) >= max(abs(r)) OVER (PARTITION BY feature) - 1e-9)
    GROUP BY feature)
SELECT feature, variance, r AS r_with_miles, closest_feature, closest_r
FROM pairs LEFT JOIN closest USING (feature) WHERE other = 'log_trip_miles'"""

SKEW_BEFORE_AFTER_LOG = f"""{WITH_CLEANED}
SELECT measure, count(*) AS n, {skew("v")} AS skew_before, {skew("ln(1 + v)")} AS skew_after
FROM {long("cleaned", LOG_INPUT_COLUMNS)} GROUP BY measure"""

TRANSFORM_HISTOGRAMS = f"""{WITH_SCALED},
staged AS (
    SELECT measure, 'cleaned' AS stage, v FROM {long("cleaned", LOG_INPUT_COLUMNS)}
    UNION ALL SELECT measure[5:], 'log', v FROM {long("features", _LOG_COLUMNS)}
    UNION ALL SELECT measure[5:], 'scaled', v FROM {long("scaled", _LOG_COLUMNS)})
SELECT * FROM {histogram("staged", "measure, stage", 60)}"""

FEATURE_DISTRIBUTIONS = f"""{WITH_SCALED},
staged AS (
    SELECT *, count(DISTINCT v) OVER (PARTITION BY stage, feature) <= 10 AS few FROM (
        SELECT 'features' AS stage, * FROM {long("features", FEATURE_COLUMNS, "feature")}
        UNION ALL SELECT 'scaled', * FROM {long("scaled", FEATURE_COLUMNS, "feature")}))
SELECT stage, feature, (row_number() OVER (PARTITION BY stage, feature ORDER BY v) - 1)::INT AS bin_no,
    'bar' AS kind, v AS bin_low, v AS bin_high, count(*) AS trips
FROM staged WHERE few GROUP BY stage, feature, v
UNION ALL BY NAME
SELECT *, 'histogram' AS kind FROM {histogram("staged WHERE NOT few", "stage, feature", 50)}"""

SCALING_CHECK = f"""{WITH_SCALED}
SELECT feature, scaler_kind, shift_by, divide_by, round(avg(v), 4) + 0 AS mean_after,
    round(stddev_samp(v), 4) AS std_after, count(*) FILTER (v IS NULL OR isnan(v)) AS nulls_after
FROM scaler JOIN {long("scaled", SCALED_COLUMNS, "feature")} USING (feature) GROUP BY ALL"""

FEATURE_DRIFT = f"""{WITH_FEATURES},
feed AS ({records("trip_feed")}),
feed_survivors AS ({deduplicate_sql("feed WHERE failed_column IS NULL")}),
sides AS (
    SELECT false AS is_new, {FEATURE_COLUMNS} FROM features
    UNION ALL SELECT true, {FEATURE_COLUMNS} FROM ({encode_features_sql(f"({apply_caps_sql('feed_survivors')})")})),
gaps AS (
    SELECT *, abs(
        count_if(is_new) OVER up_to / nullif(count_if(is_new) OVER whole, 0)
        - count_if(NOT is_new) OVER up_to / nullif(count_if(NOT is_new) OVER whole, 0)) AS gap
    FROM {long("sides", FEATURE_COLUMNS, "feature", "is_new")}
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY v))
SELECT feature, count(*) FILTER (NOT is_new) AS base_n, count(*) FILTER (is_new) AS new_n,
    avg(v) FILTER (NOT is_new) AS base_mean, avg(v) FILTER (is_new) AS new_mean,
    (new_mean - base_mean) / nullif(stddev_pop(v) FILTER (NOT is_new), 0) AS shift_in_std,
    max(gap) AS max_gap
FROM gaps GROUP BY feature"""
