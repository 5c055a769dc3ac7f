"""DuckDB reference SQL for the ``segments`` queries."""

from tripmosaic.queries.dataset_sql import (
    FEATURE_COLUMNS,
    LOG_INPUT_COLUMNS,
    METRIC_COLUMNS,
    WITH_CLEANED,
    WITH_LABELLED,
    WITH_SCORED_FEED,
    boxes,
    centre_distances_sql,
    format_each,
    deduplicate_sql,
    long,
    score_sql,
)

_ZONE_JOINS = """LEFT JOIN city_zones pickup ON pickup.locationid = pulocationid
    LEFT JOIN city_zones dropoff ON dropoff.locationid = dolocationid"""

ASSIGN_CLUSTERS = (
    f"{WITH_LABELLED} SELECT trip_key, cluster, squared_distance FROM labelled"
)

LABELLED_TRIPS = (
    f"{WITH_LABELLED} SELECT trip_key, cluster, {METRIC_COLUMNS} FROM labelled"
)

SCORE_NEW_TRIPS = f"""{WITH_SCORED_FEED}
SELECT trip_key, pickup_datetime, cluster, squared_distance, was_capped
FROM scored_feed SEMI JOIN ({deduplicate_sql("valid_feed")}) USING (trip_key)"""

EVALUATE_SEGMENTS = f"""{WITH_LABELLED}
SELECT cluster, segment_label, trips, share_pct, {format_each(METRIC_COLUMNS, "{c}_mean")} FROM segments"""

CLUSTER_PROFILE = f"""{WITH_LABELLED}
SELECT cluster, count(*) AS trips,
    {format_each(METRIC_COLUMNS, "avg({c}) AS {c}_mean, quantile_cont({c}::DOUBLE, 0.5) AS {c}_median")}
FROM labelled GROUP BY cluster"""

CLUSTER_BOX_STATS = f"""{WITH_LABELLED}
SELECT * FROM {boxes(long("labelled", LOG_INPUT_COLUMNS, keep="cluster"), "cluster, measure")}"""

RADAR_PROFILE = f"""{WITH_LABELLED},
corners AS (
    SELECT cluster, point_no::INT AS point_no, segment_label,
        ['Miles', 'Fare', 'Airport', 'Congestion', 'Tip', 'Duration'][point_no % 6 + 1] AS metric,
        point_no % 6 * pi() / 3 AS angle,
        [trip_miles_mean, base_passenger_fare_mean, is_airport_trip_mean, is_congestion_zone_mean,
            has_tip_mean, trip_duration_min_mean][point_no % 6 + 1] AS m
    FROM (SELECT *, unnest(range(7)) AS point_no FROM segments))
SELECT * EXCLUDE (m),
    if(max(m) OVER w > min(m) OVER w, (m - min(m) OVER w) / (max(m) OVER w - min(m) OVER w), m) AS value
FROM corners WINDOW w AS (PARTITION BY metric)"""

CENTRES_ORIGINAL_UNITS = f"""{WITH_LABELLED},
unscaled AS (
    SELECT cluster_no AS cluster, place, coalesce(v * divide_by + shift_by, v) AS x,
        regexp_replace(feature, '^log_', '') AS metric
    FROM {long("saved_centres WHERE k = 7", FEATURE_COLUMNS, "feature", "cluster_no")}
    LEFT JOIN saved_scaler USING (feature)),
means AS (
    SELECT cluster, metric, avg(v) AS trips_mean
    FROM {long("labelled", METRIC_COLUMNS, "metric", "cluster")} GROUP BY ALL)
SELECT cluster, metric, if(place < 3, exp(x) - 1, x) AS centre_value, trips_mean
FROM unscaled LEFT JOIN means USING (cluster, metric)"""

SEGMENT_REVENUE = f"""{WITH_LABELLED},
totals AS (
    SELECT cluster, sum(r.base_passenger_fare) AS fare_total, sum(r.tips) AS tips_total,
        sum(r.driver_pay) AS driver_pay_total
    FROM labelled JOIN records r USING (trip_key) GROUP BY cluster)
SELECT cluster, segment_label, trips, fare_total, tips_total, driver_pay_total,
    share_pct AS trip_share_pct,
    100 * fare_total / nullif(sum(fare_total) OVER (), 0) AS fare_share_pct,
    fare_total / trips AS fare_per_trip,
    fare_per_trip / nullif(min(fare_per_trip) OVER (), 0) AS times_cheapest
FROM segments JOIN totals USING (cluster)"""

SEGMENT_WEEKLY_DEMAND = f"""{WITH_LABELLED},
slots AS (
    SELECT cluster, day_of_week, hour_of_day, count(trip_key) AS trips
    FROM (
        SELECT cluster, (slot // 24)::INT AS day_of_week, (slot % 24)::INT AS hour_of_day
        FROM (SELECT cluster, unnest(range(168)) AS slot FROM segments))
    LEFT JOIN labelled USING (cluster, day_of_week, hour_of_day) GROUP BY ALL)
SELECT *, 100 * trips / sum(trips) OVER (PARTITION BY cluster) AS share_pct,
    share_pct / nullif(
        100 * sum(trips) OVER (PARTITION BY day_of_week, hour_of_day) / sum(trips) OVER (), 0) AS lift,
    row_number() OVER (PARTITION BY cluster ORDER BY trips DESC, day_of_week, hour_of_day) = 1
        AS is_busiest
FROM slots"""

SEGMENT_MIX_BY_MONTH = f"""{WITH_LABELLED},
dated AS (SELECT *, date_trunc('month', pickup_datetime)::DATE AS pickup_month FROM labelled),
mix AS (
    SELECT pickup_month, cluster, count(trip_key) AS trips, avg(base_passenger_fare) AS fare_mean,
        100 * count(trip_key) / sum(count(trip_key)) OVER (PARTITION BY pickup_month) AS share_pct
    FROM (SELECT *, unnest(range(7))::INT AS cluster FROM (SELECT DISTINCT pickup_month FROM dated))
    LEFT JOIN dated USING (pickup_month, cluster) GROUP BY pickup_month, cluster)
SELECT m.pickup_month, m.cluster, m.trips, m.share_pct, m.share_pct - p.share_pct AS share_change,
    m.fare_mean
FROM mix m
LEFT JOIN mix p ON p.cluster = m.cluster AND p.pickup_month + INTERVAL 1 MONTH = m.pickup_month"""

SEGMENT_MIX_SHIFT = f"""{WITH_CLEANED},
sides AS (
    SELECT false AS is_new, cluster, squared_distance AS d FROM ({score_sql("survivors")})
    UNION ALL SELECT true, cluster, squared_distance FROM ({SCORE_NEW_TRIPS}))
SELECT cluster, count(*) FILTER (NOT is_new) AS base_trips, count(*) FILTER (is_new) AS new_trips,
    100 * base_trips / nullif(sum(base_trips) OVER (), 0) AS base_share_pct,
    100 * new_trips / nullif(sum(new_trips) OVER (), 0) AS new_share_pct,
    new_share_pct - base_share_pct AS share_change,
    avg(d) FILTER (is_new) / nullif(avg(d) FILTER (NOT is_new), 0) AS distance_ratio
FROM sides GROUP BY cluster"""

_DROPPED_FLAGS = "has_tolls, is_uber, is_shared, is_wav, is_weekend, is_peak_morning, is_peak_evening"

SEGMENT_DROPPED_FLAGS = f"""{WITH_LABELLED}
SELECT cluster, flag, count(*) AS trips, count(*) FILTER (v = 1) AS flagged, 100 * avg(v) AS share_pct,
    avg(v) / nullif(overall, 0) AS lift
FROM (
    SELECT *, avg(v) OVER (PARTITION BY flag) AS overall
    FROM {long("labelled", _DROPPED_FLAGS, "flag", "cluster")})
GROUP BY cluster, flag, overall"""

SEGMENT_GEOGRAPHY_CHECK = f"""{WITH_LABELLED},
placed AS (
    SELECT cluster, flag, v, CASE
        WHEN list_contains(
            [pickup.service_zone, dropoff.service_zone], ['Airport', 'Congestion'][place + 1])
            THEN 'touches'
        WHEN pickup.service_zone IS NULL OR dropoff.service_zone IS NULL THEN 'unknown'
        ELSE 'outside' END AS lies
    FROM {long("labelled", "is_airport_trip, is_congestion_zone", "flag", "*")}
    {_ZONE_JOINS})
SELECT cluster, flag,
    count(*) FILTER (lies = 'touches' AND v = 1) AS flag_and_zone,
    count(*) FILTER (lies = 'touches' AND v = 0) AS zone_only,
    count(*) FILTER (lies = 'outside' AND v = 1) AS flag_only,
    count(*) FILTER (lies = 'outside' AND v = 0) AS neither,
    count(*) FILTER (lies = 'unknown') AS unknown_zone,
    100 * (flag_and_zone + neither) / nullif(count(*) - unknown_zone, 0) AS agreement_pct
FROM placed GROUP BY cluster, flag"""

SEGMENT_TOP_ROUTES = f"""{WITH_LABELLED}
SELECT cluster,
    row_number() OVER (PARTITION BY cluster ORDER BY trips DESC, pulocationid, dolocationid)::INT
        AS rank_no,
    pulocationid, dolocationid, pickup.zone_name AS pickup_zone, dropoff.zone_name AS dropoff_zone,
    pickup.borough != dropoff.borough AS crosses_borough, trips, fare_mean
FROM (
    SELECT cluster, pulocationid, dolocationid, count(*) AS trips, avg(base_passenger_fare) AS fare_mean
    FROM labelled WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL GROUP BY ALL)
{_ZONE_JOINS}
QUALIFY rank_no <= 10"""

ZONE_LEADING_SEGMENTS = f"""{WITH_LABELLED}
SELECT pulocationid, zone_name, borough, (sum(n) OVER (PARTITION BY pulocationid))::BIGINT AS trips,
    cluster AS leading_cluster, 100 * n / trips AS share_pct,
    n / trips / (sum(n) OVER (PARTITION BY cluster) / sum(n) OVER ()) AS lift
FROM (SELECT pulocationid, cluster, count(*) AS n FROM labelled WHERE pulocationid IS NOT NULL GROUP BY ALL)
LEFT JOIN city_zones ON locationid = pulocationid
QUALIFY row_number() OVER (PARTITION BY pulocationid ORDER BY n DESC, cluster) = 1"""

SEGMENT_OVERLAPS = f"""{WITH_LABELLED},
ranked AS (
    SELECT list(cluster ORDER BY squared_distance, cluster) AS clusters,
        list_sort(list(sqrt(squared_distance))) AS gaps
    FROM ({centre_distances_sql("saved_scaled")}) WHERE k = 7 GROUP BY trip_key)
SELECT *, 100 * borderline_trips / sum(trips) OVER (PARTITION BY cluster) AS borderline_pct
FROM (
    SELECT clusters[1] AS cluster, clusters[2] AS runner_up, count(*) AS trips,
        count(*) FILTER (gaps[2] <= 1.25 * gaps[1]) AS borderline_trips
    FROM ranked GROUP BY ALL)"""

TYPICAL_AND_ODD_TRIPS = f"""{WITH_LABELLED}
SELECT cluster, kind,
    row_number() OVER (
        PARTITION BY cluster, kind
        ORDER BY if(kind = 'odd', -1, 1) * squared_distance, trip_key)::INT AS rank_no,
    trip_key, squared_distance, {format_each(LOG_INPUT_COLUMNS, "r.{c}")}
FROM (SELECT *, unnest(['typical', 'odd']) AS kind FROM labelled) JOIN records r USING (trip_key)
QUALIFY rank_no <= 10"""
