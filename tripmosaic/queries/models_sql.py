"""DuckDB reference SQL for the ``models`` queries that do not fit a model."""

from tripmosaic.queries.dataset_sql import (
    FEATURE_COLUMNS,
    WITH_LABELLED,
    WITH_SCALED,
    format_each,
    long,
)

SAVED_MODEL_ELBOW = f"""{WITH_LABELLED}
SELECT k, count(*) AS trips, count(DISTINCT cluster)::INT AS used_clusters,
    sum(squared_distance) AS inertia, lag(inertia) OVER (ORDER BY k) - inertia AS inertia_drop
FROM labelled_by_k GROUP BY k"""

SILHOUETTE_SQUARED_BY_K = f"""{WITH_LABELLED},
points AS (SELECT k, cluster, p.* FROM labelled_by_k JOIN saved_scaled p USING (trip_key)),
clusters AS (
    SELECT k, cluster, count(*) AS n, {format_each(FEATURE_COLUMNS, "avg({c}) AS {c}")},
        {format_each(FEATURE_COLUMNS, "var_pop({c})", " + ")} AS spread
    FROM points GROUP BY ALL),
distances AS (
    SELECT k, trip_key, p.cluster = c.cluster AS own, n,
        spread + {format_each(FEATURE_COLUMNS, "pow(p.{c} - c.{c}, 2)", " + ")} AS d
    FROM points p JOIN clusters c USING (k)),
scores AS (
    SELECT k, avg(CASE WHEN b IS NULL THEN NULL WHEN a IS NULL THEN 0 ELSE (b - a) / greatest(a, b) END)
        AS s
    FROM (
        SELECT k, max(d * n / nullif(n - 1, 0)) FILTER (own) AS a, min(d) FILTER (NOT own) AS b
        FROM distances GROUP BY k, trip_key)
    GROUP BY k)
SELECT k, s AS silhouette_squared, s IS NOT NULL AND row_number() OVER (ORDER BY s DESC, k) = 1 AS is_best,
    (s > lag(s) OVER (ORDER BY k) AND s > lead(s) OVER (ORDER BY k)) IS TRUE AS is_local_peak
FROM scores"""

CLUSTER_SIZES = f"""{WITH_LABELLED}
SELECT *, if(size_balance > 0.3, 'OK', 'WARNING') AS verdict FROM (
    SELECT k, cluster, trips, share_pct,
        min(trips) OVER (PARTITION BY k) / max(trips) OVER (PARTITION BY k) AS size_balance
    FROM segments_by_k)"""

SEGMENT_LABELS = f"""{WITH_LABELLED}
SELECT k, cluster, trip_miles_mean, base_passenger_fare_mean, is_airport_trip_mean,
    is_congestion_zone_mean, segment_label,
    segment_label != 'Unclassified' AND count(*) OVER (PARTITION BY k, segment_label) = 1 AS is_distinct
FROM segments_by_k"""

CLUSTER_FLOWS_BETWEEN_K = f"""{WITH_LABELLED}
SELECT *, 100 * trips / sum(trips) OVER (PARTITION BY k, from_cluster) AS share_pct,
    row_number() OVER (PARTITION BY k, to_cluster ORDER BY trips DESC, from_cluster) = 1
        AS is_main_source
FROM (
    SELECT a.k, a.cluster AS from_cluster, b.cluster AS to_cluster, count(*) AS trips
    FROM labelled_by_k a JOIN labelled_by_k b ON a.trip_key = b.trip_key AND a.k + 1 = b.k
    GROUP BY ALL)"""

FEATURE_COVARIANCE = f"""{WITH_SCALED}, cells AS {long("scaled", FEATURE_COLUMNS, "feature", "trip_key")}
SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n, covar_pop(a.v, b.v) AS covariance
FROM cells a JOIN cells b USING (trip_key) GROUP BY ALL"""
