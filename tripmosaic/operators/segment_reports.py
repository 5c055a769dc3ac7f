"""Business reports on the segments: revenue, demand over time, zones and individual trips.

Each report aggregates the labelled trips first, so skewed keys (a busy cluster, zone or route) are
reduced by map-side partial aggregation. Joins and windows then process only the aggregated rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmosaic.columns import CANDIDATE_FLAGS, EXTRA_FEATURES, LOGGED_MEASURES
from tripmosaic.functions.clock import PICKUP_MONTH
from tripmosaic.functions.encoding import ENCODINGS
from tripmosaic.functions.expressions import exprs, percent, explode_rows
from tripmosaic.functions.naming import segment_label
from tripmosaic.operators.distributions import count_trips_expr
from tripmosaic.operators.features import with_features
from tripmosaic.operators.reshape import top_n_per_group, union_all
from tripmosaic.operators.segments import cluster_means

DEFAULT_TOP_N = 10

# A trip is borderline if the ratio of its second-nearest to nearest centroid distance is at most this.
BORDERLINE_RATIO = 1.25

# The service zone in which each fee-based flag is expected.
FLAG_AREAS = {"is_airport_trip": "Airport", "is_congestion_zone": "Congestion"}


def revenue_by_segment(labelled_df: DataFrame) -> DataFrame:
    """Compare each segment's share of trips with its share of revenue, using uncapped amounts."""
    totals_df = cluster_means(
        labelled_df,
        also=[
            "sum(uncapped_base_passenger_fare) AS fare_total",
            "sum(tips) AS tips_total",
            "sum(uncapped_driver_pay) AS driver_pay_total",
        ],
    )
    return totals_df.selectExpr(
        "cluster",
        f"{segment_label()} AS segment_label",
        "trips",
        "fare_total",
        "tips_total",
        "driver_pay_total",
        f"{percent('trips', 'sum(trips) OVER ()')} AS trip_share_pct",
        f"{percent('fare_total', 'sum(fare_total) OVER ()')} AS fare_share_pct",
        "fare_total / trips AS fare_per_trip",
        "try_divide(fare_total / trips, min(fare_total / trips) OVER ()) AS times_cheapest",
    )


def weekly_demand(labelled_df: DataFrame) -> DataFrame:
    """Return each segment's trip count and lift over overall demand for all 168 hours of the week."""
    hour_of_week = (
        f"{ENCODINGS['day_of_week']} * 24 + {ENCODINGS['hour_of_day']} AS slot"
    )
    counts_df = labelled_df.groupBy("cluster", F.expr(hour_of_week)).agg(
        F.expr("count(*) AS trips")
    )
    segment_share = percent("trips", "sum(trips) OVER (PARTITION BY cluster)")
    overall_share = percent("sum(trips) OVER (PARTITION BY slot)", "sum(trips) OVER ()")
    return _fill_missing_slots(counts_df, "cluster", "slot", 7 * 24).selectExpr(
        "cluster",
        "int(slot DIV 24) AS day_of_week",
        "slot % 24 AS hour_of_day",
        "trips",
        f"{segment_share} AS share_pct",
        f"try_divide({segment_share}, {overall_share}) AS lift",
        "row_number() OVER (PARTITION BY cluster ORDER BY trips DESC, slot) = 1 AS is_busiest",
    )


def mix_by_month(labelled_df: DataFrame, k: int) -> DataFrame:
    """Return the monthly share, month-over-month share change and mean fare of all ``k`` clusters."""
    counts_df = labelled_df.groupBy(
        F.expr(f"{PICKUP_MONTH} AS pickup_month"), "cluster"
    ).agg(*exprs("count(*) AS trips", "avg(base_passenger_fare) AS fare_mean"))
    share = percent("trips", "sum(trips) OVER (PARTITION BY pickup_month)")
    window = "OVER (PARTITION BY cluster ORDER BY pickup_month)"
    is_consecutive = f"add_months(lag(pickup_month) {window}, 1) = pickup_month"
    return (
        _fill_missing_slots(counts_df, "pickup_month", "cluster", k)
        .selectExpr("*", f"{share} AS share_pct")
        .selectExpr(
            "pickup_month",
            "cluster",
            "trips",
            "share_pct",
            f"IF({is_consecutive}, share_pct - lag(share_pct) {window}, NULL) AS share_change",
            "fare_mean",
        )
    )


def segment_drift(baseline_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Compare each segment's share and fit in a new batch with a baseline scored by the same model.

    A ``distance_ratio`` well above 1 indicates that the centroid no longer fits the segment's trips.
    """
    combined_df = union_all(
        df.selectExpr("cluster", "squared_distance", f"{is_new} AS is_new")
        for df, is_new in ((baseline_df, False), (batch_df, True))
    )
    cluster_stats_df = combined_df.groupBy("cluster").agg(
        *exprs(
            "count_if(NOT is_new) AS base_trips",
            "count_if(is_new) AS new_trips",
            "avg(squared_distance) FILTER (WHERE NOT is_new) AS base_distance",
            "avg(squared_distance) FILTER (WHERE is_new) AS new_distance",
        )
    )
    base_share, new_share = (
        percent(c, f"sum({c}) OVER ()") for c in ("base_trips", "new_trips")
    )
    return cluster_stats_df.selectExpr(
        "cluster",
        "base_trips",
        "new_trips",
        f"{base_share} AS base_share_pct",
        f"{new_share} AS new_share_pct",
        f"{new_share} - {base_share} AS share_change",
        "try_divide(new_distance, base_distance) AS distance_ratio",
    )


def dropped_flag_shares(labelled_df: DataFrame) -> DataFrame:
    """Return the per-segment share and lift of each flag that was excluded from clustering.

    A ``lift`` near 1 in every segment confirms that the flag does not discriminate between them.
    """
    flags = [name for name in CANDIDATE_FLAGS if name in EXTRA_FEATURES]
    counts_df = (
        with_features(labelled_df, flags)
        .groupBy("cluster")
        .agg(*exprs("count(*) AS trips", *(f"sum({flag}) AS {flag}" for flag in flags)))
    )
    overall_rate = (
        "sum(flagged) OVER (PARTITION BY flag) / sum(trips) OVER (PARTITION BY flag)"
    )
    return counts_df.unpivot(["cluster", "trips"], flags, "flag", "flagged").selectExpr(
        "cluster",
        "flag",
        "trips",
        "flagged",
        f"{percent('flagged', 'trips')} AS share_pct",
        f"try_divide(flagged / trips, {overall_rate}) AS lift",
    )


def check_flags_against_zones(labelled_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Measure how well each segment's airport and congestion flags match its pickup and dropoff zones."""
    routes_df = labelled_df.groupBy(
        "cluster", "pulocationid", "dolocationid", *FLAG_AREAS
    ).agg(F.expr("count(*) AS trips"))
    # Three-valued logic is intentional: a match at either end is true; otherwise a null zone gives null.
    flag_rows_expr = explode_rows(
        {
            "flag": f"'{flag}'",
            "flagged": f"{flag} = 1",
            "touches": f"(pickup.service_zone = '{area}' OR dropoff.service_zone = '{area}')",
        }
        for flag, area in FLAG_AREAS.items()
    )
    agreement = percent(
        count_trips_expr("touches = flagged"), count_trips_expr("touches IS NOT NULL")
    )
    return (
        _with_zones(routes_df, zones_df)
        .selectExpr("cluster", "trips", flag_rows_expr)
        .groupBy("cluster", "flag")
        .agg(
            *exprs(
                f"{count_trips_expr('touches AND flagged')} AS flag_and_zone",
                f"{count_trips_expr('touches AND NOT flagged')} AS zone_only",
                f"{count_trips_expr('NOT touches AND flagged')} AS flag_only",
                f"{count_trips_expr('NOT touches AND NOT flagged')} AS neither",
                f"{count_trips_expr('touches IS NULL')} AS unknown_zone",
                f"{agreement} AS agreement_pct",
            )
        )
    )


def top_routes(
    labelled_df: DataFrame, zones_df: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each segment's ``top_n`` zone-to-zone routes by trip count, with zone names."""
    routes_df = (
        labelled_df.filter("pulocationid IS NOT NULL AND dolocationid IS NOT NULL")
        .groupBy("cluster", "pulocationid", "dolocationid")
        .agg(*exprs("count(*) AS trips", "avg(base_passenger_fare) AS fare_mean"))
    )
    ranked_df = top_n_per_group(
        routes_df, ["cluster"], "trips DESC, pulocationid, dolocationid", top_n
    )
    return _with_zones(ranked_df, zones_df).selectExpr(
        "cluster",
        "rank_no",
        "pulocationid",
        "dolocationid",
        "pickup.zone_name AS pickup_zone",
        "dropoff.zone_name AS dropoff_zone",
        "pickup.borough != dropoff.borough AS crosses_borough",
        "trips",
        "fare_mean",
    )


def top_segment_by_zone(labelled_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Return each zone's top segment by pickups, with its share and its lift over the citywide share."""
    counts_df = (
        labelled_df.filter("pulocationid IS NOT NULL")
        .groupBy("pulocationid", "cluster")
        .count()
    )
    cluster_totals_df = counts_df.groupBy("cluster").agg(F.expr("sum(count) AS n"))
    city_share_df = cluster_totals_df.selectExpr(
        "cluster", "n / sum(n) OVER () AS city_share"
    )
    top_segments_df = counts_df.groupBy("pulocationid").agg(
        *exprs(
            "sum(count) AS trips",
            "min_by(cluster, (-count, cluster)) AS cluster",
            "max(count) AS lead",
        )
    )
    return (
        top_segments_df.join(F.broadcast(city_share_df), "cluster")
        .join(
            zones_df.withColumnRenamed("locationid", "pulocationid"),
            "pulocationid",
            "left",
        )
        .selectExpr(
            "pulocationid",
            "zone_name",
            "borough",
            "trips",
            "cluster AS leading_cluster",
            f"{percent('lead', 'trips')} AS share_pct",
            "lead / trips / city_share AS lift",
        )
    )


def segment_overlap(labelled_df: DataFrame) -> DataFrame:
    """Count total and borderline trips for each pair of assigned and second-nearest cluster.

    Trips form a continuum, so this shows which boundaries cross dense regions rather than gaps.
    """
    borderline_count = f"count_if(runner_up_squared_distance <= {BORDERLINE_RATIO**2!r}D * squared_distance)"
    share = percent("borderline_trips", "sum(trips) OVER (PARTITION BY cluster)")
    return (
        labelled_df.groupBy("cluster", "runner_up")
        .agg(*exprs("count(*) AS trips", f"{borderline_count} AS borderline_trips"))
        .selectExpr("*", f"{share} AS borderline_pct")
    )


def typical_and_odd_trips(
    labelled_df: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the ``top_n`` trips nearest to and farthest from each centroid, with uncapped measures.

    Each cluster's trips are hashed into ``top_n`` buckets. A trip that ranks below the best of every
    bucket cannot be in the top N, so only a few dozen candidates per cluster, plus ties, need sorting.
    """
    buckets_df = labelled_df.groupBy(
        "cluster", F.expr(f"pmod(xxhash64(trip_key), {top_n})")
    ).agg(
        *exprs("min(squared_distance) AS nearest", "max(squared_distance) AS farthest")
    )
    thresholds_df = buckets_df.groupBy("cluster").agg(
        *exprs("count(*) AS lanes", "max(nearest) AS near", "min(farthest) AS far")
    )
    candidates_df = labelled_df.join(F.broadcast(thresholds_df), "cluster").filter(
        f"lanes < {top_n} OR squared_distance <= near OR squared_distance >= far"
    )
    kind_rows_expr = explode_rows(
        [
            {"kind": "'typical'", "sort_key": "squared_distance"},
            {"kind": "'odd'", "sort_key": "-squared_distance"},
        ]
    )
    ranked_df = top_n_per_group(
        candidates_df.selectExpr("*", kind_rows_expr),
        ["cluster", "kind"],
        "sort_key, trip_key",
        top_n,
    )
    measures = (f"uncapped_{measure} AS {measure}" for measure in LOGGED_MEASURES)
    return ranked_df.selectExpr(
        "cluster", "kind", "rank_no", "trip_key", "squared_distance", *measures
    )


def _with_zones(routes_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Add ``pickup`` and ``dropoff`` zone structs, which are null for ids missing from the lookup."""
    for endpoint, join_key in (("pickup", "pulocationid"), ("dropoff", "dolocationid")):
        zone_expr = f"struct(borough, zone_name, service_zone) AS {endpoint}"
        routes_df = routes_df.join(
            zones_df.selectExpr(f"locationid AS {join_key}", zone_expr),
            join_key,
            "left",
        )
    return routes_df


def _fill_missing_slots(
    counts_df: DataFrame, group_col: str, slot_col: str, num_slots: int
) -> DataFrame:
    """Return a row per group for every slot from 0 to ``num_slots`` - 1, filling gaps with 0 trips."""
    value_cols = [
        name for name in counts_df.columns if name not in (group_col, slot_col)
    ]
    slot_map_expr = f"map_from_entries(collect_list(struct({slot_col}, struct({', '.join(value_cols)}))))"
    return (
        counts_df.groupBy(group_col)
        .agg(F.expr(f"{slot_map_expr} AS by_slot"))
        .selectExpr("*", f"explode(sequence(0, {num_slots - 1})) AS {slot_col}")
        .selectExpr(
            group_col,
            slot_col,
            *(f"by_slot[{slot_col}].{name} AS {name}" for name in value_cols),
        )
        .fillna({"trips": 0})
    )
