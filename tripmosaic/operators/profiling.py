"""Profile raw trips: missing values, distributions of the measures, and correlations between them.

Columns absent from a table are skipped. Several profiles of one table can share its ``RawCounts``; without
it, each profile reads only the columns it needs.
"""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmosaic.columns import (
    CATEGORICAL_COLUMNS,
    RAW_MEASURES,
    RECORD_COLUMNS,
    existing_columns,
)
from tripmosaic.errors import MissingColumnsError
from tripmosaic.functions.clock import PICKUP_MONTH
from tripmosaic.functions.expressions import exprs, percent, explode_rows
from tripmosaic.functions.moments import (
    HIGH_SKEW,
    sample_kurtosis,
    sample_skewness,
    skew_severity,
    value_count,
)
from tripmosaic.operators.correlation import (
    HIGH_CORRELATION,
    compute_pairwise_correlations,
)
from tripmosaic.operators.demand import TIME_SLOT_COLUMNS, with_time_slots
from tripmosaic.operators.distributions import Distribution, count_trips_expr
from tripmosaic.operators.records import nan_as_null, normalise
from tripmosaic.operators.reshape import (
    unpivot,
    top_n_per_group,
    union_all,
    fill_missing_groups,
)
from tripmosaic.parallel import run_concurrently
from tripmosaic.sources.scratch import materialise
from tripmosaic.sources.settings import shuffle_partitions
from tripmosaic.sources.small import create_small_df

TOP_VALUES = 10
TOP_FARES = 3

# Upper bound on the average number of distinct timestamps that one task aggregates.
TIMESTAMPS_PER_TASK = 500_000

# Tolerance, in seconds, between the reported trip time and the duration derived from the timestamps.
TIME_SLACK_SECONDS = 60

# An HLL sketch with 2^14 registers has a standard error of 0.8%, so 5% is six standard errors away.
SKETCH_BITS = 14
SKETCH_LANES = 256


def get_measure_columns(records: DataFrame) -> list[str]:
    """Return the raw measure columns in a table, raising ``MissingColumnsError`` if there are none."""
    if measures := existing_columns(records, RAW_MEASURES):
        return measures
    raise MissingColumnsError(list(RAW_MEASURES), "Exploration")


class RawCounts:
    """Materialised value counts of a table from ``read_raw``, computed in two scans of different columns.

    ``measures`` is the distribution of the measures. ``codes`` has the ``trips`` and ``first_key`` of each
    ``column_name`` and ``value`` for string and integer columns and the pickup hour and weekday, all of which
    cast losslessly to string. Timestamps are excluded: they are nearly unique, and only the overview counts them.
    """

    def __init__(self, raw: DataFrame):
        records = with_time_slots(normalise(raw))
        measures = get_measure_columns(records)
        dtypes = dict(records.dtypes)
        code_columns = [
            name
            for name in (*RECORD_COLUMNS, *TIME_SLOT_COLUMNS)
            if dtypes.get(name) in ("string", "bigint", "int")
        ]
        self.columns = (*measures, *code_columns)
        self.measures, self.codes = run_concurrently(
            raw.sparkSession,
            lambda: Distribution.of(records, measures, first_keys=True),
            lambda: _materialise_code_counts(records, code_columns),
        )
        first_measure_df = self.measures.all_counts.filter(
            F.col("measure") == measures[0]
        )
        (self.rows,) = first_measure_df.selectExpr("coalesce(sum(trips), 0)").first()

    def tables(self) -> list[DataFrame]:
        """Return the value counts of the measures and of the codes, both keyed by ``column_name``."""
        return [
            self.measures.all_counts.withColumnRenamed("measure", "column_name"),
            self.codes,
        ]


def _materialise_code_counts(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    if not columns:
        schema = "column_name string, value string, trips bigint, first_key bigint"
        return create_small_df(records.sparkSession, [], schema)
    codes_df = records.selectExpr(
        "trip_key", *(f"string({name}) AS {name}" for name in columns)
    )
    return materialise(_value_counts(codes_df, columns))


class MeasureProfile:
    """Summary, box plots and histograms of the raw measures, sharing one scan of the records."""

    def __init__(self, raw: DataFrame, counts: RawCounts | None = None):
        records = normalise(raw)
        self.measures = get_measure_columns(records)
        self.distribution = (
            counts.measures if counts else Distribution.of(records, self.measures)
        )

    def summary(self) -> DataFrame:
        report_df = self.distribution.describe().select(
            "measure",
            "n",
            "min_value",
            "median",
            "p99",
            "max_value",
            "negative_pct",
            "zero_pct",
        )
        return fill_missing_groups(report_df, "measure", self.measures)

    def boxes(self) -> DataFrame:
        outlier_pct_expr = f"{percent('outliers', 'n')} AS outlier_pct"
        report_df = self.distribution.boxes().selectExpr("*", outlier_pct_expr)
        return fill_missing_groups(
            report_df, "measure", self.measures, zero=("n", "outliers")
        )

    def histograms(self) -> DataFrame:
        return self.distribution.up_to_p99().histogram()


def column_overview(raw: DataFrame, counts: RawCounts | None = None) -> DataFrame:
    """Return each column's type, missing count, exact distinct count and first non-null value by trip key.

    Columns of the same type share a scan, so values are compared without casting. Those in ``counts`` need no scan.
    """
    dtypes = dict(raw.select(*existing_columns(raw, RECORD_COLUMNS)).dtypes)
    missing_count = count_trips_expr("value IS NULL")
    key_if_not_null = "IF(value IS NULL, NULL, first_key)"

    def summarise_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("column_name").agg(
            *exprs(
                f"{missing_count} AS missing",
                f"{percent(missing_count, 'sum(trips)')} AS missing_pct",
                "count(value) AS distinct_values",
                f"min({key_if_not_null}) AS sample_trip_key",
                f"string(min_by(value, {key_if_not_null})) AS sample_value",
            )
        )

    materialised_dfs, counted_columns, rows = (
        (counts.tables(), counts.columns, counts.rows) if counts else ([], (), None)
    )
    remaining_dtypes = {
        name: dtype for name, dtype in dtypes.items() if name not in counted_columns
    }
    scanned_dfs = (
        _value_counts(
            raw,
            [name for name in remaining_dtypes if remaining_dtypes[name] == dtype],
            rows,
        )
        for dtype in sorted(set(remaining_dtypes.values()))
    )
    overview_df = union_all(map(summarise_counts, [*materialised_dfs, *scanned_dfs]))
    columns_df = create_small_df(
        raw.sparkSession, dtypes.items(), "column_name string, data_type string"
    )
    defaults = {"missing": 0, "distinct_values": 0, "sample_value": "ALL NULL"}
    return columns_df.join(overview_df, "column_name", "left").fillna(defaults)


def _value_counts(
    raw: DataFrame, columns: Sequence[str], rows: int | None = None
) -> DataFrame:
    """Return the ``trips`` and ``first_key`` of each ``column_name`` and ``value``, for columns of one type.

    Timestamps are nearly unique, so a task's aggregation hash table would grow with its input. They are
    pre-aggregated per Arrow batch instead, and the number of shuffle partitions scales with the row count.
    Pass ``rows`` to skip the count when it is already known.
    """
    records = nan_as_null(raw).select("trip_key", *columns)
    keys = ("column_name", "value")
    long_df = records.unpivot("trip_key", columns, *keys)
    counts = long_df.groupBy(*keys).agg(
        *exprs("count(*) AS trips", "min(trip_key) AS first_key")
    )
    if not dict(counts.dtypes)["value"].startswith("timestamp"):
        return counts
    rows = raw.count() if rows is None else rows
    num_partitions = math.ceil(rows * len(columns) / TIMESTAMPS_PER_TASK)
    return (
        records.mapInArrow(_count_in_batches, ", ".join(map(" ".join, counts.dtypes)))
        .repartition(max(num_partitions, shuffle_partitions(raw.sparkSession)), *keys)
        .groupBy(*keys)
        .agg(*exprs("sum(trips) AS trips", "min(first_key) AS first_key"))
    )


def _count_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name in batch.column_names[1:]:
            groups = pa.table(batch).group_by(name, use_threads=False)
            counts = groups.aggregate([([], "count_all"), ("trip_key", "min")])
            arrays = counts.select([name, "count_all", "trip_key_min"]).columns
            output_names = ["column_name", "value", "trips", "first_key"]
            yield from pa.table(
                [pa.repeat(name, len(counts)), *arrays], output_names
            ).to_batches()


def approximate_overview(raw: DataFrame) -> DataFrame:
    """Return each column's exact missing count and approximate distinct count, per pickup month and overall.

    Each task emits one fixed-size HLL sketch per month and column. The sketches are merged in two stages,
    salted by ``lane``, so that no task receives one from every other task; 'all' is the union of the months.
    """
    columns = existing_columns(raw, RECORD_COLUMNS)
    hash_exprs = (
        f"nvl2({column}, xxhash64({column}), NULL) AS {column}" for column in columns
    )
    sketch_exprs = (
        f"struct('{column}' AS column_name, count(*) - count({column}) AS missing,"
        f" hll_sketch_agg({column}, {SKETCH_BITS}) AS sketch)"
        for column in columns
    )
    monthly_sketches_df = (
        nan_as_null(raw)
        .selectExpr(f"{PICKUP_MONTH} AS pickup_month", *hash_exprs)
        .withColumn("lane", F.expr(f"spark_partition_id() % {SKETCH_LANES}"))
        .groupBy("pickup_month", "lane")
        .agg(F.expr(f"array({', '.join(sketch_exprs)}) AS sketches"))
    )
    month_label = "format_string('%04d-%02d', year(pickup_month), month(pickup_month))"
    period_expr = (
        f"explode(array(nvl2(pickup_month, {month_label}, 'unknown'), 'all')) AS period"
    )
    return (
        monthly_sketches_df.selectExpr(period_expr, "sketches")
        .selectExpr("period", "inline(sketches)")
        .groupBy("period", "column_name")
        .agg(
            *exprs(
                "sum(missing) AS missing",
                "hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_estimate",
            )
        )
    )


def compute_shape_statistics(
    raw: DataFrame, counts: RawCounts | None = None
) -> DataFrame:
    """Return each measure's count, missing percentage, bias-corrected skewness and kurtosis, and skew flag."""
    records = normalise(raw)
    measures = get_measure_columns(records)
    values_df, weight = (
        (counts.measures.with_means(), "trips")
        if counts
        else (unpivot(records, measures), None)
    )
    non_null_count = value_count("value", weight)
    row_count = value_count("measure", weight)
    stats_df = values_df.groupBy("measure").agg(
        *exprs(
            f"{non_null_count} AS n",
            f"{percent(f'{row_count} - {non_null_count}', row_count)} AS missing_pct",
            f"{sample_skewness('value', weight)} AS skewness",
            f"{sample_kurtosis('value', weight)} AS kurtosis",
        )
    )
    skew_flag_expr = f"{skew_severity('skewness')} AS skew_flag"
    return fill_missing_groups(stats_df, "measure", measures).selectExpr(
        "*", skew_flag_expr
    )


def correlation_matrix(raw: DataFrame) -> DataFrame:
    """Return Pearson's r for every ordered pair of measures; ``is_high`` flags each highly correlated pair once."""
    records = normalise(raw)
    return compute_pairwise_correlations(
        records, get_measure_columns(records)
    ).selectExpr(
        "a AS measure_a",
        "b AS measure_b",
        "n",
        "r",
        f"(a_is_earlier AND abs(r) > {HIGH_CORRELATION}) IS TRUE AS is_high",
    )


def top_categories(
    raw: DataFrame, top_n: int = TOP_VALUES, counts: RawCounts | None = None
) -> DataFrame:
    """Return the most frequent values of each categorical column, treating null as its own category."""
    columns = existing_columns(raw, CATEGORICAL_COLUMNS)
    if not columns:
        counts_df = create_small_df(
            raw.sparkSession, [], "column_name string, value string, trips bigint"
        )
    elif counts:
        counts_df = counts.codes.filter(F.col("column_name").isin(columns))
    else:
        long_df = raw.unpivot([], columns, "column_name", "value")
        counts_df = long_df.groupBy("column_name", "value").agg(
            F.expr("count(*) AS trips")
        )
    ranked_df = top_n_per_group(
        counts_df, ["column_name"], "trips DESC, value NULLS LAST", top_n
    )
    return ranked_df.select("column_name", "rank_no", "value", "trips")


def profile_dominant_values(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's missing percentage, distinct count, and most frequent value with its percentage."""
    columns = existing_columns(raw, columns)
    return (
        raw.selectExpr(*(f"string({name}) AS {name}" for name in columns))
        .unpivot([], columns, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.expr("count(*) AS trips"))
        .groupBy("column_name")
        .agg(
            *exprs(
                f"{percent(count_trips_expr('value IS NULL'), 'sum(trips)')} AS missing_pct",
                "count(value) AS distinct_values",
                "min_by(value, nvl2(value, struct(-trips, value), NULL)) AS top_value",
                f"{percent('max(nvl2(value, trips, NULL))', 'sum(trips)')} AS top_value_pct",
            )
        )
    )


def get_most_frequent_fares(trips: DataFrame, top_n: int = TOP_FARES) -> DataFrame:
    """Return each operator's most frequent fares. One far more frequent than the next indicates a minimum fare."""
    operator_column = "hvfhs_license_num"
    fare_counts_df = trips.groupBy(operator_column, "base_passenger_fare").agg(
        F.expr("count(*) AS trips")
    )
    totals_df = fare_counts_df.groupBy(F.expr(f"{operator_column} AS licence")).agg(
        F.expr("sum(trips) AS total")
    )
    return (
        top_n_per_group(
            fare_counts_df, [operator_column], "trips DESC, base_passenger_fare", top_n
        )
        .join(totals_df, F.expr(f"{operator_column} <=> licence"))
        .selectExpr(
            operator_column,
            "rank_no",
            "base_passenger_fare",
            "trips",
            "100D * trips / total AS share_pct",
        )
    )


def reported_time_check(raw: DataFrame) -> DataFrame:
    """Return, per operator, how often the reported ``trip_time`` matches the duration between the timestamps.

    A one-hour difference suggests a daylight saving transition, which the wall-clock duration does not account for.
    """
    diff_seconds = "abs(round(trip_duration_min * 60, 6) - trip_time)"
    is_match = f"gap <= {TIME_SLACK_SECONDS}"
    is_off_by_an_hour = f"abs(gap - 3600) <= {TIME_SLACK_SECONDS}"
    return (
        normalise(raw)
        .selectExpr("hvfhs_license_num", f"{diff_seconds} AS gap")
        .groupBy("hvfhs_license_num")
        .agg(
            *exprs(
                "count(*) AS records",
                "count(gap) AS comparable",
                f"count_if({is_match}) AS agreeing",
                f"count_if({is_off_by_an_hour}) AS off_by_an_hour",
                f"{percent(f'count_if({is_match})', 'count(gap)')} AS agreeing_pct",
                "max(gap) AS widest_gap_seconds",
            )
        )
    )


def quick_report(raw: DataFrame) -> DataFrame:
    """Return the null rates, skewness and highly correlated pairs of the measures as one long-format table."""
    sections_expr = explode_rows(
        [
            {"section": "'null_rate'", "value": "missing_pct", "flag": "string(NULL)"},
            {
                "section": "'skewness'",
                "value": "skewness",
                "flag": f"IF(abs(skewness) > {HIGH_SKEW}, 'HIGH', NULL)",
            },
        ]
    )
    measure_stats_df = (
        compute_shape_statistics(raw)
        .selectExpr("measure", "'' AS other_measure", sections_expr)
        .filter("NOT (section = 'null_rate' AND measure = 'trip_duration_min')")
    )
    correlated_pairs_df = (
        correlation_matrix(raw)
        .filter("is_high")
        .selectExpr(
            "'high_correlation' AS section",
            "measure_a AS measure",
            "measure_b AS other_measure",
            "r AS value",
            "string(NULL) AS flag",
        )
    )
    return union_all([correlated_pairs_df, measure_stats_df])
