"""Audit reports on the rows that cleaning removes or modifies.

Audits that accept ``counts`` can reuse the result of ``count_deduplicated_values`` instead of
scanning the deduplicated trips.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmosaic.columns import (
    CAPPED_MEASURES,
    DUPLICATE_KEY,
    MOSTLY_ZERO_MEASURES,
    TRIP_COLUMNS,
    existing_columns,
)
from tripmosaic.functions.clock import PICKUP_MONTH
from tripmosaic.functions.expressions import double, exprs, percent, explode_rows
from tripmosaic.functions.validity import (
    FAILED_RULE_NUMBER,
    FAILED_COLUMN,
    FAILED_VALUE,
    IS_VALID,
    LENIENT_RULES,
)
from tripmosaic.operators import cleaning
from tripmosaic.operators.distributions import (
    DESCRIBE_COLUMNS,
    BIN_EDGE_TOLERANCE,
    Distribution,
    count_trips_expr,
)
from tripmosaic.operators.joins import (
    broadcast_if_small,
    lookup_join,
    prefilter_by_keys,
)
from tripmosaic.operators.quantiles import group_quantiles, quantile_table
from tripmosaic.operators.records import nan_as_null
from tripmosaic.operators.reshape import fill_missing_groups
from tripmosaic.sources.scratch import materialise, scratch_scope, temporary_copy
from tripmosaic.sources.small import create_small_df

# Measures plotted as histograms after cleaning.
CHARTED_MEASURES = (
    *CAPPED_MEASURES,
    *MOSTLY_ZERO_MEASURES,
    "congestion_surcharge",
    "airport_fee",
)

# Tukey's outer fence for extreme outliers is this many IQRs above the third quartile.
OUTER_FENCE_IQR_MULTIPLIER = 3

# Quantiles to estimate, in thousandths, and the allowed rank error as a fraction of the row count.
APPROX_QUANTILES_PER_MILLE = (250, 500, 750, 990, 995)
RANK_ERROR = 0.0004


def count_deduplicated_values(deduplicated: DataFrame) -> Distribution:
    """Count values of the capped and mostly zero measures and of ``incomplete`` (1 if any null, else 0)."""
    flagged = deduplicated.selectExpr(
        "*", f"int({_any_null_expr(deduplicated)}) AS incomplete"
    )
    return Distribution.of(
        flagged,
        existing_columns(
            flagged, (*CAPPED_MEASURES, *MOSTLY_ZERO_MEASURES, "incomplete")
        ),
    )


def rule_audit(
    raw: DataFrame,
    deduplicated: DataFrame | None = None,
    counts: Distribution | None = None,
) -> DataFrame:
    """Count the rows removed by each lenient cleaning rule, attributing a row to the first it fails.

    All nine rules share one scan and one shuffle of a few columns. If the lenient ``deduplicated``
    trips are already materialised, pass them to avoid the shuffle.
    """
    records = nan_as_null(cleaning.prepare_for_validation(raw)).selectExpr(
        "*", f"{FAILED_RULE_NUMBER} AS broken"
    )
    is_incomplete = _any_null_expr(records)
    if deduplicated is None:
        groups = records.groupBy("broken", *DUPLICATE_KEY).agg(
            *exprs(
                "count(*) AS records",
                "1 AS trips",
                f"min_by({is_incomplete}, trip_key) AS incomplete",
            )
        )
    else:
        if counts:
            flag_counts = counts.only(["incomplete"]).counts
            trip_counts = flag_counts.selectExpr(
                "0 AS records", "trips", "value = 1 AS incomplete"
            )
        else:
            trip_counts = deduplicated.selectExpr(
                "0 AS records", "1 AS trips", f"{is_incomplete} AS incomplete"
            )
        record_counts = records.selectExpr("broken", "1 AS records", "0 AS trips")
        groups = record_counts.unionByName(trip_counts, allowMissingColumns=True)
    removed_by_rule = {
        **{
            name: f"IF(broken = {rule_no}, records, 0)"
            for rule_no, name in enumerate(LENIENT_RULES, 1)
        },
        "duplicate": "IF(broken IS NULL, records - trips, 0)",
        "remaining_null": "IF(broken IS NULL AND incomplete, trips, 0)",
    }
    sum_exprs = (
        f"coalesce(sum({removed}), 0) AS {name}"
        for name, removed in removed_by_rule.items()
    )
    totals = groups.agg(*exprs("coalesce(sum(records), 0) AS total", *sum_exprs))
    rule_names = list(removed_by_rule)
    rule_rows = explode_rows(
        {
            "rule_no": str(rule_no),
            "rule_name": f"'{name}'",
            "removed": name,
            "remaining": " - ".join(["total", *rule_names[:rule_no]]),
        }
        for rule_no, name in enumerate(rule_names, 1)
    )
    return (
        totals.selectExpr(rule_rows, "total")
        .selectExpr(
            "*",
            f"{percent('removed', 'total')} AS pct_of_input",
            f"{percent('removed', 'remaining')} AS pct_of_remaining",
        )
        .drop("total")
    )


def with_first_failed_check(raw: DataFrame) -> DataFrame:
    """Add ``failed_column`` and ``failed_value`` for the first strict check each record fails."""
    return cleaning.prepare_for_validation(raw).selectExpr(
        "*", f"{FAILED_COLUMN} AS failed_column", f"{FAILED_VALUE} AS failed_value"
    )


def get_rejected_records(raw: DataFrame) -> DataFrame:
    """Return every record that strict cleaning removes, with its raw columns and rejection reason.

    Invalid records need only a filter. Duplicates are detected on the key columns alone, then their
    full records are fetched by ``trip_key``, which must be unique per record.
    """
    keys = cleaning.filter_valid_records(raw).select("trip_key", *DUPLICATE_KEY)
    groups = keys.groupBy(*DUPLICATE_KEY).agg(
        *exprs("min(trip_key) AS kept_trip_key", "count(*) AS records")
    )
    with temporary_copy(groups.filter("records > 1").drop("records")) as duplicate_keys:
        matched = lookup_join(
            keys, duplicate_keys, DUPLICATE_KEY, duplicate_keys.count()
        )
        rejected_keys = materialise(
            matched.filter("trip_key != kept_trip_key").select(
                "trip_key", "kept_trip_key"
            )
        )
    rejected_count = rejected_keys.count()
    duplicates = prefilter_by_keys(
        raw, rejected_keys, ["trip_key"], rejected_count
    ).join(broadcast_if_small(rejected_keys, rejected_count), "trip_key")
    return get_invalid_records(raw).union(
        duplicates.selectExpr(
            *raw.columns, "'duplicate'", "NULL", "NULL", "kept_trip_key"
        )
    )


def get_invalid_records(raw: DataFrame) -> DataFrame:
    """Return the subset of ``get_rejected_records`` that fails a validation check."""
    reason_expr = "IF(failed_value IS NULL, 'missing', 'out_of_range') AS reason"
    invalid = with_first_failed_check(raw).filter("failed_column IS NOT NULL")
    return invalid.selectExpr(
        *raw.columns,
        reason_expr,
        "failed_column",
        "failed_value",
        "bigint(NULL) AS kept_trip_key",
    )


def duplicate_groups(raw: DataFrame) -> DataFrame:
    """Return trips with multiple plausible records; ``versions`` above 1 means the records conflict."""
    records = cleaning.filter_plausible_records(raw)
    versions = records.groupBy(*existing_columns(records, TRIP_COLUMNS)).agg(
        *exprs("min(trip_key) AS trip_key", "count(*) AS copies")
    )
    return (
        versions.groupBy(*DUPLICATE_KEY)
        .agg(
            *exprs(
                "min(trip_key) AS kept_trip_key",
                "sum(copies) AS records",
                "count(*) AS versions",
            )
        )
        .filter("records > 1")
        .select("kept_trip_key", *DUPLICATE_KEY, "records", "versions")
    )


def compare_cleaning_policies(raw: DataFrame) -> DataFrame:
    """Return the trips that strict cleaning keeps but lenient cleaning drops, with the reason.

    Every valid record is also plausible, so one aggregation finds the record each policy retains
    without joining the two cleaned tables. A record's null flags are shuffled as a single bitmask.
    """
    records = cleaning.filter_plausible_records(raw)
    column_bits = {
        name: 1 << bit
        for bit, name in enumerate(sorted(existing_columns(records, TRIP_COLUMNS)))
    }
    null_mask = " + ".join(
        f"IF({name} IS NULL, {bit}, 0)" for name, bit in column_bits.items()
    )
    null_column_names = ", ".join(
        f"IF(gaps & {bit} != 0, '{name}', NULL)" for name, bit in column_bits.items()
    )
    return (
        records.selectExpr("*", f"IF({IS_VALID}, trip_key, NULL) AS key_if_valid")
        .groupBy(*DUPLICATE_KEY)
        .agg(
            *exprs(
                "min(key_if_valid) AS strict_key",
                "min(trip_key) AS lenient_key",
                f"min_by({null_mask}, key_if_valid) AS gaps",
            )
        )
        .filter("strict_key IS NOT NULL AND (strict_key != lenient_key OR gaps != 0)")
        .selectExpr(
            "strict_key AS trip_key",
            "IF(strict_key = lenient_key, 'incomplete', 'displaced') AS reason",
            "nullif(lenient_key, strict_key) AS displaced_by",
            f"array_compact(array({null_column_names})) AS missing_columns",
        )
    )


def quality_by_operator_month(raw: DataFrame) -> DataFrame:
    """Count invalid, duplicate, retained and incomplete records per licence and pickup month."""
    group_exprs = ("hvfhs_license_num", f"{PICKUP_MONTH} AS pickup_month")
    record_flags = cleaning.prepare_for_validation(raw).selectExpr(
        *group_exprs,
        f"{IS_VALID} IS TRUE AS is_valid",
        "on_scene_datetime IS NULL AS lacks_on_scene",
        "originating_base_num IS NULL AS lacks_base",
    )
    deduplicated = cleaning.strict_survivors(
        raw, ("hvfhs_license_num", "pickup_datetime")
    )
    retained = deduplicated.selectExpr(*group_exprs, "true AS is_kept")
    return (
        record_flags.unionByName(retained, allowMissingColumns=True)
        .groupBy("hvfhs_license_num", "pickup_month")
        .agg(
            *exprs(
                "count(is_valid) AS records",
                "count_if(NOT is_valid) AS invalid",
                "count_if(is_valid) - count(is_kept) AS duplicates",
                "count(is_kept) AS kept",
                "count_if(lacks_on_scene) AS no_on_scene",
                "count_if(lacks_base) AS no_originating_base",
            )
        )
        .selectExpr("*", f"{percent('invalid + duplicates', 'records')} AS removed_pct")
    )


def cap_audit(
    deduplicated: DataFrame, caps: cleaning.Caps, counts: Distribution | None = None
) -> DataFrame:
    """Report each measure's cap, its maximum before capping and the number of rows capped."""
    return _count_rows_above(deduplicated, caps, counts).selectExpr(
        "measure",
        "total_rows",
        "bound AS cap",
        "max_value AS max_before",
        "rows_above AS capped_rows",
        f"{percent('rows_above', 'total_rows')} AS capped_pct",
    )


def compare_cap_methods(deduplicated: DataFrame) -> DataFrame:
    """Compare the effect of the percentile cap and the outer IQR fence on each skewed measure.

    This shows why the fence is not used: for a mostly zero column it is zero, so every positive
    value would be capped to zero.
    """
    distribution = Distribution.of(
        deduplicated,
        existing_columns(deduplicated, (*CAPPED_MEASURES, *MOSTLY_ZERO_MEASURES)),
    )
    quantiles = {"q1": 0.25, "q3": 0.75, "top": cleaning.CAP_QUANTILE}
    method_rows = explode_rows(
        [
            {"method": "'percentile'", "cap": "top"},
            {
                "method": "'quartile_fence'",
                "cap": f"q3 + {OUTER_FENCE_IQR_MULTIPLIER} * (q3 - q1)",
            },
        ]
    )
    capped_rows = count_trips_expr(f"value > cap + {BIN_EDGE_TOLERANCE}")
    amount_lost = "sum(trips * greatest(value - cap, 0D))"
    return (
        distribution.beside(
            quantile_table(
                distribution.counts, distribution.keys, quantiles, weight="trips"
            )
        )
        .selectExpr("*", method_rows)
        .groupBy("measure", "method", "cap")
        .agg(
            *exprs(
                f"{capped_rows} AS capped_rows",
                f"{percent(capped_rows, 'sum(trips)')} AS capped_pct",
                f"{percent(amount_lost, 'sum(trips * value)')} AS amount_lost_pct",
            )
        )
    )


def approximate_caps(
    deduplicated: DataFrame, per_mille: Sequence[int] = APPROX_QUANTILES_PER_MILLE
) -> DataFrame:
    """Estimate quartiles and candidate caps within ``RANK_ERROR`` from single-pass value counts."""
    probabilities = [level / 1000 for level in per_mille]
    with scratch_scope(deduplicated.sparkSession):
        counts = Distribution.of(deduplicated, CAPPED_MEASURES).counts
        quantiles = group_quantiles(
            counts, ["measure"], probabilities, weight="trips", rank_error=RANK_ERROR
        )
    rows = []
    for measure in CAPPED_MEASURES:
        n, estimates = quantiles.get((measure,), (0, [None] * len(per_mille)))
        rows += [
            (measure, level, n, estimate)
            for level, estimate in zip(per_mille, estimates, strict=True)
        ]
    schema = "measure string, per_mille int, n bigint, estimate double"
    return create_small_df(deduplicated.sparkSession, rows, schema)


def nonzero_audit(
    deduplicated: DataFrame, counts: Distribution | None = None
) -> DataFrame:
    """Report the count of positive values and the maximum for tips and tolls, which are never capped."""
    return _count_rows_above(
        deduplicated, dict.fromkeys(MOSTLY_ZERO_MEASURES, 0), counts
    ).selectExpr(
        "measure",
        "total_rows",
        "rows_above AS positive_rows",
        f"{percent('rows_above', 'total_rows')} AS positive_pct",
        "max_value",
    )


def remaining_nulls(deduplicated: DataFrame) -> DataFrame:
    """Count the remaining nulls per column, and the rows in which only that column is null."""
    columns = existing_columns(deduplicated, TRIP_COLUMNS)
    null_column_names = ", ".join(
        f"IF({name} IS NULL, '{name}', NULL)" for name in columns
    )
    return (
        deduplicated.filter(" OR ".join(f"{name} IS NULL" for name in columns))
        .selectExpr(f"array_compact(array({null_column_names})) AS gaps")
        .selectExpr("explode(gaps) AS column_name", "size(gaps) = 1 AS is_alone")
        .groupBy("column_name")
        .agg(*exprs("count(*) AS missing", "count_if(is_alone) AS only_missing"))
    )


class CleanedProfile:
    """Descriptive statistics and histograms of a cleaned table, computed from a single scan."""

    def __init__(self, cleaned: DataFrame):
        self.columns = [
            name
            for name, dtype in cleaned.dtypes
            if dtype in ("double", "bigint") and name != "trip_key"
        ]
        self.distribution = Distribution.of(cleaned, self.columns)

    def describe(self) -> DataFrame:
        report = self.distribution.describe().selectExpr(
            "measure AS column_name", *DESCRIBE_COLUMNS
        )
        return fill_missing_groups(report, "column_name", self.columns)

    def histograms(self) -> DataFrame:
        medians = self.distribution.landmarks.select("measure", "median")
        histograms = self.distribution.histogram().filter(
            F.col("measure").isin(*CHARTED_MEASURES)
        )
        return histograms.join(F.broadcast(medians), "measure")


def _any_null_expr(trips: DataFrame) -> str:
    return " OR ".join(
        f"{name} IS NULL" for name in existing_columns(trips, TRIP_COLUMNS)
    )


def _count_rows_above(
    deduplicated: DataFrame,
    bounds: Mapping[str, float | None],
    counts: Distribution | None,
) -> DataFrame:
    """Return ``total_rows``, ``bound``, ``max_value`` and ``rows_above`` the bound per ``measure``."""
    struct_exprs = []
    for measure, bound in bounds.items():
        value, weight = measure, "1"
        if counts:
            value, weight = (
                f"IF(measure = '{measure}', {column}, NULL)"
                for column in ("value", "trips")
            )
        struct_exprs.append(
            f"struct('{measure}' AS measure, coalesce(sum({weight}), 0) AS total_rows,"
            f" {double(bound)} AS bound, max({value}) AS max_value,"
            f" coalesce(sum(IF({value} > {double(bound)}, {weight}, 0)), 0) AS rows_above)"
        )
    return _aggregate_to_rows(
        counts.all_counts if counts else deduplicated, struct_exprs
    )


def _aggregate_to_rows(df: DataFrame, struct_exprs: Iterable[str]) -> DataFrame:
    """Return one row per struct of aggregates, all computed in a single pass."""
    return df.selectExpr(f"array({', '.join(struct_exprs)}) AS rows").selectExpr(
        "inline(rows)"
    )
