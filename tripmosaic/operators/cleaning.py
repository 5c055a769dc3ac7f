"""Clean raw trip records: validate, deduplicate and cap outliers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmosaic.columns import (
    CAPPED_MEASURES,
    CLEANED_COLUMNS,
    CLEANING_REQUIRED_COLUMNS,
    DUPLICATE_KEY,
    existing_columns,
    require_columns,
)
from tripmosaic.functions.expressions import double, exprs
from tripmosaic.functions.validity import IS_PLAUSIBLE, IS_VALID
from tripmosaic.operators.distributions import Distribution
from tripmosaic.operators.quantiles import group_quantiles
from tripmosaic.operators.records import nan_as_null, with_duration
from tripmosaic.operators.reshape import unpivot, top_n_per_group
from tripmosaic.sources.scratch import materialise

CAP_QUANTILE = 0.995

Caps = Mapping[str, float | None]


def prepare_for_validation(raw: DataFrame) -> DataFrame:
    """Check that the columns required for validation exist, then add the trip duration."""
    require_columns(raw, ("trip_key", *CLEANING_REQUIRED_COLUMNS), "Cleaning")
    return with_duration(raw)


def filter_valid_records(raw: DataFrame) -> DataFrame:
    """Return the records that pass every strict rule, with NaN replaced by null."""
    return nan_as_null(prepare_for_validation(raw).filter(IS_VALID))


def filter_plausible_records(raw: DataFrame) -> DataFrame:
    """Return the records that violate no lenient rule, with NaN replaced by null."""
    return nan_as_null(prepare_for_validation(raw).filter(IS_PLAUSIBLE))


def deduplicate_trips(
    records: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Keep the record with the lowest ``trip_key`` per duplicate key, treating nulls as equal.

    Only ``columns`` are returned, by default those of the cleaned schema that are present. Each task
    reduces a trip's duplicates to one row before the shuffle, however many there are.
    """
    columns = columns or existing_columns(records, CLEANED_COLUMNS)
    value_columns = [
        name for name in columns if name not in ("trip_key", *DUPLICATE_KEY)
    ]
    # Spark hash-aggregates numeric columns. Strings force a sort anyway, so ranking is faster for them.
    if any(
        dtype == "string" for name, dtype in records.dtypes if name in value_columns
    ):
        return top_n_per_group(
            records, DUPLICATE_KEY, "trip_key NULLS LAST", 1
        ).selectExpr(*columns)
    agg_exprs = exprs(
        "min(trip_key) AS trip_key",
        *(f"min_by({name}, trip_key) AS {name}" for name in value_columns),
    )
    return records.groupBy(*DUPLICATE_KEY).agg(*agg_exprs).selectExpr(*columns)


def strict_survivors(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one valid record per trip, before capping."""
    return deduplicate_trips(filter_valid_records(raw), columns)


def lenient_survivors(
    raw: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return one plausible record per trip, before capping. Records may contain nulls."""
    return deduplicate_trips(filter_plausible_records(raw), columns)


def fit_caps(
    deduplicated: DataFrame,
    quantile: float = CAP_QUANTILE,
    counts: Distribution | None = None,
) -> Caps:
    """Compute the exact quantile of each capped measure in the table, or None if it has no values.

    Pass precomputed value ``counts`` to avoid scanning the table.
    """
    measures = existing_columns(deduplicated, CAPPED_MEASURES)
    values, weight = (
        (counts.only(measures).counts, "trips")
        if counts
        else (unpivot(deduplicated, measures), "1L")
    )
    quantiles = group_quantiles(values, ["measure"], [quantile], weight)
    return dict.fromkeys(measures) | {
        measure: cap for (measure,), (_, [cap]) in quantiles.items()
    }


def exceeds_cap_expr(caps: Caps) -> str:
    """Build a SQL predicate that is true when any measure is strictly above its cap."""
    conditions = (f"{measure} > {double(cap)}" for measure, cap in caps.items())
    return f"({' OR '.join(conditions)}) IS TRUE"


def apply_caps(trips: DataFrame, caps: Caps) -> DataFrame:
    """Clip each measure to its cap. Unlike ``least``, this preserves nulls."""
    return trips.withColumns(
        {
            measure: F.expr(f"IF({measure} > {double(cap)}, {double(cap)}, {measure})")
            for measure, cap in caps.items()
        }
    )


def clean_strict(
    raw: DataFrame, columns: Sequence[str] | None = None, keep_uncapped: bool = False
) -> DataFrame:
    """Return valid, deduplicated trips, clipped to caps fitted on the same data.

    ``keep_uncapped`` retains the original values as ``uncapped_<measure>``. The deduplicated trips are
    pruned to ``columns`` and materialised, so fitting the caps and reading the result do not repeat
    the deduplication.
    """
    deduplicated = materialise(strict_survivors(raw, columns))
    caps = fit_caps(deduplicated)
    uncapped_exprs = [
        f"{measure} AS uncapped_{measure}" for measure in caps if keep_uncapped
    ]
    return apply_caps(deduplicated.selectExpr("*", *uncapped_exprs), caps)


def clean_lenient(raw: DataFrame) -> DataFrame:
    """Deduplicate plausible records, fit and apply caps, then drop rows with nulls."""
    deduplicated = materialise(lenient_survivors(raw))
    return apply_caps(deduplicated, fit_caps(deduplicated)).dropna()
