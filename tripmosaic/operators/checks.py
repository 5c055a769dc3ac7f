"""Data quality checks for raw and stage tables. Violations are reported, never raised."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tripmosaic.columns import (
    CLEANING_REQUIRED_COLUMNS,
    DUPLICATE_KEY,
    FEATURES,
    FEATURE_REQUIRED_COLUMNS,
    FLAG_FEATURES,
    RECORD_COLUMNS,
)
from tripmosaic.functions.expressions import exprs, first_match, explode_rows
from tripmosaic.functions.validity import STRICT_RULES, fails_rule
from tripmosaic.operators.records import nan_as_null

REQUIRED_BY_STEP = {
    **dict.fromkeys(CLEANING_REQUIRED_COLUMNS, "cleaning"),
    **dict.fromkeys(FEATURE_REQUIRED_COLUMNS, "features"),
}


def check_required_columns(raw: DataFrame) -> DataFrame:
    """Report each record column's presence and null count, and whether its absence blocks a step."""
    present_columns = set(raw.columns)
    null_counts = (
        (
            f"count(*) - count({name}) AS {name}"
            if name in present_columns
            else f"bigint(NULL) AS {name}"
        )
        for name in RECORD_COLUMNS
    )
    column_rows = explode_rows(
        {
            "column_name": f"'{name}'",
            "is_present": str(name in present_columns),
            "missing": name,
            "needed_by": (
                f"'{REQUIRED_BY_STEP[name]}'"
                if name in REQUIRED_BY_STEP
                else "string(NULL)"
            ),
        }
        for name in RECORD_COLUMNS
    )
    verdict = first_match(
        [("is_present", "'ok'"), ("needed_by IS NULL", "'tolerated'")], "'blocks'"
    )
    totals = nan_as_null(raw).agg(*exprs(*null_counts))
    return totals.selectExpr(column_rows).selectExpr("*", f"{verdict} AS verdict")


def check_trips(trips: DataFrame) -> DataFrame:
    """Count duplicate rows and the rows failing each strict rule. Requires ``trip_duration_min``."""
    failure_counts = (
        f"count_if({fails_rule(name)}) AS bad_{name}" for name in STRICT_RULES
    )
    per_trip = (
        nan_as_null(trips)
        .groupBy(*DUPLICATE_KEY)
        .agg(*exprs("count(*) AS records", *failure_counts))
    )
    violations = {name: f"sum(bad_{name})" for name in STRICT_RULES}
    return _build_check_report(
        per_trip, "sum(records)", violations | {"duplicates": "sum(records - 1)"}
    )


def check_features(features: DataFrame, last_hour: int) -> DataFrame:
    """Count rows with a null feature, a flag other than 0 or 1, or an hour outside 0..``last_hour``."""
    conditions = {
        "nulls": " OR ".join(f"{name} IS NULL" for name in FEATURES),
        "flags": " OR ".join(f"{name} NOT IN (0, 1)" for name in FLAG_FEATURES),
        "hour_range": f"hour_of_day NOT BETWEEN 0 AND {last_hour}",
    }
    violations = {
        name: f"count_if({condition})" for name, condition in conditions.items()
    }
    return _build_check_report(nan_as_null(features), "count(*)", violations)


def _build_check_report(
    df: DataFrame, row_count_expr: str, violations: Mapping[str, str]
) -> DataFrame:
    count_exprs = {"checked_rows": row_count_expr, **violations}
    totals = df.selectExpr(
        *(f"coalesce({expr}, 0) AS `{name}`" for name, expr in count_exprs.items())
    )
    return totals.selectExpr(
        explode_rows(
            {
                "check_name": f"'{name}'",
                "checked_rows": "checked_rows",
                "violations": f"`{name}`",
                "passed": f"`{name}` = 0",
            }
            for name in violations
        )
    )
