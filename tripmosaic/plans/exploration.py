"""Step 1: profile the raw trips to inform cleaning and feature encoding."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tripmosaic.functions.expressions import explode_rows
from tripmosaic.operators import demand, profiling
from tripmosaic.operators.reshape import union_all
from tripmosaic.sources.raw import read_raw
from tripmosaic.sources.workspace import Workspace


def _identity_mapping(*columns: str) -> dict[str, str]:
    return {column: column for column in columns}


# How to unpivot each exploration table into the long report: (subject, item, {section: value column}).
REPORT_LAYOUT = {
    "column_overview": (
        "column_name",
        "''",
        _identity_mapping("missing", "distinct_values"),
    ),
    "numeric_summary": (
        "measure",
        "''",
        _identity_mapping("median", "negative_pct", "zero_pct", "p99", "max_value"),
    ),
    "shapes": ("measure", "''", _identity_mapping("skewness", "kurtosis")),
    "raw_boxes": ("measure", "''", _identity_mapping("outliers")),
    "correlations": ("measure_a", "measure_b", {"correlation": "r"}),
    "raw_histograms": ("measure", "bin_no", {"histogram": "trips"}),
    "top_categories": ("column_name", "rank_no", {"category": "trips"}),
    "demand_by_hour": ("'pickup_datetime'", "hour_of_day", {"hour": "trips"}),
    "demand_by_weekday": ("'pickup_datetime'", "day_name", {"weekday": "trips"}),
}


def explore_quickly(workspace: Workspace, raw_path: str) -> DataFrame:
    """Write and return a report of null rates, skewness and high correlations."""
    report_df = profiling.quick_report(read_raw(workspace.spark, raw_path))
    return workspace.write("quick_report", report_df)


def explore_fully(workspace: Workspace, raw_path: str) -> DataFrame:
    """Write all exploration tables and return their statistics as (section, subject, item, value) rows."""
    raw_df = read_raw(workspace.spark, raw_path)
    counts = profiling.RawCounts(raw_df)
    tables = {
        "column_overview": profiling.column_overview(raw_df, counts),
        "shapes": profiling.compute_shape_statistics(raw_df, counts),
        "correlations": profiling.correlation_matrix(raw_df),
        "top_categories": profiling.top_categories(raw_df, counts=counts),
    }
    if "pickup_datetime" in raw_df.columns:
        tables["demand_by_hour"] = demand.count_pickups_by_hour(
            raw_df, counts=counts.codes
        )
        tables["demand_by_weekday"] = demand.count_pickups_by_weekday(
            raw_df, counts=counts.codes
        )
    measure_profile = profiling.MeasureProfile(raw_df, counts)
    tables["numeric_summary"] = measure_profile.summary()
    tables["raw_boxes"] = measure_profile.boxes()
    tables["raw_histograms"] = measure_profile.histograms()
    return _build_long_report(workspace.write_all(tables))


def _build_long_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    unpivoted_dfs = []
    for name, df in tables.items():
        subject, item, sections = REPORT_LAYOUT[name]
        row_exprs = (
            {
                "section": f"'{section}'",
                "subject": subject,
                "item": f"string({item})",
                "value": f"double({column})",
            }
            for section, column in sections.items()
        )
        unpivoted_dfs.append(df.selectExpr(explode_rows(row_exprs)))
    return union_all(unpivoted_dfs)
