"""Reshaping helpers: unpivot, union, fill in missing groups and select the top N rows per group."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tripmosaic.sources.small import create_small_df


def unpivot(
    df: DataFrame,
    columns: Sequence[str],
    variable_column: str = "measure",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot numeric columns to (``keep``..., ``variable_column``, value) rows, so one pass covers them all."""
    cast_df = df.selectExpr(
        *keep, *(f"double({column}) AS {column}" for column in columns)
    )
    return cast_df.unpivot(list(keep), list(columns), variable_column, "value")


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def fill_missing_groups(
    report_df: DataFrame,
    key_column: str,
    values: Sequence[str],
    zero: Sequence[str] = ("n",),
) -> DataFrame:
    """Ensure a report has a row for each of ``values``; added rows have 0 in ``zero`` columns and null elsewhere."""
    groups_df = create_small_df(
        report_df.sparkSession, [(value,) for value in values], f"{key_column} string"
    )
    return groups_df.join(report_df, key_column, "left").fillna(0, list(zero))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, numbered in ``rank_no``.

    Spark applies the limit in every task before the shuffle, so a group's size does not matter.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS rank_no"
    return df.selectExpr("*", rank_expr).filter(f"rank_no <= {top_n}")
