"""Transfer fitted parameters and per-group results between the driver and Spark, enforcing a row limit."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmosaic.errors import InputError

MAX_SMALL_ROWS = 1_000_000


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows, using Arrow so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    _check_row_limit(len(records), "A literal table")
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_bounded_rows(df: DataFrame, description: str) -> list[Row]:
    """Collect all rows to the driver, raising ``InputError`` rather than truncating at the row limit."""
    rows = df.take(MAX_SMALL_ROWS + 1)
    _check_row_limit(len(rows), description)
    return rows


def collect_bounded_arrow(df: DataFrame, description: str) -> pa.Table:
    """Arrow variant of ``collect_bounded_rows``, for small results spread across many partitions."""
    table = df.repartition(1).limit(MAX_SMALL_ROWS + 1).toArrow()
    _check_row_limit(len(table), description)
    return table


def _check_row_limit(rows: int, description: str) -> None:
    if rows > MAX_SMALL_ROWS:
        raise InputError(
            f"{description} must not have more than {MAX_SMALL_ROWS:,} rows"
        )
