"""Read raw trip files and conform them to the declared schema."""

import logging
import re
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmosaic.columns import FEED_TYPES, RAW_TYPES, USED_COLUMNS, existing_columns
from tripmosaic.errors import MissingInputError
from tripmosaic.operators.joins import lookup_join
from tripmosaic.operators.records import normalise
from tripmosaic.sources.files import parquet_layout

log = logging.getLogger(__name__)

# A generated trip_key packs the row index into the low bits and the file index into the high bits.
ROW_INDEX_BITS = 36
FILE_METADATA_EXPRS = (
    "url_decode(replace(_metadata.file_path, '+', '%2B')) AS _file",
    "_metadata.row_index AS _row",
)

MAX_CONCURRENT_FOOTER_READS = 32


@dataclass(frozen=True)
class SchemaDiff:
    """Differences between a file's columns and the columns used for cleaning."""

    dropped: tuple[str, ...]
    absent: tuple[str, ...]


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file, directory or glob, raising ``MissingInputError`` if no data is found."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise MissingInputError(path) from None
        raise


def list_raw_files(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted Parquet file paths for a file, directory or glob."""
    return sorted(map(unquote, read_parquet(spark, path).inputFiles()))


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read raw files, conforming their columns to the declared names and types.

    Columns are matched by name, case-insensitively, and schemas may differ between files. Unknown columns
    are dropped, and columns missing from every file are not added. Unless all files have a ``trip_key``,
    a surrogate key is generated from file name and row order.
    """
    raw_dfs = _read_by_schema(spark, path)
    if all("trip_key" in map(str.lower, raw_df.columns) for raw_df in raw_dfs):
        df = _conform_and_union(raw_dfs)
    else:
        df = _with_file_order_key(
            _conform_and_union(raw_dfs, *FILE_METADATA_EXPRS),
            sum(len(raw_df.inputFiles()) for raw_df in raw_dfs),
        )
    return df.selectExpr(*existing_columns(df, FEED_TYPES))


def read_files(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Read a list of files like ``read_raw``, adding ``_file`` and ``_row`` but no surrogate key."""
    return _conform_and_union(_read_file_groups(spark, files), *FILE_METADATA_EXPRS)


def get_schema_diff(raw_df: DataFrame) -> SchemaDiff:
    column_names = [name.lower() for name in raw_df.columns]
    return SchemaDiff(
        dropped=tuple(
            name for name in column_names if name not in ("trip_key", *USED_COLUMNS)
        ),
        absent=tuple(name for name in USED_COLUMNS if name not in column_names),
    )


def load_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Union raw files with different schemas, tagging each row with its ``source_table``.

    Missing columns are filled with nulls. Dropped and missing columns are logged for each schema.
    """
    source_dfs = []
    for source, path in paths.items():
        raw_df = read_raw(spark, path)
        column_exprs = (
            (
                name
                if name in raw_df.columns
                else f"CAST(NULL AS {RAW_TYPES[name]}) AS {name}"
            )
            for name in USED_COLUMNS
        )
        source_dfs.append(
            raw_df.selectExpr(f"'{source}' AS source_table", "trip_key", *column_exprs)
        )
    return normalise(reduce(DataFrame.unionByName, source_dfs))


def _read_by_schema(spark: SparkSession, path: str) -> list[DataFrame]:
    """Return one DataFrame per schema, since Spark would apply the first file's schema to all files."""
    raw_df = read_parquet(spark, path)
    files = raw_df.inputFiles()
    return (
        _read_file_groups(spark, sorted(map(unquote, files)))
        if len(files) > 1
        else [raw_df]
    )


def _read_file_groups(spark: SparkSession, files: Sequence[str]) -> list[DataFrame]:
    files_by_schema = {}
    with ThreadPoolExecutor(MAX_CONCURRENT_FOOTER_READS) as pool:
        for file, schema in zip(
            files, pool.map(partial(parquet_layout, spark), files), strict=True
        ):
            files_by_schema.setdefault(schema, []).append(
                re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file)
            )
    return [spark.read.parquet(*paths) for paths in files_by_schema.values()]


def _conform_and_union(raw_dfs: Sequence[DataFrame], *extra_exprs: str) -> DataFrame:
    conformed_dfs = (_conform_schema(raw_df, extra_exprs) for raw_df in raw_dfs)
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), conformed_dfs
    )


def _conform_schema(raw_df: DataFrame, extra_exprs: Sequence[str]) -> DataFrame:
    schema_diff = get_schema_diff(raw_df)
    files = raw_df.inputFiles()
    log.info(
        "%d file(s) like %s: dropped %s; absent %s",
        len(files),
        min(files),
        [*schema_diff.dropped],
        [*schema_diff.absent],
    )
    original_names = {name.lower(): name for name in raw_df.columns}
    return raw_df.selectExpr(
        *(
            f"CAST({original_names[name]} AS {data_type}) AS {name}"
            for name, data_type in FEED_TYPES.items()
            if name in original_names
        ),
        *extra_exprs,
    )


def _with_file_order_key(df: DataFrame, num_files: int) -> DataFrame:
    """Add a ``trip_key`` from file and row index, which is stable across retries and repartitioning."""
    paths_df = df.select("_file").distinct()
    file_index_df = paths_df.selectExpr(
        "_file", "row_number() OVER (ORDER BY _file) - 1L AS _file_no"
    )
    trip_key = F.expr(f"shiftleft(_file_no, {ROW_INDEX_BITS}) + _row")
    return lookup_join(df, file_index_df, ["_file"], num_files).withColumn(
        "trip_key", trip_key
    )
