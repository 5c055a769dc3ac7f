"""Ingest raw files, which are published without a trip id, and assign each record a stable surrogate key."""

import logging
from pathlib import PurePosixPath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmosaic.columns import RAW_TYPES, to_ddl
from tripmosaic.errors import InputError
from tripmosaic.operators.records import nan_as_null
from tripmosaic.sources.ledger import Ledger
from tripmosaic.sources.raw import ROW_INDEX_BITS, list_raw_files, read_files
from tripmosaic.sources.small import collect_bounded_rows, create_small_df
from tripmosaic.sources.workspace import Workspace

log = logging.getLogger(__name__)

IMPORTED_TYPES = {"source_file": "string", "row_no": "bigint", **RAW_TYPES}


def import_files(
    workspace: Workspace, *paths: str, table: str = "imported"
) -> DataFrame:
    """Append any new files under ``paths`` and return all records imported so far.

    Files are identified by name without the extension, so the import is idempotent. Keys are immutable and
    increase by import order, then file name, then row. The table directory is plain Parquet and can be
    passed to the cleaning step as its raw path.
    """
    spark = workspace.spark
    ledger = Ledger(
        workspace, table, StructType.fromDDL(to_ddl(IMPORTED_TYPES)), fanout=None
    )
    files = {file for path in paths for file in list_raw_files(spark, path)}
    files_by_stem = {PurePosixPath(file).stem: file for file in files}
    if len(files_by_stem) < len(files):
        raise InputError("Raw files are known by their names, which must all differ")

    imported_files_df = (
        ledger.read()
        .filter("row_no = 0")
        .selectExpr("source_file", f"shiftright(trip_key, {ROW_INDEX_BITS})")
    )
    imported_file_ids = dict(
        collect_bounded_rows(imported_files_df, "The list of imported files")
    )
    new_stems = sorted(files_by_stem.keys() - imported_file_ids.keys())
    log.info(
        "Importing %d files; %d are there already",
        len(new_stems),
        len(files) - len(new_stems),
    )
    if new_stems:
        indexed_stems = enumerate(
            new_stems, max(imported_file_ids.values(), default=-1) + 1
        )
        rows = [
            (PurePosixPath(files_by_stem[stem]).name, stem, file_id)
            for file_id, stem in indexed_stems
        ]
        manifest_df = create_small_df(
            spark, rows, "file_name string, source_file string, file_no bigint"
        )
        records_df = (
            read_files(spark, [files_by_stem[stem] for stem in new_stems])
            .withColumn("file_name", F.substring_index("_file", "/", -1))
            .join(F.broadcast(manifest_df), "file_name")
            .withColumns(
                {
                    "row_no": F.col("_row"),
                    "trip_key": F.expr(f"shiftleft(file_no, {ROW_INDEX_BITS}) + _row"),
                }
            )
        )
        ledger.add(nan_as_null(records_df))
    return ledger.read()
