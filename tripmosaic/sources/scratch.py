"""Materialise intermediate DataFrames in the cluster's shared checkpoint directory.

Results that are read more than once are written there as Parquet. Unlike a cache, a materialised copy
survives executor loss, supports column pruning, and gives the optimiser size statistics.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tripmosaic.errors import InputError
from tripmosaic.sources.files import resolve_hadoop_path
from tripmosaic.sources.settings import enable_conf

# Upstream shuffle files are no longer needed once a DataFrame is materialised.
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Scratch directories created by each session. Only directories tracked here are ever deleted.
_scratch_dirs_by_session: WeakKeyDictionary[SparkSession, set[str]] = (
    WeakKeyDictionary()
)
_scratch_dir_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_scratch_dirs: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session that runs in a single process may go without one, and then uses the temporary folder.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise InputError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a unique directory that is deleted when its ``scratch_scope`` or the application exits."""
    scratch_dir = f"{get_scratch_root(spark)}/tripmosaic-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    _scratch_dirs_by_session.setdefault(spark, set()).add(scratch_dir)
    if (scope_dirs := _scoped_scratch_dirs.get()) is not None:
        scope_dirs.append(scratch_dir)
    return scratch_dir


def materialise(frame: DataFrame, **options: str) -> DataFrame:
    """Write a DataFrame to scratch space and read it back. ``options`` are passed to the Parquet writer."""
    spark = frame.sparkSession
    scratch_dir = create_scratch_dir(spark)
    with enable_conf(spark, SHUFFLE_CLEANUP_KEY):
        frame.write.options(**options).parquet(f"{scratch_dir}/rows")
    materialised_df = spark.read.schema(frame.schema).parquet(f"{scratch_dir}/rows")
    _scratch_dir_by_df[materialised_df] = scratch_dir
    return materialised_df


def release_materialised(materialised_df: DataFrame) -> None:
    """Delete the scratch files backing a DataFrame returned by ``materialise``."""
    _delete_scratch_dir(
        materialised_df.sparkSession, _scratch_dir_by_df.pop(materialised_df)
    )


@contextmanager
def temporary_copy(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialise a DataFrame and delete its scratch files when the context exits."""
    materialised_df = materialise(frame)
    try:
        yield materialised_df
    finally:
        release_materialised(materialised_df)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete all scratch directories created inside the context when it exits.

    Yields a variant of ``materialise`` for results that must outlive the scope.
    """
    parent_dirs = _scoped_scratch_dirs.get()
    scope_dirs = []

    def materialise_result(frame: DataFrame, **options: str) -> DataFrame:
        materialised_df = materialise(frame, **options)
        scope_dirs.remove(_scratch_dir_by_df[materialised_df])
        if parent_dirs is not None:
            parent_dirs.append(_scratch_dir_by_df[materialised_df])
        return materialised_df

    token = _scoped_scratch_dirs.set(scope_dirs)
    try:
        yield materialise_result
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch_dir in scope_dirs:
            _delete_scratch_dir(spark, scratch_dir)


def release_scratch(spark: SparkSession) -> None:
    """Delete a long-lived session's scratch directories, invalidating any DataFrames that read them."""
    for scratch_dir in list(_scratch_dirs_by_session.get(spark, ())):
        _delete_scratch_dir(spark, scratch_dir)


def _delete_scratch_dir(spark: SparkSession, scratch_dir: str) -> None:
    if scratch_dir in _scratch_dirs_by_session[spark]:
        _scratch_dirs_by_session[spark].remove(scratch_dir)
        file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)
