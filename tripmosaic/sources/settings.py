"""Temporary Spark configuration overrides that restore the caller's session settings afterwards."""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_lock = threading.Lock()
_override_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_values: dict[tuple[SparkSession, str], str] = {}


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def enable_conf(spark: SparkSession, setting: str) -> AbstractContextManager:
    return overridden(spark, setting, "true")


@contextmanager
def overridden(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Override a session setting, restoring it when the last thread using the override exits.

    Use only for settings that affect performance or storage, not results.
    """
    key = spark, setting
    with _lock:
        if not _override_ref_counts[key]:
            _original_values[key] = spark.conf.get(setting)
            spark.conf.set(setting, value)
        _override_ref_counts[key] += 1
    try:
        yield
    finally:
        with _lock:
            _override_ref_counts[key] -= 1
            if not _override_ref_counts[key]:
                del _override_ref_counts[key]
                spark.conf.set(setting, _original_values.pop(key))
