import os
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import SparkSession

from tests.compare import sql_to_matrix
from tests.samples import write_edge_case_tables
from tripmosaic.operators import joins
from tripmosaic.queries import features_sql
from tripmosaic.sources.workspace import Workspace


def sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving time, to expose time zone dependencies.

    The tests run thousands of tiny jobs, so the JVM is tuned for fast compilation over peak performance.
    """
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.driver.memory", "3g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to the smallest sample dataset."""
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_data_dir() -> str:
    """Return the path to a sample dataset whose trip count exceeds the sample and sketch sizes."""
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small synthetic dataset in which nearly every row is an edge case, and return its path."""
    directory = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(directory)
    return str(directory)


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture(scope="session", params=["data_dir", "awkward_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def scaled_points(any_dir) -> np.ndarray:
    """Return the scaled features of ``any_dir``, sorted by key and computed without Spark."""
    return sql_to_matrix(any_dir, features_sql.SCALE_FEATURES)[1]


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins so that every join uses the code path for large tables."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
