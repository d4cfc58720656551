"""Shared fixtures for the Spark session and marketplace test data."""

import functools
import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from aislerank.operators import candidates, features
from tests.marketplace import write_edge_case_marketplace


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # These settings reduce planning and compilation time, which dominates on small inputs. The
    # time zone had DST transitions at midnight, which checks that results don't depend on it.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "10000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    """Write the sample marketplace data with added edge-case rows and return its directory."""
    output_dir = tmp_path_factory.mktemp("marketplace")
    write_edge_case_marketplace(Path(os.environ["TEST_DATA_DIR"], "sf0.01"), output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))
