"""Shared SparkSession and input table fixtures."""

import os

import pytest
from pyspark.sql import SparkSession

from isotherm.operators.joins import BROADCAST_CONFIG_KEY
from isotherm.session import build_session
from isotherm.sources.tables import Tables
from tests import concurrency
from tests.awkward_tables import write_edge_case_tables


def pytest_configure(config) -> None:
    config.pluginmanager.register(concurrency)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Disable the optimizing JIT compiler, which only adds overhead to thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the time zone, so use one with a half-hour offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Fail on codegen compilation errors instead of falling back to slower execution.
        "spark.sql.codegen.fallback": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("isotherm-tests", spark_conf)


@pytest.fixture(scope="session")
def tiny(spark) -> Tables:
    return Tables(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001")


@pytest.fixture(scope="session")
def sample(spark) -> Tables:
    return Tables(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.01")


@pytest.fixture(scope="session")
def as_if_large(spark) -> SparkSession:
    """Return a session that simulates large tables by disabling broadcasts and partition coalescing."""
    session = spark.newSession()
    session.conf.set(BROADCAST_CONFIG_KEY, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def awkward(as_if_large, tmp_path_factory) -> Tables:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return Tables(as_if_large, str(data_dir))
