"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from epimart.runtime import session_builder
from epimart.sources.catalog import CatalogDatabase
from tests.awkward_tables import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        session_builder("epimart tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession):
    """Override session settings for the duration of one test."""
    previous = {}

    def set_conf(key: str, value: str) -> None:
        previous.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in previous.items():
        spark.conf.set(key, value)


@pytest.fixture
def stopped_at(monkeypatch):
    """Patch a method to raise ``InterruptedError`` after ``fail_after`` calls, and expect it."""

    @contextmanager
    def inject_failure(target_class: type, method_name: str, fail_after: int = 0):
        original_method = getattr(target_class, method_name)
        call_counter = count()

        def call_or_fail(*args):
            if next(call_counter) >= fail_after:
                raise InterruptedError
            return original_method(*args)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(target_class, method_name, call_or_fail)
            yield

    return inject_failure


@pytest.fixture
def database(spark: SparkSession) -> CatalogDatabase:
    return CatalogDatabase.scratch(spark, "test")


@pytest.fixture
def mart_table(spark: SparkSession):
    return CatalogDatabase.scratch(spark, "reporting").table("country_mart")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(small_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_tables(small_dir, tmp_path_factory.mktemp("empty"))
