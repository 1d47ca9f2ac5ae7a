"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from slipgauge import Warehouse, get_session
from slipgauge.graph.blocks import EDGES_PER_BLOCK_KEY
from slipgauge.operators.skew import HEAVY_KEY_ROWS
from tests.messy import generate_messy_tables
from tests.support import write_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to a sample portfolio of 100 projects."""
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Path to a portfolio of 1,000 projects, large enough to evaluate model quality."""
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Path to a small portfolio with many nulls, duplicates, ties, extreme IDs and orphan keys."""
    return write_folder(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def split_everything(spark):
    """Lower thresholds so small inputs exercise the skewed-key and multi-block graph code paths."""
    spark.conf.set(HEAVY_KEY_ROWS, "12")
    spark.conf.set(EDGES_PER_BLOCK_KEY, "32")
    yield
    spark.conf.unset(HEAVY_KEY_ROWS)
    spark.conf.unset(EDGES_PER_BLOCK_KEY)
