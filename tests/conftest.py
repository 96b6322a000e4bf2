"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reviewlens.session import RECOMMENDED_CONF


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (SparkSession.builder.master("local[*]")
               .appName("reviewlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config(map=RECOMMENDED_CONF)
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    session.conf.set("spark.reviewlens.output.dir", str(tmp_path_factory.mktemp("results")))
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def sf_medium() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(data_root() / "odd")
