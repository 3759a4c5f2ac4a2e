"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark import SparkConf

from burstmatch.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def scratch_checkpoints() -> dict[str, str]:
    """A fresh local checkpoint folder, unless Spark's defaults name one."""
    if SparkConf().contains("spark.checkpoint.dir"):
        return {}
    return {"spark.checkpoint.dir": tempfile.mkdtemp(prefix="run-", dir="/tmp")}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app="burstmatch-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        **scratch_checkpoints(),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def workdir():
    """A fresh scratch folder for one test."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_medium() -> str:
    return os.path.join(data_root(), "sf0.01")
