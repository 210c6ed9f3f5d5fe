"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os
import tempfile
import time

import duckdb
import pytest

from changeflow.session import build_session

# Instants collected from Spark are rendered in the process's zone; use UTC.
os.environ["TZ"] = "UTC"
time.tzset()

TOPIC_TABLES = ("order_topic", "shipment_topic", "product_topic", "order_extract",
                "shipment_extract", "order_submissions")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="changeflow-tests-")
    s = build_session("local[4]", app="changeflow-tests", shuffle_partitions=4,
                      extra={"spark.checkpoint.dir": checkpoints})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def tmp_root():
    return tempfile.mkdtemp(prefix="changeflow-run-")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TOPIC_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con
