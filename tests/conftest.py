"""Shared fixtures: a local Spark session and the folder of test tables.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 table
folders (and ``odd``, a small copy with nulls, repeated rows and keys).
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fsledger-test-"))
    yield session
    session.stop()


@pytest.fixture
def entries_read(spark, tables, monkeypatch):
    """An accumulator of how often reports read a row of the test tables' entries, and the number of these."""
    from fsledger.plans.tables import InventoryTables

    entries, read = InventoryTables(spark, tables).entries(), spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(extension):
        read.add(1)
        return extension

    monkeypatch.setattr(InventoryTables, "entries", lambda _: entries.withColumn("extension", counted("extension")))
    return read, entries.count()
