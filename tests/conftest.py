"""Shared fixtures: one local Spark session for the whole run, with its output
and checkpoint folders in a fresh temporary folder."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
sys.path.insert(0, str(ROOT))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 archives (and ``odd``)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def scratch() -> Path:
    return Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))


@pytest.fixture(scope="session")
def spark(scratch):
    from pyspark.sql import SparkSession

    builder = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.warehouse.dir", str(scratch / "warehouse"))
               .config("spark.teamscore.outputDir", str(scratch / "out")))
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", str(scratch / "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def out_dir(spark, scratch, request):
    """A fresh output folder for one test, set as the session's output folder."""
    d = Path(tempfile.mkdtemp(prefix="out-", dir=str(scratch)))
    old = spark.conf.get("spark.teamscore.outputDir")
    spark.conf.set("spark.teamscore.outputDir", str(d))
    yield d
    spark.conf.set("spark.teamscore.outputDir", old)
