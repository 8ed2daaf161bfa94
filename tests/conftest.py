"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root(scale: str) -> str:
    """Folder of one test-data scale (``sf0.001``, ``sf0.01``, ``odd``) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tradelens-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tradelens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def small_root():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def odd_root():
    return data_root("odd")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="tradelens-run-")


@pytest.fixture(scope="session")
def earlier_root(spark, small_root):
    """The extracts as they were on 2018-06-15: later orders are missing, orders paid since then are still unpaid."""
    from tradelens.functions.time import local_instant_epoch

    root = tempfile.mkdtemp(prefix="tradelens-earlier-")
    until = local_instant_epoch("2018-06-15 00:00:00")
    for name in os.listdir(small_root):
        if name not in ("trade_orders.parquet", "sub_orders.parquet"):
            os.symlink(os.path.join(small_root, name), os.path.join(root, name))
    orders = spark.read.parquet(f"{small_root}/trade_orders.parquet").where(F.col("created_at") < until)
    changed = F.col("updated_at") >= until
    orders.withColumns({"status": F.when(changed, 1).otherwise(F.col("status")).cast("bigint"),
                        "updated_at": F.when(changed, F.col("created_at")).otherwise(F.col("updated_at"))}) \
        .write.parquet(f"{root}/trade_orders.parquet")
    spark.read.parquet(f"{small_root}/sub_orders.parquet").where(F.col("created_at") < until) \
        .write.parquet(f"{root}/sub_orders.parquet")
    return root
