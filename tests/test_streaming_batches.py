"""Streams fed one file per micro-batch reach the same final results as the batch jobs."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from tradelens.plans import fulfilment, kpis, maintenance, warehouse
from tradelens.sources.tables import SCHEMAS
from tradelens.streaming import jobs


@pytest.fixture(scope="module")
def split_root(spark, small_root, tmp_path_factory):
    """A copy of the extracts whose order lines and tracking rows are split into three files each,
    by order-id range (ids rise with time), so streams see several micro-batches."""
    root = str(tmp_path_factory.mktemp("split"))
    for name in SCHEMAS:
        df = spark.read.schema(SCHEMAS[name]).parquet(f"{small_root}/{name}.parquet")
        if name in ("sub_orders", "delivery_messages", "refunds"):
            # Files arrive in time order: each range is written after the previous one, so the
            # stream (which takes files by modification time) reads them oldest first.
            cuts = df.approxQuantile("order_id", [1 / 3, 2 / 3], 0.0)
            bounds = [(None, cuts[0]), (cuts[0], cuts[1]), (cuts[1], None)]
            for lo, hi in bounds:
                part = df.where((F.col("order_id") > lo) if lo is not None else F.lit(True))
                part = part.where((F.col("order_id") <= hi) if hi is not None else F.lit(True))
                part.coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")
                time.sleep(1.1)
        else:
            df.coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def _rows(df, cols=None):
    df = df if cols is None else df.select(*cols)
    return sorted(tuple(r) for r in df.collect())


def test_fact_stream_in_batches(spark, split_root, tmp_path):
    cols = ["sub_order_id", "order_id", "order_at", "pay_id", "source", "platform_coupon_id", "refund_at"]
    got = jobs.stream_order_facts_to(spark, split_root, str(tmp_path), files_per_batch=1)
    assert _rows(got, cols) == _rows(warehouse.order_facts_load(spark, split_root), cols)


def test_finance_stream_in_batches(spark, split_root, tmp_path):
    facts = warehouse.fact_lines(warehouse.ShopTables(spark, split_root))
    last = facts.agg(F.max("order_at")).first()[0]
    want = kpis.daily_finance(spark, split_root).where(
        F.date_add("day", 1).cast("timestamp_ntz") <= F.lit(last - dt.timedelta(days=1)))
    got = jobs.stream_daily_finance_to(spark, split_root, str(tmp_path), files_per_batch=1)
    assert _rows(got) == _rows(want)


def test_tracking_stream_in_batches(spark, split_root, tmp_path):
    cols = ["order_id", "delivery_status", "updated_at", "package_time", "delivery_time", "finish_time"]
    got = jobs.stream_tracking_latest_to(spark, split_root, str(tmp_path), files_per_batch=1)
    assert _rows(got, cols) == _rows(fulfilment.delivery_info_update(spark, split_root), cols)


def test_refund_stream_in_batches(spark, split_root, tmp_path):
    want = maintenance.refund_patch(spark, split_root).where("refund_at IS NOT NULL")
    got = jobs.stream_refund_patch_to(spark, split_root, str(tmp_path), files_per_batch=1).where("refund_at IS NOT NULL")
    assert _rows(got, ["sub_order_id", "refund_at"]) == _rows(want, ["sub_order_id", "refund_at"])


def test_alarm_stream_in_batches(spark, split_root, tmp_path):
    facts = warehouse.fact_lines(warehouse.ShopTables(spark, split_root))
    last = facts.agg(F.max("order_at")).first()[0]
    want = fulfilment.order_alarm(spark, split_root).where(
        F.date_add("day", 1).cast("timestamp_ntz") <= F.lit(last - dt.timedelta(days=1)))
    got = jobs.stream_order_alarm_to(spark, split_root, str(tmp_path), files_per_batch=1)
    assert _rows(got) == _rows(want)
