"""Streams against their batch jobs: the final result of a stream equals the batch rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tradelens.plans import fulfilment, kpis, maintenance, warehouse
from tradelens.streaming import jobs


def _rows(df, cols=None):
    df = df if cols is None else df.select(*cols)
    return sorted(tuple(r) for r in df.collect())


def _closed(df, facts):
    last = facts.agg(F.max("order_at")).first()[0]
    cut = (last - dt.timedelta(days=1)).date()
    # A day is closed when its end (next day 00:00) is at most the newest event time less a day.
    return df.where(F.date_add("day", 1).cast("timestamp_ntz") <= F.lit(last - dt.timedelta(days=1))), cut


def test_stream_facts_equal_batch_and_survive_restart(spark, small_root, scratch_dir):
    cols = ["sub_order_id", "order_id", "order_at", "pay_id", "user_id", "sku_id", "source", "platform_coupon_id",
            "refund_at"]
    want = _rows(warehouse.order_facts_load(spark, small_root), cols)
    first = jobs.stream_order_facts_to(spark, small_root, scratch_dir)
    assert _rows(first, cols) == want
    again = jobs.stream_order_facts_to(spark, small_root, scratch_dir)
    assert _rows(again, cols) == want


def test_stream_daily_finance_emits_closed_days(spark, odd_root, scratch_dir):
    facts = warehouse.fact_lines(warehouse.ShopTables(spark, odd_root))
    want, _ = _closed(kpis.daily_finance(spark, odd_root), facts)
    got = jobs.stream_daily_finance_to(spark, odd_root, scratch_dir)
    assert _rows(got) == _rows(want)


def test_stream_alarm_emits_closed_days(spark, small_root, scratch_dir):
    facts = warehouse.fact_lines(warehouse.ShopTables(spark, small_root))
    want, _ = _closed(fulfilment.order_alarm(spark, small_root), facts)
    got = jobs.stream_order_alarm_to(spark, small_root, scratch_dir)
    assert _rows(got) == _rows(want)


def test_stream_tracking_equals_delivery_info(spark, odd_root, scratch_dir):
    cols = ["order_id", "delivery_status", "updated_at", "package_time", "delivery_time", "finish_time"]
    want = _rows(fulfilment.delivery_info_update(spark, odd_root), cols)
    assert _rows(jobs.stream_tracking_latest_to(spark, odd_root, scratch_dir), cols) == want
    assert _rows(jobs.stream_tracking_latest_to(spark, odd_root, scratch_dir), cols) == want


def test_stream_refunds_equal_refund_patch(spark, odd_root, scratch_dir):
    want = _rows(maintenance.refund_patch(spark, odd_root).where("refund_at IS NOT NULL"), ["sub_order_id", "refund_at"])
    got = jobs.stream_refund_patch_to(spark, odd_root, scratch_dir).where("refund_at IS NOT NULL")
    assert _rows(got, ["sub_order_id", "refund_at"]) == want


def test_stream_copy_resumes_without_repeats(spark, small_root, scratch_dir):
    first = jobs.stream_copy_to(spark, small_root, "trade_orders", scratch_dir)
    again = jobs.stream_copy_to(spark, small_root, "trade_orders", scratch_dir)
    source = warehouse.ShopTables(spark, small_root).trade_orders
    assert _rows(first) == _rows(again) == _rows(source)
