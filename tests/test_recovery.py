"""Loads that stop part-way, late updates, and independence from session settings. Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tradelens.operators.reports import period_bounds
from tradelens.plans import fulfilment, maintenance, reports, warehouse
from tradelens.sources.tables import ShopTables

FACTS = ["sub_order_id", "pin_status", "pin_event_id", "refund_at"]


class Stopped(Exception):
    pass


def stale_store(spark, root, path):
    """Stored lines of the older orders, as they were before any later refund."""
    facts = warehouse.order_facts(ShopTables(spark, root)).select(
        *maintenance.FACT_COLUMNS, F.to_date("order_at").alias("order_date"))
    middle = facts.agg(F.percentile_approx("order_id", 0.7)).first()[0]
    seen = facts.where(F.col("order_id") <= middle)
    before = F.to_timestamp_ntz(F.lit("2018-03-01 00:00:00"))
    seen = seen.withColumn("refund_at", F.when(F.col("refund_at") < before, F.col("refund_at")))
    seen.write.partitionBy("order_date").parquet(f"{path}/lines")


def rows(df):
    return sorted(map(str, df.select(*FACTS).collect()))


@pytest.mark.parametrize("writes", [0, 1])
def test_a_stopped_fact_load_loses_no_refund(spark, small_root, tmp_path, monkeypatch, writes):
    whole, stopped = str(tmp_path / "whole"), str(tmp_path / "stopped")
    stale_store(spark, small_root, whole)
    stale_store(spark, small_root, stopped)
    expected = rows(maintenance.load_order_facts(spark, small_root, whole))
    write, done = DataFrameWriter.parquet, []

    def stop(self, path, *args, **kwargs):
        if len(done) == writes:
            raise Stopped
        done.append(path)
        return write(self, path, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(DataFrameWriter, "parquet", stop)
        with pytest.raises(Stopped):
            maintenance.load_order_facts(spark, small_root, stopped)
    assert rows(maintenance.load_order_facts(spark, small_root, stopped)) == expected


@pytest.mark.parametrize("times", [(100, 200), (200, 100)])
def test_the_newest_tracking_row_wins(spark, times):
    messages = spark.createDataFrame([(1, t, f"at {t}") for t in times], "order_id bigint, updated_at bigint, msg string")
    assert [tuple(r) for r in fulfilment.latest_tracking(messages).collect()] == [(1, 200, "at 200")]


def test_replicas_are_created_then_extended(spark, tmp_path):
    path = str(tmp_path / "copy")
    for end, expected in ((5, 5), (8, 8), (8, 8)):
        maintenance.append_replicas([(spark.range(end), path)])
        assert spark.read.parquet(path).count() == expected


@pytest.mark.parametrize("setting, values", [("spark.sql.session.timeZone", ("UTC", "Asia/Shanghai")), ("spark.sql.ansi.enabled", ("true", "false"))])
def test_results_do_not_depend_on_the_session(spark, small_root, setting, values):
    found, kept = [], spark.conf.get(setting)
    try:
        for value in values:
            spark.conf.set(setting, value)
            found.append([sorted(map(str, job(spark, small_root).collect()))
                          for job in (reports.merchant_orders_report, warehouse.category_path_report)])
    finally:
        spark.conf.set(setting, kept)
    assert found[0] == found[1]


def test_month_spans_shift_as_a_whole():
    assert period_bounds("2018-03-31", [2], natural=False) == [(1, dt.date(2018, 1, 31), dt.date(2018, 3, 31))]
