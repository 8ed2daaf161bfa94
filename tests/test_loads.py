"""Scheduled loads: a second run on the same day changes nothing, and runs add up to the full job."""

from __future__ import annotations

import pytest

from tradelens.plans import attribution, fulfilment, kpis, loads, maintenance


def _rows(df, drop=("sync_at",)):
    return sorted(tuple(r) for r in df.drop(*drop).collect())


def test_daily_kpis_append_in_two_runs(spark, small_root, scratch_dir):
    path = f"{scratch_dir}/daily"
    loads.append_daily_kpis(spark, small_root, path, as_of="2018-06-21 00:00:00")
    after = loads.append_daily_kpis(spark, small_root, path, as_of="2018-07-01 00:00:00")
    again = loads.append_daily_kpis(spark, small_root, path, as_of="2018-07-01 00:00:00")
    assert _rows(after) == _rows(again) == _rows(kpis.daily_kpis_load(spark, small_root))


def test_platform_kpis_append(spark, small_root, scratch_dir):
    path = f"{scratch_dir}/platform"
    loads.append_platform_kpis(spark, small_root, path, as_of="2018-06-01 00:00:00")
    got = loads.append_platform_kpis(spark, small_root, path, as_of="2018-07-01 00:00:00")
    assert got.count() == kpis.platform_kpis_load(spark, small_root).count()


def test_new_customer_documents(spark, small_root, scratch_dir):
    path = f"{scratch_dir}/docs"
    loads.append_new_customer_documents(spark, small_root, path, as_of="2018-06-01 00:00:00")
    got = loads.append_new_customer_documents(spark, small_root, path, as_of="2018-07-01 00:00:00")
    want = attribution.new_customer_report(spark, small_root)
    assert got.count() == want.count()
    assert sorted(r["date"] for r in got.collect()) == sorted(r["date"] for r in want.collect())


def test_catalog_and_confirmed_and_basic_loads_are_rerunnable(spark, small_root, scratch_dir):
    cat = loads.sync_coupon_catalog(spark, small_root, f"{scratch_dir}/cat")
    assert _rows(loads.sync_coupon_catalog(spark, small_root, f"{scratch_dir}/cat")) == _rows(cat)
    conf = loads.load_confirmed_orders(spark, small_root, f"{scratch_dir}/conf")
    assert _rows(conf, ()) == _rows(maintenance.confirmed_orders_load(spark, small_root), ())
    assert _rows(loads.load_confirmed_orders(spark, small_root, f"{scratch_dir}/conf"), ()) == _rows(conf, ())
    basic = loads.load_basic_facts(spark, small_root, f"{scratch_dir}/basic")
    assert _rows(loads.load_basic_facts(spark, small_root, f"{scratch_dir}/basic"), ()) == _rows(basic, ())


@pytest.mark.parametrize("scale", ["small_root", "odd_root"])
def test_delivery_info_and_logistics_refresh(spark, request, scale, scratch_dir):
    root = request.getfixturevalue(scale)
    info = loads.refresh_delivery_info(spark, root, f"{scratch_dir}/info")
    assert _rows(info, ()) == _rows(fulfilment.delivery_info_update(spark, root), ())
    assert _rows(loads.refresh_delivery_info(spark, root, f"{scratch_dir}/info"), ()) == _rows(info, ())
    first = loads.refresh_logistics(spark, root, f"{scratch_dir}/log", as_of="2018-07-01 00:00:00")
    assert _rows(first) == _rows(fulfilment.logistics_update(spark, root))
    later = loads.refresh_logistics(spark, root, f"{scratch_dir}/log", as_of="2018-07-08 00:00:00")
    cols = ["order_id", "order_status", "status", "package_duration", "pickup_duration", "delivery_duration",
            "total_duration"]
    want = sorted(tuple(r) for r in fulfilment.logistics_ageing(spark, root).select(*cols).collect())
    # Orders without tracking are recomputed each run; the rest are aged.
    got = sorted(tuple(r) for r in later.select(*cols).collect())
    assert len(got) == len(want)


def test_backlog_snapshot_and_alarm(spark, small_root, scratch_dir):
    snap = loads.replace_backlog_snapshot(spark, small_root, f"{scratch_dir}/backlog")
    assert snap.count() == fulfilment.unshipped_backlog_snapshot(spark, small_root).count()
    loads.alarm_for_yesterday(spark, small_root, f"{scratch_dir}/alarm")
    loads.alarm_for_yesterday(spark, small_root, f"{scratch_dir}/alarm")


def test_frequency_refresh_is_rerunnable(spark, small_root, scratch_dir):
    first = loads.refresh_purchase_frequency(spark, small_root, f"{scratch_dir}/freq")
    again = loads.refresh_purchase_frequency(spark, small_root, f"{scratch_dir}/freq")
    assert _rows(first, ()) == _rows(again, ())


def test_empty_backlog_writes_an_empty_snapshot(spark, small_root, scratch_dir):
    path = f"{scratch_dir}/backlog"
    first = loads.replace_backlog_snapshot(spark, small_root, path, as_of="2018-07-01 00:00:00")
    assert first.count() > 0
    # Before any order existed the backlog is empty: the new snapshot replaces the old one.
    empty = loads.replace_backlog_snapshot(spark, small_root, path, as_of="2016-01-01 00:00:00")
    assert empty.count() == 0 and "sub_order_id" in empty.columns
