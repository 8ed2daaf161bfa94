"""Loads that write what changed: keyed tables, the nightly chain, the fact table's repair and purchase frequency."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradelens.operators.merge import newest_rows
from tradelens.plans import campaigns, kpis, loads, maintenance, warehouse
from tradelens.sources.storage import KeyedTable
from tradelens.sources.tables import ShopTables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_keyed_table_keeps_the_newest_row_and_reads_it_without_a_shuffle(spark, scratch_dir, monkeypatch):
    table = KeyedTable(spark, f"{scratch_dir}/t", StructType.fromDDL("id bigint, seen int, note string"), "id",
                       lambda rows: newest_rows(rows, ["id"], ["seen"]), buckets=3)
    assert not table.exists() and table.read().count() == 0
    first = spark.createDataFrame([(i, 1, "old") for i in range(20)] + [(None, 1, None)], "id bigint, seen int, note string")
    table.append(first)
    later = spark.createDataFrame([(3, 2, "new"), (4, 0, "late"), (99, 1, "added")], "id bigint, seen int, note string")
    table.append(later)
    table.append(later)
    want = _rows(first.where("id is null or id != 3").unionByName(later.where("id != 4")))
    assert _rows(table.read()) == want
    assert "Exchange" not in table.read()._jdf.queryExecution().executedPlan().toString()
    # A compaction that stops before it is logged leaves the table as it was.
    with monkeypatch.context() as stopped:
        stopped.setattr(type(spark), "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            table.compact()
    assert _rows(table.read()) == want and table.changes().count() == 27
    table.compact()
    assert _rows(table.read()) == want and table.changes().count() == len(want)
    # Another session finds the rows by the folder alone.
    again = KeyedTable(spark.newSession(), f"{scratch_dir}/t", table.schema, "id", table.merge)
    assert _rows(again.read()) == want


def test_nightly_chain_reads_new_days_and_stored_first_purchases(spark, earlier_root, small_root, scratch_dir):
    loads.run_nightly(spark, earlier_root, scratch_dir, as_of="2018-06-15 00:00:00", first_day="2018-06-01")
    before = _rows(spark.read.parquet(f"{scratch_dir}/platform-kpis"))
    found = loads.run_nightly(spark, small_root, scratch_dir, as_of="2018-07-01 00:00:00")
    assert set(before) < set(_rows(found)) and found.agg(F.max("day")).first()[0] == dt.date(2018, 6, 30)
    t = ShopTables(spark, small_root)
    lines = spark.read.parquet(f"{scratch_dir}/facts/lines").select("sub_order_id")
    facts = warehouse.fact_lines(t).join(lines, "sub_order_id", "left_semi")
    assert facts.count() == lines.count() < warehouse.fact_lines(t).count()
    want = kpis.platform_kpis_between(t, "2018-06-15", "2018-06-30", facts=facts)
    assert _rows(found.where("day >= '2018-06-15'").drop("sync_at")) == _rows(want)
    assert _rows(loads.run_nightly(spark, small_root, scratch_dir, as_of="2018-07-01 00:00:00")) == _rows(found)

    repaired = loads.repair_order_facts(spark, small_root, f"{scratch_dir}/facts").cache()
    stored = spark.read.parquet(f"{scratch_dir}/facts/lines")
    assert repaired.agg(F.sum("missing_lines")).first()[0] == stored.count() - lines.count() > 0
    assert _rows(stored.select("sub_order_id")) == _rows(warehouse.order_facts_load(spark, small_root).select("sub_order_id"))
    sales = kpis.daily_finance_of(warehouse.fact_lines(t)).join(repaired, "day").where("gmv != gmv_after or order_cnt != order_cnt_after")
    earlier = kpis.daily_finance_of(facts).join(repaired, "day").where("gmv != gmv_before or order_cnt != order_cnt_before")
    assert sales.count() == earlier.count() == 0
    assert loads.repair_order_facts(spark, small_root, f"{scratch_dir}/facts").count() == 0


def test_repair_joins_only_the_lines_that_it_adds(spark, small_root, scratch_dir, monkeypatch):
    whole = maintenance.dated_order_facts(ShopTables(spark, small_root)).cache()
    lost = whole.where("pmod(hash(sub_order_id), 7) = 0")
    maintenance.add_fact_lines(whole.where("pmod(hash(sub_order_id), 7) != 0"), scratch_dir)
    joined, build = [], maintenance.order_facts
    monkeypatch.setattr(maintenance, "order_facts", lambda *a, **k: joined.append(k.get("lines")) or build(*a, **k))
    assert loads.repair_order_facts(spark, small_root, scratch_dir).agg(F.sum("missing_lines")).first()[0] == lost.count() > 0
    assert [lines.select("id").distinct().count() for lines in joined if lines is not None] == [lost.count()]
    assert _rows(maintenance.read_order_facts(spark, scratch_dir, whole.schema)) == _rows(whole)


def test_late_payments_reach_the_purchase_frequency(spark, earlier_root, small_root, scratch_dir):
    first = loads.refresh_purchase_frequency(spark, earlier_root, scratch_dir)
    assert _rows(first) == _rows(campaigns.purchase_frequency_load(spark, earlier_root))
    want = _rows(campaigns.purchase_frequency_load(spark, small_root))
    assert _rows(loads.refresh_purchase_frequency(spark, small_root, scratch_dir)) == want
    assert _rows(loads.refresh_purchase_frequency(spark, small_root, scratch_dir)) == want
