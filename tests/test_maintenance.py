"""Maintenance jobs against reference SQL; merge, patch and incremental operators on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tradelens.operators import incremental as inc
from tradelens.operators import merge
from tradelens.plans import catalog
from tradelens.plans import maintenance as m

CASES = [
    (m.order_facts_basic_load, m.ORDER_FACTS_BASIC_SQL),
    (m.confirmed_orders_load, m.CONFIRMED_ORDERS_SQL),
    (m.refund_patch, m.REFUND_PATCH_SQL),
    (m.conform_schema, m.CONFORM_SCHEMA_SQL),
    (m.high_water_marks, m.HIGH_WATER_MARKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("scale", ["small_root", "odd_root"])
def test_matches_reference_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_same_rows(job(spark, root), root, sql)


def test_insert_ignore_keeps_stored_rows_and_is_rerunnable(spark):
    stored = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    batch = spark.createDataFrame([(2, "x"), (3, "c"), (3, "c")], "id bigint, v string")
    once = merge.insert_ignore(stored, batch, ["id"])
    assert sorted(tuple(r) for r in once.collect()) == [(1, "a"), (2, "b"), (3, "c")]
    twice = merge.insert_ignore(once, batch, ["id"])
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def test_upsert_replaces_with_newest_including_nulls(spark):
    stored = spark.createDataFrame([(1, 5, "old"), (2, 5, "keep")], "k bigint, t bigint, v string")
    incoming = spark.createDataFrame([(1, 6, "mid"), (1, 9, None), (3, 1, "new")], "k bigint, t bigint, v string")
    got = sorted(tuple(r) for r in merge.upsert(stored, incoming, ["k"], ["t"], origin="o").collect())
    assert got == [(1, 9, None, "replaced"), (2, 5, "keep", "stored"), (3, 1, "new", "inserted")]


def test_update_columns_never_inserts(spark):
    stored = spark.createDataFrame([(1, "a", None), (2, "b", "c")], "id bigint, name string, ch string")
    patch = spark.createDataFrame([(1, "A", "x"), (2, "B", "y"), (9, "Z", "z")], "id bigint, name string, ch string")
    got = sorted(tuple(r) for r in merge.update_columns(stored, patch, ["id"], ["name", "ch"],
                                                         guard=F.col("ch").isNull(), flag="f").collect())
    assert got == [(1, "A", "x", True), (2, "b", "c", False)]


def test_incremental_cursors(spark):
    target = spark.createDataFrame([(1,), (5,)], "id bigint")
    source = spark.createDataFrame([(i,) for i in range(1, 9)], "id bigint")
    assert sorted(r["id"] for r in inc.incremental_by_id(source, target).collect()) == [6, 7, 8]
    empty = spark.createDataFrame([], "id bigint")
    assert inc.incremental_by_id(source, empty, floor=None).count() == 8
    days = spark.createDataFrame([(dt.date(2018, 6, 30),)], "day date")
    assert inc.incremental_days(lambda s, e: None, days, dt.date(2018, 6, 30), dt.date(2017, 1, 1)) is None


def test_lookback_cursor(spark):
    rows = [(100, 1, dt.datetime(2018, 6, 1, 10)), (201, 2, dt.datetime(2018, 6, 2, 9)),
            (301, 3, dt.datetime(2018, 6, 3, 12)), (302, 3, dt.datetime(2018, 6, 3, 12))]
    stored = spark.createDataFrame(rows, "sub_order_id bigint, order_id bigint, order_at timestamp_ntz")
    # Newest is 06-03 12:00; lines before 06-02 12:00 are 100 and 201; the highest line id is 201 -> order 2.
    assert inc.lookback_cursor(stored) == 2


def test_snapshot_diff(spark):
    item = "struct<id:bigint,name:string,price:bigint>"
    snaps = spark.createDataFrame(
        [(dt.date(2018, 6, 29), [(1, "a", 10), (2, "b", 20)], 2), (dt.date(2018, 6, 30), [(2, "b", 21), (3, "c", 30)], 2)],
        f"day date, items array<{item}>, item_count bigint")
    got = sorted(tuple(r) for r in catalog.snapshot_diff_of(snaps, "2018-06-30").collect())
    assert got == [("delisted", 1, "a", 10, 2, 2), ("listed", 3, "c", 30, 2, 2)]
    with pytest.raises(ValueError):
        catalog.snapshot_diff_of(snaps, "2018-06-29")


def test_fact_table_load_is_rerunnable(spark, small_root, scratch_dir):
    path = f"{scratch_dir}/facts"
    first = m.load_order_facts(spark, small_root, path)
    n = first.count()
    again = m.load_order_facts(spark, small_root, path)
    assert again.count() == n
    assert again.select("sub_order_id").distinct().count() == n
