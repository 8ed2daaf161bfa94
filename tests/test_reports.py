"""Report operators and jobs against reference SQL and made-up rows."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tradelens.operators import reports as ops
from tradelens.plans import reports as r

CASES = [
    (r.table_report, r.TABLE_REPORT_SQL),
    (r.sku_name_filter, r.FILTER_CONTAINS_SQL),
    (r.fact_range_filter, r.FILTER_RANGES_SQL),
    (r.sorted_sku_page, r.SORTED_PAGE_SQL),
    (r.merchant_summary_row, r.SUMMARY_ROW_SQL),
    (r.scalar_metrics, r.SCALAR_METRICS_SQL),
    (r.daily_series_chart, r.DAILY_SERIES_SQL),
    (r.monthly_period_report, r.PERIOD_REPORT_SQL),
    (r.cumulative_period_report, r.PERIOD_REPORT_CUMULATIVE_SQL),
    (r.scan_traffic_documents, r.SCAN_TRAFFIC_SQL),
]


def test_sums_of_decimals_have_room(spark):
    page = spark.createDataFrame([(i, Decimal("99.5")) for i in range(5)], "id bigint, rate decimal(6,4)")
    assert ops.summary_row(page, ["rate"]).where("is_total").first()["rate"] == Decimal("497.5")


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("scale", ["small_root", "odd_root"])
def test_matches_reference_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_same_rows(job(spark, root), root, sql)


def test_bind_params():
    params = {"d": ops.Param("date", "2018-01-01"), "n": ops.Param("int"), "x": ops.Param("float", 1.5)}
    got = ops.bind_params(params, {"d": "yesterday", "n": " 42 ", "x": ""}, "2018-07-01 00:00:00")
    assert got == {"d": dt.date(2018, 6, 30), "n": 42, "x": 1.5}
    with pytest.raises(ValueError):
        ops.bind_params(params, {"n": "4x"}, "2018-07-01")
    with pytest.raises(ValueError):
        ops.bind_params(params, {"n": "1", "other": "2"}, "2018-07-01")
    with pytest.raises(ValueError):
        ops.bind_params(params, {}, "2018-07-01")


def test_param_query_runs(spark, small_root):
    rows = r.merchant_orders_report(spark, small_root).collect()
    assert all(row["merchant_id"] == 1007 and row["delivery_price"] >= 500 for row in rows)


def test_pages_tile_the_sorted_rows(spark):
    df = spark.createDataFrame([(i, (i * 7) % 5 if i % 4 else None) for i in range(53)], "id bigint, v bigint")
    order = [("v", False), ("id", False)]
    pages = [ops.paginate(df, order, p, 10).collect() for p in range(1, 7)]
    flat = [row for page in pages for row in page]
    assert [row["position"] for row in flat] == list(range(1, 54))
    everything = ops.paginate(df, order, 1, 0).collect()
    assert [tuple(x) for x in everything] == [tuple(x) for x in flat]


def test_period_bounds_chain_month_ends():
    got = ops.period_bounds("2018-03-31 10:00:00", [1, 1, 1], natural=False)
    assert [(s, e) for _, s, e in got] == [(dt.date(2017, 12, 28), dt.date(2018, 1, 28)),
                                           (dt.date(2018, 1, 28), dt.date(2018, 2, 28)),
                                           (dt.date(2018, 2, 28), dt.date(2018, 3, 31))]


def test_generic_table_report(spark, small_root):
    from tradelens.sources.tables import ShopTables

    orders = ShopTables(spark, small_root).trade_orders
    sql = "SELECT id, merchant_id, delivery_price, consignee FROM {o} WHERE status IN (2, 3) AND delivery_price >= :fee"
    out = ops.table_report(
        spark, sql, {"fee": ops.Param("int", 0)}, {"fee": "100"}, "2018-07-01", {"o": orders},
        filters=[ops.Filter("delivery_price", "number"), ops.Filter("consignee", "contains")],
        filter_values={"delivery_price": (None, 2000)}, order=[("delivery_price", True), ("id", False)],
        page=1, size=5, sum_cols=["delivery_price"])
    rows = out.collect()
    body = [r for r in rows if not r["is_total"]]
    total = [r for r in rows if r["is_total"]][0]
    assert len(body) <= 5 and total["delivery_price"] == sum(r["delivery_price"] for r in body)
    want = orders.where("status IN (2, 3) AND delivery_price BETWEEN 100 AND 2000").count()
    assert all(r["total_rows"] == want for r in rows)
    with pytest.raises(ValueError):
        ops.select_where(orders, None, [], {"nope": 1})


def test_cumulative_series(spark):
    df = spark.createDataFrame([(dt.date(2018, 6, 1),), (dt.date(2018, 6, 1),), (dt.date(2018, 6, 3),)], "day date")
    rows = ops.daily_series(spark, [ops.Series("n", df, "day", F.count("*"), 0)],
                            "2018-06-01", "2018-06-03", "bigint", cumulative=True).orderBy("day").collect()
    assert [r["value"] for r in rows] == [2, 2, 3]


def test_sorted_pages_equal_a_full_sort(spark, scratch_dir):
    rows = spark.createDataFrame([(i, None if i % 10 == 0 else i * 7919 % 100) for i in range(1000)], "id bigint, value int")
    order = [("value", True), ("id", False)]
    pages = ops.SortedPages(rows, order, f"{scratch_dir}/pages", rows_per_range=90)
    assert len(pages.ranges) > 5
    for page, size in [(1, 20), (2, 130), (37, 20), (50, 20), (51, 20), (7, 150)]:
        assert pages.page(page, size).collect() == ops.paginate(rows, order, page, size).collect()
    plan = pages.page(37)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*__range", plan)
    assert ops.SortedPages(rows.where("false"), order, f"{scratch_dir}/none").page(1).count() == 0
