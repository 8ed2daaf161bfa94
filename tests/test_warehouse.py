"""Fact lines and their lookups against reference SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from tradelens.plans import warehouse as w
from tradelens.sources.tables import ShopTables

CASES = [
    (w.paid_orders_report, w.PAID_ORDERS_SQL),
    (w.order_facts_load, w.ORDER_FACTS_SQL),
    (w.line_profit_report, w.LINE_PROFIT_SQL),
    (w.category_path_report, w.CATEGORY_PATH_SQL),
    (w.order_coupon_resolution, w.ORDER_COUPON_RESOLUTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small_root", "odd_root"])
def test_matches_reference_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_same_rows(job(spark, root), root, sql)


def test_fact_columns(spark, small_root):
    assert w.order_facts_load(spark, small_root).columns == w.FACT_COLUMNS


def test_lookups_too_large_to_broadcast_do_not_shuffle_the_wide_lines(spark, small_root):
    """Lines with their order's fields are never sent across the cluster to meet a merchant, SKU or user."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        plan = w.order_facts(ShopTables(spark, small_root))._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.set(key, before)
    sent = [node for node in plan.split("\n\n") if ") Exchange\n" in node]
    assert len(sent) > 5
    assert not [node for node in sent if "sku_total_price#" in node and "consignee_phone#" in node]
