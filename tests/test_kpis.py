"""Daily and platform KPIs against reference SQL, plus the approximate buyer count."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duckdb_rows
from tradelens.plans import kpis as k

CASES = [
    (k.daily_finance, k.DAILY_FINANCE_SQL),
    (k.daily_buyers, k.DAILY_BUYERS_SQL),
    (k.daily_registrations, k.DAILY_REGISTRATIONS_SQL),
    (k.daily_kpis_load, k.DAILY_KPIS_LOAD_SQL),
    (k.platform_traffic, k.PLATFORM_TRAFFIC_SQL),
    (k.platform_finance, k.PLATFORM_FINANCE_SQL),
    (k.platform_buyers, k.PLATFORM_BUYERS_SQL),
    (k.platform_kpis_load, k.PLATFORM_KPIS_LOAD_SQL),
    (k.kpi_scorecard, k.KPI_SCORECARD_SQL),
    (k.first_purchase_marks, k.FIRST_PURCHASE_MARKS_SQL),
    (k.business_time_fields, k.BUSINESS_TIME_FIELDS_SQL),
    (k.order_platform_codes, k.ORDER_PLATFORM_CODES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small_root", "odd_root"])
def test_matches_reference_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_same_rows(job(spark, root), root, sql)


def test_approx_buyers_within_bound(spark, odd_root):
    approx = {r["day"]: r["approx_customer_cnt"] for r in k.approx_daily_buyers(spark, odd_root).collect()}
    exact = dict(duckdb_rows(odd_root, "SELECT day, customer_cnt FROM (" + k.DAILY_BUYERS_SQL + ")"))
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_finance_worked_example(spark):
    """Two direct lines of one payment and a failed group buy on one day."""
    rows = [
        # pay, source, pin, unit, qty, total, settlement, discount, delivery, promotion, promo price
        (1, 1, None, 1000, 2, 2000, 1500, 100, 500, 9, 1),
        (1, 1, None, 305, 1, 305, 0, 0, 500, 9, 0),
        (2, 0, 3, 900, 1, 900, 1000, 0, 0, 9, 1),
    ]
    df = spark.createDataFrame(
        rows,
        "pay_id bigint, source bigint, pin_status bigint, sku_unit_price bigint, sku_amount bigint,"
        " sku_total_price bigint, settlement_price bigint, platform_discount bigint,"
        " order_delivery_price bigint, promotion_id bigint, sku_promo_price bigint",
    ).select("*", F.lit("2018-06-01").cast("date").alias("day"), F.lit(0.1).cast("decimal(6,4)").alias("service_rate"))
    out = k.daily_finance_of(df).collect()[0]
    # The failed group buy is left out; delivery fees count once per line: 2000 + 500 + 305 + 500 cents.
    assert str(out["gmv"]) == "33.05"
    assert str(out["gross_profit"]) == "5.31"
    assert str(out["net_profit"]) == "4.31"
    assert out["order_cnt"] == 1
    # Counting the fee once per order (both lines belong to order 1): 2000 + 305 + 500 cents.
    once = k.daily_finance_of(df.withColumn("order_id", F.col("pay_id")), delivery_once=True).collect()[0]
    assert str(once["gmv"]) == "28.05"
