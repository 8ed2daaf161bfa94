"""Small cases worked out by hand: durations, month offsets, baselines and backlog ageing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tradelens.functions.time import local_instant_epoch
from tradelens.plans import campaigns, fulfilment, kpis


def test_logistics_durations_and_trail(spark):
    order_at = local_instant_epoch("2018-03-01 10:00:00")
    packed = local_instant_epoch("2018-03-01 12:00:00")
    orders = spark.createDataFrame([(1, 11, 1, 3, order_at, packed)],
                                   "id bigint, pay_id bigint, merchant_id bigint, status bigint, created_at bigint,"
                                   " delivery_time bigint")
    merchants = spark.createDataFrame([(1,)], "id bigint")
    # Made-up tracking trail, newest first, signed by the carrier.
    msg = ('[{"time": "2018-03-03 10:00:00", "context": "signed"}, {"time": "2018-03-01 18:00:00", "context": "out"},'
           ' {"time": "2018-03-01 12:30:00", "context": "packed"}]')
    messages = spark.createDataFrame([(1, 3, "carrier", "no1", 1, msg)],
                                     "order_id bigint, status bigint, delivery_com_name string, delivery_no string,"
                                     " updated_at bigint, msg string")
    row = fulfilment.logistics_timeline_of(orders, merchants, messages, "2018-07-01 00:00:00").collect()[0]
    assert (row["package_duration"], row["pickup_duration"], row["delivery_duration"]) == (7200, 21600, 172800)
    assert row["total_duration"] == 201600 and row["status"] == 30
    assert row["message"].split("\r\n")[0] == "[2018-03-01 12:00:00] packed"


def test_frequency_months(spark):
    times = ["2017-01-31 10:00:00", "2017-02-01 10:00:00", "2018-01-15 10:00:00", "2018-02-01 10:00:00"]
    rows = [(1, i, dt.datetime.fromisoformat(t), 1000, 0, 0, None, None, "0.1000") for i, t in enumerate(times)]
    facts = spark.createDataFrame(rows, "user_id bigint, pay_id bigint, order_at timestamp_ntz, sku_total_price bigint,"
                                        " settlement_price bigint, platform_discount bigint, promotion_id bigint,"
                                        " sku_promo_price bigint, rate string") \
        .withColumn("service_rate", F.col("rate").cast("decimal(6,4)")).drop("rate") \
        .withColumn("register_at", F.lit(None).cast("timestamp_ntz")).withColumn("channel", F.lit(None).cast("string"))
    out = {r["month"]: r for r in campaigns.purchase_frequency_of(facts).collect()}
    assert [m for m, r in sorted(out.items()) if r["order_cnt"]] == [0, 1, 12]
    assert out[0]["last_order_time"] == dt.datetime(2018, 1, 15, 10)
    assert str(out[0]["profit"]) == "1.00"


def test_scorecard_baseline_and_growth(spark):
    day = dt.date(2018, 6, 30)
    orders = {day - dt.timedelta(days=8): 90, **{day - dt.timedelta(days=i): 10 for i in range(1, 8)}, day: 30}
    cols = ["uv", "active_uv", "customer_normal_cnt", "customer_ws_cnt", "new_customer_normal_cnt",
            "new_customer_ws_cnt", "registration_cnt"]
    rows = [(d, "jx", 100, 100, 1, 0, 0, 0, 0, n) for d, n in orders.items()]
    kpi = spark.createDataFrame(rows, "day date, platform string, " + ", ".join(f"{c} bigint" for c in cols)
                                + ", order_cnt bigint") \
        .withColumn("gmv", F.lit(0).cast("decimal(18,2)")).withColumn("gross_profit", F.lit(0).cast("decimal(18,2)")) \
        .withColumn("net_profit", F.lit(0).cast("decimal(18,2)"))
    card = {r["kind"]: r for r in kpis.kpi_scorecard_of(kpi, day).collect()}
    assert str(card["baseline"]["orders"]) == "20.00"
    assert str(card["growth"]["orders"]) == "50.00"
    assert card["growth"]["gmv"] is None


def test_backlog_ageing_and_refunds(spark):
    now = "2018-07-01 00:00:00"
    t = local_instant_epoch(now)
    lines = spark.createDataFrame(
        [(101, 1, 5, "a", 2, t - 23 * 3600), (201, 2, 5, "b", 2, t - 25 * 3600), (301, 3, 5, "c", 2, t - 49 * 3600),
         (401, 4, 5, "d", 2, t - 49 * 3600)],
        "id bigint, order_id bigint, sku_id bigint, sku_name string, status bigint, created_at bigint")
    orders = spark.createDataFrame([(i, 1, None, "x", "p", "s", "c") for i in (1, 2, 3, 4)],
                                   "id bigint, merchant_id bigint, delivery_time bigint, consignee string,"
                                   " consignee_phone string, delivery_province string, delivery_city string")
    merchants = spark.createDataFrame([(1, "m", "c", "t")], "id bigint, name string, contacter string, contacter_phone string")
    refunds = spark.createDataFrame([(1, 4, None, 2)], "id bigint, order_id bigint, sub_order_id bigint, refund_status bigint")
    got = sorted((r["sub_order_id"], r["above_2days"]) for r in
                 fulfilment.unshipped_backlog_of(orders, lines, merchants, refunds, now).collect())
    assert got == [(201, 0), (301, 1)]
