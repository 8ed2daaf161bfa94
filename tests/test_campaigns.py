"""Campaign acquisition, repurchase and purchase frequency against reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tradelens.plans import campaigns as c

CASES = [
    (c.campaign_coupon_analysis, c.CAMPAIGN_COUPON_SQL),
    (c.campaign_lottery_analysis, c.CAMPAIGN_LOTTERY_SQL),
    (c.campaign_group_buy_analysis, c.CAMPAIGN_GROUP_BUY_SQL),
    (c.campaign_direct_analysis, c.CAMPAIGN_DIRECT_SQL),
    (c.repurchase_flags, c.REPURCHASE_FLAGS_SQL),
    (c.purchase_frequency_load, c.PURCHASE_FREQUENCY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("scale", ["small_root", "odd_root"])
def test_matches_reference_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_same_rows(job(spark, root), root, sql)


def test_repurchase_worked_example(spark):
    """One acquired user: two payments on the first day, a third on day 3, a lottery line ignored."""
    rows = [
        # user, pay, order_at, source, total, discount
        (1, 10, "2018-06-01 09:00:00", 1, 300, 0),
        (1, 11, "2018-06-01 20:00:00", 1, 900, 100),
        (1, 12, "2018-06-03 10:00:00", -1, 100, 0),
        (1, 13, "2018-06-06 00:00:00", 1, 100, 0),
    ]
    facts = spark.createDataFrame(rows, "user_id bigint, pay_id bigint, t string, source bigint, "
                                        "sku_total_price bigint, platform_discount bigint") \
        .withColumn("order_at", F.col("t").cast("timestamp_ntz"))
    acquired = spark.createDataFrame([(1, dt.datetime(2018, 6, 1, 9))], "user_id bigint, first_order_at timestamp_ntz")
    out = c.repurchase_of(facts, acquired).collect()[0]
    # The day-6 payment is outside [first date, first date + 5 days).
    assert (out["payments"], out["is_repeat"], out["same_day"], out["later_day"], out["high_value"]) == (
        2, True, True, False, True)
