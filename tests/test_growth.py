"""Growth reports against reference SQL and plain counts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.oracle import assert_same_rows
from tradelens.plans import growth
from tradelens.plans.warehouse import fact_lines
from tradelens.sources.tables import ShopTables


@pytest.mark.parametrize("job,sql", [(growth.active_buyers, growth.ACTIVE_BUYERS_SQL), (growth.bought_together, growth.BOUGHT_TOGETHER_SQL)],
                         ids=["active_buyers", "bought_together"])
@pytest.mark.parametrize("scale", ["small_root", "odd_root"])
def test_matches_reference_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert assert_same_rows(job(spark, root), root, sql) > 0


def test_distinct_buyers_of_any_period(spark, small_root):
    facts = fact_lines(ShopTables(spark, small_root)).select("user_id", "day", "source", "device_type").cache()
    returns = growth.buyer_returns_of(facts).cache()
    for start, end in [("2017-01-01", "2018-06-30"), ("2018-02-03", "2018-05-17"), ("2018-06-20", "2018-06-22")]:
        want = facts.where(F.col("day").between(start, end)).select("user_id").distinct().count()
        found = growth.distinct_buyers_of(returns, start, end).where("platform = 'total'").first()["buyers"]
        assert found == want > 0


def pair_share(rows, value) -> float:
    """The share of pairs of one who bought and one who didn't in which the first has the higher value; ties count half."""
    ordered = sorted((value(r), r["bought"]) for r in rows)
    wins = below = 0
    for level in sorted({v for v, _ in ordered}):
        here = [bought for v, bought in ordered if v == level]
        wins += sum(here) * (below + (len(here) - sum(here)) / 2)
        below += len(here) - sum(here)
    return wins / (below * sum(b for _, b in ordered))


def test_forecast_is_calibrated_and_ranks_buyers(spark):
    rows = growth.purchase_forecast(spark, data_root("sf0.1")).collect()
    bought = sum(r["bought"] for r in rows)
    assert bought >= 1000 and all(0 <= r["score"] <= 1 for r in rows)
    assert abs(sum(r["score"] for r in rows) / bought - 1) < 0.25
    assert pair_share(rows, lambda r: r["score"]) > pair_share(rows, lambda r: r["payments"]) - 0.02


def test_forecast_knows_nothing_of_later_orders(spark):
    lines = [(u, p, dt.datetime(2018, month, 3)) for u in range(30) for p, month in enumerate([1, 3, 4, 5, 6]) if (u + month) % 3]
    facts = spark.createDataFrame(lines, "user_id bigint, pay_id bigint, order_at timestamp_ntz")
    whole = {r["user_id"]: r["score"] for r in growth.purchase_forecast_of(facts, dt.date(2018, 6, 1)).collect()}
    early = growth.purchase_forecast_of(facts.where("order_at < timestamp_ntz'2018-06-01'"), dt.date(2018, 6, 1)).collect()
    assert {r["user_id"]: r["score"] for r in early} == pytest.approx(whole) and not any(r["bought"] for r in early)
    assert growth.purchase_forecast_of(facts.where("false"), dt.date(2018, 6, 1)).count() == 0
