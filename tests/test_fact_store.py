"""Jobs read a stored fact store when the session names one, with the same results."""

from __future__ import annotations

import pytest

from tradelens.plans import attribution, campaigns, fulfilment, kpis, warehouse
from tradelens.settings import FACTS_CONF

JOBS = [kpis.daily_finance, kpis.daily_kpis_load, kpis.platform_kpis_load, attribution.new_customer_report,
        campaigns.campaign_coupon_analysis, campaigns.purchase_frequency_load, fulfilment.order_alarm,
        kpis.first_purchase_marks, warehouse.order_facts_load]


@pytest.fixture(scope="module")
def expected(spark, odd_root):
    return {job.__name__: sorted(tuple(r) for r in job(spark, odd_root).collect()) for job in JOBS}


@pytest.fixture(scope="module")
def store(spark, odd_root, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("facts") / "store")
    warehouse.build_fact_store(spark, odd_root, path)
    return path


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_jobs_agree_with_the_store(spark, odd_root, expected, store, job):
    spark.conf.set(FACTS_CONF, store)
    try:
        got = sorted(tuple(r) for r in job(spark, odd_root).collect())
    finally:
        spark.conf.unset(FACTS_CONF)
    assert got == expected[job.__name__]
