"""New-customer attribution against reference SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from tradelens.plans import attribution as a

CASES = [
    (a.coupon_catalog_sync, a.COUPON_CATALOG_SQL),
    (a.new_customers_daily, a.NEW_CUSTOMERS_DAILY_SQL),
    (a.new_customer_channels, a.NEW_CUSTOMER_CHANNELS_SQL),
    (a.new_customer_direct, a.NEW_CUSTOMER_DIRECT_SQL),
    (a.new_customer_report, a.NEW_CUSTOMER_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small_root", "odd_root"])
def test_matches_reference_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_same_rows(job(spark, root), root, sql)


def test_report_has_every_day(spark, small_root):
    rows = a.new_customer_report(spark, small_root).collect()
    assert len(rows) == 546
    empty = [r for r in rows if r["total"] == 0]
    for r in empty:
        assert r["direct"]["organic"] == {"total": 0}
