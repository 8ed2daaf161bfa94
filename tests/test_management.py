"""Management statements against reference SQL, and categories whose parents form a circle."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from tradelens.plans import management as m

CASES = [
    (m.buyer_retention, m.BUYER_RETENTION_SQL),
    (m.carrier_service_levels, m.CARRIER_SERVICE_LEVELS_SQL),
    (m.category_sales, m.CATEGORY_SALES_SQL),
    (m.merchant_settlement, m.MERCHANT_SETTLEMENT_SQL),
    (m.merchant_scorecard, m.MERCHANT_SCORECARD_SQL),
    (m.group_buy_results, m.GROUP_BUY_RESULTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("scale", ["small_root", "odd_root"])
def test_matches_reference_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert assert_same_rows(job(spark, root), root, sql) > 0


def test_ancestors_end_at_unknown_parents_and_circles(spark):
    tree = spark.createDataFrame([(1, 0), (2, 1), (3, 2), (4, 99), (5, 6), (6, 5), (7, 7), (8, None)],
                                 "id bigint, parent_id bigint")
    found = {}
    for row in m.category_ancestors(tree).collect():
        found.setdefault(row["category_id"], []).append(row["ancestor_id"])
    assert {k: sorted(v) for k, v in found.items()} == {
        1: [1], 2: [1, 2], 3: [1, 2, 3], 4: [4], 5: [5, 6], 6: [5, 6], 7: [7], 8: [8]}
