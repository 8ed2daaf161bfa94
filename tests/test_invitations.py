"""Invitation values against reference SQL, and on made-up chains and circles against plain search."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from tradelens.plans import invitations


@pytest.mark.parametrize("scale", ["small_root", "odd_root"])
def test_matches_reference_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert assert_same_rows(invitations.invitation_value(spark, root), root, invitations.INVITATION_VALUE_SQL) > 0


def test_long_chains_and_circles(spark):
    inviter = {1: None, 2: 99, 3: 3, **{i: i - 1 for i in range(11, 60)}, 10: None}  # a chain, an unknown inviter, a self-invitation
    inviter |= {70: 73, 71: 70, 72: 71, 73: 72, 74: 71, 75: 74, 76: 75, 77: 76, 78: 77, 79: 72, 80: 81, 81: 80}  # circles with branches
    users = spark.createDataFrame(list(inviter.items()), "id bigint, invite_user_id bigint")
    lines = [(u, u * 10 + n, 1000, None, 0, 0, 0, 50) for u in inviter for n in range(u % 3) for _ in range(2)]
    facts = spark.createDataFrame(lines, "user_id bigint, order_id bigint, sku_total_price bigint, promotion_id bigint, "
                                         "sku_promo_price bigint, settlement_price bigint, service_rate int, platform_discount bigint") \
        .withColumn("service_rate", (invitations.F.col("service_rate") + 0.1).cast("decimal(6,4)"))
    found = {r["user_id"]: tuple(r)[1:] for r in invitations.invitation_value_of(users, facts).collect()}
    expected = {}
    for account in inviter:
        level, steps, seen = {account}, 0, {account}
        while level := {u for u, by in inviter.items() if by in level and u not in seen}:
            seen |= level
            steps += 1
            invited = len(level) if steps == 1 else invited
        followers = seen - {account}
        if followers:
            orders = sum(u % 3 for u in followers)
            expected[account] = (invited, len(followers), steps, sum(u % 3 > 0 for u in followers), orders, orders)
    assert found == expected
