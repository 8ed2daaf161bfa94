"""Account rings against a union-find over the same tables, and a small example made up for the test."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from tests.oracle import duckdb_rows
from tradelens.plans.rings import account_rings, account_rings_of


def expected_rings(users: list[tuple], orders: list[tuple]) -> set[tuple]:
    """Rings of ``(id, mobile, inviter)`` accounts and the ``(user, phone)`` of paid orders."""
    parent = {u[0]: u[0] for u in users}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def link(a, b):
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)

    owner = {}
    for user, phone in [(u[0], u[1]) for u in users] + orders:
        phone = re.sub(r"^\+86", "", re.sub(r"\s", "", phone or ""))
        if phone and user in parent:
            link(user, owner.setdefault(phone, user))
    for user, _, inviter in users:
        if inviter in parent:
            link(user, inviter)
    sizes = Counter(map(find, parent))
    bought = Counter(find(user) for user, _ in orders if user in parent)
    return {(u, find(u), sizes[find(u)], bought[find(u)]) for u in parent if sizes[find(u)] > 1}


@pytest.mark.parametrize("scale", ["small_root", "odd_root"])
def test_rings_equal_union_find(spark, request, scale):
    root = request.getfixturevalue(scale)
    users = duckdb_rows(root, "SELECT id, mobile, invite_user_id FROM shop_users")
    orders = duckdb_rows(root, "SELECT user_id, consignee_phone FROM trade_orders WHERE status IN (2, 3, 5, 6, 7, 8, 9)")
    found = [tuple(r) for r in account_rings(spark, root).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected_rings(users, orders)


def test_long_chains_and_odd_links(spark):
    chain = [(i, None, i + 1) for i in range(1, 40)] + [(40, "+86 138\u30000000", None)]
    others = [(50, "1380000", 50), (60, " ", 999), (61, "", None), (70, None, 71), (71, None, 70)]
    orders = [(61, "5", 2), (60, "5", 4), (999, "6", 2), (60, "6", 2), (50, None, 3)]
    users = spark.createDataFrame(chain + others, "id bigint, mobile string, invite_user_id bigint")
    placed = spark.createDataFrame(orders, "user_id bigint, consignee_phone string, status bigint")
    found = {tuple(r) for r in account_rings_of(users, placed).collect()}
    assert found == expected_rings(chain + others, [o[:2] for o in orders if o[2] != 4])
    assert (50, 1, 41, 1) in found and (71, 70, 2, 0) in found and not any(r[0] in (60, 61) for r in found)
