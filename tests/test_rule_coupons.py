"""Coupons issued by reward rules: odd lists, repeats and rules entered late. The rules are made up for the test."""

from __future__ import annotations

from tradelens.plans.loads import append_rule_coupons

RULES = "rule_id bigint, reward_id bigint, reward_title string, coupon_id bigint, coupon_title string, " \
        "is_multi_coupons bigint, coupons_info string"


def test_two_runs_add_only_newer_rewards(spark, scratch_dir):
    first = [
        (1, 5, "five", 10, "one", 0, None),
        (2, 6, "six", None, None, 1, '[{"couponId": 11, "couponTitle": "b"}, {"couponId": "11", "couponTitle": "a"}, 3, null]'),
        (3, 6, "six", None, None, 1, '[{"couponId": 12}, {"couponId": "x"}, {"couponId": 1.5}, {"couponTitle": "c"}]'),
        (4, 6, "six", None, None, 1, '[{"couponId": 13, "couponTitle"'),
        (5, 6, "six", None, None, 1, '{"couponId": 13, "couponTitle": "lone"}'),
        (6, 6, "six", None, None, 1, None),
        (7, 437, "excluded", 10, "one", 0, None),
        (8, 6, "six", None, "no id", 0, None),
    ]
    later = [*first, (9, 4, "late", 10, "one", 0, None), (10, 7, None, 99, None, 0, None)]
    coupons = spark.createDataFrame([(i, 0) for i in (10, 11, 12, 13)], "id bigint, created_at bigint")
    path = f"{scratch_dir}/catalogue"
    skipped = append_rule_coupons(spark.createDataFrame(first, RULES), coupons, path, "2018-06-30 00:00:00")
    assert sorted(r["rule_id"] for r in skipped.collect()) == [4, 5, 6]
    for _ in range(2):
        append_rule_coupons(spark.createDataFrame(later, RULES), coupons, path, "2018-07-01 00:00:00")
    rows = [(*r[:4], str(r[4])[:13], r[5].day) for r in spark.read.parquet(path).collect()]
    assert sorted(rows, key=lambda r: r[:2]) == [
        (5, 10, "one", "five", "1970-01-01 08", 30), (6, 11, "a", "six", "1970-01-01 08", 30),
        (6, 12, None, "six", "1970-01-01 08", 30), (7, 99, None, None, "None", 1)]
