"""Audiences, cohorts and funnels against reference SQL, plus operator checks on made-up rows."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from tradelens.plans import audiences as a
from tradelens.plans import funnels as f

CASES = [
    (a.audience_group_buy, a.AUDIENCE_GROUP_BUY_SQL),
    (a.never_winners, a.NEVER_WINNERS_SQL),
    (a.audience_lottery, a.AUDIENCE_LOTTERY_SQL),
    (a.audience_coupon, a.AUDIENCE_COUPON_SQL),
    (a.audience_export, a.AUDIENCE_EXPORT_SQL),
    (f.cohort_from_coupon, f.COHORT_FROM_COUPON_SQL),
    (f.cohort_from_mobiles, f.COHORT_FROM_MOBILES_SQL),
    (f.segment_union, f.SEGMENT_UNION_SQL),
    (f.funnel_steps, f.FUNNEL_STEPS_SQL),
    (f.cohort_funnel_promotion, f.COHORT_FUNNEL_PROMOTION_SQL),
    (f.recent_coupons, f.RECENT_COUPONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("scale", ["small_root", "odd_root"])
def test_matches_reference_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_same_rows(job(spark, root), root, sql)


def test_cohort_text_parsing(spark):
    # Made-up pasted lists: full-width commas, CR LF, inner spaces and letters.
    texts = spark.createDataFrame([("12， 34 \r\nu5",), ("7 8,\n 0099 ,",), (None,), ("",)], "text string")
    got = sorted(r["user_id"] for r in f.cohort_from_text(texts).collect())
    assert got == [12, 34, 99]


def test_conversion_worked_case(spark):
    values = spark.createDataFrame([(1, 200), (2, 50), (3, 60), (4, 0), (5, 5)], "step_idx int, value bigint")
    got = [r["conversion_pct"] for r in f.funnel_conversion_of(values).orderBy("step_idx").collect()]
    assert [None if v is None else float(v) for v in got] == [100.0, 25.0, 120.0, 0.0, None]


def test_empty_cohort_gives_no_rows(spark):
    users = spark.createDataFrame([(1,)], "user_id bigint")
    empty = spark.createDataFrame([], "user_id bigint")
    assert f.funnel([f.Step("all", users, "rows")], cohort=empty).count() == 0


def test_priority_keeps_first_audience_even_without_segment(spark):
    first = spark.createDataFrame([(1, "o1", None), (2, "o2", "a")], "user_id bigint, open_id string, segment string")
    second = spark.createDataFrame([(1, "o1", "b"), (3, "o3", "b"), (3, "o3", "c")],
                                   "user_id bigint, open_id string, segment string")
    rows = sorted(tuple(r) for r in a.audience_priority([("x", first), ("y", second)]).collect())
    assert rows == [(1, "x", 2, "o2", "a"), (2, "y", 3, "o3", "b"), (2, "y", 3, "o3", "c")]


def test_auto_tag_moves_cursors_and_ignores_stored_pairs(spark):
    users = spark.createDataFrame([(1, 100), (2, 200), (3, 300)], "id bigint, created_at bigint")
    rules = spark.createDataFrame(
        [(1, "t", "SELECT id AS user_id FROM {users} WHERE created_at >= :start", 150, True, "me", "c"),
         (2, "off", "SELECT id AS user_id FROM {users}", 0, False, "me", "c")],
        "rule_id int, tag string, query string, last_run bigint, enabled boolean, creator string, comment string")
    stored = spark.createDataFrame([(2, "t", "me", "c", None)],
                                   "user_id bigint, tag string, creator string, comment string, tagged_at timestamp_ntz")
    tags, moved = a.auto_tag(spark, rules, stored, {"users": users}, 1000)
    assert sorted((r["user_id"], r["tag"]) for r in tags.collect()) == [(2, "t"), (3, "t")]
    assert {r["rule_id"]: r["last_run"] for r in moved.collect()} == {1: 1000, 2: 0}


def test_a_thousand_rules_in_one_scan_tag_as_single_queries_do(spark, scratch_dir):
    # Made-up rules: the first ten are also run one by one; one is off, and quoted text isn't a parameter.
    spark.range(500).selectExpr("id", "id * 10 AS created_at", "if(id % 7 = 0, ':start', 'x') AS name").write.parquet(f"{scratch_dir}/users")
    users = spark.read.parquet(f"{scratch_dir}/users")
    rows = [(n, f"t{n % 990}", f"created_at >= :start AND id % {n + 2} = 0 AND (name = ':start' OR id > 50)", n * 5, n != 3, "me", f"c{n}")
            for n in range(1000)]
    columns = "rule_id int, tag string, {} string, last_run bigint, enabled boolean, creator string, comment string"
    kept = spark.createDataFrame([(490, "t0", "old", "kept", None)],
                                 "user_id bigint, tag string, creator string, comment string, tagged_at timestamp_ntz")
    tags, moved = a.tag_in_one_scan(users, spark.createDataFrame(rows, columns.format("condition")), kept, 9000)
    assert tags._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
    found = {(r["user_id"], r["tag"]): r["creator"] for r in tags.collect()}
    want = set()
    for n, tag, _, start, on, _, _ in rows:
        want |= {(i, tag) for i in range(0, 500, n + 2) if on and i * 10 >= start and (i % 7 == 0 or i > 50)}
    assert set(found) == want | {(490, "t0")} and found[490, "t0"] == "old"
    assert {r["rule_id"] for r in moved.where("last_run = 9000").collect()} == set(range(1000)) - {3}
    few = [(n, t, f"SELECT id AS user_id FROM {{users}} WHERE {c}", *rest) for n, t, c, *rest in rows[:10]]
    single, _ = a.auto_tag(spark, spark.createDataFrame(few, columns.format("query")), kept, {"users": users}, 9000)
    together, _ = a.tag_in_one_scan(users, spark.createDataFrame(rows[:10], columns.format("condition")), kept, 9000)
    assert sorted(map(str, single.collect())) == sorted(map(str, together.collect()))


def test_no_enabled_rules_change_nothing(spark):
    rules = spark.createDataFrame([(1, "t", "true", None, False, "me", "c")],
                                  "rule_id int, tag string, condition string, last_run bigint, enabled boolean, creator string, comment string")
    stored = spark.createDataFrame([(2, "t", "me", "c", None)],
                                   "user_id bigint, tag string, creator string, comment string, tagged_at timestamp_ntz")
    tags, moved = a.tag_in_one_scan(spark.range(3), rules, stored, 1000)
    assert tags.collect() == stored.collect() and moved.collect() == rules.collect()


def test_export_writes_a_folder_for_each_audience(spark, odd_root, scratch_dir):
    export = a.audience_export(spark, odd_root, f"{scratch_dir}/audiences")
    written = spark.read.option("header", "true").csv(f"{scratch_dir}/audiences")
    assert written.count() == export.count()
    assert {r["audience"] for r in written.select("audience").distinct().collect()} == \
        {r["audience"] for r in export.select("audience").distinct().collect()}
