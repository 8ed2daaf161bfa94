"""Cohorts and funnels.

A cohort is a one-column frame of user ids, built from pasted id or phone
text, or from coupon holders; it is never collected. A funnel is a list of
independent steps, each a frame measured on its own (optionally limited to
the cohort by a semi-join), so all steps run as one union of small aggregates;
conversion compares each step with the previous one on the aggregated rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.calendar import add_months, to_datetime
from tradelens.functions.money import percent
from tradelens.operators.reports import number_rows
from tradelens.functions.time import epoch_to_local, ntz
from tradelens.plans.audiences import COUPON_REWARDS, never_winners_of, reachable
from tradelens.plans.warehouse import FACT_LINES_SQL, fact_lines, half_up_div_sql, local_time_sql
from tradelens.settings import resolve_as_of
from tradelens.sources.tables import ShopTables

# Separators of pasted id and phone lists: CR, LF, comma and full-width comma.
LIST_SEPARATORS = "[\\r\\n,，]"


# ---------------------------------------------------------------- cohorts


def list_tokens(text: Column) -> Column:
    """Cleaned tokens of pasted list text: split on line breaks and commas, spaces trimmed,
    only all-ASCII-digit tokens kept (a space inside a token keeps it out)."""
    parts = F.transform(F.split(text, LIST_SEPARATORS), lambda p: F.trim(p))
    return F.filter(parts, lambda p: p.rlike("^[0-9]+$"))


def cohort_from_text(texts: DataFrame, column: str = "text") -> DataFrame:
    """Distinct user ids parsed from pasted text rows."""
    ids = texts.select(F.explode(list_tokens(F.col(column))).alias("token"))
    return ids.select(F.col("token").try_cast("bigint").alias("user_id")).where(F.col("user_id").isNotNull()).distinct()


def cohort_from_phones(users: DataFrame, texts: DataFrame, column: str = "text") -> DataFrame:
    """Distinct accounts whose mobile equals a cleaned phone token exactly."""
    phones = texts.select(F.explode(list_tokens(F.col(column))).alias("mobile")).distinct()
    return users.select(F.col("id").alias("user_id"), "mobile").join(phones, "mobile", "left_semi") \
        .select("user_id").distinct()


def cohort_from_rewards(coupons: DataFrame, order_coupons: DataFrame, reward_ids=COUPON_REWARDS) -> DataFrame:
    """Distinct users holding a coupon issued by one of ``reward_ids`` (no-user 0 and NULL dropped)."""
    ids = coupons.where(F.col("reward_id").isin(*reward_ids)).select(F.col("id").alias("coupon_id"))
    return order_coupons.join(ids, "coupon_id", "left_semi").select("user_id") \
        .where(F.col("user_id").isNotNull() & (F.col("user_id") != 0)).distinct()


def segment_union_of(segments: list[DataFrame], exclude: DataFrame | None = None) -> DataFrame:
    """Distinct users across ``segments`` minus ``exclude``; ``in_both`` marks users in every segment."""
    tagged = None
    for i, seg in enumerate(segments):
        part = seg.select("user_id", F.lit(i).alias("seg"))
        tagged = part if tagged is None else tagged.unionByName(part)
    users = tagged.groupBy("user_id").agg((F.count_distinct("seg") == len(segments)).alias("in_both"))
    if exclude is not None:
        users = users.join(exclude.select("user_id"), "user_id", "left_anti")
    return users


# ---------------------------------------------------------------- funnels


@dataclass
class Step:
    """One funnel step: ``frame`` measured as ``rows`` (row count), ``users`` (distinct users)
    or an aggregate ``Column``; ``user_col`` links it to the cohort."""

    name: str
    frame: DataFrame
    measure: str | Column = "rows"
    user_col: str = "user_id"


def _measure(step: Step) -> Column:
    if isinstance(step.measure, Column):
        return step.measure
    if step.measure == "users":
        return F.count_distinct(step.user_col)
    return F.count("*")


def funnel_conversion_of(values: DataFrame) -> DataFrame:
    """Adds ``conversion_pct``: 100 for the first step, else value x 100 / previous value
    (2 places half-up, NULL when the previous value is 0). Works on aggregated step rows."""
    prev = F.lag("value").over(Window.partitionBy(F.lit(0)).orderBy("step_idx"))
    first = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("step_idx")) == 1
    return values.select(
        "*",
        F.when(first, F.lit(100).cast("decimal(12,2)")).otherwise(percent("value", prev, 2, 12)).alias("conversion_pct"),
    )


def funnel(steps: list[Step], cohort: DataFrame | None = None, first_idx: int = 1) -> DataFrame:
    """Independent steps, each optionally limited to ``cohort``; with a cohort its size is step 0
    and an empty cohort gives no rows."""
    rows = []
    if cohort is not None:
        rows.append(cohort.agg(F.count("*").alias("value")).select(
            F.lit(0).alias("step_idx"), F.lit("cohort").alias("step"), "value"))
    for i, step in enumerate(steps, start=first_idx):
        frame = step.frame
        if cohort is not None:
            frame = frame.join(cohort.select(F.col("user_id").alias(step.user_col)), step.user_col, "left_semi")
        rows.append(frame.agg(_measure(step).cast("bigint").alias("value")).select(
            F.lit(i).alias("step_idx"), F.lit(step.name).alias("step"), "value"))
    values = rows[0]
    for r in rows[1:]:
        values = values.unionByName(r)
    out = funnel_conversion_of(values.select(F.col("step_idx").cast("int"), "step", F.col("value").cast("bigint")))
    if cohort is not None:
        size = F.max(F.when(F.col("step_idx") == 0, F.col("value"))).over(Window.partitionBy(F.lit(0)))
        out = out.withColumn("_size", size).where(F.col("_size") > 0).drop("_size")
    return out


def repeat_buyers(facts: DataFrame) -> DataFrame:
    """Users with at least two distinct payments among fact lines."""
    return facts.select("user_id", "pay_id").distinct().groupBy("user_id").count() \
        .where(F.col("count") >= 2).select("user_id")


def account_steps(t: ShopTables, facts: DataFrame) -> list[Step]:
    """Registered, reachable, buying and repeat-buying accounts."""
    users = t.shop_users.select(F.col("id").alias("user_id"), "open_id")
    return [
        Step("registered", users, "rows"),
        Step("reachable", users.where(reachable()), "rows"),
        Step("buyers", facts.select("user_id"), "users"),
        Step("repeat_buyers", repeat_buyers(facts), "rows"),
    ]


def channel_steps(t: ShopTables, facts: DataFrame, month_start=dt.date(2018, 6, 1), month_end=dt.date(2018, 7, 1)) -> list[Step]:
    """Registered, buying, buying in one month, and the number of fact lines."""
    users = t.shop_users.select(F.col("id").alias("user_id"))
    in_month = (F.col("order_at") >= ntz(month_start)) & (F.col("order_at") < ntz(month_end))
    return [
        Step("registered", users, "rows"),
        Step("buyers", facts.select("user_id"), "users"),
        Step("june_buyers", facts.where(in_month).select("user_id"), "users"),
        Step("lines", facts.select("user_id"), "rows"),
    ]


def cohort_lines(facts: DataFrame, cohort: DataFrame) -> DataFrame:
    """The fact lines behind a cohort funnel's row-count step, for export."""
    return facts.join(cohort.select("user_id"), "user_id", "left_semi").select(
        "user_id", "sub_order_id", "order_at", "sku", "sku_total_price")


def recent_coupons_of(coupons: DataFrame, as_of, months: int = 6) -> DataFrame:
    """Coupons created strictly after ``as_of`` minus ``months`` (0 keeps all), newest first."""
    created = epoch_to_local("created_at")
    rows = coupons.select("id", "title", created.alias("created_at"))
    if months:
        clock = to_datetime(as_of)
        cutoff = dt.datetime.combine(add_months(clock.date(), -months), clock.time())
        rows = rows.where(F.col("created_at") > ntz(cutoff))
    return number_rows(rows, [("created_at", True), ("id", True)])


# ---------------------------------------------------------------- jobs


def cohort_from_coupon(spark: SparkSession, root: str) -> DataFrame:
    """Users holding a coupon of newcomer reward 441."""
    t = ShopTables(spark, root)
    return cohort_from_rewards(t.coupons, t.order_coupons)


def cohort_from_mobiles(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose mobile appears among the orders' consignee phones (cleaned as a pasted list)."""
    t = ShopTables(spark, root)
    return cohort_from_phones(t.shop_users, t.trade_orders.select(F.col("consignee_phone").alias("text")))


def segment_union(spark: SparkSession, root: str) -> DataFrame:
    """Coupon-441 holders and phone-matched accounts, without habitual lottery non-winners."""
    t = ShopTables(spark, root)
    segments = [cohort_from_coupon(spark, root), cohort_from_mobiles(spark, root)]
    return segment_union_of(segments, never_winners_of(t.group_orders))


def funnel_steps(spark: SparkSession, root: str) -> DataFrame:
    """Account funnel over all accounts."""
    t = ShopTables(spark, root)
    return funnel(account_steps(t, fact_lines(t, groups=False)))


def cohort_funnel_promotion(spark: SparkSession, root: str) -> DataFrame:
    """Growth funnel over the holders of newcomer-reward coupons."""
    t = ShopTables(spark, root)
    return funnel(account_steps(t, fact_lines(t, groups=False)), cohort=cohort_from_coupon(spark, root))


def recent_coupons(spark: SparkSession, root: str, as_of=None, months: int = 6) -> DataFrame:
    """Coupons of the last six months, newest first."""
    return recent_coupons_of(ShopTables(spark, root).coupons, resolve_as_of(spark, as_of), months)


# ---------------------------------------------------------------- reference SQL

COHORT_FROM_COUPON_SQL = """
SELECT DISTINCT user_id FROM order_coupons
WHERE coupon_id IN (SELECT id FROM coupons WHERE reward_id = 441) AND user_id IS NOT NULL AND user_id <> 0"""

COHORT_FROM_MOBILES_SQL = """
SELECT DISTINCT u.id AS user_id FROM shop_users u
WHERE u.mobile IN (
  SELECT trim(tok, ' ') FROM (SELECT unnest(regexp_split_to_array(consignee_phone, '[\\r\\n,，]')) AS tok FROM trade_orders)
  WHERE regexp_full_match(trim(tok, ' '), '[0-9]+'))"""

SEGMENT_UNION_SQL = f"""
WITH a AS ({COHORT_FROM_COUPON_SQL}), b AS ({COHORT_FROM_MOBILES_SQL})
SELECT user_id, bool_or(ina) AND bool_or(inb) AS in_both FROM (
  SELECT user_id, true AS ina, false AS inb FROM a UNION ALL SELECT user_id, false, true FROM b)
WHERE user_id NOT IN (SELECT user_id FROM group_orders WHERE type = 2 GROUP BY user_id
                      HAVING COUNT(*) > 9 AND SUM(is_winner) = 0)
GROUP BY user_id"""


def _conversion_sql(values: str) -> str:
    return f"""
SELECT step_idx::INTEGER AS step_idx, step, value,
       CASE WHEN row_number() OVER (ORDER BY step_idx) = 1 THEN 100::DECIMAL(12,2)
            ELSE {half_up_div_sql("value * 100", "lag(value) OVER (ORDER BY step_idx)", 2)} END AS conversion_pct
FROM ({values})"""


FUNNEL_STEPS_SQL = f"""
WITH {FACT_LINES_SQL.strip()}
{_conversion_sql('''
  SELECT 1 AS step_idx, 'registered' AS step, (SELECT COUNT(*) FROM shop_users) AS value
  UNION ALL SELECT 2, 'reachable', (SELECT COUNT(*) FROM shop_users WHERE open_id IS NOT NULL AND open_id <> '')
  UNION ALL SELECT 3, 'buyers', (SELECT COUNT(DISTINCT user_id) FROM fact_lines)
  UNION ALL SELECT 4, 'repeat_buyers', (SELECT COUNT(*) FROM (SELECT user_id FROM fact_lines GROUP BY user_id
                                                             HAVING COUNT(DISTINCT pay_id) >= 2))''')}"""

COHORT_FUNNEL_PROMOTION_SQL = f"""
WITH {FACT_LINES_SQL.strip()}, c AS ({COHORT_FROM_COUPON_SQL})
{_conversion_sql('''
  SELECT 0 AS step_idx, 'cohort' AS step, (SELECT COUNT(*) FROM c) AS value
  UNION ALL SELECT 1, 'registered', (SELECT COUNT(*) FROM shop_users WHERE id IN (SELECT user_id FROM c))
  UNION ALL SELECT 2, 'reachable', (SELECT COUNT(*) FROM shop_users WHERE id IN (SELECT user_id FROM c)
                                    AND open_id IS NOT NULL AND open_id <> '')
  UNION ALL SELECT 3, 'buyers', (SELECT COUNT(DISTINCT user_id) FROM fact_lines WHERE user_id IN (SELECT user_id FROM c))
  UNION ALL SELECT 4, 'repeat_buyers', (SELECT COUNT(*) FROM (SELECT user_id FROM fact_lines
                                        WHERE user_id IN (SELECT user_id FROM c)
                                        GROUP BY user_id HAVING COUNT(DISTINCT pay_id) >= 2))''')}
WHERE (SELECT COUNT(*) FROM c) > 0"""

RECENT_COUPONS_SQL = f"""
SELECT row_number() OVER (ORDER BY {local_time_sql('created_at')} DESC, id DESC)::INTEGER AS position,
       id, title, {local_time_sql('created_at')} AS created_at
FROM coupons WHERE {local_time_sql('created_at')} > TIMESTAMP '2018-01-01 00:00:00'"""
