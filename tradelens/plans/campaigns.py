"""Campaign acquisition and repurchase, and monthly purchase frequency.

A campaign is a predicate on fact lines (a coupon, a lottery SKU, group buys
or direct sales in a date range). Its participants used it; the *acquired*
ones came to the shop through it: before the deadline, their lowest order id
is also their lowest qualifying order id. Repurchase looks at each acquired
user's payments in the five business days starting on their first order's
date.

Scale: everything is a per-user aggregate (map-side combined) followed by one
join of the acquired users back to their lines. Payments are grouped by
``(user_id, pay_id)`` before any per-user step, so a heavy account adds one
row per payment, and per-user minima are joined back rather than windowed, so
AQE can split a hot user across tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.calendar import to_date
from tradelens.functions.money import MONEY, cents_to_units, percent
from tradelens.functions.time import months_crossed, ntz
from tradelens.plans.warehouse import (
    COUPON_SLOTS_SQL,
    FACT_LINES_SQL,
    PROFIT_SQL,
    fact_lines,
    half_up_div_sql,
    line_profit,
)
from tradelens.settings import SOURCE_DIRECT, SOURCE_GROUP_BUY, SOURCE_LOTTERY, resolve_as_of
from tradelens.sources.tables import ShopTables

# Days between the deadline and the report clock, and the repurchase horizon in days.
DEADLINE_LAG_DAYS = 5
REPURCHASE_DAYS = 5
# A repurchase line is high value when its total less platform discount exceeds this (cents).
HIGH_VALUE_CENTS = 500
# Default campaign subjects: the newcomer coupon and the flash-sale lottery SKU.
DEFAULT_COUPON_ID = 77
DEFAULT_LOTTERY_SKU = 100777
# Months tracked after a user's first purchase (0..12).
FREQUENCY_MONTHS = 13

SUMMARY_COLUMNS = [
    "label", "participants", "acquired", "acquired_pct", "repeat_cnt", "repeat_pct",
    "same_day_cnt", "same_day_pct", "later_day_cnt", "later_day_pct", "high_value_cnt", "high_value_pct",
]


def deadline_of(spark: SparkSession, as_of=None, lag_days: int = DEADLINE_LAG_DAYS) -> dt.datetime:
    """00:00 of the day ``lag_days`` before the report clock's date."""
    day = to_date(resolve_as_of(spark, as_of)) - dt.timedelta(days=lag_days)
    return dt.datetime(day.year, day.month, day.day)


def cohort(facts: DataFrame, qualifies: Column, deadline: dt.datetime, exclude: DataFrame | None = None) -> DataFrame:
    """Per participant: whether they were acquired, and their first order time before the deadline.

    Participants have a qualifying line at any time and some line before the
    deadline. Users in ``exclude`` (a ``user_id`` frame) are left out.
    """
    before = F.col("order_at") < ntz(deadline)
    users = facts.groupBy("user_id").agg(
        F.bool_or(qualifies).alias("has_qualifying"),
        F.min(F.when(before, F.col("order_id"))).alias("min_order"),
        F.min(F.when(before & qualifies, F.col("order_id"))).alias("min_qualifying"),
        F.min(F.when(before, F.col("order_at"))).alias("first_order_at"),
    ).where(F.col("has_qualifying") & F.col("min_order").isNotNull())
    if exclude is not None:
        users = users.join(exclude.select("user_id"), "user_id", "left_anti")
    return users.select(
        "user_id",
        F.coalesce(F.col("min_order") == F.col("min_qualifying"), F.lit(False)).alias("acquired"),
        "first_order_at",
    )


def repurchase_of(facts: DataFrame, acquired: DataFrame, days: int = REPURCHASE_DAYS,
                  min_cents: int = HIGH_VALUE_CENTS) -> DataFrame:
    """Repeat, same-day, later-day and high-value flags of each acquired user.

    The window holds the user's non-lottery lines before 00:00 of their first
    order's date + ``days``. A payment is dated by its earliest window line.
    """
    first = acquired.select("user_id", "first_order_at", F.to_date("first_order_at").alias("first_date"))
    window = (
        facts.where(F.col("source") > SOURCE_LOTTERY)
        .select("user_id", "pay_id", "order_at", "sku_total_price", "platform_discount")
        .join(first, "user_id")
        .where(F.col("order_at") < F.date_add("first_date", days).cast("timestamp_ntz"))
    )
    payments = window.groupBy("user_id", "pay_id", "first_date").agg(
        F.to_date(F.min("order_at")).alias("pay_date"),
        F.bool_or((F.col("sku_total_price") - F.col("platform_discount")) > min_cents).alias("high"),
    )
    per_user = payments.groupBy("user_id").agg(
        F.count("*").alias("payments"),
        F.count_if(F.col("pay_date") == F.col("first_date")).alias("same_day_payments"),
        F.bool_or(F.col("pay_date") != F.col("first_date")).alias("other_day"),
        F.bool_or("high").alias("high"),
    )
    repeat = F.coalesce(F.col("payments"), F.lit(0)) > 1
    return first.join(per_user, "user_id", "left").select(
        "user_id",
        "first_order_at",
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        repeat.alias("is_repeat"),
        (repeat & (F.col("same_day_payments") > 1)).alias("same_day"),
        (repeat & F.col("other_day")).alias("later_day"),
        (repeat & F.col("high")).alias("high_value"),
    )


def campaign_summary(cohort_users: DataFrame, flags: DataFrame, label: DataFrame) -> DataFrame:
    """One row: participants, acquired and the four repurchase counts with percentages.

    ``label`` is a one-column frame (``label``) with at most one row; with none
    the label is NULL.
    """
    flag_cols = ["is_repeat", "same_day", "later_day", "high_value"]
    no = F.lit(None).cast("boolean")
    parts = (
        cohort_users.select(F.lit(True).alias("_user"), "acquired", *(no.alias(c) for c in flag_cols),
                            F.lit(None).cast("string").alias("label"))
        .unionByName(flags.select(F.lit(False).alias("_user"), no.alias("acquired"), *flag_cols,
                                  F.lit(None).cast("string").alias("label")))
        .unionByName(label.select(F.lit(False).alias("_user"), no.alias("acquired"), *(no.alias(c) for c in flag_cols),
                                  F.col("label").cast("string")))
    )
    row = parts.agg(
        F.count_if("_user").alias("participants"), F.count_if("acquired").alias("acquired"),
        F.count_if("is_repeat").alias("repeat_cnt"), F.count_if("same_day").alias("same_day_cnt"),
        F.count_if("later_day").alias("later_day_cnt"), F.count_if("high_value").alias("high_value_cnt"),
        F.max("label").alias("label"),
    )

    def pct(c: str, of: str) -> Column:
        return percent(c, of, 2, 8)

    return row.select(
        "label", "participants", "acquired",
        pct("acquired", "participants").alias("acquired_pct"),
        "repeat_cnt", pct("repeat_cnt", "acquired").alias("repeat_pct"),
        "same_day_cnt", pct("same_day_cnt", "acquired").alias("same_day_pct"),
        "later_day_cnt", pct("later_day_cnt", "acquired").alias("later_day_pct"),
        "high_value_cnt", pct("high_value_cnt", "acquired").alias("high_value_pct"),
    )


def analyse(facts: DataFrame, qualifies: Column, label: DataFrame, deadline: dt.datetime,
            exclude: DataFrame | None = None) -> DataFrame:
    """Acquisition and repurchase summary of one campaign."""
    users = cohort(facts, qualifies, deadline, exclude)
    acquired = users.where("acquired")
    return campaign_summary(users, repurchase_of(facts, acquired), label)


def in_days_before(deadline: dt.datetime, first: int = 30) -> Column:
    """order_at in [deadline - ``first`` days, deadline)."""
    return (F.col("order_at") >= ntz(deadline - dt.timedelta(days=first))) & (F.col("order_at") < ntz(deadline))


def _literal_label(spark: SparkSession, text: str) -> DataFrame:
    return spark.range(1).select(F.lit(text).alias("label"))


# ---------------------------------------------------------------- jobs


def _facts(spark: SparkSession, root: str, coupons: bool) -> DataFrame:
    return fact_lines(ShopTables(spark, root), groups=True, coupons=coupons)


def campaign_coupon_analysis(spark: SparkSession, root: str, coupon_id: int = DEFAULT_COUPON_ID, as_of=None) -> DataFrame:
    """Acquisition and repurchase of users of one platform coupon."""
    t = ShopTables(spark, root)
    label = t.coupons.where(F.col("id") == coupon_id).select(F.col("title").alias("label"))
    return analyse(_facts(spark, root, True), F.col("platform_coupon_id") == coupon_id, label,
                   deadline_of(spark, as_of))


def campaign_lottery_analysis(spark: SparkSession, root: str, sku_id: int = DEFAULT_LOTTERY_SKU, as_of=None) -> DataFrame:
    """Acquisition and repurchase of lottery entrants for one SKU."""
    t = ShopTables(spark, root)
    label = t.skus.where(F.col("id") == sku_id).select(F.col("sku_name").alias("label"))
    qualifies = (F.col("source") == SOURCE_LOTTERY) & (F.col("sku_id") == sku_id)
    return analyse(_facts(spark, root, False), qualifies, label, deadline_of(spark, as_of))


def campaign_group_buy_analysis(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    """Acquisition and repurchase of non-loss group buyers in the days before the deadline."""
    deadline = deadline_of(spark, as_of)
    qualifies = ((F.col("source") == SOURCE_GROUP_BUY) & (F.col("settlement_price") <= F.col("sku_total_price"))
                 & in_days_before(deadline, days))
    return analyse(_facts(spark, root, False), qualifies, _literal_label(spark, "group_buy"), deadline)


def campaign_direct_analysis(spark: SparkSession, root: str, as_of=None, days: int = 30,
                             exclude: DataFrame | None = None) -> DataFrame:
    """Acquisition and repurchase of direct buyers without a platform coupon before the deadline."""
    deadline = deadline_of(spark, as_of)
    qualifies = ((F.col("source") == SOURCE_DIRECT) & (F.col("platform_coupon_id") == 0)
                 & in_days_before(deadline, days))
    return analyse(_facts(spark, root, True), qualifies, _literal_label(spark, "direct"), deadline, exclude)


def repurchase_flags(spark: SparkSession, root: str, coupon_id: int = DEFAULT_COUPON_ID, as_of=None) -> DataFrame:
    """Per acquired user of a coupon campaign: the repurchase flags."""
    facts = _facts(spark, root, True)
    users = cohort(facts, F.col("platform_coupon_id") == coupon_id, deadline_of(spark, as_of))
    return repurchase_of(facts, users.where("acquired"))


# ---------------------------------------------------------------- frequency


def payments_of(facts: DataFrame) -> DataFrame:
    """Each payment of a user with its net profit, timed by its earliest line (NULL lines skipped, NULL total as 0)."""
    net_line = line_profit() - cents_to_units("platform_discount")
    return facts.groupBy("user_id", "pay_id", "register_at", "channel").agg(
        F.min("order_at").alias("paid_at"),
        F.coalesce(F.sum(net_line), F.lit(0)).alias("net"),
    )


def frequency_from(pay: DataFrame, months: int = FREQUENCY_MONTHS) -> DataFrame:
    """Per user and month 0..``months``-1 after the first purchase: payments and net profit, from :func:`payments_of`."""
    users = pay.groupBy("user_id", "register_at", "channel").agg(F.min("paid_at").alias("first_order_time"))
    dated = (
        pay.select("user_id", "paid_at", "net")
        .join(users.select("user_id", "first_order_time"), "user_id")
        .withColumn("month", months_crossed("first_order_time", "paid_at").cast("int"))
        .where(F.col("month") < months)
    )
    monthly = dated.groupBy("user_id", "month").agg(
        F.count("*").alias("order_cnt"), F.sum("net").alias("profit"), F.max("paid_at").alias("last_paid")
    )
    last = monthly.groupBy("user_id").agg(F.max("last_paid").alias("last_order_time"))
    grid = users.select("*", F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("month"))
    return (
        grid.join(monthly, ["user_id", "month"], "left")
        .join(last, "user_id", "left")
        .select(
            "user_id", "month",
            F.coalesce("order_cnt", F.lit(0)).cast("bigint").alias("order_cnt"),
            F.coalesce("profit", F.lit(0)).cast(MONEY).alias("profit"),
            "register_at", "channel", "first_order_time", "last_order_time",
        )
    )


def purchase_frequency_of(facts: DataFrame, months: int = FREQUENCY_MONTHS) -> DataFrame:
    """The frequency table of all buyers in ``facts``."""
    return frequency_from(payments_of(facts), months)


def purchase_frequency_load(spark: SparkSession, root: str) -> DataFrame:
    """The purchase-frequency table: every buyer's 13 monthly rows."""
    return purchase_frequency_of(_facts(spark, root, False))


# ---------------------------------------------------------------- reference SQL


def campaign_sql(qualifies: str, label: str, coupons: bool) -> tuple[str, str]:
    """Reference SQL of a campaign summary and of its repurchase flags.

    Deadline 2018-06-26 00:00 business time.
    """
    deadline = "TIMESTAMP '2018-06-26 00:00:00'"
    facts = (
        f"{FACT_LINES_SQL.strip()}, {COUPON_SLOTS_SQL.strip()}, f AS (SELECT l.*, COALESCE(cs.platform_coupon_id, 0) "
        "AS platform_coupon_id FROM fact_lines l LEFT JOIN coupon_slots cs USING (order_id))"
        if coupons else f"{FACT_LINES_SQL.strip()}, f AS (SELECT * FROM fact_lines)"
    )
    ctes = f"""
WITH {facts},
u AS (
  SELECT user_id, bool_or({qualifies}) AS q,
         MIN(CASE WHEN order_at < {deadline} THEN order_id END) AS mo,
         MIN(CASE WHEN order_at < {deadline} AND {qualifies} THEN order_id END) AS mq,
         MIN(CASE WHEN order_at < {deadline} THEN order_at END) AS first_order_at
  FROM f GROUP BY user_id
),
p AS (SELECT user_id, COALESCE(mo = mq, false) AS acquired, first_order_at FROM u WHERE q AND mo IS NOT NULL),
w AS (
  SELECT a.user_id, f.pay_id, CAST(a.first_order_at AS DATE) AS fd, f.order_at,
         f.sku_total_price - f.platform_discount > 500 AS high
  FROM p a JOIN f ON f.user_id = a.user_id
  WHERE a.acquired AND f.source > -1 AND f.order_at < CAST(CAST(a.first_order_at AS DATE) + 5 AS TIMESTAMP)
),
pay AS (SELECT user_id, pay_id, fd, CAST(MIN(order_at) AS DATE) AS pd, bool_or(high) AS high FROM w GROUP BY ALL),
pu AS (SELECT user_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE pd = fd) AS sd, bool_or(pd <> fd) AS od, bool_or(high) AS hv
       FROM pay GROUP BY user_id),
flags AS (
  SELECT a.user_id, a.first_order_at, COALESCE(pu.n, 0) AS payments, COALESCE(pu.n, 0) > 1 AS is_repeat,
         COALESCE(pu.n, 0) > 1 AND pu.sd > 1 AS same_day, COALESCE(pu.n, 0) > 1 AND pu.od AS later_day,
         COALESCE(pu.n, 0) > 1 AND pu.hv AS high_value
  FROM p a LEFT JOIN pu USING (user_id) WHERE a.acquired
)"""

    def pct(n: str, d: str) -> str:
        return half_up_div_sql(f"{n} * 100", d, 2)

    summary = f"""{ctes},
c AS (SELECT COUNT(*) AS participants, COUNT(*) FILTER (WHERE acquired) AS acquired FROM p),
r AS (SELECT COUNT(*) FILTER (WHERE is_repeat) AS rc, COUNT(*) FILTER (WHERE same_day) AS sc,
             COUNT(*) FILTER (WHERE later_day) AS lc, COUNT(*) FILTER (WHERE high_value) AS hc FROM flags)
SELECT ({label}) AS label, participants, acquired, {pct('acquired', 'participants')} AS acquired_pct,
       rc AS repeat_cnt, {pct('rc', 'acquired')} AS repeat_pct, sc AS same_day_cnt, {pct('sc', 'acquired')} AS same_day_pct,
       lc AS later_day_cnt, {pct('lc', 'acquired')} AS later_day_pct, hc AS high_value_cnt, {pct('hc', 'acquired')} AS high_value_pct
FROM c, r
"""
    return summary, f"{ctes} SELECT * FROM flags"


CAMPAIGN_COUPON_SQL, REPURCHASE_FLAGS_SQL = campaign_sql(
    "platform_coupon_id = 77", "SELECT MAX(title) FROM coupons WHERE id = 77", True)
CAMPAIGN_LOTTERY_SQL, _ = campaign_sql(
    "(source = -1 AND sku_id = 100777)", "SELECT MAX(sku_name) FROM skus WHERE id = 100777", False)
CAMPAIGN_GROUP_BUY_SQL, _ = campaign_sql(
    "(source = 0 AND settlement_price <= sku_total_price AND order_at >= TIMESTAMP '2018-05-27 00:00:00'"
    " AND order_at < TIMESTAMP '2018-06-26 00:00:00')", "'group_buy'", False)
CAMPAIGN_DIRECT_SQL, _ = campaign_sql(
    "(source = 1 AND platform_coupon_id = 0 AND order_at >= TIMESTAMP '2018-05-27 00:00:00'"
    " AND order_at < TIMESTAMP '2018-06-26 00:00:00')", "'direct'", True)

PURCHASE_FREQUENCY_SQL = f"""
WITH {FACT_LINES_SQL.strip()},
pay AS (
  SELECT user_id, pay_id, MIN(order_at) AS paid_at,
         COALESCE(SUM({PROFIT_SQL} - CAST(platform_discount AS DECIMAL(30,4)) * 0.01), 0) AS net
  FROM fact_lines GROUP BY user_id, pay_id
),
u AS (SELECT user_id, MIN(register_at) AS register_at, MIN(channel) AS channel FROM fact_lines GROUP BY user_id),
fo AS (SELECT user_id, MIN(paid_at) AS first_order_time FROM pay GROUP BY user_id),
pm AS (
  SELECT p.user_id, p.paid_at, p.net,
         12 * (year(p.paid_at) - year(fo.first_order_time)) + month(p.paid_at) - month(fo.first_order_time) AS month
  FROM pay p JOIN fo USING (user_id)
),
m AS (SELECT user_id, month, COUNT(*) AS n, SUM(net) AS profit FROM pm WHERE month <= 12 GROUP BY ALL),
l AS (SELECT user_id, MAX(paid_at) AS last_order_time FROM pm WHERE month <= 12 GROUP BY user_id)
SELECT fo.user_id, g.month::INTEGER AS month, COALESCE(m.n, 0) AS order_cnt, CAST(COALESCE(m.profit, 0) AS DECIMAL(18,2)) AS profit,
       u.register_at, u.channel, fo.first_order_time, l.last_order_time
FROM fo CROSS JOIN range(0, 13) g(month)
JOIN u USING (user_id) LEFT JOIN l USING (user_id)
LEFT JOIN m ON m.user_id = fo.user_id AND m.month = g.month
"""
