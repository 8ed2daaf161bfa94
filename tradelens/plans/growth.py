"""Growth reports: active and lapsed buyers, products bought together, and who is likely to buy again."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.calendar import add_months, day_spine, to_date
from tradelens.functions.money import percent
from tradelens.functions.time import ntz
from tradelens.plans.kpis import PLATFORMS, TOTAL, buyer_platform, closed_days
from tradelens.plans.warehouse import FACT_LINES_SQL, fact_lines, half_up_div_sql
from tradelens.settings import DEFAULT_FIRST_DAY
from tradelens.sources.storage import stored
from tradelens.sources.tables import ShopTables

# ---------------------------------------------------------------- active buyers


def buyer_returns_of(facts: DataFrame) -> DataFrame:
    """How many buyers came on a ``day`` whose ``previous`` day with a purchase on the platform was that one (NULL: none).

    This answers how many distinct users bought in any period, because each counts on their
    first day in it: the day whose previous one lies before the period. The table has no
    users; its size depends on the number of days only.
    """
    platforms = F.array(buyer_platform(), F.lit(TOTAL))
    visits = facts.select("user_id", "day", F.explode(platforms).alias("platform")).where("platform is not null").distinct()
    previous = F.lag("day").over(Window.partitionBy("user_id", "platform").orderBy("day"))
    return visits.select("platform", "day", previous.alias("previous")).groupBy("platform", "day", "previous") \
        .agg(F.count("*").alias("buyers"))


def distinct_buyers_of(returns: DataFrame, start, end) -> DataFrame:
    """Distinct buyers of each platform from day ``start`` to ``end``, by the table of :func:`buyer_returns_of`."""
    first, last = (F.lit(str(to_date(day))).cast("date") for day in (start, end))
    return returns.where(F.col("day").between(first, last) & (F.col("previous").isNull() | (F.col("previous") < first))) \
        .groupBy("platform").agg(F.sum("buyers").alias("buyers"))


def active_buyers_of(returns: DataFrame, start, end, periods: Sequence[int] = (1, 7, 30, 90)) -> DataFrame:
    """For each day and platform: distinct buyers of the last ``periods`` days, and those lost for the longest of them.

    A day's row of ``returns`` counts in all periods that reach back to the day but not to the previous
    one, so it adds to the first such day and subtracts after the last; running sums give every day.
    """
    def change(day, period: int, sign: int) -> Column:
        return F.struct(day.alias("day"), F.lit(period).alias("period"), (sign * F.col("buyers")).alias("change"))

    day, previous = F.col("day"), F.col("previous")
    changes = [c for n in periods for c in (
        change(F.greatest(day, F.date_add(previous, n)), n, 1), change(F.date_add(day, n), n, -1))]
    changes.append(F.when(previous.isNull(), change(day, 0, 1)))
    moved = returns.select("platform", F.explode(F.array_compact(F.array(*changes))).alias("c")).select("platform", "c.*")
    names = F.explode(F.array(*map(F.lit, [*PLATFORMS, TOTAL])))
    grid = day_spine(returns.sparkSession, start, end).select(
        names.alias("platform"), "day", F.lit(0).alias("period"), F.lit(0).cast("bigint").alias("change"))
    daily = moved.unionByName(grid).groupBy("platform", "day").agg(
        *(F.sum(F.when(F.col("period") == n, F.col("change")).otherwise(0)).alias(f"n{n}") for n in (0, *periods)))
    so_far = Window.partitionBy("platform").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    sums = daily.select("day", "platform", *(F.sum(f"n{n}").over(so_far).alias(f"n{n}") for n in (0, *periods)))
    return sums.where(F.col("day").between(to_date(start), to_date(end))).select(
        "day", "platform", *(F.col(f"n{n}").alias(f"active_{n}") for n in periods),
        (F.col("n0") - F.col(f"n{max(periods)}")).alias("lapsed"))


def active_buyers(spark: SparkSession, root: str, as_of=None, first_day=DEFAULT_FIRST_DAY) -> DataFrame:
    """Active and lapsed buyers of every closed day."""
    start, end = closed_days(spark, as_of, first_day)
    returns = stored(buyer_returns_of(fact_lines(ShopTables(spark, root))), "buyer-returns")
    return active_buyers_of(returns, start, end)


# ---------------------------------------------------------------- products


def bought_together_of(facts: DataFrame, skus: DataFrame, top: int = 10) -> DataFrame:
    """For each product the ``top`` products most often in the same payment, with their share and lift.

    Only payments are joined with themselves, never a product's buyers, so a product that is in
    every tenth payment costs no more for each payment than any other.
    """
    products = skus.select(F.col("id").alias("sku_id"), "product_id")
    baskets = stored(facts.select("pay_id", "sku_id").join(products, "sku_id").select("pay_id", "product_id").distinct(), "baskets")
    sizes = baskets.groupBy("product_id").agg(F.count("*").alias("baskets"))
    pairs = baskets.join(baskets.withColumnRenamed("product_id", "companion_id"), "pay_id").where("product_id != companion_id") \
        .groupBy("product_id", "companion_id").agg(F.count("*").alias("together"))
    best = Window.partitionBy("product_id").orderBy(F.desc("together"), "companion_baskets", "companion_id")
    ranked = pairs.join(sizes.select(F.col("product_id").alias("companion_id"), F.col("baskets").alias("companion_baskets")), "companion_id") \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    all_baskets = baskets.select("pay_id").distinct().count()
    together = F.col("together")
    return ranked.join(sizes, "product_id").select(
        "product_id", "rank", "companion_id", "together", percent("together", "baskets", precision=8).alias("share_pct"),
        (together * all_baskets / (F.col("baskets") * F.col("companion_baskets"))).alias("lift"))


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Companions of every product that was bought with another."""
    t = ShopTables(spark, root)
    return bought_together_of(fact_lines(t, groups=False), t.skus)


# ---------------------------------------------------------------- forecast


HABITS = ["payments", "recent_payments", "idle_days", "known_days"]


def buying_habits_of(facts: DataFrame, at: dt.date) -> DataFrame:
    """What is known at 00:00 of day ``at`` about everyone who bought before, and whether they bought in the month after it."""
    now, end = ntz(at), ntz(add_months(at, 1))
    before = F.col("order_at") < now
    recent = before & (F.col("order_at") >= ntz(at - dt.timedelta(days=60)))
    payments = facts.where(F.col("order_at") < end).groupBy("user_id", "pay_id").agg(
        F.min(F.when(before, F.col("order_at"))).alias("first"), F.max(F.when(before, F.col("order_at"))).alias("last"),
        F.bool_or(recent).alias("recent"), F.bool_or(~before).alias("after"))
    return payments.groupBy("user_id").agg(
        F.count("last").alias("payments"), F.count_if("recent").alias("recent_payments"),
        F.datediff(F.lit(str(at)).cast("date"), F.max("last")).alias("idle_days"),
        F.datediff(F.lit(str(at)).cast("date"), F.min("first")).alias("known_days"),
        F.bool_or("after").alias("bought"),
    ).where("payments > 0")


def purchase_forecast_of(facts: DataFrame, at: dt.date, months: int = 3) -> DataFrame:
    """Each buyer's chance to buy in the month after ``at``, by a logistic regression over the ``months`` before it.

    It is learned from how often, how recently and for how long users had bought when each of those
    months began. If nobody or everybody bought in them, that share is everyone's chance.
    """
    facts = stored(facts.select("user_id", "pay_id", "order_at"), "purchases")
    habits = VectorAssembler(inputCols=[f"log_{h}" for h in HABITS], outputCol="features")

    def known_at(day: dt.date) -> DataFrame:
        rows = buying_habits_of(facts, day)
        return habits.transform(rows.withColumns({f"log_{h}": F.log1p(h) for h in HABITS}))

    past = known_at(add_months(at, -1))
    for back in range(2, months + 1):
        past = past.unionByName(known_at(add_months(at, -back)))
    past = stored(past.select("features", F.col("bought").cast("double").alias("label")), "habits")
    share, = past.agg(F.avg("label")).first()
    now = known_at(at)
    if share in (None, 0, 1):
        return now.select("user_id", "payments", "bought", F.lit(float(share or 0)).alias("score"))
    model = LogisticRegression(regParam=0.001).fit(past)
    return model.transform(now).select(
        "user_id", "payments", "bought", F.get(vector_to_array("probability"), F.lit(1)).alias("score"))


def purchase_forecast(spark: SparkSession, root: str, at: str = "2018-06-01") -> DataFrame:
    """The chance of every buyer to buy again in the month after ``at``."""
    return purchase_forecast_of(fact_lines(ShopTables(spark, root), groups=False), to_date(at))


# ---------------------------------------------------------------- reference SQL

ACTIVE_BUYERS_SQL = f"""
WITH {FACT_LINES_SQL.strip()},
p AS (SELECT user_id, day, CASE WHEN source IN (-1, 0) AND device_type IN (0, 1, 2) THEN 'group_app'
        WHEN source IN (-1, 0) AND device_type = 3 THEN 'group_wx' WHEN source = 2 THEN 'jx'
        WHEN source = 1 AND device_type = 2 THEN 'app_iOS' WHEN source = 1 AND device_type = 1 THEN 'app_android'
        WHEN source = 1 AND device_type = 3 THEN 'app_h5' END AS platform FROM fact_lines),
v AS (SELECT DISTINCT user_id, day, platform FROM p WHERE platform IS NOT NULL
      UNION SELECT user_id, day, 'total' FROM p),
g AS (SELECT CAST(d AS DATE) AS day, platform
      FROM generate_series(DATE '2017-01-01', DATE '2018-06-30', INTERVAL 1 DAY) s(d),
           unnest(['group_app', 'group_wx', 'jx', 'app_iOS', 'app_android', 'app_h5', 'total']) t(platform)),
w AS (SELECT g.day, g.platform, v.user_id, MIN(g.day - v.day) AS idle
      FROM g JOIN v ON v.platform = g.platform AND v.day <= g.day GROUP BY ALL)
SELECT g.day, g.platform, COUNT(*) FILTER (WHERE idle < 1), COUNT(*) FILTER (WHERE idle < 7),
       COUNT(*) FILTER (WHERE idle < 30), COUNT(*) FILTER (WHERE idle < 90), COUNT(*) FILTER (WHERE idle >= 90)
FROM g LEFT JOIN w USING (day, platform) GROUP BY ALL
"""

BOUGHT_TOGETHER_SQL = f"""
WITH {FACT_LINES_SQL.strip()},
b AS (SELECT DISTINCT f.pay_id, k.product_id FROM fact_lines f JOIN skus k ON k.id = f.sku_id),
n AS (SELECT product_id, COUNT(*) AS n FROM b GROUP BY ALL),
p AS (SELECT x.product_id, y.product_id AS companion_id, COUNT(*) AS together
      FROM b x JOIN b y ON x.pay_id = y.pay_id AND x.product_id <> y.product_id GROUP BY ALL),
r AS (SELECT p.*, n.n, c.n AS cn,
             row_number() OVER (PARTITION BY p.product_id ORDER BY together DESC, c.n, companion_id) AS rank
      FROM p JOIN n USING (product_id) JOIN n c ON c.product_id = p.companion_id)
SELECT product_id, rank, companion_id, together, {half_up_div_sql('together * 100', 'n', 2)},
       CAST(together * (SELECT COUNT(DISTINCT pay_id) FROM b) AS DOUBLE) / (n * cn)
FROM r WHERE rank <= 10
"""
