"""What inviting accounts are worth: everyone who joined through them, over any number of steps.

Accounts pass their sums up to an account 1, 2, 4, 8 ... steps above them, so a chain of
any length is summed in as many rounds as its length has binary digits, and no
pair of account and follower is ever listed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.money import MONEY, cents_to_units
from tradelens.operators.graphs import components
from tradelens.plans.warehouse import FACT_LINES_SQL, PROFIT_SQL, fact_lines, line_profit
from tradelens.sources.storage import stored
from tradelens.sources.tables import ShopTables


def circle_members(links: DataFrame) -> DataFrame:
    """The ``id`` of every account in a circle of inviters; ``links`` has each account once with its inviter ``up``.

    Every link is doubled until it is longer than there were links at first. What is left then leads into a circle.
    """
    links = stored(links.select("id", "up"), "links")
    left = total = links.count()
    length = 1
    while left and length <= total:
        further = links.select(F.col("id").alias("up"), F.col("up").alias("next"))
        links = stored(links.join(further, "up").select("id", F.col("next").alias("up")), "links")
        left, length = links.count(), length * 2
    return links.select(F.col("up").alias("id")).distinct()


def sum_below(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """``nodes`` (``id``, its inviter ``up`` or NULL, ``measures``) with the measures of all followers added, and the
    ``depth`` of the farthest one. There must be no circle."""
    nodes = stored(nodes.select("id", "up", *measures, F.lit(0).cast("bigint").alias("depth")), "below")
    length = 1
    while not nodes.where("up is not null").isEmpty():
        sums = nodes.where("up is not null").groupBy(F.col("up").alias("id")).agg(
            *(F.sum(m).alias(f"more_{m}") for m in measures), (F.max("depth") + length).alias("deeper"))
        further = nodes.select(F.col("id").alias("up"), F.col("up").alias("next"))
        nodes = stored(nodes.join(further, "up", "left").join(sums, "id", "left").select(
            "id", F.col("next").alias("up"),
            *((F.col(m) + F.coalesce(f"more_{m}", F.lit(0))).cast(nodes.schema[m].dataType).alias(m) for m in measures),
            F.greatest("depth", "deeper").alias("depth")), "below")
        length *= 2
    return nodes.drop("up")


def sum_around(circles: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Accounts in circles (``id``, ``up``, what :func:`sum_below` gave) with the sums and depth of the whole circle below them."""
    ring = components(circles.select(F.col("id").alias("a"), F.col("up").alias("b"))).select(F.col("node").alias("id"), F.col("component").alias("ring"))
    # Cut above its lowest account, a circle is a chain, and an account's followers in it give its place.
    chain = circles.join(ring, "id").select(
        "id", F.when(F.col("id") != F.col("ring"), F.col("up")).alias("up"), F.lit(1).cast("bigint").alias("from_end"))
    placed = circles.join(ring, "id").join(sum_below(chain, ["from_end"]).select("id", "from_end"), "id")
    whole = Window.partitionBy("ring")
    down = whole.orderBy(F.desc("from_end"))
    size, place = F.count("*").over(whole), -F.col("from_end")
    reach = F.col("depth") + place
    after = F.max(reach).over(down.rowsBetween(0, Window.unboundedFollowing))
    before = F.max(reach).over(down.rowsBetween(Window.unboundedPreceding, -1))
    return placed.select(
        "id", *(F.sum(m).over(whole).cast(circles.schema[m].dataType).alias(m) for m in measures),
        (F.greatest(after, before + size) - place).alias("depth"))


def invitation_value_of(users: DataFrame, facts: DataFrame) -> DataFrame:
    """Every account that invited others: its followers, how far they go, and the buyers, orders and profit among them."""
    bought = facts.groupBy("user_id", "order_id").agg(
        F.sum(line_profit()).alias("profit"), F.sum("platform_discount").alias("discount"),
    ).groupBy(F.col("user_id").alias("id")).agg(
        F.count("*").alias("orders"),
        (F.coalesce(F.sum("profit"), F.lit(0)) - cents_to_units(F.coalesce(F.sum("discount"), F.lit(0)))).cast(MONEY).alias("profit"))
    accounts = users.select("id")
    inviters = users.where("invite_user_id != id").select("id", F.col("invite_user_id").alias("up")) \
        .join(accounts.withColumnRenamed("id", "up"), "up", "left_semi")
    own = stored(accounts.join(inviters, "id", "left").join(bought, "id", "left").select(
        "id", "up", F.lit(1).cast("bigint").alias("accounts"), F.when(F.col("orders") > 0, 1).otherwise(0).cast("bigint").alias("buyers"),
        F.coalesce("orders", F.lit(0)).alias("orders"), F.coalesce("profit", F.lit(0)).cast(MONEY).alias("profit")), "accounts")
    measures = ["accounts", "buyers", "orders", "profit"]
    circles = stored(circle_members(own.where("up is not null")).withColumn("in_circle", F.lit(True)), "circles")
    trees = own.join(circles, "id", "left").withColumn("up", F.when(F.col("in_circle").isNull(), F.col("up")))
    below = sum_below(trees, measures)
    if not circles.isEmpty():
        around = sum_around(below.join(circles, "id", "left_semi").join(own.select("id", "up"), "id"), measures)
        below = below.join(circles, "id", "left_anti").unionByName(around)
    invited = own.where("up is not null").groupBy(F.col("up").alias("id")).agg(F.count("*").alias("invited"))

    def followers(measure: str) -> Column:
        return F.col(measure) - F.col(f"own_{measure}")

    return invited.join(below, "id").join(own.select("id", *(F.col(m).alias(f"own_{m}") for m in measures)), "id").select(
        F.col("id").alias("user_id"), "invited", followers("accounts").alias("followers"), "depth",
        followers("buyers").alias("buyers"), followers("orders").alias("orders"), followers("profit").cast(MONEY).alias("profit"))


def invitation_value(spark: SparkSession, root: str) -> DataFrame:
    """The value of all inviting accounts."""
    t = ShopTables(spark, root)
    return invitation_value_of(t.shop_users, fact_lines(t, groups=False))


INVITATION_VALUE_SQL = f"""
WITH RECURSIVE i AS (SELECT u.id, u.invite_user_id AS up FROM shop_users u JOIN shop_users v ON v.id = u.invite_user_id AND v.id <> u.id),
f AS (SELECT up AS a, id AS b, 1 AS steps FROM i
      UNION ALL SELECT f.a, i.id, f.steps + 1 FROM f JOIN i ON i.up = f.b AND i.id <> f.a),
{FACT_LINES_SQL.strip()},
o AS (SELECT user_id AS b, COUNT(DISTINCT order_id) AS orders,
             COALESCE(SUM({PROFIT_SQL}), 0) - CAST(SUM(platform_discount) AS DECIMAL(30,2)) / 100 AS profit
      FROM fact_lines GROUP BY ALL)
SELECT a, COUNT(*) FILTER (WHERE steps = 1), COUNT(*), MAX(steps), COUNT(o.b), COALESCE(SUM(orders), 0), COALESCE(SUM(profit), 0)
FROM f LEFT JOIN o USING (b) GROUP BY a
"""
