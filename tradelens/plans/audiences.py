"""Messaging audiences and rule-based user tags.

An audience is a set of reachable users (a non-empty messaging ``open_id``)
selected by a query over group buys, lotteries or coupons, split into
segments. A campaign sends to several audiences in priority order, and a user
stays only in the first audience that selected them.

Scale: every audience is a filter, one join to users on ``user_id`` and a
``distinct``; priority is one ``min(position)`` per user joined back, never a
collect. The only driver-side loop is over the (small) list of tagging rules.
"""

from __future__ import annotations

import datetime as dt
import logging
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.time import epoch_to_local, local_instant_epoch
from tradelens.operators.merge import insert_ignore
from tradelens.settings import BUSINESS_TZ, GROUP_FAILED, GROUP_SUCCEEDED, GROUP_TYPE_LOTTERY
from tradelens.sources.files import write_csv
from tradelens.sources.storage import fresh_dir, stored
from tradelens.sources.tables import ShopTables

LOG = logging.getLogger(__name__)

# Default subjects: a group-buy activity, two lottery activities and the newcomer reward.
GROUP_ACTIVITIES = (5015,)
LOTTERY_ACTIVITIES = (5001, 5006)
COUPON_REWARDS = (441,)
# Lottery users with more than this many entries and no win are habitual non-winners.
NEVER_WIN_MIN_ENTRIES = 10


def reachable(open_id="open_id") -> Column:
    """A messaging id that can be sent to: neither NULL nor empty."""
    c = F.col(open_id)
    return c.isNotNull() & (c != "")


def _users(users: DataFrame) -> DataFrame:
    return users.select(F.col("id").alias("user_id"), "open_id").where(reachable())


def _epoch_range(col: str, start, end, tz: str) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= local_instant_epoch(start, tz))
    if end is not None:
        cond = cond & (F.col(col) < local_instant_epoch(end, tz))
    return cond


# ---------------------------------------------------------------- selections
#
# A selection is every (user_id, open_id, segment) row an audience query
# matches; segment is NULL where the row's status has no segment. The audience
# itself is the selection's rows with a segment.


def group_buy_selection(group_orders: DataFrame, users: DataFrame, activity_ids=GROUP_ACTIVITIES,
                        start=None, end=None, tz: str = BUSINESS_TZ) -> DataFrame:
    """Reachable participants of group-buy activities, segmented by group outcome."""
    rows = group_orders.where(F.col("pin_activities_id").isin(*activity_ids) & _epoch_range("created_at", start, end, tz))
    status = F.col("pin_event_status")
    segment = F.when(status == GROUP_FAILED, F.lit("failed")).when(status == GROUP_SUCCEEDED, F.lit("succeeded"))
    return rows.select("user_id", segment.alias("segment")).join(_users(users), "user_id") \
        .select("user_id", "open_id", "segment")


def never_winners_of(group_orders: DataFrame, min_entries: int = NEVER_WIN_MIN_ENTRIES) -> DataFrame:
    """Users with at least ``min_entries`` lottery entries and no win (a NULL win sum is not 0)."""
    per_user = group_orders.where(F.col("type") == GROUP_TYPE_LOTTERY).groupBy("user_id").agg(
        F.count("*").alias("entries"), F.sum("is_winner").alias("wins")
    )
    return per_user.where((F.col("entries") >= min_entries) & (F.col("wins") == 0)).select("user_id", "entries")


def lottery_selection(group_orders: DataFrame, users: DataFrame, activity_ids=LOTTERY_ACTIVITIES,
                      exclude: DataFrame | None = None) -> DataFrame:
    """Reachable lottery entrants, segmented into failed groups, losers and winners."""
    rows = group_orders.where(F.col("pin_activities_id").isin(*activity_ids))
    status = F.when(F.col("pin_event_status") == GROUP_FAILED, F.lit(-1)).otherwise(F.col("is_winner"))
    segment = (F.when(status == -1, F.lit("group_failed")).when(status == 0, F.lit("lost"))
               .when(status == 1, F.lit("won")))
    picked = rows.select("user_id", segment.alias("segment"))
    if exclude is not None:
        picked = picked.join(exclude.select("user_id"), "user_id", "left_anti")
    return picked.join(_users(users), "user_id").select("user_id", "open_id", "segment")


def coupon_selection(coupons: DataFrame, order_coupons: DataFrame, users: DataFrame,
                     reward_ids=COUPON_REWARDS) -> DataFrame:
    """Reachable users who applied a coupon issued by one of ``reward_ids``."""
    ids = coupons.where(F.col("reward_id").isin(*reward_ids)).select(F.col("id").alias("coupon_id"))
    holders = order_coupons.join(ids, "coupon_id", "left_semi").select("user_id").distinct()
    return holders.join(_users(users), "user_id").select("user_id", "open_id", F.lit("all").alias("segment"))


def audience_of(selection: DataFrame) -> DataFrame:
    """The audience rows of a selection: one per (user, open id, segment) with a segment."""
    return selection.where(F.col("segment").isNotNull()).distinct()


def custom_audience(query: DataFrame, exclude: DataFrame | None = None, segment: str = "custom") -> DataFrame:
    """A caller's own ``(user_id, open_id)`` query as an audience, minus users already chosen."""
    rows = query.select("user_id", "open_id").where(reachable())
    if exclude is not None:
        rows = rows.join(exclude.select("user_id"), "user_id", "left_anti")
    return rows.distinct().select("user_id", "open_id", F.lit(segment).alias("segment"))


def audience_priority(selections: list[tuple[str, DataFrame]]) -> DataFrame:
    """Each user kept only in the first audience (list order) whose query selected them.

    A selection row without a segment still claims the user. Within the kept
    audience all the user's segments remain.
    """
    rows = None
    for pos, (name, sel) in enumerate(selections, start=1):
        part = sel.select(F.lit(pos).alias("position"), F.lit(name).alias("audience"), "user_id", "open_id", "segment")
        rows = part if rows is None else rows.unionByName(part)
    first = rows.groupBy("user_id").agg(F.min("position").alias("position"))
    return rows.join(first, ["user_id", "position"]).where(F.col("segment").isNotNull()).select(
        "position", "audience", "user_id", "open_id", "segment"
    ).distinct()


def write_audiences(export: DataFrame, path: str) -> int:
    """Write one delimited file folder per audience (with header) and return the users selected in total."""
    write_csv(export, path, partition_by=["audience"])
    return export.select("user_id").distinct().count()


# ---------------------------------------------------------------- tagging rules


def auto_tag(spark: SparkSession, rules: DataFrame, user_tags: DataFrame, tables: dict[str, DataFrame],
             as_of) -> tuple[DataFrame, DataFrame]:
    """Apply the enabled tagging rules; returns ``(user_tags, rules)`` after the run.

    ``rules`` holds ``rule_id, tag, query, last_run, enabled, creator, comment``.
    Each enabled rule's ``query`` is Spark SQL over the frames in ``tables``
    (referenced as ``{name}``) returning ``user_id``; it sees its own cursor as
    the parameter ``:start`` (epoch seconds). New (user, tag) pairs are added
    once with the rule's creator and comment; stored pairs are kept. Each
    enabled rule's cursor moves to ``as_of``; the caller stores the cursors
    only after the tags are written, so a failed run is simply repeated.
    """
    now = local_instant_epoch(as_of) if not isinstance(as_of, int) else as_of
    tagged_at = epoch_to_local(F.lit(now))
    new_rows = None
    for rule in rules.where(F.col("enabled")).select("rule_id", "tag", "query", "last_run", "creator", "comment").collect():
        picked = spark.sql(rule["query"], args={"start": int(rule["last_run"] or 0)}, **tables).select(
            F.col("user_id").cast("bigint").alias("user_id"),
            F.lit(rule["tag"]).alias("tag"),
            F.lit(rule["creator"]).alias("creator"),
            F.lit(rule["comment"]).alias("comment"),
            tagged_at.alias("tagged_at"),
        ).where(F.col("user_id").isNotNull())
        new_rows = picked if new_rows is None else new_rows.unionByName(picked)
    if new_rows is None:
        return user_tags, rules
    tags = insert_ignore(user_tags, new_rows, ["user_id", "tag"], order_by=["tagged_at"])
    moved = rules.withColumn("last_run", F.when(F.col("enabled"), F.lit(now)).otherwise(F.col("last_run")).cast("bigint"))
    return tags, moved


def bind_start(condition: str, start: int) -> str:
    """A rule's condition with ``:start`` replaced by a number, except inside quotes and after another colon."""
    quoted_or_start = r"'(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\"|`[^`]*`|(?<!:):start\b"
    return re.sub(quoted_or_start, lambda found: f"{start}L" if found[0] == ":start" else found[0], condition)


def tag_in_one_scan(users: DataFrame, rules: DataFrame, user_tags: DataFrame, as_of,
                    user_id: str = "id") -> tuple[DataFrame, DataFrame]:
    """Apply many tagging rules while reading the users once; returns ``(user_tags, rules)`` after the run.

    The rules are those of :func:`auto_tag` with a ``condition`` on a row of ``users``
    in place of a ``query``. All conditions are tested on each row as it is read, so a
    thousand rules cost one scan, and only users that meet a rule go on.
    """
    now = local_instant_epoch(as_of) if not isinstance(as_of, int) else as_of
    enabled = rules.where("enabled").select("rule_id", "condition", "last_run").collect()
    met = [F.when(F.expr(bind_start(r["condition"], r["last_run"] or 0)), F.lit(r["rule_id"])) for r in enabled]
    ids = F.array_compact(F.array(*met)) if met else F.array().cast("array<int>")
    tagged = users.where(F.col(user_id).isNotNull()).select(F.col(user_id).cast("bigint").alias("user_id"), F.explode(ids).alias("rule_id"))
    named = tagged.join(rules.select("rule_id", "tag", "creator", "comment"), "rule_id").withColumn("tagged_at", epoch_to_local(F.lit(now)))
    tags = insert_ignore(user_tags, named, ["user_id", "tag"], order_by=["tagged_at"])
    return tags, rules.withColumn("last_run", F.when(F.col("enabled"), F.lit(now)).otherwise(F.col("last_run")).cast("bigint"))


# ---------------------------------------------------------------- jobs

JUNE_2018 = (dt.date(2018, 6, 1), dt.date(2018, 7, 1))


def audience_group_buy(spark: SparkSession, root: str) -> DataFrame:
    """Reachable participants of group-buy activity 5015 in June 2018, by group outcome."""
    t = ShopTables(spark, root)
    return audience_of(group_buy_selection(t.group_orders, t.shop_users, GROUP_ACTIVITIES, *JUNE_2018))


def never_winners(spark: SparkSession, root: str) -> DataFrame:
    """Users with more than nine lottery entries and no win."""
    return never_winners_of(ShopTables(spark, root).group_orders)


def audience_lottery(spark: SparkSession, root: str) -> DataFrame:
    """Reachable entrants of lotteries 5001 and 5006 without habitual non-winners."""
    t = ShopTables(spark, root)
    return audience_of(lottery_selection(t.group_orders, t.shop_users, LOTTERY_ACTIVITIES,
                                         never_winners_of(t.group_orders)))


def audience_coupon(spark: SparkSession, root: str) -> DataFrame:
    """Reachable users who applied a coupon of newcomer reward 441."""
    t = ShopTables(spark, root)
    return audience_of(coupon_selection(t.coupons, t.order_coupons, t.shop_users))


def campaign_selections(t: ShopTables) -> list[tuple[str, DataFrame]]:
    """The three audiences of the standard campaign, in priority order."""
    return [
        ("group", group_buy_selection(t.group_orders, t.shop_users, GROUP_ACTIVITIES, *JUNE_2018)),
        ("lottery", lottery_selection(t.group_orders, t.shop_users, LOTTERY_ACTIVITIES, never_winners_of(t.group_orders))),
        ("coupon", coupon_selection(t.coupons, t.order_coupons, t.shop_users)),
    ]


def audience_export(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The ordered audience list of the standard campaign, also written as delimited text, a folder for each audience.

    The folders go to ``path``, or to a new shared folder; the log names it and the number of users selected.
    """
    export = stored(audience_priority(campaign_selections(ShopTables(spark, root))), "audience-list")
    path = path or fresh_dir(spark, "audiences")
    LOG.warning("%d users selected for the campaign; audience files are in %s", write_audiences(export, path), path)
    return export


# ---------------------------------------------------------------- reference SQL

_REACH = "open_id IS NOT NULL AND open_id <> ''"

GROUP_BUY_SELECTION_SQL = f"""
SELECT g.user_id, u.open_id,
       CASE WHEN g.pin_event_status = 3 THEN 'failed' WHEN g.pin_event_status = 2 THEN 'succeeded' END AS segment
FROM group_orders g JOIN shop_users u ON u.id = g.user_id
WHERE g.pin_activities_id = 5015 AND u.{_REACH}
  AND g.created_at >= epoch(TIMESTAMP '2018-05-31 16:00:00') AND g.created_at < epoch(TIMESTAMP '2018-06-30 16:00:00')"""

NEVER_WINNERS_SQL = """
SELECT user_id, COUNT(*) AS entries FROM group_orders WHERE type = 2
GROUP BY user_id HAVING COUNT(*) > 9 AND SUM(is_winner) = 0"""

LOTTERY_SELECTION_SQL = f"""
SELECT g.user_id, u.open_id,
       CASE WHEN (CASE WHEN g.pin_event_status = 3 THEN -1 ELSE g.is_winner END) = -1 THEN 'group_failed'
            WHEN (CASE WHEN g.pin_event_status = 3 THEN -1 ELSE g.is_winner END) = 0 THEN 'lost'
            WHEN (CASE WHEN g.pin_event_status = 3 THEN -1 ELSE g.is_winner END) = 1 THEN 'won' END AS segment
FROM group_orders g JOIN shop_users u ON u.id = g.user_id
WHERE g.pin_activities_id IN (5001, 5006) AND u.{_REACH}
  AND g.user_id NOT IN (SELECT user_id FROM ({NEVER_WINNERS_SQL}))"""

COUPON_SELECTION_SQL = f"""
SELECT DISTINCT oc.user_id, u.open_id, 'all' AS segment
FROM order_coupons oc JOIN shop_users u ON u.id = oc.user_id
WHERE oc.coupon_id IN (SELECT id FROM coupons WHERE reward_id = 441) AND u.{_REACH}"""

AUDIENCE_GROUP_BUY_SQL = f"SELECT DISTINCT * FROM ({GROUP_BUY_SELECTION_SQL}) WHERE segment IS NOT NULL"
AUDIENCE_LOTTERY_SQL = f"SELECT DISTINCT * FROM ({LOTTERY_SELECTION_SQL}) WHERE segment IS NOT NULL"
AUDIENCE_COUPON_SQL = COUPON_SELECTION_SQL

AUDIENCE_EXPORT_SQL = f"""
WITH s AS (
  SELECT 1 AS position, 'group' AS audience, * FROM ({GROUP_BUY_SELECTION_SQL})
  UNION ALL SELECT 2, 'lottery', * FROM ({LOTTERY_SELECTION_SQL})
  UNION ALL SELECT 3, 'coupon', * FROM ({COUPON_SELECTION_SQL})
)
SELECT DISTINCT s.position::INTEGER AS position, s.audience, s.user_id, s.open_id, s.segment
FROM s JOIN (SELECT user_id, MIN(position) AS position FROM s GROUP BY user_id) f USING (user_id, position)
WHERE s.segment IS NOT NULL"""
