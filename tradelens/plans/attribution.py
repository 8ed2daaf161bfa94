"""New-customer attribution: who bought for the first time each day, and why.

A first-time buyer is a user whose earliest fact line falls on the day. Their
first-day lines are classified three ways:

* ``new_customers_daily``: eligible (ordinary, promoted SKU) versus reseller;
* ``new_customer_channels``: one exclusive class among loss-making or
  profitable group-buy and affiliate sales;
* ``new_customer_direct``: direct sales split by coupon into reseller-coupon,
  organic (by registration channel) and campaign (by coupon) users.

Scale: lines are first reduced to one row per (user, day) with the flags each
report needs (a map-side combined aggregate), and only that small frame is
windowed per user to find the first day. A heavy account therefore adds at
most one row per active day to the window, never its raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.calendar import day_spine
from tradelens.functions.time import epoch_to_local
from tradelens.plans.kpis import closed_days, reseller_line
from tradelens.plans.warehouse import (
    COUPON_SLOTS_SQL,
    FACT_LINES_SQL,
    PROFIT_SQL,
    fact_lines,
    line_profit,
    local_time_sql,
)
from tradelens.settings import (
    BUSINESS_TZ,
    DEFAULT_FIRST_DAY,
    ORGANIC_REWARDS,
    RESELLER_CHANNEL,
    SOURCE_AFFILIATE,
    SOURCE_DIRECT,
    SOURCE_GROUP_BUY,
)
from tradelens.sources.storage import materialize
from tradelens.sources.tables import ShopTables

# Reward whose coupons stay out of the coupon catalogue.
EXCLUDED_REWARDS = (437,)

# Columns of the nested daily new-customer record.
NEW_CUSTOMER_REPORT_SCHEMA = (
    "date string, total bigint, reseller bigint, grp struct<normal:bigint,promotion:bigint,total:bigint>, "
    "affiliate struct<normal:bigint,promotion:bigint,total:bigint>, "
    "direct struct<total:bigint,reseller_coupon:bigint,organic:map<string,bigint>,campaign:map<string,bigint>>"
)

# Exclusive classes of a first-time buyer's group-buy and affiliate lines, by priority.
CHANNEL_CLASSES = ["group_promotion", "group_normal", "affiliate_promotion", "affiliate_normal"]


# ---------------------------------------------------------------- catalogue


def coupon_catalog(coupons: DataFrame, exclude_rewards=EXCLUDED_REWARDS, tz: str = BUSINESS_TZ) -> DataFrame:
    """One row per reward-issued coupon: reward, title, reward title, channel and creation time."""
    keep = F.col("reward_id").isNotNull()
    if exclude_rewards:
        keep = keep & ~F.col("reward_id").isin(*exclude_rewards)
    return coupons.where(keep).select(
        "reward_id",
        F.col("id").alias("coupon_id"),
        "title",
        F.col("reward_title").alias("reward"),
        "channel",
        epoch_to_local("created_at", tz).alias("created_at"),
    )


def malformed_rule() -> Column:
    """True for a rule of several coupons whose list is no JSON array."""
    return (F.col("is_multi_coupons") != 0) & F.json_array_length("coupons_info").isNull()


def rule_coupons(rules: DataFrame, coupons: DataFrame, exclude_rewards=EXCLUDED_REWARDS,
                 tz: str = BUSINESS_TZ) -> DataFrame:
    """One row per reward and coupon that the reward rules issue.

    A rule names one coupon, or several in a JSON list, where ids are numbers or
    text. Malformed rules and coupons without a whole-number id are left out. Of
    repeated coupons the one with the lowest title stays, one without a title last.
    """
    item = F.explode(F.from_json("coupons_info", "array<string>"))
    rules = rules.where(~F.col("reward_id").isin(*exclude_rewards)) if exclude_rewards else rules
    several = rules.where((F.col("is_multi_coupons") != 0) & ~malformed_rule()).select("reward_id", "reward_title", item.alias("item"))
    listed = F.get_json_object("item", "$.couponId")
    issued = rules.where("is_multi_coupons = 0").select(
        "reward_id", "coupon_id", F.col("coupon_title").alias("title"), F.col("reward_title").alias("reward"),
    ).unionByName(several.select(
        "reward_id", F.when(listed.rlike("^[0-9]+$"), listed.try_cast("bigint")).alias("coupon_id"),
        F.get_json_object("item", "$.couponTitle").alias("title"), F.col("reward_title").alias("reward")))
    named = F.struct(F.col("title").isNull(), "title", F.col("reward").isNull(), "reward")
    kept = issued.where(F.col("coupon_id").isNotNull()).groupBy("reward_id", "coupon_id").agg(F.min(named).alias("kept"))
    known = coupons.select(F.col("id").alias("coupon_id"), epoch_to_local("created_at", tz).alias("created_at"))
    return kept.join(known, "coupon_id", "left").select("reward_id", "coupon_id", "kept.title", "kept.reward", "created_at")


# ---------------------------------------------------------------- line flags


def eligible_line() -> Column:
    """A first-day line counts for attribution when it is not a reseller line and its SKU is promoted."""
    return ~reseller_line() & F.col("promotion_id").isNotNull()


def channel_class() -> Column:
    """Priority (1-4) of a line among the group-buy and affiliate classes; NULL when none fits."""
    s, p = F.col("source"), line_profit()
    return (
        F.when((s == SOURCE_GROUP_BUY) & (p < 0), F.lit(1))
        .when((s == SOURCE_GROUP_BUY) & (p >= 0), F.lit(2))
        .when((s == SOURCE_AFFILIATE) & (p < 0), F.lit(3))
        .when((s == SOURCE_AFFILIATE) & (p >= 0), F.lit(4))
    )


def first_day_users(facts: DataFrame) -> DataFrame:
    """One row per first-time buyer and first day, with attribution flags.

    ``eligible``: the user has an eligible line that day; ``cls``: the best
    channel class among eligible lines (NULL when none fits); ``direct``: the
    distinct (platform coupon id, coupon title, registration channel) of the
    day's eligible direct lines. The per-(user, day) aggregate is map-side
    combined, so the per-user window sees one row per active day.
    """
    direct = F.when((F.col("source") == SOURCE_DIRECT) & eligible_line(),
                    F.struct(F.col("platform_coupon_id").alias("coupon_id"), F.col("platform_coupon").alias("title"),
                             F.col("channel").alias("reg_channel")))
    per_day = facts.groupBy("user_id", "day").agg(
        F.bool_or(eligible_line()).alias("eligible"),
        F.min(F.when(eligible_line(), channel_class())).alias("cls"),
        F.collect_set(direct).alias("direct"),
    )
    first = F.min("day").over(Window.partitionBy("user_id"))
    return per_day.withColumn("first_day", first).where(F.col("day") == F.col("first_day")).drop("first_day")


def first_day_users_of_facts(facts: DataFrame) -> DataFrame:
    """:func:`first_day_users`, with the coupon columns added as empty when ``facts`` lacks them."""
    if "platform_coupon_id" not in facts.columns:
        facts = facts.withColumn("platform_coupon_id", F.lit(0).cast("bigint")) \
            .withColumn("platform_coupon", F.lit(None).cast("string"))
    return first_day_users(facts)


# ---------------------------------------------------------------- reports


def new_customers_from(users: DataFrame) -> DataFrame:
    """Per day: first-time buyers, those with an eligible line, and the remainder (resellers)."""
    return users.groupBy("day").agg(
        F.count("*").alias("total"), F.count_if("eligible").alias("eligible")
    ).select("day", "total", "eligible", (F.col("total") - F.col("eligible")).alias("reseller"))


def new_customer_channels_from(users: DataFrame) -> DataFrame:
    """Per day: first-time buyers by exclusive group-buy / affiliate class."""
    counts = [F.count_if(F.col("cls") == i + 1).alias(name) for i, name in enumerate(CHANNEL_CLASSES)]
    per_day = users.groupBy("day").agg(*counts)
    return per_day.select(
        "day", "group_promotion", "group_normal",
        (F.col("group_promotion") + F.col("group_normal")).alias("group_total"),
        "affiliate_promotion", "affiliate_normal",
        (F.col("affiliate_promotion") + F.col("affiliate_normal")).alias("affiliate_total"),
    )


def direct_first_lines(users: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct (day, user, reward, coupon channel, coupon title, registration channel) of eligible
    direct lines on the user's first day.

    Reward and channel come from the coupon catalogue: no platform coupon gives
    reward 0 and no channel; a coupon missing from the catalogue gives reward
    -1 and channel ``unknown``.
    """
    cat = catalog.select("coupon_id", F.col("reward_id").alias("cat_reward"),
                               F.col("channel").alias("cat_channel"), F.lit(True).alias("known"))
    lines = users.select("day", "user_id", F.explode("direct").alias("d")).select(
        "day", "user_id", F.col("d.coupon_id").alias("platform_coupon_id"), F.col("d.title").alias("platform_coupon"),
        F.col("d.reg_channel").alias("reg_channel"),
    ).join(cat, F.col("platform_coupon_id") == F.col("coupon_id"), "left")
    no_coupon = F.col("platform_coupon_id") == 0
    return lines.select(
        "day", "user_id", "platform_coupon", "reg_channel",
        F.when(no_coupon, F.lit(0)).when(F.col("known").isNull(), F.lit(-1))
        .otherwise(F.col("cat_reward")).cast("bigint").alias("reward"),
        F.when(no_coupon, F.lit(None).cast("string")).when(F.col("known").isNull(), F.lit("unknown"))
        .otherwise(F.col("cat_channel")).alias("coupon_channel"),
    )


def new_customer_direct_from(users: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per day, segment and label: distinct first-time direct buyers.

    A user with a reseller-channel coupon is ``reseller_coupon``; otherwise a
    user with an organic-reward line is ``organic`` (labelled by registration
    channel); the rest are ``campaign`` (labelled ``<channel> - <coupon>``).
    Only non-empty cells are returned.

    One aggregate per (day, user) carries the flags and the distinct labels;
    exploding it gives each user's cells once, so the counts need no
    ``distinct`` and no self-join.
    """
    lines = direct_first_lines(users, catalog)
    reseller = F.coalesce(F.col("coupon_channel") == RESELLER_CHANNEL, F.lit(False))
    organic = F.col("reward").isin(*ORGANIC_REWARDS)
    campaign_label = F.concat(F.coalesce("coupon_channel", F.lit("None")), F.lit(" - "),
                              F.coalesce("platform_coupon", F.lit("None")))
    per_user = lines.groupBy("day", "user_id").agg(
        F.bool_or(reseller).alias("rc"),
        F.bool_or(organic).alias("org"),
        F.collect_set(F.when(organic, F.coalesce("reg_channel", F.lit("none")))).alias("organic_labels"),
        F.collect_set(F.when(~organic & ~reseller, campaign_label)).alias("campaign_labels"),
    )
    rc, org = F.col("rc"), F.col("org")

    def cells(segment: str, labels: str | None, when: Column) -> Column:
        names = F.array(F.lit("total")) if labels is None else F.array_union(F.array(F.lit("total")), F.col(labels))
        return F.when(when, F.transform(names, lambda n: F.struct(F.lit(segment).alias("segment"), n.alias("label"))))

    all_cells = F.flatten(F.array_compact(F.array(
        cells("total", None, F.lit(True)),
        cells("reseller_coupon", None, rc),
        cells("organic", "organic_labels", ~rc & org),
        cells("campaign", "campaign_labels", ~rc & ~org),
    )))
    exploded = per_user.select("day", F.explode(all_cells).alias("c")).select("day", "c.segment", "c.label")
    return exploded.groupBy("day", "segment", "label").agg(F.count("*").alias("users"))


def new_customers_of(facts: DataFrame) -> DataFrame:
    """Per day: first-time buyers, eligible ones and resellers, from fact lines."""
    return new_customers_from(first_day_users_of_facts(facts))


def new_customer_channels_of(facts: DataFrame) -> DataFrame:
    """Per day: first-time buyers by exclusive class, from fact lines."""
    return new_customer_channels_from(first_day_users_of_facts(facts))


def new_customer_direct_of(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per day: first-time direct buyers by segment and label, from fact lines."""
    return new_customer_direct_from(first_day_users_of_facts(facts), catalog)


def new_customer_report_of(spark: SparkSession, facts: DataFrame, catalog: DataFrame, start, end) -> DataFrame:
    """One nested record per day ``start``..``end``, empty days included.

    The first-day frame (one row per first-time buyer) is materialised once in
    the shared folder and every part of the record is derived from it, so the
    fact lines are computed a single time.
    """
    users = materialize(first_day_users_of_facts(facts), "first-day-users")
    daily = new_customers_from(users)
    channels = new_customer_channels_from(users)
    direct = new_customer_direct_from(users, catalog)
    cells = direct.groupBy("day").agg(
        F.max(F.when((F.col("segment") == "total") & (F.col("label") == "total"), F.col("users"))).alias("d_total"),
        F.max(F.when((F.col("segment") == "reseller_coupon") & (F.col("label") == "total"), F.col("users")))
        .alias("d_rc"),
        F.map_from_entries(F.collect_list(F.when(F.col("segment") == "organic",
                                                 F.struct("label", "users")))).alias("organic"),
        F.map_from_entries(F.collect_list(F.when(F.col("segment") == "campaign",
                                                 F.struct("label", "users")))).alias("campaign"),
    )
    zero = F.lit(0).cast("bigint")
    total_only = F.create_map(F.lit("total"), zero)

    def with_total(m: str) -> Column:
        have = F.coalesce(F.col(m), F.create_map().cast("map<string,bigint>"))
        return F.when(F.element_at(have, F.lit("total")).isNull(), F.map_concat(have, total_only)).otherwise(have)

    def n(c: str) -> Column:
        return F.coalesce(F.col(c), zero)

    days = day_spine(spark, start, end)
    out = days.join(daily, "day", "left").join(channels, "day", "left").join(cells, "day", "left")
    return out.select(
        F.date_format("day", "yyyy-MM-dd").alias("date"),
        n("total").alias("total"),
        n("reseller").alias("reseller"),
        F.struct(n("group_normal").alias("normal"), n("group_promotion").alias("promotion"),
                 n("group_total").alias("total")).alias("grp"),
        F.struct(n("affiliate_normal").alias("normal"), n("affiliate_promotion").alias("promotion"),
                 n("affiliate_total").alias("total")).alias("affiliate"),
        F.struct(n("d_total").alias("total"), n("d_rc").alias("reseller_coupon"),
                 with_total("organic").alias("organic"), with_total("campaign").alias("campaign")).alias("direct"),
    )


# ---------------------------------------------------------------- jobs


def _facts(spark: SparkSession, root: str) -> DataFrame:
    return fact_lines(ShopTables(spark, root), groups=True, coupons=True)


def coupon_catalog_sync(spark: SparkSession, root: str) -> DataFrame:
    """The coupon catalogue used by attribution: reward-issued coupons with reward and channel."""
    return coupon_catalog(ShopTables(spark, root).coupons)


def new_customers_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day: first-time buyers, eligible ones and resellers."""
    return new_customers_of(fact_lines(ShopTables(spark, root), groups=True))


def new_customer_channels(spark: SparkSession, root: str) -> DataFrame:
    """Per day: first-time buyers by exclusive group-buy / affiliate class."""
    return new_customer_channels_of(fact_lines(ShopTables(spark, root), groups=True))


def new_customer_direct(spark: SparkSession, root: str) -> DataFrame:
    """Per day: first-time direct buyers by reseller coupon, organic channel and campaign coupon."""
    t = ShopTables(spark, root)
    return new_customer_direct_of(_facts(spark, root), coupon_catalog(t.coupons))


def new_customer_report(spark: SparkSession, root: str, as_of=None, first_day=DEFAULT_FIRST_DAY) -> DataFrame:
    """The nested daily new-customer record for every closed day."""
    t = ShopTables(spark, root)
    start, end = closed_days(spark, as_of, first_day)
    return new_customer_report_of(spark, _facts(spark, root), coupon_catalog(t.coupons), start, end)


# ---------------------------------------------------------------- reference SQL

COUPON_CATALOG_SQL = f"""
SELECT reward_id, id AS coupon_id, title, reward_title AS reward, channel,
       {local_time_sql('created_at')} AS created_at
FROM coupons WHERE reward_id IS NOT NULL AND reward_id <> 437
"""

_FIRST_LINES_SQL = f"""
{FACT_LINES_SQL.strip()}, {COUPON_SLOTS_SQL.strip()},
firsts AS (SELECT user_id, MIN(day) AS first_day FROM fact_lines GROUP BY user_id),
first_lines AS (
  SELECT f.*, COALESCE(cs.platform_coupon_id, 0) AS pcid, cs.platform_coupon,
         (NOT (COALESCE(f.mobile, '') <> '' AND COALESCE(f.mobile, '') <> COALESCE(f.consignee_phone, ''))
          AND f.promotion_id IS NOT NULL) AS eligible,
         {PROFIT_SQL} AS profit
  FROM fact_lines f JOIN firsts x ON x.user_id = f.user_id AND x.first_day = f.day
  LEFT JOIN coupon_slots cs ON cs.order_id = f.order_id
)"""

NEW_CUSTOMERS_DAILY_SQL = f"""
WITH {_FIRST_LINES_SQL.strip()}
SELECT day, COUNT(DISTINCT user_id) AS total,
       COUNT(DISTINCT user_id) FILTER (WHERE eligible) AS eligible,
       COUNT(DISTINCT user_id) - COUNT(DISTINCT user_id) FILTER (WHERE eligible) AS reseller
FROM first_lines GROUP BY day
"""

_CLASS_SQL = """CASE WHEN source = 0 AND profit < 0 THEN 1 WHEN source = 0 AND profit >= 0 THEN 2
                     WHEN source = 2 AND profit < 0 THEN 3 WHEN source = 2 AND profit >= 0 THEN 4 END"""

NEW_CUSTOMER_CHANNELS_SQL = f"""
WITH {_FIRST_LINES_SQL.strip()},
u AS (SELECT day, user_id, MIN(CASE WHEN eligible THEN {_CLASS_SQL} END) AS cls FROM first_lines GROUP BY day, user_id)
SELECT day, COUNT(*) FILTER (WHERE cls = 1) AS group_promotion, COUNT(*) FILTER (WHERE cls = 2) AS group_normal,
       COUNT(*) FILTER (WHERE cls IN (1, 2)) AS group_total,
       COUNT(*) FILTER (WHERE cls = 3) AS affiliate_promotion, COUNT(*) FILTER (WHERE cls = 4) AS affiliate_normal,
       COUNT(*) FILTER (WHERE cls IN (3, 4)) AS affiliate_total
FROM u GROUP BY day
"""

_DIRECT_SQL = f"""
{_FIRST_LINES_SQL.strip()},
cat AS ({COUPON_CATALOG_SQL.strip()}),
dl AS (
  SELECT l.day, l.user_id, l.platform_coupon, l.channel AS reg_channel,
         CASE WHEN l.pcid = 0 THEN 0 WHEN c.coupon_id IS NULL THEN -1 ELSE c.reward_id END AS reward,
         CASE WHEN l.pcid = 0 THEN NULL WHEN c.coupon_id IS NULL THEN 'unknown' ELSE c.channel END AS cch
  FROM first_lines l LEFT JOIN cat c ON c.coupon_id = l.pcid
  WHERE l.source = 1 AND l.eligible
),
du AS (
  SELECT day, user_id, bool_or(COALESCE(cch = '微商', false)) AS rc, bool_or(reward IN (0, 1, 441)) AS org
  FROM dl GROUP BY day, user_id
),
cells AS (
  SELECT day, user_id, 'total' AS segment, 'total' AS label FROM du
  UNION SELECT day, user_id, 'reseller_coupon', 'total' FROM du WHERE rc
  UNION SELECT day, user_id, 'organic', 'total' FROM du WHERE NOT rc AND org
  UNION SELECT day, user_id, 'campaign', 'total' FROM du WHERE NOT rc AND NOT org
  UNION SELECT dl.day, dl.user_id, 'organic', COALESCE(reg_channel, 'none')
        FROM dl JOIN du USING (day, user_id) WHERE NOT rc AND reward IN (0, 1, 441)
  UNION SELECT dl.day, dl.user_id, 'campaign', COALESCE(cch, 'None') || ' - ' || COALESCE(platform_coupon, 'None')
        FROM dl JOIN du USING (day, user_id)
        WHERE NOT rc AND NOT org AND reward NOT IN (0, 1, 441) AND NOT COALESCE(cch = '微商', false)
),
direct AS (SELECT day, segment, label, COUNT(*) AS users FROM cells GROUP BY ALL)"""

NEW_CUSTOMER_DIRECT_SQL = f"WITH {_DIRECT_SQL.strip()} SELECT * FROM direct"

NEW_CUSTOMER_REPORT_SQL = f"""
WITH {_DIRECT_SQL.strip()},
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2017-01-01', DATE '2018-07-01', INTERVAL 1 DAY) t(d)),
nc AS (SELECT day, COUNT(DISTINCT user_id) AS total,
              COUNT(DISTINCT user_id) - COUNT(DISTINCT user_id) FILTER (WHERE eligible) AS reseller
       FROM first_lines GROUP BY day),
u AS (SELECT day, user_id, MIN(CASE WHEN eligible THEN {_CLASS_SQL} END) AS cls FROM first_lines GROUP BY day, user_id),
ch AS (SELECT day, COUNT(*) FILTER (WHERE cls = 1) AS gp, COUNT(*) FILTER (WHERE cls = 2) AS gn,
              COUNT(*) FILTER (WHERE cls = 3) AS ap, COUNT(*) FILTER (WHERE cls = 4) AS an FROM u GROUP BY day),
om AS (SELECT day, map_from_entries(list((label, users))) AS m FROM direct WHERE segment = 'organic' GROUP BY day),
cm AS (SELECT day, map_from_entries(list((label, users))) AS m FROM direct WHERE segment = 'campaign' GROUP BY day),
dt AS (SELECT day, MAX(users) FILTER (WHERE segment = 'total') AS t, MAX(users) FILTER (WHERE segment = 'reseller_coupon') AS r
       FROM direct WHERE label = 'total' GROUP BY day)
SELECT strftime(d.day, '%Y-%m-%d') AS date, COALESCE(nc.total, 0) AS total, COALESCE(nc.reseller, 0) AS reseller,
       {{'normal': COALESCE(ch.gn, 0), 'promotion': COALESCE(ch.gp, 0), 'total': COALESCE(ch.gn + ch.gp, 0)}} AS grp,
       {{'normal': COALESCE(ch.an, 0), 'promotion': COALESCE(ch.ap, 0), 'total': COALESCE(ch.an + ch.ap, 0)}} AS affiliate,
       {{'total': COALESCE(dt.t, 0), 'reseller_coupon': COALESCE(dt.r, 0),
         'organic': CASE WHEN om.m IS NULL THEN MAP {{'total': 0::BIGINT}} WHEN om.m['total'] IS NULL THEN map_concat(om.m, MAP {{'total': 0::BIGINT}}) ELSE om.m END,
         'campaign': CASE WHEN cm.m IS NULL THEN MAP {{'total': 0::BIGINT}} WHEN cm.m['total'] IS NULL THEN map_concat(cm.m, MAP {{'total': 0::BIGINT}}) ELSE cm.m END}} AS direct
FROM days d LEFT JOIN nc USING (day) LEFT JOIN ch USING (day) LEFT JOIN om USING (day)
LEFT JOIN cm USING (day) LEFT JOIN dt USING (day)
"""
