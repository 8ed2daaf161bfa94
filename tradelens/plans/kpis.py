"""Daily and per-platform KPIs, and the scorecard built on them.

All days are computed by one grouped plan over the fact lines, never one
query per day. Distinct counts are taken in two levels (first per payment or
per user, then per day), so a hot day or a heavy account is pre-aggregated
map-side and never pulls raw lines into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.calendar import day_spine, to_date
from tradelens.functions.money import MONEY, cents_to_units, exact_div, round_half_up
from tradelens.functions.time import (
    business_date,
    epoch_to_local,
    local_instant_epoch,
    local_to_epoch,
    months_crossed,
    two_digit_year_label,
)
from tradelens.operators.graphs import join_hot
from tradelens.plans.warehouse import (
    FACT_LINES_SQL,
    PROFIT_SQL,
    fact_lines,
    half_up_div_sql,
    line_profit,
    local_time_sql,
)
from tradelens.settings import (
    BUSINESS_TZ,
    DEFAULT_FIRST_DAY,
    SOURCE_AFFILIATE,
    SOURCE_DIRECT,
    SOURCE_GROUP_BUY,
    SOURCE_LOTTERY,
    resolve_as_of,
)
from tradelens.sources.tables import ShopTables

# Sales platforms in report order.
PLATFORMS = ["group_app", "group_wx", "jx", "app_iOS", "app_android", "app_h5"]

# Visitor-document terminal of each platform; group_wx has none.
TERMINALS = {"group_app": "couple", "jx": "jingxuan", "app_iOS": "ios", "app_android": "android", "app_h5": "wap"}

# Platforms shown on the scorecard.
SCORECARD_PLATFORMS = ["group_app", "jx", "app_iOS", "app_android", "app_h5"]

TOTAL = "total"


# ---------------------------------------------------------------- line rules


def finance_platform(source="source", device="device_type", pin="pin_status", line_status="line_status") -> Column:
    """The platform whose finance rule a line matches, else NULL (NULL fails every test)."""
    s, d, p, ls = (F.col(c) for c in (source, device, pin, line_status))
    return (
        F.when((s == SOURCE_GROUP_BUY) & d.isin(0, 1, 2) & (p == 2) & ls.isin(2, 3, 9), F.lit("group_app"))
        .when((s == SOURCE_GROUP_BUY) & (d == 3), F.lit("group_wx"))
        .when(s == SOURCE_AFFILIATE, F.lit("jx"))
        .when((s == SOURCE_DIRECT) & (d == 2), F.lit("app_iOS"))
        .when((s == SOURCE_DIRECT) & (d == 1), F.lit("app_android"))
        .when((s == SOURCE_DIRECT) & (d == 3), F.lit("app_h5"))
    )


def buyer_platform(source="source", device="device_type") -> Column:
    """The platform whose buyer rule a line matches, else NULL."""
    s, d = F.col(source), F.col(device)
    group = s.isin(SOURCE_LOTTERY, SOURCE_GROUP_BUY)
    return (
        F.when(group & d.isin(0, 1, 2), F.lit("group_app"))
        .when(group & (d == 3), F.lit("group_wx"))
        .when(s == SOURCE_AFFILIATE, F.lit("jx"))
        .when((s == SOURCE_DIRECT) & (d == 2), F.lit("app_iOS"))
        .when((s == SOURCE_DIRECT) & (d == 1), F.lit("app_android"))
        .when((s == SOURCE_DIRECT) & (d == 3), F.lit("app_h5"))
    )


def reseller_line(mobile="mobile", phone="consignee_phone") -> Column:
    """A reseller line: the account's mobile is set and differs from the consignee phone.

    Exact text comparison; a NULL phone counts as empty.
    """
    m = F.coalesce(F.col(mobile), F.lit(""))
    return (m != "") & (m != F.coalesce(F.col(phone), F.lit("")))


def finance_qualifies(source="source", pin="pin_status") -> Column:
    """Group-buy lines count for finance only once their group succeeded."""
    return ~((F.col(source) == SOURCE_GROUP_BUY) & ~F.coalesce(F.col(pin) == 2, F.lit(False)))


# ---------------------------------------------------------------- finance


def finance_by(lines: DataFrame, keys: list[str], delivery_once: bool = False) -> DataFrame:
    """GMV, gross and net profit and distinct payments per ``keys``.

    Level 1 aggregates each payment's lines; level 2 adds payments up, so the
    distinct count is a plain count and every sum is map-side combined.
    GMV adds the order's delivery fee once per line, as the shop defines it;
    ``delivery_once=True`` adds it once per order instead.
    """
    if delivery_once:
        per_order = lines.groupBy(*keys, "pay_id", "order_id").agg(
            (F.sum(F.col("sku_unit_price") * F.col("sku_amount")) + F.max("order_delivery_price")).alias("gmv_cents"),
            F.sum(line_profit()).alias("gross"),
            F.sum("platform_discount").alias("discount_cents"),
        )
        per_payment = per_order.groupBy(*keys, "pay_id").agg(
            F.sum("gmv_cents").alias("gmv_cents"), F.sum("gross").alias("gross"),
            F.sum("discount_cents").alias("discount_cents"))
    else:
        per_payment = lines.groupBy(*keys, "pay_id").agg(
            F.sum(F.col("sku_unit_price") * F.col("sku_amount") + F.col("order_delivery_price")).alias("gmv_cents"),
            F.sum(line_profit()).alias("gross"),
            F.sum("platform_discount").alias("discount_cents"),
        )
    per_key = per_payment.groupBy(*keys).agg(
        F.sum("gmv_cents").alias("gmv_cents"),
        F.sum("gross").alias("gross"),
        F.sum("discount_cents").alias("discount_cents"),
        F.count("*").alias("order_cnt"),
    )
    return per_key.select(
        *keys,
        cents_to_units("gmv_cents").alias("gmv"),
        F.col("gross").cast(MONEY).alias("gross_profit"),
        (F.col("gross") - cents_to_units("discount_cents")).cast(MONEY).alias("net_profit"),
        F.col("order_cnt").cast("bigint"),
    )


def daily_finance_of(facts: DataFrame, delivery_once: bool = False) -> DataFrame:
    """Per business day: GMV, gross profit, net profit and payments of qualifying lines."""
    return finance_by(facts.where(finance_qualifies()), ["day"], delivery_once)


def platform_grain(facts: DataFrame) -> DataFrame:
    """Fact lines reduced to one row per (day, user, payment, finance platform, buyer platform,
    reseller flag) with the payment's GMV cents, gross profit and platform discount cents.

    Platform finance and platform buyers are both derived from this frame, so
    the fact join feeds one shuffle that every consumer reuses.
    """
    return facts.select(
        "day", "user_id", "pay_id",
        finance_platform().alias("fin_platform"), buyer_platform().alias("buyer_platform"), reseller_line().alias("ws"),
        (F.col("sku_unit_price") * F.col("sku_amount") + F.col("order_delivery_price")).alias("gmv_line"),
        line_profit().alias("profit_line"), F.col("platform_discount"),
    ).groupBy("day", "user_id", "pay_id", "fin_platform", "buyer_platform", "ws").agg(
        F.sum("gmv_line").alias("gmv_cents"), F.sum("profit_line").alias("gross"),
        F.sum("platform_discount").alias("discount_cents"))


def platform_finance_from(grain: DataFrame) -> DataFrame:
    """Finance per day and platform from :func:`platform_grain`; all four measures are 0 when GMV
    is NULL or 0."""
    per_payment = grain.where(F.col("fin_platform").isNotNull()).groupBy(
        "day", F.col("fin_platform").alias("platform"), "pay_id").agg(
        F.sum("gmv_cents").alias("gmv_cents"), F.sum("gross").alias("gross"),
        F.sum("discount_cents").alias("discount_cents"))
    fin = per_payment.groupBy("day", "platform").agg(
        F.sum("gmv_cents").alias("gmv_cents"), F.sum("gross").alias("gross"),
        F.sum("discount_cents").alias("discount_cents"), F.count("*").alias("order_cnt"))
    gmv = cents_to_units("gmv_cents")
    empty = F.coalesce(gmv, F.lit(0)) == 0
    zero = F.lit(0).cast(MONEY)
    return fin.select(
        "day", "platform",
        F.when(empty, zero).otherwise(gmv).alias("gmv"),
        F.when(empty, zero).otherwise(F.col("gross").cast(MONEY)).alias("gross_profit"),
        F.when(empty, zero).otherwise((F.col("gross") - cents_to_units("discount_cents")).cast(MONEY)).alias("net_profit"),
        F.when(empty, F.lit(0)).otherwise(F.col("order_cnt")).cast("bigint").alias("order_cnt"),
    )


def platform_finance_of(facts: DataFrame) -> DataFrame:
    """Finance per day and platform from fact lines."""
    return platform_finance_from(platform_grain(facts))


# ---------------------------------------------------------------- buyers


def first_days(facts: DataFrame) -> DataFrame:
    """Each user's first business day with a fact line (map-side combined)."""
    return facts.groupBy("user_id").agg(F.min("day").alias("first_day"))


def daily_buyers_of(facts: DataFrame) -> DataFrame:
    """Distinct buyers per day, and those whose first fact line falls on that day."""
    user_days = facts.select("user_id", "day").distinct()
    marked = user_days.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    return marked.groupBy("day").agg(
        F.count("*").alias("customer_cnt"),
        F.count_if(F.col("day") == F.col("first_day")).alias("new_customer_cnt"),
    )


def platform_buyers_from(grain: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """Buyers and first-time buyers per day and platform from :func:`platform_grain`, split into
    normal and reseller lines; novelty is judged across all platforms.

    ``firsts`` holds each user's ``first_day``; without it, ``grain`` must cover all history.
    """
    if firsts is None:
        firsts = first_days(grain)
    cells = (
        grain.where(F.col("buyer_platform").isNotNull())
        .select("day", "user_id", F.col("buyer_platform").alias("platform"), "ws").distinct()
    )
    cells = join_hot(cells, firsts, "user_id")
    new = F.col("day") == F.col("first_day")
    return cells.groupBy("day", "platform").agg(
        F.count_if(~F.col("ws")).alias("customer_normal_cnt"),
        F.count_if(F.col("ws")).alias("customer_ws_cnt"),
        F.count_if(~F.col("ws") & new).alias("new_customer_normal_cnt"),
        F.count_if(F.col("ws") & new).alias("new_customer_ws_cnt"),
    )


def platform_buyers_of(facts: DataFrame) -> DataFrame:
    """Buyers and first-time buyers per day and platform from fact lines."""
    return platform_buyers_from(platform_grain(facts))


def approx_buyers_of(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per day (relative error ``rsd``)."""
    return facts.groupBy("day").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_customer_cnt")
    )


def registrations_of(users: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Accounts registered per business day."""
    return users.groupBy(business_date("created_at", tz).alias("day")).agg(
        F.count("*").alias("registration_cnt")
    )


# ---------------------------------------------------------------- tables


def closed_days(spark: SparkSession, as_of=None, first_day=DEFAULT_FIRST_DAY) -> tuple[dt.date, dt.date]:
    """First and last closed business day: ``first_day`` through the day before ``as_of``."""
    clock = resolve_as_of(spark, as_of)
    return to_date(first_day), to_date(clock) - dt.timedelta(days=1)


def daily_kpis_between(t: ShopTables, start, end, tz: str = BUSINESS_TZ) -> DataFrame:
    """The daily KPI rows for business days ``start``..``end``.

    Finance reads only orders of those days (an epoch range pushed to the
    scan); buyer novelty is judged over all history.
    """
    start, end = to_date(start), to_date(end)
    lo = local_instant_epoch(start, tz)
    hi = local_instant_epoch(end + dt.timedelta(days=1), tz)
    window_orders = t.trade_orders.where((F.col("created_at") >= lo) & (F.col("created_at") < hi))
    fin = daily_finance_of(fact_lines(t, tz=tz, orders=window_orders))
    buyers = daily_buyers_of(fact_lines(t, tz=tz, groups=False)).where(F.col("day").between(start, end))
    regs = registrations_of(t.shop_users.where((F.col("created_at") >= lo) & (F.col("created_at") < hi)), tz)
    return (
        fin.where(F.col("day").between(start, end))
        .join(buyers, "day", "left")
        .join(regs, "day", "left")
        .select(
            "day", "gmv", "gross_profit", "net_profit", "order_cnt",
            F.coalesce("customer_cnt", F.lit(0)).alias("customer_cnt"),
            F.coalesce("new_customer_cnt", F.lit(0)).alias("new_customer_cnt"),
            F.coalesce("registration_cnt", F.lit(0)).cast("bigint").alias("registration_cnt"),
        )
    )


def platform_traffic_of(spark: SparkSession, traffic: DataFrame, start, end) -> DataFrame:
    """Visitors per day and platform from the daily documents; the lowest doc id wins."""
    terms = spark.createDataFrame(list(TERMINALS.items()), "platform string, terminal string")
    docs = (
        traffic.join(F.broadcast(terms), "terminal")
        .groupBy(F.col("date").alias("label"), "platform")
        .agg(F.min_by(F.struct("total_cnt", "valid_cnt"), F.col("doc_id")).alias("doc"))
    )
    grid = day_spine(spark, start, end).select(
        "day", F.explode(F.array(*(F.lit(p) for p in PLATFORMS))).alias("platform")
    ).withColumn("label", two_digit_year_label("day"))
    return grid.join(docs, ["label", "platform"], "left").select(
        "day", "platform",
        F.coalesce(F.col("doc.total_cnt"), F.lit(0)).cast("bigint").alias("uv"),
        F.when(F.col("doc").isNull(), F.lit(0)).otherwise(F.col("doc.valid_cnt")).cast("bigint").alias("active_uv"),
    )


def platform_kpis_between(t: ShopTables, start, end, tz: str = BUSINESS_TZ, facts: DataFrame | None = None,
                          firsts: DataFrame | None = None) -> DataFrame:
    """Seven rows per day: six zero-filled platforms and a total that is their arithmetic sum.

    ``facts`` (lines of these days) and ``firsts`` (each user's first day) replace the join over all history.
    """
    spark = t.spark
    start, end = to_date(start), to_date(end)
    grain = platform_grain(fact_lines(t, tz=tz) if facts is None else facts)
    fin = platform_finance_from(grain.where(F.col("day").between(start, end)))
    buyers = platform_buyers_from(grain, firsts).where(F.col("day").between(start, end))
    traffic = platform_traffic_of(spark, t.traffic, start, end)
    lo = local_instant_epoch(start, tz)
    hi = local_instant_epoch(end + dt.timedelta(days=1), tz)
    regs = registrations_of(t.shop_users.where((F.col("created_at") >= lo) & (F.col("created_at") < hi)), tz)
    zero_m = F.lit(0).cast(MONEY)
    rows = (
        traffic.join(fin, ["day", "platform"], "left")
        .join(buyers, ["day", "platform"], "left")
        .select(
            "day", "platform",
            F.coalesce("uv", F.lit(0)).cast("bigint").alias("uv"),
            F.coalesce("active_uv", F.lit(0)).cast("bigint").alias("active_uv"),
            F.coalesce("gmv", zero_m).alias("gmv"),
            F.coalesce("gross_profit", zero_m).alias("gross_profit"),
            F.coalesce("net_profit", zero_m).alias("net_profit"),
            *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in (
                "order_cnt", "customer_normal_cnt", "customer_ws_cnt",
                "new_customer_normal_cnt", "new_customer_ws_cnt")),
            F.lit(0).cast("bigint").alias("registration_cnt"),
        )
    )
    measures = [c for c in rows.columns if c not in ("day", "platform", "registration_cnt")]
    # One rollup over the platform rows yields each platform row (a group of one) and the day's
    # total (their arithmetic sum) without computing the platform rows twice.
    rolled = rows.rollup("day", "platform").agg(*(F.sum(c).alias(c) for c in measures)) \
        .where(F.col("day").isNotNull())
    is_total = F.col("platform").isNull()
    return rolled.join(regs, "day", "left").select(
        "day",
        F.coalesce("platform", F.lit(TOTAL)).alias("platform"),
        *(F.col(c).cast(rows.schema[c].dataType).alias(c) for c in measures),
        F.when(is_total, F.coalesce("registration_cnt", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
        .alias("registration_cnt"),
    )


SCORE_MEASURES = ["uv", "active_uv", "buyers", "new_buyers", "orders", "conversion", "gmv",
                  "order_value", "gross_profit", "net_profit"]


def kpi_scorecard_of(kpis: DataFrame, day, baseline_days: int = 8,
                     platforms=tuple(SCORECARD_PLATFORMS)) -> DataFrame:
    """Per platform: the day's ten KPIs, their trailing baseline and growth against it.

    The baseline is the mean over days ``day - baseline_days`` .. ``day - 1``
    present in ``kpis``; its conversion and order value are ratios of means
    (computed as ratios of sums). Growth uses the rounded values with NULL as 0
    and is NULL on a 0 baseline. All rounding is decimal half-up.
    """
    day = to_date(day)
    first = day - dt.timedelta(days=baseline_days)
    base = (
        kpis.where(F.col("platform").isin(*platforms) & F.col("day").between(first, day))
        .select(
            "platform", "day", "uv", "active_uv",
            (F.col("customer_normal_cnt") + F.col("customer_ws_cnt")).alias("buyers"),
            (F.col("new_customer_normal_cnt") + F.col("new_customer_ws_cnt")).alias("new_buyers"),
            F.col("order_cnt").alias("orders"), "gmv", "gross_profit", "net_profit",
        )
    )
    raw = ["uv", "active_uv", "buyers", "new_buyers", "orders", "gmv", "gross_profit", "net_profit"]
    today = F.col("day") == F.lit(day.isoformat()).cast("date")
    agg = base.groupBy("platform").agg(
        *(F.max(F.when(today, F.col(c))).alias(f"y_{c}") for c in raw),
        *(F.sum(F.when(~today, F.col(c))).alias(f"s_{c}") for c in raw),
        F.count_if(~today).alias("n_days"),
    )

    def card(value, ratio) -> list[Column]:
        cols = {c: round_half_up(value(c), 0) for c in raw}
        cols["conversion"] = round_half_up(exact_div(ratio("orders") * 100, ratio("active_uv")), 1)
        cols["order_value"] = F.coalesce(
            round_half_up(exact_div(ratio("gmv"), ratio("orders")), 2), F.lit(0).cast("decimal(18,2)"))
        return [cols[m].cast("decimal(18,2)").alias(m) for m in SCORE_MEASURES]

    yesterday = card(lambda c: F.col(f"y_{c}"), lambda c: F.col(f"y_{c}"))
    baseline = card(lambda c: exact_div(F.col(f"s_{c}"), F.col("n_days")), lambda c: F.col(f"s_{c}"))
    cards = agg.select("platform", F.struct(*yesterday).alias("y"), F.struct(*baseline).alias("b"))
    growth = []
    for m in SCORE_MEASURES:
        y = F.coalesce(F.col(f"y.{m}"), F.lit(0))
        b = F.coalesce(F.col(f"b.{m}"), F.lit(0))
        growth.append(round_half_up(exact_div((y - b) * 100, F.abs(b)), 2).cast("decimal(18,2)").alias(m))
    # The three rows of a platform come from one aggregated row, so the plan is computed once.
    rows = F.array(
        F.struct(F.lit("yesterday").alias("kind"), *(F.col(f"y.{m}").alias(m) for m in SCORE_MEASURES)),
        F.struct(F.lit("baseline").alias("kind"), *(F.col(f"b.{m}").alias(m) for m in SCORE_MEASURES)),
        F.struct(F.lit("growth").alias("kind"), *growth),
    )
    return cards.select("platform", F.explode(rows).alias("r")).select("platform", "r.*")


# ---------------------------------------------------------------- marks


def first_purchase_marks_of(facts: DataFrame) -> DataFrame:
    """Each fact line with its user's first purchase time, first-day flag and month offset."""
    firsts = facts.groupBy("user_id").agg(F.min("order_at").alias("first_order_at"))
    return join_hot(facts.select("sub_order_id", "user_id", "order_at", "day"), firsts, "user_id").select(
        "sub_order_id", "user_id", "first_order_at",
        (F.col("day") == F.to_date("first_order_at")).alias("on_first_day"),
        months_crossed("first_order_at", "order_at").cast("int").alias("month_offset"),
    )


# ---------------------------------------------------------------- jobs


def daily_finance(spark: SparkSession, root: str) -> DataFrame:
    """Per business day: GMV, gross and net profit and payments of qualifying fact lines."""
    return daily_finance_of(fact_lines(ShopTables(spark, root)))


def daily_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Per business day: distinct buyers and first-time buyers."""
    return daily_buyers_of(fact_lines(ShopTables(spark, root), groups=False))


def approx_daily_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Per business day: approximate distinct buyers for large-scale dashboards."""
    return approx_buyers_of(fact_lines(ShopTables(spark, root), groups=False))


def daily_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Accounts registered per business day."""
    return registrations_of(ShopTables(spark, root).shop_users)


def daily_kpis_load(spark: SparkSession, root: str, as_of=None, first_day=DEFAULT_FIRST_DAY) -> DataFrame:
    """Daily KPI rows for every closed day with qualifying payments."""
    start, end = closed_days(spark, as_of, first_day)
    return daily_kpis_between(ShopTables(spark, root), start, end)


def platform_traffic(spark: SparkSession, root: str, as_of=None, first_day=DEFAULT_FIRST_DAY) -> DataFrame:
    """Visitors and valid visitors per closed day and platform."""
    start, end = closed_days(spark, as_of, first_day)
    return platform_traffic_of(spark, ShopTables(spark, root).traffic, start, end)


def platform_finance(spark: SparkSession, root: str) -> DataFrame:
    """Finance per business day and sales platform."""
    return platform_finance_of(fact_lines(ShopTables(spark, root)))


def platform_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Buyers and first-time buyers per business day and platform."""
    return platform_buyers_of(fact_lines(ShopTables(spark, root)))


def platform_kpis_load(spark: SparkSession, root: str, as_of=None, first_day=DEFAULT_FIRST_DAY) -> DataFrame:
    """The daily platform KPI table for every closed day."""
    start, end = closed_days(spark, as_of, first_day)
    return platform_kpis_between(ShopTables(spark, root), start, end)


def kpi_scorecard(spark: SparkSession, root: str, as_of=None, baseline_days: int = 8) -> DataFrame:
    """Yesterday's platform KPIs against their trailing baseline."""
    _, end = closed_days(spark, as_of)
    start = end - dt.timedelta(days=baseline_days)
    kpis = platform_kpis_between(ShopTables(spark, root), start, end)
    return kpi_scorecard_of(kpis, end, baseline_days)


def first_purchase_marks(spark: SparkSession, root: str) -> DataFrame:
    """Every fact line marked with its user's first purchase."""
    return first_purchase_marks_of(fact_lines(ShopTables(spark, root), groups=False))


def business_time_fields(spark: SparkSession, root: str, tz: str = BUSINESS_TZ) -> DataFrame:
    """Business wall-clock fields of every order and its buyer's registration."""
    t = ShopTables(spark, root)
    users = t.shop_users.select(F.col("id").alias("user_id"), F.col("created_at").alias("reg_ts"))
    o = t.trade_orders.select(F.col("id").alias("order_id"), "user_id", "created_at").join(users, "user_id", "left")
    order_at = epoch_to_local("created_at", tz)
    register_at = epoch_to_local("reg_ts", tz)
    return o.select(
        "order_id",
        order_at.alias("order_at"),
        F.to_date(order_at).alias("day"),
        two_digit_year_label(F.to_date(order_at)).alias("day_label"),
        F.trunc(F.to_date(order_at), "month").alias("month_start"),
        local_to_epoch(order_at, tz).alias("epoch_back"),
        register_at.alias("register_at"),
        (F.col("created_at") - F.col("reg_ts")).alias("since_register"),
        months_crossed(F.to_date(register_at), F.to_date(order_at)).cast("int").alias("months_since_register"),
    )


def order_platform_codes(spark: SparkSession, root: str) -> DataFrame:
    """Per fact line: source code, finance and buyer platform and reseller flag."""
    f = fact_lines(ShopTables(spark, root))
    return f.select(
        "sub_order_id", "source",
        finance_platform().alias("finance_platform"),
        buyer_platform().alias("buyer_platform"),
        reseller_line().alias("is_reseller"),
    )


# ---------------------------------------------------------------- reference SQL

_FIN_FILTER_SQL = "NOT (source = 0 AND NOT COALESCE(pin_status = 2, false))"

_FINANCE_COLUMNS_SQL = f"""
CAST(CAST(SUM(sku_unit_price * sku_amount + order_delivery_price) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS gmv,
CAST(SUM({PROFIT_SQL}) AS DECIMAL(18,2)) AS gross_profit,
CAST(SUM({PROFIT_SQL}) - CAST(SUM(platform_discount) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS net_profit,
COUNT(DISTINCT pay_id) AS order_cnt"""

_FINANCE_PLATFORM_SQL = """CASE
  WHEN source = 0 AND device_type IN (0, 1, 2) AND pin_status = 2 AND line_status IN (2, 3, 9) THEN 'group_app'
  WHEN source = 0 AND device_type = 3 THEN 'group_wx'
  WHEN source = 2 THEN 'jx'
  WHEN source = 1 AND device_type = 2 THEN 'app_iOS'
  WHEN source = 1 AND device_type = 1 THEN 'app_android'
  WHEN source = 1 AND device_type = 3 THEN 'app_h5' END"""

_BUYER_PLATFORM_SQL = """CASE
  WHEN source IN (-1, 0) AND device_type IN (0, 1, 2) THEN 'group_app'
  WHEN source IN (-1, 0) AND device_type = 3 THEN 'group_wx'
  WHEN source = 2 THEN 'jx'
  WHEN source = 1 AND device_type = 2 THEN 'app_iOS'
  WHEN source = 1 AND device_type = 1 THEN 'app_android'
  WHEN source = 1 AND device_type = 3 THEN 'app_h5' END"""

_RESELLER_SQL = "(COALESCE(mobile, '') <> '' AND COALESCE(mobile, '') <> COALESCE(consignee_phone, ''))"

DAILY_FINANCE_CTE_SQL = f"""
daily_finance AS (
  SELECT day, {_FINANCE_COLUMNS_SQL} FROM fact_lines WHERE {_FIN_FILTER_SQL} GROUP BY day
)"""

DAILY_BUYERS_CTE_SQL = """
daily_buyers AS (
  SELECT ud.day, COUNT(*) AS customer_cnt, COUNT(*) FILTER (WHERE ud.day = fd.first_day) AS new_customer_cnt
  FROM (SELECT DISTINCT user_id, day FROM fact_lines) ud
  JOIN (SELECT user_id, MIN(day) AS first_day FROM fact_lines GROUP BY user_id) fd USING (user_id)
  GROUP BY ud.day
)"""

DAILY_REGISTRATIONS_CTE_SQL = f"""
daily_registrations AS (
  SELECT CAST({local_time_sql('created_at')} AS DATE) AS day, COUNT(*) AS registration_cnt
  FROM shop_users GROUP BY 1
)"""

DAILY_FINANCE_SQL = f"WITH {FACT_LINES_SQL.strip()}, {DAILY_FINANCE_CTE_SQL.strip()} SELECT * FROM daily_finance"

DAILY_BUYERS_SQL = f"WITH {FACT_LINES_SQL.strip()}, {DAILY_BUYERS_CTE_SQL.strip()} SELECT * FROM daily_buyers"

DAILY_REGISTRATIONS_SQL = f"WITH {DAILY_REGISTRATIONS_CTE_SQL.strip()} SELECT * FROM daily_registrations"


def daily_kpis_sql(first_day: str = "2017-01-01", last_day: str = "2018-06-30") -> str:
    """Reference SQL of the daily KPI rows for ``first_day``..``last_day``."""
    return f"""
WITH {FACT_LINES_SQL.strip()}, {DAILY_FINANCE_CTE_SQL.strip()}, {DAILY_BUYERS_CTE_SQL.strip()},
{DAILY_REGISTRATIONS_CTE_SQL.strip()}
SELECT f.day, f.gmv, f.gross_profit, f.net_profit, f.order_cnt,
       COALESCE(b.customer_cnt, 0) AS customer_cnt, COALESCE(b.new_customer_cnt, 0) AS new_customer_cnt,
       COALESCE(r.registration_cnt, 0) AS registration_cnt
FROM daily_finance f
LEFT JOIN daily_buyers b ON b.day = f.day
LEFT JOIN daily_registrations r ON r.day = f.day
WHERE f.day BETWEEN DATE '{first_day}' AND DATE '{last_day}'
"""


DAILY_KPIS_LOAD_SQL = daily_kpis_sql()

_PLATFORMS_SQL = """
platforms AS (
  SELECT * FROM (VALUES ('group_app', 'couple'), ('group_wx', NULL), ('jx', 'jingxuan'),
                        ('app_iOS', 'ios'), ('app_android', 'android'), ('app_h5', 'wap')) v(platform, terminal)
)"""


def _days_sql(first_day: str, last_day: str) -> str:
    return f"""
days AS (
  SELECT CAST(d AS DATE) AS day
  FROM range(DATE '{first_day}', DATE '{last_day}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
)"""


def platform_traffic_cte_sql(first_day: str = "2017-01-01", last_day: str = "2018-06-30") -> str:
    return f"""{_days_sql(first_day, last_day).strip()}, {_PLATFORMS_SQL.strip()},
first_docs AS (
  SELECT date, terminal, total_cnt, valid_cnt FROM (
    SELECT *, row_number() OVER (PARTITION BY date, terminal ORDER BY doc_id) AS rn FROM traffic) WHERE rn = 1
),
platform_traffic AS (
  SELECT d.day, p.platform,
         COALESCE(x.total_cnt, 0) AS uv,
         CASE WHEN x.date IS NULL THEN 0 ELSE x.valid_cnt END AS active_uv
  FROM days d CROSS JOIN platforms p
  LEFT JOIN first_docs x ON x.terminal = p.terminal AND x.date = strftime(d.day, '%y-%m-%d')
)"""


PLATFORM_TRAFFIC_SQL = f"WITH {platform_traffic_cte_sql()} SELECT * FROM platform_traffic"

PLATFORM_FINANCE_CTE_SQL = f"""
platform_finance AS (
  SELECT day, platform,
         CASE WHEN COALESCE(gmv, 0) = 0 THEN 0 ELSE gmv END::DECIMAL(18,2) AS gmv,
         CASE WHEN COALESCE(gmv, 0) = 0 THEN 0 ELSE gross_profit END::DECIMAL(18,2) AS gross_profit,
         CASE WHEN COALESCE(gmv, 0) = 0 THEN 0 ELSE net_profit END::DECIMAL(18,2) AS net_profit,
         CASE WHEN COALESCE(gmv, 0) = 0 THEN 0 ELSE order_cnt END AS order_cnt
  FROM (SELECT day, platform, {_FINANCE_COLUMNS_SQL}
        FROM (SELECT *, {_FINANCE_PLATFORM_SQL} AS platform FROM fact_lines)
        WHERE platform IS NOT NULL GROUP BY day, platform)
)"""

PLATFORM_BUYERS_CTE_SQL = f"""
platform_buyers AS (
  SELECT c.day, c.platform,
         COUNT(*) FILTER (WHERE NOT c.ws) AS customer_normal_cnt,
         COUNT(*) FILTER (WHERE c.ws) AS customer_ws_cnt,
         COUNT(*) FILTER (WHERE NOT c.ws AND c.day = fd.first_day) AS new_customer_normal_cnt,
         COUNT(*) FILTER (WHERE c.ws AND c.day = fd.first_day) AS new_customer_ws_cnt
  FROM (SELECT DISTINCT day, user_id, {_BUYER_PLATFORM_SQL} AS platform, {_RESELLER_SQL} AS ws
        FROM fact_lines) c
  JOIN (SELECT user_id, MIN(day) AS first_day FROM fact_lines GROUP BY user_id) fd USING (user_id)
  WHERE c.platform IS NOT NULL
  GROUP BY c.day, c.platform
)"""

PLATFORM_FINANCE_SQL = f"WITH {FACT_LINES_SQL.strip()}, {PLATFORM_FINANCE_CTE_SQL.strip()} SELECT * FROM platform_finance"

PLATFORM_BUYERS_SQL = f"WITH {FACT_LINES_SQL.strip()}, {PLATFORM_BUYERS_CTE_SQL.strip()} SELECT * FROM platform_buyers"


def platform_kpis_cte_sql(first_day: str = "2017-01-01", last_day: str = "2018-06-30") -> str:
    return f"""{FACT_LINES_SQL.strip()}, {platform_traffic_cte_sql(first_day, last_day)},
{PLATFORM_FINANCE_CTE_SQL.strip()}, {PLATFORM_BUYERS_CTE_SQL.strip()}, {DAILY_REGISTRATIONS_CTE_SQL.strip()},
platform_rows AS (
  SELECT t.day, t.platform, COALESCE(t.uv, 0) AS uv, COALESCE(t.active_uv, 0) AS active_uv,
         COALESCE(f.gmv, 0)::DECIMAL(18,2) AS gmv, COALESCE(f.gross_profit, 0)::DECIMAL(18,2) AS gross_profit,
         COALESCE(f.net_profit, 0)::DECIMAL(18,2) AS net_profit, COALESCE(f.order_cnt, 0) AS order_cnt,
         COALESCE(b.customer_normal_cnt, 0) AS customer_normal_cnt,
         COALESCE(b.customer_ws_cnt, 0) AS customer_ws_cnt,
         COALESCE(b.new_customer_normal_cnt, 0) AS new_customer_normal_cnt,
         COALESCE(b.new_customer_ws_cnt, 0) AS new_customer_ws_cnt,
         0 AS registration_cnt
  FROM platform_traffic t
  LEFT JOIN platform_finance f ON f.day = t.day AND f.platform = t.platform
  LEFT JOIN platform_buyers b ON b.day = t.day AND b.platform = t.platform
),
platform_kpis AS (
  SELECT * FROM platform_rows
  UNION ALL
  SELECT p.day, 'total', SUM(uv), SUM(active_uv), SUM(gmv)::DECIMAL(18,2), SUM(gross_profit)::DECIMAL(18,2),
         SUM(net_profit)::DECIMAL(18,2), SUM(order_cnt), SUM(customer_normal_cnt), SUM(customer_ws_cnt),
         SUM(new_customer_normal_cnt), SUM(new_customer_ws_cnt), COALESCE(MAX(r.registration_cnt), 0)
  FROM platform_rows p LEFT JOIN daily_registrations r ON r.day = p.day
  GROUP BY p.day
)"""


PLATFORM_KPIS_LOAD_SQL = f"WITH {platform_kpis_cte_sql()} SELECT * FROM platform_kpis"


def _score_sql(kind: str) -> str:
    """Select list of one scorecard row; ``y_`` columns hold the day, ``s_`` sums over ``n`` baseline days."""
    if kind == "yesterday":
        def whole(c, cents=False):
            return half_up_div_sql(f"y_{c}" + (" * 100" if cents else ""), "100" if cents else "1", 0)
        conv = half_up_div_sql("y_orders * 100", "y_active_uv", 1)
        value = f"COALESCE({half_up_div_sql('y_gmv * 100', 'y_orders * 100', 2)}, 0)"
    else:
        def whole(c, cents=False):
            return half_up_div_sql(f"s_{c}" + (" * 100" if cents else ""), "n * 100" if cents else "n", 0)
        conv = half_up_div_sql("s_orders * 100", "s_active_uv", 1)
        value = f"COALESCE({half_up_div_sql('s_gmv * 100', 's_orders * 100', 2)}, 0)"
    return ", ".join([
        f"{whole('uv')} AS uv", f"{whole('active_uv')} AS active_uv", f"{whole('buyers')} AS buyers",
        f"{whole('new_buyers')} AS new_buyers", f"{whole('orders')} AS orders", f"{conv} AS conversion",
        f"{whole('gmv', True)} AS gmv", f"{value} AS order_value",
        f"{whole('gross_profit', True)} AS gross_profit", f"{whole('net_profit', True)} AS net_profit",
    ])


_SCORE_MEASURES_SQL = ["uv", "active_uv", "buyers", "new_buyers", "orders", "conversion", "gmv",
                       "order_value", "gross_profit", "net_profit"]

KPI_SCORECARD_SQL = f"""
WITH {platform_kpis_cte_sql('2018-06-22', '2018-06-30')},
sums AS (
  SELECT platform,
         MAX(uv) FILTER (WHERE day = DATE '2018-06-30') AS y_uv,
         MAX(active_uv) FILTER (WHERE day = DATE '2018-06-30') AS y_active_uv,
         MAX(customer_normal_cnt + customer_ws_cnt) FILTER (WHERE day = DATE '2018-06-30') AS y_buyers,
         MAX(new_customer_normal_cnt + new_customer_ws_cnt) FILTER (WHERE day = DATE '2018-06-30') AS y_new_buyers,
         MAX(order_cnt) FILTER (WHERE day = DATE '2018-06-30') AS y_orders,
         MAX(gmv) FILTER (WHERE day = DATE '2018-06-30') AS y_gmv,
         MAX(gross_profit) FILTER (WHERE day = DATE '2018-06-30') AS y_gross_profit,
         MAX(net_profit) FILTER (WHERE day = DATE '2018-06-30') AS y_net_profit,
         SUM(uv) FILTER (WHERE day < DATE '2018-06-30') AS s_uv,
         SUM(active_uv) FILTER (WHERE day < DATE '2018-06-30') AS s_active_uv,
         SUM(customer_normal_cnt + customer_ws_cnt) FILTER (WHERE day < DATE '2018-06-30') AS s_buyers,
         SUM(new_customer_normal_cnt + new_customer_ws_cnt) FILTER (WHERE day < DATE '2018-06-30') AS s_new_buyers,
         SUM(order_cnt) FILTER (WHERE day < DATE '2018-06-30') AS s_orders,
         SUM(gmv) FILTER (WHERE day < DATE '2018-06-30') AS s_gmv,
         SUM(gross_profit) FILTER (WHERE day < DATE '2018-06-30') AS s_gross_profit,
         SUM(net_profit) FILTER (WHERE day < DATE '2018-06-30') AS s_net_profit,
         COUNT(*) FILTER (WHERE day < DATE '2018-06-30') AS n
  FROM platform_kpis
  WHERE platform IN ('group_app', 'jx', 'app_iOS', 'app_android', 'app_h5')
  GROUP BY platform
),
y AS (SELECT platform, {_score_sql('yesterday')} FROM sums),
b AS (SELECT platform, {_score_sql('baseline')} FROM sums)
SELECT platform, 'yesterday' AS kind, * EXCLUDE (platform) FROM y
UNION ALL SELECT platform, 'baseline', * EXCLUDE (platform) FROM b
UNION ALL SELECT y.platform, 'growth', {", ".join(
    half_up_div_sql(f"(round(COALESCE(y.{m}, 0) * 100) - round(COALESCE(b.{m}, 0) * 100)) * 100",
                    f"abs(round(COALESCE(b.{m}, 0) * 100))", 2) + f" AS {m}"
    for m in _SCORE_MEASURES_SQL)}
FROM y JOIN b USING (platform)
"""

FIRST_PURCHASE_MARKS_SQL = f"""
WITH {FACT_LINES_SQL.strip()}
SELECT f.sub_order_id, f.user_id, x.first_order_at, f.day = CAST(x.first_order_at AS DATE) AS on_first_day,
       CAST(12 * (year(f.order_at) - year(x.first_order_at)) + month(f.order_at) - month(x.first_order_at) AS INTEGER) AS month_offset
FROM fact_lines f JOIN (SELECT user_id, MIN(order_at) AS first_order_at FROM fact_lines GROUP BY user_id) x USING (user_id)
"""

BUSINESS_TIME_FIELDS_SQL = f"""
SELECT o.id AS order_id, {local_time_sql('o.created_at')} AS order_at,
       CAST({local_time_sql('o.created_at')} AS DATE) AS day,
       strftime(CAST({local_time_sql('o.created_at')} AS DATE), '%y-%m-%d') AS day_label,
       CAST(date_trunc('month', {local_time_sql('o.created_at')}) AS DATE) AS month_start,
       o.created_at AS epoch_back,
       {local_time_sql('u.created_at')} AS register_at,
       o.created_at - u.created_at AS since_register,
       CAST(12 * (year({local_time_sql('o.created_at')}) - year({local_time_sql('u.created_at')}))
            + month({local_time_sql('o.created_at')}) - month({local_time_sql('u.created_at')}) AS INTEGER) AS months_since_register
FROM trade_orders o LEFT JOIN shop_users u ON u.id = o.user_id
"""

ORDER_PLATFORM_CODES_SQL = f"""
WITH {FACT_LINES_SQL.strip()}
SELECT sub_order_id, source, {_FINANCE_PLATFORM_SQL} AS finance_platform,
       {_BUYER_PLATFORM_SQL} AS buyer_platform, {_RESELLER_SQL} AS is_reseller
FROM fact_lines
"""
