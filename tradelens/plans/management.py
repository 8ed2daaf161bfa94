"""Statements for management: buyer retention, carriers, categories, merchants and group buys.

Every statement is one grouped plan over all months. Lines are reduced per
user, SKU or merchant before the next step, so a heavy account or a flash-sale
SKU adds one row per month there, never its raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.money import cents_to_units, percent
from tradelens.functions.time import epoch_to_local, local_instant_epoch, ntz
from tradelens.operators.graphs import join_hot
from tradelens.plans.campaigns import PURCHASE_FREQUENCY_SQL, purchase_frequency_load
from tradelens.plans.fulfilment import LOGISTICS_UPDATE_SQL, logistics_update
from tradelens.plans.kpis import finance_qualifies
from tradelens.plans.warehouse import (
    FACT_LINES_SQL,
    PROFIT_SQL,
    fact_lines,
    half_up_div_sql,
    line_profit,
    local_time_sql,
    paid_orders,
)
from tradelens.settings import (
    BUSINESS_TZ,
    CARRIER_PROBLEM,
    CARRIER_SIGNED,
    GROUP_FAILED,
    GROUP_SUCCEEDED,
    REFUND_LINE_STATUSES,
    resolve_as_of,
)
from tradelens.sources.storage import stored
from tradelens.sources.tables import ShopTables

PROBLEM_STAGE = 40
REFUNDED = 3
MONEY = "decimal(18,2)"


def month_of(time) -> Column:
    """The first day of a time's calendar month."""
    return F.trunc(F.to_date(time), "MM")


# ---------------------------------------------------------------- retention


def buyer_retention_of(frequency: DataFrame, as_of) -> DataFrame:
    """Per month of first purchase and month 0 to 12 after it: returning buyers, their orders and profit.

    ``frequency`` has a row for every buyer and month, so months without
    purchases are there with zeros. Months not yet over at ``as_of`` are left out.
    """
    cohort = month_of("first_order_time")
    over = F.add_months(cohort, F.col("month") + 1) <= F.to_date(ntz(as_of))
    monthly = frequency.where(over).groupBy(cohort.alias("cohort"), "month").agg(
        F.count("*").alias("cohort_size"), F.count_if(F.col("order_cnt") > 0).alias("buyers"),
        F.sum("order_cnt").alias("orders"), F.sum("profit").cast(MONEY).alias("profit"))
    so_far = Window.partitionBy("cohort").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "cohort", "month", "cohort_size", "buyers", percent("buyers", "cohort_size", precision=8).alias("retention_pct"),
        "orders", "profit", F.sum("profit").over(so_far).cast(MONEY).alias("profit_to_date"))


def buyer_retention(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The retention table of all buyers."""
    return buyer_retention_of(purchase_frequency_load(spark, root), resolve_as_of(spark, as_of))


# ---------------------------------------------------------------- carriers


def carrier_service_levels_of(timeline: DataFrame) -> DataFrame:
    """Per carrier and month of packing: parcels, signed and problem ones, and how long pickup and delivery took.

    Only parcels that were picked up (signed for) count in the pickup (delivery)
    times; the others' durations are still running.
    """
    signed = F.col("delivery_status") == CARRIER_SIGNED
    parcels = timeline.where(F.col("delivery_company").isNotNull() & F.col("package_time").isNotNull()).select(
        "delivery_company", month_of("package_time").alias("month"), signed.alias("signed"),
        (F.col("status") == PROBLEM_STAGE).alias("problem"),
        F.when(F.col("pickup_time").isNotNull(), F.col("pickup_duration")).alias("pickup"),
        F.when(signed, F.col("delivery_duration")).alias("delivery"))

    def slowest(part: float, column: str) -> Column:
        return F.expr(f"percentile_disc({part}) WITHIN GROUP (ORDER BY {column})").cast("bigint")

    return parcels.groupBy("delivery_company", "month").agg(
        F.count("*").alias("parcels"), F.count_if("signed").alias("signed"), F.count_if("problem").alias("problems"),
        *[slowest(p / 100, c).alias(f"{c}_p{p}") for c in ("pickup", "delivery") for p in (50, 90)],
    ).select("delivery_company", "month", "parcels", "signed", "problems",
             percent("signed", "parcels", precision=8).alias("signed_pct"),
             "pickup_p50", "pickup_p90", "delivery_p50", "delivery_p90")


def carrier_service_levels(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Service levels of all carriers."""
    return carrier_service_levels_of(logistics_update(spark, root, as_of))


# ---------------------------------------------------------------- categories


def category_ancestors(categories: DataFrame) -> DataFrame:
    """``category_id`` with itself and every category above it as ``ancestor_id``.

    A parent that is 0 or unknown ends the way up, and so does a circle of
    parents where it closes. Trees deeper than Spark's limit on recursion
    levels (100 by default) raise an error.
    """
    tree = categories.select("id", "parent_id")
    return tree.sparkSession.sql(
        """
        WITH RECURSIVE above (category_id, ancestor_id, way) AS (
          SELECT id, id, array(id) FROM {tree}
          UNION ALL
          SELECT a.category_id, p.id, array_append(a.way, p.id)
          FROM above a JOIN {tree} c ON c.id = a.ancestor_id JOIN {tree} p ON p.id = c.parent_id
          WHERE p.id <> 0 AND NOT array_contains(a.way, p.id)
        )
        SELECT category_id, ancestor_id FROM above
        """, tree=tree)


def category_sales_of(facts: DataFrame, skus: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category and month: lines, units, sales and buyers, those of its subcategories included.

    Lines of SKUs without a known category are under category 0.
    """
    listed = skus.select(F.col("id").alias("sku_id"), F.explode(F.split("cate_ids", ",")).alias("token")).select(
        "sku_id", F.trim("token").try_cast("bigint").alias("category_id"))
    of_sku = listed.join(category_ancestors(categories), "category_id").select(
        "sku_id", F.col("ancestor_id").alias("category_id")).distinct()
    bought = facts.groupBy("sku_id", month_of("order_at").alias("month"), "user_id").agg(
        F.count("*").alias("lines"), F.sum("sku_amount").alias("units"), F.sum("sku_total_price").alias("cents"))
    per_user = bought.join(of_sku, "sku_id", "left").groupBy(
        F.coalesce("category_id", F.lit(0)).alias("category_id"), "month", "user_id",
    ).agg(*[F.sum(c).alias(c) for c in ("lines", "units", "cents")])
    totals = per_user.groupBy("category_id", "month").agg(
        *[F.sum(c).alias(c) for c in ("lines", "units", "cents")], F.count("*").alias("buyers"))
    names = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    return totals.join(names, "category_id", "left").select(
        "category_id", "month", "category", "lines", "units", cents_to_units("cents").alias("sales"), "buyers")


def category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales of every category."""
    t = ShopTables(spark, root)
    return category_sales_of(fact_lines(t, groups=False), t.skus, t.categories)


# ---------------------------------------------------------------- merchants


def merchant_settlement_of(orders: DataFrame, lines: DataFrame, merchants: DataFrame, skus: DataFrame, as_of,
                           tz: str = BUSINESS_TZ) -> DataFrame:
    """Per merchant and month of confirmation: sales, the shop's commission and what the merchant is owed.

    Refunded lines, and lines whose commission is unknown, are counted but not settled.
    """
    o = orders.where(F.col("confirm_time") < local_instant_epoch(as_of, tz)).select(
        F.col("id").alias("order_id"), "merchant_id", month_of(epoch_to_local("confirm_time", tz)).alias("month"))
    li = lines.select(F.col("id").alias("sub_order_id"), "order_id", "sku_id", "status",
                      F.col("total_price").alias("sku_total_price"), "settlement_price")
    m = merchants.select(F.col("id").alias("merchant_id"), F.col("name").alias("merchant"), "service_rate")
    s = skus.select(F.col("id").alias("sku_id"), "promotion_id", F.col("settlement_price").alias("sku_promo_price"))
    confirmed = li.join(o, "order_id").dropDuplicates(["order_id", "sub_order_id"]) \
        .join(m, "merchant_id", "left").join(s, "sku_id", "left")
    refunded = F.coalesce(F.col("status").isin(*REFUND_LINE_STATUSES), F.lit(False))
    priced = confirmed.select("merchant_id", "month", "merchant", refunded.alias("refunded"), "sku_total_price",
                              F.when(~refunded, line_profit()).alias("commission"))
    settled = F.col("commission").isNotNull()
    sales = F.coalesce(cents_to_units(F.sum(F.when(settled, F.col("sku_total_price")))), F.lit(0)).cast(MONEY)
    commission = F.coalesce(F.sum("commission"), F.lit(0)).cast(MONEY)
    return priced.groupBy("merchant_id", "month", "merchant").agg(
        F.count("commission").alias("settled_lines"), F.count_if("refunded").alias("refunded_lines"),
        F.count_if(~F.col("refunded") & ~settled).alias("unpriced_lines"),
        sales.alias("sales"), commission.alias("commission"), (sales - commission).cast(MONEY).alias("payable"),
    ).select("merchant_id", "month", "merchant", "settled_lines", "refunded_lines", "unpriced_lines",
             "sales", "commission", "payable")


def merchant_settlement(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Monthly statements of all merchants."""
    t = ShopTables(spark, root)
    return merchant_settlement_of(t.trade_orders, t.sub_orders, t.merchants, t.skus, resolve_as_of(spark, as_of))


def merchant_scorecard_of(orders: DataFrame, merchants: DataFrame, refunds: DataFrame, messages: DataFrame, as_of,
                          tz: str = BUSINESS_TZ, late_after: int = 48 * 3600) -> DataFrame:
    """Per merchant and month of order: paid orders, and those handed over late, refunded or with a problem parcel."""
    def flagged(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(F.col("order_id").alias("id"), F.lit(True).alias(name)).distinct()

    handover = F.coalesce("delivery_time", F.lit(local_instant_epoch(as_of, tz))) - F.col("created_at")
    o = paid_orders(orders).join(flagged(refunds.where(F.col("refund_status") == REFUNDED), "refunded"), "id", "left") \
        .join(flagged(messages.where(F.col("status").isin(*CARRIER_PROBLEM)), "problem"), "id", "left").select(
        "merchant_id", month_of(epoch_to_local("created_at", tz)).alias("month"), (handover > late_after).alias("late"),
        "refunded", "problem", (F.col("delivery_time") - F.col("created_at")).alias("handover"))
    monthly = o.groupBy("merchant_id", "month").agg(
        F.count("*").alias("orders"), F.count_if("late").alias("late"), F.count_if("refunded").alias("refunded"),
        F.count_if("problem").alias("problems"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY handover)").cast("bigint").alias("handover_p50"))
    m = merchants.select(F.col("id").alias("merchant_id"), F.col("name").alias("merchant"), F.col("bd_name").alias("manager"))
    shares = [c for name in ("late", "refunded", "problems")
              for c in (F.col(name), percent(name, "orders", precision=8).alias(f"{name}_pct"))]
    return monthly.join(m, "merchant_id").select("merchant_id", "month", "merchant", "manager", "orders", *shares, "handover_p50")


def merchant_scorecard(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Monthly service record of all merchants."""
    t = ShopTables(spark, root)
    return merchant_scorecard_of(t.trade_orders, t.merchants, t.refunds, t.delivery_messages, resolve_as_of(spark, as_of))


# ---------------------------------------------------------------- group buys


def group_buy_results_of(facts: DataFrame, group_orders: DataFrame) -> DataFrame:
    """Per group-buy or lottery activity: its groups and participants, its sales, and the buyers it won and kept."""
    activity = "pin_activities_id"

    def events(status: int) -> Column:
        return F.count_distinct(F.when(F.col("pin_event_status") == status, F.col("pin_event_id")))

    groups = group_orders.groupBy(activity).agg(
        F.count_distinct("pin_event_id").alias("groups"), events(GROUP_SUCCEEDED).alias("succeeded"),
        events(GROUP_FAILED).alias("failed"), F.count_distinct("user_id").alias("joined"))
    facts = stored(facts.where("user_id is not null").select(
        "order_id", "user_id", "day", "sku_total_price", "platform_discount", line_profit().alias("profit"),
        finance_qualifies().alias("qualifies")), "group-buy-lines")
    known = facts.groupBy("user_id").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    bought = facts.where("qualifies").join(group_orders.select("order_id", activity), "order_id").groupBy(activity, "user_id").agg(
        F.sum("sku_total_price").alias("cents"), F.sum("profit").alias("profit"),
        F.sum("platform_discount").alias("discounts"), F.min("day").alias("bought_on"))
    new = F.col("bought_on") == F.col("first_day")
    zero = F.lit(0)
    sales = join_hot(bought, known, "user_id").groupBy(activity).agg(
        F.count("*").alias("buyers"), F.sum("cents").alias("cents"), F.sum("profit").alias("gross"), F.sum("discounts").alias("discounts"),
        F.count_if(new).alias("new_buyers"), F.count_if(new & (F.col("last_day") > F.col("first_day"))).alias("returned"))
    return groups.join(sales, activity, "left").select(
        activity, "groups", "succeeded", "failed", "joined", F.coalesce("buyers", zero).alias("buyers"),
        cents_to_units(F.coalesce("cents", zero)).alias("sales"),
        (F.coalesce("gross", zero) - cents_to_units(F.coalesce("discounts", zero))).cast(MONEY).alias("profit"),
        F.coalesce("new_buyers", zero).alias("new_buyers"), F.coalesce("returned", zero).alias("returned"))


def group_buy_results(spark: SparkSession, root: str) -> DataFrame:
    """Results of all activities."""
    t = ShopTables(spark, root)
    return group_buy_results_of(fact_lines(t), t.group_orders)


# ---------------------------------------------------------------- reference SQL

MERCHANT_SCORECARD_SQL = f"""
WITH o AS (
  SELECT o.merchant_id, CAST(date_trunc('month', {local_time_sql('o.created_at')}) AS DATE) AS month, m.name, m.bd_name,
         COALESCE(delivery_time, 1530374400) - created_at > 172800 AS late, delivery_time - created_at AS handover,
         o.id IN (SELECT order_id FROM refunds WHERE refund_status = 3) AS refunded,
         o.id IN (SELECT order_id FROM delivery_messages WHERE status IN (2, 4, 6)) AS problem
  FROM trade_orders o JOIN merchants m ON m.id = o.merchant_id WHERE o.status IN (2, 3, 5, 6, 7, 8, 9)),
c AS (SELECT merchant_id, month, name, bd_name, COUNT(*) AS n, COUNT(*) FILTER (WHERE late) AS late,
             COUNT(*) FILTER (WHERE refunded) AS refunded, COUNT(*) FILTER (WHERE problem) AS problems,
             quantile_disc(handover, 0.5) AS p50 FROM o GROUP BY ALL)
SELECT merchant_id, month, name, bd_name, n, late, {half_up_div_sql('late * 100', 'n', 2)},
       refunded, {half_up_div_sql('refunded * 100', 'n', 2)}, problems, {half_up_div_sql('problems * 100', 'n', 2)}, p50
FROM c
"""

GROUP_BUY_RESULTS_SQL = f"""
WITH {FACT_LINES_SQL.strip()},
k AS (SELECT user_id, MIN(day) AS first_day, MAX(day) AS last_day FROM fact_lines GROUP BY ALL),
s AS (SELECT g.pin_activities_id AS id, f.*, {PROFIT_SQL} AS profit, k.first_day, k.last_day
      FROM fact_lines f JOIN group_orders g USING (order_id) JOIN k ON k.user_id = f.user_id
      WHERE NOT (f.source = 0 AND COALESCE(f.pin_status, 0) <> 2)),
r AS (SELECT id, COUNT(DISTINCT user_id) AS buyers, SUM(sku_total_price) AS cents, COALESCE(SUM(profit), 0) AS gross,
             SUM(platform_discount) AS discounts, COUNT(DISTINCT user_id) FILTER (WHERE day = first_day) AS won,
             COUNT(DISTINCT user_id) FILTER (WHERE day = first_day AND last_day > first_day) AS kept FROM s GROUP BY ALL),
g AS (SELECT pin_activities_id AS id, COUNT(DISTINCT pin_event_id) AS n, COUNT(DISTINCT pin_event_id) FILTER (WHERE pin_event_status = 2) AS ok,
             COUNT(DISTINCT pin_event_id) FILTER (WHERE pin_event_status = 3) AS failed, COUNT(DISTINCT user_id) AS joined
      FROM group_orders GROUP BY ALL)
SELECT g.*, COALESCE(buyers, 0), CAST(COALESCE(cents, 0) AS DECIMAL(30,2)) / 100,
       COALESCE(gross, 0) - CAST(COALESCE(discounts, 0) AS DECIMAL(30,2)) / 100, COALESCE(won, 0), COALESCE(kept, 0)
FROM g LEFT JOIN r USING (id)
"""

BUYER_RETENTION_SQL = f"""
WITH frequency AS ({PURCHASE_FREQUENCY_SQL}),
c AS (SELECT CAST(date_trunc('month', first_order_time) AS DATE) AS cohort, month, COUNT(*) AS n,
             COUNT(*) FILTER (WHERE order_cnt > 0) AS buyers, SUM(order_cnt) AS orders, SUM(profit) AS profit
      FROM frequency GROUP BY ALL)
SELECT cohort, month, n, buyers, {half_up_div_sql('buyers * 100', 'n', 2)}, orders, profit,
       SUM(profit) OVER (PARTITION BY cohort ORDER BY month)
FROM c WHERE cohort + to_months(month) <= DATE '2018-06-01'
"""

CARRIER_SERVICE_LEVELS_SQL = f"""
WITH p AS (
  SELECT delivery_company, CAST(date_trunc('month', package_time) AS DATE) AS month, status, delivery_status,
         CASE WHEN pickup_time IS NOT NULL THEN pickup_duration END AS pickup,
         CASE WHEN delivery_status = 3 THEN delivery_duration END AS delivery
  FROM ({LOGISTICS_UPDATE_SQL}) WHERE delivery_company IS NOT NULL AND package_time IS NOT NULL)
SELECT delivery_company, month, COUNT(*), COUNT(*) FILTER (WHERE delivery_status = 3), COUNT(*) FILTER (WHERE status = 40),
       {half_up_div_sql('COUNT(*) FILTER (WHERE delivery_status = 3) * 100', 'COUNT(*)', 2)},
       quantile_disc(pickup, 0.5), quantile_disc(pickup, 0.9), quantile_disc(delivery, 0.5), quantile_disc(delivery, 0.9)
FROM p GROUP BY delivery_company, month
"""

CATEGORY_SALES_SQL = f"""
WITH RECURSIVE above AS (
  SELECT id AS category_id, id AS ancestor_id FROM categories
  UNION
  SELECT a.category_id, p.id FROM above a JOIN categories c ON c.id = a.ancestor_id
  JOIN categories p ON p.id = c.parent_id AND p.id <> 0
), {FACT_LINES_SQL.strip()},
listed AS (SELECT id AS sku_id, TRY_CAST(trim(unnest(string_split(cate_ids, ','))) AS BIGINT) AS category_id FROM skus),
of_sku AS (SELECT DISTINCT sku_id, ancestor_id AS category_id FROM listed JOIN above USING (category_id))
SELECT COALESCE(s.category_id, 0), CAST(date_trunc('month', f.order_at) AS DATE), c.name, COUNT(*), SUM(f.sku_amount),
       CAST(SUM(f.sku_total_price) AS DECIMAL(30,2)) / 100, COUNT(DISTINCT f.user_id)
FROM fact_lines f LEFT JOIN of_sku s USING (sku_id) LEFT JOIN categories c ON c.id = s.category_id
GROUP BY ALL
"""

MERCHANT_SETTLEMENT_SQL = f"""
WITH l AS (
  SELECT o.merchant_id, CAST(date_trunc('month', {local_time_sql('o.confirm_time')}) AS DATE) AS month, m.name AS merchant,
         s.status BETWEEN 4 AND 7 AS refunded, s.total_price AS sku_total_price, s.settlement_price, m.service_rate,
         k.promotion_id, k.settlement_price AS sku_promo_price
  FROM (SELECT DISTINCT * FROM sub_orders) s JOIN trade_orders o ON o.id = s.order_id
  LEFT JOIN merchants m ON m.id = o.merchant_id LEFT JOIN skus k ON k.id = s.sku_id
  WHERE {local_time_sql('o.confirm_time')} < TIMESTAMP '2018-07-01 00:00:00'),
p AS (SELECT merchant_id, month, merchant, refunded, sku_total_price, {PROFIT_SQL} AS commission FROM l),
a AS (
  SELECT merchant_id, month, merchant, COUNT(*) FILTER (WHERE NOT refunded AND commission IS NOT NULL) AS settled_lines,
         COUNT(*) FILTER (WHERE refunded) AS refunded_lines,
         COUNT(*) FILTER (WHERE NOT refunded AND commission IS NULL) AS unpriced_lines,
         CAST(COALESCE(SUM(sku_total_price) FILTER (WHERE NOT refunded AND commission IS NOT NULL), 0) AS DECIMAL(30,2)) / 100 AS sales,
         COALESCE(SUM(commission) FILTER (WHERE NOT refunded), 0) AS commission
  FROM p GROUP BY merchant_id, month, merchant)
SELECT *, sales - commission FROM a
"""
