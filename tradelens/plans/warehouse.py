"""The order-line fact table and the lookups that feed it.

One fact row is one paid order line, denormalised with its order, merchant,
SKU, user, group-buy, coupon and refund fields. Every KPI and attribution job
reads fact lines, so the plan is built once here and shaped for scale:

* merchants and users join the paid orders, SKUs and categories the lines, so a
  lookup that is too large to broadcast shuffles one side only and never the
  wide fact rows; a heavy account is split by AQE's skew-join handling because
  the user side holds one row per key;
* both sides are then shuffled by ``order_id``, where repeated rows are dropped
  and the two are joined without another exchange;
* group-buy rows, coupon slots and order-wide refunds are pre-aggregated per
  ``order_id`` and join in the same stage; refunds naming one line are
  pre-aggregated per line.

A session that names a fact store (:func:`build_fact_store`) reads the stored
lines instead, so the joins run once per load rather than once per job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.money import cents_to_units
from tradelens.functions.time import epoch_to_local
from tradelens.settings import (
    BUSINESS_TZ,
    COUPON_MERCHANT,
    COUPON_PLATFORM,
    GROUP_TYPE_LOTTERY,
    ORDER_TYPE_GROUP_BUY,
    ORDER_TYPE_SPECIAL,
    PAID_STATUSES,
    SOURCE_GROUP_BUY,
    SOURCE_LOTTERY,
    SOURCE_SPECIAL,
)
from tradelens.sources.storage import VersionedTable
from tradelens.sources.tables import ShopTables

# Columns of the stored fact table, in order.
FACT_COLUMNS = [
    "sub_order_id", "order_id", "order_at", "pay_id", "merchant_id", "merchant",
    "sku_id", "sku", "sku_amount", "sku_unit_price", "sku_total_price",
    "platform_discount", "merchant_discount", "settlement_price", "source",
    "order_delivery_price", "consignee", "consignee_phone", "province", "city",
    "address", "user_id", "username", "mobile", "register_at", "channel",
    "invite_user_id", "last_login_ip", "categories", "guid", "device_type",
    "tsmcid", "order_channel", "platform_coupon_id", "platform_coupon",
    "merchant_coupon_id", "merchant_coupon", "pin_status", "pin_event_id",
    "refund_at",
]


# ---------------------------------------------------------------- orders


def paid_orders(orders: DataFrame, statuses=PAID_STATUSES) -> DataFrame:
    """Orders in a paid status; the status test pushes down to the scan."""
    return orders.where(F.col("status").isin(*statuses))


def paid_order_list(t: ShopTables, tz: str = BUSINESS_TZ) -> DataFrame:
    """Paid orders with their payment, buyer and business-time creation."""
    return paid_orders(t.trade_orders).select(
        F.col("id").alias("order_id"),
        "pay_id",
        "user_id",
        epoch_to_local("created_at", tz).alias("created_at"),
    )


def order_source(group_type="group_type", order_type="order_type", source_type="source_type") -> Column:
    """Sales source code; first match wins.

    -1 lottery (the order's group row has type 2), 0 group buy (order type 3),
    100 special (order type 6), otherwise the order's own ``source_type``.
    """
    g, o, s = (F.col(c) if isinstance(c, str) else c for c in (group_type, order_type, source_type))
    return (
        F.when(g == GROUP_TYPE_LOTTERY, F.lit(SOURCE_LOTTERY))
        .when(o == ORDER_TYPE_GROUP_BUY, F.lit(SOURCE_GROUP_BUY))
        .when(o == ORDER_TYPE_SPECIAL, F.lit(SOURCE_SPECIAL))
        .otherwise(s)
        .cast("bigint")
    )


# ---------------------------------------------------------------- lookups


def category_paths(skus: DataFrame, categories: DataFrame) -> DataFrame:
    """Per SKU, its comma-separated category ids as a readable ``a | b`` path.

    Tokens are trimmed; empty, non-digit and unknown ids are skipped; order and
    repeats are kept. ``path`` is NULL when nothing remains.
    """
    tokens = skus.select(
        F.col("id").alias("sku_id"),
        F.posexplode(F.split(F.col("cate_ids"), ",")).alias("pos", "token"),
    ).select("sku_id", "pos", F.trim("token").alias("token"))
    ids = tokens.where(F.col("token").rlike("^[0-9]+$")).select(
        "sku_id", "pos", F.col("token").try_cast("bigint").alias("category_id")
    )
    names = categories.select(F.col("id").alias("category_id"), F.col("name"))
    named = ids.join(names, "category_id").groupBy("sku_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "name"))).alias("parts")
    )
    return (
        skus.select(F.col("id").alias("sku_id"))
        .join(named, "sku_id", "left")
        .select(
            "sku_id",
            F.when(F.size("parts") > 0, F.array_join(F.transform("parts", lambda p: p["name"]), " | ")).alias("path"),
            F.when(F.col("parts").isNull(), 0).otherwise(F.size("parts")).cast("int").alias("n_categories"),
        )
    )


def order_coupon_slots(order_coupons: DataFrame, coupons: DataFrame) -> DataFrame:
    """Per order, its platform and merchant coupon: highest known coupon id of each type and its title.

    Rows naming an unknown coupon count for nothing, but their order still gets
    a row with 0 and NULL in both slots. Repeated rows do not matter.
    """
    known = coupons.select(F.col("id").alias("coupon_id"), F.col("type").alias("coupon_type"), "title")
    rows = order_coupons.select("order_id", "coupon_id").join(known, "coupon_id", "left")

    def slot(kind: int) -> tuple[Column, Column]:
        key = F.when(F.col("coupon_type") == kind, F.col("coupon_id"))
        return F.coalesce(F.max(key), F.lit(0)).cast("bigint"), F.max_by(F.col("title"), key)

    pid, ptitle = slot(COUPON_PLATFORM)
    mid, mtitle = slot(COUPON_MERCHANT)
    return rows.groupBy("order_id").agg(
        pid.alias("platform_coupon_id"),
        ptitle.alias("platform_coupon"),
        mid.alias("merchant_coupon_id"),
        mtitle.alias("merchant_coupon"),
    )


def refund_times(refunds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest refunded time per line and per whole order, with counts.

    A refund names one line, or the whole order when its line id is NULL or 0.
    Only refunds with a refunded time count. Returns ``(by_line, by_order)``.
    """
    done = refunds.where(F.col("refunded_time").isNotNull())
    whole = F.coalesce(F.col("sub_order_id"), F.lit(0)) == 0
    by_line = done.where(~whole).groupBy(F.col("sub_order_id")).agg(
        F.max("refunded_time").alias("line_refund_time"), F.count("*").alias("line_refunds")
    )
    by_order = done.where(whole).groupBy("order_id").agg(
        F.max("refunded_time").alias("order_refund_time"), F.count("*").alias("order_refunds")
    )
    return by_line, by_order


# ---------------------------------------------------------------- facts


def fact_lines(
    t: ShopTables,
    *,
    tz: str = BUSINESS_TZ,
    statuses=PAID_STATUSES,
    groups: bool = True,
    coupons: bool = False,
    categories: bool = False,
    refunds: bool = False,
    orders: DataFrame | None = None,
    lines: DataFrame | None = None,
    dedupe: bool = True,
    order_ids: tuple[int, int] | None = None,
) -> DataFrame:
    """Paid order lines with their order, merchant, SKU and user fields.

    One row per distinct line of a paid order whose merchant, SKU and user
    exist. Besides the stored fact columns it carries what the reports need:
    ``order_ts`` (epoch), ``day`` (business date), ``line_status``,
    ``order_status``, ``discount_price``, ``service_rate``, ``promotion_id``,
    ``sku_promo_price``, ``open_id``, ``delivery_time``, ``updated_at`` and
    ``group_type``. The optional parts add their joins only when asked for.
    ``dedupe=False`` leaves repeated lines in (a stream drops them with its
    own watermark instead). ``order_ids=(lo, hi)`` limits every order-keyed
    table to that id range, so a load of new orders reads only the row groups
    holding them (order ids rise with time). When ``t`` names a fact store and no ``lines`` are
    given, the stored lines are returned (limited to ``orders`` when given)
    and no join runs.
    """
    if t.facts_path and lines is None:
        stored = VersionedTable(t.spark, t.facts_path).read().withColumn("day", F.col("day").cast("date"))
        if orders is not None:
            stored = stored.join(paid_orders(orders, statuses).select(F.col("id").alias("order_id")), "order_id",
                                 "left_semi")
        return stored
    orders = t.trade_orders if orders is None else orders
    lines = t.sub_orders if lines is None else lines
    group_rows, coupon_rows = t.group_orders, t.order_coupons
    if order_ids is not None:
        lo, hi = order_ids
        orders = orders.where(F.col("id").between(lo, hi))
        lines = lines.where(F.col("order_id").between(lo, hi))
        group_rows = group_rows.where(F.col("order_id").between(lo, hi))
        coupon_rows = coupon_rows.where(F.col("order_id").between(lo, hi))
    o = paid_orders(orders, statuses).select(
        F.col("id").alias("order_id"),
        F.col("created_at").alias("order_ts"),
        "pay_id", "user_id", "merchant_id", "order_type", "source_type",
        F.col("status").alias("order_status"),
        F.col("delivery_price").alias("order_delivery_price"),
        "consignee", "consignee_phone",
        F.col("delivery_province").alias("province"),
        F.col("delivery_city").alias("city"),
        F.col("delivery_detail_address").alias("address"),
        "guid", "device_type", "tsmcid",
        F.col("channel").alias("order_channel"),
        "delivery_time", "updated_at",
    )
    li = lines.select(
        F.col("id").alias("sub_order_id"), "order_id", "sku_id",
        F.col("sku_name").alias("sku"),
        F.col("amount").alias("sku_amount"),
        F.col("unit_price").alias("sku_unit_price"),
        F.col("total_price").alias("sku_total_price"),
        "discount_price", "platform_discount", "merchant_discount", "settlement_price",
        F.col("status").alias("line_status"),
        F.col("created_at").alias("line_created_at"),
    )
    if refunds:
        by_line, by_order = refund_times(t.refunds)
        li = li.join(by_line.withColumnRenamed("sub_order_id", "refund_line_id"),
                      F.col("sub_order_id") == F.col("refund_line_id"), "left").drop("refund_line_id", "line_refunds")
    m = t.merchants.select(
        F.col("id").alias("merchant_id"), F.col("name").alias("merchant"), "service_rate",
        "contacter", "contacter_phone",
    )
    u = t.shop_users.select(
        F.col("id").alias("user_id"), "username", "mobile",
        F.col("created_at").alias("register_ts"),
        F.col("register_channel").alias("channel"),
        "invite_user_id", "last_login_ip", "open_id",
    )
    s = t.skus.select(
        F.col("id").alias("sku_id"), "promotion_id",
        F.col("settlement_price").alias("sku_promo_price"),
        F.col("sku_name").alias("catalog_sku_name"),
    )
    o = o.join(m, "merchant_id").join(u, "user_id")
    li = li.join(s, "sku_id")
    if categories:
        li = li.join(category_paths(t.skus, t.categories).select("sku_id", F.col("path").alias("categories")),
                     "sku_id", "left")
    if dedupe:
        li = li.repartition("order_id").dropDuplicates(["order_id", "sub_order_id"])
        o = o.repartition("order_id").dropDuplicates(["order_id"])
    f = li.join(o, "order_id")
    if groups:
        g = group_rows.select(
            "order_id",
            F.col("type").alias("group_type"),
            F.col("pin_event_status").alias("pin_status"),
            "pin_event_id",
        )
        f = f.join(g, "order_id", "left")
    else:
        f = f.select("*", *(F.lit(None).cast("bigint").alias(c) for c in ("group_type", "pin_status", "pin_event_id")))
    if coupons:
        f = f.join(order_coupon_slots(coupon_rows, t.coupons), "order_id", "left").select(
            *(c for c in f.columns),
            F.coalesce("platform_coupon_id", F.lit(0)).cast("bigint").alias("platform_coupon_id"),
            "platform_coupon",
            F.coalesce("merchant_coupon_id", F.lit(0)).cast("bigint").alias("merchant_coupon_id"),
            "merchant_coupon",
        )
    if refunds:
        f = f.join(by_order.drop("order_refunds"), "order_id", "left").withColumn(
            "refund_at", epoch_to_local(F.greatest("line_refund_time", "order_refund_time"), tz)
        ).drop("line_refund_time", "order_refund_time")
    return f.select(
        "*",
        epoch_to_local("order_ts", tz).alias("order_at"),
        F.to_date(epoch_to_local("order_ts", tz)).alias("day"),
        epoch_to_local("register_ts", tz).alias("register_at"),
        order_source().alias("source"),
    )


def build_fact_store(spark: SparkSession, root: str, path: str, tz: str = BUSINESS_TZ) -> DataFrame:
    """Store every fact line with all its columns at ``path`` (a new version, partitioned by day).

    Jobs of a session with ``spark.tradelens.factsPath`` set to ``path`` read
    these lines instead of joining the extracts again, so the ten-table join
    runs once per load rather than once per job.
    """
    t = ShopTables(spark, root)
    t.facts_path = None
    facts = fact_lines(t, tz=tz, groups=True, coupons=True, categories=True, refunds=True)
    table = VersionedTable(spark, path, partition_by=["day"])
    current = table.current_version()
    table.write(facts, 0 if current is None else current + 1)
    return table.read()


def order_facts(t: ShopTables, tz: str = BUSINESS_TZ, lines: DataFrame | None = None,
                order_ids: tuple[int, int] | None = None, orders: DataFrame | None = None) -> DataFrame:
    """The wide fact table: one row per paid order line, stored columns only.

    ``lines`` and ``orders`` replace the order-line and order extracts (a new batch of
    lines, say); ``order_ids`` limits the build to an order-id range.
    """
    f = fact_lines(t, tz=tz, groups=True, coupons=True, categories=True, refunds=True, lines=lines,
                   order_ids=order_ids, orders=orders)
    return f.select(*FACT_COLUMNS)


# ---------------------------------------------------------------- profit


def profit_rule(promotion_id="promotion_id", sku_promo_price="sku_promo_price") -> Column:
    """True when a line's profit comes from its settlement price.

    That is when the SKU has a promotion row with a non-zero settlement price;
    otherwise the merchant's commission rate applies.
    """
    return F.col(promotion_id).isNotNull() & (F.coalesce(F.col(sku_promo_price), F.lit(0)) != 0)


def line_profit(total="sku_total_price", settlement="settlement_price", rate="service_rate") -> Column:
    """Gross profit of one line in units, rounded half-up to 2 places per line.

    Settlement rule: line total minus the line's settlement price. Rate rule:
    line total times the merchant's commission rate (NULL rate gives NULL).
    """
    by_settlement = F.col(total) - F.col(settlement)
    by_rate = F.col(total).cast("decimal(20,0)") * F.col(rate)
    return cents_to_units(F.when(profit_rule(), by_settlement).otherwise(by_rate))


# ---------------------------------------------------------------- jobs


def paid_orders_report(spark: SparkSession, root: str) -> DataFrame:
    """Orders in a paid status, with business-time creation."""
    return paid_order_list(ShopTables(spark, root))


def order_facts_load(spark: SparkSession, root: str) -> DataFrame:
    """The full order-line fact table built from the extracts under ``root``."""
    return order_facts(ShopTables(spark, root))


def line_profit_report(spark: SparkSession, root: str) -> DataFrame:
    """Gross profit of every fact line and the rule that produced it."""
    f = fact_lines(ShopTables(spark, root), groups=False)
    return f.select(
        "sub_order_id",
        F.when(profit_rule(), F.lit("settlement")).otherwise(F.lit("rate")).alias("rule"),
        line_profit().alias("profit"),
    )


def category_path_report(spark: SparkSession, root: str) -> DataFrame:
    """Readable category path of every SKU."""
    t = ShopTables(spark, root)
    return category_paths(t.skus, t.categories)


def order_coupon_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Platform and merchant coupon of every order that applied one."""
    t = ShopTables(spark, root)
    return order_coupon_slots(t.order_coupons, t.coupons)


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements over the raw extracts (registered as views under their
# table names) that state what the jobs above return. Tests run both and
# compare the row sets.

LOCAL_EPOCH_SQL = "TIMESTAMP '1970-01-01 08:00:00'"


def local_time_sql(epoch: str) -> str:
    """SQL text turning an epoch-seconds expression into business wall-clock time."""
    return f"({LOCAL_EPOCH_SQL} + to_seconds({epoch}))"


def half_up_div_sql(num: str, den: str, scale: int) -> str:
    """SQL text dividing two integer expressions, rounded half away from zero to ``scale`` places.

    Integer arithmetic keeps ties exact; NULL when the denominator is 0.
    """
    f = 10 ** scale
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE CAST(sign({num}) * sign({den}) * "
        f"((abs(CAST({num} AS HUGEINT)) * {2 * f} + abs(CAST({den} AS HUGEINT))) // (2 * abs(CAST({den} AS HUGEINT)))) "
        f"AS DECIMAL(38,0)) / {f} END)"
    )


PROFIT_SQL = (
    "CAST(ROUND(CASE WHEN promotion_id IS NOT NULL AND COALESCE(sku_promo_price, 0) <> 0 "
    "THEN CAST(sku_total_price - settlement_price AS DECIMAL(30,4)) "
    "ELSE CAST(sku_total_price AS DECIMAL(20,0)) * service_rate END * 0.01, 2) AS DECIMAL(18,2))"
)

FACT_LINES_SQL = f"""
fact_lines AS (
  SELECT s.id AS sub_order_id, s.order_id, o.created_at AS order_ts,
         {local_time_sql('o.created_at')} AS order_at,
         CAST({local_time_sql('o.created_at')} AS DATE) AS day,
         o.pay_id, o.merchant_id, m.name AS merchant, m.service_rate,
         s.sku_id, s.sku_name AS sku, s.amount AS sku_amount, s.unit_price AS sku_unit_price,
         s.total_price AS sku_total_price, s.discount_price, s.platform_discount,
         s.merchant_discount, s.settlement_price, s.status AS line_status,
         k.promotion_id, k.settlement_price AS sku_promo_price,
         CASE WHEN g.type = 2 THEN -1 WHEN o.order_type = 3 THEN 0 WHEN o.order_type = 6 THEN 100
              ELSE o.source_type END AS source,
         o.delivery_price AS order_delivery_price, o.consignee, o.consignee_phone,
         o.delivery_province AS province, o.delivery_city AS city,
         o.delivery_detail_address AS address, o.user_id, u.username, u.mobile,
         {local_time_sql('u.created_at')} AS register_at, u.register_channel AS channel,
         u.invite_user_id, u.last_login_ip, u.open_id, o.guid, o.device_type, o.tsmcid,
         o.channel AS order_channel, g.type AS group_type, g.pin_event_status AS pin_status,
         g.pin_event_id, o.status AS order_status, o.order_type, o.delivery_time
  FROM (SELECT DISTINCT * FROM sub_orders) s
  JOIN trade_orders o ON o.id = s.order_id
  JOIN merchants m ON m.id = o.merchant_id
  JOIN skus k ON k.id = s.sku_id
  JOIN shop_users u ON u.id = o.user_id
  LEFT JOIN group_orders g ON g.order_id = s.order_id
  WHERE o.status IN (2, 3, 5, 6, 7, 8, 9)
)"""

COUPON_SLOTS_SQL = """
coupon_slots AS (
  SELECT x.order_id, COALESCE(x.pid, 0) AS platform_coupon_id, pc.title AS platform_coupon,
         COALESCE(x.mid, 0) AS merchant_coupon_id, mc.title AS merchant_coupon
  FROM (SELECT oc.order_id,
               MAX(CASE WHEN c.type = 1 THEN c.id END) AS pid,
               MAX(CASE WHEN c.type = 2 THEN c.id END) AS mid
        FROM order_coupons oc LEFT JOIN coupons c ON c.id = oc.coupon_id
        GROUP BY oc.order_id) x
  LEFT JOIN coupons pc ON pc.id = x.pid
  LEFT JOIN coupons mc ON mc.id = x.mid
)"""

CATEGORY_PATHS_SQL = """
category_paths AS (
  SELECT k.id AS sku_id, p.path, COALESCE(p.n, 0) AS n_categories
  FROM skus k
  LEFT JOIN (
    SELECT t.sku_id, string_agg(c.name, ' | ' ORDER BY t.pos) AS path, COUNT(*) AS n
    FROM (SELECT id AS sku_id, trim(unnest(string_split(cate_ids, ','))) AS tok,
                 unnest(range(1, len(string_split(cate_ids, ',')) + 1)) AS pos
          FROM skus WHERE cate_ids IS NOT NULL) t
    JOIN categories c ON regexp_full_match(t.tok, '[0-9]+') AND c.id = TRY_CAST(t.tok AS BIGINT)
    GROUP BY t.sku_id
  ) p ON p.sku_id = k.id
)"""

REFUND_TIMES_SQL = """
line_refunds AS (
  SELECT sub_order_id, MAX(refunded_time) AS t, COUNT(*) AS n FROM refunds
  WHERE refunded_time IS NOT NULL AND COALESCE(sub_order_id, 0) <> 0 GROUP BY sub_order_id
),
order_refunds AS (
  SELECT order_id, MAX(refunded_time) AS t, COUNT(*) AS n FROM refunds
  WHERE refunded_time IS NOT NULL AND COALESCE(sub_order_id, 0) = 0 GROUP BY order_id
)"""

PAID_ORDERS_SQL = f"""
SELECT id AS order_id, pay_id, user_id, {local_time_sql('created_at')} AS created_at
FROM trade_orders WHERE status IN (2, 3, 5, 6, 7, 8, 9)
"""

ORDER_FACTS_SQL = f"""
WITH {FACT_LINES_SQL.strip()}, {COUPON_SLOTS_SQL.strip()}, {CATEGORY_PATHS_SQL.strip()}, {REFUND_TIMES_SQL.strip()}
SELECT f.sub_order_id, f.order_id, f.order_at, f.pay_id, f.merchant_id, f.merchant, f.sku_id, f.sku,
       f.sku_amount, f.sku_unit_price, f.sku_total_price, f.platform_discount, f.merchant_discount,
       f.settlement_price, f.source, f.order_delivery_price, f.consignee, f.consignee_phone,
       f.province, f.city, f.address, f.user_id, f.username, f.mobile, f.register_at, f.channel,
       f.invite_user_id, f.last_login_ip, cp.path AS categories, f.guid, f.device_type, f.tsmcid,
       f.order_channel, COALESCE(cs.platform_coupon_id, 0) AS platform_coupon_id, cs.platform_coupon,
       COALESCE(cs.merchant_coupon_id, 0) AS merchant_coupon_id, cs.merchant_coupon,
       f.pin_status, f.pin_event_id,
       {local_time_sql('greatest(lr.t, orr.t)')} AS refund_at
FROM fact_lines f
LEFT JOIN coupon_slots cs ON cs.order_id = f.order_id
LEFT JOIN category_paths cp ON cp.sku_id = f.sku_id
LEFT JOIN line_refunds lr ON lr.sub_order_id = f.sub_order_id
LEFT JOIN order_refunds orr ON orr.order_id = f.order_id
"""

LINE_PROFIT_SQL = f"""
WITH {FACT_LINES_SQL.strip()}
SELECT sub_order_id,
       CASE WHEN promotion_id IS NOT NULL AND COALESCE(sku_promo_price, 0) <> 0 THEN 'settlement' ELSE 'rate' END AS rule,
       {PROFIT_SQL} AS profit
FROM fact_lines
"""

CATEGORY_PATH_SQL = f"WITH {CATEGORY_PATHS_SQL.strip()} SELECT sku_id, path, CAST(n_categories AS INTEGER) AS n_categories FROM category_paths"

ORDER_COUPON_RESOLUTION_SQL = f"WITH {COUPON_SLOTS_SQL.strip()} SELECT * FROM coupon_slots"
