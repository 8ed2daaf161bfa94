"""Warehouse maintenance: narrow and confirmed-order facts, patches of stored rows,
schema conforming, progress cursors and the incremental fact-table load.

Patches (group status, refunds, coupons, merchants, user channels) are keyed
left joins of the stored rows with a per-key patch frame; they never insert.
The fact-table load appends new lines into order-date partitions and appends
patches to a patch log applied on read, so nothing stored is ever rewritten
and a failed run is simply run again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradelens.functions.time import epoch_to_local, local_to_epoch
from tradelens.operators.incremental import (
    conform,
    high_water_mark,
    high_water_marks_of,
    incremental_by_id,
    lookback_cursor,
)
from tradelens.operators.merge import update_columns
from tradelens.plans.warehouse import (
    FACT_COLUMNS,
    local_time_sql,
    order_coupon_slots,
    order_facts,
    paid_orders,
    refund_times,
)
from tradelens.settings import BUSINESS_TZ, GROUP_OPEN, ORDER_TYPE_GROUP_BUY, SOURCE_GROUP_BUY
from tradelens.sources.storage import stored as write_and_read
from tradelens.sources.tables import ShopTables

BASIC_FACT_COLUMNS = [
    "sub_order_id", "order_id", "order_at", "pay_id", "merchant_id", "merchant", "sku_id", "sku", "sku_amount",
    "sku_total", "sku_discount", "order_delivery_price", "consignee", "consignee_phone", "province", "city",
    "address", "coupon_id", "coupon", "user_id", "username", "mobile", "register_at", "channel", "invite_user_id",
    "last_login_ip",
]

# Target columns of the order-replica table, with the defaults its NULL cells take.
ORDER_REPLICA_COLUMNS = [
    ("id", "bigint", None),
    ("user_id", "bigint", 0),
    ("consignee_phone", "string", ""),
    ("device_type", "bigint", 0),
    ("tsmcid", "string", ""),
    ("coupon_code", "string", ""),
]


# ---------------------------------------------------------------- facts


def order_facts_basic_of(t: ShopTables, tz: str = BUSINESS_TZ, orders: DataFrame | None = None) -> DataFrame:
    """The narrow fact: one row per paid line and coupon applied to its order (coupon 0 when none).

    ``orders`` replaces the order extract (the orders of one load, say).
    """
    o = paid_orders(t.trade_orders if orders is None else orders).select(
        F.col("id").alias("order_id"), epoch_to_local("created_at", tz).alias("order_at"), "pay_id", "merchant_id",
        "user_id", F.col("delivery_price").alias("order_delivery_price"), "consignee", "consignee_phone",
        F.col("delivery_province").alias("province"), F.col("delivery_city").alias("city"),
        F.col("delivery_detail_address").alias("address"))
    li = t.sub_orders.dropDuplicates(["id"]).select(
        F.col("id").alias("sub_order_id"), "order_id", "sku_id", F.col("sku_name").alias("sku"),
        F.col("amount").alias("sku_amount"), F.col("total_price").alias("sku_total"),
        F.col("discount_price").alias("sku_discount"))
    m = t.merchants.select(F.col("id").alias("merchant_id"), F.col("name").alias("merchant"))
    u = t.shop_users.select(F.col("id").alias("user_id"), "username", "mobile",
                            epoch_to_local("created_at", tz).alias("register_at"),
                            F.col("register_channel").alias("channel"), "invite_user_id", "last_login_ip")
    applied = t.order_coupons.select("order_id", "coupon_id").distinct().join(
        t.coupons.select(F.col("id").alias("coupon_id"), F.col("title").alias("coupon")), "coupon_id", "left")
    f = li.join(o, "order_id").join(m, "merchant_id").join(u, "user_id").join(applied, "order_id", "left")
    return f.select(*(F.coalesce("coupon_id", F.lit(0)).cast("bigint").alias(c) if c == "coupon_id" else F.col(c)
                      for c in BASIC_FACT_COLUMNS))


def confirmed_orders_of(t: ShopTables, tz: str = BUSINESS_TZ) -> DataFrame:
    """Lines of orders with a receipt confirmation (any status), with the SKU's promotion settlement price."""
    o = t.trade_orders.where(F.col("confirm_time").isNotNull()).select(
        F.col("id").alias("order_id"), "order_type", epoch_to_local("created_at", tz).alias("created_at"),
        epoch_to_local("confirm_time", tz).alias("confirmed_at"), "merchant_id",
        F.when(F.col("order_type") == ORDER_TYPE_GROUP_BUY, F.lit(0)).otherwise(F.col("source_type"))
        .cast("bigint").alias("source"))
    li = t.sub_orders.dropDuplicates(["id"]).select(
        F.col("id").alias("sub_order_id"), "order_id", "sku_id", F.col("sku_name").alias("sku"), "unit_price",
        "amount", "platform_discount", "merchant_discount")
    s = t.skus.select(F.col("id").alias("sku_id"), "settlement_price")
    return li.join(o, "order_id").join(s, "sku_id", "left").select(
        "sub_order_id", "order_id", "order_type", "created_at", "confirmed_at", "merchant_id", "sku_id", "sku",
        "unit_price", "amount", "platform_discount", "merchant_discount", "settlement_price", "source")


# ---------------------------------------------------------------- patches


def refund_patch_of(lines: DataFrame, refunds: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Per distinct line: the latest refunded time applying to it (its own refunds and
    order-wide ones) and how many refund rows apply."""
    by_line, by_order = refund_times(refunds)
    li = lines.dropDuplicates(["id"]).select(F.col("id").alias("sub_order_id"), "order_id")
    joined = li.join(by_line, "sub_order_id", "left").join(by_order, "order_id", "left")
    return joined.select(
        "sub_order_id", "order_id",
        epoch_to_local(F.greatest("line_refund_time", "order_refund_time"), tz).alias("refund_at"),
        (F.coalesce("line_refunds", F.lit(0)) + F.coalesce("order_refunds", F.lit(0))).cast("bigint").alias("n_refunds"),
    )


def refresh_group_status(facts: DataFrame, group_orders: DataFrame) -> DataFrame:
    """Stored group-buy lines (source 0) whose status is open or unknown take their group's
    current status and event id (NULLs included); ``updated`` marks them."""
    groups = group_orders.select("order_id", F.col("pin_event_status").alias("pin_status"), "pin_event_id")
    stale = (F.col("source") == SOURCE_GROUP_BUY) & (F.col("pin_status").isNull() | (F.col("pin_status") == GROUP_OPEN))
    return update_columns(facts, groups, ["order_id"], ["pin_status", "pin_event_id"], guard=stale, flag="updated")


def backfill_coupons(stored: DataFrame, lines: DataFrame, order_coupons: DataFrame, coupons: DataFrame) -> DataFrame:
    """Stored orders with no platform coupon but a discounted line, with all four coupon columns
    recomputed from the current coupon rows (0 and NULL when still none)."""
    discounted = lines.where(F.col("discount_price") > 0).select("order_id").distinct()
    candidates = stored.where(F.col("platform_coupon_id") == 0).select("order_id").join(discounted, "order_id", "left_semi")
    slots = order_coupon_slots(order_coupons.join(candidates, "order_id", "left_semi"), coupons)
    return candidates.join(slots, "order_id", "left").select(
        "order_id",
        F.coalesce("platform_coupon_id", F.lit(0)).cast("bigint").alias("platform_coupon_id"), "platform_coupon",
        F.coalesce("merchant_coupon_id", F.lit(0)).cast("bigint").alias("merchant_coupon_id"), "merchant_coupon")


def refresh_merchants(replica: DataFrame, merchants: DataFrame) -> DataFrame:
    """Replica rows matched by id take the source's name, rate and account manager (NULLs included);
    ``refreshed`` marks them. Source rows missing from the replica are not inserted."""
    src = merchants.select("id", "name", "service_rate", "bd_name")
    return update_columns(replica, src, ["id"], ["name", "service_rate", "bd_name"], flag="refreshed")


def backfill_user_channel(replica: DataFrame, logins: DataFrame) -> DataFrame:
    """Replica users without a channel take channel and inviter from their login record; ``filled`` marks them."""
    src = logins.select("id", F.col("register_channel").alias("channel"), F.col("invite_user_id").alias("inviter"))
    return update_columns(replica, src, ["id"], ["channel", "inviter"], guard=F.col("channel").isNull(), flag="filled")


# ---------------------------------------------------------------- replication


def replicate(source: DataFrame, copy: DataFrame, key: str = "id") -> DataFrame:
    """Source rows to append to ``copy``: those whose key exceeds the copy's highest (all when empty).
    Stored rows are never refreshed; exact repeated source rows are copied as they are."""
    return incremental_by_id(source, copy, key, floor=None)


def replication_report(tables: list[tuple[str, DataFrame, DataFrame]], key: str = "id") -> DataFrame:
    """Per ``(name, source, copy)``: copy rows before, rows appended and rows after."""
    out = None
    for name, source, copy in tables:
        added = replicate(source, copy, key)
        both = copy.select(F.lit(True).alias("_stored")).unionByName(added.select(F.lit(False).alias("_stored")))
        part = both.agg(F.count_if("_stored").alias("rows_before"), F.count_if(~F.col("_stored")).alias("rows_added")) \
            .select(F.lit(name).alias("table_name"), "rows_before", "rows_added",
                    (F.col("rows_before") + F.col("rows_added")).alias("rows_after"))
        out = part if out is None else out.unionByName(part)
    return out


def append_replicas(tables: list[tuple[DataFrame, str]], key: str = "id") -> None:
    """Append each source's new rows to the copy stored at its path.

    The first run creates the copy with all rows; a rerun appends nothing.
    """
    for source, path in tables:
        copy = read_table_or_none(source.sparkSession, path, source.schema)
        added = source if copy is None else replicate(source, copy, key)
        added.write.mode("append").parquet(path)


# ---------------------------------------------------------------- incremental fact load


PATCHED_COLUMNS = ["pin_status", "pin_event_id", "refund_at"]


def read_order_facts(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The stored fact table at ``path``: its lines with their newest patch applied.

    Lines live in ``<path>/lines``, patches of group status and refund time in
    ``<path>/patches`` (one row per changed line and run). Both are append-only. Lines are
    partitioned and patches sorted by order date, so a filter on ``order_date`` skips most
    of both. The newest patch of a line replaces all patched columns, NULLs included.
    ``None`` before the first load.
    """
    lines = read_table_or_none(spark, f"{path}/lines", schema)
    if lines is None:
        return None
    patch_schema = "sub_order_id bigint, pin_status bigint, pin_event_id bigint, refund_at timestamp_ntz, run bigint, order_date date"
    patches = read_table_or_none(spark, f"{path}/patches", patch_schema)
    if patches is None:
        return lines
    newest = patches.groupBy("order_date", "sub_order_id").agg(
        F.max(F.struct("run", *PATCHED_COLUMNS)).alias("_p"))
    return lines.join(newest, ["order_date", "sub_order_id"], "left").select(
        *(F.when(F.col("_p").isNotNull(), F.col(f"_p.{c}")).otherwise(F.col(c)).alias(c) if c in PATCHED_COLUMNS
          else F.col(c) for c in lines.columns))


def dated_order_facts(t: ShopTables, tz: str = BUSINESS_TZ, order_ids: tuple[int, int] | None = None,
                      orders: DataFrame | None = None, lines: DataFrame | None = None) -> DataFrame:
    """The wide fact lines with the date that the stored table is partitioned by (parameters as in ``order_facts``)."""
    return order_facts(t, tz, lines=lines, order_ids=order_ids, orders=orders).select(*FACT_COLUMNS, F.to_date("order_at").alias("order_date"))


def stored_fact_schema(t: ShopTables) -> StructType:
    """The columns of the stored fact table."""
    return dated_order_facts(t).schema


def add_fact_lines(lines: DataFrame, path: str) -> None:
    """Append fact lines with their ``order_date`` to the stored fact table."""
    lines.hint("rebalance", "order_date").write.mode("append").partitionBy("order_date").parquet(f"{path}/lines")


def load_order_facts(spark: SparkSession, root: str, path: str, tz: str = BUSINESS_TZ,
                     before_adding: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Bring the stored fact table at ``path`` up to date; returns it (see :func:`read_order_facts`).

    First run: every fact line. Later runs:

    * new lines are read from one day before the newest stored order (to catch
      late payments), minus line ids already stored, and appended into their
      order-date partitions;
    * stored group-buy lines whose group was open or unknown take the current
      group status, and refunds newer than the newest stored refund time set
      ``refund_at`` (keeping the later time); only those candidate lines are
      compared, and each line whose values change gets one patch row.

    Nothing stored is rewritten or deleted. Every step compares with what is
    stored, so a run that stops part-way is simply run again and a rerun adds
    nothing. ``before_adding`` gets the new lines of a later run before they are
    stored, to bring tables derived from the lines up to date: if the run stops in
    between, the next one passes them again.
    """
    t = ShopTables(spark, root)
    all_facts = dated_order_facts(t, tz)
    schema = all_facts.schema
    stored = read_order_facts(spark, path, schema)
    if stored is None:
        add_fact_lines(all_facts, path)
        return read_order_facts(spark, path, schema).drop("order_date")
    cursor = lookback_cursor(stored)
    # Stored lines are patched before new ones are appended. New lines carry their current refund
    # times, so a run that stopped after appending them would hide refunds of older stored lines.
    since = high_water_mark(stored.select(local_to_epoch("refund_at", tz).alias("t")), "t", 0)
    newest = high_water_mark(t.trade_orders, "id", None)
    if newest is not None and newest > cursor:
        recent = dated_order_facts(t, tz, (cursor + 1, newest))
        fresh = recent.join(stored.select("order_date", "sub_order_id"), ["order_date", "sub_order_id"], "left_anti")
    else:
        fresh = all_facts.limit(0)
    # Candidates: stored group-buy lines whose group was open or unknown, and lines named by
    # refunds newer than the newest stored refund time. Only these are patched and compared.
    stale = stored.where((F.col("source") == SOURCE_GROUP_BUY)
                         & (F.col("pin_status").isNull() | (F.col("pin_status") == GROUP_OPEN)))
    by_line, by_order = refund_times(t.refunds.where(F.col("refunded_time") > F.lit(since)))
    keys = stored.select("sub_order_id", "order_id")
    refunded = keys.join(by_line.select("sub_order_id", F.col("line_refund_time").alias("t")), "sub_order_id") \
        .select("sub_order_id", "t").unionByName(
            keys.join(by_order.select("order_id", F.col("order_refund_time").alias("t")), "order_id")
            .select("sub_order_id", "t"))
    patch = refunded.groupBy("sub_order_id").agg(epoch_to_local(F.max("t"), tz).alias("_r"))
    candidates = stored.join(stale.select("sub_order_id").unionByName(patch.select("sub_order_id")).distinct(),
                             "sub_order_id", "left_semi")
    refreshed = refresh_group_status(candidates, t.group_orders).drop("updated")
    after = refreshed.join(patch, "sub_order_id", "left").select(
        "order_date", "sub_order_id", "pin_status", "pin_event_id", F.greatest("_r", "refund_at").alias("refund_at"))
    before = candidates.select("sub_order_id", *(F.col(c).alias(f"_old_{c}") for c in PATCHED_COLUMNS))
    changed = F.lit(False)
    for c in PATCHED_COLUMNS:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    logged = read_table_or_none(spark, f"{path}/patches", "run bigint")
    run = (0 if logged is None else high_water_mark(logged, "run", 0)) + 1
    after.join(before, "sub_order_id").where(changed).select(
        "order_date", "sub_order_id", *PATCHED_COLUMNS, F.lit(run).cast("bigint").alias("run")) \
        .orderBy("order_date").write.mode("append").parquet(f"{path}/patches")
    if before_adding is not None:
        fresh = write_and_read(fresh, "new-fact-lines")
        before_adding(fresh)
    add_fact_lines(fresh, path)
    return read_order_facts(spark, path, schema).drop("order_date")


def read_table_or_none(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The table at ``path`` read with ``schema``, or ``None`` when nothing is stored there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


# ---------------------------------------------------------------- jobs


def order_facts_basic_load(spark: SparkSession, root: str) -> DataFrame:
    """The narrow line-and-coupon fact."""
    return order_facts_basic_of(ShopTables(spark, root))


def confirmed_orders_load(spark: SparkSession, root: str) -> DataFrame:
    """Lines of confirmed orders with promotion settlement prices."""
    return confirmed_orders_of(ShopTables(spark, root))


def refund_patch(spark: SparkSession, root: str) -> DataFrame:
    """Refund time and count of every line."""
    t = ShopTables(spark, root)
    return refund_patch_of(t.sub_orders, t.refunds)


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Orders aligned to the order-replica columns and defaults."""
    return conform(ShopTables(spark, root).trade_orders, ORDER_REPLICA_COLUMNS)


def high_water_marks(spark: SparkSession, root: str) -> DataFrame:
    """Progress cursors of the incremental loads."""
    t = ShopTables(spark, root)
    return high_water_marks_of([
        ("order_id", t.trade_orders, "id", False),
        ("sub_order_id", t.sub_orders, "id", False),
        ("refund_time", t.refunds, "refunded_time", False),
        ("tracking_updated", t.delivery_messages, "updated_at", False),
        ("reward_id", t.coupons, "reward_id", False),
        ("first_order_id", t.trade_orders, "id", True),
    ])


# ---------------------------------------------------------------- reference SQL

ORDER_FACTS_BASIC_SQL = f"""
SELECT s.id AS sub_order_id, s.order_id, {local_time_sql('o.created_at')} AS order_at, o.pay_id, o.merchant_id,
       m.name AS merchant, s.sku_id, s.sku_name AS sku, s.amount AS sku_amount, s.total_price AS sku_total,
       s.discount_price AS sku_discount, o.delivery_price AS order_delivery_price, o.consignee, o.consignee_phone,
       o.delivery_province AS province, o.delivery_city AS city, o.delivery_detail_address AS address,
       COALESCE(oc.coupon_id, 0) AS coupon_id, c.title AS coupon, o.user_id, u.username, u.mobile,
       {local_time_sql('u.created_at')} AS register_at, u.register_channel AS channel, u.invite_user_id, u.last_login_ip
FROM (SELECT DISTINCT * FROM sub_orders) s JOIN trade_orders o ON o.id = s.order_id
JOIN merchants m ON m.id = o.merchant_id JOIN shop_users u ON u.id = o.user_id
LEFT JOIN (SELECT DISTINCT order_id, coupon_id FROM order_coupons) oc ON oc.order_id = s.order_id
LEFT JOIN coupons c ON c.id = oc.coupon_id
WHERE o.status IN (2, 3, 5, 6, 7, 8, 9)
"""

CONFIRMED_ORDERS_SQL = f"""
SELECT s.id AS sub_order_id, s.order_id, o.order_type, {local_time_sql('o.created_at')} AS created_at,
       {local_time_sql('o.confirm_time')} AS confirmed_at, o.merchant_id, s.sku_id, s.sku_name AS sku, s.unit_price,
       s.amount, s.platform_discount, s.merchant_discount, k.settlement_price,
       CASE WHEN o.order_type = 3 THEN 0 ELSE o.source_type END AS source
FROM (SELECT DISTINCT * FROM sub_orders) s JOIN trade_orders o ON o.id = s.order_id
LEFT JOIN skus k ON k.id = s.sku_id
WHERE o.confirm_time IS NOT NULL
"""

REFUND_PATCH_SQL = f"""
WITH l AS (SELECT DISTINCT id, order_id FROM sub_orders),
r AS (SELECT * FROM refunds WHERE refunded_time IS NOT NULL),
a AS (SELECT l.id, r.refunded_time FROM l JOIN r ON (COALESCE(r.sub_order_id, 0) <> 0 AND r.sub_order_id = l.id)
                                                OR (COALESCE(r.sub_order_id, 0) = 0 AND r.order_id = l.order_id))
SELECT l.id AS sub_order_id, l.order_id, {local_time_sql('MAX(a.refunded_time)')} AS refund_at, COUNT(a.id) AS n_refunds
FROM l LEFT JOIN a ON a.id = l.id GROUP BY l.id, l.order_id
"""

CONFORM_SCHEMA_SQL = """
SELECT id, COALESCE(user_id, 0) AS user_id, COALESCE(consignee_phone, '') AS consignee_phone,
       COALESCE(device_type, 0) AS device_type, COALESCE(tsmcid, '') AS tsmcid, '' AS coupon_code
FROM trade_orders
"""

HIGH_WATER_MARKS_SQL = """
SELECT 'order_id' AS cursor, COALESCE(MAX(id), 0) AS value FROM trade_orders
UNION ALL SELECT 'sub_order_id', COALESCE(MAX(id), 0) FROM sub_orders
UNION ALL SELECT 'refund_time', COALESCE(MAX(refunded_time), 0) FROM refunds
UNION ALL SELECT 'tracking_updated', COALESCE(MAX(updated_at), 0) FROM delivery_messages
UNION ALL SELECT 'reward_id', COALESCE(MAX(reward_id), 0) FROM coupons
UNION ALL SELECT 'first_order_id', COALESCE(MIN(id), 0) FROM trade_orders
"""
