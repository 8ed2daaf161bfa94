"""Fulfilment: parcel tracking, delivery milestones, logistics timelines, backlog and alerts.

Tracking messages are JSON arrays of ``{time, context}`` events, newest
first. They are parsed once with ``from_json`` into an array column and all
milestones are read with array functions inside the same projection, so a
message is never exploded unless the caller asks for one row per event.

Scale: each job joins orders to one tracking row per order (tracking copies
are dropped by key first) and to merchants, a fixed dimension broadcast behind
a size check; refunds and order lines are pre-aggregated per order before they
meet the orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.time import epoch_to_local, local_instant_epoch, ntz, parse_local_time, seconds_between
from tradelens.operators.merge import newest_rows
from tradelens.plans.warehouse import FACT_LINES_SQL, fact_lines, local_time_sql, paid_orders
from tradelens.settings import (
    BUSINESS_TZ,
    CARRIER_COLLECTED,
    CARRIER_PROBLEM,
    CARRIER_SIGNED,
    REFUND_LINE_STATUSES,
    resolve_as_of,
)
from tradelens.sources.files import read_csv, write_csv
from tradelens.sources.storage import fresh_dir
from tradelens.sources.tables import ShopTables

EVENT_SCHEMA = "array<struct<time:string,context:string>>"
# Lines waiting longer than this (hours) are in the backlog; longer than the second bound are flagged.
BACKLOG_HOURS = 24
OVERDUE_HOURS = 48
# Refund states that take a line out of the shipping backlog: processing and refunded.
BACKLOG_REFUND_STATES = (2, 3)
# Fulfilment stages left open and aged by later runs, and the stage of a closed, fully refunded order.
OPEN_STAGES = (0, 10, 20)
REFUNDED_STAGE = 100
REFUNDED_ORDER_STATUS = 7
# Consignee phones with more fact lines than this on one day raise an alert.
ALARM_THRESHOLD = 30
# A burst of orders to one phone is measured over so many hours.
ALARM_HOURS = 24


# ---------------------------------------------------------------- tracking


def parse_events(msg="msg") -> Column:
    """The tracking message as an event array (newest first); NULL unless it is a JSON array."""
    m = F.col(msg) if isinstance(msg, str) else msg
    return F.when(m.rlike("^\\s*\\["), F.from_json(m, EVENT_SCHEMA))


def latest_tracking(messages: DataFrame) -> DataFrame:
    """The tracking row of each order with the greatest ``updated_at``, if rows have one."""
    return newest_rows(messages, ["order_id"], [c for c in messages.columns if c == "updated_at"])


def tracking_events_of(messages: DataFrame) -> DataFrame:
    """One row per tracking event, oldest first (``seq`` 1) to newest (``seq`` = ``n_events``)."""
    parsed = latest_tracking(messages).select("order_id", parse_events().alias("events"))
    return parsed.select("order_id", F.size("events").alias("n_events"),
                         F.posexplode("events").alias("pos", "e")).select(
        "order_id",
        (F.col("n_events") - F.col("pos")).cast("int").alias("seq"),
        parse_local_time(F.col("e.time")).alias("event_time"),
        F.col("e.context").alias("context"),
        F.col("n_events").cast("int").alias("n_events"),
    )


def _event_time(events: Column, index: int) -> Column:
    return parse_local_time(F.try_element_at(events, F.lit(index))["time"])


def delivery_info_of(orders: DataFrame, merchants: DataFrame, messages: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Per paid order with a merchant and tracking: carrier fields and packed, dispatched and
    finished times read from the trail."""
    track = latest_tracking(messages).select(
        "order_id", F.col("status").alias("delivery_status"), F.col("delivery_com_name").alias("delivery_company"),
        "delivery_no", F.col("msg").alias("delivery_message"), "updated_at", parse_events().alias("events"))
    o = paid_orders(orders).select(F.col("id").alias("order_id"), "merchant_id", F.col("status").alias("order_status"),
                                   epoch_to_local("created_at", tz).alias("order_time"))
    m = merchants.select(F.col("id").alias("merchant_id"), F.col("name").alias("merchant"))
    n = F.coalesce(F.size("events"), F.lit(0))
    return o.join(m, "merchant_id").join(track, "order_id").select(
        "order_id", "merchant_id", "merchant", "order_status", "delivery_status", "delivery_company", "delivery_no",
        "delivery_message", "updated_at", "order_time",
        F.when(n >= 1, _event_time(F.col("events"), -1)).alias("package_time"),
        F.when(n >= 2, _event_time(F.col("events"), -2)).alias("delivery_time"),
        F.when((n >= 2) & (F.col("delivery_status") == CARRIER_SIGNED), _event_time(F.col("events"), 1))
        .alias("finish_time"),
    )


def _trail(events: Column, package_time: Column) -> Column:
    """'[time] context' CRLF lines, oldest first; the oldest shows the packing time."""
    oldest_first = F.reverse(events)
    packed = F.coalesce(F.date_format(package_time, "yyyy-MM-dd HH:mm:ss"), F.lit("None"))
    lines = F.transform(oldest_first, lambda e, i: F.concat(
        F.lit("["), F.when(i == 0, packed).otherwise(F.coalesce(e["time"], F.lit("None"))), F.lit("] "),
        F.coalesce(e["context"], F.lit("None")), F.lit("\r\n")))
    return F.coalesce(F.array_join(lines, ""), F.lit(""))


def logistics_timeline_of(orders: DataFrame, merchants: DataFrame, messages: DataFrame, as_of,
                          tz: str = BUSINESS_TZ) -> DataFrame:
    """Per paid order with a merchant (tracking optional): trail, milestones, durations and stage.

    Durations are whole seconds; a missing milestone is measured up to ``as_of``.
    """
    now = ntz(as_of)
    track = latest_tracking(messages).select(
        "order_id", F.col("status").alias("delivery_status"), F.col("delivery_com_name").alias("delivery_company"),
        "delivery_no", "updated_at", parse_events().alias("events"))
    o = paid_orders(orders).select(
        F.col("id").alias("order_id"), "pay_id", F.col("status").alias("order_status"), "merchant_id",
        epoch_to_local("created_at", tz).alias("order_at"), epoch_to_local("delivery_time", tz).alias("package_time"))
    m = merchants.select(F.col("id").alias("merchant_id"))
    base = o.join(m, "merchant_id").join(track, "order_id", "left")
    n = F.coalesce(F.size("events"), F.lit(0))
    c = F.col("delivery_status")
    timed = base.select(
        "*",
        F.when(n >= 2, _event_time(F.col("events"), -2)).alias("pickup_time"),
        F.when(n >= 1, _event_time(F.col("events"), 1)).alias("finish_time"),
        F.when(n >= 1, _trail(F.col("events"), F.col("package_time"))).otherwise(F.lit("")).alias("message"),
    )
    picked = F.col("pickup_time").isNotNull()
    pkg = seconds_between("order_at", F.coalesce("package_time", now))
    pickup = F.when(F.col("package_time").isNotNull(), seconds_between("package_time", F.coalesce("pickup_time", now)))
    delivery = F.when(c == CARRIER_SIGNED, seconds_between("order_at", "finish_time")) \
        .when(picked, seconds_between("order_at", now))
    durations = timed.select("*", pkg.alias("package_duration"), pickup.alias("pickup_duration"),
                             delivery.alias("delivery_duration"))
    stage = (F.when(c.isin(*CARRIER_PROBLEM), F.lit(40)).when(c == CARRIER_SIGNED, F.lit(30))
             .when(picked, F.lit(20)).when(c == CARRIER_COLLECTED, F.lit(10)).otherwise(F.lit(0)))
    p, u, d = F.col("package_duration"), F.col("pickup_duration"), F.col("delivery_duration")
    total = F.when((c == CARRIER_SIGNED) | picked, p + u + d).when(c == CARRIER_COLLECTED, p + u).otherwise(p)
    return durations.select(
        "order_id", "pay_id", "order_status", "merchant_id", "delivery_status", "delivery_company", "delivery_no",
        "order_at", "updated_at", "message", "package_time", "package_duration", "pickup_time", "pickup_duration",
        "finish_time", "delivery_duration", total.cast("bigint").alias("total_duration"), stage.cast("int").alias("status"),
    )


def fully_refunded_of(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose distinct lines are all in a refund state, orders without lines included."""
    per_order = lines.groupBy("order_id").agg(
        F.count_distinct("id").alias("n_lines"),
        F.bool_and(F.col("status").isin(*REFUND_LINE_STATUSES)).alias("all_refunded"),
    )
    return orders.select(F.col("id").alias("order_id")).join(per_order, "order_id", "left").where(
        F.coalesce("all_refunded", F.lit(True))
    ).select("order_id", F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"))


def age_logistics(timeline: DataFrame, refunded: DataFrame, as_of) -> DataFrame:
    """Open rows (stage 0, 10, 20) aged to ``as_of``: fully refunded orders close with stage 100 and
    order status 7; the others get their running durations measured up to ``as_of``."""
    now = ntz(as_of)
    t = timeline.join(refunded.select("order_id", F.lit(True).alias("refunded")), "order_id", "left")
    is_open = F.col("status").isin(*OPEN_STAGES)
    closed = is_open & F.coalesce("refunded", F.lit(False))
    running = is_open & ~F.coalesce("refunded", F.lit(False))
    since_order = seconds_between("order_at", now)
    s = F.col("status")
    return t.select(
        "order_id",
        F.when(closed, F.lit(REFUNDED_ORDER_STATUS)).otherwise(F.col("order_status")).cast("bigint").alias("order_status"),
        F.when(closed, F.lit(REFUNDED_STAGE)).otherwise(s).cast("int").alias("status"),
        F.when(running & (s == 0), since_order).otherwise(F.col("package_duration")).alias("package_duration"),
        F.when(running & (s == 10), seconds_between("package_time", now)).otherwise(F.col("pickup_duration"))
        .alias("pickup_duration"),
        F.when(running & (s == 20), since_order).otherwise(F.col("delivery_duration")).alias("delivery_duration"),
        F.when(running, since_order).otherwise(F.col("total_duration")).alias("total_duration"),
    )


# ---------------------------------------------------------------- backlog and alerts


def unshipped_backlog_of(orders: DataFrame, lines: DataFrame, merchants: DataFrame, refunds: DataFrame, as_of,
                         tz: str = BUSINESS_TZ) -> DataFrame:
    """Paid lines (status 2) waiting over 24 hours for shipment, not refunded, with merchant contacts."""
    now = local_instant_epoch(as_of, tz)
    li = lines.where((F.col("status") == 2) & (F.col("created_at") < now - BACKLOG_HOURS * 3600)) \
        .dropDuplicates(["id"])
    o = orders.where(F.col("delivery_time").isNull()).select(
        F.col("id").alias("order_id"), "merchant_id", "consignee", F.col("consignee_phone").alias("consignee_tel"),
        F.col("delivery_province").alias("province"), F.col("delivery_city").alias("city"))
    m = merchants.select(F.col("id").alias("merchant_id"), F.col("name").alias("merchant"), "contacter",
                               F.col("contacter_phone").alias("tel"))
    blocking = refunds.where(F.col("refund_status").isin(*BACKLOG_REFUND_STATES))
    by_line = blocking.where(F.col("sub_order_id").isNotNull()).select(F.col("sub_order_id").alias("id")).distinct()
    by_order = blocking.where(F.col("sub_order_id").isNull()).select("order_id").distinct()
    kept = li.join(by_line, "id", "left_anti").join(by_order, "order_id", "left_anti")
    return kept.join(o, "order_id").join(m, "merchant_id").select(
        F.col("id").alias("sub_order_id"), "order_id", "sku_id", F.col("sku_name").alias("sku"), "merchant_id",
        "merchant", "contacter", "tel",
        F.when(F.col("created_at") < now - OVERDUE_HOURS * 3600, F.lit(1)).otherwise(F.lit(0)).alias("above_2days"),
        "consignee", "consignee_tel", "province", "city",
        epoch_to_local("created_at", tz).alias("created_at"),
    )


def phone_alarm_of(facts: DataFrame, threshold: int = ALARM_THRESHOLD, day=None) -> DataFrame:
    """Days and consignee phones (exact text; NULL phones form one group) with more than
    ``threshold`` fact lines; ``day`` limits the run to one business day."""
    if day is not None:
        facts = facts.where(F.col("day") == F.lit(str(day)).cast("date"))
    return facts.groupBy("day", "consignee_phone").agg(F.count("*").alias("line_cnt")) \
        .where(F.col("line_cnt") > threshold)


def phone_bursts_of(facts: DataFrame, hours: int = ALARM_HOURS, threshold: int = ALARM_THRESHOLD) -> DataFrame:
    """Bursts of fact lines to one consignee phone: more than ``threshold`` within ``hours`` clock hours in a row.

    Unlike :func:`phone_alarm_of` this also sees orders on both sides of midnight. A
    burst lasts while such spans overlap or touch: ``from_hour`` and ``to_hour`` are its first
    and last hour with orders, ``peak_lines`` the most lines in one span. Lines are
    counted by phone and hour before the shuffle, so a phone with many orders brings a
    row for each hour only.
    """
    hour = F.floor(F.col("order_ts") / 3600)
    counts = facts.groupBy("consignee_phone", hour.alias("hour")).agg(F.count(F.lit(1)).alias("lines"))
    by_hour = Window.partitionBy("consignee_phone").orderBy("hour")
    span = by_hour.rangeBetween(1 - hours, 0)
    full = counts.select("consignee_phone", "hour", F.sum("lines").over(span).alias("lines"), F.min("hour").over(span).alias("first")) \
        .where(F.col("lines") > threshold)
    opens = F.coalesce(F.col("hour") - F.lag("hour").over(by_hour) > hours, F.lit(True)).cast("int")
    bursts = full.withColumn("opens", opens).withColumn("burst", F.sum("opens").over(by_hour))
    return bursts.groupBy("consignee_phone", "burst").agg(
        epoch_to_local(F.min("first") * 3600).alias("from_hour"), epoch_to_local(F.max("hour") * 3600).alias("to_hour"),
        F.max("lines").alias("peak_lines")).drop("burst")


def shipping_tiers_of(templates: DataFrame) -> DataFrame:
    """Per merchant and (base, extra) price: destinations joined by commas in name order,
    prices in units; rows ordered by base price within a merchant (``tier``)."""
    grouped = templates.groupBy("merchant_id", "base_price", "extra_price").agg(
        F.array_join(F.array_sort(F.collect_set("destination")), ",").alias("destinations"))
    order = Window.partitionBy("merchant_id").orderBy("base_price", "extra_price")
    return grouped.select(
        "merchant_id", F.row_number().over(order).cast("int").alias("tier"),
        (F.col("base_price").cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("base_price"),
        (F.col("extra_price").cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("extra_price"),
        "destinations",
    )


# ---------------------------------------------------------------- jobs


def tracking_events(spark: SparkSession, root: str) -> DataFrame:
    """Every parcel-tracking event, oldest first per order."""
    return tracking_events_of(ShopTables(spark, root).delivery_messages)


def delivery_info_update(spark: SparkSession, root: str) -> DataFrame:
    """The delivery-info table built from all tracking rows."""
    t = ShopTables(spark, root)
    return delivery_info_of(t.trade_orders, t.merchants, t.delivery_messages)


def logistics_update(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Fulfilment timeline of every paid order."""
    t = ShopTables(spark, root)
    return logistics_timeline_of(t.trade_orders, t.merchants, t.delivery_messages, resolve_as_of(spark, as_of))


def logistics_ageing(spark: SparkSession, root: str, as_of=None, days_later: int = 7) -> DataFrame:
    """The timeline aged ``days_later`` days after it was computed, without new tracking."""
    t = ShopTables(spark, root)
    clock = resolve_as_of(spark, as_of)
    later = dt.datetime.fromisoformat(clock) + dt.timedelta(days=days_later)
    timeline = logistics_timeline_of(t.trade_orders, t.merchants, t.delivery_messages, clock)
    return age_logistics(timeline, fully_refunded_of(t.trade_orders, t.sub_orders), later)


def fully_refunded_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders all of whose lines are in a refund state."""
    t = ShopTables(spark, root)
    return fully_refunded_of(t.trade_orders, t.sub_orders)


def unshipped_backlog_snapshot(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The current shipping backlog."""
    t = ShopTables(spark, root)
    return unshipped_backlog_of(t.trade_orders, t.sub_orders, t.merchants, t.refunds, resolve_as_of(spark, as_of))


EXPORT_COLUMNS = ["sub_order_id", "order_id", "merchant_id", "merchant", "consignee", "province", "city", "above_2days"]


def export_backlog(spark: SparkSession, backlog: DataFrame, path: str) -> DataFrame:
    """Write the backlog as delimited text, one folder per merchant, and read it back."""
    write_csv(backlog, path, partition_by=["merchant_id"])
    return read_csv(spark, path, backlog.schema)


def export_csv(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The backlog snapshot exported per merchant and read back from the files."""
    backlog = unshipped_backlog_snapshot(spark, root, as_of)
    back = export_backlog(spark, backlog, fresh_dir(spark, "backlog-export"))
    return back.select(*EXPORT_COLUMNS)


def order_alarm(spark: SparkSession, root: str) -> DataFrame:
    """Phone alerts over every day in the data."""
    return phone_alarm_of(fact_lines(ShopTables(spark, root), groups=False))


def phone_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Phones that received more than 30 lines within any 24 hours, for finding resellers and fraud."""
    return phone_bursts_of(fact_lines(ShopTables(spark, root), groups=False))


# ---------------------------------------------------------------- reference SQL

_EVENTS_SQL = """
dm AS (SELECT DISTINCT * FROM delivery_messages),
pm AS (
  SELECT dm.*, CASE WHEN json_valid(msg) AND json_type(msg) = 'ARRAY'
                    THEN from_json(msg, '[{"time": "VARCHAR", "context": "VARCHAR"}]') END AS events
  FROM dm
)"""

TRACKING_EVENTS_SQL = f"""
WITH {_EVENTS_SQL.strip()}
SELECT order_id, (n - i + 1)::INTEGER AS seq, TRY_CAST(e.time AS TIMESTAMP) AS event_time, e.context, n::INTEGER AS n_events
FROM (SELECT order_id, unnest(events) AS e, generate_subscripts(events, 1) AS i, len(events) AS n FROM pm)
"""

DELIVERY_INFO_SQL = f"""
WITH {_EVENTS_SQL.strip()}
SELECT o.id AS order_id, o.merchant_id, m.name AS merchant, o.status AS order_status, p.status AS delivery_status,
       p.delivery_com_name AS delivery_company, p.delivery_no, p.msg AS delivery_message, p.updated_at,
       {local_time_sql('o.created_at')} AS order_time,
       CASE WHEN len(p.events) >= 1 THEN TRY_CAST(p.events[-1].time AS TIMESTAMP) END AS package_time,
       CASE WHEN len(p.events) >= 2 THEN TRY_CAST(p.events[-2].time AS TIMESTAMP) END AS delivery_time,
       CASE WHEN len(p.events) >= 2 AND p.status = 3 THEN TRY_CAST(p.events[1].time AS TIMESTAMP) END AS finish_time
FROM trade_orders o JOIN merchants m ON m.id = o.merchant_id JOIN pm p ON p.order_id = o.id
WHERE o.status IN (2, 3, 5, 6, 7, 8, 9)
"""


def logistics_sql(now: str = "2018-07-01 00:00:00") -> str:
    """Reference SQL of the logistics timeline at ``now``."""
    n = f"TIMESTAMP '{now}'"
    return f"""
WITH {_EVENTS_SQL.strip()},
o AS (
  SELECT o.id AS order_id, o.pay_id, o.status AS order_status, o.merchant_id, {local_time_sql('o.created_at')} AS order_at,
         {local_time_sql('o.delivery_time')} AS package_time, p.status AS c, p.delivery_com_name AS delivery_company,
         p.delivery_no, p.updated_at, p.events
  FROM trade_orders o JOIN merchants m ON m.id = o.merchant_id LEFT JOIN pm p ON p.order_id = o.id
  WHERE o.status IN (2, 3, 5, 6, 7, 8, 9)
),
tr AS (
  SELECT order_id, string_agg('[' || CASE WHEN k = 1 THEN COALESCE(strftime(package_time, '%Y-%m-%d %H:%M:%S'), 'None')
                                     ELSE COALESCE(e.time, 'None') END || '] ' || COALESCE(e.context, 'None')
                              || chr(13) || chr(10), '' ORDER BY k) AS message
  FROM (SELECT order_id, package_time, unnest(list_reverse(events)) AS e, generate_subscripts(events, 1) AS k
        FROM o WHERE len(events) >= 1)
  GROUP BY order_id
),
t AS (
  SELECT o.*, COALESCE(tr.message, '') AS message,
         CASE WHEN len(events) >= 2 THEN TRY_CAST(events[-2].time AS TIMESTAMP) END AS pickup_time,
         CASE WHEN len(events) >= 1 THEN TRY_CAST(events[1].time AS TIMESTAMP) END AS finish_time
  FROM o LEFT JOIN tr USING (order_id)
),
d AS (
  SELECT t.*, date_diff('second', order_at, COALESCE(package_time, {n})) AS package_duration,
         CASE WHEN package_time IS NOT NULL THEN date_diff('second', package_time, COALESCE(pickup_time, {n})) END AS pickup_duration,
         CASE WHEN c = 3 THEN date_diff('second', order_at, finish_time)
              WHEN pickup_time IS NOT NULL THEN date_diff('second', order_at, {n}) END AS delivery_duration
  FROM t
)
SELECT order_id, pay_id, order_status, merchant_id, c AS delivery_status, delivery_company, delivery_no, order_at,
       updated_at, message, package_time, package_duration, pickup_time, pickup_duration, finish_time, delivery_duration,
       CASE WHEN c = 3 OR pickup_time IS NOT NULL THEN package_duration + pickup_duration + delivery_duration
            WHEN c = 1 THEN package_duration + pickup_duration ELSE package_duration END AS total_duration,
       (CASE WHEN c IN (2, 4, 6) THEN 40 WHEN c = 3 THEN 30 WHEN pickup_time IS NOT NULL THEN 20 WHEN c = 1 THEN 10
             ELSE 0 END)::INTEGER AS status
FROM d
"""


LOGISTICS_UPDATE_SQL = logistics_sql()

FULLY_REFUNDED_SQL = """
SELECT o.id AS order_id, COALESCE(l.n, 0) AS n_lines
FROM trade_orders o LEFT JOIN (SELECT order_id, COUNT(DISTINCT id) AS n, bool_and(status IN (4, 5, 6, 7)) AS r
                               FROM sub_orders GROUP BY order_id) l ON l.order_id = o.id
WHERE COALESCE(l.r, true)
"""

LOGISTICS_AGEING_SQL = f"""
WITH l AS ({logistics_sql()}), fr AS ({FULLY_REFUNDED_SQL}),
x AS (SELECT l.*, fr.order_id IS NOT NULL AS refunded, status IN (0, 10, 20) AS open,
             date_diff('second', order_at, TIMESTAMP '2018-07-08 00:00:00') AS since
      FROM l LEFT JOIN fr USING (order_id))
SELECT order_id,
       CASE WHEN open AND refunded THEN 7 ELSE order_status END AS order_status,
       (CASE WHEN open AND refunded THEN 100 ELSE status END)::INTEGER AS status,
       CASE WHEN open AND NOT refunded AND status = 0 THEN since ELSE package_duration END AS package_duration,
       CASE WHEN open AND NOT refunded AND status = 10
            THEN date_diff('second', package_time, TIMESTAMP '2018-07-08 00:00:00') ELSE pickup_duration END AS pickup_duration,
       CASE WHEN open AND NOT refunded AND status = 20 THEN since ELSE delivery_duration END AS delivery_duration,
       CASE WHEN open AND NOT refunded THEN since ELSE total_duration END AS total_duration
FROM x
"""

UNSHIPPED_BACKLOG_SQL = f"""
WITH now AS (SELECT epoch(TIMESTAMP '2018-06-30 16:00:00')::BIGINT AS t),
li AS (SELECT DISTINCT * FROM sub_orders WHERE status = 2 AND created_at < (SELECT t FROM now) - 86400),
rf AS (SELECT * FROM refunds WHERE refund_status IN (2, 3))
SELECT l.id AS sub_order_id, l.order_id, l.sku_id, l.sku_name AS sku, o.merchant_id, m.name AS merchant, m.contacter,
       m.contacter_phone AS tel, (CASE WHEN l.created_at < (SELECT t FROM now) - 172800 THEN 1 ELSE 0 END)::INTEGER AS above_2days,
       o.consignee, o.consignee_phone AS consignee_tel, o.delivery_province AS province, o.delivery_city AS city,
       {local_time_sql('l.created_at')} AS created_at
FROM li l JOIN trade_orders o ON o.id = l.order_id JOIN merchants m ON m.id = o.merchant_id
WHERE o.delivery_time IS NULL
  AND l.id NOT IN (SELECT sub_order_id FROM rf WHERE sub_order_id IS NOT NULL)
  AND l.order_id NOT IN (SELECT order_id FROM rf WHERE sub_order_id IS NULL)
"""

EXPORT_CSV_SQL = f"SELECT {', '.join(EXPORT_COLUMNS)} FROM ({UNSHIPPED_BACKLOG_SQL})"

PHONE_BURSTS_SQL = f"""
WITH {FACT_LINES_SQL.strip()},
lines AS (SELECT consignee_phone AS phone, order_ts // 3600 AS hour FROM fact_lines),
hours AS (SELECT DISTINCT phone, hour FROM lines),
spans AS (
  SELECT h.phone, h.hour, MIN(l.hour) AS first, COUNT(*) AS n
  FROM hours h JOIN lines l ON l.phone IS NOT DISTINCT FROM h.phone AND l.hour BETWEEN h.hour - 23 AND h.hour
  GROUP BY h.phone, h.hour HAVING COUNT(*) > 30),
starts AS (
  SELECT *, NOT EXISTS (SELECT 1 FROM spans e WHERE e.phone IS NOT DISTINCT FROM s.phone
                        AND e.hour BETWEEN s.hour - 24 AND s.hour - 1) AS opens FROM spans s),
bursts AS (
  SELECT *, (SELECT MAX(b.hour) FROM starts b WHERE b.opens AND b.phone IS NOT DISTINCT FROM s.phone
             AND b.hour <= s.hour) AS burst FROM starts s)
SELECT phone AS consignee_phone, {local_time_sql('MIN(first) * 3600')} AS from_hour,
       {local_time_sql('MAX(hour) * 3600')} AS to_hour, MAX(n) AS peak_lines
FROM bursts GROUP BY phone, burst"""
