"""Scheduled loads: each brings one stored table up to date from the extracts and is safe to rerun.

Append-only tables (daily KPIs, new-customer documents, the coupon catalogue,
confirmed orders, the narrow fact) read a cursor from what they already hold
and add only what lies beyond it, so a rerun adds nothing. Tables whose rows
change (delivery info, logistics, purchase frequency) are kept as a
:class:`KeyedTable`: a run appends the rows that changed, and readers take the
newest of each key. The backlog snapshot is replaced as a whole, as the next
version of a :class:`VersionedTable`. Written rows carry the time of the run
that wrote them.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tradelens.functions.calendar import to_date
from tradelens.functions.money import cents_to_units
from tradelens.functions.time import epoch_to_local, local_instant_epoch, ntz
from tradelens.operators.incremental import high_water_mark, incremental_by_id, incremental_days
from tradelens.operators.merge import insert_ignore, newest_rows
from tradelens.plans import attribution, campaigns, fulfilment, kpis, maintenance
from tradelens.plans.warehouse import fact_lines, paid_orders
from tradelens.settings import DEFAULT_FIRST_DAY, resolve_as_of
from tradelens.sources.files import write_documents
from tradelens.sources.storage import KeyedTable, VersionedTable, fresh_dir, stored
from tradelens.sources.tables import ShopTables

LOG = logging.getLogger(__name__)
SYNC_COLUMN = "sync_at"


def read_or_empty(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """The table at ``path`` read with ``schema``, or an empty frame when nothing is stored yet."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def stamp(df: DataFrame, as_of, column: str = SYNC_COLUMN) -> DataFrame:
    """``df`` with the run time as a business wall-clock column."""
    return df.withColumn(column, ntz(as_of))


def _with_sync(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructType.fromDDL(f"{SYNC_COLUMN} timestamp_ntz").fields[0]])


def _append_days(spark: SparkSession, path: str, compute, template: DataFrame, as_of, first_day) -> DataFrame:
    clock = resolve_as_of(spark, as_of)
    stored = read_or_empty(spark, path, _with_sync(template.schema))
    yesterday = to_date(clock) - dt.timedelta(days=1)
    new = incremental_days(compute, stored, yesterday, to_date(first_day))
    if new is not None:
        stamp(new, clock).write.mode("append").parquet(path)
    return read_or_empty(spark, path, _with_sync(template.schema))


def append_daily_kpis(spark: SparkSession, root: str, path: str, as_of=None, first_day=DEFAULT_FIRST_DAY) -> DataFrame:
    """Append the daily KPI rows of every closed day after the last stored one; stored days never change."""
    t = ShopTables(spark, root)
    template = kpis.daily_kpis_between(t, "2000-01-01", "2000-01-01")
    return _append_days(spark, path, lambda s, e: kpis.daily_kpis_between(t, s, e), template, as_of, first_day)


def append_platform_kpis(spark: SparkSession, root: str, path: str, as_of=None,
                         first_day=DEFAULT_FIRST_DAY) -> DataFrame:
    """Append the seven platform KPI rows of every closed day after the last stored one."""
    t = ShopTables(spark, root)
    template = kpis.platform_kpis_between(t, "2000-01-01", "2000-01-01")
    return _append_days(spark, path, lambda s, e: kpis.platform_kpis_between(t, s, e), template, as_of, first_day)


def append_new_customer_documents(spark: SparkSession, root: str, path: str, as_of=None,
                                  first_day=DEFAULT_FIRST_DAY) -> DataFrame:
    """Write one JSON document per closed day after the last stored one, stamped with the run time."""
    t = ShopTables(spark, root)
    clock = resolve_as_of(spark, as_of)
    facts = fact_lines(t, groups=True, coupons=True)
    catalog = attribution.coupon_catalog(t.coupons)
    full = _with_sync(StructType.fromDDL(attribution.NEW_CUSTOMER_REPORT_SCHEMA))
    stored = read_or_empty(spark, path, full, "json")
    last = high_water_mark(stored, "date", None)
    start = to_date(first_day) if last is None else to_date(last) + dt.timedelta(days=1)
    end = to_date(clock) - dt.timedelta(days=1)
    if start <= end:
        docs = attribution.new_customer_report_of(spark, facts, catalog, start, end)
        write_documents(stamp(docs, clock), path, mode="append")
    return read_or_empty(spark, path, full, "json")


def replace_backlog_snapshot(spark: SparkSession, root: str, path: str, as_of=None) -> DataFrame:
    """Replace the shipping-backlog snapshot (an empty backlog gives an empty snapshot)."""
    clock = resolve_as_of(spark, as_of)
    table = VersionedTable(spark, path)
    current = table.current_version()
    rows = stamp(fulfilment.unshipped_backlog_snapshot(spark, root, clock), clock)
    table.write(rows, 0 if current is None else current + 1)
    return table.read()


def sync_coupon_catalog(spark: SparkSession, root: str, path: str, as_of=None) -> DataFrame:
    """Append the catalogue rows of rewards above the highest stored reward id, stamped."""
    clock = resolve_as_of(spark, as_of)
    rows = attribution.coupon_catalog(ShopTables(spark, root).coupons)
    stored = read_or_empty(spark, path, _with_sync(rows.schema))
    fresh = incremental_by_id(rows, stored, "reward_id", floor=None)
    stamp(fresh, clock).write.mode("append").parquet(path)
    return read_or_empty(spark, path, _with_sync(rows.schema))


def append_rule_coupons(rules: DataFrame, coupons: DataFrame, path: str, as_of) -> DataFrame:
    """Append the coupons of rewards above the highest stored one, stamped; logs and returns the malformed rules it skipped.

    A rule that is entered late for an older reward adds nothing.
    """
    spark = rules.sparkSession
    schema = _with_sync(attribution.rule_coupons(rules, coupons).schema)
    highest = high_water_mark(read_or_empty(spark, path, schema), "reward_id", 0)
    new = rules.where(F.col("reward_id") > F.lit(highest))
    stamp(attribution.rule_coupons(new, coupons), as_of).write.mode("append").parquet(path)
    malformed = new.where(attribution.malformed_rule())
    LOG.warning("coupon catalogue: %d malformed reward rules skipped", malformed.count())
    return malformed


def load_confirmed_orders(spark: SparkSession, root: str, path: str, as_of=None) -> DataFrame:
    """Add lines of orders confirmed after the newest stored confirmation that is not in the
    future; line ids already stored are skipped."""
    clock = resolve_as_of(spark, as_of)
    rows = maintenance.confirmed_orders_of(ShopTables(spark, root))
    stored = read_or_empty(spark, path, rows.schema)
    cursor = high_water_mark(stored.where(F.col("confirmed_at") <= ntz(clock)), "confirmed_at", None)
    fresh = rows if cursor is None else rows.where(F.col("confirmed_at") > F.lit(cursor))
    insert_ignore(stored, fresh, ["sub_order_id"], origin="_o").where(F.col("_o") == "new").drop("_o") \
        .write.mode("append").parquet(path)
    return read_or_empty(spark, path, rows.schema)


def load_basic_facts(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Append the narrow facts of orders above the highest stored order id."""
    t = ShopTables(spark, root)
    rows = maintenance.order_facts_basic_of(t)
    stored = read_or_empty(spark, path, rows.schema)
    cursor = high_water_mark(stored, "order_id", None)
    orders = t.trade_orders if cursor is None else t.trade_orders.where(F.col("id") > F.lit(cursor))
    maintenance.order_facts_basic_of(ShopTables(spark, root), orders=orders).write.mode("append").parquet(path)
    return read_or_empty(spark, path, rows.schema)


def delivery_info_table(spark: SparkSession, root: str, path: str) -> KeyedTable:
    """The delivery-info table at ``path``: per order the row with the newest tracking update."""
    t = ShopTables(spark, root)
    schema = fulfilment.delivery_info_of(t.trade_orders, t.merchants, t.delivery_messages).schema
    return KeyedTable(spark, path, schema, "order_id", lambda rows: newest_rows(rows, ["order_id"], ["updated_at"]))


def refresh_delivery_info(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Upsert the delivery-info rows of tracking updated after the newest stored update."""
    t = ShopTables(spark, root)
    table = delivery_info_table(spark, root, path)
    cursor = high_water_mark(table.changes(), "updated_at", 0)
    table.append(fulfilment.delivery_info_of(t.trade_orders, t.merchants,
                                             t.delivery_messages.where(F.col("updated_at") > F.lit(cursor))))
    return table.read()


def refresh_logistics(spark: SparkSession, root: str, path: str, as_of=None) -> DataFrame:
    """Upsert the timelines of orders whose tracking changed after the newest stored update (or that
    have none), then age the open rows this run did not touch; rows carry the run time.

    Only these rows are written; closed parcels are not touched again.
    """
    t = ShopTables(spark, root)
    clock = resolve_as_of(spark, as_of)
    template = fulfilment.logistics_timeline_of(t.trade_orders, t.merchants, t.delivery_messages, clock)
    table = KeyedTable(spark, path, _with_sync(template.schema), "order_id",
                       lambda rows: newest_rows(rows, ["order_id"], [SYNC_COLUMN]))
    cursor = high_water_mark(table.changes(), "updated_at", 0)
    changed = t.delivery_messages.where(F.col("updated_at") > F.lit(cursor)).select("order_id").distinct()
    tracked = t.delivery_messages.select("order_id").distinct()
    orders = t.trade_orders.join(changed.withColumnRenamed("order_id", "id"), "id", "left_semi").unionByName(
        t.trade_orders.join(tracked.withColumnRenamed("order_id", "id"), "id", "left_anti"))
    fresh = stored(stamp(fulfilment.logistics_timeline_of(orders, t.merchants, t.delivery_messages, clock), clock), "timelines")
    is_open = F.col("status").isin(*fulfilment.OPEN_STAGES)
    open_rows = table.read().where(is_open).join(fresh.select("order_id"), "order_id", "left_anti")
    aged = fulfilment.age_logistics(open_rows, fulfilment.fully_refunded_of(t.trade_orders, t.sub_orders), clock)
    rest = stamp(open_rows.drop(*(c for c in aged.columns if c != "order_id"), SYNC_COLUMN).join(aged, "order_id"), clock)
    table.append(fresh.unionByName(rest))
    return table.read()


def refresh_purchase_frequency(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Bring the purchase-frequency table up to date with the payments whose orders changed since the last run.

    Payments are stored one by one, so an old order that is paid late, or one that is no longer
    paid, changes its own payment only; the months of the users concerned are then counted anew
    from their stored payments. A run reads the lines of changed payments and writes the rows of
    their users. It may be repeated at any time.
    """
    t = ShopTables(spark, root)
    template = campaigns.payments_of(fact_lines(t, groups=False))
    mark = StructType.fromDDL("updated_at bigint").fields
    payments = KeyedTable(spark, f"{path}/payments", StructType(template.schema.fields + mark), "user_id",
                          lambda rows: newest_rows(rows, ["user_id", "pay_id"], ["updated_at"]))
    months = campaigns.frequency_from(template).schema
    users = KeyedTable(spark, f"{path}/users",
                       StructType([months["user_id"], StructField("months", ArrayType(StructType(months.fields[1:]))), *mark]),
                       "user_id", lambda rows: newest_rows(rows, ["user_id"], ["updated_at"]))
    since = high_water_mark(users.changes(), "updated_at", None)
    orders = t.trade_orders
    if since is not None:
        changed = orders.where(F.col("updated_at") >= F.lit(since)).select("pay_id").distinct()
        orders = orders.join(changed, "pay_id", "left_semi")
    found = campaigns.payments_of(fact_lines(t, groups=False, orders=orders))
    fresh = stored(orders.groupBy("user_id", "pay_id").agg(F.max("updated_at").alias("updated_at"))
                   .join(found, ["user_id", "pay_id"], "left"), "changed-payments")
    payments.append(fresh)
    touched = fresh.groupBy("user_id").agg(F.max("updated_at").alias("updated_at"))
    counted = campaigns.frequency_from(
        payments.read().where(F.col("paid_at").isNotNull()).join(touched.select("user_id"), "user_id", "left_semi"))
    rows = counted.groupBy("user_id").agg(F.collect_list(F.struct(*months.names[1:])).alias("months"))
    users.append(touched.join(rows, "user_id", "left"))
    return users.read().select("user_id", F.inline("months"))


# ---------------------------------------------------------------- the nightly chain


def first_purchase_table(spark: SparkSession, path: str) -> KeyedTable:
    """The stored first day on which each user bought; adding a day twice or a later one changes nothing."""
    return KeyedTable(spark, path, StructType.fromDDL("user_id bigint, first_day date"), "user_id",
                      lambda rows: rows.groupBy("user_id").agg(F.min("first_day").alias("first_day")))


def _user_days(lines: DataFrame) -> DataFrame:
    return lines.groupBy("user_id").agg(F.min("order_date").alias("first_day"))


def reported_lines(t: ShopTables, facts: DataFrame) -> DataFrame:
    """Stored fact lines with what the KPI rules take from elsewhere: the line's status, the
    merchant's commission rate and the SKU's promotion."""
    first, last = facts.agg(F.min("order_id"), F.max("order_id")).first()
    status = t.sub_orders.where(F.col("order_id").between(first or 0, last or 0)).select(
        F.col("id").alias("sub_order_id"), F.col("status").alias("line_status")).distinct()
    rates = t.merchants.select(F.col("id").alias("merchant_id"), "service_rate")
    promotions = t.skus.select(F.col("id").alias("sku_id"), "promotion_id", F.col("settlement_price").alias("sku_promo_price"))
    return facts.join(status, "sub_order_id", "left").join(rates, "merchant_id", "left").join(promotions, "sku_id", "left") \
        .withColumn("day", F.col("order_date"))


def run_nightly(spark: SparkSession, root: str, store: str, as_of=None, first_day=DEFAULT_FIRST_DAY) -> DataFrame:
    """The nightly chain over the tables in ``store``; returns the platform KPI table.

    First the fact table (``facts``) takes new lines, group statuses and refunds. New lines also
    update each user's stored first purchase (``first-purchases``). Then the closed days after the
    last stored one are computed from the stored lines of those days alone and appended to
    ``platform-kpis``. A run that stopped is run again; a second run adds nothing.
    """
    t = ShopTables(spark, root)
    facts_path = f"{store}/facts"
    firsts = first_purchase_table(spark, f"{store}/first-purchases")

    def stored_facts() -> DataFrame | None:
        return maintenance.read_order_facts(spark, facts_path, maintenance.stored_fact_schema(t))

    known = stored_facts()
    if known is not None and not firsts.exists():
        firsts.append(_user_days(known))
    maintenance.load_order_facts(spark, root, facts_path, before_adding=lambda lines: firsts.append(_user_days(lines)))
    facts = stored_facts()
    if not firsts.exists():
        firsts.append(_user_days(facts))

    def compute(start: dt.date, end: dt.date) -> DataFrame:
        lines = reported_lines(t, facts.where(F.col("order_date").between(start, end)))
        return kpis.platform_kpis_between(t, start, end, facts=lines, firsts=firsts.read())

    template = kpis.platform_kpis_between(t, "2000-01-01", "2000-01-01")
    return _append_days(spark, f"{store}/platform-kpis", compute, template, as_of, first_day)


def repair_order_facts(spark: SparkSession, root: str, path: str,
                       before_adding: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Add the lines that the stored fact table lacks, and show how each affected day's sales change.

    Nightly loads read from a cursor, so an older order that is paid late stays out. This compares
    all paid lines with the stored ones; a second repair finds nothing. ``before_adding`` is as in
    :func:`~tradelens.plans.maintenance.load_order_facts`.
    """
    t = ShopTables(spark, root)
    schema = maintenance.stored_fact_schema(t)
    have = maintenance.read_table_or_none(spark, f"{path}/lines", schema)
    # The lines are looked for by their ids alone; only those found are joined with everything else.
    paid = paid_orders(t.trade_orders).select(F.col("id").alias("order_id"), F.to_date(epoch_to_local("created_at")).alias("order_date"))
    line_ids = t.sub_orders.select(F.col("id").alias("sub_order_id"), "order_id")
    missing = stored(line_ids.join(paid, "order_id").join(
        have.select("order_date", "sub_order_id"), ["order_date", "sub_order_id"], "left_anti").distinct(), "lacking-line-ids")
    orders = t.trade_orders.join(missing.select(F.col("order_id").alias("id")).distinct(), "id", "left_semi")
    lines = t.sub_orders.join(missing.select(F.col("sub_order_id").alias("id"), "order_id"), ["id", "order_id"], "left_semi")
    lacking = stored(maintenance.dated_order_facts(t, orders=orders, lines=lines).select(*schema.names), "lacking-fact-lines")
    if before_adding is not None:
        before_adding(lacking)
    maintenance.add_fact_lines(lacking, path)
    added = lacking.groupBy(F.col("order_date").alias("day")).agg(
        F.count("*").alias("missing_lines"), F.count_distinct("order_id").alias("missing_orders"))
    lines = maintenance.read_order_facts(spark, path, schema) \
        .join(lacking.select("order_date").distinct(), "order_date", "left_semi") \
        .join(lacking.select("order_date", "sub_order_id", F.lit(True).alias("added")), ["order_date", "sub_order_id"], "left")
    cents = F.col("sku_unit_price") * F.col("sku_amount") + F.col("order_delivery_price")
    before = F.col("added").isNull()
    payments = lines.where(kpis.finance_qualifies()).groupBy(F.col("order_date").alias("day"), "pay_id").agg(
        F.sum(F.when(before, cents)).alias("cents_before"), F.sum(cents).alias("cents_after"), F.bool_or(before).alias("before"))
    sales = payments.groupBy("day").agg(
        F.sum("cents_before").alias("cents_before"), F.sum("cents_after").alias("cents_after"),
        F.count_if("before").alias("order_cnt_before"), F.count("*").alias("order_cnt_after"))
    zero = F.lit(0)
    return added.join(sales, "day", "left").select(
        "day", "missing_lines", "missing_orders",
        *(cents_to_units(F.coalesce(f"cents_{when}", zero)).alias(f"gmv_{when}") for when in ("before", "after")),
        *(F.coalesce(f"order_cnt_{when}", zero).alias(f"order_cnt_{when}") for when in ("before", "after")))


ALARM_SCHEMA = "day date, consignee_phone string, line_cnt bigint"


def alarm_for_yesterday(spark: SparkSession, root: str, path: str, as_of=None) -> DataFrame:
    """Append yesterday's phone alerts to the alert table at ``path``, once per day.

    A day already delivered is not written again, so a rerun adds nothing.
    """
    clock = resolve_as_of(spark, as_of)
    day = to_date(clock) - dt.timedelta(days=1)
    stored = read_or_empty(spark, path, ALARM_SCHEMA)
    last = high_water_mark(stored, "day", None)
    if last is None or last < day:
        t = ShopTables(spark, root)
        lo, hi = local_instant_epoch(day), local_instant_epoch(day + dt.timedelta(days=1))
        orders = t.trade_orders.where((F.col("created_at") >= lo) & (F.col("created_at") < hi))
        alerts = fulfilment.phone_alarm_of(fact_lines(t, groups=False, orders=orders), day=day)
        alerts.select("day", "consignee_phone", "line_cnt").write.mode("append").parquet(path)
    return read_or_empty(spark, path, ALARM_SCHEMA)



# ---------------------------------------------------------------- jobs


def order_facts_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The fact table kept by the incremental load after a first (full) run and a second run,
    which reads from one day before the newest stored order and patches stored lines."""
    path = fresh_dir(spark, "order-facts")
    maintenance.load_order_facts(spark, root, path)
    return maintenance.load_order_facts(spark, root, path)


def daily_kpis_history(spark: SparkSession, root: str) -> DataFrame:
    """The daily KPI table after a run on 2018-06-21 and another on 2018-07-01."""
    path = fresh_dir(spark, "daily-kpis")
    append_daily_kpis(spark, root, path, as_of="2018-06-21 00:00:00")
    return append_daily_kpis(spark, root, path, as_of="2018-07-01 00:00:00")


def platform_kpis_history(spark: SparkSession, root: str) -> DataFrame:
    """The platform KPI table after a run on 2018-06-21 and another on 2018-07-01."""
    path = fresh_dir(spark, "platform-kpis")
    append_platform_kpis(spark, root, path, as_of="2018-06-21 00:00:00")
    return append_platform_kpis(spark, root, path, as_of="2018-07-01 00:00:00")


def logistics_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The logistics table after a run on 2018-07-01 and a second one a week later, which upserts
    changed tracking and ages the open rows it did not touch."""
    path = fresh_dir(spark, "logistics")
    refresh_logistics(spark, root, path, as_of="2018-07-01 00:00:00")
    return refresh_logistics(spark, root, path, as_of="2018-07-08 00:00:00")
