"""Structured Streaming forms of the fact load, daily finance, phone alerts, tracking upserts
and refund patches.

Every job reads one extract as a file stream (new files are new micro-batches),
joins it with the other extracts read whole, and keeps its progress in a
checkpoint under the session's shared folder, so a stopped job resumes where
it left off. Jobs that patch stored rows do it in ``foreachBatch`` with
idempotent merges written as table versions, so a replayed batch changes
nothing. Windowed jobs use an event-time watermark of one day: a business day
is emitted once, after the newest event seen is a day past the day's end.

Event time: epoch seconds shifted by the business offset become a timestamp
whose UTC wall clock is business time, so tumbling ``1 day`` windows are
business days whatever the session time zone.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.money import MONEY, cents_to_units
from tradelens.functions.time import epoch_to_local, tz_offset_seconds
from tradelens.plans.fulfilment import ALARM_THRESHOLD, delivery_info_of
from tradelens.plans.kpis import finance_qualifies
from tradelens.plans.loads import delivery_info_table
from tradelens.plans.warehouse import FACT_COLUMNS, fact_lines, line_profit, order_facts, refund_times
from tradelens.settings import BUSINESS_TZ
from tradelens.sources.storage import VersionedTable, fresh_dir
from tradelens.sources.tables import SCHEMAS, ShopTables

LATENESS = "1 day"


def stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """One extract as a file stream with its declared schema.

    The path pattern matches the table whether it is stored as one file or as
    a folder of part files.
    """
    path = f"{root.rstrip('/')}/{name}.parque[t]"
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def event_time(epoch: Column, tz: str = BUSINESS_TZ) -> Column:
    """Epoch seconds as a timestamp whose UTC wall clock is business time."""
    return F.timestamp_seconds(epoch + F.lit(tz_offset_seconds(tz)))


def window_day(window: str = "window") -> Column:
    """The business date of a one-day window built on :func:`event_time`."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(f"{window}.start")) / 86400).cast("int"))


def run_to_end(writer, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop; progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# ---------------------------------------------------------------- copies


def stream_copy_to(spark: SparkSession, root: str, name: str, base: str) -> DataFrame:
    """Copy an extract's new files into ``<base>/copy`` as a stream; returns the copy.

    The checkpoint records which source files were read and the file sink which
    batches were committed, so a stopped copy resumes without loss or repeats
    and a rerun with nothing new adds nothing.
    """
    out = f"{base}/copy"
    run_to_end(stream_table(spark, root, name).writeStream.format("parquet").option("path", out),
               f"{base}/_checkpoint")
    return _read_output(spark, out, SCHEMAS[name])


# ---------------------------------------------------------------- fact load


def stream_order_facts_to(spark: SparkSession, root: str, base: str, tz: str = BUSINESS_TZ,
                          files_per_batch: int | None = None) -> DataFrame:
    """Stream new order lines into the fact table at ``<base>/facts`` (partitioned by order date).

    Each line id is added once: a batch drops repeats within itself and ids
    already stored, so repeats arriving later and replayed batches add
    nothing. The other extracts are read only over the batch's order-id range.
    Returns the stored table.
    """
    t = ShopTables(spark, root)
    table = f"{base}/facts"
    schema = order_facts(t, tz, lines=t.sub_orders.limit(0)).select(
        *FACT_COLUMNS, F.to_date("order_at").alias("order_date")).schema
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy("order_date").parquet(table)

    def add_lines(batch: DataFrame, batch_id: int) -> None:
        bounds = batch.agg(F.min("order_id"), F.max("order_id")).first()
        if bounds[0] is None:
            return
        fresh = order_facts(t, tz, lines=batch.dropDuplicates(["id"]), order_ids=(bounds[0], bounds[1])).select(
            *FACT_COLUMNS, F.to_date("order_at").alias("order_date"))
        # A stored copy of a line sits in the same order-date partition, so joining on the date as
        # well lets dynamic partition pruning read only the days this batch touches.
        stored = spark.read.schema(schema).parquet(table).select("order_date", "sub_order_id")
        new = fresh.join(stored, ["order_date", "sub_order_id"], "left_anti")
        new.hint("rebalance", "order_date").write.mode("append").partitionBy("order_date").parquet(table)

    run_to_end(stream_table(spark, root, "sub_orders", files_per_batch).writeStream.foreachBatch(add_lines),
               f"{base}/_checkpoint")
    return spark.read.schema(schema).parquet(table).drop("order_date")


def stream_order_facts(spark: SparkSession, root: str) -> DataFrame:
    """The fact table after streaming every order line."""
    facts = stream_order_facts_to(spark, root, fresh_dir(spark, "stream-order-facts"))
    return facts.select("sub_order_id", "order_id", "order_at", "pay_id", "user_id", "sku_id", "source",
                        "platform_coupon_id", "refund_at")


# ---------------------------------------------------------------- windowed jobs


def _streamed_facts(spark: SparkSession, root: str, tz: str, files_per_batch: int | None = None) -> DataFrame:
    """Streamed fact lines with event time, watermarked, each line id once."""
    t = ShopTables(spark, root)
    facts = fact_lines(t, tz=tz, lines=stream_table(spark, root, "sub_orders", files_per_batch), dedupe=False)
    return facts.withColumn("event_time", event_time(F.col("order_ts"), tz)) \
        .withWatermark("event_time", LATENESS).dropDuplicatesWithinWatermark(["sub_order_id"])


def stream_daily_finance_to(spark: SparkSession, root: str, base: str, tz: str = BUSINESS_TZ,
                            files_per_batch: int | None = None) -> DataFrame:
    """Daily finance over the line stream, one row per closed business day.

    Two chained windowed aggregations: the first keeps one row per (day,
    payment) in state until the day closes, the second sums a closed day's
    payments (so payments are counted exactly, not estimated). The file sink
    records committed batches, so a restarted stream never writes a day twice.
    """
    lines = _streamed_facts(spark, root, tz, files_per_batch).where(finance_qualifies())
    per_payment = lines.groupBy(F.window("event_time", "1 day").alias("pay_window"), "pay_id").agg(
        F.sum(F.col("sku_unit_price") * F.col("sku_amount") + F.col("order_delivery_price")).alias("gmv_cents"),
        F.sum(line_profit()).alias("gross"),
        F.sum("platform_discount").alias("discount_cents"),
    )
    per_day = per_payment.groupBy(F.window(F.window_time("pay_window"), "1 day")).agg(
        F.sum("gmv_cents").alias("gmv_cents"), F.sum("gross").alias("gross"),
        F.sum("discount_cents").alias("discount_cents"), F.count("*").alias("order_cnt"))
    days = per_day.select(
        window_day().alias("day"), cents_to_units("gmv_cents").alias("gmv"),
        F.col("gross").cast(MONEY).alias("gross_profit"),
        (F.col("gross") - cents_to_units("discount_cents")).cast(MONEY).alias("net_profit"),
        F.col("order_cnt").cast("bigint").alias("order_cnt"))
    out = f"{base}/days"
    run_to_end(days.writeStream.outputMode("append").format("parquet").option("path", out), f"{base}/_checkpoint")
    return _read_output(spark, out, "day date, gmv decimal(18,2), gross_profit decimal(18,2), "
                                    "net_profit decimal(18,2), order_cnt bigint")


def stream_daily_finance(spark: SparkSession, root: str) -> DataFrame:
    """Daily finance emitted for each closed business day of the line stream."""
    return stream_daily_finance_to(spark, root, fresh_dir(spark, "stream-daily-finance"))


def stream_order_alarm_to(spark: SparkSession, root: str, base: str, threshold: int = ALARM_THRESHOLD,
                          tz: str = BUSINESS_TZ, files_per_batch: int | None = None) -> DataFrame:
    """Phones with more than ``threshold`` lines in a closed business day, appended as days close."""
    lines = _streamed_facts(spark, root, tz, files_per_batch)
    alerts = lines.groupBy(F.window("event_time", "1 day"), "consignee_phone").agg(F.count("*").alias("line_cnt")) \
        .where(F.col("line_cnt") > threshold) \
        .select(window_day().alias("day"), "consignee_phone", "line_cnt")
    out = f"{base}/alerts"
    run_to_end(alerts.writeStream.outputMode("append").format("parquet").option("path", out), f"{base}/_checkpoint")
    return _read_output(spark, out, "day date, consignee_phone string, line_cnt bigint")


def stream_order_alarm(spark: SparkSession, root: str) -> DataFrame:
    """Phone alerts for each closed business day of the line stream."""
    return stream_order_alarm_to(spark, root, fresh_dir(spark, "stream-order-alarm"))


def _read_output(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows a stream's file sink committed at ``path`` (empty when it wrote nothing)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


# ---------------------------------------------------------------- upserts and patches


def stream_tracking_latest_to(spark: SparkSession, root: str, base: str, tz: str = BUSINESS_TZ,
                              files_per_batch: int | None = None) -> DataFrame:
    """Keep the delivery-info table current: each tracking batch appends its rows, and of an order
    the row with the newest update counts, so a replayed batch changes nothing. Returns the current table."""
    t = ShopTables(spark, root)
    table = delivery_info_table(spark, root, f"{base}/delivery_info")

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        table.append(delivery_info_of(t.trade_orders, t.merchants, batch, tz))

    run_to_end(stream_table(spark, root, "delivery_messages", files_per_batch).writeStream.foreachBatch(upsert_batch),
               f"{base}/_checkpoint")
    return table.read()


def stream_tracking_latest(spark: SparkSession, root: str) -> DataFrame:
    """The delivery-info table after streaming every tracking row."""
    info = stream_tracking_latest_to(spark, root, fresh_dir(spark, "stream-tracking"))
    return info.select("order_id", "delivery_status", "updated_at", "package_time", "delivery_time", "finish_time")


def stream_refund_patch_to(spark: SparkSession, root: str, base: str, tz: str = BUSINESS_TZ,
                           files_per_batch: int | None = None) -> DataFrame:
    """Patch refund times onto stored lines as refunds stream in: a refund sets its line, or every
    line of its order when it names none, keeping the later time. Stored lines only; nothing is
    inserted. Returns the stored lines."""
    t = ShopTables(spark, root)
    table = VersionedTable(spark, f"{base}/lines")
    if table.current_version() is None:
        lines = t.sub_orders.dropDuplicates(["id"]).select(
            F.col("id").alias("sub_order_id"), "order_id", F.lit(None).cast("timestamp_ntz").alias("refund_at"))
        table.write(lines, 0)

    def patch(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        current = table.current_version()
        if current is not None and current >= version:
            return
        by_line, by_order = refund_times(batch)
        stored = table.read()
        hits = stored.select("sub_order_id", "order_id") \
            .join(by_line.select("sub_order_id", "line_refund_time"), "sub_order_id", "left") \
            .join(by_order.select("order_id", "order_refund_time"), "order_id", "left") \
            .select("sub_order_id", epoch_to_local(F.greatest("line_refund_time", "order_refund_time"), tz)
                    .alias("new_refund_at")).where(F.col("new_refund_at").isNotNull())
        merged = stored.join(hits, "sub_order_id", "left").select(
            "sub_order_id", "order_id", F.greatest("refund_at", "new_refund_at").alias("refund_at"))
        table.write(merged, version)

    run_to_end(stream_table(spark, root, "refunds", files_per_batch).writeStream.foreachBatch(patch),
               f"{base}/_checkpoint")
    return table.read()


def stream_refund_patch(spark: SparkSession, root: str) -> DataFrame:
    """Refund times of stored lines after streaming every refund."""
    lines = stream_refund_patch_to(spark, root, fresh_dir(spark, "stream-refund-patch"))
    return lines.where(F.col("refund_at").isNotNull()).select("sub_order_id", "refund_at")

