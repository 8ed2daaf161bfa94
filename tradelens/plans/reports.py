"""Parameterised table reports, filters, paging, scalar metrics, charts and period tables
over the shop's extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.calendar import to_date
from tradelens.functions.money import MONEY, cents_to_units
from tradelens.functions.time import business_date, local_instant_epoch, ntz, parse_two_digit_year
from tradelens.operators.reports import (
    Param,
    Series,
    daily_series,
    filter_contains,
    filter_date_range,
    filter_number_range,
    paginate,
    param_query,
    period_bounds,
    period_report,
    scalar_metric,
    summary_row,
    with_row_count,
)
from tradelens.plans.warehouse import FACT_LINES_SQL, fact_lines, local_time_sql
from tradelens.settings import resolve_as_of
from tradelens.sources.tables import ShopTables

# Terminals of the visitor documents that map to a sales platform.
PLATFORM_TERMINALS = ("couple", "jingxuan", "ios", "android", "wap")


def table_report_of(facts: DataFrame, start, end, contains: str, page: int = 2, size: int = 20) -> DataFrame:
    """Fact lines of ``[start, end)`` whose SKU name contains ``contains``: counted, sorted by line
    total (descending, then line id), one page with a sum row; every row carries the count."""
    base = facts.where((F.col("order_at") >= ntz(start)) & (F.col("order_at") < ntz(end)))
    rows = filter_contains(base, "sku", contains).select(
        "sub_order_id", "order_at", "merchant", "sku", "sku_amount", "sku_total_price",
        cents_to_units("sku_total_price").alias("sku_total"))
    page_rows = paginate(rows, [("sku_total_price", True), ("sub_order_id", False)], page, size).drop("sku_total_price")
    report = summary_row(page_rows, ["sku_amount", "sku_total"])
    return with_row_count(report, rows).select(
        "position", "is_total", "sub_order_id", "order_at", "merchant", "sku",
        F.col("sku_amount").cast("bigint").alias("sku_amount"), F.col("sku_total").cast(MONEY).alias("sku_total"),
        "total_rows")


def table_report(spark: SparkSession, root: str) -> DataFrame:
    """June 2018 rice-cooker lines, page 2 of 20, with a sum row and the filtered count."""
    facts = fact_lines(ShopTables(spark, root), groups=False)
    return table_report_of(facts, dt.date(2018, 6, 1), dt.date(2018, 7, 1), "电饭煲")


# A stored report: paid orders of one merchant in a date range above a minimum delivery fee.
# Business time is UTC+8, so 08:00 of 1970-01-01 is second 0, whatever the session's time zone.
MERCHANT_ORDERS_REPORT = """
SELECT id AS order_id, merchant_id, status, created_at, delivery_price
FROM {orders}
WHERE merchant_id = :merchant AND delivery_price >= :min_fee
  AND created_at >= timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 08:00:00', to_timestamp_ntz(:start))
  AND created_at < timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 08:00:00', to_timestamp_ntz(:end))
  AND status IN (2, 3, 5, 6, 7, 8, 9)
"""

MERCHANT_ORDERS_PARAMS = {
    "merchant": Param("int", 1007),
    "min_fee": Param("int", 0),
    "start": Param("date", "2018-06-01"),
    "end": Param("date", "today"),
}


def merchant_orders_report(spark: SparkSession, root: str, values=None, as_of=None) -> DataFrame:
    """The stored merchant-orders report with validated parameters (``end`` defaults to today)."""
    orders = ShopTables(spark, root).trade_orders
    clock = resolve_as_of(spark, as_of)
    return param_query(spark, MERCHANT_ORDERS_REPORT, MERCHANT_ORDERS_PARAMS,
                       values if values is not None else {"min_fee": "500", "end": "yesterday"}, clock, {"orders": orders})


def sku_name_filter(spark: SparkSession, root: str, text: str = "  进口%xl ") -> DataFrame:
    """SKUs whose name contains the (trimmed, case-insensitive, wildcard) text."""
    skus = ShopTables(spark, root).skus
    return filter_contains(skus, "sku_name", text).select("id", "sku_name")


def fact_range_filter(spark: SparkSession, root: str) -> DataFrame:
    """Fact lines with a total of 100-500 units placed from 1 June to 10 June 2018 00:00, bounds included."""
    facts = fact_lines(ShopTables(spark, root), groups=False)
    kept = filter_date_range(filter_number_range(facts, "sku_total_price", 10000, 50000), "order_at",
                             dt.date(2018, 6, 1), dt.date(2018, 6, 10))
    return kept.select("sub_order_id", "order_at", "sku_total_price")


def sorted_sku_page(spark: SparkSession, root: str, page: int = 3, size: int = 20) -> DataFrame:
    """SKUs by settlement price (NULLs first), ties by id: one page."""
    skus = ShopTables(spark, root).skus.select("id", "settlement_price")
    return paginate(skus, [("settlement_price", False), ("id", False)], page, size)


def merchant_summary_row(spark: SparkSession, root: str, size: int = 20) -> DataFrame:
    """The first page of merchants by id with a row summing their commission rates."""
    merchants = ShopTables(spark, root).merchants.select("id", "name", "service_rate")
    page = paginate(merchants, [("id", False)], 1, size).drop("position")
    out = summary_row(page, ["service_rate"])
    return out.select("is_total", "id", "name", F.col("service_rate").cast("decimal(18,4)").alias("service_rate"))


def scalar_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Single-value metrics: June refunds, iOS visitor documents, orders placed in 2019."""
    t = ShopTables(spark, root)
    june = (local_instant_epoch("2018-06-01 00:00:00"), local_instant_epoch("2018-07-01 00:00:00"))
    y2019 = (local_instant_epoch("2019-01-01 00:00:00"), local_instant_epoch("2020-01-01 00:00:00"))
    refunds = t.refunds.where((F.col("refund_status") == 3) & (F.col("refunded_time") >= june[0])
                              & (F.col("refunded_time") < june[1]))
    docs = t.traffic.where(F.col("terminal") == "ios")
    orders = t.trade_orders.where((F.col("created_at") >= y2019[0]) & (F.col("created_at") < y2019[1]))
    return scalar_metric(refunds, "refunds_june").unionByName(scalar_metric(docs, "ios_documents")) \
        .unionByName(scalar_metric(orders, "orders_2019"))


def daily_series_chart(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    """Orders, GMV and refunds per day for the ``days`` days ending yesterday."""
    t = ShopTables(spark, root)
    last = to_date(resolve_as_of(spark, as_of)) - dt.timedelta(days=1)
    first = last - dt.timedelta(days=days - 1)
    lo, hi = local_instant_epoch(first), local_instant_epoch(last + dt.timedelta(days=1))
    window_orders = t.trade_orders.where((F.col("created_at") >= lo) & (F.col("created_at") < hi))
    facts = fact_lines(t, groups=False, orders=window_orders)
    refunds = t.refunds.where((F.col("refunded_time") >= lo) & (F.col("refunded_time") < hi)) \
        .withColumn("day", business_date("refunded_time"))
    return daily_series(spark, [
        Series("orders", facts, "day", F.count_distinct("order_id"), 0),
        Series("gmv", facts, "day", F.sum(cents_to_units("sku_total_price")), None),
        Series("refunds", refunds, "day", F.count("*"), 0),
    ], first, last)


def period_measures() -> list:
    """Distinct orders, distinct buyers and GMV of fact lines."""
    return [
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.count_distinct("user_id").cast("bigint").alias("buyers"),
        F.sum(cents_to_units("sku_total_price")).cast(MONEY).alias("gmv"),
    ]


def _period_report(spark, root, as_of, spans, cumulative):
    periods = period_bounds(as_of, spans, "month", natural=True, cumulative=cumulative)
    lo, hi = min(p[1] for p in periods), max(p[2] for p in periods)
    t = ShopTables(spark, root)
    orders = t.trade_orders.where((F.col("created_at") >= local_instant_epoch(lo))
                                  & (F.col("created_at") < local_instant_epoch(hi)))
    facts = fact_lines(t, groups=False, orders=orders)
    return period_report(facts, "order_at", periods, period_measures())


def monthly_period_report(spark: SparkSession, root: str, as_of="2018-06-15 12:00:00", spans=(3, 2, 1)) -> DataFrame:
    """Orders, buyers and GMV over back-to-back 3, 2 and 1 calendar months ending at next month's start."""
    return _period_report(spark, root, as_of, list(spans), cumulative=False)


def cumulative_period_report(spark: SparkSession, root: str, as_of="2018-06-15 12:00:00", spans=(3, 2, 1)) -> DataFrame:
    """As :func:`monthly_period_report`, every period ending at the anchor."""
    return _period_report(spark, root, as_of, list(spans), cumulative=True)


def scan_traffic_documents(spark: SparkSession, root: str, month=dt.date(2018, 6, 1),
                           terminals=PLATFORM_TERMINALS) -> DataFrame:
    """Visitor documents of one month and the platform terminals, with parsed dates."""
    docs = ShopTables(spark, root).traffic
    day = parse_two_digit_year("date")
    nxt = dt.date(month.year + (month.month == 12), month.month % 12 + 1, 1)
    return docs.where(F.col("terminal").isin(*terminals)).select(
        "doc_id", day.alias("day"), "terminal", "total_cnt", "valid_cnt"
    ).where((F.col("day") >= F.lit(month.isoformat()).cast("date")) & (F.col("day") < F.lit(nxt.isoformat()).cast("date")))


# ---------------------------------------------------------------- reference SQL

TABLE_REPORT_SQL = f"""
WITH {FACT_LINES_SQL.strip()},
r AS (SELECT sub_order_id, order_at, merchant, sku, sku_amount, sku_total_price,
             CAST(sku_total_price AS DECIMAL(20,0)) / 100 AS sku_total
      FROM fact_lines WHERE order_at >= TIMESTAMP '2018-06-01' AND order_at < TIMESTAMP '2018-07-01'
        AND sku ILIKE '%电饭煲%'),
n AS (SELECT COUNT(*) AS total_rows FROM r),
p AS (SELECT * FROM (SELECT *, row_number() OVER (ORDER BY sku_total_price DESC, sub_order_id) AS position FROM r)
      WHERE position BETWEEN 21 AND 40)
SELECT position::INTEGER AS position, false AS is_total, sub_order_id, order_at, merchant, sku, sku_amount,
       sku_total::DECIMAL(18,2) AS sku_total, (SELECT total_rows FROM n) AS total_rows FROM p
UNION ALL
SELECT NULL, true, NULL, NULL, NULL, NULL, COALESCE(SUM(sku_amount), 0), COALESCE(SUM(sku_total), 0)::DECIMAL(18,2),
       (SELECT total_rows FROM n) FROM p
"""

FILTER_CONTAINS_SQL = "SELECT id, sku_name FROM skus WHERE sku_name ILIKE '%进口%xl%'"

FILTER_RANGES_SQL = f"""
WITH {FACT_LINES_SQL.strip()}
SELECT sub_order_id, order_at, sku_total_price FROM fact_lines
WHERE sku_total_price BETWEEN 10000 AND 50000 AND order_at BETWEEN TIMESTAMP '2018-06-01' AND TIMESTAMP '2018-06-10'
"""

SORTED_PAGE_SQL = """
SELECT * FROM (SELECT row_number() OVER (ORDER BY settlement_price ASC NULLS FIRST, id)::INTEGER AS position,
                      id, settlement_price FROM skus) WHERE position BETWEEN 41 AND 60
"""

SUMMARY_ROW_SQL = """
WITH p AS (SELECT id, name, service_rate FROM merchants ORDER BY id LIMIT 20)
SELECT false AS is_total, id, name, service_rate::DECIMAL(18,4) AS service_rate FROM p
UNION ALL SELECT true, NULL, NULL, round(COALESCE(SUM(service_rate), 0), 2)::DECIMAL(18,4) FROM p
"""

SCALAR_METRICS_SQL = """
SELECT 'refunds_june' AS metric, COUNT(*) AS value FROM refunds WHERE refund_status = 3
  AND refunded_time >= epoch(TIMESTAMP '2018-05-31 16:00:00') AND refunded_time < epoch(TIMESTAMP '2018-06-30 16:00:00')
UNION ALL SELECT 'ios_documents', COUNT(*) FROM traffic WHERE terminal = 'ios'
UNION ALL SELECT 'orders_2019', COUNT(*) FROM trade_orders
  WHERE created_at >= epoch(TIMESTAMP '2018-12-31 16:00:00') AND created_at < epoch(TIMESTAMP '2019-12-31 16:00:00')
"""

DAILY_SERIES_SQL = f"""
WITH {FACT_LINES_SQL.strip()},
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2018-06-01', DATE '2018-07-01', INTERVAL 1 DAY) t(d)),
o AS (SELECT day, COUNT(DISTINCT order_id) AS n, SUM(CAST(sku_total_price AS DECIMAL(20,0)) / 100) AS g
      FROM fact_lines GROUP BY day),
r AS (SELECT CAST({local_time_sql('refunded_time')} AS DATE) AS day, COUNT(*) AS n FROM refunds GROUP BY 1)
SELECT 'orders' AS series, d.day, COALESCE(o.n, 0)::DECIMAL(18,2) AS value FROM days d LEFT JOIN o USING (day)
UNION ALL SELECT 'gmv', d.day, o.g::DECIMAL(18,2) FROM days d LEFT JOIN o USING (day)
UNION ALL SELECT 'refunds', d.day, COALESCE(r.n, 0)::DECIMAL(18,2) FROM days d LEFT JOIN r USING (day)
"""


def period_sql(cumulative: bool) -> str:
    """Reference SQL of the 3-2-1 month period report anchored at 2018-07-01."""
    ends = ("2018-07-01", "2018-07-01", "2018-07-01") if cumulative else ("2018-04-01", "2018-06-01", "2018-07-01")
    return f"""
WITH {FACT_LINES_SQL.strip()},
p AS (SELECT * FROM (VALUES (1, DATE '2018-01-01', DATE '{ends[0]}'), (2, DATE '2018-04-01', DATE '{ends[1]}'),
                            (3, DATE '2018-06-01', DATE '{ends[2]}')) v(period_idx, start_date, end_date)),
r AS (
  SELECT p.period_idx::INTEGER AS period_idx, p.start_date, p.end_date, COUNT(DISTINCT f.order_id) AS orders,
         COUNT(DISTINCT f.user_id) AS buyers, SUM(CAST(f.sku_total_price AS DECIMAL(20,0)) / 100)::DECIMAL(18,2) AS gmv
  FROM p JOIN fact_lines f ON f.order_at >= CAST(p.start_date AS TIMESTAMP) AND f.order_at < CAST(p.end_date AS TIMESTAMP)
  GROUP BY ALL
)
SELECT * FROM r
UNION ALL SELECT NULL, NULL, NULL, SUM(orders), SUM(buyers), SUM(gmv)::DECIMAL(18,2) FROM r
"""


PERIOD_REPORT_SQL = period_sql(False)
PERIOD_REPORT_CUMULATIVE_SQL = period_sql(True)

SCAN_TRAFFIC_SQL = """
SELECT doc_id, TRY_CAST(try_strptime('20' || date, '%Y-%m-%d') AS DATE) AS day, terminal, total_cnt, valid_cnt
FROM traffic WHERE terminal IN ('couple', 'jingxuan', 'ios', 'android', 'wap')
  AND TRY_CAST(try_strptime('20' || date, '%Y-%m-%d') AS DATE) BETWEEN DATE '2018-06-01' AND DATE '2018-06-30'
"""

