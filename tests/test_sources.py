"""Sources and sinks: named sources, appends, overwrites, documents, logs and delimited round trips."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradelens.sources import files
from tradelens.sources.tables import scan_table


def test_scan_table_by_source(spark, small_root):
    sources = {"extracts": {"format": "parquet", "path": small_root}, "session": {"format": "catalog"}}
    orders = scan_table(spark, sources, "extracts", "trade_orders")
    assert orders.count() > 0
    orders.createOrReplaceTempView("orders_view")
    paid = scan_table(spark, sources, "session", "SELECT id FROM orders_view WHERE status IN (2, 3)")
    assert paid.count() == orders.where(F.col("status").isin(2, 3)).count()
    with pytest.raises(KeyError):
        scan_table(spark, sources, "missing", "trade_orders")


def test_append_and_overwrite(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    files.sink_append(df, path, as_of="2018-07-01 00:00:00")
    files.sink_append(df, path, as_of="2018-07-02 00:00:00")
    back = spark.read.parquet(path)
    assert back.count() == 4
    assert {r["sync_at"] for r in back.collect()} == {dt.datetime(2018, 7, 1), dt.datetime(2018, 7, 2)}
    assert files.replace_snapshot(df, f"{scratch_dir}/o").count() == 2
    assert files.replace_snapshot(df.limit(1), f"{scratch_dir}/o").count() == 1
    assert files.replace_snapshot(df.limit(0), f"{scratch_dir}/o").count() == 0


def test_csv_round_trip_keeps_awkward_text(spark, scratch_dir):
    # Made-up text with delimiters, quotes, tabs, line breaks, padding, emoji and empty values.
    rows = [(1, 'a,b "c"', " padded ", "x\ty", 7), (2, "line\r\nbreak", "", None, 7), (3, "全角　空格 🙂", "k", "v", 8)]
    df = spark.createDataFrame(rows, "id bigint, a string, b string, c string, key bigint")
    files.write_csv(df, f"{scratch_dir}/csv", partition_by=["key"])
    back = files.read_csv(spark, f"{scratch_dir}/csv", df.schema)
    assert sorted(tuple(r) for r in back.select(*df.columns).collect()) == sorted(rows)


def test_documents_with_declared_schema(spark, scratch_dir):
    schema = StructType.fromDDL("doc_id string, date string, terminal string, total_cnt bigint, valid_cnt bigint")
    docs = spark.createDataFrame([("a", "18-06-01", "ios", 5, None), ("b", "18-06-02", "wap", 7, 3)], schema)
    files.write_documents(docs, f"{scratch_dir}/docs")
    got = files.read_documents(spark, f"{scratch_dir}/docs", schema, F.col("terminal") == "ios").collect()
    assert [tuple(r) for r in got] == [("a", "18-06-01", "ios", 5, None)]


def test_scan_logs_matches_day_and_pattern(spark, scratch_dir):
    for host in ("web1", "web2"):
        spark.createDataFrame([("GET /a 200",), ("GET /b 404",)], "value string").coalesce(1) \
            .write.text(f"{scratch_dir}/logs/{host}/access-2018-06-30.log")
        spark.createDataFrame([("GET /c 200",)], "value string").coalesce(1) \
            .write.text(f"{scratch_dir}/logs/{host}/access-2018-06-29.log")
    got = files.scan_logs(spark, f"{scratch_dir}/logs", "2018-06-30", pattern=" 200$").collect()
    assert sorted(r["line"] for r in got) == ["GET /a 200", "GET /a 200"]
    assert len({r["path"] for r in got}) == 2


def test_command_line_lists_and_runs_jobs(spark, small_root, scratch_dir, capsys):
    from tradelens.__main__ import available_jobs, main

    jobs = available_jobs()
    assert {"daily_finance", "order_facts_load", "stream_daily_finance", "kpi_scorecard"} <= set(jobs)
    assert main(["--list"]) == 0
    assert main(["daily_registrations", small_root, f"{scratch_dir}/regs"]) == 0
    assert spark.read.parquet(f"{scratch_dir}/regs").count() > 0
