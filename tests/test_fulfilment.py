"""Tracking, logistics, backlog and alerts against reference SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from tradelens.plans import fulfilment as f
from tradelens.plans.kpis import FACT_LINES_SQL

ORDER_ALARM_SQL = f"""WITH {FACT_LINES_SQL.strip()}
SELECT day, consignee_phone, COUNT(*) AS line_cnt FROM fact_lines GROUP BY ALL HAVING COUNT(*) > 30"""

CASES = [
    (f.tracking_events, f.TRACKING_EVENTS_SQL),
    (f.delivery_info_update, f.DELIVERY_INFO_SQL),
    (f.logistics_update, f.LOGISTICS_UPDATE_SQL),
    (f.fully_refunded_orders, f.FULLY_REFUNDED_SQL),
    (f.logistics_ageing, f.LOGISTICS_AGEING_SQL),
    (f.unshipped_backlog_snapshot, f.UNSHIPPED_BACKLOG_SQL),
    (f.export_csv, f.EXPORT_CSV_SQL),
    (f.order_alarm, ORDER_ALARM_SQL),
    (f.phone_bursts, f.PHONE_BURSTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("scale", ["small_root", "odd_root"])
def test_matches_reference_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_same_rows(job(spark, root), root, sql)


def test_parse_events_rejects_non_arrays(spark):
    # Made-up tracking messages: a valid array, a lone object, truncated JSON and NULL.
    rows = [(1, '[{"time": "2018-06-02 10:00:00", "context": "签收"}, {"time": "2018-06-01 09:00:00", "context": "揽收"}]'),
            (2, '{"time": "2018-06-01 09:00:00", "context": "x"}'),
            (3, '[{"time": "2018-06-01 09:00:00", "cont'),
            (4, None)]
    df = spark.createDataFrame(rows, "order_id bigint, msg string")
    events = f.tracking_events_of(df).orderBy("seq").collect()
    assert [(e["order_id"], e["seq"], e["context"]) for e in events] == [(1, 1, "揽收"), (1, 2, "签收")]


def test_alarm_threshold_is_strict(spark):
    import datetime as dt

    day = dt.date(2018, 6, 1)
    rows = [(day, "13800000000")] * 30 + [(day, "13900000000")] * 31 + [(day, None)] * 31
    facts = spark.createDataFrame(rows, "day date, consignee_phone string")
    got = sorted((r["consignee_phone"] or "", r["line_cnt"]) for r in f.phone_alarm_of(facts).collect())
    assert got == [("", 31), ("13900000000", 31)]


def test_bursts_cross_midnight_and_end_after_a_quiet_day(spark):
    # Made-up lines at given hours: "a" orders around midnight, "b" never enough at once, and no phone twice.
    hours = {"a": [22] * 20 + [26] * 11, "b": [0] * 30 + [24] * 30, None: [0] * 31 + [24] + [100] * 40}
    rows = [(phone, h * 3600 + 59 - 8 * 3600) for phone, at in hours.items() for h in at]
    found = f.phone_bursts_of(spark.createDataFrame(rows, "consignee_phone string, order_ts bigint")).collect()
    days = sorted((r["consignee_phone"] or "", r["from_hour"].isoformat(), r["to_hour"].isoformat(), r["peak_lines"]) for r in found)
    assert days == [
        ("", "1970-01-01T00:00:00", "1970-01-01T00:00:00", 31),
        ("", "1970-01-05T04:00:00", "1970-01-05T04:00:00", 40),
        ("a", "1970-01-01T22:00:00", "1970-01-02T02:00:00", 31),
    ]
