"""Parcels that stop moving, watched over the stream of carrier callbacks.

The stream's state keeps each parcel's movements, so callbacks may arrive late, twice
or in any order: its stalls are worked out anew when a movement is added. A timer fires
when a parcel has been silent for too long, without waiting for its next callback.

The stream's clock comes from the runs, not from the callbacks: every run adds its
time to a small stream of its own, which alone moves the watermark. So no callback is
ever too late, and a silent parcel is reported by the first run after its time is up.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.types import StructType

from tradelens.functions.time import epoch_to_local, local_instant_epoch
from tradelens.operators.merge import newest_rows
from tradelens.plans.warehouse import local_time_sql
from tradelens.settings import BUSINESS_TZ, CARRIER_SIGNED
from tradelens.sources.storage import KeyedTable, fresh_dir
from tradelens.streaming.jobs import run_to_end, stream_table

SILENT_SECONDS = 48 * 3600
#: When the sample callbacks end.
CALLBACKS_END = "2018-07-08 00:00:00"

STALLS = "array<struct<since:bigint,moved:bigint,company:string,number:string>>"
RESULT = f"order_id bigint, report bigint, stalls {STALLS}"
#: A group's movements, one place in the arrays for each, the time when they were last looked at and the last report.
STATE = ("order_id array<bigint>, at array<bigint>, signed array<boolean>, company array<string>, number array<string>, "
         "seen bigint, report bigint")
#: Parcels are kept in so many groups, by a hash of their order. It can't change once a stream has begun.
GROUPS = 2048
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def merge_moves(moves: Iterable[Sequence]) -> list[tuple]:
    """Movements ``(time, signed, company, number)`` in order, those of one time made one."""
    merged: dict[int, tuple] = {}
    for at, signed, company, number in moves:
        known = merged.get(at, (at, signed, company, number))
        merged[at] = (at, signed or known[1], *min(known[2:], (company, number), key=lambda parcel: tuple(map(str, parcel))))
    return [merged[at] for at in sorted(merged)]


def find_stalls(moves: Sequence[tuple], now: int, silent: int = SILENT_SECONDS) -> list[tuple]:
    """``(since, next movement, company, number)`` of every time that no movement followed for over ``silent`` seconds."""
    following = [m[0] for m in moves[1:]] + [None]
    return [
        (at, after, company, number)
        for (at, signed, company, number), after in zip(moves, following)
        if not signed and (now if after is None else after) - at > silent
    ]


class ParcelWatch(StatefulProcessor):
    """Keeps the movements of a group of parcels and returns a parcel's stalls whenever they change.

    Every call to the state costs far more than a parcel's work, so a group is read and stored at once.
    """

    def init(self, handle) -> None:
        self.handle = handle
        self.state = handle.getValueState("parcels", STATE)

    def _report(self, new: dict[int, list[tuple]], timers) -> Iterator[Row]:
        *columns, before, report = self.state.get() or ([], 0, 0)
        now = timers.getCurrentWatermarkInMs() // 1000
        known: dict[int, list[tuple]] = {}
        for order_id, *move in zip(*columns):
            known.setdefault(order_id, []).append(tuple(move))
        parcels = known | {order_id: merge_moves([*known.get(order_id, []), *moves]) for order_id, moves in new.items()}
        changed = []
        for order_id, moves in parcels.items():
            stalls = find_stalls(moves, now)
            if stalls != find_stalls(known.get(order_id, []), before):
                changed.append(Row(order_id=order_id, report=report + 1, stalls=stalls))
        rows = [(order_id, *move) for order_id, moves in parcels.items() for move in moves]
        self.state.update((*map(list, zip(*rows)), now, report + 1))
        # The first parcel that can still fall silent; the group's next timer is set when this one fires.
        silent = [moves[-1][0] + SILENT_SECONDS for moves in parcels.values() if not moves[-1][1]]
        following = min((at for at in silent if at >= now), default=None)
        if following is not None:
            self.handle.registerTimer(following * 1000 + 1)
        yield from changed

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        new: dict[int, list[tuple]] = {}
        for _, order_id, at, *rest, _ in rows:
            if at is not None:
                new.setdefault(order_id, []).append((at, *rest))
        if new:
            yield from self._report(new, timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield from self._report({}, timerValues)

    def close(self) -> None:
        pass


def watch_parcels_to(spark: SparkSession, root: str, base: str, as_of: str, tz: str = BUSINESS_TZ,
                     files_per_batch: int | None = None) -> DataFrame:
    """Take in new tracking rows and callbacks, and return all stalls known at ``as_of``.

    Progress and results are kept under ``base``. Each run appends the changed stalls of
    a parcel with their number; the highest counts, so a batch that is run again after a
    stop neither loses nor repeats any.
    """
    clock = StructType.fromDDL("now bigint")
    spark.createDataFrame([(local_instant_epoch(as_of, tz),)], clock).coalesce(1).write.parquet(f"{base}/clock/{uuid.uuid4().hex}")
    nothing = F.lit(None)
    ticks = spark.readStream.schema(clock).parquet(f"{base}/clock/*").select(
        F.lit(-1).cast("bigint").alias("order_id"), nothing.cast("bigint").alias("at"), nothing.cast("boolean").alias("signed"),
        nothing.cast("string").alias("company"), nothing.cast("string").alias("number"), F.timestamp_seconds("now").alias("clock"))
    rows = ticks
    for name in ("delivery_messages", "delivery_updates"):
        rows = rows.unionByName(stream_table(spark, root, name, files_per_batch).select(
            "order_id", F.col("updated_at").alias("at"), (F.col("status") == CARRIER_SIGNED).alias("signed"),
            F.col("delivery_com_name").alias("company"), F.col("delivery_no").alias("number"),
            nothing.cast("timestamp").alias("clock")))
    group = F.pmod(F.xxhash64("order_id"), F.lit(GROUPS)).alias("parcels")
    stalls = rows.select(group, "*").withWatermark("clock", "0 seconds").groupBy("parcels").transformWithState(
        ParcelWatch(), RESULT, "Update", "EventTime")
    table = KeyedTable(spark, f"{base}/stalls", StructType.fromDDL(RESULT), "order_id",
                       lambda found: newest_rows(found, ["order_id"], ["report"]))
    provider = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        run_to_end(stalls.writeStream.outputMode("update").foreachBatch(lambda batch, _: table.append(batch)), f"{base}/_checkpoint")
    finally:
        spark.conf.set(STATE_STORE, provider)
    return table.read().select("order_id", F.inline("stalls")).select(
        "order_id", epoch_to_local("since", tz).alias("stalled_since"), epoch_to_local("moved", tz).alias("moved_at"),
        F.col("company").alias("delivery_company"), F.col("number").alias("delivery_no"))


def stalled_parcels(spark: SparkSession, root: str, as_of: str = CALLBACKS_END) -> DataFrame:
    """Every stall of a parcel until ``as_of``."""
    return watch_parcels_to(spark, root, fresh_dir(spark, "stalled-parcels"), as_of)


STALLED_PARCELS_SQL = f"""
WITH moves AS (
  SELECT order_id, updated_at, bool_or(status = 3) AS signed,
         min({{'company': delivery_com_name, 'number': delivery_no}}) AS parcel
  FROM (SELECT order_id, status, delivery_com_name, delivery_no, updated_at FROM delivery_messages
        UNION ALL SELECT order_id, status, delivery_com_name, delivery_no, updated_at FROM delivery_updates)
  GROUP BY order_id, updated_at
),
gaps AS (SELECT *, lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at) AS moved FROM moves)
SELECT order_id, {local_time_sql('updated_at')} AS stalled_since, {local_time_sql('moved')} AS moved_at,
       parcel.company AS delivery_company, parcel.number AS delivery_no
FROM gaps WHERE NOT signed AND COALESCE(moved, epoch(TIMESTAMP '{CALLBACKS_END}') - 8 * 3600) - updated_at > 48 * 3600
"""
