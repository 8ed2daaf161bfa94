"""The watch over stalled parcels, fed in pieces and out of order, against one statement over all rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duckdb_rows
from tradelens.streaming import parcels


def test_stalls_of_one_parcel():
    hours = 3600
    moves = [(90 * hours, False, "b", "2"), (0, False, "a", "1"), (90 * hours, False, "a", "3"), (48 * hours, False, "a", "1")]
    merged = parcels.merge_moves(moves)
    assert merged == [(0, False, "a", "1"), (48 * hours, False, "a", "1"), (90 * hours, False, "a", "3")]
    assert parcels.find_stalls(merged, 138 * hours) == []
    assert parcels.find_stalls(merged, 138 * hours + 1) == [(90 * hours, None, "a", "3")]
    assert parcels.find_stalls([merged[0], merged[2]], 0) == [(0, 90 * hours, "a", "1")]
    assert parcels.find_stalls([(0, True, "a", "1")], 999 * hours) == []


class KeptState:
    """State and timers of one group, counting the calls."""

    def __init__(self):
        self.value, self.timers, self.calls, self.now = None, [], 0, 0

    def getValueState(self, name, schema):
        return self

    def get(self):
        self.calls += 1
        return self.value

    def update(self, value):
        self.calls += 1
        self.value = value

    def registerTimer(self, at):
        self.calls += 1
        self.timers.append(at)

    def getCurrentWatermarkInMs(self):
        return self.now * 1000


def test_a_group_of_parcels_is_stored_at_once():
    kept, watch = KeptState(), parcels.ParcelWatch()
    watch.init(kept)
    silent = parcels.SILENT_SECONDS
    rows = [(0, order_id, order_id, order_id % 2 == 1, "a", str(order_id), None) for order_id in range(1000)]
    assert list(watch.handleInputRows((0,), iter(rows), kept)) == []
    assert kept.calls <= 3 and kept.timers == [silent * 1000 + 1]

    kept.now = silent + 500
    found = list(watch.handleExpiredTimer((0,), kept, None))
    assert {r["order_id"]: r["stalls"] for r in found} == {i: [(i, None, "a", str(i))] for i in range(0, 500, 2)}
    assert kept.timers[1:] == [(silent + 500) * 1000 + 1]
    assert list(watch.handleExpiredTimer((0,), kept, None)) == []

    moved = list(watch.handleInputRows((0,), iter([(0, 2, silent + 400, True, "b", "x", None)]), kept))
    assert [(r["order_id"], r["stalls"]) for r in moved] == [(2, [(2, silent + 400, "a", "2")])]
    assert moved[0]["report"] > found[0]["report"]


def test_late_repeated_and_missing_callbacks(spark, odd_root, scratch_dir):
    root = f"{scratch_dir}/shop"
    os.makedirs(f"{root}/delivery_updates.parquet")
    os.symlink(f"{odd_root}/delivery_messages.parquet", f"{root}/delivery_messages.parquet")
    updates = spark.read.parquet(f"{odd_root}/delivery_updates.parquet")

    def arrive(part: int) -> None:
        rows = updates.where(F.pmod(F.xxhash64("id"), F.lit(3)) == part)
        rows.coalesce(1).write.mode("append").parquet(f"{root}/delivery_updates.parquet")

    arrive(0)
    arrive(1)
    first = parcels.watch_parcels_to(spark, root, f"{scratch_dir}/watch", "2018-07-05 00:00:00", files_per_batch=1)
    assert first.where("moved_at is null").count() > 0
    arrive(2)
    arrive(0)
    found = parcels.watch_parcels_to(spark, root, f"{scratch_dir}/watch", parcels.CALLBACKS_END)
    assert_same_rows(found, odd_root, parcels.STALLED_PARCELS_SQL)
    again = parcels.watch_parcels_to(spark, root, f"{scratch_dir}/watch", parcels.CALLBACKS_END)
    assert again.count() == len(duckdb_rows(odd_root, parcels.STALLED_PARCELS_SQL)) > 100
