"""Catalogue snapshots: items listed and delisted from one day to the next.

A snapshot is one row per day holding the day's catalogue as an array of
item structs and the item count stored with it. Two days are compared by item
id with anti-joins on the exploded arrays, so the work is spread over tasks
by item id rather than done inside one document.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.calendar import to_date


def snapshot_diff_of(snapshots: DataFrame, day, items: str = "items", count: str = "item_count") -> DataFrame:
    """Items ``listed`` (in ``day``'s snapshot only) and ``delisted`` (in the previous day's only),
    compared by id, with their attributes and both snapshots' stored counts.

    A missing snapshot for either day is an error. The two stored counts are
    scalars read with the (two-row) snapshot check.
    """
    day = to_date(day)
    prev = day - dt.timedelta(days=1)
    pair = snapshots.where(F.col("day").isin(day, prev))
    stored = {r["day"]: r[count] for r in pair.select("day", count).collect()}
    missing = sorted({day, prev} - set(stored))
    if missing:
        raise ValueError(f"no catalogue snapshot for {', '.join(d.isoformat() for d in missing)}")

    def exploded(d: dt.date) -> DataFrame:
        return pair.where(F.col("day") == F.lit(d.isoformat()).cast("date")).select(F.explode(items).alias("item")) \
            .select("item.*")

    today, before = exploded(day), exploded(prev)
    listed = today.join(before.select("id"), "id", "left_anti").withColumn("change", F.lit("listed"))
    delisted = before.join(today.select("id"), "id", "left_anti").withColumn("change", F.lit("delisted"))
    cols = ["change", *today.columns]
    return listed.select(*cols).unionByName(delisted.select(*cols)).select(
        "*", F.lit(stored[day]).cast("bigint").alias("count_day"), F.lit(stored[prev]).cast("bigint").alias("count_prev"))
