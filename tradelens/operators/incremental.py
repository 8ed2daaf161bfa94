"""Incremental loads driven by cursors read from the target.

A cursor is one scalar (the highest key or time already stored) computed by a
one-row aggregate; it is turned into a literal predicate on the source so the
filter reaches the Parquet scan and only new files and row groups are read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def high_water_mark(df: DataFrame, col: str, default=0, lowest: bool = False):
    """The highest (or lowest) non-NULL value of ``col``, or ``default`` for an empty table."""
    agg = F.min(col) if lowest else F.max(col)
    value = df.agg(agg.alias("v")).first()["v"]
    return default if value is None else value


def high_water_marks_of(cursors: list[tuple[str, DataFrame, str, bool]]) -> DataFrame:
    """One ``(cursor, value)`` row per ``(name, frame, column, lowest)``; 0 when no value exists.

    All cursors are computed in one union of one-row aggregates.
    """
    out = None
    for name, df, col, lowest in cursors:
        agg = F.min(col) if lowest else F.max(col)
        part = df.agg(F.coalesce(agg, F.lit(0)).cast("bigint").alias("value")).select(
            F.lit(name).alias("cursor"), "value")
        out = part if out is None else out.unionByName(part)
    return out


def incremental_by_id(source: DataFrame, target: DataFrame, key: str = "id", floor: int | None = 0) -> DataFrame:
    """Source rows whose ``key`` exceeds the target's highest key (``floor`` when the target is empty;
    every row when the target is empty and ``floor`` is ``None``)."""
    cursor = high_water_mark(target, key, floor)
    return source if cursor is None else source.where(F.col(key) > F.lit(cursor))


def incremental_by_time(source: DataFrame, target: DataFrame, col: str, floor=0,
                        not_after: object | None = None) -> DataFrame:
    """Source rows changed strictly after the target's newest ``col``.

    With ``not_after`` set, stored values later than it (times in the future)
    are ignored when the cursor is read.
    """
    stored = target if not_after is None else target.where(F.col(col) <= F.lit(not_after))
    cursor = high_water_mark(stored, col, floor)
    return source.where(F.col(col) > F.lit(cursor))


def lookback_cursor(stored: DataFrame, time_col: str = "order_at", key: str = "order_id",
                    order_key: str = "sub_order_id", lookback: dt.timedelta = dt.timedelta(days=1)) -> int:
    """The ``key`` of the stored row with the highest ``order_key`` among rows more than ``lookback``
    older than the newest stored ``time_col``; 0 when there is none."""
    newest = high_water_mark(stored, time_col, None)
    if newest is None:
        return 0
    older = stored.where(F.col(time_col) < F.lit(newest - lookback))
    row = older.agg(F.max_by(key, order_key).alias("k")).first()
    return 0 if row["k"] is None else row["k"]


def incremental_lookback(source: DataFrame, stored: DataFrame, keys: list[str], time_col: str = "order_at",
                         key: str = "order_id", order_key: str = "sub_order_id",
                         lookback: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Source rows with ``key`` above the look-back cursor whose ``keys`` are not stored.

    Re-reading from a point ``lookback`` before the newest stored row catches
    rows that arrived late (late payments); rows below the cursor are not read.
    """
    cursor = lookback_cursor(stored, time_col, key, order_key, lookback)
    return source.where(F.col(key) > F.lit(cursor)).join(stored.select(*keys), keys, "left_anti")


def incremental_days(compute: Callable[[dt.date, dt.date], DataFrame], stored: DataFrame, yesterday: dt.date,
                     first_day: dt.date, day_col: str = "day") -> DataFrame | None:
    """Rows for each closed day after the last stored day through ``yesterday``; ``None`` when up to date.

    ``compute(start, end)`` returns the rows of days ``start``..``end``. Stored
    days are never recomputed, so a rerun on the same day adds nothing.
    """
    last = high_water_mark(stored, day_col, None)
    start = first_day if last is None else last + dt.timedelta(days=1)
    if start > yesterday:
        return None
    return compute(start, yesterday)


def conform(df: DataFrame, target: list[tuple[str, str, object]]) -> DataFrame:
    """Rows of ``df`` aligned to ``target`` columns ``(name, type, default)``.

    Present columns keep their value, NULL cells take the default; absent
    columns take the default; other source columns are dropped. A default of
    ``None`` leaves NULLs as they are.
    """
    have = set(df.columns)
    cols: list[Column] = []
    for name, kind, default in target:
        value = F.col(name).cast(kind) if name in have else F.lit(None).cast(kind)
        if default is not None:
            value = F.coalesce(value, F.lit(default).cast(kind))
        cols.append(value.alias(name))
    return df.select(*cols)
