"""Calendar frames and date arithmetic.

A day spine is generated with ``spark.range`` from two driver-side scalars, so
it costs nothing to plan and its size is bounded by the number of days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def to_date(value) -> dt.date:
    """A ``date`` from a date, a datetime or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.datetime.fromisoformat(str(value)).date() if len(str(value)) > 10 else dt.date.fromisoformat(str(value))


def to_datetime(value) -> dt.datetime:
    """A ``datetime`` from a date, a datetime or ISO text."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def day_spine(spark: SparkSession, first_day, last_day, name: str = "day") -> DataFrame:
    """One row per date from ``first_day`` to ``last_day`` inclusive (empty when reversed)."""
    first, last = to_date(first_day), to_date(last_day)
    n = (last - first).days + 1
    return spark.range(max(n, 0), numPartitions=1).select(
        F.date_add(F.lit(first.isoformat()).cast("date"), F.col("id").cast("int")).alias(name)
    )


def add_months(day: dt.date, months: int) -> dt.date:
    """Shift a date by calendar months, clamping to the month's last day."""
    y, m = divmod(day.month - 1 + months, 12)
    year, month = day.year + y, m + 1
    import calendar

    last = calendar.monthrange(year, month)[1]
    return dt.date(year, month, min(day.day, last))
