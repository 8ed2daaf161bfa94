"""Report building blocks: bound parameters, filters, sorting, paging, sum rows,
scalar metrics, daily series and period tables.

Each block is a DataFrame transformation, so a whole report (query, filters,
count, sort, page and sum row) is one lazy plan; sorting a page is a single
top-k (``TakeOrderedAndProject``) and never a full sort into one task.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, StructField, StructType

from tradelens.functions.calendar import add_months, day_spine, to_date, to_datetime
from tradelens.functions.time import ntz
from tradelens.sources.storage import materialize


# ---------------------------------------------------------------- parameters


@dataclass
class Param:
    """A declared report parameter: ``kind`` is ``date``, ``int``, ``float`` or ``str``."""

    kind: str
    default: object = None


def bind_params(params: dict[str, Param], values: dict[str, object] | None, as_of) -> dict[str, object]:
    """Typed values for a stored query.

    A non-empty value overrides the default; dates accept ``today`` and
    ``yesterday`` (relative to ``as_of``); numbers are validated; a value for an
    undeclared parameter, a malformed value or a parameter left without any
    value is an error.
    """
    values = dict(values or {})
    unknown = set(values) - set(params)
    if unknown:
        raise ValueError(f"undeclared parameters: {sorted(unknown)}")
    today = to_date(as_of)
    bound: dict[str, object] = {}
    for name, p in params.items():
        raw = values.get(name)
        if raw is None or (isinstance(raw, str) and raw.strip() == ""):
            raw = p.default
        if raw is None:
            raise ValueError(f"parameter {name!r} has no value")
        text = str(raw).strip()
        if p.kind == "date":
            if text == "today":
                bound[name] = today
            elif text == "yesterday":
                bound[name] = today - dt.timedelta(days=1)
            else:
                bound[name] = dt.date.fromisoformat(text)
        elif p.kind == "int":
            if not re.fullmatch(r"[+-]?\d+", text):
                raise ValueError(f"parameter {name!r} is not an integer: {text!r}")
            bound[name] = int(text)
        elif p.kind == "float":
            try:
                bound[name] = float(text)
            except ValueError as exc:
                raise ValueError(f"parameter {name!r} is not a number: {text!r}") from exc
        else:
            bound[name] = text
    return bound


def param_query(spark: SparkSession, sql: str, params: dict[str, Param], values=None, as_of=None,
                tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run a stored Spark SQL query with ``:name`` markers bound to validated values.

    ``tables`` are frames the query references as ``{name}``.
    """
    return spark.sql(sql, args=bind_params(params, values, as_of), **(tables or {}))


# ---------------------------------------------------------------- filters


def filter_contains(df: DataFrame, col: str, text: str | None) -> DataFrame:
    """Rows whose ``col`` contains ``text`` (trimmed), ignoring case; ``%`` and ``_`` are wildcards."""
    if text is None or text.strip() == "":
        return df
    return df.where(F.col(col).ilike(f"%{text.strip()}%"))


def filter_number_range(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    """Rows with ``lo <= col <= hi``; each bound is optional."""
    if lo is not None:
        df = df.where(F.col(col) >= lo)
    if hi is not None:
        df = df.where(F.col(col) <= hi)
    return df


def filter_date_range(df: DataFrame, col: str, early=None, late=None) -> DataFrame:
    """Rows with ``early <= col <= late`` (dates, inclusive); on a datetime column
    ``late`` means 00:00 of that day."""
    if early is not None:
        df = df.where(F.col(col) >= ntz(to_date(early)))
    if late is not None:
        df = df.where(F.col(col) <= ntz(to_date(late)))
    return df


# ---------------------------------------------------------------- sort, page, sum


def sort_columns(order: list[tuple[str, bool]]) -> list[Column]:
    """Sort columns from ``(name, descending)`` pairs; ascending puts NULLs first, descending last."""
    return [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_first() for c, desc in order]


def number_rows(df: DataFrame, order: list[tuple[str, bool]], position: str = "position") -> DataFrame:
    """Every row of ``df`` with its 1-based position in ``order`` (which must end in a unique key).

    The sort is range-partitioned over all tasks; each row is tagged with its
    partition and its index inside it, the tagged rows are materialised once,
    and positions are the partition's offset (from a per-partition count, one
    row per partition) plus the index. No step gathers the rows into one task.
    """
    cols = sort_columns(order)
    tagged = materialize(df.orderBy(*cols).select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")), "numbered")
    counts = tagged.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1))).alias("_offset"))
    index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return tagged.join(F.broadcast(offsets), "_pid").select(
        (F.coalesce("_offset", F.lit(0)) + index + 1).cast("int").alias(position), *df.columns)


def paginate(df: DataFrame, order: list[tuple[str, bool]], page: int = 1, size: int = 20,
             position: str = "position") -> DataFrame:
    """One page of ``df`` sorted by ``order`` (which must end in a unique key), with 1-based positions.

    A page is one top-k over all tasks; size 0 returns every row, numbered by
    :func:`number_rows`.
    """
    cols = sort_columns(order)
    first = (max(page, 1) - 1) * size
    if size == 0:
        return number_rows(df, order, position)
    rows = df.orderBy(*cols).offset(first).limit(size)
    numbered = rows.withColumn(position, F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*cols)) + first)
    return numbered.select(F.col(position).cast("int").alias(position), *df.columns)


class SortedPages:
    """A report stored in its sort order, so that any page reads only the range of rows it lies in.

    ``rows`` are cut into ranges of about ``rows_per_range`` rows by ``order`` (which must end in a
    unique key). A page finds its range by the row counts of the ranges, however deep it is.
    """

    def __init__(self, rows: DataFrame, order: list[tuple[str, bool]], path: str, rows_per_range: int = 100_000):
        self.order, self.columns = order, rows.columns
        ranges = max(1, -(-rows.count() // rows_per_range))
        rows.repartitionByRange(ranges, *sort_columns(order)).withColumn("__range", F.spark_partition_id()) \
            .write.partitionBy("__range").parquet(path)
        self.stored = rows.sparkSession.read.schema(StructType([*rows.schema, StructField("__range", IntegerType())])).parquet(path)
        sizes = self.stored.groupBy("__range").count().orderBy("__range").collect()  # one row for each range
        ends = list(accumulate(r["count"] for r in sizes))
        self.ranges = [(r["__range"], end - r["count"], end) for r, end in zip(sizes, ends)]

    def page(self, page: int, size: int = 20, position: str = "position") -> DataFrame:
        """One page with 1-based positions, as :func:`paginate` gives it."""
        first = (max(page, 1) - 1) * size
        hit = [(number, start) for number, start, end in self.ranges if start < first + size and end > first]
        skipped = first - hit[0][1] if hit else 0
        inside = self.stored.where(F.col("__range").isin([number for number, _ in hit])).select(*self.columns)
        rows = paginate(inside.orderBy(*sort_columns(self.order)).offset(skipped).limit(size), self.order, 1, size, position)
        return rows.withColumn(position, (F.col(position) + first).cast("int"))


def summary_row(page: DataFrame, sum_cols: list[str], scale: int = 2, flag: str = "is_total") -> DataFrame:
    """The page rows (``flag`` false) followed by one row (``flag`` true) holding the sums of
    ``sum_cols`` over those rows, NULLs skipped, 0 when empty, rounded half-up to ``scale``;
    other columns are NULL on that row. Summed decimals get room for ten more digits."""
    wide = {c: DecimalType(min(38, max(18, page.schema[c].dataType.precision + 10)), page.schema[c].dataType.scale)
            for c in sum_cols if isinstance(page.schema[c].dataType, DecimalType)}
    page = page.withColumns({c: F.col(c).cast(kind) for c, kind in wide.items()})
    body = page.select(F.lit(False).alias(flag), *page.columns)
    sums = page.agg(*(F.round(F.coalesce(F.sum(c), F.lit(0)), scale).alias(c) for c in sum_cols))
    total = sums.select(
        F.lit(True).alias(flag),
        *(F.col(c).cast(page.schema[c].dataType).alias(c) if c in sum_cols
          else F.lit(None).cast(page.schema[c].dataType).alias(c) for c in page.columns),
    )
    return body.unionByName(total)


def scalar_metric(df: DataFrame, name: str, measure: Column | None = None) -> DataFrame:
    """One row ``(metric, value)``: a row count (default) or ``measure``; 0 when nothing matches."""
    m = F.count("*") if measure is None else F.coalesce(measure, F.lit(0))
    return df.agg(m.cast("bigint").alias("value")).select(F.lit(name).alias("metric"), "value")


# ---------------------------------------------------------------- series and periods


@dataclass
class Series:
    """A chart line: ``frame`` aggregated per day of ``day_col`` with ``measure``;
    ``fill`` is the value of a day without rows (0 for counts, None for sums)."""

    name: str
    frame: DataFrame
    day_col: str
    measure: Column
    fill: object = 0


def daily_series(spark: SparkSession, lines: list[Series], first_day, last_day,
                 value_type: str = "decimal(18,2)", cumulative: bool = False) -> DataFrame:
    """One ``(series, day, value)`` row per line and day ``first_day``..``last_day``.

    With ``cumulative`` each value is the running total of the daily values up
    to that day (for additive measures), taken over the small per-day series.
    """
    spine = day_spine(spark, first_day, last_day)
    out = None
    for s in lines:
        per_day = s.frame.where(F.col(s.day_col).between(to_date(first_day), to_date(last_day))) \
            .groupBy(F.col(s.day_col).alias("day")).agg(s.measure.alias("value"))
        fill = F.lit(s.fill).cast(value_type)
        part = spine.join(per_day, "day", "left").select(
            F.lit(s.name).alias("series"), "day", F.coalesce(F.col("value").cast(value_type), fill).alias("value"))
        out = part if out is None else out.unionByName(part)
    if cumulative:
        running = Window.partitionBy("series").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
        out = out.withColumn("value", F.sum("value").over(running).cast(value_type))
    return out


def period_bounds(as_of, spans: list[int], unit: str = "month", natural: bool = True,
                  cumulative: bool = False) -> list[tuple[int, dt.date, dt.date]]:
    """Back-to-back periods ``(idx, start, end)`` ending at the anchor, oldest first.

    The anchor is ``as_of``, or with ``natural`` the start of the next day or
    month. Spans are laid out backwards, so the last span is the most recent;
    each is shifted as a whole, so a month's end stays one where it can. With ``cumulative`` every
    period ends at the anchor. Bounds are cut to dates.
    """
    clock = to_datetime(as_of)
    by_month = unit == "month"
    if natural:
        anchor = (add_months(clock.date().replace(day=1), 1) if by_month else clock.date() + dt.timedelta(days=1))
    else:
        anchor = clock.date()
    bounds = []
    end = anchor
    for span in reversed(spans):
        start = add_months(end, -span) if by_month else end - dt.timedelta(days=span)
        bounds.append((start, anchor if cumulative else end))
        end = start
    bounds.reverse()
    return [(i, s, e) for i, (s, e) in enumerate(bounds, start=1)]


def period_report(frame: DataFrame, time_col: str, periods: list[tuple[int, dt.date, dt.date]],
                  measures: list[Column], total: bool = True) -> DataFrame:
    """Measures per period ``[start, end)`` of ``time_col``, plus a total row (period NULL)
    adding up the period rows.

    Each line is tagged with the periods containing it by an expression (no
    join), so overlapping periods count a line once in each; distinct counts
    are taken per period from the raw rows.
    """
    t = F.col(time_col)
    tags = F.array_compact(F.array(*(F.when((t >= ntz(s)) & (t < ntz(e)), F.lit(i)) for i, s, e in periods)))
    tagged = frame.select("*", F.explode(tags).alias("period_idx"))
    agg = tagged.groupBy("period_idx").agg(*measures)
    names = agg.columns[1:]
    spark = frame.sparkSession
    frame_rows = spark.createDataFrame([(i, s, e) for i, s, e in periods], "period_idx int, start_date date, end_date date")
    rows = F.broadcast(frame_rows).join(agg, "period_idx", "left")
    body = rows.select("period_idx", "start_date", "end_date", *names)
    if not total:
        return body
    sums = body.agg(*(F.sum(c).cast(agg.schema[c].dataType).alias(c) for c in names)).select(
        F.lit(None).cast("int").alias("period_idx"), F.lit(None).cast("date").alias("start_date"),
        F.lit(None).cast("date").alias("end_date"), *names)
    return body.unionByName(sums)


# ---------------------------------------------------------------- whole reports


@dataclass
class Filter:
    """A declared report filter on ``column``: ``contains`` (text), ``number`` or ``date`` range."""

    column: str
    kind: str = "contains"


def select_where(df: DataFrame, columns: list[str] | None, filters: list[Filter], values: dict[str, object]) -> DataFrame:
    """Project ``columns`` and AND the declared filters that were given a value.

    A ``contains`` filter takes text; ``number`` and ``date`` filters take a
    ``(low, high)`` pair whose ends may be ``None``. Values for undeclared
    filters are an error.
    """
    declared = {f.column: f for f in filters}
    unknown = set(values) - set(declared)
    if unknown:
        raise ValueError(f"undeclared filters: {sorted(unknown)}")
    for name, value in values.items():
        if value is None or value == "" or value == (None, None):
            continue
        f = declared[name]
        if f.kind == "contains":
            df = filter_contains(df, name, str(value))
        elif f.kind == "number":
            df = filter_number_range(df, name, *value)
        else:
            df = filter_date_range(df, name, *value)
    return df if columns is None else df.select(*columns)


def sort_by(df: DataFrame, column: str, descending: bool = False, tie_breaker: str | None = None) -> DataFrame:
    """``df`` sorted on one column (NULLs first ascending, last descending), then on ``tie_breaker``."""
    order = [(column, descending)] + ([(tie_breaker, False)] if tie_breaker else [])
    return df.orderBy(*sort_columns(order))


def table_report(spark: SparkSession, sql: str, params: dict[str, Param], values=None, as_of=None,
                 tables: dict[str, DataFrame] | None = None, filters: list[Filter] | None = None,
                 filter_values: dict[str, object] | None = None, order: list[tuple[str, bool]] | None = None,
                 page: int = 1, size: int = 20, sum_cols: list[str] | None = None) -> DataFrame:
    """A whole table report in its fixed order: bound query, declared filters, row count, sort,
    page and (optionally) a sum row over the page. Every row carries ``total_rows``.

    ``order`` must end in a unique key so pages tile the sorted rows.
    """
    rows = select_where(param_query(spark, sql, params, values, as_of, tables), None, filters or [],
                        filter_values or {})
    paged = paginate(rows, order or [(rows.columns[0], False)], page, size)
    out = summary_row(paged, sum_cols) if sum_cols else paged
    return with_row_count(out, rows)


def with_row_count(report: DataFrame, rows: DataFrame, column: str = "total_rows") -> DataFrame:
    """``report`` (a page: a few rows) with the row count of ``rows`` on every row.

    The count is a one-row aggregate appended to the page as a marker row and
    spread over the page by a window on those few rows, so no join is needed.
    """
    count = rows.agg(F.count("*").alias(column))
    marker = count.select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in report.schema.fields),
                          F.lit(True).alias("_count_row"), column)
    marked = report.select("*", F.lit(False).alias("_count_row"), F.lit(None).cast("bigint").alias(column)) \
        .unionByName(marker)
    spread = F.max(column).over(Window.partitionBy(F.lit(0)))
    return marked.withColumn(column, spread).where(~F.col("_count_row")).drop("_count_row")
