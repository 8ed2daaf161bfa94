"""Business-time column expressions.

Operational tables store epoch seconds. Reports work on the shop's wall clock
(``timestamp_ntz`` in the business zone) and on business dates. Conversions go
through ``convert_timezone`` on NTZ values, so results never depend on the
session time zone, and stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelens.settings import BUSINESS_TZ

_EPOCH = "1970-01-01 00:00:00"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(text: str | _dt.datetime | _dt.date) -> Column:
    """A ``timestamp_ntz`` literal from text, a datetime or a date."""
    if isinstance(text, _dt.datetime):
        text = text.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(text, _dt.date):
        text = text.strftime("%Y-%m-%d 00:00:00")
    return F.lit(str(text)).cast("timestamp_ntz")


def date_lit(value: str | _dt.date) -> Column:
    """A ``date`` literal."""
    return F.lit(str(value)).cast("date")


def epoch_to_local(c, tz: str = BUSINESS_TZ) -> Column:
    """Epoch seconds to business wall-clock ``timestamp_ntz``; NULL stays NULL."""
    utc = F.timestamp_add("SECOND", _col(c), ntz(_EPOCH))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def local_to_epoch(c, tz: str = BUSINESS_TZ) -> Column:
    """Business wall-clock ``timestamp_ntz`` back to epoch seconds."""
    utc = F.convert_timezone(F.lit(tz), F.lit("UTC"), _col(c))
    return F.timestamp_diff("SECOND", ntz(_EPOCH), utc)


def local_instant_epoch(when: str | _dt.datetime | _dt.date, tz: str = BUSINESS_TZ) -> int:
    """Epoch seconds of a business wall-clock instant, computed on the driver.

    Used to turn report bounds into plain integer predicates on the raw epoch
    columns, so they push down to the parquet scan.
    """
    if isinstance(when, str):
        when = _dt.datetime.fromisoformat(when)
    elif not isinstance(when, _dt.datetime):
        when = _dt.datetime(when.year, when.month, when.day)
    return int((when - _dt.datetime(1970, 1, 1)).total_seconds()) - tz_offset_seconds(tz, when)


def tz_offset_seconds(tz: str, when: _dt.datetime | None = None) -> int:
    """Offset of a zone from UTC in seconds, for ``+HH:MM`` or IANA zone names."""
    if tz.upper() in ("UTC", "Z", "GMT"):
        return 0
    if tz[0] in "+-":
        hours, _, minutes = tz[1:].partition(":")
        sign = 1 if tz[0] == "+" else -1
        return sign * (int(hours) * 3600 + int(minutes or 0) * 60)
    from zoneinfo import ZoneInfo

    when = when or _dt.datetime(2000, 1, 1)
    offset = ZoneInfo(tz).utcoffset(when)
    return int(offset.total_seconds()) if offset is not None else 0


def business_date(c, tz: str = BUSINESS_TZ) -> Column:
    """Business calendar date of epoch seconds: days are [00:00, next 00:00)."""
    return F.to_date(epoch_to_local(c, tz))


def two_digit_year_label(day) -> Column:
    """A date as ``yy-MM-dd`` text, the key of the visitor documents."""
    return F.date_format(_col(day), "yy-MM-dd")


def parse_two_digit_year(text) -> Column:
    """Parse ``yy-MM-dd`` text to a date in the years 2000-2099; bad text is NULL."""
    return F.try_to_date(F.concat(F.lit("20"), _col(text)), "yyyy-MM-dd")


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def months_crossed(start, end) -> Column:
    """Calendar months crossed: 12 x year difference + month difference.

    31 Jan to 1 Feb is one month; ``months_between`` would give 0.03.
    """
    s, e = _col(start), _col(end)
    return (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))


def parse_local_time(text) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` wall-clock text to ``timestamp_ntz``; bad text is NULL."""
    return _col(text).try_cast("timestamp_ntz")
