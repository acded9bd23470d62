"""UTC time helpers.

Every day, week and year boundary is UTC, whatever the session time zone is. Filters
compare the raw timestamp column with literal bounds so that they reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def parse_instant(value: str | dt.datetime | dt.date) -> dt.datetime:
    """A timezone-aware UTC datetime from an ISO text, date or datetime."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)
    text = value.strip().replace("Z", "+00:00")
    parsed = dt.datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)


def ts_lit(value: str | dt.datetime | dt.date) -> Column:
    """A TIMESTAMP literal for an instant, interpreted in UTC."""
    return F.lit(parse_instant(value))


def date_lit(value: str | dt.date) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value[:10])
    return F.lit(value)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int"))


def year_bounds(year: int) -> tuple[Column, Column]:
    """Half-open [start, end) timestamp bounds of a UTC year."""
    return (ts_lit(dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc)),
            ts_lit(dt.datetime(year + 1, 1, 1, tzinfo=dt.timezone.utc)))


def in_year(ts: Column | str, year: int) -> Column:
    col = F.col(ts) if isinstance(ts, str) else ts
    lo, hi = year_bounds(year)
    return (col >= lo) & (col < hi)


#: A full date, a full time and an offset, as RFC 3339 asks for.
RFC3339 = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"


def parse_rfc3339(text: Column | str) -> Column:
    """Timestamp from RFC 3339 text; NULL when the text does not parse or misses a part."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(RFC3339), F.try_to_timestamp(col))


def whole_days_between(later: Column, earlier: Column) -> Column:
    """floor((later - earlier) / 1 day) as a bigint."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(MICROS_PER_DAY)).cast("bigint")
