"""Event periods and hours of day on epoch-second columns.

Everything works on the bare epoch value, so results never depend on the
session time zone and range predicates stay pushable to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geosight.config import DEFAULT_WINDOW, EVENT, NON_EVENT, EventWindow


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_event(expire: Column | str = "expire_timestamp", window: EventWindow = DEFAULT_WINDOW) -> Column:
    """Expiry inside the inclusive event window."""
    return _col(expire).between(F.lit(window.start), F.lit(window.end))


def in_non_event(expire: Column | str = "expire_timestamp", window: EventWindow = DEFAULT_WINDOW) -> Column:
    """Expiry known and outside the event window."""
    e = _col(expire)
    return (e < F.lit(window.start)) | (e > F.lit(window.end))


def period_of(expire: Column | str = "expire_timestamp", window: EventWindow = DEFAULT_WINDOW) -> Column:
    """``LF`` inside the window, ``NE`` for other known expiry, NULL when expiry is NULL."""
    return F.when(in_event(expire, window), F.lit(EVENT)).when(
        _col(expire).isNotNull(), F.lit(NON_EVENT)
    )


def period_filter(period: str, expire: Column | str = "expire_timestamp",
                  window: EventWindow = DEFAULT_WINDOW) -> Column:
    if period == EVENT:
        return in_event(expire, window)
    if period == NON_EVENT:
        return in_non_event(expire, window)
    raise ValueError(f"unknown period {period!r}; expected {EVENT!r} or {NON_EVENT!r}")


def utc_hour(epoch: Column | str = "expire_timestamp") -> Column:
    """UTC hour of day 0-23 of an epoch-second value."""
    return F.floor(F.pmod(_col(epoch), F.lit(86400)) / F.lit(3600)).cast("int")


def local_datetime(epoch: Column | str, tz: str) -> Column:
    """Wall-clock ``TIMESTAMP_NTZ`` of an epoch value in zone ``tz``."""
    utc = F.timestamp_add("SECOND", _col(epoch), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def local_hour(epoch: Column | str, tz: str) -> Column:
    """Hour of day 0-23 of an epoch value in zone ``tz``."""
    if tz.upper() in ("UTC", "Z", "GMT"):
        return utc_hour(epoch)
    return F.hour(local_datetime(epoch, tz)).cast("int")


def utc_date(epoch: Column | str) -> Column:
    """UTC calendar date of an epoch-second value."""
    return F.date_from_unix_date(F.floor(_col(epoch) / F.lit(86400)).cast("int"))
