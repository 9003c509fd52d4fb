"""UTC calendar helpers that do not depend on the session time zone.

``to_date`` and string-to-timestamp casts follow ``spark.sql.session.timeZone``; the
jobs define days and cut points in UTC, so they go through epoch arithmetic instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPOCH_DATE = "1970-01-01"


def utc_date(c) -> Column:
    """The UTC calendar date of a timestamp."""
    c = F.col(c) if isinstance(c, str) else c
    days = F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast(T.IntegerType())
    return F.date_add(F.lit(_EPOCH_DATE).cast(T.DateType()), days)


def utc_instant(text: str | dt.date | dt.datetime) -> Column:
    """A timestamp literal for a UTC wall-clock time ('2026-03-16 00:00:00', a date or a datetime)."""
    if isinstance(text, dt.datetime):
        when = text if text.tzinfo else text.replace(tzinfo=dt.timezone.utc)
    elif isinstance(text, dt.date):
        when = dt.datetime(text.year, text.month, text.day, tzinfo=dt.timezone.utc)
    else:
        when = dt.datetime.fromisoformat(str(text)).replace(tzinfo=dt.timezone.utc)
    micros = int((when - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def ntz_micros(c) -> Column:
    """Microseconds since 1970 of a timestamp without time zone, taken as UTC."""
    since = (F.col(c) if isinstance(c, str) else c) - F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())
    return (since.cast("interval second").cast(T.DecimalType(24, 6)) * 1_000_000).cast(T.LongType())


def ntz_of_millis(c) -> Column:
    """The timestamp without time zone, in UTC, of milliseconds since 1970."""
    seconds = (F.col(c) if isinstance(c, str) else c).cast(T.DecimalType(20, 0)) / 1000
    return F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType()) + F.make_dt_interval(secs=seconds.cast(T.DecimalType(18, 6)))
