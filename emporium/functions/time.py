"""Time expressions pinned to the business zone (UTC+8), independent of the session zone.

Business days and hours are computed with integer arithmetic on epoch milliseconds, so
a job gives the same answer whatever `spark.sql.session.timeZone` is set to.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offset of the business zone from UTC, and the text form used when parsing wall times.
BUSINESS_OFFSET_MS = 8 * 3600 * 1000
BUSINESS_OFFSET_TEXT = "+08:00"
BUSINESS_ZONE = _dt.timezone(_dt.timedelta(milliseconds=BUSINESS_OFFSET_MS))
MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def local_day_from_millis(ms: Column) -> Column:
    """Calendar date at UTC+8 of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor((ms + F.lit(BUSINESS_OFFSET_MS)) / MS_PER_DAY).cast("int"))


def local_day(ts: Column) -> Column:
    """Calendar date at UTC+8 of a timestamp."""
    return local_day_from_millis(F.unix_millis(ts))


def local_hour(ts: Column) -> Column:
    """Hour of day (0-23) at UTC+8 of a timestamp."""
    ms = F.unix_millis(ts) + F.lit(BUSINESS_OFFSET_MS)
    return F.pmod(F.floor(ms / MS_PER_HOUR), F.lit(24)).cast("int")


def parse_wall_time(text: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' wall time at UTC+8 into an instant; bad text gives null."""
    return F.try_to_timestamp(
        F.concat(text, F.lit(BUSINESS_OFFSET_TEXT)), F.lit("yyyy-MM-dd HH:mm:ssXXX")
    )


def day_start(day: _dt.date | str) -> Column:
    """The instant at which a UTC+8 calendar day starts."""
    return F.timestamp_millis(F.lit(day_start_millis(day)))


def day_start_millis(day: _dt.date | str) -> int:
    d = as_date(day)
    epoch_days = (d - _dt.date(1970, 1, 1)).days
    return epoch_days * MS_PER_DAY - BUSINESS_OFFSET_MS


def as_date(day: _dt.date | str) -> _dt.date:
    if isinstance(day, _dt.datetime):
        return day.date()
    if isinstance(day, _dt.date):
        return day
    return _dt.date.fromisoformat(str(day))
