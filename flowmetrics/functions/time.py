"""Calendar fields of instants, computed in UTC whatever the session time zone.

Each is integer arithmetic on epoch seconds, so it stays inside generated code and does not
depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86_400


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def unix_day(col) -> Column:
    """Days since 1970-01-01 of the UTC date of ``col``."""
    secs = F.unix_seconds(_c(col))
    return ((secs - F.pmod(secs, F.lit(_DAY))) / F.lit(_DAY)).cast("int")


def utc_date(col) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(unix_day(col))


def utc_hour(col) -> Column:
    """Hour of day, 0-23, in UTC."""
    return (F.floor(F.pmod(F.unix_seconds(_c(col)), F.lit(_DAY)) / F.lit(3600))).cast("int")


def iso_weekday(col) -> Column:
    """ISO day of week in UTC: 1 Monday to 7 Sunday (1970-01-01 was a Thursday)."""
    return (F.pmod(unix_day(col) + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def day_start(date_col) -> Column:
    """Midnight UTC at the start of a date, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(_c(date_col)).cast("bigint") * F.lit(_DAY))


def utc_month_start(col) -> Column:
    """First instant (00:00:00 UTC) of the UTC calendar month of ``col``."""
    return day_start(F.trunc(utc_date(col), "month"))


def hour_start(col) -> Column:
    """Start of the UTC hour holding ``col``."""
    secs = F.unix_seconds(_c(col))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def whole_units_between(start, end, unit_seconds: int) -> Column:
    """Whole elapsed units from ``start`` to ``end`` (truncated toward zero), on microseconds."""
    micros = F.unix_micros(_c(end)) - F.unix_micros(_c(start))
    unit = F.lit(unit_seconds * 1_000_000)
    return F.when(micros >= 0, F.floor(micros / unit)).otherwise(-F.floor(-micros / unit)).cast(
        "bigint"
    )
