"""Column expressions shared by the run reports.

All arithmetic stays inside Spark SQL expressions so it compiles into whole-stage code.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Default as-of instant of the pinned report runs (UTC).
REPORT_AS_OF = "2024-06-01 00:00:00"


def to_instant(as_of) -> _dt.datetime | None:
    """Return ``as_of`` as an aware UTC datetime; naive values and strings are read as UTC."""
    if as_of is None:
        return None
    if isinstance(as_of, str):
        text = as_of.strip().replace("Z", "+00:00")
        as_of = _dt.datetime.fromisoformat(text)
    if isinstance(as_of, _dt.date) and not isinstance(as_of, _dt.datetime):
        as_of = _dt.datetime(as_of.year, as_of.month, as_of.day)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    return as_of.astimezone(_dt.timezone.utc)


def instant(as_of) -> Column:
    """Literal timestamp for ``as_of``; ``None`` means the query's start time."""
    value = to_instant(as_of)
    if value is None:
        return F.current_timestamp()
    return F.lit(value)


def shifted(as_of, days: float = 0, hours: float = 0, micros: int = 0) -> Column:
    """``as_of`` moved back by the given amount, as a foldable literal."""
    value = to_instant(as_of)
    delta = _dt.timedelta(days=days, hours=hours, microseconds=micros)
    if value is None:
        return F.current_timestamp() - F.expr(
            f"make_dt_interval(0, 0, 0, {delta.total_seconds()})"
        )
    return F.lit(value - delta)


def recent(as_of, days: float, col: str = "startedAt") -> Column:
    """Rolling look-back ``col >= as_of - days``: inclusive, with no upper bound."""
    return F.col(col) >= shifted(as_of, days=days)


def duration_seconds(start: str = "startedAt", stop: str = "stoppedAt") -> Column:
    """Whole epoch seconds of ``stop`` minus those of ``start``; each end truncates first."""
    return F.unix_seconds(F.col(stop)) - F.unix_seconds(F.col(start))


def flag_count(predicate: Column) -> Column:
    """Number of rows where ``predicate`` is true; NULL on empty input, as a sum would give."""
    return F.sum(F.when(predicate, F.lit(1)).otherwise(F.lit(0)))


def half_up(num: Column, den: Column, scale: int = 2, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half away from zero to ``scale`` places, as a double.

    Computed in exact integer arithmetic from integer inputs, so boundaries such as 57.5 %
    never fall on the wrong side the way a double division can. NULL when ``den`` is 0 or NULL.
    """
    unit = 10**scale
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    q = (F.lit(2 * factor * unit) * F.abs(n) + d).cast("decimal(38,0)")
    two_d = (F.lit(2) * d).cast("decimal(38,0)")
    # exact floor(q / 2d): subtract the remainder first so the division has no fraction
    whole = ((q - F.pmod(q, two_d)) / two_d).cast("decimal(38,0)")
    signed = F.signum(n) * whole.cast("double") / F.lit(float(unit))
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast("double")).otherwise(
        signed
    )


def pct(num: Column, den: Column) -> Column:
    """Percentage ``100 * num / den`` rounded half-up to two places."""
    return half_up(num, den, 2, 100)


def succeeded() -> Column:
    """``finished`` is true; NULL counts as neither success nor failure."""
    return F.col("finished") == F.lit(True)


def failed() -> Column:
    """``finished`` is false (unfinished, waiting or running)."""
    return F.col("finished") == F.lit(False)


def not_succeeded() -> Column:
    """``finished`` is false or NULL."""
    return ~F.coalesce(F.col("finished"), F.lit(False))
